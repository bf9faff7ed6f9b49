"""Spellings of category values and booked leads by age, on made-up rows."""

import datetime as dt

from leadflow.operators.deals import cohort_maturity
from leadflow.operators.spelling import harmonise_categories, replaced_spellings
from tests import factory


def test_the_most_common_spelling_is_used(spark):
    cities = ["Navi Mumbai"] * 3 + ["navi-mumbai", " NAVI  mumbai"] + ["pune", "Pune"] + ["Bombay", None]
    raw = factory.leads(spark, [{"city": c, "agent_name": None if i else "A-B"} for i, c in enumerate(cities)])
    clean = factory.cleaned(raw)
    spellings = replaced_spellings(clean)
    assert sorted(map(tuple, spellings.collect())) == [
        ("city", " NAVI  mumbai", "Navi Mumbai", 1),
        ("city", "navi-mumbai", "Navi Mumbai", 1),
        ("city", "pune", "Pune", 1),  # equally common: the first in binary order
    ]
    repaired = harmonise_categories(clean, spellings)
    assert sorted(r.city for r in repaired.collect()) == ["Bombay"] + ["Navi Mumbai"] * 5 + ["Pune"] * 2 + ["Unknown"]
    assert repaired.columns == clean.columns and replaced_spellings(repaired).isEmpty()


def test_bookings_by_age_of_the_cohort(spark):
    base = factory.cleaned(factory.leads(spark, [
        {"lead_id": "A", "lead_date": "2023-11-30"}, {"lead_id": "B", "lead_date": "2023-11-01"},
        {"lead_id": "C", "lead_date": "2024-03-01"}, {"lead_id": "D", "lead_date": None},
    ]))
    deals = factory.deals(spark, [
        {"lead_id": "A", "closing_date": dt.date(2024, 1, 1), "amount": 7.0},
        {"lead_id": "B", "closing_date": dt.date(2023, 10, 1), "amount": None},  # before the lead came in
        {"lead_id": "D", "closing_date": dt.date(2024, 1, 1)},
    ])
    rows = cohort_maturity(base, deals).orderBy("cohort", "age").collect()
    assert [tuple(r) for r in rows] == [
        ("2023-11", 0, 2, 1, 1, 0.0, 50.0),
        ("2023-11", 1, 2, 0, 1, 0.0, 50.0),
        ("2023-11", 2, 2, 1, 2, 7.0, 100.0),
        ("2024-03", 0, 1, 0, 0, 0.0, 0.0),
    ]
    assert cohort_maturity(base, deals.limit(0)).count() == 2
