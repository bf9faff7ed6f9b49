"""Reviews of sources, factors, cities and corridors on made-up leads, worked out by hand or by plain Python."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from leadflow.operators import costs, explore, reports, scoring
from tests import factory


def leads(spark, *groups):
    """Cleaned leads from (number, values) pairs."""
    return factory.cleaned(factory.leads(spark, [values for n, values in groups for _ in range(n)]))


def won(policy, source, premium, **more):
    return {"policy_type": policy, "lead_source": source, "premium_amount": premium, "lead_status": "Closed Won", **more}


def lost(policy, source, **more):
    return won(policy, source, 500.0, **more) | {"lead_status": "Closed Lost"}


def test_sources_meet_their_costs_by_quarter(spark):
    clean = leads(
        spark,
        (1, won("P", "Web  site", 300.0, lead_date="2023-11-05")),
        (1, lost("P", "web site", lead_date="2023-12-05")),
        (2, won("P", "WEB SITE", 100.0, lead_date="2024-02-01")),
        (1, lost("P", "Fair", lead_date=None)),
        (1, lost("P", None, lead_date="2024-02-01")),
    )
    day = dt.date
    spend = factory.costs(spark, [
        {"lead_source": "Web Site", "spend_month": day(2024, 1, 1), "amount": 90.0},
        {"lead_source": " web site", "spend_month": day(2024, 3, 1), "amount": -30.0},
        {"lead_source": None, "spend_month": day(2024, 3, 1), "amount": 7.0},
        {"lead_source": "Radio", "spend_month": day(2024, 7, 1), "amount": None},
        {"lead_source": "fair", "spend_month": None, "amount": 5.0},
    ])
    found = {(r.quarter, r.lead_source): tuple(r)[2:] for r in costs.channel_cost_return(clean, spend).collect()}
    assert found == {
        ("2023-Q4", "web site"): (0, 2, 1, 300, 0, 0, 150, None),
        ("2024-Q1", "web site"): (60, 2, 2, 200, 30, 0.3, 100, 150),
        ("2024-Q1", "unknown"): (7, 1, 0, 0, 7, None, 0, None),
        ("2024-Q3", "radio"): (0, 0, 0, 0, None, None, None, None),
        (None, "fair"): (5, 1, 0, 0, 5, None, 0, None),
    }


def test_drivers_equal_a_table_of_counts(spark):
    rng = random.Random(2)
    rows = [
        {"city": rng.choice("AB"), "agent_name": rng.choice(["x", "y", None]), "age": rng.choice([18.0, 25.0, 50.0, 99.0]),
         "lead_status": "Closed Won" if rng.random() < 0.5 else rng.choice(["Lead", None])}
        for _ in range(300)
    ]
    found = factory.by(explore.conversion_drivers(factory.cleaned(factory.leads(spark, rows))), "factor")
    share = sum(r["lead_status"] == "Closed Won" for r in rows) / 300
    bins = {18.0: None, 99.0: None, 25.0: "18-30", 50.0: "45-60"}
    for factor, level in {"city": lambda r: r["city"], "agent_name": lambda r: r["agent_name"], "age_bin": lambda r: bins[r["age"]]}.items():
        seen, wins = Counter(map(level, rows)), Counter(level(r) for r in rows if r["lead_status"] == "Closed Won")
        chi = sum((wins[v] - n * share) ** 2 / (n * share) + (wins[v] - n * share) ** 2 / (n * (1 - share)) for v, n in seen.items())
        assert found[factor].levels == len(seen) and found[factor].chi_square == pytest.approx(chi)
        assert found[factor].strength == pytest.approx((max(0, chi - len(seen) + 1) / 300) ** 0.5)
    assert len(found) == 8 and found["gender"].chi_square == pytest.approx(0, abs=1e-9)


def test_drivers_without_any_win_have_no_strength(spark):
    rows = explore.conversion_drivers(leads(spark, (3, {"lead_status": "Lead"}))).collect()
    assert [(r.chi_square, r.strength, r.strength_rank) for r in rows] == [(0.0, 0.0, 1)] * 8


def test_agents_are_compared_with_their_other_cities(spark):
    # Pune wins rarely at high premiums: an opportunity. B works there only; C has too few leads there.
    clean = leads(
        spark,
        (1, won("P", "S", 900.0, city="Pune", agent_name="A")),
        (5, lost("P", "S", city="Pune", agent_name="A", premium_amount=900.0) | {"premium_amount": 900.0}),
        (5, lost("P", "S", city="Pune", agent_name="B") | {"premium_amount": 900.0}),
        (4, lost("P", "S", city="Pune", agent_name="C") | {"premium_amount": 900.0}),
        (3, won("P", "S", 100.0, city="Goa", agent_name="A")),
        (1, lost("P", "S", city="Delhi", agent_name="A") | {"premium_amount": 100.0}),
        (6, won("P", "S", 100.0, city="Delhi", agent_name="C")),
    )
    found = sorted(map(tuple, reports.opportunity_city_agents(clean).collect()))
    assert found == [("Pune", "A", 6, 1, pytest.approx(100 / 6), 75.0, 1), ("Pune", "B", 5, 0, 0.0, None, 2)]


def test_corridors(spark):
    matrix = reports.policy_source_matrix(leads(
        spark,
        (3, won("X", "S1", 1000.0)), (2, lost("X", "S1")),  # 60 %, 3000
        (2, won("X", "S2", 1000.0)), (3, lost("X", "S2")),  # 40 %, 2000
        (1, won("Y", "S1", 900.0)), (4, lost("Y", "S1")),  # 20 %, 900
        (4, won("Y", "S2", 100.0)), (1, lost("Y", "S2")),  # 80 %, 400
        (4, won("Z", "S1", 9999.0)),  # too few to count
    ))
    # X wins most revenue in both sources, but sells best through S1; Y sells best through S2 without leading there.
    assert [tuple(r) for r in scoring.golden_corridors(matrix).collect()] == [("X", "S1", 5, 60.0, 3000.0)]
    copied = sorted(tuple(r) for r in scoring.corridors_to_copy(matrix).collect())
    assert copied == [("X", "S1", 5, 60.0, 3000.0), ("X", "S2", 5, 40.0, 2000.0)]
    assert scoring.corridors_to_copy(matrix, 40.0).count() == 1


def test_backtest_scores_later_leads_by_earlier_winners(spark):
    early, late = {"lead_date": "2024-06-01"}, {"lead_date": "2025-01-01"}
    clean = leads(
        spark,
        (2, won("P", "Web", 400.0, **early)),
        (1, won("P", "Web", 400.0, age=40.0, follow_up_count=3.0, **late)),  # all five traits
        (1, lost("P", "Web", age=40.0, follow_up_count=3.0, **late)),
        (5, won("Q", "Fair", 100.0, age=60.0, follow_up_count=9.0, **late)),  # would make another profile
        (1, {"lead_status": "Lead", **late}),
    )
    found = scoring.score_backtest(clean).orderBy("tier").collect()
    assert [tuple(r) for r in found] == [(1, 2, 1, 50.0), (5, 5, 5, 100.0)]
    assert scoring.score_backtest(clean.where(F.lit(False))).count() == 0
