import datetime as dt

from leadflow.operators import cleaning, validation
from leadflow.schema import CLEAN_COLUMNS
from tests import factory


def test_keep_first_keeps_its_own_date(spark):
    raw = factory.leads(
        spark,
        [
            {"lead_id": "A", "lead_date": "2024-03-01"},
            {"lead_id": "A", "lead_date": "2024-03-02"},  # repeat, one day later
            {"lead_id": "A", "lead_status": "Contacted", "follow_up_count": 3.0},  # re-entry stays
            {"lead_id": "B", "age": None, "lead_date": "2024-03-05"},
            {"lead_id": "B", "age": None, "lead_date": "2024-03-04"},  # nulls compare equal
        ],
    )
    kept = {r["row_no"]: r for r in cleaning.dedupe_leads(raw).collect()}
    assert sorted(kept) == [1, 3, 4]
    assert kept[1]["lead_date"] == "2024-03-01"
    assert kept[4]["lead_date"] == "2024-03-05"


def test_dedupe_is_exact_on_text(spark):
    raw = factory.leads(spark, [{"lead_id": "A", "city": "Pune"}, {"lead_id": "A", "city": " Pune"}, {"lead_id": "A", "city": "pune"}])
    assert cleaning.dedupe_leads(raw).count() == 3


def test_medians_are_taken_after_dedupe(spark):
    raw = factory.leads(
        spark,
        [
            {"lead_id": "A", "age": 20.0, "premium_amount": 100.0},
            {"lead_id": "A", "age": 20.0, "premium_amount": 100.0},
            {"lead_id": "A", "age": 20.0, "premium_amount": 100.0},
            {"lead_id": "B", "age": 30.0, "premium_amount": 200.0},
            {"lead_id": "C", "age": 41.0, "premium_amount": 301.25},
            {"lead_id": "D", "age": None, "premium_amount": None},
        ],
    )
    kept = cleaning.dedupe_leads(raw)
    fills = cleaning.fill_values(kept)
    # Kept ages 20, 30, 41 -> 30; premiums 100, 200, 301.25 -> 200.
    assert fills.age == 30.0 and fills.premium_amount == 200.0
    clean = factory.by(cleaning.clean_leads(kept, fills), "lead_id")
    assert clean["D"]["age"] == 30 and float(clean["D"]["premium_amount"]) == 200.0


def test_even_count_median_is_mean_of_middle_and_rounds_half_up(spark):
    raw = factory.leads(
        spark,
        [
            {"lead_id": "A", "age": 30.0, "premium_amount": 10.01},
            {"lead_id": "B", "age": 35.0, "premium_amount": 10.02},
            {"lead_id": "C", "age": None, "premium_amount": None},
        ],
    )
    clean = factory.by(factory.cleaned(raw), "lead_id")
    assert clean["C"]["age"] == 33  # median 32.5 rounds half up
    assert float(clean["C"]["premium_amount"]) == 10.015


def test_fills_and_gender_map(spark):
    raw = factory.leads(
        spark,
        [
            {"lead_id": "A", "gender": "M", "lead_source": None, "city": None, "follow_up_count": None},
            {"lead_id": "B", "gender": "FEMALE"},
            {"lead_id": "C", "gender": "male"},
            {"lead_id": "D", "gender": "Female "},
            {"lead_id": "E", "gender": None},
            {"lead_id": "F", "gender": "F"},
        ],
    )
    clean = factory.by(factory.cleaned(raw), "lead_id")
    assert clean["A"]["gender"] == "Male" and clean["B"]["gender"] == "Female"
    assert clean["C"]["gender"] == "male" and clean["D"]["gender"] == "Female "
    assert clean["E"]["gender"] is None and clean["F"]["gender"] == "F"
    assert clean["A"]["lead_source"] == "Unknown" and clean["A"]["city"] == "Unknown"
    assert clean["A"]["follow_up_count"] == 0


def test_lead_date_parsing(spark):
    texts = ["2024-02-29", "2024-02-30", "31/02/2024", "TBD", "", "2023-6-7", " 2024-01-01", "2024-01-01\n", None]
    raw = factory.leads(spark, [{"lead_id": f"L{i}", "lead_date": t} for i, t in enumerate(texts)])
    clean = factory.by(factory.cleaned(raw), "lead_id")
    assert clean["L0"]["lead_date"] == dt.date(2024, 2, 29)
    assert all(clean[f"L{i}"]["lead_date"] is None for i in range(1, len(texts)))
    issues = factory.by(validation.validate_leads(raw), "lead_id")
    assert "bad_date" not in issues["L0"]["issues"]
    assert all("bad_date" in issues[f"L{i}"]["issues"] for i in range(1, len(texts) - 1))
    assert issues["L8"]["issues"] == ["missing_date"]


def test_all_null_premium_stays_null(spark):
    raw = factory.leads(spark, [{"lead_id": "A", "premium_amount": None}, {"lead_id": "B", "premium_amount": None}])
    kept = cleaning.dedupe_leads(raw)
    assert cleaning.fill_values(kept).premium_amount is None
    assert all(r["premium_amount"] is None for r in cleaning.impute_leads(kept, cleaning.fill_values(kept)).collect())


def test_issue_codes_in_order(spark):
    raw = factory.leads(
        spark,
        [
            {"lead_id": "A"},
            {
                "lead_id": "B",
                "age": None,
                "premium_amount": None,
                "follow_up_count": None,
                "lead_source": None,
                "city": None,
                "agent_name": None,
                "lead_date": "TBD",
                "lead_status": "closed won",
                "gender": "male",
            },
            {"lead_id": "A"},
        ],
    )
    issues = {r["row_no"]: r["issues"] for r in validation.validate_leads(raw).collect()}
    assert issues[1] == []
    assert issues[2] == [
        "missing_age",
        "missing_premium",
        "missing_follow_ups",
        "missing_source",
        "missing_city",
        "missing_agent",
        "bad_date",
        "bad_status",
        "bad_gender",
    ]
    assert issues[3] == ["repeat"]


def test_cleaning_is_idempotent(spark, sf0001):
    from leadflow.plans.cleaned import run_cleaning

    run = run_cleaning(spark, sf0001)
    clean = run.clean(keep_row_no=True)
    again = cleaning.clean_leads(cleaning.dedupe_leads(cleaning.clean_as_raw(clean)), cleaning.fill_values(clean))
    cols = list(CLEAN_COLUMNS)
    assert again.select(*cols).exceptAll(clean.select(*cols)).count() == 0
    assert clean.select(*cols).exceptAll(again.select(*cols)).count() == 0


def test_profile_counts_nulls_not_empties(spark):
    raw = factory.leads(spark, [{"lead_id": "A", "email": ""}, {"lead_id": "B", "email": None, "tags": []}])
    prof = factory.by(validation.profile_columns(raw), "column_name")
    assert prof["email"]["nulls"] == 1 and prof["email"]["non_null"] == 1
    assert prof["tags"]["data_type"] == "array<string>" and prof["tags"]["nulls"] == 1
    assert prof["row_no"]["rows"] == 2 and prof["created_time"]["data_type"] == "timestamp"


def test_category_variants(spark):
    raw = factory.leads(
        spark,
        [{"lead_source": "Website"}, {"lead_source": "website"}, {"lead_source": " Website"}, {"lead_source": "Walk In"}, {"city": "Bombay"}, {"city": "Mumbai"}],
    )
    v = {(r["column_name"], r["value"]): r for r in validation.category_variants(raw).collect()}
    assert v[("lead_source", "Website")]["rows"] == 3 and v[("lead_source", "Website")]["variants"] == 3
    assert v[("lead_source", " Website")]["normal"] == "website"
    assert v[("lead_source", "Walk In")]["variants"] == 1
    assert v[("city", "Bombay")]["variants"] == 1
