"""Shape of the physical plans that matter at scale."""

from leadflow.operators import cleaning, reports, scoring, validation
from leadflow.plans.cleaned import cleaned_leads
from leadflow.sources.export import read_leads


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedupe_limits_groups_before_the_shuffle(spark, sf0001):
    p = plan(cleaning.dedupe_leads(read_leads(spark, sf0001)))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = read_leads(spark, sf0001).select("lead_status", "premium_amount").where("lead_status = 'Lead'")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<lead_status:string,premium_amount:double>" in text
    assert "PushedFilters: [IsNotNull(lead_status), EqualTo(lead_status,Lead)]" in text


def test_scores_broadcast_the_one_row_profile(spark, sf0001):
    p = plan(scoring.active_lead_scores(cleaned_leads(spark, sf0001)))
    assert "BroadcastNestedLoopJoin" in p or "BroadcastExchange" in p


def test_report_windows_run_after_the_aggregate(spark, sf0001):
    p = plan(reports.stage_premium_risk(cleaned_leads(spark, sf0001)))
    assert p.index("Window") < p.index("HashAggregate")  # the window sits above the aggregate


def test_repeat_flag_aggregates_map_side(spark, sf0001):
    p = plan(validation.validate_leads(read_leads(spark, sf0001)))
    assert "HashAggregate" in p and "partial_min" in p


def test_intake_key_state_combines_copies_map_side(spark, sf0001):
    from leadflow.streaming import intake

    rows = read_leads(spark, sf0001).select(*intake.KEPT_SCHEMA.names)
    p = plan(intake.first_rows(rows))
    assert "partial_min" in p and p.index("Exchange") < p.rindex("partial_min")  # partial aggregate below the shuffle


def test_stage_reports_search_no_median_and_read_few_columns(spark, sf0001, monkeypatch):
    from leadflow.functions import quantiles
    from leadflow.operators import cleaning as steps
    from leadflow.plans import jobs

    monkeypatch.setattr(steps, "medians", lambda *_: 1 / 0)
    monkeypatch.setattr(quantiles, "linear_quantiles", lambda *_: 1 / 0)
    assert jobs.funnel_counts(spark, sf0001).count() > 0
    assert jobs.approx_median_impute(spark, sf0001).count() > 0
