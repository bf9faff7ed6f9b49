"""Batch jobs over the tables of one dataset folder.

Every function takes a session and the folder holding ``crm_leads.parquet``
(and, where used, ``lead_changes.parquet`` and ``deals.parquet``) and returns
its result as a DataFrame. Jobs that promise tables write them to the
versioned store under the session's shared checkpoint folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import approx, changes, costs, deals, explore, learning, reports, scoring, spelling, validation
from leadflow.functions.text import is_bad_date_text
from leadflow.operators.cleaning import date_quarantine, impute_leads, null_counts
from leadflow.plans.cleaned import cleaned_leads, lead_outcomes, run_cleaning
from leadflow.schema import DEDUPED_COLUMNS
from leadflow.sources.export import read_deals, read_lead_changes, read_lead_costs, read_leads
from leadflow.sources.store import TableStore


# ------------------------------------------------------------- export checks
def validate_lead_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue codes of every export row; typed export and bad-date quarantine written.

    The typed export and the quarantine are row-local and are written
    straight from the scan. Only the narrow issue columns take part in the
    repeat-flag shuffle, so long notes and tags never cross the network.
    """
    store = TableStore.for_input(spark, data_dir)
    raw = read_leads(spark, data_dir)
    store.write(raw, "typed_export")
    store.write(raw.where(is_bad_date_text("lead_date")), "export_date_quarantine")
    narrow = raw.select("row_no", *validation.ISSUE_COLUMNS)
    issues = validation.validate_leads(narrow).select("row_no", "lead_id", "issues")
    return store.write(issues, "export_issues")


def export_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_leads(spark, data_dir).select(
        "row_no", "exported_at", "created_time", *validation.ISSUE_COLUMNS
    )
    return validation.export_batch_summary(validation.validate_leads(raw))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.profile_columns(read_leads(spark, data_dir))


def standardise_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.standardise_gender(read_leads(spark, data_dir))


def category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.category_variants(read_leads(spark, data_dir))


# ------------------------------------------------------------------ cleaning
def dedupe_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_cleaning(spark, data_dir).deduped.select(*DEDUPED_COLUMNS)


def impute_leads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_cleaning(spark, data_dir)
    return impute_leads(run.deduped, run.fills)


def clean_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lead table, written with its null-count check and date quarantine."""
    run = run_cleaning(spark, data_dir)
    store = TableStore.for_input(spark, data_dir)
    clean = store.write(run.clean(), "clean_leads")
    store.write(null_counts(clean), "clean_leads_null_counts")
    store.write(date_quarantine(run.deduped), "clean_leads_date_quarantine")
    return clean


def harmonise_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned leads with one spelling for each category value; written with the table of replaced spellings."""
    clean, store = cleaned_leads(spark, data_dir), TableStore.for_input(spark, data_dir)
    spellings = store.write(spelling.replaced_spellings(clean), "replaced_spellings")
    return store.write(spelling.harmonise_categories(clean, spellings), "harmonised_leads")


# --------------------------------------------------------------- exploration
def conversion_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.conversion_overall(lead_outcomes(spark, data_dir))


def conversion_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.conversion_by_source(lead_outcomes(spark, data_dir))


def conversion_by_age_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.conversion_by_age_bin(cleaned_leads(spark, data_dir))


def conversion_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.conversion_drivers(cleaned_leads(spark, data_dir))


def funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.funnel_counts(lead_outcomes(spark, data_dir))


def followup_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.followup_status_pivot(lead_outcomes(spark, data_dir))


def conversion_by_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.conversion_by_followup(lead_outcomes(spark, data_dir))


def agent_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.agent_status_pivot(lead_outcomes(spark, data_dir))


def agent_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.agent_wins(lead_outcomes(spark, data_dir))


def conversion_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.conversion_by_agent(lead_outcomes(spark, data_dir))


def conversion_by_month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.conversion_by_month_of_year(lead_outcomes(spark, data_dir))


# ------------------------------------------------------------------- reports
def stage_premium_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stage_premium_risk(cleaned_leads(spark, data_dir))


def source_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.source_quality(cleaned_leads(spark, data_dir))


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.agent_scorecard(cleaned_leads(spark, data_dir))


def city_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.city_penetration(cleaned_leads(spark, data_dir))


def opportunity_city_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.opportunity_city_agents(cleaned_leads(spark, data_dir))


def channel_cost_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.channel_cost_return(cleaned_leads(spark, data_dir), read_lead_costs(spark, data_dir))


def followup_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.followup_bands(cleaned_leads(spark, data_dir))


def policy_source_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.policy_source_matrix(cleaned_leads(spark, data_dir))


def monthly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_cohorts(cleaned_leads(spark, data_dir))


def source_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.source_monthly_trend(cleaned_leads(spark, data_dir))


def policy_age_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.policy_age_segments(cleaned_leads(spark, data_dir))


def loss_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.loss_by_agent(cleaned_leads(spark, data_dir))


def loss_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.loss_by_source(cleaned_leads(spark, data_dir))


def loss_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.loss_by_policy(cleaned_leads(spark, data_dir))


def loss_by_agent_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.loss_by_agent_policy(cleaned_leads(spark, data_dir))


# ------------------------------------------------------------------- scoring
def winner_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.winner_profile(cleaned_leads(spark, data_dir))


def active_lead_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.active_lead_scores(cleaned_leads(spark, data_dir))


def _priority(clean: DataFrame) -> DataFrame:
    return scoring.lead_priority(scoring.active_lead_scores(clean))


def lead_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    return _priority(cleaned_leads(spark, data_dir))


def top_open_leads_per_agent(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return scoring.top_open_leads_per_agent(active_lead_scores(spark, data_dir), k=k)


def lead_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily call list: tier 1-2 leads to the top three agents in turn, written as a table."""
    clean = cleaned_leads(spark, data_dir)
    agents = scoring.top_agents(reports.agent_scorecard(clean))
    calls = scoring.lead_assignment(_priority(clean), agents)
    return TableStore.for_input(spark, data_dir).write(calls, "daily_call_list")


def overdue_open_leads(spark: SparkSession, data_dir: str, max_follow_ups: int = 8) -> DataFrame:
    return scoring.overdue_open_leads(cleaned_leads(spark, data_dir), max_follow_ups)


def heavy_followup_share(spark: SparkSession, data_dir: str, warn_pct: float = 15.0) -> DataFrame:
    return scoring.heavy_followup_share(lead_outcomes(spark, data_dir), warn_pct)


def golden_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.golden_corridors(policy_source_matrix(spark, data_dir))


def corridors_to_copy(spark: SparkSession, data_dir: str, min_rate: float = 35.0) -> DataFrame:
    return scoring.corridors_to_copy(policy_source_matrix(spark, data_dir), min_rate)


def upsell_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.upsell_gaps(policy_age_segments(spark, data_dir))


def recontact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.recontact_list(cleaned_leads(spark, data_dir))


def score_backtest(spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01") -> DataFrame:
    return scoring.score_backtest(cleaned_leads(spark, data_dir), cutoff)


def agent_tags_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.agent_tags_monthly(cleaned_leads(spark, data_dir))


def negotiation_premium_alerts(spark: SparkSession, data_dir: str, threshold: float = 2_000_000.0) -> DataFrame:
    return scoring.negotiation_premium_alerts(cleaned_leads(spark, data_dir), threshold)


# Revenue per touch (INR) under which a follow-up band stops paying for itself.
STOP_THRESHOLD = 10_000.0


def followup_stop_bands(spark: SparkSession, data_dir: str, threshold: float = STOP_THRESHOLD) -> DataFrame:
    return scoring.followup_stop_bands(followup_bands(spark, data_dir), threshold)


def premium_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.premium_outliers(cleaned_leads(spark, data_dir))


# --------------------------------------------------------------- change feed
def _change_inputs(spark: SparkSession, data_dir: str):
    run = run_cleaning(spark, data_dir)
    base = run.store.stage(changes.lead_base(run.clean(keep_row_no=True)), "lead_base")
    return run, base, read_lead_changes(spark, data_dir)


def lead_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every lead after the whole change feed (not written)."""
    _, base, feed = _change_inputs(spark, data_dir)
    return changes.apply_lead_changes(base, feed)


def apply_lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the cleaned leads and write the lead state table.

    The state is a pure function of the export and the feed, committed as a
    new table version; a rerun after a stop recomputes and commits the same
    rows, so no change is ever applied twice.
    """
    return TableStore.for_input(spark, data_dir).write(lead_state(spark, data_dir), "lead_state")


def current_stage_premium_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    report = reports.stage_premium_risk(lead_state(spark, data_dir))
    return TableStore.for_input(spark, data_dir).write(report, "current_stage_premium_risk")


def agent_open_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.agent_open_premium(lead_state(spark, data_dir))


def stage_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    base = changes.lead_base(lead_outcomes(spark, data_dir))
    return changes.stage_transition_counts(base, read_lead_changes(spark, data_dir))


def negotiation_ageing(spark: SparkSession, data_dir: str, as_of: str | None = None, days: int = 15) -> DataFrame:
    run, base, feed = _change_inputs(spark, data_dir)
    state = run.store.stage(changes.apply_lead_changes(base, feed), "lead_state")
    latest = run.raw.select("lead_id", "row_no", "created_time")
    created = latest.groupBy("lead_id").agg(F.max_by("created_time", "row_no").alias("created_time"))
    when = None if as_of is None else F.lit(as_of)
    return changes.negotiation_ageing(state, base, feed, created, as_of=when, days=days)


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.late_change_report(read_lead_changes(spark, data_dir))


# --------------------------------------------------------------------- deals
def won_deal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return deals.won_deal_reconciliation(cleaned_leads(spark, data_dir), read_deals(spark, data_dir))


def booked_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return deals.booked_revenue_by_month(read_deals(spark, data_dir))


def cohort_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    base = changes.lead_base(lead_outcomes(spark, data_dir))
    return deals.cohort_maturity(base, read_deals(spark, data_dir))


def deal_premium_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return deals.deal_premium_mismatch(cleaned_leads(spark, data_dir), read_deals(spark, data_dir))


# ------------------------------------------------------ approximate statistics
def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_median_impute(run_cleaning(spark, data_dir).deduped)


def premium_quantiles_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.premium_quantiles_by_policy(cleaned_leads(spark, data_dir))


def approx_distinct_leads_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_leads_by_agent(read_leads(spark, data_dir))


# ---------------------------------------------------------------- learning
def learned_lead_weights(spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01") -> DataFrame:
    """Logistic weights of the five winner-profile tests, trained before ``cutoff``."""
    train, _ = learning.split_by_date(cleaned_leads(spark, data_dir), cutoff)
    _, model = learning.fit_profile_weights(train)
    return learning.weights_frame(spark, model)


def learned_lead_scores(spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01") -> DataFrame:
    """Won probability of every open lead; the model and the scores are written."""
    clean = cleaned_leads(spark, data_dir)
    train, _ = learning.split_by_date(clean, cutoff)
    model = learning.fit_lead_model(train)
    store = TableStore.for_input(spark, data_dir)
    path = f"{store.location('lead_model')}/m-{uuid.uuid4().hex}"
    model.write().save(path)
    store.commit("lead_model", time.time_ns(), path)  # ``current_path`` finds the newest model
    return store.write(learning.score_leads(model, learning.open_rows(clean)), "learned_lead_scores")


def open_revenue_forecast(spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01") -> DataFrame:
    """Revenue still to come from open leads by intake month; the model learns from leads before ``cutoff``."""
    clean = cleaned_leads(spark, data_dir)
    train, _ = learning.split_by_date(clean, cutoff)
    return learning.revenue_forecast(clean, learning.fit_lead_model(train), cutoff)


def agent_workload_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.agent_workload_balance(lead_state(spark, data_dir))


def deal_cycle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return deals.deal_cycle_time(cleaned_leads(spark, data_dir), read_deals(spark, data_dir))
