"""Alerts on open leads that are followed up too often or stuck in negotiation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.measures import holds_value, is_open
from leadflow.operators.history import HISTORY_CTE, lead_events, state_periods, whole_state
from leadflow.schema import NEGOTIATION

TOUCHES, AGE = "TOUCHES", "AGE"
ALERT_KEY = ("lead_id", "entered_at", "reason")
ALERT_COLUMNS = (*ALERT_KEY, "lead_status", "raised_at", "resolved_at", "agent_name", "premium_amount")


def escalations(base: DataFrame, changes: DataFrame, touches: int = 8, days: int = 15) -> DataFrame:
    """Alerts for every stay of a lead in an open stage, at most one for each reason.

    TOUCHES is raised when the lead has more than ``touches`` follow-ups, AGE
    when it has been in Negotiation for ``days`` days. Agent and premium are
    those at that time; the end of the stay resolves the alert.

    An AGE alert of a running stay is listed before it is due, as it comes true
    unless the lead changes; ``raised`` tells what holds at a given time.
    """
    periods = state_periods(lead_events(base, changes, store=False), whole_state, within=lambda state: state["lead_status"])
    due = F.timestamp_micros(F.unix_micros("since") + F.lit(days * 86_400_000_000))
    ends_later = F.col("valid_to").isNull() | (due < F.col("valid_to"))
    overdue = holds_value(F.col("lead_status"), NEGOTIATION) & (due >= F.col("valid_from")) & ends_later
    alert = lambda reason, at: F.struct(F.lit(reason).alias("reason"), at.alias("raised_at"))
    found = F.array(F.when(F.col("follow_up_count") > touches, alert(TOUCHES, F.col("valid_from"))), F.when(overdue, alert(AGE, due)))
    stay = (F.col("since").alias("entered_at"), F.col("until").alias("resolved_at"))
    return (
        periods.where(is_open())
        .select("lead_id", *stay, "lead_status", "agent_name", "premium_amount", F.inline(F.array_compact(found)))
        .repartition(*ALERT_KEY)  # few rows: their tasks don't hold the sorted events as well
        .groupBy(*ALERT_KEY, "lead_status", "resolved_at")
        .agg(F.min(F.struct("raised_at", "agent_name", "premium_amount")).alias("first"))
        .select("*", "first.*")
        .select(*ALERT_COLUMNS)
    )


def raised(as_of: Column) -> Column:
    """Whether an alert stands at a time up to which all changes are known."""
    return (F.col("entered_at") <= as_of) & ((F.col("reason") == TOUCHES) | (F.col("raised_at") < as_of))


def alert_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """What became of alerts between two states: ``event`` is raised, changed or withdrawn."""
    rest = [c for c in ALERT_COLUMNS if c not in ALERT_KEY]
    old = before.select(*ALERT_KEY, F.struct(*rest).alias("old"))
    new = now.select(*ALERT_KEY, F.struct(*rest).alias("new"))
    event = F.when(F.col("old").isNull(), "raised").when(F.col("new").isNull(), "withdrawn").otherwise("changed")
    both = old.join(new, list(ALERT_KEY), "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    return both.select(event.alias("event"), *ALERT_KEY, F.coalesce("new", "old").alias("alert")).select("event", *ALERT_KEY, "alert.*")


# DuckDB statement of all alerts over views ``crm_leads`` and ``lead_changes``.
ESCALATIONS_SQL = HISTORY_CTE + """
, entries AS (SELECT *, version = 1 OR lead_status IS DISTINCT FROM LAG(lead_status) OVER (PARTITION BY lead_id ORDER BY version) AS enters
  FROM periods),
numbered AS (SELECT *, COUNT(*) FILTER (WHERE enters) OVER (PARTITION BY lead_id ORDER BY version) AS stay FROM entries),
stays AS (SELECT lead_id, stay, lead_status, as_of, MIN(valid_from) AS entered_at,
    CASE WHEN bool_and(valid_to IS NOT NULL) THEN MAX(valid_to) END AS resolved_at
  FROM numbered CROSS JOIN (SELECT MAX(changed_at) AS as_of FROM lead_changes) m
  WHERE lead_status NOT IN ('Closed Won', 'Closed Lost') GROUP BY ALL HAVING MIN(valid_from) <= as_of),
touched AS (SELECT * FROM numbered WHERE follow_up_count > 8
  QUALIFY ROW_NUMBER() OVER (PARTITION BY lead_id, stay ORDER BY version) = 1)
SELECT s.lead_id, s.entered_at, 'TOUCHES' AS reason, s.lead_status, v.valid_from AS raised_at, s.resolved_at, v.agent_name, v.premium_amount
FROM stays s JOIN touched v ON v.lead_id = s.lead_id AND v.stay = s.stay
UNION ALL
SELECT s.lead_id, s.entered_at, 'AGE', s.lead_status, s.entered_at + INTERVAL 360 HOUR, s.resolved_at, v.agent_name, v.premium_amount
FROM stays s JOIN numbered v ON v.lead_id = s.lead_id AND v.stay = s.stay AND v.valid_from <= s.entered_at + INTERVAL 360 HOUR
  AND (v.valid_to IS NULL OR v.valid_to > s.entered_at + INTERVAL 360 HOUR)
WHERE s.lead_status = 'Negotiation' AND epoch_us(COALESCE(s.resolved_at, s.as_of)) - epoch_us(s.entered_at) > 15 * 86400000000
"""
