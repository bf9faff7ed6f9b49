"""Applying the lead change feed to the cleaned leads.

A change row sets any of four fields (null = unchanged) or deletes a lead.
Per lead and field the value of the *last* change that sets the field wins,
ordered by ``changed_at`` and then ``change_id`` -- never by arrival. A
change delivered twice (equal in everything but ``change_id`` and
``received_at``) counts once, as its first delivery.

The per-lead result is a *summary*: for every field the winning value with
its ordering stamp, a delete flag and the last change time. Summaries merge
by taking, field by field, the value with the larger stamp; that merge is
associative, commutative and idempotent, so the feed can be folded in any
number of batches, in any arrival order, and replaying a batch changes
nothing. The batch job and the streaming job share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.measures import holds_value, is_open
from leadflow.operators.cleaning import CLEAN_LEADS_CTE
from leadflow.operators.ordering import with_positions
from leadflow.schema import CLEAN_COLUMNS, NEGOTIATION, PREMIUM_TYPE
from leadflow.sources.store import storage_root

FIELDS = ("lead_status", "follow_up_count", "premium_amount", "agent_name")

# Columns that make two deliveries the same change.
CHANGE_CONTENT = ("lead_id", "changed_at", "op", *FIELDS)

# Changes of a lead above which its steps are spread over several tasks.
LONG = 1_000_000


def lead_base(clean_with_row_no: DataFrame) -> DataFrame:
    """Per lead_id the cleaned row from its greatest export row_no."""
    latest = Window.partitionBy("lead_id").orderBy(F.col("row_no").desc())
    return (
        clean_with_row_no.withColumn("_latest", F.row_number().over(latest))
        .where(F.col("_latest") == 1)
        .drop("_latest")
    )


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change content, carrying its first (smallest) change_id."""
    return changes.groupBy(*CHANGE_CONTENT).agg(F.min("change_id").alias("change_id"))


def _stamp(field: str) -> F.Column:
    return F.when(F.col(field).isNotNull(), F.struct(F.col("changed_at"), F.col("change_id")))


def summarize_changes(distinct: DataFrame) -> DataFrame:
    """Per-lead summary of distinct changes (see module notes)."""
    aggs = [
        F.bool_or(holds_value(F.col("op"), "delete")).alias("deleted"),
        F.max("changed_at").alias("last_changed_at"),
    ]
    for f in FIELDS:
        aggs.append(F.max(_stamp(f)).alias(f"{f}_stamp"))
        aggs.append(F.max_by(F.col(f), _stamp(f)).alias(f"{f}_value"))
    return distinct.groupBy("lead_id").agg(*aggs)


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Fold several summaries of the same leads into one per lead."""
    aggs = [
        F.bool_or("deleted").alias("deleted"),
        F.max("last_changed_at").alias("last_changed_at"),
    ]
    for f in FIELDS:
        aggs.append(F.max(f"{f}_stamp").alias(f"{f}_stamp"))
        aggs.append(F.max_by(f"{f}_value", f"{f}_stamp").alias(f"{f}_value"))
    return summaries.groupBy("lead_id").agg(*aggs)


def apply_summaries(base: DataFrame, summaries: DataFrame) -> DataFrame:
    """Current state: base rows with changed fields replaced, deleted leads dropped.

    Both sides are keyed by lead_id; the base is already hash-partitioned on
    it by its window, so the join reuses that partitioning.
    """
    s = summaries.select(
        F.col("lead_id").alias("_sid"), "deleted", "last_changed_at", *[f"{f}_value" for f in FIELDS]
    )
    joined = base.join(s, base["lead_id"] == s["_sid"], "left").where(~F.coalesce(F.col("deleted"), F.lit(False)))
    types = {"follow_up_count": "int", "premium_amount": PREMIUM_TYPE}
    cols = []
    for c in CLEAN_COLUMNS:
        if c in FIELDS:
            new = F.col(f"{c}_value")
            if c in types:
                new = new.cast(types[c])
            cols.append(F.coalesce(new, F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols, "last_changed_at")


def known_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes of leads present in the base (orphans dropped by a semi join)."""
    return changes.join(base.select("lead_id"), "lead_id", "left_semi")


def long_leads(changes: DataFrame, size: int) -> DataFrame:
    """Leads with more than ``size`` changes: at most one for every ``size`` changes, so few at any size of the feed."""
    storage_root(changes.sparkSession)  # makes sure a reliable checkpoint folder is set
    counts = changes.groupBy("lead_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > size).select("lead_id").checkpoint()


def apply_lead_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    return apply_summaries(base, summarize_changes(distinct_changes(known_changes(base, changes))))


# ------------------------------------------------------------ stage sequences
def status_steps(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Each lead's status sequence: base status, then statuses set by changes.

    Changes from the first delete on are left out. Output: lead_id, the
    step's changed_at and change_id (null for the base step), status, and
    ``prev_status``/``has_prev`` of the previous step.

    The base is checkpointed, because it tells both which changes count and
    where each sequence starts. A window per lead finds the previous steps.
    Only leads with more than ``LONG`` changes, which may carry a large part
    of the feed, get global positions from a range-partitioned sort; there
    the previous step is the row at position - 1 of the same lead, found by
    an equi-join on the position.
    """
    long = long_leads(changes, LONG)
    base = base.select("lead_id", "lead_status").checkpoint()
    d = distinct_changes(known_changes(base, changes))
    stamp = F.struct(F.col("changed_at"), F.col("change_id"))
    first_delete = (
        d.where(holds_value(F.col("op"), "delete"))
        .groupBy("lead_id")
        .agg(F.min(stamp).alias("_first_delete"))
    )
    live = (
        d.join(first_delete, "lead_id", "left")
        .where(F.col("_first_delete").isNull() | (stamp < F.col("_first_delete")))
        .where(F.col("lead_status").isNotNull())
        .select("lead_id", "changed_at", "change_id", F.col("lead_status").alias("status"), F.lit(1).alias("_kind"))
    )
    start = base.select(
        "lead_id",
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.col("lead_status").alias("status"),
        F.lit(0).alias("_kind"),
    )
    steps = start.unionByName(live)
    if long.isEmpty():
        return _with_previous(steps)
    long, steps = F.broadcast(long), steps.checkpoint()
    placed = _with_previous_position(steps.join(long, "lead_id", "left_semi"))
    return _with_previous(steps.join(long, "lead_id", "left_anti")).unionByName(placed)


_STEP = ("lead_id", "changed_at", "change_id", "status", "prev_status")


def _with_previous(steps: DataFrame) -> DataFrame:
    lead = Window.partitionBy("lead_id").orderBy("_kind", "changed_at", "change_id")
    previous = {"prev_status": F.lag("status").over(lead), "has_prev": F.row_number().over(lead) > 1}
    return steps.withColumns(previous).select(*_STEP, "has_prev")


def _with_previous_position(steps: DataFrame) -> DataFrame:
    order = [F.col("lead_id").asc(), F.col("_kind").asc(), F.col("changed_at").asc(), F.col("change_id").asc()]
    steps = with_positions(steps, order, name="_pos")
    prev = steps.select(
        F.col("lead_id").alias("_p_lead"), (F.col("_pos") + 1).alias("_p_next"), F.col("status").alias("prev_status")
    )
    joined = steps.join(prev, (F.col("_pos") == F.col("_p_next")) & (F.col("lead_id") == F.col("_p_lead")), "left")
    return joined.select(*_STEP, F.col("_p_lead").isNotNull().alias("has_prev"))


def stage_transition_counts(base: DataFrame, changes: DataFrame) -> DataFrame:
    steps = status_steps(base, changes)
    moves = steps.where(F.col("has_prev") & ~F.col("status").eqNullSafe(F.col("prev_status")))
    return moves.groupBy(F.col("prev_status").alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("lead_id").alias("leads")
    )


def negotiation_ageing(
    state: DataFrame,
    base: DataFrame,
    changes: DataFrame,
    created: DataFrame,
    as_of: F.Column | None = None,
    days: int = 15,
) -> DataFrame:
    """Leads in Negotiation for more than ``days`` whole days at ``as_of``.

    ``created`` holds lead_id and created_time of each lead's latest export
    row; it dates leads that were in Negotiation before any change.
    """
    current = state.where(holds_value(F.col("lead_status"), NEGOTIATION))
    steps = status_steps(base.join(current.select("lead_id"), "lead_id", "left_semi"), changes)
    entered = (
        steps.where(
            F.col("has_prev")
            & holds_value(F.col("status"), NEGOTIATION)
            & ~F.col("prev_status").eqNullSafe(F.lit(NEGOTIATION))
        )
        .groupBy("lead_id")
        .agg(F.max("changed_at").alias("_entered"))
    )
    if as_of is None:
        as_of_df = changes.agg(F.max("changed_at").alias("_as_of"))
    else:
        as_of_df = state.sparkSession.range(1).select(as_of.cast("timestamp").alias("_as_of"))
    j = (
        current.join(entered, "lead_id", "left")
        .join(created, "lead_id", "left")
        .crossJoin(F.broadcast(as_of_df))
    )
    entered_at = F.coalesce(F.col("_entered"), F.col("created_time"))
    micros = F.unix_micros(F.col("_as_of")) - F.unix_micros(entered_at)
    age_days = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    return j.select(
        "lead_id",
        "agent_name",
        F.col("premium_amount").cast("double").alias("premium_amount"),
        entered_at.alias("entered_at"),
        age_days.alias("age_days"),
    ).where(F.col("age_days") > days)


def late_change_report(changes: DataFrame, late_hours: int = 24) -> DataFrame:
    """Per UTC day of delivery: changes, late deliveries and the largest delay."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("changed_at")
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))
    return changes.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(delay_us > F.lit(late_hours * 3_600_000_000)).alias("late"),
        (F.max(delay_us) / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )


def agent_open_premium(state: DataFrame) -> DataFrame:
    return (
        state.where(is_open())
        .groupBy("agent_name")
        .agg(
            F.count(F.lit(1)).alias("open_leads"),
            F.sum("premium_amount").cast("double").alias("open_premium"),
            F.count_if(holds_value(F.col("lead_status"), NEGOTIATION)).alias("negotiation_leads"),
        )
    )


# ------------------------------------------------ DuckDB statements (checks)
# Each runs over views ``crm_leads`` and ``lead_changes``.
_FIELD_PICKS = ",\n  ".join(
    f"arg_max({f}, {{'t': changed_at, 'i': change_id}}) FILTER (WHERE {f} IS NOT NULL) AS new_{f}"
    for f in FIELDS
)

CHANGE_STATE_CTE = CLEAN_LEADS_CTE + f"""
, base AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY lead_id ORDER BY row_no DESC) AS rn FROM clean_leads) b WHERE rn = 1),
ch AS (SELECT lead_id, changed_at, op, lead_status, follow_up_count, premium_amount, agent_name, MIN(change_id) AS change_id
       FROM lead_changes WHERE lead_id IN (SELECT lead_id FROM base) GROUP BY ALL),
summ AS (SELECT lead_id, bool_or(op = 'delete') AS deleted, MAX(changed_at) AS last_changed_at,
  {_FIELD_PICKS}
  FROM ch GROUP BY lead_id),
state AS (SELECT b.lead_id, b.last_name, b.lead_source, COALESCE(s.new_lead_status, b.lead_status) AS lead_status,
    b.city, b.age, b.gender, b.policy_type,
    COALESCE(CAST(s.new_premium_amount AS DECIMAL(12,4)), b.premium_amount) AS premium_amount,
    COALESCE(s.new_follow_up_count, b.follow_up_count) AS follow_up_count,
    COALESCE(s.new_agent_name, b.agent_name) AS agent_name, b.lead_date, s.last_changed_at
  FROM base b LEFT JOIN summ s USING (lead_id) WHERE NOT COALESCE(s.deleted, false))
"""

APPLY_LEAD_CHANGES_SQL = CHANGE_STATE_CTE + "SELECT * FROM state"

_STEPS_CTE = """
, ordered AS (SELECT *, MAX(CASE WHEN op = 'delete' THEN 1 ELSE 0 END) OVER (
      PARTITION BY lead_id ORDER BY changed_at, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dels
    FROM ch),
steps AS (
  SELECT lead_id, 0 AS k, NULL::TIMESTAMPTZ AS changed_at, NULL::BIGINT AS change_id, lead_status AS status FROM base
  UNION ALL
  SELECT lead_id, 1, changed_at, change_id, lead_status FROM ordered WHERE dels = 0 AND lead_status IS NOT NULL),
seq AS (SELECT *, LAG(status) OVER w AS prev_status, ROW_NUMBER() OVER w AS step
        FROM steps WINDOW w AS (PARTITION BY lead_id ORDER BY k, changed_at, change_id))
"""

STAGE_TRANSITION_COUNTS_SQL = CHANGE_STATE_CTE + _STEPS_CTE + """
SELECT prev_status AS from_status, status AS to_status, COUNT(*) AS transitions, COUNT(DISTINCT lead_id) AS leads
FROM seq WHERE step > 1 AND status IS DISTINCT FROM prev_status GROUP BY 1, 2
"""

NEGOTIATION_AGEING_SQL = CHANGE_STATE_CTE + _STEPS_CTE + """
, entered AS (SELECT lead_id, MAX(changed_at) AS entered FROM seq
    WHERE step > 1 AND status = 'Negotiation' AND prev_status IS DISTINCT FROM 'Negotiation' GROUP BY 1),
created AS (SELECT lead_id, arg_max(created_time, row_no) AS created_time FROM crm_leads GROUP BY 1),
as_of_time AS (SELECT MAX(changed_at) AS as_of FROM lead_changes),
aged AS (SELECT s.lead_id, s.agent_name, CAST(s.premium_amount AS DOUBLE) AS premium_amount,
    COALESCE(e.entered, c.created_time) AS entered_at,
    CAST(floor((epoch_us(a.as_of) - epoch_us(COALESCE(e.entered, c.created_time))) / 86400000000) AS INTEGER) AS age_days
  FROM state s LEFT JOIN entered e USING (lead_id) LEFT JOIN created c USING (lead_id) CROSS JOIN as_of_time a
  WHERE s.lead_status = 'Negotiation')
SELECT * FROM aged WHERE age_days > 15
"""

LATE_CHANGE_REPORT_SQL = """
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, COUNT(*) AS changes,
  COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(changed_at) > 86400000000) AS late,
  MAX(epoch_us(received_at) - epoch_us(changed_at)) / 3600000000.0 AS max_delay_hours
FROM lead_changes GROUP BY 1
"""

CURRENT_STAGE_PREMIUM_RISK_SQL = CHANGE_STATE_CTE + """
, g AS (SELECT lead_status, COUNT(*) AS total_leads, SUM(premium_amount) AS s, AVG(premium_amount) AS a
        FROM state GROUP BY 1),
w AS (SELECT *, s * 100.0 / NULLIF(SUM(s) OVER (), 0) AS share, a * 100.0 / NULLIF(AVG(a) OVER (), 0) AS idx FROM g)
SELECT lead_status, total_leads,
  CAST(ROUND(CAST(s AS DECIMAL(38,10)), 0) AS DOUBLE) AS total_premium,
  CAST(ROUND(CAST(a AS DECIMAL(38,10)), 0) AS DOUBLE) AS avg_premium,
  CAST(ROUND(CAST(share AS DECIMAL(38,10)), 2) AS DOUBLE) AS share_pct,
  CAST(ROUND(CAST(idx AS DECIMAL(38,10)), 1) AS DOUBLE) AS deal_quality_index,
  CASE WHEN share >= 20 THEN 'HIGH' WHEN share >= 10 THEN 'MEDIUM' ELSE 'LOW' END AS risk_flag
FROM w
"""

AGENT_OPEN_PREMIUM_SQL = CHANGE_STATE_CTE + """
SELECT agent_name, COUNT(*) AS open_leads, CAST(SUM(premium_amount) AS DOUBLE) AS open_premium,
  COUNT(*) FILTER (WHERE lead_status = 'Negotiation') AS negotiation_leads
FROM state WHERE lead_status IS NOT NULL AND lead_status NOT IN ('Closed Won', 'Closed Lost') GROUP BY 1
"""


def agent_workload_balance(state: DataFrame, heavy_pct: float = 125.0, light_pct: float = 75.0) -> DataFrame:
    """Open leads per named agent against the team mean, to rebalance assignment.

    load_index = 100 * open_leads / mean open leads over named agents;
    band HEAVY at or above ``heavy_pct``, LIGHT at or below ``light_pct``.
    """
    g = (
        state.where(is_open() & F.col("agent_name").isNotNull())
        .groupBy("agent_name")
        .agg(F.count(F.lit(1)).alias("open_leads"), F.sum("premium_amount").cast("double").alias("open_premium"))
    )
    team = F.avg("open_leads").over(Window.partitionBy())
    out = g.select("*", team.alias("team_open_leads"))
    index = F.col("open_leads") * F.lit(100.0) / F.col("team_open_leads")
    band = F.when(index >= heavy_pct, "HEAVY").when(index <= light_pct, "LIGHT").otherwise("NORMAL")
    return out.select("agent_name", "open_leads", "open_premium", "team_open_leads", index.alias("load_index"), band.alias("band"))


AGENT_WORKLOAD_BALANCE_SQL = CHANGE_STATE_CTE + """
, g AS (SELECT agent_name, COUNT(*) AS open_leads, CAST(SUM(premium_amount) AS DOUBLE) AS open_premium FROM state
        WHERE agent_name IS NOT NULL AND lead_status IS NOT NULL AND lead_status NOT IN ('Closed Won', 'Closed Lost')
        GROUP BY 1),
t AS (SELECT *, AVG(open_leads) OVER () AS team_open_leads FROM g)
SELECT agent_name, open_leads, open_premium, team_open_leads, open_leads * 100.0 / team_open_leads AS load_index,
  CASE WHEN open_leads * 100.0 / team_open_leads >= 125 THEN 'HEAVY'
       WHEN open_leads * 100.0 / team_open_leads <= 75 THEN 'LIGHT' ELSE 'NORMAL' END AS band
FROM t
"""
