"""Winner profile, match scores and the work lists built on them.

The profile is one row computed from the won leads; open leads are scored
against it through a cross join with that single broadcast row, so the lead
scan stays distributed and map-only until the final ordering.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.measures import is_lost, is_open, is_won, pct, r
from leadflow.functions.quantiles import linear_quantiles
from leadflow.operators.cleaning import CLEAN_LEADS_CTE, sql_rate, sql_round
from leadflow.operators.ordering import with_positions
from leadflow.operators.reports import (
    FOLLOWUP_BANDS_BODY,
    POLICY_AGE_SEGMENTS_BODY,
    POLICY_SOURCE_MATRIX_BODY,
    scorecard_sql,
    agent_scorecard,
    followup_band,
    holds,
)
from leadflow.schema import NEGOTIATION

# Fixed corridors of the winner profile: follow-ups 3-6 and age 35-44.
FU_MIN, FU_MAX, AGE_MIN, AGE_MAX = 3, 6, 35, 44

# Score -> priority tier.
TIERS = ((5, 1), (4, 2), (3, 3), (2, 4))

SCORE_COLUMNS = (
    "lead_id",
    "last_name",
    "agent_name",
    "city",
    "lead_source",
    "policy_type",
    "age",
    "premium_amount",
    "follow_up_count",
    "lead_status",
)


def _most_frequent(value: str, gid: int) -> F.Column:
    """The value with most rows within grouping set ``gid``; ties to the smallest, null last."""
    v = F.col(value)
    in_set = F.col("_gid") == gid
    key = F.struct(v.isNull().alias("a"), (-F.col("_n")).alias("b"), v.alias("c"))
    return F.min_by(F.when(in_set, v), F.when(in_set, key))


def winner_profile(
    clean: DataFrame, by: tuple[str, ...] = (), leads: F.Column | None = None, premium: F.Column | None = None
) -> DataFrame:
    """One row: top source, top policy, fixed corridors and average won premium; with ``by``, one for each of its values.

    The won rows are read once: a grouping-sets aggregate counts them by
    source, by policy and in total in the same pass. Where a row stands for
    several leads, ``leads`` counts them and ``premium`` takes their average.
    """
    won = clean.where(is_won())
    sets = [[*by, "lead_source"], [*by, "policy_type"], [*by]]
    g = won.groupingSets(sets, *by, "lead_source", "policy_type").agg(
        (F.count(F.lit(1)) if leads is None else leads).alias("_n"),
        (F.avg("premium_amount") if premium is None else premium).alias("_avg"),
        F.grouping_id().alias("_gid"),
    )
    return g.groupBy(*by).agg(
        _most_frequent("lead_source", 1).alias("top_source"),
        _most_frequent("policy_type", 2).alias("top_policy"),
        F.max(F.when(F.col("_gid") == 3, F.col("_avg"))).alias("_avg"),
    ).select(
        *by,
        "top_source",
        "top_policy",
        F.lit(FU_MIN).alias("fu_min"),
        F.lit(FU_MAX).alias("fu_max"),
        F.lit(AGE_MIN).alias("age_min"),
        F.lit(AGE_MAX).alias("age_max"),
        r(F.col("_avg"), 0).alias("avg_won_premium"),
    )


def winner_traits(column: Callable[[str], F.Column] = F.col) -> list[F.Column]:
    """Whether a lead shares each of the five traits of the winner profile; ``column`` finds the values of both."""
    tests = [
        column("lead_source") == column("top_source"),
        column("policy_type") == column("top_policy"),
        column("follow_up_count").between(column("fu_min"), column("fu_max")),
        column("age").between(column("age_min"), column("age_max")),
        column("premium_amount") >= column("avg_won_premium"),
    ]
    return [holds(t) for t in tests]


def match_score(traits: list[F.Column]) -> F.Column:
    return sum((t.cast("int") for t in traits[1:]), traits[0].cast("int"))


def score_against(leads: DataFrame, profile: DataFrame) -> DataFrame:
    """Five 0/1 trait tests against the one-row profile, their sum and a Y/N string."""
    joined = leads.crossJoin(F.broadcast(profile))
    passed = winner_traits()
    criteria = F.concat(*[F.when(p, "Y").otherwise("N") for p in passed])
    return joined.select(
        *[c for c in leads.columns],
        match_score(passed).alias("score"),
        criteria.alias("criteria"),
    )


def active_lead_scores(clean: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """Open leads scored 0-5 against the winner profile."""
    profile = winner_profile(clean) if profile is None else profile
    open_leads = clean.where(is_open()).select(*SCORE_COLUMNS)
    scored = score_against(open_leads, profile)
    return scored.withColumn("premium_amount", F.col("premium_amount").cast("double"))


def tier_of(score: str = "score") -> F.Column:
    s = F.col(score)
    out = F.lit(5)
    for sc, tier in reversed(TIERS):
        out = F.when(s == sc, F.lit(tier)).otherwise(out)
    return out


def priority_order() -> list[F.Column]:
    """Work-list order: score, premium (both highest first), then lead id, name and agent.

    The remaining columns break the last ties, so the list is the same on
    every run; only rows equal in every column can trade places.
    """
    return [
        F.col("score").desc(),
        F.col("premium_amount").desc(),
        F.col("lead_id").asc(),
        F.col("last_name").asc_nulls_first(),
        F.col("agent_name").asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in TIE_BREAK],
    ]


# Columns that order open leads equal in score, premium, id, name and agent.
TIE_BREAK = ("lead_status", "follow_up_count", "city", "lead_source", "policy_type", "age")


def lead_priority(scores: DataFrame) -> DataFrame:
    """Scored open leads with a tier and their 1-based place in the work list."""
    tiered = scores.withColumn("tier", tier_of())
    return with_positions(tiered, priority_order())


def top_open_leads_per_agent(scores: DataFrame, k: int = 20) -> DataFrame:
    """Each agent's ``k`` best scored open leads in work-list order (limited before the shuffle)."""
    w = Window.partitionBy("agent_name").orderBy(*priority_order())
    return (
        scores.where(F.col("agent_name").isNotNull())
        .withColumn("tier", tier_of())
        .withColumn("rank_in_agent", F.row_number().over(w))
        .where(F.col("rank_in_agent") <= k)
        .select("agent_name", "rank_in_agent", "lead_id", "tier", "score", "premium_amount")
    )


def top_agents(scorecard: DataFrame, n: int = 3) -> list[str]:
    """Names of the ``n`` non-null agents first by revenue rank, then by name."""
    rows = (
        scorecard.where(F.col("agent_name").isNotNull())
        .orderBy(F.col("revenue_rank").asc(), F.col("agent_name").asc())
        .select("agent_name")
        .limit(n)
        .collect()
    )
    return [row["agent_name"] for row in rows]


def lead_assignment(priority: DataFrame, agents: list[str]) -> DataFrame:
    """Tier 1-2 leads to ``agents`` in turn by position, tier 5 to NURTURE.

    Tier 1-2 leads hold the first positions of the work list (it is ordered
    by score first), so position - 1 is their turn number.
    """
    tier = F.col("tier")
    if agents:
        turn = F.pmod(F.col("position") - F.lit(1), F.lit(len(agents))) + F.lit(1)
        pick = F.element_at(F.array(*[F.lit(a) for a in agents]), turn.cast("int"))
    else:
        pick = F.lit(None).cast("string")
    assigned = F.when(tier <= 2, pick).when(tier == 5, F.lit("NURTURE")).otherwise(F.col("agent_name"))
    return priority.select("lead_id", "position", "tier", assigned.alias("assigned_to"))


def overdue_open_leads(clean: DataFrame, max_follow_ups: int = 8) -> DataFrame:
    return clean.where(is_open() & (F.col("follow_up_count") > max_follow_ups)).select(
        "lead_id",
        "agent_name",
        "lead_status",
        "follow_up_count",
        F.col("premium_amount").cast("double").alias("premium_amount"),
    )


def heavy_followup_share(clean: DataFrame, warn_pct: float = 15.0) -> DataFrame:
    g = clean.agg(
        F.count(F.lit(1)).alias("leads"), F.count_if(followup_band() == "9+").alias("heavy")
    )
    share = pct(F.col("heavy"), F.col("leads"))
    return g.select("leads", "heavy", share.alias("share_pct"), (share >= warn_pct).alias("warn"))


CORRIDOR_COLUMNS = ("policy_type", "lead_source", "leads", "conversion_rate", "revenue")


def golden_corridors(matrix: DataFrame) -> DataFrame:
    return matrix.where((F.col("source_rank") == 1) & (F.col("policy_rank") == 1)).select(*CORRIDOR_COLUMNS)


def corridors_to_copy(matrix: DataFrame, min_rate: float = 35.0) -> DataFrame:
    return matrix.where((F.col("policy_rank") == 1) & (F.col("conversion_rate") > min_rate)).select(
        *CORRIDOR_COLUMNS
    )


def upsell_gaps(segments: DataFrame) -> DataFrame:
    """Segments whose top-revenue policy differs from their most sold policy."""
    p = F.col("policy_type")

    def best(measure: str) -> F.Column:
        return F.min_by(p, F.struct((-F.col(measure)).alias("a"), p.isNull().alias("b"), p.alias("c")))

    g = segments.groupBy("segment").agg(
        best("revenue").alias("revenue_policy"), best("won").alias("most_sold_policy")
    )
    return g.where(~F.col("revenue_policy").eqNullSafe(F.col("most_sold_policy")))


def recontact_list(clean: DataFrame, policy: str = "Individual Health", age_min: int = 35, age_max: int = 44) -> DataFrame:
    return clean.where(
        is_won() & holds(F.col("policy_type") == policy) & F.col("age").between(age_min, age_max)
    ).select(
        "lead_id",
        "last_name",
        "agent_name",
        "city",
        "age",
        F.col("premium_amount").cast("double").alias("premium_amount"),
    )


def score_backtest(clean: DataFrame, cutoff: str = "2025-01-01") -> DataFrame:
    """Conversion per tier of closed leads from ``cutoff`` on, profiled on earlier leads."""
    cut = F.to_date(F.lit(cutoff))
    profile = winner_profile(clean.where(F.col("lead_date") < cut))
    closed = clean.where((F.col("lead_date") >= cut) & (is_won() | is_lost())).select(*SCORE_COLUMNS)
    scored = score_against(closed, profile).withColumn("tier", tier_of())
    return scored.groupBy("tier").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(is_won()).alias("won"),
    ).withColumn("conversion_rate", pct(F.col("won"), F.col("leads")))


def agent_tags_monthly(clean: DataFrame) -> DataFrame:
    """Scorecard tag per intake month and agent, with the agent's previous tag."""
    monthly = clean.where(F.col("lead_date").isNotNull()).withColumn(
        "month", F.date_format("lead_date", "yyyy-MM")
    )
    card = agent_scorecard(monthly, by=("month",))
    prev = F.lag("tag").over(Window.partitionBy("agent_name").orderBy("month"))
    return card.select(
        "month", "agent_name", "conversion_rate", "avg_won_premium", "tag", prev.alias("previous_tag")
    ).withColumn("changed", holds(F.col("tag") != F.col("previous_tag")))


def negotiation_premium_alerts(clean: DataFrame, threshold: float = 2_000_000.0) -> DataFrame:
    g = (
        clean.where(holds(F.col("lead_status") == NEGOTIATION) & F.col("lead_date").isNotNull())
        .groupBy(F.date_format("lead_date", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("leads"), F.sum("premium_amount").cast("double").alias("premium"))
    )
    return g.where(F.col("premium") > threshold)


def followup_stop_bands(bands: DataFrame, threshold: float) -> DataFrame:
    return bands.where(
        F.col("revenue_per_touch").isNotNull() & (F.col("revenue_per_touch") < threshold)
    ).select("band", "revenue_per_touch", "conversion_rate")


def premium_outliers(clean: DataFrame, k: float = 1.5) -> DataFrame:
    """Leads whose premium lies outside the interquartile fences (exact quartiles)."""
    q = linear_quantiles(clean, ["premium_amount"], [0.25, 0.75])["premium_amount"]
    q1, q3 = q[0.25], q[0.75]
    if q1 is None:
        low = high = None
    else:
        low, high = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
    prem = F.col("premium_amount").cast("double")
    lo, hi = F.lit(low).cast("double"), F.lit(high).cast("double")
    side = F.when(prem < lo, "LOW").when(prem > hi, "HIGH")
    return clean.select(
        "lead_id", "policy_type", prem.alias("premium_amount"), side.alias("side"), lo.alias("low"), hi.alias("high")
    ).where(F.col("side").isNotNull())


# ------------------------------------------------ DuckDB statements (checks)
# Each runs over a view ``crm_leads`` and states what its query returns.
def profile_sql(source: str) -> str:
    return f"""
, won AS (SELECT * FROM {source} WHERE lead_status = 'Closed Won'),
profile AS (SELECT
  (SELECT lead_source FROM won GROUP BY 1 ORDER BY (lead_source IS NULL), COUNT(*) DESC, lead_source LIMIT 1) AS top_source,
  (SELECT policy_type FROM won GROUP BY 1 ORDER BY (policy_type IS NULL), COUNT(*) DESC, policy_type LIMIT 1) AS top_policy,
  3 AS fu_min, 6 AS fu_max, 35 AS age_min, 44 AS age_max,
  {sql_round('(SELECT AVG(premium_amount) FROM won)', 0)} AS avg_won_premium)
"""


_TESTS_SQL = (
    "COALESCE(l.lead_source = p.top_source, false)",
    "COALESCE(l.policy_type = p.top_policy, false)",
    "COALESCE(l.follow_up_count BETWEEN p.fu_min AND p.fu_max, false)",
    "COALESCE(l.age BETWEEN p.age_min AND p.age_max, false)",
    "COALESCE(l.premium_amount >= p.avg_won_premium, false)",
)
SCORE_SQL = " + ".join(f"CAST({t} AS INTEGER)" for t in _TESTS_SQL)
_CRITERIA_SQL = "concat(" + ", ".join(f"CASE WHEN {t} THEN 'Y' ELSE 'N' END" for t in _TESTS_SQL) + ")"
_LEAD_COLS_SQL = (
    "l.lead_id, l.last_name, l.agent_name, l.city, l.lead_source, l.policy_type, l.age, "
    "CAST(l.premium_amount AS DOUBLE) AS premium_amount, l.follow_up_count, l.lead_status"
)
OPEN_SQL = "l.lead_status IS NOT NULL AND l.lead_status NOT IN ('Closed Won', 'Closed Lost')"
TIER_SQL = "CASE score WHEN 5 THEN 1 WHEN 4 THEN 2 WHEN 3 THEN 3 WHEN 2 THEN 4 ELSE 5 END"

WINNER_PROFILE_SQL = CLEAN_LEADS_CTE + profile_sql("clean_leads") + "SELECT * FROM profile"

_SCORES_BODY = profile_sql("clean_leads") + f"""
, scores AS (SELECT {_LEAD_COLS_SQL}, {SCORE_SQL} AS score, {_CRITERIA_SQL} AS criteria
  FROM clean_leads l CROSS JOIN profile p WHERE {OPEN_SQL}),
priority AS (SELECT *, {TIER_SQL} AS tier,
  ROW_NUMBER() OVER (ORDER BY score DESC, premium_amount DESC NULLS LAST, lead_id ASC NULLS FIRST,
                     last_name ASC NULLS FIRST, agent_name ASC NULLS FIRST, lead_status ASC NULLS FIRST,
                     follow_up_count ASC NULLS FIRST, city ASC NULLS FIRST, lead_source ASC NULLS FIRST,
                     policy_type ASC NULLS FIRST, age ASC NULLS FIRST) AS position
  FROM scores)
"""
ACTIVE_LEAD_SCORES_SQL = CLEAN_LEADS_CTE + _SCORES_BODY + "SELECT * FROM scores"
LEAD_PRIORITY_SQL = CLEAN_LEADS_CTE + _SCORES_BODY + "SELECT * FROM priority"
TOP_OPEN_LEADS_PER_AGENT_SQL = CLEAN_LEADS_CTE + _SCORES_BODY + """
SELECT agent_name, CAST(rank_in_agent AS INTEGER) AS rank_in_agent, lead_id, tier, score, premium_amount FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY agent_name ORDER BY position) AS rank_in_agent
  FROM priority WHERE agent_name IS NOT NULL) t
WHERE rank_in_agent <= 20
"""

OVERDUE_OPEN_LEADS_SQL = CLEAN_LEADS_CTE + f"""
SELECT lead_id, agent_name, lead_status, follow_up_count, CAST(premium_amount AS DOUBLE) AS premium_amount
FROM clean_leads l WHERE {OPEN_SQL} AND follow_up_count > 8
"""

HEAVY_FOLLOWUP_SHARE_SQL = CLEAN_LEADS_CTE + f"""
, g AS (SELECT COUNT(*) AS leads,
          COUNT(*) FILTER (WHERE NOT COALESCE(follow_up_count BETWEEN 0 AND 8, false)) AS heavy FROM clean_leads)
SELECT leads, heavy, {sql_rate('heavy', 'leads')} AS share_pct, {sql_rate('heavy', 'leads')} >= 15 AS warn FROM g
"""

GOLDEN_CORRIDORS_SQL = CLEAN_LEADS_CTE + POLICY_SOURCE_MATRIX_BODY + """
SELECT policy_type, lead_source, leads, conversion_rate, revenue FROM matrix WHERE source_rank = 1 AND policy_rank = 1
"""
CORRIDORS_TO_COPY_SQL = CLEAN_LEADS_CTE + POLICY_SOURCE_MATRIX_BODY + """
SELECT policy_type, lead_source, leads, conversion_rate, revenue FROM matrix WHERE policy_rank = 1 AND conversion_rate > 35
"""
UPSELL_GAPS_SQL = CLEAN_LEADS_CTE + POLICY_AGE_SEGMENTS_BODY + """
, best AS (SELECT segment,
    (SELECT policy_type FROM segments s2 WHERE s2.segment = s1.segment
       ORDER BY revenue DESC, policy_type IS NULL, policy_type LIMIT 1) AS revenue_policy,
    (SELECT policy_type FROM segments s2 WHERE s2.segment = s1.segment
       ORDER BY won DESC, policy_type IS NULL, policy_type LIMIT 1) AS most_sold_policy
  FROM (SELECT DISTINCT segment FROM segments) s1)
SELECT * FROM best WHERE revenue_policy IS DISTINCT FROM most_sold_policy
"""

RECONTACT_LIST_SQL = CLEAN_LEADS_CTE + """
SELECT lead_id, last_name, agent_name, city, age, CAST(premium_amount AS DOUBLE) AS premium_amount
FROM clean_leads WHERE lead_status = 'Closed Won' AND policy_type = 'Individual Health' AND age BETWEEN 35 AND 44
"""

SCORE_BACKTEST_SQL = CLEAN_LEADS_CTE + """
, early AS (SELECT * FROM clean_leads WHERE lead_date < DATE '2025-01-01')""" + profile_sql("early") + f"""
, scored AS (SELECT l.lead_status, {SCORE_SQL} AS score
  FROM clean_leads l CROSS JOIN profile p
  WHERE l.lead_date >= DATE '2025-01-01' AND l.lead_status IN ('Closed Won', 'Closed Lost'))
SELECT {TIER_SQL} AS tier, COUNT(*) AS leads, COUNT(*) FILTER (WHERE lead_status = 'Closed Won') AS won,
  {sql_rate("COUNT(*) FILTER (WHERE lead_status = 'Closed Won')", 'COUNT(*)')} AS conversion_rate
FROM scored GROUP BY 1
"""

NEGOTIATION_PREMIUM_ALERTS_SQL = CLEAN_LEADS_CTE + """
SELECT strftime(lead_date, '%Y-%m') AS month, COUNT(*) AS leads, CAST(SUM(premium_amount) AS DOUBLE) AS premium
FROM clean_leads WHERE lead_status = 'Negotiation' AND lead_date IS NOT NULL
GROUP BY 1 HAVING SUM(premium_amount) > 2000000
"""

FOLLOWUP_STOP_BANDS_SQL = CLEAN_LEADS_CTE + FOLLOWUP_BANDS_BODY + """
SELECT band, revenue_per_touch, conversion_rate FROM bands WHERE revenue_per_touch < 10000
"""

PREMIUM_OUTLIERS_SQL = CLEAN_LEADS_CTE + """
, q AS (SELECT quantile_cont(CAST(premium_amount AS DOUBLE), 0.25) AS q1,
               quantile_cont(CAST(premium_amount AS DOUBLE), 0.75) AS q3 FROM clean_leads),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM q)
SELECT lead_id, policy_type, CAST(premium_amount AS DOUBLE) AS premium_amount,
  CASE WHEN premium_amount < low THEN 'LOW' ELSE 'HIGH' END AS side, low, high
FROM clean_leads CROSS JOIN f WHERE premium_amount < low OR premium_amount > high
"""

AGENT_TAGS_MONTHLY_SQL = CLEAN_LEADS_CTE + """
, src AS (SELECT *, strftime(lead_date, '%Y-%m') AS month FROM clean_leads WHERE lead_date IS NOT NULL)""" + scorecard_sql("month") + """
SELECT month, agent_name, conversion_rate, avg_won_premium, tag,
  LAG(tag) OVER (PARTITION BY agent_name ORDER BY month) AS previous_tag,
  COALESCE(tag <> LAG(tag) OVER (PARTITION BY agent_name ORDER BY month), false) AS changed
FROM card
"""

LEAD_ASSIGNMENT_SQL = CLEAN_LEADS_CTE + ", src AS (SELECT * FROM clean_leads)" + scorecard_sql() + _SCORES_BODY + """
, top AS (SELECT list(agent_name ORDER BY revenue_rank, agent_name) AS agents FROM (
    SELECT agent_name, revenue_rank FROM card WHERE agent_name IS NOT NULL
    ORDER BY revenue_rank, agent_name LIMIT 3) t)
SELECT p.lead_id, p.position, p.tier,
  CASE WHEN p.tier <= 2 THEN t.agents[CAST(((p.position - 1) % len(t.agents)) + 1 AS INTEGER)]
       WHEN p.tier = 5 THEN 'NURTURE' ELSE p.agent_name END AS assigned_to
FROM priority p CROSS JOIN top t
"""
