"""The ten management reports over the cleaned leads.

Every report is one grouped aggregate over the lead rows followed by
windows over the *aggregated* rows only (one row per stage, source, agent,
city, band, cell or month). Those windows are small by construction; no
window ever runs directly over lead rows. Rounding happens exactly where
the report's definition rounds, because later steps read rounded values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.operators.cleaning import CLEAN_LEADS_CTE, sql_rate, sql_round
from leadflow.functions.measures import (
    avg_if,
    count_if,
    exact_avg,
    is_lost,
    is_open,
    is_won,
    max_if,
    mean_of_rounded,
    pct,
    r,
    rate_change,
    safe_div,
    sum_if,
)

def everything() -> Window:
    """A window over all rows of a (small, aggregated) frame."""
    return Window.partitionBy()


def holds(cond: F.Column) -> F.Column:
    """A condition that counts as false when it is null."""
    return F.coalesce(cond, F.lit(False))


def _won_measures() -> list[F.Column]:
    won = count_if(is_won())
    leads = F.count(F.lit(1))
    return [
        leads.alias("leads"),
        won.alias("won"),
        sum_if(is_won(), "premium_amount").alias("_rev"),
        avg_if(is_won(), "premium_amount").alias("_avg_won"),
    ]


# ---------------------------------------------------------------- stage risk
def stage_premium_risk(clean: DataFrame) -> DataFrame:
    """Premium held per stage, its share, a quality index and a risk flag."""
    g = clean.groupBy("lead_status").agg(
        F.count(F.lit(1)).alias("total_leads"),
        F.sum("premium_amount").alias("_sum"),
        F.avg("premium_amount").alias("_avg"),
    )
    share = safe_div(F.col("_sum") * F.lit(100), F.sum("_sum").over(everything()))
    index = safe_div(F.col("_avg") * F.lit(100), F.avg("_avg").over(everything()))
    out = g.select(
        "lead_status",
        "total_leads",
        r(F.col("_sum"), 0).alias("total_premium"),
        r(F.col("_avg"), 0).alias("avg_premium"),
        share.alias("_share"),
        index.alias("_index"),
    )
    return out.select(
        "lead_status",
        "total_leads",
        "total_premium",
        "avg_premium",
        r(F.col("_share"), 2).alias("share_pct"),
        r(F.col("_index"), 1).alias("deal_quality_index"),
        F.when(F.col("_share") >= 20, "HIGH").when(F.col("_share") >= 10, "MEDIUM").otherwise("LOW").alias("risk_flag"),
    )


# ------------------------------------------------------------ source quality
def source_quality(clean: DataFrame) -> DataFrame:
    g = clean.groupBy("lead_source").agg(
        *_won_measures(),
        exact_avg("follow_up_count").alias("_avg_fu"),
        F.sum("follow_up_count").alias("_touches"),
    )
    return g.select(
        "lead_source",
        F.col("leads").alias("total_leads"),
        F.col("won").alias("conversions"),
        r(pct(F.col("won"), F.col("leads")), 1).alias("conversion_rate"),
        r(F.col("_rev"), 0).alias("realised_revenue"),
        r(F.col("_avg_won"), 0).alias("avg_won_premium"),
        r(F.col("_avg_fu"), 1).alias("avg_follow_ups"),
        r(safe_div(F.col("_rev"), F.col("leads")), 0).alias("revenue_per_lead"),
        r(safe_div(F.col("_rev"), F.col("_touches")), 0).alias("revenue_per_touch"),
        F.dense_rank().over(Window.orderBy(F.col("_rev").desc())).alias("revenue_rank"),
    )


# ----------------------------------------------------------- agent scorecard
TAG_ELITE, TAG_VOLUME, TAG_QUALITY, TAG_CRITICAL, TAG_AVERAGE = (
    "ELITE",
    "VOLUME",
    "QUALITY",
    "CRITICAL",
    "AVERAGE",
)


def agent_tag(rate: F.Column, premium: F.Column, team_premium: F.Column, ratio: F.Column) -> F.Column:
    """Profile tag, first rule that holds; a null comparison never holds."""
    t = holds
    return (
        F.when(t((rate >= 35) & (premium >= team_premium)), TAG_ELITE)
        .when(t((rate >= 30) & (premium < team_premium)), TAG_VOLUME)
        .when(t((rate < 25) & (premium >= team_premium)), TAG_QUALITY)
        .when(t((rate < 20) & (ratio < 1)), TAG_CRITICAL)
        .otherwise(TAG_AVERAGE)
    )


def agent_scorecard(clean: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Agent KPIs with ranks, team benchmarks and a tag.

    ``by`` adds grouping keys (for example an intake month); ranks and team
    means are then taken within each value of those keys.
    """
    keys = [*by, "agent_name"]
    g = clean.groupBy(*keys).agg(
        *_won_measures(),
        count_if(is_lost()).alias("lost"),
        exact_avg("follow_up_count").alias("_avg_fu"),
        F.avg(F.when(is_won(), F.col("follow_up_count").cast("decimal(20,0)"))).alias("_avg_won_fu"),
        F.sum("follow_up_count").alias("_touches"),
    )
    layer = g.select(
        *keys,
        "leads",
        "won",
        "lost",
        r(F.col("_rev"), 0).alias("revenue"),
        r(F.col("_avg_won"), 0).alias("avg_won_premium"),
        r(F.col("_avg_fu"), 1).alias("avg_follow_ups"),
        r(F.col("_avg_won_fu"), 1).alias("avg_won_follow_ups"),
        r(pct(F.col("won"), F.col("leads")), 1).alias("conversion_rate"),
        F.when(
            F.col("agent_name").isNotNull(), r(safe_div(F.col("_rev"), F.col("_touches")), 0)
        ).alias("revenue_per_touch"),
        r(safe_div(F.col("won").cast("decimal(20,0)"), F.col("lost")), 2).alias("win_loss_ratio"),
    ).withColumn("revenue_per_lead", r(safe_div(F.col("revenue"), F.col("leads")), 0))
    part = Window.partitionBy(*by) if by else everything()
    ranked = layer.select(
        "*",
        F.dense_rank().over(part.orderBy(F.col("revenue").desc())).alias("revenue_rank"),
        F.dense_rank().over(part.orderBy(F.col("conversion_rate").desc())).alias("conversion_rank"),
        F.dense_rank().over(part.orderBy(F.col("avg_won_premium").desc_nulls_last())).alias("quality_rank"),
        F.dense_rank().over(part.orderBy(F.col("avg_won_follow_ups").asc_nulls_first())).alias("efficiency_rank"),
        r(mean_of_rounded(F.col("conversion_rate")).over(part), 1).alias("team_rate"),
        r(F.avg("avg_won_premium").over(part), 0).alias("team_premium"),
    )
    return ranked.select(
        *keys,
        "leads",
        "won",
        "lost",
        "revenue",
        "avg_won_premium",
        "avg_follow_ups",
        "avg_won_follow_ups",
        "conversion_rate",
        "revenue_per_lead",
        "revenue_per_touch",
        "win_loss_ratio",
        "revenue_rank",
        "conversion_rank",
        "quality_rank",
        "efficiency_rank",
        "team_rate",
        "team_premium",
        r(F.col("conversion_rate") - F.col("team_rate"), 1).alias("gap"),
        agent_tag(
            F.col("conversion_rate"), F.col("avg_won_premium"), F.col("team_premium"), F.col("win_loss_ratio")
        ).alias("tag"),
    )


# ---------------------------------------------------------- city penetration
def city_penetration(clean: DataFrame) -> DataFrame:
    g = clean.groupBy("city").agg(
        *_won_measures(),
        F.avg("premium_amount").alias("_avg"),
        F.sum("premium_amount").alias("_potential"),
        F.countDistinct("agent_name").alias("agents"),
    )
    base = g.select(
        "city",
        "leads",
        "won",
        r(pct(F.col("won"), F.col("leads")), 1).alias("conversion_rate"),
        r(F.col("_avg"), 0).alias("avg_premium"),
        r(F.col("_avg_won"), 0).alias("avg_won_premium"),
        r(F.col("_rev"), 0).alias("realised"),
        r(F.col("_potential"), 0).alias("potential"),
        "agents",
    )
    withn = base.select(
        "*",
        r(safe_div(F.col("realised") * F.lit(100), F.col("potential")), 1).alias("penetration"),
        (F.col("potential") - F.col("realised")).alias("gap"),
        r(mean_of_rounded(F.col("conversion_rate")).over(everything()), 1).alias("national_rate"),
        r(F.avg("avg_premium").over(everything()), 0).alias("national_premium"),
    )
    rate_hi = F.col("conversion_rate") >= F.col("national_rate")
    prem_hi = F.col("avg_premium") >= F.col("national_premium")
    rate_lo = F.col("conversion_rate") < F.col("national_rate")
    prem_lo = F.col("avg_premium") < F.col("national_premium")
    t = holds
    market = (
        F.when(t(rate_hi & prem_hi), "STAR")
        .when(t(rate_hi & prem_lo), "VOLUME")
        .when(t(rate_lo & prem_hi), "OPPORTUNITY")
        .otherwise("CHALLENGED")
    )
    return withn.withColumn("market", market)


# ------------------------------------------------------------ follow-up bands
def followup_band(fu: str = "follow_up_count") -> F.Column:
    """'0', '1-2', '3-4', '5-6', '7-8', else '9+' (which also takes negatives and null)."""
    c = F.col(fu)
    return (
        F.when(c == 0, "0")
        .when(c.between(1, 2), "1-2")
        .when(c.between(3, 4), "3-4")
        .when(c.between(5, 6), "5-6")
        .when(c.between(7, 8), "7-8")
        .otherwise("9+")
    )


def opportunity_city_agents(clean: DataFrame, min_leads: int = 5) -> DataFrame:
    """Agents with ``min_leads`` leads or more in an opportunity-market city: their conversion there and in all other cities.

    Leads are counted once, by city and agent; an agent's other cities are the total less the city.
    """
    pairs = (
        clean.where(F.col("agent_name").isNotNull())
        .groupBy("city", "agent_name")
        .agg(F.count(F.lit(1)).alias("leads"), count_if(is_won()).alias("won"))
    )
    own = Window.partitionBy("agent_name")
    other_leads, other_won = (F.sum(c).over(own) - F.col(c) for c in ("leads", "won"))
    rated = pairs.withColumns({"conversion_rate": pct(F.col("won"), F.col("leads")), "elsewhere_rate": pct(other_won, other_leads)})
    cities = city_penetration(clean).where(F.col("market") == "OPPORTUNITY").select("city")
    rank = F.dense_rank().over(Window.partitionBy("city").orderBy(F.col("conversion_rate").desc()))
    return rated.where(F.col("leads") >= min_leads).join(cities, "city", "left_semi").withColumn("rank_in_city", rank)


def followup_bands(clean: DataFrame) -> DataFrame:
    g = clean.withColumn("band", followup_band()).groupBy("band").agg(
        F.min("follow_up_count").alias("min_touches"),
        F.max("follow_up_count").alias("max_touches"),
        *_won_measures(),
        count_if(is_lost()).alias("_lost"),
        F.sum("follow_up_count").alias("_touches"),
    )
    return g.select(
        "band",
        "min_touches",
        "max_touches",
        "leads",
        "won",
        r(pct(F.col("won"), F.col("leads")), 1).alias("conversion_rate"),
        r(F.col("_avg_won"), 0).alias("avg_won_premium"),
        r(F.col("_rev"), 0).alias("revenue"),
        r(safe_div(F.col("_rev"), F.col("_touches")), 0).alias("revenue_per_touch"),
        r(pct(F.col("_lost"), F.col("leads")), 1).alias("loss_rate"),
    )


# ------------------------------------------------------- policy x source cells
def policy_source_matrix(clean: DataFrame, min_leads: int = 5) -> DataFrame:
    """Cells of policy x source with at least ``min_leads`` rows, ranked both ways."""
    g = (
        clean.groupBy("policy_type", "lead_source")
        .agg(*_won_measures())
        .where(F.col("leads") >= min_leads)
        .withColumn("_rate", pct(F.col("won"), F.col("leads")))
    )
    return g.select(
        "policy_type",
        "lead_source",
        "leads",
        "won",
        r(F.col("_rate"), 1).alias("conversion_rate"),
        r(F.col("_avg_won"), 0).alias("avg_won_premium"),
        r(F.col("_rev"), 0).alias("revenue"),
        F.dense_rank().over(Window.partitionBy("policy_type").orderBy(F.col("_rate").desc())).alias("source_rank"),
        F.dense_rank().over(Window.partitionBy("lead_source").orderBy(F.col("_rev").desc())).alias("policy_rank"),
    )


# ------------------------------------------------------------ monthly cohorts
def monthly_cohorts(clean: DataFrame) -> DataFrame:
    g = clean.groupBy(F.date_format("lead_date", "yyyy-MM").alias("cohort")).agg(
        *_won_measures(),
        count_if(is_lost()).alias("lost"),
        count_if(is_open()).alias("open"),
        F.sum("premium_amount").alias("_premium"),
    )
    order = Window.orderBy(F.col("cohort").asc_nulls_first())
    rate = pct(F.col("won"), F.col("leads"))
    return g.select(
        "cohort",
        "leads",
        "won",
        "lost",
        "open",
        r(rate, 1).alias("conversion_rate"),
        r(F.col("_rev"), 0).alias("revenue"),
        r(F.col("_avg_won"), 0).alias("avg_won_premium"),
        r(safe_div(F.col("_rev") * F.lit(100), F.col("_premium")), 1).alias("penetration"),
        F.sum("_rev").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("double").alias("running_revenue"),
        rate_change(F.col("won"), F.col("leads"), F.lag("won").over(order), F.lag("leads").over(order)).alias("change"),
    )


# ------------------------------------------------------ source x intake month
def source_monthly_trend(clean: DataFrame) -> DataFrame:
    """Per lead source and intake month: volume, conversion and its change.

    ``change`` is the conversion rate against the same source's previous
    present month (gaps are not filled); ``source_share`` is the source's
    share of that month's leads. A null lead date forms its own month,
    first in order. Both windows run over the (source, month) rows only.
    """
    g = clean.groupBy("lead_source", F.date_format("lead_date", "yyyy-MM").alias("cohort")).agg(*_won_measures())
    by_source = Window.partitionBy("lead_source").orderBy(F.col("cohort").asc_nulls_first())
    rate = pct(F.col("won"), F.col("leads"))
    month_leads = F.sum("leads").over(Window.partitionBy("cohort"))
    return g.select(
        "lead_source",
        "cohort",
        "leads",
        "won",
        r(rate, 1).alias("conversion_rate"),
        r(F.col("_rev"), 0).alias("revenue"),
        r(pct(F.col("leads"), month_leads), 1).alias("source_share"),
        rate_change(F.col("won"), F.col("leads"), F.lag("won").over(by_source), F.lag("leads").over(by_source)).alias("change"),
    )


# ------------------------------------------------------ age segment x policy
def age_segment(age: str = "age") -> F.Column:
    a = F.col(age)
    return (
        F.when(a < 25, "Under 25")
        .when(a.between(25, 34), "25-34")
        .when(a.between(35, 44), "35-44")
        .when(a.between(45, 54), "45-54")
        .when(a >= 55, "55+")
        .otherwise("not captured")
    )


def policy_age_segments(clean: DataFrame, min_leads: int = 5) -> DataFrame:
    g = (
        clean.where(F.col("age").isNotNull())
        .withColumn("segment", age_segment())
        .groupBy("segment", "policy_type")
        .agg(*_won_measures(), max_if(is_won(), "premium_amount").alias("_max_won"))
        .where(F.col("leads") >= min_leads)
    )
    return g.select(
        "segment",
        "policy_type",
        "leads",
        "won",
        r(pct(F.col("won"), F.col("leads")), 1).alias("conversion_rate"),
        r(F.col("_avg_won"), 0).alias("avg_won_premium"),
        r(F.col("_max_won"), 0).alias("max_won_premium"),
        r(F.col("_rev"), 0).alias("revenue"),
        F.dense_rank().over(Window.partitionBy("segment").orderBy(F.col("_rev").desc())).alias("revenue_rank"),
    )


# -------------------------------------------------------------------- losses
def _lost_rows(clean: DataFrame) -> DataFrame:
    return clean.where(is_lost())


def loss_by_agent(clean: DataFrame) -> DataFrame:
    g = _lost_rows(clean).groupBy("agent_name").agg(
        F.count(F.lit(1)).alias("lost_leads"),
        F.sum("premium_amount").alias("_sum"),
        F.avg("premium_amount").alias("_avg"),
        exact_avg("follow_up_count").alias("_avg_fu"),
    )
    rounded = r(F.col("_sum"), 0)
    share_raw = safe_div(F.col("_sum") * F.lit(100), F.sum("_sum").over(everything()))
    out = g.select(
        "agent_name",
        "lost_leads",
        rounded.alias("lost_premium"),
        r(F.col("_avg"), 0).alias("avg_lost_premium"),
        r(F.col("_avg_fu"), 1).alias("avg_follow_ups"),
        F.dense_rank().over(Window.orderBy(F.col("_sum").desc())).alias("loss_rank"),
        share_raw.alias("_share_raw"),
    )
    out = out.withColumn(
        "share_pct", r(safe_div(F.col("lost_premium") * F.lit(100), F.sum("lost_premium").over(everything())), 1)
    )
    severity = (
        F.when(F.col("_share_raw") >= 20, "CRITICAL").when(F.col("_share_raw") >= 12, "SIGNIFICANT").otherwise("NORMAL")
    )
    return out.select(
        "agent_name",
        "lost_leads",
        "lost_premium",
        "avg_lost_premium",
        "avg_follow_ups",
        "loss_rank",
        "share_pct",
        severity.alias("severity"),
    )


def loss_by_source(clean: DataFrame) -> DataFrame:
    return _lost_rows(clean).groupBy("lead_source").agg(
        F.count(F.lit(1)).alias("lost_leads"),
        r(F.sum("premium_amount"), 0).alias("lost_premium"),
        F.sum("follow_up_count").cast("bigint").alias("touches"),
    )


def loss_by_policy(clean: DataFrame) -> DataFrame:
    return _lost_rows(clean).groupBy("policy_type").agg(
        F.count(F.lit(1)).alias("lost_leads"),
        r(F.sum("premium_amount"), 0).alias("lost_premium"),
        r(F.avg("premium_amount"), 0).alias("avg_lost_premium"),
    )


def loss_by_agent_policy(clean: DataFrame) -> DataFrame:
    g = _lost_rows(clean).groupBy("agent_name", "policy_type").agg(
        F.count(F.lit(1)).alias("lost_leads"), F.sum("premium_amount").alias("_sum")
    )
    agent_total = F.sum("_sum").over(Window.partitionBy("agent_name"))
    return g.select(
        "agent_name",
        "policy_type",
        "lost_leads",
        F.col("_sum").cast("double").alias("lost_premium"),
        safe_div(F.col("_sum") * F.lit(100), agent_total).cast("double").alias("share_of_agent_pct"),
    )


# ------------------------------------------------ DuckDB statements (checks)
# Each runs over a view ``crm_leads`` and states what its report returns.
_W = "lead_status = 'Closed Won'"
_L = "lead_status = 'Closed Lost'"
_REV = f"SUM(CASE WHEN {_W} THEN premium_amount ELSE 0 END)"
_NW = f"COUNT(*) FILTER (WHERE {_W})"
_AVG_WON = f"AVG(CASE WHEN {_W} THEN premium_amount END)"

STAGE_PREMIUM_RISK_SQL = CLEAN_LEADS_CTE + f"""
, g AS (SELECT lead_status, COUNT(*) AS total_leads, SUM(premium_amount) AS s, AVG(premium_amount) AS a
        FROM clean_leads GROUP BY 1),
w AS (SELECT *, s * 100.0 / NULLIF(SUM(s) OVER (), 0) AS share, a * 100.0 / NULLIF(AVG(a) OVER (), 0) AS idx FROM g)
SELECT lead_status, total_leads, {sql_round('s', 0)} AS total_premium, {sql_round('a', 0)} AS avg_premium,
  {sql_round('share', 2)} AS share_pct, {sql_round('idx', 1)} AS deal_quality_index,
  CASE WHEN share >= 20 THEN 'HIGH' WHEN share >= 10 THEN 'MEDIUM' ELSE 'LOW' END AS risk_flag
FROM w
"""

SOURCE_QUALITY_SQL = CLEAN_LEADS_CTE + f"""
, g AS (SELECT lead_source, COUNT(*) AS n, {_NW} AS nw, {_REV} AS rev, {_AVG_WON} AS aw,
          AVG(follow_up_count) AS afu, SUM(follow_up_count) AS touches FROM clean_leads GROUP BY 1)
SELECT lead_source, n AS total_leads, nw AS conversions, {sql_round(sql_rate('nw', 'n'), 1)} AS conversion_rate,
  {sql_round('rev', 0)} AS realised_revenue, {sql_round('aw', 0)} AS avg_won_premium,
  {sql_round('afu', 1)} AS avg_follow_ups, {sql_round('rev / NULLIF(n, 0)', 0)} AS revenue_per_lead,
  {sql_round('rev / NULLIF(touches, 0)', 0)} AS revenue_per_touch,
  CAST(DENSE_RANK() OVER (ORDER BY rev DESC) AS INTEGER) AS revenue_rank
FROM g
"""


def scorecard_sql(by: str = "") -> str:
    part = f"PARTITION BY {by}" if by else ""
    keys = f"{by}, agent_name" if by else "agent_name"
    return f"""
, g AS (SELECT {keys}, COUNT(*) AS leads, {_NW} AS won, COUNT(*) FILTER (WHERE {_L}) AS lost,
          {_REV} AS rev, {_AVG_WON} AS aw, AVG(follow_up_count) AS afu,
          AVG(CASE WHEN {_W} THEN follow_up_count END) AS awfu, SUM(follow_up_count) AS touches
        FROM src GROUP BY ALL),
l2 AS (SELECT {keys}, leads, won, lost, {sql_round('rev', 0)} AS revenue, {sql_round('aw', 0)} AS avg_won_premium,
          {sql_round('afu', 1)} AS avg_follow_ups, {sql_round('awfu', 1)} AS avg_won_follow_ups,
          {sql_round(sql_rate('won', 'leads'), 1)} AS conversion_rate,
          CASE WHEN agent_name IS NOT NULL THEN {sql_round('rev / NULLIF(touches, 0)', 0)} END AS revenue_per_touch,
          {sql_round('won::DOUBLE / NULLIF(lost, 0)', 2)} AS win_loss_ratio
        FROM g),
l3 AS (SELECT *, {sql_round('revenue / NULLIF(leads, 0)', 0)} AS revenue_per_lead,
          CAST(DENSE_RANK() OVER ({part} ORDER BY revenue DESC) AS INTEGER) AS revenue_rank,
          CAST(DENSE_RANK() OVER ({part} ORDER BY conversion_rate DESC) AS INTEGER) AS conversion_rank,
          CAST(DENSE_RANK() OVER ({part} ORDER BY avg_won_premium DESC NULLS LAST) AS INTEGER) AS quality_rank,
          CAST(DENSE_RANK() OVER ({part} ORDER BY avg_won_follow_ups ASC NULLS FIRST) AS INTEGER) AS efficiency_rank,
          {sql_round(f'AVG(conversion_rate) OVER ({part})', 1)} AS team_rate,
          {sql_round(f'AVG(avg_won_premium) OVER ({part})', 0)} AS team_premium
        FROM l2),
card AS (SELECT {keys}, leads, won, lost, revenue, avg_won_premium, avg_follow_ups, avg_won_follow_ups,
    conversion_rate, revenue_per_lead, revenue_per_touch, win_loss_ratio, revenue_rank, conversion_rank,
    quality_rank, efficiency_rank, team_rate, team_premium,
    {sql_round('conversion_rate - team_rate', 1)} AS gap,
    CASE WHEN conversion_rate >= 35 AND avg_won_premium >= team_premium THEN 'ELITE'
         WHEN conversion_rate >= 30 AND avg_won_premium < team_premium THEN 'VOLUME'
         WHEN conversion_rate < 25 AND avg_won_premium >= team_premium THEN 'QUALITY'
         WHEN conversion_rate < 20 AND win_loss_ratio < 1 THEN 'CRITICAL'
         ELSE 'AVERAGE' END AS tag
  FROM l3)
"""


AGENT_SCORECARD_SQL = CLEAN_LEADS_CTE + ", src AS (SELECT * FROM clean_leads)" + scorecard_sql() + "SELECT * FROM card"

CITY_PENETRATION_BODY = f"""
, g AS (SELECT city, COUNT(*) AS leads, {_NW} AS won, {_REV} AS rev, {_AVG_WON} AS aw,
          AVG(premium_amount) AS ap, SUM(premium_amount) AS pot, COUNT(DISTINCT agent_name) AS agents
        FROM clean_leads GROUP BY 1),
b AS (SELECT city, leads, won, {sql_round(sql_rate('won', 'leads'), 1)} AS conversion_rate,
        {sql_round('ap', 0)} AS avg_premium, {sql_round('aw', 0)} AS avg_won_premium,
        {sql_round('rev', 0)} AS realised, {sql_round('pot', 0)} AS potential, agents FROM g),
c AS (SELECT *, {sql_round('realised * 100.0 / NULLIF(potential, 0)', 1)} AS penetration,
        potential - realised AS gap,
        {sql_round('AVG(conversion_rate) OVER ()', 1)} AS national_rate,
        {sql_round('AVG(avg_premium) OVER ()', 0)} AS national_premium FROM b),
cities AS (SELECT *, CASE WHEN conversion_rate >= national_rate AND avg_premium >= national_premium THEN 'STAR'
               WHEN conversion_rate >= national_rate AND avg_premium < national_premium THEN 'VOLUME'
               WHEN conversion_rate < national_rate AND avg_premium >= national_premium THEN 'OPPORTUNITY'
               ELSE 'CHALLENGED' END AS market
FROM c)
"""
CITY_PENETRATION_SQL = CLEAN_LEADS_CTE + CITY_PENETRATION_BODY + "SELECT * FROM cities"

OPPORTUNITY_CITY_AGENTS_SQL = CLEAN_LEADS_CTE + CITY_PENETRATION_BODY + f"""
, here AS (SELECT l.city, l.agent_name, COUNT(*) AS leads, COUNT(*) FILTER (WHERE l.lead_status = 'Closed Won') AS won
  FROM clean_leads l JOIN cities c ON c.city = l.city AND c.market = 'OPPORTUNITY'
  WHERE l.agent_name IS NOT NULL GROUP BY ALL HAVING COUNT(*) >= 5)
SELECT city, agent_name, leads, won, {sql_rate('won', 'leads')} AS conversion_rate,
  (SELECT {sql_rate("COUNT(*) FILTER (WHERE o.lead_status = 'Closed Won')", 'COUNT(*)')} FROM clean_leads o
    WHERE o.agent_name = here.agent_name AND o.city <> here.city) AS elsewhere_rate,
  DENSE_RANK() OVER (PARTITION BY city ORDER BY {sql_rate('won', 'leads')} DESC) AS rank_in_city
FROM here
"""

_BAND_SQL = """CASE WHEN follow_up_count = 0 THEN '0' WHEN follow_up_count BETWEEN 1 AND 2 THEN '1-2'
  WHEN follow_up_count BETWEEN 3 AND 4 THEN '3-4' WHEN follow_up_count BETWEEN 5 AND 6 THEN '5-6'
  WHEN follow_up_count BETWEEN 7 AND 8 THEN '7-8' ELSE '9+' END"""

FOLLOWUP_BANDS_BODY = f"""
, g AS (SELECT {_BAND_SQL} AS band, MIN(follow_up_count) AS min_touches, MAX(follow_up_count) AS max_touches,
          COUNT(*) AS leads, {_NW} AS won, {_AVG_WON} AS aw, {_REV} AS rev,
          SUM(follow_up_count) AS touches, COUNT(*) FILTER (WHERE {_L}) AS lost
        FROM clean_leads GROUP BY 1),
bands AS (SELECT band, min_touches, max_touches, leads, won, {sql_round(sql_rate('won', 'leads'), 1)} AS conversion_rate,
  {sql_round('aw', 0)} AS avg_won_premium, {sql_round('rev', 0)} AS revenue,
  {sql_round('rev / NULLIF(touches, 0)', 0)} AS revenue_per_touch,
  {sql_round(sql_rate('lost', 'leads'), 1)} AS loss_rate FROM g)
"""
FOLLOWUP_BANDS_SQL = CLEAN_LEADS_CTE + FOLLOWUP_BANDS_BODY + "SELECT * FROM bands"

POLICY_SOURCE_MATRIX_BODY = f"""
, g AS (SELECT policy_type, lead_source, COUNT(*) AS leads, {_NW} AS won, {_AVG_WON} AS aw, {_REV} AS rev
        FROM clean_leads GROUP BY 1, 2 HAVING COUNT(*) >= 5),
matrix AS (SELECT policy_type, lead_source, leads, won, {sql_round(sql_rate('won', 'leads'), 1)} AS conversion_rate,
  {sql_round('aw', 0)} AS avg_won_premium, {sql_round('rev', 0)} AS revenue,
  CAST(DENSE_RANK() OVER (PARTITION BY policy_type ORDER BY {sql_rate('won', 'leads')} DESC) AS INTEGER) AS source_rank,
  CAST(DENSE_RANK() OVER (PARTITION BY lead_source ORDER BY rev DESC) AS INTEGER) AS policy_rank
FROM g)
"""
POLICY_SOURCE_MATRIX_SQL = CLEAN_LEADS_CTE + POLICY_SOURCE_MATRIX_BODY + "SELECT * FROM matrix"

MONTHLY_COHORTS_SQL = CLEAN_LEADS_CTE + f"""
, g AS (SELECT strftime(lead_date, '%Y-%m') AS cohort, COUNT(*) AS leads, {_NW} AS won,
          COUNT(*) FILTER (WHERE {_L}) AS lost,
          COUNT(*) FILTER (WHERE lead_status IS NOT NULL AND lead_status NOT IN ('Closed Won', 'Closed Lost')) AS open,
          {_REV} AS rev, {_AVG_WON} AS aw, SUM(premium_amount) AS prem
        FROM clean_leads GROUP BY 1)
SELECT cohort, leads, won, lost, open, {sql_round(sql_rate('won', 'leads'), 1)} AS conversion_rate,
  {sql_round('rev', 0)} AS revenue, {sql_round('aw', 0)} AS avg_won_premium,
  {sql_round('rev * 100.0 / NULLIF(prem, 0)', 1)} AS penetration,
  CAST(SUM(rev) OVER (ORDER BY cohort ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_revenue,
  {sql_round(f"{sql_rate('won', 'leads')} - LAG({sql_rate('won', 'leads')}) OVER (ORDER BY cohort ASC NULLS FIRST)", 1)} AS change
FROM g
"""

SOURCE_MONTHLY_TREND_SQL = CLEAN_LEADS_CTE + f"""
, g AS (SELECT lead_source, strftime(lead_date, '%Y-%m') AS cohort, COUNT(*) AS leads, {_NW} AS won, {_REV} AS rev
        FROM clean_leads GROUP BY 1, 2)
SELECT lead_source, cohort, leads, won, {sql_round(sql_rate('won', 'leads'), 1)} AS conversion_rate,
  {sql_round('rev', 0)} AS revenue,
  {sql_round('leads * 100.0 / SUM(leads) OVER (PARTITION BY cohort)', 1)} AS source_share,
  {sql_round(f"{sql_rate('won', 'leads')} - LAG({sql_rate('won', 'leads')}) OVER (PARTITION BY lead_source ORDER BY cohort ASC NULLS FIRST)", 1)} AS change
FROM g
"""

POLICY_AGE_SEGMENTS_BODY = f"""
, s AS (SELECT *, CASE WHEN age < 25 THEN 'Under 25' WHEN age BETWEEN 25 AND 34 THEN '25-34'
          WHEN age BETWEEN 35 AND 44 THEN '35-44' WHEN age BETWEEN 45 AND 54 THEN '45-54'
          WHEN age >= 55 THEN '55+' ELSE 'not captured' END AS segment
        FROM clean_leads WHERE age IS NOT NULL),
g AS (SELECT segment, policy_type, COUNT(*) AS leads, {_NW} AS won, {_AVG_WON} AS aw,
        MAX(CASE WHEN {_W} THEN premium_amount END) AS mw, {_REV} AS rev
      FROM s GROUP BY 1, 2 HAVING COUNT(*) >= 5),
segments AS (SELECT segment, policy_type, leads, won, {sql_round(sql_rate('won', 'leads'), 1)} AS conversion_rate,
  {sql_round('aw', 0)} AS avg_won_premium, {sql_round('mw', 0)} AS max_won_premium, {sql_round('rev', 0)} AS revenue,
  CAST(DENSE_RANK() OVER (PARTITION BY segment ORDER BY rev DESC) AS INTEGER) AS revenue_rank
FROM g)
"""
POLICY_AGE_SEGMENTS_SQL = CLEAN_LEADS_CTE + POLICY_AGE_SEGMENTS_BODY + "SELECT * FROM segments"

LOSS_BY_AGENT_SQL = CLEAN_LEADS_CTE + f"""
, g AS (SELECT agent_name, COUNT(*) AS lost_leads, SUM(premium_amount) AS s, AVG(premium_amount) AS a,
          AVG(follow_up_count) AS afu FROM clean_leads WHERE {_L} GROUP BY 1),
w AS (SELECT *, {sql_round('s', 0)} AS lost_premium, s * 100.0 / NULLIF(SUM(s) OVER (), 0) AS share_raw FROM g)
SELECT agent_name, lost_leads, lost_premium, {sql_round('a', 0)} AS avg_lost_premium,
  {sql_round('afu', 1)} AS avg_follow_ups,
  CAST(DENSE_RANK() OVER (ORDER BY s DESC) AS INTEGER) AS loss_rank,
  {sql_round('lost_premium * 100.0 / NULLIF(SUM(lost_premium) OVER (), 0)', 1)} AS share_pct,
  CASE WHEN share_raw >= 20 THEN 'CRITICAL' WHEN share_raw >= 12 THEN 'SIGNIFICANT' ELSE 'NORMAL' END AS severity
FROM w
"""

LOSS_BY_SOURCE_SQL = CLEAN_LEADS_CTE + f"""
SELECT lead_source, COUNT(*) AS lost_leads, {sql_round('SUM(premium_amount)', 0)} AS lost_premium,
  CAST(SUM(follow_up_count) AS BIGINT) AS touches FROM clean_leads WHERE {_L} GROUP BY 1
"""

LOSS_BY_POLICY_SQL = CLEAN_LEADS_CTE + f"""
SELECT policy_type, COUNT(*) AS lost_leads, {sql_round('SUM(premium_amount)', 0)} AS lost_premium,
  {sql_round('AVG(premium_amount)', 0)} AS avg_lost_premium FROM clean_leads WHERE {_L} GROUP BY 1
"""

LOSS_BY_AGENT_POLICY_SQL = CLEAN_LEADS_CTE + f"""
, g AS (SELECT agent_name, policy_type, COUNT(*) AS lost_leads, SUM(premium_amount) AS s
        FROM clean_leads WHERE {_L} GROUP BY 1, 2)
SELECT agent_name, policy_type, lost_leads, CAST(s AS DOUBLE) AS lost_premium,
  CAST(s AS DOUBLE) * 100.0 / NULLIF(CAST(SUM(s) OVER (PARTITION BY agent_name) AS DOUBLE), 0) AS share_of_agent_pct
FROM g
"""
