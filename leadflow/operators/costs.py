"""What lead sources cost against what they bring in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.measures import count_if, is_won, safe_div, sum_if
from leadflow.functions.text import normal_form
from leadflow.operators.cleaning import CLEAN_LEADS_CTE, UNKNOWN


def _quarter(date: str) -> F.Column:
    return F.concat(F.year(date).cast("string"), F.lit("-Q"), F.quarter(date).cast("string"))


def channel_cost_return(clean: DataFrame, costs: DataFrame) -> DataFrame:
    """Spend, leads and revenue of each source and quarter found in either table, with their ratios.

    Sources meet by their normal form, so case and spaces don't matter. Both
    tables are reduced to a row per quarter and source before they meet, and a
    union aligns them, so that null quarters match too. Next to a quarter's
    revenue per lead stands that of the calendar quarter before.
    """
    source = normal_form(F.coalesce(F.col("lead_source"), F.lit(UNKNOWN))).alias("lead_source")
    spent = costs.groupBy(_quarter("spend_month").alias("quarter"), source).agg(F.sum("amount").alias("spend"))
    won = clean.groupBy(_quarter("lead_date").alias("quarter"), source).agg(
        F.count(F.lit(1)).alias("leads"),
        count_if(is_won()).alias("won"),
        sum_if(is_won(), "premium_amount").cast("double").alias("revenue"),
    )
    both = spent.unionByName(won, allowMissingColumns=True).groupBy("quarter", "lead_source")
    filled = both.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("spend", "leads", "won", "revenue")])
    ratios = filled.withColumns(
        {
            "cost_per_lead": safe_div(F.col("spend"), F.col("leads")),
            "cost_per_revenue": safe_div(F.col("spend"), F.col("revenue")),
            "revenue_per_lead": safe_div(F.col("revenue"), F.col("leads")),
            "_number": F.left("quarter", F.lit(4)).cast("int") * 4 + F.right("quarter", F.lit(1)).cast("int"),
        }
    )
    earlier = Window.partitionBy("lead_source").orderBy("_number").rangeBetween(-1, -1)
    previous = F.when(F.col("_number").isNotNull(), F.max("revenue_per_lead").over(earlier))
    return ratios.withColumn("previous_revenue_per_lead", previous).drop("_number")


_NORMAL = "lower(regexp_replace(regexp_replace({}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"

# DuckDB statement of the same over views ``crm_leads`` and ``lead_costs``.
CHANNEL_COST_RETURN_SQL = CLEAN_LEADS_CTE + f"""
, spent AS (SELECT date_trunc('quarter', spend_month) AS start, {_NORMAL.format("COALESCE(lead_source, 'Unknown')")} AS source,
    SUM(amount) AS spend FROM lead_costs GROUP BY ALL),
won AS (SELECT date_trunc('quarter', lead_date) AS start, {_NORMAL.format("lead_source")} AS source, COUNT(*) AS leads,
    COUNT(*) FILTER (WHERE lead_status = 'Closed Won') AS won,
    CAST(SUM(premium_amount) FILTER (WHERE lead_status = 'Closed Won') AS DOUBLE) AS revenue FROM clean_leads GROUP BY ALL),
aligned AS (SELECT COALESCE(s.start, w.start) AS start, COALESCE(s.source, w.source) AS lead_source, COALESCE(spend, 0) AS spend,
    COALESCE(leads, 0) AS leads, COALESCE(won, 0) AS won, COALESCE(revenue, 0) AS revenue
  FROM spent s FULL JOIN won w ON s.source = w.source AND s.start IS NOT DISTINCT FROM w.start)
SELECT year(a.start) || '-Q' || quarter(a.start) AS quarter, a.lead_source, a.spend, a.leads, a.won, a.revenue,
  a.spend / NULLIF(a.leads, 0) AS cost_per_lead, a.spend / NULLIF(a.revenue, 0) AS cost_per_revenue,
  a.revenue / NULLIF(a.leads, 0) AS revenue_per_lead, b.revenue / NULLIF(b.leads, 0) AS previous_revenue_per_lead
FROM aligned a LEFT JOIN aligned b ON a.lead_source = b.lead_source AND b.start + INTERVAL 3 MONTH = a.start
"""
