"""Reconciliation of won leads with the deals booked from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.measures import holds_value, is_won, pct
from leadflow.operators.cleaning import CLEAN_LEADS_CTE
from leadflow.schema import WON


def won_deals(deals: DataFrame) -> DataFrame:
    return deals.where(holds_value(F.col("stage"), WON))


def won_deal_reconciliation(clean: DataFrame, deals: DataFrame) -> DataFrame:
    """One row per lead_id among won leads and won deals, with a match status.

    Both sides are reduced to one row per lead_id before a full outer join,
    so the join is between two tables already hash-partitioned on lead_id.
    """
    w = clean.where(is_won()).select("lead_id").distinct().withColumn("lead_won", F.lit(True))
    d = (
        won_deals(deals)
        .where(F.col("lead_id").isNotNull())
        .groupBy("lead_id")
        .agg(F.count(F.lit(1)).alias("deals"), F.sum("amount").alias("booked"))
    )
    j = w.join(d, "lead_id", "full_outer")
    lead_won = F.coalesce(F.col("lead_won"), F.lit(False))
    n = F.coalesce(F.col("deals"), F.lit(0)).cast("bigint")
    status = (
        F.when(~lead_won, "ORPHAN_DEAL")
        .when(n == 0, "NO_DEAL")
        .when(n == 1, "MATCHED")
        .otherwise("DUPLICATE_DEAL")
    )
    return j.select("lead_id", lead_won.alias("lead_won"), n.alias("deals"), F.col("booked").cast("double").alias("booked"), status.alias("status"))


def booked_deals(deals: DataFrame) -> DataFrame:
    """Won deals with a closing date; a lead's repeated deals count once, as the first."""
    won = won_deals(deals).where(F.col("closing_date").isNotNull())
    first = Window.partitionBy("lead_id").orderBy(F.col("created_time").asc(), F.col("deal_id").asc())
    keyed = (
        won.where(F.col("lead_id").isNotNull())
        .withColumn("_n", F.row_number().over(first))
        .where(F.col("_n") == 1)
        .drop("_n")
    )
    return keyed.unionByName(won.where(F.col("lead_id").isNull()))


def booked_revenue_by_month(deals: DataFrame) -> DataFrame:
    """Booked premium of won deals per closing month; a lead's repeated deals count once."""
    return booked_deals(deals).groupBy(F.date_format("closing_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum("amount").alias("booked"),
        F.countDistinct("lead_id").alias("leads"),
    )


def _month(day: str) -> Column:
    """Months since the year 0, to count calendar months between dates."""
    return F.year(day) * 12 + F.month(day) - 1


def cohort_maturity(base: DataFrame, deals: DataFrame) -> DataFrame:
    """Leads of each intake month that are booked deals after 0, 1, 2, ... months.

    Ages run up to the latest closing month, so a young cohort has fewer rows and
    cohorts can be compared at equal age. ``base`` has one row per lead.
    """
    booked = booked_deals(deals).select("lead_id", "amount", _month("closing_date").alias("closed"))
    last = booked.agg(F.max("closed").alias("last"))
    age = F.when(F.col("closed").isNotNull(), F.greatest(F.col("closed") - F.col("month"), F.lit(0)))
    leads = base.where(F.col("lead_date").isNotNull()).select("lead_id", _month("lead_date").alias("month"))
    # From here on there is a row per cohort and age.
    counted = leads.join(booked, "lead_id", "left").groupBy("month", age.alias("age")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("premium")
    )
    ages = F.sequence(F.lit(0), F.greatest(F.col("last") - F.col("month"), F.lit(0)))
    cohorts = counted.groupBy("month").agg(F.sum("n").alias("leads")).crossJoin(F.broadcast(last))
    rows = cohorts.select("month", "leads", F.explode(ages).alias("age")).join(counted, ["month", "age"], "left")
    so_far = Window.partitionBy("month").orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    name = F.format_string("%04d-%02d", F.expr("month div 12"), F.col("month") % 12 + 1)
    new = F.coalesce("n", F.lit(0))
    return rows.select(
        name.alias("cohort"),
        "age",
        "leads",
        new.alias("new_booked"),
        F.sum(new).over(so_far).alias("booked"),
        F.coalesce(F.sum("premium").over(so_far), F.lit(0.0)).alias("booked_premium"),
    ).withColumn("booked_rate", pct(F.col("booked"), F.col("leads")))


def deal_premium_mismatch(clean: DataFrame, deals: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Won leads with exactly one won deal whose amount differs from the premium."""
    single = (
        won_deals(deals)
        .where(F.col("lead_id").isNotNull())
        .groupBy("lead_id")
        .agg(F.count(F.lit(1)).alias("_deals"), F.max("amount").alias("amount"))
        .where(F.col("_deals") == 1)
    )
    leads = clean.where(is_won()).select("lead_id", F.col("premium_amount").cast("double").alias("premium_amount"))
    j = leads.join(single, "lead_id")
    diff = F.col("amount") - F.col("premium_amount")
    return j.where(F.col("amount").isNull() | (F.abs(diff) > tolerance)).select(
        "lead_id", "premium_amount", "amount", diff.alias("difference")
    )


# ------------------------------------------------ DuckDB statements (checks)
# Each runs over views ``crm_leads`` and ``deals``.
WON_DEAL_RECONCILIATION_SQL = CLEAN_LEADS_CTE + """
, w AS (SELECT DISTINCT lead_id FROM clean_leads WHERE lead_status = 'Closed Won'),
d AS (SELECT lead_id, COUNT(*) AS deals, SUM(amount) AS booked FROM deals
      WHERE stage = 'Closed Won' AND lead_id IS NOT NULL GROUP BY 1)
SELECT COALESCE(w.lead_id, d.lead_id) AS lead_id, w.lead_id IS NOT NULL AS lead_won,
  COALESCE(d.deals, 0) AS deals, d.booked,
  CASE WHEN w.lead_id IS NULL THEN 'ORPHAN_DEAL' WHEN COALESCE(d.deals, 0) = 0 THEN 'NO_DEAL'
       WHEN d.deals = 1 THEN 'MATCHED' ELSE 'DUPLICATE_DEAL' END AS status
FROM w FULL OUTER JOIN d ON w.lead_id = d.lead_id
"""

_BOOKED_CTES = """
won AS (SELECT * FROM deals WHERE stage = 'Closed Won' AND closing_date IS NOT NULL),
booked_deals AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY lead_id ORDER BY created_time, deal_id) AS rn
                              FROM won WHERE lead_id IS NOT NULL) k WHERE rn = 1
  UNION ALL SELECT * FROM won WHERE lead_id IS NULL)
"""

BOOKED_REVENUE_BY_MONTH_SQL = "WITH" + _BOOKED_CTES + """
SELECT strftime(closing_date, '%Y-%m') AS month, COUNT(*) AS deals, SUM(amount) AS booked,
       COUNT(DISTINCT lead_id) AS leads
FROM booked_deals GROUP BY 1
"""

COHORT_MATURITY_SQL = CLEAN_LEADS_CTE + "," + _BOOKED_CTES + """
, leads AS (SELECT lead_id, date_trunc('month', lead_date) AS month
  FROM (SELECT * FROM clean_leads QUALIFY ROW_NUMBER() OVER (PARTITION BY lead_id ORDER BY row_no DESC) = 1) b
  WHERE lead_date IS NOT NULL),
aged AS (SELECT l.month, d.lead_id IS NOT NULL AS booked, d.amount,
    GREATEST(date_diff('month', l.month, date_trunc('month', d.closing_date)), 0) AS age
  FROM leads l LEFT JOIN booked_deals d ON d.lead_id = l.lead_id),
ages AS (SELECT month, unnest(range(0, 1 + GREATEST(COALESCE(date_diff('month', month, last), 0), 0))) AS age
  FROM (SELECT DISTINCT month FROM leads) m CROSS JOIN (SELECT date_trunc('month', MAX(closing_date)) AS last FROM booked_deals) d)
SELECT strftime(g.month, '%Y-%m') AS cohort, CAST(g.age AS INTEGER) AS age, COUNT(*) AS leads,
  COUNT(*) FILTER (WHERE a.booked AND a.age = g.age) AS new_booked,
  COUNT(*) FILTER (WHERE a.booked AND a.age <= g.age) AS booked,
  COALESCE(SUM(a.amount) FILTER (WHERE a.booked AND a.age <= g.age), 0) AS booked_premium,
  100.0::DOUBLE * COUNT(*) FILTER (WHERE a.booked AND a.age <= g.age) / COUNT(*) AS booked_rate
FROM ages g JOIN aged a ON a.month = g.month GROUP BY g.month, g.age
"""

DEAL_PREMIUM_MISMATCH_SQL = CLEAN_LEADS_CTE + """
, single AS (SELECT lead_id, MAX(amount) AS amount FROM deals WHERE stage = 'Closed Won' AND lead_id IS NOT NULL
             GROUP BY 1 HAVING COUNT(*) = 1)
SELECT c.lead_id, CAST(c.premium_amount AS DOUBLE) AS premium_amount, s.amount,
       s.amount - CAST(c.premium_amount AS DOUBLE) AS difference
FROM clean_leads c JOIN single s USING (lead_id)
WHERE c.lead_status = 'Closed Won' AND (s.amount IS NULL OR abs(s.amount - CAST(c.premium_amount AS DOUBLE)) > 1)
"""


def deal_cycle_time(clean: DataFrame, deals: DataFrame) -> DataFrame:
    """Days from lead date to closing date of single won deals, per source and policy.

    Uses won leads with exactly one won deal (a MATCHED reconciliation) and
    both dates present; one row per (lead_source, policy_type) of the lead.
    """
    single = (
        won_deals(deals)
        .where(F.col("lead_id").isNotNull())
        .groupBy("lead_id")
        .agg(F.count(F.lit(1)).alias("_deals"), F.max("closing_date").alias("closing_date"))
        .where(F.col("_deals") == 1)
    )
    leads = clean.where(is_won()).select("lead_id", "lead_source", "policy_type", "lead_date")
    days = F.datediff(F.col("closing_date"), F.col("lead_date"))
    j = leads.join(single, "lead_id").where(F.col("lead_date").isNotNull() & F.col("closing_date").isNotNull())
    return j.groupBy("lead_source", "policy_type").agg(
        F.count(F.lit(1)).alias("deals"),
        F.avg(days).alias("avg_days"),
        F.min(days).alias("min_days"),
        F.max(days).alias("max_days"),
    )


DEAL_CYCLE_TIME_SQL = CLEAN_LEADS_CTE + """
, single AS (SELECT lead_id, MAX(closing_date) AS closing_date FROM deals
             WHERE stage = 'Closed Won' AND lead_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) = 1),
j AS (SELECT c.lead_source, c.policy_type, CAST(s.closing_date - c.lead_date AS INTEGER) AS days
      FROM clean_leads c JOIN single s USING (lead_id)
      WHERE c.lead_status = 'Closed Won' AND c.lead_date IS NOT NULL AND s.closing_date IS NOT NULL)
SELECT lead_source, policy_type, COUNT(*) AS deals, AVG(days) AS avg_days, MIN(days) AS min_days, MAX(days) AS max_days
FROM j GROUP BY 1, 2
"""
