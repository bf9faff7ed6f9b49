"""Conversion, funnel and pivot views of the cleaned leads.

Each groups the cleaned rows by one key and measures leads, won and the
unrounded conversion rate. Keys are compared exactly, so spelling variants
form their own rows. All are single hash aggregates with map-side partial
results, so a hot key (one agent with a third of the rows) costs nothing
extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.measures import is_stage, is_won, lead_counts, pct
from leadflow.operators.cleaning import CLEAN_LEADS_CTE, sql_rate
from leadflow.schema import STAGE_COLUMNS, STAGES

# Age bins closed on the right: (label, order, lower bound exclusive, upper bound inclusive).
AGE_BINS = (("18-30", 1, 18, 30), ("30-45", 2, 30, 45), ("45-60", 3, 45, 60), ("60+", 4, 60, 80))


def conversion_overall(clean: DataFrame) -> DataFrame:
    return clean.agg(*lead_counts())


def conversion_by(clean: DataFrame, key: str | F.Column, name: str | None = None) -> DataFrame:
    k = F.col(key) if isinstance(key, str) else key
    return clean.groupBy(k.alias(name or key)).agg(*lead_counts())


def conversion_by_source(clean: DataFrame) -> DataFrame:
    return conversion_by(clean, "lead_source")


def conversion_by_followup(clean: DataFrame) -> DataFrame:
    return conversion_by(clean, "follow_up_count")


def conversion_by_agent(clean: DataFrame) -> DataFrame:
    return conversion_by(clean.where(F.col("agent_name").isNotNull()), "agent_name")


def conversion_by_month_of_year(clean: DataFrame) -> DataFrame:
    dated = clean.where(F.col("lead_date").isNotNull())
    return conversion_by(dated, F.month("lead_date"), "month")


def age_bin(age: str = "age") -> F.Column:
    a = F.col(age)
    out = F.lit(None).cast("string")
    for label, _, lo, hi in reversed(AGE_BINS):
        out = F.when((a > lo) & (a <= hi), F.lit(label)).otherwise(out)
    return out


def conversion_by_age_bin(clean: DataFrame) -> DataFrame:
    """Four rows, one per bin in bin order; an empty bin has 0 leads and a null rate."""
    spark = clean.sparkSession
    bins = spark.createDataFrame(
        [(label, order) for label, order, _, _ in AGE_BINS], "age_bin string, bin_order int"
    )
    counted = (
        clean.withColumn("age_bin", age_bin())
        .where(F.col("age_bin").isNotNull())
        .groupBy("age_bin")
        .agg(F.count(F.lit(1)).alias("leads"), F.count_if(is_won()).alias("won"))
    )
    joined = F.broadcast(bins).join(counted, "age_bin", "left")
    leads = F.coalesce(F.col("leads"), F.lit(0)).cast("bigint")
    won = F.coalesce(F.col("won"), F.lit(0)).cast("bigint")
    return joined.select(
        "age_bin", "bin_order", leads.alias("leads"), won.alias("won"), pct(won, leads).alias("conversion_rate")
    )


FACTORS = ("lead_source", "city", "gender", "policy_type", "agent_name", "follow_up_count", "age_bin", "month")


def conversion_drivers(clean: DataFrame) -> DataFrame:
    """Factors ranked by how strongly winning a lead depends on them.

    Every row counts once for each factor, in one aggregate over all of them.
    Pearson's chi-square of a factor's levels against won or not, less what as
    many levels give by chance, makes its strength. Null is a level.
    """
    named = clean.withColumns({"age_bin": age_bin(), "month": F.month("lead_date")})
    cells = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level")) for f in FACTORS])
    levels = (
        named.select(is_won().alias("won"), F.inline(cells))
        .groupBy("factor", "level")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("won").alias("won"))
    )
    totals = levels.where(F.col("factor") == FACTORS[0]).agg(F.sum("n").alias("rows"), (F.sum("won") / F.sum("n")).alias("share"))
    share = F.col("share")
    surplus = F.pow(F.col("won") - F.col("n") * share, F.lit(2)) / F.nullif(F.col("n") * share * (1 - share), F.lit(0.0))
    found = (
        levels.crossJoin(F.broadcast(totals))  # one row
        .groupBy("factor", "rows")
        .agg(F.count(F.lit(1)).alias("levels"), F.coalesce(F.sum(surplus), F.lit(0.0)).alias("chi_square"))
    )
    excess = F.greatest(F.lit(0.0), F.col("chi_square") - (F.col("levels") - 1))
    ranked = found.withColumn("strength", F.sqrt(excess / F.col("rows")))
    rank = F.dense_rank().over(Window.orderBy(F.col("strength").desc()))
    return ranked.select("factor", "levels", "chi_square", "strength", rank.alias("strength_rank"))


def funnel_counts(clean: DataFrame) -> DataFrame:
    return (
        clean.where(F.col("lead_status").isNotNull())
        .groupBy("lead_status")
        .agg(F.count(F.lit(1)).alias("leads"))
    )


def status_pivot(clean: DataFrame, key: str) -> DataFrame:
    """Counts of ``key`` x stage, one column per stage, 0 where none.

    Rows with a status outside the six stages count nowhere; a key shows
    only when it has a row in one of the stages. The stage list is given,
    so Spark needs no extra pass to find the pivot values.
    """
    staged = clean.where(is_stage())
    pivoted = staged.groupBy(key).pivot("lead_status", list(STAGES)).count()
    return pivoted.select(
        F.col(key),
        *[F.coalesce(F.col(f"`{s}`"), F.lit(0)).cast("bigint").alias(c) for s, c in zip(STAGES, STAGE_COLUMNS)],
    )


def followup_status_pivot(clean: DataFrame) -> DataFrame:
    return status_pivot(clean, "follow_up_count")


def agent_status_pivot(clean: DataFrame) -> DataFrame:
    return status_pivot(clean.where(F.col("agent_name").isNotNull()), "agent_name")


def agent_wins(clean: DataFrame) -> DataFrame:
    """Agents by won leads, with a dense rank (highest first)."""
    staged = clean.where(F.col("agent_name").isNotNull() & is_stage())
    wins = staged.groupBy("agent_name").agg(F.count_if(is_won()).alias("won"))
    return wins.withColumn("won_rank", F.dense_rank().over(Window.orderBy(F.col("won").desc())))


# DuckDB statements checking each view over a view ``crm_leads``.

_WON = "COUNT(*) FILTER (WHERE lead_status = 'Closed Won')"


def _conv_sql(key: str, where: str = "TRUE") -> str:
    return CLEAN_LEADS_CTE + f"""
SELECT {key}, COUNT(*) AS leads, {_WON} AS won, {sql_rate(_WON, 'COUNT(*)')} AS conversion_rate
FROM clean_leads WHERE {where} GROUP BY 1
"""


CONVERSION_OVERALL_SQL = CLEAN_LEADS_CTE + f"""
SELECT COUNT(*) AS leads, {_WON} AS won, {sql_rate(_WON, 'COUNT(*)')} AS conversion_rate FROM clean_leads
"""
CONVERSION_BY_SOURCE_SQL = _conv_sql("lead_source")
CONVERSION_BY_FOLLOWUP_SQL = _conv_sql("follow_up_count")
CONVERSION_BY_AGENT_SQL = _conv_sql("agent_name", "agent_name IS NOT NULL")
CONVERSION_BY_MONTH_OF_YEAR_SQL = _conv_sql("CAST(month(lead_date) AS INTEGER) AS month", "lead_date IS NOT NULL")

CONVERSION_BY_AGE_BIN_SQL = CLEAN_LEADS_CTE + f"""
, binned AS (
  SELECT CASE WHEN age > 18 AND age <= 30 THEN '18-30' WHEN age > 30 AND age <= 45 THEN '30-45'
              WHEN age > 45 AND age <= 60 THEN '45-60' WHEN age > 60 AND age <= 80 THEN '60+' END AS age_bin,
         lead_status FROM clean_leads),
counted AS (SELECT age_bin, COUNT(*) AS leads, {_WON} AS won FROM binned WHERE age_bin IS NOT NULL GROUP BY 1)
SELECT b.age_bin, b.bin_order, COALESCE(c.leads, 0) AS leads, COALESCE(c.won, 0) AS won,
       {sql_rate('COALESCE(c.won, 0)', 'COALESCE(c.leads, 0)')} AS conversion_rate
FROM (VALUES ('18-30', 1), ('30-45', 2), ('45-60', 3), ('60+', 4)) b(age_bin, bin_order)
LEFT JOIN counted c USING (age_bin)
"""

FUNNEL_COUNTS_SQL = CLEAN_LEADS_CTE + """
SELECT lead_status, COUNT(*) AS leads FROM clean_leads WHERE lead_status IS NOT NULL GROUP BY 1
"""

_PIVOT = ", ".join(
    f"COUNT(*) FILTER (WHERE lead_status = '{s}') AS {c}"
    for s, c in zip(STAGES, STAGE_COLUMNS)
)
_STAGE_LIST = ", ".join(f"'{s}'" for s in STAGES)
FOLLOWUP_STATUS_PIVOT_SQL = CLEAN_LEADS_CTE + f"""
SELECT follow_up_count, {_PIVOT} FROM clean_leads WHERE lead_status IN ({_STAGE_LIST}) GROUP BY 1
"""
AGENT_STATUS_PIVOT_SQL = CLEAN_LEADS_CTE + f"""
SELECT agent_name, {_PIVOT} FROM clean_leads
WHERE lead_status IN ({_STAGE_LIST}) AND agent_name IS NOT NULL GROUP BY 1
"""
AGENT_WINS_SQL = CLEAN_LEADS_CTE + f"""
, w AS (SELECT agent_name, {_WON} AS won FROM clean_leads
        WHERE lead_status IN ({_STAGE_LIST}) AND agent_name IS NOT NULL GROUP BY 1)
SELECT agent_name, won, CAST(DENSE_RANK() OVER (ORDER BY won DESC) AS INTEGER) AS won_rank FROM w
"""

# Observed and expected counts of both outcomes for each level.
CONVERSION_DRIVERS_SQL = CLEAN_LEADS_CTE + """
, wide AS (SELECT *, MONTH(lead_date) AS month, CASE WHEN age > 18 AND age <= 30 THEN '18-30' WHEN age > 30 AND age <= 45 THEN '30-45'
    WHEN age > 45 AND age <= 60 THEN '45-60' WHEN age > 60 AND age <= 80 THEN '60+' END AS age_bin,
    COALESCE(lead_status = 'Closed Won', false) AS is_won FROM clean_leads),
tall AS (""" + " UNION ALL ".join(f"SELECT '{f}' AS factor, CAST({f} AS VARCHAR) AS level, is_won FROM wide" for f in FACTORS) + """),
sizes AS (SELECT COUNT(*) AS rows, COUNT(*) FILTER (WHERE is_won) AS won FROM wide),
seen AS (SELECT factor, level, COUNT(*) AS n, COUNT(*) FILTER (WHERE is_won) AS w FROM tall GROUP BY ALL),
cells AS (SELECT factor, n, w AS observed, n * won / rows AS expected, rows FROM seen CROSS JOIN sizes
  UNION ALL SELECT factor, n, n - w, n * (rows - won) / rows, rows FROM seen CROSS JOIN sizes),
tested AS (SELECT factor, COUNT(*) // 2 AS levels, COALESCE(SUM((observed - expected) ** 2 / NULLIF(expected, 0)), 0) AS chi_square,
    ANY_VALUE(rows) AS rows FROM cells GROUP BY 1),
measured AS (SELECT *, SQRT(GREATEST(0, chi_square - (levels - 1)) / rows) AS strength FROM tested)
SELECT factor, levels, chi_square, strength, DENSE_RANK() OVER (ORDER BY strength DESC) AS strength_rank FROM measured
"""
