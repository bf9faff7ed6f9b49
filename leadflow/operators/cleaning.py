"""Cleaning of the raw lead export into the twelve-column lead table.

Order of steps, each a pure DataFrame transformation:

1. ``dedupe_leads`` keeps, from every set of rows equal in the eleven key
   columns, the row with the smallest ``row_no`` -- with its own lead date,
   which is not part of the key.
2. ``fill_values`` takes the exact medians of age and premium over the kept
   rows (never over the raw rows).
3. ``impute_leads`` fills age and premium with those medians, follow-ups
   with 0, source and city with ``Unknown``.
4. ``clean_leads`` also maps two gender spellings, parses the lead date and
   casts to the cleaned types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.quantiles import medians
from leadflow.functions.text import is_bad_date_text, parse_lead_date, standard_gender
from leadflow.schema import CLEAN_COLUMNS, DEDUPE_KEY, DEDUPED_COLUMNS, PREMIUM_TYPE

UNKNOWN = "Unknown"


def dedupe_leads(raw: DataFrame, keep: tuple[str, ...] = DEDUPED_COLUMNS) -> DataFrame:
    """Keep the first row (smallest ``row_no``) of every set of repeats.

    Nulls compare equal and text compares exactly. The plan is a
    ``row_number() == 1`` window, which Spark runs as a partial group limit
    before the shuffle: a group of copies holding a large part of the table
    sends at most one row per map task across the network.
    """
    first = Window.partitionBy(*DEDUPE_KEY).orderBy(F.col("row_no").asc())
    return (
        raw.select(*keep)
        .withColumn("_occurrence", F.row_number().over(first))
        .where(F.col("_occurrence") == 1)
        .drop("_occurrence")
    )


@dataclass(frozen=True)
class FillValues:
    """Values that replace missing age and premium."""

    age: float | None
    premium_amount: float | None


def fill_values(deduped: DataFrame) -> FillValues:
    """Exact medians of age and premium over de-duplicated rows."""
    m = medians(deduped, ["age", "premium_amount"])
    return FillValues(age=m["age"], premium_amount=m["premium_amount"])


def _fill(c: str, value) -> F.Column:
    return F.coalesce(F.col(c), F.lit(value).cast("double")) if value is not None else F.col(c)


def impute_leads(deduped: DataFrame, fills: FillValues) -> DataFrame:
    """Fill missing age, premium, follow-ups, source and city; raw types kept."""
    return deduped.select(
        "row_no",
        _fill("age", fills.age).alias("age"),
        _fill("premium_amount", fills.premium_amount).alias("premium_amount"),
        F.coalesce(F.col("follow_up_count"), F.lit(0.0)).alias("follow_up_count"),
        F.coalesce(F.col("lead_source"), F.lit(UNKNOWN)).alias("lead_source"),
        F.coalesce(F.col("city"), F.lit(UNKNOWN)).alias("city"),
    )


def clean_leads(deduped: DataFrame, fills: FillValues, keep_row_no: bool = False) -> DataFrame:
    """The cleaned lead table: one row per kept export row, twelve columns.

    Age is rounded half up to an integer after filling; the premium becomes
    DECIMAL(12,4); a lead date that is not valid YYYY-MM-DD text becomes null.
    Case, spaces and outliers of every other value are left as they are.
    """
    cols = [
        F.col("lead_id"),
        F.col("last_name"),
        F.coalesce(F.col("lead_source"), F.lit(UNKNOWN)).alias("lead_source"),
        F.col("lead_status"),
        F.coalesce(F.col("city"), F.lit(UNKNOWN)).alias("city"),
        F.round(_fill("age", fills.age), 0).cast("int").alias("age"),
        standard_gender("gender").alias("gender"),
        F.col("policy_type"),
        _fill("premium_amount", fills.premium_amount).cast(PREMIUM_TYPE).alias("premium_amount"),
        F.coalesce(F.col("follow_up_count"), F.lit(0)).cast("int").alias("follow_up_count"),
        F.col("agent_name"),
        parse_lead_date(F.col("lead_date").cast("string")).alias("lead_date"),
    ]
    if keep_row_no:
        cols = [F.col("row_no"), *cols]
    return deduped.select(*cols)


def clean_as_raw(clean: DataFrame) -> DataFrame:
    """Present cleaned rows in raw export types, to run the cleaning again."""
    return clean.select(
        "row_no",
        *[
            F.col(c).cast("double").alias(c)
            if c in ("age", "premium_amount", "follow_up_count")
            else (F.date_format(c, "yyyy-MM-dd").alias(c) if c == "lead_date" else F.col(c))
            for c in CLEAN_COLUMNS
        ],
    )


def date_quarantine(deduped: DataFrame) -> DataFrame:
    """Kept rows whose lead-date text is present but not a valid date."""
    return deduped.where(is_bad_date_text("lead_date"))


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: column_name and the number of null values."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    stacked = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return df.agg(*aggs).selectExpr(f"stack({len(df.columns)}, {stacked}) as (column_name, nulls)")


def sql_round(expr: str, k: int) -> str:
    """DuckDB text rounding ``expr`` half away from zero to ``k`` decimals, as DOUBLE.

    The value passes through DECIMAL first so that binary noise of a double
    (2.675 stored as 2.67499...) does not move a tie.
    """
    return f"CAST(ROUND(CAST({expr} AS DECIMAL(38,10)), {k}) AS DOUBLE)"


def sql_rate(num: str, den: str) -> str:
    return f"(100.0::DOUBLE * ({num}) / NULLIF({den}, 0))"


_KEY_SQL = (
    "lead_id, last_name, lead_source, lead_status, city, age, gender, policy_type, "
    "premium_amount, follow_up_count, agent_name"
)

# DuckDB statement prefix defining ``kept`` (de-duplicated raw rows), ``fills``
# (the medians) and ``clean_leads`` over a view ``crm_leads``; queries append
# ", name AS (...) SELECT ...". Used to check the Spark plans independently.
CLEAN_LEADS_CTE = f"""
WITH kept AS (
  SELECT row_no, {_KEY_SQL}, lead_date
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY {_KEY_SQL} ORDER BY row_no) AS occurrence FROM crm_leads) numbered
  WHERE occurrence = 1),
fills AS (SELECT MEDIAN(age) AS med_age, MEDIAN(premium_amount) AS med_premium FROM kept),
clean_leads AS (
  SELECT row_no, lead_id, last_name,
    COALESCE(lead_source, 'Unknown') AS lead_source,
    lead_status,
    COALESCE(city, 'Unknown') AS city,
    CAST(ROUND(COALESCE(age, med_age)) AS INTEGER) AS age,
    CASE gender WHEN 'M' THEN 'Male' WHEN 'FEMALE' THEN 'Female' ELSE gender END AS gender,
    policy_type,
    CAST(COALESCE(premium_amount, med_premium) AS DECIMAL(12,4)) AS premium_amount,
    CAST(COALESCE(follow_up_count, 0) AS INTEGER) AS follow_up_count,
    agent_name,
    CASE WHEN regexp_full_match(lead_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(lead_date AS DATE) END AS lead_date
  FROM kept CROSS JOIN fills)
"""

DEDUPE_LEADS_SQL = CLEAN_LEADS_CTE + "SELECT * FROM kept"

IMPUTE_LEADS_SQL = CLEAN_LEADS_CTE + """
SELECT row_no,
  COALESCE(age, med_age) AS age,
  COALESCE(premium_amount, med_premium) AS premium_amount,
  COALESCE(follow_up_count, 0) AS follow_up_count,
  COALESCE(lead_source, 'Unknown') AS lead_source,
  COALESCE(city, 'Unknown') AS city
FROM kept CROSS JOIN fills
"""

CLEAN_LEADS_SQL = CLEAN_LEADS_CTE + """
SELECT lead_id, last_name, lead_source, lead_status, city, age, gender, policy_type,
       premium_amount, follow_up_count, agent_name, lead_date
FROM clean_leads
"""
