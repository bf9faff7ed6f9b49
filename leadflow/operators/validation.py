"""Checks and profiles of the raw export, before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import is_bad_date_text, normal_form, standard_gender
from leadflow.schema import DEDUPE_KEY, STAGES

# Spellings of gender the cleaning understands; anything else is reported.
KNOWN_GENDERS = ("Male", "Female", "M", "FEMALE")

# Columns the issue codes read (besides row_no).
ISSUE_COLUMNS = (*DEDUPE_KEY, "lead_date")

# Category columns whose spellings are compared for variants.
CATEGORY_COLUMNS = ("lead_source", "lead_status", "city", "gender", "policy_type", "agent_name")


def first_row_numbers(raw: DataFrame) -> DataFrame:
    """Smallest row_no of every distinct eleven-column key.

    A hash aggregate with map-side partial results: even a key held by a
    third of all rows leaves each map task as a single row.
    """
    return raw.groupBy(*DEDUPE_KEY).agg(F.min("row_no").alias("first_row_no"))


def with_repeat_flag(raw: DataFrame) -> DataFrame:
    """Add ``repeat``: true when an earlier row_no has the same eleven values.

    The first row numbers are joined back null-safely on the key; a skewed
    key is split by adaptive execution's skew-join handling.
    """
    firsts = first_row_numbers(raw).select(
        *[F.col(c).alias(f"_k_{c}") for c in DEDUPE_KEY], "first_row_no"
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in DEDUPE_KEY]
    joined = raw.join(firsts, cond, "left")
    return joined.select(
        *[F.col(c) for c in raw.columns],
        (F.col("row_no") > F.col("first_row_no")).alias("repeat"),
    )


def issue_codes(flagged: DataFrame) -> F.Column:
    """Array of issue codes in fixed order; empty for a clean row."""
    checks = [
        ("missing_age", F.col("age").isNull()),
        ("missing_premium", F.col("premium_amount").isNull()),
        ("missing_follow_ups", F.col("follow_up_count").isNull()),
        ("missing_source", F.col("lead_source").isNull()),
        ("missing_city", F.col("city").isNull()),
        ("missing_agent", F.col("agent_name").isNull()),
        ("missing_date", F.col("lead_date").isNull()),
        ("bad_date", is_bad_date_text("lead_date")),
        ("bad_status", ~F.coalesce(F.col("lead_status").isin(*STAGES), F.lit(False))),
        ("bad_gender", ~F.coalesce(F.col("gender").isin(*KNOWN_GENDERS), F.lit(False))),
        ("repeat", F.col("repeat")),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]))


def validate_leads(raw: DataFrame) -> DataFrame:
    """Every export row with all its columns plus ``issues``."""
    flagged = with_repeat_flag(raw)
    return flagged.withColumn("issues", issue_codes(flagged)).drop("repeat")


def export_batch_summary(validated: DataFrame, late_days: int = 14) -> DataFrame:
    """Per export batch: rows, repeats, bad dates, late rows and row_no range."""
    late = F.col("created_time") < F.col("exported_at") - F.make_interval(days=F.lit(late_days))
    return validated.groupBy("exported_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.array_contains("issues", "repeat")).alias("repeats"),
        F.count_if(F.array_contains("issues", "bad_date")).alias("bad_dates"),
        F.count_if(late).alias("late"),
        F.min("row_no").alias("first_row_no"),
        F.max("row_no").alias("last_row_no"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Type, row count and null count of every column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(f"`{f.name}`").isNull()).alias(f.name) for f in df.schema.fields
    ]
    pairs = ", ".join(
        f"'{f.name}', '{f.dataType.simpleString()}', `{f.name}`" for f in df.schema.fields
    )
    stacked = df.agg(*aggs).selectExpr(
        "__rows as rows",
        f"stack({len(df.schema.fields)}, {pairs}) as (column_name, data_type, nulls)",
    )
    return stacked.select(
        "column_name",
        "data_type",
        "rows",
        (F.col("rows") - F.col("nulls")).alias("non_null"),
        "nulls",
    )


def standardise_gender(raw: DataFrame) -> DataFrame:
    """One row per raw gender spelling (null included): its cleaned value and rows."""
    return raw.groupBy("gender").agg(F.count(F.lit(1)).alias("rows")).select(
        "gender", standard_gender("gender").alias("cleaned"), "rows"
    )


def category_variants(raw: DataFrame, columns: tuple[str, ...] = CATEGORY_COLUMNS) -> DataFrame:
    """Distinct raw values per category column with their normal form.

    ``variants`` counts the distinct raw spellings sharing the normal form
    (1 means consistent). Values are counted before they are compared, so
    the window runs over distinct values, not over export rows.
    """
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    values = raw.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, value)").where(
        F.col("value").isNotNull()
    )
    counted = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    normal = counted.withColumn("normal", normal_form("value"))
    variants = normal.groupBy("column_name", "normal").agg(F.count(F.lit(1)).alias("variants"))
    return normal.join(variants, ["column_name", "normal"]).select(
        "column_name", "value", "rows", "normal", "variants"
    )


_KEY = (
    "lead_id, last_name, lead_source, lead_status, city, age, gender, policy_type, "
    "premium_amount, follow_up_count, agent_name"
)
_BAD_DATE = (
    "(lead_date IS NOT NULL AND NOT COALESCE(regexp_full_match(lead_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND TRY_CAST(lead_date AS DATE) IS NOT NULL, false))"
)

# DuckDB check of the issue list over a view ``crm_leads``.
VALIDATE_LEAD_EXPORT_SQL = f"""
WITH numbered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY {_KEY} ORDER BY row_no) AS occurrence FROM crm_leads)
SELECT row_no, lead_id, list_filter([
    CASE WHEN age IS NULL THEN 'missing_age' END,
    CASE WHEN premium_amount IS NULL THEN 'missing_premium' END,
    CASE WHEN follow_up_count IS NULL THEN 'missing_follow_ups' END,
    CASE WHEN lead_source IS NULL THEN 'missing_source' END,
    CASE WHEN city IS NULL THEN 'missing_city' END,
    CASE WHEN agent_name IS NULL THEN 'missing_agent' END,
    CASE WHEN lead_date IS NULL THEN 'missing_date' END,
    CASE WHEN {_BAD_DATE} THEN 'bad_date' END,
    CASE WHEN lead_status IS NULL OR lead_status NOT IN ('Lead', 'Contacted', 'Quote Sent', 'Negotiation', 'Closed Won', 'Closed Lost') THEN 'bad_status' END,
    CASE WHEN gender IS NULL OR gender NOT IN ('Male', 'Female', 'M', 'FEMALE') THEN 'bad_gender' END,
    CASE WHEN occurrence > 1 THEN 'repeat' END], lambda x: x IS NOT NULL) AS issues
FROM numbered
"""

EXPORT_BATCH_SUMMARY_SQL = f"""
WITH numbered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY {_KEY} ORDER BY row_no) AS occurrence FROM crm_leads)
SELECT exported_at, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE occurrence > 1) AS repeats,
  COUNT(*) FILTER (WHERE {_BAD_DATE}) AS bad_dates,
  COUNT(*) FILTER (WHERE created_time < exported_at - INTERVAL 14 DAY) AS late,
  MIN(row_no) AS first_row_no, MAX(row_no) AS last_row_no
FROM numbered GROUP BY exported_at
"""

_PROFILED = (
    ("row_no", "bigint"), ("lead_id", "string"), ("first_name", "string"), ("last_name", "string"),
    ("email", "string"), ("phone", "string"), ("lead_source", "string"), ("lead_status", "string"),
    ("city", "string"), ("state", "string"), ("age", "double"), ("gender", "string"),
    ("policy_type", "string"), ("premium_amount", "double"), ("follow_up_count", "double"),
    ("agent_name", "string"), ("lead_date", "string"), ("created_time", "timestamp"),
    ("modified_time", "timestamp"), ("exported_at", "timestamp"), ("description", "string"),
    ("tags", "array<string>"),
)

PROFILE_COLUMNS_SQL = (
    "SELECT column_name, data_type, rows, rows - nulls AS non_null, nulls FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, '{t}' AS data_type, COUNT(*) AS rows, "
        f"COUNT(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls FROM crm_leads"
        for c, t in _PROFILED
    )
    + ") profiled"
)

STANDARDISE_GENDER_SQL = """
SELECT gender, CASE gender WHEN 'M' THEN 'Male' WHEN 'FEMALE' THEN 'Female' ELSE gender END AS cleaned,
       COUNT(*) AS rows
FROM crm_leads GROUP BY gender
"""

CATEGORY_VARIANTS_SQL = """
WITH vals AS (
  SELECT 'lead_source' AS column_name, lead_source AS value FROM crm_leads
  UNION ALL SELECT 'lead_status', lead_status FROM crm_leads
  UNION ALL SELECT 'city', city FROM crm_leads
  UNION ALL SELECT 'gender', gender FROM crm_leads
  UNION ALL SELECT 'policy_type', policy_type FROM crm_leads
  UNION ALL SELECT 'agent_name', agent_name FROM crm_leads),
counted AS (
  SELECT column_name, value, COUNT(*) AS rows,
    lower(regexp_replace(regexp_replace(value, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS normal
  FROM vals WHERE value IS NOT NULL GROUP BY column_name, value)
SELECT column_name, value, rows, normal,
  COUNT(*) OVER (PARTITION BY column_name, normal) AS variants
FROM counted
"""
