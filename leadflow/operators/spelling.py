"""One spelling for each category value, so that reports don't split a source or city over several rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import normal_form
from leadflow.operators.cleaning import CLEAN_LEADS_CTE
from leadflow.operators.validation import CATEGORY_COLUMNS


def replaced_spellings(clean: DataFrame, columns: tuple[str, ...] = CATEGORY_COLUMNS) -> DataFrame:
    """Values to replace, with the spelling to use instead and the rows that have them.

    Values of a column that differ only in case, hyphens or white space are
    spellings of one value, and the most common of them is used; of equally
    common ones, the first in binary order.
    """
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    values = clean.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, value)").where("value is not null")
    counted = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    named = counted.withColumn("name", normal_form(F.translate("value", "-", " ")))
    common = named.groupBy("column_name", "name").agg(F.min(F.struct(-F.col("rows"), "value"))["value"].alias("spelling"))
    found = named.join(common, ["column_name", "name"]).where("value != spelling")
    return found.select("column_name", "value", "spelling", "rows")


def harmonise_categories(clean: DataFrame, spellings: DataFrame) -> DataFrame:
    """The rows with every value of ``spellings`` replaced.

    ``spellings`` should be a stored table: Spark then knows its size, and
    broadcasts it where it is small.
    """
    rows = clean
    for c in CATEGORY_COLUMNS:
        own = spellings.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("spelling").alias("_spelling"))
        rows = rows.join(own, c, "left").withColumn(c, F.coalesce("_spelling", c)).drop("_spelling")
    return rows.select(*clean.columns)


# DuckDB statement of the repaired leads over a view ``crm_leads``.
_VALUES = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM clean_leads" for c in CATEGORY_COLUMNS)
_SPELT = ", ".join(f"(SELECT spelling FROM spelt WHERE column_name = '{c}' AND value = c.{c}) AS {c}" for c in CATEGORY_COLUMNS)
HARMONISE_CATEGORIES_SQL = CLEAN_LEADS_CTE + f"""
, counted AS (SELECT column_name, value, COUNT(*) AS n,
    lower(trim(regexp_replace(replace(value, '-', ' '), '\\s+', ' ', 'g'))) AS name
  FROM ({_VALUES}) v WHERE value IS NOT NULL GROUP BY 1, 2),
spelt AS (SELECT column_name, value, FIRST_VALUE(value) OVER (PARTITION BY column_name, name ORDER BY n DESC, value) AS spelling
  FROM counted)
SELECT lead_id, last_name, age, premium_amount, follow_up_count, lead_date, {_SPELT} FROM clean_leads c
"""
