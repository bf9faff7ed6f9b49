"""Readers of the CRM tables, always with a fixed schema.

A fixed schema avoids a second pass for inference and keeps sparse columns
from flipping type between exports. Parquet scans prune to the columns and
push down the filters the later plan asks for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.schema import DEALS_SCHEMA, LEAD_CHANGES_SCHEMA, LEAD_COSTS_SCHEMA, RAW_LEADS_SCHEMA

# Cells that mean "no value" in the CRM's exports.
CSV_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Headers of the CRM's wide export and the columns they hold. A file must have all of these.
CRM_HEADERS = {
    "Lead ID": "lead_id",
    "Last Name": "last_name",
    "Lead Source": "lead_source",
    "Lead Status": "lead_status",
    "Address - City": "city",
    "Age": "age",
    "Gender": "gender",
    "Policy Type": "policy_type",
    "Premium Amount": "premium_amount",
    "Follow Up Count": "follow_up_count",
    "Agent Name": "agent_name",
    "Lead Date": "lead_date",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lead export (one row per exported lead record)."""
    return spark.read.schema(RAW_LEADS_SCHEMA).parquet(table_path(data_dir, "crm_leads"))


def read_lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed of lead changes delivered after the export."""
    return spark.read.schema(LEAD_CHANGES_SCHEMA).parquet(table_path(data_dir, "lead_changes"))


def read_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals created from leads."""
    return spark.read.schema(DEALS_SCHEMA).parquet(table_path(data_dir, "deals"))


def read_lead_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing spend on lead sources, one row per invoice line."""
    return spark.read.schema(LEAD_COSTS_SCHEMA).parquet(table_path(data_dir, "lead_costs"))


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The CSV files under a path, those with the same first line together."""
    lines = spark.read.text(path).select(
        "value", F.monotonically_increasing_id().alias("at"), F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
    )
    first = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "at").alias("header"))
    files = first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"))
    return [row["files"] for row in files.collect()]  # names of files, no rows of them


def read_leads_csv(spark: SparkSession, path: str, null_tokens: tuple[str, ...] = CSV_NULL_TOKENS) -> DataFrame:
    """Read lead exports written as CSV files with a header row.

    Columns are found by their header, either the CRM's (``Address - City``)
    or the column's own name (``city``); spaces around a header don't count.
    Their order may differ from file to file, further columns are ignored, and
    an optional column that a file lacks is null. A file without one of the
    columns in ``CRM_HEADERS`` is refused.

    Text stays exact, with its spaces, quotes, commas and line breaks. Cells
    that are one of ``null_tokens`` become null. ``tags`` is split at ``|``.
    """
    parts = []
    for files in _files_by_header(spark, path):
        cells = (
            spark.read.option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .csv(files)
        )
        headers = [header.strip() for header in cells.columns]
        places = {CRM_HEADERS.get(header, header): i for i, header in enumerate(headers)}
        missing = [header for header, column in CRM_HEADERS.items() if column not in places]
        if missing:
            raise ValueError(f"{files[0]} lacks the columns {', '.join(missing)}")
        cells = cells.toDF(*[f"_{i}" for i in range(len(headers))])
        columns = []
        for field in RAW_LEADS_SCHEMA:
            cell = F.col(f"_{places[field.name]}") if field.name in places else F.lit(None).cast("string")
            cell = F.when(~cell.isin(*null_tokens), cell)
            cell = F.split(cell, r"\|") if isinstance(field.dataType, T.ArrayType) else cell
            columns.append(cell.cast(field.dataType).alias(field.name))
        parts.append(cells.select(*columns))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], _nullable(RAW_LEADS_SCHEMA))


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(field.name, field.dataType) for field in schema])


def write_leads_csv(df: DataFrame, path: str, null_token: str = "NA") -> None:
    """Write lead rows as CSV with a header; arrays are joined with '|'."""
    out = df
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            c = F.col(f.name)
            out = out.withColumn(f.name, F.when(c.isNull(), F.lit(None)).otherwise(F.concat_ws("|", c)))
    (
        out.write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", null_token)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .mode("errorifexists")
        .csv(path)
    )
