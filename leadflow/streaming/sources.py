"""File stream sources for the change feed and the export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.schema import LEAD_CHANGES_SCHEMA, RAW_LEADS_SCHEMA


def file_stream(
    spark: SparkSession, folder: str, pattern: str, schema, files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet tables named by ``pattern`` in ``folder``, read as files arrive, oldest first.

    A table is a single file or a directory of files. The braces make the path
    a pattern in any case, which is what lets a stream read a single file.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder}/{{{pattern}}}")


def change_feed_stream(spark: SparkSession, folder: str, pattern: str = "lead_changes*.parquet", files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, folder, pattern, LEAD_CHANGES_SCHEMA, files_per_trigger)


def export_stream(spark: SparkSession, folder: str, pattern: str = "crm_leads*.parquet", files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, folder, pattern, RAW_LEADS_SCHEMA, files_per_trigger)
