"""Daily lead intake kept from the export read as a stream.

The export arrives in row_no order. A streaming aggregation keyed by the
eleven-column dedupe key keeps, in Spark's state store, each key's first
row (smallest row_no) and the batch time it was first seen. Partial
aggregation combines the copies of a key map-side before the shuffle, so a
key holding a large share of the rows costs no more than any other, and
each micro-batch touches only the state of the keys it carries: its cost
does not grow with the rows kept before.

A key first seen in the current micro-batch is new: its first row is
written, with per-day partial counts, as parts under the batch id. The
daily table is the sum of all partial counts, so a late batch updates the
past days it touches. A replayed micro-batch keeps its batch time (Spark
stores it in the offset log) and supersedes its own parts.

No watermark is set: a copy can arrive months later and must still be
recognised, so the key state lives as long as the stream (use the RocksDB
state store provider on a cluster).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.functions.measures import is_won
from leadflow.functions.text import parse_lead_date
from leadflow.schema import DEDUPE_KEY, RAW_LEADS_SCHEMA
from leadflow.sources.store import PartLog, TableStore
from leadflow.streaming.sources import export_stream

KEPT_SCHEMA = T.StructType([RAW_LEADS_SCHEMA[c] for c in ("row_no", *DEDUPE_KEY, "lead_date")])
DAY_SCHEMA = T.StructType(
    [
        T.StructField("lead_day", T.DateType()),
        T.StructField("leads", T.LongType()),
        T.StructField("premium", T.DoubleType()),
        T.StructField("won", T.LongType()),
    ]
)


@dataclass
class IntakeStream:
    checkpoint: str
    kept: PartLog
    days: PartLog

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "IntakeStream":
        return cls(f"{root}/_checkpoint", PartLog(spark, f"{root}/kept"), PartLog(spark, f"{root}/days"))

    @classmethod
    def for_input(cls, spark: SparkSession, data_dir: str) -> "IntakeStream":
        return cls.at(spark, TableStore.for_input(spark, data_dir, area="streams").location("intake"))


def first_rows(rows: DataFrame) -> DataFrame:
    """Per dedupe key: the first row's row_no and lead_date, first and last batch time seen.

    In a stream, ``current_timestamp()`` is the micro-batch time, the same
    for all rows of a batch and increasing from batch to batch.
    """
    stamped = rows.withColumn("_seen", F.current_timestamp())
    return stamped.groupBy(*DEDUPE_KEY).agg(
        F.min(F.struct("row_no", "lead_date")).alias("_first"),
        F.min("_seen").alias("_first_seen"),
        F.max("_seen").alias("_last_seen"),
    )


def new_rows(updated: DataFrame) -> DataFrame:
    """Keys of an update batch that were first seen in that batch, as kept rows."""
    fresh = updated.where(F.col("_first_seen") == F.col("_last_seen"))
    return fresh.select(F.col("_first.row_no").alias("row_no"), *DEDUPE_KEY, F.col("_first.lead_date").alias("lead_date"))


def day_partials(kept: DataFrame) -> DataFrame:
    dated = kept.withColumn("lead_day", parse_lead_date("lead_date")).where(F.col("lead_day").isNotNull())
    return dated.groupBy("lead_day").agg(
        F.count(F.lit(1)).alias("leads"),
        F.sum("premium_amount").alias("premium"),
        F.count_if(is_won()).alias("won"),
    )


def daily_intake(out: IntakeStream) -> DataFrame:
    return out.days.read(DAY_SCHEMA).groupBy("lead_day").agg(
        F.sum("leads").alias("leads"), F.sum("premium").alias("premium"), F.sum("won").alias("won")
    )


def run_intake_stream(spark: SparkSession, rows_stream: DataFrame, out: IntakeStream) -> None:
    def write_batch(updated: DataFrame, batch_id: int) -> None:
        kept = out.kept.spark.read.parquet(out.kept.append(new_rows(updated), batch_id))
        out.days.append(day_partials(kept), batch_id)

    firsts = first_rows(rows_stream.select(*KEPT_SCHEMA.names))
    query = (
        firsts.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", out.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_intake_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily intake after streaming ``crm_leads.parquet`` of ``data_dir``."""
    out = IntakeStream.for_input(spark, data_dir)
    run_intake_stream(spark, export_stream(spark, data_dir, "crm_leads.parquet"), out)
    return daily_intake(out)


# DuckDB statement of the final daily table over a view ``crm_leads``.
STREAM_INTAKE_BY_DAY_SQL = """
WITH kept AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (
      PARTITION BY lead_id, last_name, lead_source, lead_status, city, age, gender, policy_type,
                   premium_amount, follow_up_count, agent_name ORDER BY row_no) AS occurrence FROM crm_leads) numbered
  WHERE occurrence = 1),
dated AS (SELECT *, CASE WHEN regexp_full_match(lead_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         THEN TRY_CAST(lead_date AS DATE) END AS lead_day FROM kept)
SELECT lead_day, COUNT(*) AS leads, SUM(premium_amount) AS premium,
       COUNT(*) FILTER (WHERE lead_status = 'Closed Won') AS won
FROM dated WHERE lead_day IS NOT NULL GROUP BY 1
"""
