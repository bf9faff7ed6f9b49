"""Incremental ingest of weekly export batches into a de-duplicated lead table.

Each run reads the batches newer than the last one recorded, keeps the rows
whose eleven-column key was not seen in an earlier batch (or earlier in the
same batch by row_no), and appends them as a committed part of the table.
The part's commit record is also the progress mark: a run that stops before
committing leaves nothing visible, and the next run redoes those batches;
a run after the last batch finds nothing to do. Every batch has a part and a
record of its own. A backlog is still de-duplicated in one pass: rows are
ordered by batch, then row_no, so the result equals taking batch by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.schema import DEDUPE_KEY, RAW_LEADS_SCHEMA
from leadflow.sources.export import read_leads
from leadflow.sources.store import PartLog, TableStore

INGEST_COLUMNS = ("row_no", *DEDUPE_KEY, "lead_date", "exported_at")
INGEST_SCHEMA = T.StructType([RAW_LEADS_SCHEMA[c] for c in INGEST_COLUMNS])


def _batch_key(ts: F.Column) -> F.Column:
    return F.unix_micros(ts)


def new_rows(batch_rows: DataFrame, seen: DataFrame) -> DataFrame:
    """Rows of the batches whose key is new: first within them, absent from ``seen``.

    Of the history only rows that share a key's hash with the batches take part
    in the full comparison, so a small batch doesn't move the whole history.
    """
    first = Window.partitionBy(*DEDUPE_KEY).orderBy(F.col("exported_at").asc(), F.col("row_no").asc())
    firsts = batch_rows.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1).drop("_n")
    key_hash = F.xxhash64(*DEDUPE_KEY).alias("_hash")
    met = seen.select(*DEDUPE_KEY, key_hash).join(batch_rows.select(key_hash).distinct(), "_hash", "left_semi")
    keys = met.select(*[F.col(c).alias(f"_s_{c}") for c in DEDUPE_KEY])
    cond = [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in DEDUPE_KEY]
    return firsts.join(keys, cond, "left_anti")


def ingest_table(spark: SparkSession, data_dir: str) -> PartLog:
    return PartLog(spark, TableStore.for_input(spark, data_dir, area="ingest").location("leads"))


def run_ingest(
    spark: SparkSession,
    data_dir: str,
    log: PartLog | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Ingest pending batches; ``max_batches`` stops early (to resume later)."""
    log = log or ingest_table(spark, data_dir)
    export = read_leads(spark, data_dir).select(*INGEST_COLUMNS)
    done = log.last_key()
    pending = export.select(_batch_key(F.col("exported_at")).alias("b")).distinct()
    if done is not None:
        pending = pending.where(F.col("b") > done)
    batches = [r["b"] for r in pending.orderBy("b").collect()]
    if max_batches is not None:
        batches = batches[:max_batches]
    if batches:
        key = _batch_key(F.col("exported_at"))
        rows = export.where(key.between(batches[0], batches[-1]))
        log.append_each(new_rows(rows, log.read(INGEST_SCHEMA)), key, batches)
    return log.read(INGEST_SCHEMA)


def incremental_lead_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The de-duplicated lead table after every export batch has been ingested."""
    return run_ingest(spark, data_dir).select(*INGEST_COLUMNS)


# DuckDB statement of the final ingested table over a view ``crm_leads``.
INCREMENTAL_LEAD_INGEST_SQL = """
SELECT row_no, lead_id, last_name, lead_source, lead_status, city, age, gender, policy_type, premium_amount,
       follow_up_count, agent_name, lead_date, exported_at
FROM (SELECT *, ROW_NUMBER() OVER (
        PARTITION BY lead_id, last_name, lead_source, lead_status, city, age, gender, policy_type,
                     premium_amount, follow_up_count, agent_name
        ORDER BY exported_at, row_no) AS occurrence FROM crm_leads) numbered
WHERE occurrence = 1
"""
