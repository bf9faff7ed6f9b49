"""Lead state kept current from the change feed read as a stream.

The stream is first reduced to *distinct changes*: a streaming aggregation
keyed by the change content keeps each change's smallest change_id in
Spark's state store, so a redelivery, however late, folds into its first
delivery. Every micro-batch then merges the per-lead summary of the changes
it touched (see ``leadflow.operators.changes``) into the newest one and
commits the result under its batch id. Summaries merge field by field by
change order, so the state doesn't depend on how the feed was cut into
micro-batches or in which order changes arrived, and a replayed micro-batch
starts from the summary before it.

The state of all leads and the leads per stage are then published as tables,
so readers are never more than a micro-batch behind. Each costs a pass over
the leads: choose a trigger that suits their number. Changes of leads that
the export doesn't have yet wait in the summary and apply once it has them.

No watermark is set: a change counts however late it arrives, so the dedupe
state is kept for the life of the stream (use the RocksDB state store
provider on a cluster).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators.changes import (
    CHANGE_CONTENT,
    CHANGE_STATE_CTE,
    apply_summaries,
    lead_base,
    merge_summaries,
    summarize_changes,
)
from leadflow.plans.cleaned import run_cleaning
from leadflow.schema import LEAD_CHANGES_SCHEMA
from leadflow.sources.store import PartLog, TableStore
from leadflow.streaming.sources import change_feed_stream

STATE_COLUMNS = ("lead_id", "lead_status", "follow_up_count", "premium_amount", "agent_name", "last_changed_at")


@dataclass
class LeadStateStream:
    """Locations of one lead-state stream: checkpoint and the summaries after each micro-batch."""

    checkpoint: str
    summaries: PartLog

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "LeadStateStream":
        return cls(
            checkpoint=f"{root}/_checkpoint",
            summaries=PartLog(spark, f"{root}/summaries"),
        )

    @classmethod
    def for_input(cls, spark: SparkSession, data_dir: str, name: str = "lead_state") -> "LeadStateStream":
        return cls.at(spark, TableStore.for_input(spark, data_dir, area="streams").location(name))


def _summary_schema(spark: SparkSession):
    empty = spark.createDataFrame([], LEAD_CHANGES_SCHEMA)
    return summarize_changes(empty.select(*CHANGE_CONTENT, "change_id")).schema


def stage_counts(state: DataFrame) -> DataFrame:
    return state.groupBy("lead_status").agg(F.count(F.lit(1)).alias("leads"))


def current_state(base: DataFrame, out: LeadStateStream) -> DataFrame:
    spark = base.sparkSession
    return apply_summaries(base, out.summaries.newest(_summary_schema(spark)))


def run_lead_state_stream(
    spark: SparkSession, changes_stream: DataFrame, out: LeadStateStream, committed: Callable[[], object] = lambda: None
) -> None:
    """Run the stream over all available changes, then stop (resumable). ``committed`` is called after each micro-batch."""
    distinct = changes_stream.groupBy(*CHANGE_CONTENT).agg(F.min("change_id").alias("change_id"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = out.summaries.newest(_summary_schema(spark), below=batch_id)
        out.summaries.append(merge_summaries(earlier.unionByName(summarize_changes(batch))), batch_id)
        committed()

    query = (
        distinct.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", out.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def publish_state(base: DataFrame, out: LeadStateStream, store: TableStore) -> tuple[DataFrame, DataFrame]:
    """Commit the tables ``streamed_lead_state`` and ``streamed_stage_counts`` as of the last micro-batch."""
    state = store.write(current_state(base, out).select(*STATE_COLUMNS), "streamed_lead_state")
    return state, store.write(stage_counts(state), "streamed_stage_counts")


def _stream_changes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """State and stage counts after all changes that have arrived, published after every micro-batch."""
    out, store = LeadStateStream.for_input(spark, data_dir), TableStore.for_input(spark, data_dir)
    run = run_cleaning(spark, data_dir)
    base = run.store.stage(lead_base(run.clean(keep_row_no=True)), "lead_base")  # every micro-batch reads it
    tables = []
    stream = change_feed_stream(spark, data_dir, "lead_changes.parquet")
    run_lead_state_stream(spark, stream, out, lambda: tables.append(publish_state(base, out, store)))
    return tables[-1] if tables else publish_state(base, out, store)  # without new changes there may be new leads


def stream_lead_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every lead after streaming ``lead_changes.parquet`` of ``data_dir``."""
    return _stream_changes(spark, data_dir)[0]


def stream_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads per current stage after streaming ``lead_changes.parquet``; goes on from where the state stream stopped."""
    return _stream_changes(spark, data_dir)[1]


# DuckDB statements of the final stream results over ``crm_leads`` and ``lead_changes``.
STREAM_LEAD_STATE_SQL = CHANGE_STATE_CTE + """
SELECT lead_id, lead_status, follow_up_count, premium_amount, agent_name, last_changed_at FROM state
"""
STREAM_FUNNEL_COUNTS_SQL = CHANGE_STATE_CTE + """
SELECT lead_status, COUNT(*) AS leads FROM state GROUP BY 1
"""
