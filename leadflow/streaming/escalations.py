"""Alerts on open leads, kept current from the change feed read as a stream.

Each micro-batch adds its changes to a log and works out anew the alerts of the
leads it touches, from all of their changes. So a late change moves, adds or
withdraws alerts just as an early one would. What became of the alerts is
committed under the batch id: a replayed micro-batch replaces its own events, and
no alert is raised twice.

Alerts for leads long in negotiation become due as time goes on. They are found
when the lead last changes, and raised by the first micro-batch that is later.

The export may have new leads each time the stream starts, so the first
micro-batch of a run works out the alerts of all leads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators.escalations import ALERT_COLUMNS, alert_changes, escalations, raised
from leadflow.plans.tracking import first_states
from leadflow.schema import LEAD_CHANGES_SCHEMA
from leadflow.sources.store import PartLog, TableStore
from leadflow.streaming.sources import change_feed_stream

_ALERT = (
    "lead_id string, entered_at timestamp, reason string, lead_status string, raised_at timestamp, "
    "resolved_at timestamp, agent_name string, premium_amount decimal(12,4)"
)
ALERT_SCHEMA = f"{_ALERT}, raised boolean"
EVENT_SCHEMA = f"event string, {_ALERT}"


@dataclass
class AlertStream:
    """Locations of one alert stream; each log has a part for every micro-batch."""

    checkpoint: str
    changes: PartLog
    alerts: PartLog  # all alerts after the micro-batch, with those not yet due
    events: PartLog  # alerts that it raised, changed or withdrew

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "AlertStream":
        return cls(f"{root}/_checkpoint", *[PartLog(spark, f"{root}/{name}") for name in ("changes", "alerts", "events")])

    @classmethod
    def for_input(cls, spark: SparkSession, data_dir: str) -> "AlertStream":
        return cls.at(spark, TableStore.for_input(spark, data_dir, area="streams").location("escalations"))


def run_alert_stream(base: DataFrame, changes_stream: DataFrame, out: AlertStream) -> DataFrame:
    """Run the stream over all available changes, then stop (resumable); returns the alerts that stand.

    ``base`` holds the first state of each lead with its ``created_time``.
    """
    spark, done = base.sparkSession, []

    def mark_raised(alerts: DataFrame, seen: DataFrame) -> DataFrame:
        as_of = F.lit(seen.agg(F.max("changed_at")).first()[0]).cast("timestamp")
        return alerts.withColumn("raised", F.coalesce(raised(as_of), F.lit(False)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        touched = spark.read.parquet(out.changes.append(batch, batch_id)).select("lead_id").distinct()
        seen = out.changes.read(LEAD_CHANGES_SCHEMA, below=batch_id + 1)
        before = out.alerts.newest(ALERT_SCHEMA, below=batch_id)
        if done:
            leads, changes = (df.join(touched, "lead_id", "left_semi") for df in (base, seen))
            others = before.join(touched, "lead_id", "left_anti").drop("raised")
            found = escalations(leads, changes).unionByName(others)
        else:
            found = escalations(base, seen)
        found = mark_raised(found, seen)
        now = spark.read.schema(ALERT_SCHEMA).parquet(out.alerts.append(found, batch_id))
        out.events.append(alert_changes(before.where("raised"), now.where("raised")), batch_id)
        done.append(batch_id)

    query = (
        changes_stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", out.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if done:
        alerts = out.alerts.newest(ALERT_SCHEMA)
    else:  # no new changes, but there may be new leads; their events come with the next micro-batch
        seen = out.changes.read(LEAD_CHANGES_SCHEMA)
        alerts = spark.createDataFrame([], ALERT_SCHEMA).unionByName(mark_raised(escalations(base, seen), seen))  # columns as stored
    return alerts.where("raised").select(*ALERT_COLUMNS)


def stream_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts that stand after streaming ``lead_changes.parquet`` of ``data_dir``."""
    _, base = first_states(spark, data_dir)
    stream = change_feed_stream(spark, data_dir, "lead_changes.parquet")
    return run_alert_stream(base, stream, AlertStream.for_input(spark, data_dir))
