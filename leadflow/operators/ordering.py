"""Global row positions without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one
task. Instead the rows are range-partitioned and sorted by Spark, each row
gets its partition and its place within the partition, and a tiny table of
per-partition counts (one row per partition, a bounded size) turns those
into global positions through a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.sources.store import storage_root

_LOCAL_BITS = 33


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column numbering the rows in ``order``.

    Rows equal in every ordering column receive distinct positions in an
    unspecified order. The ordered rows are checkpointed to the shared
    checkpoint folder, so the positions are fixed once and survive the loss
    of an executor.
    """
    storage_root(df.sparkSession)  # makes sure a reliable checkpoint folder is set
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = ordered.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    joined = ordered.withColumn("_pid", part).join(F.broadcast(offsets), "_pid")
    return joined.withColumn(name, (F.col("_offset") + local + F.lit(1)).cast("bigint")).drop(
        "_mid", "_pid", "_offset"
    )
