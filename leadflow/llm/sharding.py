"""Consistent hashing with virtual nodes and bounded loads.

Keys and virtual nodes are hashed onto a ring of ``CELLS`` cells, and a key
belongs to the next virtual node clockwise. Every shard has a capacity. Where
more keys belong to a shard than it may hold, the surplus continues clockwise
to the next shard with room, so balance is guaranteed while every other key
stays where plain consistent hashing puts it.

Only the number of keys per cell decides who moves. Those counts, at most
``CELLS`` of them for any amount of data, are settled on the driver; the rows
themselves are numbered within their cells and looked up in the resulting plan.
"""

from __future__ import annotations

import hashlib
import json
from bisect import bisect_left

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CELLS = 1 << 16
VIRTUAL_NODES = 256


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[int]:
    """The shard that each cell belongs to."""
    nodes = sorted(
        (int.from_bytes(hashlib.sha256(f"{shard}/{i}".encode()).digest()[:8]), shard)
        for shard in range(shards)
        for i in range(virtual_nodes)
    )
    places = [place for place, _ in nodes]
    step = (1 << 64) // CELLS
    return [nodes[bisect_left(places, cell * step) % len(nodes)][1] for cell in range(CELLS)]


def capacities(total: int, shards: int, headroom: float = 0.0) -> list[int]:
    """Rows that each shard may hold; without headroom they add up to the total."""
    if headroom:
        return [-int(-total * (1 + headroom) // shards)] * shards
    return [total // shards + (shard < total % shards) for shard in range(shards)]


def plan_moves(counts: dict[int, int], shards: int, headroom: float = 0.0, virtual_nodes: int = VIRTUAL_NODES):
    """Which rows of each cell go to which shard: (cell, first, last, shard, slot) tuples.

    Rows ``first`` to ``last`` of a cell take the shard's slots from ``slot`` on.
    """
    owner = ring(shards, virtual_nodes)
    room = capacities(sum(counts.values()), shards, headroom)
    filled = [0] * shards
    plan = []

    def place(cell: int, first: int, n: int, shard: int) -> int:
        taken = min(n, room[shard] - filled[shard])
        if taken > 0:
            plan.append((cell, first, first + taken - 1, shard, filled[shard]))
            filled[shard] += taken
        return max(taken, 0)

    surplus = []
    for cell in sorted(counts):
        taken = place(cell, 0, counts[cell], owner[cell])
        if taken < counts[cell]:
            surplus.append((cell, taken, counts[cell] - taken))
    # Cells where a run of another owner begins: the stops on the way round.
    stops = [cell for cell in range(CELLS) if owner[cell] != owner[cell - 1]] or [0]
    for cell, first, n in surplus:
        at = bisect_left(stops, cell)
        while n:
            taken = place(cell, first, n, owner[stops[at % len(stops)]])
            first, n, at = first + taken, n - taken, at + 1
    return plan


def assign_shards(
    rows: DataFrame, key: list[str], shards: int, headroom: float = 0.0, virtual_nodes: int = VIRTUAL_NODES
) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 within a shard).

    Without headroom the row counts of any two shards differ by one at most;
    with it, no shard holds more than (1 + headroom) times the mean and fewer
    rows move when shards are added. Null keys are a value like any other, and
    rows that share a key stay separate rows. The key should be close to
    unique, since the rows of one cell are numbered in one task.
    """
    spark = rows.sparkSession
    place = F.xxhash64(*key)
    cell = F.shiftrightunsigned(place, 48).cast("int")
    counts = {r[0]: r[1] for r in rows.groupBy(cell).count().collect()}
    plan = json.dumps(plan_moves(counts, shards, headroom, virtual_nodes))
    # One row per cell and one more for each move: bounded by the ring's size.
    moves = spark.range(1).select(F.explode(F.from_json(F.lit(plan), "array<array<bigint>>")).alias("m")).select(
        *[F.col("m")[i].alias(f"__{name}") for i, name in enumerate(("cell", "first", "last", "shard", "slot"))]
    )
    order = Window.partitionBy("__own_cell").orderBy("__place", *rows.columns)
    numbered = (
        rows.withColumn("__place", place).withColumn("__own_cell", cell).withColumn("__n", F.row_number().over(order) - 1)
    )
    here = (F.col("__own_cell") == F.col("__cell")) & F.col("__n").between(F.col("__first"), F.col("__last"))
    return numbered.join(F.broadcast(moves), here).select(
        *[c for c in rows.columns if c not in ("shard", "slot")],
        F.col("__shard").cast("int").alias("shard"),
        (F.col("__slot") + F.col("__n") - F.col("__first")).alias("slot"),
    )
