"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

The rows of a group are the leaves of its tree, in order; every three
neighbouring nodes have one parent, the last one or two of a level too, up to
the group's subroot. The subroots, ordered by group, are the leaves of a last
tree, which ends in the root. A proof lists a leaf's siblings level by level, so
that anyone who holds the row and the root can check the row alone.

Digests climb by time-forward processing. Nodes are labelled in such an order
that children come before their parent. A priority queue holds digests addressed
to labels not reached yet, and each node takes its children's from the front.
The queue is external: one task sweeps a block of ``LEVELS`` levels with a heap,
and what leaves the block goes through a table in the shared folder, which Spark
sorts into the blocks above. A reversed sweep, from the root down, then delivers
to each node the end of its proof, to which a child adds its own siblings.

A group of any size is thus many blocks of at most ``FAN ** LEVELS`` rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.operators.ordering import with_positions

FAN = 3
LEVELS = 8

PROOF = "array<struct<before: string, after: string>>"
_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])


def leaf_digest(*values: Column) -> Column:
    """SHA-256 (hex) of values in order: ``-`` for a null, else UTF-8 byte count, ``:`` and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(
        F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256
    )


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest and its siblings lead to."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 (hex) of all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def climb(digests: list[str], levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """Digest of the node ``levels`` above some neighbouring nodes, and the children of every node between.

    A label is the number of the last leaf that a node has room for, then its
    level: all labels below a node are smaller. The dictionary is in label order.
    """
    width = [FAN**level for level in range(levels + 2)]

    def message(level: int, number: int, digest: str) -> tuple[int, int, int, str]:
        parent = number // FAN
        return (parent + 1) * width[level + 1] - 1, level + 1, number % FAN, digest

    top, children = digests[0], {}
    queue = [message(0, i, digest) for i, digest in enumerate(digests)] if levels else []
    while queue:
        last, level, _, digest = heapq.heappop(queue)
        run = [digest]
        while queue and queue[0][:2] == (last, level):
            run.append(heapq.heappop(queue)[3])
        children[last, level] = run
        top = sha256("".join(run).encode()).hexdigest()
        if level < levels:
            heapq.heappush(queue, message(level, last // width[level], top))
    return top, children


def descend(children: dict[tuple[int, int], list[str]], levels: int) -> list[list[tuple[str, str]]]:
    """For each leaf of a climb, its siblings level by level as (digests before it, digests after it)."""
    proofs: dict[tuple[int, int], list[tuple[str, str]]] = {}
    leaves = []
    for (last, level), run in reversed(children.items()):
        above = proofs.pop((last, level), [])
        first = last - FAN**level + 1
        for place in reversed(range(len(run))):
            proof = [("".join(run[:place]), "".join(run[place + 1 :])), *above]
            if level == 1:
                leaves.append(proof)
            else:
                proofs[first + (place + 1) * FAN ** (level - 1) - 1, level - 1] = proof
    return leaves[::-1] if levels else [[]]


def _height(n: Column) -> Column:
    """Levels above ``n`` leaves until one node remains."""
    return sum((n > F.lit(FAN**k)).cast("int") for k in range(40))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes with the levels their block spans, and the block's number."""
    levels = F.least("height", F.lit(LEVELS))
    width = F.element_at(F.array(*[F.lit(FAN**k).cast("bigint") for k in range(LEVELS + 1)]), levels + 1)
    return nodes.withColumns({"levels": levels, "block": F.call_function("div", F.col("number"), width)})


def _sweep_up(nodes: DataFrame) -> DataFrame:
    """The top node of every block."""

    def top(table: pa.Table) -> pa.Table:
        rows = table.sort_by("number")
        levels = rows["levels"][0].as_py()
        digest, _ = climb(rows["digest"].to_pylist(), levels)
        left = pa.array([rows["height"][0].as_py() - levels], pa.int32())
        return pa.table({"tree": rows["tree"][:1], "number": rows["block"][:1], "digest": [digest], "height": left})

    columns = _blocks(nodes).select("tree", "block", "number", "digest", "height", "levels")
    return columns.groupBy("tree", "block").applyInArrow(top, "tree bigint, number bigint, digest string, height int")


def _sweep_down(nodes: DataFrame, tops: DataFrame) -> DataFrame:
    """``nodes`` with their proofs, from those of the nodes on top of their blocks."""
    schema = T.StructType([*nodes.schema.fields, T.StructField("proof", T.DataType.fromDDL(PROOF))])

    def deliver(below: pa.Table, above: pa.Table) -> pa.Table:
        rows = below.sort_by("number")
        levels = rows["levels"][0].as_py()
        own = descend(climb(rows["digest"].to_pylist(), levels)[1], levels)
        end = [(step["before"], step["after"]) for step in above["proof"][0].as_py()]
        steps = [step for proof in own for step in (*proof, *end)]
        pairs = pa.StructArray.from_arrays([pa.array([s[i] for s in steps], pa.string()) for i in (0, 1)], fields=list(_STEP))
        starts = pa.array([0, *accumulate(len(proof) + len(end) for proof in own)], pa.int32())
        proofs = pa.ListArray.from_arrays(starts, pairs)
        return rows.drop_columns(["levels", "block"]).append_column("proof", proofs)

    below = _blocks(nodes).groupBy("tree", "block")
    return below.cogroup(tops.groupBy("tree", "number")).applyInArrow(deliver, schema)


def _layers(leaves: DataFrame, height: int, stage: Callable[[DataFrame, str], DataFrame]) -> list[DataFrame]:
    """The leaves, the tops of their blocks, the tops of those, and so on up to each tree's own top."""
    layers = [leaves]
    for _ in range(max(1, -(-height // LEVELS))):
        layers.append(stage(_sweep_up(layers[-1]), "merkle_nodes"))
    return layers


def build_manifest(
    rows: DataFrame,
    stage: Callable[[DataFrame, str], DataFrame],
    leaf: str = "leaf",
    group: str = "source",
    order: str = "doc_id",
    output: str = "manifest",
) -> DataFrame:
    """Add ``output``: the subroot of a row's group, the root, and the proof that leads from ``leaf`` to it.

    ``stage`` writes a table to the shared folder and reads it back. All columns
    of ``rows`` travel along, so leave long texts out. Groups go by their bytes,
    null first; rows in a group by ``order``, null first, then by ``leaf``, so
    that repeated keys and rows are leaves of their own in a fixed order. A
    column named ``output`` is replaced. No rows give no rows.
    """
    kept = [c for c in rows.columns if c != output]
    narrow = rows.select(
        F.struct(*kept).alias("row"), F.col(leaf).alias("digest"), F.col(group).alias("group"), F.col(order).alias("key")
    )
    placed = with_positions(
        stage(narrow, "merkle_leaves"), [F.col(c).asc_nulls_first() for c in ("group", "key", "digest")]
    )

    # A tree is named by the position of its first leaf.
    trees = placed.groupBy("group").agg(F.min("position").alias("tree"), _height(F.count(F.lit(1))).alias("height"))
    trees = stage(trees.withColumnRenamed("group", "name"), "merkle_trees")
    tallest, groups = trees.agg(F.max("height"), F.count(F.lit(1))).first()
    leaves = placed.join(trees, F.col("group").eqNullSafe(F.col("name"))).select(
        "row", "digest", "tree", (F.col("position") - F.col("tree")).alias("number"), "height"
    )
    layers = _layers(stage(leaves, "merkle_nodes"), tallest or 0, stage)

    subroots = with_positions(layers[-1].select("digest", F.col("tree").alias("own")), [F.col("own").asc()])
    height = next(k for k in range(40) if FAN**k >= groups)
    subroots = subroots.select(
        "own", "digest", F.lit(0).cast("bigint").alias("tree"), (F.col("position") - 1).alias("number"), F.lit(height).alias("height")
    )
    above = _layers(stage(subroots, "merkle_nodes"), height, stage)

    proven = above[-1].withColumn("proof", F.array().cast(PROOF))
    for nodes in reversed(above[:-1]):
        proven = _sweep_down(nodes, proven)
    root = above[-1].select(F.col("digest").alias("root"))
    proven = proven.crossJoin(F.broadcast(root))  # one row
    proven = stage(
        proven.select(F.col("own").alias("tree"), F.lit(0).cast("bigint").alias("number"), F.col("digest").alias("subroot"), "root", "proof"),
        "merkle_subroots",
    )
    ends = proven.select(F.col("tree").alias("own"), "subroot", "root")
    for nodes in reversed(layers[:-1]):
        proven = _sweep_down(nodes, proven)
    return proven.join(ends, F.col("tree") == F.col("own")).select("row.*", F.struct("subroot", "root", "proof").alias(output))
