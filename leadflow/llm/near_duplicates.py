"""Near-duplicate detection on word shingles with bottom-k sketches.

A document's set is its distinct shingles of five words. Two documents are
linked when their sets have a Jaccard similarity of 0.85 or more, and linked
documents form groups, of which the one with the smallest id is kept.

1. One hash function numbers the shingles; the ``SKETCH`` smallest numbers of a
   set are its sketch. Documents with equal sets continue as one.
2. Inverted lists of the retained values show which sketches overlap. Linked
   documents share at least ``least_overlap`` values, so they meet in a list of
   one of their rarest values; common passages never bring documents together.
3. A list isn't expanded into pairs. Its members are compared with one centre,
   the member with the fewest values of its own, on full sets. Members that
   aren't linked with the centre can still be linked with each other; but then
   both differ from the centre in some of the same shingles, and only documents
   that share such a difference are paired, estimated and verified. A group of
   near copies thus costs in proportion to its size.

Full sets decide every link. A pair of similarity 0.85 escapes step 2 with a
probability of about one in a million, and a more similar one more rarely.
"""

from __future__ import annotations

import hashlib
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 5
PERCENT = 85  # least similarity
SKETCH = 32
MISS = 1e-6

# Largest share of two linked sets that may differ, of the sum of their sizes.
_DIFFER = (100 - PERCENT) / (100 + PERCENT)

# Groups with more members than this get a second look at their centre.
CROWD = 32

# Ids up to this number are broadcast (8 bytes each); more are joined by a shuffle.
BROADCAST_IDS = 1_000_000

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_BASE = 0x9E3779B97F4A7C15


def _powers(n: int, base: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


_tables = [np.ones(0, np.uint64), np.ones(0, np.uint64)]


def shingle_hashes(text: bytes | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles.

    Fewer words than a shingle takes count as one shingle; no words, none. The
    hash of a stretch of text comes from running sums of its bytes times powers
    of a base, so all shingles are hashed in a few array steps.
    """
    text = b" ".join((text or b"").translate(_LOWER).split())
    if not text:
        return np.empty(0, np.uint64)
    raw = np.frombuffer(text, np.uint8)
    if len(raw) > len(_tables[0]):
        size = max(1 << 16, 2 * len(raw))
        _tables[:] = _powers(size, _BASE), _powers(size, pow(_BASE, -1, 1 << 64))
    spaces = np.flatnonzero(raw == 32)
    starts, ends = np.append(0, spaces + 1), np.append(spaces, len(raw))
    n = max(1, len(starts) - words + 1)
    starts, ends = starts[:n], ends[-n:]
    sums = np.append(np.uint64(0), np.cumsum((raw + np.uint64(7)) * _tables[0][: len(raw)]))
    h = (sums[ends] - sums[starts]) * _tables[1][starts]
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h = (h ^ (h >> np.uint64(33))) * np.uint64(factor)
    return np.unique(h ^ (h >> np.uint64(33)))


def least_overlap(size: int) -> int:
    """Values that sketches of linked documents share at least, for a set of this size.

    A small set is its own sketch, and so may its partner's be; beyond that, each of the smallest
    values of the union is shared with the probability of the similarity.
    """
    if size * 100 <= SKETCH * PERCENT:
        return -(-size * PERCENT // 100)
    j, below, t = PERCENT / 100, 0.0, 0
    while (below := below + comb(SKETCH, t) * j**t * (1 - j) ** (SKETCH - t)) < MISS:
        t += 1
    return max(1, t - max(0, SKETCH - size))


def _id(key: str, text: str) -> Column:
    """The key; for a null one, a number from the text that is larger than usual keys, so that real ones come first."""
    return F.coalesce(F.col(key), text_id(F.col(text)))


def text_id(*values: Column) -> Column:
    """A number of 2^62 or more that equal values share."""
    return F.shiftrightunsigned(F.xxhash64(*values), 2) + F.lit(1 << 62)


def sketch_sets(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: id, keyed (whether its key isn't null), n (size of its set), set_id (equal for equal sets), sketch."""

    def sketch(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts.to_pylist():
            h = shingle_hashes(t)
            digest = hashlib.blake2b(h.tobytes(), digest_size=16).digest()
            rows.append({"n": len(h), "set_id": digest, "sketch": h[:SKETCH].view(np.int64)})
        kind = [("n", pa.int64()), ("set_id", pa.binary()), ("sketch", pa.list_(pa.int64()))]
        return pa.array(rows, pa.struct(kind))

    udf = F.arrow_udf(sketch, "struct<n: bigint, set_id: binary, sketch: array<bigint>>")
    found = udf(F.col(text).cast("binary")).alias("s")
    return documents.select(_id(key, text).alias("id"), F.col(key).isNotNull().alias("keyed"), found).select("id", "keyed", "s.*")


def full_sets(documents: DataFrame, ids: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The whole sets (id, set) of the documents whose ids are given."""

    def hashes(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_hashes(t).view(np.int64) for t in texts.to_pylist()], pa.list_(pa.int64()))

    few = ids.count() <= BROADCAST_IDS
    wanted = documents.select(_id(key, text).alias("id"), F.col(text).cast("binary").alias("text"))
    wanted = wanted.join(F.broadcast(ids) if few else ids, "id", "left_semi")
    return wanted.select("id", F.arrow_udf(hashes, "array<bigint>")("text").alias("set"))


def overlapping_sketches(sets: DataFrame, stage) -> DataFrame:
    """Pairs (id, centre) of documents that meet in the list of a rare value."""
    values = sets.select("id", "n", F.size("sketch").alias("m"), F.explode("sketch").alias("value"))
    shared = stage(values.groupBy("value").agg(F.count(F.lit(1)).alias("df")).filter("df > 1"), "shared_values")
    by_rarity = F.sort_array(F.collect_list(F.struct("df", "value")))
    listed = values.join(shared, "value").groupBy("id", "n", "m").agg(by_rarity.alias("shared"))
    # The rarest values, own ones first, up to where linked documents must have met.
    least = F.get(F.array(*[F.lit(least_overlap(n)) for n in range(SKETCH + 1)]), F.least("n", F.lit(SKETCH)).cast("int"))
    longest = F.when(F.col("n") > SKETCH, least_overlap(SKETCH + 1)).otherwise(least)
    own = F.col("m") - F.size("shared")
    places = F.col("m") - longest + 1 - own
    rare = listed.filter(places > 0).select("id", own.alias("own"), F.explode(F.slice("shared", 1, places)).alias("s"))
    rare = stage(rare.select("id", "own", "s.value"), "rare_values")
    first = F.min(F.struct("own", F.xxhash64("id"), "id"))["id"].alias("centre")
    centres = stage(rare.groupBy("value").agg(first, F.count(F.lit(1)).alias("df")).filter("df > 1").drop("df"), "centres")
    return rare.join(centres, "value").filter("id != centre").select("id", "centre").distinct()


def _similar(shared: Column, one: Column, other: Column) -> Column:
    return 100 * shared >= PERCENT * (one + other - shared)


def _differences(members: DataFrame, whole: DataFrame) -> DataFrame:
    """What each member's set has more and less than its centre's, and whether they are linked."""
    centres = whole.select(F.col("id").alias("centre"), F.col("set").alias("centre_set"))
    sizes = [F.size("set").alias("n"), F.size("centre_set").alias("c")]
    added, removed = F.array_except("set", "centre_set"), F.array_except("centre_set", "set")
    return (
        members.join(whole, "id")
        .join(centres, "centre")
        .select("id", "centre", *sizes, added.alias("added"), removed.alias("removed"))
        .withColumn("linked", _similar(F.col("n") - F.size("added"), F.col("n"), F.col("c")))
        .withColumn("d", F.size("added") + F.size("removed"))
    )


def _better_centres(compared: DataFrame) -> DataFrame:
    """Pairs (centre, better) for large groups with a member nearer to the middle.

    Differences that most members share are the centre's own peculiarities. The
    member whose differences are closest to just those is the better centre;
    without it, all members would be paired through what they have in common.
    """
    crowds = compared.groupBy("centre").agg(F.count(F.lit(1)).alias("members")).filter(F.col("members") > CROWD)
    # One crowd can hold a third of all rows, so its members are dealt into CROWD parts. It has more
    # members than that, so what is repeated for each part stays within the size of the members.
    parts = F.explode(F.sequence(F.lit(0), F.lit(CROWD - 1))).alias("part")
    crowded = compared.select(
        "id", "centre", F.concat("added", "removed").alias("own"), F.pmod(F.xxhash64("id"), F.lit(CROWD)).cast("int").alias("part")
    ).join(crowds.select("*", parts), ["centre", "part"])
    common = (
        crowded.select("centre", "members", F.explode("own").alias("value"))
        .groupBy("centre", "members", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter("2 * n > members")
        .groupBy("centre")
        .agg(F.collect_list("value").alias("common"))
        .select("*", parts)
    )
    off = F.size("own") + F.size("common") - 2 * F.size(F.array_intersect("own", "common"))
    nearer = crowded.join(common, ["centre", "part"]).filter(off < F.size("common"))
    return nearer.groupBy("centre").agg(F.min(F.struct(off.alias("off"), "id"))["id"].alias("better"))


def links(documents: DataFrame, sets: DataFrame, stage, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Verified links (a, b) that connect all linked documents; ``sets`` has distinct sets."""
    members = stage(overlapping_sketches(sets, stage), "members")
    ids = members.select("id").union(members.select("centre")).distinct()
    whole = stage(full_sets(documents, stage(ids, "member_ids"), key, text), "member_sets")

    first = stage(_differences(members, whole), "compared")
    moved = stage(_better_centres(first), "moved_centres")
    again = members.join(moved, "centre").select(F.explode(F.array("id", "centre")).alias("id"), F.col("better").alias("centre"))
    second = _differences(again.filter("id != centre").distinct(), whole)
    compared = stage(first.join(moved, "centre", "left_anti").unionByName(second), "compared_again")

    # Least number of differences from the centre that a linked partner shares: as the one with
    # fewer differences, and as the one with more. Partners of a member linked with the centre are not.
    n, c, d = F.col("n"), F.col("c"), F.col("d")
    spread = _DIFFER * n * (1 + 100 / PERCENT)
    other = F.when(F.col("linked"), (d + _DIFFER * (c - n)) / 2).otherwise((d - _DIFFER * (n + c)) / 2)

    def differences(least: Column) -> DataFrame:
        places = d - F.greatest(F.lit(1), F.ceil(F.greatest(least, other) - 1e-6)).cast("int") + 1
        # Shingles that the centre lacks come first: few members share them.
        kept = F.slice(F.concat("added", "removed"), 1, F.greatest(places, F.lit(0)))
        return compared.select("centre", "id", "n", "d", "linked", F.explode(kept).alias("value"))

    one = differences(d - spread / 2).select("centre", "value", *[F.col(x).alias(f"{x}1") for x in ("id", "n", "d", "linked")])
    two = differences(d - spread)
    meets = (
        ((F.col("d1") < d) | ((F.col("d1") == d) & (F.col("id1") < F.col("id"))))
        & ~(F.col("linked1") & F.col("linked"))
        & (d - F.col("d1") <= _DIFFER * (n + F.col("n1")) + 1e-6)
        & (100 * F.least("n1", "n") >= PERCENT * F.greatest("n1", "n"))
    )
    pairs = one.join(two, (one["centre"] == two["centre"]) & (one["value"] == two["value"]) & meets)
    pairs = pairs.select(F.least("id1", "id").alias("a"), F.greatest("id1", "id").alias("b")).distinct()

    # Union-sketch estimate first, so that only likely pairs are given their whole sets.
    left = sets.select(F.col("id").alias("a"), F.col("sketch").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("sketch").alias("sb"))
    union = F.slice(F.sort_array(F.array_union("sa", "sb")), 1, SKETCH)
    agreed = F.size(F.array_intersect(union, F.array_intersect("sa", "sb")))
    least = F.when(F.size(union) < SKETCH, F.size(union) * PERCENT / 100).otherwise(least_overlap(SKETCH + 1))
    likely = stage(pairs.join(left, "a").join(right, "b").filter(agreed >= least).select("a", "b"), "likely_pairs")
    one, two = (whole.select(F.col("id").alias(x), F.col("set").alias(f"set_{x}")) for x in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    verified = likely.join(one, "a").join(two, "b").filter(_similar(common, F.size("set_a"), F.size("set_b")))
    with_centre = first.select("id", "centre", "linked").union(compared.select("id", "centre", "linked")).filter("linked")
    return with_centre.select("id", "centre").union(verified.select("a", "b")).toDF("a", "b")


def components(edges: DataFrame, stage) -> DataFrame:
    """Smallest reachable id (``component``) of every id that has an edge (a, b).

    Edges are turned in rounds into stars around ever smaller ids: first every
    larger neighbour of an id, then every smaller one, is tied to the smallest
    id next to it. The number of rounds grows with the logarithm of the longest
    path, and each round's edges are stored.
    """

    def tie(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            edges = edges.union(edges.select("b", "a"))
        smallest = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        tied = edges.join(smallest, "a")
        if larger:
            return tied.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        return tied.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).filter("a != b").distinct()

    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    edges, before = stage(edges, "edges"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003), F.sum(F.col("b") % 1_000_003)).first()
        if state == before or not state[0]:
            break
        before, edges = state, stage(tie(tie(edges, True), False), "edges")
    smallest = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(smallest)


def group_near_duplicates(documents: DataFrame, stage, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document (``key``): n_shingles, component_id and kept.

    ``stage(df, name)`` stores an intermediate table where all executors reach
    it and reads it back. A document without words is linked with nothing and
    kept. Copies are grouped whatever their number, and other columns are ignored.

    A row with a null key is kept only if no row with a key has its text; a group
    of such rows alone has a number from a text as its ``component_id``. Rows that
    repeat a key and its text share one verdict; ``keep_one_of_each`` leaves one
    of them.
    """
    sketched = stage(sketch_sets(documents, key, text), "sketches")
    first = F.min(F.struct("id", "n", "sketch")).alias("first")
    sets = stage(sketched.filter("n > 0").groupBy("set_id").agg(first).select("set_id", "first.*"), "distinct_sets")
    groups = stage(components(links(documents, sets, stage, key, text), stage), "components")
    named = sets.select("set_id", "id").join(groups, "id", "left")
    named = stage(named.select("set_id", F.coalesce("component", "id").alias("component")), "named_sets")
    component = F.coalesce("component", "id")
    return sketched.select("id", "keyed", "n", "set_id").join(named, "set_id", "left").select(
        F.when(F.col("keyed"), F.col("id")).cast(documents.schema[key].dataType).alias(key),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def keep_one_of_each(documents: DataFrame, stage, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near copies, also where keys are null or repeated.

    Rows whose key doesn't tell them apart are told apart by key and text, so
    different texts under one key are different documents.
    """
    unclear = documents.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter((F.col("n") > 1) | F.col(key).isNull())
    unclear = stage(unclear.select(F.col(key).alias("__unclear"), F.lit(True).alias("__shared")), "unclear_keys")
    if unclear.isEmpty():
        groups = group_near_duplicates(documents, stage, key, text)
        dropped = stage(groups.filter(~F.col("kept")).select(key), "near_duplicates")
        return documents.join(dropped, key, "left_anti").select(*documents.columns)
    marked = documents.join(unclear, F.col(key).eqNullSafe(F.col("__unclear")), "left")
    row = F.when(F.col("__shared"), text_id(F.col(key), F.col(text))).otherwise(F.col(key))
    marked = marked.withColumn("__row", row)
    groups = group_near_duplicates(marked.select("__row", text), stage, "__row", text)
    dropped = stage(groups.filter(~F.col("kept")).select("__row"), "near_duplicates")
    left = marked.join(dropped, "__row", "left_anti")
    once = left.filter("__shared").dropDuplicates(["__row"])
    return left.filter("__shared is null").unionByName(once).select(*documents.columns)
