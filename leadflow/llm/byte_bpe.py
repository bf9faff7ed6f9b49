"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split into pre-tokens by the tokenizer's pattern. A minimal perfect
hash over the vocabulary resolves a pre-token that is a token itself with one
probe. Any other pre-token starts as a linked list of bytes, and a heap yields
the neighbouring pair with the lowest rank (the leftmost of equals) until no
pair is in the vocabulary.

Ids travel as packed little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import base64
import heapq
import os
from functools import cached_property, lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The split pattern that goes with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pre-tokens a worker remembers with their ids; at the bound it starts afresh.
MEMORY = 400_000

_MASK = (1 << 64) - 1


def _slot(h: int, seed: int, n: int) -> int:
    """Place of a 64-bit hash among n slots under a bucket's seed."""
    h = ((h ^ (seed * 0x9E3779B97F4A7C15)) * 0xBF58476D1CE4E5B9) & _MASK
    return (h ^ (h >> 31)) % n


class PerfectHash:
    """Minimal perfect hash of byte strings: n keys, n slots, one seed per bucket.

    Keys are dealt into buckets. The fullest bucket first, a seed is searched
    that sends all its keys to free slots; buckets of one key come last and
    name a free slot themselves, as a negative seed. ``get`` compares the key
    found in the slot, so other strings give None.
    """

    def __init__(self, keys: dict[bytes, int]):
        self.n, self.n_buckets = len(keys), len(keys) // 2 + 1
        buckets: list[list[tuple[int, bytes]]] = [[] for _ in range(self.n_buckets)]
        for key in keys:
            h = xxhash.xxh3_64_intdigest(key)
            buckets[h % self.n_buckets].append((h, key))
        self.seeds = [0] * self.n_buckets
        self.slots: list[tuple[bytes, int] | None] = [None] * self.n
        free = 0
        for b in sorted(range(self.n_buckets), key=lambda b: -len(buckets[b])):
            hashes = [h for h, _ in buckets[b]]
            seed = 0
            if len(hashes) == 1:
                while self.slots[free] is not None:
                    free += 1
                seed = -free - 1
            while len(hashes) > 1:
                places = [_slot(h, seed, self.n) for h in hashes]
                if len(set(places)) == len(places) and all(self.slots[p] is None for p in places):
                    break
                seed += 1
            self.seeds[b] = seed
            for h, key in buckets[b]:
                self.slots[self._place(h, seed)] = (key, keys[key])

    def _place(self, h: int, seed: int) -> int:
        return -seed - 1 if seed < 0 else _slot(h, seed, self.n)

    def get(self, key: bytes) -> int | None:
        if not self.n:
            return None
        h = xxhash.xxh3_64_intdigest(key)
        found, value = self.slots[self._place(h, self.seeds[h % self.n_buckets])]
        return value if found == key else None


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a pre-token that isn't one token, by merging from its bytes."""
    n = len(piece)
    end = list(range(1, n + 1))  # a part runs from its index to its end; the next part starts there
    before = list(range(-1, n))  # where the part to the left starts
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue  # one of the two parts has changed since
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
            if (r := ranks.get(piece[i : end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
        if i and (r := ranks.get(piece[before[i] : stop])) is not None:
            heapq.heappush(heap, (r, before[i], stop))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


class _Encoder(dict):
    """Pre-token -> packed ids, filled on demand."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.find = regex.compile(PATTERN).finditer
        self.tokens = {i: token for token, i in ranks.items()}

    @cached_property
    def whole(self) -> PerfectHash:
        return PerfectHash(self.ranks)

    def __missing__(self, pre_token: str) -> bytes:
        piece = pre_token.encode()
        whole = self.whole.get(piece)
        ids = merge_bytes(piece, self.ranks) if whole is None else [whole]
        packed = np.array(ids, "<u4").tobytes()
        if len(piece) <= 64:
            self[pre_token] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        if len(self) > MEMORY:
            self.clear()
        return b"".join(map(self.__getitem__, map(itemgetter(0), self.find(text or ""))))

    def decode(self, packed: bytes | None) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(np.frombuffer(packed or b"", "<u4").astype("=u4"))))


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks of a ``.tiktoken`` file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def encoder(content: bytes) -> _Encoder:
    """The encoder for a rank file's content; a worker keeps it between tasks."""
    return _Encoder(parse_ranks(content))


def rank_file(spark: SparkSession, path: str | None = None) -> bytes:
    """Content of a rank file (about 1 MB), by default the one in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def encode_texts(documents: DataFrame, ranks: bytes, text: str = "text", output: str = "token_ids") -> DataFrame:
    """Add the packed token ids of a text column; a null or empty text has none."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary: its size doesn't depend on the data

    def encode(texts: pa.Array) -> pa.Array:
        own = encoder(shared.value)
        return pa.array([own.encode(t.as_py()) for t in texts], pa.binary())

    return documents.withColumn(output, F.arrow_udf(encode, "binary").asNondeterministic()(F.col(text)))


def decode_ids(encoded: DataFrame, ranks: bytes, token_ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(packed: pa.Array) -> pa.Array:
        own = encoder(shared.value)
        return pa.array([own.decode(p.as_py()) for p in packed], pa.binary())

    return encoded.withColumn(output, F.arrow_udf(decode, "binary").asNondeterministic()(F.col(token_ids)))


def n_tokens(token_ids: str = "token_ids"):
    """Number of ids in a packed column."""
    return F.floor(F.octet_length(token_ids) / 4).cast("long")
