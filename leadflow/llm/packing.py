"""Packing of tokenised documents into sequences of one length with little padding.

1. Texts become token ids, each followed by an end mark. A text longer than a
   sequence is cut into full sequences and a rest.
2. Only the histogram of the lengths comes to the driver. Lengths are placed
   longest first, each into the shortest packs there are (those with most room
   left). Packs filled alike form a pattern with a count; placing a length moves
   packs from one pattern to the next, or opens new packs.
3. The packs of a pattern have neighbouring numbers, and so have the pieces of a
   length that are placed together. Every piece finds its sequence and offset by
   its rank among the pieces of its length.

The histogram and the placements depend on the sequence length, not on the number of
documents; every token is kept.
"""

from __future__ import annotations

import heapq
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadflow.operators.ordering import with_positions

CAPACITY = 4096
END = 2

# How the tokenizer splits lower-case words of printable ASCII characters.
_PLAIN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")

# Words a worker remembers with their ids (some 200 MB); at the bound it starts afresh.
MEMORY = 1_000_000


def _pack(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class WordEncoder(dict):
    """Word -> packed ids, for a tokenizer that drops white space and so never looks across it.

    A new word of plain characters is split here, so that only its unseen parts
    go through the merges; other words take the tokenizer's whole way.
    """

    def __init__(self, content: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores already
        self.tokenizer = Tokenizer.from_str(content)
        self.parts: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isprintable() and "<" not in word:  # special tokens have a "<"
            parts = _PLAIN.findall(word.lower())
            for part in parts:
                if part not in self.parts:
                    self.parts[part] = _pack([token.id for token in self.tokenizer.model.tokenize(part)])
            packed = b"".join(map(self.parts.__getitem__, parts))
        else:
            packed = _pack(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= 64:
            self[word] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text; none for a null."""
        if len(self) > MEMORY:
            self.clear()
            self.parts.clear()
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_encoder(content: str) -> WordEncoder:
    """The encoder for a tokenizer file's content; a worker keeps it between tasks."""
    return WordEncoder(content)


def tokenizer_file(spark: SparkSession, path: str | None = None) -> str:
    """Content of a tokenizer file (a few MB), by default the one in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    if "://" not in path:
        with open(path, encoding="utf-8") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0]).decode()


def encode_documents(
    documents: DataFrame, tokenizer: str, end: int = END, text: str = "text", output: str = "token_ids"
) -> DataFrame:
    """Add the token ids of a text and ``end``, as packed little-endian unsigned 32-bit integers.

    A null or empty text has the end mark alone. A column named ``output`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)  # a vocabulary: its size doesn't depend on the data
    mark = np.array([end], "<u4").tobytes()

    def encode(texts: pa.Array) -> pa.Array:
        own = word_encoder(shared.value)
        return pa.array([own.encode(t.as_py()) + mark for t in texts], pa.binary())

    return documents.withColumn(output, F.arrow_udf(encode, "binary").asNondeterministic()(F.col(text)))


def cut_pieces(encoded: DataFrame, capacity: int = CAPACITY, token_ids: str = "token_ids") -> DataFrame:
    """One row per piece of at most ``capacity`` tokens, with ``start`` and ``length``; columns of these names are replaced."""
    tokens = F.floor(F.octet_length(token_ids) / 4).cast("bigint")
    kept = [c for c in encoded.columns if c not in ("start", "length")]
    starts = F.sequence(F.lit(0).cast("bigint"), tokens - 1, F.lit(capacity).cast("bigint"))
    pieces = encoded.select(*kept, tokens.alias("length"), F.explode(starts).alias("start"))
    return pieces.withColumn("length", F.least(F.col("length") - F.col("start"), F.lit(capacity)))


def piece_ids(token_ids: str = "token_ids") -> Column:
    """The packed ids of a piece."""
    return F.substring(F.col(token_ids), (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))


def place_lengths(histogram: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where the pieces of each length go, as rows (first piece, first sequence, offset).

    Pieces are numbered from 0 by rising length. From a row's first piece on,
    neighbouring pieces go to neighbouring sequences, at the same offset.
    """
    first_piece = dict(zip(sorted(histogram), np.cumsum([0] + [histogram[n] for n in sorted(histogram)]).tolist()))
    patterns: dict[int, list[tuple[int, int]]] = {}  # room left -> (first sequence, number of sequences)
    rooms: list[int] = []  # heap of the rooms, largest first
    sequences, placed = 0, []

    def put(room: int, first: int, count: int) -> None:
        if room not in patterns:
            patterns[room] = []
            heapq.heappush(rooms, -room)
        patterns[room].append((first, count))

    for length in sorted(histogram, reverse=True):
        piece, left = first_piece[length], histogram[length]
        while left:
            room = -rooms[0] if rooms else 0
            if room < length:
                put(capacity, sequences, left)
                sequences, room = sequences + left, capacity
            first, count = patterns[room].pop()
            if not patterns[room]:
                del patterns[room]
                heapq.heappop(rooms)
            taken = min(count, left)
            placed.append((piece, first, capacity - room))
            if taken < count:
                put(room, first + taken, count - taken)
            if room > length:
                put(room - length, first, taken)
            piece, left = piece + taken, left - taken
    return np.array(sorted(placed), np.int64).reshape(-1, 3)


def pack_pieces(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces; columns of these names are replaced.

    Sequences are numbered from 0 and filled without gaps. ``order`` names
    columns that tell pieces of one length apart, so that they sort in many
    tasks. ``pieces`` is read more than once: store it first. All its columns
    are sorted along, so leave out the ids unless the sequences are to hold them.
    """
    counts = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()  # at most ``capacity`` rows
    places = place_lengths({r["length"]: r["n"] for r in counts}, capacity)
    shared = pieces.sparkSession.sparkContext.broadcast(places)

    def locate(positions: pa.Array) -> pa.Array:
        at = positions.to_numpy(zero_copy_only=False) - 1
        row = shared.value[np.searchsorted(shared.value[:, 0], at, side="right") - 1] if len(at) else np.zeros((0, 3), np.int64)
        found = [pa.array(row[:, 1] + at - row[:, 0]), pa.array(row[:, 2])]
        return pa.StructArray.from_arrays(found, ["sequence_id", "offset"])

    rows = pieces.select(F.struct(*[c for c in pieces.columns if c not in ("sequence_id", "offset")]).alias("row"))
    ranked = with_positions(rows, [F.col(f"row.{c}").asc_nulls_first() for c in ("length", *order)])
    place = F.arrow_udf(locate, "sequence_id bigint, offset bigint")
    return ranked.select("row", place("position").alias("place")).select("row.*", "place.*")
