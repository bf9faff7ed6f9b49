"""Benchmark decontamination with one automaton over word sequences.

Test items (questions, answers) are normalised to words. A window of ``window``
consecutive item words marks a text that repeats it; an item with fewer words is
one window. Each distinct benchmark word gets a character of its own, so an item
becomes a short string, and a document is coded the same way (a word no item
uses becomes ``\\0``).

One Aho-Corasick automaton holds every item in seeds of half a window, end to
end: whatever window a document repeats, one whole seed lies within it. Seeds
found in the one scan of a document grow in both directions as far as document
and item agree. The automaton thus has about a node per benchmark word, where
the windows themselves would need thirteen. Word positions map back to
characters of the original text.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13

# Word characters are digits, letters and everything outside ASCII; A-Z count as a-z.
_NORMALISE = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256)
)

RESULT = (
    "struct<n_words: bigint, n_hit: bigint, items: array<string>, "
    "word_ranges: array<struct<first: int, last: int>>, "
    "spans: array<struct<start: int, end: int>>>"
)
_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("word_ranges", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ]
)


def words_of(text: bytes) -> list[bytes]:
    """The normalised words of a UTF-8 text."""
    return text.translate(_NORMALISE).split()


class Passages:
    """The windows of some benchmark items, ready to be found in texts."""

    def __init__(self, items: tuple[tuple[str | None, bytes], ...], window: int):
        self.codes: dict[bytes, str] = {}
        self.window = window
        owners: dict[str, set[str]] = {}
        for item_id, text in items:
            ids = owners.setdefault("".join(map(self._code, words_of(text))), set())
            if item_id is not None:
                ids.add(item_id)
        step = (window + 1) // 2
        seeds: dict[str, list[tuple[int, str, set[str]]]] = {}
        for item, ids in owners.items():
            size = step if len(item) >= window else max(1, len(item))
            for i in range(0, len(item) - size + 1, size):
                seeds.setdefault(item[i : i + size], []).append((i, item, ids))
        self.automaton = ahocorasick.Automaton() if seeds else None
        for seed, places in seeds.items():
            self.automaton.add_word(seed, (len(seed), places))
        if seeds:
            self.automaton.make_automaton()

    def _code(self, word: bytes) -> str:
        if word not in self.codes:
            n = len(self.codes) + 1
            self.codes[word] = chr(n if n < 0xD800 else n + 0x800)  # skips the surrogates
        return self.codes[word]

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Ranges of words (first, last) that repeat windows, and the ids of the items they come from."""
        ranges, found, done = [], set(), {}
        if not self.automaton or not words:
            return ranges, found
        text = "".join([self.codes.get(w, "\0") for w in words])
        for end, (size, places) in self.automaton.iter(text):
            for i, item, ids in places:
                shift = end - size + 1 - i  # where the item would begin in the text
                if done.get((item, shift), -1) >= end:
                    continue
                first, last = end - size + 1, end
                while first > max(shift, 0) and text[first - 1] == item[first - 1 - shift]:
                    first -= 1
                while last + 1 < min(shift + len(item), len(text)) and text[last + 1] == item[last + 1 - shift]:
                    last += 1
                done[item, shift] = last
                if last - first + 1 >= min(self.window, len(item)):
                    ranges.append((first, last))
                    found |= ids
        return ranges, found


@lru_cache(maxsize=1)
def _passages(items: tuple[tuple[str | None, bytes], ...], window: int) -> Passages:
    """The passages of these items; a worker keeps them between tasks."""
    return Passages(items, window)


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _character_spans(text: bytes, ranges: list[tuple[int, int]]) -> list[dict]:
    """Word ranges as character offsets (end exclusive) of the original text."""
    raw = np.frombuffer(text, np.uint8)
    inside = np.concatenate(([False], np.frombuffer(text.translate(_NORMALISE), np.uint8) != 32, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    characters = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    return [
        {"start": int(characters[edges[2 * first]]), "end": int(characters[edges[2 * last + 1]])}
        for first, last in ranges
    ]


def scan_text(text: bytes | None, before: dict | None, passages: Passages) -> dict:
    """Contamination of one text, added to what earlier item blocks found in it."""
    text = text or b""
    words = words_of(text)
    ranges, found = passages.find(words)
    if before:
        ranges += [(r["first"], r["last"]) for r in before["word_ranges"]]
        found |= set(before["items"])
    ranges = _merged(ranges)
    return {
        "n_words": len(words),
        "n_hit": sum(last - first + 1 for first, last in ranges),
        "items": sorted(found),
        "word_ranges": [{"first": a, "last": b} for a, b in ranges],
        "spans": _character_spans(text, ranges) if ranges else [],
    }


def _scanner(items, window: int):
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        passages = _passages(items.value, window)
        return pa.array([scan_text(t.as_py(), b.as_py(), passages) for t, b in zip(texts, before)], _ARROW)

    return F.arrow_udf(scan, RESULT).asNondeterministic()  # so that a later filter doesn't run it twice


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_bytes: int = 16 << 20,
    output: str = "contamination",
) -> DataFrame:
    """Add a column that tells which benchmark items a text contains, and where.

    The column holds ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``items`` (ids of the items found, as sorted strings) and
    ``spans`` (character offsets of the passages). A null or empty text has no
    words; an item without words matches nothing; items that share an id count
    as one, and an item whose id is null marks words but isn't listed.

    One scan finds up to ``block_bytes`` of benchmark text, some 200 MB in a
    worker's memory. Only a still larger benchmark is scanned for block by
    block, with the findings so far checkpointed in between.
    """
    size = F.coalesce(F.octet_length(item_text), F.lit(0)).cast("long")
    total = benchmark.agg(F.sum(size)).first()[0] or 0
    n_blocks = -(-total // block_bytes) or 1
    rows = benchmark.select(F.col(item_id).cast("string"), F.col(item_text).cast("binary"))
    block = F.pmod(F.xxhash64(item_text), F.lit(n_blocks))
    found = documents.withColumn(output, F.lit(None).cast(RESULT))
    for k in range(n_blocks):
        if k:
            found = found.checkpoint()
        # One block of the benchmark, of bounded size.
        items = rows.filter(block == k) if n_blocks > 1 else rows
        items = tuple(sorted({(r[0], bytes(r[1])) for r in items.collect() if r[1]}, key=str))
        shared = documents.sparkSession.sparkContext.broadcast(items)
        found = found.withColumn(output, _scanner(shared, window)(F.col(text).cast("binary"), F.col(output)))
    return found


def is_contaminated(found: str = "contamination", share: float = 0.05) -> Column:
    """True where benchmark passages make up at least ``share`` of a text's words."""
    hit, words = F.col(f"{found}.n_hit"), F.col(f"{found}.n_words")
    return (hit > 0) & (hit * round(1 / share) >= words)


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Only the documents that aren't contaminated, with their own columns."""
    name = "__contamination"
    return find_contamination(documents, benchmark, output=name, **options).filter(~is_contaminated(name)).drop(name)
