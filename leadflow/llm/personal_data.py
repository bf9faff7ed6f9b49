"""Personal data in texts: strict patterns, and learned selection of further spans.

Strict patterns with checks (number ranges, Luhn digits) find spans that always
count. High-recall generators propose more, overlapping spans: spelled-out
addresses, numbers in looser formats. Boosted trees score a proposal by its
format and its surroundings. They learn from the corpus itself: a proposal
inside a strictly confirmed span is a yes, and one that a check rules out (a
date, an order number, wrong Luhn digits) is a no. All others are what is looked
for, so they teach nothing. No feature shows the marks that only the strict
patterns need. A threshold for each kind is set on the yeses and noes of all
documents so that those above it are right at a given rate.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.boosting import BoostedTrees, fit_trees

KINDS = ("email", "ip", "card", "phone")

# Proposals that the trees are fitted on, about.
TRAINING_PROPOSALS = 50_000

SPANS = "array<struct<kind: string, start: int, end: int>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_SPELLED = re.compile(
    r"(?<!\w)[\w.%+-]{1,64}\s?(?:@|[(\[]at[)\]])\s?[\w-]{1,63}(?:\s?(?:\.|[(\[]dot[)\]])\s?[\w-]{1,63}){1,8}", re.I
)
_NUMBER = re.compile(r"\(?[0-9](?:[\x20().-]{0,2}[0-9])+")
_AT_MARK = re.compile(r"@|[(\[]at[)\]]", re.I)
_SPELLED_MARKS = [(re.compile(r"\s?(?:@|[(\[]at[)\]])\s?", re.I), "@"), (re.compile(r"\s?(?:\.|[(\[]dot[)\]])\s?", re.I), ".")]

# What a number is when it's no personal data. The first are dates and rows of four-digit groups.
_OTHER = re.compile(
    r"(?<![0-9])(?:(?:19|20)[0-9]{2}([-. ])(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12][0-9]|3[01])"
    r"|(?:0?[1-9]|[12][0-9]|3[01])([-. ])(?:0?[1-9]|[12][0-9]|3[01])\2(?:19|20)[0-9]{2}"
    r"|[0-9]{4}(?:[ -][0-9]{4}){3,})(?![0-9])"
)
_CARD_FORMAT = re.compile(r"(?=[3-6]|2[2-7])(?:[0-9]{12,19}|[0-9]{4}(?:[ -][0-9]{4,6}){2,3}(?:[ -][0-9]{3})?)")
_YEARS = re.compile(r"(?:19|20)[0-9]{2}(?:[ -]{1,3}(?:19|20)[0-9]{2})+")
_AMOUNT = r"(?:[0-9]+\.[0-9]+|[1-9][0-9]{0,2}(?:\.[0-9]{3})+)"
_AMOUNTS = re.compile(rf"{_AMOUNT}(?:[ -]{{1,2}}{_AMOUNT})*")
_NUMBERED = re.compile(
    r"(?:\b(?:order|invoice|ticket|item|article|version|isbn|issn|ref|reference|bestellung|rechnung|commande|facture|pedido|factura)"
    r"(?: (?:no|nr|number|id))?:?|#)$",
    re.I,
)
_CODE_BEFORE, _CODE_AFTER = re.compile(r"[0-9][A-Za-z_]+$"), re.compile(r"[A-Za-z_]")
_COUNTRY = re.compile(r"^\+[0-9]{1,3}(?![0-9])")
_GROUP = re.compile("[0-9]+")
_HINTS = re.compile(r"mail|phone|tel|call|fax|card|visa|ip|host|contact", re.I)

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def luhn(digits: str) -> bool:
    """Whether a number's last digit fits the others."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Found from the @ signs outwards, so that long runs of letters cost nothing."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            found.append(("email", start, free))
        at = text.find("@", max(at + 1, free))
    return found


def strict_spans(text: str) -> list[Span]:
    """Spans that the strict patterns confirm, by kind and then place."""
    found = _emails(text)
    for m in _IP.finditer(text):
        if all(int(part[-99:]) <= 255 and not part[:-99].strip("0") for part in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


def proposals(text: str) -> list[Span]:
    """Spans that might be personal data; one place can be proposed for several kinds."""
    found = [("email", m.start(), m.end()) for m in _SPELLED.finditer(text)] if _AT_MARK.search(text) else []
    for m in _NUMBER.finditer(text):
        found += _numbers(text, m.start(), m.end())
    return found


def _numbers(text: str, first: int, last: int) -> Iterator[Span]:
    """Stretches of a run of digit groups that have as many digits as a kind needs.

    Numbers that stand side by side form one run, so each may start and end at any group.
    """
    groups = [m.span() for m in _GROUP.finditer(text, first, last)]
    for i, (start, _) in enumerate(groups):
        n = longest = 0
        for j in range(i, len(groups)):
            size = groups[j][1] - groups[j][0]
            n, longest, end = n + size, max(longest, size), groups[j][1]
            if n > 19:
                break
            if n < 7 and j - i != 3:
                continue
            opened = text[start - 1 : start] == "(" and ")" in text[start:end]
            span = (start - opened, end)
            whole = i == 0 and j == len(groups) - 1
            # A part of a decimal number or of a row of small figures is no phone number.
            cut = (i > 0 and text[groups[i - 1][1] : start] == ".") or (j + 1 < len(groups) and text[end : groups[j + 1][0]] == ".")
            if j - i == 3 and n <= 12 and text.count(".", start, end) == 3:
                yield "ip", *span
            if n >= 12:
                yield "card", *span
            if 7 <= n <= 15 and (whole or (longest >= 3 and not cut)):
                yield "phone", *span


def _plain_address(spelled: str) -> str:
    for mark, plain in _SPELLED_MARKS:
        spelled = mark.sub(plain, spelled)
    return spelled


def ruled_out(text: str, span: Span) -> bool:
    """Whether a check shows that a proposal isn't personal data of its kind."""
    kind, start, end = span
    inside = text[start:end]
    if kind == "email":
        last = _plain_address(inside).rsplit(".", 1)[-1]
        return len(last) < 2 or last.isdigit()
    if kind == "card":
        return not luhn(_digits(inside)) or not _CARD_FORMAT.fullmatch(inside)
    if kind == "ip":
        return " " in inside or any(int(part) > 255 for part in re.findall("[0-9]+", inside))
    before = text[max(0, start - 60) : start]
    near = max(0, start - 20)
    return bool(
        any(near + m.start() < end and start < near + m.end() for m in _OTHER.finditer(text[near : end + 20]))
        or _YEARS.fullmatch(inside)
        or _AMOUNTS.fullmatch(inside)
        or _NUMBERED.search(before.rstrip("0123456789 ().-"))
        or _CODE_BEFORE.search(before)
        or _CODE_AFTER.match(text, end)
    )


def features(text: str, span: Span) -> list[float]:
    """Format and surroundings of a proposal, with addresses in their plain form.

    Phone numbers are described by their groups of digits, however those are parted.
    """
    kind, start, end = span
    inside, before = text[start:end], text[max(0, start - 30) : start]
    if kind == "email":
        inside = _plain_address(inside)
    elif kind == "phone":
        inside = " ".join(_GROUP.findall(inside))
    digits = _digits(inside)
    groups = re.findall("[0-9]+", inside) or [""]
    return [
        KINDS.index(kind),
        len(inside),
        len(digits),
        len(groups),
        max(map(len, groups)),
        min(map(len, groups)),
        len(groups[-1]),
        len(set(digits)),
        *(inside.count(c) for c in "(-. @"),
        kind == "card" and luhn(digits),
        max(int(g or 0) if len(g) < 9 else 999 for g in groups) <= 255,
        before[-1:].isalnum(),
        text[end : end + 1].isalnum(),
        bool(_HINTS.search(before)),
    ]


@dataclass
class SpanModel:
    """Trees and the grade from which on a proposal of each kind is taken."""

    trees: BoostedTrees
    thresholds: dict[str, int]


def _overlaps(span: Span, others: list[Span]) -> bool:
    return any(span[1] < end and start < span[2] for _, start, end in others)


def _confirmed(text: str, span: Span, strict: list[Span]) -> list[str]:
    """Strict spans of the same kind that a proposal lies inside."""
    return [text[start:end] for kind, start, end in strict if kind == span[0] and start <= span[1] and span[2] <= end]


def _grades(scores: np.ndarray) -> np.ndarray:
    """Scores in steps of a twentieth in log odds, so that few counts describe all of them."""
    scores = np.clip(scores, 1e-9, 1 - 1e-9)
    return np.floor(20 * np.log(scores / (1 - scores))).astype(int)


def _threshold(counts: dict[int, list[int]], precision: float) -> int | None:
    """Lowest grade from which on ``precision`` are yes; ``counts`` has noes and yeses by grade.

    It lies halfway between the last yes and the next no, as others needn't look quite like a yes. A step down must add more yeses than noes, so a stray yes among the noes doesn't let those in.
    """
    noes = yeses = gained = 0
    lowest = None
    for grade in sorted(counts, reverse=True):
        no, yes = counts[grade]
        noes, yeses, gained = noes + no, yeses + yes, gained + yes - no
        if yes and gained > 0 and yeses >= precision * (noes + yeses):
            lowest, gained = grade, 0
    if lowest is None:
        return None
    below = max((grade for grade in counts if grade < lowest and counts[grade][0]), default=-abs(lowest))
    return (lowest + below + 1) // 2


def _answer(text: str, span: Span, strict: list[Span]) -> bool | None:
    """Whether a proposal is right, or None if nothing shows it, as for a part of a confirmed number.

    A phone number is also right without its country code.
    """
    if around := _confirmed(text, span, strict):
        kind, start, end = span
        whole = {_digits(a) for a in around}
        if kind == "phone":
            whole |= {_digits(_COUNTRY.sub("", a)) for a in around}
        return True if kind == "email" or _digits(text[start:end]) in whole else None
    return False if _overlaps(span, strict) or ruled_out(text, span) else None


def fit_spans(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    precision: float = 0.98,
    training_proposals: int = TRAINING_PROPOSALS,
) -> SpanModel:
    """Fit trees on a bounded sample of proposals, and thresholds on those of all documents.

    The sample has an equal share for the yeses and the noes of each kind, so a
    rare kind is learned beside a frequent one. A kind's threshold is the lowest
    grade of a yes from which on at least ``precision`` of all its proposals
    that have an answer are yeses. A kind without any yes gets no threshold.
    """

    def describe(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts.to_pylist():
            strict = strict_spans(t or "")
            answers = [(_answer(t, s, strict), s) for s in proposals(t or "")]
            out.append([[float(answer), *features(t, s)] for answer, s in answers if answer is not None])
        return pa.array(out, pa.list_(pa.list_(pa.float64())))

    found = F.arrow_udf(describe, "array<array<double>>")(text)
    described = documents.select(key, F.posexplode(found).alias("place", "row")).select(
        F.col("row")[1].cast("int").alias("kind"),
        F.col("row")[0].cast("int").alias("answer"),
        F.pmod(F.xxhash64(key, "place"), F.lit(1_000_000)).alias("draw"),
        "row",
    )
    described = described.persist(StorageLevel.DISK_ONLY)
    try:
        sizes = described.groupBy("kind", "answer").count().collect()
        most = training_proposals / (2 * len(KINDS))
        drawn = F.lit(False)
        for kind, answer, n in sizes:
            drawn |= (F.col("kind") == kind) & (F.col("answer") == answer) & (F.col("draw") < int(1_000_000 * min(1.0, most / n)))
        rows = described.filter(drawn).select("row").toArrow().column(0).to_pylist()
        rows = np.array(sorted(rows), float).reshape(len(rows), -1 if rows else 2)
        model = SpanModel(fit_trees(rows[:, 1:], rows[:, 0], trees=40), {})

        def grade(rows: pa.Array) -> pa.Array:
            whole = np.array(rows.to_pylist(), float).reshape(len(rows), -1 if len(rows) else 2)
            return pa.array(_grades(model.trees.predict(whole[:, 1:])), pa.int32())

        graded = described.select("kind", "answer", F.arrow_udf(grade, "int")("row").alias("grade"))
        counts: dict[int, dict[int, list[int]]] = {}
        for kind, answer, at, n in graded.groupBy("kind", "answer", "grade").count().collect():
            counts.setdefault(kind, {}).setdefault(at, [0, 0])[answer] += n
    finally:
        described.unpersist()
    found = {KINDS[kind]: _threshold(of_kind, precision) for kind, of_kind in sorted(counts.items())}
    return SpanModel(model.trees, {kind: grade for kind, grade in found.items() if grade is not None})


def _choose(text: str, spans: list[Span]) -> list[Span]:
    """Those of overlapping spans that together cover most, without overlaps.

    Kinds with a check of their own go before phone numbers; then the most digits, the fewest spans
    and the most even ones count.
    """
    spans = sorted(spans, key=lambda s: s[2])
    ends = [end for _, _, end in spans]
    best: list[tuple[int, int, int, int]] = [(0, 0, 0, 0)]
    before: list[int] = []
    for at, (kind, start, end) in enumerate(spans):
        n = len(_digits(text[start:end]))
        worth = (0, n, -1, -n * n) if kind == "phone" else (end - start, 0, -1, 0)
        before.append(bisect_right(ends, start, 0, at))
        best.append(max(best[-1], tuple(a + b for a, b in zip(best[before[-1]], worth))))
    chosen, at = [], len(spans)
    while at:
        if best[at] == best[at - 1]:
            at -= 1
        else:
            chosen.append(spans[at - 1])
            at = before[at - 1]
    return chosen


def select_spans(texts: list[str | None], model: SpanModel | None) -> list[list[Span]]:
    """Strict spans of each text, and further ones with a sufficient score that overlap no other."""
    found = [strict_spans(t or "") for t in texts]
    if model is None or not model.thresholds:
        return found
    open_ones = [
        (i, s)
        for i, t in enumerate(texts)
        for s in proposals(t or "")
        if s[0] in model.thresholds and not _overlaps(s, found[i]) and not ruled_out(t, s)
    ]
    if open_ones:
        grades = _grades(model.trees.predict(np.array([features(texts[i], s) for i, s in open_ones], float)))
        taken: dict[int, list[Span]] = {}
        for grade, (i, span) in zip(grades.tolist(), open_ones):
            if grade >= model.thresholds[span[0]]:
                taken.setdefault(i, []).append(span)
        for i, spans in taken.items():
            chosen = _choose(texts[i], spans)
            found[i] += [(kind, start - (kind == "phone" and texts[i][start - 1 : start] == "+"), end) for kind, start, end in chosen]
    return [sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])) for spans in found]


def find_personal_data(
    documents: DataFrame, model: SpanModel | None = None, text: str = "text", output: str = "personal_data"
) -> DataFrame:
    """Add the spans of personal data: kind and character offsets, by kind and place.

    ``output`` has ``strict`` (confirmed by patterns alone) and ``spans`` (all).
    A null or empty text has none.
    """

    def dicts(spans: list[Span]) -> list[dict]:
        return [{"kind": kind, "start": start, "end": end} for kind, start, end in spans]

    def find(texts: pa.Array) -> pa.Array:
        whole = texts.to_pylist()
        rows = [{"strict": dicts(strict_spans(t or "")), "spans": dicts(s)} for t, s in zip(whole, select_spans(whole, model))]
        return pa.array(rows, pa.struct([("strict", _ARROW_SPANS), ("spans", _ARROW_SPANS)]))

    return documents.withColumn(
        output, F.arrow_udf(find, f"struct<strict: {SPANS}, spans: {SPANS}>").asNondeterministic()(F.col(text))
    )


def redact(text: str | None, spans: list[Span]) -> str | None:
    """The text with a mark such as ``[EMAIL]`` in place of each span; overlapping ones share the first's."""
    if not spans:
        return text
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_personal_data(documents: DataFrame, model: SpanModel | None = None, text: str = "text") -> DataFrame:
    """The documents with personal data replaced by marks; a null text stays null."""

    def clean(texts: pa.Array) -> pa.Array:
        whole = texts.to_pylist()
        return pa.array([redact(t, s) for t, s in zip(whole, select_spans(whole, model))], pa.string())

    return documents.withColumn(text, F.arrow_udf(clean, "string").asNondeterministic()(F.col(text)))
