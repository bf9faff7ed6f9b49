"""Exact quantiles of large columns without gathering the column anywhere.

Spark's exact ``percentile`` keeps a map of every distinct value of a group in
one buffer, which does not fit for a global median over billions of distinct
premiums. Here each wanted rank is searched between two bounds. Approximate
quantiles of the values between them bring the bounds together by a factor of
some thousands; counting the values below and between them proves that the rank
lies there. Once few enough values are left, they are counted one by one. A
hundred thousand rows take one such step, hundreds of billions three.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000

# Values between the bounds of a rank that may be counted one by one.
FEW = 10_000


@dataclass
class _Search:
    """A rank of a column, with the closed interval that holds its value."""

    column: str
    rank: int  # from 0
    inside: int  # values strictly between the bounds
    low: float | None = None  # no bound yet
    high: float | None = None
    before: int = 0  # values up to ``low``
    slack: float = 2 / ACCURACY
    value: float | None = None

    def between(self) -> Column:
        x = F.col(self.column)
        return (x > self.low if self.low is not None else x.isNotNull()) & (x < self.high if self.high is not None else F.lit(True))

    def guesses(self) -> Column:
        """Values around the rank, from the values between the bounds."""
        place = self.rank - self.before
        shares = [max(0.0, (place - 1) / self.inside - self.slack), min(1.0, (place + 2) / self.inside + self.slack)]
        return F.percentile_approx(F.when(self.between(), F.col(self.column)), shares, ACCURACY)

    def counts(self, low: float, high: float) -> Column:
        x = F.col(self.column)
        return F.struct(F.count_if(x < low), F.count_if(x <= low), F.count_if(x < high), F.count_if(x <= high))

    def tighten(self, low: float, high: float, counts: tuple[int, int, int, int]) -> None:
        below_low, to_low, below_high, to_high = counts
        if not below_low <= self.rank < to_high:
            self.slack *= 4  # the guess missed the rank
        elif self.rank < to_low:
            self.value = low
        elif self.rank >= below_high:
            self.value = high
        else:
            self.low, self.high, self.before, self.inside = low, high, to_low, below_high - to_low


def _values_at(df: DataFrame, ranks: dict[str, set[int]], sizes: dict[str, int]) -> dict[tuple[str, int], float]:
    """The value at each rank of each column, counted from 0 in rising order."""
    searches = [_Search(c, rank, sizes[c]) for c in ranks for rank in sorted(ranks[c])]
    while wide := [s for s in searches if s.value is None and s.inside > FEW]:
        bounds = [row[:2] for row in df.agg(*[s.guesses() for s in wide]).first()]
        counts = df.agg(*[s.counts(*b) for s, b in zip(wide, bounds)]).first()
        for s, b, n in zip(wide, bounds, counts):
            s.tighten(*b, n)
    narrow = [s for s in searches if s.value is None]
    if narrow:
        cells = F.array(*[F.when(s.between(), F.struct(F.lit(i).alias("i"), F.col(s.column).alias("x"))) for i, s in enumerate(narrow)])
        found = df.select(F.explode(F.array_compact(cells)).alias("cell")).groupBy("cell.i", "cell.x").count().collect()
        for i, s in enumerate(narrow):
            left = s.rank - s.before
            for x, n in sorted((r["x"], r["count"]) for r in found if r["i"] == i):
                if left < n:
                    s.value = x
                    break
                left -= n
    return {(s.column, s.rank): s.value for s in searches}


def linear_quantiles(
    df: DataFrame, columns: list[str], probabilities: list[float]
) -> dict[str, dict[float, float | None]]:
    """Exact quantiles with linear interpolation at position p * (n - 1).

    Columns are read as DOUBLE; nulls are skipped. A column without values
    gives None. ``p = 0.5`` is the median: the middle value, or the mean of
    the two middle values for an even count. ``df`` is read a few times.
    """
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    sizes = values.agg(*[F.count(c).alias(c) for c in columns]).first().asDict()
    places = {c: {p: p * (sizes[c] - 1) for p in probabilities} for c in columns if sizes[c]}
    ranks = {c: {f(x) for x in own.values() for f in (math.floor, math.ceil)} for c, own in places.items()}
    at = _values_at(values, ranks, sizes)

    out: dict[str, dict[float, float | None]] = {c: dict.fromkeys(probabilities) for c in columns}
    for c, own in places.items():
        for p, place in own.items():
            low, high = at[c, math.floor(place)], at[c, math.ceil(place)]
            out[c][p] = low + (high - low) * (place - math.floor(place))
    return out


def medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact median of each column (mean of the two middle values for an even count)."""
    return {c: found[0.5] for c, found in linear_quantiles(df, columns, [0.5]).items()}
