"""Column builders for the measures every report shares.

Rules that hold everywhere:

* a lead is *won* when its status is exactly ``Closed Won`` and *lost* when
  exactly ``Closed Lost``; a null status is neither;
* ``r(x, k)`` rounds half away from zero to ``k`` decimals and returns DOUBLE;
* every ratio divides through ``safe_div``, so a zero denominator gives null
  instead of an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.schema import LOST, STAGES, WON


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_is(value: str, status: str | Column = "lead_status") -> Column:
    """True when the status equals ``value`` exactly, false otherwise (null too)."""
    return F.coalesce(col(status) == F.lit(value), F.lit(False))


def is_won(status: str | Column = "lead_status") -> Column:
    return status_is(WON, status)


def is_lost(status: str | Column = "lead_status") -> Column:
    return status_is(LOST, status)


def is_open(status: str | Column = "lead_status") -> Column:
    """Status present and neither closed value."""
    s = col(status)
    return s.isNotNull() & ~is_won(s) & ~is_lost(s)


def is_stage(status: str | Column = "lead_status") -> Column:
    """Status is exactly one of the six funnel stages."""
    return F.coalesce(col(status).isin(*STAGES), F.lit(False))


def safe_div(num: Column, den: Column) -> Column:
    return num / F.nullif(den, F.lit(0))


def pct(num: Column, den: Column) -> Column:
    """100 * num / den as DOUBLE; null when den is 0."""
    return safe_div(num.cast("double") * F.lit(100.0), den.cast("double"))


def r(x: Column, k: int) -> Column:
    """Round half away from zero to ``k`` decimals, as DOUBLE."""
    return F.round(x, k).cast("double")


def mean_of_rounded(x: Column) -> Column:
    """Mean of values with few decimals, taken in DECIMAL so that ties round up."""
    return F.avg(x.cast("decimal(24,12)"))


def rate_change(won: Column, leads: Column, won_before: Column, leads_before: Column) -> Column:
    """Change between two percentages, rounded half away from zero to one decimal.

    The change is one fraction of whole numbers, so no tie is lost to floating point.
    """
    won, leads, won_before, leads_before = (
        x.cast("decimal(12,0)") for x in (won, leads, won_before, leads_before)
    )
    above, below = won * leads_before - won_before * leads, leads * leads_before
    tenths = F.call_function("div", F.abs(above) * 2000 + below, F.nullif(below * 2, F.lit(0)))
    return F.signum(above.cast("double")) * tenths / 10


def count_if(cond: Column) -> Column:
    return F.count_if(cond)


def sum_if(cond: Column, value: str | Column) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds; 0 when none do."""
    return F.sum(F.when(cond, col(value)).otherwise(F.lit(0)))


def avg_if(cond: Column, value: str | Column) -> Column:
    """Mean of ``value`` over rows where ``cond`` holds; null when none do."""
    return F.avg(F.when(cond, col(value)))


def max_if(cond: Column, value: str | Column) -> Column:
    return F.max(F.when(cond, col(value)))


def exact_avg(value: str | Column) -> Column:
    """Mean of an integer column computed in DECIMAL, so half-up rounding is exact."""
    return F.avg(col(value).cast("decimal(20,0)"))


def lead_counts(prefix: str = "") -> list[Column]:
    """leads, won and the unrounded conversion rate of a group."""
    leads = F.count(F.lit(1))
    won = count_if(is_won())
    return [
        leads.alias(f"{prefix}leads"),
        won.alias(f"{prefix}won"),
        pct(won, leads).alias(f"{prefix}conversion_rate"),
    ]


def holds_value(c: Column, value) -> Column:
    """True when ``c`` equals ``value``; false when it differs or is null."""
    return F.coalesce(c == F.lit(value), F.lit(False))
