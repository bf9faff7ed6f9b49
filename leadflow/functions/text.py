"""Text rules: lead-date parsing and the normal form of category values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A lead date is text of exactly four, two and two ASCII digits joined by '-'.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_lead_date(text: str | Column) -> Column:
    """The date named by YYYY-MM-DD text, or null for anything else.

    No trimming; impossible calendar dates such as 2024-02-30 give null.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(DATE_TEXT_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def is_bad_date_text(text: str | Column) -> Column:
    """Text present but not a valid YYYY-MM-DD calendar date."""
    t = F.col(text) if isinstance(text, str) else text
    return t.isNotNull() & parse_lead_date(t).isNull()


def normal_form(value: str | Column) -> Column:
    """Trim, collapse inner white space to one space and lower-case."""
    v = F.col(value) if isinstance(value, str) else value
    trimmed = F.regexp_replace(v, r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))


# Exact gender spellings the cleaned table maps; every other spelling passes through.
GENDER_MAP = {"M": "Male", "FEMALE": "Female"}


def standard_gender(gender: str | Column = "gender") -> Column:
    g = F.col(gender) if isinstance(gender, str) else gender
    out = g
    for raw, clean in reversed(list(GENDER_MAP.items())):
        out = F.when(g == F.lit(raw), F.lit(clean)).otherwise(out)
    return out
