"""Scalar column expressions.

All are compositions of built-in Spark SQL functions, so they stay inside
whole-stage code generation and never cross into Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder texts the point-of-sale export writes when a value was lost.
SENTINELS = ("UNKNOWN", "ERROR")

# Count text: an optional minus and one or more digits, nothing else ("\z" also rejects a trailing newline).
INTEGER_TEXT = r"^-?[0-9]+\z"

# Day text: exactly four, two and two digits separated by hyphens; there is no year 0000.
DAY_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_count(c: Column | str) -> Column:
    """Integer text to a 64-bit integer; anything else (``''``, spaces, ``+1``, ``1.5``, overflow) is NULL."""
    c = _c(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def parse_day(c: Column | str) -> Column:
    """``YYYY-MM-DD`` text naming a real calendar day to a date; other text is NULL.

    The pattern fixes the shape; the cast then rejects days that do not exist (2023-02-30).
    """
    c = _c(c)
    return F.when(c.rlike(DAY_TEXT), c.try_cast("date"))


def percentage(num: Column | str, den: Column | str) -> Column:
    """``num / den * 100`` in doubles; NULL when either side is NULL or ``den`` is 0."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double")) * F.lit(100.0)


def nullify_sentinels(c: Column | str, tokens: tuple[str, ...] = SENTINELS) -> Column:
    """The value, or NULL when it equals one of ``tokens`` exactly (case and spaces count)."""
    c = _c(c)
    return F.when(~c.isin(*tokens) | c.isNull(), c)


def trim_ws(c: Column | str) -> Column:
    """Strip white space, newlines and other Unicode spaces included, from both ends."""
    return F.regexp_replace(_c(c), r"(?U)^\s+|\s+$", "")


def strip_prefix(c: Column | str, prefix: str, replacement: str) -> Column:
    """Replace a literal leading ``prefix`` with ``replacement``; other values pass unchanged."""
    c = _c(c)
    return F.when(c.startswith(prefix), F.concat(F.lit(replacement), F.substring(c, len(prefix) + 1, 1 << 30))).otherwise(c)


def day_in_year(key: Column | str, year: int = 2023, seed: int = 42) -> Column:
    """A day of ``year`` chosen by hashing ``seed`` and ``key``: spread evenly, equal on every run and retry.

    The hash is the first 32 bits of MD5 of ``"<seed>:<key>"``, an input-only function
    that SQL engines other than Spark can reproduce for checking.
    """
    first = _dt.date(year, 1, 1)
    days = (_dt.date(year + 1, 1, 1) - first).days
    text = F.concat_ws(":", F.lit(str(seed)), _c(key))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return F.date_add(F.lit(first), F.pmod(h, F.lit(days)).cast("int"))
