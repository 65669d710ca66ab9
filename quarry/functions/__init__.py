"""Column expressions shared by the jobs; all run JVM-side inside whole-stage codegen."""

from quarry.functions.columns import (
    DAY_TEXT,
    INTEGER_TEXT,
    SENTINELS,
    day_in_year,
    nullify_sentinels,
    parse_day,
    percentage,
    strip_prefix,
    to_count,
    trim_ws,
)

__all__ = [
    "DAY_TEXT",
    "INTEGER_TEXT",
    "SENTINELS",
    "day_in_year",
    "nullify_sentinels",
    "parse_day",
    "percentage",
    "strip_prefix",
    "to_count",
    "trim_ws",
]
