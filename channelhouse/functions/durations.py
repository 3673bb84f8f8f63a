"""Video durations from ISO 8601 text, in two readings.

``iso`` reads days, hours, minutes and seconds. ``legacy`` keeps figures
comparable with an older parser that knew only minutes and seconds and had no
end anchor, so hour-long videos read as 0 seconds. Both are Column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard reading: 'P', optional days, then optionally 'T' and at least one of
# hours, minutes, seconds, in that order.
ISO_PATTERN = r"^P(?:([0-9]+)D)?(?:T(?=[0-9])(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?\z"

# Legacy reading: the longest prefix 'PT[<n>M][<n>S]' of a text starting 'PT'.
LEGACY_PATTERN = r"^PT(?:([0-9]+)M)?(?:([0-9]+)S)?"

SHORT_MAX_SECONDS = 60
LONG_OVER_SECONDS = 120


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part(c: Column, pattern: str, group: int) -> Column:
    text = F.regexp_extract(c, pattern, group)
    return F.when(text == "", F.lit(0).cast("bigint")).otherwise(text.try_cast("bigint"))


def iso_seconds(c: Column | str) -> Column:
    """86400 D + 3600 H + 60 M + S; null for 'P0D', malformed text and null."""
    c = _col(c)
    days, hours, minutes, seconds = (_part(c, ISO_PATTERN, g) for g in (1, 2, 3, 4))
    total = F.try_add(
        F.try_add(F.try_multiply(days, F.lit(86400)), F.try_multiply(hours, F.lit(3600))),
        F.try_add(F.try_multiply(minutes, F.lit(60)), seconds))
    valid = c.rlike(ISO_PATTERN) & (c != "P") & (c != "P0D")
    return F.when(valid, total.cast("bigint"))


def legacy_seconds(c: Column | str) -> Column:
    """60 M + S from the 'PT[<n>M][<n>S]' prefix; null unless the text starts 'PT'."""
    c = _col(c)
    total = F.try_add(F.try_multiply(_part(c, LEGACY_PATTERN, 1), F.lit(60)),
                      _part(c, LEGACY_PATTERN, 2))
    return F.when(c.startswith("PT"), total.cast("bigint"))


def duration_minutes(c: Column | str) -> Column:
    """Fractional minutes of the iso reading; 'P0D' is 0.0."""
    c = _col(c)
    return F.when(c == "P0D", F.lit(0.0)).otherwise(iso_seconds(c) / F.lit(60.0))


def length_class(seconds: Column | str, short_max: int = SHORT_MAX_SECONDS,
                 long_over: int = LONG_OVER_SECONDS) -> Column:
    """'short' up to short_max, 'long' above long_over, 'mid' between, null if unknown."""
    s = _col(seconds)
    return (F.when(s <= short_max, "short")
            .when(s > long_over, "long")
            .when(s.isNotNull(), "mid"))
