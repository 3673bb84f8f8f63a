"""Typing of the API's string leaves: counters and times.

Both are built-in Column expressions, so they stay inside whole-stage codegen
and can be pushed through projections.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A counter is plain ASCII digits; anything else (signs, spaces, decimals,
# other scripts) is not a count. \z, unlike $, also refuses a final line break.
COUNTER_PATTERN = r"^[0-9]+\z"

# UTC ISO 8601 instant: date, 'T', time, optional fraction of up to six
# digits, then 'Z'.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def counter(c: Column | str) -> Column:
    """Digits that fit in a bigint become that number; anything else null."""
    c = _col(c)
    return F.when(c.rlike(COUNTER_PATTERN), c.try_cast("bigint"))


def api_time(c: Column | str) -> Column:
    """A strict UTC ISO 8601 text becomes a timestamp; anything else null.

    The trailing 'Z' is read as the zone, so the instant does not depend on
    the session time zone. Impossible dates (Feb 30) give null.
    """
    c = _col(c)
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp"))
