"""Time column expressions.

Source times are zone-less wall-clock values (``timestamp_ntz``).  Buckets are
computed as microsecond offsets from the epoch with ``timestampdiff`` and
``timestampadd``: plain arithmetic that keeps ``timestamp_ntz``, keeps nulls and
does not depend on the session zone.  (``date_trunc`` converts to a zoned
timestamp first, and a batch ``window()`` silently drops rows whose time is
null.)
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms accepted for event times: ``yyyy-MM-dd HH:mm:ss[.f]`` or ISO with
# ``T``, optionally followed by ``Z`` or a ``±HH:MM`` offset (which is ignored).
WALL_CLOCK_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)?$"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def width_micros(width: str | int) -> int:
    """``'15 minutes'``, ``'1 hour'`` or a number of seconds, in microseconds."""
    if isinstance(width, int):
        return width * 1_000_000
    amount, unit = width.split()
    return int(amount) * _UNIT_MICROS[unit.lower().rstrip("s")]


def time_bucket(ts: str | Column, width: str | int) -> Column:
    """Start of the ``width`` interval holding ``ts``, aligned to the epoch (so to the hour)."""
    w = width_micros(width)
    c = _col(ts)
    offset = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
    return F.timestamp_add("MICROSECOND", -F.pmod(offset, F.lit(w)), c)


def ntz_literal(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal built from its text, so no time zone is involved.

    (A naive ``datetime`` passed to ``lit`` is read in the Python process's
    zone and then converted in the session's.)
    """
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def hour_start(ts: str | Column) -> Column:
    """Start of the clock hour holding ``ts``."""
    return time_bucket(ts, "1 hour")


def whole_seconds(ts: str | Column) -> Column:
    """``ts`` cut to whole seconds."""
    return time_bucket(ts, "1 second")


def wall_clock(text: str | Column) -> Column:
    """Parse event-time text to ``timestamp_ntz``; any zone suffix is ignored.

    Returns null for text that is not one of the accepted forms.
    """
    c = F.trim(_col(text))
    return F.when(c.rlike(WALL_CLOCK_PATTERN), c.try_cast("timestamp_ntz"))


def usage_date(text: str | Column) -> Column:
    """Wall-clock calendar date of an event-time text."""
    return F.to_date(wall_clock(text))
