"""Usage tariffs and exact rounding.

Tariff: data costs 49 ZAR per 10^9 bytes, calls 1 ZAR per minute, and one WAK
buys one ZAR.  Per-record costs are rounded half to even before they are summed;
exact costs keep the unrounded ratio.  Rounding is done on integers, so no
decimal scale or floating-point error can move a value across a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZAR_PER_GB = 49
BYTES_PER_GB = 10**9
ZAR_PER_MINUTE = 1
SECONDS_PER_MINUTE = 60
WAK_PER_ZAR = 1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_even_div(numerator: Column, denominator: int | Column) -> Column:
    """round_half_even(numerator / denominator) for long values and a positive denominator, exactly."""
    n = numerator.cast("long")
    d = denominator if isinstance(denominator, Column) else F.lit(denominator)
    rem = F.pmod(n, d)
    quot = ((n - rem) / d).cast("long")
    twice = rem * 2
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("long"))
        .when(twice > d, quot + 1)
        .when((twice == d) & (F.pmod(quot, F.lit(2)) == 1), quot + 1)
        .otherwise(quot)
    )


def total_bytes(up: str | Column = "up_bytes", down: str | Column = "down_bytes") -> Column:
    """Bytes of a data record; null when either direction is null."""
    return (_col(up) + _col(down)).cast("long")


def data_cost_wak(bytes_: str | Column) -> Column:
    """Per-record WAK cost of a data record, rounded half to even."""
    return half_even_div(_col(bytes_) * (ZAR_PER_GB * WAK_PER_ZAR), BYTES_PER_GB)


def data_cost_zar(bytes_: str | Column) -> Column:
    """Exact ZAR cost of a byte count, billed per byte."""
    return _col(bytes_).cast("double") * ZAR_PER_GB / BYTES_PER_GB


def voice_cost_wak(seconds: str | Column) -> Column:
    """Per-call WAK cost, rounded half to even; voice and video cost the same."""
    return half_even_div(_col(seconds) * (ZAR_PER_MINUTE * WAK_PER_ZAR), SECONDS_PER_MINUTE)


def voice_cost_zar(seconds: str | Column) -> Column:
    """Exact ZAR cost of call seconds, billed per second."""
    return _col(seconds).cast("double") * ZAR_PER_MINUTE / SECONDS_PER_MINUTE
