"""De-duplication operators.

Both are hash aggregations, so Spark combines map-side before the shuffle and a
key holding many rows never has to sit in one sorted window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


ROWS_PER_TASK = 200_000


def spread(df: DataFrame, *keys: str, rows: DataFrame | None = None) -> DataFrame:
    """``df`` dealt out by ``keys`` to so many tasks that each gets about ``ROWS_PER_TASK`` rows.

    The rows of ``rows`` are counted instead when that is cheaper.  Aggregates over ``keys`` and further columns then need no other shuffle, and
    the memory of a task does not grow with the table.  Spark sizes tasks by
    compressed bytes, which can be a small part of what their rows take.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-(df if rows is None else rows).count() // ROWS_PER_TASK))
    return df.repartition(tasks, *keys)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows (a file delivered twice, a row extracted twice) count once."""
    return df.dropDuplicates()


def row_hash(columns: Sequence[str]) -> Column:
    """128 bits that stand for a row's values in ``columns``; nulls count as values of their own."""
    values = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *reversed(values)).alias("b"))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple, columns unchanged.

    Written as ``min(struct(order..., row))`` per key: a partial aggregate keeps
    one candidate per key per task, so duplicates never travel twice.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_fields = [F.col(c).alias(f"__o{i}") for i, c in enumerate(order)]
    packed = F.struct(*order_fields, F.struct(*[F.col(c) for c in rest]).alias("__row"))
    best = df.groupBy(*keys).agg(F.min(packed).alias("__best"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"__best.__row.{c}").alias(c) for c in rest]).select(
        *df.columns
    )


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_fields = [F.col(c).alias(f"__o{i}") for i, c in enumerate(order)]
    packed = F.struct(*order_fields, F.struct(*[F.col(c) for c in rest]).alias("__row"))
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"__best.__row.{c}").alias(c) for c in rest]).select(
        *df.columns
    )
