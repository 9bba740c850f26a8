"""Row numbering and halo chunks for trailing windows over long ordered series.

A trailing frame ("this bar and the 20 before it") is naturally a window
partitioned by series key.  With only a few keys (two currency pairs, three
timeframes) that is a handful of tasks however long the history grows.  Here a
series is numbered without a whole-series window, cut into fixed-size chunks,
and every chunk gets a copy of the ``halo`` rows before it, so a frame of up
to ``halo + 1`` rows is exact inside each chunk:

1. ``number_rows``: rows are counted per ``(key, span)`` (a coarse time span),
   a small per-key window over those counts gives each span's offset, and
   ``row_number`` inside each span adds the local position.
2. ``halo_chunks``: row ``k`` belongs to chunk ``(k-1) // size`` and is also
   copied into the next chunk when it is among the last ``halo`` rows of its
   own, flagged ``__home = false``.

Callers window by ``(key, __chunk)`` ordered by ``__ord`` and keep home rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veld.functions.time import time_bucket


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], span_col: str,
                span: str = "1 day") -> DataFrame:
    """Adds ``__ord``: 1-based position of each row in its key's order.

    ``span_col`` is a time column that is non-decreasing in ``order``; it only
    groups rows into spans for the two-level count.
    """
    keys = list(keys)
    d = df.withColumn("__span", time_bucket(span_col, span))
    counts = d.groupBy(*keys, "__span").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*keys).orderBy("__span").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    local = Window.partitionBy(*keys, "__span").orderBy(*order)
    return (
        d.join(offsets, [*keys, "__span"])
        .withColumn("__ord", F.row_number().over(local) + F.col("__offset"))
        .drop("__span", "__offset")
    )


def halo_chunks(numbered: DataFrame, size: int, halo: int) -> DataFrame:
    """Adds ``__chunk`` and ``__home``; rows near a chunk's end are repeated in the next one."""
    if halo >= size:
        raise ValueError("halo must be smaller than the chunk size")
    idx = F.col("__ord") - 1
    chunk = F.floor(idx / size).cast("long")
    in_tail = F.pmod(idx, F.lit(size)) >= size - halo
    copies = F.when(in_tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return (
        numbered.withColumn("__copy", F.explode(copies))
        .withColumn("__chunk", chunk + F.col("__copy"))
        .withColumn("__home", F.col("__copy") == 0)
        .drop("__copy")
    )


def latest(df: DataFrame, by: Sequence[str], n: int = 10) -> DataFrame:
    """The ``n`` rows greatest in ``by`` (a preview); planned as a top-k, not a full sort."""
    return df.orderBy(*[F.col(c).desc() for c in by]).limit(n)


def chunk_window(keys: Sequence[str]) -> Window:
    """Window spec for frames inside a chunk, ordered by the row number."""
    return Window.partitionBy(*keys, "__chunk").orderBy("__ord")


def dense_index(df: DataFrame, name: str = "__idx") -> DataFrame:
    """Adds ``name``: 0..n-1, unique and dense, without moving rows between partitions.

    Rows are numbered inside their partition; one count per partition (a few
    rows) gives each partition's offset.  The input is read twice, so the caller
    persists it: both passes must see the same partitions in the same order.
    """
    d = df.withColumn("__pid", F.spark_partition_id()).withColumn("__mid", F.monotonically_increasing_id())
    counts = d.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return d.join(F.broadcast(offsets), "__pid").withColumn(name, F.col("__off") + local).drop(
        "__pid", "__mid", "__off"
    )
