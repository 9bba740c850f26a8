"""The prepared forex table, kept current while ticks arrive from the topic.

Bars can be merged: of two halves of a bar, the earlier tick opens it and the
later one closes it.  So a batch's ticks become partial bars that are merged into
the stored ones, and no tick is read twice.  A changed bar also changes the
indicators of the bars that look back on it.  Those lie on the same day or, near
its end, on the next days with bars; only these days are written again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veld.plans.forex import (
    INDICATOR_PERIODS,
    PREPARED_BARS_NO_RUN_TIME_SQL,
    SERIES,
    bar_points,
    bar_table,
    merge_bars,
    ticks,
    with_indicators,
)
from veld.session import stream_checkpoint, table_path, use_utc, work_dir
from veld.streaming.batches import new_records, remember_records, run_until_drained, write_batch
from veld.streaming.ticks import GOOD_TICK_RECORDS_SQL, TICK_TOPIC, decode_ticks
from veld.streaming.topics import read_topics
from veld.streaming.versioned import VersionedTable

LOOK_BACK = max(INDICATOR_PERIODS) - 1
STORED_TICKS = -1  # stands for the batch that loads the ticks stored before the stream began

# Ticks of one time are ordered: stored ones by id, then those of the topic by partition and offset.
TICK_ORDER = T.StructType(
    [
        T.StructField("from_topic", T.IntegerType()),
        T.StructField("major", T.LongType()),
        T.StructField("minor", T.LongType()),
    ]
)
PRICE = T.DecimalType(14, 6)
TICK = T.StructType(
    [
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("id", TICK_ORDER),
        T.StructField("price", PRICE),
    ]
)
BAR_SCHEMA = T.StructType(
    [
        T.StructField("pair_name", T.StringType()),
        T.StructField("timeframe", T.StringType()),
        T.StructField("bar_time", T.TimestampNTZType()),
        T.StructField("first", TICK),
        T.StructField("last", TICK),
        T.StructField("high_price", PRICE),
        T.StructField("low_price", PRICE),
        *[T.StructField(f"{kind}_{n}", T.DecimalType(16, 6)) for kind in ("ema", "atr") for n in INDICATOR_PERIODS],
        T.StructField("bar_date", T.DateType()),
    ]
)
POINTS = [*SERIES, "bar_time", "first", "last", "high_price", "low_price"]


class LiveBars:
    """Bars and indicators under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.bars = VersionedTable(spark, f"{root}/bars", BAR_SCHEMA, ["bar_date"], "pair_name", buckets=1)

    def add(self, new: DataFrame, batch_id: int) -> None:
        """Merge ticks (with their order as ``id``) into the bars and correct the indicators that depend on them."""
        work_dir(self.spark)
        points = bar_points(new).withColumn("bar_date", F.to_date("bar_time")).checkpoint()
        touched = {r.bar_date for r in points.select("bar_date").distinct().collect()}
        if not touched:
            return
        stored = self.bars.read([(day,) for day in touched], before=batch_id).select(*POINTS)
        merged = merge_bars(stored.unionByName(points.select(*POINTS))).withColumn("bar_date", F.to_date("bar_time")).checkpoint()
        days = sorted(touched | {day for day, in self.bars.versions(before=batch_id)})

        def bars(some: list[dt.date]) -> DataFrame:
            others = self.bars.read([(day,) for day in some if day not in touched], before=batch_id)
            return others.select(*POINTS, "bar_date").unionByName(merged.where(F.col("bar_date").isin(*some)))

        changed = set(touched)
        for stretch in stretches(days, touched):
            changed |= set(next_bars(bars, stretch, [day for day in days if day > stretch[-1]]))
        parts = []
        for number, stretch in enumerate(stretches(days, changed)):
            before = next_bars(bars, stretch, [day for day in reversed(days) if day < stretch[0]])
            parts.append(bars([*before, *stretch]).withColumn("stretch", F.lit(number)))
        rows = parts[0]
        for more in parts[1:]:
            rows = rows.unionByName(more)
        priced = rows.withColumns({"open_price": F.col("first.price"), "close_price": F.col("last.price")})
        done = with_indicators(priced, series=[*SERIES, "stretch"]).where(F.col("bar_date").isin(*changed))
        self.bars.replace(done, [(day,) for day in changed], batch_id)

    def table(self) -> DataFrame:
        """The prepared forex table as of the last batch."""
        stored = self.bars.read()
        return bar_table(stored.withColumns({"open_price": F.col("first.price"), "close_price": F.col("last.price")}))


def stretches(days: list[dt.date], chosen: set[dt.date]) -> list[list[dt.date]]:
    """The ``chosen`` of the sorted ``days``, those that follow each other together."""
    found, last = [], None
    for place, day in enumerate(days):
        if day in chosen:
            if last == place - 1 and found:
                found[-1].append(day)
            else:
                found.append([day])
            last = place
    return found


def next_bars(bars, stretch: list[dt.date], beyond: list[dt.date]) -> list[dt.date]:
    """The first of the days ``beyond`` that hold ``LOOK_BACK`` bars of every series of ``stretch``; all if there are fewer."""
    series, size = bars(stretch).select(*SERIES).distinct(), 1
    while size < len(beyond):
        counts = bars(beyond[:size]).groupBy(*SERIES).agg(F.count("*").alias("n"))
        if series.join(counts.where(F.col("n") >= LOOK_BACK), SERIES, "left_anti").isEmpty():
            break
        size *= 2
    return beyond[:size]


def in_order(t: DataFrame, from_topic: int, major: str, minor: str | None) -> DataFrame:
    """Ticks with their place among ticks of the same time as ``id``."""
    order = F.struct(F.lit(from_topic).alias("from_topic"), F.col(major).cast("long").alias("major"),
                     (F.col(minor) if minor else F.lit(0)).cast("long").alias("minor"))
    return t.select("pair_name", "timestamp", "bid_price", "ask_price", order.alias("id"))


def bars_batch(batch: DataFrame, batch_id: int, root: str, live: LiveBars) -> None:
    """Take in the new good ticks of a micro-batch; bad records go to ``_quarantine``."""
    decoded = decode_ticks(new_records(batch, batch_id, root)).persist()
    try:
        live.add(in_order(decoded.where("good"), 1, "partition", "offset"), batch_id)
        write_batch(decoded.where("NOT good").select("topic", "partition", "offset", "value"), f"{root}/_quarantine", batch_id)
        remember_records(decoded, batch_id, root)
    finally:
        decoded.unpersist()


def run_bars_stream(spark: SparkSession, base: str, servers: str | None = None, processing_time: str | None = None):
    """Start (or resume) the stream; the first start loads the ticks that are stored already."""
    root = table_path(spark, base, "stream/forex_bars")
    live = LiveBars(spark, root)
    if not live.bars.versions():
        live.add(in_order(ticks(spark, base), 0, "id", None), STORED_TICKS)
    stream = read_topics(spark, (TICK_TOPIC,), base, servers, table="tick_messages")
    return run_until_drained(stream, lambda df, bid: bars_batch(df, bid, root, live), stream_checkpoint(spark, root),
                             processing_time=processing_time)


def bars_stream_job(spark: SparkSession, base: str, servers: str | None = None) -> DataFrame:
    """Runs the bars stream until it is drained; returns the prepared forex table."""
    use_utc(spark)
    run_bars_stream(spark, base, servers)
    return LiveBars(spark, table_path(spark, base, "stream/forex_bars")).table()


# ------------------------------------------------- reference SQL (DuckDB)

#: Ids of stored ticks come first; those of the topic follow in order of partition and offset.
LIVE_BARS_SQL = PREPARED_BARS_NO_RUN_TIME_SQL.replace("FROM fx_ticks", f"""FROM (
    SELECT pair_name, timestamp, id, bid_price, ask_price FROM fx_ticks UNION ALL
    SELECT pair_name, timestamp, (SELECT max(id) FROM fx_ticks) + row_number() OVER (ORDER BY "partition", "offset"), bid_price, ask_price
    FROM ({GOOD_TICK_RECORDS_SQL}))""")
