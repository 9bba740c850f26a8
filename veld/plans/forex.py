"""Forex ticks: OHLC bars, indicators, conversion rates and previews.

Ticks of two currency pairs (MRVZAR, WAKMRV) are stored with an insert-order
``id``; a tick may be stored twice under a new id.  Bars of the mid price are
built per pair for M1 with one aggregate over the ticks; M30 and H1 roll up
from the M1 bars, so each tick is aggregated once.  The indicators run over
bars.

Scale notes: bars grow with the time span, not with tick volume, but there
are only six (pair, timeframe) series, so trailing frames run over halo chunks
(``veld.operators.ordered``) rather than one window per series.  Prices are
exact decimals; the project's indicators are computed on integer millionths
and rounded half away from zero, so no floating error reaches the output.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veld.functions.time import hour_start, time_bucket, width_micros
from veld.operators.dedup import first_per_key
from veld.operators.ordered import chunk_window, halo_chunks, latest, number_rows
from veld.session import table_path, use_utc, work_dir
from veld.sources import sinks
from veld.sources.tables import read_table

# Bar timeframes and their widths.
TIMEFRAMES = {"M1": "1 minute", "M30": "30 minutes", "H1": "1 hour"}
# Bars per trailing frame of the project's indicators.
INDICATOR_PERIODS = (8, 21)
# Series rows per chunk when running trailing frames.
CHUNK_ROWS = 20_000
MICRO = 1_000_000
SERIES = ["pair_name", "timeframe"]


def ticks(spark: SparkSession, base: str) -> DataFrame:
    """The stored tick table."""
    return read_table(spark, base, "fx_ticks")


def mid_price(bid: str = "bid_price", ask: str = "ask_price") -> Column:
    """(bid + ask) / 2, exact as a decimal."""
    return ((F.col(bid) + F.col(ask)) / 2).cast("decimal(14,6)")


def dedup_ticks(t: DataFrame) -> DataFrame:
    """One tick per pair and tick time: the first stored write (smallest id)."""
    return first_per_key(t, ["pair_name", "timestamp"], ["id"])


def ohlc_bars(t: DataFrame, timeframes: dict[str, str] = TIMEFRAMES) -> DataFrame:
    """Open, high, low and close of the mid price per pair, timeframe and bar.

    Open and close are the earliest and latest ticks by time, ties broken by
    the smaller and larger id.  Only periods with ticks give a bar.  Ticks are
    aggregated once, to the finest timeframe; coarser bars roll up from those
    bars (first open, last close, max high, min low), which is exact because
    every width is a multiple of the finest.
    """
    return priced_bars(bar_points(t, timeframes))


def bar_points(t: DataFrame, timeframes: dict[str, str] = TIMEFRAMES) -> DataFrame:
    """Bars with the ticks that open and close them (``first``, ``last``), so that they can still be merged."""
    point = F.struct("timestamp", "id", "price")
    widths = sorted(timeframes.items(), key=lambda kv: width_micros(kv[1]))
    finest = widths[0][1]
    priced = t.select("pair_name", "timestamp", "id", mid_price().alias("price"))
    base = priced.groupBy("pair_name", time_bucket("timestamp", finest).alias("bar_time")).agg(
        F.min(point).alias("first"), F.max(point).alias("last"),
        F.max("price").alias("high_price"), F.min("price").alias("low_price"),
    )
    frames = F.explode(F.array(*[F.lit(n) for n, _ in widths]))
    levels = base.select("*", frames.alias("timeframe"))
    bar_time = F.coalesce(*[F.when(F.col("timeframe") == n, time_bucket("bar_time", w)) for n, w in widths])
    return merge_bars(levels.withColumn("bar_time", bar_time))


def merge_bars(parts: DataFrame) -> DataFrame:
    """One bar for all rows of ``bar_points`` with the same pair, timeframe and time."""
    return parts.groupBy(*SERIES, "bar_time").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.max("high_price").alias("high_price"), F.min("low_price").alias("low_price"),
    )


def priced_bars(points: DataFrame) -> DataFrame:
    """Rows of ``bar_points`` with their open and close prices."""
    return points.select(
        *SERIES, "bar_time", F.col("first.price").alias("open_price"), "high_price", "low_price",
        F.col("last.price").alias("close_price"),
    )


def _micros(c: Column) -> Column:
    return (c * MICRO).cast("long")


def _half_up_mean(total: Column, n: Column) -> Column:
    """Mean of non-negative integer millionths, rounded half away from zero, as decimal(16,6)."""
    q = F.floor((total * 2 + n) / (n * 2)).cast("long")
    return (q.cast("decimal(20,0)") / MICRO).cast("decimal(16,6)")


def _chunked(bars: DataFrame, halo: int, series: list[str] = SERIES) -> DataFrame:
    """Bars numbered per series and cut into halo chunks.

    Numbering reads the bars twice (span counts, then rows), so the bars are
    checkpointed first; they are far smaller than the ticks they come from.
    """
    work_dir(bars.sparkSession)
    numbered = number_rows(bars.checkpoint(eager=True), series, ["bar_time"], "bar_time")
    return halo_chunks(numbered, CHUNK_ROWS, halo)


def with_indicators(bars: DataFrame, periods: tuple[int, ...] = INDICATOR_PERIODS, series: list[str] = SERIES) -> DataFrame:
    """Bars with the project's indicators: ``ema_n`` and ``atr_n`` are trailing plain means
    of open and of ``high - low`` over the current and up to ``n - 1`` preceding bars of a series."""
    bars = bars.withColumn("__open_u", _micros(F.col("open_price"))).withColumn(
        "__range_u", _micros(F.col("high_price") - F.col("low_price"))
    )
    chunks = _chunked(bars, max(periods) - 1, series)
    w = chunk_window(series)
    cols = {}
    for n in periods:
        frame = w.rowsBetween(-(n - 1), 0)
        cnt = F.count(F.lit(1)).over(frame)
        cols[f"ema_{n}"] = _half_up_mean(F.sum("__open_u").over(frame), cnt)
        cols[f"atr_{n}"] = _half_up_mean(F.sum("__range_u").over(frame), cnt)
    return chunks.withColumns(cols).where("__home").drop("__open_u", "__range_u", "__ord", "__chunk", "__home")


def bar_table(bars: DataFrame, periods: tuple[int, ...] = INDICATOR_PERIODS) -> DataFrame:
    """The columns of the prepared forex table, without its write time."""
    values = ["open_price", "high_price", "low_price", "close_price", *[f"ema_{n}" for n in periods], *[f"atr_{n}" for n in periods]]
    return bars.select(*SERIES, "bar_time", *[F.col(c).cast("decimal(16,6)").alias(c) for c in values])


def prepared_bars(t: DataFrame, periods: tuple[int, ...] = INDICATOR_PERIODS) -> DataFrame:
    """Bars with indicators (see ``with_indicators``) and the write time."""
    return bar_table(with_indicators(ohlc_bars(t), periods), periods).withColumn("ingested_at", F.localtimestamp())


def _weights(periods: tuple[int, ...]) -> dict[int, float]:
    """What each bar leaves of the average before it, by period."""
    return {n: 1 - 2.0 / (n + 1) for n in periods}


def _ema_from_zero(periods: tuple[int, ...]):
    """The recursion over one chunk as if the average before it were zero."""

    def run(pdf):
        pdf = pdf.sort_values("__ord")
        start = pd.Series([0.0])
        for n in periods:
            values = pd.concat([start, pdf["open_price"]]).ewm(alpha=2.0 / (n + 1), adjust=False).mean()
            pdf[f"ema{n}"] = values.to_numpy()[1:]
        return pdf

    return run


def _carried(periods: tuple[int, ...]):
    """The average at the start of each chunk of a series, from the chunks' sizes and last values."""

    def run(pdf):
        pdf = pdf.sort_values("__chunk")
        for n, kept in _weights(periods).items():
            carry, before = pdf["first_open"].iloc[0], []
            for size, last in zip(pdf["size"], pdf[f"ema{n}"]):
                before.append(carry)
                carry = last + kept**size * carry
            pdf[f"carry{n}"] = before
        return pdf[[*SERIES, "__chunk", *[f"carry{n}" for n in periods]]]

    return run


def true_ema(t: DataFrame, periods: tuple[int, ...] = INDICATOR_PERIODS) -> DataFrame:
    """Textbook EMA of bar opens: EMA_1 = open_1, EMA_t = a*open_t + (1-a)*EMA_(t-1), a = 2/(n+1).

    The recursion is linear, so each chunk of a series runs on its own from
    zero.  The chunks' last values, one row each, are then folded in order, and
    what a chunk starts from is added with the weight that its bars leave of it.
    """
    bars = ohlc_bars(t).withColumn("open_price", F.col("open_price").cast("double"))
    chunks = _chunked(bars, 0).select(*SERIES, "bar_time", "open_price", "__ord", "__chunk")
    emas = ", ".join(f"ema{n} double" for n in periods)
    local = chunks.groupBy(*SERIES, "__chunk").applyInPandas(
        _ema_from_zero(periods),
        f"pair_name string, timeframe string, bar_time timestamp_ntz, open_price double, __ord long, __chunk long, {emas}",
    ).checkpoint()
    ends = local.groupBy(*SERIES, "__chunk").agg(
        F.count(F.lit(1)).alias("size"), F.min_by("open_price", "__ord").alias("first_open"),
        *[F.max_by(f"ema{n}", "__ord").alias(f"ema{n}") for n in periods])
    carried = ends.groupBy(*SERIES).applyInPandas(
        _carried(periods), "pair_name string, timeframe string, __chunk long, " + ", ".join(f"carry{n} double" for n in periods))
    place = F.col("__ord") - F.col("__chunk") * CHUNK_ROWS
    return local.join(carried, [*SERIES, "__chunk"]).select(
        *SERIES, "bar_time", "open_price",
        *[(F.col(f"ema{n}") + F.pow(F.lit(kept), place) * F.col(f"carry{n}")).alias(f"ema{n}")
          for n, kept in _weights(periods).items()])


def true_atr(t: DataFrame, periods: tuple[int, ...] = INDICATOR_PERIODS) -> DataFrame:
    """Average true range: true range includes the gap from the previous close."""
    bars = ohlc_bars(t)
    for c in ("high_price", "low_price", "close_price"):
        bars = bars.withColumn(c, F.col(c).cast("double"))
    chunks = _chunked(bars, max(periods))
    w = chunk_window(SERIES)
    prev_close = F.lag("close_price").over(w)
    hl = F.col("high_price") - F.col("low_price")
    tr = F.when(prev_close.isNull(), hl).otherwise(
        F.greatest(hl, F.abs(F.col("high_price") - prev_close), F.abs(F.col("low_price") - prev_close))
    )
    # The first bar of a series has no previous close even if a halo row precedes it.
    tr = F.when(F.col("__ord") == 1, hl).otherwise(tr)
    with_tr = chunks.withColumn("true_range", tr)
    cols = [F.avg("true_range").over(w.rowsBetween(-(n - 1), 0)).alias(f"atr{n}") for n in periods]
    return with_tr.select("pair_name", "timeframe", "bar_time", "true_range", *cols, "__home").where("__home").drop(
        "__home"
    )


def recent_ticks(t: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest ticks (ties: larger id first); a top-k, not a sort of the table."""
    return latest(t, ["timestamp", "id"], n)


def conversion_rates(t: DataFrame, pairs: tuple[str, str] = ("MRVZAR", "WAKMRV")) -> DataFrame:
    """Hourly ZAR-to-WAK rate from the hour's mean mid prices, carried forward.

    One row per clock hour from the first to the last hour with a tick.  The
    hour spine and the carry-forward window hold one row per hour, so their
    size follows the time span only.
    """
    mrvzar, wakmrv = pairs
    dedup = dedup_ticks(t).select("pair_name", hour_start("timestamp").alias("hour_start"), mid_price().alias("price"))
    # A decimal average would round at ten places; the mean is wanted as a double.
    price = F.col("price").cast("double")
    hourly = dedup.groupBy("hour_start").agg(
        F.avg(F.when(F.col("pair_name") == mrvzar, price)).alias("mrvzar_avg"),
        F.avg(F.when(F.col("pair_name") == wakmrv, price)).alias("wakmrv_avg"),
    )
    # The spine's bounds and the join both read the hourly means: compute them once.
    work_dir(t.sparkSession)
    hourly = hourly.checkpoint(eager=True)
    spine = hourly.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    filled = spine.join(hourly, "hour_start", "left")
    carry = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = filled.select(
        "hour_start",
        F.last("mrvzar_avg", ignorenulls=True).over(carry).alias("mrvzar_avg"),
        F.last("wakmrv_avg", ignorenulls=True).over(carry).alias("wakmrv_avg"),
    )
    return filled.withColumn("wak_per_zar", F.lit(1.0) / (F.col("wakmrv_avg") * F.col("mrvzar_avg")))


def _json_string(c: Column) -> Column:
    """``c`` as a JSON string literal (quoted and escaped)."""
    return F.regexp_extract(F.to_json(F.array(c)), r"^\[(.*)\]$", 1)


def tick_messages(t: DataFrame) -> DataFrame:
    """One JSON message per tick, keyed by pair and tick minute."""
    key = _json_string(F.concat_ws("-", "pair_name", F.date_format("timestamp", "yyyy-MM-dd HH:mm")))
    value = F.to_json(
        F.struct(
            F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("timestamp"),
            "pair_name", "bid_price", "ask_price", "spread",
        )
    )
    return t.select(key.alias("key"), value.alias("value"))


# ---------------------------------------------------------------- jobs


def prepared_bars_job(spark: SparkSession, base: str, ordered: bool = False) -> DataFrame:
    """Replaces the prepared forex table with bars and indicators; ``ordered`` serves them by series and time."""
    use_utc(spark)
    target = table_path(spark, base, "prepared/forex")
    sinks.replace_table(prepared_bars(ticks(spark, base)), target)
    out = spark.read.parquet(target)
    return out.orderBy("pair_name", "timeframe", "bar_time") if ordered else out


def tick_dedup_job(spark: SparkSession, base: str) -> DataFrame:
    """One tick per pair and time, first write kept."""
    return dedup_ticks(ticks(spark, base))


def true_ema_job(spark: SparkSession, base: str) -> DataFrame:
    """Textbook EMA of bar opens per pair and timeframe."""
    use_utc(spark)
    return true_ema(ticks(spark, base))


def true_atr_job(spark: SparkSession, base: str) -> DataFrame:
    """Average true range per pair and timeframe."""
    use_utc(spark)
    return true_atr(ticks(spark, base))


def recent_ticks_job(spark: SparkSession, base: str) -> DataFrame:
    """The ten most recent ticks."""
    return recent_ticks(ticks(spark, base))


def conversion_job(spark: SparkSession, base: str) -> DataFrame:
    """Hourly ZAR-to-WAK rate, carried forward."""
    use_utc(spark)
    return conversion_rates(ticks(spark, base))


def publish_ticks(df: DataFrame, topic: str, servers: str | None = None, target: str | None = None) -> None:
    """Publishes keyed tick messages to a Kafka topic, or to a file topic when offline."""
    if servers:
        df.selectExpr("CAST(key AS BINARY) AS key", "CAST(value AS BINARY) AS value").write.format("kafka").option(
            "kafka.bootstrap.servers", servers
        ).option("topic", topic).save()
    else:
        df.withColumn("topic", F.lit(topic)).write.mode("overwrite").parquet(target)


def tick_publish_job(spark: SparkSession, base: str, servers: str | None = None) -> DataFrame:
    """Publishes every tick to the tick topic; returns the messages sent."""
    use_utc(spark)
    target = table_path(spark, base, "topics/ticks")
    publish_ticks(tick_messages(ticks(spark, base)), "ticks", servers, target)
    return spark.read.parquet(target).select("key", "value") if not servers else tick_messages(ticks(spark, base))


# ------------------------------------------------- reference SQL (DuckDB)

_BARS_SQL = r"""
WITH p AS (SELECT pair_name, timestamp AS ts, id, (bid_price + ask_price) / 2 AS price FROM fx_ticks),
     b AS (
       SELECT pair_name, tf AS timeframe,
              CASE tf WHEN 'M1' THEN date_trunc('minute', ts) WHEN 'H1' THEN date_trunc('hour', ts)
                      ELSE time_bucket(INTERVAL 30 MINUTE, ts) END AS bar_time,
              arg_min(price, (ts, id)) AS open_price, max(price) AS high_price, min(price) AS low_price,
              arg_max(price, (ts, id)) AS close_price
       FROM p, (SELECT unnest(['M1', 'M30', 'H1']) AS tf)
       GROUP BY ALL)
"""

PREPARED_BARS_NO_RUN_TIME_SQL = _BARS_SQL + r"""
, u AS (SELECT *, CAST(round(open_price * 1000000) AS BIGINT) AS ou,
               CAST(round((high_price - low_price) * 1000000) AS BIGINT) AS ru FROM b),
  m AS (SELECT *,
          SUM(ou) OVER w8 AS so8, COUNT(*) OVER w8 AS n8, SUM(ru) OVER w8 AS sr8,
          SUM(ou) OVER w21 AS so21, COUNT(*) OVER w21 AS n21, SUM(ru) OVER w21 AS sr21
        FROM u
        WINDOW w8 AS (PARTITION BY pair_name, timeframe ORDER BY bar_time ROWS 7 PRECEDING),
               w21 AS (PARTITION BY pair_name, timeframe ORDER BY bar_time ROWS 20 PRECEDING))
SELECT pair_name, timeframe, bar_time,
       open_price::DECIMAL(16,6) AS open_price, high_price::DECIMAL(16,6) AS high_price,
       low_price::DECIMAL(16,6) AS low_price, close_price::DECIMAL(16,6) AS close_price,
       (((2 * so8 + n8) // (2 * n8)) / 1000000)::DECIMAL(16,6) AS ema_8,
       (((2 * so21 + n21) // (2 * n21)) / 1000000)::DECIMAL(16,6) AS ema_21,
       (((2 * sr8 + n8) // (2 * n8)) / 1000000)::DECIMAL(16,6) AS atr_8,
       (((2 * sr21 + n21) // (2 * n21)) / 1000000)::DECIMAL(16,6) AS atr_21
FROM m
"""

FIRST_WRITE_PER_TICK_SQL = r"""
SELECT * FROM fx_ticks QUALIFY row_number() OVER (PARTITION BY pair_name, timestamp ORDER BY id) = 1
"""

TRUE_EMA_SQL = _BARS_SQL.replace("WITH p AS", "WITH RECURSIVE p AS", 1) + r"""
, r AS (SELECT pair_name, timeframe, bar_time, open_price::DOUBLE AS o,
               row_number() OVER (PARTITION BY pair_name, timeframe ORDER BY bar_time) AS k FROM b),
  e AS (
    SELECT pair_name, timeframe, k, bar_time, o, o AS e8, o AS e21 FROM r WHERE k = 1
    UNION ALL
    SELECT r.pair_name, r.timeframe, r.k, r.bar_time, r.o,
           r.o * (2.0 / 9) + e.e8 * (1 - 2.0 / 9), r.o * (2.0 / 22) + e.e21 * (1 - 2.0 / 22)
    FROM e JOIN r ON r.pair_name = e.pair_name AND r.timeframe = e.timeframe AND r.k = e.k + 1)
SELECT pair_name, timeframe, bar_time, o AS open_price, e8 AS ema8, e21 AS ema21 FROM e
"""

TRUE_ATR_SQL = _BARS_SQL + r"""
, t AS (SELECT pair_name, timeframe, bar_time,
               CASE WHEN lag(close_price) OVER s IS NULL THEN (high_price - low_price)::DOUBLE
                    ELSE greatest(high_price - low_price, abs(high_price - lag(close_price) OVER s),
                                  abs(low_price - lag(close_price) OVER s))::DOUBLE END AS true_range
        FROM b WINDOW s AS (PARTITION BY pair_name, timeframe ORDER BY bar_time))
SELECT pair_name, timeframe, bar_time, true_range,
       AVG(true_range) OVER (PARTITION BY pair_name, timeframe ORDER BY bar_time ROWS 7 PRECEDING) AS atr8,
       AVG(true_range) OVER (PARTITION BY pair_name, timeframe ORDER BY bar_time ROWS 20 PRECEDING) AS atr21
FROM t
"""

LATEST_TEN_TICKS_SQL = r"""
SELECT * FROM fx_ticks ORDER BY timestamp DESC, id DESC LIMIT 10
"""

HOURLY_ZAR_TO_WAK_SQL = r"""
WITH d AS (SELECT * FROM fx_ticks QUALIFY row_number() OVER (PARTITION BY pair_name, timestamp ORDER BY id) = 1),
     h AS (SELECT date_trunc('hour', timestamp) AS hour_start,
                  AVG(CASE WHEN pair_name = 'MRVZAR' THEN (bid_price + ask_price) / 2 END)::DOUBLE AS m,
                  AVG(CASE WHEN pair_name = 'WAKMRV' THEN (bid_price + ask_price) / 2 END)::DOUBLE AS w
           FROM d GROUP BY 1),
     s AS (SELECT unnest(generate_series((SELECT min(hour_start) FROM h), (SELECT max(hour_start) FROM h),
                                         INTERVAL 1 HOUR)) AS hour_start),
     f AS (SELECT s.hour_start,
                  last_value(h.m IGNORE NULLS) OVER (ORDER BY s.hour_start ROWS UNBOUNDED PRECEDING) AS mrvzar_avg,
                  last_value(h.w IGNORE NULLS) OVER (ORDER BY s.hour_start ROWS UNBOUNDED PRECEDING) AS wakmrv_avg
           FROM s LEFT JOIN h ON s.hour_start = h.hour_start)
SELECT hour_start, mrvzar_avg, wakmrv_avg, 1.0 / (wakmrv_avg * mrvzar_avg) AS wak_per_zar FROM f
"""

KEYED_TICK_MESSAGES_SQL = r"""
SELECT to_json(pair_name || '-' || strftime(timestamp, '%Y-%m-%d %H:%M'))::VARCHAR AS key,
       '{"timestamp":"' || strftime(timestamp, '%Y-%m-%d %H:%M:%S.%f') || '","pair_name":' || to_json(pair_name)
         || ',"bid_price":' || printf('%.4f', bid_price) || ',"ask_price":' || printf('%.4f', ask_price)
         || ',"spread":' || printf('%.4f', spread) || '}' AS value
FROM fx_ticks
"""
