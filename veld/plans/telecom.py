"""Telecom usage: rating, daily summaries, tower sessions and interval layers.

Inputs are call detail records (CDRs) landed from CSV drop files: ``cdr_data``
for data usage and ``cdr_voice`` for calls.  A drop file may arrive twice, so
every summary first removes exact repeated rows; per-record rating keeps them.

Scale notes: every summary is a hash aggregate, so Spark combines map-side and
a subscriber holding a third of all records never becomes one task.  The
de-duplication shuffle hashes whole rows, so it cannot skew either.  Sessions
use the bucketed two-level scan in ``veld.operators.sessions``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veld.functions.rating import (
    data_cost_wak,
    data_cost_zar,
    total_bytes,
    voice_cost_wak,
    voice_cost_zar,
)
from veld.functions.time import hour_start, time_bucket
from veld.operators.dedup import distinct_rows, spread
from veld.operators.sessions import runs_within_period, session_summary, sessionize
from veld.session import table_path, use_utc
from veld.sources import sinks
from veld.sources.tables import read_table

INTERVAL_MINUTES = (15, 30, 60)


def cdr_data(spark: SparkSession, base: str) -> DataFrame:
    """The data-usage CDR table."""
    return read_table(spark, base, "cdr_data")


def cdr_voice(spark: SparkSession, base: str) -> DataFrame:
    """The call CDR table."""
    return read_table(spark, base, "cdr_voice")


# ---------------------------------------------------------------- rating


def rate_data(data: DataFrame) -> DataFrame:
    """Every data record with its bytes, per-record WAK cost and exact ZAR cost."""
    b = total_bytes("up_bytes", "down_bytes")
    return data.select(
        "msisdn", "event_datetime", "file_name",
        b.alias("total_bytes"), data_cost_wak(b).alias("cost_wak"), data_cost_zar(b).alias("cost_zar"),
    )


def rate_voice(voice: DataFrame) -> DataFrame:
    """Every call with its per-call WAK cost and exact ZAR cost."""
    return voice.select(
        "msisdn", "start_time", "call_type", "call_duration_sec",
        voice_cost_wak("call_duration_sec").alias("cost_wak"),
        voice_cost_zar("call_duration_sec").alias("cost_zar"),
    )


# ---------------------------------------------------------- daily summaries


def daily_data_summary(data: DataFrame) -> DataFrame:
    """Bytes up, bytes down and WAK cost per subscriber, date and data type (case kept)."""
    rows = distinct_rows(data).where(
        F.col("msisdn").isNotNull() & F.col("data_type").isNotNull()
        & F.col("up_bytes").isNotNull() & F.col("down_bytes").isNotNull()
    )
    cost = data_cost_wak(total_bytes("up_bytes", "down_bytes"))
    return rows.groupBy("msisdn", F.to_date("event_datetime").alias("event_date"), "data_type").agg(
        F.sum("up_bytes").cast("long").alias("total_up_bytes"),
        F.sum("down_bytes").cast("long").alias("total_down_bytes"),
        F.sum(cost).cast("long").alias("total_cost_wak"),
    )


def daily_voice_summary(voice: DataFrame) -> DataFrame:
    """Call seconds and WAK cost per subscriber, start date and call type."""
    rows = distinct_rows(voice).where(
        F.col("msisdn").isNotNull() & F.col("call_type").isNotNull() & F.col("call_duration_sec").isNotNull()
    )
    return rows.groupBy("msisdn", F.to_date("start_time").alias("event_date"), "call_type").agg(
        F.sum("call_duration_sec").cast("long").alias("total_duration_sec"),
        F.sum(voice_cost_wak("call_duration_sec")).cast("long").alias("total_cost_wak"),
    )


# ---------------------------------------------------------------- sessions


def tower_events(data: DataFrame) -> DataFrame:
    """Distinct records reduced to subscriber, tower and time; rows without either key dropped."""
    return (
        distinct_rows(data)
        .where(F.col("msisdn").isNotNull() & F.col("tower_id").isNotNull())
        .select("msisdn", "tower_id", "event_datetime")
    )


def tower_sessions(data: DataFrame, gap: str | None = "10 minutes", min_events: int = 3) -> DataFrame:
    """Runs of at least ``min_events`` interactions of a subscriber with one tower.

    A new session starts at a tower change or a gap over ``gap`` (exactly
    ``gap`` continues).
    """
    sessioned = sessionize(tower_events(data), "msisdn", "tower_id", "event_datetime", gap=gap)
    return session_summary(sessioned, "msisdn", "event_datetime", min_events).select(
        "msisdn",
        F.col("session_place").alias("tower_id"),
        "session_start",
        "session_end",
        "interaction_count",
        F.localtimestamp().alias("ingested_at"),
    )


def tower_sessions_per_hour(data: DataFrame, min_events: int = 3) -> DataFrame:
    """Runs of consecutive interactions with one tower inside a clock hour, no gap limit."""
    runs = runs_within_period(tower_events(data), "msisdn", "tower_id", "event_datetime", "1 hour", min_events)
    return runs.select(
        "msisdn", F.col("period_start").alias("hour_start"), "tower_id", "session_start", "session_end",
        "interaction_count",
    )


# ------------------------------------------------------- long shape, layers


def usage_events(data: DataFrame, voice: DataFrame) -> DataFrame:
    """Data and call records in one long shape; repeated rows kept."""
    d = data.select(
        "msisdn", F.col("event_datetime").alias("ts"), F.lit("data").alias("category"),
        F.col("data_type").alias("usage_type"), total_bytes("up_bytes", "down_bytes").alias("amount"),
        F.lit("bytes").alias("measure"),
    )
    v = voice.select(
        "msisdn", F.col("start_time").alias("ts"), F.lit("call").alias("category"),
        F.col("call_type").alias("usage_type"), F.col("call_duration_sec").cast("long").alias("amount"),
        F.lit("seconds").alias("measure"),
    )
    return d.unionByName(v)


def distinct_usage(data: DataFrame, voice: DataFrame) -> DataFrame:
    """Long shape of de-duplicated records with null volumes counted as 0."""
    d = distinct_rows(data).select(
        "msisdn", F.col("event_datetime").alias("ts"), F.lit("data").alias("category"),
        F.col("data_type").alias("usage_type"),
        (F.coalesce("up_bytes", F.lit(0)) + F.coalesce("down_bytes", F.lit(0))).cast("long").alias("amount"),
    )
    v = distinct_rows(voice).select(
        "msisdn", F.col("start_time").alias("ts"), F.lit("call").alias("category"),
        F.col("call_type").alias("usage_type"),
        F.coalesce("call_duration_sec", F.lit(0)).cast("long").alias("amount"),
    )
    return d.unionByName(v)


def tower_load(data: DataFrame, voice: DataFrame) -> DataFrame:
    """Per tower and hour: traffic, distinct subscribers and arrivals from another tower.

    An event is an arrival when its subscriber's previous event was at another
    tower.  Within five minutes that is the row before; the first event of a
    five-minute bucket looks at the last tower of the subscriber's bucket before,
    so no subscriber's history is one task.
    """
    d = distinct_rows(data).select(
        "msisdn", "tower_id", F.col("event_datetime").alias("ts"), F.lit(1).alias("is_data"),
        (F.coalesce("up_bytes", F.lit(0)) + F.coalesce("down_bytes", F.lit(0))).cast("long").alias("amount"))
    v = distinct_rows(voice).select(
        "msisdn", "tower_id", F.col("start_time").alias("ts"), F.lit(0).alias("is_data"),
        F.coalesce("call_duration_sec", F.lit(0)).cast("long").alias("amount"))
    events = d.unionByName(v).where("tower_id IS NOT NULL AND ts IS NOT NULL").withColumns(
        {"hour_start": hour_start("ts"), "bucket": time_bucket("ts", "5 minutes")})
    known = events.where("msisdn IS NOT NULL")
    last = known.groupBy("msisdn", "bucket").agg(F.max(F.struct("ts", "tower_id"))["tower_id"].alias("last_tower"))
    before = last.withColumn("came_from", F.lag("last_tower").over(Window.partitionBy("msisdn").orderBy("bucket")))
    own = Window.partitionBy("msisdn", "bucket").orderBy("ts", "tower_id")
    moved = known.join(before.drop("last_tower"), ["msisdn", "bucket"]).withColumn(
        "previous", F.coalesce(F.lag("tower_id").over(own), "came_from"))
    both = moved.drop("came_from").unionByName(events.where("msisdn IS NULL").withColumn("previous", F.lit(None).cast("int")))
    count = lambda condition: F.coalesce(F.count_if(condition), F.lit(0)).alias
    amount = lambda kind: F.coalesce(F.sum(F.when(F.col("is_data") == kind, F.col("amount"))), F.lit(0)).cast("long")
    # Summed per subscriber first: then counting subscribers is counting rows.
    seen = both.groupBy("tower_id", "hour_start", "msisdn").agg(
        count(F.col("is_data") == 1)("data_events"), count(F.col("is_data") == 0)("calls"), amount(1).alias("total_bytes"),
        amount(0).alias("call_seconds"), count(F.col("previous") != F.col("tower_id"))("arrivals"))
    total = lambda name: F.sum(name).cast("long").alias(name)
    return seen.groupBy("tower_id", "hour_start").agg(
        total("data_events"), total("calls"), total("total_bytes"), total("call_seconds"),
        F.count("msisdn").alias("subscribers"), total("arrivals"))


def usage_by_interval(data: DataFrame, voice: DataFrame, minutes: tuple[int, ...] = INTERVAL_MINUTES) -> DataFrame:
    """Event count and volume per interval, subscriber, category and usage type.

    Intervals never cross the widest of them, so the records are shuffled once,
    by subscriber and widest interval.  Repeated rows, the finest interval and
    the rollup to every width (each a multiple of the finest) are then settled
    inside a task, which gets a bounded share of the records.
    """
    widths = sorted(minutes)
    keys = ["msisdn", "__widest", "category", "usage_type"]

    def summed(rows: DataFrame, time: str, category: str, kind: str, amount: Column) -> DataFrame:
        known = rows.where(F.col("msisdn").isNotNull()).withColumn("__widest", time_bucket(time, f"{math.lcm(*widths)} minutes"))
        own = distinct_rows(spread(known, "msisdn", "__widest")).select(
            "msisdn", "__widest", F.lit(category).alias("category"), F.col(kind).alias("usage_type"),
            time_bucket(time, f"{widths[0]} minutes").alias("__start"), amount.cast("long").alias("__v"))
        base = own.groupBy(*keys, "__start").agg(F.count(F.lit(1)).alias("__n"), F.sum("__v").alias("__v"))
        levels = base.select(F.explode(F.array(*[F.lit(m) for m in widths])).alias("interval_minutes"), "*")
        start = F.coalesce(*[F.when(F.col("interval_minutes") == m, time_bucket("__start", f"{m} minutes")) for m in widths])
        return levels.groupBy("interval_minutes", start.alias("interval_start"), *keys).agg(
            F.sum("__n").cast("long").alias("event_count"), F.sum("__v").cast("long").alias("volume"))

    volume = F.coalesce("up_bytes", F.lit(0)) + F.coalesce("down_bytes", F.lit(0))
    both = summed(data, "event_datetime", "data", "data_type", volume).unionByName(
        summed(voice, "start_time", "call", "call_type", F.coalesce("call_duration_sec", F.lit(0))))
    return both.select(F.col("interval_minutes").cast("int").alias("interval_minutes"), "interval_start", "msisdn", "category",
                       "usage_type", "event_count", "volume")


def hourly_usage_cost(data: DataFrame, voice: DataFrame) -> DataFrame:
    """Exact ZAR cost of each subscriber's data and calls per clock hour."""
    usage = distinct_usage(data, voice).where(F.col("msisdn").isNotNull())
    hourly = usage.groupBy("msisdn", hour_start("ts").alias("hour_start")).agg(
        F.sum(F.when(F.col("category") == "data", F.col("amount")).otherwise(0)).cast("long").alias("data_bytes"),
        F.sum(F.when(F.col("category") == "call", F.col("amount")).otherwise(0)).cast("long").alias("call_seconds"),
    )
    return hourly.select(
        "msisdn", "hour_start", "data_bytes", "call_seconds",
        data_cost_zar("data_bytes").alias("data_zar"),
        voice_cost_zar("call_seconds").alias("call_zar"),
        (data_cost_zar("data_bytes") + voice_cost_zar("call_seconds")).alias("total_zar"),
    )


# ---------------------------------------------------------------- jobs


def _write_and_read(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    sinks.replace_table(df, target)
    return spark.read.parquet(target)


def daily_data_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Writes the daily data summary table (keyed by msisdn, event_date, data_type)."""
    use_utc(spark)
    return _write_and_read(spark, daily_data_summary(cdr_data(spark, base)),
                           table_path(spark, base, "summaries/daily_data"))


def daily_voice_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Writes the daily voice summary table (keyed by msisdn, event_date, call_type)."""
    use_utc(spark)
    return _write_and_read(spark, daily_voice_summary(cdr_voice(spark, base)),
                           table_path(spark, base, "summaries/daily_voice"))


def data_cost_rating_job(spark: SparkSession, base: str) -> DataFrame:
    """Every data record rated per record and exactly."""
    return rate_data(cdr_data(spark, base))


def voice_cost_rating_job(spark: SparkSession, base: str) -> DataFrame:
    """Every call rated per call and exactly."""
    return rate_voice(cdr_voice(spark, base))


def tower_session_layer_job(spark: SparkSession, base: str, ordered: bool = False) -> DataFrame:
    """Replaces the prepared tower-session table; ``ordered`` serves sessions newest first."""
    use_utc(spark)
    out = _write_and_read(spark, tower_sessions(cdr_data(spark, base)), table_path(spark, base, "prepared/sessions"))
    return out.orderBy(F.col("session_start").desc_nulls_first()) if ordered else out


def tower_sessions_per_hour_job(spark: SparkSession, base: str) -> DataFrame:
    """Runs of three or more interactions with one tower inside each clock hour."""
    use_utc(spark)
    return tower_sessions_per_hour(cdr_data(spark, base))


def tower_load_job(spark: SparkSession, base: str) -> DataFrame:
    """Replaces the prepared tower-load table and returns it."""
    use_utc(spark)
    target = table_path(spark, base, "prepared/tower_load")
    sinks.replace_table(tower_load(cdr_data(spark, base), cdr_voice(spark, base)), target)
    return spark.read.parquet(target)


def interval_layer_job(spark: SparkSession, base: str) -> DataFrame:
    """Replaces the prepared 15/30/60-minute usage table."""
    use_utc(spark)
    df = usage_by_interval(cdr_data(spark, base), cdr_voice(spark, base))
    return _write_and_read(spark, df, table_path(spark, base, "prepared/intervals"))


def usage_long_shape_job(spark: SparkSession, base: str) -> DataFrame:
    """Data and call records in one long shape."""
    return usage_events(cdr_data(spark, base), cdr_voice(spark, base))


def hourly_usage_cost_job(spark: SparkSession, base: str) -> DataFrame:
    """Exact ZAR cost per subscriber and clock hour."""
    use_utc(spark)
    return hourly_usage_cost(cdr_data(spark, base), cdr_voice(spark, base))


# ------------------------------------------------- reference SQL (DuckDB)

_HALF_EVEN = "({n} // {d} + CASE WHEN 2 * ({n} % {d}) > {d} OR (2 * ({n} % {d}) = {d} AND ({n} // {d}) % 2 = 1) THEN 1 ELSE 0 END)"
_DATA_WAK = _HALF_EVEN.format(n="((up_bytes + down_bytes) * 49)", d="1000000000")
_VOICE_WAK = _HALF_EVEN.format(n="call_duration_sec", d="60")

DAILY_DATA_TOTALS_SQL = f"""
SELECT msisdn, CAST(event_datetime AS DATE) AS event_date, data_type,
       SUM(up_bytes)::BIGINT AS total_up_bytes, SUM(down_bytes)::BIGINT AS total_down_bytes,
       SUM({_DATA_WAK})::BIGINT AS total_cost_wak
FROM (SELECT DISTINCT * FROM cdr_data)
WHERE msisdn IS NOT NULL AND data_type IS NOT NULL AND up_bytes IS NOT NULL AND down_bytes IS NOT NULL
GROUP BY ALL
"""

DAILY_VOICE_TOTALS_SQL = f"""
SELECT msisdn, CAST(start_time AS DATE) AS event_date, call_type,
       SUM(call_duration_sec)::BIGINT AS total_duration_sec, SUM({_VOICE_WAK})::BIGINT AS total_cost_wak
FROM (SELECT DISTINCT * FROM cdr_voice)
WHERE msisdn IS NOT NULL AND call_type IS NOT NULL AND call_duration_sec IS NOT NULL
GROUP BY ALL
"""

DATA_RECORD_COSTS_SQL = f"""
SELECT msisdn, event_datetime, file_name, (up_bytes + down_bytes)::BIGINT AS total_bytes,
       ({_DATA_WAK})::BIGINT AS cost_wak, (up_bytes + down_bytes) * 49 / 1e9 AS cost_zar
FROM cdr_data
"""

CALL_COSTS_SQL = f"""
SELECT msisdn, start_time, call_type, call_duration_sec, ({_VOICE_WAK})::BIGINT AS cost_wak,
       call_duration_sec / 60.0 AS cost_zar
FROM cdr_voice
"""

TOWER_SESSIONS_SQL = r"""
WITH e AS (SELECT msisdn, tower_id, event_datetime AS ts
           FROM (SELECT DISTINCT * FROM cdr_data) WHERE msisdn IS NOT NULL AND tower_id IS NOT NULL),
     f AS (SELECT *, lag(ts) OVER w AS pts, lag(tower_id) OVER w AS ptower
           FROM e WINDOW w AS (PARTITION BY msisdn ORDER BY ts, tower_id)),
     g AS (SELECT *, SUM(CASE WHEN pts IS NULL OR ptower <> tower_id OR ts > pts + INTERVAL 10 MINUTE
                              THEN 1 ELSE 0 END)
                     OVER (PARTITION BY msisdn ORDER BY ts, tower_id ROWS UNBOUNDED PRECEDING) AS sid
           FROM f)
SELECT msisdn, min(tower_id) AS tower_id, min(ts) AS session_start, max(ts) AS session_end,
       COUNT(*) AS interaction_count
FROM g GROUP BY msisdn, sid HAVING COUNT(*) >= 3
"""

TOWER_RUNS_PER_HOUR_SQL = r"""
WITH e AS (SELECT msisdn, tower_id, event_datetime AS ts, date_trunc('hour', event_datetime) AS h
           FROM (SELECT DISTINCT * FROM cdr_data) WHERE msisdn IS NOT NULL AND tower_id IS NOT NULL),
     f AS (SELECT *, lag(tower_id) OVER (PARTITION BY msisdn, h ORDER BY ts, tower_id) AS ptower FROM e),
     g AS (SELECT *, SUM(CASE WHEN ptower IS NULL OR ptower <> tower_id THEN 1 ELSE 0 END)
                     OVER (PARTITION BY msisdn, h ORDER BY ts, tower_id ROWS UNBOUNDED PRECEDING) AS rid
           FROM f)
SELECT msisdn, h AS hour_start, min(tower_id) AS tower_id, min(ts) AS session_start, max(ts) AS session_end,
       COUNT(*) AS interaction_count
FROM g GROUP BY msisdn, h, rid HAVING COUNT(*) >= 3
"""

_USAGE_SQL = r"""
WITH u AS (
  SELECT msisdn, event_datetime AS ts, 'data' AS category, data_type AS usage_type,
         (coalesce(up_bytes, 0) + coalesce(down_bytes, 0))::BIGINT AS amount
  FROM (SELECT DISTINCT * FROM cdr_data)
  UNION ALL
  SELECT msisdn, start_time, 'call', call_type, coalesce(call_duration_sec, 0)::BIGINT
  FROM (SELECT DISTINCT * FROM cdr_voice))
"""

USAGE_PER_INTERVAL_SQL = _USAGE_SQL + r"""
SELECT m AS interval_minutes, time_bucket(to_minutes(m), ts) AS interval_start, msisdn, category, usage_type,
       COUNT(*) AS event_count, SUM(amount)::BIGINT AS volume
FROM u, (SELECT unnest([15, 30, 60])::INTEGER AS m)
WHERE msisdn IS NOT NULL
GROUP BY ALL
"""

USAGE_LONG_SHAPE_SQL = r"""
SELECT msisdn, event_datetime AS ts, 'data' AS category, data_type AS usage_type,
       (up_bytes + down_bytes)::BIGINT AS amount, 'bytes' AS measure FROM cdr_data
UNION ALL
SELECT msisdn, start_time, 'call', call_type, call_duration_sec::BIGINT, 'seconds' FROM cdr_voice
"""

HOURLY_ZAR_COST_SQL = _USAGE_SQL + r"""
SELECT msisdn, date_trunc('hour', ts) AS hour_start,
       SUM(CASE WHEN category = 'data' THEN amount ELSE 0 END)::BIGINT AS data_bytes,
       SUM(CASE WHEN category = 'call' THEN amount ELSE 0 END)::BIGINT AS call_seconds,
       SUM(CASE WHEN category = 'data' THEN amount ELSE 0 END) * 49 / 1e9 AS data_zar,
       SUM(CASE WHEN category = 'call' THEN amount ELSE 0 END) / 60.0 AS call_zar,
       SUM(CASE WHEN category = 'data' THEN amount ELSE 0 END) * 49 / 1e9
         + SUM(CASE WHEN category = 'call' THEN amount ELSE 0 END) / 60.0 AS total_zar
FROM u WHERE msisdn IS NOT NULL
GROUP BY ALL
"""

TOWER_LOAD_SQL = r"""
WITH e AS (
  SELECT msisdn, tower_id, event_datetime AS ts, 1 AS d, coalesce(up_bytes, 0) + coalesce(down_bytes, 0) AS amount
  FROM (SELECT DISTINCT * FROM cdr_data) WHERE tower_id IS NOT NULL
  UNION ALL
  SELECT msisdn, tower_id, start_time, 0, coalesce(call_duration_sec, 0)
  FROM (SELECT DISTINCT * FROM cdr_voice) WHERE tower_id IS NOT NULL),
p AS (SELECT *, CASE WHEN msisdn IS NOT NULL THEN lag(tower_id) OVER (PARTITION BY msisdn ORDER BY ts, tower_id) END AS previous
      FROM e WHERE ts IS NOT NULL)
SELECT tower_id, date_trunc('hour', ts) AS hour_start, sum(d)::BIGINT AS data_events, sum(1 - d)::BIGINT AS calls,
       sum(d * amount)::BIGINT AS total_bytes, sum((1 - d) * amount)::BIGINT AS call_seconds,
       count(DISTINCT msisdn) AS subscribers, count(*) FILTER (previous <> tower_id) AS arrivals
FROM p GROUP BY 1, 2
"""
