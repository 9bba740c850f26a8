"""Usage queries as the subscriber usage API serves them.

The daily rows are the base: one hash aggregate per (subscriber, date).  The
range summary rolls those daily rows up again instead of counting distinct
dates over raw calls, so there is no distinct-aggregate expansion and a busy
subscriber is combined map-side like everyone else.  Date bounds are written
as ranges on the raw time column so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veld.functions.time import hour_start, ntz_literal
from veld.operators.dedup import distinct_rows
from veld.plans.telecom import cdr_data, cdr_voice, distinct_usage
from veld.session import use_utc

DEFAULT_MSISDN = "279900000001"
DEFAULT_START_DATE = "2026-03-03"
DEFAULT_END_DATE = "2026-03-05"
DEFAULT_FEED_START = "20260302000000"
DEFAULT_FEED_END = "20260303235959"


def _day(d: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def date_bounds(ts: str, start_date: str | dt.date | None, end_date: str | dt.date | None) -> Column:
    """Inclusive calendar-date bounds on ``ts`` as a pushed-down range; null ``ts`` never matches."""
    cond = F.col(ts).isNotNull()
    if start_date is not None:
        lo = dt.datetime.combine(_day(start_date), dt.time())
        cond = cond & (F.col(ts) >= ntz_literal(lo))
    if end_date is not None:
        hi = dt.datetime.combine(_day(end_date) + dt.timedelta(days=1), dt.time())
        cond = cond & (F.col(ts) < ntz_literal(hi))
    return cond


def filter_usage(voice: DataFrame, msisdn: str | None = None, start_date=None, end_date=None) -> DataFrame:
    """One subscriber's calls (all when ``msisdn`` is None) within inclusive date bounds."""
    cond = date_bounds("start_time", start_date, end_date)
    if msisdn is not None:
        cond = cond & (F.col("msisdn") == F.lit(msisdn))
    return voice.where(cond)


def daily_call_usage(voice: DataFrame, start_date=None, end_date=None, msisdn: str | None = None) -> DataFrame:
    """Per subscriber and date: call counts by type and duration statistics."""
    calls = filter_usage(distinct_rows(voice), msisdn, start_date, end_date).where(F.col("msisdn").isNotNull())
    dur = F.col("call_duration_sec")
    return calls.groupBy("msisdn", F.to_date("start_time").alias("date")).agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.count(F.when(F.col("call_type") == "voice", 1)).alias("voice_calls"),
        F.count(F.when(F.col("call_type") == "video", 1)).alias("video_calls"),
        F.sum(dur).cast("long").alias("total_duration_seconds"),
        F.avg(dur).alias("avg_duration_seconds"),
        F.min(dur).alias("min_duration_seconds"),
        F.max(dur).alias("max_duration_seconds"),
        F.count(dur).alias("__durations"),
        F.min("start_time").alias("__first"),
        F.max("start_time").alias("__last"),
    )


DAILY_COLUMNS = [
    "msisdn", "date", "total_calls", "voice_calls", "video_calls", "total_duration_seconds",
    "avg_duration_seconds", "min_duration_seconds", "max_duration_seconds",
]


def call_usage_summary(voice: DataFrame, msisdn: str | None = None, start_date=None, end_date=None) -> DataFrame:
    """Whole-range summary per subscriber, rolled up from the daily rows.

    For one requested subscriber with no calls in range the result is still
    one row: counts 0, everything else null.
    """
    daily = daily_call_usage(voice, start_date, end_date, msisdn)
    aggs = [
        F.coalesce(F.sum("total_calls"), F.lit(0)).cast("long").alias("total_calls"),
        F.coalesce(F.sum("voice_calls"), F.lit(0)).cast("long").alias("voice_calls"),
        F.coalesce(F.sum("video_calls"), F.lit(0)).cast("long").alias("video_calls"),
        F.sum("total_duration_seconds").cast("long").alias("total_duration_seconds"),
        (F.sum("total_duration_seconds").cast("double") / F.sum("__durations")).alias("avg_duration_seconds"),
        F.count(F.lit(1)).alias("active_days"),
        F.min("__first").alias("first_call"),
        F.max("__last").alias("last_call"),
    ]
    if msisdn is None:
        return daily.groupBy("msisdn").agg(*aggs)
    return daily.agg(*aggs).select(F.lit(msisdn).alias("msisdn"), "*")


def usage_feed(data: DataFrame, voice: DataFrame, msisdn: str, start_time: str, end_time: str) -> DataFrame:
    """Hourly totals per category and usage type for one subscriber and an inclusive time range.

    ``start_time`` and ``end_time`` are ``yyyyMMddHHmmss`` text.
    """
    lo = dt.datetime.strptime(start_time, "%Y%m%d%H%M%S")
    hi = dt.datetime.strptime(end_time, "%Y%m%d%H%M%S")
    d = data.where(
        (F.col("msisdn") == msisdn)
        & F.col("event_datetime").between(ntz_literal(lo), ntz_literal(hi))
    )
    v = voice.where(
        (F.col("msisdn") == msisdn)
        & F.col("start_time").between(ntz_literal(lo), ntz_literal(hi))
    )
    usage = distinct_usage(d, v)
    return usage.groupBy("msisdn", "category", "usage_type", hour_start("ts").alias("__hour")).agg(
        F.sum("amount").cast("long").alias("total")
    ).select(
        "msisdn", "category", "usage_type",
        F.date_format("__hour", "yyyy-MM-dd HH:mm:ss").alias("start_time"),
        "total",
        F.when(F.col("category") == "data", "bytes").otherwise("seconds").alias("measure"),
    )


def usage_documents(voice: DataFrame) -> DataFrame:
    """One response document per subscriber: daily rows newest first and the record count.

    A document holds one entry per active day, so its size follows the date
    range served, not the number of calls.
    """
    daily = daily_call_usage(voice)
    entry = F.struct("date", "total_calls", "voice_calls", "video_calls", "total_duration_seconds")
    return daily.groupBy("msisdn").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("record_count"),
        F.sort_array(F.collect_list(entry), asc=False).alias("usage"),
    )


def feed_documents(data: DataFrame, voice: DataFrame, msisdn: str | None = None, start_time: str | None = None,
                   end_time: str | None = None) -> DataFrame:
    """One response document per subscriber: the requested range and its hourly usage as a nested list.

    Bounds are ``yyyyMMddHHmmss`` text, inclusive, and repeated in the document
    (empty when not given).  A document has one entry per hour and usage type.
    """
    def wanted(rows: DataFrame, time: str) -> DataFrame:
        rows = rows.where(F.col("msisdn").isNotNull() if msisdn is None else F.col("msisdn") == msisdn)
        for bound, within in ((start_time, F.col(time).__ge__), (end_time, F.col(time).__le__)):
            if bound is not None:
                rows = rows.where(within(ntz_literal(dt.datetime.strptime(bound, "%Y%m%d%H%M%S"))))
        return rows

    hourly = (distinct_usage(wanted(data, "event_datetime"), wanted(voice, "start_time"))
              .groupBy("msisdn", "category", "usage_type", hour_start("ts").alias("hour"))
              .agg(F.sum("amount").cast("long").alias("total")))
    is_data = F.col("category") == "data"
    entry = F.struct(
        (~is_data).alias("calls"), F.col("hour"), F.col("usage_type").alias("type"),  # the order of a document
        F.struct("category", "usage_type", "total", F.when(is_data, "bytes").otherwise("seconds").alias("measure"),
                 F.date_format("hour", "yyyy-MM-dd HH:mm:ss").alias("start_time")).alias("entry"))
    return hourly.groupBy("msisdn").agg(F.sort_array(F.collect_list(entry))["entry"].alias("usage")).select(
        "msisdn", F.lit(start_time or "").alias("start_time"), F.lit(end_time or "").alias("end_time"), "usage")


def daily_usage_from_summaries(summaries: DataFrame) -> DataFrame:
    """Each subscriber's daily data and call usage with costs, from stored daily summary rows."""
    is_data = F.col("category") == "data"
    total = F.when(is_data, F.col("total_up_bytes") + F.col("total_down_bytes")).otherwise(F.col("total_duration_sec"))
    entry = F.struct("category", "usage_type", total.alias("total"), F.when(is_data, "bytes").otherwise("seconds").alias("measure"),
                     F.col("total_cost_wak").alias("cost_wak"))
    part = lambda of, value: F.coalesce(F.sum(F.when(of, value)), F.lit(0)).cast("long")
    return summaries.groupBy("msisdn", "event_date").agg(
        part(is_data, total).alias("total_bytes"), part(~is_data, total).alias("call_seconds"),
        part(is_data, F.col("total_cost_wak")).alias("data_cost_wak"), part(~is_data, F.col("total_cost_wak")).alias("call_cost_wak"),
        F.sort_array(F.collect_list(entry)).alias("usage"))


# ---------------------------------------------------------------- jobs


def usage_api_daily_job(spark: SparkSession, base: str, start_date=None, end_date=None,
                        ordered: bool = False) -> DataFrame:
    """Daily call usage; ``ordered`` serves each subscriber's days newest first."""
    use_utc(spark)
    daily = daily_call_usage(cdr_voice(spark, base), start_date, end_date).select(*DAILY_COLUMNS)
    return daily.orderBy("msisdn", F.col("date").desc_nulls_first()) if ordered else daily


def feed_documents_job(spark: SparkSession, base: str, msisdn: str | None = None, start_time: str | None = None,
                       end_time: str | None = None) -> DataFrame:
    """The usage feed as one response document per subscriber."""
    use_utc(spark)
    return feed_documents(cdr_data(spark, base), cdr_voice(spark, base), msisdn, start_time, end_time)


def usage_api_summary_job(spark: SparkSession, base: str, msisdn: str | None = None, start_date=None,
                          end_date=None) -> DataFrame:
    """Whole-range call summary per subscriber (or for one ``msisdn``)."""
    use_utc(spark)
    return call_usage_summary(cdr_voice(spark, base), msisdn, start_date, end_date)


def usage_api_summary_for_subscriber_job(spark: SparkSession, base: str, msisdn: str = DEFAULT_MSISDN,
                                         start_date=None, end_date=None) -> DataFrame:
    """The summary for one subscriber: always one row, zero counts when there are no calls."""
    use_utc(spark)
    return call_usage_summary(cdr_voice(spark, base), msisdn, start_date, end_date)


def usage_api_feed_job(spark: SparkSession, base: str, msisdn: str = DEFAULT_MSISDN,
                       start_time: str = DEFAULT_FEED_START, end_time: str = DEFAULT_FEED_END) -> DataFrame:
    """Hourly usage feed of one subscriber between two ``yyyyMMddHHmmss`` bounds."""
    use_utc(spark)
    return usage_feed(cdr_data(spark, base), cdr_voice(spark, base), msisdn, start_time, end_time)


def usage_api_document_job(spark: SparkSession, base: str) -> DataFrame:
    """One response document per subscriber: daily rows newest first."""
    use_utc(spark)
    return usage_documents(cdr_voice(spark, base))


def usage_filter_job(spark: SparkSession, base: str, msisdn: str = DEFAULT_MSISDN,
                     start_date=DEFAULT_START_DATE, end_date=DEFAULT_END_DATE) -> DataFrame:
    """One subscriber's calls between two dates, both inclusive."""
    use_utc(spark)
    return filter_usage(cdr_voice(spark, base), msisdn, start_date, end_date)


# ------------------------------------------------- reference SQL (DuckDB)

DAILY_CALL_USAGE_SQL = r"""
SELECT msisdn, CAST(start_time AS DATE) AS date, COUNT(*) AS total_calls,
       COUNT(*) FILTER (WHERE call_type = 'voice') AS voice_calls,
       COUNT(*) FILTER (WHERE call_type = 'video') AS video_calls,
       SUM(call_duration_sec)::BIGINT AS total_duration_seconds, AVG(call_duration_sec) AS avg_duration_seconds,
       MIN(call_duration_sec) AS min_duration_seconds, MAX(call_duration_sec) AS max_duration_seconds
FROM (SELECT DISTINCT * FROM cdr_voice) WHERE msisdn IS NOT NULL
GROUP BY ALL
"""

CALL_SUMMARY_PER_SUBSCRIBER_SQL = r"""
SELECT msisdn, COUNT(*) AS total_calls,
       COUNT(*) FILTER (WHERE call_type = 'voice') AS voice_calls,
       COUNT(*) FILTER (WHERE call_type = 'video') AS video_calls,
       SUM(call_duration_sec)::BIGINT AS total_duration_seconds, AVG(call_duration_sec) AS avg_duration_seconds,
       COUNT(DISTINCT CAST(start_time AS DATE)) AS active_days, MIN(start_time) AS first_call,
       MAX(start_time) AS last_call
FROM (SELECT DISTINCT * FROM cdr_voice) WHERE msisdn IS NOT NULL
GROUP BY msisdn
"""

ONE_SUBSCRIBER_CALL_SUMMARY_SQL = r"""
SELECT '279900000001' AS msisdn, COUNT(*) AS total_calls,
       COUNT(*) FILTER (WHERE call_type = 'voice') AS voice_calls,
       COUNT(*) FILTER (WHERE call_type = 'video') AS video_calls,
       SUM(call_duration_sec)::BIGINT AS total_duration_seconds, AVG(call_duration_sec) AS avg_duration_seconds,
       COUNT(DISTINCT CAST(start_time AS DATE)) AS active_days, MIN(start_time) AS first_call,
       MAX(start_time) AS last_call
FROM (SELECT DISTINCT * FROM cdr_voice) WHERE msisdn = '279900000001'
"""

HOURLY_FEED_ONE_SUBSCRIBER_SQL = r"""
WITH u AS (
  SELECT msisdn, event_datetime AS ts, 'data' AS category, data_type AS usage_type,
         coalesce(up_bytes, 0) + coalesce(down_bytes, 0) AS amount
  FROM (SELECT DISTINCT * FROM cdr_data)
  UNION ALL
  SELECT msisdn, start_time, 'call', call_type, coalesce(call_duration_sec, 0)
  FROM (SELECT DISTINCT * FROM cdr_voice))
SELECT msisdn, category, usage_type, strftime(date_trunc('hour', ts), '%Y-%m-%d %H:%M:%S') AS start_time,
       SUM(amount)::BIGINT AS total, CASE WHEN category = 'data' THEN 'bytes' ELSE 'seconds' END AS measure
FROM u
WHERE msisdn = '279900000001' AND ts BETWEEN TIMESTAMP '2026-03-02 00:00:00' AND TIMESTAMP '2026-03-03 23:59:59'
GROUP BY ALL
"""

DAILY_USAGE_DOCUMENT_SQL = r"""
WITH d AS (
  SELECT msisdn, CAST(start_time AS DATE) AS date, COUNT(*) AS total_calls,
         COUNT(*) FILTER (WHERE call_type = 'voice') AS voice_calls,
         COUNT(*) FILTER (WHERE call_type = 'video') AS video_calls,
         SUM(call_duration_sec)::BIGINT AS total_duration_seconds
  FROM (SELECT DISTINCT * FROM cdr_voice) WHERE msisdn IS NOT NULL GROUP BY ALL)
SELECT msisdn, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS record_count,
       list({'date': date, 'total_calls': total_calls, 'voice_calls': voice_calls, 'video_calls': video_calls,
             'total_duration_seconds': total_duration_seconds} ORDER BY date DESC) AS usage
FROM d GROUP BY msisdn
"""

CALLS_OF_ONE_SUBSCRIBER_IN_DATES_SQL = r"""
SELECT * FROM cdr_voice
WHERE msisdn = '279900000001' AND CAST(start_time AS DATE) BETWEEN DATE '2026-03-03' AND DATE '2026-03-05'
"""

USAGE_FEED_DOCUMENT_SQL = r"""
WITH u AS (
  SELECT msisdn, 'data' AS category, data_type AS usage_type, date_trunc('hour', event_datetime) AS h, 'bytes' AS measure,
         coalesce(up_bytes, 0) + coalesce(down_bytes, 0) AS amount FROM (SELECT DISTINCT * FROM cdr_data)
  UNION ALL
  SELECT msisdn, 'call', call_type, date_trunc('hour', start_time), 'seconds', coalesce(call_duration_sec, 0)
  FROM (SELECT DISTINCT * FROM cdr_voice)),
g AS (SELECT msisdn, category, usage_type, h, measure, sum(amount)::BIGINT AS total FROM u WHERE msisdn IS NOT NULL GROUP BY ALL)
SELECT msisdn, '' AS start_time, '' AS end_time,
       list({'category': category, 'usage_type': usage_type, 'total': total, 'measure': measure,
             'start_time': strftime(h, '%Y-%m-%d %H:%M:%S')}
            ORDER BY category DESC, h, usage_type NULLS FIRST) AS usage
FROM g GROUP BY msisdn
"""
