"""How many different subscribers a tower reaches, for any range of hours, from stored summaries.

Every subscriber gets a number, and each tower and hour keeps a bitmap of the
numbers it has seen, cut into words of 64.  Words of different hours merge with
a bitwise or, and counting bits counts subscribers exactly, so a day, a week or
any other range needs neither the raw records nor their subscribers again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veld.functions.time import hour_start, ntz_literal
from veld.operators.ordered import dense_index
from veld.plans.telecom import cdr_data, cdr_voice
from veld.session import table_path, use_utc, work_dir
from veld.sources import sinks

WEEK = 7


def sightings(data: DataFrame, voice: DataFrame) -> DataFrame:
    """Which subscriber was at which tower in which hour, each once."""
    own = lambda df, ts: df.select("msisdn", "tower_id", hour_start(ts).alias("hour_start")).dropna()
    return own(data, "event_datetime").unionByName(own(voice, "start_time")).distinct()


def numbered_subscribers(seen: DataFrame) -> DataFrame:
    """``(msisdn, number)``, numbers from 0.  Subscribers of one tower get close numbers, which keeps its bitmaps short."""
    home = seen.groupBy("msisdn").agg(F.min("tower_id").alias("home"))
    work_dir(seen.sparkSession)
    return dense_index(home.repartitionByRange("home", "msisdn").checkpoint(), "number").select("msisdn", "number")


def hourly_bitmaps(seen: DataFrame, numbers: DataFrame) -> DataFrame:
    """``(tower_id, hour_start, word, bits)``: bit ``i`` of word ``w`` stands for subscriber ``64 * w + i``."""
    bit = F.expr("shiftleft(1L, int(number % 64))")
    return seen.join(numbers, "msisdn").groupBy("tower_id", "hour_start", F.expr("number div 64").alias("word")).agg(
        F.bit_or(bit).alias("bits"))


def _counted(words: DataFrame, name: str, *keys: str) -> DataFrame:
    """Subscribers per key: the set bits of all hours' words merged."""
    merged = words.groupBy(*keys, "word").agg(F.bit_or("bits").alias("bits"))
    return merged.groupBy(*keys).agg(F.sum(F.bit_count("bits")).cast("long").alias(name))


def reach_between(bitmaps: DataFrame, start: str, end: str) -> DataFrame:
    """Subscribers of each tower from hour ``start`` until before ``end``, from the stored bitmaps alone."""
    within = (F.col("hour_start") >= ntz_literal(start)) & (F.col("hour_start") < ntz_literal(end))
    return _counted(bitmaps.where(within), "subscribers", "tower_id")


def daily_reach(bitmaps: DataFrame) -> DataFrame:
    """Subscribers per tower on each date with an event, in the week up to it and since the beginning."""
    work_dir(bitmaps.sparkSession)
    days = bitmaps.groupBy("tower_id", F.to_date("hour_start").alias("event_date"), "word").agg(
        F.bit_or("bits").alias("bits")).checkpoint()  # all three counts start from it
    one = _counted(days, "subscribers_1d", "tower_id", "event_date")
    later = F.explode(F.sequence("event_date", F.date_add("event_date", WEEK - 1)))
    week = _counted(days.withColumn("event_date", later), "subscribers_7d", "tower_id", "event_date")
    before = F.bit_or("bits").over(Window.partitionBy("tower_id", "word").orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1))
    new = days.withColumn("new", F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(F.coalesce(before, F.lit(0).cast("long"))))))
    to_date = Window.partitionBy("tower_id").orderBy("event_date")
    total = new.groupBy("tower_id", "event_date").agg(F.sum("new").alias("new")).select(
        "tower_id", "event_date", F.sum("new").over(to_date).cast("long").alias("subscribers_to_date"))
    return one.join(week, ["tower_id", "event_date"]).join(total, ["tower_id", "event_date"])


def tower_reach_job(spark: SparkSession, base: str) -> DataFrame:
    """Writes the subscribers' numbers and the hourly bitmaps, then counts from the bitmaps."""
    use_utc(spark)
    work_dir(spark)
    seen = sightings(cdr_data(spark, base), cdr_voice(spark, base)).checkpoint()
    numbers, bitmaps = (table_path(spark, base, f"reach/{name}") for name in ("subscribers", "hours"))
    sinks.replace_table(numbered_subscribers(seen), numbers)
    sinks.replace_table(hourly_bitmaps(seen, spark.read.parquet(numbers)), bitmaps)
    return daily_reach(spark.read.parquet(bitmaps))


# ------------------------------------------------- reference SQL (DuckDB)

TOWER_REACH_SQL = r"""
WITH e AS (SELECT DISTINCT tower_id, msisdn, d FROM (
             SELECT tower_id, msisdn, CAST(event_datetime AS DATE) AS d FROM cdr_data
             UNION ALL SELECT tower_id, msisdn, CAST(start_time AS DATE) FROM cdr_voice)
           WHERE tower_id IS NOT NULL AND msisdn IS NOT NULL AND d IS NOT NULL),
t AS (SELECT DISTINCT tower_id, d FROM e)
SELECT t.tower_id, t.d AS event_date, count(DISTINCT msisdn) FILTER (e.d = t.d) AS subscribers_1d,
       count(DISTINCT msisdn) FILTER (e.d > t.d - 7) AS subscribers_7d, count(DISTINCT msisdn) AS subscribers_to_date
FROM t JOIN e ON e.tower_id = t.tower_id AND e.d <= t.d GROUP BY 1, 2
"""
