"""Bills for calls and data, addressed to whoever held the number at the time.

Phone numbers move between accounts.  The CRM's change log gives every version
of an account a period of validity, those periods give each number one holder at
a time, and each usage record is billed once, to the holder at its own time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veld.functions.rating import data_cost_zar, voice_cost_zar
from veld.operators.periods import one_at_a_time, version_periods, with_latest
from veld.plans.crm import ACCOUNT_IMAGE, changes
from veld.plans.telecom import cdr_data, cdr_voice, distinct_usage
from veld.session import table_path, use_utc
from veld.sources import sinks


def account_history(log: DataFrame) -> DataFrame:
    """Every version of every account with the period in which it was the current one.

    A deletion ends the version before it and is no version itself.  An event
    that was delivered twice counts once.
    """
    events = log.where("source_table = 'accounts'").select(
        F.col("key_id").alias("account_id"), "lsn", "op", "after",
        F.timestamp_add("MILLISECOND", F.col("ts_ms"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("changed_at"))
    versions = version_periods(events.dropDuplicates(["account_id", "lsn"]), "account_id", "lsn", "changed_at")
    image = F.from_json("after", ACCOUNT_IMAGE)
    return versions.where("op <> 'd'").withColumn("image", image).select(
        "account_id", "lsn", "image.owner_name", "image.email", "image.phone_number", "valid_from", "valid_to")


def number_holders(history: DataFrame) -> DataFrame:
    """From when on which account holds a number (null: none).  Of several holders the one written last counts."""
    held = history.where("phone_number IS NOT NULL").withColumnRenamed("phone_number", "msisdn")
    return one_at_a_time(held, "msisdn", "lsn", "account_id")


def bills(usage: DataFrame, holders: DataFrame) -> DataFrame:
    """Usage and its cost per account and number; usage while nobody held the number has a null account."""
    amount = lambda category: F.coalesce(F.sum(F.when(F.col("category") == category, F.col("amount"))), F.lit(0)).cast("long")
    known = usage.where("msisdn IS NOT NULL").select("msisdn", "ts", "category", "amount")
    held = with_latest(known, holders, "msisdn", "ts", "valid_from", "account_id")
    totals = held.groupBy("account_id", "msisdn").agg(
        F.count("*").alias("usage_records"), amount("data").alias("data_bytes"), amount("call").alias("call_seconds"))
    return totals.withColumn("total_zar", data_cost_zar("data_bytes") + voice_cost_zar("call_seconds"))


def billing_job(spark: SparkSession, base: str) -> DataFrame:
    """Writes the account history, then bills all usage from it."""
    use_utc(spark)
    target = table_path(spark, base, "crm/account_history")
    sinks.replace_table(account_history(changes(spark, base)), target)
    return bills(distinct_usage(cdr_data(spark, base), cdr_voice(spark, base)), number_holders(spark.read.parquet(target)))


# ------------------------------------------------- reference SQL (DuckDB)

USAGE_BILLED_TO_HOLDERS_SQL = r"""
WITH events AS (SELECT DISTINCT key_id, lsn, op, make_timestamp(ts_ms * 1000) AS t, json_extract_string(after, '$.phone_number') AS phone
                FROM crm_changes WHERE source_table = 'accounts'),
versions AS (SELECT *, coalesce(min(t) OVER (PARTITION BY key_id ORDER BY lsn ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING),
                                TIMESTAMP '9999-12-31') AS until FROM events),
usage AS (
  SELECT row_number() OVER () AS n, * FROM (
    SELECT msisdn, event_datetime AS ts, coalesce(up_bytes, 0) + coalesce(down_bytes, 0) AS b, 0 AS s
    FROM (SELECT DISTINCT * FROM cdr_data) WHERE msisdn IS NOT NULL
    UNION ALL
    SELECT msisdn, start_time, 0, coalesce(call_duration_sec, 0) FROM (SELECT DISTINCT * FROM cdr_voice) WHERE msisdn IS NOT NULL)),
billed AS (SELECT n, arg_max(key_id, lsn) AS account_id, any_value(u.msisdn) AS msisdn, any_value(b) AS b, any_value(s) AS s
           FROM usage u LEFT JOIN versions v ON op <> 'd' AND phone = u.msisdn AND v.t <= u.ts AND u.ts < until GROUP BY n)
SELECT account_id, msisdn, count(*) AS usage_records, sum(b)::BIGINT AS data_bytes, sum(s)::BIGINT AS call_seconds,
       sum(b) * 49 / 1e9 + sum(s) / 60.0 AS total_zar
FROM billed GROUP BY 1, 2
"""
