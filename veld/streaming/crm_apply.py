"""Applying the CRM snapshot and change stream to the current tables.

Each micro-batch stores its change events (a redelivered lsn once) under its
own batch partition; the current accounts, addresses and devices are the
change-log reducers of ``veld.plans.crm`` applied to the stored events.  The
reducers are order-free (greatest lsn wins; a device's owner is its first
write after its latest delete), so micro-batch boundaries, redeliveries and
restarts cannot change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veld.plans import crm
from veld.session import stream_checkpoint, table_path
from veld.sources import sinks
from veld.streaming.batches import (
    BATCH_COL,
    MAX_FILES_PER_TRIGGER,
    fold_batches,
    read_batches,
    read_folded,
    run_until_drained,
    stream_table,
    write_batch,
)

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("lsn", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("key_id", T.LongType()),
        T.StructField("before", T.StringType()),
        T.StructField("after", T.StringType()),
    ]
)


def apply_batch(batch: DataFrame, batch_id: int, log_target: str) -> None:
    """Stores one micro-batch's change events, a redelivered lsn once."""
    write_batch(batch.dropDuplicates(["lsn"]), log_target, batch_id)


def materialize(spark: SparkSession, log: DataFrame, root: str) -> None:
    """Write the three current tables from the stored change events."""
    sinks.replace_table(crm.current_accounts(log), f"{root}/accounts")
    sinks.replace_table(crm.current_addresses(log), f"{root}/addresses")
    sinks.replace_table(crm.current_devices(log), f"{root}/devices")


def apply_changes(spark: SparkSession, base: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Stream the change log, fold what is stored, write the current tables; returns the folded log.

    A later run reads the folded log and the events since, not the earlier
    raw events.
    """
    root = table_path(spark, base, "stream/crm")
    stream = stream_table(spark, base, "crm_changes", CHANGE_SCHEMA, max_files_per_trigger)
    run_until_drained(stream, lambda df, bid: apply_batch(df, bid, f"{root}/log"), stream_checkpoint(spark, root))
    last = read_batches(spark, f"{root}/log", CHANGE_SCHEMA).agg(F.max(BATCH_COL)).first()[0]
    if last is not None:
        fold_batches(spark, f"{root}/log", CHANGE_SCHEMA, crm.folded_log, last)
    log = read_folded(spark, f"{root}/log", CHANGE_SCHEMA)
    materialize(spark, log, root)
    return log


def change_apply_job(spark: SparkSession, base: str,
                     max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Applies the change log to the current tables; returns one row per present key."""
    return crm.current_state_summary(apply_changes(spark, base, max_files_per_trigger))


def compacted_state_job(spark: SparkSession, base: str,
                        max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Applies the change log and returns its folded store, one row per key, deleted ones included."""
    return crm.current_state(apply_changes(spark, base, max_files_per_trigger))


CURRENT_KEYS_SQL = r"""
SELECT source_table, key_id, max(lsn) AS last_lsn,
       try_strptime(json_extract_string(arg_max_null(after, lsn), '$.modified_ts'), '%Y-%m-%d %H:%M:%S.%f')
         AS modified_ts
FROM crm_changes GROUP BY source_table, key_id HAVING arg_max(op, lsn) <> 'd'
"""

FOLDED_STATE_SQL = r"""
WITH c AS (SELECT DISTINCT lsn, source_table, op, key_id, "after" FROM crm_changes
           WHERE source_table IN ('accounts', 'addresses', 'devices')),
l AS (SELECT source_table, key_id, max(lsn) AS last_lsn, arg_max(op, lsn) AS op, arg_max_null("after", lsn) AS image,
             max(lsn) FILTER (op = 'd') AS deleted FROM c GROUP BY 1, 2),
o AS (SELECT key_id, CAST(json_extract_string(arg_min_null("after", lsn), '$.account_id') AS BIGINT) AS owner
      FROM c JOIN l USING (source_table, key_id)
      WHERE source_table = 'devices' AND c.op <> 'd' AND (deleted IS NULL OR lsn > deleted) GROUP BY 1)
SELECT source_table, l.key_id, last_lsn, op = 'd' AS is_deleted,
       CASE WHEN source_table = 'devices' AND op <> 'd' THEN owner END AS account_id, CASE WHEN op <> 'd' THEN image END AS image
FROM l LEFT JOIN o ON l.key_id = o.key_id AND source_table = 'devices'
"""
