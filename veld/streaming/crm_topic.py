"""Keeping the current CRM tables from the change-capture topics.

A message holds one change of one row, with the row as stored.  The event with
the greatest log position decides a key, so order, repeats and batch boundaries
do not matter, and the store can be folded to one event per key after each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veld.plans.crm import IMAGES
from veld.session import stream_checkpoint, table_path, use_utc
from veld.sources import sinks
from veld.streaming.batches import (
    BATCH_COL,
    RUN_SCHEMA,
    fold_batches,
    new_records,
    read_batches,
    read_folded,
    remember_records,
    run_until_drained,
    write_batch,
)
from veld.streaming.decode import one_object
from veld.streaming.topics import read_topics

TOPICS = tuple(f"crm.crm_system.{table}" for table in IMAGES)
SOURCE = T.StructType([T.StructField("table", T.StringType()), T.StructField("lsn", T.LongType())])
PAYLOAD = T.StructType([*[T.StructField(name, T.StringType()) for name in ("op", "before", "after")], T.StructField("source", SOURCE)])
CHANGE = T.StructType([T.StructField("payload", PAYLOAD)])
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("source_table", T.StringType()),
        T.StructField("key_id", T.LongType()),
        T.StructField("lsn", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("image", T.StringType()),
    ]
)
#: All columns of the three tables; a row has those of its own table.
COLUMNS = list(dict.fromkeys(f.name for image in IMAGES.values() for f in image.fields if f.name != "device_id"))
RESULT_COLUMNS = ["account_id", "owner_name", "email", "phone_number", "street_address", "city", "state", "postal_code", "country",
                  "device_name", "device_type", "device_os", "modified_ts"]
KEY_OF = {"accounts": "account_id", "addresses": "account_id", "devices": "device_id"}


def decode_changes(records: DataFrame) -> DataFrame:
    """Topic records with the change they hold; ``key_id`` is null where the value is no change."""
    text = F.col("value").cast("string")
    change = F.when(F.is_valid_utf8(text), one_object(text, CHANGE))["payload"]
    rows = records.withColumn("c", change)
    image = F.when(F.col("c.op") == "d", F.col("c.before")).otherwise(F.col("c.after"))
    key = F.when(F.col("c.source.table") == "devices", F.get_json_object(image, "$.device_id")).otherwise(
        F.get_json_object(image, "$.account_id")).try_cast("long")
    known = (F.col("c.op").isin("r", "c", "u", "d") & F.col("c.source.table").isin(*IMAGES) & F.col("c.source.lsn").isNotNull())
    return rows.select(
        "topic", "partition", "offset", "value", F.col("c.source.table").alias("source_table"), F.when(known, key).alias("key_id"),
        F.col("c.source.lsn").alias("lsn"), F.col("c.op").alias("op"), F.col("c.after").alias("image"))


def deciding_events(events: DataFrame) -> DataFrame:
    """The event with the greatest log position of each key."""
    last = events.groupBy("source_table", "key_id").agg(F.max(F.struct("lsn", "op", "image")).alias("e"))
    return last.select("source_table", "key_id", "e.*")


def apply_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Store a micro-batch's new changes; values that are none go to quarantine, null values are skipped."""
    decoded = decode_changes(new_records(batch, batch_id, root)).persist()
    try:
        changes = decoded.where("key_id IS NOT NULL").select(*[f.name for f in EVENT_SCHEMA.fields])
        write_batch(deciding_events(changes), f"{root}/events", batch_id)
        bad = decoded.where("key_id IS NULL AND value IS NOT NULL").select("topic", "partition", "offset", "value")
        write_batch(bad, f"{root}/quarantine", batch_id)
        remember_records(decoded, batch_id, root)
    finally:
        decoded.unpersist()


def current_rows(events: DataFrame) -> DataFrame:
    """One row per present key with its table's columns; ``modified_ts`` from microseconds since 1970."""
    kinds = {f.name: f.dataType for image in IMAGES.values() for f in image.fields} | {"modified_ts": T.LongType()}
    image = F.from_json("image", T.StructType([T.StructField(c, kinds[c]) for c in COLUMNS]))
    rows = deciding_events(events).where("op <> 'd'").withColumn("i", image)
    columns = {c: F.col(f"i.{c}") for c in COLUMNS} | {"modified_ts": F.timestamp_micros("i.modified_ts").cast("timestamp_ntz")}
    return rows.select("source_table", "key_id", F.col("lsn").alias("last_lsn"), *[c.alias(name) for name, c in columns.items()])


def topic_apply_job(spark: SparkSession, base: str, servers: str | None = None) -> DataFrame:
    """Streams the CRM topics until drained, writes the three current tables and returns all their rows."""
    use_utc(spark)
    root = table_path(spark, base, "stream/crm_topic")
    stream = read_topics(spark, TOPICS, base, servers, table="crm_messages")
    run_until_drained(stream, lambda df, bid: apply_batch(df, bid, root), stream_checkpoint(spark, root))
    last = read_batches(spark, f"{root}/_offsets", RUN_SCHEMA).agg(F.max(BATCH_COL)).first()[0]
    if last is not None:  # the topics have had a record
        fold_batches(spark, f"{root}/events", EVENT_SCHEMA, deciding_events, last)
    rows = current_rows(read_folded(spark, f"{root}/events", EVENT_SCHEMA))
    for table, image in IMAGES.items():
        own = [KEY_OF[table], *[f.name for f in image.fields if f.name != KEY_OF[table]]]
        stored = rows.withColumn(KEY_OF[table], F.col("key_id")).where(F.col("source_table") == table)
        sinks.replace_table(stored.select(*own), f"{root}/{table}")
    return rows.select("source_table", "key_id", "last_lsn", *RESULT_COLUMNS)


CURRENT_ROWS_FROM_TOPICS_SQL = r"""
WITH p AS (SELECT try(decode(value))::JSON->'payload' AS p FROM crm_messages
           WHERE value IS NOT NULL AND json_valid(try(decode(value)))),
c AS (SELECT p->'source'->>'table' AS source_table, (p->'source'->>'lsn')::BIGINT AS lsn, p->>'op' AS op, p->'after' AS a,
             CASE WHEN p->>'op' = 'd' THEN p->'before' ELSE p->'after' END AS i FROM p),
k AS (SELECT *, CASE source_table WHEN 'devices' THEN i->>'device_id' ELSE i->>'account_id' END::BIGINT AS key_id FROM c),
l AS (SELECT source_table, key_id, max(lsn) AS last_lsn, arg_max(op, lsn) AS op, arg_max(a, lsn) AS a FROM k
      WHERE key_id IS NOT NULL AND lsn IS NOT NULL GROUP BY 1, 2)
SELECT source_table, key_id, last_lsn, (a->>'account_id')::BIGINT, a->>'owner_name', a->>'email', a->>'phone_number',
       a->>'street_address', a->>'city', a->>'state', a->>'postal_code', a->>'country', a->>'device_name', a->>'device_type',
       a->>'device_os', make_timestamp((a->>'modified_ts')::BIGINT)
FROM l WHERE op <> 'd'
"""
