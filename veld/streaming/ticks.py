"""Persisting the tick stream to the raw forex table.

Each micro-batch appends its ticks with a new ``id`` and the write time.  The
id is the number of rows stored by earlier batches plus the position in the
batch: unique across the table, and the same if a batch is retried, because the
batch's rows are written to its own partition with overwrite.  A tick stored twice upstream is two messages
and stays two rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veld.functions.time import ntz_literal
from veld.operators.ordered import dense_index
from veld.session import stream_checkpoint, table_path
from veld.streaming.batches import (
    MAX_FILES_PER_TRIGGER,
    new_records,
    read_batches,
    remember_records,
    run_until_drained,
    stream_table,
    write_batch,
)
from veld.streaming.topics import read_topics

TICK_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("pair_name", T.StringType()),
        T.StructField("bid_price", T.DecimalType(10, 4)),
        T.StructField("ask_price", T.DecimalType(10, 4)),
        T.StructField("spread", T.DecimalType(10, 4)),
    ]
)
RAW_TICK_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), *TICK_MESSAGE_SCHEMA.fields, T.StructField("ingested_at", T.TimestampNTZType())]
)
RAW_TICK_COLUMNS = ["id", "timestamp", "pair_name", "bid_price", "ask_price", "spread", "ingested_at"]
NEXT_ID_SCHEMA = T.StructType([T.StructField("next_id", T.LongType())])


def persist_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Appends one micro-batch of ticks with new ids and the write time."""
    at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    messages = batch.select(*[f.name for f in TICK_MESSAGE_SCHEMA.fields]).persist()
    try:
        spark, ids = batch.sparkSession, f"{target}/_ids"
        before = read_batches(spark, ids, NEXT_ID_SCHEMA, before=batch_id)
        first = before.agg(F.coalesce(F.max("next_id"), F.lit(0))).first()[0]
        numbered = dense_index(messages)
        out = numbered.select(
            (F.lit(first).cast("long") + F.col("__idx")).alias("id"),
            *[f.name for f in TICK_MESSAGE_SCHEMA.fields],
            ntz_literal(at).alias("ingested_at"),
        )
        write_batch(out, target, batch_id)
        write_batch(spark.createDataFrame([(first + messages.count(),)], NEXT_ID_SCHEMA), ids, batch_id)
    finally:
        messages.unpersist()


def tick_stream_persist_job(spark: SparkSession, base: str,
                        max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Streams tick messages into the raw forex table; stops once the input is drained."""
    target = table_path(spark, base, "stream/raw_ticks")
    stream = stream_table(spark, base, "fx_ticks", TICK_MESSAGE_SCHEMA, max_files_per_trigger)
    run_until_drained(stream, lambda df, bid: persist_batch(df, bid, target), stream_checkpoint(spark, target))
    return read_batches(spark, target, RAW_TICK_SCHEMA).select(*RAW_TICK_COLUMNS)


# ------------------------------------------------------------ from the topic

TICK_TOPIC = "tick-data"
TICK_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}$"


def decode_ticks(records: DataFrame) -> DataFrame:
    """Topic records with their tick fields; ``good`` tells whether the value is one whole tick object.

    Times must be text, prices numbers; a number in quotes is not a number.
    """
    text = F.col("value").cast("string")
    # In an array, trailing text or a second object shows.
    parsed = F.when(F.is_valid_utf8(text), F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    rows = records.withColumn("json", parsed)
    field = lambda name, kind: F.try_variant_get("json", f"$[0].{name}", kind)
    kind = lambda name: F.schema_of_variant(field(name, "variant"))
    prices = ("bid_price", "ask_price", "spread")
    good = F.try_variant_get("json", "$[1]", "variant").isNull() & (kind("pair_name") == "STRING") & (kind("timestamp") == "STRING")
    for name in prices:
        good = good & kind(name).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)") & field(name, "decimal(10,4)").isNotNull()
    time = F.when(field("timestamp", "string").rlike(TICK_TIME), field("timestamp", "string").try_cast("timestamp_ntz"))
    return rows.select(
        "topic", "partition", "offset", "value", time.alias("timestamp"), field("pair_name", "string").alias("pair_name"),
        *[field(name, "decimal(10,4)").alias(name) for name in prices],
        F.coalesce(good & time.isNotNull(), F.lit(False)).alias("good"))


def ingest_tick_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Append the new good ticks of a micro-batch; bad records go to the table's ``_quarantine``."""
    decoded = decode_ticks(new_records(batch, batch_id, target)).persist()
    try:
        persist_batch(decoded.where("good"), batch_id, target)
        write_batch(decoded.where("NOT good").select("topic", "partition", "offset", "value"), f"{target}/_quarantine", batch_id)
        remember_records(decoded, batch_id, target)
    finally:
        decoded.unpersist()


def tick_topic_ingest_job(spark: SparkSession, base: str, servers: str | None = None) -> DataFrame:
    """Streams the tick topic's messages into a raw forex table, each record once; stops once drained."""
    target = table_path(spark, base, "stream/topic_ticks")
    stream = read_topics(spark, (TICK_TOPIC,), base, servers, table="tick_messages")
    run_until_drained(stream, lambda df, bid: ingest_tick_batch(df, bid, target), stream_checkpoint(spark, target))
    return read_batches(spark, target, RAW_TICK_SCHEMA).select(*RAW_TICK_COLUMNS)


GOOD_TICK_RECORDS_SQL = r"""
WITH r AS (SELECT DISTINCT "partition", "offset", try(decode(value)) AS v FROM tick_messages WHERE topic = 'tick-data'),
j AS (SELECT "partition", "offset", v::JSON AS j FROM r WHERE json_valid(v) AND json_type(v) = 'OBJECT')
SELECT "partition", "offset", CAST(j->>'timestamp' AS TIMESTAMP) AS timestamp, j->>'pair_name' AS pair_name,
       CAST(j->>'bid_price' AS DECIMAL(10, 4)) AS bid_price, CAST(j->>'ask_price' AS DECIMAL(10, 4)) AS ask_price,
       CAST(j->>'spread' AS DECIMAL(10, 4)) AS spread
FROM j WHERE json_type(j, '$.timestamp') = 'VARCHAR' AND json_type(j, '$.pair_name') = 'VARCHAR'
  AND json_type(j, '$.bid_price') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND json_type(j, '$.ask_price') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
  AND json_type(j, '$.spread') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
"""

TOPIC_TICKS_SQL = f"SELECT timestamp, pair_name, bid_price, ask_price, spread FROM ({GOOD_TICK_RECORDS_SQL})"
