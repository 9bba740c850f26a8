"""Topic sources and sinks: subscribe, archive and publish CDR messages.

With ``servers`` set, topics are Kafka topics (``readStream.format('kafka')``
from the earliest offset; ``write.format('kafka')``).  Without it, a topic is a
folder of Parquet files with Kafka's columns, which is how the jobs run
offline; the DataFrame logic is the same either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veld.operators.dedup import distinct_rows
from veld.session import stream_checkpoint, table_path, use_utc, work_dir
from veld.sources.tables import read_table
from veld.streaming.batches import BATCH_COL, MAX_FILES_PER_TRIGGER, read_batches, run_until_drained, stream_table, write_batch
from veld.streaming.decode import CDR_TOPICS

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
    ]
)
MESSAGES_TABLE = "cdr_messages"

# Records per micro-batch from Kafka when the caller sets no bound.
MAX_OFFSETS_PER_TRIGGER = 5_000_000
# Archive ids are bigints of a slot for the (topic, partition) and the offset there.
SLOT_BITS, OFFSET_BITS = 23, 40


def read_topics(spark: SparkSession, topics: tuple[str, ...] | None, base: str | None = None,
                servers: str | None = None, max_per_trigger: int | None = None,
                table: str = MESSAGES_TABLE) -> DataFrame:
    """Stream the records of ``topics`` (all topics when None) from the earliest offset.

    Broker timestamps become zone-less wall-clock times in UTC, like the landed tables.
    Without ``servers``, records come from the landed ``table`` under ``base``.
    """
    if servers:
        use_utc(spark)
        reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
        reader = reader.option("subscribe", ",".join(topics)) if topics else reader.option("subscribePattern", ".*")
        reader = reader.option("startingOffsets", "earliest")
        reader = reader.option("maxOffsetsPerTrigger", max_per_trigger or MAX_OFFSETS_PER_TRIGGER)
        raw = reader.load().withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))
    else:
        raw = stream_table(spark, base, table, TOPIC_SCHEMA, max_per_trigger or MAX_FILES_PER_TRIGGER)
    raw = raw.select(*[f.name for f in TOPIC_SCHEMA.fields])
    return raw.where(F.col("topic").isin(*topics)) if topics else raw


def subscribe_job(spark: SparkSession, base: str, servers: str | None = None) -> DataFrame:
    """Every record of the CDR topics, columns unchanged, persisted restart-safely."""
    target = table_path(spark, base, "topics/cdr_records")
    stream = read_topics(spark, CDR_TOPICS, base, servers)
    run_until_drained(stream, lambda df, bid: write_batch(df, target, bid), stream_checkpoint(spark, target))
    return read_batches(spark, target, TOPIC_SCHEMA).drop(BATCH_COL)


# ------------------------------------------------------------------ archive

REGISTRY_SCHEMA = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()), T.StructField("slot", T.LongType())]
)
ARCHIVE_COLUMNS = ["archive_id", "topic", "partition", "offset", "value", "timestamp", "ingested_at"]


def _slots(records: DataFrame, known: DataFrame) -> DataFrame:
    """A slot for each (topic, partition) of ``records`` that ``known`` lacks.

    The slot is a hash of the name, so it does not depend on what arrived first;
    only where two names share a slot, the later one tries its next hash.
    """
    key = ["topic", "partition"]
    work_dir(records.sparkSession)
    waiting, given, attempt = records.select(*key).distinct().join(known, key, "left_anti").checkpoint(), known.limit(0), 0
    while not waiting.isEmpty():
        tried = waiting.withColumn("slot", F.pmod(F.xxhash64(*key, F.lit(attempt)), F.lit(1 << SLOT_BITS)))
        free = tried.join(known.unionByName(given).select("slot"), "slot", "left_anti")
        given = given.unionByName(free.groupBy("slot").agg(F.min(F.struct(*key)).alias("k")).select("k.*", "slot")).checkpoint()
        waiting, attempt = waiting.join(given, key, "left_anti").checkpoint(), attempt + 1
    return given


def archive_batch(batch: DataFrame, batch_id: int, target: str, registry: str) -> None:
    """Archive one micro-batch; ids are the slot of the topic's partition followed by the offset.

    New slots are stored under the batch that gave them, so a retried batch
    gives the same ones and ids never change.
    """
    known = read_batches(batch.sparkSession, registry, REGISTRY_SCHEMA, before=batch_id).drop(BATCH_COL)
    write_batch(_slots(batch, known), registry, batch_id)
    slots = read_batches(batch.sparkSession, registry, REGISTRY_SCHEMA, before=batch_id + 1).drop(BATCH_COL)
    offset = F.when(F.col("offset").between(0, (1 << OFFSET_BITS) - 1), F.col("offset")).otherwise(
        F.raise_error(F.concat(F.lit("offset out of range for the archive id: "), F.col("offset").cast("string"))))
    out = batch.join(slots, ["topic", "partition"]).select(
        (F.shiftleft("slot", OFFSET_BITS) + offset).alias("archive_id"), "topic", "partition", "offset", "value", "timestamp",
        F.localtimestamp().alias("ingested_at"),
    )
    write_batch(out, target, batch_id)


def archive_job(spark: SparkSession, base: str, servers: str | None = None) -> DataFrame:
    """Every record of every topic, raw bytes kept, with a stable archive id."""
    target = table_path(spark, base, "topics/archive")
    registry = f"{target}/_topics"
    stream = read_topics(spark, None, base, servers)
    run_until_drained(stream, lambda df, bid: archive_batch(df, bid, target, registry),
                      stream_checkpoint(spark, target))
    return spark.read.parquet(target).select(*ARCHIVE_COLUMNS)


# ------------------------------------------------------------------ publish


def _text(c) -> F.Column:
    """A value as a CSV reader yields it: plain text, empty for null."""
    return F.coalesce(c.cast("string"), F.lit(""))


def _ts_text(c) -> F.Column:
    """``yyyy-MM-dd HH:mm:ss``, with ``.ffffff`` only when the fraction is non-zero."""
    full = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.coalesce(F.regexp_replace(full, r"\.000000$", ""), F.lit(""))


def text_messages(rows: DataFrame, topic: str, time_cols: tuple[str, ...]) -> DataFrame:
    """One message per row: every column except ``file_name`` as text, key null."""
    cols = [c for c in rows.columns if c != "file_name"]
    fields = [(_ts_text(F.col(c)) if c in time_cols else _text(F.col(c))).alias(c) for c in cols]
    return rows.select(
        F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"), F.to_json(F.struct(*fields)).alias("value")
    )


def cdr_messages(rows: DataFrame, topic: str, time_cols: tuple[str, ...]) -> DataFrame:
    """One message per distinct row of a landed table."""
    return text_messages(distinct_rows(rows), topic, time_cols)


def publish(messages: DataFrame, target: str | None = None, servers: str | None = None) -> None:
    """Send ``topic, key, value`` rows to Kafka, or append them to a file topic."""
    if servers:
        messages.select("topic", "key", F.col("value").cast("binary").alias("value")).write.format("kafka").option(
            "kafka.bootstrap.servers", servers
        ).save()
    else:
        messages.write.mode("overwrite").parquet(target)


PUBLISHED_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())])


def publish_new_files(rows: DataFrame, topic: str, time_cols: tuple[str, ...], registry: str, servers: str) -> None:
    """Send the rows of drop files that no earlier run has sent to Kafka, and remember their names."""
    spark = rows.sparkSession
    sent = read_batches(spark, registry, PUBLISHED_SCHEMA)
    run = sent.agg(F.coalesce(F.max(BATCH_COL) + 1, F.lit(0))).first()[0]
    work_dir(spark)
    new = rows.select("file_name").distinct().join(sent, "file_name", "left_anti").checkpoint()
    publish(cdr_messages(rows.join(new, "file_name", "left_semi"), topic, time_cols), servers=servers)
    write_batch(new, registry, run)


def publish_cdr_job(spark: SparkSession, base: str, servers: str | None = None) -> DataFrame:
    """Publishes every distinct landed CDR row to its topic; returns the messages.

    Kafka gets each drop file once, however often the job runs.  Offline, the
    topic is a table that each run replaces.
    """
    landed = {"cdr_data": "event_datetime", "cdr_voice": "start_time"}
    target = table_path(spark, base, "topics/published_cdr")
    messages = [cdr_messages(read_table(spark, base, topic), topic, (time,)) for topic, time in landed.items()]
    both = messages[0].unionByName(messages[1])
    if servers:
        for topic, time in landed.items():
            publish_new_files(read_table(spark, base, topic), topic, (time,), f"{target}_files/{topic}", servers)
        return both
    publish(both, target)
    return spark.read.parquet(target)


# ------------------------------------------------- reference SQL (DuckDB)


def _duck_text(c: str, ts: bool = False) -> str:
    if ts:
        return (f"coalesce(CASE WHEN epoch_us({c}) % 1000000 = 0 THEN strftime({c}, '%Y-%m-%d %H:%M:%S') "
                f"ELSE strftime({c}, '%Y-%m-%d %H:%M:%S.%f') END, '')")
    return f"coalesce(CAST({c} AS VARCHAR), '')"


def _publish_sql(table: str, cols: list[str], ts_col: str) -> str:
    pairs = ", ".join(f"'{c}', {_duck_text(c, c == ts_col)}" for c in cols)
    return f"SELECT '{table}' AS topic, NULL::BLOB AS key, json_object({pairs})::VARCHAR AS value FROM (SELECT DISTINCT * FROM {table})"


PUBLISHED_CDR_MESSAGES_SQL = (
    _publish_sql("cdr_data", ["msisdn", "tower_id", "up_bytes", "down_bytes", "data_type", "ip_address",
                              "website_url", "event_datetime"], "event_datetime")
    + "\nUNION ALL\n"
    + _publish_sql("cdr_voice", ["msisdn", "tower_id", "call_type", "dest_nr", "call_duration_sec", "start_time"],
                   "start_time")
)

CDR_TOPIC_RECORDS_SQL = r"""
SELECT * FROM cdr_messages WHERE topic IN ('cdr_data', 'cdr_voice')
"""
