"""Picking up CDR drop files as they land, each file name once.

Drops are header CSV files ``cdr_data_*.csv`` / ``cdr_voice_*.csv`` read as a
file stream with a declared schema; the source file name comes from the file
metadata.  A drop can land a second time under the same name (for example in a
retry folder), so the job keeps a registry of ingested names and skips names
seen before.  Rows and registry entries of a micro-batch are written to that
batch's partition, so a retried batch rewrites the same output.  Lines that do not
fit the schema (a number that is none, a missing field) go to ``_quarantine``
with their file name.  The registry and the stream checkpoint live inside the table's folder (``_files``,
``_checkpoint``), so they always describe the rows that are there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veld.functions.time import ntz_literal
from veld.session import settings, stream_checkpoint
from veld.streaming.batches import BATCH_COL, fold_at_times, read_batches, read_folded, run_until_drained, write_batch
from veld.streaming.topics import publish, text_messages

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

DATA_DROP_SCHEMA = T.StructType(
    [
        T.StructField("msisdn", T.StringType()),
        T.StructField("tower_id", T.IntegerType()),
        T.StructField("up_bytes", T.LongType()),
        T.StructField("down_bytes", T.LongType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("website_url", T.StringType()),
        T.StructField("event_datetime", T.TimestampNTZType()),
    ]
)
VOICE_DROP_SCHEMA = T.StructType(
    [
        T.StructField("msisdn", T.StringType()),
        T.StructField("tower_id", T.IntegerType()),
        T.StructField("call_type", T.StringType()),
        T.StructField("dest_nr", T.StringType()),
        T.StructField("call_duration_sec", T.IntegerType()),
        T.StructField("start_time", T.TimestampNTZType()),
    ]
)
DROPS = {
    "cdr_data": (DATA_DROP_SCHEMA, "ingested_at"),
    "cdr_voice": (VOICE_DROP_SCHEMA, "created_at"),
}
REGISTRY_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())])


MESSAGE_SCHEMA = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("key", T.BinaryType()), T.StructField("value", T.StringType())]
)
MAX_BYTES_PER_TRIGGER = 256 << 20
# Spark sends the status of every file of a micro-batch to its driver.
MAX_FILES_PER_TRIGGER = 50_000
# Drops are small: a task takes hundreds of them, not the 32 that Spark's default allows,
# and they lie on many machines, so there is no use in knowing on which.
SMALL_FILES = {"spark.sql.files.openCostInBytes": str(256 << 10), "spark.sql.sources.ignoreDataLocality": "true"}
BAD_LINE = "__line"  # the text of a line that does not fit the schema


def files_per_trigger(spark: SparkSession, landing: str) -> int:
    """How many files of the mean size under ``landing`` make up ``MAX_BYTES_PER_TRIGGER``, at most ``MAX_FILES_PER_TRIGGER``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [fs.getContentSummary(status.getPath()) for status in fs.globStatus(path) or []]
    files, size = sum(f.getFileCount() for f in found), sum(f.getLength() for f in found)
    return max(1, min(MAX_FILES_PER_TRIGGER, MAX_BYTES_PER_TRIGGER * files // size)) if size else MAX_FILES_PER_TRIGGER


def read_drops(spark: SparkSession, landing: str, kind: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<kind>_*.csv`` files under ``landing`` (any depth), with their name and path.

    A micro-batch takes at most ``max_files_per_trigger`` files, by default as many as
    ``files_per_trigger`` finds, so the number of batches follows the amount of data.
    """
    schema, _ = DROPS[kind]
    reader = (
        spark.readStream.schema(T.StructType([*schema.fields, T.StructField(BAD_LINE, T.StringType())]))
        .option("header", True)
        .option("escape", '"')
        .option("columnNameOfCorruptRecord", BAD_LINE)
        .option("timestampNTZFormat", TIMESTAMP_TEXT)
        .option("pathGlobFilter", f"{kind}_*.csv")
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", max_files_per_trigger or files_per_trigger(spark, landing))
    )
    return reader.csv(landing).select(
        "*", F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_path").alias("__path")
    )


def _new_files(batch: DataFrame, batch_id: int, target: str, keep: Callable[[DataFrame], DataFrame],
               store: Callable[[DataFrame], None]) -> None:
    """Hand the sound rows of this micro-batch's new file names to ``store``, after ``keep``; record the names.

    Lines that do not fit the schema go to quarantine.
    """
    # The batch's files are read once: the landing choice and the rows both use them.
    batch = batch.persist()
    try:
        # One landing per file name within the batch, and none whose name was seen before.
        landings = batch.groupBy("file_name").agg(F.min("__path").alias("__path"))
        seen = read_folded(batch.sparkSession, f"{target}/_files", REGISTRY_SCHEMA, before=batch_id)
        # The names seen before grow with every batch, so they are never broadcast.
        fresh = landings.join(seen.hint("merge"), "file_name", "left_anti").persist()
        rows = batch.join(fresh, ["file_name", "__path"], "left_semi")
        bad = rows.where(F.col(BAD_LINE).isNotNull()).select("file_name", F.col(BAD_LINE).alias("line"))
        write_batch(bad, f"{target}/_quarantine", batch_id)
        cols = [c for c in batch.columns if c not in ("file_name", "__path", BAD_LINE)]
        store(keep(rows.where(F.col(BAD_LINE).isNull()).select(*cols, "file_name")))
        write_batch(fresh.select("file_name"), f"{target}/_files", batch_id)
        fold_at_times(batch.sparkSession, f"{target}/_files", REGISTRY_SCHEMA, DataFrame.distinct, batch_id)
        fresh.unpersist()
    finally:
        batch.unpersist()


def ingest_batch(batch: DataFrame, batch_id: int, target: str, stamp_col: str) -> None:
    """Appends the rows of this micro-batch's new file names, stamped with the load time."""
    at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    _new_files(batch, batch_id, target, lambda rows: rows.withColumn(stamp_col, ntz_literal(at)),
               lambda rows: write_batch(rows, target, batch_id))


def publish_drops(spark: SparkSession, landing: str, kind: str, target: str, servers: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame | None:
    """Publish each drop file of ``kind`` to its topic once, as it lands; stops once all are published.

    Each CSV row is one message.  With ``servers`` they go to Kafka; otherwise
    the topic is the table at ``target``, which is returned.  ``target`` also
    holds the names already published and the stream's checkpoint.
    """
    times = tuple(f.name for f in DROPS[kind][0].fields if isinstance(f.dataType, T.TimestampNTZType))

    def send(batch: DataFrame, batch_id: int) -> None:
        store = (lambda rows: publish(rows, servers=servers)) if servers else (lambda rows: write_batch(rows, target, batch_id))
        _new_files(batch, batch_id, target, lambda rows: text_messages(rows, kind, times), store)

    with settings(spark, SMALL_FILES):
        run_until_drained(read_drops(spark, landing, kind, max_files_per_trigger), send, stream_checkpoint(spark, target))
    return None if servers else read_batches(spark, target, MESSAGE_SCHEMA).drop(BATCH_COL)


def ingest_drops(spark: SparkSession, landing: str, kind: str, target: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest every drop that has landed and stop; returns the raw table."""
    schema, stamp_col = DROPS[kind]
    stream = read_drops(spark, landing, kind, max_files_per_trigger)
    with settings(spark, SMALL_FILES):
        run_until_drained(stream, lambda df, bid: ingest_batch(df, bid, target, stamp_col), checkpoint)
    full = T.StructType(list(schema.fields) + [T.StructField("file_name", T.StringType()),
                                               T.StructField(stamp_col, T.TimestampNTZType())])
    return read_batches(spark, target, full).drop(BATCH_COL)
