"""Building blocks shared by the streaming jobs.

Exactly-once output without a transactional table format: each micro-batch's
result is written to its own ``_batch=<id>`` partition with dynamic partition
overwrite.  A retried batch replaces exactly what its first attempt wrote, and
a restart resumes from the query checkpoint, so nothing is lost or repeated.
Summaries store per-batch partial sums and add them up on read; that keeps
late events without a watermark and needs no state store.  A stream's
checkpoint and registries sit in ``_``-prefixed folders inside its sink, which
Parquet readers skip.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from veld.session import settings

BATCH_COL = "_batch"
FOLD_COL = "_upto"
FOLD_EVERY = 100  # batches after which a stream consolidates what it has stored


MAX_FILES_PER_TRIGGER = 1000


def stream_table(spark: SparkSession, base: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """A landed Parquet table read as a file stream (each new part file is new input).

    Micro-batches take at most ``max_files_per_trigger`` files, so a backlog is
    drained in bounded batches.
    """
    path = f"{base.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        # A single-file table: stream its folder, admitting only that file.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
    return reader.parquet(path)


def write_batch(df: DataFrame, target: str, batch_id: int) -> None:
    """Replace the ``batch_id`` partition of ``target`` with ``df`` (idempotent on retry)."""
    (
        df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL)
        .parquet(target)
    )


def read_batches(spark: SparkSession, target: str, schema: T.StructType | None = None,
                 before: int | None = None) -> DataFrame:
    """All rows written by ``write_batch`` (optionally only batches before ``before``)."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())]) if schema else None
    if full is not None and not table_exists(spark, target):
        df = spark.createDataFrame([], full)
    else:
        df = (spark.read.schema(full) if full is not None else spark.read).parquet(target)
    if before is not None:
        df = df.where(F.col(BATCH_COL) < before)
    return df


def fold_batches(spark: SparkSession, target: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame],
                 upto: int) -> None:
    """Consolidate the rows of all batches up to ``upto`` into one table, for ``read_folded``.

    ``merge`` combines rows without changing what they add up to.  The batches
    stay as they are, so an interrupted or repeated fold changes nothing.
    """
    folded = merge(read_folded(spark, target, schema, before=upto + 1))
    (
        folded.withColumn(FOLD_COL, F.lit(upto).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(FOLD_COL)
        .parquet(f"{target}/_folded")
    )


def fold_at_times(spark: SparkSession, target: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame],
                  batch_id: int) -> None:
    """``fold_batches`` up to this batch, after every ``FOLD_EVERY``-th."""
    if batch_id % FOLD_EVERY == FOLD_EVERY - 1:
        fold_batches(spark, target, schema, merge, batch_id)


def read_folded(spark: SparkSession, target: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest consolidated table with the batches after it (optionally only up to ``before``)."""
    names, folds, last = [f.name for f in schema.fields], f"{target}/_folded", None
    if table_exists(spark, folds):
        full = T.StructType([*schema.fields, T.StructField(FOLD_COL, T.LongType())])
        folded = spark.read.schema(full).parquet(folds)
        usable = folded if before is None else folded.where(F.col(FOLD_COL) < before)
        last = usable.agg(F.max(FOLD_COL)).first()[0]
    batches = read_batches(spark, target, schema, before)
    if last is None:
        return batches.select(*names)
    later = batches.where(F.col(BATCH_COL) > last)
    return folded.where(F.col(FOLD_COL) == last).select(*names).unionByName(later.select(*names))


# ------------------------------------------------------- records seen before

CHUNK = 50_000  # offsets

RUN_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("first", T.LongType()),
        T.StructField("last", T.LongType()),
    ]
)


def merge_runs(runs: DataFrame, *chunk: str) -> DataFrame:
    """Runs of offsets with those joined that overlap or follow each other (optionally only within a ``chunk``)."""
    keys = ["topic", "partition", *chunk]
    own = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(own.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("first") <= reached + 1, 0).otherwise(1)
    grouped = runs.withColumn("opens", opens).withColumn("run", F.sum("opens").over(own))
    return grouped.groupBy(*keys, "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).select(
        "topic", "partition", "first", "last")


def offset_runs(records: DataFrame) -> DataFrame:
    """The offsets of records as runs, found chunk by chunk first, so that one topic partition is not one task."""
    offsets = records.select("topic", "partition", F.col("offset").alias("first"), F.col("offset").alias("last"))
    return merge_runs(merge_runs(offsets.withColumn("chunk", F.floor(F.col("first") / CHUNK)), "chunk"))


def new_records(batch: DataFrame, batch_id: int, target: str) -> DataFrame:
    """The records of a micro-batch that no earlier batch of ``target`` had, each once.

    A record is a (topic, partition, offset).  Offsets are kept as runs in the
    target's ``_offsets`` folder; call ``remember_records`` to add the batch's.
    """
    seen = read_folded(batch.sparkSession, f"{target}/_offsets", RUN_SCHEMA, before=batch_id).alias("seen")
    once = batch.dropDuplicates(["topic", "partition", "offset"])
    known = ((F.col("seen.topic") == once["topic"]) & (F.col("seen.partition") == once["partition"])
             & once["offset"].between(F.col("seen.first"), F.col("seen.last")))
    return once.join(seen, known, "left_anti")


def remember_records(records: DataFrame, batch_id: int, target: str) -> None:
    """Store the offsets of a batch's records for ``new_records``."""
    write_batch(offset_runs(records), f"{target}/_offsets", batch_id)


def fold_records(spark: SparkSession, target: str, upto: int) -> None:
    """Consolidate the remembered offsets up to a batch."""
    fold_batches(spark, f"{target}/_offsets", RUN_SCHEMA, merge_runs, upto)


def table_exists(spark: SparkSession, target: str) -> bool:
    """Whether ``target`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder on its file system.  Callers pass only what the same run has written."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def run_until_drained(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                      name: str | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Run ``handler`` per micro-batch.

    Without ``processing_time`` the query processes what is available and stops
    (``availableNow``); with it, it keeps running on that trigger.

    Spark looks up the files of each micro-batch in a job of its own, by default
    with a task per file; here each core gets a few tasks.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    spark = stream.sparkSession
    with settings(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(4 * spark.sparkContext.defaultParallelism)}):
        query = writer.start()
        if not processing_time:
            query.awaitTermination()
    return query
