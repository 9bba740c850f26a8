"""A lasting history of how a stream keeps up: records taken in, delay and backlog of every trigger.

Spark forgets a query's progress when it stops.  Here each micro-batch stores its
own figures as it ends, under its batch id, so a restart goes on where the history
ended and a batch that is tried again replaces its row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veld.streaming.batches import BATCH_COL, read_batches, write_batch

TRIGGER_SCHEMA = T.StructType(
    [
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("input_records", T.LongType()),
        T.StructField("landed_records", T.LongType()),  # in the source when the trigger ended
    ]
)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def recorded(handler: Callable[[DataFrame, int], None], landed: Callable[[], int], target: str) -> Callable[[DataFrame, int], None]:
    """``handler`` of a micro-batch, which then also stores the batch's figures in ``target``.

    ``landed`` counts the records that the source has had so far, taken in or not.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        started = _now()
        handler(batch, batch_id)
        ended = _now()
        row = batch.agg(F.count("*").alias("input_records")).select(
            *[F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz").alias(name) for name, at in (("started_at", started), ("ended_at", ended))],
            "input_records", F.lit(landed()).cast("long").alias("landed_records"))
        write_batch(row.where("input_records > 0"), target, batch_id)
    return run


def history(spark: SparkSession, target: str) -> DataFrame:
    """One row per trigger that took in records, with its rate, delay and what was still waiting when it ended."""
    rows = read_batches(spark, target, TRIGGER_SCHEMA)
    so_far = Window.orderBy(BATCH_COL).rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row a trigger
    delay = F.timestamp_diff("MILLISECOND", F.col("started_at"), F.col("ended_at"))
    return rows.withColumns({"total_records": F.sum("input_records").over(so_far), "delay_ms": delay}).select(
        F.col(BATCH_COL).alias("trigger_id"), "started_at", "delay_ms", "input_records",
        F.when(F.col("delay_ms") > 0, F.col("input_records") * 1000 / F.col("delay_ms")).alias("records_per_second"),
        "total_records", (F.col("landed_records") - F.col("total_records")).alias("backlog_records"))
