"""Sinks: reports, text files, replaced tables and idempotent daily snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veld.operators.schema import check_schema

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def write_csv(df: DataFrame, uri: str, sep: str = ",") -> None:
    """Header CSV report, replacing earlier output at ``uri``."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_TEXT)
        .option("timestampFormat", TIMESTAMP_TEXT)
        .csv(uri)
    )


def write_lines(df: DataFrame, uri: str, column: str = "value", header: str | None = None) -> None:
    """Text file set, one line per row of ``column``; replaces earlier output.

    With ``header``, every part file starts with that line.
    """
    lines = df.select(F.col(column).cast("string").alias(header or "value"))
    if header is None:
        lines.write.mode("overwrite").text(uri)
        return
    # One column, no separator in use and quoting off: the CSV writer emits the
    # lines unchanged and the column name as each part file's first line.
    (
        lines.write.mode("overwrite")
        .option("header", True)
        .option("sep", "\u0001")
        .option("quote", "")
        .option("escape", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(uri)
    )


def replace_table(df: DataFrame, target: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Replace a whole table with a query result.

    ``fmt='jdbc'`` writes to a database table (``options`` carry ``url`` and
    ``dbtable``); any other format writes files at ``target``.
    """
    writer = df.write.mode("overwrite").format(fmt).options(**(options or {}))
    if fmt == "jdbc":
        writer.save()
    else:
        writer.save(target)


def write_snapshot(df: DataFrame, target: str, snapshot_date: str | dt.date,
                   expected: T.StructType | None = None, not_null: list[str] | None = None) -> None:
    """Idempotent daily load: replace the ``snapshot_date`` partition, keep every other day.

    With ``expected`` the write is gated on the schema (all mismatches raise,
    nothing is written); ``not_null`` columns must hold no nulls.
    """
    if expected is not None:
        check_schema(df, expected)
    day = dt.date.fromisoformat(snapshot_date) if isinstance(snapshot_date, str) else snapshot_date
    if not_null:
        bad = df.where(F.greatest(*[F.col(c).isNull() for c in not_null], F.lit(False))).limit(1).count()
        if bad:
            raise ValueError(f"null in a non-null column of {not_null}")
    (
        df.withColumn("snapshot_date", F.lit(day))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(target)
    )


def read_snapshot(spark: SparkSession, target: str, snapshot_date: str | dt.date) -> DataFrame:
    """The rows stored for one day (partition-pruned)."""
    day = dt.date.fromisoformat(snapshot_date) if isinstance(snapshot_date, str) else snapshot_date
    df = spark.read.parquet(target)
    cols = [c for c in df.columns if c != "snapshot_date"] + ["snapshot_date"]
    return df.where(F.col("snapshot_date") == F.lit(day)).select(*cols)
