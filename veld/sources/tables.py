"""Readers for the landed Parquet tables.

A table ``name`` lives at ``<base>/<name>.parquet`` (one file or a folder of
part files).  Reading names only the columns a job needs, so the scan's
``ReadSchema`` stays narrow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_uri(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Table ``name`` under ``base``, optionally only ``columns``."""
    df = spark.read.parquet(table_uri(base, name))
    return df.select(*columns) if columns else df


def read_stored(spark: SparkSession, target: str, snapshot_date: str | dt.date | None = None, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> DataFrame:
    """A table the jobs stored: whole, or one day's snapshot partition.

    ``fmt='jdbc'`` reads a database table; pass ``partitionColumn``,
    ``lowerBound``, ``upperBound`` and ``numPartitions`` in ``options`` to split
    the read over several connections.
    """
    if fmt == "jdbc":
        df = spark.read.format("jdbc").options(**(options or {})).load()
    else:
        df = spark.read.format(fmt).options(**(options or {})).load(target)
    if snapshot_date is not None:
        day = dt.date.fromisoformat(snapshot_date) if isinstance(snapshot_date, str) else snapshot_date
        df = df.where(F.col("snapshot_date") == F.lit(day))
    return df
