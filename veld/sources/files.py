"""File sources: header CSV, JSON document collections, text lines and day scans.

The URI scheme picks the store (``file:``, ``s3a:``, ``gs:``, ``hdfs:``); the
readers themselves do not care.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def read_csv(spark: SparkSession, uri: str, schema: T.StructType | str, sep: str = ",",
             comment: str | None = "#", header: bool = True) -> DataFrame:
    """Header CSV with a declared schema.

    Whole lines starting with ``comment`` are skipped; a comment character
    inside a field is data.  Quotes inside a quoted field are doubled.  A header
    whose names or order differ from the schema raises.  Malformed rows raise instead of turning into nulls,
    and a missing path raises, so unreadable input is never an empty result.
    """
    reader = (
        spark.read.schema(schema)
        .option("header", header)
        .option("sep", sep)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("enforceSchema", False)
        .option("timestampNTZFormat", TIMESTAMP_TEXT)
        .option("timestampFormat", TIMESTAMP_TEXT)
    )
    if comment:
        reader = reader.option("comment", comment)
    return reader.csv(uri)


def read_documents(spark: SparkSession, uri: str, doc_schema: T.StructType, collection: str = "_default",
                   id_col: str = "_doc_id") -> DataFrame:
    """All documents of a JSON collection file ``{collection: {id: doc, ...}}`` as rows.

    Each file is one JSON value, so a file is one task; large collections
    should land as JSON Lines and be read with ``spark.read.json`` directly.
    """
    schema = T.StructType([T.StructField(collection, T.MapType(T.StringType(), doc_schema))])
    raw = spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").json(uri)
    docs = raw.select(F.explode(F.col(collection)).alias(id_col, "__doc"))
    return docs.select(id_col, *[F.col(f"__doc.{f.name}").alias(f.name) for f in doc_schema.fields])


def strip_line_break(c: Column) -> Column:
    """Drop one trailing carriage return left by CRLF line endings."""
    return F.regexp_replace(c, "\\r\\z", "")


def read_lines(spark: SparkSession, uri: str) -> DataFrame:
    """One row per line of a text file set; ``value`` excludes the line break (LF or CRLF)."""
    lines = spark.read.option("lineSep", "\n").text(uri)
    return lines.select(strip_line_break(F.col("value")).alias("value"))


def read_parquet_day(spark: SparkSession, uri: str, date_col: str, day: str | dt.date) -> DataFrame:
    """Rows of a Parquet table whose ``date_col`` falls on ``day``.

    Written as a half-open range on the raw column, so it is pushed into the
    Parquet scan (row-group min/max skipping) instead of applying ``to_date``
    to every row.
    """
    start = dt.date.fromisoformat(day) if isinstance(day, str) else day
    lo = dt.datetime.combine(start, dt.time())
    hi = lo + dt.timedelta(days=1)
    df = spark.read.parquet(uri)
    ts_type = df.schema[date_col].dataType.simpleString()
    lo_c = F.lit(lo.isoformat(sep=" ")).cast(ts_type)
    hi_c = F.lit(hi.isoformat(sep=" ")).cast(ts_type)
    return df.where((F.col(date_col) >= lo_c) & (F.col(date_col) < hi_c))
