"""Caller-supplied row functions with a declared output schema.

This is the extension point for logic the built-in expressions cannot state.
Rows travel to Python in Arrow batches; the caller's function sees one row (a
dict of plain Python values, exact for large integers and nulls) at a time.  Built-in operators never use
it: it is the slow path.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

Row = dict[str, Any]


def flat_map_rows(df: DataFrame, fn: Callable[[Row], Iterable[Row]], schema: T.StructType | str) -> DataFrame:
    """Each input row yields any number of output rows (dicts keyed by output column)."""
    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(out_schema)
        for batch in batches:
            rows = [row for record in batch.to_pylist() for row in fn(record)]
            yield pa.RecordBatch.from_pylist(rows, schema=types)

    return df.mapInArrow(run, out_schema)


def map_rows(df: DataFrame, fn: Callable[[Row], Row], schema: T.StructType | str) -> DataFrame:
    """Each input row yields exactly one output row."""
    return flat_map_rows(df, lambda r: [fn(r)], schema)
