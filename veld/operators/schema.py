"""Declared schemas: casting to them and gating writes on them.

The gate compares column names exactly and types exactly; extra columns,
column order and nullability are ignored.  Every mismatch is reported, not just
the first one, and nothing is written when there is any.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class Mismatch:
    column_name: str
    expected_type: str
    actual_type: str | None
    problem: str  # 'missing' or 'type'


class SchemaMismatchError(ValueError):
    def __init__(self, mismatches: list[Mismatch]):
        self.mismatches = mismatches
        lines = ", ".join(f"{m.column_name}: {m.problem} ({m.expected_type} vs {m.actual_type})" for m in mismatches)
        super().__init__(f"schema gate failed: {lines}")


MISMATCH_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("actual_type", T.StringType()),
        T.StructField("problem", T.StringType()),
    ]
)


def schema_mismatches(actual: T.StructType, expected: T.StructType) -> list[Mismatch]:
    """Every expected column that is missing or has another type (Spark simple type names)."""
    have = {f.name: f.dataType for f in actual.fields}
    out: list[Mismatch] = []
    for field in expected.fields:
        want = field.dataType.simpleString()
        got = have.get(field.name)
        if got is None:
            out.append(Mismatch(field.name, want, None, "missing"))
        elif got.simpleString() != want:
            out.append(Mismatch(field.name, want, got.simpleString(), "type"))
    return out


def mismatch_frame(spark: SparkSession, mismatches: list[Mismatch]) -> DataFrame:
    """Mismatches as a DataFrame of column, expected type, actual type and problem."""
    rows = [(m.column_name, m.expected_type, m.actual_type, m.problem) for m in mismatches]
    return spark.createDataFrame(rows, MISMATCH_SCHEMA)


def check_schema(df: DataFrame, expected: T.StructType) -> None:
    """Raise ``SchemaMismatchError`` listing every mismatch; return quietly when it passes."""
    mismatches = schema_mismatches(df.schema, expected)
    if mismatches:
        raise SchemaMismatchError(mismatches)


def require_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    return df.dropna(subset=cols)
