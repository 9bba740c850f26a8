"""What changed between two snapshots of a table, as insert, update and delete events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veld.operators.dedup import distinct_rows, row_hash


def snapshot_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """``change`` and the columns of ``after``: the events that lead from one snapshot to the other.

    A key may have several rows; repeated rows count once and order doesn't
    matter.  Inserted and updated keys give one row for each of their rows in
    ``after``; a deleted key gives one row that holds only the key.  Keys are
    compared by a combined hash of their rows, so unchanged rows are never
    compared column by column, and only the rows of changed keys are read again.
    """
    columns = after.columns
    sides = [side.select(*columns).select(key, row_hash(columns).alias("row"), F.lit(new).alias("new"))
             for side, new in ((before, False), (after, True))]
    rows = sides[0].unionByName(sides[1]).distinct()
    # Rows that both snapshots have cancel out; so do equal keys as a whole.
    combined = lambda half: F.bit_xor(f"row.{half}")
    keys = rows.groupBy(key).agg(F.bool_or("new").alias("now"), F.bool_or(~F.col("new")).alias("earlier"),
                                 combined("a").alias("a"), combined("b").alias("b"))
    changed = keys.where((F.col("a") != 0) | (F.col("b") != 0) | (F.col("now") != F.col("earlier"))).select(
        F.col(key).alias("_key"), F.when(~F.col("now"), "delete").when(~F.col("earlier"), "insert").otherwise("update").alias("change"))
    written = distinct_rows(after).join(changed.where("change <> 'delete'"), F.col(key).eqNullSafe(F.col("_key")))
    gone = changed.where("change = 'delete'").select(
        "change", *[F.col("_key").alias(c) if c == key else F.lit(None).cast(after.schema[c].dataType).alias(c) for c in columns])
    return written.select("change", *columns).unionByName(gone)


def apply_changes(snapshot: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The snapshot after the events of ``snapshot_changes``: all rows of their keys are replaced."""
    touched = changes.select(F.col(key).alias("_key")).distinct()
    kept = snapshot.join(touched, F.col(key).eqNullSafe(F.col("_key")), "left_anti")
    return kept.unionByName(changes.where("change <> 'delete'").drop("change"))
