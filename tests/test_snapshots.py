"""Changes between two snapshots, and small reports that only hand-made rows show well."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from veld.operators.snapshots import apply_changes, snapshot_changes
from veld.plans import profiles
from veld.streaming import crm_topic

SCHEMA = "id long, name string, place string"


def test_changes_lead_from_one_snapshot_to_the_other(spark):
    before = [(1, "a", "x"), (1, "a", "x"), (2, "b", None), (3, "c", "y"), (4, "d", "z"), (4, "d2", "z"), (5, "e", ""), (None, "n", "n"), (7, "p", None)]
    after = [(1, "a", "x"), (2, None, "b"), (4, "d2", "z"), (4, "d", "z"), (5, "e", None), (6, "f", "x"), (6, "f", "x"), (None, "n", "m"), (7, "p", None)]
    first, second = (spark.createDataFrame(rows, SCHEMA) for rows in (before, after))
    changes = snapshot_changes(first, second, "id")
    assert sorted(map(tuple, changes.collect()), key=str) == sorted([
        ("delete", 3, None, None), ("insert", 6, "f", "x"), ("update", 2, None, "b"), ("update", 5, "e", None), ("update", None, "n", "m")], key=str)
    applied = apply_changes(first, changes, "id").distinct()
    assert sorted(map(tuple, applied.collect()), key=str) == sorted(set(after), key=str)
    assert snapshot_changes(first, first, "id").count() == 0
    assert {r.change for r in snapshot_changes(first.limit(0), second, "id").collect()} == {"insert"}


def test_gender_shares_as_one_map(spark, tmp_path):
    lines = ["User,Gender,Age,Address,Date joined", *[f"n,{g},30, Town-ST-1,2024/01/01" for g in ("F", "F", "M")]]
    pq.write_table(pa.table({"value": lines}), f"{tmp_path}/profile_lines.parquet")
    row, = profiles.share_map_job(spark, str(tmp_path)).collect()
    assert {name: float(share) for name, share in row.shares.items()} == {
        r.gender: float(r.share) for r in profiles.gender_share_job(spark, str(tmp_path)).collect()}


def test_crm_topics_without_a_record_give_no_rows(spark, tmp_path):
    topic = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                       ("timestamp", pa.timestamp("us"))])
    pq.write_table(topic.empty_table(), f"{tmp_path}/crm_messages.parquet")
    assert crm_topic.topic_apply_job(spark, str(tmp_path)).count() == 0
