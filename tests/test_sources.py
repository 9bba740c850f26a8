"""Sources and sinks: CSV with comments, snapshots, the schema gate, text lines, JSON collections."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from veld.operators.mapping import flat_map_rows
from veld.operators.schema import SchemaMismatchError, check_schema, schema_mismatches
from veld.plans import retail, text
from veld.sources import sinks
from veld.sources.files import read_csv, read_documents, read_lines


def test_csv_skips_whole_comment_lines_only(spark, scratch):
    path = os.path.join(scratch, "users.csv")
    with open(path, "w") as fh:
        fh.write("user_id,name,gender,age,address,date_joined\n# a comment line\n"
                 '1,Customer#0001,Female,30,"1 Main St, Town, Region",2020-01-02 03:04:05\n'
                 "#another comment\n2,Bo,,,Somewhere,\n")
    rows = read_csv(spark, path, retail.USERS_SCHEMA).orderBy("user_id").collect()
    assert [(r.user_id, r.name, r.address) for r in rows] == [(1, "Customer#0001", "1 Main St, Town, Region"),
                                                              (2, "Bo", "Somewhere")]
    assert rows[0].date_joined == dt.datetime(2020, 1, 2, 3, 4, 5)
    assert (rows[1].gender, rows[1].age, rows[1].date_joined) == (None, None, None)


def test_unreadable_csv_is_an_error(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as fh:
        fh.write("user_id,name,gender,age,address,date_joined\nnot-a-number,x,y,z,w,v\n")
    with pytest.raises(Exception):
        read_csv(spark, path, retail.USERS_SCHEMA).collect()
    with pytest.raises(Exception):
        read_csv(spark, os.path.join(scratch, "missing.csv"), retail.USERS_SCHEMA).collect()


def test_snapshot_reload_replaces_only_that_day(spark, scratch):
    target = os.path.join(scratch, "snap")

    def day(v):
        return spark.createDataFrame([(v,)], "v long")

    sinks.write_snapshot(day(1), target, "2026-03-01")
    sinks.write_snapshot(day(2), target, "2026-03-02")
    sinks.write_snapshot(day(3), target, "2026-03-01")
    got = {(r.v, r.snapshot_date) for r in spark.read.parquet(target).collect()}
    assert got == {(3, dt.date(2026, 3, 1)), (2, dt.date(2026, 3, 2))}


def test_schema_gate_reports_every_mismatch_and_writes_nothing(spark, scratch):
    df = spark.createDataFrame([(1, "x")], "user_id int, name string")
    found = {(m.column_name, m.problem) for m in schema_mismatches(df.schema, retail.USERS_SCHEMA)}
    assert found == {("user_id", "type"), ("gender", "missing"), ("age", "missing"), ("address", "missing"),
                     ("date_joined", "missing")}
    target = os.path.join(scratch, "gated")
    with pytest.raises(SchemaMismatchError):
        sinks.write_snapshot(df, target, "2026-03-01", expected=retail.USERS_SCHEMA)
    assert not os.path.exists(target)
    ok = retail.conform_users(spark.createDataFrame(
        [(1, "a", "b", 2, "c", dt.datetime(2020, 1, 1, 1, 1, 1, 500))],
        "user_id int, name string, gender string, age int, address string, date_joined timestamp_ntz"))
    check_schema(ok, retail.USERS_SCHEMA)
    assert ok.first().date_joined == dt.datetime(2020, 1, 1, 1, 1, 1)


def test_text_lines_strip_one_carriage_return(spark, scratch):
    path = os.path.join(scratch, "lines.txt")
    with open(path, "w", newline="") as fh:
        fh.write("a\r\n\n b \r\r\nlast")
    assert [r.value for r in read_lines(spark, path).collect()] == ["a", "", " b \r", "last"]


def test_json_document_collection(spark, scratch):
    path = os.path.join(scratch, "stores.json")
    with open(path, "w") as fh:
        json.dump({"_default": {"1": {"store_id": "7", "name": "A", "address": "x, y, z", "hours": "24 hours"},
                                "2": {"store_id": "9", "name": "B", "address": "p, q", "hours": "9-5"}}}, fh)
    rows = retail.load_store_documents(spark, path, os.path.join(scratch, "stores_snap")).orderBy("store_id")
    got = [(r.store_id, r.name, r._ingest_time, r.snapshot_date) for r in rows.collect()]
    assert got == [(7, "A", dt.datetime(2026, 3, 10, 6), dt.date(2026, 3, 10)),
                   (9, "B", dt.datetime(2026, 3, 10, 6), dt.date(2026, 3, 10))]
    assert read_documents(spark, path, retail.STORE_DOC_SCHEMA).count() == 2


def test_custom_row_mapper_matches_plain_python(spark, tables):
    lines = spark.read.parquet(os.path.join(tables, "profile_lines.parquet"))
    got = sorted((r.field_no, r.field) for r in text.custom_row_mapper_job(spark, tables).collect())
    expected = []
    for r in lines.collect():
        line = r.value[:-1] if r.value.endswith("\r") else r.value
        expected += [(i + 1, p.strip()) for i, p in enumerate(line.split(","))]
    assert got == sorted(expected)


def test_flat_map_rows_can_drop_and_repeat(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "n long")
    out = flat_map_rows(df, lambda r: [{"n": r["n"], "k": k} for k in range(r["n"] - 1)], "n long, k long")
    assert sorted(tuple(r) for r in out.collect()) == [(2, 0), (3, 0), (3, 1)]
    assert out.where(F.col("n") == 1).count() == 0


def test_lines_with_a_header_per_part_file(spark, scratch):
    target = os.path.join(scratch, "with_header")
    df = spark.createDataFrame([("a;b,c",), ('x "y"',)], "value string").repartition(2)
    sinks.write_lines(df, target, header="User;Gender")
    parts = [os.path.join(target, f) for f in os.listdir(target) if f.startswith("part-")]
    lines = []
    for p in parts:
        with open(p) as fh:
            content = fh.read().splitlines()
        if content:
            assert content[0] == "User;Gender"
            lines += content[1:]
    assert sorted(lines) == sorted(["a;b,c", 'x "y"'])


def test_read_stored_one_day(spark, scratch):
    from veld.sources.tables import read_stored

    target = os.path.join(scratch, "stored")
    sinks.write_snapshot(spark.createDataFrame([(1,)], "v long"), target, "2026-03-01")
    sinks.write_snapshot(spark.createDataFrame([(2,)], "v long"), target, "2026-03-02")
    assert [r.v for r in read_stored(spark, target, "2026-03-02").collect()] == [2]
    assert read_stored(spark, target).count() == 2
