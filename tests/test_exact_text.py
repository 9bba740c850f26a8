"""Text, large integers and malformed input survive reading, writing and decoding unchanged."""

import pytest
from pyspark.sql import types as T

from veld.operators.mapping import map_rows
from veld.plans import retail
from veld.sources.files import read_csv, read_lines
from veld.sources.sinks import write_csv, write_lines

AWKWARD = ['say "hi", twice', "back\\slash", " spaces around ", '"', "a,b", "tab\tin", "é", '\\"']


def test_csv_round_trip_keeps_text(spark, scratch):
    rows = [(i, text) for i, text in enumerate(AWKWARD)]
    write_csv(spark.createDataFrame(rows, "id long, note string"), f"{scratch}/awkward")
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/awkward", "id long, note string", comment=None).collect())) == rows


def test_reordered_header_raises(spark, scratch):
    (scratch / "swapped.csv").write_text("gender,name\nFemale,Ann\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, str(scratch / "swapped.csv"), "name string, gender string").collect()


def test_lines_with_a_header_keep_spaces(spark, scratch):
    write_lines(spark.createDataFrame([(" a b ",)], "value string").coalesce(1), f"{scratch}/lines", header="top")
    assert [r.value for r in read_lines(spark, f"{scratch}/lines").collect()] == ["top", " a b "]


# Messages made up for the test.
DATA = '"msisdn": "27", "up_bytes": "1", "down_bytes": "2", "event_datetime": "2026-03-01 00:00:00"'
CASES = [
    (f'{{{DATA}, "data_type": "a, None, b"}}', None, "a, None, b"),
    (f'{{{DATA}, "data_type": " "}}', None, " "),
    (f"{{{DATA}, 'data_type': 'x, True, y', 'tower_id': None, 'roaming': False}}", None, "x, True, y"),
    (f'{{{DATA}, "data_type": "it\'s: None"}}', None, "it's: None"),
    (f'{{{DATA}, "data_type": ""}}', "missing_field", None),
    (f'{{{DATA}, "data_type": "x"}} garbage', "unparseable", None),
    (f'{{{DATA}, "data_type": "x"}}, {{{DATA}, "data_type": "x"}}', "unparseable", None),
    (f'{{{DATA}, "data_type": "x"', "unparseable", None),
    (f'{{{DATA}, "data_type": "{"long None " * 5000}"}}', None, "long None " * 5000),
]


def test_row_mapper_is_exact_next_to_nulls(spark):
    rows = [(2**53 + 1,), (None,), (5,)]
    got = map_rows(spark.createDataFrame(rows, "n long").coalesce(1), lambda r: {"n": r["n"], "m": None if r["n"] == 5 else 2**53 + 1},
                   "n long, m long")
    assert [tuple(r) for r in got.collect()] == [(2**53 + 1, 2**53 + 1), (None, 2**53 + 1), (5, None)]


def test_a_load_lists_every_missing_column(spark, scratch):
    few = spark.createDataFrame([(1,)], "user_id long")
    with pytest.raises(Exception) as error:
        retail.load_snapshot(spark, retail.conform_users(few), retail.with_ingest(retail.USERS_SCHEMA), f"{scratch}/gate", "2026-03-01", None)
    assert all(name in str(error.value) for name in ("name", "gender", "age", "address", "date_joined"))
    assert not (scratch / "gate").exists()
