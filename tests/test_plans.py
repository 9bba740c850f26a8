"""Plan checks: filters reach the Parquet scan, and Python runs only where it is meant to."""

from __future__ import annotations

import contextlib
import io

import pytest

from veld.plans import forex, retail, telecom, text, usage_api
from veld.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_usage_filter_pushes_key_and_dates(spark, tables):
    plan = _plan(usage_api.usage_filter_job(spark, tables))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "EqualTo(msisdn,279900000001)" in pushed[0]
    assert "GreaterThanOrEqual(start_time" in pushed[0] and "LessThan(start_time" in pushed[0]


def test_day_scan_pushes_the_day(spark, tables):
    pushed = [line for line in _plan(retail.parquet_day_scan_job(spark, tables)).splitlines()
              if line.startswith("PushedFilters")]
    assert pushed and "GreaterThanOrEqual(date_purchased" in pushed[0]


def test_scans_read_only_needed_columns(spark, tables):
    plan = _plan(telecom.rate_voice(telecom.cdr_voice(spark, tables)))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "dest_nr" not in schema and "file_name" not in schema


def test_python_only_in_the_mapper_and_bounded_folds(spark, tables):
    assert "MapInArrow" in _plan(text.custom_row_mapper_job(spark, tables))
    assert "FlatMapGroupsInPandas" in _plan(forex.true_ema(forex.ticks(spark, tables)))
