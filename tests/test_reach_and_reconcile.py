"""Counts from stored bitmaps, and lost or doubled rows, on hand-made rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from veld.operators import dedup
from veld.plans import reach, telecom

START = dt.datetime(2026, 3, 1)


def test_any_range_of_hours_counts_exactly(spark):
    rng = random.Random(6)
    rows = [(f"{rng.randrange(200):03}", rng.randrange(3), START + dt.timedelta(hours=rng.randrange(240))) for _ in range(900)]
    seen = spark.createDataFrame(rows, "msisdn string, tower_id int, hour_start timestamp_ntz").distinct()
    numbers = reach.numbered_subscribers(seen)
    assert sorted(r.number for r in numbers.collect()) == list(range(len({m for m, _, _ in rows})))
    bitmaps = reach.hourly_bitmaps(seen, numbers).checkpoint()
    for low, high in ((0, 240), (5, 6), (100, 160), (300, 400)):
        bounds = [START + dt.timedelta(hours=h) for h in (low, high)]
        got = {r.tower_id: r.subscribers for r in reach.reach_between(bitmaps, *map(str, bounds)).collect()}
        inside = {(t, m) for m, t, h in rows if bounds[0] <= h < bounds[1]}
        assert got == {t: sum(tower == t for tower, _ in inside) for t in {tower for tower, _ in inside}}


def test_usage_layer_is_dealt_to_tasks_by_its_number_of_records(spark, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 10)
    at = "timestamp_ntz'2026-03-01 00:00:00' + make_dt_interval(0, 0, cast(id as int))"
    data = spark.range(600).selectExpr("cast(id % 7 as string) AS msisdn", "1L AS up_bytes", "2L AS down_bytes", "'video' AS data_type",
                                       f"{at} AS event_datetime")
    calls = spark.range(600).selectExpr("cast(id % 7 as string) AS msisdn", "'voice' AS call_type", "3 AS call_duration_sec", f"{at} AS start_time")
    layer = telecom.usage_by_interval(data, calls)
    assert layer.groupBy("interval_minutes", "category").agg(F.sum("event_count").alias("n")).where("n != 600").isEmpty()
    assert "hashpartitioning(msisdn" in (plan := layer._jdf.queryExecution().toString()) and ", 60), REPARTITION_BY_NUM" in plan
