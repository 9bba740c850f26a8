"""Bars kept by the stream equal a computation over all ticks, after every batch."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same, duck, rows_of_spark
from veld.plans import forex
from veld.streaming import bars

START = dt.datetime(2026, 3, 1)


def ticks(spark, rows):
    """Ticks made up for the test: (id, hours after the start, pair)."""
    values = [(i, START + dt.timedelta(hours=hour), pair, 1 + i % 13 / 10, 1 + i % 7 / 5) for i, hour, pair in rows]
    t = spark.createDataFrame(values, "id long, timestamp timestamp_ntz, pair_name string, bid_price double, ask_price double")
    return t.withColumns({c: F.col(c).cast("decimal(10,4)") for c in ("bid_price", "ask_price")})


def test_every_batch_leaves_the_table_right(spark, tmp_path):
    rng = random.Random(5)
    live, rows = bars.LiveBars(spark, str(tmp_path)), []
    regular = [(i, i / 2, "MRVZAR") for i in range(200)] + [(1000 + i, 5 * i, "WAKMRV") for i in range(25)]
    late = [(2000, 3.2, "MRVZAR"), (2001, 99.9, "WAKMRV"), (2002, 3.2, "MRVZAR")]
    rare = [(3000 + i, 24 * i + 1, "RARE") for i in range(30)]  # twenty bars take twenty days
    rng.shuffle(regular)
    for batch_id, batch in enumerate([regular[:100], regular[100:] + rare, late, [(4000, 50, "RARE")], []]):
        rows += batch
        live.add(bars.in_order(ticks(spark, batch), 0, "id", None), batch_id)
        expected = forex.prepared_bars(ticks(spark, rows)).drop("ingested_at")
        assert_same(rows_of_spark(live.table()), rows_of_spark(expected))


def test_a_late_tick_rewrites_only_days_that_look_back_on_it(spark, tmp_path):
    live = bars.LiveBars(spark, str(tmp_path))
    live.add(bars.in_order(ticks(spark, [(i, i, "MRVZAR") for i in range(24 * 10)]), 0, "id", None), 0)
    live.add(bars.in_order(ticks(spark, [(999, 24 * 4 + 3.1, "MRVZAR")]), 0, "id", None), 1)
    assert {day.day for (day,), version in live.bars.versions().items() if version == 1} == {5, 6}


def test_stretches():
    days = [START.date() + dt.timedelta(days=i) for i in (0, 1, 4, 5, 9)]
    assert bars.stretches(days, {days[0], days[1], days[3]}) == [days[:2], [days[3]]]
    assert bars.stretches(days, set(days)) == [days] and bars.stretches(days, set()) == []


@pytest.mark.parametrize("runs", [1, 2])
def test_stream_equals_all_ticks_at_once(spark, tables, runs):
    got = rows_of_spark(bars.bars_stream_job(spark, tables))
    assert_same(got, duck(tables).execute(bars.LIVE_BARS_SQL).fetchall())
