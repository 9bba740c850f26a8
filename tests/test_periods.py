"""Periods of validity and the holder at each time, against plain loops."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from veld.operators import periods

START = dt.datetime(2026, 3, 1)
FOREVER = dt.datetime(9999, 12, 31)


def at(minute: int | None) -> dt.datetime | None:
    return None if minute is None else START + dt.timedelta(minutes=minute)


@pytest.mark.parametrize("span", [100_000, 3])
def test_versions_end_with_the_first_newer_one(spark, monkeypatch, span):
    monkeypatch.setattr(periods, "SPAN", span)
    rng = random.Random(1)
    # Mostly in order of time, with ties and a few that were stamped late.
    log = [(rng.randrange(4), n, at(5 * n + rng.choice([0, 0, 0, 5, -40]))) for n in range(80)]
    df = spark.createDataFrame(log, "id int, lsn long, since timestamp_ntz")
    got = {(r.id, r.lsn): (r.valid_from, r.valid_to) for r in periods.version_periods(df, "id", "lsn", "since").collect()}
    for key, lsn, since in log:
        until = min([s for k, n, s in log if k == key and n > lsn], default=FOREVER)
        assert got[key, lsn] == (since, max(since, until))


def test_highest_rank_holds_however_many_overlap(spark):
    rng = random.Random(2)
    held = []
    for n in range(150):
        start = rng.randrange(300)
        held.append((rng.choice("aaab"), at(start), rng.choice([FOREVER, at(start), at(start + rng.randrange(200))]), n, 1000 + n))
    df = spark.createDataFrame(held, "number string, valid_from timestamp_ntz, valid_to timestamp_ntz, lsn long, account long")
    marks = periods.one_at_a_time(df, "number", "lsn", "account")
    facts = [(i, rng.choice(["a", "b", "c"]), at(rng.choice([None, *range(-5, 520)]))) for i in range(400)]
    usage = spark.createDataFrame(facts, "id int, number string, ts timestamp_ntz")
    got = {r.id: r.account for r in periods.with_latest(usage, marks, "number", "ts", "valid_from", "account").collect()}
    for i, number, ts in facts:
        holders = [(lsn, account) for key, start, end, lsn, account in held if ts and key == number and start <= ts < end]
        assert got[i] == max(holders, default=(None, None))[1]
    assert len(got) == len(facts)


def test_no_history_and_no_usage(spark):
    none = spark.createDataFrame([], "number string, valid_from timestamp_ntz, valid_to timestamp_ntz, lsn long, account long")
    marks = periods.one_at_a_time(none, "number", "lsn", "account")
    usage = spark.createDataFrame([(1, "a", START)], "id int, number string, ts timestamp_ntz")
    assert periods.with_latest(usage, marks, "number", "ts", "valid_from", "account").collect()[0].account is None
    assert periods.with_latest(usage.limit(0), marks, "number", "ts", "valid_from", "account").count() == 0
