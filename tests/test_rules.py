"""Hand-built cases for the rules each job must follow, including odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from veld.functions.rating import data_cost_wak, data_cost_zar, voice_cost_wak
from veld.functions.text import display_name, is_valid_email, province
from veld.functions.time import time_bucket, usage_date
from veld.plans import crm, forex, profiles, usage_api
from veld.plans.telecom import tower_sessions, tower_sessions_per_hour

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_voice_cost_rounds_half_even_per_call(spark):
    df = spark.createDataFrame([(30,), (31,), (90,), (150,), (None,)], "s int")
    got = [r[0] for r in df.select(voice_cost_wak("s")).collect()]
    assert got == [0, 1, 2, 2, None]


def test_data_cost_per_record_and_exact(spark):
    df = spark.createDataFrame([(2_000_000,), (500_000_000,), (1_500_000_000,)], "b long")
    rows = df.select(data_cost_wak("b"), data_cost_zar("b")).collect()
    assert [r[0] for r in rows] == [0, 24, 74]
    assert [r[1] for r in rows] == pytest.approx([0.098, 24.5, 73.5])


def _cdr(spark, rows):
    return spark.createDataFrame(
        [("27001", tower, 1, 1, "video", None, None, t, "f.csv") for tower, t in rows],
        "msisdn string, tower_id int, up_bytes long, down_bytes long, data_type string, ip_address string, "
        "website_url string, event_datetime timestamp_ntz, file_name string",
    )


def test_session_gap_of_exactly_ten_minutes_continues(spark):
    out = tower_sessions(_cdr(spark, [(1, ts(0)), (1, ts(10)), (1, ts(20))])).collect()
    assert [(r.tower_id, r.interaction_count, r.session_start, r.session_end) for r in out] == [(1, 3, ts(0), ts(20))]


def test_session_breaks_after_ten_minutes_or_on_tower_change(spark):
    assert tower_sessions(_cdr(spark, [(1, ts(0)), (1, ts(10)), (1, ts(20 + 1 / 60))])).count() == 0
    assert tower_sessions(_cdr(spark, [(1, ts(0)), (1, ts(1)), (2, ts(2)), (1, ts(3))])).count() == 0


def test_session_spans_hour_buckets_and_repeated_rows(spark):
    # Events straddle 01:00 and 02:00; an identical row repeated counts once.
    rows = [(5, ts(55)), (5, ts(62)), (5, ts(62)), (5, ts(70)), (5, ts(79)), (5, ts(88)), (5, ts(97)),
            (5, ts(106)), (5, ts(115)), (5, ts(124))]
    out = tower_sessions(_cdr(spark, rows)).collect()
    assert [(r.interaction_count, r.session_start, r.session_end) for r in out] == [(9, ts(55), ts(124))]


def test_runs_per_hour_do_not_cross_the_hour(spark):
    rows = [(1, ts(50)), (1, ts(55)), (1, ts(59)), (1, ts(61)), (1, ts(62))]
    out = tower_sessions_per_hour(_cdr(spark, rows)).collect()
    assert [(r.hour_start, r.interaction_count) for r in out] == [(T0, 3)]


def _ticks(spark, rows):
    return spark.createDataFrame(
        [(i + 1, t, pair, Decimal(bid), Decimal(ask), Decimal(ask) - Decimal(bid), t) for i, (t, pair, bid, ask) in
         enumerate(rows)],
        "id long, timestamp timestamp_ntz, pair_name string, bid_price decimal(10,4), ask_price decimal(10,4), "
        "spread decimal(10,4), ingested_at timestamp_ntz",
    )


def test_bar_boundaries(spark):
    t = _ticks(spark, [(dt.datetime(2026, 3, 2, 0, 29, 59, 999999), "MRVZAR", "1.0000", "1.0000"),
                       (dt.datetime(2026, 3, 2, 0, 30, 0), "MRVZAR", "2.0000", "2.0000")])
    bars = forex.ohlc_bars(t)
    counts = {r.timeframe: r.n for r in bars.groupBy("timeframe").agg(F.count("*").alias("n")).collect()}
    assert counts == {"M1": 2, "M30": 2, "H1": 1}
    h1 = bars.where("timeframe = 'H1'").first()
    assert (h1.open_price, h1.close_price) == (Decimal("1.000000"), Decimal("2.000000"))


def test_true_ema_textbook_example(spark):
    t = _ticks(spark, [(ts(m), "WAKMRV", p, p) for m, p in ((0, "1.0000"), (1, "2.0000"), (2, "3.0000"))])
    ema = forex.true_ema(t).where("timeframe = 'M1'").orderBy("bar_time").collect()
    assert ema[2].ema8 == pytest.approx(1.617284, abs=1e-6)
    bars = forex.prepared_bars(t).where("timeframe = 'M1'").orderBy("bar_time").collect()
    assert bars[2].ema_8 == Decimal("2.000000")


def test_halo_chunks_do_not_change_indicators(spark, tables, monkeypatch):
    t = forex.ticks(spark, tables)
    whole = {tuple(r) for r in forex.true_atr(t).collect()}
    monkeypatch.setattr(forex, "CHUNK_ROWS", 40)
    assert {tuple(r) for r in forex.true_atr(t).collect()} == whole


def test_summary_for_unknown_subscriber_is_one_row(spark):
    voice = spark.createDataFrame(
        [("27001", 1, "voice", "0", 60, ts(0), "f")],
        "msisdn string, tower_id int, call_type string, dest_nr string, call_duration_sec int, "
        "start_time timestamp_ntz, file_name string",
    )
    out = usage_api.call_usage_summary(voice, msisdn="27999").collect()
    assert len(out) == 1
    r = out[0]
    assert (r.total_calls, r.voice_calls, r.active_days, r.total_duration_seconds, r.first_call) == (0, 0, 0, None, None)


def _changes(spark, rows):
    return spark.createDataFrame(rows, "lsn long, ts_ms long, source_table string, op string, key_id long, "
                                       "before string, after string")


def _device(account, name):
    return (f'{{"device_id": 7, "account_id": {account}, "device_name": "{name}", "device_type": "Phone", '
            f'"device_os": "iOS", "modified_ts": "2026-03-01 10:00:00.000001"}}')


def test_device_keeps_the_account_of_its_first_write(spark):
    log = _changes(spark, [
        (1, 0, "devices", "c", 7, None, _device(1, "A")),
        (2, 0, "devices", "u", 7, _device(1, "A"), _device(2, "B")),
        (2, 0, "devices", "u", 7, _device(1, "A"), _device(2, "B")),  # redelivered
    ])
    r = crm.current_devices(log).first()
    assert (r.account_id, r.device_name) == (1, "B")


def test_device_deleted_and_written_again_takes_the_new_owner(spark):
    log = _changes(spark, [
        (1, 0, "devices", "c", 7, None, _device(1, "A")),
        (2, 0, "devices", "d", 7, _device(1, "A"), None),
        (3, 0, "devices", "c", 7, None, _device(3, "C")),
        (4, 0, "devices", "u", 7, _device(3, "C"), _device(4, "D")),
    ])
    r = crm.current_devices(log).first()
    assert (r.account_id, r.device_name) == (3, "D")
    gone = _changes(spark, [(1, 0, "devices", "c", 7, None, _device(1, "A")), (2, 0, "devices", "d", 7, None, None)])
    assert crm.current_devices(gone).count() == 0


# Made-up addresses and amounts for the ledger rules.
CLAIMANT = "ann@example.com"


def test_email_rules(spark):
    # Made-up addresses, valid and malformed.
    cases = {"ann@example.com": True, "a.b+c@x-y.co.za": True, "didivo3@": False, ".ann@example.com": False,
             "ann.@example.com": False, "ann@example": False, "ann@exa_mple.com": False, "ann @example.com": False,
             "ann@example.com\n": False, "ann@-example.com": False, "ann@example.c0m": False}
    df = spark.createDataFrame([(k,) for k in cases], "e string")
    got = {r.e: r.ok for r in df.select("e", is_valid_email("e").alias("ok")).collect()}
    assert got == cases


def test_text_helpers(spark):
    df = spark.createDataFrame([("1 Main Rd, Town, Coastal Rim \t", "jOE.soap@x.com")], "a string, e string")
    r = df.select(province("a").alias("p"), display_name("e").alias("d")).first()
    assert (r.p, r.d) == ("Coastal Rim", "JOE.soap")


def test_usage_date_ignores_zone_suffix(spark):
    df = spark.createDataFrame([("2024-01-01T23:30:00-05:00",), ("2024-01-01 23:30:00.5",), ("n/a",)], "t string")
    assert [r[0] for r in df.select(usage_date("t")).collect()] == [dt.date(2024, 1, 1), dt.date(2024, 1, 1), None]


def test_time_bucket_keeps_nulls_and_wall_clock(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 44, 1),), (None,)], "t timestamp_ntz")
    assert [r[0] for r in df.select(time_bucket("t", "30 minutes")).collect()] == [dt.datetime(2026, 3, 8, 2, 30), None]


def test_profile_lines_with_odd_rows(spark):
    # Made-up customer lines: header repeats, tabs, carriage returns, short and empty lines.
    lines = spark.createDataFrame(
        [("User,Gender,Age,Address,Date joined\r",), ("Ann Lee,Female,20, Westvale-KT-4414,2020/08/31\r",),
         ("\tBo Ng ,male, 31 , Port-Vale-KT-123,2021/01/02",), ("short,row",), ("",),
         ("User,Gender,Age,Address,Date joined",)], "value string")
    split = profiles.split_lines(lines)
    assert sorted(r.value for r in profiles.marketing_lines(split).collect()) == sorted([
        "User;Gender;Age;Address;Date joined", "User;Gender;Age;Address;Date joined",
        "Ann Lee;female;20;Westvale,KT,4414;2020-08-31", "Bo Ng;male;31;Port,Vale,KT,123;2021-01-02"])
    assert {r.state: r.customers for r in profiles.customers_by_state(split).collect()} == {"KT": 1, "Vale": 1}
    assert {r.gender: r.share for r in profiles.gender_share(split).collect()} == {"Female": 0.33, "male": 0.33,
                                                                                      "row": 0.33}


def test_ema_chunk_restarts_stay_within_tolerance(spark, tables, monkeypatch):
    from tests.support import assert_same, duck

    monkeypatch.setattr(forex, "CHUNK_ROWS", 400)
    got = [tuple(r) for r in forex.true_ema(forex.ticks(spark, tables)).collect()]
    assert_same(got, duck(tables).execute(forex.TRUE_EMA_SQL).fetchall())


def test_share_map_and_latest(spark):
    lines = spark.createDataFrame([("A,Female,1,x-y,2020/01/01",), ("B,Male,2,x-y,2020/01/01",),
                                   ("C,Female,3,x-y,2020/01/02",)], "value string")
    assert profiles.share_map(profiles.split_lines(lines)).first().shares == {"Female": 0.67, "Male": 0.33}
    from veld.operators.ordered import latest

    df = spark.createDataFrame([(i, i % 3) for i in range(20)], "id long, g long")
    assert [r.id for r in latest(df, ["g", "id"], 3).collect()] == [17, 14, 11]


def test_sessions_of_a_hot_subscriber_match_a_plain_scan(spark):
    import random

    # Made-up events: one busy subscriber over many hours, gaps near the limit,
    # tied times and repeated rows; plus a quiet subscriber.
    rng = random.Random(11)
    events, t = [], dt.datetime(2026, 3, 1)
    for _ in range(4000):
        t += dt.timedelta(seconds=rng.choice([0, 30, 300, 599, 600, 601, 900, 3600]))
        events.append(("hot", rng.choice([1, 1, 1, 2, 3]), t))
        if rng.random() < 0.05:
            events.append(events[-1])
    events += [("quiet", 9, T0), ("quiet", 9, ts(5)), ("quiet", 9, ts(9))]
    df = spark.createDataFrame(
        [(m, tower, 1, 1, "video", None, None, when, "f.csv") for m, tower, when in events],
        "msisdn string, tower_id int, up_bytes long, down_bytes long, data_type string, ip_address string, "
        "website_url string, event_datetime timestamp_ntz, file_name string",
    )
    got = sorted((r.msisdn, r.tower_id, r.session_start, r.session_end, r.interaction_count)
                 for r in tower_sessions(df).collect())
    expected = []
    for key in ("hot", "quiet"):
        rows = sorted({(when, tower) for m, tower, when in events if m == key})
        current = None
        for when, tower in rows:
            if current and current[1] == tower and when - current[3] <= dt.timedelta(minutes=10):
                current[3], current[4] = when, current[4] + 1
            else:
                if current and current[4] >= 3:
                    expected.append(tuple(current))
                current = [key, tower, when, when, 1]
        if current and current[4] >= 3:
            expected.append(tuple(current))
    assert got == sorted(expected)
