"""Streaming jobs: decoding, replay, late events, restarts and stable ids."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from veld.streaming import ticks, topics

# Made-up CDR messages: well-formed, Python dict text, junk and incomplete ones.
DATA_JSON = {"msisdn": "27001", "tower_id": "5", "up_bytes": "250000000", "down_bytes": "250000000",
             "data_type": "video", "ip_address": "10.0.0.1", "website_url": "https://x.test/",
             "event_datetime": "2026-03-02 10:00:00"}
VOICE_DICT = ("{'msisdn': '27001', 'tower_id': 'n/a', 'call_type': 'voice', 'dest_nr': '0123', "
              "'call_duration_sec': '90', 'start_time': '2026-03-02T23:59:30+02:00'}")
MISSING = {"msisdn": "27001", "call_type": "voice", "start_time": "2026-03-02 10:00:00"}


def _messages(rows):
    """rows: (topic, offset, value bytes)."""
    return pa.table({
        "key": pa.array([None] * len(rows), pa.binary()),
        "value": pa.array([v for _, _, v in rows], pa.binary()),
        "topic": pa.array([t for t, _, _ in rows]),
        "partition": pa.array([0] * len(rows), pa.int32()),
        "offset": pa.array([o for _, o, _ in rows], pa.int64()),
        "timestamp": pa.array([dt.datetime(2026, 3, 9)] * len(rows), pa.timestamp("us")),
    })


def _land(folder, name, table):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, name))


def test_tick_persist_ids_unique_across_restarts(spark, scratch, tables):
    base = os.path.join(scratch, "tick_tables", os.path.basename(tables))
    folder = os.path.join(base, "fx_ticks.parquet")
    src = pq.read_table(os.path.join(tables, "fx_ticks.parquet"))
    half = src.num_rows // 2
    _land(folder, "part-0.parquet", src.slice(0, half))
    ticks.tick_stream_persist_job(spark, base)
    _land(folder, "part-1.parquet", src.slice(half))
    out = ticks.tick_stream_persist_job(spark, base)
    assert out.count() == src.num_rows
    assert out.select("id").distinct().count() == src.num_rows
    cols = ["timestamp", "pair_name", "bid_price", "ask_price", "spread"]
    got = sorted(tuple(r) for r in out.select(*cols).collect())
    expected = sorted(tuple(r) for r in spark.read.parquet(folder).select(*cols).collect())
    assert got == expected


def test_archive_ids_are_unique_and_stable(spark, tables):
    first = {(r.topic, r.partition, r.offset): r.archive_id for r in topics.archive_job(spark, tables).collect()}
    src = spark.read.parquet(os.path.join(tables, "cdr_messages.parquet"))
    assert len(first) == src.count()
    assert len(set(first.values())) == len(first)
    again = {(r.topic, r.partition, r.offset): r.archive_id for r in topics.archive_job(spark, tables).collect()}
    assert again == first


def test_tick_messages_round_trip(spark, tables):
    from decimal import Decimal

    from veld.plans import forex

    t = forex.ticks(spark, tables).select("timestamp", "pair_name", "bid_price", "ask_price", "spread")
    rows = t.collect()
    msgs = forex.tick_messages(t).collect()
    expected = sorted(
        (json.dumps(f"{r.pair_name}-{r.timestamp:%Y-%m-%d %H:%M}"),
         (r.timestamp.strftime("%Y-%m-%d %H:%M:%S.%f"), r.pair_name, r.bid_price, r.ask_price, r.spread))
        for r in rows
    )
    got = []
    for m in msgs:
        v = json.loads(m.value, parse_float=Decimal)
        got.append((m.key, (v["timestamp"], v["pair_name"], Decimal(v["bid_price"]), Decimal(v["ask_price"]),
                            Decimal(v["spread"]))))
    assert sorted(got) == expected


def test_change_apply_stream_equals_batch_tables(spark, scratch, tables):
    from veld.plans import crm
    from veld.streaming import crm_apply

    base = os.path.join(scratch, "crm_tables", os.path.basename(tables))
    folder = os.path.join(base, "crm_changes.parquet")
    log = pq.read_table(os.path.join(tables, "crm_changes.parquet"))
    n = log.num_rows
    # Parts in shuffled order, plus a slice delivered a second time.
    order = [2, 0, 3, 1]
    quarter = n // 4
    for i, part in enumerate(order):
        _land(folder, f"part-{i}.parquet", log.slice(part * quarter, quarter if part < 3 else n - 3 * quarter))
    crm_apply.change_apply_job(spark, base, max_files_per_trigger=1)
    _land(folder, "part-9.parquet", log.slice(quarter, quarter // 2))
    summary = crm_apply.change_apply_job(spark, base, max_files_per_trigger=1)
    whole = spark.read.parquet(os.path.join(tables, "crm_changes.parquet"))
    assert sorted(tuple(r) for r in summary.collect()) == sorted(
        tuple(r) for r in crm.current_state_summary(whole).collect())
    from veld.session import table_path

    root = table_path(spark, base, "stream/crm")
    for name, batch in (("accounts", crm.current_accounts), ("devices", crm.current_devices)):
        got = sorted(tuple(r) for r in spark.read.parquet(f"{root}/{name}").collect())
        assert got == sorted(tuple(r) for r in batch(whole).collect())


def test_archive_id_out_of_range_fails_loudly(spark, scratch):
    base = os.path.join(scratch, "archive_range")
    rows = _messages([("cdr_data", 1 << 43, b"x")])
    _land(os.path.join(base, "cdr_messages.parquet"), "part-0.parquet", rows)
    try:
        topics.archive_job(spark, base)
    except Exception as exc:
        assert "out of range" in str(exc)
    else:
        raise AssertionError("an offset beyond the id layout must not be archived silently")
