"""What streams store stays right after replays, other batch splits, compaction and very many batches."""

import datetime as dt

import pytest

from veld.plans import crm, forex
from veld.streaming import batches, crm_apply, ingest, ticks, topics

RECORD = "topic string, partition int, offset long, value binary, timestamp timestamp_ntz"


# Messages made up for the test.
def message(offset, size=10, topic="cdr_data", partition=0):
    value = (f'{{"msisdn": "27{offset % 3}", "up_bytes": "{size}", "down_bytes": "0", "data_type": "video", '
             f'"event_datetime": "2026-03-01 00:00:0{offset % 10}"}}')
    return (topic, partition, offset, bytearray(value.encode()), dt.datetime(2026, 3, 1))


def totals(df):
    return sorted(map(tuple, df.select("msisdn", "total_up_bytes", "total_cost_wak").collect()))


def test_offset_runs_join_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(batches, "CHUNK", 4)
    offsets = [*range(1, 14), 20, 21, 21, 30]
    records = spark.createDataFrame([("t", 0, o) for o in offsets] + [("t", 1, 5)], "topic string, partition int, offset long")
    assert sorted(map(tuple, batches.offset_runs(records).collect())) == [("t", 0, 1, 13), ("t", 0, 20, 21), ("t", 0, 30, 30), ("t", 1, 5, 5)]


def test_each_file_goes_to_the_broker_once(spark, scratch, monkeypatch):
    sent = []
    monkeypatch.setattr(topics, "publish", lambda messages, target=None, servers=None: sent.append(messages.count()))
    rows = spark.createDataFrame([("f1", 1), ("f1", 1), ("f1", 2), ("f2", 3), ("f3", 4)], "file_name string, n int")
    for landed in (rows.where("n < 4"), rows, rows):
        topics.publish_new_files(landed, "cdr_data", (), f"{scratch}/sent", "broker:9092")
    assert sent == [3, 1, 0]


def test_archive_ids_do_not_depend_on_batches(spark, scratch):
    records = [message(o, topic=t, partition=p) for o in (0, 5) for t, p in (("a", 0), ("b", 3), ("c", 5000), ("a", 1))]

    def ids(name, *batches):
        for batch_id, rows in enumerate(batches):
            topics.archive_batch(spark.createDataFrame(rows, RECORD), batch_id, f"{scratch}/{name}", f"{scratch}/{name}/_slots")
        return sorted(map(tuple, spark.read.parquet(f"{scratch}/{name}").select("archive_id", "topic", "partition", "offset").collect()))

    first = ids("first", records)
    assert first == ids("second", records[5:], records[:3], records[3:5]) and len({i for i, *_ in first}) == len(records)


def test_archive_slots_that_collide_stay_apart(spark, scratch, monkeypatch):
    monkeypatch.setattr(topics, "SLOT_BITS", 3)
    for batch_id in range(2):
        rows = [message(0, topic=f"t{i}") for i in range(3 * batch_id, 3 * batch_id + 3)]
        topics.archive_batch(spark.createDataFrame(rows, RECORD), batch_id, f"{scratch}/few", f"{scratch}/few/_slots")
    assert spark.read.parquet(f"{scratch}/few").select("archive_id").distinct().count() == 6


def test_tick_ids_after_very_many_batches(spark, scratch):
    rows = [(dt.datetime(2026, 3, 1, 0, 0, i), "MRVZAR", None, None, None) for i in range(5)]
    batch = spark.createDataFrame(rows, ticks.TICK_MESSAGE_SCHEMA)
    for batch_id in (0, 2**23, 2**23, 2**40):
        ticks.persist_batch(batch, batch_id, f"{scratch}/ticks")
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/ticks").collect()) == list(range(15))


@pytest.mark.parametrize("period", [1, 5, 50])
def test_exponential_average_of_any_period_across_chunks(spark, monkeypatch, period):
    monkeypatch.setattr(forex, "CHUNK_ROWS", 7)
    start = dt.datetime(2026, 3, 1)
    rows = [(i, start + dt.timedelta(minutes=i), "MRVZAR", 1 + i * i % 17 / 10, 1 + i * i % 17 / 10) for i in range(40)]
    t = spark.createDataFrame(rows, "id long, timestamp timestamp_ntz, pair_name string, bid_price double, ask_price double")
    t = t.withColumns({c: t[c].cast("decimal(10,4)") for c in ("bid_price", "ask_price")})
    got = forex.true_ema(t, (period,)).where("timeframe = 'M1'").orderBy("bar_time").collect()
    value, expected = rows[0][3], []
    for row in rows:
        value += 2 / (period + 1) * (row[3] - value)
        expected.append(value)
    assert [r[f"ema{period}"] for r in got] == pytest.approx(expected)


def test_malformed_drop_lines_are_set_aside(spark, scratch):
    # Lines made up for the test.
    landing = scratch / "drops"
    landing.mkdir()
    (landing / "cdr_voice_20260301_000000_001.csv").write_text(
        "msisdn,tower_id,call_type,dest_nr,call_duration_sec,start_time\n"
        '271,5,"voice, ""hd""",27,60,2026-03-01 00:00:00\n272,n/a,voice,27,60,2026-03-01 00:00:00\n273,5,voice,27,60,bad\n')
    target = f"{scratch}/calls"
    rows = ingest.ingest_drops(spark, str(landing), "cdr_voice", target, f"{target}/_checkpoint").collect()
    assert [(r.msisdn, r.call_type, r.call_duration_sec) for r in rows] == [("271", 'voice, "hd"', 60)]
    bad = spark.read.parquet(f"{target}/_quarantine").collect()
    assert sorted(r.line[:3] for r in bad) == ["272", "273"] and {r.file_name for r in bad} == {"cdr_voice_20260301_000000_001.csv"}


def test_many_small_drops_are_one_batch(spark, scratch):
    # Drops made up for the test.
    landing = scratch / "small"
    landing.mkdir()
    for i in range(1100):
        (landing / f"cdr_voice_20260301_000000_{i:04d}.csv").write_text(
            f"msisdn,tower_id,call_type,dest_nr,call_duration_sec,start_time\n27{i},5,voice,27,60,2026-03-01 00:00:00\n")
    target, setting = f"{scratch}/small-calls", "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    rows = ingest.ingest_drops(spark, str(landing), "cdr_voice", target, f"{target}/_checkpoint")
    assert rows.select("msisdn", "file_name").distinct().count() == 1100
    assert spark.read.parquet(f"{target}/_files").select("_batch").distinct().count() == 1
    assert spark.conf.get(setting) == before


def test_a_batch_of_drops_is_bounded_in_files_and_bytes(spark, scratch, monkeypatch):
    # Drops made up for the test.
    landing = scratch / "bounded"
    landing.mkdir()
    for i in range(10):
        (landing / f"cdr_voice_20260301_000000_{i:03d}.csv").write_text(
            f"msisdn,tower_id,call_type,dest_nr,call_duration_sec,start_time\n27{i},5,voice,27,60,2026-03-01 00:00:00\n")
    size = (landing / "cdr_voice_20260301_000000_000.csv").stat().st_size
    for files, most_bytes, batch_count in ((4, 256 << 20, 3), (50_000, 5 * size, 2), (50_000, 256 << 20, 1)):
        monkeypatch.setattr(ingest, "MAX_FILES_PER_TRIGGER", files)
        monkeypatch.setattr(ingest, "MAX_BYTES_PER_TRIGGER", most_bytes)
        target = f"{scratch}/bounded-{batch_count}"
        rows = ingest.ingest_drops(spark, str(landing), "cdr_voice", target, f"{target}/_checkpoint")
        assert sorted(r.msisdn for r in rows.collect()) == [f"27{i}" for i in range(10)]
        assert spark.read.parquet(f"{target}/_files").select("_batch").distinct().count() == batch_count


def test_folding_changes_in_any_order_keeps_the_owner(spark):
    device = lambda lsn, op, account: (lsn, 0, "devices", op, 1, None, None if op == "d" else f'{{"device_id":1,"account_id":{account}}}')
    events = [device(1, "c", 10), device(2, "d", 0), device(3, "c", 11), device(5, "u", 12), device(6, "d", 0), device(7, "c", 13),
              device(8, "u", 14), device(9, "u", 15), (4, 0, "accounts", "c", 1, None, "{}")]
    schema = crm_apply.CHANGE_SCHEMA
    expected = sorted(map(tuple, crm.current_state(spark.createDataFrame(events, schema)).collect()))
    assert expected[1][:5] == ("devices", 1, 9, False, 13)
    for order in ([0, 1, 2, 3, 4, 5, 6, 7, 8], [7, 5, 2, 0, 8, 6, 3, 4, 1], [8, 7, 6, 5, 3, 2, 1, 0, 4]):
        log = spark.createDataFrame([], schema)
        for some in (order[:3], order[3:6], order[6:8], order[8:]):
            log = crm.folded_log(log.unionByName(spark.createDataFrame([events[i] for i in some] * 2, schema))).checkpoint()
        assert sorted(map(tuple, crm.current_state(log).collect())) == expected
        assert log.where("source_table = 'accounts'").count() == 1


def test_streams_look_up_their_files_in_few_tasks(spark, scratch):
    setting, seen = "spark.sql.sources.parallelPartitionDiscovery.parallelism", []
    spark.range(1).write.parquet(f"{scratch}/numbers")
    stream = spark.readStream.schema("id long").parquet(f"{scratch}/numbers")
    batches.run_until_drained(stream, lambda df, _: seen.append(int(df.sparkSession.conf.get(setting))), f"{scratch}/numbers-checkpoint")
    assert seen == [4 * spark.sparkContext.defaultParallelism]
