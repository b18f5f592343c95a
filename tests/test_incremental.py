"""Incremental merges and streams agree with the batch results."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from helpers import cowrie, lines_df, requests_df, utc
from lurelake import jobs
from lurelake.operators import entities
from lurelake.operators.rules import detect_alerts
from lurelake.plans.events import events_from_tables, ingest_raw_events
from lurelake.session import Tables
from lurelake.streaming.batches import BatchTables
from lurelake.streaming.entities import EntityStore
from lurelake.streaming.jobs import _side, _stream, merge_entities_in_batches
from lurelake.streaming.pipeline import (
    envelopes,
    process_batch,
    read_stream,
    run_campaign_stream,
    run_dedupe_stream,
    run_event_stream,
    stored_rejects,
)
from lurelake.sources import sinks
from lurelake.sources.sensor import decode_rejects, sensor_raw_events


# Sensor lines, requests, credentials and commands below are made up for the test;
# some lines are broken on purpose.
def _rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_merged_snapshots_equal_full_recompute(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    store = merge_entities_in_batches(t, os.path.join(scratch, "entities"), cut="2026-03-15 00:00:00", batch_days=10)
    full = events_from_tables(t)
    merged = store.tables(t.token_registry)
    assert _rows(merged["iocs"], ["ip_address"]) == _rows(entities.ioc_rollup(full), ["ip_address"])
    assert _rows(merged["attackers"], ["ip_address"]) == _rows(entities.attacker_profiles(full), ["ip_address"])
    assert _rows(merged["campaign_history"], ["src_ip", "started_at"]) == _rows(
        entities.campaign_sessions(full), ["src_ip", "started_at"])
    assert _rows(merged["honeytokens"], ["token_id"]) == _rows(
        entities.honeytoken_status(full, t.token_registry), ["token_id"])
    # Replaying a merged batch changes nothing.
    assert not store.merge(full, 1)
    assert _rows(store.tables()["iocs"], ["ip_address"]) == _rows(merged["iocs"], ["ip_address"])
    stored = store.snapshot(1, t.token_registry)
    assert set(stored) == set(merged)
    for name, rows in merged.items():
        assert stored[name].exceptAll(rows).count() == 0 and stored[name].count() == rows.count() > 0


def _split(src: str, folder: str, parts: int) -> None:
    """Write a table as several files, as a shipper delivering in pieces would."""
    os.makedirs(folder)
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_event_stream_with_restart_equals_batch(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    lines_dir, req_dir = os.path.join(scratch, "lines"), os.path.join(scratch, "requests")
    _split(os.path.join(small_dir, "sensor_lines.parquet"), lines_dir, 2)
    _split(os.path.join(small_dir, "http_requests.parquet"), req_dir, 1)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def run(max_files):
        run_event_stream(read_stream(spark, lines_dir, max_files), read_stream(spark, req_dir, max_files), _side(t), out, ckpt).awaitTermination()

    run(1)  # several micro-batches
    # Restart on the same checkpoint with a re-delivered copy of the first file: nothing is added.
    pq.write_table(pq.read_table(os.path.join(lines_dir, "part-000.parquet")),
                   os.path.join(lines_dir, "part-900.parquet"))
    run(4)
    _equal_to_batch(spark, out, t)


def test_many_stored_files_are_read_in_a_few_micro_batches(spark, scratch):
    for k in range(10):
        line = cowrie(k, utc(2026, 3, 1), {"eventid": "cowrie.session.connect"})
        lines_df(spark, [line]).coalesce(1).write.mode("append").parquet(f"{scratch}/sensor_lines.parquet")
    read = []
    stream = _stream(spark, scratch, "sensor_lines").writeStream.foreachBatch(lambda batch, _: read.append(batch.count()))
    stream.option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start().awaitTermination()
    assert sorted(read) == [2, 4, 4]


def _equal_to_batch(spark, out, t):
    """The stored tables of a stream, every column of them, against the batch result."""
    tables, full = BatchTables(spark, out), events_from_tables(t)
    raw = ingest_raw_events(t.sensor_lines, t.http_requests)
    finished = EntityStore(spark, out).tables(t.token_registry)
    pairs = [
        (tables.current("raw"), raw),
        (tables.current("events"), full),
        (tables.current("alerts"), detect_alerts(full)),
        (stored_rejects(tables), decode_rejects(t.sensor_lines)),
        (finished["iocs"], entities.ioc_rollup(full)),
        (finished["attackers"], entities.attacker_profiles(full)),
        (finished["campaign_history"], entities.campaign_sessions(full)),
        (finished["honeytokens"], entities.honeytoken_status(full, t.token_registry)),
    ]
    for got, want in pairs:
        assert sorted(map(str, got.select(*want.columns).collect())) == sorted(map(str, want.collect()))


def test_any_order_of_delivery_equals_batch(spark, small_dir, scratch):
    """Later copies come first, across a month's edge, and only an earlier one tells when an event happened."""
    connect = {"eventid": "cowrie.session.connect", "src_ip": "198.51.100.7", "dst_port": 22}
    login = {"eventid": "cowrie.login.failed", "src_ip": "198.51.100.7", "username": "root", "password": "made-up"}
    other = {"eventid": "cowrie.command.input", "src_ip": "203.0.113.9", "input": "uname -a"}
    timed = {**login, "timestamp": "2026-03-31T22:00:00.000000Z", "username": "admin"}
    files = [
        [cowrie(1, utc(2026, 4, 1, 0, 10), connect), cowrie(2, utc(2026, 3, 31, 23, 0), login), cowrie(3, utc(2026, 3, 30, 9), text="{broken")],
        [cowrie(1, utc(2026, 3, 31, 23, 50), connect), cowrie(4, utc(2026, 4, 1, 1), other), cowrie(5, utc(2026, 4, 2), timed)],
        [cowrie(1, utc(2026, 3, 31, 21, 0), connect), cowrie(1, utc(2026, 4, 3), connect), cowrie(5, utc(2026, 4, 1), timed)],
        [cowrie(4, utc(2026, 3, 1), other), cowrie(2, utc(2026, 3, 31, 23, 30), login), cowrie(3, utc(2026, 3, 29), text="{broken")],
    ]
    t = Tables(spark, small_dir)
    t._cache["sensor_lines"] = lines_df(spark, [row for rows in files for row in rows])
    t._cache["http_requests"] = requests_df(spark, [])
    lines_dir, out, ckpt = (os.path.join(scratch, x) for x in ("lines", "out", "ckpt"))
    requests_df(spark, []).write.parquet(os.path.join(scratch, "requests"))
    for rows in files:  # the stream stops after each delivery and resumes with the next
        lines_df(spark, rows).coalesce(1).write.mode("append").parquet(lines_dir)
        run_event_stream(read_stream(spark, lines_dir, 1), read_stream(spark, os.path.join(scratch, "requests")), _side(t), out, ckpt).awaitTermination()
        replayed = envelopes(lines_df(spark, rows), requests_df(spark, []))
        process_batch(replayed, 0, _side(t), out)  # a micro-batch that is published already
    _equal_to_batch(spark, out, t)


def test_campaign_stream_stores_only_activity(spark, small_dir, scratch):
    """A copy that is read later but was delivered earlier moves an event out of its campaign."""
    connect = {"eventid": "cowrie.login.failed", "src_ip": "198.51.100.7", "username": "root", "password": "made-up"}
    files = [
        [cowrie(1, utc(2026, 3, 2, 9), connect), cowrie(2, utc(2026, 3, 2, 9, 10), connect), cowrie(3, utc(2026, 3, 5), {**connect, "src_ip": "203.0.113.9"})],
        [cowrie(1, utc(2026, 3, 1, 9), connect), cowrie(2, utc(2026, 3, 4), connect), cowrie(4, utc(2026, 3, 2, 9, 20), connect)],
    ]
    t = Tables(spark, small_dir)
    t._cache["sensor_lines"] = lines_df(spark, [row for rows in files for row in rows])
    t._cache["http_requests"] = requests_df(spark, [])
    requests_df(spark, []).write.parquet(f"{scratch}/requests")
    for rows in files:
        lines_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/lines")
        streams = read_stream(spark, f"{scratch}/lines", 1), read_stream(spark, f"{scratch}/requests")
        run_campaign_stream(*streams, _side(t), f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    got, want = EntityStore(spark, f"{scratch}/out").campaigns(), entities.campaign_sessions(events_from_tables(t))
    assert _rows(got, ["src_ip", "started_at"]) == _rows(want, ["src_ip", "started_at"]) and want.count() == 3
    assert set(os.listdir(f"{scratch}/out")) == {"raw", "withdrawn", "activity", "restarted", "published"}


def test_second_write_adds_nothing(spark, small_dir, scratch):
    alerts = jobs.detect_alerts(spark, small_dir)
    raw = jobs.ingest_raw_events(spark, small_dir)
    for name, df, write in (("alerts", alerts, sinks.write_alerts), ("raw", raw, sinks.write_raw_archive)):
        path = os.path.join(scratch, name)
        write(df, path)
        write(df, path)
        stored = spark.read.schema(df.schema).parquet(path).select(*df.columns)
        assert stored.count() == df.count() > 0 and stored.exceptAll(df).count() == 0
    assert any(name.startswith("month=") for name in os.listdir(os.path.join(scratch, "raw")))


def test_dedupe_stream_keeps_every_event(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    q = run_dedupe_stream(read_stream(spark, os.path.join(small_dir, "sensor_lines.parquet")),
                          os.path.join(scratch, "o"), os.path.join(scratch, "c"))
    q.awaitTermination()
    got = spark.read.parquet(os.path.join(scratch, "o"))
    want = sensor_raw_events(t.sensor_lines)
    assert got.select("event_id").distinct().count() == want.count()
    assert got.select("event_id").exceptAll(want.select("event_id")).where(F.lit(True)).distinct().count() == 0
