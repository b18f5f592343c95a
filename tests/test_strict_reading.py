"""Lines, feeds and times that are almost right, all made up for these tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lurelake.operators.temporal import port_scan
from lurelake.plans.analyst import paged
from lurelake.sources.intel import load_c2_feed
from lurelake.sources.sensor import event_time, parse_sensor_lines
from lurelake.streaming.pipeline import deduped_raw_stream, read_stream

GOOD = '{"eventid": "x", "src_port": 22, "message": [1, {"a": "}"}]}'


def test_a_line_is_one_whole_json_object(spark):
    bad = [GOOD + " trailing", GOOD + GOOD, GOOD + "," + GOOD, GOOD + "]", GOOD + "] " + GOOD, "{'eventid': 'x'}", "[]", "5", "null", "", None, GOOD[:-3]]
    lines = spark.createDataFrame([(k, t) for k, t in enumerate([GOOD, "{}", f"  {GOOD} ", *bad])], "k int, line string")
    reasons = [r["reason"] for r in parse_sensor_lines(lines).orderBy("k").collect()]
    assert reasons == [None] * 3 + ["bad_json"] * len(bad)


def test_a_feed_snapshot_is_one_array_of_any_items(spark):
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    bodies = [("a", '[{"ip_address": "1.1.1.1"}]'), ("a", '[{"ip_address": "2.2.2.2"}, "junk", 5, null]'), ("a", '[{"ip_address": "3.3.3.3"}] x'), ("b", '[{"ip_address": "4.4.4.4"}]'), ("b", "[]")]
    rows = [(k, at + dt.timedelta(hours=k), feed, body) for k, (feed, body) in enumerate(bodies)]
    found = load_c2_feed(spark.createDataFrame(rows, "snapshot_id long, loaded_at timestamp, feed_name string, body string"))
    assert [r["ip_address"] for r in found.collect()] == ["2.2.2.2"]


def test_a_time_without_a_date_is_no_event_time(spark):
    texts = ["10:00:00", "2026", "T10:00", "2026-03-01T10:00:00.5Z", "2026-03-01 12:00:00+02:00", "2026-03-01 10:00:00"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_seconds(event_time(F.col("t"))).alias("s")).collect()
    assert [r["s"] for r in found] == [None] * 3 + [1772359200] * 3


def test_a_page_size_above_the_limit_is_refused(spark):
    with pytest.raises(ValueError):
        paged(spark.range(3), [F.col("id")], 1, 500, 200, ["id"])


def test_port_scan_over_more_than_an_hour(spark):
    start = dt.datetime(2026, 3, 1, 1, 30, tzinfo=dt.timezone.utc)
    rows = [(k, "9.9.9.9", start + dt.timedelta(minutes=40 * k), 20 + k, "cowrie.session.connect", "cowrie") for k in range(5)]
    raw = spark.createDataFrame(rows, "event_id long, src_ip string, ts timestamp, dst_port int, eventid string, sensor_source string")
    found = port_scan(raw, 3, 3 * 3600).orderBy("event_id").collect()
    assert [(r["event_id"], r["distinct_ports"]) for r in found] == [(3, 4), (4, 5)]


def test_a_stream_keeps_lines_that_arrive_hours_late(spark, scratch):
    schema = "line_id long, received_at timestamp, sensor_host string, log_path string, file_offset long, tags array<string>, line string"
    folder = os.path.join(scratch, "lines")
    for k, hour in enumerate((12, 13, 9, 12)):
        row = (k % 3, dt.datetime(2026, 3, 1, hour, tzinfo=dt.timezone.utc), "s", "p", 0, ["cowrie"], GOOD)
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(folder)
    out = os.path.join(scratch, "out")
    stream = deduped_raw_stream(read_stream(spark, folder, max_files=1))
    stream.writeStream.option("checkpointLocation", os.path.join(scratch, "state")).trigger(availableNow=True).start(out).awaitTermination()
    assert sorted(r["event_id"] for r in spark.read.parquet(out).collect()) == [0, 1, 2]
