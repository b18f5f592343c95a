"""The brute-force stream agrees with the batch rule whatever way lines arrive."""

from __future__ import annotations

import os
import random
from datetime import timedelta

import pytest

from helpers import cowrie, lines_df, requests_df, utc
from lurelake.operators import temporal
from lurelake.plans.events import events_from_tables
from lurelake.session import Tables
from lurelake.streaming import brute_force as stream
from lurelake.streaming.jobs import PROVIDER_SETTING, stream_brute_force
from lurelake.streaming.pipeline import read_stream


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def state_store(spark):
    before = spark.conf.get(PROVIDER_SETTING)
    spark.conf.set(PROVIDER_SETTING, stream.PROVIDER)
    yield
    spark.conf.set(PROVIDER_SETTING, before)


def test_late_lines_and_copies_give_the_batch_result(spark, small_dir, scratch, state_store):
    rng = random.Random(6)
    rows = []
    for k in range(1500):  # failed logins made up for the test, some without a time of their own
        at = utc(2026, 3, 10) + timedelta(seconds=rng.randrange(6 * 3600))
        line = {"eventid": "cowrie.login.failed", "src_ip": f"198.51.100.{rng.randrange(4)}", "username": "root", "password": "made-up"}
        if rng.random() < 0.8:
            line["timestamp"] = at.strftime("%Y-%m-%dT%H:%M:%S.000000Z")
        rows.append(cowrie(k, at, line))
        if rng.random() < 0.2:
            rows.append(cowrie(k, at + timedelta(seconds=rng.randrange(90_000)), line))
    rng.shuffle(rows)
    t = Tables(spark, small_dir)
    t._cache["sensor_lines"], t._cache["http_requests"] = lines_df(spark, rows), requests_df(spark, [])
    lines_dir, out, ckpt = (os.path.join(scratch, x) for x in ("lines", "out", "ckpt"))
    counts = []
    for k in range(0, len(rows), 500):  # the stream stops after each delivery and resumes with the next
        lines_df(spark, rows[k : k + 500]).coalesce(1).write.mode("append").parquet(lines_dir)
        stream.run_brute_force_stream(read_stream(spark, lines_dir, 1), out, ckpt).awaitTermination()
        counts.append(spark.read.parquet(out).count())
    assert counts[0] > 0 and not spark.read.parquet(out).where("change < 0").isEmpty()
    want = temporal.brute_force(events_from_tables(t))
    got = stream.current_matches(spark.read.parquet(out), t.geo_ranges).select(*want.columns)
    assert _sorted(got) == _sorted(want) != []


def test_job_equals_the_batch_rule(spark, small_dir):
    want = temporal.brute_force(events_from_tables(Tables(spark, small_dir)))
    assert _sorted(stream_brute_force(spark, small_dir).select(*want.columns)) == _sorted(want) != []
