"""Re-alert control on keys whose matches never pause."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from helpers import utc
from lurelake.operators.temporal import last_before_blocks, suppress_repeats


def _emitted(rows, quiet):
    out, last = [], {}
    for key, ts, event in sorted(rows, key=lambda r: (r[1], r[2])):
        if key not in last or (ts - last[key]).total_seconds() >= quiet:
            last[key] = ts
            out.append(event)
    return sorted(out)


@pytest.mark.parametrize(("quiet", "step", "blocks"), [(60, 59, 3), (60, 5, 1), (7.5, 1, 2), (300, 280, 64)])
def test_stretches_without_a_pause_equal_a_plain_fold(spark, quiet, step, blocks):
    rng = random.Random(blocks)
    rows, at = [], dict.fromkeys("ab", utc(2026, 3, 1))
    for k in range(3000):
        key = rng.choice("aaab")
        at[key] += timedelta(seconds=rng.choice((0, 0.25, 1)) * step * rng.random())
        rows.append((key, at[key], k))
    rows.append(("b", at["b"] + timedelta(days=2), 9000))
    matches = spark.createDataFrame(rows, "key string, ts timestamp, event_id long").repartition(5)
    assert sorted(r[0] for r in suppress_repeats(matches, ["key"], quiet, ["event_id"], blocks).collect()) == _emitted(rows, quiet)
    keyless = [("", ts, event) for _, ts, event in rows]
    assert sorted(r[0] for r in suppress_repeats(matches, [], quiet, ["event_id"], blocks).collect()) == _emitted(keyless, quiet)


def test_a_long_stretch_is_cut_into_blocks(spark):
    rows = spark.range(40_000).select(F.lit(0).cast("long").alias("_seg"), (F.col("id") * 1_000_000).alias("_t")).withColumn("_block", F.expr("_t div 640000000"))
    found = {r["_block"]: r["_last"] for r in last_before_blocks(rows, ["_seg"], 10_000_000, 640_000_000).collect()}
    assert found == {k: None if k == 0 else k * 640_000_000 - 10_000_000 for k in range(63)}
