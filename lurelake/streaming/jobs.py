"""Ready-to-run incremental and streaming jobs over one data folder.

Each takes ``(spark, data_dir)``, runs its stream (``availableNow``) or its
batches into a fresh folder under the session's ``spark.checkpoint.dir``, and
returns the resulting table read back from storage.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelake.functions import as_timestamp
from lurelake.operators import temporal
from lurelake.plans.events import EVENT_COLUMNS, build_events, ingest_raw_events
from lurelake.session import Tables, shared_dir
from lurelake.streaming import brute_force
from lurelake.streaming.batches import BatchTables
from lurelake.streaming.entities import EntityStore
from lurelake.streaming.pipeline import (
    SideTables,
    envelopes,
    process_batch,
    read_stream,
    run_campaign_stream,
    run_dedupe_stream,
    run_event_stream,
    stored_rejects,
)

PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_CUT = "2026-03-20 00:00:00"
#: Micro-batches in which a stream reads what is stored when it starts.
MICRO_BATCHES = 3


def _side(t: Tables) -> SideTables:
    return SideTables(t.intel_lookups, t.geo_ranges, t.c2_feed, t.allowlist, t.token_registry)


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table as a stream that reads the files stored so far in a few micro-batches, however many they are.

    Every micro-batch has fixed costs, so with one for each file they would outgrow the work on the rows.
    """
    path = os.path.join(data_dir, f"{name}.parquet")
    files = len(spark.read.parquet(path).inputFiles())
    return read_stream(spark, path, max_files=max(1, -(-files // MICRO_BATCHES)))


def merge_entities_in_batches(t: Tables, base: str, cut=DEFAULT_CUT, batch_days: int = 5) -> EntityStore:
    """Snapshot from events ingested before ``cut``, then merge later arrivals in ``batch_days`` slices."""
    raw = ingest_raw_events(t.sensor_lines, t.http_requests).persist()
    store = EntityStore(t.spark, base)
    cut_ts = as_timestamp(cut)
    side = (t.intel_lookups, t.geo_ranges, t.c2_feed)
    store.merge(build_events(raw.where(F.col("ingest_ts") < cut_ts), *side), 0)
    # Later arrivals, sliced by ingest time; the slice count follows the data's time span.
    later = raw.where(F.col("ingest_ts") >= cut_ts)
    span = later.agg((F.max(F.unix_seconds("ingest_ts")) - F.unix_seconds(cut_ts)).alias("s")).first()["s"]
    slices = 0 if span is None else int(span // (batch_days * 86400)) + 1
    for i in range(slices):
        lo = cut_ts + F.make_dt_interval(days=F.lit(i * batch_days))
        hi = cut_ts + F.make_dt_interval(days=F.lit((i + 1) * batch_days))
        part = later.where((F.col("ingest_ts") >= lo) & (F.col("ingest_ts") < hi))
        store.merge(build_events(part, *side), i + 1)
    raw.unpersist()
    return store


def merge_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator table after a stored snapshot plus incremental merges (equals a full recompute)."""
    t = Tables(spark, data_dir)
    store = merge_entities_in_batches(t, shared_dir(spark, "entities"))
    return store.snapshot(1, t.token_registry)["iocs"]


def _drained(spark: SparkSession, data_dir: str, purpose: str, run: Callable = run_event_stream, **options) -> str:
    """Run a stream of events over all input, stopping and resuming it once; returns the folder of its tables."""
    side = _side(Tables(spark, data_dir))
    base = shared_dir(spark, purpose)
    for _ in range(2):
        lines, requests = (_stream(spark, data_dir, name) for name in ("sensor_lines", "http_requests"))
        run(lines, requests, side, f"{base}/out", f"{base}/checkpoint", **options).awaitTermination()
    return f"{base}/out"


def stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole chain as a stream; returns the stored event table."""
    events = BatchTables(spark, _drained(spark, data_dir, "event-stream")).current("events")
    return events.select("event_id", "ts", "src_ip", "event_type", "risk_score", "severity")


def stream_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign sessions kept current from a stream of raw input."""
    return EntityStore(spark, _drained(spark, data_dir, "campaign-stream", run_campaign_stream)).campaigns()


def stream_brute_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brute-force matches from a stream of sensor lines, which is stopped and resumed once."""
    t = Tables(spark, data_dir)
    base = shared_dir(spark, "brute-force-stream")
    before = spark.conf.get(PROVIDER_SETTING)
    spark.conf.set(PROVIDER_SETTING, brute_force.PROVIDER)
    try:
        for _ in range(2):
            lines = _stream(spark, data_dir, "sensor_lines")
            brute_force.run_brute_force_stream(lines, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    finally:
        spark.conf.set(PROVIDER_SETTING, before)
    return brute_force.current_matches(spark.read.schema(brute_force.CHANGES).parquet(f"{base}/out"), t.geo_ranges)


def dedupe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor lines as a stream with re-deliveries dropped inside a 15-minute watermark."""
    Tables(spark, data_dir)
    base = shared_dir(spark, "dedupe-stream")
    lines = _stream(spark, data_dir, "sensor_lines")
    q = run_dedupe_stream(lines, os.path.join(base, "out"), os.path.join(base, "checkpoint"))
    q.awaitTermination()
    return spark.read.parquet(os.path.join(base, "out"))


def stream_alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five time-window rules over the stream's stored, deduplicated raw and event tables."""
    tables = BatchTables(spark, _drained(spark, data_dir, "rule-stream", outputs=False))
    raw = tables.current("raw").drop("batch", "month")
    return temporal.all_rule_matches(raw, tables.current("events").select(*EVENT_COLUMNS), Tables(spark, data_dir).geo_ranges)


def load(spark: SparkSession, data_dir: str, store: str, number: int, before: str | None = None) -> None:
    """Load the input into the lasting store at ``store``, as its load ``number``, up to the time ``before`` if given.

    Adds what is not stored yet and brings entity tables up to date; :func:`stored_tables` reads the store.
    """
    t = Tables(spark, data_dir)
    lines, requests = t.sensor_lines, t.http_requests
    if before:
        lines, requests = lines.where(F.col("received_at") < as_timestamp(before)), requests.where(F.col("ts") < as_timestamp(before))
    process_batch(envelopes(lines, requests), number, _side(t), store)
    EntityStore(spark, store).snapshot(number, t.token_registry)


def stored_tables(spark: SparkSession, store: str, number: int) -> dict[str, DataFrame]:
    """The tables of a store after load ``number``."""
    tables, entities = BatchTables(spark, store), EntityStore(spark, store).snapshots
    finished = {"iocs": "iocs", "attackers": "attackers", "campaigns": "current_campaigns", "honeytokens": "honeytokens"}
    return {
        "raw_events": tables.current("raw").drop("batch", "month"),
        "rejects": stored_rejects(tables),
        "events": tables.current("events").select(*EVENT_COLUMNS),
        "alerts": tables.current("alerts").drop("batch"),
        **{name: entities.stored(table).where(F.col("batch") == number).drop("batch") for name, table in finished.items()},
    }


def load_store(spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Load the input up to ``cut``, then all of it, then all of it again; returns the stored rows by table and month."""
    store = shared_dir(spark, "store")
    for number, before in enumerate((cut, None, None)):
        load(spark, data_dir, store, number, before)
    counts = []
    for name, rows in stored_tables(spark, store, 2).items():
        month = F.date_format("ts", "yyyy.MM") if name in ("raw_events", "events") else F.lit("")
        counts.append(rows.groupBy(F.lit(name).alias("table_name"), month.alias("month")).agg(F.count("*").alias("rows")))
    return reduce(DataFrame.unionByName, counts)
