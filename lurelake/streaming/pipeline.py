"""Structured Streaming forms of the event chain.

* :func:`dedupe_line_stream` drops re-delivered sensor lines inside a
  watermark-bounded state (``dropDuplicatesWithinWatermark``), so the state
  stays bounded however long the stream runs.
* :func:`run_event_stream` runs the whole chain per micro-batch with
  ``foreachBatch``: the batch functions of the library are applied to each
  micro-batch, whose tables are published together.  The stored tables equal
  the batch result for any order of delivery.

Sensor lines and web requests enter as one stream of envelopes (a union of the
two sources, each row carrying only its own source's fields), so one query and
one checkpoint cover both.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelake.operators.normalize import normalize_events
from lurelake.operators.response import block_decisions, misp_export, notification_outbox
from lurelake.operators.rules import detect_alerts
from lurelake.plans.events import enrich_and_score, enrichment_tables, ingest_raw_events
from lurelake.session import materialize
from lurelake.sources import sinks
from lurelake.sources.sensor import decode_rejects, honeypot_lines, lines_to_raw
from lurelake.streaming.batches import BatchTables
from lurelake.streaming.entities import EntityStore

LINE_COLUMNS = ("line_id", "received_at", "sensor_host", "log_path", "file_offset", "tags", "line")
REQUEST_COLUMNS = ("request_id", "ts", "vhost", "method", "path", "query", "client_ip", "user_agent",
                   "form_username", "form_password", "status")


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A Parquet folder (or single file) as a stream, with the schema taken from the stored files.

    New files dropped into a folder are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_file(spark, path):
        # The file source lists folders; a single file is matched by a glob of itself.
        reader = reader.option("basePath", os.path.dirname(path))
        path = path + "*"
    return reader.parquet(path)


def dedupe_line_stream(lines: DataFrame, delay: str = "15 minutes") -> DataFrame:
    """Honeypot lines without re-deliveries that the stream reads within ``delay`` of the first copy.

    The watermark follows the time of reading, so a line is kept however late it was delivered.
    """
    read = honeypot_lines(lines).withColumn("_read_at", F.current_timestamp())
    return read.withWatermark("_read_at", delay).dropDuplicatesWithinWatermark(["line_id"]).drop("_read_at")


def deduped_raw_stream(lines: DataFrame, delay: str = "15 minutes") -> DataFrame:
    """Raw sensor events from a line stream, re-deliveries dropped within ``delay``."""
    return lines_to_raw(dedupe_line_stream(lines, delay))


def envelopes(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """One stream of both sources: ``kind`` says which fields a row carries."""
    line = F.struct(*[F.col(c) for c in LINE_COLUMNS])
    req = F.struct(*[F.col(c) for c in REQUEST_COLUMNS])
    a = lines.select(F.lit("line").alias("kind"), line.alias("l"), F.lit(None).cast(req_type(requests)).alias("r"))
    b = requests.select(F.lit("request").alias("kind"), F.lit(None).cast(line_type(lines)).alias("l"), req.alias("r"))
    return a.unionByName(b)


def line_type(lines: DataFrame) -> str:
    return lines.select(F.struct(*LINE_COLUMNS).alias("s")).schema["s"].dataType.simpleString()


def req_type(requests: DataFrame) -> str:
    return requests.select(F.struct(*REQUEST_COLUMNS).alias("s")).schema["s"].dataType.simpleString()


@dataclass
class SideTables:
    """Static tables joined to every micro-batch."""

    intel_lookups: DataFrame
    geo_ranges: DataFrame
    c2_feed: DataFrame
    allowlist: DataFrame
    token_registry: DataFrame

    @cached_property
    def enrichment(self) -> dict[str, DataFrame]:
        """What events are enriched with, prepared once and stored, so that no micro-batch repeats that work."""
        tables = enrichment_tables(self.intel_lookups, self.geo_ranges, self.c2_feed)
        return {name: materialize(rows, f"enrichment-{name}") for name, rows in tables.items()}

    def events(self, raw: DataFrame) -> DataFrame:
        return enrich_and_score(normalize_events(raw), **self.enrichment)


def new_raw_events(batch: DataFrame, attempt: str, tables: BatchTables, without: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame | None]:
    """Store the raw events of a micro-batch that are new or were delivered earlier than the stored copy.

    The columns in ``without`` are not kept.  Returns the events, and ``event_id, stored_by`` of the rows that they replace, None if there are none.
    """
    lines = batch.where(F.col("kind") == "line").select("l.*")
    requests = batch.where(F.col("kind") == "request").select("r.*")
    stored = tables.stored("raw")
    raw = ingest_raw_events(lines, requests, stored).drop(*without)
    fresh = tables.write("raw", sinks.with_month(raw), attempt, "month").drop("month")
    if stored is None:
        return fresh, None
    known = stored.select(F.col("event_id").alias("_id"), F.col("ingest_ts").alias("_received"), F.col("batch").alias("stored_by"))
    replaced = tables.write("withdrawn", fresh.join(known, F.col("event_id") == F.col("_id")).select("event_id", "stored_by"), attempt)
    return fresh, None if replaced.isEmpty() else replaced


def touched_addresses(older: DataFrame, replaced: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Addresses of replaced rows in a stored table, and all other rows of these addresses."""
    gone = replaced.withColumnRenamed("stored_by", "batch")
    touched = older.join(gone, ["event_id", "batch"], "left_semi").select("src_ip").distinct()
    return touched, older.join(gone, ["event_id", "batch"], "left_anti").join(touched, "src_ip", "left_semi")


def process_batch(batch: DataFrame, number: int, side: SideTables, base: str, outputs: bool = True) -> None:
    """Run the chain on one micro-batch and publish all its tables together.

    Where an event replaces a stored one, the partial rows of its address are built anew from the address's whole history.
    Without ``outputs`` only raw events, events and entities are kept.
    """
    tables = BatchTables(batch.sparkSession, base)
    attempt = tables.begin(number)
    if attempt is None:
        return
    raw, replaced = new_raw_events(batch, attempt, tables)
    events = side.events(raw)
    events = tables.write("events", sinks.with_month(sinks.stored_location(events)), attempt, "month").select(*events.columns)
    if outputs:
        found = {
            "rejects": decode_rejects(batch.where(F.col("kind") == "line").select("l.*")),
            "alerts": detect_alerts(events),
            "block_decisions": block_decisions(events, side.allowlist),
            "misp_export": misp_export(events),
        }
        tables.write("outbox", notification_outbox(tables.write_all(found, attempt)["alerts"]), attempt)
    touched = history = None
    if replaced is not None:
        touched, history = touched_addresses(tables.current("events"), replaced)
        history = history.select(*events.columns)
    EntityStore(batch.sparkSession, base).add(events, attempt, touched, history)
    tables.publish(number, attempt)


def process_campaign_batch(batch: DataFrame, number: int, side: SideTables, base: str) -> None:
    """Bring campaigns, and nothing else, up to date with one micro-batch.

    Events are built as in :func:`process_batch`, but only the activity that campaigns are made of is stored of them.
    """
    tables = BatchTables(batch.sparkSession, base)
    attempt = tables.begin(number)
    if attempt is None:
        return
    raw, replaced = new_raw_events(batch, attempt, tables, without=("payload",))
    touched = None
    if replaced is not None:
        touched, history = touched_addresses(tables.current("raw"), replaced)
        raw = raw.unionByName(history.select(*raw.columns))
    EntityStore(batch.sparkSession, base).add_activity(side.events(raw), attempt, touched)
    tables.publish(number, attempt)


def stored_rejects(tables: BatchTables) -> DataFrame:
    """One row for each rejected line, with its first delivery."""
    rejects = tables.stored("rejects").drop("batch")
    first = F.min_by(F.struct(*[c for c in rejects.columns if c != "line_id"]), "received_at")
    return rejects.groupBy("line_id").agg(first.alias("r")).select("line_id", "r.*")


def run_campaign_stream(lines: DataFrame, requests: DataFrame, side: SideTables, base: str, checkpoint: str, trigger: dict | None = None):
    """Start or resume a stream that keeps campaigns current; :class:`~lurelake.streaming.entities.EntityStore` reads them."""
    return start(lines, requests, lambda batch, number: process_campaign_batch(batch, number, side, base), checkpoint, trigger)


def run_event_stream(lines: DataFrame, requests: DataFrame, side: SideTables, base: str, checkpoint: str, trigger: dict | None = None, outputs: bool = True):
    """Start the event stream, or resume it from ``checkpoint``; returns the query.

    Its tables lie under ``base``; :class:`~lurelake.streaming.batches.BatchTables` reads them.
    """

    def process(batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        process_batch(batch, number, side, base, outputs)
        batch.unpersist()

    return start(lines, requests, process, checkpoint, trigger)


def start(lines: DataFrame, requests: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None):
    return (
        envelopes(lines, requests)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def run_dedupe_stream(lines: DataFrame, sink: str, checkpoint: str, delay: str = "15 minutes",
                      trigger: dict | None = None):
    """Write the deduplicated raw sensor events of a line stream to ``sink``."""
    raw = deduped_raw_stream(lines, delay).select("event_id", "ts", "ingest_ts", "eventid", "src_ip")
    return (
        raw.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
