"""Sensor log lines to raw events, with a quarantine of lines that cannot be read.

Each line is read as text and parsed once into a ``map<string,string>``: key
presence is kept (a port that is present but null is an error, an absent one is
not), numbers keep their text, and any line that is not a single JSON object
parses to NULL.  Everything stays in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PORT_TEXT = r"^-?[0-9]+$"
#: Fields of a line that a raw event keeps as text.
_TEXT_FIELDS = ("eventid", "src_ip", "session", "username", "password", "input", "url", "filename", "sha512", "canary_token", "user_agent")

RAW_COLUMNS = (
    "event_id", "ts", "ingest_ts", "sensor_host", "sensor_source", "eventid", "src_ip",
    "src_port", "dst_port", "session", "username", "password", "input", "url", "filename",
    "sha512", "canary_token", "user_agent", "payload",
)


def _sensor_source(tags: Column) -> Column:
    return (
        F.when(F.array_contains(tags, "cowrie"), F.lit("cowrie"))
        .when(F.array_contains(tags, "dionaea"), F.lit("dionaea"))
    )


def _port_ok(m: Column, key: str) -> Column:
    """A port key is acceptable when absent, or present as a whole number (JSON number or digit text).

    Negative and over-large whole numbers are accepted; one beyond the int
    range reads as NULL in the port column.
    """
    v = F.element_at(m, F.lit(key))
    return (~F.map_contains_key(m, key)) | (v.isNotNull() & v.rlike(_PORT_TEXT))


def honeypot_lines(lines: DataFrame) -> DataFrame:
    """Lines tagged cowrie or dionaea, with their ``sensor_source``; syslog-only lines are skipped."""
    return lines.withColumn("sensor_source", _sensor_source(F.col("tags"))).where(
        F.col("sensor_source").isNotNull()
    )


def parse_sensor_lines(lines: DataFrame) -> DataFrame:
    """Honeypot lines with parse results.

    Adds ``m`` (the parsed map or NULL) and ``reason`` (NULL for a good line,
    ``bad_json`` or ``bad_port``).
    """
    # A second object after the line shows that the line was one whole object: text behind it breaks the list,
    # a further object makes it longer and a closing bracket shorter.
    listed = F.from_json(
        F.concat(F.lit("["), F.col("line"), F.lit(',{"_end":""}]')), "array<map<string,string>>", {"allowSingleQuotes": "false"}
    )
    whole = (F.size("_listed") == 2) & F.map_contains_key(F.get("_listed", F.lit(1)), "_end")
    return (
        # Exploding one value keeps the parsed list as a column; otherwise each use of it would parse the line again.
        lines.select("*", F.explode(F.array(listed)).alias("_listed"))
        .withColumn("m", F.when(whole, F.get("_listed", F.lit(0))))
        .drop("_listed")
        .withColumn(
            "reason",
            F.when(F.col("m").isNull(), F.lit("bad_json"))
            .when(~(_port_ok(F.col("m"), "src_port") & _port_ok(F.col("m"), "dst_port")), F.lit("bad_port")),
        )
    )


def _first_copy(lines: DataFrame) -> DataFrame:
    """One row per line_id: the copy received first (its text is the line)."""
    keep = F.min_by(F.struct(*[F.col(c) for c in lines.columns if c != "line_id"]), F.col("received_at"))
    # Copies are rare and seldom in the same input split, so a map-side partial
    # aggregate (a sort of every line in the scan task) would buy nothing:
    # hash on line_id first and dedupe once after the shuffle.
    return lines.repartition("line_id").groupBy("line_id").agg(keep.alias("r")).select("line_id", "r.*")


def decode_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine: one row per distinct rejected line_id, with the reason."""
    parsed = parse_sensor_lines(_first_copy(honeypot_lines(lines)))
    return parsed.where(F.col("reason").isNotNull()).select(
        "line_id", "received_at", "sensor_host", "reason", "line"
    )


def not_stored(rows: DataFrame, stored: DataFrame | None, key: str, received: str) -> DataFrame:
    """Rows that ``stored(event_id, ingest_ts)``, if given, does not have with the same or an earlier delivery."""
    if stored is None:
        return rows
    known = stored.select(F.col("event_id").alias("_id"), F.col("ingest_ts").alias("_received"))
    return rows.join(known, (F.col(key) == F.col("_id")) & (F.col("_received") <= F.col(received)), "left_anti")


def sensor_raw_events(lines: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Raw events from sensor lines: deduplicated by line_id, rejects removed.

    Lines that ``stored(event_id, ingest_ts)`` has with the same or an earlier delivery are left out before they are parsed.

    ``ts`` is the line's own ISO-8601 time in UTC, else the delivery time;
    ``ingest_ts`` is the earliest delivery of the line.
    """
    first = _first_copy(honeypot_lines(lines))
    return lines_to_raw(not_stored(first, stored, "line_id", "received_at"))


def event_time(text: Column) -> Column:
    """ISO-8601 text with date and time as a UTC instant; text with no zone is read as UTC, other text as NULL."""
    text = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"), text)
    zoned = text.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$")
    return F.try_to_timestamp(F.when(zoned, text).otherwise(F.concat(text, F.lit("Z"))))


def lines_to_raw(lines: DataFrame) -> DataFrame:
    """Raw events from honeypot lines that are already one per line_id.

    Streams call this after their own watermark-bounded dedupe.
    """
    parsed = parse_sensor_lines(lines).where(F.col("reason").isNull())
    fields = F.struct(*[F.element_at("m", F.lit(key)).alias(key) for key in ("timestamp", "src_port", "dst_port", *_TEXT_FIELDS)])
    # As for the parsed list: one value exploded keeps the fields as a column, and Spark's generated code small enough to be fast.
    read = parsed.select("line_id", "received_at", "sensor_host", "sensor_source", "line", F.explode(F.array(fields)).alias("f"))
    text = {key: F.col("f")[key].alias(key) for key in _TEXT_FIELDS}
    return read.select(
        F.col("line_id").alias("event_id"),
        F.coalesce(event_time(F.col("f.timestamp")), F.col("received_at")).alias("ts"),
        F.col("received_at").alias("ingest_ts"),
        "sensor_host",
        "sensor_source",
        text["eventid"],
        text["src_ip"],
        F.col("f.src_port").try_cast("int").alias("src_port"),
        F.col("f.dst_port").try_cast("int").alias("dst_port"),
        *[text[key] for key in _TEXT_FIELDS[2:]],
        F.col("line").alias("payload"),
    )


def read_sensor_logs(spark, paths, sensor: str | None = None) -> DataFrame:
    """Sensor JSON-lines log files (one JSON object per line) as sensor-line rows.

    ``tags`` names the sensor (``sensor``, else ``dionaea`` or ``cowrie`` when
    the file path names one); ``received_at`` is the file's modification time.
    A line's id is a hash of its file and text, so an exact copy of a line in the
    same file counts once, as a re-delivered line does.  Byte offsets are not
    known to the text reader and are left NULL.
    """
    df = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("log_path"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("line"),
    )
    if sensor:
        tags = F.array(F.lit(sensor))
    else:
        tags = (
            F.when(F.col("log_path").contains("dionaea"), F.array(F.lit("dionaea")))
            .when(F.col("log_path").contains("cowrie"), F.array(F.lit("cowrie")))
            .otherwise(F.array(F.lit("syslog")))
        )
    return df.where(F.trim(F.col("line")) != "").select(
        F.xxhash64("log_path", "line").alias("line_id"),
        "received_at",
        F.regexp_extract(F.col("log_path"), r"/([^/]+)/[^/]*$", 1).alias("sensor_host"),
        "log_path",
        F.lit(None).cast("bigint").alias("file_offset"),
        tags.alias("tags"),
        "line",
    )


# DuckDB statement of ``decode_rejects`` over the ``sensor_lines`` table, used by
# the tests as an independent statement of the quarantine rule.
DECODE_REJECTS_SQL = """
WITH firsts AS (
  SELECT line_id, min(received_at) AS received_at, arg_min(sensor_host, received_at) AS sensor_host,
         arg_min(line, received_at) AS line
  FROM sensor_lines
  WHERE list_contains(tags, 'cowrie') OR list_contains(tags, 'dionaea')
  GROUP BY line_id
), judged AS (
  SELECT *,
    CASE WHEN NOT coalesce(json_valid(line), false) THEN 'bad_json'
         WHEN json_type(line) <> 'OBJECT' THEN 'bad_json'
         WHEN (json_exists(line, '$.src_port')
               AND NOT coalesce(regexp_matches(json_extract_string(line, '$.src_port'), '^-?[0-9]+$'), false))
           OR (json_exists(line, '$.dst_port')
               AND NOT coalesce(regexp_matches(json_extract_string(line, '$.dst_port'), '^-?[0-9]+$'), false))
         THEN 'bad_port'
    END AS reason
  FROM firsts
)
SELECT line_id, received_at, sensor_host, reason, line FROM judged WHERE reason IS NOT NULL
"""
