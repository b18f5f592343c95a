"""Normalisation: drop housekeeping noise and build the event record.

Missing values become sentinels ('' , 0, false) here, once, so later rules can
test for '' instead of NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelake.constants import EVENT_TYPES, NOISE_EVENT_IDS, UNKNOWN_EVENT_TYPE
from lurelake.functions.ip import is_private_ip

NORMALIZED_COLUMNS = (
    "event_id", "ts", "src_ip", "src_port", "dst_port", "session", "protocol", "sensor_source",
    "cowrie_event", "event_type", "username", "password", "command", "filename", "file_sha512",
    "canary_token", "user_agent", "login_success", "malware_dropped", "is_private_ip",
)


def _map_literal(mapping: dict) -> Column:
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def classify_event(eventid: Column) -> Column:
    """Event type of a sensor event id, ``unknown`` when not listed."""
    return F.coalesce(F.try_element_at(_map_literal(EVENT_TYPES), eventid), F.lit(UNKNOWN_EVENT_TYPE))


def drop_noise(raw: DataFrame) -> DataFrame:
    """Remove housekeeping event ids and rows with no source address."""
    eventid = F.coalesce(F.col("eventid"), F.lit(""))
    return raw.where(~eventid.isin(*NOISE_EVENT_IDS) & F.col("src_ip").isNotNull() & (F.col("src_ip") != ""))


def normalize_events(raw: DataFrame) -> DataFrame:
    """Build the normalised event record from raw events (noise removed)."""
    r = drop_noise(raw)
    empty = F.lit("")
    eventid = F.col("eventid")
    return r.select(
        "event_id",
        "ts",
        "src_ip",
        F.coalesce(F.col("src_port"), F.lit(0)).alias("src_port"),
        F.coalesce(F.col("dst_port"), F.lit(2222)).alias("dst_port"),
        F.coalesce(F.col("session"), empty).alias("session"),
        F.when(F.col("dst_port").isNull() | (F.col("dst_port") == 2222), F.lit("ssh")).otherwise(F.lit("telnet")).alias("protocol"),
        "sensor_source",
        F.coalesce(eventid, empty).alias("cowrie_event"),
        classify_event(eventid).alias("event_type"),
        F.coalesce(F.col("username"), empty).alias("username"),
        F.coalesce(F.col("password"), empty).alias("password"),
        F.coalesce(F.col("input"), empty).alias("command"),
        F.coalesce(F.col("filename"), F.col("url"), empty).alias("filename"),
        F.coalesce(F.col("sha512"), empty).alias("file_sha512"),
        F.coalesce(F.col("canary_token"), empty).alias("canary_token"),
        F.coalesce(F.col("user_agent"), empty).alias("user_agent"),
        F.coalesce(eventid == "cowrie.login.success", F.lit(False)).alias("login_success"),
        F.coalesce(F.lower(eventid).contains("file") & F.lower(eventid).contains("download"), F.lit(False)).alias("malware_dropped"),
        is_private_ip(F.col("src_ip")).alias("is_private_ip"),
    )
