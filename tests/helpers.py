"""Builders of small input tables for tests."""

from __future__ import annotations

import json
from datetime import datetime, timezone

LINE_SCHEMA = ("line_id bigint, received_at timestamp, sensor_host string, log_path string, "
               "file_offset bigint, tags array<string>, line string")
REQUEST_SCHEMA = ("request_id bigint, ts timestamp, vhost string, method string, path string, query string, "
                  "client_ip string, user_agent string, form_username string, form_password string, status int")


def utc(y, mo, d, h=0, mi=0, s=0, us=0) -> datetime:
    return datetime(y, mo, d, h, mi, s, us, tzinfo=timezone.utc)


def cowrie(line_id, received_at, obj=None, text=None, tags=("cowrie",), host="hp-test-01"):
    """One sensor line; ``obj`` is dumped as JSON unless raw ``text`` is given."""
    return (line_id, received_at, host, "/var/log/cowrie/cowrie.json", line_id * 100, list(tags),
            text if text is not None else json.dumps(obj))


def lines_df(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def requests_df(spark, rows):
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def event_row(**kw):
    """An enriched event with neutral defaults; keyword arguments override."""
    base = dict(
        event_id=1, ts=utc(2026, 3, 10), src_ip="203.0.113.5", src_port=0, dst_port=2222, session="",
        protocol="ssh", sensor_source="cowrie", cowrie_event="", event_type="unknown", username="",
        password="", command="", filename="", file_sha512="", canary_token="", user_agent="",
        login_success=False, malware_dropped=False, is_private_ip=False, country_iso="?",
        country_name="Inconnu", city="", latitude=0.0, longitude=0.0, asn="", org="", abuse_score=0,
        vt_malicious=0, known_c2=False, mitre_tactic_id="TA0043", mitre_tactic="Reconnaissance",
        mitre_technique="T1595", mitre_tech_name="Active Scanning", mitre_url="", risk_score=5, severity="LOW",
    )
    base.update(kw)
    return base


def events_df(spark, rows):
    from lurelake.plans.events import EVENT_COLUMNS

    schema = {
        "event_id": "bigint", "ts": "timestamp", "src_port": "int", "dst_port": "int", "login_success": "boolean",
        "malware_dropped": "boolean", "is_private_ip": "boolean", "latitude": "double", "longitude": "double",
        "abuse_score": "int", "vt_malicious": "int", "known_c2": "boolean", "risk_score": "int",
    }
    ddl = ", ".join(f"{c} {schema.get(c, 'string')}" for c in EVENT_COLUMNS)
    return spark.createDataFrame([tuple(r[c] for c in EVENT_COLUMNS) for r in rows], ddl)
