"""The lasting store and the report history."""

from __future__ import annotations

import json
from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F

from helpers import utc
from lurelake import jobs
from lurelake.operators import entities
from lurelake.operators.rules import detect_alerts
from lurelake.plans import reports
from lurelake.plans.events import events_from_tables, ingest_raw_events
from lurelake.session import Tables
from lurelake.sources.sensor import decode_rejects
from lurelake.streaming.jobs import load, load_store, stored_tables


def _rows(df):
    return sorted(map(str, df.collect()))


def test_repeated_and_later_loads_leave_one_copy_of_each_row(spark, odd_dir, scratch):
    for number, before in enumerate(("2026-03-15 00:00:00", None, None)):
        load(spark, odd_dir, f"{scratch}/store", number, before)
    load(spark, odd_dir, f"{scratch}/store", 2)  # the same load again
    t = Tables(spark, odd_dir)
    full = events_from_tables(t)
    want = {
        "raw_events": ingest_raw_events(t.sensor_lines, t.http_requests),
        "rejects": decode_rejects(t.sensor_lines),
        "events": full,
        "alerts": detect_alerts(full),
        "iocs": entities.ioc_rollup(full),
        "attackers": entities.attacker_profiles(full),
        "campaigns": entities.current_campaigns(entities.campaign_sessions(full)),
        "honeytokens": entities.honeytoken_status(full, t.token_registry),
    }
    got = stored_tables(spark, f"{scratch}/store", 2)
    assert set(got) == set(want)
    for name, rows in want.items():
        assert _rows(got[name].select(*rows.columns)) == _rows(rows), name


def test_load_store_counts_rows_by_month(spark, small_dir):
    t = Tables(spark, small_dir)
    raw = ingest_raw_events(t.sensor_lines, t.http_requests)
    want = {(r[0], r[1]) for r in raw.groupBy(F.date_format("ts", "yyyy.MM")).count().collect()}
    found = load_store(spark, small_dir).collect()
    assert {(r["month"], r["rows"]) for r in found if r["table_name"] == "raw_events"} == want
    assert len({r["table_name"] for r in found}) == 8


def test_daily_reports(spark, scratch):
    alerts = [("a", "HIGH", 1, 0), ("a", "CRITICAL", 1, 5), ("b", "LOW", 1, 23), ("b", "MEDIUM", 4, 1), ("c", "HIGH", 4, 2), ("a", "HIGH", 4, 3)]
    frame = spark.createDataFrame([(ip, level, utc(2026, 3, day, hour)) for ip, level, day, hour in alerts], "src_ip string, severity string, created_at timestamp")
    path = f"{scratch}/history"
    reports.store_reports(reports.daily_reports(frame.limit(3), author="first"), path)
    reports.store_reports(reports.daily_reports(frame, author="second"), path)  # replaces the report of the first day
    found = {r["reference"]: r for r in reports.report_history(spark, path).collect()}
    assert sorted(found) == [f"RPT-2026030{d}" for d in range(1, 5)]
    for day in range(1, 5):
        report, mine = found[f"RPT-2026030{day}"], [a for a in alerts if a[2] == day]
        severe = Counter(ip for ip, level, *_ in mine if level in ("HIGH", "CRITICAL"))
        levels = [sum(a[1] == level for a in mine) for level in ("CRITICAL", "HIGH", "MEDIUM", "LOW")]
        assert [report[c] for c in ("nb_critique", "nb_eleve", "nb_moyen", "nb_faible")] == levels
        assert (report["total_incidents"], report["ips_uniques"], report["genere_par"]) == (len(severe), len({a[0] for a in mine}), "second")
        assert {i["adresse_ip"]: i["alertes"] for i in json.loads(report["contenu_json"])["incidents"]} == severe
        assert report["periode_fin"] - report["periode_debut"] == timedelta(days=1)
    assert reports.daily_reports(frame.limit(0)).count() == 0


def test_incident_reports_share_one_history(spark, small_dir):
    from lurelake.session import lasting_dir

    jobs.incident_report(spark, small_dir)
    before = spark.read.parquet(lasting_dir(spark, "incident-reports")).count()
    jobs.incident_report(spark, small_dir)
    assert spark.read.parquet(lasting_dir(spark, "incident-reports")).count() == before + 1
