"""Listings, counts, reports and response tables compared with plain Python over one stored event table."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from helpers import event_row, events_df, utc
from lurelake.operators import entities, response, rules, temporal
from lurelake.plans import analyst, reports
from lurelake.plans.events import events_from_tables, ingest_raw_events
from lurelake.session import Tables, materialize

AS_OF = "2026-03-20 00:00:00"
END = utc(2026, 3, 20).replace(tzinfo=None)
RANK = {"LOW": 1, "MEDIUM": 2, "HIGH": 3, "CRITICAL": 4}


def dicts(df):
    return [r.asDict(recursive=True) for r in df.collect()]


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    """The event, alert, indicator, attacker and campaign tables, each stored once, with their rows."""
    events = materialize(events_from_tables(Tables(spark, small_dir)), "test-events")
    found = {"events": events, "alerts": materialize(rules.detect_alerts(events), "test-alerts")}
    for name in ("ioc_rollup", "attacker_profiles", "campaign_sessions"):
        found[name] = materialize(getattr(entities, name)(events), f"test-{name}")
    return found, {name: dicts(df) for name, df in found.items()}


def test_alert_pages(tables):
    df, rows = tables[0]["alerts"], tables[1]["alerts"]
    since = [a for a in rows if a["created_at"] >= END - timedelta(hours=240)]
    want = sorted(since, key=lambda a: (-a["ts"].timestamp(), a["event_id"], a["rule_order"]))
    for page in (1, 2):
        got = dicts(analyst.list_alerts(df, AS_OF, hours=240, page=page, limit=7))
        part = want[7 * page - 7 : 7 * page]
        assert part and [(r["position"], r["event_id"], r["rule_name"]) for r in got] == [
            (7 * page - 6 + i, a["event_id"], a["rule_name"]) for i, a in enumerate(part)]
        assert {(r["total"], r["pages"]) for r in got} == {(len(want), -(-len(want) // 7))}
    address = want[0]["src_ip"]
    got = dicts(analyst.list_alerts(df, AS_OF, hours=0, severity="high", src_ip=address))
    assert {r["total"] for r in got} <= {sum(a["severity"] == "HIGH" and a["src_ip"] == address for a in rows)}
    assert analyst.list_alerts(df.limit(0), AS_OF).count() == 0
    with pytest.raises(ValueError):
        analyst.list_alerts(df, limit=201)


def test_dashboard_and_summary(tables):
    df, rows = tables
    alerts = rows["alerts"]
    current = entities.current_campaigns(df["campaign_sessions"])
    got = dicts(analyst.dashboard_kpis(df["alerts"], df["ioc_rollup"], df["attacker_profiles"], current, AS_OF))
    latest = {}
    for c in rows["campaign_sessions"]:
        latest[c["src_ip"]] = max(latest.get(c["src_ip"], c["updated_at"]), c["updated_at"])
    assert got == [{
        "total_alerts": len(alerts), "alerts_24h": sum(a["created_at"] >= END - timedelta(hours=24) for a in alerts),
        "total_critical": sum(a["severity"] == "CRITICAL" for a in alerts),
        "total_high": sum(a["severity"] == "HIGH" for a in alerts),
        "total_iocs": len(rows["ioc_rollup"]), "total_c2": sum(i["known_c2"] for i in rows["ioc_rollup"]),
        "total_attackers": len(rows["attacker_profiles"]),
        "active_campaigns": sum(t >= END - timedelta(hours=1) for t in latest.values()),
    }]
    past = [a for a in alerts if a["created_at"] <= END]
    last = sum(a["created_at"] >= END - timedelta(hours=24) for a in past)
    before = sum(END - timedelta(hours=48) <= a["created_at"] < END - timedelta(hours=24) for a in past)
    [s] = dicts(analyst.executive_summary(df["alerts"], AS_OF))
    n = Counter(a["severity"] for a in past)
    assert (s["total_alerts"], s["last_24h"], s["previous_24h"]) == (len(past), last, before)
    assert s["dominant_severity"] == max(n, key=lambda k: (n[k], RANK[k]))
    assert s["change_pct"] == (pytest.approx(100 * (last - before) / before) if before else None)


def test_entity_pages(tables):
    df, rows = tables
    iocs = {i["ip_address"]: i for i in rows["ioc_rollup"]}
    want = sorted(iocs.values(), key=lambda i: (-i["max_risk_score"], -i["last_seen"].timestamp(), i["ip_address"]))
    got = dicts(analyst.list_iocs(df["ioc_rollup"], page=2, limit=5))
    assert [r["ip_address"] for r in got] == [i["ip_address"] for i in want[5:10]] and got[0]["total"] == len(want)
    want = sorted(rows["attacker_profiles"], key=lambda a: (-a["last_seen"].timestamp(), a["ip_address"]))[:50]
    got = dicts(analyst.list_attackers(df["attacker_profiles"], df["ioc_rollup"]))
    assert [(r["ip_address"], r["max_severity"], r["login_attempt_count"]) for r in got] == [
        (a["ip_address"], iocs[a["ip_address"]]["max_severity"], a["login_attempt_count"]) for a in want]
    latest = {}
    for c in sorted(rows["campaign_sessions"], key=lambda c: c["started_at"]):
        latest[c["src_ip"]] = c
    want = sorted(latest.values(), key=lambda c: (-c["updated_at"].timestamp(), c["src_ip"]))[:20]
    got = dicts(analyst.list_campaigns(entities.current_campaigns(df["campaign_sessions"]), df["ioc_rollup"], AS_OF))
    assert [(r["src_ip"], r["started_at"], r["techniques"], r["country_name"]) for r in got] == [
        (c["src_ip"], c["started_at"], c["techniques"], iocs[c["src_ip"]]["country_name"]) for c in want]


def test_dossiers_hold_the_newest_alerts(tables):
    df, rows = tables
    by_ip = defaultdict(list)
    for a in sorted(rows["alerts"], key=lambda a: (-a["created_at"].timestamp(), a["event_id"], a["rule_order"])):
        by_ip[a["src_ip"]].append((a["rule_name"], a["created_at"]))
    got = dicts(analyst.ioc_dossier(df["ioc_rollup"], df["attacker_profiles"], df["alerts"], newest=3))
    assert len(got) == len(rows["ioc_rollup"])
    assert all([(x["rule_name"], x["created_at"]) for x in r["recent_alerts"]] == by_ip[r["ip_address"]][:3] for r in got)


def test_activity_by_hour_and_search(tables):
    df, events = tables[0]["events"], tables[1]["events"]
    counts = Counter(e["ts"].replace(minute=0, second=0, microsecond=0) for e in events if e["ts"] >= END - timedelta(hours=72))
    got = dicts(analyst.hourly_timeline(df, AS_OF, hours=72))
    assert {r["hour"]: r["events"] for r in got if r["events"]} == counts
    assert [r["hour"] for r in got] == [min(counts) + timedelta(hours=i) for i in range(len(got))] and got[-1]["hour"] == max(counts)
    hits = [e for e in events if any("wget" in (e[c] or "") for c in analyst.SEARCH_COLUMNS)]
    want = sorted(hits, key=lambda e: (-e["ts"].timestamp(), e["event_id"]))[:50]
    assert want and [r["event_id"] for r in dicts(analyst.search_events(df))] == [e["event_id"] for e in want]


def test_campaign_hours_and_daily_sources(tables):
    df, rows = tables
    got = dicts(analyst.campaign_timeline(df["events"]))
    totals = Counter()
    for r in got:
        totals[r["src_ip"], r["started_at"]] += r["events"]
    assert totals == {(c["src_ip"], c["started_at"]): c["event_count"] for c in rows["campaign_sessions"]}
    sources = defaultdict(set)
    for e in rows["events"]:
        sources[e["ts"].date(), e["sensor_source"]].add(e["src_ip"])
    got = {(r["day"], r["sensor_source"]): r["sources"] for r in dicts(analyst.approx_unique_sources(df["events"]))}
    assert got.keys() == sources.keys()
    assert all(got[k] == len(v) if len(v) < 150 else abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in sources.items())


def test_incidents(tables):
    df, alerts = tables[0]["alerts"], tables[1]["alerts"]
    groups = defaultdict(list)
    for a in alerts:
        if a["severity"] in ("HIGH", "CRITICAL") and a["created_at"] >= END - timedelta(hours=240):
            groups[a["src_ip"]].append(a)
    want = sorted(groups.items(), key=lambda g: (-len(g[1]), g[0]))[:30]
    rollup = reports.incident_rollup(df, AS_OF, hours=240)
    assert want and [(r["rank"], r["src_ip"], r["nb_events"], r["techniques"], r["max_severity"]) for r in dicts(rollup)] == [
        (i, ip, len(g), sorted({a["mitre_technique"] for a in g}), max((a["severity"] for a in g), key=RANK.get))
        for i, (ip, g) in enumerate(want, 1)]
    records = dicts(reports.incident_records(rollup, AS_OF))
    assert [r["reference"] for r in records] == [f"INC-20260320-{i:03d}" for i in range(1, len(want) + 1)]
    assert all(r["adresse_ip"] in r["mesures_prises"][0] for r in records)
    [report] = dicts(reports.incident_report(df, AS_OF, hours=240))
    assert [i["adresse_ip"] for i in report["incidents"]] == [ip for ip, _ in want]
    assert report["statistiques"]["total"] == sum(a["created_at"] >= END - timedelta(hours=240) for a in alerts)


def test_outbox_and_sharing_records(tables):
    df, rows = tables
    severe = {(a["event_id"], a["rule_name"]): a for a in rows["alerts"] if a["severity"] in ("HIGH", "CRITICAL")}
    got = {(r["event_id"], r["rule_name"]): r for r in dicts(response.notification_outbox(df["alerts"]))}
    assert severe and got.keys() == severe.keys()
    assert all(r["src_ip"] in r["subject"] and f"Risk score: {severe[k]['risk_score']}\n" in r["body"] for k, r in got.items())
    records = {r["event_id"]: json.loads(r["payload"])["Event"]["Attribute"][0] for r in dicts(response.misp_export(df["events"]))}
    assert {k: a["value"] for k, a in records.items()} == {
        e["event_id"]: e["src_ip"] for e in rows["events"] if e["severity"] in ("HIGH", "CRITICAL")}


def test_block_list_names_the_first_reason(spark):
    rows = [(2, "a", utc(2026, 3, 2), "later"), (1, "a", utc(2026, 3, 2), "first"), (3, "b", utc(2026, 3, 1), "only")]
    decisions = spark.createDataFrame(rows, "event_id long, src_ip string, ts timestamp, reason string")
    assert sorted((r["src_ip"], r["reason"], r["decisions"]) for r in response.block_list(decisions).collect()) == [
        ("a", "first", 2), ("b", "only", 1)]


def test_acknowledgements_take_the_latest(spark):
    alerts = rules.detect_alerts(events_df(spark, [event_row(event_id=1, login_success=True), event_row(event_id=2, login_success=True)]))
    acks = spark.createDataFrame(
        [(1, 1, " login_success ", "ann", utc(2026, 3, 11), None), (2, 1, "LOGIN_SUCCESS", "bo", utc(2026, 3, 11), "seen"), (3, 9, "LOGIN_SUCCESS", "cy", utc(2026, 3, 12), None)],
        "ack_id long, event_id long, rule_name string, username string, acknowledged_at timestamp, notes string")
    got = {r["event_id"]: (r["acknowledged"], r["acknowledged_by"], r["notes"]) for r in response.acknowledge_alerts(alerts, acks).collect()}
    assert got == {1: (True, "bo", "seen"), 2: (False, None, None)}
    assert [r["ack_id"] for r in response.ack_errors(alerts, acks).collect()] == [3]


def test_raw_cursor_and_first_contacts(spark, small_dir):
    t = Tables(spark, small_dir)
    df = materialize(ingest_raw_events(t.sensor_lines, t.http_requests), "test-raw")
    raw = sorted(dicts(df.select("event_id", "ts", "src_ip", "eventid", "sensor_source", "dst_port")), key=lambda r: (r["ts"], r["event_id"]))
    start = raw[len(raw) // 2]
    page = analyst.scan_since(df, start["ts"], start["event_id"], limit=20)
    assert [r["event_id"] for r in page.collect()] == [r["event_id"] for r in raw[len(raw) // 2 + 1 :][:20]]
    firsts = {}
    for r in raw:
        if (r["eventid"] == "cowrie.session.connect" or r["sensor_source"] == "dionaea") and r["src_ip"] and r["dst_port"] is not None:
            firsts.setdefault(r["src_ip"], r["event_id"])
    assert {r["src_ip"]: r["event_id"] for r in temporal.first_contact(df, t.geo_ranges).collect()} == firsts
    hours = {r["hour"]: r["raw_events"] for r in analyst.raw_hourly_activity(df).collect()}
    assert sum(hours.values()) == len(raw)
