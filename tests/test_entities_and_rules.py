"""Per-address tables and time-window rules against plain Python versions."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest
from helpers import event_row, events_df, utc

from lurelake.operators import entities, temporal
from lurelake.plans.events import events_from_tables
from lurelake.session import Tables

# Sensor lines, requests, credentials and commands below are made up for the test;
# some lines are broken on purpose.
RANK = {"LOW": 1, "MEDIUM": 2, "HIGH": 3, "CRITICAL": 4}


@pytest.fixture(scope="module")
def small_events(spark, small_dir):
    ev = events_from_tables(Tables(spark, small_dir)).persist()
    yield ev
    ev.unpersist()


def _by_ip(rows):
    g = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.ts, r.event_id)):
        g[r.src_ip].append(r)
    return g


def test_indicators_and_profiles_match_python(small_events):
    rows = small_events.collect()
    iocs = {r.ip_address: r for r in entities.ioc_rollup(small_events).collect()}
    prof = {r.ip_address: r for r in entities.attacker_profiles(small_events).collect()}
    groups = _by_ip(rows)
    assert set(iocs) == set(prof) == set(groups)
    for ip, evs in groups.items():
        i, p = iocs[ip], prof[ip]
        assert i.hit_count == len(evs)
        assert i.country_iso == evs[0].country_iso
        assert i.max_risk_score == max(e.risk_score for e in evs)
        assert i.max_severity == max((e.severity for e in evs), key=RANK.get)
        with_tech = [e for e in evs if e.mitre_technique]
        assert i.mitre_technique == (with_tech[-1].mitre_technique if with_tech else "")
        users = list(dict.fromkeys(e.username for e in evs if e.username))
        assert (p.usernames_tried or []) == users
        assert p.login_attempt_count == sum(1 for e in evs if e.username or e.password)
        assert p.login_success_count == sum(1 for e in evs if e.login_success)


def _py_sessions(rows, gap=1860):
    out = []
    for ip, evs in _by_ip(rows).items():
        cur = None
        for e in evs:
            sec = e.ts.replace(microsecond=0)
            if cur is None or (sec - cur["updated_at"]).total_seconds() >= gap:
                cur = {"src_ip": ip, "started_at": sec, "updated_at": sec, "techniques": [], "n": 0, "sev": 0}
                out.append(cur)
            cur["updated_at"] = sec
            cur["n"] += 1
            cur["sev"] = max(cur["sev"], RANK[e.severity])
            if e.mitre_technique not in cur["techniques"]:
                cur["techniques"].append(e.mitre_technique)
    return {(c["src_ip"], c["started_at"]): c for c in out}


def test_campaigns_match_python(small_events):
    want = _py_sessions(small_events.collect())
    got = {(r.src_ip, r.started_at): r for r in entities.campaign_sessions(small_events).collect()}
    assert set(got) == set(want)
    for k, c in want.items():
        g = got[k]
        assert (g.updated_at, g.event_count, list(g.techniques), RANK[g.max_severity]) == (
            c["updated_at"], c["n"], c["techniques"], c["sev"])


def test_campaign_gap_boundary(spark):
    t0 = utc(2026, 3, 1)
    rows = [event_row(event_id=1, ts=t0), event_row(event_id=2, ts=t0 + timedelta(seconds=1859, microseconds=900)),
            event_row(event_id=3, ts=t0 + timedelta(seconds=1859 + 1860))]
    got = sorted((r.started_at, r.event_count) for r in entities.campaign_sessions(events_df(spark, rows)).collect())
    assert [n for _, n in got] == [2, 1]


def _py_brute(rows, n=5, within=600, quiet=1800):
    out = []
    for ip, evs in _by_ip([r for r in rows if r.event_type == "login_attempt"]).items():
        win, last = [], None
        for e in evs:
            win.append(e.ts)
            win = [t for t in win if (e.ts - t).total_seconds() < within]
            if len(win) >= n:
                win = []
                if last is None or (e.ts - last).total_seconds() >= quiet:
                    out.append(e.event_id)
                    last = e.ts
    return sorted(out)


def test_brute_force_matches_python(small_events):
    got = sorted(r.event_id for r in temporal.brute_force(small_events).collect())
    assert got == _py_brute(small_events.collect())


def test_brute_force_window_and_quiet_boundaries(spark):
    t0 = utc(2026, 3, 1)

    def at(i, s):
        return event_row(event_id=i, ts=t0 + timedelta(seconds=s), event_type="login_attempt")

    fires = [at(i, s) for i, s in enumerate([0, 100, 200, 300, 599])]
    misses = [at(10 + i, 5000 + s) for i, s in enumerate([0, 100, 200, 300, 600])]
    got = [r.event_id for r in temporal.brute_force(events_df(spark, fires + misses)).collect()]
    assert got == [4]


def test_suppression_example(spark):
    t0 = utc(2026, 3, 1)
    rows = [event_row(event_id=i, ts=t0 + timedelta(minutes=4 * i)) for i in range(4)]
    df = events_df(spark, rows).selectExpr("event_id", "'R' as rule_name", "src_ip", "ts")
    got = sorted(r.event_id for r in temporal.suppress_repeats(df, ["src_ip", "rule_name"], 300).collect())
    assert got == [0, 2]


def _raw_conn(spark, rows):
    return spark.createDataFrame(rows, "event_id bigint, src_ip string, ts timestamp, dst_port int, eventid string, "
                                       "sensor_source string")


def test_port_scan_three_ports_do_not_match_four_do(spark):
    t0 = utc(2026, 3, 1, 0, 58)
    c = "cowrie.session.connect"
    rows = [(1, "a", t0, 22, c, "cowrie"), (2, "a", t0 + timedelta(seconds=10), 23, c, "cowrie"),
            (3, "a", t0 + timedelta(seconds=20), 24, c, "cowrie"),
            (4, "b", t0, 22, None, "dionaea"), (5, "b", t0 + timedelta(seconds=60), 23, None, "dionaea"),
            (6, "b", t0 + timedelta(seconds=120), 24, None, "dionaea"),
            (7, "b", t0 + timedelta(seconds=299), 25, None, "dionaea"),
            (8, "b", t0 + timedelta(seconds=400), 26, None, "dionaea")]
    got = {r.event_id: r.distinct_ports for r in temporal.port_scan(_raw_conn(spark, rows)).collect()}
    assert got == {7: 4}


def test_critical_alerts_keyless_quiet(spark):
    t0 = utc(2026, 3, 1)
    rows = [event_row(event_id=i, ts=t0 + timedelta(seconds=s), severity="CRITICAL", src_ip=ip)
            for i, (s, ip) in enumerate([(0, "a"), (100, "b"), (299, "c"), (300, "d"), (650, "a")])]
    got = sorted(r.event_id for r in temporal.critical_alerts(events_df(spark, rows)).collect())
    assert got == [0, 3, 4]


def test_campaigns_continue_across_midnight(spark):
    t0 = utc(2026, 3, 1, 23, 40)
    rows = [event_row(event_id=i, ts=t0 + timedelta(minutes=20 * i)) for i in range(6)]
    rows.append(event_row(event_id=9, ts=utc(2026, 3, 3, 0, 5)))
    got = sorted((r.started_at, r.updated_at, r.event_count)
                 for r in entities.campaign_sessions(events_df(spark, rows)).collect())
    assert got == [(t0.replace(tzinfo=None), (t0 + timedelta(minutes=100)).replace(tzinfo=None), 6),
                   (utc(2026, 3, 3, 0, 5).replace(tzinfo=None), utc(2026, 3, 3, 0, 5).replace(tzinfo=None), 1)]


def test_quiet_rule_across_segment_boundaries(spark):
    # Gaps just under, at and just over the quiet period, across a day boundary too.
    t0 = utc(2026, 3, 1, 23, 50)
    offsets = [0, 299.5, 300, 600.2, 900.2, 1200.7, 1500.7, 1801, 1801.5, 2400]
    rows = [event_row(event_id=i, ts=t0 + timedelta(seconds=s), severity="CRITICAL") for i, s in enumerate(offsets)]
    got = sorted(r.event_id for r in temporal.critical_alerts(events_df(spark, rows)).collect())
    want, last = [], None
    for i, s in enumerate(offsets):
        if last is None or s >= last + 300:
            want.append(i)
            last = s
    assert got == want


def test_brute_force_bursts_separated_by_long_gaps(spark):
    t0 = utc(2026, 3, 1)
    rows, i = [], 0
    for burst_start in (0, 1801, 3603, 3700):
        for k in range(6):
            rows.append(event_row(event_id=i, ts=t0 + timedelta(seconds=burst_start + 10 * k), src_ip="b",
                                  event_type="login_attempt"))
            i += 1
    got = sorted(r.event_id for r in temporal.brute_force(events_df(spark, rows)).collect())
    assert got == _py_brute([type("R", (), r)() for r in rows])


def test_port_scan_matches_python(spark, data_root):
    from lurelake.plans.events import ingest_raw_events

    t = Tables(spark, data_root + "/sf0.01")
    raw = ingest_raw_events(t.sensor_lines, t.http_requests)
    conns = [r for r in temporal.connections(raw).select("event_id", "src_ip", "ts", "dst_port").collect()]
    by_ip = defaultdict(list)
    for c in conns:
        by_ip[c.src_ip].append(c)
    want = {}
    for cs in by_ip.values():
        for c in cs:
            ports = {d.dst_port for d in cs if 0 <= (c.ts - d.ts).total_seconds() < 300}
            if len(ports) > 3:
                want[c.event_id] = len(ports)
    got = {r.event_id: r.distinct_ports for r in temporal.port_scan(raw).collect()}
    assert got == want
