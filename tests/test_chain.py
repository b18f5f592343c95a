"""Normalisation, ATT&CK mapping, risk scoring, row rules and the enrichment joins."""

from __future__ import annotations

import ipaddress

from helpers import event_row, events_df, utc
from pyspark.sql import functions as F

from lurelake.functions.ip import with_ip_key
from lurelake.operators.attack import map_attack, score_risk
from lurelake.operators.normalize import normalize_events
from lurelake.operators.rules import alert_rule_matches, detect_alerts
from lurelake.plans.events import EVENT_COLUMNS, events_from_tables, ingest_raw_events
from lurelake.session import Tables
from lurelake.sources.intel import reputation_facts


# Sensor lines, requests, credentials and commands below are made up for the test;
# some lines are broken on purpose.
def _raw(spark, rows):
    from lurelake.plans.events import _conform_raw

    cols = ["event_id", "ts", "eventid", "src_ip", "dst_port", "input", "url", "filename", "sensor_source"]
    df = spark.createDataFrame(rows, "event_id bigint, ts timestamp, eventid string, src_ip string, dst_port int, "
                                     "input string, url string, filename string, sensor_source string")
    return _conform_raw(df.select(*cols))


def test_normalize_drops_noise_and_fills_defaults(spark):
    t = utc(2026, 3, 2)
    rows = [
        (1, t, "cowrie.session.connect", "1.1.1.1", 22, None, None, None, "cowrie"),
        (2, t, "cowrie.login.success", "10.0.0.5", 22, None, None, None, "cowrie"),
        (3, t, None, "172.20.1.1", None, None, None, None, "dionaea"),
        (4, t, "cowrie.session.file_download.failed", "1.1.1.1", 2223, None, "http://x/y", None, "cowrie"),
        (5, t, "cowrie.login.failed", "", 22, None, None, None, "cowrie"),
        (6, t, "cowrie.login.failed", None, 22, None, None, None, "cowrie"),
        (7, t, "cowrie.session.file_upload", "::1", 2222, None, "u", "f.sh", "cowrie"),
        (8, t, "cowrie.client.size", "1.1.1.1", 22, None, None, None, "cowrie"),
    ]
    n = {r.event_id: r for r in normalize_events(_raw(spark, rows)).collect()}
    assert set(n) == {2, 3, 4, 7}
    assert (n[2].event_type, n[2].login_success, n[2].is_private_ip, n[2].protocol) == (
        "login_success", True, True, "telnet")
    assert (n[3].event_type, n[3].cowrie_event, n[3].dst_port, n[3].protocol, n[3].is_private_ip) == (
        "unknown", "", 2222, "ssh", True)
    assert (n[4].malware_dropped, n[4].event_type, n[4].filename) == (True, "unknown", "http://x/y")
    assert (n[7].filename, n[7].is_private_ip, n[7].src_port, n[7].session) == ("f.sh", True, 0, "")


def test_command_refinement_first_group_wins(spark):
    cases = {
        "wget http://x": "T1059.004", "CHMOD 777 f": "T1059.004", "cat /etc/shadow": "T1059.004",
        "python -c 1": "T1059.006", "useradd x": "T1485", "whoami": "T1082", "ls -la": "T1059",
        "cat /etc/passwd": "T1003", "ncat -l": "T1059.004", "useradd -m": "T1485",
    }
    rows = [event_row(event_id=i, event_type="command_execution", command=c) for i, c in enumerate(cases)]
    out = {r.event_id: r for r in map_attack(events_df(spark, rows).drop(
        "mitre_tactic_id", "mitre_tactic", "mitre_technique", "mitre_tech_name", "mitre_url")).collect()}
    for i, (cmd, tech) in enumerate(cases.items()):
        assert out[i].mitre_technique == tech, cmd
        assert out[i].mitre_tactic_id == "TA0002"
        assert out[i].mitre_url == "https://attack.mitre.org/techniques/" + tech.replace(".", "/") + "/"


def _score(r) -> int:
    weights = {"malware_download": 40, "login_success": 35, "command_execution": 30, "tunnel_attempt": 25,
               "file_upload": 20, "login_attempt": 10}
    kws = ["wget", "curl", "chmod +x", "python", "perl", "nc ", "/bin/sh", "cat /etc/passwd", "cat /etc/shadow",
           "rm -rf", "bash", "ncat"]
    s = weights.get(r["event_type"], 5) + min(25, r["abuse_score"] // 4) + min(20, 4 * r["vt_malicious"])
    s += 20 if r["known_c2"] else 0
    s += 15 if any(k in r["command"].lower() for k in kws) else 0
    s += 10 if r["login_success"] else 0
    s += 20 if r["event_type"] == "command_execution" and any(t in r["command"] for t in (";", "&&", "|")) else 0
    return min(100, s)


def test_score_matches_a_plain_python_scorer(spark):
    import itertools

    types = ["malware_download", "command_execution", "login_attempt", "honeytoken_triggered"]
    cmds = ["", "wget x; sh", "NC 1.2.3.4", "echo a|b", "BASH -i"]
    rows = []
    for i, (et, cmd, ab, vt, c2, ok) in enumerate(itertools.product(types, cmds, [0, 3, 99], [0, 6], [False, True],
                                                                    [False, True])):
        rows.append(event_row(event_id=i, event_type=et, command=cmd, abuse_score=ab, vt_malicious=vt, known_c2=c2,
                              login_success=ok))
    out = {r.event_id: r for r in score_risk(events_df(spark, rows).drop("risk_score", "severity")).collect()}
    for r in rows:
        want = _score(r)
        got = out[r["event_id"]]
        assert got.risk_score == want
        assert 0 <= got.risk_score <= 100
        band = "CRITICAL" if want >= 75 else "HIGH" if want >= 50 else "MEDIUM" if want >= 25 else "LOW"
        assert got.severity == band


def test_rules_are_independent(spark):
    rows = [
        event_row(event_id=1, event_type="malware_download", malware_dropped=True, known_c2=True, filename="x.sh"),
        event_row(event_id=2, event_type="login_attempt", username=" ", password="p"),
        event_row(event_id=3, event_type="login_attempt", username="", password="p"),
        event_row(event_id=4, event_type="command_execution", command="echo \\x41 | BASE64 -d", risk_score=80),
        event_row(event_id=5, event_type="unknown", command="base64 -d", risk_score=80, login_success=True),
        event_row(event_id=6, event_type="command_execution", command="CURL x", risk_score=10),
    ]
    m = sorted((r.event_id, r.rule_name, r.severity) for r in alert_rule_matches(events_df(spark, rows)).collect())
    assert m == [
        (1, "KNOWN_C2_IP", "CRITICAL"), (1, "MALWARE_DROP", "CRITICAL"),
        (2, "CREDENTIAL_CAPTURE", "MEDIUM"),
        (4, "HIGH_RISK_SCORE", "HIGH"), (4, "OBFUSCATED_COMMAND", "CRITICAL"),
        (5, "LOGIN_SUCCESS", "HIGH"), (5, "OBFUSCATED_COMMAND", "CRITICAL"),
        (6, "CRITICAL_COMMAND", "HIGH"),
    ]
    long_cmd = "wget " + "a" * 300
    a = detect_alerts(events_df(spark, [event_row(event_id=9, event_type="command_execution", command=long_cmd,
                                                  ts=utc(2026, 3, 3, 1, 2, 3, 999999))])).collect()[0]
    assert a.detail == "cmd=" + long_cmd[:100]
    assert a.created_at == utc(2026, 3, 3, 1, 2, 3).replace(tzinfo=None)


def _py_key(text):
    try:
        ip = ipaddress.ip_address(text)
    except ValueError:
        return None
    if isinstance(ip, ipaddress.IPv4Address):
        return "4" + format(int(ip), "08x")
    return "6" + format(int(ip), "032x")


def test_address_key_matches_python_ipaddress(spark):
    vals = ["1.2.3.4", "255.255.255.255", "256.1.1.1", "01.2.3.4", "0.0.0.0", " 8.8.8.8", "::1", "::",
            "2001:db8::1", "2001:DB8:0:0:0:0:0:1", "::ffff:1.2.3.4", "1::2::3", "Unknown", "", "1.2.3",
            "fe80::1:2:3:4:5:6", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7:8:9", "12345::1", ":1::", "1::"]
    df = spark.createDataFrame([(v,) for v in vals], "ip string")
    got = {r.ip: r.k for r in with_ip_key(df, "ip", "k").collect()}
    for v in vals:
        assert got[v] == _py_key(v), v


def test_geo_and_reputation_match_brute_force(spark, small_dir):
    t = Tables(spark, small_dir)
    events = events_from_tables(t).select("event_id", "ts", "src_ip", "is_private_ip", "country_iso", "city",
                                          "latitude", "asn", "abuse_score", "vt_malicious", "known_c2").collect()
    ranges = []
    for g in t.geo_ranges.collect():
        lo, hi = _py_key(g.ip_start), _py_key(g.ip_end)
        if lo and hi and lo[0] == hi[0]:
            ranges.append((lo, hi, g))
    facts = reputation_facts(t.intel_lookups).collect()
    for e in events:
        if e.is_private_ip:
            assert (e.country_iso, e.latitude, e.abuse_score, e.vt_malicious, e.known_c2) == ("LAN", 0.0, 0, 0, False)
            continue
        k = _py_key(e.src_ip)
        hit = [g for lo, hi, g in ranges if k and lo[0] == k[0] and lo <= k <= hi]
        assert len(hit) <= 1
        if hit:
            g = hit[0]
            assert (e.country_iso, e.city, e.asn) == (g.country_iso, g.city or "", g.asn or "")
            assert e.latitude == (g.latitude or 0.0)
        else:
            assert (e.country_iso, e.city, e.latitude) == ("?", "", 0.0)
        for provider, col in (("abuseipdb", "abuse_score"), ("virustotal", "vt_malicious")):
            ok = [f for f in facts if f.provider == provider and f.ip == e.src_ip and f.fetched_at <= e.ts
                  and (e.ts - f.fetched_at).total_seconds() < 21600]
            want = max(ok, key=lambda f: (f.fetched_at, f.lookup_id)).value if ok else 0
            got = getattr(e, col)
            if col == "abuse_score" and e.known_c2:
                want = max(want, 90)
            assert got == want, (e.event_id, provider)


def test_odd_tables_give_no_nulls_and_one_row_per_event(spark, odd_dir):
    t = Tables(spark, odd_dir)
    ev = events_from_tables(t)
    n = ev.count()
    assert n == ev.select("event_id").distinct().count()
    norm = normalize_events(ingest_raw_events(t.sensor_lines, t.http_requests)).count()
    assert n == norm
    nulls = ev.select(*[F.count_if(F.col(c).isNull()).alias(c) for c in EVENT_COLUMNS]).first().asDict()
    assert all(v == 0 for v in nulls.values()), {k: v for k, v in nulls.items() if v}
    assert ev.where((F.col("risk_score") < 0) | (F.col("risk_score") > 100)).count() == 0
