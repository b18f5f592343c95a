"""Sensor lines, web requests and intelligence inputs to raw tables."""

from __future__ import annotations

from helpers import cowrie, lines_df, requests_df, utc

from lurelake.plans.events import ingest_raw_events
from lurelake.sources import intel, sensor, web

# Sensor lines, requests, credentials and commands below are made up for the test;
# some lines are broken on purpose.
T0 = utc(2026, 3, 5, 12)


def _lines(spark):
    rows = [
        cowrie(1, T0, {"eventid": "cowrie.login.failed", "timestamp": "2026-03-05T11:59:58.123456Z",
                       "src_ip": "198.51.100.7", "src_port": 40000, "dst_port": "2222", "username": "Root ",
                       "password": "пароль"}),
        # The same line delivered again later: counted once, earliest delivery kept.
        cowrie(1, utc(2026, 3, 5, 13), {"eventid": "cowrie.login.failed", "timestamp": "2026-03-05T11:59:58.123456Z",
                                        "src_ip": "198.51.100.7", "src_port": 40000, "dst_port": "2222",
                                        "username": "Root ", "password": "пароль"}),
        cowrie(2, T0, text='{"eventid": "cowrie.command.input", "src_ip": "1.2.3.4"'),  # cut off
        cowrie(3, T0, text='[1, 2]'),
        cowrie(4, T0, {"eventid": "cowrie.session.connect", "src_ip": "1.2.3.4", "dst_port": "22.0"}),
        cowrie(5, T0, {"eventid": "cowrie.session.connect", "src_ip": "1.2.3.4", "dst_port": None}),
        cowrie(6, T0, {"eventid": "cowrie.session.connect", "src_ip": "1.2.3.4", "dst_port": 70000,
                       "timestamp": "2026-03-05 10:00:00"}),
        cowrie(7, T0, {"eventid": "cowrie.session.connect", "src_ip": "1.2.3.4", "src_port": "abc"}),
        cowrie(8, T0, text="Mar  5 12:00:00 host sshd[1]: noise", tags=("syslog",)),
        cowrie(9, T0, {"src_ip": "5.6.7.8", "dst_port": 445, "timestamp": "2026-03-05T09:00:00+00:00",
                       "connection": {"type": "accept"}}, tags=("dionaea",)),
        cowrie(10, T0, {"eventid": "cowrie.session.connect", "src_ip": "1.2.3.4", "dst_port": -1}),
    ]
    return lines_df(spark, rows)


def test_rejects_and_raw_partition_the_lines(spark):
    lines = _lines(spark)
    rejects = {r.line_id: r.reason for r in sensor.decode_rejects(lines).collect()}
    assert rejects == {2: "bad_json", 3: "bad_json", 4: "bad_port", 5: "bad_port", 7: "bad_port"}
    raw = {r.event_id: r for r in sensor.sensor_raw_events(lines).collect()}
    assert set(raw) == {1, 6, 9, 10}
    assert not set(raw) & set(rejects)
    r1 = raw[1]
    assert r1.ts == utc(2026, 3, 5, 11, 59, 58, 123456).replace(tzinfo=None)
    assert r1.ingest_ts == T0.replace(tzinfo=None)
    assert (r1.dst_port, r1.src_port, r1.username, r1.password) == (2222, 40000, "Root ", "пароль")
    assert raw[6].ts == utc(2026, 3, 5, 10).replace(tzinfo=None)
    assert raw[6].dst_port == 70000 and raw[10].dst_port == -1
    assert raw[9].sensor_source == "dionaea" and raw[9].eventid is None


def _requests(spark):
    rows = [
        (1001, T0, "vpn.portal.example", "POST", "/", None, "9.9.9.9", "curl", "admin", "", 200),
        (1001, T0, "vpn.portal.example", "POST", "/", None, "9.9.9.9", "curl", "admin", "", 200),
        (1002, T0, "vpn.portal.example", "POST", "/", None, None, None, None, "  ", 200),
        (1003, T0, "vpn.portal.example", "POST", "/", None, "9.9.9.9", "x", None, None, 200),
        (1004, T0, "vpn.portal.example", "GET", "/", None, "9.9.9.9", "x", "u", "p", 200),
        (1005, T0, "api.lure.example", "GET", "/api/canary/trigger/tok-1", "a=b", "8.8.4.4", "x", None, None, 200),
        (1006, T0, "api.lure.example", "POST", "/api/canary/trigger/unknown", None, None, None, None, None, 200),
        (1007, T0, "api.lure.example", "GET", "/api/canary/trigger/", None, "8.8.4.4", "x", None, None, 404),
        (1008, T0, "api.lure.example", "GET", "/API/CANARY/TRIGGER/tok-1", None, "8.8.4.4", "x", None, None, 404),
        (1009, T0, "api.lure.example", "GET", "/api/canary/trigger/tok-1/", None, "8.8.4.4", "x", None, None, 404),
        (1010, T0, "api.lure.example", "GET", "/api/canary/assets/logo.png", None, "8.8.4.4", "x", None, None, 200),
        (1011, T0, "api.lure.example", "POST", "/api/canary/assets/logo.png", None, "8.8.4.4", "x", None, None, 200),
        (1012, T0, "api.lure.example", "DELETE", "/api/canary/trigger/tok-1", None, "8.8.4.4", "x", None, None, 200),
    ]
    return requests_df(spark, rows)


def test_web_logins_and_canary_hits(spark):
    req = _requests(spark)
    logins = {r.event_id: r for r in web.web_login_events(req).collect()}
    assert set(logins) == {1001, 1002}
    assert (logins[1002].src_ip, logins[1002].user_agent, logins[1002].username, logins[1002].password) == (
        "Unknown", "Unknown", "", "  ")
    hits = {r.event_id: r.canary_token for r in web.canary_events(req).collect()}
    assert hits == {1005: "tok-1", 1006: "unknown", 1010: "sqldump_rh_logo"}


def test_raw_table_is_the_union_with_one_row_per_event(spark):
    raw = ingest_raw_events(_lines(spark), _requests(spark))
    ids = [r.event_id for r in raw.collect()]
    assert len(ids) == len(set(ids)) == 4 + 2 + 3
    assert {r.sensor_source for r in raw.collect()} == {"cowrie", "dionaea", "web", "canary"}


def test_reputation_facts_and_current(spark):
    rows = [
        (1, "abuseipdb", "1.1.1.1", utc(2026, 3, 1), 200, '{"data": {"abuseConfidenceScore": 40}}'),
        (1, "abuseipdb", "1.1.1.1", utc(2026, 3, 1), 200, '{"data": {"abuseConfidenceScore": 40}}'),
        (2, "abuseipdb", "1.1.1.1", utc(2026, 3, 2), 200, '{"data": {"abuseConfidenceScore": 70}}'),
        (3, "abuseipdb", "1.1.1.1", utc(2026, 3, 3), 429, '{"errors": []}'),
        (4, "virustotal", "1.1.1.1", utc(2026, 3, 1), 200,
         '{"data": {"attributes": {"last_analysis_stats": {"malicious": 3}}}}'),
        (5, "virustotal", "2.2.2.2", utc(2026, 3, 1), 200, '{"data": {"attributes": '),
        (6, "virustotal", "2.2.2.2", utc(2026, 3, 1), 500, None),
        (7, "abuseipdb", "2.2.2.2", utc(2026, 3, 1), 200, '{"data": {"abuseConfidenceScore": "12"}}'),
        (8, "abuseipdb", "3.3.3.3", utc(2026, 3, 1), 200, '{"data": {"abuseConfidenceScore": 5}}'),
        (9, "abuseipdb", "3.3.3.3", utc(2026, 3, 1), 200, '{"data": {"abuseConfidenceScore": 6}}'),
    ]
    lookups = spark.createDataFrame(
        rows, "lookup_id bigint, provider string, ip string, fetched_at timestamp, http_status int, body string")
    facts = intel.reputation_facts(lookups)
    assert sorted((r.lookup_id, r.value) for r in facts.collect()) == [(1, 40), (2, 70), (4, 3), (8, 5), (9, 6)]
    cur = {r.ip: r for r in intel.reputation_current(facts).collect()}
    assert set(cur) == {"1.1.1.1", "3.3.3.3"}
    assert (cur["1.1.1.1"].abuse_score, cur["1.1.1.1"].vt_malicious) == (70, 3)
    assert cur["3.3.3.3"].abuse_score == 6 and cur["3.3.3.3"].vt_at is None


def test_c2_feed_keeps_the_latest_readable_snapshot_per_feed(spark):
    rows = [
        (1, utc(2026, 3, 1), "feedA", '[{"ip_address": "6.6.6.6", "malware": "x"}]'),
        (2, utc(2026, 3, 2), "feedA", '[{"ip_address": "7.7.7.7"}, {"ip_address": ""}, {"malware": "y"},'
                                      ' {"ip_address": null}, {"ip_address": "7.7.7.7"}]'),
        (3, utc(2026, 3, 3), "feedA", '[{"ip_address": "8.8.'),
        (4, utc(2026, 3, 1), "feedB", '[{"ip_address": " 9.9.9.9"}]'),
    ]
    snaps = spark.createDataFrame(rows, "snapshot_id bigint, loaded_at timestamp, feed_name string, body string")
    assert sorted(r.ip_address for r in intel.load_c2_feed(snaps).collect()) == [" 9.9.9.9", "7.7.7.7"]


def test_sensor_log_files_read_as_lines(spark, scratch):
    import json
    import os

    folder = os.path.join(scratch, "hp-file-01", "cowrie")
    os.makedirs(folder)
    rows = [
        {"eventid": "cowrie.login.failed", "timestamp": "2026-03-05T10:00:00Z", "src_ip": "198.51.100.9",
         "username": "root", "password": "x"},
        {"eventid": "cowrie.command.input", "timestamp": "2026-03-05T10:00:01Z", "src_ip": "198.51.100.9",
         "input": "uname -a"},
    ]
    with open(os.path.join(folder, "cowrie.json"), "w") as f:
        for r in rows + rows[:1]:  # the last line is an exact re-delivery
            f.write(json.dumps(r) + "\n")
        f.write('{"eventid": "cowrie.session.closed", "src_ip"\n')  # cut-off line
    lines = sensor.read_sensor_logs(spark, folder)
    raw = sensor.sensor_raw_events(lines).collect()
    assert sorted(r.eventid for r in raw) == ["cowrie.command.input", "cowrie.login.failed"]
    assert [r.reason for r in sensor.decode_rejects(lines).collect()] == ["bad_json"]
