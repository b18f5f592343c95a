"""Actors behind several addresses, and the steps of campaigns, against plain Python."""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import groupby

from helpers import utc
from lurelake import jobs
from lurelake.operators.attack import map_attack
from lurelake.operators.entities import campaign_sessions
from lurelake.operators.progression import TACTICS, attack_progression
from lurelake.plans.events import events_from_tables
from lurelake.session import Tables


def _actors(logins, min_shared=3, min_overlap=0.5):
    tried = {}
    for ip, user, password in logins:
        pair = user or "", password or ""
        if ip not in (None, "", "Unknown") and pair != ("", ""):
            tried.setdefault(ip, set()).add(pair)
    actor = {ip: ip for ip in tried}
    linked = set()
    for a in tried:
        for b in tried:
            both = len(tried[a] & tried[b])
            if a < b and both >= min_shared and both >= min_overlap * len(tried[a] | tried[b]):
                linked |= {a, b}
                old, new = max(actor[a], actor[b]), min(actor[a], actor[b])
                actor = {ip: new if x == old else x for ip, x in actor.items()}
    return sorted((ip, actor[ip], sum(x == actor[ip] for x in actor.values()), len(tried[ip])) for ip in linked)


def test_credential_reuse_over_all_logins(spark, small_dir):
    t = Tables(spark, small_dir)
    events = events_from_tables(t).where("event_type in ('login_attempt', 'login_success', 'web_login_attempt')")
    logins = [tuple(r) for df in (events, t.login_archive) for r in df.select("src_ip", "username", "password").collect()]
    assert sorted(map(tuple, jobs.credential_reuse(spark, small_dir).collect())) == _actors(logins) != []


def _steps(events, campaigns):
    """``events`` as (address, time, id, tactic), ``campaigns`` as (address, start, end)."""
    out = []
    for ip, start, end in campaigns:
        mine = sorted((ts, i, tactic) for other, ts, i, tactic in events if other == ip and start <= ts < end + timedelta(seconds=1))
        furthest, before = max((e[2] for e in mine), key=TACTICS.index), None
        for step, (tactic, run) in enumerate(groupby(mine, key=lambda e: e[2]), 1):
            run = list(run)
            out.append((ip, start, step, tactic, before, run[0][0], len(run), furthest))
            before = tactic
    return sorted(out, key=str)


def test_attack_progression_equals_plain_python(spark, small_dir):
    full = events_from_tables(Tables(spark, small_dir))
    campaigns = [tuple(r) for r in campaign_sessions(full).select("src_ip", "started_at", "updated_at").collect()]
    events = [(r[0], r[1], r[2], "Impact" if r[4] == "T1485" else r[3]) for r in full.select("src_ip", "ts", "event_id", "mitre_tactic", "mitre_technique").collect()]
    assert sorted(map(tuple, jobs.attack_progression(spark, small_dir).collect()), key=str) == _steps(events, campaigns)


def test_steps_go_on_over_hours(spark):
    rng, at, rows = random.Random(3), utc(2026, 3, 1), []
    for k in range(400):
        at += timedelta(seconds=rng.choice((0, 5, 900)))
        rows.append(("198.51.100.1", at, k, rng.choice(("login_attempt", "login_attempt", "connection", "command_execution")), ""))
    events = spark.createDataFrame(rows, "src_ip string, ts timestamp, event_id long, event_type string, command string")
    tactics = {r["event_id"]: r["mitre_tactic"] for r in map_attack(events).collect()}
    plain = lambda time: time.replace(tzinfo=None)
    want = _steps([(r[0], plain(r[1]), r[2], tactics[r[2]]) for r in rows], [("198.51.100.1", plain(rows[0][1]), plain(at))])
    assert len(want) > 20
    assert sorted(map(tuple, attack_progression(events).collect()), key=str) == want
