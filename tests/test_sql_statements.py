"""Queries compared with their DuckDB statements over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from lurelake.session import Tables
from lurelake.sources import intel, sensor, web


def _duck(data_dir: str, sql: str):
    """Rows of ``sql`` over the folder's tables, timestamps as epoch microseconds."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("http_requests", "intel_lookups", "c2_feed", "sensor_lines", "geo_ranges", "allowlist",
                 "token_registry"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name + '.parquet')}')")
    described = con.execute(f"DESCRIBE SELECT * FROM ({sql})").fetchall()
    q = ", ".join(f"epoch_us({n})" if t.startswith("TIMESTAMP") else n for n, t, *_ in described)
    return sorted(con.execute(f"SELECT {q} FROM ({sql})").fetchall())


def _spark(df):
    """Rows of ``df``, timestamps as epoch microseconds."""
    cols = [F.unix_micros(f.name) if f.dataType.typeName().startswith("timestamp") else F.col(f.name)
            for f in df.schema.fields]
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", [(web.web_login_events, web.WEB_LOGIN_EVENTS_SQL),
                                    (web.canary_events, web.CANARY_EVENTS_SQL)])
def test_web_events_match_sql(spark, data_root, folder, fn, sql):
    d = os.path.join(data_root, folder)
    got = _spark(fn(Tables(spark, d).http_requests))
    assert got == _duck(d, sql)
    assert got


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reputation_facts_match_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = _spark(intel.reputation_facts(Tables(spark, d).intel_lookups))
    assert got == _duck(d, intel.REPUTATION_FACTS_SQL) and got


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_c2_feed_matches_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = _spark(intel.load_c2_feed(Tables(spark, d).c2_feed))
    assert got == _duck(d, intel.LOAD_C2_FEED_SQL) and got


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_decode_rejects_match_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = _spark(sensor.decode_rejects(Tables(spark, d).sensor_lines))
    assert got == _duck(d, sensor.DECODE_REJECTS_SQL) and got


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reputation_current_matches_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = _spark(intel.reputation_current(intel.reputation_facts(Tables(spark, d).intel_lookups)))
    assert got == _duck(d, intel.REPUTATION_CURRENT_SQL) and got


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_raw_events_match_sql(spark, data_root, folder):
    from lurelake.plans.events import INGEST_RAW_EVENTS_SQL, ingest_raw_events

    d = os.path.join(data_root, folder)
    t = Tables(spark, d)
    got = _spark(ingest_raw_events(t.sensor_lines, t.http_requests))
    want = _duck(d, INGEST_RAW_EVENTS_SQL)
    assert len(got) == len(want)
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:3]


CHAIN_STEPS = ["normalize_events", "enrich_geo", "enrich_reputation", "flag_known_c2", "map_attack", "score_risk",
               "build_events"]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("step", CHAIN_STEPS)
def test_chain_steps_match_sql(spark, data_root, folder, step):
    from lurelake import jobs
    from lurelake.plans.events import CHAIN_SQL

    d = os.path.join(data_root, folder)
    got = _spark(getattr(jobs, step)(spark, d))
    want = _duck(d, CHAIN_SQL[step])
    assert len(got) == len(want)
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:2]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", ["top_source_ips", "top_credentials", "technique_counts", "severity_shares",
                                  "geo_density", "severity_summary", "top_countries"])
def test_event_rankings_match_sql(spark, data_root, folder, name):
    from lurelake import jobs
    from lurelake.plans import analyst

    d = os.path.join(data_root, folder)
    got = _spark(getattr(jobs, name)(spark, d))
    want = _duck(d, getattr(analyst, name.upper() + "_SQL"))
    assert got == want and got


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,module", [("alert_rule_matches", "rules"), ("block_decisions", "response")])
def test_rules_match_sql(spark, data_root, folder, name, module):
    import importlib

    from lurelake import jobs

    d = os.path.join(data_root, folder)
    got = _spark(getattr(jobs, name)(spark, d))
    sql = getattr(importlib.import_module(f"lurelake.operators.{module}"), name.upper() + "_SQL")
    want = _duck(d, sql)
    assert len(got) == len(want)
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:2]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", ["ioc_rollup", "campaign_sessions", "attacker_profiles", "honeytoken_status",
                                  "current_campaigns"])
def test_entities_match_sql(spark, data_root, folder, name):
    from lurelake import jobs
    from lurelake.operators import entities

    d = os.path.join(data_root, folder)
    got = _spark(getattr(jobs, name)(spark, d))
    want = _duck(d, getattr(entities, name.upper() + "_SQL"))
    assert len(got) == len(want)
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:2]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_canary_alerts_match_sql(spark, data_root, folder):
    from lurelake import jobs
    from lurelake.operators import temporal

    d = os.path.join(data_root, folder)
    got = _spark(jobs.canary_alerts(spark, d))
    assert got == _duck(d, temporal.CANARY_ALERTS_SQL) and got
