"""Ready-to-run jobs over one data folder: each takes ``(spark, data_dir)`` and
returns a DataFrame.  ``data_dir`` holds the input tables as
``{name}.parquet`` (see :mod:`lurelake.session`).  Parameters keep their
documented defaults; call the underlying functions for other values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelake.operators import actors, entities, progression, response, rules, temporal
from lurelake.operators.attack import map_attack as _map_attack
from lurelake.operators.attack import score_risk as _score_risk
from lurelake.operators.enrich import enrich_geo as _enrich_geo
from lurelake.operators.enrich import enrich_reputation as _enrich_reputation
from lurelake.operators.enrich import flag_known_c2 as _flag_known_c2
from lurelake.operators.enrich import intel_refresh_list as _intel_refresh_list
from lurelake.operators.normalize import normalize_events as _normalize
from lurelake.plans import analyst, reports
from lurelake.plans.events import events_from_tables, ingest_raw_events as _ingest
from lurelake.session import Tables, lasting_dir, materialize, shared_dir
from lurelake.sources import intel, sensor, sinks, web


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _raw(t: Tables) -> DataFrame:
    return _ingest(t.sensor_lines, t.http_requests)


def _normalized(t: Tables) -> DataFrame:
    return _normalize(_raw(t))


def _alerts(t: Tables) -> DataFrame:
    return rules.detect_alerts(events_from_tables(t))


def _stored(df: DataFrame, name: str, write: Callable[[DataFrame, str], None]) -> DataFrame:
    """``df`` written by ``write`` to a fresh folder under the shared checkpoint folder, and read back."""
    path = shared_dir(df.sparkSession, name)
    write(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


# Sources ---------------------------------------------------------------

def ingest_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated raw events from sensor lines and web decoy requests, archived by month."""
    return _stored(_raw(_t(spark, data_dir)), "raw-archive", sinks.write_raw_archive)


def decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor lines that cannot become raw events, with the reason."""
    return sensor.decode_rejects(_t(spark, data_dir).sensor_lines)


def web_login_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.web_login_events(_t(spark, data_dir).http_requests)


def canary_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.canary_events(_t(spark, data_dir).http_requests)


def load_c2_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return intel.load_c2_feed(_t(spark, data_dir).c2_feed)


def reputation_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return intel.reputation_facts(_t(spark, data_dir).intel_lookups)


def reputation_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return intel.reputation_current(intel.reputation_facts(_t(spark, data_dir).intel_lookups))


def scan_since(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyst.scan_since(_raw(_t(spark, data_dir)))


def raw_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyst.raw_hourly_activity(_raw(_t(spark, data_dir)))


# Event chain -----------------------------------------------------------

def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalized(_t(spark, data_dir))


def enrich_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return _enrich_geo(_normalized(t), t.geo_ranges).select(
        "event_id", "country_iso", "country_name", "city", "latitude", "longitude", "asn", "org"
    )


def enrich_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return _enrich_reputation(_normalized(t), intel.reputation_facts(t.intel_lookups)).select(
        "event_id", "abuse_score", "vt_malicious"
    )


def flag_known_c2(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    e = _enrich_reputation(_normalized(t), intel.reputation_facts(t.intel_lookups))
    return _flag_known_c2(e, intel.load_c2_feed(t.c2_feed)).select("event_id", "known_c2", "abuse_score")


def map_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    return _map_attack(_normalized(_t(spark, data_dir))).select(
        "event_id", "mitre_tactic_id", "mitre_tactic", "mitre_technique", "mitre_tech_name", "mitre_url"
    )


def score_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return events_from_tables(_t(spark, data_dir)).select("event_id", "risk_score", "severity")


def build_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched, scored event table, stored by month with each event's map point."""
    return _stored(events_from_tables(_t(spark, data_dir)), "event-table", sinks.write_events)


def intel_refresh_list(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return _intel_refresh_list(_normalized(t), intel.reputation_facts(t.intel_lookups))


# Alerts ----------------------------------------------------------------

def alert_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.alert_rule_matches(events_from_tables(_t(spark, data_dir)))


def detect_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert table, stored."""
    return _stored(_alerts(_t(spark, data_dir)), "alert-table", sinks.write_alerts)


def acknowledge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return _stored(response.acknowledge_alerts(_alerts(t), t.alert_acks), "alert-acks", sinks.write_alerts)


def ack_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return response.ack_errors(_alerts(t), t.alert_acks)


def list_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    # The page and its total both read the alerts, so the alert table is stored first.
    return analyst.list_alerts(materialize(_alerts(_t(spark, data_dir)), "alerts"))


def severity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyst.severity_summary(_alerts(_t(spark, data_dir)))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyst.top_countries(_alerts(_t(spark, data_dir)))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyst.executive_summary(_alerts(_t(spark, data_dir)))


def notification_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(response.notification_outbox(_alerts(_t(spark, data_dir))), "outbox", sinks.write_alerts)


def incident_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.incident_rollup(_alerts(_t(spark, data_dir)))


def incident_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.incident_records(reports.incident_rollup(_alerts(_t(spark, data_dir))))


def incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    # The summary and the incidents both read the alerts, so the alert table is stored first.
    report = materialize(reports.incident_report(materialize(_alerts(_t(spark, data_dir)), "alerts")), "report")
    reports.append_report(report, lasting_dir(spark, "incident-reports"))
    return report


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One regulatory report per day, stored in the report history, which is returned; a later run replaces a day's report."""
    history = shared_dir(spark, "report-history")
    reports.store_reports(reports.daily_reports(materialize(_alerts(_t(spark, data_dir)), "alerts")), history)
    return reports.report_history(spark, history)


# Entities --------------------------------------------------------------

def ioc_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.ioc_rollup(events_from_tables(_t(spark, data_dir)))


def attacker_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.attacker_profiles(_normalized(_t(spark, data_dir)))


def campaign_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.campaign_sessions(events_from_tables(_t(spark, data_dir)))


def current_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.current_campaigns(entities.campaign_sessions(events_from_tables(_t(spark, data_dir))))


def honeytoken_status(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return entities.honeytoken_status(_normalized(t), t.token_registry)


def attack_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tactics that each campaign moved through, step by step."""
    return progression.attack_progression(_normalized(_t(spark, data_dir)))


def credential_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses that share their credentials with others, from current and archived logins."""
    t = _t(spark, data_dir)
    current = _normalized(t).where(F.col("event_type").isin("login_attempt", "login_success", "web_login_attempt"))
    columns = ["src_ip", "username", "password"]
    return actors.credential_reuse(current.select(*columns).unionByName(t.login_archive.select(*columns)))


def _shared_events(t: Tables) -> DataFrame:
    """The event table, stored once for jobs that read it in several branches."""
    return materialize(events_from_tables(t), "events")


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _shared_events(_t(spark, data_dir))
    return analyst.dashboard_kpis(
        rules.detect_alerts(ev), entities.ioc_rollup(ev), entities.attacker_profiles(ev),
        entities.current_campaigns(entities.campaign_sessions(ev)),
    )


def list_iocs(spark: SparkSession, data_dir: str) -> DataFrame:
    # The page and its total both read the indicators, so the indicator table is stored first.
    return analyst.list_iocs(materialize(entities.ioc_rollup(events_from_tables(_t(spark, data_dir))), "iocs"))


def ioc_dossier(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _shared_events(_t(spark, data_dir))
    return analyst.ioc_dossier(entities.ioc_rollup(ev), entities.attacker_profiles(ev), rules.detect_alerts(ev))


def list_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _shared_events(_t(spark, data_dir))
    return analyst.list_attackers(entities.attacker_profiles(ev), entities.ioc_rollup(ev))


def list_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _shared_events(_t(spark, data_dir))
    return analyst.list_campaigns(entities.current_campaigns(entities.campaign_sessions(ev)), entities.ioc_rollup(ev))


# Event analytics -------------------------------------------------------

def hourly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyst.hourly_timeline(_normalized(_t(spark, data_dir)))


def search_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyst.search_events(events_from_tables(_t(spark, data_dir)))


def top_source_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyst.top_source_ips(_normalized(_t(spark, data_dir)))


def top_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyst.top_credentials(_normalized(_t(spark, data_dir)))


def technique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyst.technique_counts(_map_attack(_normalized(_t(spark, data_dir))))


def severity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyst.severity_shares(events_from_tables(_t(spark, data_dir)))


def geo_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyst.geo_density(events_from_tables(_t(spark, data_dir)))


def campaign_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyst.campaign_timeline(_normalized(_t(spark, data_dir)))


def approx_unique_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyst.approx_unique_sources(_normalized(_t(spark, data_dir)))


# Response --------------------------------------------------------------

def block_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return response.block_decisions(events_from_tables(t), t.allowlist)


def block_list(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return materialize(response.block_list(response.block_decisions(events_from_tables(t), t.allowlist)), "block-list")


def misp_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threat-sharing records, also written as JSON lines for the platform to read."""
    records = materialize(response.misp_export(events_from_tables(_t(spark, data_dir))), "sharing-records")
    sinks.write_json_lines(records, shared_dir(spark, "sharing-json"))
    return records


# Temporal rules --------------------------------------------------------

def brute_force(spark: SparkSession, data_dir: str) -> DataFrame:
    return temporal.brute_force(events_from_tables(_t(spark, data_dir)))


def port_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return temporal.port_scan(_raw(_t(spark, data_dir)))


def first_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return temporal.first_contact(_raw(t), t.geo_ranges)


def critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return temporal.critical_alerts(events_from_tables(_t(spark, data_dir)))


def canary_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return temporal.canary_alerts(_normalized(_t(spark, data_dir)))


def suppress_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    alerts = _alerts(_t(spark, data_dir))
    return temporal.suppress_repeats(alerts, ["src_ip", "rule_name"], 60, ["event_id", "rule_name", "src_ip", "ts"])


def temporal_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five time-window rules' matches in one table, ``rule`` naming the rule."""
    t = _t(spark, data_dir)
    return temporal.all_rule_matches(_raw(t), events_from_tables(t), t.geo_ranges)
