"""Response tables: notification outbox, block decisions, block list, threat-sharing
export and alert acknowledgements.  Delivery (mail, firewall, sharing platform)
is left to the consumers of these tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelake.constants import BLOCK_ABUSE_THRESHOLD
from lurelake.functions import checked_broadcast
from lurelake.operators.rules import Rule, default_rules
from lurelake.plans.events import over_events_sql

ALLOWLIST_BYTES = 256 << 20


def notification_outbox(alerts: DataFrame, product: str = "lurelake") -> DataFrame:
    """One message per high or critical alert, with subject and body."""
    a = alerts.where(F.col("severity").isin("HIGH", "CRITICAL"))
    subject = F.format_string("[%s] %s alert %s from %s", F.lit(product), F.col("severity"), F.col("rule_name"), F.col("src_ip"))
    body = F.format_string(
        "Source address: %s\nCountry: %s\nEvent type: %s\nTechnique: %s\nRisk score: %d\nRule: %s\nDetail: %s\nTime: %s",
        F.col("src_ip"), F.col("country_name"), F.col("event_type"), F.col("mitre_technique"), F.col("risk_score"),
        F.col("rule_name"), F.col("detail"), F.date_format(F.col("created_at"), "yyyy-MM-dd HH:mm:ss"),
    )
    return a.select("event_id", "rule_name", "severity", "src_ip", subject.alias("subject"), body.alias("body"))


def block_reason(rules: list[Rule] | None = None):
    """Reason to block an event: its first severe alert in rule order, else a high abuse score."""
    rules = rules or default_rules()
    expr = F.when(F.col("abuse_score") >= BLOCK_ABUSE_THRESHOLD,
                  F.format_string("High Abuse Score (%d)", F.col("abuse_score")))
    for r in sorted(rules, key=lambda r: r.order, reverse=True):
        if r.severity in ("HIGH", "CRITICAL"):
            expr = F.when(F.coalesce(r.predicate, F.lit(False)), F.lit(f"Alert {r.severity} - {r.name}")).otherwise(expr)
    return expr


def block_decisions(events: DataFrame, allowlist: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """One decision per event of a non-allow-listed address that has a reason to block."""
    allowed = checked_broadcast(allowlist.select(F.trim(F.col("ip")).alias("src_ip")).distinct(), ALLOWLIST_BYTES)
    decided = events.select("event_id", "src_ip", "ts", block_reason(rules).alias("reason")).where(
        F.col("reason").isNotNull()
    )
    return decided.join(allowed, "src_ip", "left_anti").select("event_id", "src_ip", "ts", "reason")


def block_list(decisions: DataFrame) -> DataFrame:
    """One entry per blocked address: its first reason and time, and its decision count."""
    order = F.struct("ts", "event_id")
    g = decisions.groupBy("src_ip").agg(
        F.min_by(F.struct("reason", "ts"), order).alias("first"), F.count(F.lit(1)).alias("decisions")
    )
    return g.select("src_ip", F.col("first.reason").alias("reason"), F.col("first.ts").alias("first_blocked_at"), "decisions")


def misp_export(events: DataFrame) -> DataFrame:
    """A threat-sharing record for each high or critical event."""
    e = events.where(F.col("severity").isin("HIGH", "CRITICAL"))
    attribute = F.struct(
        F.lit("ip-src").alias("type"),
        F.col("src_ip").alias("value"),
        F.lit(True).alias("to_ids"),
        F.format_string("Technique %s, severity %s", F.col("mitre_technique"), F.col("severity")).alias("comment"),
    )
    doc = F.struct(F.struct(
        F.format_string("Honeypot event: %s", F.col("event_type")).alias("info"),
        F.array(attribute).alias("Attribute"),
    ).alias("Event"))
    return e.select("event_id", "src_ip", "severity", F.to_json(doc).alias("payload"))


def _ack_key(acks: DataFrame) -> DataFrame:
    return acks.withColumn("_rule", F.upper(F.trim(F.col("rule_name"))))


def acknowledge_alerts(alerts: DataFrame, acks: DataFrame) -> DataFrame:
    """Alerts with their winning acknowledgement (latest time, then largest ack_id)."""
    latest = _ack_key(acks).groupBy("event_id", "_rule").agg(
        F.max_by(F.struct("username", "acknowledged_at", "notes"), F.struct("acknowledged_at", "ack_id")).alias("w")
    )
    a = alerts.select("event_id", "rule_name", F.upper(F.trim(F.col("rule_name"))).alias("_rule"))
    j = a.join(latest, ["event_id", "_rule"], "left")
    return j.select(
        "event_id", "rule_name",
        F.col("w").isNotNull().alias("acknowledged"),
        F.col("w.username").alias("acknowledged_by"),
        F.col("w.acknowledged_at").alias("acknowledged_at"),
        F.col("w.notes").alias("notes"),
    )


def ack_errors(alerts: DataFrame, acks: DataFrame) -> DataFrame:
    """Acknowledgements that name no existing alert."""
    keys = alerts.select("event_id", F.upper(F.trim(F.col("rule_name"))).alias("_rule"))
    return _ack_key(acks).join(keys, ["event_id", "_rule"], "left_anti").select("ack_id", "event_id", "rule_name")


# DuckDB statement of ``block_decisions`` over the raw tables, used by the tests
# as an independent statement of the block rule.
BLOCK_DECISIONS_SQL = over_events_sql("""
SELECT event_id, src_ip, ts, reason FROM (
  SELECT event_id, src_ip, ts,
    CASE WHEN malware_dropped OR event_type = 'malware_download' THEN 'Alert CRITICAL - MALWARE_DROP'
         WHEN login_success THEN 'Alert HIGH - LOGIN_SUCCESS'
         WHEN event_type = 'command_execution'
              AND (contains(lower(command), 'wget') OR contains(lower(command), 'curl')
                   OR contains(lower(command), 'chmod +x') OR contains(lower(command), 'python')
                   OR contains(lower(command), 'perl') OR contains(lower(command), 'nc ')
                   OR contains(lower(command), '/bin/sh') OR contains(lower(command), 'cat /etc/passwd')
                   OR contains(lower(command), 'cat /etc/shadow') OR contains(lower(command), 'rm -rf'))
              THEN 'Alert HIGH - CRITICAL_COMMAND'
         WHEN known_c2 THEN 'Alert CRITICAL - KNOWN_C2_IP'
         WHEN risk_score >= 75 AND NOT malware_dropped AND NOT login_success AND NOT known_c2
              THEN 'Alert HIGH - HIGH_RISK_SCORE'
         WHEN contains(command, 'base64 ') OR contains(command, 'b64decode') OR contains(command, '\\x')
              THEN 'Alert CRITICAL - OBFUSCATED_COMMAND'
         WHEN abuse_score >= 80 THEN 'High Abuse Score (' || abuse_score || ')'
    END AS reason
  FROM ev
) d
WHERE reason IS NOT NULL AND NOT EXISTS (SELECT 1 FROM allowlist a WHERE trim(a.ip) = d.src_ip)
""")
