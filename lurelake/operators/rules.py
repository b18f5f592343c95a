"""Row-level detection rules.

A rule is a name, an order, a fixed alert severity, a predicate, a title and a
detail, all as ``Column`` expressions over the enriched event.  All rules are
evaluated in one pass: ``explode(array(when(p1, struct1), when(p2, struct2), ...))``
keeps matching rules only, so an event may raise several alerts or none, and the
whole detection stays inside one projection with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelake.constants import CRITICAL_COMMAND_KEYWORDS, OBFUSCATION_MARKERS
from lurelake.functions import contains_any, non_empty
from lurelake.plans.events import over_events_sql


@dataclass(frozen=True)
class Rule:
    name: str
    order: int
    severity: str
    predicate: Column
    title: Column
    detail: Column


def _cmd_detail() -> Column:
    return F.concat(F.lit("cmd="), F.substring(F.col("command"), 1, 100))


def _cred_detail() -> Column:
    return F.format_string("user=%s pass=%s", F.col("username"), F.col("password"))


def default_rules() -> list[Rule]:
    """The seven built-in rules, in their order of application."""
    low_cmd = F.lower(F.col("command"))
    et = F.col("event_type")
    return [
        Rule(
            "MALWARE_DROP", 1, "CRITICAL",
            F.col("malware_dropped") | (et == "malware_download"),
            F.lit("Malware download detected"),
            F.concat(F.lit("file: "), F.col("filename")),
        ),
        Rule(
            "LOGIN_SUCCESS", 2, "HIGH",
            F.col("login_success"),
            F.lit("Successful login on the decoy"),
            _cred_detail(),
        ),
        Rule(
            "CRITICAL_COMMAND", 3, "HIGH",
            (et == "command_execution") & contains_any(low_cmd, CRITICAL_COMMAND_KEYWORDS),
            F.lit("Dangerous command executed"),
            _cmd_detail(),
        ),
        Rule(
            "KNOWN_C2_IP", 4, "CRITICAL",
            F.col("known_c2"),
            F.lit("Activity from a known C2 address"),
            F.format_string("Address %s is listed as command-and-control", F.col("src_ip")),
        ),
        Rule(
            "CREDENTIAL_CAPTURE", 5, "MEDIUM",
            (et == "login_attempt") & non_empty(F.col("username")) & non_empty(F.col("password")),
            F.lit("Credentials captured"),
            _cred_detail(),
        ),
        Rule(
            "HIGH_RISK_SCORE", 6, "HIGH",
            (F.col("risk_score") >= 75) & ~F.col("malware_dropped") & ~F.col("login_success") & ~F.col("known_c2"),
            F.format_string("High risk score (%d/100)", F.col("risk_score")),
            F.format_string("%s - %s", F.col("mitre_technique"), F.col("mitre_tech_name")),
        ),
        Rule(
            "OBFUSCATED_COMMAND", 7, "CRITICAL",
            contains_any(F.col("command"), OBFUSCATION_MARKERS),
            F.lit("Obfuscated command"),
            _cmd_detail(),
        ),
    ]


def _matches(rules: list[Rule], with_text: bool) -> Column:
    items = []
    for r in rules:
        fields = [F.lit(r.name).alias("rule_name"), F.lit(r.order).alias("rule_order"), F.lit(r.severity).alias("alert_severity")]
        if with_text:
            fields += [r.title.alias("title"), r.detail.alias("detail")]
        items.append(F.when(F.coalesce(r.predicate, F.lit(False)), F.struct(*fields)))
    return F.explode(F.array(*items))


def alert_rule_matches(events: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """One row per event and matching rule, with the rule's fixed severity."""
    rules = rules or default_rules()
    m = events.select("event_id", _matches(rules, False).alias("m")).where(F.col("m").isNotNull())
    return m.select("event_id", "m.rule_name", "m.rule_order", F.col("m.alert_severity").alias("severity"))


ALERT_COLUMNS = (
    "event_id", "rule_name", "rule_order", "severity", "title", "detail", "src_ip", "event_type",
    "mitre_technique", "mitre_tactic", "mitre_tech_name", "risk_score", "country_iso", "country_name",
    "abuse_score", "vt_malicious", "known_c2", "ts", "created_at",
)


def detect_alerts(events: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Alerts with their event context; created_at is the event time in whole seconds."""
    rules = rules or default_rules()
    context = [c for c in ALERT_COLUMNS if c not in ("event_id", "rule_name", "rule_order", "severity", "title", "detail", "created_at")]
    m = events.select("event_id", *context, _matches(rules, True).alias("m")).where(F.col("m").isNotNull())
    return m.select(
        "event_id", "m.rule_name", "m.rule_order", F.col("m.alert_severity").alias("severity"),
        "m.title", "m.detail", *context, F.date_trunc("second", F.col("ts")).alias("created_at"),
    )


# DuckDB statement of the seven rules over the event table ``ev``; with the
# alert context it gives ``alerts``.  Used by the tests as independent
# statements of ``alert_rule_matches`` and of the alert-based summaries.
RULE_MATCHES_BODY_SQL = """
SELECT event_id, 'MALWARE_DROP' AS rule_name, 1 AS rule_order, 'CRITICAL' AS severity
FROM ev WHERE malware_dropped OR event_type = 'malware_download'
UNION ALL SELECT event_id, 'LOGIN_SUCCESS', 2, 'HIGH' FROM ev WHERE login_success
UNION ALL SELECT event_id, 'CRITICAL_COMMAND', 3, 'HIGH' FROM ev
WHERE event_type = 'command_execution'
  AND (contains(lower(command), 'wget') OR contains(lower(command), 'curl') OR contains(lower(command), 'chmod +x')
       OR contains(lower(command), 'python') OR contains(lower(command), 'perl') OR contains(lower(command), 'nc ')
       OR contains(lower(command), '/bin/sh') OR contains(lower(command), 'cat /etc/passwd')
       OR contains(lower(command), 'cat /etc/shadow') OR contains(lower(command), 'rm -rf'))
UNION ALL SELECT event_id, 'KNOWN_C2_IP', 4, 'CRITICAL' FROM ev WHERE known_c2
UNION ALL SELECT event_id, 'CREDENTIAL_CAPTURE', 5, 'MEDIUM' FROM ev
WHERE event_type = 'login_attempt' AND username <> '' AND password <> ''
UNION ALL SELECT event_id, 'HIGH_RISK_SCORE', 6, 'HIGH' FROM ev
WHERE risk_score >= 75 AND NOT malware_dropped AND NOT login_success AND NOT known_c2
UNION ALL SELECT event_id, 'OBFUSCATED_COMMAND', 7, 'CRITICAL' FROM ev
WHERE contains(command, 'base64 ') OR contains(command, 'b64decode') OR contains(command, '\\x')
"""

ALERT_RULE_MATCHES_SQL = over_events_sql(RULE_MATCHES_BODY_SQL)

ALERTS_CTE_SQL = f"""
, m AS ({RULE_MATCHES_BODY_SQL}),
alerts AS (SELECT m.*, e.src_ip, e.country_name, date_trunc('second', e.ts) AS created_at
           FROM m JOIN ev e USING (event_id))
"""
