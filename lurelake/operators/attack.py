"""MITRE ATT&CK mapping and risk scoring, as plain column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelake.constants import (
    ATTACK_MAP,
    ATTACK_URL_PREFIX,
    COMMAND_CHAIN_TOKENS,
    COMMAND_GROUPS,
    DEFAULT_ATTACK,
    DEFAULT_WEIGHT,
    EVENT_WEIGHTS,
    LOWEST_SEVERITY,
    RISK_COMMAND_KEYWORDS,
    SEVERITY_BANDS,
)
from lurelake.functions import contains_any

ATTACK_COLUMNS = ("mitre_tactic_id", "mitre_tactic", "mitre_technique", "mitre_tech_name", "mitre_url")


def _attack_field(event_type: Column, i: int) -> Column:
    expr = F.lit(DEFAULT_ATTACK[i])
    for etype, values in ATTACK_MAP.items():
        expr = F.when(event_type == etype, F.lit(values[i])).otherwise(expr)
    return expr


def _refined(command: Column, base: Column, i: int) -> Column:
    """First matching command group replaces technique id (i=0) or name (i=1)."""
    low = F.lower(command)
    expr = base
    for keywords, tech, name in reversed(COMMAND_GROUPS):
        expr = F.when(contains_any(low, keywords), F.lit((tech, name)[i])).otherwise(expr)
    return expr


def map_attack(events: DataFrame) -> DataFrame:
    """Add tactic, technique and the technique's URL from the event type and command."""
    et = F.col("event_type")
    is_cmd = et == "command_execution"
    technique = F.when(is_cmd, _refined(F.col("command"), _attack_field(et, 2), 0)).otherwise(_attack_field(et, 2))
    tech_name = F.when(is_cmd, _refined(F.col("command"), _attack_field(et, 3), 1)).otherwise(_attack_field(et, 3))
    out = events.select(
        "*",
        _attack_field(et, 0).alias("mitre_tactic_id"),
        _attack_field(et, 1).alias("mitre_tactic"),
        technique.alias("mitre_technique"),
        tech_name.alias("mitre_tech_name"),
    )
    return out.withColumn(
        "mitre_url",
        F.concat(F.lit(ATTACK_URL_PREFIX), F.translate(F.col("mitre_technique"), ".", "/"), F.lit("/")),
    )


def risk_score() -> Column:
    """The additive 0-100 risk score of an enriched event."""
    et = F.col("event_type")
    weight = F.lit(DEFAULT_WEIGHT)
    for etype, w in EVENT_WEIGHTS.items():
        weight = F.when(et == etype, F.lit(w)).otherwise(weight)
    low_cmd = F.lower(F.col("command"))
    score = (
        weight
        + F.least(F.lit(25), F.floor(F.col("abuse_score") / 4).cast("int"))
        + F.least(F.lit(20), F.lit(4) * F.col("vt_malicious"))
        + F.when(F.col("known_c2"), 20).otherwise(0)
        + F.when(contains_any(low_cmd, RISK_COMMAND_KEYWORDS), 15).otherwise(0)
        + F.when(F.col("login_success"), 10).otherwise(0)
        + F.when((et == "command_execution") & contains_any(F.col("command"), COMMAND_CHAIN_TOKENS), 20).otherwise(0)
    )
    return F.least(F.lit(100), score).cast("int")


def band_severity(score: Column) -> Column:
    expr = F.lit(LOWEST_SEVERITY)
    for floor, name in reversed(SEVERITY_BANDS):
        expr = F.when(score >= floor, F.lit(name)).otherwise(expr)
    return expr


def score_risk(events: DataFrame) -> DataFrame:
    """Add risk_score (0-100) and its severity band."""
    return events.withColumn("risk_score", risk_score()).withColumn("severity", band_severity(F.col("risk_score")))
