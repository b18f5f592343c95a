"""Regulatory incident reporting: candidates, numbered records and the periodic report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelake.constants import DEFAULT_AS_OF, DEFAULT_INCIDENT_CATEGORY, GRAVITY_LABELS, INCIDENT_CATEGORIES
from lurelake.functions import as_timestamp, severity_of_rank, severity_rank
from lurelake.plans.analyst import _since, ranked, severity_summary

# Measures taken for every incident; the first names the address.
MEASURES = (
    "Source address {ip} added to the block list",
    "Decoy sessions from the address isolated",
    "Indicators shared with the threat-intelligence platform",
    "Credentials seen in the attack reviewed",
    "Monitoring of the affected services increased",
)
STATUS = "En cours de traitement"


def incident_rollup(alerts: DataFrame, as_of=None, hours: float = 24, k: int = 30) -> DataFrame:
    """High and critical alerts of the period grouped by address; the ``k`` largest groups."""
    a = alerts.where(F.col("severity").isin("HIGH", "CRITICAL") & (F.col("created_at") >= _since(as_of, hours)))
    g = a.groupBy("src_ip").agg(
        F.count(F.lit(1)).alias("nb_events"),
        F.array_sort(F.collect_set("mitre_technique")).alias("techniques"),
        F.array_join(F.array_sort(F.collect_set("mitre_tech_name")), " | ").alias("tech_names"),
        severity_of_rank(F.max(severity_rank(F.col("severity")))).alias("max_severity"),
        F.max("country_name").alias("country_name"),
        F.max("abuse_score").alias("abuse_score"),
        F.max("vt_malicious").alias("vt_malicious"),
        F.bool_or("known_c2").alias("known_c2"),
        F.min("created_at").alias("first_alert"),
        F.max("created_at").alias("last_alert"),
    )
    cols = ["src_ip", "nb_events", "techniques", "tech_names", "max_severity", "country_name", "abuse_score",
            "vt_malicious", "known_c2", "first_alert", "last_alert"]
    out = ranked(g, [F.col("nb_events").desc(), F.col("src_ip").asc()], k, cols)
    return out.withColumn("rank", F.col("rank").cast("int"))


def _category(first_technique):
    parent = F.substring_index(first_technique, ".", 1)
    expr = F.lit(DEFAULT_INCIDENT_CATEGORY)
    for tech, cat in INCIDENT_CATEGORIES.items():
        expr = F.when(parent == tech, F.lit(cat)).otherwise(expr)
    return expr


def incident_records(rollup: DataFrame, as_of=None, prefix: str = "INC") -> DataFrame:
    """Numbered incident records with category, gravity, measures and status."""
    when = as_timestamp(as_of or DEFAULT_AS_OF)
    gravity = F.lit(None).cast("string")
    for sev, label in GRAVITY_LABELS.items():
        gravity = F.when(F.col("max_severity") == sev, F.lit(label)).otherwise(gravity)
    measures = F.array(*[
        F.format_string(m.replace("{ip}", "%s"), F.col("src_ip")) if "{ip}" in m else F.lit(m) for m in MEASURES
    ])
    return rollup.select(
        F.format_string("%s-%s-%03d", F.lit(prefix), F.date_format(when, "yyyyMMdd"), F.col("rank")).alias("reference"),
        F.col("first_alert").alias("date_detection"),
        when.alias("date_notification"),
        _category(F.element_at(F.col("techniques"), 1)).alias("categorie"),
        gravity.alias("niveau_gravite"),
        F.col("src_ip").alias("adresse_ip"),
        F.col("country_name").alias("pays_origine"),
        F.col("tech_names").alias("techniques_attck"),
        F.col("nb_events").alias("nb_evenements"),
        (F.col("max_severity") == "CRITICAL").alias("confidentialite"),
        measures.alias("mesures_prises"),
        F.lit(STATUS).alias("statut"),
    )


def incident_report(alerts: DataFrame, as_of=None, hours: int = 24, org: str = "", sector: str = "",
                    officer: str = "", prefix: str = "INC", k: int = 30) -> DataFrame:
    """The periodic report as one nested row: metadata, summary and incidents."""
    if not isinstance(hours, int) or not 1 <= hours <= 720:
        raise ValueError("the report period must be 1 to 720 hours")
    when = as_timestamp(as_of or DEFAULT_AS_OF)
    stats = severity_summary(alerts, as_of, hours).select(
        F.struct("total", "critique", "eleve", "moyen", "faible", "ips_uniques").alias("statistiques"),
        F.lit(1).alias("_one"),
    )
    recs = incident_records(incident_rollup(alerts, as_of, hours, k), as_of, prefix)
    item = F.struct("reference", "categorie", "niveau_gravite", "adresse_ip", "nb_evenements")
    incidents = recs.agg(F.array_sort(F.collect_list(item)).alias("incidents")).select(
        "incidents", F.lit(1).alias("_one")
    )
    out = stats.join(incidents, "_one")
    empty = "array<struct<reference:string,categorie:string,niveau_gravite:string,adresse_ip:string,nb_evenements:bigint>>"
    return out.select(
        when.alias("generated_at"),
        F.lit(hours).cast("int").alias("periode_heures"),
        F.struct(F.lit(org).alias("nom"), F.lit(sector).alias("secteur"), F.lit(officer).alias("responsable")).alias("organisation"),
        "statistiques",
        F.coalesce(F.col("incidents"), F.array().cast(empty)).alias("incidents"),
    )


def append_report(report: DataFrame, path: str) -> None:
    """Append the report, as one JSON text, to the report history table."""
    report.select(F.col("generated_at"), F.to_json(F.struct("*")).alias("report")).write.mode("append").parquet(path)


def daily_reports(alerts: DataFrame, prefix: str = "RPT", author: str = "") -> DataFrame:
    """One regulatory report for each UTC day from the first to the last alert, with zeros for days without any.

    A day's incidents are the addresses with a high or critical alert; ``contenu_json`` names each with its number of them.
    """
    severe = F.count_if(F.col("severity").isin("HIGH", "CRITICAL"))
    levels = {"nb_critique": "CRITICAL", "nb_eleve": "HIGH", "nb_moyen": "MEDIUM", "nb_faible": "LOW"}
    # By address first, so that a busy address or day is one row per task before rows meet.
    each = alerts.groupBy(F.to_date("created_at").alias("day"), "src_ip").agg(
        *[F.count_if(F.col("severity") == level).alias(name) for name, level in levels.items()], severe.alias("alertes")
    )
    incident = F.when(F.col("alertes") > 0, F.struct(F.col("src_ip").alias("adresse_ip"), "alertes"))
    days = each.groupBy("day").agg(
        F.count_if(F.col("alertes") > 0).alias("total_incidents"),
        *[F.sum(name).alias(name) for name in levels],
        F.count("src_ip").alias("ips_uniques"),
        F.array_sort(F.collect_list(incident)).alias("incidents"),
    )
    span = alerts.agg(F.to_date(F.min("created_at")).alias("first"), F.to_date(F.max("created_at")).alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    counts = ["total_incidents", *levels, "ips_uniques"]
    filled = calendar.join(days, "day", "left").select("day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], F.coalesce("incidents", F.expr("cast(array() as array<struct<adresse_ip: string, alertes: long>>)")).alias("incidents"))
    return filled.select(
        F.concat(F.lit(f"{prefix}-"), F.date_format("day", "yyyyMMdd")).alias("reference"),
        F.col("day").cast("timestamp").alias("periode_debut"),
        F.date_add("day", 1).cast("timestamp").alias("periode_fin"),
        *counts,
        F.to_json(F.struct(*counts, "incidents")).alias("contenu_json"),
        F.lit(author).alias("genere_par"),
    )


def store_reports(reports: DataFrame, path: str) -> None:
    """Add daily reports to the history at ``path``; one that is there already is replaced for readers, not deleted."""
    reports.withColumn("stored_at", F.current_timestamp()).write.mode("append").parquet(path)


def report_history(spark: SparkSession, path: str) -> DataFrame:
    """The history at ``path``: the newest report of each reference."""
    stored = spark.read.parquet(path)
    columns = [c for c in stored.columns if c not in ("reference", "stored_at")]
    newest = stored.groupBy("reference").agg(F.max_by(F.struct(*columns), "stored_at").alias("r"))
    return newest.select("reference", "r.*")
