"""Maintained per-address tables: indicators, attacker profiles, campaigns, honeytokens.

All are grouped aggregates keyed by the source address.  Aggregates that carry
"first" or "last" values use ``min_by`` / ``max_by`` on the ordering key
``struct(ts, event_id)``, which aggregate partially before the shuffle, so a
very active address costs one partial row per map task.

Campaigns are built from per-(address, second) rows: every event of one second
falls in one campaign, so one address can never contribute more rows to the
session step than there are seconds in the period, however many events it sends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurelake.constants import CAMPAIGN_GAP_SECONDS
from lurelake.functions import non_empty, severity_of_rank, severity_rank
from lurelake.plans.events import over_events_sql
from lurelake.session import materialize

IOC_COLUMNS = (
    "ip_address", "country_iso", "country_name", "city", "latitude", "longitude", "asn", "org",
    "abuse_score", "vt_malicious", "known_c2", "mitre_technique", "mitre_tactic", "mitre_tech_name",
    "max_severity", "max_risk_score", "hit_count", "first_seen", "last_seen",
)
CAMPAIGN_COLUMNS = ("src_ip", "started_at", "updated_at", "techniques", "event_count", "max_severity")


def _order() -> Column:
    return F.struct(F.col("ts"), F.col("event_id"))


def ioc_partials(events: DataFrame) -> DataFrame:
    """Mergeable per-address indicator state, ordering keys included.

    Merging two partial tables with :func:`merge_ioc_partials` equals computing
    this over the union of their events, which is what incremental upserts use.
    """
    place = F.struct("country_iso", "country_name", "city", "latitude", "longitude", "asn", "org")
    tech_key = F.when(non_empty(F.col("mitre_technique")), _order())
    return events.groupBy(F.col("src_ip").alias("ip_address")).agg(
        F.min_by(F.struct(_order().alias("o"), place.alias("p")), _order()).alias("first_place"),
        F.max_by(
            F.struct(tech_key.alias("o"), F.struct("mitre_technique", "mitre_tactic_id", "mitre_tech_name").alias("t")),
            tech_key,
        ).alias("last_tech"),
        F.max("abuse_score").alias("abuse_score"),
        F.max("vt_malicious").alias("vt_malicious"),
        F.bool_or("known_c2").alias("known_c2"),
        F.max(severity_rank(F.col("severity"))).alias("sev_rank"),
        F.max("risk_score").alias("max_risk_score"),
        F.count(F.lit(1)).alias("hit_count"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def merge_ioc_partials(partials: DataFrame) -> DataFrame:
    """Re-aggregate partial indicator rows (from several batches) per address."""
    return partials.groupBy("ip_address").agg(
        F.min_by("first_place", "first_place.o").alias("first_place"),
        F.max_by("last_tech", "last_tech.o").alias("last_tech"),
        F.max("abuse_score").alias("abuse_score"),
        F.max("vt_malicious").alias("vt_malicious"),
        F.bool_or("known_c2").alias("known_c2"),
        F.max("sev_rank").alias("sev_rank"),
        F.max("max_risk_score").alias("max_risk_score"),
        F.sum("hit_count").alias("hit_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def finish_iocs(partials: DataFrame) -> DataFrame:
    """The indicator table from (merged) partial state."""
    p = "first_place.p."
    t = "last_tech.t."
    return partials.select(
        "ip_address",
        F.col(p + "country_iso").alias("country_iso"),
        F.col(p + "country_name").alias("country_name"),
        F.col(p + "city").alias("city"),
        F.round(F.col(p + "latitude"), 6).cast("decimal(10,6)").alias("latitude"),
        F.round(F.col(p + "longitude"), 6).cast("decimal(10,6)").alias("longitude"),
        F.col(p + "asn").alias("asn"),
        F.col(p + "org").alias("org"),
        "abuse_score",
        "vt_malicious",
        "known_c2",
        F.coalesce(F.col(t + "mitre_technique"), F.lit("")).alias("mitre_technique"),
        F.coalesce(F.col(t + "mitre_tactic_id"), F.lit("")).alias("mitre_tactic"),
        F.coalesce(F.col(t + "mitre_tech_name"), F.lit("")).alias("mitre_tech_name"),
        severity_of_rank(F.col("sev_rank")).alias("max_severity"),
        "max_risk_score",
        "hit_count",
        "first_seen",
        "last_seen",
    )


def ioc_rollup(events: DataFrame) -> DataFrame:
    """One indicator row per source address."""
    return finish_iocs(ioc_partials(events))


def credential_firsts(events: DataFrame) -> DataFrame:
    """First use of each distinct non-empty username and password per address."""
    return _first_uses(events.select("src_ip", "username", "password", _order().alias("o")))


def _first_uses(rows: DataFrame) -> DataFrame:
    """Per (address, kind, value): the smallest ``o`` of rows naming that username or password."""
    creds = rows.select(
        "src_ip", "o",
        F.explode(F.array(
            F.when(non_empty(F.col("username")), F.struct(F.lit("u").alias("kind"), F.col("username").alias("value"))),
            F.when(non_empty(F.col("password")), F.struct(F.lit("p").alias("kind"), F.col("password").alias("value"))),
        )).alias("c"),
    ).where(F.col("c").isNotNull())
    return creds.groupBy("src_ip", F.col("c.kind").alias("kind"), F.col("c.value").alias("value")).agg(
        F.min("o").alias("o")
    )


def attacker_counters(events: DataFrame) -> DataFrame:
    return events.groupBy("src_ip").agg(
        F.count_if(F.col("login_success")).alias("login_success_count"),
        F.count_if(non_empty(F.col("username")) | non_empty(F.col("password"))).alias("login_attempt_count"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def finish_attackers(counters: DataFrame, firsts: DataFrame) -> DataFrame:
    """Attacker profiles from per-address counters and first-use credential rows."""

    def ordered(kind: str) -> Column:
        items = F.array_sort(F.collect_list(F.when(F.col("kind") == kind, F.struct("o", "value"))))
        return F.transform(items, lambda x: x["value"])

    lists = firsts.groupBy("src_ip").agg(ordered("u").alias("u"), ordered("p").alias("p"))
    joined = counters.join(lists, "src_ip", "left")

    def none_if_empty(c: Column) -> Column:
        return F.when(F.size(c) > 0, c)

    return joined.select(
        F.col("src_ip").alias("ip_address"),
        none_if_empty(F.col("u")).alias("usernames_tried"),
        none_if_empty(F.col("p")).alias("passwords_tried"),
        "login_success_count", "login_attempt_count", "first_seen", "last_seen",
    )


def credential_pairs(events: DataFrame) -> DataFrame:
    """Per (address, username, password): counters and first use, in one pass over the events."""
    return events.groupBy("src_ip", "username", "password").agg(
        F.count_if(F.col("login_success")).alias("login_success_count"),
        F.count_if(non_empty(F.col("username")) | non_empty(F.col("password"))).alias("login_attempt_count"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.min(_order()).alias("o"),
    )


def attacker_profiles(events: DataFrame) -> DataFrame:
    """One attacker profile per source address, credentials in first-seen order.

    The events are read once into per-(address, credential pair) rows,
    stored, and the two small aggregates are built from them.
    """
    pairs = materialize(credential_pairs(events), "credential-pairs")
    counters = pairs.groupBy("src_ip").agg(
        F.sum("login_success_count").alias("login_success_count"),
        F.sum("login_attempt_count").alias("login_attempt_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return finish_attackers(counters, _first_uses(pairs))


def event_seconds(events: DataFrame) -> DataFrame:
    """Per (address, whole second): event count, highest severity rank and first event."""
    return events.groupBy("src_ip", F.date_trunc("second", F.col("ts")).alias("sec")).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(severity_rank(F.col("severity"))).alias("sev_rank"),
    )


def technique_seconds(events: DataFrame) -> DataFrame:
    """Per (address, second, technique): its first event in (ts, event_id) order."""
    return events.groupBy("src_ip", F.date_trunc("second", F.col("ts")).alias("sec"), "mitre_technique").agg(
        F.min(_order()).alias("o")
    )


def assign_sessions(seconds: DataFrame, gap_seconds: int = CAMPAIGN_GAP_SECONDS, keys=("src_ip",)) -> DataFrame:
    """Add ``started_at``: per key, a new session starts at a gap of ``gap_seconds`` or more.

    ``seconds`` holds one row per key and whole second ``sec``.  Ordered
    windows run per (key, UTC day), so one very active key is spread over its
    days instead of landing in one task.  What crosses a day boundary is
    carried by a per-(key, day) summary that is tiny (one row per active day):
    each day's last second and last session start.
    """
    keys = list(keys)
    s = seconds.withColumn("_day", F.date_trunc("day", F.col("sec")))
    in_day = Window.partitionBy(*keys, "_day").orderBy("sec")
    s = s.withColumn("_prev", F.lag("sec").over(in_day))
    days = s.groupBy(*keys, "_day").agg(F.max("sec").alias("_day_last"))
    by_day = Window.partitionBy(*keys).orderBy("_day")
    days = days.withColumn("_prev_day_last", F.lag("_day_last").over(by_day))
    s = s.join(days.select(*keys, "_day", "_prev_day_last"), [*keys, "_day"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_day_last"))
    s = s.withColumn(
        "_start",
        F.when(prev.isNull() | (F.unix_seconds(F.col("sec")) - F.unix_seconds(prev) >= gap_seconds), F.col("sec")),
    )
    running = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = s.withColumn("_local_start", F.max("_start").over(running))
    # The last start of each day, carried forward to days whose first seconds continue it.
    starts = s.groupBy(*keys, "_day").agg(F.max("_start").alias("_day_start"))
    upto = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_carry", F.max("_day_start").over(upto))
    s = s.join(starts.select(*keys, "_day", "_carry"), [*keys, "_day"])
    return s.withColumn("started_at", F.coalesce(F.col("_local_start"), F.col("_carry"))).drop(
        "_day", "_prev", "_prev_day_last", "_start", "_local_start", "_carry"
    )


def campaign_sessions_from(seconds: DataFrame, tech_seconds: DataFrame, gap_seconds: int = CAMPAIGN_GAP_SECONDS) -> DataFrame:
    """Campaigns from per-second rows and per-(second, technique) first events."""
    sessions = assign_sessions(seconds, gap_seconds)
    summary = sessions.groupBy("src_ip", "started_at").agg(
        F.max("sec").alias("updated_at"),
        F.sum("n").alias("event_count"),
        F.max("sev_rank").alias("sev_rank"),
    )
    techs = (
        tech_seconds.join(sessions.select("src_ip", "sec", "started_at"), ["src_ip", "sec"])
        .groupBy("src_ip", "started_at", "mitre_technique")
        .agg(F.min("o").alias("o"))
        .groupBy("src_ip", "started_at")
        .agg(F.array_sort(F.collect_list(F.struct("o", "mitre_technique"))).alias("t"))
    )
    return summary.join(techs, ["src_ip", "started_at"], "left").select(
        "src_ip", "started_at", "updated_at",
        F.coalesce(F.transform("t", lambda x: x["mitre_technique"]), F.array().cast("array<string>")).alias("techniques"),
        "event_count",
        severity_of_rank(F.col("sev_rank")).alias("max_severity"),
    )


def activity_seconds(events: DataFrame) -> DataFrame:
    """Per (address, second, technique): event count, highest severity rank and first event."""
    return events.groupBy("src_ip", F.date_trunc("second", F.col("ts")).alias("sec"), "mitre_technique").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(severity_rank(F.col("severity"))).alias("sev_rank"),
        F.min(_order()).alias("o"),
    )


def campaign_sessions(events: DataFrame, gap_seconds: int = CAMPAIGN_GAP_SECONDS) -> DataFrame:
    """Every campaign of every address, split at quiet gaps of ``gap_seconds`` or more.

    The events are read once into per-(address, second, technique) rows,
    stored; the per-second rows and the technique lists both come from those.
    """
    return campaigns_from_activity(materialize(activity_seconds(events), "activity-seconds"), gap_seconds)


def campaigns_from_activity(act: DataFrame, gap_seconds: int = CAMPAIGN_GAP_SECONDS) -> DataFrame:
    """Campaigns from the rows of :func:`activity_seconds`, which are read twice."""
    seconds = act.groupBy("src_ip", "sec").agg(F.sum("n").alias("n"), F.max("sev_rank").alias("sev_rank"))
    return campaign_sessions_from(seconds, act.select("src_ip", "sec", "mitre_technique", "o"), gap_seconds)


def current_campaigns(sessions: DataFrame) -> DataFrame:
    """The latest campaign of each address."""
    latest = sessions.groupBy("src_ip").agg(F.max_by(F.struct(*CAMPAIGN_COLUMNS[1:]), "started_at").alias("c"))
    return latest.select("src_ip", "c.*")


def honeytoken_triggers(events: DataFrame, *also: str) -> DataFrame:
    """Latest trigger of each token named by a canary event, or of each token and the columns in ``also``."""
    hits = events.where((F.col("event_type") == "honeytoken_triggered") & non_empty(F.col("canary_token")))
    return hits.groupBy(F.col("canary_token").alias("token_id"), *also).agg(
        F.max_by(F.struct(_order().alias("o"), F.col("src_ip"), F.col("ts")), _order()).alias("last")
    )


def finish_honeytokens(registry: DataFrame, triggers: DataFrame) -> DataFrame:
    reg = registry.select("token_id", "token_type", "filepath", "description", "created_at", F.lit(True).alias("_reg"))
    j = reg.join(triggers, "token_id", "full_outer")
    registered = F.col("_reg").isNotNull()
    return j.select(
        "token_id",
        F.when(registered, F.col("token_type")).otherwise(F.lit("canary")).alias("token_type"),
        F.when(registered, F.col("filepath")).otherwise(F.lit("unknown")).alias("filepath"),
        "description",
        "created_at",
        F.col("last").isNotNull().alias("triggered"),
        F.col("last.src_ip").alias("last_trigger_ip"),
        F.col("last.ts").alias("last_trigger_date"),
    )


def honeytoken_status(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered tokens with their trigger state, plus unregistered tokens that fired."""
    return finish_honeytokens(registry, honeytoken_triggers(events))


_SEVERITY_OF_RANK_SQL = "CASE {r} WHEN 1 THEN 'LOW' WHEN 2 THEN 'MEDIUM' WHEN 3 THEN 'HIGH' WHEN 4 THEN 'CRITICAL' END"
_RANK_SQL = "CASE severity WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 3 WHEN 'CRITICAL' THEN 4 END"

# DuckDB statements of the indicator and campaign tables over the raw tables, used
# by the tests as independent statements of ``ioc_rollup`` and ``campaign_sessions``.
IOC_ROLLUP_SQL = over_events_sql(f"""
SELECT src_ip AS ip_address,
       arg_min(country_iso, o) AS country_iso, arg_min(country_name, o) AS country_name, arg_min(city, o) AS city,
       CAST(round(arg_min(latitude, o), 6) AS DECIMAL(10, 6)) AS latitude,
       CAST(round(arg_min(longitude, o), 6) AS DECIMAL(10, 6)) AS longitude,
       arg_min(asn, o) AS asn, arg_min(org, o) AS org,
       max(abuse_score) AS abuse_score, max(vt_malicious) AS vt_malicious, bool_or(known_c2) AS known_c2,
       coalesce(arg_max(mitre_technique, o) FILTER (WHERE mitre_technique <> ''), '') AS mitre_technique,
       coalesce(arg_max(mitre_tactic_id, o) FILTER (WHERE mitre_technique <> ''), '') AS mitre_tactic,
       coalesce(arg_max(mitre_tech_name, o) FILTER (WHERE mitre_technique <> ''), '') AS mitre_tech_name,
       {_SEVERITY_OF_RANK_SQL.format(r="max(" + _RANK_SQL + ")")} AS max_severity,
       max(risk_score) AS max_risk_score, count(*) AS hit_count, min(ts) AS first_seen, max(ts) AS last_seen
FROM (SELECT *, struct_pack(t := ts, i := event_id) AS o FROM ev) e
GROUP BY src_ip
""")

CAMPAIGN_SESSIONS_SQL = over_events_sql(f"""
, s AS (
  SELECT src_ip, date_trunc('second', ts) AS sec, ts, event_id, mitre_technique, {_RANK_SQL} AS sev
  FROM ev
), m AS (
  SELECT *, lag(sec) OVER (PARTITION BY src_ip ORDER BY ts, event_id) AS prev FROM s
), c AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch(sec) - epoch(prev) >= {CAMPAIGN_GAP_SECONDS} THEN 1 ELSE 0 END)
              OVER (PARTITION BY src_ip ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS cid
  FROM m
), t AS (
  SELECT src_ip, cid, list(mitre_technique ORDER BY o) AS techniques
  FROM (SELECT src_ip, cid, mitre_technique, min(struct_pack(a := ts, b := event_id)) AS o
        FROM c GROUP BY src_ip, cid, mitre_technique)
  GROUP BY src_ip, cid
)
SELECT c.src_ip, min(sec) AS started_at, max(sec) AS updated_at, any_value(t.techniques) AS techniques,
       count(*) AS event_count, {_SEVERITY_OF_RANK_SQL.format(r="max(sev)")} AS max_severity
FROM c JOIN t USING (src_ip, cid)
GROUP BY c.src_ip, c.cid
""")

ATTACKER_PROFILES_SQL = over_events_sql("""
, e AS (SELECT *, struct_pack(t := ts, i := event_id) AS o FROM ev),
u AS (SELECT src_ip, list(username ORDER BY f) AS names
      FROM (SELECT src_ip, username, min(o) AS f FROM e WHERE username <> '' GROUP BY src_ip, username)
      GROUP BY src_ip),
p AS (SELECT src_ip, list(password ORDER BY f) AS words
      FROM (SELECT src_ip, password, min(o) AS f FROM e WHERE password <> '' GROUP BY src_ip, password)
      GROUP BY src_ip)
SELECT e.src_ip AS ip_address, any_value(u.names) AS usernames_tried, any_value(p.words) AS passwords_tried,
       count(*) FILTER (WHERE login_success) AS login_success_count,
       count(*) FILTER (WHERE username <> '' OR password <> '') AS login_attempt_count,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM e LEFT JOIN u USING (src_ip) LEFT JOIN p USING (src_ip)
GROUP BY e.src_ip
""")

HONEYTOKEN_STATUS_SQL = over_events_sql("""
, trig AS (
  SELECT canary_token AS token_id,
         arg_max(src_ip, struct_pack(t := ts, i := event_id)) AS ip,
         arg_max(ts, struct_pack(t := ts, i := event_id)) AS at
  FROM ev WHERE event_type = 'honeytoken_triggered' AND canary_token <> ''
  GROUP BY canary_token
)
SELECT coalesce(r.token_id, t.token_id) AS token_id,
       CASE WHEN r.token_id IS NOT NULL THEN r.token_type ELSE 'canary' END AS token_type,
       CASE WHEN r.token_id IS NOT NULL THEN r.filepath ELSE 'unknown' END AS filepath,
       r.description, r.created_at, t.token_id IS NOT NULL AS triggered,
       t.ip AS last_trigger_ip, t.at AS last_trigger_date
FROM token_registry r FULL OUTER JOIN trig t ON r.token_id = t.token_id
""")

CURRENT_CAMPAIGNS_SQL = f"""
SELECT * FROM ({CAMPAIGN_SESSIONS_SQL}) q
QUALIFY row_number() OVER (PARTITION BY src_ip ORDER BY started_at DESC) = 1
"""
