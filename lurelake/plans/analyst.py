"""Analyst queries: paged listings, dashboard counts, rankings and activity charts.

Paging never numbers the whole table: the page's rows come from a distributed
top-k (``orderBy(...).limit(page * limit)``, planned as ``TakeOrderedAndProject``)
and only that bounded result is numbered.  Totals are separate aggregates.
One-row summaries are single global aggregates (partial aggregation first).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurelake.constants import DEFAULT_AS_OF, SEVERITY_RANK
from lurelake.functions import as_timestamp, checked_broadcast, non_empty, severity_rank
from lurelake.operators.entities import assign_sessions
from lurelake.operators.rules import ALERTS_CTE_SQL
from lurelake.plans.events import over_events_sql
from lurelake.session import materialize

LISTING_AS_OF = "2026-03-30T18:00:00Z"  # "now" of the alert listing unless the caller names a time
GRID_BYTES = 64 << 20  # bound on the list of groups recounted exactly


def _since(as_of, hours: float) -> Column:
    return as_timestamp(as_of or DEFAULT_AS_OF) - F.make_dt_interval(secs=F.lit(float(hours) * 3600.0))


def _one_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1))


def paged(df: DataFrame, order: list[Column], page: int, limit: int, max_limit: int, columns: list[str],
          with_pages: bool = False) -> DataFrame:
    """Rows ``(page-1)*limit+1 .. page*limit`` of ``order`` with position and total."""
    if page < 1:
        raise ValueError("page must be at least 1")
    if not 1 <= limit <= max_limit:
        raise ValueError(f"limit must be from 1 to {max_limit}")
    top = df.orderBy(*order).limit(page * limit)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    rows = numbered.where(F.col("position") > (page - 1) * limit)
    total = df.agg(F.count(F.lit(1)).alias("total"))
    if with_pages:
        total = total.withColumn("pages", F.ceil(F.col("total") / F.lit(limit)).cast("bigint"))
    out = _one_key(rows).join(_one_key(total), "_one").drop("_one")
    extra = ["total"] + (["pages"] if with_pages else [])
    return out.select("position", *columns, *extra).orderBy("position")


def list_alerts(alerts: DataFrame, as_of=None, hours: float = 24, severity: str | None = None,
                src_ip: str | None = None, page: int = 1, limit: int = 50) -> DataFrame:
    """Recent alerts, newest first, optionally by severity and source address."""
    a = alerts
    if hours and hours > 0:
        a = a.where(F.col("created_at") >= _since(as_of or LISTING_AS_OF, hours))
    if severity:
        a = a.where(F.col("severity") == severity.upper())
    if src_ip is not None:
        a = a.where(F.col("src_ip") == src_ip)
    order = [F.col("ts").desc(), F.col("event_id").asc(), F.col("rule_order").asc()]
    return paged(a, order, page, limit, 200, ["event_id", "rule_name", "severity", "src_ip", "ts"], with_pages=True)


def _count_rows(df: DataFrame, **named: Column) -> DataFrame:
    """One row of named conditional counts over ``df``."""
    return df.agg(*[F.count_if(c).alias(n) for n, c in named.items()])


def dashboard_kpis(alerts: DataFrame, iocs: DataFrame, attackers: DataFrame, campaigns: DataFrame, as_of=None) -> DataFrame:
    """One row of headline counts for the dashboard."""
    since24 = _since(as_of, 24)
    since1 = _since(as_of, 1)
    parts = [
        _count_rows(alerts, total_alerts=F.lit(True), alerts_24h=F.col("created_at") >= since24,
                    total_critical=F.col("severity") == "CRITICAL", total_high=F.col("severity") == "HIGH"),
        _count_rows(iocs, total_iocs=F.lit(True), total_c2=F.coalesce(F.col("known_c2"), F.lit(False))),
        _count_rows(attackers, total_attackers=F.lit(True)),
        _count_rows(campaigns, active_campaigns=F.col("updated_at") >= since1),
    ]
    out = reduce(lambda x, y: x.join(y, "_one"), [_one_key(p) for p in parts]).drop("_one")
    cols = ["total_alerts", "alerts_24h", "total_critical", "total_high", "total_iocs", "total_c2",
            "total_attackers", "active_campaigns"]
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def severity_summary(alerts: DataFrame, as_of=None, hours: float = 168) -> DataFrame:
    """Alert counts of a look-back period by severity, and distinct source addresses."""
    a = alerts.where(F.col("created_at") >= _since(as_of, hours))
    sev = F.col("severity")
    return a.agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count_if(sev == "CRITICAL").cast("bigint").alias("critique"),
        F.count_if(sev == "HIGH").cast("bigint").alias("eleve"),
        F.count_if(sev == "MEDIUM").cast("bigint").alias("moyen"),
        F.count_if(sev == "LOW").cast("bigint").alias("faible"),
        F.count_distinct("src_ip").cast("bigint").alias("ips_uniques"),
    )


def ranked(df: DataFrame, order: list[Column], k: int, columns: list[str], name: str = "rank") -> DataFrame:
    """First ``k`` rows of ``order`` with a 1-based rank (a distributed top-k)."""
    top = df.orderBy(*order).limit(int(k))
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order))).select(name, *columns).orderBy(name)


def top_countries(alerts: DataFrame, as_of=None, hours: float = 168, k: int = 5) -> DataFrame:
    a = alerts.where((F.col("created_at") >= _since(as_of, hours)) & F.col("country_name").isNotNull())
    g = a.groupBy("country_name").agg(F.count(F.lit(1)).alias("alerts"))
    return ranked(g, [F.col("alerts").desc(), F.col("country_name").asc()], k, ["country_name", "alerts"])


def executive_summary(alerts: DataFrame, as_of=None) -> DataFrame:
    """Alert count, dominant severity and the last 24 h against the 24 h before."""
    end = as_timestamp(as_of or DEFAULT_AS_OF)
    a = alerts.where(F.col("created_at") <= end)
    by_sev = a.groupBy("severity").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("created_at") >= _since(as_of, 24)).alias("last"),
        F.count_if((F.col("created_at") >= _since(as_of, 48)) & (F.col("created_at") < _since(as_of, 24))).alias("prev"),
    )
    s = by_sev.agg(
        F.sum("n").cast("bigint").alias("total_alerts"),
        F.max_by("severity", F.struct(F.col("n"), severity_rank(F.col("severity")))).alias("dominant_severity"),
        F.sum("last").cast("bigint").alias("last_24h"),
        F.sum("prev").cast("bigint").alias("previous_24h"),
    )
    zero = F.lit(0).cast("bigint")
    return s.select(
        F.coalesce("total_alerts", zero).alias("total_alerts"),
        "dominant_severity",
        F.coalesce("last_24h", zero).alias("last_24h"),
        F.coalesce("previous_24h", zero).alias("previous_24h"),
        F.when(F.coalesce("previous_24h", zero) > 0,
               F.lit(100.0) * (F.col("last_24h") - F.col("previous_24h")) / F.col("previous_24h")).alias("change_pct"),
    )


def hourly_counts(df: DataFrame, name: str) -> DataFrame:
    """Counts per UTC hour from the first to the last non-empty hour, gaps as 0."""
    counts = df.groupBy(F.date_trunc("hour", F.col("ts")).alias("hour")).agg(F.count(F.lit(1)).alias(name))
    # One row per hour: stored so the span and the fill both read it without recomputing the input.
    counts = materialize(counts, "hourly-counts")
    span = counts.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return hours.join(counts, "hour", "left").select(
        "hour", F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    ).orderBy("hour")


def hourly_timeline(events: DataFrame, as_of=None, hours: float = 24) -> DataFrame:
    return hourly_counts(events.where(F.col("ts") >= _since(as_of, hours)), "events")


def raw_hourly_activity(raw: DataFrame) -> DataFrame:
    return hourly_counts(raw, "raw_events")


def list_iocs(iocs: DataFrame, min_abuse: int = 0, known_c2: bool | None = None, page: int = 1, limit: int = 50) -> DataFrame:
    i = iocs.where(F.col("abuse_score") >= min_abuse)
    if known_c2 is not None:
        i = i.where(F.col("known_c2") == F.lit(bool(known_c2)))
    order = [F.col("max_risk_score").desc(), F.col("last_seen").desc(), F.col("ip_address").asc()]
    cols = ["ip_address", "max_risk_score", "last_seen", "abuse_score", "known_c2", "country_name", "hit_count"]
    return paged(i, order, page, limit, 200, cols)


def list_attackers(attackers: DataFrame, iocs: DataFrame, page: int = 1, limit: int = 50) -> DataFrame:
    j = attackers.join(iocs.select("ip_address", "country_name", "max_severity", "max_risk_score"), "ip_address", "left")
    order = [F.col("last_seen").desc(), F.col("ip_address").asc()]
    cols = ["ip_address", "country_name", "max_severity", "max_risk_score", "login_attempt_count",
            "login_success_count", "last_seen"]
    return paged(j, order, page, limit, 200, cols)


def list_campaigns(campaigns: DataFrame, iocs: DataFrame, as_of=None, active_only: bool = False,
                   page: int = 1, limit: int = 20) -> DataFrame:
    c = campaigns
    if active_only:
        c = c.where(F.col("updated_at") >= _since(as_of, 1))
    j = c.join(iocs.select(F.col("ip_address").alias("src_ip"), "country_name"), "src_ip", "left")
    order = [F.col("updated_at").desc(), F.col("src_ip").asc()]
    cols = ["src_ip", "country_name", "started_at", "updated_at", "event_count", "max_severity", "techniques"]
    return paged(j, order, page, limit, 100, cols)


def ioc_dossier(iocs: DataFrame, attackers: DataFrame, alerts: DataFrame, ips=None, newest: int = 20) -> DataFrame:
    """Indicator, attacker profile and newest alerts of each address in ``ips``."""
    base = iocs.select("ip_address", "hit_count", "max_severity", "max_risk_score")
    a = alerts
    if ips is not None:
        wanted = base.sparkSession.createDataFrame([(ip,) for ip in ips], "ip_address string")
        base = base.join(checked_broadcast(wanted), "ip_address", "left_semi")
        a = a.join(checked_broadcast(wanted.select(F.col("ip_address").alias("src_ip"))), "src_ip", "left_semi")
    order = [F.col("created_at").desc(), F.col("event_id").asc(), F.col("rule_order").asc()]
    w = Window.partitionBy("src_ip").orderBy(*order)
    newest_alerts = a.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= newest)
    packed = newest_alerts.groupBy(F.col("src_ip").alias("ip_address")).agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("_rn").alias("rn"), "rule_name", "severity", "mitre_technique", "created_at")
        )).alias("_a")
    )
    j = base.join(attackers.select("ip_address", "usernames_tried", "login_attempt_count"), "ip_address", "left").join(
        packed, "ip_address", "left"
    )
    item = "struct<rule_name:string,severity:string,mitre_technique:string,created_at:timestamp>"
    recent = F.coalesce(
        F.transform("_a", lambda x: F.struct(x["rule_name"].alias("rule_name"), x["severity"].alias("severity"),
                                             x["mitre_technique"].alias("mitre_technique"), x["created_at"].alias("created_at"))),
        F.array().cast(f"array<{item}>"),
    )
    return j.select("ip_address", "hit_count", "max_severity", "max_risk_score", "usernames_tried",
                    "login_attempt_count", recent.alias("recent_alerts"))


SEARCH_COLUMNS = ("src_ip", "cowrie_event", "event_type", "username", "password", "command", "filename",
                  "canary_token", "user_agent", "country_name", "mitre_technique", "mitre_tech_name")


def search_events(events: DataFrame, phrase: str | None = "wget", src_ip: str | None = None,
                  event_type: str | None = None, mitre_technique: str | None = None, k: int = 50) -> DataFrame:
    """Newest events holding a phrase (case-sensitive substring) and matching the filters."""
    e = events
    if phrase:
        hit = reduce(lambda x, y: x | y, [F.coalesce(F.col(c).contains(phrase), F.lit(False)) for c in SEARCH_COLUMNS])
        e = e.where(hit)
    for col, value in (("src_ip", src_ip), ("event_type", event_type), ("mitre_technique", mitre_technique)):
        if value is not None:
            e = e.where(F.col(col) == value)
    return ranked(e, [F.col("ts").desc(), F.col("event_id").asc()], k,
                  ["event_id", "ts", "src_ip", "event_type", "command"])


def top_source_ips(events: DataFrame, k: int = 10) -> DataFrame:
    g = events.groupBy("src_ip").agg(F.count(F.lit(1)).alias("events"))
    return ranked(g, [F.col("events").desc(), F.col("src_ip").asc()], k, ["src_ip", "events"])


def top_credentials(events: DataFrame, k: int = 20) -> DataFrame:
    logins = events.where(
        F.col("event_type").isin("login_attempt", "login_success", "web_login_attempt")
        & (non_empty(F.col("username")) | non_empty(F.col("password")))
    )
    g = logins.groupBy("username", "password").agg(F.count(F.lit(1)).alias("attempts"))
    # Binary order is code-point order of the UTF-8 text.
    order = [F.col("attempts").desc(), F.col("username").cast("binary").asc(), F.col("password").cast("binary").asc()]
    return ranked(g, order, k, ["username", "password", "attempts"])


def technique_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("mitre_technique").agg(
        F.min("mitre_tech_name").alias("mitre_tech_name"), F.count(F.lit(1)).alias("events")
    )


def severity_shares(events: DataFrame) -> DataFrame:
    """Always four rows: events and share per event severity."""
    spark = events.sparkSession
    sev = spark.createDataFrame([(s, r) for s, r in SEVERITY_RANK.items()], "severity string, _rank int")
    counts = events.groupBy("severity").agg(F.count(F.lit(1)).alias("n"))
    j = checked_broadcast(sev).join(counts, "severity", "left")
    total = F.sum(F.coalesce(F.col("n"), F.lit(0))).over(Window.partitionBy())
    return j.select(
        "severity",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("events"),
        F.when(total > 0, F.coalesce(F.col("n"), F.lit(0)) / total).otherwise(F.lit(0.0)).alias("share"),
        "_rank",
    ).orderBy("_rank").drop("_rank")


def geo_density(events: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    located = events.where((F.col("latitude") != 0) & (F.col("longitude") != 0))
    d = F.lit(float(cell_degrees))
    return located.groupBy(
        (F.floor(F.col("latitude") / d) * d).cast("double").alias("cell_lat"),
        (F.floor(F.col("longitude") / d) * d).cast("double").alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("events"), F.count_distinct("src_ip").alias("sources"))


def campaign_timeline(events: DataFrame) -> DataFrame:
    """Events per campaign and hour, from per-second rows assigned to campaigns."""
    seconds = events.groupBy("src_ip", F.date_trunc("second", "ts").alias("sec")).agg(F.count("*").alias("n"))
    secs = assign_sessions(materialize(seconds, "event-seconds"))
    return secs.groupBy("src_ip", "started_at", F.date_trunc("hour", F.col("sec")).alias("hour")).agg(
        F.sum("n").cast("bigint").alias("events")
    )


def approx_unique_sources(events: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Distinct source addresses per day and sensor source, estimated with HyperLogLog++.

    Groups whose estimate is under ``exact_below`` are recounted exactly, so small
    counts are exact; larger ones carry HyperLogLog's relative error ``rsd``.
    """
    # Stored once: the estimate and the exact recount of small groups both read it.
    keyed = materialize(events.select(F.to_date("ts").alias("day"), "sensor_source", "src_ip"), "day-sources")
    est = keyed.groupBy("day", "sensor_source").agg(
        F.approx_count_distinct("src_ip", rsd).alias("approx"), F.count(F.lit(1)).alias("events")
    )
    small = est.where(F.col("approx") < exact_below).select("day", "sensor_source")
    exact = keyed.join(checked_broadcast(small, GRID_BYTES), ["day", "sensor_source"], "left_semi").groupBy(
        "day", "sensor_source"
    ).agg(F.count_distinct("src_ip").alias("exact"))
    return est.join(exact, ["day", "sensor_source"], "left").select(
        "day", "sensor_source", F.coalesce("exact", "approx").cast("bigint").alias("sources"),
        F.col("events").cast("bigint").alias("events"),
    )


def scan_since(raw: DataFrame, cursor_ts=None, cursor_id: int = 0, limit: int = 500) -> DataFrame:
    """The next ``limit`` raw events strictly after the cursor (ts, event_id)."""
    cts = as_timestamp(cursor_ts or "2026-03-15 00:00:00")
    after = (F.col("ts") > cts) | ((F.col("ts") == cts) & (F.col("event_id") > F.lit(int(cursor_id))))
    r = raw.where(after)
    out = ranked(r, [F.col("ts").asc(), F.col("event_id").asc()], limit,
                 ["event_id", "ts", "eventid", "src_ip", "sensor_source"], name="seq")
    return out.withColumn("seq", F.col("seq").cast("int"))


def next_cursor(page: DataFrame, cursor_ts=None, cursor_id: int = 0):
    """The cursor after a page: its last (ts, event_id), or the old cursor if empty."""
    last = page.orderBy(F.col("seq").desc()).select("ts", "event_id").take(1)
    if not last:
        return cursor_ts, cursor_id
    return last[0]["ts"], last[0]["event_id"]


# DuckDB statements of the event rankings and counts over the raw tables, used by
# the tests as independent statements of what the functions above return.
TOP_SOURCE_IPS_SQL = over_events_sql("""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, src_ip) AS INTEGER) AS rank, src_ip, count(*) AS events
FROM ev GROUP BY src_ip ORDER BY rank LIMIT 10
""")

TOP_CREDENTIALS_SQL = over_events_sql("""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, username, password) AS INTEGER) AS rank,
       username, password, count(*) AS attempts
FROM ev
WHERE event_type IN ('login_attempt', 'login_success', 'web_login_attempt') AND (username <> '' OR password <> '')
GROUP BY username, password ORDER BY rank LIMIT 20
""")

TECHNIQUE_COUNTS_SQL = over_events_sql("""
SELECT mitre_technique, min(mitre_tech_name) AS mitre_tech_name, count(*) AS events FROM ev GROUP BY mitre_technique
""")

SEVERITY_SHARES_SQL = over_events_sql("""
SELECT s.severity, coalesce(c.n, 0) AS events,
       CASE WHEN sum(coalesce(c.n, 0)) OVER () > 0
            THEN coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER () ELSE 0.0 END AS share
FROM (VALUES ('LOW'), ('MEDIUM'), ('HIGH'), ('CRITICAL')) s(severity)
LEFT JOIN (SELECT severity, count(*) AS n FROM ev GROUP BY severity) c USING (severity)
""")

GEO_DENSITY_SQL = over_events_sql("""
SELECT floor(latitude / 1.0) * 1.0 AS cell_lat, floor(longitude / 1.0) * 1.0 AS cell_lon,
       count(*) AS events, count(DISTINCT src_ip) AS sources
FROM ev WHERE latitude <> 0 AND longitude <> 0 GROUP BY 1, 2
""")

SEVERITY_SUMMARY_SQL = over_events_sql(ALERTS_CTE_SQL + """
SELECT count(*) AS total, count(*) FILTER (WHERE severity = 'CRITICAL') AS critique,
       count(*) FILTER (WHERE severity = 'HIGH') AS eleve, count(*) FILTER (WHERE severity = 'MEDIUM') AS moyen,
       count(*) FILTER (WHERE severity = 'LOW') AS faible, count(DISTINCT src_ip) AS ips_uniques
FROM alerts WHERE created_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 168 HOUR
""")

TOP_COUNTRIES_SQL = over_events_sql(ALERTS_CTE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, country_name) AS INTEGER) AS rank, country_name,
       count(*) AS alerts
FROM alerts WHERE created_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 168 HOUR AND country_name IS NOT NULL
GROUP BY country_name ORDER BY rank LIMIT 5
""")
