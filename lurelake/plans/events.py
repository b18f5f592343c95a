"""The main event chain: raw events to enriched, scored events.

All steps are narrow projections except the line dedupe (one shuffle on
line_id) and the enrichment joins, whose small sides are broadcast behind a
size check.  No enrichment join changes the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelake.operators.attack import map_attack, score_risk
from lurelake.operators.enrich import add_place, add_reputation, flag_known_c2, prepare_geo_ranges, reputation_days
from lurelake.operators.normalize import normalize_events
from lurelake.sources.intel import load_c2_feed, reputation_facts
from lurelake.sources.sensor import RAW_COLUMNS, not_stored, sensor_raw_events
from lurelake.sources.web import CANARY_EVENTS_SQL, WEB_LOGIN_EVENTS_SQL, canary_events, web_login_events

EVENT_COLUMNS = (
    "event_id", "ts", "src_ip", "src_port", "dst_port", "session", "protocol", "sensor_source",
    "cowrie_event", "event_type", "username", "password", "command", "filename", "file_sha512",
    "canary_token", "user_agent", "login_success", "malware_dropped", "is_private_ip",
    "country_iso", "country_name", "city", "latitude", "longitude", "asn", "org",
    "abuse_score", "vt_malicious", "known_c2",
    "mitre_tactic_id", "mitre_tactic", "mitre_technique", "mitre_tech_name", "mitre_url",
    "risk_score", "severity",
)

_RAW_TYPES = {
    "event_id": "bigint", "ts": "timestamp", "ingest_ts": "timestamp", "src_port": "int", "dst_port": "int",
}


def _conform_raw(df: DataFrame) -> DataFrame:
    cols = []
    for c in RAW_COLUMNS:
        t = _RAW_TYPES.get(c, "string")
        cols.append((F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c))
    return df.select(*cols)


def ingest_raw_events(lines: DataFrame, requests: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One raw table from sensor lines and web decoy requests.

    Sensor lines are deduplicated by line_id and bad lines are left out (see
    ``decode_rejects``); web rows carry their request time as ``ingest_ts``.
    Lines and requests that ``stored(event_id, ingest_ts)`` has with the same or an earlier delivery are left out.
    """
    sensor = sensor_raw_events(lines, stored)
    web = not_stored(web_login_events(requests).withColumn("ingest_ts", F.col("ts")), stored, "event_id", "ingest_ts")
    canary = not_stored(canary_events(requests).withColumn("ingest_ts", F.col("ts")), stored, "event_id", "ingest_ts")
    return _conform_raw(sensor).unionByName(_conform_raw(web)).unionByName(_conform_raw(canary))


def enrichment_tables(lookups: DataFrame, geo_ranges: DataFrame, c2_snapshots: DataFrame) -> dict[str, DataFrame]:
    """The side tables in the form in which :func:`enrich_and_score` joins them."""
    return {
        "reputation": reputation_days(reputation_facts(lookups)),
        "ranges": prepare_geo_ranges(geo_ranges),
        "c2": load_c2_feed(c2_snapshots),
    }


def enrich_and_score(normalized: DataFrame, reputation: DataFrame, ranges: DataFrame, c2: DataFrame) -> DataFrame:
    """Place, reputation, C2 flag, ATT&CK mapping and risk for normalised events."""
    e = add_place(normalized, ranges)
    e = add_reputation(e, reputation)
    e = flag_known_c2(e, c2)
    e = map_attack(e)
    e = score_risk(e)
    return e.select(*EVENT_COLUMNS)


def build_events(raw: DataFrame, lookups: DataFrame, geo_ranges: DataFrame, c2_snapshots: DataFrame) -> DataFrame:
    """The enriched event table from raw events and the side tables."""
    return enrich_and_score(normalize_events(raw), **enrichment_tables(lookups, geo_ranges, c2_snapshots))


def events_from_tables(t) -> DataFrame:
    """``build_events`` over a :class:`lurelake.session.Tables` folder."""
    raw = ingest_raw_events(t.sensor_lines, t.http_requests)
    return build_events(raw, t.intel_lookups, t.geo_ranges, t.c2_feed)


def _sensor_raw_sql() -> str:
    keys = ("eventid", "src_ip", "session", "username", "password", "input", "url", "filename", "sha512",
            "canary_token", "user_agent")
    picks = ",\n       ".join(f"json_extract_string(line, '$.{k}') AS {k}" for k in keys)
    return f"""
SELECT line_id AS event_id,
       coalesce(TRY_CAST(json_extract_string(line, '$.timestamp') AS TIMESTAMPTZ), received_at) AS ts,
       received_at AS ingest_ts, sensor_host,
       CASE WHEN list_contains(tags, 'cowrie') THEN 'cowrie' ELSE 'dionaea' END AS sensor_source,
       {picks},
       TRY_CAST(json_extract_string(line, '$.src_port') AS INTEGER) AS src_port,
       TRY_CAST(json_extract_string(line, '$.dst_port') AS INTEGER) AS dst_port,
       line AS payload
FROM (
  SELECT line_id, min(received_at) AS received_at, arg_min(sensor_host, received_at) AS sensor_host,
         arg_min(tags, received_at) AS tags, arg_min(line, received_at) AS line
  FROM sensor_lines
  WHERE list_contains(tags, 'cowrie') OR list_contains(tags, 'dionaea')
  GROUP BY line_id
)
WHERE coalesce(json_valid(line), false) AND json_type(line) = 'OBJECT'
  AND (NOT json_exists(line, '$.src_port')
       OR coalesce(regexp_matches(json_extract_string(line, '$.src_port'), '^-?[0-9]+$'), false))
  AND (NOT json_exists(line, '$.dst_port')
       OR coalesce(regexp_matches(json_extract_string(line, '$.dst_port'), '^-?[0-9]+$'), false))
"""


# DuckDB statement of ``ingest_raw_events`` over ``sensor_lines`` and
# ``http_requests``, used by the tests as an independent statement of the raw table.
INGEST_RAW_EVENTS_SQL = f"""
WITH sensor AS ({_sensor_raw_sql()}),
web AS ({WEB_LOGIN_EVENTS_SQL}),
canary AS ({CANARY_EVENTS_SQL})
SELECT event_id, ts, ingest_ts, sensor_host, sensor_source, eventid, src_ip, src_port, dst_port, session,
       username, password, input, url, filename, sha512, canary_token, user_agent, payload FROM sensor
UNION ALL
SELECT event_id, ts, ts, NULL, sensor_source, eventid, src_ip, NULL, NULL, NULL, username, password,
       NULL, NULL, NULL, NULL, NULL, user_agent, NULL FROM web
UNION ALL
SELECT event_id, ts, ts, NULL, sensor_source, eventid, src_ip, NULL, NULL, NULL, NULL, NULL,
       NULL, NULL, NULL, NULL, canary_token, user_agent, NULL FROM canary
"""


def _sql_text(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


def _sql_case(column: str, mapping: dict, default: str) -> str:
    arms = " ".join(f"WHEN {_sql_text(k)} THEN {_sql_text(v)}" for k, v in mapping.items())
    return f"CASE {column} {arms} ELSE {_sql_text(default)} END"


def _sql_any(column: str, needles) -> str:
    return "(" + " OR ".join(f"contains({column}, {_sql_text(n)})" for n in needles) + ")"


def _chain_sql() -> dict[str, str]:
    """DuckDB statements of each step of the event chain, each over the raw tables."""
    from lurelake import constants as c
    from lurelake.sources.intel import LOAD_C2_FEED_SQL, REPUTATION_FACTS_SQL

    octet = r"(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
    v4 = rf"^{octet}\.{octet}\.{octet}\.{octet}$"

    def v4hex(x: str) -> str:
        parts = ", ".join(f"CAST(split_part({x}, '.', {i}) AS INTEGER)" for i in range(1, 5))
        return f"CASE WHEN regexp_matches({x}, '{v4}') THEN printf('%02x%02x%02x%02x', {parts}) END"

    normalize = f"""
SELECT event_id, ts, src_ip, coalesce(src_port, 0) AS src_port, coalesce(dst_port, 2222) AS dst_port,
       coalesce(session, '') AS session,
       CASE WHEN dst_port IS NULL OR dst_port = 2222 THEN 'ssh' ELSE 'telnet' END AS protocol,
       sensor_source, coalesce(eventid, '') AS cowrie_event,
       {_sql_case('eventid', c.EVENT_TYPES, c.UNKNOWN_EVENT_TYPE)} AS event_type,
       coalesce(username, '') AS username, coalesce(password, '') AS password, coalesce(input, '') AS command,
       coalesce(filename, url, '') AS filename, coalesce(sha512, '') AS file_sha512,
       coalesce(canary_token, '') AS canary_token, coalesce(user_agent, '') AS user_agent,
       coalesce(eventid = 'cowrie.login.success', false) AS login_success,
       coalesce(contains(lower(eventid), 'file') AND contains(lower(eventid), 'download'), false) AS malware_dropped,
       coalesce(regexp_matches(src_ip, '{c.PRIVATE_IP_PATTERN}'), false) AS is_private_ip
FROM raw
WHERE coalesce(eventid, '') NOT IN ({", ".join(_sql_text(e) for e in c.NOISE_EVENT_IDS)})
  AND src_ip IS NOT NULL AND src_ip <> ''
"""
    addr = f"""
SELECT a, lower(a) AS low,
       regexp_extract(low, '([^:]*)$', 1) AS tail,
       {v4hex('tail')} AS tail_hex,
       CASE WHEN regexp_matches(low, ':[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}$')
            THEN regexp_extract(low, '^(.*:)[^:]*$', 1) || substr(tail_hex, 1, 4) || ':' || substr(tail_hex, 5, 4)
            ELSE low END AS t,
       string_split(t, ':') AS g,
       CASE WHEN contains(low, ':') THEN
            CASE WHEN regexp_matches(t, '^[0-9a-f:]+$')
                  AND list_bool_and(list_transform(g, lambda x: length(x) <= 4))
                  AND (CASE WHEN t LIKE '%::%'
                            THEN t NOT LIKE '%::%::%' AND t NOT LIKE '%:::%'
                                 AND NOT regexp_matches(t, '^:[^:]') AND NOT regexp_matches(t, '[^:]:$')
                                 AND len(list_filter(g, lambda x: x <> '')) <= 7
                            ELSE len(g) = 8 AND NOT list_contains(g, '') END)
                 THEN '6' || array_to_string(list_transform(g, lambda x, i:
                        CASE WHEN x <> '' THEN lpad(x, 4, '0')
                             WHEN i = list_position(g, '') THEN repeat('0000', 8 - len(list_filter(g, lambda y: y <> '')))
                             ELSE '' END), '')
            END
            ELSE '4' || {v4hex('low')} END AS k
FROM (SELECT DISTINCT a FROM (SELECT src_ip AS a FROM norm UNION ALL SELECT ip_start FROM geo_ranges
                              UNION ALL SELECT ip_end FROM geo_ranges) WHERE a IS NOT NULL)
"""
    lan, unknown = c.PRIVATE_PLACE, c.UNKNOWN_PLACE

    def place(name, private, miss, found):
        return (f"CASE WHEN n.is_private_ip THEN {private} WHEN r.sk IS NOT NULL THEN {found} "
                f"ELSE {miss} END AS {name}")

    geo = f"""
SELECT n.event_id,
       {place('country_iso', _sql_text(lan[0]), _sql_text(unknown[0]), 'r.country_iso')},
       {place('country_name', _sql_text(lan[1]), _sql_text(unknown[1]), 'r.country_name')},
       {place('city', "''", "''", "coalesce(r.city, '')")},
       {place('latitude', '0.0', '0.0', 'coalesce(r.latitude, 0.0)')},
       {place('longitude', '0.0', '0.0', 'coalesce(r.longitude, 0.0)')},
       {place('asn', "''", "''", "coalesce(r.asn, '')")},
       {place('org', "''", "''", "coalesce(r.org, '')")}
FROM norm n
LEFT JOIN addr x ON x.a = n.src_ip
LEFT JOIN rng r ON NOT n.is_private_ip AND x.k IS NOT NULL AND left(x.k, 1) = left(r.sk, 1)
               AND x.k BETWEEN r.sk AND r.ek
"""
    rng = """
SELECT s.k AS sk, e.k AS ek, g.* FROM geo_ranges g
JOIN addr s ON s.a = g.ip_start JOIN addr e ON e.a = g.ip_end
WHERE s.k IS NOT NULL AND e.k IS NOT NULL AND left(s.k, 1) = left(e.k, 1) AND s.k <= e.k
"""
    ttl_us = c.INTEL_TTL_SECONDS * 1_000_000

    def latest(provider):
        return (f"coalesce(arg_max(f.value, struct_pack(a := f.fetched_at, b := f.lookup_id)) "
                f"FILTER (WHERE f.provider = '{provider}'), 0)")

    rep = f"""
SELECT n.event_id, {latest('abuseipdb')} AS abuse_score, {latest('virustotal')} AS vt_malicious
FROM norm n
LEFT JOIN facts f ON NOT n.is_private_ip AND f.ip = n.src_ip AND f.fetched_at <= n.ts
                 AND epoch_us(n.ts) - epoch_us(f.fetched_at) < {ttl_us}
GROUP BY n.event_id
"""
    c2flag = f"""
SELECT n.event_id, (NOT n.is_private_ip AND n.src_ip IN (SELECT ip_address FROM c2)) AS known_c2,
       CASE WHEN NOT n.is_private_ip AND n.src_ip IN (SELECT ip_address FROM c2)
            THEN greatest(r.abuse_score, {c.C2_ABUSE_FLOOR}) ELSE r.abuse_score END AS abuse_score
FROM norm n JOIN rep r USING (event_id)
"""

    def attack_field(i):
        return _sql_case("event_type", {k: v[i] for k, v in c.ATTACK_MAP.items()}, c.DEFAULT_ATTACK[i])

    def refined(i, base):
        arms = " ".join(f"WHEN {_sql_any('lower(command)', kws)} THEN {_sql_text((tech, name)[i])}"
                        for kws, tech, name in c.COMMAND_GROUPS)
        return f"CASE WHEN event_type = 'command_execution' THEN CASE {arms} ELSE {base} END ELSE {base} END"

    attack = f"""
SELECT event_id, {attack_field(0)} AS mitre_tactic_id, {attack_field(1)} AS mitre_tactic,
       {refined(0, attack_field(2))} AS mitre_technique, {refined(1, attack_field(3))} AS mitre_tech_name,
       '{c.ATTACK_URL_PREFIX}' || replace(mitre_technique, '.', '/') || '/' AS mitre_url
FROM norm
"""
    weight = "CASE event_type " + " ".join(f"WHEN '{k}' THEN {v}" for k, v in c.EVENT_WEIGHTS.items()) + \
        f" ELSE {c.DEFAULT_WEIGHT} END"
    score = f"""
SELECT n.event_id, CAST(least(100, {weight} + least(25, k.abuse_score // 4) + least(20, 4 * r.vt_malicious)
         + CASE WHEN k.known_c2 THEN 20 ELSE 0 END
         + CASE WHEN {_sql_any('lower(n.command)', c.RISK_COMMAND_KEYWORDS)} THEN 15 ELSE 0 END
         + CASE WHEN n.login_success THEN 10 ELSE 0 END
         + CASE WHEN n.event_type = 'command_execution' AND {_sql_any('n.command', c.COMMAND_CHAIN_TOKENS)}
                THEN 20 ELSE 0 END) AS INTEGER) AS risk_score
FROM norm n JOIN rep r USING (event_id) JOIN c2flag k USING (event_id)
"""
    bands = " ".join(f"WHEN risk_score >= {lo} THEN '{name}'" for lo, name in c.SEVERITY_BANDS)
    ctes = (f"raw AS ({INGEST_RAW_EVENTS_SQL}), norm AS ({normalize}), addr AS ({addr}), rng AS ({rng}), "
            f"geo AS ({geo}), facts AS ({REPUTATION_FACTS_SQL}), rep AS ({rep}), c2 AS ({LOAD_C2_FEED_SQL}), "
            f"c2flag AS ({c2flag}), attack AS ({attack}), score AS ({score})")
    scored = f"SELECT event_id, risk_score, CASE {bands} ELSE '{c.LOWEST_SEVERITY}' END AS severity FROM score"
    events = f"""
SELECT n.*, g.country_iso, g.country_name, g.city, g.latitude, g.longitude, g.asn, g.org,
       k.abuse_score, r.vt_malicious, k.known_c2,
       a.mitre_tactic_id, a.mitre_tactic, a.mitre_technique, a.mitre_tech_name, a.mitre_url, s.risk_score, s.severity
FROM norm n JOIN geo g USING (event_id) JOIN rep r USING (event_id) JOIN c2flag k USING (event_id)
JOIN attack a USING (event_id) JOIN ({scored}) s USING (event_id)
"""
    return {
        "normalize_events": f"WITH {ctes} SELECT * FROM norm",
        "enrich_geo": f"WITH {ctes} SELECT * FROM geo",
        "enrich_reputation": f"WITH {ctes} SELECT * FROM rep",
        "flag_known_c2": f"WITH {ctes} SELECT * FROM c2flag",
        "map_attack": f"WITH {ctes} SELECT * FROM attack",
        "score_risk": f"WITH {ctes} {scored}",
        "build_events": f"WITH {ctes} {events}",
    }


# DuckDB statements of the event chain's steps over the raw tables, used by the
# tests as independent statements of what each step returns.
CHAIN_SQL = _chain_sql()


def over_events_sql(select: str) -> str:
    """A DuckDB statement over the event table ``ev`` built by the chain's own statement.

    ``select`` may start with ``, name AS (...)`` to add further common table expressions.
    """
    return f"WITH ev AS ({CHAIN_SQL['build_events']}) {select}"
