"""Web decoy request log to raw events: VPN portal logins and honeytoken hits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelake.constants import (
    CANARY_PIXEL_PATH,
    CANARY_PIXEL_TOKEN,
    CANARY_TRIGGER_PREFIX,
    CANARY_VHOST,
    WEB_LOGIN_VHOST,
)
from lurelake.functions import non_empty

_TOKEN_PATH = "^" + CANARY_TRIGGER_PREFIX.replace("/", r"\/") + r"([^/]+)$"


def _distinct_requests(requests: DataFrame) -> DataFrame:
    # Rows with the same request_id are copies of one request.
    return requests.dropDuplicates(["request_id"])


def web_login_events(requests: DataFrame) -> DataFrame:
    """POSTs to the VPN portal with a username or a password become login attempts."""
    posts = requests.where(
        (F.col("vhost") == WEB_LOGIN_VHOST)
        & (F.col("method") == "POST")
        & (non_empty(F.col("form_username")) | non_empty(F.col("form_password")))
    )
    return _distinct_requests(posts).select(
        F.col("request_id").alias("event_id"),
        "ts",
        F.lit("web.login.attempt").alias("eventid"),
        F.coalesce("client_ip", F.lit("Unknown")).alias("src_ip"),
        F.coalesce("form_username", F.lit("")).alias("username"),
        F.coalesce("form_password", F.lit("")).alias("password"),
        F.coalesce("user_agent", F.lit("Unknown")).alias("user_agent"),
        F.lit("web").alias("sensor_source"),
    )


def canary_events(requests: DataFrame) -> DataFrame:
    """Hits on honeytoken trigger URLs (GET or POST) and on the tracking pixel (GET)."""
    token = F.regexp_extract(F.col("path"), _TOKEN_PATH, 1)
    trigger = F.col("method").isin("GET", "POST") & F.col("path").rlike(_TOKEN_PATH)
    pixel = (F.col("method") == "GET") & (F.col("path") == CANARY_PIXEL_PATH)
    hits = requests.where((F.col("vhost") == CANARY_VHOST) & (trigger | pixel))
    return _distinct_requests(hits).select(
        F.col("request_id").alias("event_id"),
        "ts",
        F.lit("canary.triggered").alias("eventid"),
        F.coalesce("client_ip", F.lit("Unknown")).alias("src_ip"),
        F.when(F.col("path") == CANARY_PIXEL_PATH, F.lit(CANARY_PIXEL_TOKEN)).otherwise(token).alias("canary_token"),
        F.coalesce("user_agent", F.lit("Unknown")).alias("user_agent"),
        F.lit("canary").alias("sensor_source"),
    )


# DuckDB statement of the same result over the ``http_requests`` table, used by
# the tests as an independent statement of what each function returns.
WEB_LOGIN_EVENTS_SQL = """
SELECT request_id AS event_id, any_value(ts) AS ts, 'web.login.attempt' AS eventid,
       coalesce(any_value(client_ip), 'Unknown') AS src_ip,
       coalesce(any_value(form_username), '') AS username,
       coalesce(any_value(form_password), '') AS password,
       coalesce(any_value(user_agent), 'Unknown') AS user_agent, 'web' AS sensor_source
FROM http_requests
WHERE vhost = 'vpn.portal.example' AND method = 'POST'
  AND (coalesce(form_username, '') <> '' OR coalesce(form_password, '') <> '')
GROUP BY request_id
"""

CANARY_EVENTS_SQL = """
SELECT request_id AS event_id, any_value(ts) AS ts, 'canary.triggered' AS eventid,
       coalesce(any_value(client_ip), 'Unknown') AS src_ip,
       CASE WHEN any_value(path) = '/api/canary/assets/logo.png' THEN 'sqldump_rh_logo'
            ELSE substr(any_value(path), 21) END AS canary_token,
       coalesce(any_value(user_agent), 'Unknown') AS user_agent, 'canary' AS sensor_source
FROM http_requests
WHERE vhost = 'api.lure.example'
  AND ((method IN ('GET', 'POST') AND starts_with(path, '/api/canary/trigger/')
        AND length(path) > 20 AND strpos(substr(path, 21), '/') = 0)
       OR (method = 'GET' AND path = '/api/canary/assets/logo.png'))
GROUP BY request_id
"""
