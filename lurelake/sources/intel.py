"""Threat-intelligence inputs: stored lookup responses and C2 feed snapshots.

Reputation services are not called per address: their stored responses are a
table, parsed with ``try_parse_json`` (Spark's VARIANT) so that
cut-off or error bodies simply give no fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lurelake.constants import INTEL_VALUE_PATHS
from lurelake.functions import as_timestamp

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def reputation_facts(lookups: DataFrame) -> DataFrame:
    """Usable values of successful lookups: one row per distinct lookup_id."""
    body = F.try_parse_json(F.col("body"))
    value = F.lit(None).cast("variant")
    for provider, path in INTEL_VALUE_PATHS.items():
        value = F.when(F.col("provider") == provider, F.try_variant_get(body, path, "variant")).otherwise(value)
    ok = lookups.where((F.col("http_status") == 200) & F.col("provider").isin(*INTEL_VALUE_PATHS))
    with_value = ok.select("lookup_id", "provider", "ip", "fetched_at", value.alias("v"))
    # The value must be a JSON number; strings, objects and nulls are not facts.
    facts = with_value.where(F.schema_of_variant(F.col("v")).rlike(_NUMERIC)).select(
        "ip", "lookup_id", "provider", "fetched_at", F.col("v").try_cast("int").alias("value")
    ).where(F.col("value").isNotNull())
    # Copies of a lookup are equal in every column, so deduplicating on all of
    # them (after the bodies are dropped) is a plain hash aggregate.  Hashing on
    # the address first lets every later per-address step reuse this partitioning.
    return facts.repartition("ip").dropDuplicates().select("lookup_id", "provider", "ip", "fetched_at", "value")


def reputation_current(facts: DataFrame, as_of=None) -> DataFrame:
    """Latest abuse score and verdict count per address as of a time."""
    from lurelake.constants import DEFAULT_AS_OF

    cutoff = as_timestamp(as_of or DEFAULT_AS_OF)
    latest = (
        facts.where(F.col("fetched_at") <= cutoff)
        .groupBy("ip")
        .agg(
            F.max_by(F.struct("value", "fetched_at"), F.when(F.col("provider") == "abuseipdb", F.struct("fetched_at", "lookup_id"))).alias("a"),
            F.max_by(F.struct("value", "fetched_at"), F.when(F.col("provider") == "virustotal", F.struct("fetched_at", "lookup_id"))).alias("v"),
        )
    )
    return latest.select(
        "ip",
        F.coalesce(F.col("a.value"), F.lit(0)).alias("abuse_score"),
        F.col("a.fetched_at").alias("abuse_at"),
        F.coalesce(F.col("v.value"), F.lit(0)).alias("vt_malicious"),
        F.col("v.fetched_at").alias("vt_at"),
    )


def load_c2_feed(snapshots: DataFrame) -> DataFrame:
    """Known C2 addresses: the latest snapshot of each feed that is one JSON array, unioned.

    Items that are not objects are passed over; they don't make a snapshot unreadable.
    """
    # A second array after the body shows that the body was one whole array.
    listed = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit(',["_end"]]')), "array<array<string>>", {"allowSingleQuotes": "false"})
    items = F.when((F.size(listed) == 2) & (F.get(F.get(listed, F.lit(1)), F.lit(0)) == "_end"), F.get(listed, F.lit(0)))
    readable = snapshots.withColumn("items", items).where(F.col("items").isNotNull())
    w = Window.partitionBy("feed_name").orderBy(F.col("loaded_at").desc(), F.col("snapshot_id").desc())
    latest = readable.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == 1)
    ips = latest.select(F.explode("items").alias("text")).select(F.from_json("text", "map<string,string>").alias("item")).select(
        F.element_at(F.col("item"), F.lit("ip_address")).alias("ip_address")
    )
    return ips.where(F.col("ip_address").isNotNull() & (F.col("ip_address") != "")).distinct()


# DuckDB statements of the same results over the raw tables, used by the tests
# as independent statements of what the functions above return.
REPUTATION_FACTS_SQL = """
SELECT lookup_id, provider, ip, fetched_at, CAST(trunc(CAST(v AS DOUBLE)) AS INTEGER) AS value
FROM (
  SELECT DISTINCT lookup_id, provider, ip, fetched_at,
         CASE WHEN NOT json_valid(body) THEN NULL
              WHEN provider = 'abuseipdb' THEN json_extract(body, '$.data.abuseConfidenceScore')
              ELSE json_extract(body, '$.data.attributes.last_analysis_stats.malicious') END AS v
  FROM intel_lookups
  WHERE http_status = 200 AND provider IN ('abuseipdb', 'virustotal') AND body IS NOT NULL
)
WHERE json_type(v) IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
"""

LOAD_C2_FEED_SQL = """
WITH latest AS (
  SELECT body FROM c2_feed
  WHERE json_valid(body) AND json_type(body) = 'ARRAY'
  QUALIFY row_number() OVER (PARTITION BY feed_name ORDER BY loaded_at DESC, snapshot_id DESC) = 1
)
SELECT DISTINCT json_extract_string(item.value, '$.ip_address') AS ip_address
FROM latest, json_each(latest.body) AS item
WHERE json_extract_string(item.value, '$.ip_address') <> ''
"""

REPUTATION_CURRENT_SQL = f"""
WITH facts AS ({REPUTATION_FACTS_SQL}),
cur AS (SELECT * FROM facts WHERE fetched_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00')
SELECT ip,
       coalesce(arg_max(value, struct_pack(f := fetched_at, l := lookup_id)) FILTER (WHERE provider = 'abuseipdb'), 0)
         AS abuse_score,
       max(fetched_at) FILTER (WHERE provider = 'abuseipdb') AS abuse_at,
       coalesce(arg_max(value, struct_pack(f := fetched_at, l := lookup_id)) FILTER (WHERE provider = 'virustotal'), 0)
         AS vt_malicious,
       max(fetched_at) FILTER (WHERE provider = 'virustotal') AS vt_at
FROM cur
GROUP BY ip
"""
