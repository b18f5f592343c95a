"""Enrichment joins.  None of them changes the number of events.

* ``enrich_geo``: a range join.  Address ranges are exploded over fixed-width
  address buckets and joined on (family, bucket) with a residual ``between`` on
  the sortable address key, so the planner never falls back to a nested loop.
* ``enrich_reputation``: an as-of join.  Each provider's lookups become validity
  intervals ``[fetched_at, least(next lookup, fetched_at + 6 h))``; the two
  providers' intervals are merged into one timeline of segments per address, and
  events join the segment holding their time, keyed by (address, day).
* ``flag_known_c2``: a left join on a distinct, size-checked set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurelake.constants import C2_ABUSE_FLOOR, INTEL_TTL_SECONDS, PRIVATE_PLACE, UNKNOWN_PLACE
from lurelake.functions import checked_broadcast
from lurelake.functions.ip import key_bucket, key_family, with_ip_key

GEO_COLUMNS = ("country_iso", "country_name", "city", "latitude", "longitude", "asn", "org")

# Estimated sizes up to which a side is broadcast; larger ones are shuffled.
GEO_BROADCAST_BYTES = 512 << 20
REPUTATION_BROADCAST_BYTES = 128 << 20
C2_BROADCAST_BYTES = 256 << 20


def prepare_geo_ranges(geo_ranges: DataFrame) -> DataFrame:
    """Geo ranges keyed by address family and bucket, one row per covered bucket."""
    keyed = with_ip_key(with_ip_key(geo_ranges, "ip_start", "start_key"), "ip_end", "end_key").select(
        "start_key",
        "end_key",
        *[F.col(c).alias("g_" + c) for c in GEO_COLUMNS],
    ).where(
        F.col("start_key").isNotNull()
        & F.col("end_key").isNotNull()
        & (key_family(F.col("start_key")) == key_family(F.col("end_key")))
        & (F.col("start_key") <= F.col("end_key"))
    )
    return keyed.select(
        "*",
        key_family(F.col("start_key")).alias("g_family"),
        F.explode(F.sequence(key_bucket(F.col("start_key")), key_bucket(F.col("end_key")))).alias("g_bucket"),
    )


def enrich_geo(events: DataFrame, geo_ranges: DataFrame) -> DataFrame:
    """Add the place of each event's source address (private: LAN, miss: unknown)."""
    return add_place(events, prepare_geo_ranges(geo_ranges))


def add_place(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """:func:`enrich_geo` with the result of :func:`prepare_geo_ranges`."""
    ranges = checked_broadcast(ranges, GEO_BROADCAST_BYTES)
    e = with_ip_key(events, "src_ip", "_key").withColumn("_key", F.when(~F.col("is_private_ip"), F.col("_key")))
    e = e.withColumn("_family", key_family(F.col("_key"))).withColumn(
        "_bucket", key_bucket(F.col("_key"))
    )
    cond = (
        (e["_family"] == ranges["g_family"])
        & (e["_bucket"] == ranges["g_bucket"])
        & (e["_key"] >= ranges["start_key"])
        & (e["_key"] <= ranges["end_key"])
    )
    joined = e.join(ranges, cond, "left")
    private = F.col("is_private_ip")
    hit = F.col("start_key").isNotNull()

    def place(name: str, private_value, miss_value, found: Column) -> Column:
        return F.when(private, F.lit(private_value)).when(hit, found).otherwise(F.lit(miss_value)).alias(name)

    cols = [
        place("country_iso", PRIVATE_PLACE[0], UNKNOWN_PLACE[0], F.col("g_country_iso")),
        place("country_name", PRIVATE_PLACE[1], UNKNOWN_PLACE[1], F.col("g_country_name")),
        place("city", "", "", F.coalesce(F.col("g_city"), F.lit(""))),
        place("latitude", 0.0, 0.0, F.coalesce(F.col("g_latitude"), F.lit(0.0))),
        place("longitude", 0.0, 0.0, F.coalesce(F.col("g_longitude"), F.lit(0.0))),
        place("asn", "", "", F.coalesce(F.col("g_asn"), F.lit(""))),
        place("org", "", "", F.coalesce(F.col("g_org"), F.lit(""))),
    ]
    return joined.select(*[F.col(c) for c in events.columns], *cols)


def reputation_intervals(facts: DataFrame, ttl_seconds: int = INTEL_TTL_SECONDS) -> DataFrame:
    """Validity interval of each usable lookup, per (ip, provider).

    At one ``fetched_at`` the largest lookup_id wins.  A lookup is valid from
    its time until the next lookup or until ``ttl_seconds`` have passed.
    """
    one_per_time = facts.groupBy("ip", "provider", "fetched_at").agg(
        F.max_by("value", "lookup_id").alias("value")
    )
    w = Window.partitionBy("ip", "provider").orderBy("fetched_at")
    expiry = F.col("fetched_at") + F.make_dt_interval(secs=F.lit(ttl_seconds))
    return one_per_time.select(
        "ip", "provider", "value",
        F.col("fetched_at").alias("valid_from"),
        F.least(F.coalesce(F.lead("fetched_at").over(w), expiry), expiry).alias("valid_to"),
    )


def reputation_segments(facts: DataFrame, ttl_seconds: int = INTEL_TTL_SECONDS) -> DataFrame:
    """One timeline per address: segments with the abuse and verdict values in force."""
    iv = reputation_intervals(facts, ttl_seconds)
    starts = iv.select("ip", F.col("valid_from").alias("t"), "provider", "value", "valid_to")
    ends = iv.select(
        "ip", F.col("valid_to").alias("t"), F.lit(None).cast("string").alias("provider"),
        F.lit(None).cast("int").alias("value"), F.lit(None).cast("timestamp").alias("valid_to"),
    )
    points = starts.unionByName(ends)
    w = Window.partitionBy("ip").orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def in_force(provider: str) -> Column:
        last = F.last(
            F.when(F.col("provider") == provider, F.struct("value", "valid_to")), ignorenulls=True
        ).over(w)
        return F.when(last["valid_to"] > F.col("t"), last["value"])

    at_points = points.select("ip", "t", in_force("abuseipdb").alias("abuse"), in_force("virustotal").alias("vt"))
    distinct_points = at_points.groupBy("ip", "t").agg(F.first("abuse").alias("abuse"), F.first("vt").alias("vt"))
    w2 = Window.partitionBy("ip").orderBy("t")
    segs = distinct_points.select(
        "ip", F.col("t").alias("seg_from"), F.lead("t").over(w2).alias("seg_to"), "abuse", "vt"
    )
    return segs.where(
        F.col("seg_to").isNotNull() & (F.col("abuse").isNotNull() | F.col("vt").isNotNull())
    )


def reputation_days(facts: DataFrame, ttl_seconds: int = INTEL_TTL_SECONDS) -> DataFrame:
    """The segments of :func:`reputation_segments`, one row per day that they touch."""
    segs = reputation_segments(facts, ttl_seconds)
    last_instant = F.col("seg_to") - F.expr("INTERVAL 1 MICROSECOND")
    return segs.select(
        F.col("ip").alias("r_ip"), "seg_from", "seg_to", "abuse", "vt",
        F.explode(F.sequence(F.to_date("seg_from"), F.to_date(last_instant))).alias("r_day"),
    )


def enrich_reputation(events: DataFrame, facts: DataFrame, ttl_seconds: int = INTEL_TTL_SECONDS) -> DataFrame:
    """Add abuse_score and vt_malicious valid at each event's time (0 when none)."""
    return add_reputation(events, reputation_days(facts, ttl_seconds))


def add_reputation(events: DataFrame, by_day: DataFrame) -> DataFrame:
    """:func:`enrich_reputation` with the result of :func:`reputation_days`."""
    by_day = checked_broadcast(by_day, REPUTATION_BROADCAST_BYTES)
    e = events.withColumn("_rep_ip", F.when(~F.col("is_private_ip"), F.col("src_ip"))).withColumn(
        "_rep_day", F.to_date("ts")
    )
    cond = (
        (e["_rep_ip"] == by_day["r_ip"])
        & (e["_rep_day"] == by_day["r_day"])
        & (e["ts"] >= by_day["seg_from"])
        & (e["ts"] < by_day["seg_to"])
    )
    joined = e.join(by_day, cond, "left")
    return joined.select(
        *[F.col(c) for c in events.columns],
        F.coalesce(F.col("abuse"), F.lit(0)).alias("abuse_score"),
        F.coalesce(F.col("vt"), F.lit(0)).alias("vt_malicious"),
    )


def flag_known_c2(events: DataFrame, c2: DataFrame) -> DataFrame:
    """Flag public events from known C2 addresses and lift their abuse score to 90."""
    c2_set = checked_broadcast(c2.select(F.col("ip_address").alias("_c2_ip")).distinct(), C2_BROADCAST_BYTES)
    joined = events.join(c2_set, (events["src_ip"] == c2_set["_c2_ip"]) & ~events["is_private_ip"], "left")
    known = F.col("_c2_ip").isNotNull()
    others = [F.col(c) for c in events.columns if c not in ("abuse_score",)]
    return joined.select(
        *others,
        F.when(known, F.greatest(F.col("abuse_score"), F.lit(C2_ABUSE_FLOOR))).otherwise(F.col("abuse_score")).alias("abuse_score"),
        known.alias("known_c2"),
    )


def intel_refresh_list(events: DataFrame, facts: DataFrame, as_of=None, ttl_seconds: int = INTEL_TTL_SECONDS) -> DataFrame:
    """(address, provider) pairs of public, valid source addresses with no fresh lookup."""
    from lurelake.constants import DEFAULT_AS_OF, INTEL_PROVIDERS
    from lurelake.functions import as_timestamp

    when = as_timestamp(as_of or DEFAULT_AS_OF)
    ips = events.where(~F.col("is_private_ip")).select(F.col("src_ip").alias("ip")).distinct()
    ips = with_ip_key(ips, "ip", "_key").where(F.col("_key").isNotNull()).drop("_key")
    wanted = ips.select("ip", F.explode(F.array(*[F.lit(p) for p in INTEL_PROVIDERS])).alias("provider"))
    fresh = facts.where(
        (F.col("fetched_at") <= when) & (F.col("fetched_at") > when - F.make_dt_interval(secs=F.lit(ttl_seconds)))
    ).select("ip", "provider").distinct()
    return wanted.join(fresh, ["ip", "provider"], "left_anti")
