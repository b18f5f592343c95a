"""Time-window rules in batch form: brute force, port scan, first contact,
critical and canary alerts, and re-alert suppression.

* Port scan is an exact sweep.  Each (address, port) connection chain becomes
  validity intervals ``[t, least(next t, t + window))``; an interval adds 1 while
  it is open, and a connection's distinct-port count is the running sum of the
  +1/-1 deltas at its time.  Intervals are cut at hour boundaries (the part past
  the boundary is carried into the next hour), so every window partition is one
  (address, hour) and a very active address is spread over its hours.
* Brute force and suppression depend on their own earlier output, so no window
  frame expresses them.  They run as an ordered fold: rows are hash-partitioned
  by key, sorted within partitions, and streamed through ``mapInPandas`` with a
  constant amount of state per key (no group is ever collected in memory).
  Each key is first cut into segments at gaps longer than the rule's memory
  (window and quiet period): a segment starts with empty state, so segments
  fold independently and a busy key, or the keyless critical rule, is spread
  over as many tasks as it has quiet gaps.  Suppression also spreads a stretch
  without gaps: see :func:`last_before_blocks`.
"""

from __future__ import annotations

import math
from collections import deque

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurelake.functions import checked_broadcast, non_empty
from lurelake.functions.ip import is_private_ip
from lurelake.plans.events import over_events_sql

_US = 1_000_000


def _micros(c: Column) -> Column:
    return F.unix_micros(c)


def _fold_partitions(df: DataFrame, keys: list[str], fold, schema: str, partitions: int | None = None) -> DataFrame:
    """Stream each key's rows, in (ts, event_id) order, through ``fold``."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartition(n, *keys).sortWithinPartitions(*keys, "ts", "event_id")
    return ordered.mapInPandas(fold, schema)


def quiet_segments(rows: DataFrame, keys: list[str], memory_seconds: float) -> DataFrame:
    """Add ``_seg``: each key's rows cut where consecutive rows are more than ``memory_seconds`` apart.

    Segments come from per-(key, second) rows: a gap of ``memory + 1`` whole
    seconds between truncated times means more than ``memory`` seconds between
    the rows themselves, so no state of a fold outlives its segment.
    """
    from lurelake.operators.entities import assign_sessions
    from lurelake.session import materialize

    stored = materialize(rows, "fold-input")
    k = list(keys) or ["_all"]
    if not keys:
        stored = stored.withColumn("_all", F.lit(0))
    sec = F.date_trunc("second", F.col("ts"))
    seconds = stored.groupBy(*k, sec.alias("sec")).agg(F.count(F.lit(1)).alias("_n"))
    segs = assign_sessions(seconds, math.ceil(memory_seconds) + 1, keys=k).select(
        *k, "sec", F.unix_micros("started_at").alias("_seg")
    )
    out = stored.withColumn("sec", sec).join(segs, [*k, "sec"]).drop("sec")
    return out if keys else out.drop("_all")


def _in_order(df: DataFrame, keys: list[str], order: list[str], fold, schema: str) -> DataFrame:
    """Stream the rows of each key, sorted by ``order``, through ``fold``."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys).sortWithinPartitions(*keys, *order).mapInPandas(fold, schema)


def last_before_blocks(rows: DataFrame, keys: list[str], quiet: int, span: int) -> DataFrame:
    """For blocks of ``span`` microseconds in long segments, the last row emitted before each: ``keys, _block, _last``.

    ``rows`` has ``keys, _seg, _block, _t``.  What a block emits depends on the past only through the time at which the quiet
    period ends.  So each block is read on its own for all times at which that may be: every row near its start begins a
    chain of emitted rows, chains that meet stay together, and the block's summary tells where each one ends.  Only the
    summaries are then read in order.
    """
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keys).schema)
    always = 2**62

    def summarize(batches):
        current, chains, started = None, deque(), False

        def ends():
            # Times up to which the quiet period may last for a chain to begin, and the chain's last row.
            pieces = sorted((until, last) for last, begun in chains for until in begun)
            kept = [p for p, after in zip(pieces, [*pieces[1:], (0, None)]) if p[1] != after[1]]
            return pd.DataFrame([(*current, *p) for p in kept], columns=[*keys, "_block", "until", "last"])

        for pdf in batches:
            out = []
            for *group, seg, t in zip(*[pdf[k].tolist() for k in [*keys, "_block"]], pdf["_seg"].tolist(), pdf["_t"].tolist()):
                if group != current:
                    if chains:
                        out.append(ends())
                    current, chains, started = group, deque(), False
                if t < seg + group[-1] * span + quiet:
                    if not chains or chains[-1][0] != t:
                        chains.append((t, [t]))
                    continue
                begun = [] if started else [always]
                started = True
                while chains and chains[0][0] + quiet <= t:
                    begun += chains.popleft()[1]
                if begun:
                    chains.append((t, begun))
            if out:
                yield pd.concat(out)
        if chains:
            yield ends()

    def follow(batches):
        current, block, last, passed = None, None, None, False
        for pdf in batches:
            out = []
            for *group, number, until, end in zip(*[pdf[k].tolist() for k in [*keys, "_block", "until", "last"]]):
                if group != current:
                    current, block, last = group, None, None
                if number != block:
                    block, passed = number, False
                    out.append((*group, number, last))
                if not passed and (last is None or until >= last + quiet):
                    last, passed = end, True
            yield pd.DataFrame(out, columns=[*keys, "_block", "_last"]).astype({"_last": "Int64"})

    summaries = _in_order(rows, [*keys, "_block"], ["_t"], summarize, f"{types}, _block long, until long, last long")
    return _in_order(summaries, keys, ["_block", "until"], follow, f"{types}, _block long, _last long")


def suppress_repeats(matches: DataFrame, keys: list[str], quiet_seconds: float, columns: list[str] | None = None, blocks: int = 64) -> DataFrame:
    """Emit a key's first match, then only matches at least ``quiet_seconds`` after the last emitted one.

    A key's matches are read in parallel where they pause for longer than that.  A stretch without pauses is cut into
    blocks of ``blocks`` quiet periods, see :func:`last_before_blocks`.
    """
    columns = columns or matches.columns
    quiet = int(round(quiet_seconds * _US))
    base = matches.select(*{c: None for c in [*keys, "ts", "event_id", *columns]}.keys()).withColumn("_t", _micros(F.col("ts")))
    base = quiet_segments(base, keys, quiet_seconds)
    out_schema = base.drop("_t", "_seg").schema
    keys = [*keys, "_seg"]
    span = max(1, blocks * quiet)
    base = base.withColumn("_block", F.expr(f"(_t - _seg) div {span}"))
    long = base.where("_block > 0").select(*keys).distinct()
    if long.isEmpty():
        base = base.withColumn("_last", F.lit(None).cast("long"))
    else:
        rows = base.select(*keys, "_block", "_t").join(long, keys, "left_semi")
        base = base.join(last_before_blocks(rows, keys, quiet, span), [*keys, "_block"], "left")
    keys = [*keys, "_block"]

    def fold(batches):
        # Self-contained: Python workers need nothing from this package.
        cur, last = object(), None
        for pdf in batches:
            keep = []
            befores = [None if pd.isna(x) else int(x) for x in pdf["_last"].astype("Int64")]
            for i, (k, t, before) in enumerate(zip(zip(*[pdf[k].tolist() for k in keys]), pdf["_t"].tolist(), befores)):
                if k != cur:
                    cur, last = k, before
                if last is None or t >= last + quiet:
                    keep.append(i)
                    last = t
            if keep:
                yield pdf.iloc[keep][out_schema.names]

    return _fold_partitions(base, keys, fold, out_schema).select(*columns)


def brute_force(events: DataFrame, attempts: int = 5, within_seconds: int = 600, quiet_seconds: int = 1800) -> DataFrame:
    """A match at the ``attempts``-th failed login within the window; then quiet per address."""
    logins = events.where(F.col("event_type") == "login_attempt").select(
        "src_ip", "ts", "event_id", "country_name", _micros(F.col("ts")).alias("_t")
    )
    logins = quiet_segments(logins, ["src_ip"], max(within_seconds, quiet_seconds))
    within = within_seconds * _US
    quiet = quiet_seconds * _US
    schema = "event_id bigint, src_ip string, ts timestamp, attempts bigint, country_name string"

    def fold(batches):
        cur, window, last = object(), deque(), None
        for pdf in batches:
            keep = []
            for i, (ip, seg, t) in enumerate(zip(pdf["src_ip"].tolist(), pdf["_seg"].tolist(), pdf["_t"].tolist())):
                if (ip, seg) != cur:
                    cur, window, last = (ip, seg), deque(), None
                window.append(t)
                while window and window[0] <= t - within:
                    window.popleft()
                if len(window) >= attempts:
                    window.clear()
                    if last is None or t >= last + quiet:
                        keep.append(i)
                        last = t
            if keep:
                sel = pdf.iloc[keep]
                yield pd.DataFrame({
                    "event_id": sel["event_id"].values, "src_ip": sel["src_ip"].values, "ts": sel["ts"].values,
                    "attempts": attempts, "country_name": sel["country_name"].values,
                })

    return _fold_partitions(logins, ["src_ip", "_seg"], fold, schema)


def connections(raw: DataFrame) -> DataFrame:
    """Connection rows of the raw table: sensor connects and dionaea accepts."""
    return raw.where(
        ((F.col("eventid") == "cowrie.session.connect") | (F.col("sensor_source") == "dionaea"))
        & non_empty(F.col("src_ip"))
        & F.col("dst_port").isNotNull()
    )


def port_scan(raw: DataFrame, max_ports: int = 3, within_seconds: int = 300) -> DataFrame:
    """Connections at which the address has touched more than ``max_ports`` ports in the window."""
    win = within_seconds * _US
    hour = max(3600, within_seconds) * _US  # a window reaches into the next block at most
    c = connections(raw).select("event_id", "src_ip", "ts", "dst_port", _micros(F.col("ts")).alias("t"))
    c = c.withColumn("b", F.floor(F.col("t") / hour).cast("bigint"))
    conn = c.select("src_ip", "dst_port", "b", "t", (F.col("t") + win).alias("until"), F.lit(1).alias("kind"),
                    "event_id", "ts")
    # The latest connection of a port in an hour may still be open when the next hour starts.
    last = c.groupBy("src_ip", "dst_port", "b").agg(F.max("t").alias("last_t"))
    carry = last.where(F.col("last_t") + win > (F.col("b") + 1) * hour).select(
        "src_ip", "dst_port", (F.col("b") + 1).alias("b"), ((F.col("b") + 1) * hour).alias("t"),
        (F.col("last_t") + win).alias("until"), F.lit(0).alias("kind"),
        F.lit(None).cast("bigint").alias("event_id"), F.lit(None).cast("timestamp").alias("ts"),
    )
    rows = conn.unionByName(carry)
    w_port = Window.partitionBy("src_ip", "dst_port", "b").orderBy("t", "kind", "event_id")
    nxt = F.lead("t").over(w_port)
    rows = rows.withColumn(
        "end", F.least(F.col("until"), F.coalesce(nxt, F.col("until")), (F.col("b") + 1) * hour)
    )
    open_ = rows.where(F.col("end") > F.col("t"))
    deltas = open_.select("src_ip", "b", F.col("t").alias("at"), F.lit(1).alias("d")).unionByName(
        open_.select("src_ip", "b", F.col("end").alias("at"), F.lit(-1).alias("d"))
    ).withColumn("event_id", F.lit(None).cast("bigint")).withColumn("ts", F.lit(None).cast("timestamp"))
    probes = rows.where(F.col("kind") == 1).select("src_ip", "b", F.col("t").alias("at"), F.lit(0).alias("d"),
                                                     "event_id", "ts")
    w = Window.partitionBy("src_ip", "b").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = deltas.unionByName(probes).withColumn("distinct_ports", F.sum("d").over(w).cast("bigint"))
    return counted.where(F.col("event_id").isNotNull() & (F.col("distinct_ports") > max_ports)).select(
        "event_id", "src_ip", "ts", "distinct_ports"
    )


def first_contact(raw: DataFrame, geo_ranges: DataFrame, known_ips: DataFrame | None = None) -> DataFrame:
    """First connection of each address not seen before, with its country."""
    from lurelake.operators.enrich import enrich_geo

    c = connections(raw)
    firsts = c.groupBy("src_ip").agg(
        F.min_by(F.struct("event_id", "ts"), F.struct("ts", "event_id")).alias("f")
    ).select("src_ip", "f.event_id", "f.ts")
    if known_ips is not None:
        firsts = firsts.join(checked_broadcast(known_ips.select(F.col(known_ips.columns[0]).alias("src_ip"))),
                             "src_ip", "left_anti")
    placed = enrich_geo(firsts.withColumn("is_private_ip", is_private_ip(F.col("src_ip"))), geo_ranges)
    return placed.select("src_ip", "event_id", "ts", "country_name")


def critical_alerts(events: DataFrame, quiet_seconds: int = 300) -> DataFrame:
    """Critical events, at most one emitted per ``quiet_seconds`` across all addresses."""
    crit = events.where(F.col("severity") == "CRITICAL").select(
        "event_id", "src_ip", "mitre_technique", "country_name", "risk_score", "ts"
    )
    return suppress_repeats(crit, [], quiet_seconds,
                            ["event_id", "src_ip", "mitre_technique", "country_name", "risk_score", "ts"])


def canary_alerts(events: DataFrame) -> DataFrame:
    """One alert per honeytoken trigger."""
    return events.where(F.col("event_type") == "honeytoken_triggered").select("event_id", "src_ip", "canary_token", "ts")


def all_rule_matches(raw: DataFrame, events: DataFrame, geo_ranges: DataFrame) -> DataFrame:
    """The five time-window rules' matches in one table, ``rule`` naming the rule."""
    parts = {
        "brute_force": brute_force(events),
        "port_scan": port_scan(raw),
        "first_contact": first_contact(raw, geo_ranges),
        "critical_alerts": critical_alerts(events),
        "canary_alerts": canary_alerts(events),
    }
    out = None
    for name, df in parts.items():
        d = df.select(F.lit(name).alias("rule"), "event_id", "src_ip", "ts")
        out = d if out is None else out.unionByName(d)
    return out


# DuckDB statement of ``canary_alerts`` over the raw tables, used by the tests.
CANARY_ALERTS_SQL = over_events_sql("""
SELECT event_id, src_ip, canary_token, ts FROM ev WHERE event_type = 'honeytoken_triggered'
""")
