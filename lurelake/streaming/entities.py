"""Incremental upkeep of the per-address tables.

Every entity table is kept as *mergeable partial rows* rather than as its finished rows: per-address aggregates with the
ordering keys of their first and last values, per-(address, credential) first uses, per-(address, second) activity and
last triggers of tokens.  A batch stores only its own partial rows, so its cost does not grow with history; readers
aggregate all of them by key.  The result equals a full recompute for any split into batches and any arrival order
(campaigns are re-derived from the merged per-second rows, so a late event may join two of them).

If stored events of an address change, its partial rows start anew: the batch stores those of the address's whole history,
and readers leave the older ones out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelake.operators import entities as ent
from lurelake.session import materialize
from lurelake.streaming.batches import BatchTables

FINISHED_TABLES = ("iocs", "attackers", "campaign_history", "current_campaigns")
PARTIAL_TABLES = ("ioc", "attacker_counters", "credential_firsts", "seconds", "technique_seconds", "token_triggers")


def batch_partials(events: DataFrame) -> dict[str, DataFrame]:
    """Partial state of one batch of enriched events."""
    return {
        "ioc": ent.ioc_partials(events),
        "attacker_counters": ent.attacker_counters(events),
        "credential_firsts": ent.credential_firsts(events),
        "seconds": ent.event_seconds(events),
        "technique_seconds": ent.technique_seconds(events),
        "token_triggers": ent.honeytoken_triggers(events, "src_ip"),
    }


def merge_partials(name: str, df: DataFrame) -> DataFrame:
    """Re-aggregate a union of partial rows of table ``name`` by its key."""
    if name == "ioc":
        return ent.merge_ioc_partials(df)
    if name == "attacker_counters":
        return df.groupBy("src_ip").agg(
            F.sum("login_success_count").alias("login_success_count"),
            F.sum("login_attempt_count").alias("login_attempt_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    if name == "credential_firsts":
        return df.groupBy("src_ip", "kind", "value").agg(F.min("o").alias("o"))
    if name == "seconds":
        return df.groupBy("src_ip", "sec").agg(F.sum("n").alias("n"), F.max("sev_rank").alias("sev_rank"))
    if name == "technique_seconds":
        return df.groupBy("src_ip", "sec", "mitre_technique").agg(F.min("o").alias("o"))
    if name == "activity":
        return df.groupBy("src_ip", "sec", "mitre_technique").agg(F.sum("n").alias("n"), F.max("sev_rank").alias("sev_rank"), F.min("o").alias("o"))
    if name == "token_triggers":
        return df.groupBy("token_id").agg(F.max_by("last", "last.o").alias("last"))
    raise KeyError(name)


def finished_tables(partials: dict[str, DataFrame], registry: DataFrame | None = None) -> dict[str, DataFrame]:
    """The analyst-facing tables from (merged) partial state."""
    sessions = ent.campaign_sessions_from(partials["seconds"], partials["technique_seconds"])
    out = {
        "iocs": ent.finish_iocs(partials["ioc"]),
        "attackers": ent.finish_attackers(partials["attacker_counters"], partials["credential_firsts"]),
        "campaign_history": sessions,
        "current_campaigns": ent.current_campaigns(sessions),
    }
    if registry is not None:
        out["honeytokens"] = ent.finish_honeytokens(registry, partials["token_triggers"])
    return out


class EntityStore:
    """Partial rows of all batches, and versioned snapshots of the finished tables."""

    def __init__(self, spark: SparkSession, base: str):
        self.parts = BatchTables(spark, base)
        self.snapshots = BatchTables(spark, f"{base}/snapshots")

    def add(self, events: DataFrame, attempt: str, restarted: DataFrame | None = None, history: DataFrame | None = None) -> None:
        """Store a batch's partial rows, unpublished.

        ``history`` has all earlier events of the addresses in ``restarted(src_ip)``, whose older partial rows no longer count.
        """
        rows = batch_partials(events if history is None else events.unionByName(history))
        self.parts.write_all(rows if restarted is None else {**rows, "restarted": restarted}, attempt)

    def add_activity(self, events: DataFrame, attempt: str, restarted: DataFrame | None = None) -> None:
        """Store what campaigns need of a batch, unpublished; ``events`` include all earlier ones of the ``restarted`` addresses."""
        rows = {"activity": ent.activity_seconds(events)}
        self.parts.write_all(rows if restarted is None else {**rows, "restarted": restarted}, attempt)

    def merge(self, events: DataFrame, batch: int) -> bool:
        """Add one batch of events; returns False if it was added before."""
        attempt = self.parts.begin(batch)
        if attempt is None:
            return False
        events = events.persist()
        self.add(events, attempt)
        self.parts.publish(batch, attempt)
        events.unpersist()
        return True

    def merged(self, name: str, restarted: DataFrame | None) -> DataFrame:
        """The rows of a partial table from all batches, without those from before their address started anew."""
        rows = self.parts.stored(name)
        if rows is None:
            raise LookupError("no batch is published")
        if restarted is not None:
            since = restarted.groupBy(F.col("src_ip").alias("_ip")).agg(F.max("batch").alias("_since"))
            address = rows["ip_address" if name == "ioc" else "src_ip"]
            rows = rows.join(since, address.eqNullSafe(since["_ip"]) & (rows["batch"] < since["_since"]), "left_anti")
        return merge_partials(name, rows.drop("batch"))

    def partials(self) -> dict[str, DataFrame]:
        restarted = self.parts.stored("restarted")
        return {name: self.merged(name, restarted) for name in PARTIAL_TABLES}

    def campaigns(self) -> DataFrame:
        """The campaign history of batches that were stored with :meth:`add_activity`."""
        return ent.campaigns_from_activity(materialize(self.merged("activity", self.parts.stored("restarted")), "activity-seconds"))

    def tables(self, registry: DataFrame | None = None) -> dict[str, DataFrame]:
        """The finished tables as of now."""
        return finished_tables(self.partials(), registry)

    def snapshot(self, version: int, registry: DataFrame | None = None) -> dict[str, DataFrame]:
        """Store all finished tables as ``version``, which readers see only once it is complete; returns them as stored."""
        attempt = self.snapshots.begin(version)
        if attempt:
            finished = self.tables(registry)
            del finished["current_campaigns"]
            stored = self.snapshots.write_all(finished, attempt)
            self.snapshots.write("current_campaigns", ent.current_campaigns(stored["campaign_history"]), attempt)
            self.snapshots.publish(version, attempt)
        names = [*FINISHED_TABLES, *(["honeytokens"] if registry is not None else [])]
        return {name: self.snapshots.stored(name).where(F.col("batch") == version).drop("batch") for name in names}
