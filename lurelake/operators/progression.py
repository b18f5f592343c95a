"""How far each campaign got: its ATT&CK tactics in the order in which the attacker moved through them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lurelake.operators.attack import map_attack
from lurelake.operators.entities import assign_sessions
from lurelake.session import materialize

#: Tactics from the first to the most advanced.
TACTICS = ("Reconnaissance", "Initial Access", "Execution", "Persistence", "Lateral Movement", "Command and Control", "Impact")
#: Destroying data, which counts as impact whatever event shows it.
DESTRUCTION = "T1485"


def attack_progression(events: DataFrame) -> DataFrame:
    """One row per step of a campaign: a longest run of its events with the same tactic, in order of time and id.

    ``events`` are normalised.  Runs are found within each hour of a campaign, so a busy one is spread over its hours; a
    small summary of the hours then joins runs that go on, and numbers the steps.
    """
    tactic = F.when(F.col("mitre_technique") == DESTRUCTION, "Impact").otherwise(F.col("mitre_tactic"))
    rows = map_attack(events).select("src_ip", "ts", "event_id", tactic.alias("tactic"), F.date_trunc("second", "ts").alias("sec"))
    rows = materialize(rows, "event-tactics")
    campaigns = assign_sessions(rows.groupBy("src_ip", "sec").count()).select("src_ip", "sec", "started_at")
    campaign = ["src_ip", "started_at"]
    rows = rows.join(campaigns, ["src_ip", "sec"]).withColumn("hour", F.date_trunc("hour", "ts"))

    in_hour = Window.partitionBy(*campaign, "hour").orderBy("ts", "event_id")
    rows = rows.withColumn("before", F.lag("tactic").over(in_hour))
    rows = rows.withColumn("run", F.count_if(F.col("before").isNull() | (F.col("before") != F.col("tactic"))).over(in_hour))
    runs = rows.groupBy(*campaign, "hour", "run", "tactic").agg(
        F.min("ts").alias("entered_at"), F.count("*").alias("events"), F.min_by("before", F.struct("ts", "event_id")).alias("before")
    )
    runs = materialize(runs, "tactic-runs")

    rank = F.array_position(F.array(*map(F.lit, TACTICS)), F.col("tactic"))
    hours = runs.groupBy(*campaign, "hour").agg(
        F.max("run").alias("runs"), F.min_by("tactic", "run").alias("first"), F.max_by("tactic", "run").alias("last"), F.max(rank).alias("rank")
    )
    whole = Window.partitionBy(*campaign)
    by_hour = whole.orderBy("hour")
    hours = hours.withColumn("carried", F.lag("last").over(by_hour))
    hours = hours.withColumn("joined", F.coalesce(F.col("carried") == F.col("first"), F.lit(False)).cast("int"))
    earlier = F.coalesce(F.sum(F.col("runs") - F.col("joined")).over(by_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    furthest = F.element_at(F.array(*map(F.lit, TACTICS)), F.max("rank").over(whole).cast("int"))
    hours = hours.select(*campaign, "hour", "carried", (earlier - F.col("joined")).alias("earlier"), furthest.alias("furthest_tactic"))

    steps = runs.join(hours, [*campaign, "hour"]).withColumn("step", F.col("earlier") + F.col("run"))
    return steps.groupBy(*campaign, "step", "tactic", "furthest_tactic").agg(
        F.min_by(F.coalesce("before", "carried"), "entered_at").alias("previous_tactic"), F.min("entered_at").alias("entered_at"), F.sum("events").alias("events")
    ).select(*campaign, "step", "tactic", "previous_tactic", "entered_at", "events", "furthest_tactic")
