"""Connected components of an edge table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelake.llm.common import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id of ``edges(a, b)``; the component is its smallest id.

    Each pass takes the smallest label among an id's neighbours and then follows that label one
    step further, so long chains shorten quickly.  Labels are stored after each pass; nothing but the
    number of changed labels reaches the driver.  Rows with a null end and loops are ignored; an
    empty table gives an empty result.
    """
    pairs = edges.select("a", "b").where("a <> b")
    both = checkpointed(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = checkpointed(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("m")).select("id", F.least("id", "m").alias("component")))
    while True:
        near = (
            both.join(labels.select(F.col("id").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
        )
        stepped = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        beyond = labels.select(F.col("id").alias("component"), F.col("component").alias("further"))
        following = checkpointed(
            stepped.join(beyond, "component", "left").select("id", "old", F.least("component", "further").alias("component"))
        )
        if following.where("component <> old").isEmpty():
            return following.select("id", "component")
        labels = following.select("id", "component")
