"""Mix sources to target weights with a multivariate-hypergeometric splitting tree.

Each source is a stream of its documents in a fixed pseudo-random order, repeated as often as the
mix allows.  The stream is cut into blocks of equal word counts and a source's target buys a number
of blocks.  A splitting tree hands these quotas to the output shards: every node draws, from the
blocks that are left to it, how many of each source go to its left half, so each shard holds a
random mix while the totals stay exact.  A shard then takes its own consecutive blocks of each
stream and shuffles their documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lurelake.llm.common import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
#: Buckets of the pseudo-random order for so many documents; running sums are formed inside one and then across them.
BUCKETS, BUCKETED = 1024, 1 << 30


def source_targets(sizes: dict, weights: Sequence[float], share: float, repeats: int) -> dict:
    """Words to take from each source.

    Sources in code-point order, null last, get ``weights`` in turn and divide ``share`` times all
    words.  A target stops at ``repeats`` times its source; what is over goes to the others by
    weight until no target is above its limit.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: float(weights[i % len(weights)]) for i, s in enumerate(order)}
    total = share * sum(sizes.values())
    targets: dict = {}
    free = [s for s in order]
    while free:
        left = total - sum(targets.values())
        rate = left / sum(weight[s] for s in free)
        full = [s for s in free if rate * weight[s] >= repeats * sizes[s]]
        if not full:
            return targets | {s: rate * weight[s] for s in free}
        targets |= {s: float(repeats * sizes[s]) for s in full}
        free = [s for s in free if s not in targets]
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows); columns sum to ``quotas``."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    taken = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.vstack([split_quotas(taken, left, rng), split_quotas(quotas - taken, shards - left, rng)])


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    repeats: int = 2,
    shards: int = 64,
    blocks: int = 1 << 20,
    seed: int = 17,
) -> DataFrame:
    """How often and where each document of ``docs(doc_id, text, source)`` enters the mix.

    Returns ``doc_id, source, size, source_size, target, draws``; ``draws`` is an array with one
    ``(shard, position)`` for each time a shard's blocks hold the document's middle word, at most ``repeats``.  A shard is read in
    order of position.  ``size`` is the number of words; a null or empty text has none and is never
    drawn.  A null source is a source of its own.  Repeated ids are separate documents with the same
    place in the order.  The same rows give the same mix, however they are partitioned.

    Only one row per source and shard is handled on the driver.
    """
    sized = checkpointed(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), "doc_id").alias("place"),
        )
    )
    sized = sized.withColumn("bucket", F.pmod(F.shiftright("place", 40), F.lit(BUCKETS * (1 + sized.count() // BUCKETED))))
    spark = docs.sparkSession
    sums = checkpointed(sized.groupBy("source", "bucket").agg(F.sum("size").alias("words")))
    sizes = {r["source"]: r["words"] for r in sums.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    targets = source_targets(sizes, weights, share, repeats)
    order = list(targets)
    block = max(1.0, sum(targets.values()) / blocks)
    quotas = np.array([int(np.ceil(targets[s] / block)) for s in order], dtype=np.int64)
    ends = np.cumsum(split_quotas(quotas, shards, np.random.default_rng(seed)), axis=0) if order else np.zeros((shards, 0))
    catalogue = spark.createDataFrame(
        [(s, sizes[s], targets[s], [int(x) for x in ends[:, i]]) for i, s in enumerate(order)],
        "source string, source_size long, target double, ends array<long>",
    )
    before = sums.select(
        F.col("source").alias("s"),
        F.col("bucket").alias("k"),
        (F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")).alias("before"),
    )
    inside = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(before, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("k")))
        .drop("s", "k")
        .join(F.broadcast(catalogue.withColumnRenamed("source", "s")), F.col("source").eqNullSafe(F.col("s")))
        .drop("s")
    )
    middle = F.col("before") + F.col("inside") + F.col("size") / 2
    turns = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda t: t * F.col("source_size") + middle)
    draws = F.transform(
        turns,
        lambda at: F.struct(
            F.size(F.filter("ends", lambda end: end <= F.floor(at / block))).alias("shard"),
            F.xxhash64(F.lit(seed + 1), "doc_id", at).alias("position"),
        ),
    )
    # What lies in no shard's blocks is not drawn.
    draws = F.filter(draws, lambda draw: (draw["shard"] < shards) & (F.col("size") > 0))
    return placed.select("doc_id", "source", "size", "source_size", "target", draws.alias("draws"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: a row of ``docs`` for each time it is drawn, by shard and in shuffled order.

    All columns of ``docs`` are kept and nothing is added; each shard is one run of neighbouring rows.
    Options are those of :func:`plan_mix`.  Where an id repeats, each of its rows is drawn as often as the
    most drawn one; rows without an id count as one that repeats.
    """
    plan = plan_mix(docs, **options)
    drawn = plan.where("size(draws) > 0").groupBy(F.col("doc_id").alias("_drawn")).agg(F.max_by("draws", F.size("draws")).alias("_draws"))
    rows = docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["_drawn"])).select(*[docs[c] for c in docs.columns], F.explode("_draws").alias("_draw"))
    return rows.repartitionByRange("_draw.shard", "_draw.position").sortWithinPartitions("_draw.shard", "_draw.position").select(*docs.columns)
