"""Compare all rows inside groups of any size, block against block."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelake.llm.common import checkpointed
from lurelake.llm.graph import connected_components

#: What a comparison returns for each row that has a partner in its tile.
LINKS = "id long, links long, root long"


def tiled(rows: DataFrame, group: list[str], most: int) -> DataFrame:
    """Deal each group's rows into blocks of about ``most`` and send every pair of blocks to a tile of its own.

    Adds ``block``, ``tile_a`` and ``tile_b`` (``tile_a <= tile_b``).  Two rows of a group meet in exactly one
    tile, and a tile holds about ``2 * most`` rows however large the group is.
    """
    counts = rows.groupBy(*[F.col(c).alias(f"_{c}") for c in group]).agg(F.ceil(F.count("*") / most).cast("int").alias("_blocks"))
    same = [rows[c] == counts[f"_{c}"] for c in group]
    return (
        rows.join(counts, same)
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("tile_a", F.least("block", "_other"))
        .withColumn("tile_b", F.greatest("block", "_other"))
        .drop("_blocks", "_other", *[f"_{c}" for c in group])
        # Without this, rows that are already dealt by group would keep all tiles of a group in one task.
        .repartition(*group, "tile_a", "tile_b")
    )


def linked(ids: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows with partners, given pairs of positions: ids, partners counted with their copies, smallest id reachable."""
    links = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
    roots = ids.copy()
    while len(left):
        low = np.minimum(roots[left], roots[right])
        if (low == roots[left]).all() and (low == roots[right]).all():
            break
        np.minimum.at(roots, left, low)
        np.minimum.at(roots, right, low)
    some = links > 0
    return ids[some], links[some].astype(np.int64), roots[some]


def links_and_components(compared: DataFrame) -> DataFrame:
    """Sum the links over tiles and join the tiles' components: ``id, links, component``."""
    found = checkpointed(compared)
    sums = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    return sums.join(groups, "id", "left").select("id", "links", F.coalesce("component", "id").alias("component"))
