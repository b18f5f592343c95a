"""Near-duplicate embeddings by quantised tile products with error bounds.

Equal vectors are first folded into one.  Vectors of a label then meet block against block.  Each
block is quantised to 8-bit codes; the product of two code blocks gives every cosine up to an error
that the two vectors' own rounding errors bound.  Only pairs that the bound can't rule out are
computed again in double precision, so no link is lost and none is wrong.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelake.llm.tiles import LINKS, linked, links_and_components, tiled


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, the step of each vector's codes, and the length of its rounding error."""
    step = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / step[:, None]).astype(np.int8)
    return codes, step, np.linalg.norm(unit - codes * step[:, None], axis=1)


def similar_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of rows of ``a`` and ``b`` with a cosine of ``threshold`` or more."""
    length_a, length_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    codes_a, step_a, error_a = quantised(a / length_a[:, None])
    codes_b, step_b, error_b = quantised(b / length_b[:, None])
    # Sums of products of 8-bit codes are whole numbers that the float type holds exactly.
    exact = np.float32 if a.shape[1] * 127 * 127 < 2**24 else np.float64
    turned, left, right = codes_b.astype(exact).T, [], []
    for start in range(0, len(a), 256):
        part = slice(start, start + 256)
        about = (codes_a[part].astype(exact) @ turned) * step_a[part, None] * step_b
        slack = error_a[part, None] + (1 + error_a[part, None]) * error_b + 1e-6
        i, j = np.nonzero(about + slack >= threshold)
        for k in range(0, len(i), 1 << 16):
            x, y = i[k : k + (1 << 16)] + start, j[k : k + (1 << 16)]
            cosine = np.einsum("ij,ij->i", a[x], b[y]) / (length_a[x] * length_b[y])
            left.append(x[cosine >= threshold])
            right.append(y[cosine >= threshold])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, block_rows: int = 2048) -> DataFrame:
    """Links between vectors of equal label: ``vec_id, n_links, component_id, kept``, a row per vector.

    ``vectors`` has ``vec_id, embedding, label``; further columns are ignored.  A vector that is null, empty
    or zero, or holds a null or non-finite component, and one without a label, links with nothing, as do
    vectors of different length.  Rows that are equal in all three columns count once.  An empty table gives
    an empty result.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label").distinct()
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("label").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    good = rows.where(usable)
    classes = good.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    members = good.select("vec_id", F.col("label").alias("l"), F.col("embedding").alias("e")).join(
        classes, (F.col("label") == F.col("l")) & (F.col("embedding") == F.col("e"))
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, copies, block = (table[c].to_numpy() for c in ("id", "copies", "block"))
        flat = table["embedding"].chunk(0).flatten().to_numpy().reshape(len(ids), -1)
        first = block == table["tile_a"][0].as_py()
        if table["tile_a"][0].as_py() == table["tile_b"][0].as_py():
            left, right = similar_pairs(flat, flat, threshold)
            left, right = left[left < right], right[left < right]
        else:
            here, there = np.flatnonzero(first), np.flatnonzero(~first)
            if not len(here) or not len(there):
                return pa.table({c: pa.array([], pa.int64()) for c in ("id", "links", "root")})
            left, right = similar_pairs(flat[here], flat[there], threshold)
            left, right = here[left], there[right]
        return pa.table(dict(zip(("id", "links", "root"), linked(ids, copies, left, right), strict=True)))

    sized = classes.withColumn("length", F.size("embedding"))
    compared = tiled(sized, ["label", "length"], block_rows).groupBy("label", "length", "tile_a", "tile_b").applyInArrow(compare, LINKS)
    links = links_and_components(compared)
    found = members.join(links, "id", "left").select(
        F.col("vec_id").alias("v"),
        F.struct("label", "embedding").alias("row"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"),
        F.coalesce("component", "id").alias("component"),
    )
    same = (F.col("vec_id") == F.col("v")) & (F.struct("label", "embedding") == F.col("row"))
    return rows.join(found, same, "left").select(
        "vec_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"),
    )
