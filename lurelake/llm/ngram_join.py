"""Similarity join of documents on word n-grams, with Bayesian pruning of candidates.

Documents become sets of five-word shingles with MinHash signatures.  Documents that share a band of
their signature are candidates; equal documents are folded into one before.  Candidates are compared
a few hash values at a time: as soon as the posterior probability that a pair reaches the threshold
falls below the tolerance, the pair is dropped.  All others are verified on their whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelake.llm.common import SIGNS, WordHasher, checkpointed, mixed, runs_of, slices, text_array
from lurelake.llm.graph import connected_components
from lurelake.llm.tiles import LINKS, linked, links_and_components, tiled

#: Bands and hash values in each.  A pair at 0.8 shares no band once in 150,000 times.
BANDS, ROWS = 30, 5
#: Hash values that are compared before the posterior is looked at again.
STEP = 15


def shingles_of(texts: pa.Array, n: int, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """Offsets by text and hashes of its runs of ``n`` words, in order and with repeats.

    Words are what stands between white space and ASCII signs, without case.  A text of fewer than ``n`` words is one shingle,
    one without words has none.
    """
    offsets, words = hasher(pc.utf8_lower(text_array(texts)))
    counts = np.diff(offsets)
    # n - 1 fillers after each text keep the runs of one text apart from the next one's.
    padded = np.full(len(words) + (n - 1) * len(counts), np.uint64(1))
    row = np.repeat(np.arange(len(counts)), counts)
    padded[np.arange(len(words)) + row * (n - 1)] = words
    runs = runs_of(np.concatenate([padded, np.full(n - 1, np.uint64(1))]), n)
    sizes = np.where(counts == 0, 0, np.maximum(counts - n + 1, 1))
    ends = np.concatenate([[0], np.cumsum(sizes)])
    starts = offsets[:-1] + np.arange(len(counts)) * (n - 1)
    at = np.arange(ends[-1]) - np.repeat(ends[:-1], sizes) + np.repeat(starts, sizes)
    return ends, mixed(runs[at])


def signatures(ends: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """MinHash values (rows) of each text (columns); every text must have a shingle."""
    rng = np.random.default_rng(5)
    times = rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
    flips = rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
    low = shingles.astype(np.uint32)
    return np.stack([np.minimum.reduceat((low ^ f) * t, ends[:-1]) for t, f in zip(times, flips, strict=True)])


def keys_of(ends: np.ndarray, shingles: np.ndarray) -> list[pa.Array]:
    """128 bits that are equal for texts of equal shingles, in two columns."""
    return [pa.array(np.add.reduceat(mixed(shingles + np.uint64(k)), ends[:-1]).view(np.int64)) for k in (1, 2)]


def fewest_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Matching hash values below which a pair is dropped, under a uniform prior for its similarity."""
    n = compared + 1
    chance = [comb(n, k) * threshold**k * (1 - threshold) ** (n - k) for k in range(n + 1)]
    # P(similarity >= threshold | m of `compared` match) = P(Binomial(compared + 1, threshold) <= m)
    return next(m for m in range(compared + 1) if sum(chance[: m + 1]) >= tolerance)


def surviving_pairs(a: np.ndarray, b: np.ndarray, needed: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of signatures (columns of ``a`` and ``b``) with the matches ``needed`` after every step."""
    matches = (a[:STEP, :, None] == b[:STEP, None, :]).sum(axis=0)
    i, j = np.nonzero(matches >= needed[0])
    matches = matches[i, j]
    for fewest, start in zip(needed[1:], range(STEP, len(a), STEP), strict=True):
        matches = matches + (a[start : start + STEP, i] == b[start : start + STEP, j]).sum(axis=0)
        keep = matches >= fewest
        i, j, matches = i[keep], j[keep], matches[keep]
    return i, j


def similar_documents(docs: DataFrame, threshold: float = 0.8, n: int = 5, tolerance: float = 1e-6, block_rows: int = 512) -> DataFrame:
    """Near-duplicate classes of ``docs(doc_id, text)``: ``doc_id, class_id, n_links, kept``, a row per document.

    Two documents link when their sets of ``n``-word shingles have a Jaccard similarity of ``threshold`` or
    more.  ``class_id`` is the smallest id that links lead to, ``n_links`` the number of other documents
    linked directly, ``kept`` marks the one document of a class with its smallest id.  Null texts and texts
    without words link with nothing.  A repeated id counts once, with one of its
    texts (always the same); further columns are ignored and an empty table gives an empty result.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SIGNS)
        for part in slices(batches, "text"):
            ends, shingles = shingles_of(part.column("text"), n, hasher)
            some = np.diff(ends) > 0
            if some.any():
                ends = np.concatenate([ends[:-1][some], ends[-1:]])
                values = signatures(ends, shingles).astype(np.uint64)
                bands = np.stack([runs_of(values[k : k + ROWS].T.ravel(), ROWS)[::ROWS] for k in range(0, BANDS * ROWS, ROWS)], axis=1)
                lists = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel().view(np.int64))
                yield pa.RecordBatch.from_arrays([part.column("doc_id").filter(pa.array(some)), *keys_of(ends, shingles), lists], names=["doc_id", "x", "y", "bands"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = texts.mapInArrow(sketch, "doc_id long, x long, y long, bands array<long>")
    sketched = checkpointed(sketched.groupBy("doc_id").agg(F.min(F.struct("x", "y", "bands")).alias("s")).select("doc_id", "s.*"))
    classes = sketched.groupBy("x", "y").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.min("bands").alias("bands"))
    classes = checkpointed(classes)
    banded = classes.select("id", F.posexplode("bands").alias("band", "value"))
    hubs = banded.groupBy("band", "value").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last").drop("last")
    candidates = connected_components(banded.join(hubs, ["band", "value"]).where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")))

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SIGNS)
        for part in slices(batches, "text"):
            ends, shingles = shingles_of(part.column("text"), n, hasher)
            some = np.diff(ends) > 0
            ends = np.concatenate([ends[:-1][some], ends[-1:]])
            part = part.filter(pa.array(some))
            if part.num_rows:
                same = [pc.equal(a, part.column(b)) for a, b in zip(keys_of(ends, shingles), "xy", strict=True)]
                values = signatures(ends, shingles)
                sets = [np.unique(shingles[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
                columns = [part.column(c) for c in ("id", "component", "copies")]
                columns += [pa.array([values[:, k].tobytes() for k in range(part.num_rows)], pa.binary()), pa.array(sets, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "component", "copies", "signature", "shingles"]).filter(pc.and_(*same))

    members = candidates.join(classes.drop("bands"), "id")
    wanted = members.join(texts, F.col("id") == F.col("doc_id")).select("id", "x", "y", "component", "copies", "text").distinct()
    sets = checkpointed(wanted.mapInArrow(with_sets, "id long, component long, copies long, signature binary, shingles binary"))

    needed = [fewest_matches(k, threshold, tolerance) for k in range(STEP, BANDS * ROWS + 1, STEP)]

    def compare(table: pa.Table) -> pa.Table:
        ids, copies, block = (table[c].to_numpy() for c in ("id", "copies", "block"))
        values = np.stack([np.frombuffer(x, np.uint32) for x in table["signature"].to_pylist()], axis=1)
        shingles = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        sizes = np.array([len(x) for x in shingles])
        low, high = table["tile_a"][0].as_py(), table["tile_b"][0].as_py()
        here, there = np.flatnonzero(block == low), np.flatnonzero(block == high)
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for start in range(0, len(here), 64):
            rows = here[start : start + 64]
            i, j = surviving_pairs(values[:, rows], values[:, there], needed)
            i, j = rows[i], there[j]
            if low == high:
                i, j = i[i < j], j[i < j]
            for row in np.unique(i):
                others = j[i == row]
                both = np.concatenate([shingles[k] for k in others])
                at = np.minimum(np.searchsorted(shingles[row], both), sizes[row] - 1)
                shared = np.add.reduceat((shingles[row][at] == both).astype(np.int64), np.cumsum(sizes[others]) - sizes[others])
                near = others[shared >= threshold * (sizes[row] + sizes[others] - shared) - 1e-9]
                left.append(np.full(len(near), row))
                right.append(near)
        return pa.table(dict(zip(("id", "links", "root"), linked(ids, copies, np.concatenate(left), np.concatenate(right)), strict=True)))

    compared = tiled(sets, ["component"], block_rows).groupBy("component", "tile_a", "tile_b").applyInArrow(compare, LINKS)
    links = links_and_components(compared)
    grouped = classes.join(links, "id", "left").select(
        "x", "y", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("class_id")
    )
    found = sketched.select("doc_id", "x", "y").join(grouped, ["x", "y"]).drop("x", "y")
    return texts.select("doc_id").distinct().join(found, "doc_id", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        (F.coalesce("class_id", "doc_id") == F.col("doc_id")).alias("kept"),
    )
