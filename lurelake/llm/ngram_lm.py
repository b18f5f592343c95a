"""Interpolated modified Kneser-Ney language model, counted in Spark and read from mapped files.

Counting tasks turn texts into word hashes and send locally summed word pairs, as packed arrays, to
buckets that each hold a small share of all pairs.  A bucket stores its pairs as a sorted hash array
in the folder that the cluster shares.  What a word needs as a context and as a continuation is
summed in a second, smaller exchange and stored the same way.  Scoring tasks map these files into
memory, so they only touch the pages that their texts need, whatever the size of the model.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelake.llm.common import SPACE, WordHasher, checkpoint_uri, mixed, packed, slices, unpacked

#: Stands for the end of a text, and for the context of its first word.
END = np.uint64(0x454E44)
#: A bucket of pairs is meant for so many characters of text; tasks merge pairs of so many words at once.
BUCKET_CHARS, MERGED_WORDS = 8_000_000, 4_000_000
#: Text bytes whose words are looked up together.
SCORED_BYTES = 4 << 20
WORD = np.dtype([("count", "<u8"), ("once", "<u4"), ("twice", "<u4"), ("more", "<u4"), ("contexts", "<u4")])


@dataclass
class Model:
    """Where the arrays lie, and the few numbers that hold for all of them."""

    folder: str
    buckets: int
    tokens: int
    words: int
    pairs: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    #: Probability that a word of no learned context leaves to a uniform choice.
    spare: float
    files: list[str] = field(default_factory=list)

    def remove(self) -> None:
        """Delete the files that training wrote."""
        system, _ = fs.FileSystem.from_uri(self.folder)
        for name in self.files:
            system.delete_file(name)


def tokens_of(texts: pa.Array, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and hashes of each text's words, A-Z as a-z, followed by the end mark."""
    offsets, hashes = hasher(texts)
    ends = offsets + np.arange(len(offsets))
    out = np.full(ends[-1], END)
    out[np.arange(len(hashes)) + np.repeat(np.arange(len(texts)), np.diff(offsets))] = hashes
    return ends, out


def contexts_of(ends: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The token before each token; the end mark before a text's first."""
    before = np.roll(tokens, 1)
    before[ends[:-1]] = END
    return before


def pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mixed(context * np.uint64(3) + mixed(word))


def pair_buckets(context: np.ndarray, word: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of a pair: pairs of one context lie in up to sixteen, so that no word fills a bucket."""
    return ((mixed(context) >> np.uint64(8)) + (mixed(word) & np.uint64(15))) % np.uint64(buckets)


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the position of one row of each, and the sums of ``values`` (rows of numbers)."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[starts], order[starts], np.add.reduceat(values[order], starts, axis=0) if len(keys) else values


def store(folder: str, name: str, array: np.ndarray) -> str:
    """Write an array under a new name, and give it its own name once it is whole."""
    system, path = fs.FileSystem.from_uri(folder)
    with system.open_output_stream(part := f"{path}/{name}-{uuid.uuid4().hex}") as out:
        out.write(np.ascontiguousarray(array).tobytes())
    system.move(part, f"{path}/{name}")
    return f"{path}/{name}"


def load(folder: str, name: str, kind: np.dtype | str) -> np.ndarray:
    """Map a stored array into memory; from a store that isn't mounted it is fetched first."""
    system, path = fs.FileSystem.from_uri(folder)
    path = f"{path}/{name}"
    size = system.get_file_info(path).size
    if not size:
        return np.zeros(0, kind)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with tempfile.NamedTemporaryFile() as copy:
        fs.copy_files(path, copy.name, source_filesystem=system, destination_filesystem=fs.LocalFileSystem())
        return np.memmap(copy.name, kind, "r")


def discounts(n: list[int]) -> tuple[float, float, float]:
    """What to take off counts of one, two and more, given how many counts are 1, 2, 3 and 4."""
    share = n[0] / max(1, n[0] + 2 * n[1])
    return tuple(min(k, max(0.0, k - (k + 1) * share * n[k] / n[k - 1])) if n[k - 1] else k / 2 for k in (1, 2, 3))


def train(texts: DataFrame) -> Model:
    """Learn from ``texts(text)``: every word of every text, whatever their number.

    Words are what stands between ASCII white space, with A-Z as a-z; each text ends with an end mark that
    counts as a word.  Null texts are empty.  Without rows, every word is unknown.
    """
    spark = texts.sparkSession
    chars = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    buckets = 1 + chars // BUCKET_CHARS
    folder = f"{checkpoint_uri(spark)}/model-{uuid.uuid4().hex}"
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        hasher = WordHasher(SPACE)

        def merged() -> pa.RecordBatch:
            context, word = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            _, at, n = summed(pair_keys(context, word), np.ones(len(word), np.uint32))
            at, n = at[order := np.argsort(context[at])], n[order]  # equal contexts together take less room
            return packed(pair_buckets(context[at], word[at], buckets), {"context": context[at], "word": word[at], "n": n.astype(np.uint32)})

        for part in slices(batches, "text"):
            ends, tokens = tokens_of(part.column("text"), hasher)
            held.append((contexts_of(ends, tokens), tokens))
            if sum(len(x) for x, _ in held) > MERGED_WORDS:
                yield merged()
        if held:
            yield merged()

    def store_pairs(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        context, word = unpacked(table, "context", "<u8"), unpacked(table, "word", "<u8")
        keys, at, n = summed(pair_keys(context, word), unpacked(table, "n", "<u4").astype(np.uint64))
        files = [store(folder, f"pairs-{bucket}", keys), store(folder, f"counts-{bucket}", np.minimum(n, 2**32 - 1).astype("<u4"))]
        as_context, as_word = np.zeros((2, len(keys), 5), np.uint64)
        for k, some in enumerate((n == 1, n == 2, n > 2)):
            as_context[:, 1 + k] = some
        as_word[:, 0], as_word[:, 4] = n, 1
        words, _, sums = summed(np.concatenate([context[at], word[at]]), np.concatenate([as_context, as_word]))
        values = np.zeros(len(words), WORD)
        for k, name in enumerate(WORD.names):
            values[name] = sums[:, k]
        out = packed(words % np.uint64(buckets), {"word": words, "values": values})
        tally = np.bincount(np.minimum(n, 5).astype(np.int64), minlength=6)[1:5]
        tallies = pa.array([tally.tolist()] + [[0] * 4] * (out.num_rows - 1), pa.list_(pa.int64()))
        named = pa.array([files] + [[]] * (out.num_rows - 1), pa.list_(pa.string()))
        return pa.Table.from_batches([out.append_column("tally", tallies).append_column("files", named)])

    def store_words(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        values = unpacked(table, "values", WORD)
        words, _, sums = summed(unpacked(table, "word", "<u8"), np.stack([values[n].astype(np.uint64) for n in WORD.names], axis=1))
        values = np.zeros(len(words), WORD)
        for k, name in enumerate(WORD.names):
            values[name] = sums[:, k]
        files = [store(folder, f"words-{bucket}", words), store(folder, f"values-{bucket}", values)]
        tally = np.sum(table["tally"].to_pylist(), axis=0)
        contexts = np.bincount(np.minimum(sums[:, 4], 5).astype(np.int64), minlength=6)
        row = [int(sums[:, 0].sum()), len(words), int(sums[:, 4].sum()), *map(int, tally), *map(int, contexts[1:])]
        return pa.table({"totals": pa.array([row], pa.list_(pa.int64())), "files": [files + [f for x in table["files"].to_pylist() for f in x]]})

    pairs = texts.select("text").mapInArrow(count, "bucket int, context binary, word binary, n binary")
    stored = pairs.groupBy("bucket").applyInArrow(store_pairs, "bucket int, word binary, values binary, tally array<long>, files array<string>")
    totals = stored.groupBy("bucket").applyInArrow(store_words, "totals array<long>, files array<string>").collect()
    tokens, words, kinds, *n = np.sum([r["totals"] for r in totals], axis=0).tolist() if totals else [0] * 12
    by_word = discounts(n[4:8])
    seen = (n[4], n[5], kinds and words - n[4] - n[5])
    spare = sum(d * m for d, m in zip(by_word, seen, strict=True)) / kinds if kinds else 1.0
    return Model(folder, buckets, tokens, words, kinds, discounts(n[:4]), by_word, spare, [f for r in totals for f in r["files"]])


def look_up(wanted: np.ndarray, bucket: np.ndarray, arrays) -> np.ndarray:
    """Values of the wanted keys, zero where a key isn't stored; ``arrays`` gives keys and values of a bucket."""
    order = np.lexsort((wanted, bucket))
    names, starts = np.unique(bucket[order], return_index=True)
    out = None
    for name, a, b in zip(names.tolist(), starts, [*starts[1:], len(order)], strict=True):
        keys, values = arrays(name)
        if out is None:
            out = np.zeros(len(wanted), values.dtype)
        if len(keys):
            rows = order[a:b]
            at = np.minimum(np.searchsorted(keys, wanted[rows]), len(keys) - 1)
            hit = keys[at] == wanted[rows]
            out[rows[hit]] = values[at[hit]]
    return out


def taken_off(n: np.ndarray, by: tuple[float, float, float]) -> np.ndarray:
    """Counts less their discount."""
    return n - np.array([0.0, *by])[np.minimum(n, 3).astype(np.int64)]


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for each row of ``docs(doc_id, text)``.

    ``score`` is the model's log10 probability of the whole text with its end mark, ``base_score`` that of
    single words with 0.1 added to every count.  ``n_known`` counts words that training saw.  The perplexity is
    ``10 ** (-score / n_tokens)``.  A null text is empty and has its end mark alone.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SPACE)
        opened: dict[tuple[str, int], tuple[np.ndarray, np.ndarray]] = {}

        def arrays(keys: str, values: str, kind):
            def get(bucket: int):
                if (keys, bucket) not in opened:
                    opened[keys, bucket] = load(model.folder, f"{keys}-{bucket}", "<u8"), load(model.folder, f"{values}-{bucket}", kind)
                return opened[keys, bucket]

            return get

        for part in slices(batches, "text", SCORED_BYTES):
            ends, tokens = tokens_of(part.column("text"), hasher)
            before = contexts_of(ends, tokens)
            if model.words:
                words, at = np.unique(tokens, return_inverse=True)
                known = look_up(words, words % np.uint64(model.buckets), arrays("words", "values", WORD))
                # The context of a token is the token before it, or the end mark, which every text has.
                place = np.roll(at, 1)
                place[ends[:-1]] = at[ends[1:] - 1]
                pairs, first, again = np.unique(pair_keys(before, tokens), return_index=True, return_inverse=True)
                n = look_up(pairs, pair_buckets(before[first], tokens[first], model.buckets), arrays("pairs", "counts", "<u4"))[again]
            else:
                known, at, place, n = np.zeros(1, WORD), np.zeros(len(tokens), np.int64), np.zeros(len(tokens), np.int64), np.zeros(len(tokens))
            single = taken_off(known["contexts"], model.word_discounts) / max(1, model.pairs) + model.spare / (model.words + 1)
            count = known["count"].astype(float)
            left = sum(d * known[k] for d, k in zip(model.pair_discounts, ("once", "twice", "more"), strict=True))
            left = np.where(count > 0, left / np.maximum(count, 1), 1.0)
            chance = taken_off(n, model.pair_discounts) / np.maximum(count, 1)[place] + left[place] * single[at]
            base = np.log10((count + 0.1) / (model.tokens + 0.1 * (model.words + 1)))
            starts = ends[:-1]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(np.diff(ends)),
                    pa.array(np.add.reduceat((count > 0)[at].astype(np.int64), starts)),
                    pa.array(np.add.reduceat(base[at], starts)),
                    pa.array(np.add.reduceat(np.log10(chance), starts)),
                ],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(measure, "doc_id long, n_tokens long, n_known long, base_score double, score double")
