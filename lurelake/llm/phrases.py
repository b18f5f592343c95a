"""Mine phrases whose words keep company more often than chance, by sampling first and counting exactly after.

A sample of the texts proposes frequent phrases.  One pass over all texts then counts these and their negative border: the
phrases that were not proposed although everything inside them was.  If some of the border turn out to be frequent, phrases
around them may be frequent too, so a further pass counts all that hold one of them.  Every frequent phrase that was left out
holds a part of the border, which is frequent as well, so nothing remains open then.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lurelake.llm.common import WordHasher, groups_of, packed, slices, text_array, text_bytes, unpacked
from lurelake.session import materialize

#: Bytes that end a piece of text, which no phrase crosses, and those that only part words.
ENDS, GAPS = b".,;:!?\n\x0b\x0c\r", b" \t"
ENDING = np.isin(np.arange(256), list(ENDS))
#: Bytes of text for each bucket of phrases, phrases that a task holds before it adds them up, and bytes it reads at once.
BUCKET_BYTES, HELD, READ = 16_000_000, 4_000_000, 1 << 21
#: Most bits of a set of phrases, as a power of two: 16 MB however large the corpus is.
MOST_BITS = 27


class PhraseSet:
    """A set of phrases with one bit for each range of hashes, so it may also hold others by chance.

    Results don't depend on that: a phrase that it holds by chance is only counted in vain.
    """

    def __init__(self, bits: bytes):
        self.bits = np.frombuffer(bits, np.uint8)
        self.shift = np.uint64(65 - (8 * len(bits)).bit_length())

    def __reduce__(self) -> tuple:
        return from_packed, (zlib.compress(self.bits.tobytes(), 1),)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> self.shift
        return self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 > 0


def from_packed(bits: bytes) -> PhraseSet:
    return PhraseSet(zlib.decompress(bits))


def in_any(hashes: np.ndarray, sets: list[PhraseSet]) -> np.ndarray:
    return np.logical_or.reduce([s.has(hashes) for s in sets]) if sets else np.zeros(len(hashes), bool)


class Runs:
    """Hashes of all runs of up to ``longest`` words in some texts; equal runs of two languages differ.

    ``of[n - 1]`` has the run of n words from every word on, ``whole[n - 1]`` whether one piece of text holds it.
    """

    def __init__(self, part: pa.RecordBatch, hasher: WordHasher, longest: int):
        texts = text_array(part.column("text"))
        self.data, offsets = text_bytes(texts)
        self.starts, self.stops, words = hasher.words(texts)
        text = np.searchsorted(offsets, self.starts, "right") - 1
        langs = part.column("lang").dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        self.lang = langs.indices.to_numpy()[text]
        words = words ^ np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in self.langs], np.uint64)[self.lang]
        piece = np.searchsorted(np.flatnonzero(ENDING[self.data]), self.starts) + text
        self.of, self.whole, runs = [], [], np.zeros(len(words), np.uint64)
        for n in range(longest):
            count = max(0, len(words) - n)
            runs = (runs[:count] ^ words[n:]) * np.uint64(0x9E3779B97F4A7C15)
            runs ^= runs >> np.uint64(32)
            runs *= np.uint64(0xD6E8FEB86659FD93)
            self.of.append(runs)
            self.whole.append(piece[:count] == piece[n:])

    def possible(self, sets: list[PhraseSet], covered: int) -> list[np.ndarray]:
        """For each length, the runs whose parts are all in ``sets``, which know phrases of up to ``covered`` words."""
        found = [self.whole[0]]
        for n in range(1, len(self.of)):
            inside = found[-1]
            if n <= covered:
                inside = inside.copy()
                inside[inside] = in_any(self.of[n - 1][inside], sets)
            found.append(self.whole[n] & inside[:-1] & inside[1:])
        return found


    def around(self, new: PhraseSet, often: PhraseSet, counted: list[np.ndarray]) -> list[np.ndarray]:
        """For each length, the runs of words in ``often`` that hold a phrase of ``new``, without those in ``counted``."""
        words, holds, found = self.whole[0], np.zeros(len(self.whole[0]), bool), []
        for n, runs in enumerate(self.of):
            words, holds = (words[:-1] & words[1:], holds[:-1] | holds[1:]) if n else (often.has(runs), holds)
            found.append(self.whole[n] & words & holds & ~counted[n])
            here = np.flatnonzero(counted[n])
            holds[here] |= new.has(runs[here])
        return found


def frequent(texts: DataFrame, total: int, least: int, lengths: range, choose: Callable[[Runs], list[np.ndarray]], known: list[PhraseSet]) -> tuple[PhraseSet, PhraseSet | None]:
    """The phrases that occur ``least`` times or more in ``texts(lang, text)``, and those of them that are not ``known``, if any.

    ``choose`` says which runs to count, for each length; only those of ``lengths`` words are.  ``total`` is the size of all
    texts in bytes.
    """
    depth = (total // BUCKET_BYTES).bit_length()
    width = max(depth + 3, min(MOST_BITS, (total // 16).bit_length()))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = WordHasher(ENDS + GAPS), [], 0

        def added() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return packed((keys >> np.uint64(64 - depth)) if depth else np.zeros(len(keys), np.int64), {"key": keys, "n": n.astype(np.uint32)})

        for part in slices(batches, "text", READ):
            runs = Runs(part, hasher, lengths[-1])
            chosen = choose(runs)
            for n in lengths:
                held.append(runs.of[n - 1][chosen[n - 1]])
                size += len(held[-1])
            if size > HELD:
                yield added()
                size = 0
        if size:
            yield added()

    def decide(table: pa.Table) -> pa.Table:
        key, n = unpacked(table, "key", "<u8"), unpacked(table, "n", "<u4")
        order = np.argsort(key)
        key, n = key[order], n[order].astype(np.int64)
        firsts, _ = groups_of(key)
        often = key[firsts][np.add.reduceat(n, firsts) >= least]
        new = often[~in_any(often, known)]

        def bits(keys: np.ndarray) -> bytes:
            marked = np.zeros(1 << width - depth, bool)
            marked[(keys >> np.uint64(64 - width)) & np.uint64(len(marked) - 1)] = True
            return np.packbits(marked, bitorder="little").tobytes()

        return pa.table({"bucket": table["bucket"][:1].combine_chunks(), "found": pa.array([bits(often)], pa.binary()), "new": pa.array([bits(new) if len(new) else None], pa.binary())})

    rows = texts.mapInArrow(tally, "bucket int, key binary, n binary").groupBy("bucket").applyInArrow(decide, "bucket int, found binary, new binary").toArrow()

    def joined(column: str) -> PhraseSet:
        parts = dict(zip(rows["bucket"].to_pylist(), rows[column].to_pylist(), strict=True))
        return PhraseSet(b"".join(parts.get(k) or bytes(1 << width - depth - 3) for k in range(1 << depth)))

    return joined("found"), joined("new") if rows["new"].null_count < len(rows) else None


def phrase_counts(docs: DataFrame, least: int = 100, longest: int = 5, share: int = 8) -> DataFrame:
    """``lang, phrase, size, a`` for every phrase of up to ``longest`` words that occurs ``least`` times in its language.

    ``docs`` has ``text, lang``; null texts are empty, a null language is ``und``.  A-Z count as a-z, words are joined by one
    space, and ``a`` counts all occurrences, overlapping ones too.  A row of ``size`` 0 has a language's number of words.
    The sample, which only proposes phrases, is one of ``share`` texts.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    total = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    sample = texts.where(F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(share)) == 0)
    few = max(2, least // share // 4)
    short, _ = frequent(sample, total // share, few, range(1, 3), lambda runs: runs.whole, [])
    long, _ = frequent(sample, total // share, few, range(3, longest + 1), lambda runs: runs.possible([short], 2), [])
    proposed, every = [short, long], range(1, longest + 1)
    often, new = frequent(texts, total, least, every, lambda runs: runs.possible(proposed, longest), proposed)
    found = [often]
    if new:
        found.append(frequent(texts, total, least, every, lambda runs: runs.around(new, often, runs.possible(proposed, longest)), [])[0])

    fields, buckets = ["lang", "phrase", "size", "a"], 1 + total // BUCKET_BYTES

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, phrases, counts = WordHasher(ENDS + GAPS), {}, Counter()

        def spelled() -> pa.RecordBatch:
            """One row for each bucket of phrases."""
            keys = np.array([crc32(k.encode()) if isinstance(k, str) else k >> 32 for k in phrases], np.int64) % buckets
            order = np.argsort(keys, kind="stable")
            langs, words, sizes = zip(*phrases.values(), strict=True)
            columns = [pa.array(langs, pa.string()), pa.array([b" ".join(w).lower() for w in words], pa.binary()).cast(pa.string()), pa.array(sizes, pa.int32()), pa.array([counts[k] for k in phrases], pa.int64())]
            firsts, _ = groups_of(keys[order])
            bounds = pa.array(np.append(firsts, len(keys)), pa.int32())
            phrases.clear()
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys[order][firsts], pa.int32()), *(pa.ListArray.from_arrays(bounds, c.take(pa.array(order))) for c in columns)], names=["bucket", *fields])

        for part in slices(batches, "text", READ):
            runs = Runs(part, hasher, longest)
            data, starts, stops = runs.data.tobytes(), runs.starts.tolist(), runs.stops.tolist()
            for lang, n in zip(runs.langs, np.bincount(runs.lang, minlength=len(runs.langs)).tolist(), strict=True):
                phrases[lang] = lang, (), 0
                counts[lang] += n
            for n, possible in enumerate(runs.possible(found, longest)):
                at = np.flatnonzero(possible)
                at = at[in_any(runs.of[n][at], found)]
                keys, first, times = np.unique(runs.of[n][at], return_index=True, return_counts=True)
                for key, k, t in zip(keys.tolist(), at[first].tolist(), times.tolist(), strict=True):
                    if key not in phrases:
                        phrases[key] = runs.langs[runs.lang[k]], [data[starts[i] : stops[i]] for i in range(k, k + n + 1)], n + 1
                    counts[key] += t
            if len(phrases) > HELD // 8:
                yield spelled()
        if phrases:
            yield spelled()

    def add(table: pa.Table) -> pa.Table:
        rows = pa.table({c: pc.list_flatten(table[c]) for c in fields}).group_by(fields[:3]).aggregate([("a", "sum")]).rename_columns(fields)
        return rows.filter(pc.or_(pc.greater_equal(rows["a"], least), pc.equal(rows["size"], 0)))

    rows = texts.mapInArrow(spell, "bucket int, lang array<string>, phrase array<string>, size array<int>, a array<long>")
    return rows.groupBy("bucket").applyInArrow(add, "lang string, phrase string, size int, a long")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, within: int = 100) -> DataFrame:
    """The ``top`` phrases of each language in ``docs(text, lang)`` by how much more often their parts meet than by chance.

    A phrase of 2 to ``longest`` words, ``least`` times in its language or more, is cut where its parts, found ``l`` and ``r``
    times, explain it best: ``score`` is the lowest ``floor(1000 * a * n / (l * r))`` over all cuts, with its ``a`` occurrences and
    the ``n`` words of the language.  A phrase is left out if ``within`` percent of its occurrences lie in one longer phrase.
    Returns ``lang, rank, phrase, a, l, r, n, score``; ties go to more occurrences, then to the first by bytes.  Texts and
    languages may be null, as in :func:`phrase_counts`.  Without texts the result is empty.
    """
    counts = materialize(phrase_counts(docs, least, longest), "phrases")
    known = counts.where("size > 0").select("lang", "phrase", "size", "a")
    words = counts.where("size = 0").select("lang", F.col("a").alias("n"))
    several = known.where("size > 1").withColumn("words", F.split("phrase", " "))

    part = F.expr("explode(flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), i -> array_join(slice(words, i, m), ' ')))))")
    longer = several.where("size > 2").select("lang", part.alias("phrase"), F.col("a").alias("whole")).groupBy("lang", "phrase").agg(F.max("whole").alias("whole"))
    free = several.join(longer, ["lang", "phrase"], "left").where(F.col("whole").isNull() | (100 * F.col("whole") < within * F.col("a")))

    cut = free.select("lang", "phrase", "a", "words", F.expr("explode(sequence(1, size - 1))").alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("first"), F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("rest"))
    side = lambda name, count: known.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    cut = cut.join(side("first", "l"), ["lang", "first"]).join(side("rest", "r"), ["lang", "rest"]).join(words, "lang")
    # Whole numbers of up to 38 digits, as these products pass 64 bits.
    exact = lambda c: f"cast({c} as decimal(20, 0))"
    score = F.expr(f"cast(({exact('1000 * a')} * {exact('n')}) div ({exact('l')} * {exact('r')}) as long)").alias("score")
    scored = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score, "k", "l", "r")).alias("best")).select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")

    # Each of many parts of a language gives its best first, so that no task sorts a whole language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
