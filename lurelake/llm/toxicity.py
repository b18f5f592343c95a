"""Toxicity by a weighted lexicon that sees through disguised spelling.

Texts are folded first: accents, look-alike letters of other scripts, digits and signs that stand for
letters, and invisible characters.  Letters that look like no Latin one stay as they are.  An Aho-Corasick automaton then finds all lexicon entries in one
pass.  Entries are word beginnings, so they also match inflected forms; exception phrases cancel a
match.  The summed weight is normalised by the length of the text.  Entries, exceptions, weights and
the scale of the score are learned from labelled texts.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelake.llm.common import slices

#: Letters of other scripts, digits and signs, and the Latin letter that each is read as.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ո": "n",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɡ": "g", "ß": "b",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "i", "l": "i",
}
#: Lengths of the word beginnings that can become entries.
LENGTHS = range(2, 11)
#: The shortest of them; a script without spaces, or with a syllable to a letter, says more in two.
SHORTEST = 4
#: Runs of letters of such scripts.  Any of their letters can begin a word, which is read for so many letters.
DENSE = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uac00-\ud7a3\uf900-\ufaff\U00020000-\U000323af]+")
DENSE_LETTERS = 4


class Lexicon(NamedTuple):
    """Weights by entry, exception phrases of two words, and the coefficients of the score."""

    weights: dict[str, float]
    exceptions: frozenset[str]
    scale: tuple[float, ...]


@cache
def folding() -> np.ndarray:
    """By code point, the letter it is read as, ASCII if it looks like one, a space between words, or 0 if it is invisible."""
    table = np.full(0x110000, ord(" "), np.uint32)
    for first, last in ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xAC00, 0xD7A3), (0x20000, 0x323AF)):
        table[first : last + 1] = np.arange(first, last + 1)
    accented = {*range(0x250), *range(0x370, 0x590), *range(0x1E00, 0x2000), *range(0xFF00, 0xFFF0), *range(0x1D400, 0x1D800)}
    for code in (*range(0x3400), *range(0xA000, 0xAC00), *range(0xF900, 0x1F000)):
        plain = unicodedata.normalize("NFKD" if code in accented else "NFKC", chr(code)).lower()[:1]
        plain = LOOKALIKES.get(plain, plain)
        kind = unicodedata.category(chr(code))
        if plain.isascii() and plain.isalnum() and code in accented or kind[0] in "LM" and not plain.isspace():
            table[code] = ord(plain)
        # Hebrew and Arabic vowel points, which most texts leave out, and the stroke that stretches words.
        if 0x590 <= code < 0x700 and kind == "Mn" or code == 0x640:
            table[code] = 0
    for code, letter in LOOKALIKES.items():
        table[ord(code)] = ord(letter)
    table[0x300:0x370] = 0
    table[[0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF]] = 0
    return table


def folded(text: str | None, table: np.ndarray) -> str:
    """The text as plain letters and single characters between words, with a space at both ends."""
    codes = table[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)]
    codes = codes[codes > 0]
    if not len(codes) or codes.max() < 0x80:
        return f" {codes.astype(np.uint8).tobytes().decode('ascii')} "
    plain = codes.tobytes().decode("utf-32-le")
    return f" {DENSE.sub(lambda run: ' ' + ' '.join(run[0][k : k + DENSE_LETTERS] for k in range(len(run[0]))) + ' ', plain)} "


def automaton(entries: dict[str, float]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for entry, weight in entries.items():
        found.add_word(f" {entry}", (len(entry), weight))
    found.make_automaton()
    return found


def matches(text: str, finder: ahocorasick.Automaton) -> dict[int, tuple[str, float]]:
    """By start of a word, the word with the one before it, and the weight of its heaviest entry."""
    found: dict[int, tuple[str, float]] = {}
    if len(finder):
        for end, (length, weight) in finder.iter(text):
            start = end - length + 1
            if start not in found or weight > found[start][1]:
                before = text[:start].rstrip()[-40:].rpartition(" ")[2] if start > 1 else ""
                found[start] = (f"{before} {text[start : text.index(' ', start)]}", weight)
    return found


def features(text: str, finder: ahocorasick.Automaton, exceptions: frozenset[str]) -> tuple[float, float]:
    """Summed weight of all matches but the exceptions, and the same for each hundred words."""
    total = sum(weight for phrase, weight in matches(text, finder).values() if phrase not in exceptions)
    return (float(np.log1p(total)), float(np.log1p(100 * total / max(1, text.count(" "))))) if total else (0.0, 0.0)


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = 4000) -> DataFrame:
    """``text, toxic`` of about ``most`` documents of either label, chosen by a hash of their id.

    ``docs`` has ``doc_id, text``, ``labels`` has ``doc_id, toxic``.  Only the chosen ids are sent to the documents, whose
    texts stay where they are.  Labels other than 1 and 0 are ignored; an id with both counts as toxic.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    shares = {r["toxic"]: min(1.0, most / r["count"]) for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, shares.get(1, 1.0)).otherwise(shares.get(0, 1.0))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    return docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def learn_lexicon(labelled: DataFrame, least: int = 5, entries: int = 5000) -> Lexicon:
    """A lexicon from ``labelled(text, toxic)``, toxic being 1 or 0.

    All rows are used, so they should be a bounded sample such as :func:`labelled_texts` gives.  An entry occurs in one of a hundred toxic texts, ``least`` or more, after as many different words
    (copies of one text don't make an entry), and at least twenty times as often as in the others.  Rows without text or label
    are ignored.  Without labelled texts of both kinds the lexicon is empty and every score is 0.
    """
    sample = labelled.where("text is not null and toxic in (0, 1)").select(F.col("toxic").cast("int").alias("toxic"), "text").persist()
    used = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(used) < 2:
        sample.unpersist()
        return Lexicon({}, frozenset(), (-50.0, 0.0, 0.0))

    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = folding()
        for part in slices(batches, "text"):
            seen: Counter = Counter()
            for toxic, text in zip(part.column("toxic").to_pylist(), part.column("text").to_pylist(), strict=True):
                seen.update({(w[:n], toxic) for w in set(folded(text, table).split()) for n in LENGTHS if len(w) >= n and (n >= SHORTEST or DENSE.match(w))})
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in seen]), pa.array([k[1] for k in seen], pa.int32()), pa.array(list(seen.values()), pa.int64())], names=["entry", "toxic", "n"])

    bad, good = used[1] + 1, used[0] + 1
    least = max(least, bad // 100)
    tally = sample.mapInArrow(beginnings, "entry string, toxic int, n long").groupBy("entry").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"), F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good")
    )
    weight = F.log((F.col("bad") + 0.5) / bad) - F.log((F.col("good") + 0.5) / good)
    likely = tally.where(F.col("bad") >= least).select("entry", weight.alias("weight"), "bad").where("weight >= 3").orderBy(F.desc("bad"), "entry").limit(4 * entries)
    counted = {r["entry"]: (r["weight"], r["bad"]) for r in likely.collect()}
    # A beginning that owes its weight to one longer entry would only add that entry's clean relatives.
    owing = {e[:n] for e, (w, n_bad) in counted.items() for n in LENGTHS if n < len(e) and e[:n] in counted and w >= counted[e[:n]][0] + 1 and n_bad >= 0.8 * counted[e[:n]][1]}
    weights = {entry: weight for entry, (weight, _) in counted.items() if entry not in owing}

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, finder = folding(), automaton({entry: len(entry) for entry in weights})
        for part in slices(batches, "text"):
            seen = set()
            for toxic, text in zip(part.column("toxic").to_pylist(), part.column("text").to_pylist(), strict=True):
                for phrase, _ in matches(folded(text, table), finder).values():
                    seen.add((phrase, toxic, hash(text)))
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in seen], pa.string()), pa.array([k[1] for k in seen], pa.int32())], names=["phrase", "toxic"])

    phrases = sample.mapInArrow(contexts, "phrase string, toxic int").groupBy("phrase").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    exceptions, before = set(), {}
    for r in phrases.toLocalIterator():
        previous, _, word = r["phrase"].rpartition(" ")
        if r["good"] >= least and not r["bad"]:
            exceptions.add(r["phrase"])
        elif r["bad"]:
            for n in LENGTHS:
                if word[:n] in weights and len(word) >= n:
                    before.setdefault(word[:n], set()).add(previous)
    chosen: dict[str, float] = {}
    for entry in sorted((e for e in weights if len(before.get(e, ())) >= least), key=lambda e: (len(e), e))[:entries]:
        if not any(chosen.get(entry[:n], -1) >= weights[entry] - 1 for n in LENGTHS if n < len(entry)):
            chosen[entry] = weights[entry]
    points = [(r["toxic"], r["a"], r["b"]) for r in sample.mapInArrow(measuring(chosen, frozenset(exceptions), ["toxic"]), "toxic int, a double, b double").collect()]
    sample.unpersist()
    return Lexicon(chosen, frozenset(exceptions), fitted(np.array(points, float)))


def fitted(points: np.ndarray) -> tuple[float, ...]:
    """Logistic regression of the label in the first column on the others, both labels weighing the same."""
    y, x = points[:, 0], np.column_stack([np.ones(len(points)), points[:, 1:]])
    weight = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    b = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -50, 50)))
        slope = x.T @ (weight * (p - y)) + 1e-3 * b
        b -= np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + 1e-3 * np.eye(len(b)), slope)
    return tuple(map(float, b))


def measuring(weights: dict[str, float], exceptions: frozenset[str], keep: list[str]):
    """A batch function that replaces ``text`` by its two features and keeps the columns ``keep``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, finder = folding(), automaton(weights)
        for part in slices(batches, "text"):
            found = [features(folded(t, table), finder, exceptions) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), pa.array([x[0] for x in found], pa.float64()), pa.array([x[1] for x in found], pa.float64())], names=[*keep, "a", "b"])

    return measure


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id, score`` for each row of ``docs(doc_id, text)``, from 0 to 1; 0.5 or more is toxic.

    The whole text is searched.  A null or empty text scores as one without any match.
    """
    base, a, b = lexicon.scale
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    measured = rows.mapInArrow(measuring(lexicon.weights, lexicon.exceptions, ["doc_id"]), "doc_id long, a double, b double")
    return measured.select("doc_id", (1 / (1 + F.exp(-(base + a * F.col("a") + b * F.col("b"))))).alias("score"))


def without_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The rows of ``docs`` whose text scores below 0.5, with all their columns."""
    base, a, b = lexicon.scale

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, finder = folding(), automaton(lexicon.weights)
        for part in slices(batches, "text"):
            found = [features(folded(t, table), finder, lexicon.exceptions) for t in part.column("text").to_pylist()]
            yield part.filter(pa.array([base + a * x + b * y < 0 for x, y in found], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)
