"""Language identification by cross-parsing entropy.

For each language a suffix automaton holds every substring of its labelled sample.  A text is parsed
against it: each phrase is the longest match from where the last one ended.  Few phrases mean that
the sample describes the text well.  A phrase costs the bits that name a place in the sample; the
language with the lowest cost per character wins.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelake.llm.common import running, slices, text_array

#: Symbols of an automaton: 0 is any letter not learned, 1 all between words, 63 fills lanes.
SYMBOLS, FILLER = 64, 63
#: Symbols that write the rarer letters, several for each, where the languages have more letters than there are symbols.
DIGITS = 20
#: Texts are parsed in lanes of so many symbols, all lanes of a slice at once.
LANE = 256


def suffix_automaton(symbols: list[int]) -> np.ndarray:
    """Transitions ``[state, symbol]`` of the automaton of all substrings; state 1 starts, 0 is no match."""
    following, link, length, last = [{}, {}], [0, 0], [0, 0], 1
    for s in symbols:
        new = len(length)
        following.append({})
        link.append(1)
        length.append(length[last] + 1)
        at = last
        while at and s not in following[at]:
            following[at][s] = new
            at = link[at]
        if at:
            target = following[at][s]
            if length[at] + 1 == length[target]:
                link[new] = target
            else:
                copy = len(length)
                following.append(dict(following[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at and following[at].get(s) == target:
                    following[at][s] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    table = np.zeros((len(length), SYMBOLS), np.int32)
    for state, edges in enumerate(following):
        for s, target in edges.items():
            table[state, s] = target
    return table


def is_letter(c: str) -> bool:
    """True for letters and for the marks that many scripts write vowels with."""
    return unicodedata.category(c)[0] in "LM"


def symbols_of(texts: pa.Array, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets by text and symbols, with what lies between two words as a single one."""
    lower = pc.utf8_lower(text_array(texts))
    ends = np.concatenate([[0], np.cumsum(pc.utf8_length(lower).to_numpy(zero_copy_only=False))])
    codes = symbol[np.frombuffer("".join(lower.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)]
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 1) | (codes[:-1] != 1)
    ends, codes = np.concatenate([[0], np.cumsum(keep)])[ends], codes[keep]
    if not len(codes) or codes.max() < SYMBOLS:
        return ends, codes
    number = 1 + sum((codes >= SYMBOLS**k).astype(np.int64) for k in range(1, 5))
    starts = running(number)
    place = np.arange(starts[-1]) - np.repeat(starts[:-1], number)
    return starts[ends], np.repeat(codes, number) // SYMBOLS**place % SYMBOLS


def phrases(offsets: np.ndarray, codes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Phrases that each text takes against one language's automaton."""
    sizes = np.diff(offsets)
    lanes = -(-sizes // LANE)
    first = np.cumsum(lanes) - lanes
    at = np.arange(len(codes)) - np.repeat(offsets[:-1], sizes)
    grid = np.full((LANE, int(lanes.sum())), FILLER, np.int32)
    grid[at % LANE, np.repeat(first, sizes) + at // LANE] = codes
    # States are kept times SYMBOLS, so that a transition is one sum and one look-up.
    flat = np.vstack([table, np.zeros((1, SYMBOLS), np.int32)]) * SYMBOLS
    flat[:, FILLER] = flat[-1] = len(table) * SYMBOLS
    again = np.where(flat[1] == 0, SYMBOLS, flat[1])
    flat = flat.ravel()
    state = np.full(grid.shape[1], SYMBOLS, np.int32)
    count = np.ones(grid.shape[1], np.int64)
    for step in grid:
        state = flat[state + step]
        ended = state == 0
        count += ended
        state[ended] = again[step[ended]]
    return np.bincount(np.repeat(np.arange(len(sizes)), lanes), count, len(sizes))


def learn_languages(labelled: DataFrame, texts: int = 96, piece: int = 256) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Symbols by code point, and an automaton for each language of ``labelled(text, lang)``.

    Every letter of the samples has a symbol of its own or, if it is one of the rarer ones of many, a sequence of
    symbols, packed into one number with the first one lowest.
    A language is learned from about ``texts`` of its texts, one piece of ``piece`` characters from
    each, so the model stays small however much labelled text there is.  Rows without text or
    language are ignored.
    """
    rows = labelled.where("text is not null and lang is not null and length(text) > 0").select("lang", "text", F.xxhash64("text").alias("order"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return np.zeros(0x110000, np.int32), {}
    share = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(min(1.0, 2 * texts / n))) for lang, n in counts.items()])
    start = F.pmod(F.xxhash64("order"), F.greatest(F.length("text") - piece, F.lit(1))).cast("int")
    few = rows.where(F.pmod("order", F.lit(1 << 30)) < share * (1 << 30)).select("lang", "order", F.substring("text", start + 1, F.lit(piece)).alias("text"))
    sample = few.toPandas().sort_values(["lang", "order", "text"]).drop_duplicates().groupby("lang").head(texts)
    text = {lang: " ".join(group["text"]).lower() for lang, group in sample.groupby("lang")}
    letters = Counter(c for t in text.values() for c in t if is_letter(c))
    symbol = np.zeros(0x110000, np.int32)
    between = [c for c in range(0x3040) if not is_letter(chr(c))]
    symbol[between] = 1
    order = sorted(letters, key=lambda c: (-letters[c], c))
    single = FILLER - 2 if len(order) <= FILLER - 2 else FILLER - 2 - DIGITS
    length = next(n for n in range(1, 6) if DIGITS**n >= len(order) - single)
    for k, letter in enumerate(order):
        rest = k - single
        symbol[ord(letter)] = k + 2 if rest < 0 else sum((FILLER - DIGITS + rest // DIGITS**n % DIGITS) * SYMBOLS**n for n in range(length))
    return symbol, {lang: suffix_automaton(symbols_of(pa.array([t]), symbol)[1].tolist()) for lang, t in text.items()}


def identify_languages(docs: DataFrame, model: tuple[np.ndarray, dict[str, np.ndarray]]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs(doc_id, text)``; other columns are dropped.

    The whole text is parsed.  A text that is null or has no letter is ``und`` with score 0, and so is
    every text if nothing was learned.  Ties go to the first language by name.  ``score`` is the winner's
    share of the languages' weights, which halve with each eighth of a bit per character of extra cost.
    """
    symbol, tables = model
    names = sorted(tables)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 1 << 20):
            texts = part.column("text")
            known = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False) & bool(names)
            best, score = np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows)
            if names:
                offsets, codes = symbols_of(texts, symbol)
                bits = np.stack([phrases(offsets, codes, tables[n]) * np.log2(len(tables[n])) for n in names])
                bits /= np.maximum(np.diff(offsets), 1)
                weight = np.exp2(-8 * (bits - bits.min(axis=0)))
                best, score = weight.argmax(axis=0), weight.max(axis=0) / weight.sum(axis=0)
            named = np.where(known, np.array([*names, "und"], object)[best], "und")
            yield pa.RecordBatch.from_pandas(pd.DataFrame({"doc_id": part.column("doc_id"), "lang_pred": named, "score": np.where(known, score, 0.0)}), preserve_index=False)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
