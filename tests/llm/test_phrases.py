"""Phrase mining against a count of all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from lurelake.llm import phrases
from lurelake.llm.phrases import collocations, phrase_counts


def counted(docs, longest=5):
    found, words = Counter(), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            tokens = [w for w in re.split("[ \t]+", piece) if w]
            words[lang] += len(tokens)
            found.update((lang, tuple(tokens[i : i + n])) for n in range(1, longest + 1) for i in range(len(tokens) - n + 1))
    return found, words


def best(docs, least, top):
    counts, words = counted(docs)
    often = {k: a for k, a in counts.items() if a >= least}
    out = []
    for lang in words:
        rows = []
        for (other, phrase), a in often.items():
            if other != lang or len(phrase) < 2:
                continue
            inside = any(b >= a and len(p) > len(phrase) and any(p[i : i + len(phrase)] == phrase for i in range(len(p))) for (o, p), b in often.items() if o == lang)
            if not inside:
                cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
                score, _, l, r = min((1000 * a * words[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
                rows.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, k, p.decode(), -a, l, r, words[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["The", "of", "é", "Über", "x\x00y", "don't", "a-b"] + [f"w{k}" for k in range(12)]
    lines = [" ".join(rng.choices(words, k=rng.randrange(1, 12))) for _ in range(40)]
    docs = []
    for _ in range(500):
        text = "".join(rng.choice(lines) + rng.choice((". ", ", ", "\n", "  ", "\t ", "\r\n", "!?")) for _ in range(rng.randrange(8)))
        docs.append((text, rng.choice(("en", "en", "en", "de", None, ""))))
    # A phrase that only one text holds, often: most samples miss it and all that is longer.
    return docs + [("rare words that stay together. " * 150, "en"), (None, "en"), ("", "fr"), (None, None)]


def test_counts_are_exact_whatever_the_sample_proposes(spark, texts):
    docs = spark.createDataFrame(texts, "text string, lang string").repartition(3)
    counts, words = counted(texts)
    expected = {(lang, " ".join(p), len(p), a) for (lang, p), a in counts.items() if a >= 20}
    for share in (2, 1000):
        found = {tuple(r) for r in phrase_counts(docs, 20, share=share).collect()}
        assert {r for r in found if r[2]} == expected
        assert {r[0]: r[3] for r in found if not r[2]} == {lang: words[lang] for lang in ("en", "de", "und", "", "fr")}


def test_collocations_equal_a_plain_version(spark, texts):
    docs = spark.createDataFrame([(t, g, "x") for t, g in texts], "text string, lang string, phrase string")
    assert sorted(map(tuple, collocations(docs, 20, top=60).collect())) == sorted(best(texts, 20, 60))
    assert collocations(docs.limit(0)).count() == 0


def test_small_buckets_and_sets_change_nothing(spark, texts, monkeypatch):
    monkeypatch.setattr(phrases, "BUCKET_BYTES", 4000)
    monkeypatch.setattr(phrases, "MOST_BITS", 9)
    monkeypatch.setattr(phrases, "HELD", 500)
    docs = spark.createDataFrame(texts, "text string, lang string")
    counts, _ = counted(texts)
    assert {tuple(r) for r in phrase_counts(docs, 20).where("size > 0").collect()} == {(lang, " ".join(p), len(p), a) for (lang, p), a in counts.items() if a >= 20}
