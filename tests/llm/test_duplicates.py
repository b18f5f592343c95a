"""Near copies, repeated passages and alike vectors, each against a plain comparison of all rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from lurelake.llm.embedding_dedup import near_duplicate_vectors
from lurelake.llm.graph import connected_components
from lurelake.llm.ngram_join import similar_documents
from lurelake.llm.repeats import remove_repeats, without_repeats

DOCS = "doc_id long, text string"


def components(ids, links):
    """Smallest id that links lead to, by repeated relabelling."""
    label = {i: i for i in ids}
    while True:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
        if not changed:
            return label


def shingles(text):
    words = re.findall(r"[^\x00-/:-@\[-`{-\x7f]+", (text or "").lower())
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_links_what_a_comparison_of_all_pairs_links(spark):
    rng = random.Random(4)
    vocabulary = [f"wort{k}" for k in range(300)]
    texts = [[rng.choice(vocabulary) for _ in range(rng.choice((3, 60, 200)))] for _ in range(25)]
    for k in range(25):  # near copies on both sides of the threshold
        copy = list(texts[k])
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(len(copy))] = "anders"
        texts += [copy, copy] if k % 5 == 0 else [copy]
    rows = [(k, " ".join(t)) for k, t in enumerate(texts)]
    rows += [(900, None), (901, ""), (902, " ... "), (903, "Short, text!"), (904, "short text"), (905, "long " * 50_000), (905, "long " * 50_000)]
    ids, sets = [i for i, _ in rows], {i: shingles(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    label = components(ids, links)
    expected = {i: (label[i], sum(i in pair for pair in links), label[i] == i) for i in ids}
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 as id", "2 as class_id", "3 as x")
    # Tiles of eight rows make groups cross several of them.
    found = similar_documents(docs, block_rows=8).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"], r["kept"]) for r in found} == expected
    assert len(found) == len(set(ids))
    assert similar_documents(spark.createDataFrame([], DOCS)).count() == 0


def plain_removal(rows, span=50):
    first = {}
    for doc_id, data in sorted(rows):
        for k in range(len(data) - span + 1):
            first.setdefault(data[k : k + span], doc_id)
    out = {}
    for doc_id, data in rows:
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - span + 1):
            if first[data[k : k + span]] < doc_id:
                gone[k : k + span] = True
        runs = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if data else 0
        out[doc_id] = (bytes(b for b, g in zip(data, gone[:-1], strict=True) if not g), len(data), int(gone.sum()), runs)
    return out


def test_remove_repeats_equals_a_search_for_every_string(spark):
    rng = random.Random(8)
    passages = ["".join(rng.choice("abcdé ") for _ in range(n)) for n in (49, 50, 51, 120, 400)]
    rows = [(k, "".join(rng.choice([*passages, "x" * rng.randrange(80), str(rng.random())]) for _ in range(rng.randrange(9)))) for k in range(60)]
    rows += [(100, None), (101, ""), (102, "x" * 5000), (103, "ab" * 3000), (104, "ab" * 40)]
    expected = plain_removal([(i, (t or "").encode()) for i, t in rows])
    found = remove_repeats(spark.createDataFrame(rows, DOCS).repartition(5)).collect()
    assert {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in found} == expected


def test_without_repeats_takes_one_python_process_for_a_task(spark, capsys):
    without_repeats(spark.createDataFrame([(1, "made-up text")], "doc_id long, text string")).explain()
    plan = capsys.readouterr().out
    assert "FlatMapCoGroupsInArrow" in plan and "ArrowEvalPython" not in plan


def test_without_repeats_keeps_rows_columns_and_whole_characters(spark):
    shared = "é" * 40  # 80 bytes, met at an odd offset in the second text
    rows = [(1, shared, "a", 1), (2, "start " + shared + " end", None, 2), (None, "no id", "c", 3), (3, None, "d", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, n_bytes int")
    found = without_repeats(docs)
    assert found.columns == docs.columns
    assert {tuple(r) for r in found.collect()} == {rows[0], (2, "start  end", None, 2), rows[2], (3, "", "d", None)}
    assert without_repeats(docs.limit(0)).count() == 0


def test_near_duplicate_vectors_equal_a_comparison_in_double_precision(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((30, 16))
    vectors = np.vstack([base, base + 0.19 * rng.standard_normal(base.shape), base[:5] * 3])
    rows = [(k, [float(x) for x in v], k % 2) for k, v in enumerate(vectors)]
    n = len(rows)
    rows += [(n, None, 0), (n + 1, [0.0] * 16, 0), (n + 2, [float("nan")] * 16, 0), (n + 3, [None] * 16, 1), (n + 4, rows[0][1], None)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    links = [(a, b) for a in range(n) for b in range(a) if near[a, b] and a % 2 == b % 2]
    label = components([r[0] for r in rows], links)
    expected = {i: (sum(i in pair for pair in links), label[i], label[i] == i) for i, _, _ in rows}
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == expected


@pytest.mark.parametrize("edges", [[(k, k + 1) for k in range(40)], [(5, 5), (None, 3), (9, 2), (9, 2), (7, 9)], []])
def test_connected_components(spark, edges):
    real = [(a, b) for a, b in edges if a is not None and a != b]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r["id"]: r["component"] for r in found.collect()} == components({i for e in real for i in e}, real)
