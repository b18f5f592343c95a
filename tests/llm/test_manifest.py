"""The dataset manifest against a tree built in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256
from zlib import crc32

import pytest

from lurelake.llm.queries import dataset_manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root of some nodes, and for each of them its siblings to the left and right on every level."""
    paths, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, where, strict=True):
            run = at - at % 8
            path.append((nodes[run:at], nodes[at + 1 : run + 8]))
        where = [at // 8 for at in where]
        nodes = [digest(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], paths


def expected(docs) -> set:
    if not docs:
        return set()
    groups: dict = {}
    for row in sorted(docs, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([leaf(r) for r in groups[g]]) for g in names}
    root, above = climb([trees[g][0] for g in names])
    out = set()
    for g, upper in zip(names, above, strict=True):
        for row, lower in zip(groups[g], trees[g][1], strict=True):
            now = list(row)
            if row[0] is not None and crc32(str(row[0]).encode()) % 3 == 0 and row[4] is not None:
                now[4] = "".join(c.lower() if c.isascii() else c for c in row[4])
            folded, siblings = leaf(now), []
            for left, right in lower + upper:
                siblings += left + right
                folded = digest(*left, folded, *right)
            out.add((row[0], leaf(row), trees[g][0], root, digest(*siblings), folded, folded == root))
    return out


@pytest.mark.parametrize("size", [0, 1, 9, 700])
def test_every_proof_equals_a_tree_in_plain_python(spark, scratch, size):
    rng = random.Random(size)
    langs = [None, "", "en", "en", "en", "en", "é", "z"] + [f"l{k}" for k in range(5)]
    docs = [(k * 7 % 1000, rng.choice((None, "a", "src")), rng.choice(langs), rng.choice((None, 5)), rng.choice((None, "", "Ab É", "low", "Word " * 500))) for k in range(size)]
    docs += [(5000, "only", "alone", 1, "ONE")] * (size > 9) + [(None, None, "en", None, "No id")] * 2 * (size > 9)
    frame = spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars long, text string")
    frame.write.parquet(f"{scratch}/documents.parquet")
    found = dataset_manifest(spark, scratch).collect()
    assert len(found) == len(docs)
    assert {tuple(r) for r in found} == expected(docs)
