"""Find licence texts in documents: winnowed fingerprints pick candidates, banded alignment confirms them.

Every template is cut into runs of three words; of each three neighbouring runs the one with the smallest hash is a
fingerprint.  An inverted index leads from fingerprints to templates and places.  Documents are
winnowed the same way, so any five words in common share a fingerprint.  Where a document hits a template, the two
are aligned word by word in a band around the hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelake.llm.common import SIGNS, WordHasher, mixed, runs_of, slices, text_array
from lurelake.llm.license_templates import license_templates

#: Words in a run, and neighbouring runs of which one is a fingerprint.
RUN, WINDOW = 3, 3
#: A word as the hasher sees it.
WORD = re.compile(f"[^{re.escape(SIGNS.decode('ascii'))}]+")
FIELDS = "doc_id long, license string, coverage double, start long, stop long"


def winnowed(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the fingerprints of a sequence of word hashes."""
    runs = mixed(runs_of(hashes, RUN))
    if len(runs) <= WINDOW:
        at = np.array([int(runs.argmin())]) if len(runs) else np.zeros(0, np.int64)
    else:
        near = np.lib.stride_tricks.sliding_window_view(runs, WINDOW)
        at = np.unique(near.argmin(axis=1) + np.arange(len(near)))
    return at, runs[at]


def aligned(template: np.ndarray, words: np.ndarray, low: int, high: int) -> tuple[int, int, int]:
    """Words of ``template`` found in order in ``words``, and where in ``words`` they start and stop.

    Word ``k`` of the template only meets the words from ``k + low`` to ``k + high``.
    """
    width = high - low + 1
    near = np.zeros(len(template) + width, np.uint64)
    a, b = max(0, low), min(len(words), low + len(near))
    near[a - low : b - low] = words[a:b]
    # A state holds the number of matches in its upper half and the latest start for them in its lower one.
    state, found = np.zeros(width, np.int64), (0, 0, 0)
    for k, word in enumerate(template):
        begun = np.where(state > 0, state, np.arange(k, k + width))
        gained = np.where(near[k : k + width] == word, begun + (1 << 32), 0)
        state = np.maximum.accumulate(np.maximum(gained, np.append(state[1:], state[-1])))
        if state[-1] >> 32 > found[0]:
            matches = int(state[-1]) >> 32
            end = int(np.searchsorted(state, matches << 32))
            found = matches, low + (int(state[end]) & 0xFFFFFFFF), low + k + end + 1
    return found


def find_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] | None = None, cover: float = 0.9) -> DataFrame:
    """Licence texts in ``docs(doc_id, text)``: ``doc_id, license, coverage, start, stop``, a row for each place.

    ``templates`` are pairs of a licence and a text of five words or more; the default is
    :func:`~lurelake.llm.license_templates.license_templates`.  A place counts if at least ``cover`` of a
    template's words stand there in order, without regard to case and signs.  ``coverage`` is the share of the whole licence:
    of the longest template of that licence which begins with the same words.  ``start`` and
    ``stop`` are the code points around the place.  Where places overlap, the one with the most matched words stays,
    then the best covered one.  Null and empty texts have none; each row of a repeated id is searched on its own;
    further columns are ignored.
    """
    names, texts = zip(*(license_templates() if templates is None else templates), strict=True)
    offsets, hashes = WordHasher(SIGNS)(pc.utf8_lower(text_array(pa.array(texts, pa.string()))))
    words = [hashes[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    if min(map(len, words)) < RUN + WINDOW - 1:
        raise ValueError(f"a template needs {RUN + WINDOW - 1} words or more")
    whole = [max(len(v) for other, v in zip(names, words, strict=True) if other == name and np.array_equal(v[: len(w)], w)) for name, w in zip(names, words, strict=True)]
    # Endings of names, such as "License", don't make a name without them a part.
    whole = [n if len(w) > 12 else len(w) for n, w in zip(whole, words, strict=True)]
    prints = [winnowed(w) for w in words]
    keys = np.concatenate([values for _, values in prints])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    owner = np.repeat(np.arange(len(words)), [len(at) for at, _ in prints])[order]
    place = np.concatenate([at for at, _ in prints])[order]

    def places(text: np.ndarray, owners: np.ndarray, shifts: np.ndarray) -> list[tuple[int, float, int, int, int]]:
        """Matches in one text, given the templates that it hits and how far each is shifted."""
        found, tried = set(), set()
        for t, shift in sorted(set(zip(owners.tolist(), shifts.tolist(), strict=True))):
            template = words[t]
            size, band = len(template), max(4, len(template) // 8)
            if shift >= 0 and np.array_equal(text[shift : shift + size], template):
                found.add((size, size / whole[t], t, shift, shift + size))
            elif (t, shift // band) not in tried:
                tried.add((t, shift // band))
                low = shift // band * band - band
                around = text[max(0, low) : max(0, low + size + 3 * band)]
                # No alignment finds more words than there are.
                if np.isin(template, around).sum() >= cover * size:
                    matches, start, stop = aligned(template, text, low, low + 3 * band)
                    if matches >= cover * size:
                        found.add((matches, matches / whole[t], t, start, stop))
        chosen: list[tuple[int, float, int, int, int]] = []
        taken = np.zeros(len(text) if found else 0, bool)
        for match in sorted(found, key=lambda m: (-m[0], -m[1], names[m[2]], m[3])):
            if not taken[match[3] : match[4]].any():
                taken[match[3] : match[4]] = True
                chosen.append(match)
        return sorted(chosen, key=lambda m: m[3])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SIGNS)
        for part in slices(batches, "text"):
            offsets, hashes = hasher(pc.utf8_lower(text_array(part.column("text"))))
            at, values = winnowed(hashes)
            first, last = np.searchsorted(keys, values, "left"), np.searchsorted(keys, values, "right")
            number = last - first
            entry = np.arange(number.sum()) + np.repeat(first - np.cumsum(number) + number, number)
            at = np.repeat(at, number)
            row = np.searchsorted(offsets, at, "right") - 1
            out = []
            for k in np.unique(row).tolist():
                mine = row == k
                matches = places(hashes[offsets[k] : offsets[k + 1]], owner[entry[mine]], at[mine] - offsets[k] - place[entry[mine]])
                if matches:
                    spans = [m.span() for m in WORD.finditer(part.column("text")[k].as_py())]
                    doc_id = part.column("doc_id")[k].as_py()
                    out += [(doc_id, names[t], share, spans[start][0], spans[stop - 1][1]) for _, share, t, start, stop in matches]
            if out:
                types = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
                columns = [pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "license", "coverage", "start", "stop"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, FIELDS)
