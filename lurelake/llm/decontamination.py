"""Find benchmark passages in documents by latent semantic retrieval.

Passages become TF-IDF vectors, with word frequencies counted over all documents.  A randomised singular
value decomposition, its products summed in Spark, gives the latent space; every passage of every
document is compared there with every passage of every benchmark item.  The space keeps only part of an
item if there are many, so passages are also compared by the items' heaviest words themselves.
Candidates, paraphrases among them, are then checked word by word: the longest common subsequence must cover enough of the item, or less of it
if the item's answer, its last words, is there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelake.llm.common import SIGNS, WordHasher, checkpointed, running, runs_of, slices, text_array

#: Slots that words are counted in, and slots of the latent space's terms at most.
COUNTED, TERMS = 1 << 18, 1 << 14
#: Words of short and long passages; each starts half a passage after the one before, so all consist of whole strides.
PASSAGES, STRIDE = (24, 48), 12
#: Power of the inverse frequency; above 1, a few common words don't make passages alike.
RARITY = 2
#: Neighbouring words that a copy of an item, however short, has in common with it.
RUN = 4
#: Share of an item's squared length that its lightest words may hold and be left out of the comparison by words.
LIGHT = 0.1
#: Share of the words of an item's passage, and of their weight, that count as a copy whatever text surrounds it.
COPY = 0.8
#: Benchmark text that is searched for at once, and words of items that are looked up together.
BLOCK_BYTES, LOOKED_UP = 16 << 20, 1 << 20
#: Numbers of a matrix that tasks pass on in one row.
PIECE = 1 << 17


def lowered(part: pa.RecordBatch) -> pa.Array:
    return pc.utf8_lower(text_array(part.column("text")))


def word_counts(texts: DataFrame) -> np.ndarray:
    """Words of ``texts(text)`` that fall into each slot, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, found, held = WordHasher(SIGNS), np.zeros(COUNTED, np.int64), [np.zeros(0, np.int64)]
        for part in slices(batches, "text"):
            held.append((hasher(lowered(part))[1] % np.uint64(COUNTED)).astype(np.int64))
            if len(held) > 200:
                found += np.bincount(np.concatenate(held), minlength=COUNTED)
                held = held[:1]
        found += np.bincount(np.concatenate(held), minlength=COUNTED)
        slots = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(found[slots])], names=["slot", "n"])

    counts = texts.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(COUNTED, np.int64)
    out[counts["slot"].to_numpy()] = counts["n"].to_numpy()
    return out


def cut(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All passages of texts of five words or more: text, first word and end of each."""
    sizes = np.diff(offsets)
    rows, starts, stops = [], [], []
    for size in PASSAGES:
        # A text that one passage of the shorter size covers needs none of the longer.
        number = np.where(sizes >= (5 if size == PASSAGES[0] else PASSAGES[0] + 1), 1 + np.maximum(0, -(-(sizes - size) // (size // 2))), 0)
        row = np.repeat(np.arange(len(sizes)), number)
        start = offsets[row] + size // 2 * (np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number))
        rows.append(row)
        starts.append(start)
        stops.append(np.minimum(start + size, offsets[row + 1]))
    return np.concatenate(rows), np.concatenate(starts), np.concatenate(stops)


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``counts`` of them, one run after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def joined(rows: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of ``counts`` neighbouring rows from each start on."""
    out = rows[starts]
    for k in range(1, counts.max()):
        more = np.flatnonzero(counts > k)
        out[more] += rows[starts[more] + k]
    return out


def summed(parts: DataFrame, width: int) -> np.ndarray:
    """The sum of the matrices that tasks give in ``parts(start, part)``, piece by piece; only the sum reaches the driver."""

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(x, np.float32) for x in table["part"].to_pylist()], axis=0, dtype=np.float64)
        return pa.table({"start": table["start"][:1], "part": [total.astype(np.float32).tobytes()]})

    sums = parts.groupBy("start").applyInArrow(add, "start int, part binary").toArrow().sort_by("start")
    return np.concatenate([np.frombuffer(x, np.float32) for x in sums["part"].to_pylist()]).reshape(-1, width)


def latent_space(rows: DataFrame, terms: int, rank: int) -> np.ndarray:
    """Right singular vectors (terms by rank) of the passages in ``rows(terms, weights)``."""

    def product(basis: np.ndarray, squared: bool) -> np.ndarray:
        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((basis.shape[1] if squared else len(basis), basis.shape[1]), np.float64)
            for batch in (b.slice(k, 1024) for b in batches for k in range(0, b.num_rows, 1024)):
                offsets = batch.column("terms").offsets.to_numpy()
                offsets = offsets - offsets[0]
                terms, weights = batch.column("terms").flatten().to_numpy(), batch.column("weights").flatten().to_numpy()
                row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
                dense = np.zeros((batch.num_rows, len(basis)), np.float32)
                np.add.at(dense, (row, terms), weights)
                projected = dense @ basis
                total += projected.T @ projected if squared else dense.T @ projected
            values = total.astype(np.float32).ravel()
            starts = range(0, len(values), PIECE)
            yield pa.RecordBatch.from_arrays([pa.array(starts, pa.int32()), pa.array([values[k : k + PIECE].tobytes() for k in starts])], names=["start", "part"])

        return summed(rows.mapInArrow(multiply, "start int, part binary"), basis.shape[1])

    width = min(terms, rank + 16)
    basis = np.random.default_rng(3).standard_normal((terms, width)).astype(np.float32)
    for _ in range(3):
        basis = np.linalg.qr(product(basis, False))[0].astype(np.float32)
    values, turn = np.linalg.eigh(product(basis, True))
    return (basis @ turn[:, np.argsort(-values)[:rank]]).astype(np.float32)


def placed(item: list[int]) -> dict[int, int]:
    """The places of every word in ``item``, as bits."""
    places: dict[int, int] = {}
    for k, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << k
    return places


def common_places(hits: list[int], length: int) -> int:
    """Which of an item's ``length`` words are in its longest common subsequence with a text, given the places of the text's words."""
    free = whole = (1 << length) - 1
    for places in hits:
        hit = free & places
        free = ((free + hit) | (free - hit)) & whole
    return whole & ~free


def common_words(item: list[int], text: list[int]) -> tuple[int, int]:
    """Words of ``item`` in a longest common subsequence with ``text``, as bits, and their number."""
    places = placed(item)
    used = common_places([places[w] for w in text if w in places], len(item))
    return used, used.bit_count()


def find_benchmark(docs: DataFrame, benchmark: DataFrame, rank: int = 256, near: float = 0.5, cover: float = 0.6, cover_with_answer: float = 0.45, sample: int = 5_000) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, item_id, covered, answered, at``, a row per pair.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``.  ``covered`` is the share of the item's words
    in the longest common subsequence with the best passage, ``answered`` the same for its last fifth, ``at`` the
    passage's first word.  Word frequencies come from all documents; the latent space is fitted on all items and
    about ``sample`` passages.  Items of any length are searched by their passages, in blocks, so their number is not bounded.  Items and documents
    that are null or have fewer than five words match nothing.  Repeated rows give one row; an empty table gives none.
    """
    found = None
    size = benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // BLOCK_BYTES
    counts = word_counts(docs)
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select(F.col("item_id").cast("long").alias("item_id"), "text")
        pairs = search(docs, rows.toArrow(), counts, rank, near, cover, cover_with_answer, sample)
        found = pairs if found is None else found.unionByName(pairs)
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct("covered", "answered", (-F.col("at")).alias("back"))).alias("best"))
    return best.select("doc_id", "item_id", "best.covered", "best.answered", (-F.col("best.back")).alias("at"))


def search(docs: DataFrame, items: pa.Table, counts: np.ndarray, rank: int, near: float, cover: float, cover_with_answer: float, sample: int) -> DataFrame:
    """Pairs of documents and one block of items, with repeats."""
    n_words = int(counts.sum())
    idf = (np.log((n_words + 1) / (counts + 1)) ** RARITY).astype(np.float32)
    item_offsets, item_hashes = WordHasher(SIGNS)(pc.utf8_lower(items["text"].combine_chunks()))
    ids = items["item_id"].to_pylist()
    owner, first, end = cut(item_offsets)
    named = np.array([i is not None for i in ids], bool)[owner]
    owner, first, sizes = owner[named], first[named], (end - first)[named]
    fields = "doc_id long, item_id long, covered double, answered double, at long"
    if not len(owner):
        return docs.sparkSession.createDataFrame([], fields)
    parts = item_hashes[spread(first, sizes)]
    vocabulary = np.unique(parts)
    terms = min(TERMS, len(vocabulary))
    slot = (np.arange(len(vocabulary)) % terms).astype(np.int32)

    def encoded(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Term of each word, -1 outside the benchmark's words, and its weight."""
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        return np.where(vocabulary[at] == hashes, slot[at], -1), idf[(hashes % np.uint64(COUNTED)).astype(np.int64)]

    # The items' passages as sparse unit vectors: sorted keys of passage and term, and the values.
    term, weight = encoded(parts)
    members, again = np.unique(np.repeat(np.arange(len(owner)), sizes) * terms + term, return_inverse=True)
    values = np.bincount(again, weight)
    member, member_term = members // terms, members % terms
    norms = np.maximum(np.sqrt(np.bincount(member, values**2)), 1e-9)
    values = (values / norms[member]).astype(np.float32)
    edges = np.searchsorted(member, np.arange(len(owner) + 1))
    # By term, the passages in which it is one of the heavy words.
    heavy = np.lexsort((values, member))
    lighter = running(values[heavy].astype(np.float64) ** 2)
    heavy = heavy[lighter[1:] - lighter[edges[member[heavy]]] > LIGHT]
    heavy = heavy[np.argsort(member_term[heavy], kind="stable")]
    listed, listed_values = member[heavy], values[heavy]
    lists = np.searchsorted(member_term[heavy], np.arange(terms + 1))
    runs = np.unique(np.concatenate([runs_of(item_hashes[a:b], RUN) for a, b in zip(item_offsets[:-1], item_offsets[1:], strict=True)]))

    def passages(part: pa.RecordBatch, hasher: WordHasher):
        """All passages of a slice: document, first word, end, and the words with terms and weights."""
        offsets, hashes = hasher(lowered(part))
        return offsets, hashes, *cut(offsets), *encoded(hashes)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, share = WordHasher(SIGNS), min(1.0, sample * PASSAGES[0] / 3 / max(1, n_words))
        for part in slices(batches, "text"):
            offsets, hashes = hasher(lowered(part))
            _, start, stop = cut(offsets)
            drawn = hashes[start] + hashes[start + 1] * np.uint64(3) + hashes[start + 2] * np.uint64(5) + hashes[stop - 1] * np.uint64(7)
            terms_of, weights_of = [], []
            for k in np.flatnonzero(drawn % np.uint64(1 << 30) < share * (1 << 30)):
                term, weight = encoded(hashes[start[k] : stop[k]])
                terms_of.append(term[term >= 0].tolist())
                weights_of.append((weight[term >= 0] / max(1e-9, float(np.linalg.norm(weight)))).tolist())
            yield pa.RecordBatch.from_arrays([pa.array(terms_of, pa.list_(pa.int32())), pa.array(weights_of, pa.list_(pa.float32()))], names=["terms", "weights"])

    schema = "terms array<int>, weights array<float>"
    # Every partition is read by a task of its own; only the few sampled passages are brought together.
    fitted = checkpointed(docs.select("text").mapInArrow(sampled, schema).repartition(8))
    # Items weigh as much as all passages together, so their own directions are among the first.
    share = np.float32(np.sqrt(max(1, fitted.count()) / len(owner)))
    bounds = pa.array(edges.astype(np.int32))
    own = pa.table({"terms": pa.ListArray.from_arrays(bounds, pa.array(member_term.astype(np.int32))), "weights": pa.ListArray.from_arrays(bounds, pa.array(values * share))})
    space = latent_space(fitted.union(docs.sparkSession.createDataFrame(own, schema)).coalesce(8), terms, min(rank, terms))
    latent = np.stack([values[a:b] @ space[member_term[a:b]] for a, b in zip(edges[:-1], edges[1:], strict=True)])
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    lengths = np.diff(item_offsets)
    answers = np.maximum(1, lengths // 5)
    numbers = np.searchsorted(vocabulary, item_hashes)

    def enough(covered, answered):
        """Whether these shares of an item and of its answer make a match."""
        return (covered >= cover) | (covered >= cover_with_answer) & (answered >= 0.8)

    def possible(item: np.ndarray, first: np.ndarray, last: np.ndarray, seen: np.ndarray, width: int) -> np.ndarray:
        """Which stretches hold enough of an item's words, in whatever order; a bound for those in order.

        ``seen`` has the known words of a slice of ``width`` words, sorted by word and place.
        """
        many = lengths[item]
        out = np.zeros(len(item), bool)
        for some in np.split(np.arange(len(item)), np.flatnonzero(np.diff(np.cumsum(many) // LOOKED_UP)) + 1):
            word = numbers[spread(item_offsets[item[some]], many[some])] * width
            place = np.searchsorted(seen, word + np.repeat(first[some], many[some]))
            hit = running(((seen[np.minimum(place, len(seen) - 1)] < word + np.repeat(last[some], many[some])) & (place < len(seen))).astype(np.int64))
            stop = np.cumsum(many[some])
            answer = answers[item[some]]
            out[some] = enough((hit[stop] - hit[stop - many[some]]) / many[some], (hit[stop] - hit[stop - answer]) / answer)
        return out

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, places = WordHasher(SIGNS), {}
        step = max(1, min(256, (1 << 22) // len(owner)))
        for part in slices(batches, "text"):
            offsets, hashes, row, start, stop, term, weight = passages(part, hasher)
            known = term >= 0
            energy = running(weight.astype(np.float64) ** 2)
            shared = running(np.where(known, weight, 0).astype(np.float64) ** 2)
            length = np.sqrt(np.maximum(energy[stop] - energy[start], 1e-9))
            # No cosine exceeds the share of a passage's length that lies in the benchmark's words; a copy shares a run of words.
            begun = running((runs[np.minimum(np.searchsorted(runs, copies := runs_of(hashes, RUN)), len(runs) - 1)] == copies).astype(np.int64))
            copied = begun[np.maximum(start, np.minimum(stop - RUN + 1, len(begun) - 1))] > begun[np.minimum(start, len(begun) - 1)]
            able = np.flatnonzero(copied | (np.sqrt(np.maximum(shared[stop] - shared[start], 0)) >= near * length))
            able = able[np.argsort(start[able], kind="stable")]
            out, places_known = [], np.flatnonzero(known)
            seen = np.sort(np.searchsorted(vocabulary, hashes[places_known]) * (len(hashes) + 1) + places_known)
            for k in range(0, len(able), step):
                some = able[k : k + step]
                at = start[some, None] + np.arange(PASSAGES[-1])
                used = (at < stop[some, None]) & known[at := np.minimum(at, len(term) - 1)]
                # Passages overlap by whole strides, so a stride is compared once for all passages that hold it.
                strides = -(-(stop[some] - start[some]) // STRIDE)
                opening = np.cumsum(strides) - strides
                begin, stride = np.unique(np.repeat(start[some] - STRIDE * opening, strides) + STRIDE * np.arange(strides.sum()), return_inverse=True)
                near_by = begin[:, None] + np.arange(STRIDE)
                mine = (near_by < offsets[np.searchsorted(offsets, begin, "right"), None]) & known[near_by := np.minimum(near_by, len(term) - 1)]
                projected = np.matmul(np.where(mine, weight[near_by], 0)[:, None, :], space[np.where(mine, term[near_by], 0)])[:, 0]
                projected = joined(projected, stride[opening], strides)
                b, word = np.nonzero(mine)
                word = near_by[b, word]
                number = lists[term[word] + 1] - lists[term[word]]
                entry = spread(lists[term[word]], number)
                by_word = np.bincount(np.repeat(b, number) * len(owner) + listed[entry], np.repeat(weight[word], number) * listed_values[entry], len(begin) * len(owner))
                by_word = joined(by_word.astype(np.float32).reshape(len(begin), -1), stride[opening], strides)
                alike = np.maximum(projected @ latent.T, by_word + LIGHT * norms) >= near * length[some, None]
                p, item = np.nonzero(alike | (by_word >= (COPY - LIGHT) * norms))
                # Words in common, whatever their order, are a quick first check.
                wanted_keys = item[:, None] * terms + term[at[p]]
                common = (used[p] & (members[np.minimum(np.searchsorted(members, wanted_keys), len(members) - 1)] == wanted_keys)).sum(axis=1)
                least = np.where(alike[p, item], 0.8 * cover_with_answer * np.minimum(sizes[item], stop[some[p]] - start[some[p]]), COPY * sizes[item])
                p, item = np.divmod(np.unique((some[p] * len(ids) + owner[item])[common >= least]), len(ids))
                first, last = np.maximum(offsets[row[p]], start[p] - lengths[item]), np.minimum(offsets[row[p] + 1], stop[p] + lengths[item])
                kept = possible(item, first, last, seen, len(hashes) + 1)
                for p, item, a, b in zip(*(x[kept].tolist() for x in (p, item, first, last)), strict=True):
                    many, answer = int(lengths[item]), int(answers[item])
                    if item not in places:
                        places[item] = placed(item_hashes[item_offsets[item] : item_offsets[item + 1]].tolist())
                    used = common_places([places[item][w] for w in hashes[a:b].tolist() if w in places[item]], many)
                    covered, answered = used.bit_count() / many, (used >> (many - answer)).bit_count() / answer
                    if enough(covered, answered):
                        out.append((part.column("doc_id")[int(row[p])].as_py(), ids[item], covered, answered, int(start[p] - offsets[row[p]])))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)], names=["doc_id", "item_id", "covered", "answered", "at"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(compare, fields)
