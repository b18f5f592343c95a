"""Remove passages that repeat across documents, by refining suffix buckets.

Suffixes start in buckets of equal 24 bytes, and only those positions are kept at which every string of
50 bytes has its smallest bucket, so equal strings keep equal positions.  Buckets are then refined by the
identifiers of the buckets at later offsets: a suffix whose refined bucket another document reaches
first is decided at once, one that is alone is dropped, and only suffixes at the edges of a repeat go on
to the last step, where every one of their 50-byte strings has its own bucket.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lurelake.llm.common import checkpointed, groups_of, mixed, packed, running, slices, unpacked

#: Bytes of the first buckets; with strings of 50 bytes, each string holds 27 of them.
FIRST = 24
#: Stands for a null id while documents are compared.
NO_ID = -(2**63)
#: Bytes of text for each bucket of positions or documents, and positions that a task sorts at once.
BUCKET_BYTES, SORTED = 4_000_000, 250_000
#: Refinements of one bucket that a task passes on; beyond, they go to the last step right away.
REFINEMENTS = 8
#: A stretch of a document: decided to be a repeat, or open.
MARKS = "bucket int, doc binary, start binary, length binary, open binary"
#: Open strings by bucket, and decided stretches, which have a length in place of keys.
STRINGS = pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in ("key", "doc", "start", "length"))])


def string_buckets(texts: list[bytes], span: int) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of the ``FIRST`` bytes and of the ``span`` bytes from every position of the joined texts."""
    data = np.frombuffer(b"".join([*texts, bytes(span)]), np.uint8)
    n = len(data) - span
    eights = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view(np.uint64).ravel() * np.uint64(0x9E3779B97F4A7C15)
    eights ^= eights >> np.uint64(31)
    reach = n + span - FIRST
    first = mixed(eights[:reach] + eights[8 : reach + 8] * np.uint64(0xD6E8FEB86659FD93) + eights[16 : reach + 16] * np.uint64(0xCA5A826395121157))
    whole = first[:n]
    for offset in (*range(FIRST, span - FIRST, FIRST), span - FIRST):
        whole = (whole ^ (whole >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + first[offset : offset + n]
    return first[:n], whole


def kept_positions(first: np.ndarray, ends: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with the same smallest bucket: that bucket's position, first string, strings, text."""
    width, n = span - FIRST + 1, len(first)
    place = np.uint64((1 << max(1, n.bit_length())) - 1)
    least = (first & ~place) | np.arange(n, dtype=np.uint64)
    done = 1
    while done < width:
        step = min(done, width - done)
        least[:-step] = np.minimum(least[:-step], least[step:])
        done += step
    sizes = np.diff(np.concatenate([[0], ends]))
    text = np.repeat(np.arange(len(ends)), sizes)
    starts = np.flatnonzero(np.repeat(ends, sizes) - np.arange(n) >= span)
    at = (least[starts] & place).astype(np.int64)
    if not len(at):
        return (np.zeros(0, np.int64),) * 4
    runs, _ = groups_of(at, text[starts])
    return at[runs], starts[runs], np.diff(np.append(runs, len(starts))), text[starts[runs]]


def marks(doc: np.ndarray, start: np.ndarray, length: np.ndarray, open_: np.ndarray, buckets: int) -> pa.RecordBatch:
    order = np.lexsort((start, doc))
    columns = {"doc": doc.astype(np.int64), "start": start.astype(np.uint32), "length": length.astype(np.uint32), "open": open_.astype(np.uint8)}
    return packed(doc[order] % buckets, {k: v[order] for k, v in columns.items()})


def remove_repeats(docs: DataFrame, span: int = 50, carry: Sequence[str] = (), characters: bool = False) -> DataFrame:
    """``docs(doc_id, text)`` without the bytes that an earlier document holds.

    A byte goes if a string of ``span`` UTF-8 bytes covers it that also starts in a document with a smaller id;
    all strings are judged on the input.  Returns ``doc_id, kept, n_bytes, n_removed, n_spans`` with the
    remaining bytes in ``kept`` and the number of removed runs, a row for each row of ``docs``.  Null texts are
    empty; texts shorter than ``span`` stay whole.  Rows with one id count as one document: what is a repeat in
    either of them goes from both; rows with a null id are one document that comes before all others.  Strings are
    told apart by 64-bit hashes.  ``carry`` names columns of ``docs`` to return as they are in the struct ``carried``.
    With ``characters``, what is left of characters that were cut is not kept, so ``kept`` is valid UTF-8.
    """
    if not FIRST <= span // 2:
        raise ValueError(f"span must be at least {2 * FIRST}")
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    texts = docs.select(doc_id, text)
    total = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    buckets = (1 + total // BUCKET_BYTES) | 1

    names = ["key", "refined", "doc", "start", "count", "many", "known_doc", "known_start", "known_count", "known_open"]
    fields = ", ".join(f"{c} binary" for c in names)

    def completed(batch: pa.RecordBatch) -> pa.RecordBatch:
        none = pa.nulls(batch.num_rows, pa.binary())
        return pa.RecordBatch.from_arrays([batch.column("bucket"), *(batch.column(c) if c in batch.schema.names else none for c in names)], names=["bucket", *names])

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def sort() -> Iterator[pa.RecordBatch]:
            key, refined, doc, start, count = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            order = np.lexsort((doc, refined, key))
            key, refined, doc, start, count = (x[order] for x in (key, refined, doc, start, count))
            runs, run = groups_of(key, refined)
            repeat = doc > doc[runs][run]  # an earlier document of this task has it
            firsts, group = groups_of(key)
            many = (np.diff(np.append(np.searchsorted(runs, firsts), len(runs))) > REFINEMENTS)[group]
            sent = ~repeat & ~many
            sent[firsts] = True
            yield completed(packed(key[sent] % np.uint64(buckets), {"key": key[sent], "refined": refined[sent], "doc": doc[sent], "start": start[sent], "count": count[sent], "many": many[sent].astype(np.uint8)}))
            known = repeat | many  # what is decided, or open, goes straight to its document's bucket
            columns = {"doc": doc[known], "start": start[known], "count": count[known], "open": (many & ~repeat)[known].astype(np.uint8)}
            yield completed(packed(doc[known] % buckets, {f"known_{k}": v for k, v in columns.items()}))

        for part in slices(batches, "text", 1 << 17):
            texts = part.column("text").to_pylist()
            ends = np.cumsum([len(t) for t in texts])
            first, whole = string_buckets(texts, span)
            at, start, count, text = kept_positions(first, ends, span)
            if not len(at):
                continue
            # A run of strings is refined by the buckets of all of them.
            sums = running(mixed(whole))
            refined = (mixed(sums[start + count] - sums[start]) >> np.uint64(32)).astype(np.uint32)
            doc = part.column("doc_id").to_numpy()[text]
            begins = np.concatenate([[0], ends])[text]
            held.append((first[at], refined, doc, (start - begins).astype(np.uint32), count.astype(np.uint16)))
            if sum(len(x[0]) for x in held) > SORTED:
                yield from sort()
        if held:
            yield from sort()

    def refine(table: pa.Table) -> pa.Table:
        kinds = {"key": "<u8", "refined": "<u4", "doc": "<i8", "start": "<u4", "count": "<u2", "many": "u1"}
        key, refined, doc, start, count, many = (unpacked(table, c, k) for c, k in kinds.items())
        order = np.lexsort((doc, refined, key))
        key, refined, doc, start, count, many = (x[order] for x in (key, refined, doc, start, count, many))
        runs, run = groups_of(key, refined)
        firsts, group = groups_of(key)
        repeat = doc > doc[runs][run]
        several = np.diff(np.append(np.searchsorted(runs, firsts), len(runs))) > 1
        shared = np.minimum.reduceat(doc, firsts) < np.maximum.reduceat(doc, firsts)
        open_ = ~repeat & ((several & shared) | (np.maximum.reduceat(many, firsts) > 0))[group]
        some = repeat | open_
        known = [unpacked(table, f"known_{c}", k) for c, k in (("doc", "<i8"), ("start", "<u4"), ("count", "<u2"), ("open", "u1"))]
        doc, start, count, open_ = (np.concatenate(x) for x in zip((doc[some], start[some], count[some], open_[some]), known, strict=True))
        return pa.Table.from_batches([marks(doc, start, count.astype(np.uint32) + np.uint32(span - 1), open_, buckets)])

    found = checkpointed(texts.mapInArrow(positions, f"bucket int, {fields}").groupBy("bucket").applyInArrow(refine, MARKS))
    whole_rows = docs.select(doc_id, text, F.struct(*carry).alias("carried")) if carry else texts
    # The same rows for both steps below, so Spark deals the texts out once.
    dealt = whole_rows.withColumn("bucket", F.pmod("doc_id", F.lit(buckets)).cast("int")).groupBy("bucket")

    def open_strings(rows: pa.Table, marked: pa.Table) -> pa.Table:
        """Buckets of all strings in open stretches; of equal ones, only the first document's go on."""
        doc, start, length, open_ = (unpacked(marked, c, k) for c, k in (("doc", "<i8"), ("start", "<u4"), ("length", "<u4"), ("open", "u1")))
        wanted = by_document(doc[open_ > 0], start[open_ > 0], length[open_ > 0])
        held, out = [], [pa.RecordBatch.from_pylist([], STRINGS)]

        def sort() -> None:
            key, doc, start = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            order = np.lexsort((doc, key))
            key, doc, start = key[order], doc[order], start[order]
            runs, run = groups_of(key)
            repeat = doc > doc[runs][run]
            first = packed((key[~repeat] % np.uint64(buckets)).astype(np.int64), {"key": key[~repeat], "doc": doc[~repeat], "start": start[~repeat]})
            out.append(pa.RecordBatch.from_arrays([*first.columns, pa.nulls(first.num_rows, pa.binary())], schema=STRINGS))
            # A repeat inside this group is decided: neighbours make one stretch, which needs no bucket of its own.
            doc, start, length = merged(doc[repeat], start[repeat].astype(np.int64), np.full(int(repeat.sum()), span))
            known = packed(buckets + doc % buckets, {"doc": doc, "start": start.astype(np.uint32), "length": length.astype(np.uint32)})
            out.append(pa.RecordBatch.from_arrays([known["bucket"], pa.nulls(known.num_rows, pa.binary()), *known.columns[1:]], schema=STRINGS))

        for doc_id, text in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist(), strict=True):
            if doc_id in wanted and len(text) >= span:
                _, whole = string_buckets([text], span)
                begin, size = wanted[doc_id]
                count = size.astype(np.int64) - span + 1
                at = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
                at = at[at <= len(text) - span]
                held.append((whole[at], np.full(len(at), doc_id), at.astype(np.uint32)))
                if sum(len(x[0]) for x in held) > SORTED:
                    sort()
        if sum(len(x[0]) for x in held):
            sort()
        return pa.Table.from_batches(out)

    def last_step(table: pa.Table) -> pa.Table:
        key, doc, start, length = (unpacked(table, c, k) for c, k in (("key", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("length", "<u4")))
        if table["bucket"][0].as_py() < buckets:
            order = np.lexsort((doc, key))
            key, doc, start = key[order], doc[order], start[order]
            runs, run = groups_of(key)
            repeat = doc > doc[runs][run]
            doc, start = doc[repeat], start[repeat]
            length = np.full(len(doc), span)
        doc, start, length = merged(doc, start.astype(np.int64), length.astype(np.int64))
        return pa.Table.from_batches([marks(doc, start, length, np.zeros(len(doc)), buckets)])

    def cut(rows: pa.Table, marked: pa.Table) -> pa.Table:
        doc, start, length, open_ = (unpacked(marked, c, k) for c, k in (("doc", "<i8"), ("start", "<u4"), ("length", "<u4"), ("open", "u1")))
        repeats = by_document(doc[open_ == 0], start[open_ == 0], length[open_ == 0])
        out: dict[str, list] = {"doc_id": [], "kept": [], "n_bytes": [], "n_removed": [], "n_spans": []}
        for doc_id, text in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist(), strict=True):
            begins, sizes = repeats.get(doc_id, (np.zeros(0, np.int64),) * 2)
            _, begins, sizes = merged(np.zeros(len(begins)), begins, sizes)
            stops = np.minimum(begins + sizes, len(text))
            some = stops > begins
            begins, stops = begins[some], stops[some]
            kept = b"".join(text[a:b] for a, b in zip([0, *stops], [*begins, len(text)], strict=True))
            removed = len(text) - len(kept)
            if characters:
                kept = kept.decode("utf-8", "ignore").encode()
            for name, value in zip(out, (doc_id, kept, len(text), removed, len(begins)), strict=True):
                out[name].append(value)
        result = pa.table(out, pa.schema([("doc_id", pa.int64()), ("kept", pa.binary()), *((c, pa.int64()) for c in ("n_bytes", "n_removed", "n_spans"))]))
        return result.append_column("carried", rows["carried"]) if carry else result

    strings = dealt.cogroup(found.groupBy("bucket")).applyInArrow(open_strings, "bucket int, key binary, doc binary, start binary, length binary")
    last = strings.groupBy("bucket").applyInArrow(last_step, MARKS)
    fields = StructType.fromDDL("doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
    if carry:
        fields.add("carried", whole_rows.schema["carried"].dataType)
    removed = dealt.cogroup(found.unionByName(last).groupBy("bucket")).applyInArrow(cut, fields)
    return removed.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def merged(doc: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches without overlaps or touching neighbours, by document and start."""
    if not len(doc):
        return doc, start, length
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order].astype(np.int64)
    end = start + length[order]
    # Ends grow by document, so a running maximum never carries over from the one before.
    _, text = groups_of(doc)
    base = text * (int(end.max()) + 2)
    reach = np.maximum.accumulate(end + base)
    new = np.ones(len(doc), bool)
    new[1:] = start[1:] + base[1:] > reach[:-1]
    begins = np.flatnonzero(new)
    stops = np.append(begins[1:], len(doc)) - 1
    return doc[begins], start[begins], reach[stops] - base[stops] - start[begins]


def by_document(doc: np.ndarray, start: np.ndarray, length: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    order = np.lexsort((start, doc))
    doc, start, length = doc[order], start[order].astype(np.int64), length[order].astype(np.int64)
    runs, _ = groups_of(doc) if len(doc) else (np.zeros(0, np.int64), None)
    return {int(doc[a]): (start[a:b], length[a:b]) for a, b in zip(runs, [*runs[1:], len(doc)], strict=True)}


def digest(removed: DataFrame) -> DataFrame:
    """The result of :func:`remove_repeats` with a SHA-256 in place of the remaining bytes."""
    return removed.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeats(docs: DataFrame, span: int = 50) -> DataFrame:
    """All rows and columns of ``docs``, with what :func:`remove_repeats` leaves in ``text`` (empty if nothing, or if null)."""
    others = [c for c in docs.columns if c != "text"]
    # Decoded where passages are cut: a function of its own here would take a second Python process for each task.
    removed = remove_repeats(docs, span, others, characters=True)
    return removed.select(*[F.col("kept").cast("string").alias(c) if c == "text" else F.col("carried")[c].alias(c) for c in docs.columns])
