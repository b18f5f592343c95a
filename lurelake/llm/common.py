"""Helpers shared by the corpus operators: bounded Arrow slices, word hashes and table access."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelake.session import shared_dir

#: Text bytes that a task turns into arrays at once, few enough for a CPU's cache; a longer text is a slice of its own.
SLICE_BYTES = 1 << 16


def read(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)


def checkpoint_uri(spark: SparkSession) -> str:
    """The folder that all of the cluster shares, as a URI.

    It is ``spark.checkpoint.dir``; only where neither that nor a context folder is set (local runs) one is chosen.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark, "corpus"))
    folder = context.getCheckpointDir()
    path = folder.removeprefix("file:")
    return f"file:///{path.lstrip('/')}" if path.startswith("/") else folder


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared checkpoint folder, its lineage cut.

    Spark removes the files once nothing refers to them if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_uri(df.sparkSession)
    return df.checkpoint()


def remainder(doc_id: Column, n: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``n``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % n


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds at most ``most`` bytes in each, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            # A copy: some string functions of Arrow misread slices that start inside their parent.
            yield batch.take(pa.array(np.arange(start, stop)))
            start = stop


def text_array(column: pa.Array) -> pa.Array:
    """Texts with null as empty."""
    return pc.fill_null(column.cast(pa.large_string()), "")


def running(values: np.ndarray) -> np.ndarray:
    """Sums of all values before each position, and of all, in the type of the values."""
    return np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])


#: ASCII white space, as bytes.
SPACE = bytes([*range(0x09, 0x0E), 0x20])
#: All of ASCII that is neither letter nor digit.
SIGNS = bytes(c for c in range(0x80) if not chr(c).isalnum())


class WordHasher:
    """64-bit hashes of words, the same in every process; A-Z count as a-z.

    ``between`` holds the bytes that separate words.  A word's hash is a polynomial of its bytes, taken
    from running sums over the whole slice, so no word becomes an object of its own.
    """

    def __init__(self, between: bytes):
        self.values = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
        self.values[ord("A") : ord("Z") + 1] = self.values[ord("a") : ord("z") + 1]
        self.values[list(between)] = 0
        self.powers = self.inverses = np.ones(1, np.uint64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where each text's words start and end among all words, and the words' hashes."""
        texts = text_array(texts)
        _, offsets = text_bytes(texts)
        starts, _, hashes = self.words(texts)
        return np.searchsorted(starts, offsets), hashes

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte, end and hash of every word in the joined texts, of which none may be null."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        values = self.values[data]
        if len(values) > len(self.powers):
            times = 0x9E3779B97F4A7C15
            size = 1 << len(values).bit_length()
            self.powers = np.multiply.accumulate(np.full(size, times, np.uint64))
            self.inverses = np.multiply.accumulate(np.full(size, pow(times, -1, 2**64), np.uint64))
        edge = np.zeros(len(values) + 1, bool)
        edge[offsets] = True
        inside = values != 0
        apart = ~inside[:-1] | edge[1:-1]
        starts = np.flatnonzero(inside & np.concatenate([[True], apart]))
        stops = np.flatnonzero(inside & np.concatenate([~inside[1:] | edge[1:-1], [True]])) + 1
        sums = running(values * self.powers[: len(values)])
        return starts, stops, mixed((sums[stops] - sums[starts]) * self.inverses[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of texts, and where each one starts and the last one ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]] if offsets[0] < offsets[-1] else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def runs_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` neighbouring values, by its first position."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = (out ^ hashes[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def packed(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket, with its part of every column as bytes.

    Numbers are cut into planes of equal bytes, which compress well where upper bytes repeat.
    """
    order = np.argsort(bucket, kind="stable")
    names, starts = np.unique(bucket[order], return_index=True)
    stops = [*starts[1:], len(order)][: len(starts)]
    planes = lambda x: np.ascontiguousarray(x.view(np.uint8).reshape(len(x), -1).T).tobytes()
    parts = [pa.array([planes(c[order[a:b]]) for a, b in zip(starts, stops, strict=True)], pa.binary()) for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(names.astype(np.int32)), *parts], names=["bucket", *columns])


def unpacked(table: pa.Table, column: str, kind: np.dtype | str) -> np.ndarray:
    """A column of all rows that :func:`packed` made."""
    size = np.dtype(kind).itemsize
    parts = [np.frombuffer(x, np.uint8).reshape(size, -1).T.ravel() for x in table[column].to_pylist() if x]
    return np.concatenate(parts).view(kind) if parts else np.zeros(0, kind)


def groups_of(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the runs of equal keys in sorted columns, and each row's run."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new), np.cumsum(new) - 1
