"""SentencePiece encoding that keeps every piece's place in the original text, and decoding.

A text is normalised through the model's compiled character map, always by the longest prefix that the map holds, and each
resulting character remembers where its source begins.  The text is then cut wherever no piece of the model spans two
neighbouring characters, so equal stretches are merged into pieces once however often they occur.
"""

from __future__ import annotations

import codecs
import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

from lurelake.llm.common import running, slices, text_array, text_bytes

#: The sign that stands for a space in pieces.
SPACE = 0x2581
#: Code points there can be, characters of a stretch that is merged on its own, and bytes of text read at once.
POINTS, LONG, READ = 0x110000, 256, 1 << 19
#: Kinds of pieces and of models, as numbered in model files.
NORMAL, CONTROL, OWN, UNUSED, BYTE, BPE = 1, 3, 4, 5, 6, 2


@dataclass
class PieceModel:
    """What encoding and decoding need to know of a model file."""

    pieces: list[str]
    kinds: np.ndarray
    scores: np.ndarray
    end: int
    character_map: dict[str, str]
    leading_space: bool
    single_spaces: bool


def load_model(path: str) -> PieceModel:
    """Read a byte-pair model with byte fallback; others, and models with pieces of the user's own, are refused."""
    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    kinds = np.array([p.type for p in proto.pieces])
    trainer, normalizer = proto.trainer_spec, proto.normalizer_spec
    plain = normalizer.escape_whitespaces and not trainer.treat_whitespace_as_suffix and not proto.denormalizer_spec.precompiled_charsmap
    if trainer.model_type != BPE or not trainer.byte_fallback or np.isin(kinds, (OWN, UNUSED)).any() or not plain:
        raise ValueError(f"{path} is not a plain byte-pair model with byte fallback")
    return PieceModel(
        [p.piece for p in proto.pieces],
        kinds,
        np.array([p.score for p in proto.pieces]),
        trainer.eos_id,
        character_map(normalizer.precompiled_charsmap),
        normalizer.add_dummy_prefix,
        normalizer.remove_extra_whitespaces,
    )


def character_map(compiled: bytes) -> dict[str, str]:
    """All entries of a compiled character map: a double-array trie of sources, then the texts that replace them."""
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, texts = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64), compiled[4 + size :]
    below = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
    found, at, sources = {}, below(units[:1]), [b""]
    labels = np.arange(1, 256)
    while len(at):
        child = at[:, None] ^ labels
        inside = child < len(units)
        unit = units[np.where(inside, child, 0)]
        parent, label = np.nonzero(inside & (unit & 0x800000FF == labels))
        child, unit = child[parent, label], unit[parent, label]
        sources = [sources[p] + bytes([c + 1]) for p, c in zip(parent.tolist(), label.tolist(), strict=True)]
        at = child ^ below(unit)
        for k in np.flatnonzero(unit & 0x100).tolist():
            start = int(units[at[k]] & 0x7FFFFFFF)
            found[sources[k].decode()] = texts[start : texts.index(b"\0", start)].decode()
    return found


def points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions ``starts[0], starts[0] + 1, ...`` of all ranges, one after the other."""
    return np.repeat(starts - running(sizes)[:-1], sizes) + np.arange(sizes.sum())


class Normalizer:
    """Replaces characters by the longest entry of the map that starts at them, and tells where each result came from."""

    def __init__(self, model: PieceModel):
        self.model = model
        targets = sorted(set(model.character_map.values()))
        self.number = {t: k for k, t in enumerate(targets)}
        self.sizes = np.array([len(t) for t in targets] + [1])
        self.starts, self.flat = running(self.sizes), points("".join(targets))
        self.longest = max(map(len, model.character_map), default=0)
        self.single, self.first, self.second = np.full(POINTS, -1), np.zeros(POINTS, bool), np.zeros(POINTS, bool)
        for source, target in model.character_map.items():
            if len(source) == 1:
                self.single[ord(source)] = self.number[target]
            else:
                self.first[ord(source[0])] = self.second[ord(source[1])] = True

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Code points of all normalised texts, the byte of its text at which each begins, and where each text starts.

        Every text ends with one more entry, a 0, for the end of its last character.
        """
        data, offsets = text_bytes(texts)
        joined = data.tobytes().decode()
        source = points(joined)
        at = running(1 + (source > 0x7F) + (source > 0x7FF) + (source > 0xFFFF))
        text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(at, offsets)))
        begin, end = at[:-1] - offsets[text], at[1:] - offsets[text]
        lead = np.diff(offsets) > 0
        if self.model.character_map:
            source, begin, end, text = self.replaced(joined, source, begin, end, text)
        if self.model.single_spaces:
            space = source == 0x20
            near = np.append(True, space[:-1] | (text[1:] != text[:-1]))[: len(space)]
            source, begin, end, text = (x[~(space & near)] for x in (source, begin, end, text))
            last = np.zeros(len(texts), np.int64)
            solid = np.flatnonzero((source != 0x20) & (source != SPACE))
            last[text[solid]] = solid + 1
            keep = np.arange(len(text)) < last[text]
            source, begin, end, text = (x[keep] for x in (source, begin, end, text))
            lead = last > 0
        source = np.where(source == 0x20, SPACE, source)
        lead &= self.model.leading_space
        sizes = np.bincount(text, minlength=len(texts))
        starts, before = running(sizes + lead + 1), running(sizes)
        out, where = np.zeros(starts[-1], np.int64), np.zeros(starts[-1], np.int64)
        place = ragged(starts[:-1] + lead, sizes)
        out[place], where[place] = source, begin
        some = sizes > 0
        out[starts[:-1][lead]] = SPACE
        where[starts[:-1][lead & some]] = begin[before[:-1][lead & some]]
        where[starts[1:][some] - 1] = end[before[1:][some] - 1]
        return out, where, starts

    def replaced(self, joined: str, source: np.ndarray, begin: np.ndarray, end: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
        entry, taken, end = self.single[source], np.ones(len(source), bool), end.copy()
        after = np.searchsorted(text, text, "right")
        done = 0
        for k in np.flatnonzero(self.first[source[:-1]] & self.second[source[1:]]).tolist():
            if k < done:
                continue
            for stop in range(min(k + self.longest, int(after[k])), k + 1, -1):
                if joined[k:stop] in self.model.character_map:
                    entry[k], end[k], done = self.number[self.model.character_map[joined[k:stop]]], end[stop - 1], stop
                    taken[k + 1 : stop] = False
                    break
        unit = np.flatnonzero(taken)
        entry = entry[unit]
        sizes = self.sizes[entry]
        # Characters without an entry stand for themselves.
        starts = np.where(entry < 0, len(self.flat) + unit, self.starts[entry])
        return np.concatenate([self.flat, source])[ragged(starts, sizes)], *(np.repeat(x[unit], sizes) for x in (begin, end, text))


class Encoder:
    """Turns normalised texts into pieces, by merging the best neighbours first."""

    def __init__(self, model: PieceModel):
        self.normalize = Normalizer(model)
        normal = {p: k for k, p in enumerate(model.pieces) if model.kinds[k] == NORMAL}
        alone = sorted({c for p in normal for c in p} - normal.keys())
        #: Symbols are pieces, then letters that occur in pieces but are none, then all other letters by code point.
        self.letters = points("".join(alone))
        self.others = len(model.pieces) + len(alone)
        symbols = normal | {c: len(model.pieces) + k for k, c in enumerate(alone)}
        self.symbol = np.arange(POINTS) + self.others
        for symbol, k in symbols.items():
            if len(symbol) == 1:
                self.symbol[ord(symbol)] = k
        self.width = np.array([len(p) for p in model.pieces])
        self.bytes = np.zeros(256, np.int64)
        self.bytes[[int(model.pieces[k][3:-1], 16) for k in np.flatnonzero(model.kinds == BYTE)]] = np.flatnonzero(model.kinds == BYTE)
        rank = np.unique(-model.scores, return_inverse=True)[1]
        pairs = sorted((symbols[p[:k]] * (self.others + POINTS) + symbols[p[k:]], rank[n], n) for p, n in normal.items() for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols)
        self.pairs, self.ranks, self.results = (np.append(np.array(x, np.int64), 2**62) for x in (zip(*pairs, strict=True) if pairs else ((), (), ())))
        near = sorted({(ord(a), ord(b)) for p in normal for a, b in zip(p, p[1:], strict=False)})
        kinds = np.unique([c for pair in near for c in pair] or [0])
        self.kind = np.zeros(POINTS, np.int32)
        self.kind[kinds] = np.arange(1, len(kinds) + 1)
        self.joins = np.zeros((len(kinds) + 1, len(kinds) + 1), bool)
        if near:
            self.joins[tuple(self.kind[np.array(near)].T)] = True

    def merges(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How early each pair of symbols merges, and into which one; a pair that never merges comes last."""
        key = left * (self.others + POINTS) + right
        at = np.searchsorted(self.pairs, key)
        known = self.pairs[at] == key
        return np.where(known, self.ranks[at], 2**30), self.results[at]

    def merged(self, letters: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of stretches of letters after all merges, and the stretch of each; all stretches take a step at a time."""
        symbol, owner = self.symbol[letters], np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        out = [(symbol[:0], owner[:0])]
        for k in np.flatnonzero(np.diff(starts) > LONG).tolist():
            alone = np.array(self.merged_alone(symbol[starts[k] : starts[k + 1]].tolist()))
            out.append((alone, np.full(len(alone), k)))
        short = np.repeat(np.diff(starts) <= LONG, np.diff(starts))
        symbol, owner = symbol[short], owner[short]
        rank, result = self.merges(symbol, np.append(symbol[1:], 0))
        while len(symbol):
            last = np.append(owner[1:] != owner[:-1], True)
            rank[last] = 2**30
            firsts = np.append(0, np.flatnonzero(last)[:-1] + 1)
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), firsts)
            going = best >> 32 < 2**30
            at = (best & 0xFFFFFFFF)[going]
            sizes = np.diff(np.append(firsts, len(rank)))
            active = np.repeat(going, sizes)
            out.append((symbol[~active], owner[~active]))
            symbol[at] = result[at]
            active[at + 1] = False
            position = np.cumsum(active) - 1
            symbol, owner, rank, result = (x[active] for x in (symbol, owner, rank, result))
            at = position[at]
            changed = np.zeros(len(symbol) + 1, bool)
            changed[at] = changed[at - 1] = True
            new = np.flatnonzero(changed[:-1])
            rank[new], result[new] = self.merges(symbol[new], symbol[np.minimum(new + 1, len(symbol) - 1)])
        symbol, owner = (np.concatenate(x) for x in zip(*out, strict=True))
        order = np.argsort(owner, kind="stable")
        return symbol[order], owner[order]

    def merged_alone(self, symbols: list[int]) -> list[int]:
        """The same for one long stretch, with a queue of possible merges."""
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        ranks, results = (x.tolist() for x in self.merges(np.array(symbols[:-1]), np.array(symbols[1:])))
        queue = [(r, k, symbols[k], symbols[k + 1], m) for k, (r, m) in enumerate(zip(ranks, results, strict=True)) if r < 2**30]
        heapq.heapify(queue)
        pairs = {}
        while queue:
            _, k, left, right, merged = heapq.heappop(queue)
            follower = after[k]
            if symbols[k] != left or follower >= len(symbols) or symbols[follower] != right:
                continue
            symbols[k], symbols[follower], after[k] = merged, -1, after[follower]
            if after[k] < len(symbols):
                before[after[k]] = k
            for a, b in ((before[k], k), (k, after[k])):
                if a >= 0 and b < len(symbols):
                    pair = symbols[a], symbols[b]
                    if pair not in pairs:
                        rank, result = self.merges(np.array(pair[:1]), np.array(pair[1:]))
                        pairs[pair] = int(rank[0]), int(result[0])
                    if pairs[pair][0] < 2**30:
                        heapq.heappush(queue, (pairs[pair][0], a, *pair, pairs[pair][1]))
        return [s for s in symbols if s >= 0]

    def spelled(self, symbol: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces for symbols, the letters that each covers, and their stretch; letters without a piece become their bytes."""
        unknown = np.flatnonzero(symbol >= len(self.width))
        if not len(unknown):
            return symbol, self.width[symbol], owner
        letter = symbol[unknown] - self.others
        inner = letter < 0
        letter[inner] = self.letters[letter[inner] + len(self.letters)]
        spelling = [chr(c).encode() for c in letter.tolist()]
        sizes = np.ones(len(symbol), np.int64)
        sizes[unknown] = [len(x) for x in spelling]
        ends = running(sizes)
        piece = np.repeat(symbol, sizes)
        width = np.zeros(len(piece), np.int64)
        spelled = ragged(ends[unknown], sizes[unknown])
        piece[spelled] = self.bytes[np.frombuffer(b"".join(spelling), np.uint8)]
        width[ends[1:] - 1] = 1
        whole = np.ones(len(piece), bool)
        whole[spelled] = False
        width[whole] = self.width[piece[whole]]
        return piece, width, np.repeat(owner, sizes)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of all texts, the bytes of its text where each begins and ends, and the number of pieces of every text."""
        letters, where, starts = self.normalize(texts)
        kind = self.kind[letters]
        cut = np.append(True, ~self.joins[kind[:-1], kind[1:]])[: len(letters)]
        cut[starts[:-1]] = cut[starts[1:] - 1] = True
        begins = np.flatnonzero(cut)
        stretches = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(np.append(begins, len(letters)) * 4), pa.py_buffer(letters.astype(np.uint32))])
        different = stretches.dictionary_encode()
        which, unique = different.indices.to_numpy(), different.dictionary
        offsets = np.frombuffer(unique.buffers()[1], np.int64)[: len(unique) + 1] // 4
        symbol, owner = self.merged(np.frombuffer(unique.buffers()[2], np.uint32)[: offsets[-1]].astype(np.int64), offsets)
        piece, width, owner = self.spelled(symbol, owner)
        count = np.bincount(owner, minlength=len(unique))
        # The entry after each text is no letter.
        sizes = count[which]
        sizes[np.searchsorted(begins, starts[1:] - 1)] = 0
        take = ragged(running(count)[which], sizes)
        first = np.repeat(begins, sizes) + within(width, count)[take]
        ends = running(sizes)
        return piece[take], where[first], where[first + width[take]], np.diff(ends[np.searchsorted(begins, starts)])


def within(width: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Letters before each piece in its own stretch, given the number of pieces in every stretch."""
    before = running(width)
    return before[:-1] - np.repeat(before[running(count)[:-1]], count)


def encode(docs: DataFrame, model: PieceModel, end: bool = True) -> DataFrame:
    """``doc_id, ids, begins, ends`` for each row of ``docs(doc_id, text)``: all pieces and the UTF-8 bytes of the text that they cover.

    The pieces are those of the sentencepiece library.  A character without a piece is spelled in bytes, of which the last one
    covers it.  With ``end`` the end piece follows, which covers nothing.  A null text is empty; other columns are dropped.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for part in slices(batches, "text", READ):
            texts = text_array(part.column("text"))
            columns = encoder(texts)
            piece, begin, stop, count = columns
            if end:
                size = np.diff(text_bytes(texts)[1])
                at = np.cumsum(count)
                piece, begin, stop, count = np.insert(piece, at, model.end), np.insert(begin, at, size), np.insert(stop, at, size), count + 1
            offsets = pa.array(running(count), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (piece, begin, stop)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *lists], names=["doc_id", "ids", "begins", "ends"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(pieces, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, begins array<int>, ends array<int>")


def one_byte(error: UnicodeError) -> tuple[str, int]:
    return "\ufffd", error.start + 1


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``encoded`` with the text of its pieces in ``text`` instead of ``ids``, as the sentencepiece library decodes them.

    Bytes that form no character become U+FFFD each.  Null stays null.
    """
    others = [f for f in encoded.schema if f.name not in ("ids", "text")]
    names = [f.name for f in others]

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codecs.register_error("one-byte", one_byte)
        space, trimmed = model.pieces.index(chr(SPACE)) if chr(SPACE) in model.pieces else -1, model.single_spaces
        spelled = [b"" if k == CONTROL else bytes([int(p[3:-1], 16)]) if k == BYTE else b" \xe2\x81\x87 " if k != NORMAL else p.replace(chr(SPACE), " ").encode() for p, k in zip(model.pieces, model.kinds, strict=True)]
        sizes, flat = np.array([len(x) for x in spelled]), np.frombuffer(b"".join(spelled), np.uint8)
        starts = running(sizes)
        leading = np.array([k == NORMAL and p.startswith(chr(SPACE)) for p, k in zip(model.pieces, model.kinds, strict=True)])
        for batch in batches:
            out = []
            for ids in batch.column("ids"):
                if not ids.is_valid:
                    out.append(None)
                    continue
                piece = ids.values.to_numpy()
                data = flat[ragged(starts[piece], sizes[piece])].tobytes()
                # The space that encoding put before the text goes; where texts never start with one, so does that of each leading piece.
                shown = piece[sizes[piece] > 0]
                other = np.flatnonzero(shown != space)[:1]
                cut = int(other[0] + leading[shown[other[0]]]) if len(other) else len(shown)
                if not trimmed:
                    cut = min(cut, int(model.leading_space))
                out.append(data[cut:].decode("utf-8", "one-byte"))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(out, pa.string())], names=[*names, "text"])

    schema = StructType([*others, StructField("text", StringType())])
    return encoded.select(*names, "ids").mapInArrow(texts, schema)
