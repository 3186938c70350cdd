"""Remove passages that an earlier document already has, byte by byte, by sorting suffixes.

A byte goes if it lies in a string of `width` bytes that also starts in a
document with a smaller doc_id.  Comparing every suffix with every other would
move the corpus many times over, so equal strings are first sent to one place
by content: each string of `width` bytes has a smallest gram hash, and equal
strings have the same one.  Consecutive strings that share it travel as one
segment.

1. Every task reduces its documents to their distinct gram hashes; per hash
   range the ones that two documents share are marked in a bitmap.  The bitmap
   has a fixed size: the more shared grams there are, the more strings it lets
   through in vain, but it never drops one.
2. Segments whose hash is marked are sent to their hash range.  A segment that
   repeats one of a smaller document of the same task is settled there and not
   sent, so a passage that a third of all documents share arrives once per task.
   A phrase shorter than `width` that many documents hold in different
   surroundings would gather all of them at its hash.  The segments of such
   crowded hashes are cut into single strings, which go to a range by all their
   bytes: equal ones still meet, and the rest spread out.
3. Per range, deep-shallow sorting (see `suffix_sort`) brings equal strings
   together; all but those of the smallest document are marked as removed.

Defined cases: null and empty texts, and texts under `width` bytes, keep every
byte; of rows that share a doc_id none removes bytes of another; a row without
doc_id keeps every byte and removes none; an empty table gives an empty result.
Only `doc_id` and `text` are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attainment.llm.suffix_sort import sort_suffixes

WIDTH = 50
GRAM = 16
PIECE_BYTES = 2_000_000
RANGE_BYTES = 8_000_000
# A hash with more segments than this is crowded; as many segments make about one range.
CROWD = 100_000
# Hashes with fewer segments in a piece are listed once or twice, whatever their number.
FREQUENT = 8
BITMAP_BITS = 1 << 28
PAD = 64


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes at each position, as uint64."""
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)).astype(np.uint64)
    mixed = words[: len(data) - GRAM + 1] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += words[GRAM - 8: len(data) - 7]
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _smallest(hashes: np.ndarray, window: int) -> np.ndarray:
    """The minimum over each `window` consecutive hashes."""
    size = 1
    while 2 * size <= window:
        hashes = np.minimum(hashes[:-size], hashes[size:])
        size *= 2
    rest = window - size
    return np.minimum(hashes[: len(hashes) - rest], hashes[rest:]) if rest else hashes


class Piece:
    """Whole documents, joined, with the segments of their strings of `width` bytes."""

    def __init__(self, ids: list[int], copies: list[int], texts: list[bytes], width: int):
        order = sorted(range(len(ids)), key=ids.__getitem__)
        self.ids = np.array([ids[i] for i in order], np.int64)
        self.copies = np.array([copies[i] for i in order], np.int64)
        lengths = np.array([len(texts[i]) for i in order], np.int64)
        self.doc_start = np.cumsum(lengths) - lengths
        self.data = np.frombuffer(b"".join([texts[i] for i in order]) + bytes(PAD), np.uint8)
        smallest = _smallest(_gram_hashes(self.data), width - GRAM + 1)
        # Strings start where `width` bytes of their document follow; a segment ends with its hash or document.
        total = int(lengths.sum())
        strings = np.maximum(lengths - width + 1, 0)
        new = np.zeros(total + 1, bool)
        new[1:total] = smallest[1:total] != smallest[: total - 1]
        new[self.doc_start] = True
        new[self.doc_start + strings] = True
        begin = np.flatnonzero(new[:total])
        doc = np.searchsorted(self.doc_start, begin, side="right") - 1
        inside = begin < (self.doc_start + strings)[doc]
        end = np.append(begin[1:], total)[inside]
        self.begin, self.doc = begin[inside], doc[inside]
        self.length = end - self.begin + width - 1
        self.width = width
        # Minimums are small numbers; multiplied out they fill all ranges alike.
        mixed = smallest[self.begin] * np.uint64(0xD6E8FEB86659FD93)
        self.hash = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)

    def strings(self, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, document and hash of each single string of some segments; the hash covers all its bytes."""
        count = self.length[segments] - self.width + 1
        begin = np.arange(count.sum()) + np.repeat(self.begin[segments] - (np.cumsum(count) - count), count)
        grams, mixed = _gram_hashes(self.data), np.zeros(len(begin), np.uint64)
        for offset in (*range(0, self.width - GRAM, GRAM), self.width - GRAM):
            mixed = (mixed ^ grams[begin + offset]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        return begin, np.repeat(self.doc[segments], count), mixed * np.uint64(0xD6E8FEB86659FD93)


def _pieces(batches: Iterator[pa.RecordBatch], width: int, piece_bytes: int) -> Iterator[Piece]:
    ids, copies, texts, size = [], [], [], 0
    for batch in batches:
        for doc_id, copy, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "copy")), batch["text"].cast(pa.binary()).to_pylist()):
            ids.append(doc_id)
            copies.append(copy)
            texts.append(text)
            size += len(text)
            if size >= piece_bytes:
                yield Piece(ids, copies, texts, width)
                ids, copies, texts, size = [], [], [], 0
    if ids:
        yield Piece(ids, copies, texts, width)


def _range(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _by_range(ranges: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Runs of equal numbers in an ascending array."""
    heads = np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1])) if len(ranges) else []
    for begin, end in zip(heads, np.append(heads[1:], len(ranges)) if len(ranges) else []):
        yield int(ranges[begin]), slice(begin, end)


def _hash_rows(pieces: Iterator[Piece], ranges: int) -> Iterator[pa.RecordBatch]:
    """Per piece and range: the low halves of its distinct hashes.  Those that several documents have are
    listed twice, and frequent ones as often as they have different segments."""
    for piece in pieces:
        order = np.lexsort((piece.doc, piece.hash))
        hashes, doc = piece.hash[order], piece.doc[order]
        same = np.append(False, hashes[1:] == hashes[:-1])
        several = np.unique(hashes[1:][same[1:] & (piece.ids[doc[1:]] != piece.ids[doc[:-1]])])
        size = np.diff(np.append(np.flatnonzero(~same), len(hashes)))
        often = order[np.repeat(size >= FREQUENT, size)]
        different = np.unique(np.stack([piece.hash[often], _content(piece.data, piece.begin[often], piece.length[often])]), axis=1)[0]
        # A hash listed twice counts as shared.
        listed = np.sort(np.concatenate([hashes[~same], several, different]))
        rows = [(r, listed[part].astype(np.uint32).tobytes()) for r, part in _by_range(_range(listed, ranges))]
        yield pa.RecordBatch.from_arrays([pa.array([r for r, _ in rows], pa.int32()), pa.array([b for _, b in rows], pa.binary())],
                                         ["range", "hashes"])


def _shared_bits(table: pa.Table, slice_bits: int, crowd: int) -> pa.Table:
    """The bitmap slices of one range: a bit per shared hash, and a bit per byte of these that holds a crowded one."""
    listed = np.sort(np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint32))

    def packed(repeats: int, per_bit: int) -> pa.Array:
        found = listed[repeats:][listed[repeats:] == listed[: max(0, len(listed) - repeats)]].astype(np.uint64)
        bits = np.zeros(slice_bits // per_bit, bool)
        bits[(found * np.uint64(slice_bits) >> np.uint64(32)).astype(np.int64) // per_bit] = True
        return pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())

    return pa.table({"range": table["range"][:1], "shared": packed(1, 1), "crowded": packed(crowd, 8)})


def _bit(bitmap: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _bytes_of(data: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The bytes of many spans, joined."""
    ends = np.cumsum(length)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - (ends - length), length)]


def _content(data: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A number from the length and three words of each segment: equal segments agree in it."""
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    return words[begin] * np.uint64(3) ^ words[begin + length // 2] * np.uint64(5) ^ words[begin + length - 8] ^ length.astype(np.uint64)


def _settled(piece: Piece, begin: np.ndarray, length: np.ndarray, doc: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Segments (in ascending order) that repeat one of a smaller document in the piece: a mask."""
    # Candidates agree in hash, length and three words; their bytes are then compared in full.
    data, sample = piece.data, _content(piece.data, begin, length)
    order = np.lexsort((np.arange(len(begin)), sample, hashes))
    same = np.append(False, (hashes[order][1:] == hashes[order][:-1]) & (sample[order][1:] == sample[order][:-1])
                     & (length[order][1:] == length[order][:-1]))
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    again, model = order[same], order[first[same]]
    smaller = piece.ids[doc[model]] < piece.ids[doc[again]]
    again, model = again[smaller], model[smaller]
    mask = np.zeros(len(begin), bool)
    if len(again):
        equal = _bytes_of(data, begin[again], length[again]) == _bytes_of(data, begin[model], length[model])
        starts = np.cumsum(length[again]) - length[again]
        mask[again[np.logical_and.reduceat(equal, starts)]] = True
    return mask


SEGMENT_SCHEMA = "range int, doc_ids binary, copies binary, counts binary, begins binary, lengths binary, bytes binary"
SPAN_SCHEMA = "doc_id bigint, copy bigint, begin int, end int"


def _segment_rows(pieces: Iterator[Piece], ranges: int, bitmaps) -> Iterator[pa.RecordBatch]:
    """Marked segments by range.  Settled ones travel without their bytes, under negative numbers."""
    shared, crowded = (np.frombuffer(part, np.uint8) for part in bitmaps.value)
    slice_bits = 8 * len(shared) // ranges
    for piece in pieces:
        here = -1 - int(piece.ids[0]) % ranges
        where = _range(piece.hash, ranges)
        low = piece.hash & np.uint64(0xFFFFFFFF)
        bit = where * slice_bits + (low * np.uint64(slice_bits) >> np.uint64(32)).astype(np.int64)
        marked = _bit(shared, bit)
        settled = _settled(piece, piece.begin, piece.length, piece.doc, piece.hash)
        where[settled] = here
        crowd = marked & ~settled & _bit(crowded, bit >> 3)
        chosen = (marked | settled) & ~crowd
        begin, length, doc, where = piece.begin[chosen], piece.length[chosen], piece.doc[chosen], where[chosen]
        if crowd.any():
            single, owner, hashes = piece.strings(np.flatnonzero(crowd))
            whole = np.full(len(single), piece.width)
            target = np.where(_settled(piece, single, whole, owner, hashes), here, _range(hashes, ranges))
            begin, length, doc, where = map(np.concatenate, ((begin, single), (length, whole), (doc, owner), (where, target)))
        order = np.lexsort((begin, where))
        begin, length, doc, where = begin[order], length[order], doc[order], where[order]
        rows = []
        for r, part in _by_range(where):
            docs, counts = np.unique(doc[part], return_counts=True)
            text = b"" if r < 0 else _bytes_of(piece.data, begin[part], length[part]).tobytes()
            rows.append((r, piece.ids[docs].tobytes(), piece.copies[docs].tobytes(), counts.astype(np.int32).tobytes(),
                         (begin[part] - piece.doc_start[doc[part]]).astype(np.int32).tobytes(), length[part].astype(np.int32).tobytes(), text))
        yield pa.RecordBatch.from_arrays([pa.array([row[0] for row in rows], pa.int32()),
                                          *[pa.array([row[k] for row in rows], pa.binary()) for k in range(1, 7)]],
                                         [part.split()[0] for part in SEGMENT_SCHEMA.split(", ")])


def _joined(rows: list[dict]) -> dict[str, np.ndarray]:
    kinds = {"doc_ids": np.int64, "copies": np.int64, "counts": np.int32, "begins": np.int32, "lengths": np.int32, "bytes": np.uint8}
    found = {name: np.frombuffer(b"".join([row[name] for row in rows]), kind) for name, kind in kinds.items()}
    return found | {name: np.repeat(found[name], found["counts"]) for name in ("doc_ids", "copies")}


def _span_table(doc_ids: np.ndarray, copies: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc_ids), pa.array(copies), pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32))],
                                      ["doc_id", "copy", "begin", "end"])


def _removed_spans(table: pa.Table, width: int) -> pa.RecordBatch:
    """Where the strings of one range repeat a smaller document."""
    s = _joined(table.to_pylist())
    if table["range"][0].as_py() < 0:
        return _span_table(s["doc_ids"], s["copies"], s["begins"], s["begins"] + s["lengths"])
    lengths = s["lengths"].astype(np.int64)
    strings = lengths - width + 1
    segment = np.repeat(np.arange(len(lengths)), strings)
    offset = np.arange(len(segment)) - np.repeat(np.cumsum(strings) - strings, strings)
    starts = (np.cumsum(lengths) - lengths)[segment] + offset
    order, group = sort_suffixes(s["bytes"], starts, width)
    ids = s["doc_ids"][segment[order]]
    heads = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.zeros(0, np.int64)
    least = np.repeat(np.minimum.reduceat(ids, heads), np.diff(np.append(heads, len(ids)))) if len(ids) else ids
    repeated = np.sort(order[ids > least])
    # Neighbouring strings of a segment make one span.
    new = np.append(True, (repeated[1:] != repeated[:-1] + 1) | (segment[repeated[1:]] != segment[repeated[:-1]]))[: len(repeated)]
    first, last = repeated[new], repeated[np.append(new[1:], True)[: len(repeated)]]
    at = segment[first]
    return _span_table(s["doc_ids"][at], s["copies"][at], s["begins"][at] + offset[first], s["begins"][at] + offset[last] + width)


def _documents(docs: DataFrame) -> DataFrame:
    """doc_id, text, and a hash of the text that tells rows with the same doc_id apart."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(text).alias("copy"), text.alias("text"))


def _segment_sender(texts: DataFrame, width: int, ranges: int, bitmap_bits: int, piece_bytes: int,
                    crowd: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Find shared and crowded hashes; returns the function that turns texts into segments by range."""
    slice_bits = max(64, bitmap_bits // ranges // 64 * 64)
    hashes = texts.mapInArrow(lambda batches: _hash_rows(_pieces(batches, width, piece_bytes), ranges), "range int, hashes binary")
    slices = {row["range"]: row for row in hashes.groupBy("range").applyInArrow(
        lambda table: _shared_bits(table, slice_bits, crowd), "range int, shared binary, crowded binary").collect()}
    bitmaps = texts.sparkSession.sparkContext.broadcast([
        b"".join(bytes(slices[r][name]) if r in slices else bytes(slice_bits // per_byte) for r in range(ranges))
        for name, per_byte in (("shared", 8), ("crowded", 64))])
    return lambda batches: _segment_rows(_pieces(batches, width, piece_bytes), ranges, bitmaps)


def repeated_spans(docs: DataFrame, width: int = WIDTH, bitmap_bits: int = BITMAP_BITS, piece_bytes: int = PIECE_BYTES,
                   range_bytes: int = RANGE_BYTES, crowd: int = CROWD) -> DataFrame:
    """doc_id, copy, begin, end: byte spans to remove; they may overlap.

    The sizes decide only how the work is dealt, not its result.
    """
    texts = _documents(docs).filter((F.octet_length("text") >= width) & F.col("doc_id").isNotNull())
    total = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    ranges = 1 + total // range_bytes
    segments = texts.mapInArrow(_segment_sender(texts, width, ranges, bitmap_bits, piece_bytes, crowd), SEGMENT_SCHEMA)
    return segments.groupBy("range").applyInArrow(
        lambda table: pa.Table.from_batches([_removed_spans(table, width)]), SPAN_SCHEMA)


def _cut(text: bytes, spans: list[dict]) -> tuple[int, int, bytes]:
    """Removed bytes, maximal removed runs, and what is left."""
    kept, end, runs, removed = [], 0, 0, 0
    for span in sorted(spans, key=lambda s: s["begin"]):
        if span["begin"] > end or not runs:
            kept.append(text[end: span["begin"]])
            runs, end = runs + 1, span["begin"]
        if span["end"] > end:
            removed, end = removed + span["end"] - end, span["end"]
    return removed, runs, b"".join([*kept, text[end:]])


def remove_repeats(docs: DataFrame, width: int = WIDTH, **sizes: int) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept (the
    remaining bytes, joined).  For `sizes` see `repeated_spans`."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            found = [_cut(text, spans or []) for text, spans in zip(texts, batch["spans"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, texts), pa.int64()), *[pa.array([f[k] for f in found], kind)
                 for k, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))]],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    spans = repeated_spans(docs, width, **sizes).groupBy("doc_id", "copy").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    return (_documents(docs).join(spans, ["doc_id", "copy"], "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))
