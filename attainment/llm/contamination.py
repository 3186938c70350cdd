"""Find benchmark text in training documents with suffix arrays.

Each task turns its documents, some thousand at a time, into word numbers of
the benchmark's vocabulary and sorts their suffixes.  Every benchmark suffix of
`window` words is then found in that array by binary search: the range it falls
into lists all places where the documents repeat it word for word.  Places that
continue each other make the longest match.  Suffixes that no benchmark window
can start (their first words are not in it) are left out of the array.

The benchmark is a stated set of queries.  It goes to the tasks in blocks of
bounded size, and every block is searched in all documents.

Defined cases: null and empty texts have no words, match nothing and stay;
an item with fewer words than a window is searched whole, an item without
words never; repeated items count once, and an item without id has the id '';
copies of a document are searched on their own; without a benchmark nothing
matches.  Columns other than `doc_id`, `text` and `item_id` may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attainment.sources.workspace import ensure_checkpoint_dir

WINDOW = 10
BLOCK_BYTES = 1 << 21  # of benchmark text, held by every worker; one block at a time
SHARD_BYTES = 4_000_000
# ASCII other than letters and digits separates words; capitals become small.
FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).translate(
    bytes(c + 32 if 65 <= c <= 90 else c for c in range(256)))


def words(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


class Queries:
    """The distinct windows of a block of benchmark items, as word numbers."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.window = window
        self.number: dict[bytes, int] = {}
        self.items: list[str] = []
        found: dict[bytes, tuple[int, int, set[int]]] = {}  # window: its first place in the benchmark, length, items
        place = 0
        for index, (item, text) in enumerate(items):
            self.items.append(item)
            numbers = np.array([self.number.setdefault(w, len(self.number) + 1) for w in words(text)], ">u4")
            length = min(window, len(numbers))
            for start in range(len(numbers) - length + 1 if length else 0):
                found.setdefault(numbers[start: start + length].tobytes(), (place + start, length, set()))[2].add(index)
            place += len(numbers) + 1
        self.keys = sorted(found)
        self.details = [found[k] for k in self.keys]
        # The shortest window that starts with each word.
        self.shortest = np.full(len(self.number) + 1, np.iinfo(np.int64).max)
        for key, (_, length, _) in found.items():
            first = int.from_bytes(key[:4], "big")
            self.shortest[first] = min(self.shortest[first], length)
        width = 4 * window
        self.low = np.array(self.keys, f"S{width}")
        self.high = np.array([k.ljust(width, b"\xff") for k in self.keys], f"S{width}")


def search(texts: list[bytes], queries: Queries) -> list[tuple[int, np.ndarray, set[int], int]]:
    """Per text: its number of words, which of them lie in a match, the items matched, and the longest match."""
    number = queries.number.get
    split = [words(t) for t in texts]
    sizes = np.array([len(w) for w in split], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1  # a 0 ends each document
    ids = np.fromiter((i for ws in split for i in (*[number(w, 0) for w in ws], 0)), np.int64, int(sizes.sum()) + len(split))
    ids = np.append(ids, np.zeros(queries.window, np.int64))
    zeros = np.flatnonzero(ids == 0)
    known = np.flatnonzero(ids)
    run = zeros[np.searchsorted(zeros, known)] - known  # known words from here on
    useful = run >= queries.shortest[ids[known]]
    suffixes, run = known[useful], run[useful]
    columns = np.arange(queries.window)
    keys = np.where(columns < run[:, None], ids[suffixes[:, None] + columns], 0).astype(">u4").view(f"S{4 * queries.window}")[:, 0]
    order = np.argsort(keys, kind="stable")
    suffix_array, keys = suffixes[order], keys[order]
    first, last = np.searchsorted(keys, queries.low, "left"), np.searchsorted(keys, queries.high, "right")
    edges = np.zeros(len(ids) + 1, np.int64)
    items: dict[int, set[int]] = {}
    places, origins, lengths = [], [], []
    for q in np.flatnonzero(last > first).tolist():
        origin, length, owners = queries.details[q]
        at = suffix_array[first[q]: last[q]]
        edges[at] += 1
        edges[at + length] -= 1
        for doc in np.unique(np.searchsorted(starts, at, "right") - 1).tolist():
            items.setdefault(doc, set()).update(owners)
        places.append(at)
        origins.append(at - origin)
        lengths.append(np.full(len(at), length))
    longest = np.zeros(len(texts), np.int64)
    if places:
        place, diagonal, length = map(np.concatenate, (places, origins, lengths))
        by = np.lexsort((place, diagonal))
        place, diagonal, length = place[by], diagonal[by], length[by]
        heads = np.flatnonzero(np.append(True, (np.diff(place) != 1) | (np.diff(diagonal) != 0)))
        tails = np.append(heads[1:], len(place)) - 1
        np.maximum.at(longest, np.searchsorted(starts, place[heads], "right") - 1, place[tails] - place[heads] + length[tails])
    hit = np.cumsum(edges) > 0
    return [(int(n), hit[s: s + n], items.get(doc, set()), int(longest[doc]))
            for doc, (s, n) in enumerate(zip(starts.tolist(), sizes.tolist()))]


def _searched(texts: list[bytes], queries: Queries) -> Iterator[tuple[int, np.ndarray, set[int], int]]:
    """`search` over shards of bounded size."""
    shard, size = [], 0
    for text in texts:
        shard.append(text)
        size += len(text)
        if size >= SHARD_BYTES:
            yield from search(shard, queries)
            shard, size = [], 0
    if shard:
        yield from search(shard, queries)


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]


def query_blocks(benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> Iterator[Queries]:
    """The benchmark in blocks of about `block_bytes` of text, one at a time."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    for number in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).toArrow()
        yield Queries(sorted(zip(rows["item_id"].to_pylist(), rows["text"].cast(pa.binary()).to_pylist())), window)


def _finished(found: DataFrame, shared: Broadcast) -> DataFrame:
    """What was found so far, written out, so that the block behind it can leave all memories before the next one."""
    ensure_checkpoint_dir(found.sparkSession)
    written = found.checkpoint()
    shared.destroy()
    return written


MATCH_SCHEMA = "doc_id bigint, text string, n_words bigint, hit_words array<int>, items array<string>, longest_match bigint"


def find_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: doc_id, n_words, hit_words (positions of words inside a match), items (ids of
    the items matched, sorted) and longest_match (in words)."""
    none = {"hit_words": "array<int>", "items": "array<string>"}
    found = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        F.lit(0).cast("bigint").alias("n_words"), *[F.array().cast(kind).alias(name) for name, kind in none.items()],
                        F.lit(0).cast("bigint").alias("longest_match"))
    for number, block in enumerate(query_blocks(benchmark, window, block_bytes)):
        found = _finished(found, shared) if number else found
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def matched(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            queries = shared.value
            for batch in batches:
                rows = list(_searched(_texts(batch), queries))
                hits = [np.union1d(old, np.flatnonzero(r[1])).astype(np.int32) if old or r[2] else []
                        for old, r in zip(batch["hit_words"].to_pylist(), rows)]
                items = [sorted({*old, *(queries.items[i] for i in r[2])}) for old, r in zip(batch["items"].to_pylist(), rows)]
                longest = np.maximum(batch["longest_match"].to_numpy(), [r[3] for r in rows])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["text"], pa.array([r[0] for r in rows], pa.int64()), pa.array(hits, pa.list_(pa.int32())),
                     pa.array(items, pa.list_(pa.string())), pa.array(longest, pa.int64())],
                    ["doc_id", "text", "n_words", "hit_words", "items", "longest_match"])

        found = found.mapInArrow(matched, MATCH_SCHEMA)
    return found.drop("text")


def without_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents, all columns as they are, in which no benchmark window occurs."""
    for number, block in enumerate(query_blocks(benchmark, window, block_bytes)):
        docs = _finished(docs, shared) if number else docs
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not r[2] for r in _searched(_texts(batch), shared.value)], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
