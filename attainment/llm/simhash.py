"""Near-duplicates by SimHash: link fingerprints that differ in a few bits.

Each text becomes a 64-bit fingerprint of its word shingles.  Two fingerprints
that differ in at most three bits differ in at most three of their eight bytes,
so at least five bytes agree, position by position, and one half of the
fingerprint has three that agree.  The inverted index therefore lists every
fingerprint under each triple of positional bytes of either half (eight
entries); pairs that meet there are tallied by shared positional bytes, kept if
they reach the guaranteed minimum, and verified bit by bit.

A posting list that many fingerprints share is cut into blocks, compared block
by block in separate tasks.  Every task returns a spanning forest of the links
it finds, never all pairs, which leaves the components whole.

Defined cases: null and empty texts have fingerprint 0 and link like others;
copies of a row each get a row; an empty table gives an empty result.  A row
without doc_id is linked, but never names its component.  Only `doc_id` and
`text` are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attainment.operators.components import connected_components
from attainment.sources.workspace import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BLOCK = 4096
BROADCAST_ROWS = 100_000
TRIPLES = [t for half in (range(4), range(4, 8)) for t in combinations(half, 3)]
# Bits of each byte value, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text (UTF-8), as a signed 64-bit integer."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-1].tolist()]
    last = (ends - 1).tolist()
    spans = zip(starts, last[shingle_words - 1:]) if len(words) >= shingle_words else [(0, len(joined))]
    hashes = np.array([xxh64_intdigest(joined[s:e], SEED) for s, e in spans], np.uint64)
    values = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(values[:, k], minlength=256) @ BYTE_BITS for k in range(8)])
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_hash and fingerprint (bigint) of every row."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t or b"", shingle_words) for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(found, pa.int64())], ["doc_id", "text_hash", "fingerprint"])

    text = F.col("text").cast("string")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    return texts.mapInArrow(hashed, "doc_id bigint, text_hash bigint, fingerprint bigint")


def _links(values: np.ndarray, groups: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between values of one group; groups are runs."""
    n = len(values)
    end = np.searchsorted(groups, groups, side="right")
    root = np.arange(n)
    found: list[tuple[int, int]] = []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    here, step = np.arange(n), 1
    while len(here := here[here + step < end[here]]):
        differing = values[here] ^ values[here + step]
        shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        near = here[(shared >= 8 - max_bits) & (np.bitwise_count(differing.view(np.uint64)) <= max_bits)]
        near = near[root[near] != root[near + step]]
        for i in near.tolist():
            a, b = find(i), find(i + step)
            if a != b:
                root[max(a, b)] = min(a, b)
                found.append((i, i + step))
        if len(near):
            while (root != root[root]).any():
                root = root[root]
        step += 1
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return values[pairs[:, 0]], values[pairs[:, 1]]


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all fingerprints within `max_bits` bits, from a column of distinct ones."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the index guarantees a shared triple of bytes only up to 3 differing bits")
    # A byte triple as one number: the masked fingerprint, told apart from other triples by its number.
    masks = [int.from_bytes(bytes(255 * (k in t) for k in range(8)), "little", signed=True) for t in TRIPLES]
    keys = F.array(*[F.struct(F.lit(n).alias("triple"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes"))
                     for n, m in enumerate(masks)])
    postings = distinct.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.triple", "key.bytes")
    busy = (postings.groupBy("triple", "bytes").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > block)
            .select("triple", "bytes", F.ceil(F.col("n") / block).cast("int").alias("blocks")).checkpoint())
    if busy.count() <= BROADCAST_ROWS:
        busy = F.broadcast(busy)
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    lists = (postings.join(busy, ["triple", "bytes"], "left").withColumn("_own", own)
             .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .groupBy("triple", "bytes", F.least("_own", "_other").alias("_i"), F.greatest("_own", "_other").alias("_j"))
             .agg(F.collect_list("fingerprint").alias("members")).filter(F.size("members") > 1).select("members"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"]
            groups = np.repeat(np.arange(len(members)), members.value_lengths().to_numpy())
            a, b = _links(members.flatten().to_numpy(), groups, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return lists.mapInArrow(compared, "a bigint, b bigint")


def _with_component(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The fingerprinted rows with their component, named by one of its fingerprints."""
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    distinct = marked.select("fingerprint").distinct().checkpoint()
    components = connected_components(linked_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    return marked.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document: doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id
    that a chain of links reaches."""
    found = _with_component(docs, shingle_words, max_bits)
    first = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(first, "component").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each component, all columns as they are: the one with the smallest doc_id (null
    last), and among rows that repeat it the one whose text has the smallest hash."""
    place = [F.col("doc_id").isNull().alias("_none"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("_id")]
    kept = (_with_component(docs, shingle_words, max_bits).groupBy("component")
            .agg(F.min(F.struct(*place, F.col("text_hash").alias("_text"))).alias("kept")).select("kept.*"))
    keyed = docs.withColumns({"_none": place[0], "_id": place[1], "_text": F.xxhash64(F.col("text").cast("string"))})
    return keyed.join(kept, ["_none", "_id", "_text"], "left_semi").dropDuplicates(["_none", "_id", "_text"]).select(*docs.columns)
