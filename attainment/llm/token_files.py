"""Token files: every document as token ids, in document order, as wavelet-matrix shards.

`write_token_files` range-partitions the documents by id, encodes them and
writes shards of about `SHARD_TOKENS` ids through Spark's own Parquet writer,
so a lost executor only means that a task runs again.  Each row of the files is
one shard: its place in the order, its document ids and their token counts, and
the wavelet matrix of its ids, which answers access, counting and occurrence
lookups without any other file.  `read_token_files` decodes the shards again.

Defined cases: a null or empty text is a document with only the end id; rows
that share a doc_id (copies) stay separate documents, ordered by text; a null
doc_id comes first; an empty table gives no shard and no document.  Only
`doc_id` and `text` are read, so other columns may have any name.  A vocabulary
that keeps white space is refused.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attainment.llm.wavelet import WaveletMatrix, build

SHARD_TOKENS = 1 << 20
CACHED_WORDS = 500_000
JOINED_WORDS = 10_000
PIECE_BYTES = 4 << 20
# A word that is one run of Latin letters, then ASCII punctuation other than an apostrophe.
LETTERS_THEN_MARKS = r"^(?P<letters>[a-zA-ZÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-&(-/:-@\[-`{-~]*)$"

SHARD_SCHEMA = ("part int, seq int, doc_ids array<bigint>, doc_tokens array<int>, n_tokens bigint, planes binary")
READ_SCHEMA = "part int, seq int, position int, doc_id bigint, shard_start bigint, n_tokens bigint, ids_crc32 bigint"


class Lookup:
    """Remembers what `learn` gave for distinct strings, in Arrow arrays.

    These take a fraction of the memory of a dict.  At `size` strings, only
    those of the last call are kept.
    """

    def __init__(self, learn: Callable[[pa.Array], pa.Array], size: int):
        self.learn, self.size = learn, size
        self.keys, self.values = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def __call__(self, keys: pa.Array) -> pa.Array:
        places = pc.index_in(keys, value_set=self.keys)
        unknown = places.is_null()
        new = keys.filter(unknown)
        values = pa.concat_arrays([self.values, self.learn(new)]) if len(new) else self.values
        found = values.take(pc.replace_with_mask(places, unknown, pa.array(range(len(self.keys), len(values)), pa.int32())))
        if len(values) > self.size:
            self.keys, self.values = keys, found
        elif len(new):
            self.keys, self.values = pa.concat_arrays([self.keys, new]), values
        return found


class WordEncoder:
    """Encodes texts with a vocabulary that drops white space and marks the ends of words.

    Most words are letters with some punctuation after them, where such a
    vocabulary also splits.  Each distinct run of letters, run of punctuation or
    other word goes through the tokenizer once and is then looked up; new runs of
    letters are encoded many at a time and told apart by the marked ends.  The
    lookups have a fixed size, which bounds a worker's memory.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        if not suffix:
            raise ValueError("token files need a vocabulary that drops white space and marks the ends of words")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.bits = max(1, (tokenizer.get_vocab_size() - 1).bit_length())
        self.kind = np.dtype("<u2" if self.bits <= 16 else "<u4")
        self.tokenizer, self.ends_word = tokenizer, np.zeros(tokenizer.get_vocab_size(), bool)
        self.ends_word[[number for token, number in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.letters, self.others = Lookup(self._letters, CACHED_WORDS), Lookup(self._each, CACHED_WORDS)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, packed as little-endian integers of `kind`.

        The words of all texts are told apart and put together again by Arrow;
        only the distinct ones are looked up here.
        """
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        ids = _by_distinct(self._words, split.flatten())
        _, offsets, data = ids.buffers()
        places = np.frombuffer(offsets, np.int64)[ids.offset + split.offsets.to_numpy() - split.offsets[0].as_py()].tolist() if len(ids) else [0] * (len(texts) + 1)
        packed = memoryview(data) if data else b""
        return [bytes(packed[a:b]) for a, b in zip(places, places[1:])]

    def _words(self, words: pa.Array) -> pa.Array:
        parts = pc.extract_regex(pc.ascii_lower(words), LETTERS_THEN_MARKS)
        plain = parts.is_valid()
        letters, marks = parts.filter(plain).flatten()
        ids = pc.binary_join_element_wise(_by_distinct(self.letters, letters), _by_distinct(self.others, marks),
                                          pa.scalar(b"", pa.large_binary()))
        odd = pc.invert(plain)
        order = np.argsort(np.concatenate([np.flatnonzero(plain), np.flatnonzero(odd)]))
        return pa.concat_arrays([ids, self.others(words.filter(odd))]).take(pa.array(order))

    def _letters(self, runs: pa.Array) -> pa.Array:
        """The ids of runs of letters, many of them encoded as one text."""
        texts = (" ".join(runs.slice(at, JOINED_WORDS).to_pylist()) for at in range(0, len(runs), JOINED_WORDS))
        ids = np.concatenate([np.array(self.tokenizer.encode_batch_fast([t], add_special_tokens=False)[0].ids, self.kind) for t in texts])
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(runs):
            raise ValueError("the vocabulary does not mark the end of every word")
        return self._packed(ids, ends)

    def _each(self, words: pa.Array) -> pa.Array:
        """The ids of words, each encoded as a text of its own."""
        found = [f.ids for f in self.tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        return self._packed(np.array(list(chain.from_iterable(found)), self.kind), np.cumsum([len(f) for f in found], dtype=np.int64))

    def _packed(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        offsets = np.concatenate([[0], ends]).astype(np.int64) * self.kind.itemsize
        return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])


def _by_distinct(lookup: Callable[[pa.Array], pa.Array], strings: pa.Array) -> pa.Array:
    """Look up each distinct string once."""
    coded = strings.dictionary_encode()
    return lookup(coded.dictionary).take(coded.indices)


_ENCODERS: dict[int, WordEncoder] = {}


def _encoder(tokenizer_json: str) -> WordEncoder:
    """This worker's encoder, kept between tasks; one vocabulary at a time."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(tokenizer_json)
    return _ENCODERS[key]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows with about `PIECE_BYTES` of text at a time, as splitting into words takes many times that memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False)
        cuts = (np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // PIECE_BYTES)) + 1).tolist()
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def _shards(batches: Iterator[pa.RecordBatch], vocabulary, end_id: int, shard_tokens: int) -> Iterator[pa.RecordBatch]:
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from pyspark import TaskContext

    encoder = _encoder(vocabulary.value)
    end = np.array([end_id], encoder.kind).tobytes()
    part, seq, size = TaskContext.get().partitionId(), 0, 0
    ids: list[int | None] = []
    tokens: list[bytes] = []

    def shard() -> pa.RecordBatch:
        counts = [len(t) // encoder.kind.itemsize for t in tokens]
        planes = build(np.frombuffer(b"".join(tokens), encoder.kind), encoder.bits)
        return pa.RecordBatch.from_arrays([
            pa.array([part], pa.int32()), pa.array([seq], pa.int32()), pa.array([ids], pa.list_(pa.int64())),
            pa.array([counts], pa.list_(pa.int32())), pa.array([sum(counts)], pa.int64()),
            pa.array([planes], pa.binary())], ["part", "seq", "doc_ids", "doc_tokens", "n_tokens", "planes"])

    for batch in _pieces(batches):
        for doc_id, packed in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
            ids.append(doc_id)
            tokens.append(packed + end)
            size += len(packed) // encoder.kind.itemsize + 1
            if size >= shard_tokens:
                yield shard()
                seq, size, ids, tokens = seq + 1, 0, [], []
    if ids:
        yield shard()


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str,
                      shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the documents' token ids to a new folder, in ascending order of doc_id."""
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    ordered = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    shards = ordered.mapInArrow(lambda batches: _shards(batches, vocabulary, end_id, shard_tokens), SHARD_SCHEMA)
    shards.write.option("compression", "none").parquet(folder)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
            ids = WaveletMatrix(row["planes"]).decode().astype("<u4")
            counts = np.array(row["doc_tokens"], np.int64)
            starts = np.cumsum(counts) - counts
            sums = [zlib.crc32(ids[s: s + n]) for s, n in zip(starts.tolist(), counts.tolist())]
            n = len(counts)
            yield pa.RecordBatch.from_arrays([
                pa.array([row["part"]] * n, pa.int32()), pa.array([row["seq"]] * n, pa.int32()),
                pa.array(range(n), pa.int32()), pa.array(row["doc_ids"], pa.int64()), pa.array(starts),
                pa.array(counts), pa.array(sums, pa.int64())],
                ["part", "seq", "position", "doc_id", "shard_start", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the shards: doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (of its ids as little-endian 32-bit integers)."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(folder)
    sizes = shards.select("part", "seq", "n_tokens")
    # Running totals in two levels, over parts and within each, so no task sees all shards.
    before_part = (sizes.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
                   .select("part", (F.sum("_n").over(Window.orderBy("part")) - F.col("_n")).alias("_part_start")))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("seq")) - F.col("n_tokens")
    starts = (sizes.withColumn("_shard_before", within).join(before_part, "part")
              .select("part", "seq", (F.col("_part_start") + F.col("_shard_before")).alias("_before")))
    return (shards.mapInArrow(_documents, READ_SCHEMA).join(starts, ["part", "seq"])
            .select("doc_id", (F.col("_before") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32"))
