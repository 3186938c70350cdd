"""The trie of conversation openings: what conversations share, turn by turn.

A node is a distinct sequence of first turns.  It is known by its depth and a
128-bit hash, built from hashes of the single turns that carry their position,
so a parent's hash follows from its child's.

Totals over subtrees are formed by time-forward processing.  Nodes are sorted
from the deepest level up; each takes the messages of its children from a
priority queue, adds its own share and leaves a message for its parent.  The
queue keeps a fixed number of messages in memory and spills the others.  This
runs first within shards, in parallel: a shard is a subtree whose top is begun
by few conversations, so however many conversations begin alike, shards stay
small.  The totals of the shards' tops, added up per parent, then pass through
the few busy nodes above them in the same way.

Defined cases: turns are taken in order of `turn` (null first), then role and
text; a null role or text counts as empty; repeated rows are turns of their
own; rows without conv_id are left out; without conversations there is no node.
Only `conv_id`, `turn`, `role` and `text` are read.
"""

from __future__ import annotations

import struct
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attainment.operators.joins import BROADCAST_MAX_ROWS, bounded_broadcast
from attainment.sources.workspace import ensure_checkpoint_dir

SHARD_CONVERSATIONS = 100  # that begin with a shard's top, or more where busy nodes would be too many to broadcast
QUEUE_MESSAGES = 500_000
NODE = ("depth", "high", "low")
PARENT = ("parent_high", "parent_low")
TOTALS = ("n_children", "n_leaves", "saved_bytes")


class SpillingQueue:
    """A priority queue of messages: tuples of five whole numbers, smallest first.

    When `limit` messages are in memory they are written, sorted, to an unnamed
    temporary file that vanishes with the task, and read back as they come up.
    """

    ENTRY = struct.Struct("<5q")

    def __init__(self, limit: int = QUEUE_MESSAGES):
        self.limit = limit
        self.memory: list[tuple] = []
        self.runs: list[tuple] = []  # (next message, number of the run, the rest of it)
        self.spilled = 0

    def push(self, message: tuple) -> None:
        if len(self.memory) >= self.limit:
            self._spill()
        heappush(self.memory, message)

    def _spill(self) -> None:
        file = tempfile.TemporaryFile()
        for message in sorted(self.memory):
            file.write(self.ENTRY.pack(*message))
        file.seek(0)
        self.memory.clear()
        self.spilled += 1
        self._advance(self.spilled, self._read(file))

    def _read(self, file) -> Iterator[tuple]:
        with file:
            while block := file.read(self.ENTRY.size * 4096):
                yield from self.ENTRY.iter_unpack(block)

    def _advance(self, number: int, run: Iterator[tuple]) -> None:
        if message := next(run, None):
            heappush(self.runs, (message, number, run))

    def pop_for(self, place: tuple) -> Iterator[tuple]:
        """Take out the messages whose first three numbers are `place`, the smallest that are left."""
        while self.memory and self.memory[0][:3] == place:
            yield heappop(self.memory)
        while self.runs and self.runs[0][0][:3] == place:
            message, number, run = heappop(self.runs)
            yield message
            self._advance(number, run)


def _pass_upwards(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Complete the totals of nodes that come deepest first.

    They arrive with what was already gathered below them.  A node whose parent
    lies elsewhere (`is_top`) leaves no message.
    """
    waiting = SpillingQueue(limit)
    for batch in batches:
        found = []
        columns = [batch[name].to_pylist() for name in (*NODE, *PARENT, "own_bytes", "is_top", *TOTALS)]
        for depth, high, low, parent_high, parent_low, own, is_top, children, leaves, saved in zip(*columns):
            for message in waiting.pop_for((-depth, high, low)):
                children, leaves, saved = children + 1, leaves + message[3], saved + message[4]
            leaves, saved = leaves or 1, saved + own
            found.append((children, leaves, saved))
            if not is_top:
                waiting.push((1 - depth, parent_high, parent_low, leaves, saved))
        totals = zip(*found) if found else [[]] * 3
        kept = [name for name in batch.schema.names if name not in TOTALS]
        yield pa.RecordBatch.from_arrays([*[batch[name] for name in kept], *[pa.array(t, pa.int64()) for t in totals]],
                                         [*kept, *TOTALS])


def _totals(nodes: DataFrame, limit: int) -> DataFrame:
    """The nodes of each partition, which holds whole shards, with complete totals."""
    kept = [name for name in nodes.columns if name not in TOTALS]
    ordered = nodes.select(*kept, *TOTALS).sortWithinPartitions(F.col("depth").desc(), "high", "low")
    return ordered.mapInArrow(lambda batches: _pass_upwards(batches, limit), ordered.schema)


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: its conversation, the node it leads to, that node's parent, the bytes of its text."""
    clean = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn",
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    step = lambda half: F.xxhash64(F.lit(half), F.col("depth"), F.col("role"), F.col("text"))
    return (clean.withColumn("depth", F.row_number().over(order).cast("bigint"))
            .withColumns({"_high": step("high"), "_low": step("low"), "n_bytes": F.octet_length("text").cast("bigint")})
            .withColumns({"high": F.bit_xor("_high").over(so_far), "low": F.bit_xor("_low").over(so_far)})
            .select("conv_id", *NODE, F.col("high").bitwiseXOR(F.col("_high")).alias("parent_high"),
                    F.col("low").bitwiseXOR(F.col("_low")).alias("parent_low"), "n_bytes"))


@dataclass(frozen=True)
class PrefixTrie:
    """`nodes`: one row per node.  `ends`: for each conversation (conv_id) the node that it ends at.

    A node has depth, high and low (these three name it), conv_id (its smallest
    member), parent_conv_id, n_convs (members), n_children, n_leaves (childless
    nodes in its subtree) and saved_bytes (text that storing each node's last
    turn once would save in its subtree).
    """

    nodes: DataFrame
    ends: DataFrame


def _with_parents(children: DataFrame, parents: DataFrame) -> DataFrame:
    above = parents.select((F.col("depth") + 1).alias("depth"), F.col("high").alias("parent_high"),
                           F.col("low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id"))
    return children.join(above, ["depth", *PARENT], "left")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_conversations: int = SHARD_CONVERSATIONS,
               queue_messages: int = QUEUE_MESSAGES) -> PrefixTrie:
    """The trie of all conversations in `turns`; `conversations` (conv_id) may name others without turns."""
    ensure_checkpoint_dir(turns.sparkSession)
    rows = _prefixes(turns).checkpoint()
    last = rows.groupBy("conv_id").agg(F.max_by(F.struct(*NODE), "depth").alias("_node"))
    if conversations is not None:
        named = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
        last = last.join(named, "conv_id", "full")
    at = lambda part: F.coalesce(F.col(f"_node.{part}"), F.lit(0).cast("bigint")).alias(part)
    ends = last.select("conv_id", *[at(part) for part in NODE])

    zero = F.lit(0).cast("bigint")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("conv_id").alias("n_convs")).filter("n_convs > 0").select(
        *[zero.alias(c) for c in (*NODE, *PARENT)], "conv_id", "n_convs", zero.alias("own_bytes"))
    deeper = (rows.groupBy(*NODE, *PARENT, "n_bytes").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
              .select(*NODE, *PARENT, "conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("own_bytes")))
    nodes = root.unionAll(deeper).checkpoint()

    # Nodes of one depth share the conversations, so at most turns / few nodes begin more than `few` of them.
    n_turns = rows.count()
    few = max(shard_conversations, n_turns // BROADCAST_MAX_ROWS)
    is_busy = (F.col("depth") == 0) | (F.col("n_convs") > few)
    busy = nodes.filter(is_busy)
    small = lambda table: bounded_broadcast(table, n_turns // few + 1)
    # A conversation's shard is the first node on its way that is not busy.
    first_quiet = F.min_by(F.struct("high", "low"), F.when(F.col("_busy").isNull(), F.col("depth")))
    shards = (rows.join(small(busy.select(*NODE, F.lit(True).alias("_busy"))), [*NODE], "left")
              .groupBy("conv_id").agg(first_quiet.alias("_shard")))
    nothing = {name: zero for name in TOTALS}
    quiet = (nodes.filter(~is_busy).join(shards, "conv_id").repartition("_shard")
             .withColumn("is_top", F.struct("high", "low") == F.col("_shard")).drop("_shard").withColumns(nothing))
    quiet = _totals(quiet, queue_messages).checkpoint()

    tops = quiet.filter("is_top").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_high").alias("high"), F.col("parent_low").alias("low"))
    gathered = tops.agg(F.count(F.lit(1)).alias("n_children"), *[F.sum(name).alias(name) for name in TOTALS[1:]])
    above = (busy.join(gathered, [*NODE], "left").na.fill(0, subset=[*TOTALS])
             .withColumn("is_top", F.col("depth") == 0).repartition(1))
    busy = _totals(above, queue_messages).checkpoint()

    inner = _with_parents(quiet.filter("NOT is_top"), quiet)
    outer = _with_parents(quiet.filter("is_top").unionByName(busy), small(busy))
    return PrefixTrie(inner.unionByName(outer).select(*NODE, "conv_id", "parent_conv_id", "n_convs", *TOTALS), ends)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run of equal nodes: the digest of their conversations' numbers, comma-joined."""
    node, digest, done = None, sha256(), []
    table = lambda: pa.RecordBatch.from_arrays(
        [*[pa.array([row[k] for row in done], pa.int64()) for k in range(3)], pa.array([row[3] for row in done], pa.string())], [*NODE, "digest"])
    for batch in batches:
        for *place, conv_id in zip(*[batch[name].to_pylist() for name in (*NODE, "conv_id")]):
            if place == node:
                digest.update(b",%d" % conv_id)
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = place, sha256(b"%d" % conv_id)
        yield table()
        done.clear()
    if node:
        done.append((*node, digest.hexdigest()))
        yield table()


def end_digests(ends: DataFrame) -> DataFrame:
    """Per node at which conversations end: SHA-256 of their ids, ascending and comma-joined.

    The ids stream through the digest in order, so a node that ends very many
    conversations needs no more memory than others.
    """
    ordered = ends.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return ordered.mapInArrow(_digests, "depth bigint, high bigint, low bigint, digest string")

