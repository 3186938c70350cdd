"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents, in a fixed shuffled order, form a stream of words cut
into equal blocks of about `block_words` words, smaller ones where a source is
small.  A source plays as many blocks as come closest to its target.

The schedule deals the mix's slots to the sources: slot i has the van der Corput
point of i, and the source whose part of the cumulative plays holds that point
plays there.  Every stretch of the mix is so close to the target shares.  The
slots of a source are ranked in time; rank r plays its block r, from a first
block on that follows from the golden-ratio point of the source's number, and
starts over when the stream ends.  Documents meet the played blocks in a join.

All ranks and running totals are taken in two levels (chunks, then rows within
a chunk), so a source that holds a third of all rows is spread over many tasks.

Defined cases: a null source is a source of its own, last in order; null and
empty texts have size 0 and are never taken; copies of a row are documents of
their own; an empty table gives an empty mix.  Only `doc_id`, `text` and
`source` are read.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attainment.sources.workspace import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]++"
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_WORDS = 64
CHUNKS = 4096
# 1 / golden ratio to 60 digits: slot numbers beyond 2**40 keep an exact fraction.
GOLDEN = Fraction(618033988749894848204586834365638117720309179805762862135448, 10**60)
SLOT_SPLIT = 1 << 20
SLOTS_AT_ONCE = 1 << 16
# Shifts and masks that turn the bits of a 64-bit number around.
TURNS = [(1, 0x5555555555555555), (2, 0x3333333333333333), (4, 0x0F0F0F0F0F0F0F0F), (8, 0x00FF00FF00FF00FF), (16, 0x0000FFFF0000FFFF)]


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.size(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))), F.lit(0)).cast("bigint")


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source, a key that is never null, size and a shuffling hash."""
    text = F.col("text").cast("string")
    return docs.select(
        "doc_id", "source", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("_source"),
        F.greatest(word_count(text), F.lit(0)).alias("size"), F.xxhash64("doc_id", text).alias("_hash"),
        F.monotonically_increasing_id().alias("_place"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words wanted from each source.

    Sources in code-point order (null last) weigh `weights` in turn and share
    the words of all documents.  A target stops at `max_repeats` times its
    source; what is over goes to the others by weight.  With the sources sorted
    by cap per weight, the capped ones come first, and the final level (words
    per weight) is the largest level that any prefix of capped sources leaves.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(w) for w in weights])
    sources = (sizes.groupBy("_source", "source").agg(F.sum("size").alias("source_size"))
               .withColumn("_weight", F.get(turn, (F.row_number().over(by_name) - 1) % len(weights)).cast("double"))
               .withColumn("_cap", (F.col("source_size") * max_repeats).cast("double")))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("_cap") / F.col("_weight"), "_source").rowsBetween(Window.unboundedPreceding, 0)
    left = (F.sum("source_size").over(everything) - F.sum("_cap").over(filling) + F.col("_cap"))
    weight_left = F.sum("_weight").over(everything) - F.sum("_weight").over(filling) + F.col("_weight")
    return (sources.withColumn("_level", left / weight_left)
            .withColumn("target", F.least("_cap", F.max("_level").over(everything) * F.col("_weight")))
            .select("_source", "source_size", "target", F.row_number().over(by_name).cast("bigint").alias("_number")))


def place_documents(sizes: DataFrame) -> DataFrame:
    """Where each document starts in its source's shuffled stream of words (`_start`)."""
    chunked = sizes.withColumn("_chunk", F.pmod("_hash", F.lit(CHUNKS)))
    by_chunk = Window.partitionBy("_source").orderBy("_chunk")
    chunks = (chunked.groupBy("_source", "_chunk").agg(F.sum("size").alias("_words"))
              .select("_source", "_chunk", (F.sum("_words").over(by_chunk) - F.col("_words")).alias("_before")))
    within = Window.partitionBy("_source", "_chunk").orderBy("_hash", "doc_id", "_place")
    return (chunked
            .withColumn("_within", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
            .join(chunks, ["_source", "_chunk"])
            .withColumn("_start", F.col("_before") + F.col("_within")).drop("_before", "_within", "_chunk"))


def golden_point(slot: Column) -> Column:
    """frac(slot / phi), from the high and low part of the slot number."""
    high, low = F.floor(slot / SLOT_SPLIT), slot % SLOT_SPLIT
    step = float(GOLDEN * SLOT_SPLIT % 1)
    return (high * step % 1.0 + low * float(GOLDEN) % 1.0) % 1.0


def van_der_corput(number: Column, bits: int) -> Column:
    """The van der Corput point of a number below 2**bits, times 2**bits: its bits in reverse order."""
    for shift, mask in TURNS:
        number = (F.shiftleft(number.bitwiseAND(mask), shift)).bitwiseOR(F.shiftrightunsigned(number, shift).bitwiseAND(mask))
    number = F.shiftleft(number, 32).bitwiseOR(F.shiftrightunsigned(number, 32))
    return F.shiftrightunsigned(number, 64 - bits)


def planned_plays(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per source with words: _blocks, _plays (of them), _lead (the block played first) and _first (plays of the sources before)."""
    size = F.col("source_size")
    blocks = F.greatest(F.ceil(size / block_words), F.least(size, F.lit(block_words))).cast("bigint")
    so_far = Window.orderBy("_number").rowsBetween(Window.unboundedPreceding, 0)
    return (targets.withColumn("_blocks", F.greatest(blocks, F.lit(1)))
            .withColumn("_plays", F.coalesce(F.round(F.try_divide(F.col("target") * F.col("_blocks"), size)), F.lit(0)).cast("bigint"))
            .withColumns({"_lead": F.floor(golden_point(F.col("_number")) * F.col("_blocks")), "_first": F.sum("_plays").over(so_far) - F.col("_plays")}))


def played_blocks(sources: DataFrame) -> DataFrame:
    """Per block that the mix plays: _source, _block, plays and at (its first slot's place in the mix, from 0 to 1)."""
    total = sources.agg(F.sum("_plays")).first()[0] or 0
    bits = max(1, (total - 1).bit_length())
    part, last = F.col("_part"), F.col("_plays") - 1
    points = (sources.filter("_plays > 0").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), last, F.lit(SLOTS_AT_ONCE).cast("bigint"))))
              .repartition("_source", "_part")
              .withColumn("_point", F.explode(F.sequence(F.col("_first") + part, F.col("_first") + F.least(part + SLOTS_AT_ONCE - 1, last)))))
    # Turned around, a slot's number is its point; turned around again, the point is the slot.
    slots = points.select("_source", "_blocks", "_lead", van_der_corput(F.col("_point"), bits).alias("_slot")).withColumn(
        "_stretch", F.shiftright("_slot", max(0, bits - 12)))
    stretches = slots.groupBy("_source", "_stretch").agg(F.count(F.lit(1)).alias("_n")).select(
        "_source", "_stretch", (F.sum("_n").over(Window.partitionBy("_source").orderBy("_stretch")) - F.col("_n")).alias("_before"))
    rank = F.col("_before") + F.row_number().over(Window.partitionBy("_source", "_stretch").orderBy("_slot")) - 1
    return (slots.hint("merge").join(stretches, ["_source", "_stretch"]).withColumn("_rank", rank)
            .groupBy("_source", ((F.col("_lead") + F.col("_rank")) % F.col("_blocks")).alias("_block"))
            .agg(F.count(F.lit(1)).alias("plays"), (F.min("_slot") / float(1 << bits)).alias("at")))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, block_words: int = BLOCK_WORDS,
        max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per document: doc_id, size, source_size, target (both its source's), taken (words the
    mix takes of it, repeats counted), copies (times the mix plays its middle word: how often to
    repeat it where documents must stay whole) and place (where in the mix, from 0 to 1, that
    word is first played)."""
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = document_sizes(docs).checkpoint()
    sources = planned_plays(source_targets(sizes, weights, max_repeats), block_words).checkpoint()
    blocks, size = F.col("_blocks"), F.col("source_size")
    # The first `longer` blocks have one word more than the others.
    words, longer = F.floor(size / blocks), size % blocks
    begin = lambda block: block * words + F.least(block, longer)
    holding = lambda word: F.when(word < longer * (words + 1), F.floor(word / (words + 1))).otherwise(
        longer + F.floor(F.try_divide(word - longer * (words + 1), words)))
    start, end, block = F.col("_start"), F.col("_start") + F.col("size"), F.col("_block")
    covered = F.when(F.col("size") > 0, F.sequence(holding(start), holding(end - 1)))
    middle = holding(start + F.floor(F.col("size") / 2)) == block
    pieces = (place_documents(sizes).join(sources.select("_source", "source_size", "target", "_blocks"), "_source")
              .withColumn("_block", F.explode_outer(covered))
              .withColumns({"_words": F.least(end, begin(block + 1)) - F.greatest(start, begin(block)), "_middle": middle}))
    of_middle = lambda column: F.max(F.when(F.col("_middle"), F.col(column)))
    # Its size can't be told from the sources it is made of, so it must not be broadcast.
    return (pieces.join(played_blocks(sources).hint("merge"), ["_source", "_block"], "left")
            .groupBy("doc_id", "_hash", "_place", "size", "source_size", "target")
            .agg(F.coalesce(F.sum(F.col("_words") * F.col("plays")), F.lit(0)).alias("taken"),
                 F.coalesce(of_middle("plays"), F.lit(0)).alias("copies"), of_middle("at").alias("place")).drop("_place"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix as whole documents: all columns of `docs`, each row as often as the mix plays it.

    A document without words has nothing to mix and stays once.  Copies of one row are repeated
    alike, by their rounded mean.
    """
    copies = (mix(docs, **settings).groupBy("_hash")
              .agg(F.when(F.max("size") == 0, 1).otherwise(F.round(F.avg("copies"))).cast("int").alias("_copies")))
    keyed = docs.withColumn("_hash", F.xxhash64("doc_id", F.col("text").cast("string")))
    return (keyed.join(copies, "_hash").filter("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns))
