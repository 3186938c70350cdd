"""Grade documents with ordinal (cumulative-link) regression on rated examples.

A document's score is the sum of the weights of its distinct features (tokens,
their first letters, and its style in coarse steps), which are hashed into a
fixed number of slots.  One set of weights serves all grades;
ordered thresholds cut the score into grades, so P(grade > k) falls with k and
gives the expected grade and the chance of the top grade.

The model is fitted on at most `MAX_EXAMPLES` rated documents, chosen by hash.
Its size does not depend on the input, so every task can hold it.

Defined cases: null and empty texts have style features only; null
ratings are left out; copies of a row are scored alike; without two different
grades among the examples, every document gets the only known grade (or the
top one) and is kept.  Only `doc_id` and `text` of the documents are read.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 18
MAX_EXAMPLES = 20_000
MIN_EXAMPLES_PER_SLOT = 3  # and one in a thousand examples, if that is more
STEM_BYTES = 4
EPOCHS = 12
MIN_STEPS = 5000  # few examples are gone through more often
BATCH = 32
DECAY = 6e-3
LEAST_CHANCE = 0.5
CACHED_FEATURES = 500_000
# Runs of letters (any non-ASCII byte counts as one), digits, or marks of one kind of text.
TOKEN = re.compile(rb"[a-z\x80-\xff]+|[0-9]+|[!-/:-@\[-`{-~]+")

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

TOXIC, POOR, GOOD = 0, 1, 2


def grade(quality: Column, toxic: Column) -> Column:
    """Ratings in order: toxic, clean but of poor quality, good."""
    return F.when(toxic == 1, TOXIC).when(quality == 0, POOR).when((quality == 1) & (toxic == 0), GOOD)


def features(text: bytes) -> set[bytes]:
    """Distinct tokens, stems of longer tokens, and shares of capitals, distinct words and marks."""
    lower = text.lower()
    found = TOKEN.findall(lower)
    words = lower.split()
    n_words, distinct = max(1, len(words)), set(found)
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return distinct | {t[:STEM_BYTES] + b"_" for t in distinct if len(t) > STEM_BYTES} | {
        b" capitals %d" % (10 * capitals // max(1, len(text))), b" distinct %d" % (10 * len(set(words)) // n_words),
        b" marks %d" % (10 * (len(found) - len(words)) // n_words), b" length %d" % len(words).bit_length(),
        b" word length %d" % (2 * len(lower) // n_words)}


def slot(feature: bytes) -> int:
    return zlib.crc32(feature) % SLOTS


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]


def _example_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = [sorted({slot(t) for t in features(text)}) for text in _texts(batch)]
        yield pa.RecordBatch.from_arrays([batch["grade"], pa.array(slots, pa.list_(pa.int32()))], ["grade", "slots"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class OrdinalModel:
    """Slot weights and ascending thresholds; grade > k has the chance sigmoid(score - thresholds[k])."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score and each threshold."""
        return _sigmoid(scores[:, None] - self.thresholds[None, :])


def fit(grades: np.ndarray, slots: list[np.ndarray], n_grades: int = GOOD + 1, seed: int = 7) -> OrdinalModel:
    """Maximum-likelihood fit by adaptive gradient steps, with ordered thresholds."""
    present = np.unique(grades)
    if len(present) < 2:
        known = int(present[0]) if len(present) else n_grades - 1
        return OrdinalModel(np.zeros(SLOTS), np.where(np.arange(n_grades - 1) < known, -30.0, 30.0))
    often = np.bincount(np.concatenate(slots), minlength=SLOTS) >= max(
        MIN_EXAMPLES_PER_SLOT, len(grades) // 1000)
    slots = [s[often[s]] for s in slots]
    share = np.array([np.clip(np.mean(grades > k), 0.01, 0.99) for k in range(n_grades - 1)])
    cuts = np.minimum.accumulate(np.log(share / (1 - share)))
    thresholds = np.maximum.accumulate(-cuts + 1e-3 * np.arange(n_grades - 1))
    weights, seen = np.zeros(SLOTS), np.full(SLOTS, 1e-6)
    seen_cuts = np.full(n_grades - 1, 1e-6)
    order = np.random.default_rng(seed)
    batches = max(1, len(grades) // BATCH)
    for _ in range(max(EPOCHS, MIN_STEPS // batches)):
        for at in np.array_split(order.permutation(len(grades)), batches):
            flat = np.concatenate([slots[i] for i in at])
            row = np.repeat(np.arange(len(at)), [len(slots[i]) for i in at])
            scores = np.bincount(row, weights[flat], len(at))
            # With p_k = P(grade > k): P(grade = g) = p_(g-1) - p_g; its log has these derivatives.
            tail = np.column_stack([np.ones(len(at)), _sigmoid(scores[:, None] - thresholds), np.zeros(len(at))])
            slope = tail * (1 - tail)
            g, rows = grades[at], np.arange(len(at))
            chance = np.maximum(tail[rows, g] - tail[rows, g + 1], 1e-9)
            by_score = (slope[rows, g] - slope[rows, g + 1]) / chance
            by_cut = np.zeros((len(at), n_grades + 1))
            by_cut[rows, g] -= slope[rows, g] / chance
            by_cut[rows, g + 1] += slope[rows, g + 1] / chance
            touched, where = np.unique(flat, return_inverse=True)
            step = np.bincount(where, by_score[row], len(touched)) / len(at) - DECAY * weights[touched]
            seen[touched] += step**2
            weights[touched] += 0.1 * step / np.sqrt(seen[touched])
            cut_step = by_cut[:, 1:-1].mean(axis=0)
            seen_cuts += cut_step**2
            thresholds = np.maximum.accumulate(thresholds + 0.05 * cut_step / np.sqrt(seen_cuts))
    return OrdinalModel(weights, thresholds)


def learn_grades(docs: DataFrame, rated: DataFrame, max_examples: int = MAX_EXAMPLES) -> OrdinalModel:
    """Fit on rated documents: `rated` has doc_id and grade (0 worst)."""
    examples = (rated.filter("grade IS NOT NULL").select("doc_id", F.col("grade").cast("int").alias("grade"))
                .orderBy(F.xxhash64("doc_id"), "grade").limit(max_examples))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    # The examples are few by their limit, so the texts stay where they are.
    found = (texts.join(F.broadcast(examples), "doc_id").select("grade", "text")
             .mapInArrow(_example_slots, "grade int, slots array<int>").toArrow())
    column = found["slots"].combine_chunks()
    flat, sizes = column.flatten().to_numpy(), column.value_lengths().to_numpy()
    slots = np.split(flat, np.cumsum(sizes)[:-1]) if len(sizes) else []
    grades = found["grade"].to_numpy()
    order = sorted(range(len(slots)), key=lambda i: (grades[i], slots[i].tobytes()))
    return fit(grades[order], [slots[i] for i in order])


def _scored(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    weights = model.value.weights

    class Weights(dict):
        def __missing__(self, feature: bytes) -> float:
            self[feature] = found = float(weights[slot(feature)])
            return found

    known = Weights()
    for batch in batches:
        scores = []
        for text in _texts(batch):
            scores.append(sum(map(known.__getitem__, features(text))))
            if len(known) > CACHED_FEATURES:
                known.clear()
        tails = model.value.tails(np.array(scores, float))
        yield pa.RecordBatch.from_arrays(
            [*[c for name, c in zip(batch.schema.names, batch.columns) if name != "text"], pa.array(tails.sum(axis=1)),
             pa.array(tails[:, -1])], [*[n for n in batch.schema.names if n != "text"], "expected_grade", "top_chance"])


def score_grades(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """doc_id, expected_grade and top_chance (of the highest grade), one row per document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(lambda batches: _scored(batches, shared),
                            "doc_id bigint, expected_grade double, top_chance double")


def keep_top_grade(docs: DataFrame, model: OrdinalModel, least_chance: float = LEAST_CHANCE) -> DataFrame:
    """The documents, all columns as they are, whose chance of the top grade is `least_chance` or more."""
    from pyspark.sql.types import StructType

    shared = docs.sparkSession.sparkContext.broadcast(model)

    def selected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.RecordBatch.from_arrays([batch["text"]], ["text"])
            for scored in _scored(iter([text]), shared):
                yield batch.filter(pa.array(scored["top_chance"].to_numpy() >= least_chance))

    return docs.mapInArrow(selected, StructType(docs.schema.fields))
