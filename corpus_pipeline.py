"""Turn a table of documents into token files, in five stages.

Each stage takes (spark, docs, base), with `base` the folder of the tables, and
works on all that the stage before it kept.  `run` writes every stage's result
to the shared folder and reads it back, so that a later failure repeats only
its own stage.

Defined cases, for every stage: a null text counts as an empty one; a null
doc_id or source is a value of its own; other columns pass through unread; an
empty table gives an empty result.  Repeated rows are near-duplicates, so one
of them stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attainment.llm import contamination, jobs, mixing, ordinal, simhash
from attainment.sources.workspace import run_dir


def select_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the grading model takes for toxic or poor."""
    labels = spark.read.parquet(f"{base}/labels.parquet")
    return ordinal.keep_top_grade(docs, jobs.grading_model(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that repeat a window of benchmark text."""
    return contamination.without_matches(docs, spark.read.parquet(f"{base}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Write token files; returns where each document lies in them."""
    return jobs.tokenized(docs)


STAGES = [
    ("quality classifier", select_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents in `base`."""
    docs, folder = spark.read.parquet(f"{base}/documents.parquet"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
