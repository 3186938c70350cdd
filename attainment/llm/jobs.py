"""Jobs over a folder of text tables: each takes (spark, base) and returns one row per document or page."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attainment.llm import (centroids, contamination, credentials, licenses, mixing, ordinal, passages, prefix_trie, pseudonyms,
                            quality_rules, simhash, token_files, wrappers)
from attainment.sources.workspace import ensure_checkpoint_dir, run_dir

END_TOKEN = 2
# Set PSEUDONYM_KEY to a secret of your own: whoever knows the key can turn pseudonyms back.
PUBLIC_KEY = "not a secret"


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def main_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    found = wrappers.extract_pages(_read(spark, base, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def pseudonymized_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with personal numbers, dates and mail names replaced by linked pseudonyms."""
    key = os.environ.get("PSEUDONYM_KEY", PUBLIC_KEY).encode()[:64]
    return pseudonyms.pseudonymize(_read(spark, base, "documents"), key)


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """How much benchmark text each document repeats, and of which items."""
    found = contamination.find_matches(_read(spark, base, "documents"), _read(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hit_words").cast("bigint").alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"),
                        "longest_match")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones, as a digest."""
    found = passages.remove_repeats(_read(spark, base, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics, a fixed base rule (long enough, not mostly repetition) and the learned rules' verdict."""
    ensure_checkpoint_dir(spark)
    statistics = quality_rules.text_statistics(_read(spark, base, "documents")).checkpoint()
    rules = quality_rules.learn_rules(statistics, _read(spark, base, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return statistics.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                             failed.alias("base_failed"), (~failed & quality_rules.verdict(rules)).alias("kept"))


def near_duplicate_components(spark: SparkSession, base: str) -> DataFrame:
    """The SimHash fingerprint of each document and the smallest doc_id it is linked to."""
    return simhash.near_duplicates(_read(spark, base, "documents"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document the mix by source weights takes."""
    return mixing.mix(_read(spark, base, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token files and read back where each one lies, with a checksum."""
    return tokenized(_read(spark, base, "documents"))


def tokenized(docs: DataFrame) -> DataFrame:
    """Write documents as token files in the shared folder and read them back."""
    folder = run_dir(docs.sparkSession, "token-files")
    token_files.write_token_files(docs, vocabulary_path(), END_TOKEN, folder)
    return token_files.read_token_files(docs.sparkSession, folder)


def credential_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in each document, with a digest of the strong ones and the list of all."""
    found = credentials.find_credentials(_read(spark, base, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def graded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Expected grade, chance of the top grade, and whether the document is selected."""
    docs = _read(spark, base, "documents")
    scored = ordinal.score_grades(docs, grading_model(docs, _read(spark, base, "labels")))
    return scored.withColumn("kept", F.col("top_chance") >= ordinal.LEAST_CHANCE)


def grading_model(docs: DataFrame, labels: DataFrame) -> ordinal.OrdinalModel:
    """The grading model fitted on quality and toxicity labels."""
    grade = ordinal.grade(F.col("quality"), F.col("toxic"))
    return ordinal.learn_grades(docs, labels.select("doc_id", grade.alias("grade")))


def license_statements(spark: SparkSession, base: str) -> DataFrame:
    """Where each document names a license, and which licenses its wording states."""
    found = licenses.scan_licenses(_read(spark, base, "documents"))
    return found.select("doc_id", "n_words", F.col("n_names").alias("n_base"), "first_word", "last_word",
                        F.array_join("name_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The cluster of each embedding, how far it lies from the centroid, and how tight the clusters are."""
    ensure_checkpoint_dir(spark)
    found = centroids.cluster_vectors(_read(spark, base, "embeddings"), clusters=16, rounds=3, dimensions=64)
    members = found.members.checkpoint()
    inertia = members.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia")).withColumn(
        "inertia", F.try_sum("cluster_inertia").over(Window.partitionBy()))
    digests = [(n, sha256(",".join(map(str, row)).encode()).hexdigest()) for n, row in enumerate(found.centroids.tolist())]
    of_cluster = inertia.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return members.join(F.broadcast(of_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def shared_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The trie of conversation openings, with a digest of the conversations that end at each node."""
    trie = prefix_trie.build_trie(turns, conversations)
    digest = F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256))
    return trie.nodes.join(prefix_trie.end_digests(trie.ends), [*prefix_trie.NODE], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"), digest.alias("ends_sha256"))
