"""Find license statements in text with ordered signature rules.

A text is first reduced to lower-case words with single spaces, so line breaks
and punctuation don't matter.  The rules (`license_rules`) are tried only where
their keyword occurs among the words, which most texts spare nearly all of them.
Overlapping finds are then resolved: one that lies inside another is dropped if
the other comes from a better tier of rules, or from the same tier and is wider
or earlier.  "GNU General Public License, version 3" is thus one find, not two.

Plain names (`NAMES`) are in addition counted at every place where they stand,
and always labelled, whatever rule covers them.

Places are word numbers from 0, ends exclusive.  Defined cases: null and empty
texts have no words; copies of a row are scanned on their own; an empty table
gives an empty result.  Only `doc_id` and `text` are read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attainment.llm.license_rules import Rule, parse_rules
from attainment.sources.workspace import ensure_checkpoint_dir

NOT_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"
NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
NAME_TIER = 4
# How sure a find of each tier makes it that the text states a license.
CERTAINTY = {1: 1.0, 2: 0.95, 3: 0.9, 4: 0.7, 5: 0.3}


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, pattern: Column) -> Column:
    """For each match: the spaces since the match before, and the spaces in it."""
    found = F.regexp_extract_all(words, pattern, F.lit(0))
    between = F.slice(F.split(words, pattern, -1), F.lit(1), F.size(found))
    return F.zip_with(between, found, lambda gap, match: F.struct(_spaces(gap).alias("gap"), _spaces(match).alias("inside")))


def _scanned(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """_row, doc_id, n_words, and the places of every rule that matches."""
    plain = F.trim(F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), NOT_WORDS, " "))
    all_rules = F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(r.keyword).alias("keyword"), F.lit(r.pattern).alias("pattern"))
                          for n, r in enumerate(rules)])
    keywords = F.array(*[F.lit(k) for k in sorted({r.keyword for r in rules})])
    tried = F.filter(all_rules, lambda rule: F.array_contains("_keywords", rule["keyword"]))
    finds = F.transform(tried, lambda rule: F.struct(rule["rule"].alias("rule"), _places(F.col("_words"), rule["pattern"]).alias("places")))
    return (docs.select("doc_id", F.monotonically_increasing_id().alias("_row"), F.lower(plain).alias("_words"))
            .withColumn("_list", F.split("_words", " "))
            .withColumn("_keywords", F.array_intersect(keywords, "_list"))
            .select("_row", "doc_id", F.when(F.col("_words") == "", 0).otherwise(F.size("_list")).cast("bigint").alias("n_words"),
                    F.when(F.size("_keywords") > 0, F.filter(finds, lambda f: F.size(f["places"]) > 0)).alias("finds")))


def _spans(scanned: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per find: _row, rule, tier, label, start and end."""
    listed = scanned.select("_row", F.explode("finds").alias("find")).select("_row", "find.rule", F.posexplode("find.places").alias("_n", "place"))
    so_far = Window.partitionBy("_row", "rule").orderBy("_n").rowsBetween(Window.unboundedPreceding, 0)
    of_rule = lambda values: F.get(F.array(*[F.lit(v) for v in values]), F.col("rule"))
    end = F.sum(F.col("place.gap") + F.col("place.inside")).over(so_far) + 1
    return listed.select("_row", "rule", of_rule([r.tier for r in rules]).alias("tier"), of_rule([r.label for r in rules]).alias("label"),
                         end.alias("end"), (end - 1 - F.col("place.inside")).alias("start"))


def resolve_overlaps(spans: DataFrame) -> DataFrame:
    """The spans without those that lie inside one of a better tier, or inside a wider or earlier one of their own."""
    before = (Window.partitionBy("_row").orderBy("start", F.col("end").desc(), "tier", "rule")
              .rowsBetween(Window.unboundedPreceding, -1))
    # Whatever contains a span comes before it in this order, so the furthest end so far tells.
    furthest = F.array(*[F.max(F.when(F.col("tier") <= tier, F.col("end"))).over(before) for tier in CERTAINTY])
    covered = F.coalesce(F.get(furthest, F.col("tier") - 1) >= F.col("end"), F.lit(False))
    return spans.withColumn("_covered", covered).filter("NOT _covered").drop("_covered")


def scan_licenses(docs: DataFrame, names: Mapping[str, str] = NAMES, rules: list[Rule] | None = None) -> DataFrame:
    """Per document: doc_id, n_words, n_names (places of the plain names), first_word and last_word
    (their first and last start), name_labels, labels (those and the rules'; both sorted) and score,
    the certainty of the best find (0 without any)."""
    ensure_checkpoint_dir(docs.sparkSession)
    by_name = [Rule(NAME_TIER, name.split()[0], label, f"(?<![^ ]){name}(?![^ ])") for name, label in names.items()]
    every = by_name + (parse_rules() if rules is None else rules)
    scanned = _scanned(docs, every).checkpoint()
    spans, is_name = _spans(scanned, every), F.col("rule") < len(by_name)
    kept = spans.filter(is_name).unionByName(resolve_overlaps(spans.filter(~is_name)))
    certainty = F.get(F.array(*[F.lit(c) for c in CERTAINTY.values()]), F.col("tier") - 1)
    labels = lambda which: F.sort_array(F.collect_set(F.when(which, F.col("label"))))
    found = kept.groupBy("_row").agg(
        F.count_if(is_name).alias("n_names"), F.min(F.when(is_name, F.col("start"))).alias("first_word"),
        F.max(F.when(is_name, F.col("start"))).alias("last_word"), labels(is_name).alias("name_labels"),
        labels(F.lit(True)).alias("labels"), F.max(certainty).alias("score"))
    hit = F.coalesce(F.size("finds") > 0, F.lit(False))
    none = {"n_names": F.lit(0).cast("bigint"), "first_word": F.lit(None).cast("bigint"), "last_word": F.lit(None).cast("bigint"),
            "name_labels": F.array().cast("array<string>"), "labels": F.array().cast("array<string>"), "score": F.lit(0.0)}
    result = ["doc_id", "n_words", *none]
    with_finds = scanned.filter(hit).select("_row", "doc_id", "n_words").join(found, "_row")
    return scanned.filter(~hit).withColumns(none).select(*result).unionByName(with_finds.select(*result))
