"""Quality rules learned as an ordered list of threshold conditions.

`text_statistics` measures every document with Spark's own functions.
`learn_rules` finds readable rules of the form "symbols per word >= 0.3 and
words < 900: drop" by sequential covering: a rule grows by the condition that
gains most on two thirds of the labelled documents, is pruned on the other
third, and the documents it covers are set aside before the next rule.  Each
step is one small aggregation of counts by (measure, bin), so all labelled
documents take part, however many there are.  `verdict` turns the rules into
one conditional expression.

Defined cases: null and empty texts have no words and all counts 0; copies of
a row are measured on their own; without labels of both classes no rule is
learned and every document passes; labels that are null are left out; a
repeated label counts as often as it occurs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attainment.sources.workspace import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]++"
WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 3
BINS = 32
MAX_RULES = 8
MAX_CONDITIONS = 3
MIN_PRECISION = 0.8
MIN_COVERED = 5

# Measures that the rules may test, by name.
MEASURES = {
    "symbols_per_word": "n_symbols / n_words",
    "letters_per_word": "word_chars / n_words",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "exclamations_per_word": "n_exclamations / n_words",
    "capitals_per_character": "n_capitals / word_chars",
    "words": "n_words",
}


def _without(text: Column, characters: str) -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def _repeated_window_words(windows: Column) -> Column:
    """Words inside three-word windows that occur twice or more, from the windows' hashes in order."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))

    def covered(pairs: Column) -> Column:
        repeated = F.filter(pairs, lambda p, i: same(F.get(pairs, i - 1), p) | same(F.get(pairs, i + 1), p))
        return _covered(F.sort_array(F.transform(repeated, lambda p: p["i"])))

    # A one-element transform names the sorted pairs, so they are built once.
    return F.get(F.transform(F.array(placed), covered), 0)


def _covered(starts: Column) -> Column:
    """Words covered by windows at the given sorted starts."""
    def total(s: Column) -> Column:
        steps = F.transform(s, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    return F.get(F.transform(F.array(starts), total), 0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the counts that the measures are made of, one row per document."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    hashed = F.when(F.size("_words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("_words") - WINDOW),
        lambda i: F.xxhash64(*[F.get(F.col("_words"), i + k) for k in range(WINDOW)]))).otherwise(F.array().cast("array<bigint>"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(_without(line, WHITE_SPACE)) > 0)
    removed = lambda characters: F.octet_length("text") - F.octet_length(_without(F.col("text"), characters))
    long = lambda column, name: column.cast("bigint").alias(name)
    return (docs.select("doc_id", text.alias("text"))
            .withColumns({"_words": F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), "_lines": lines})
            .withColumn("_windows", hashed)
            .select("doc_id", long(F.size("_words"), "n_words"),
                    long(F.length("text") - removed(WHITE_SPACE), "word_chars"), long(removed(SYMBOLS), "n_symbols"),
                    long(F.size("_lines"), "n_lines"), long(F.size("_lines") - F.size(F.array_distinct("_lines")), "n_dup_lines"),
                    long(removed("!"), "n_exclamations"),
                    long(F.length("text") - F.length(F.regexp_replace("text", "[A-Z]++", "")), "n_capitals"),
                    long(F.when(F.size(F.array_distinct("_windows")) == F.size("_windows"), 0)
                         .otherwise(_repeated_window_words(F.col("_windows"))), "n_repeat_words")))


def measures() -> dict[str, Column]:
    """The measures as expressions over the counts; 0 where the text has no words."""
    return {name: F.coalesce(F.try_divide(*[F.expr(part) for part in ratio.split(" / ")]) if " / " in ratio
                             else F.expr(ratio).cast("double"), F.lit(0.0)) for name, ratio in MEASURES.items()}


@dataclass(frozen=True)
class Condition:
    measure: str
    at_least: bool
    threshold: float

    def expression(self) -> Column:
        value = measures()[self.measure]
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.at_least else '<'} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def matches(rule: Rule) -> Column:
    result = F.lit(True)
    for condition in rule:
        result = result & condition.expression()
    return result


def verdict(rules: list[Rule]) -> Column:
    """True (keep) unless one of the ordered rules applies."""
    if not rules:
        return F.lit(True)
    first, *others = rules
    result = F.when(matches(first), False)
    for rule in others:
        result = result.when(matches(rule), False)
    return result.otherwise(True)


def _gain(before: tuple[int, int], after: tuple[int, int]) -> float:
    """Information gained per covered bad document, times their number."""
    (p0, n0), (p1, n1) = before, after
    if not p1:
        return 0.0
    return p1 * (math.log2(p1 / (p1 + n1)) - math.log2(p0 / (p0 + n0)))


def _grow(rows: DataFrame, cuts: dict[str, list[float]], rule: Rule) -> tuple[tuple[int, int], Condition | None]:
    """The documents (bad, good) a rule covers in the growing part, and the condition that gains most."""
    def bin_of(name: str, value: Column) -> Column:
        passed = F.filter(F.array(*[F.lit(cut) for cut in cuts[name]]), lambda cut: cut <= value)
        return F.struct(F.lit(name).alias("measure"), F.size(passed).alias("bin"))

    bins = F.explode(F.array(*[bin_of(name, value) for name, value in measures().items()]))
    counted = (rows.filter(F.col("growing") & matches(rule)).select("bad", bins.alias("b")).groupBy("b.measure", "b.bin")
               .agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect())
    by_measure: dict[str, dict[int, tuple[int, int]]] = {}
    for row in counted:
        by_measure.setdefault(row["measure"], {})[row["bin"]] = (row["bad"], row["good"])
    first = by_measure.get("words", {})
    total = (sum(b for b, _ in first.values()), sum(g for _, g in first.values()))
    best, gain = None, 1e-9
    for name in MEASURES:
        low = (0, 0)
        for bin_number, cut in enumerate(cuts[name]):
            bad, good = by_measure.get(name, {}).get(bin_number, (0, 0))
            low = (low[0] + bad, low[1] + good)
            high = (total[0] - low[0], total[1] - low[1])
            for at_least, side in ((True, high), (False, low)):
                if sum(side) >= MIN_COVERED and _gain(total, side) > gain:
                    best, gain = Condition(name, at_least, cut), _gain(total, side)
    return total, best


def _prune(rows: DataFrame, rule: Rule) -> tuple[Rule, int, int]:
    """The prefix of a rule that separates best on the pruning part, and what it covers there."""
    prefixes = [rule[: n + 1] for n in range(len(rule))]
    counts = rows.filter(~F.col("growing")).agg(*[
        F.count_if(matches(p) & side) for p in prefixes for side in (F.col("bad"), ~F.col("bad"))]).first()
    worth = lambda n: (counts[2 * n] - counts[2 * n + 1]) / max(1, counts[2 * n] + counts[2 * n + 1])
    best = max(range(len(prefixes)), key=lambda n: (worth(n), -n))
    return prefixes[best], counts[2 * best], counts[2 * best + 1]


def learn_rules(statistics: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules that mark documents labelled quality 0, best first."""
    ensure_checkpoint_dir(statistics.sparkSession)
    rows = (labels.filter("quality IS NOT NULL").select("doc_id", (F.col("quality") == 0).alias("bad"))
            .join(statistics, "doc_id")
            .withColumn("growing", F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).checkpoint())
    shares = [n / BINS for n in range(1, BINS)] + [0.98, 0.99, 0.995]
    found = rows.agg(*[F.percentile_approx(value, shares, 10_000).alias(name) for name, value in measures().items()]).first()
    if found["words"] is None:
        return []
    cuts = {name: sorted(set(found[name])) for name in MEASURES}
    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        rule: Rule = ()
        for _ in range(MAX_CONDITIONS):
            (bad, good), condition = _grow(rows, cuts, rule)
            if not bad or not good or condition is None:
                break
            # A tighter cut on the same measure replaces the looser one.
            rule = tuple(c for c in rule if (c.measure, c.at_least) != (condition.measure, condition.at_least)) + (condition,)
        if not rule:
            break
        rule, bad, good = _prune(rows, rule)
        if bad < MIN_PRECISION * (bad + good) or not bad:
            break
        rules.append(rule)
        rows = rows.filter(~matches(rule))
    return rules
