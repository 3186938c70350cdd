"""Find secrets in text, and link the parts of split credentials.

Strong secrets stand alone: an assigned password or token, an access key id, a
long hexadecimal run.  Weak parts (a login name, a token-like word, an
endpoint) are common in harmless text.  They are reported only when a
complementary part lies within `SCOPE` characters: a secret completes an
identifier or an endpoint, and the other way round.  A token-like word must look
random, and one inside an endpoint is part of its path.  The parts are brought
together by an interval join on (document, scope bucket), so no document's
parts are all compared with each other.

Spans are in code points, end exclusive.  Defined cases: null and empty texts
have no spans; copies of a row are searched on their own; an empty table gives
an empty result.  Only `doc_id` and `text` are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attainment.sources.workspace import ensure_checkpoint_dir

SCOPE = 200
# Kinds in reporting order: strong secrets first, then the weak parts.  Patterns match leftmost, without overlap.
STRONG = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}+",
}
WEAK = {
    "login": r"""(?i:user(?:_?name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}+""",
    "word": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+",
    "endpoint": r"(?i:https?|wss?|ftp|ssh|jdbc:[a-z]{1,20}+)://[^\s\x22'<>]++|(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?::[0-9]{2,5})?(?![0-9.])",
}
KINDS = {**STRONG, **WEAK}
# Digits among letters on both sides or letters among digits, as ordinary words don't have; or marks of an encoding.
RANDOM = r"[A-Za-z][0-9]++[A-Za-z]|[0-9][A-Za-z]++[0-9]|[A-Za-z0-9][+=]|[A-Za-z]{12,}+[0-9]"
SECRET, IDENTIFIER, PLACE = 1, 2, 4
ROLE = {"assign": SECRET, "hex": SECRET, "word": SECRET, "access": IDENTIFIER, "login": IDENTIFIER, "endpoint": PLACE}
MIN_ASSIGNED = 6


def _hits(text: Column, kind: str) -> Column:
    """Array of (kind number, code points before the match since the last one, its length, whether it counts)."""
    found = F.regexp_extract_all(text, F.lit(KINDS[kind]), F.lit(0))
    between = F.split(text, KINDS[kind], -1)

    def hit(gap: Column, match: Column) -> Column:
        counts = F.lit(True)
        if kind == "assign":
            counts = F.length(F.regexp_extract(match, KINDS[kind], 2)) >= MIN_ASSIGNED
        elif kind == "word":  # both a digit and a letter, anywhere in it, and mixed as in no ordinary word
            counts = match.rlike("[0-9]") & match.rlike("[A-Za-z]") & match.rlike(RANDOM)
        return F.struct(F.length(gap).alias("gap"), F.length(match).alias("length"), counts.alias("counts"))

    none = F.array().cast("array<struct<gap:int,length:int,counts:boolean>>")
    return F.when(F.size(found) > 0, F.zip_with(F.slice(between, 1, F.size(found)), found, hit)).otherwise(none)


def _spans(scanned: DataFrame) -> DataFrame:
    """One row per counted match: _row, kind (its number), start, end."""
    parts = None
    for number, kind in enumerate(KINDS):
        part = scanned.filter(F.size(kind) > 0).select("_row", F.lit(number).alias("kind"), F.posexplode(kind).alias("_n", "hit"))
        parts = part if parts is None else parts.unionAll(part)
    so_far = Window.partitionBy("_row", "kind").orderBy("_n").rowsBetween(Window.unboundedPreceding, 0)
    return (parts.withColumn("end", F.sum(F.col("hit.gap") + F.col("hit.length")).over(so_far))
            .filter("hit.counts").select("_row", "kind", (F.col("end") - F.col("hit.length")).alias("start"), "end"))


def _outside_endpoints(spans: DataFrame) -> DataFrame:
    """The spans without token-like words that lie inside an endpoint."""
    word, endpoint = (list(KINDS).index(kind) for kind in ("word", "endpoint"))
    before = Window.partitionBy("_row").orderBy("start", F.col("end").desc(), F.col("kind").desc()).rowsBetween(Window.unboundedPreceding, -1)
    # An endpoint that holds the word comes before it in this order.
    reached = F.max(F.when(F.col("kind") == endpoint, F.col("end"))).over(before)
    inside = (F.col("kind") == word) & F.coalesce(reached >= F.col("end"), F.lit(False))
    return spans.withColumn("_inside", inside).filter("NOT _inside").drop("_inside")


def _linked(spans: DataFrame, scope: int) -> DataFrame:
    """The weak spans with a complementary part within `scope` characters, unless a strong secret covers them."""
    role = F.get(F.array(*[F.lit(ROLE[kind]) for kind in KINDS]), F.col("kind"))
    bucket = lambda position: F.floor(position / scope)
    roles = spans.withColumn("role", role)
    # A part stands for every bucket that it covers; a weak span looks one bucket further on both sides.
    others = roles.select("_row", F.col("role").alias("_role"), (F.col("kind") < len(STRONG)).alias("_strong"), F.col("start").alias("_start"), F.col("end").alias("_end"),
                          F.explode(F.sequence(bucket(F.col("start")), bucket(F.col("end")))).alias("_bucket"))
    weak = roles.filter(F.col("kind") >= len(STRONG)).withColumn(
        "_bucket", F.explode(F.sequence(bucket(F.col("start")) - 1, bucket(F.col("end")) + 1)))
    near = (F.col("_start") <= F.col("end") + scope) & (F.col("_end") >= F.col("start") - scope)
    completes = (F.col("role") == SECRET) != (F.col("_role") == SECRET)
    overlaps = (F.col("_start") < F.col("end")) & (F.col("_end") > F.col("start"))
    return (weak.join(others, ["_row", "_bucket"]).groupBy("_row", "kind", "start", "end")
            .agg(F.bool_or(near & completes & ~overlaps).alias("_linked"), F.bool_or(overlaps & F.col("_strong")).alias("_known"))
            .filter("_linked AND NOT _known").select("_row", "kind", "start", "end"))


def _listed(spans: Column) -> Column:
    """`kind:start:end` of each span, comma-joined."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_credentials(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Per document: doc_id, n_assign, n_access, n_hex, base_spans (strong secrets), spans (all),
    each listed as kind:start:end by start, then kind."""
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    scanned = (docs.select("doc_id", text.alias("text"))
               .select("doc_id", F.monotonically_increasing_id().alias("_row"), *[_hits(F.col("text"), k).alias(k) for k in KINDS])
               .checkpoint())
    spans = _outside_endpoints(_spans(scanned)).checkpoint()
    found = spans.filter(F.col("kind") < len(STRONG)).unionAll(_linked(spans, scope))
    span = F.struct("start", "kind", "end")
    count = lambda kind: F.count(F.when(F.col("kind") == list(KINDS).index(kind), 1)).alias(f"n_{kind}")
    per_row = found.groupBy("_row").agg(*[count(k) for k in STRONG], F.sort_array(F.collect_list(span)).alias("_all"))
    listed = F.coalesce(F.col("_all"), F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>"))
    base = F.filter(listed, lambda s: s["kind"] < len(STRONG))
    return (scanned.select("doc_id", "_row").join(per_row, "_row", "left")
            .select("doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("bigint").alias(f"n_{k}") for k in STRONG],
                    _listed(base).alias("base_spans"), _listed(listed).alias("spans")))
