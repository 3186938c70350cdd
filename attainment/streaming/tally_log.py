"""Change log of the running IS tallies, one entry per load date and pairing.

Every version of a result counts from the date it was loaded until the date a
newer one arrives.  All versions are kept, in buckets by ranges of the result
ID; a micro-batch adds its versions and derives the changes of the touched
buckets again, which are few, since IDs are given in load order.  The log therefore depends only on the rows read, not on how the stream
was cut, on their order, or on restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attainment.functions.dates import utc_date
from attainment.functions.limits import individual_limit
from attainment.operators.samples import RESULT_FIELDS
from attainment.rules import Rules
from attainment.sources.results_table import IDS_PER_BUCKET, id_range
from attainment.sources.versioned import VersionedBuckets
from attainment.streaming.deliveries import delivery_stream, run_until_caught_up
from attainment.streaming.tallies import tagged_rows

SPAN_FIELDS = ("id_bucket", "load_date", "replaced_on", "first_loaded")


def _id_bucket() -> Column:
    return id_range(IDS_PER_BUCKET)


def version_spans(versions: DataFrame) -> DataFrame:
    """Each date's last version of a result, with the date that replaces it."""
    by_id = Window.partitionBy("ID")
    dated = versions.withColumn("load_date", utc_date(F.col("LoadedAt")))
    spans = dated.withColumns({
        "id_bucket": _id_bucket(),
        "replaced_on": F.lead("load_date").over(by_id.orderBy("LoadedAt")),
        "first_loaded": F.min("load_date").over(by_id),
    })
    lasting = F.col("replaced_on").isNull() | (F.col("replaced_on") > F.col("load_date"))
    return spans.filter(lasting).select(*RESULT_FIELDS, *SPAN_FIELDS)


def daily_changes(versions: DataFrame, sites: DataFrame, units: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Per ID bucket, load date and pairing: results whose counting changed, and the net changes."""
    rows = tagged_rows(version_spans(versions), sites, units, rules, carry=SPAN_FIELDS)
    limit = individual_limit(F.col("bact_season"), F.col("SiteType"), F.col("ORW"), rules)
    steps = F.array(
        F.struct(F.col("load_date").alias("on"), F.lit(1).alias("sign")),
        F.struct(F.col("replaced_on").alias("on"), F.lit(-1).alias("sign")),
    )
    events = rows.select(
        "ID", "id_bucket", "bact_pairing", "first_loaded", limit.isNotNull().alias("has_limit"),
        F.coalesce(F.col("ResultValue") > limit, F.lit(False)).cast("int").alias("_above"), F.inline(steps),
    ).filter(F.col("on").isNotNull())
    per_result = events.groupBy("ID", "id_bucket", "bact_pairing", "first_loaded", "on").agg(
        F.sum("sign").alias("_sample"), F.sum(F.col("sign") * F.col("_above")).alias("_exceed"),
        F.bool_or("has_limit").alias("has_limit"),
    ).filter("_sample <> 0 OR _exceed <> 0")
    return per_result.groupBy("id_bucket", F.col("on").alias("load_date"), "bact_pairing").agg(
        F.count_if(F.col("first_loaded") == F.col("on")).alias("n_added"),
        F.count_if(F.col("first_loaded") < F.col("on")).alias("n_revised"),
        F.sum("_sample").alias("sample_change"), F.sum("_exceed").alias("exceed_change"),
        F.bool_or("has_limit").alias("has_limit"),
    )


def change_log(changes: DataFrame) -> DataFrame:
    """The log over all ID buckets, with the tallies after each date."""
    summed = changes.groupBy("load_date", "bact_pairing").agg(
        *[F.sum(c).alias(c) for c in ("n_added", "n_revised", "sample_change", "exceed_change")],
        F.bool_or("has_limit").alias("has_limit"),
    )
    upto = Window.partitionBy("bact_pairing").orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    return summed.select(
        "load_date", "bact_pairing", "n_added", "n_revised", "sample_change",
        F.when(F.col("has_limit"), F.col("exceed_change")).alias("exceed_change"),
        F.sum("sample_change").over(upto).alias("n_sample"),
        F.when(F.col("has_limit"), F.sum("exceed_change").over(upto)).alias("n_exceed"),
    )


def run_tally_log(spark: SparkSession, source: str, sites: DataFrame, units: DataFrame, folder: str,
                  rules: Rules = Rules(), max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every delivery under `source`, publish the log as a table and return it."""
    versions, changes, log = (VersionedBuckets(spark, f"{folder}/{name}") for name in ("versions", "changes", "log"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.select(*RESULT_FIELDS, "LoadedAt")
        touched = [r[0] for r in incoming.select(_id_bucket()).distinct().collect()]
        if not touched:
            return
        versions.add(incoming, _id_bucket())
        known = versions.read(touched).dropDuplicates(["ID", "LoadedAt"])
        changes.replace(daily_changes(known, sites, units, rules), F.col("id_bucket"), touched)

    run_until_caught_up(delivery_stream(spark, source, max_files_per_trigger), apply, f"{folder}/_checkpoint")
    log.replace(change_log(changes.read()), F.year("load_date"))
    return log.read()
