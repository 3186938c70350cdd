"""From raw results to assessment samples: join, filter, parse, clean."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attainment.functions.dates import as_sample_date, parse_month_first_date
from attainment.functions.text import strip_spaces
from attainment.operators.joins import join_lookup
from attainment.rules import Rules

SAMPLE_COLUMNS = (
    "AU", "SiteID", "SiteType", "CollectionDate", "Parameter", "ResultValue", "WS_SQMI", "ORW", "ID", "Usability",
)


def station_types(sites: DataFrame) -> DataFrame:
    """Each distinct (StationID, StationType) once."""
    return sites.select("StationID", "StationType").distinct()


def station_units(units: DataFrame) -> DataFrame:
    """Each distinct station-to-unit row once."""
    return units.select("StationID", "AU", "WS_SQMI", "ORW").distinct()


def usable_condition(rules: Rules = Rules()) -> F.Column:
    """Usable results of the assessed parameter, matched exactly."""
    return (F.col("Usability") == rules.usable) & (F.col("Parameter") == rules.parameter)


RESULT_FIELDS = ("ID", "StationID", "DateSampled", "Parameter", "Result", "Usability")


def extract_samples(results: DataFrame, sites: DataFrame, units: DataFrame, rules: Rules = Rules(),
                    carry: Sequence[str] = ()) -> DataFrame:
    """Usable results of the assessed parameter joined to station type and unit.

    Matching is exact: 'E. coli' and 'USE ' are out.  A station with two types
    or two units yields a row for each; results without both matches drop out.
    Both lookups are small tables from storage, broadcast under the planner's
    size check, so the large, station-skewed results table is not shuffled.
    `carry` names further columns of `results` to keep.
    """
    usable = results.filter(usable_condition(rules)).select(*RESULT_FIELDS, *carry)
    with_type = join_lookup(usable, station_types(sites), "StationID")
    joined = join_lookup(with_type, station_units(units), "StationID")
    return joined.select(
        "AU",
        F.col("StationID").alias("SiteID"),
        F.col("StationType").alias("SiteType"),
        F.col("DateSampled").alias("CollectionDate"),
        "Parameter",
        F.col("Result").alias("ResultValue"),
        "WS_SQMI",
        "ORW",
        "ID",
        "Usability",
        *carry,
    )


def nan_to_null(column: str) -> F.Column:
    return F.when(F.isnan(F.col(column)), F.lit(None).cast("double")).otherwise(F.col(column)).alias(column)


def with_sample_dates(results: DataFrame) -> DataFrame:
    """Results with `DateSampled` parsed to a date.

    Called before versions are compared: the date then crosses the shuffle as a
    value, and the filters and tags after it do not each parse the text again.
    """
    kind = results.schema["DateSampled"].dataType.simpleString()
    return results.withColumn("DateSampled", as_sample_date(F.col("DateSampled"), kind))


def parse_dates(samples: DataFrame, column: str = "CollectionDate") -> DataFrame:
    """Parse the sample date; unreadable text becomes NULL, NaN results NULL."""
    kind = samples.schema[column].dataType.simpleString()
    return samples.withColumns({column: as_sample_date(F.col(column), kind), "ResultValue": nan_to_null("ResultValue")})


def within_period(samples: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Samples whose parsed date lies in the period of record, ends included."""
    parsed = parse_dates(samples)
    return parsed.filter(F.col("CollectionDate").between(F.lit(rules.por_start), F.lit(rules.por_end)))


def normalize_legacy(bound: DataFrame) -> DataFrame:
    """Legacy rows with month-first dates parsed and parameter names trimmed.

    `bound` comes from `sources.tables.bind_legacy`.  Unreadable dates become
    NULL and the row stays; repeats are kept.
    """
    return bound.withColumn("CollectionDate", parse_month_first_date(F.col("CollectionDate"))).withColumn(
        "ParameterName", strip_spaces(F.col("ParameterName"))
    )


# Site-type spellings, compared trimmed and lower-cased, and the canonical
# names the rules use.
SITE_TYPE_SPELLINGS = {
    "river/stream": "River/Stream",
    "lake/reservoir": "Lake/Reservoir",
    "lakes": "Lake/Reservoir",
}


def recode_site_types(samples: DataFrame, mapping: dict[str, str] = SITE_TYPE_SPELLINGS) -> DataFrame:
    """Map SiteType spellings onto canonical names; others stay as they are."""
    folded = F.lower(strip_spaces(F.col("SiteType")))
    expr = None
    for spelling, canonical in mapping.items():
        cond = folded == spelling
        expr = F.when(cond, F.lit(canonical)) if expr is None else expr.when(cond, F.lit(canonical))
    return samples.withColumn("SiteType", expr.otherwise(F.col("SiteType")))


def failed_units(failures: DataFrame, parameter: str = "E. coli") -> DataFrame:
    """Units whose `<AU>-<parameter>` pair failed QC for `parameter`.

    The pair is split at every hyphen: the first piece is the unit, the second
    the parameter, compared exactly.
    """
    parts = F.split(F.col("Pollutant_Pairs"), "-")
    return (
        failures.select(F.get(parts, 0).alias("AU"), F.get(parts, 1).alias("_parameter"))
        .filter(F.col("_parameter") == parameter)
        .select("AU")
        .distinct()
    )


def exclude_failed_units(samples: DataFrame, failures: DataFrame, parameter: str = "E. coli") -> DataFrame:
    """Samples minus the units that failed distribution QC for the parameter."""
    bad = failed_units(failures, parameter)
    return join_lookup(samples, bad, "AU", "left_anti")
