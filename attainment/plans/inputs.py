"""Shared inputs of the jobs: current results, joined samples, tagged samples."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attainment.operators.current import latest_matching, latest_versions
from attainment.operators.samples import (RESULT_FIELDS, extract_samples, parse_dates, usable_condition, with_sample_dates,
                                          within_period)
from attainment.operators.tagging import tag_seasons
from attainment.rules import Rules
from attainment.sources.tables import read_legacy, read_table


class Inputs:
    """Lazily built inputs of one job over the tables in `base`."""

    def __init__(self, spark: SparkSession, base: str, rules: Rules = Rules()):
        self.spark = spark
        self.base = base
        self.rules = rules

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def results(self) -> DataFrame:
        return self.table("merged_data")

    @cached_property
    def current(self) -> DataFrame:
        """Latest version of every result ID."""
        return latest_versions(self.results)

    @cached_property
    def sites(self) -> DataFrame:
        return self.table("merged_sites")

    @cached_property
    def units(self) -> DataFrame:
        return self.table("au_information")

    @cached_property
    def unit_rows(self) -> int:
        """Rows of the unit lookup: an upper bound on distinct units."""
        return self.units.count()

    @property
    def instance_key_bound(self) -> int:
        """Proven bound on (unit, season instance) keys: each calendar year touches at most three instances."""
        years = self.rules.por_end.year - self.rules.por_start.year + 1
        return self.unit_rows * 3 * years

    @cached_property
    def usable_current(self) -> DataFrame:
        """Current results that are usable results of the assessed parameter."""
        return latest_matching(self.results, usable_condition(self.rules), RESULT_FIELDS)

    @cached_property
    def dated_current(self) -> DataFrame:
        """`usable_current` with the sample date parsed."""
        return latest_matching(with_sample_dates(self.results), usable_condition(self.rules), RESULT_FIELDS)

    @cached_property
    def samples(self) -> DataFrame:
        """Joined samples with the date as delivered."""
        return extract_samples(self.usable_current, self.sites, self.units, self.rules)

    @cached_property
    def dated_samples(self) -> DataFrame:
        """Joined samples with the date parsed."""
        return extract_samples(self.dated_current, self.sites, self.units, self.rules)

    @cached_property
    def unit_samples(self) -> DataFrame:
        """Samples of any year with a date and a value, each once per unit, whatever types its station has."""
        stations = self.sites.select("StationID").distinct().withColumn("StationType", F.lit(None).cast("string"))
        dated = parse_dates(extract_samples(self.dated_current, stations, self.units.dropDuplicates(["StationID", "AU"]), self.rules))
        return dated.filter("CollectionDate IS NOT NULL AND ResultValue IS NOT NULL")

    @cached_property
    def period(self) -> DataFrame:
        return within_period(self.dated_samples, self.rules)

    @cached_property
    def tagged(self) -> DataFrame:
        """Samples tagged for the individual-sample method."""
        return tag_seasons(self.period, self.rules)

    @cached_property
    def tagged_gm(self) -> DataFrame:
        """Samples tagged for the geometric-mean method (no small-watershed change)."""
        return tag_seasons(self.period, self.rules, small_watershed_override=False, with_instance=False)

    @cached_property
    def legacy(self) -> DataFrame:
        return read_legacy(self.spark, self.base)
