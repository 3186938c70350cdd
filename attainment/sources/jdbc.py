"""Reading the results, stations and units through a database connection.

The usability and parameter filter is part of the SQL sent to the database,
so only matching rows cross the network; the read is split into parallel
range queries on the numeric result ID.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from attainment.rules import Rules


@dataclass(frozen=True)
class Partitioning:
    """Parallel read: `partitions` range queries over `column` between the bounds."""

    column: str
    lower: int
    upper: int
    partitions: int


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def usable_results_query(rules: Rules = Rules(), table: str = "Merged_data") -> str:
    """SQL selecting current results that are usable results of the assessed parameter.

    The latest version of each ID is chosen before the filter, so a result that
    was rejected later does not come back in its older version.
    """
    fields = "ID, StationID, DateSampled, Parameter, Result, Usability, LoadedAt"
    ranked = f"SELECT {fields}, ROW_NUMBER() OVER (PARTITION BY ID ORDER BY LoadedAt DESC) AS version_rank FROM {table}"
    return (
        f"SELECT {fields} FROM ({ranked}) versions WHERE version_rank = 1 "
        f"AND Usability = {_quote(rules.usable)} AND Parameter = {_quote(rules.parameter)}"
    )


def read_jdbc(spark: SparkSession, url: str, *, table: str | None = None, query: str | None = None,
              partitioning: Partitioning | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """A table or query result over JDBC, optionally read in parallel ranges."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    source = table if table is not None else f"({query}) filtered"
    reader = reader.option("dbtable", source)
    if partitioning is not None:
        reader = (
            reader.option("partitionColumn", partitioning.column)
            .option("lowerBound", partitioning.lower)
            .option("upperBound", partitioning.upper)
            .option("numPartitions", partitioning.partitions)
        )
    return reader.load()


def read_assessment_inputs(spark: SparkSession, url: str, rules: Rules = Rules(),
                           partitioning: Partitioning | None = None,
                           properties: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Filtered results, stations and units from one database."""
    results = read_jdbc(spark, url, query=usable_results_query(rules), partitioning=partitioning,
                        properties=properties)
    sites = read_jdbc(spark, url, table="Merged_sites", properties=properties)
    units = read_jdbc(spark, url, table="AU_Information", properties=properties)
    return results, sites, units
