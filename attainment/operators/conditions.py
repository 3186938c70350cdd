"""Field conditions behind each sample: an as-of join without a range join.

Readings are first reduced to the last one per station and day.  Each day's
reading is then offered to the days that may look back to it, and every day
keeps the latest offer.  Samples meet their conditions on (station, day), so a
busy station is spread over its days.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOOK_BACK_DAYS = 7


def daily_conditions(readings: DataFrame, parameters: Mapping[str, str], look_back: int = LOOK_BACK_DAYS) -> DataFrame:
    """Per StationID and sample_date: the latest reading of each parameter within `look_back` days.

    `readings` has ID, StationID, sample_date, Parameter and Result; `parameters`
    maps output names to parameter names.  Adds `<name>` and `<name>_days`.
    """
    last = lambda parameter: F.max(F.when(F.col("Parameter") == parameter, F.struct("ID", "Result")))
    days = readings.groupBy("StationID", "sample_date").agg(*[last(p).alias(name) for name, p in parameters.items()])
    offered = days.withColumn("_days", F.explode(F.sequence(F.lit(0), F.lit(look_back))))
    fewest = lambda name: F.min(F.when(F.col(name).isNotNull(), F.struct(F.col("_days").alias("days"), F.col(f"{name}.Result").alias("value"))))
    found = offered.groupBy("StationID", F.date_add("sample_date", F.col("_days")).alias("sample_date")).agg(
        *[fewest(name).alias(name) for name in parameters])
    columns = [c for name in parameters for c in (F.col(f"{name}.value").alias(name), F.col(f"{name}.days").alias(f"{name}_days"))]
    return found.select("StationID", "sample_date", *columns)


def samples_with_conditions(readings: DataFrame, parameter: str, parameters: Mapping[str, str],
                            look_back: int = LOOK_BACK_DAYS) -> DataFrame:
    """Each reading of `parameter` with the conditions at its station in the days before."""
    samples = readings.filter(F.col("Parameter") == parameter).select("ID", "StationID", "sample_date", F.col("Result").alias("e_coli"))
    others = readings.filter(F.col("Parameter").isin(*parameters.values()))
    return samples.join(daily_conditions(others, parameters, look_back), ["StationID", "sample_date"], "left").select(
        "ID", "StationID", "sample_date", "e_coli", *[c for name in parameters for c in (name, f"{name}_days")])
