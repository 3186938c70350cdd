"""Totals over every combination of columns, each result counted once per total."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def totals_by(rows: DataFrame, columns: Sequence[str], exceeds: Column, unit: str = "AU", key: str = "ID") -> DataFrame:
    """n_units, n_sample and n_exceed for all subsets of `columns`, from all of them down to none.

    A result can have several rows, in several units.  Results with the same set
    of cells are counted together first, after one shuffle on their near-unique
    key; the subtotals are then formed from that small table.
    """
    cell = F.struct(*columns, F.coalesce(exceeds, F.lit(False)).alias("_above"))
    alike = (rows.groupBy(key).agg(F.sort_array(F.collect_set(cell)).alias("cells"))
             .groupBy("cells").agg(F.count(F.lit(1)).alias("n")))
    subsets = [s for size in range(len(columns), -1, -1) for s in combinations(columns, size)]
    kept = lambda subset: [(F.col(f"cell.{c}") if c in subset else F.lit(None)).cast(rows.schema[c].dataType).alias(c) for c in columns]
    total = F.explode(F.array(*[F.struct(F.lit(",".join(s)).alias("total_by"), *kept(s)) for s in subsets]))
    listed = (alike.select("cells", "n", F.explode("cells").alias("cell"))
              .select("cells", "n", F.col(f"cell.{unit}").alias("_unit"), F.col("cell._above").alias("_above"), total.alias("total")))
    zero = F.lit(0).cast("bigint")
    results = (listed.groupBy("total", "cells", "n").agg(F.max("_above").alias("_above"))
               .select("total", zero.alias("n_units"), F.col("n").alias("n_sample"), F.when(F.col("_above"), F.col("n")).otherwise(zero).alias("n_exceed")))
    units = listed.filter("_unit IS NOT NULL").select("total", "_unit").distinct().select(
        "total", F.lit(1).cast("bigint").alias("n_units"), zero.alias("n_sample"), zero.alias("n_exceed"))
    return (results.unionAll(units).groupBy("total").agg(*[F.sum(c).alias(c) for c in ("n_units", "n_sample", "n_exceed")])
            .select("total.*", "n_units", "n_sample", "n_exceed"))
