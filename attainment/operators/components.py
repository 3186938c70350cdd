"""Connected components of large graphs, and units linked through shared stations.

Edges are rewired towards ever smaller nodes in alternating steps: the
large-star step links each node's larger neighbours to its smallest one, the
small-star step links the node and its smaller neighbours there.  Components
never change, and after a number of steps that grows with the logarithm of the
longest chain each is a star around its smallest node.  Minimums are combined
before the shuffle and adaptive execution splits joins on a busy node, so one
large component does not end in one task.  Every round is checkpointed to the
shared folder, which keeps the lineage one round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attainment.sources.workspace import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.unionAll(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("_least"))
    least = F.least("node", "_least")
    return (both.filter("other > node").join(smallest, "node")
            .select(F.col("other").alias("high"), least.alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of these."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("_least"))
    moved = (edges.join(smallest, "high").filter(F.col("low") != F.col("_least"))
             .select(F.col("low").alias("high"), F.col("_least").alias("low")))
    return moved.unionAll(smallest.select("high", F.col("_least").alias("low"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node), for every node with an edge to another.

    `edges` has two columns of one ordered type; direction, repeats, self-loops
    and nulls do not matter.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = (F.col(c) for c in edges.columns)
    links = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter(a != b).distinct().checkpoint()
    state = None
    while True:
        row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if row == state or row[0] == 0:
            break
        state = row
        links = _small_star(_large_star(links)).checkpoint()
    centres = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(centres)


def linked_units(units: DataFrame) -> DataFrame:
    """AU, group_id (smallest AU of its component) and group_size.

    The graph is kept bipartite, unit - station, so a station listed for many
    units adds one edge per unit instead of all unit pairs.  Unit nodes sort
    before station nodes, so a component's smallest node is a unit.
    """
    unit, station = F.concat(F.lit("a"), F.col("AU")), F.concat(F.lit("s"), F.col("StationID"))
    labels = (connected_components(units.select(unit.alias("unit"), station.alias("station"))).filter(F.col("node").startswith("a"))
              .select(F.expr("substr(node, 2)").alias("AU"), F.expr("substr(component, 2)").alias("group_id")))
    alone = units.filter("StationID IS NULL AND AU IS NOT NULL").select("AU").distinct().join(labels, "AU", "left_anti")
    labels = labels.unionAll(alone.select("AU", F.col("AU").alias("group_id")))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("AU", "group_id", "group_size")
