"""Plan station visits so that every group of units reaches its number of samples.

One visit serves all groups of its station.  The plan is greedy: a station is
visited while no other station that shares a wanting group with it would serve
more wanting groups.  Such stations don't compete, so each round plans all of
them at once.  A second pass takes back visits that later ones made needless.
The visits total at most 1 + 1/2 + ... + 1/k times the fewest possible, with k
the most groups of any station.

Every round is checkpointed.  Groups are reduced before the shuffle, so one
group with very many stations costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attainment.sources.workspace import ensure_checkpoint_dir


def _unrivalled(links: DataFrame, prefer_many: bool) -> DataFrame:
    """StationID and visits of the stations that come first in each of their groups.

    `links` has StationID, group and room, the visits that the pair allows.
    Stations with more links come first if `prefer_many`, then a hash decides.
    """
    stations = links.groupBy("StationID").agg(F.count(F.lit(1)).alias("links"), F.min("room").alias("visits"))
    size = F.col("links") if prefer_many else F.lit(0).cast("bigint")
    rank = F.struct(size.alias("size"), F.xxhash64("StationID").alias("draw"), "StationID", "links", "visits")
    first = links.join(stations, "StationID").groupBy("group").agg(F.max(rank).alias("first"))
    return (first.groupBy("first").agg(F.count(F.lit(1)).alias("wins")).filter("wins = first.links")
            .select("first.StationID", "first.visits"))


def _per_group(links: DataFrame, visits: DataFrame) -> DataFrame:
    """The visits that each group gets."""
    return links.join(visits, "StationID").groupBy("group").agg(F.sum("visits").alias("_got"))


def plan_visits(links: DataFrame, samples: DataFrame, wanted: int) -> DataFrame:
    """StationID and n_visits that bring every group to `wanted` samples, none of them needless.

    `links` has each pair of StationID and group once; `samples` has group and
    n_sample, for groups that already have some.
    """
    ensure_checkpoint_dir(links.sparkSession)
    held = F.coalesce("n_sample", F.lit(0)).cast("bigint")
    links = links.join(samples, "group", "left").select("StationID", "group", held.alias("n_sample")).checkpoint()
    open_links = links.withColumn("room", wanted - F.col("n_sample")).drop("n_sample").filter("room > 0").checkpoint()
    plan = None
    while not open_links.isEmpty():
        chosen = _unrivalled(open_links, prefer_many=True).checkpoint()
        plan = chosen if plan is None else plan.unionAll(chosen)
        served = _per_group(open_links, chosen)
        open_links = (open_links.join(served, "group", "left")
                      .select("StationID", "group", (F.col("room") - F.coalesce("_got", F.lit(0))).alias("room"))
                      .filter("room > 0").checkpoint())
    if plan is None:
        return links.select("StationID", F.lit(0).cast("bigint").alias("n_visits")).limit(0)
    return _without_needless(links, plan.groupBy("StationID").agg(F.sum("visits").alias("visits")).checkpoint(), wanted)


def _without_needless(links: DataFrame, plan: DataFrame, wanted: int) -> DataFrame:
    """Take back visits while every group of their station has one to spare."""
    while True:
        spare = (links.select("group", "n_sample").distinct().join(_per_group(links, plan), "group")
                 .select("group", (F.col("n_sample") + F.col("_got") - wanted).alias("_spare")))
        room = F.least("_spare", "visits")
        possible = links.join(plan, "StationID").join(spare, "group").select("StationID", "group", room.alias("room"))
        free = possible.groupBy("StationID").agg(F.min("room").alias("_least")).filter("_least > 0")
        taken = _unrivalled(possible.join(free, "StationID", "left_semi"), prefer_many=False).checkpoint()
        if taken.isEmpty():
            return plan.select("StationID", F.col("visits").alias("n_visits"))
        back = taken.select("StationID", F.col("visits").alias("_back"))
        plan = (plan.join(back, "StationID", "left").select("StationID", (F.col("visits") - F.coalesce("_back", F.lit(0))).alias("visits"))
                .filter("visits > 0").checkpoint())
