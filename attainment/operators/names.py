"""Stations whose names are nearly equal: a similarity join that never forms all pairs.

If a few edits turn one name into another, then of one more equal pieces of the
shorter name at least one stands unchanged in the longer, moved by no more
places than there are edits.  Names are therefore compared only where they
share such a piece and all their digits.  Stations with the same set of names
are handled as one, so a name given to very many stations costs no more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attainment.functions.text import squash_spaces

CHARACTERS_PER_EDIT = 10
MOST_EDITS = 2


def _allowed(length: Column) -> Column:
    """Edits allowed between names of which the shorter has this length."""
    return F.least(F.lit(MOST_EDITS), F.floor(length / CHARACTERS_PER_EDIT)).cast("int")


def _piece(name: Column, length: Column, number: Column, moved: Column) -> Column:
    """Piece `number` of names of `length`, read from `name` at a place moved by some characters."""
    start = lambda n: F.floor(length * n / (_allowed(length) + 1)).cast("int")
    place = start(number) + moved
    text = F.when(place >= 0, F.substring(name, place + 1, start(number + 1) - start(number)))
    return F.struct(length.alias("length"), number.alias("number"), text.alias("text"))


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs (name, other) of different names that match, with n_edits; each pair in both directions."""
    size = F.length("name")
    known = names.select("name", F.regexp_replace("name", "[^0-9]", "").alias("digits")).filter(size >= CHARACTERS_PER_EDIT)
    numbers = lambda length: F.sequence(F.lit(0), _allowed(length))
    moves = F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS))
    lengths = F.sequence(F.greatest(size - MOST_EDITS, F.lit(CHARACTERS_PER_EDIT)), size)
    own = F.transform(numbers(size), lambda n: _piece(F.col("name"), size, n, F.lit(0)))
    sought = F.flatten(F.transform(lengths, lambda length: F.flatten(F.transform(
        numbers(length), lambda n: F.transform(moves, lambda m: _piece(F.col("name"), length, n, m))))))
    shorter = known.select("digits", F.col("name").alias("short"), F.explode(own).alias("piece"))
    longer = known.select("digits", F.col("name").alias("long"), F.explode(F.array_distinct(sought)).alias("piece"))
    edits = F.levenshtein("short", "long", MOST_EDITS)
    pairs = (shorter.join(longer, ["digits", "piece"]).filter(F.col("short") != F.col("long"))
             .select("short", "long", edits.alias("n_edits"))
             .filter((F.col("n_edits") >= 0) & (F.col("n_edits") <= _allowed(F.length("short")))).distinct())
    return pairs.toDF("name", "other", "n_edits").unionAll(pairs.select("long", "short", "n_edits")).distinct()


def station_matches(sites: DataFrame) -> DataFrame:
    """StationID, n_matches, nearest_station and n_edits of every station whose name another one shares or nearly shares."""
    clean = sites.select("StationID", squash_spaces(F.col("StationName")).alias("name")).filter("StationID IS NOT NULL AND name <> ''")
    named = clean.groupBy("StationID").agg(F.sort_array(F.collect_set("name")).alias("names"))
    groups = named.groupBy("names").agg(F.count(F.lit(1)).alias("size"), F.min("StationID").alias("first"))
    listed = groups.select("names", "size", "first", F.explode("names").alias("name"))
    same = listed.select("name").distinct().select("name", F.col("name").alias("other"), F.lit(0).alias("n_edits"))
    near = same.unionAll(similar_names(same.select("name")))
    to = listed.select(F.col("names").alias("_to"), "size", "first", F.col("name").alias("other"))
    linked = (listed.select("names", "name").join(near, "name").join(to, "other")
              .groupBy("names", "_to", "size", "first").agg(F.min("n_edits").alias("n_edits")))
    elsewhere = F.when(F.col("_to") != F.col("names"), F.struct("n_edits", F.col("first").alias("StationID")))
    per_group = linked.groupBy("names").agg((F.sum("size") - 1).alias("n_matches"), F.min(elsewhere).alias("_elsewhere"))
    # Within a group the nearest is its first station, or for that one the second.
    second = (named.join(groups.select("names", "first"), "names").filter("StationID <> first")
              .groupBy("names").agg(F.min("StationID").alias("_second")))
    beside = F.when(F.col("StationID") != F.col("first"), F.col("first")).otherwise(F.col("_second"))
    nearest = F.least("_elsewhere", F.when(beside.isNotNull(), F.struct(F.lit(0).alias("n_edits"), beside.alias("StationID"))))
    return (named.join(groups.select("names", "first"), "names").join(second, "names", "left").join(per_group, "names")
            .filter("n_matches > 0").withColumn("_nearest", nearest)
            .select("StationID", "n_matches", F.col("_nearest.StationID").alias("nearest_station"), F.col("_nearest.n_edits").alias("n_edits")))
