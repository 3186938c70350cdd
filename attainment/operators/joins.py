"""Joins against small tables, broadcast only behind a size check.

Lookup tables read from storage (stations, units, QC decisions, prior
listings) are joined plainly: Spark's planner broadcasts a side only when its
estimated size, taken from the file sizes, is under
`spark.sql.autoBroadcastJoinThreshold`, and adaptive execution re-checks the
measured size at runtime.  Beyond the threshold the join becomes a shuffle
join whose skewed keys adaptive execution splits.

Keys derived from the large tables (such as qualifying season instances) have
no file size to estimate from; they are broadcast only when the caller proves
a row bound from a lookup table, via `bounded_broadcast`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest derived key set, in rows of a few short codes (about 100 bytes each), shipped whole to every task.
BROADCAST_MAX_ROWS = 500_000


def bounded_broadcast(small: DataFrame, row_bound: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark `small` for broadcast when its proven row bound fits."""
    return F.broadcast(small) if row_bound <= max_rows else small


def join_lookup(big: DataFrame, lookup: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a lookup table read from storage; the planner's size check decides broadcast."""
    return big.join(lookup, on, how)
