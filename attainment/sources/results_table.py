"""The current-results table: one row per result ID, merged in place.

The rows lie in buckets by ranges of the ID.  IDs are given in load order, so a
delivery meets few of them.  A merge only adds the delivery's rows as a small
change file; reading keeps the latest LoadedAt per ID, which makes the table
independent of the order and repetition of merges.  A bucket with many change
files is rewritten as one.  Each merge takes effect in one step (see
`versioned`), so it can be stopped at any point and run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attainment.sources.versioned import VersionedBuckets

IDS_PER_BUCKET = 250_000
MOST_PIECES = 12


def id_range(ids_per_bucket: int) -> Column:
    """The number of the ID's range."""
    return F.coalesce(F.floor(F.col("ID") / ids_per_bucket), F.lit(0))


class CurrentResultsTable:
    """A table of current results at `path`; the width of its ID ranges is fixed when it is created."""

    def __init__(self, spark: SparkSession, path: str, ids_per_bucket: int = IDS_PER_BUCKET, most_pieces: int = MOST_PIECES):
        self.store = VersionedBuckets(spark, path)
        self.ids_per_bucket, self.most_pieces = ids_per_bucket, most_pieces

    def _bucket(self) -> Column:
        return id_range(self.ids_per_bucket)

    def _latest(self, rows: DataFrame) -> DataFrame:
        """The latest version of every ID, with each bucket in one task, ready to be written as one file."""
        versions = Window.partitionBy("_range", "ID").orderBy(F.col("LoadedAt").desc())
        ranked = rows.withColumn("_range", self._bucket()).repartition("_range").withColumn("_rank", F.row_number().over(versions))
        return ranked.filter("_rank = 1").drop("_range", "_rank")

    def _read(self, wanted: set[str] | None = None) -> DataFrame:
        pieces = {b: n for b, n in self.store.pieces().items() if wanted is None or b in wanted}
        changed = [b for b, n in pieces.items() if n > 1]
        if not changed:
            return self.store.read(pieces)
        settled = [b for b, n in pieces.items() if n == 1]
        latest = self._latest(self.store.read(changed))
        return latest.unionByName(self.store.read(settled)) if settled else latest

    def read(self) -> DataFrame:
        self._settle()
        return self._read()

    def touched_by(self, batch: DataFrame) -> DataFrame:
        """The current rows in the buckets that a batch touches."""
        self._settle()
        return self._read({str(r[0]) for r in batch.select(self._bucket().alias("b")).distinct().collect()})

    def exists(self) -> bool:
        return self.store.state() is not None

    def _settle(self) -> None:
        """Use the ID ranges that the table was created with."""
        if state := self.store.state():
            self.ids_per_bucket = state["settings"]["ids_per_bucket"]

    def create(self, rows: DataFrame) -> None:
        """Write the latest version of every ID in `rows`, replacing the table."""
        self.store.replace(self._latest(rows), self._bucket(), settings={"ids_per_bucket": self.ids_per_bucket})

    def merge(self, batch: DataFrame) -> None:
        """Insert new IDs and apply newer versions from `batch`."""
        if not self.exists():
            self.create(batch)
            return
        self._settle()
        self.store.add(self._latest(batch), self._bucket())
        if crowded := {b for b, n in self.store.pieces().items() if n > self.most_pieces}:
            self.store.replace(self._latest(self.store.read(crowded)), self._bucket(), crowded)
