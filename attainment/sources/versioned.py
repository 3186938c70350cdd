"""Parquet tables kept in buckets that are replaced whole or added to, safe to stop at any point.

A change writes its files beside the old ones.  It takes effect when one small
list file, which names the pieces of every bucket, is renamed into place; until
then readers see the table as it was, and a rerun simply writes again.  A
bucket can also become empty.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from attainment.sources.workspace import _file_system, remove_own_folder

BUCKET = "_bucket"


class VersionedBuckets:
    """A table at `path`; `settings` are kept with it from the first change on."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._made: list[str] = []

    def _lists(self) -> list[str]:
        fs, folder = _file_system(self.spark, f"{self.path}/lists")
        return sorted(s.getPath().getName() for s in fs.listStatus(folder) if s.getPath().getName().isdigit()) if fs.exists(folder) else []

    def _load(self, name: str) -> dict:
        return json.loads("".join(r[0] for r in self.spark.read.text(f"{self.path}/lists/{name}", wholetext=True).collect()))

    def state(self) -> dict | None:
        """The published list: schema, settings, and the pieces of each bucket; None before the first change."""
        names = self._lists()
        return self._load(names[-1]) if names else None

    def read(self, buckets: Iterable | None = None) -> DataFrame:
        """The table, or only some of its buckets."""
        state = self.state()
        if state is None:
            raise ValueError(f"{self.path} has no published data")
        wanted = state["buckets"] if buckets is None else {str(b) for b in buckets} & state["buckets"].keys()
        schema = StructType.fromJson(state["schema"])
        paths = [f"{self.path}/data/{piece}" for b in wanted for piece in state["buckets"][b]]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def pieces(self) -> dict[str, int]:
        """How many pieces each bucket has: 1, and one more for each addition since it was last replaced."""
        state = self.state()
        return {bucket: len(found) for bucket, found in state["buckets"].items()} if state else {}

    def replace(self, rows: DataFrame, bucket: Column, buckets: Iterable | None = None, settings: dict | None = None) -> None:
        """Replace `buckets` (all, if None) by the rows given for them; buckets without rows become empty."""
        written, before = self._write(rows, bucket), self.state() or {"buckets": {}, "settings": {}}
        replaced = before["buckets"].keys() if buckets is None else {str(b) for b in buckets}
        kept = {b: v for b, v in before["buckets"].items() if b not in replaced}
        self._change(before, rows, kept | written, settings)

    def add(self, rows: DataFrame, bucket: Column, settings: dict | None = None) -> None:
        """Add rows to their buckets; nothing that the table holds is read or written again."""
        written, before = self._write(rows, bucket), self.state() or {"buckets": {}, "settings": {}}
        grown = {b: before["buckets"].get(b, []) + v for b, v in written.items()}
        self._change(before, rows, before["buckets"] | grown, settings)

    def _write(self, rows: DataFrame, bucket: Column) -> dict[str, list[str]]:
        """Write the rows as a new version; returns the piece of each bucket."""
        version = uuid.uuid4().hex
        rows.withColumn(BUCKET, bucket.cast("string")).write.partitionBy(BUCKET).parquet(f"{self.path}/data/{version}")
        self._made.append(version)
        fs, folder = _file_system(self.spark, f"{self.path}/data/{version}")
        folders = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()]
        return {unquote(f.partition("=")[2]): [f"{version}/{f}"] for f in folders if f.startswith(f"{BUCKET}=")}

    def _change(self, before: dict, rows: DataFrame, buckets: dict[str, list[str]], settings: dict | None) -> None:
        names = self._lists()
        self._publish(int(names[-1]) + 1 if names else 0, {
            "schema": rows.schema.jsonValue(), "settings": before["settings"] | (settings or {}), "buckets": buckets})
        self._clean(before["buckets"].values(), buckets.values())

    def _publish(self, number: int, state: dict) -> None:
        fs, target = _file_system(self.spark, f"{self.path}/lists/{number:010d}")
        _, staged = _file_system(self.spark, f"{self.path}/lists/{uuid.uuid4().hex}.new")
        out = fs.create(staged)
        out.write(bytearray(json.dumps(state), "utf-8"))
        out.close()
        if not fs.rename(staged, target):
            raise RuntimeError(f"{self.path} was changed by another writer")

    def _clean(self, *in_use: Iterable[list[str]]) -> None:
        """Remove versions of this run that neither of the last two lists names."""
        used = {piece.partition("/")[0] for buckets in in_use for pieces in buckets for piece in pieces}
        for version in [v for v in self._made if v not in used]:
            remove_own_folder(self.spark, f"{self.path}/data/{version}")
            self._made.remove(version)
