"""Cluster vectors around centroids, with the dimensions dealt out over the tasks.

Vectors are packed into blocks of rows, and every block is cut into shards of
`SHARD_COLUMNS` components.  In each round of Lloyd's method a shard computes
the exact partial distances of its rows to its slice of the centroids; the
partial distances of a block are added up over its shards, and the smallest sum
names the cluster.  Only these clusters go back to the shards, each of which
then sums its own slice per cluster to make the next centroids.  The vectors are
dealt to the shards once and never move again.

All numbers are whole: a component x counts as floor(`SCALE` * x), so results do
not depend on the order of additions.

Defined cases: only vectors with exactly the wanted number of components are
clustered, all of them neither null nor infinite nor NaN; others have no row in
the result.  Scaled components beyond +-`LARGEST` count as that.  Repeated
vectors and ids each have a row.  With fewer vectors than clusters every vector
starts one; without any the result is empty.  Only `vec_id` and `embedding`
are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attainment.sources.workspace import ensure_checkpoint_dir

SCALE = 64
LARGEST = 1 << 26  # keeps squared distances over up to 500 components below 2**63
SHARD_COLUMNS = 32
BLOCK_SCHEMA = "block bigint, vec_ids array<bigint>, components binary"


@dataclass(frozen=True)
class Clusters:
    """`members`: vec_id, cluster and distance (squared) of each vector; `centroids`: one row of whole numbers per cluster."""

    members: DataFrame
    centroids: np.ndarray


def whole_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """vec_id and the components as whole numbers, of the vectors that can be clustered."""
    component = lambda x: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x.cast("double") * SCALE))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return (vectors.filter((F.size("embedding") == dimensions) & usable)
            .select(F.col("vec_id").cast("bigint").alias("vec_id"),
                    F.transform("embedding", lambda x: F.floor(component(x)).cast("int")).alias("components")))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The components of the vectors whose ids, hashed with the seed, come first: `clusters` rows at most."""
    drawn = F.sha2(F.concat_ws(":", F.lit(seed), "vec_id"), 256)
    return np.array([r[0] for r in vectors.orderBy(drawn, "components").select("components").limit(clusters).collect()], np.int64)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per batch of vectors."""
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    for number, batch in enumerate(batches):
        yield pa.RecordBatch.from_arrays([
            pa.array([part << 32 | number]), pa.array([batch["vec_id"].to_pylist()], pa.list_(pa.int64())),
            pa.array([batch["components"].flatten().to_numpy().astype("<i4").tobytes()])], ["block", "vec_ids", "components"])


def _shard_number(key: tuple[int, int]) -> int:
    """Where a shard of a block is kept: key is (block, shard)."""
    block, shard = key
    return hash((block, shard))


def _smallest_type(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in as few bytes as they need."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def partial_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, over one shard's components, of each row to each centroid."""
    rows = rows.astype(np.int64)
    return (rows * rows).sum(axis=1)[:, None] - 2 * rows @ centroids.T + (centroids * centroids).sum(axis=1)


def _assigned(shards: RDD, centroids: np.ndarray) -> RDD:
    """Per block: the cluster and squared distance of each of its vectors."""
    slices = shards.context.broadcast([centroids[:, at: at + SHARD_COLUMNS] for at in range(0, centroids.shape[1], SHARD_COLUMNS)])
    partial = shards.map(lambda item: (item[0][0], _smallest_type(partial_distances(item[1], slices.value[item[0][1]]))))
    nearest = lambda sums: (_smallest_type(sums.argmin(axis=1)), sums.min(axis=1).astype(np.int64))
    return partial.reduceByKey(lambda a, b: a.astype(np.int64) + b.astype(np.int64)).mapValues(nearest)


def _moved(shards: RDD, assigned: RDD, centroids: np.ndarray) -> np.ndarray:
    """The next centroids: each shard averages its own slice; a cluster without vectors stays."""
    k, starts = len(centroids), range(0, centroids.shape[1], SHARD_COLUMNS)

    def sums(item: tuple) -> tuple:
        (_, shard), (rows, clusters) = item
        member = (clusters == np.arange(k)[:, None]).astype(np.int64)
        return shard, (member @ rows.astype(np.int64), member.sum(axis=1))

    to_shards = assigned.flatMap(lambda item: [((item[0], n), item[1][0]) for n in range(len(starts))])
    placed = to_shards.partitionBy(shards.getNumPartitions(), _shard_number)
    found = shards.join(placed).map(sums).reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1]), len(starts))
    means = found.mapValues(lambda s: (s[0] // np.maximum(s[1], 1)[:, None], s[1] > 0)).collectAsMap()
    moved = centroids.copy()
    for number, start in enumerate(starts):
        mean, filled = means[number]
        moved[filled, start: start + SHARD_COLUMNS] = mean[filled]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, dimensions: int, seed: int = 1) -> Clusters:
    """Lloyd's method for a fixed number of rounds, then a last assignment.

    What passes through the driver is the centroids, clusters x dimensions numbers.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    whole = whole_vectors(vectors, dimensions)
    blocks = whole.mapInArrow(_packed, BLOCK_SCHEMA).checkpoint()
    centroids = first_centroids(whole, clusters, seed)
    if not len(centroids):
        return Clusters(spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint"), centroids)

    def cut(row) -> list[tuple]:
        rows = np.frombuffer(row.components, "<i4").reshape(-1, dimensions)
        return [((row.block, n), rows[:, at: at + SHARD_COLUMNS].copy()) for n, at in enumerate(range(0, dimensions, SHARD_COLUMNS))]

    packed = blocks.select("block", "components").rdd
    shards = packed.flatMap(cut).partitionBy(packed.getNumPartitions(), _shard_number)
    for _ in range(rounds):
        centroids = _moved(shards, _assigned(shards, centroids), centroids)
    found = _assigned(shards, centroids).map(lambda item: (item[0], item[1][0].tolist(), item[1][1].tolist()))
    labels = spark.createDataFrame(found, "block bigint, cluster array<int>, distance array<bigint>", verifySchema=False)
    members = blocks.join(labels, "block").select(F.inline(F.arrays_zip(F.col("vec_ids").alias("vec_id"), "cluster", "distance")))
    return Clusters(members, centroids)
