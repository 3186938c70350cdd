"""Session settings the jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and splits
# skewed partitions at runtime; dates never depend on the machine's zone.  The
# version dedup keeps one row per near-unique result ID, where a map-side
# top-1 sort would sort every row to drop a few percent, so it is turned off.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.optimizer.windowGroupLimitThreshold": "-1",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                  memory: str = "16g") -> SparkSession:
    """A single-machine session for development and tests.

    `checkpoint_dir` is only applied when the session has none yet; on a
    cluster it comes from the cluster's own `spark.checkpoint.dir`.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("attainment")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
