"""Reading result deliveries as a stream and upserting them by ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attainment.sources.results_table import CurrentResultsTable
from attainment.sources.tables import REQUIRED, SCHEMAS, conform


def delivery_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Result deliveries under `source` as a stream with the declared schema.

    The schema of the files present is checked first, so a delivery layout
    missing a required column fails the job instead of streaming NULLs.
    Files are taken oldest first.
    """
    conform(spark.read.parquet(source), SCHEMAS["merged_data"], REQUIRED["merged_data"], "merged_data")
    reader = spark.readStream.schema(SCHEMAS["merged_data"]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process every delivery available now, then stop; progress is checkpointed."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest(spark: SparkSession, source: str, table_path: str, checkpoint: str,
           max_files_per_trigger: int | None = None) -> CurrentResultsTable:
    """Upsert every delivery under `source` into the current-results table."""
    table = CurrentResultsTable(spark, table_path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    run_until_caught_up(delivery_stream(spark, source, max_files_per_trigger), upsert, checkpoint)
    return table
