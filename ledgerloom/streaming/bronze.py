"""Continuous validation of arriving delivery folders into a clean and a quarantine sink."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import schemas
from ledgerloom.plans.facts import AS_OF, bronze
from ledgerloom.session import run_concurrently


def feed_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 4) -> DataFrame:
    """Delivered Parquet files under ``day=`` folders as a stream, oldest files first."""
    return (spark.readStream.schema(schemas.FEED_WITH_DAY_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))


def run_bronze_stream(spark: SparkSession, source_dir: str, out_dir: str, as_of: _dt.date = AS_OF,
                      files_per_batch: int = 4) -> None:
    """Validate every arriving row and append it to ``out_dir/clean`` or ``out_dir/quarantine``.

    Each micro-batch is written to both sinks under its batch id with overwrite, so a batch replayed after a
    restart replaces its own earlier attempt; the checkpoint records which batches committed.
    Runs until the files present at start are processed.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = bronze(batch, as_of)

        def write(sink: str, verdict: str) -> None:
            tagged.where(verdict).write.mode("overwrite").parquet(f"{out_dir}/{sink}/batch={batch_id}")

        # Checking a row twice costs less than keeping the whole micro-batch in memory between the two writes.
        run_concurrently(lambda: write("clean", "is_clean"), lambda: write("quarantine", "NOT is_clean"))

    query = (feed_stream(spark, source_dir, files_per_batch).writeStream
             .foreachBatch(write_batch)
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_bronze_sinks(spark: SparkSession, out_dir: str) -> DataFrame:
    """Both sinks as one table: every row with its verdict."""
    clean, quarantine = (spark.read.schema(schemas.BRONZE_SCHEMA).parquet(f"{out_dir}/{sink}") for sink in ("clean", "quarantine"))
    return clean.unionByName(quarantine).select(*schemas.BRONZE_COLUMNS)
