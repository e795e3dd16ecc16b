"""The input tables, each read with its declared schema and only the columns a job needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.session import read_table


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered transactions (``txn_feed``) under the declared feed schema."""
    path = f"{tables_dir.rstrip('/')}/txn_feed.parquet"
    return spark.read.schema(schemas.FEED_WITH_DAY_SCHEMA).parquet(path)


def snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer master (``cust_snapshot``)."""
    path = f"{tables_dir.rstrip('/')}/cust_snapshot.parquet"
    return spark.read.schema(schemas.CUSTOMER_SCHEMA).parquet(path)


def changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer change batches (``cust_changes``)."""
    path = f"{tables_dir.rstrip('/')}/cust_changes.parquet"
    return spark.read.schema(schemas.CHANGE_SCHEMA).parquet(path)


def manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily control totals (``day_manifest``) with the sum read as an exact two-place decimal."""
    df = read_table(spark, tables_dir, "day_manifest")
    return df.select(
        F.col("date").cast("string").alias("date"),
        F.col("source_name").cast("string").alias("source_name"),
        F.col("expected_row_count").cast("bigint").alias("expected_row_count"),
        F.col("expected_sum_amount").cast(schemas.TOTAL).alias("expected_sum_amount"),
        F.col("bad_records_injected").cast("bigint").alias("bad_records_injected"),
        F.col("duplicates_injected").cast("bigint").alias("duplicates_injected"),
    )


def json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second source's raw JSON Lines (``txn_lines``): file name, line number, day, text."""
    return read_table(spark, tables_dir, "txn_lines").select("file_name", "line_no", "day", "line")


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean event stream (``events``), the seed of generated test feeds."""
    return read_table(spark, tables_dir, "events")
