"""Customer snapshot and change batches delivered as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.schemas import CUSTOMER_COLUMNS, CUSTOMER_SCHEMA


def read_customers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CUSTOMER_SCHEMA).json(path)


def read_customer_feeds(spark: SparkSession, snapshot_path: str, changes_path: str) -> DataFrame:
    """Snapshot and change batches (``batch_date=`` folders) as one table with a ``feed`` label."""
    snap = read_customers(spark, snapshot_path).select(
        F.lit("snapshot").alias("feed"), F.lit(None).cast("date").alias("batch_date"), *CUSTOMER_COLUMNS)
    changes_schema = T.StructType(CUSTOMER_SCHEMA.fields + [T.StructField("batch_date", T.DateType())])
    chg = spark.read.schema(changes_schema).json(changes_path).select(
        F.lit("changes").alias("feed"), "batch_date", *CUSTOMER_COLUMNS)
    return snap.unionByName(chg)
