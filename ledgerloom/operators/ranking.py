"""Exact global ranks without gathering rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import new_dir


def global_rank(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Add ``_rank`` (1-based position under ``order``) to every row.

    Rows are range-partitioned, sorted and stored once; a row's rank is its position in its partition
    plus the row counts of the earlier partitions. Positions and counts come from the same stored rows. No
    task sees more than its own range.
    """
    spark = df.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    path = new_dir(spark, "ranked")
    (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
       .withColumn("_part", F.spark_partition_id())
       .withColumn("_pos", F.monotonically_increasing_id())).write.parquet(path)
    ordered = spark.read.parquet(path)
    parts = ordered.groupBy("_part").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    ranked = ordered.join(F.broadcast(parts), "_part")
    return (ranked.withColumn("_rank", F.col("_pos") - F.col("_first") + F.col("_before") + 1)
                  .drop("_part", "_pos", "_first", "_n", "_before"))
