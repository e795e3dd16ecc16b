"""Intermediate tables under the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.session import new_dir

#: A row of ids is so many times smaller than the rows that shuffle partitions are sized for.
NARROW = 8


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once and read back, so that a lost executor does not cost the steps before it."""
    path = new_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def stored_ids(df: DataFrame, purpose: str) -> DataFrame:
    """``stored`` for rows of a few ids after a shuffle: several shuffle partitions share one file.

    One tiny file per shuffle partition would take longer to create than to fill.
    """
    spark = df.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return stored(df.coalesce(max(spark.sparkContext.defaultParallelism, partitions // NARROW)), purpose)
