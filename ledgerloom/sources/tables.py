"""Tables published by name: each state is written to a fresh folder, then a small pointer file
is replaced atomically, so readers switch from the old state to the new one at once and a
failed write leaves the previous state readable."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import path_exists, read_text_file, write_text_atomically

POINTER = "_CURRENT"


def publish(df: DataFrame, table_root: str, view_name: str | None = None) -> DataFrame:
    """Write ``df`` as a new state of the table at ``table_root`` and make it the current one.

    The state being replaced is never written over. Returns the new state read back.
    """
    spark = df.sparkSession
    state = f"{table_root.rstrip('/')}/state-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(state)
    write_text_atomically(spark, f"{table_root.rstrip('/')}/{POINTER}", state)
    out = spark.read.parquet(state)
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


def current_state(spark: SparkSession, table_root: str) -> str | None:
    """Folder of the current state, or None when nothing was published yet."""
    text = read_text_file(spark, f"{table_root.rstrip('/')}/{POINTER}")
    return text.strip() if text else None


def read_published(spark: SparkSession, table_root: str) -> DataFrame:
    state = current_state(spark, table_root)
    if state is None or not path_exists(spark, state):
        raise FileNotFoundError(f"nothing published at {table_root}")
    return spark.read.parquet(state)


def append_by_name(df: DataFrame, path: str) -> DataFrame:
    """Append rows to the Parquet table at ``path``, matching columns by name.

    New files are added next to the existing ones, which are not rewritten.
    """
    spark = df.sparkSession
    existing = spark.read.parquet(path)
    df.select(*existing.columns).write.mode("append").parquet(path)
    return spark.read.parquet(path)
