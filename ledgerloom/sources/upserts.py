"""Keyed tables maintained by appending versions and resolving the latest one on read.

Each commit writes only its own rows, under its batch number, replacing an earlier attempt of the
same batch; a small commit file (replaced atomically) names the last committed batch, the later
batches and the compacted runs. Reading takes all of these and keeps the best version per key.
Compaction folds a number of batches into one run, and the same number of runs of one level into
one of the next. So reads stay bounded, and a row is written again once per level, not each time
that later rows are folded.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom import config
from ledgerloom.functions import packed_id, unpacked_id
from ledgerloom.operators.dedup import keep_first
from ledgerloom.session import read_text_file, write_text_atomically


def last_commit(spark: SparkSession, root: str) -> dict | None:
    text = read_text_file(spark, f"{root.rstrip('/')}/_COMMIT")
    return json.loads(text) if text else None


def _batch_path(root: str, batch: int) -> str:
    return f"{root.rstrip('/')}/log/batch-{batch:012d}"


def _runs(commit: dict) -> list[dict]:
    """The compacted runs, oldest first, as ``path`` and ``level``. Earlier commits name a single ``base``."""
    return commit.get("runs") or ([{"path": commit["base"], "level": 1}] if commit.get("base") else [])


def read_latest(spark: SparkSession, root: str, key: str, order: Sequence[Column]) -> DataFrame | None:
    """The best version per ``key`` over the compacted runs and every committed batch after them."""
    commit = last_commit(spark, root)
    if commit is None:
        return None
    paths = [run["path"] for run in _runs(commit)] + [_batch_path(root, b) for b in commit["batches"]]
    return read_latest_paths(spark, paths, key, order, commit["schema"])


def commit_batch(rows: DataFrame, root: str, batch: int, key: str, order: Sequence[Column],
                 partition_col: str | None = None, compact_every: int = 8, meta: dict | None = None) -> bool:
    """Append ``rows`` as batch ``batch`` and commit it; returns False if it was already committed.

    Batches are committed in rising order, as a stream numbers them. ``meta`` is kept in the commit.
    Every ``compact_every`` batches are folded into a run, and as many runs of a level into one of the next.
    """
    spark = rows.sparkSession
    schema = rows.schema.json()
    commit = last_commit(spark, root) or {"batch": -1, "batches": []}
    if commit["batch"] >= batch:
        return False

    def write(df: DataFrame, path: str) -> None:
        writer = df.write.mode("overwrite")
        (writer.partitionBy(partition_col) if partition_col else writer).parquet(path, compression=config.TABLE_COMPRESSION)

    write(rows, _batch_path(root, batch))
    batches, runs = commit["batches"] + [batch], _runs(commit)
    if len(batches) >= compact_every:
        folded, level = [_batch_path(root, b) for b in batches], 1
        while len(same := [run for run in runs if run["level"] == level]) >= compact_every - 1:
            runs = [run for run in runs if run["level"] != level]
            folded, level = [run["path"] for run in same] + folded, level + 1
        path = f"{root.rstrip('/')}/run-{batch:012d}"
        write(read_latest_paths(spark, folded, key, order, schema), path)
        batches, runs = [], [*runs, {"path": path, "level": level}]
    new = {"batch": batch, "batches": batches, "runs": runs, "schema": schema}
    new.update(meta or {})
    write_text_atomically(spark, f"{root.rstrip('/')}/_COMMIT", json.dumps(new))
    return True


def read_latest_paths(spark: SparkSession, paths: Sequence[str], key: str, order: Sequence[Column],
                      schema_json: str) -> DataFrame:
    """Best version per key over the tables at ``paths``, read with the stored schema (so an
    empty batch reads as no rows). Text keys are packed while rows are moved."""
    schema = T.StructType.fromJson(json.loads(schema_json))
    rows = reduce(DataFrame.unionByName, [spark.read.schema(schema).parquet(p) for p in paths])
    if not isinstance(schema[key].dataType, T.StringType):
        return keep_first(rows, [key], order)
    return keep_first(rows.withColumn(key, packed_id(F.col(key))), [key], order).withColumn(key, unpacked_id(F.col(key)))
