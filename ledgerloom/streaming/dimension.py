"""Applying customer change batches to the Type 2 dimension as they arrive on a stream."""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.operators import scd2
from ledgerloom.session import path_exists, read_text_file, write_text_atomically
from ledgerloom.sources.tables import publish, read_published


def _applied(spark: SparkSession, root: str) -> list[str]:
    text = read_text_file(spark, f"{root}/_APPLIED")
    return json.loads(text) if text else []


def apply_complete_batches(spark: SparkSession, staged_dir: str, dim_root: str, through: _dt.date | None) -> None:
    """Apply, in date order, every staged batch date not yet applied and not after ``through``
    (None: all staged dates). Each applied batch is published as a complete state, then recorded,
    so a restart never applies a batch twice."""
    staged = spark.read.schema(schemas.CHANGE_SCHEMA).parquet(f"{staged_dir}/batch_id=*")
    dates = [r[0] for r in staged.select("batch_date").distinct().orderBy("batch_date").collect()]
    done = set(_applied(spark, dim_root))
    for d in dates:
        if (through is not None and d > through) or d.isoformat() in done:
            continue
        state = read_published(spark, dim_root)
        nxt = scd2.apply_batch(state, staged.where(F.col("batch_date") == F.lit(d)), d)
        publish(nxt, dim_root)
        done.add(d.isoformat())
        write_text_atomically(spark, f"{dim_root}/_APPLIED", json.dumps(sorted(done)))


def run_dimension_stream(spark: SparkSession, source_dir: str, initial: DataFrame, dim_root: str,
                         files_per_batch: int = 1, final: bool = False) -> DataFrame:
    """Stream change records (in ``change_seq`` order) into the dimension published at ``dim_root``.

    Records are staged per micro-batch. A batch date is applied once a later date has been seen
    (records arrive in ``change_seq`` order, which ascends with the date). When the available
    records are processed and ``final`` is true (the source is complete), the remaining dates are
    applied too; with ``final`` false the newest date waits for the next run. Returns the
    published dimension. For a date that was already applied, records sent before are ignored and others are
    set aside under ``dim_root/_late``, to be looked at: applying them would change closed history.
    """
    if read_text_file(spark, f"{dim_root}/_CURRENT") is None:
        publish(initial, dim_root)
    staged_dir = f"{dim_root}/_staged"

    def stage(batch: DataFrame, batch_id: int) -> None:
        session, target = batch.sparkSession, f"{staged_dir}/batch_id={batch_id}"
        applied = [_dt.date.fromisoformat(d) for d in _applied(session, dim_root)]
        # A batch that is run again after a restart was staged whole, perhaps before its dates were applied.
        if applied and not path_exists(session, f"{target}/_SUCCESS"):
            is_late = F.col("batch_date").isin(applied)
            staged = session.read.schema(schemas.CHANGE_SCHEMA).parquet(f"{staged_dir}/batch_id=*")
            late = batch.where(is_late).select(*schemas.CHANGE_SCHEMA.names).subtract(staged.select(*schemas.CHANGE_SCHEMA.names))
            late.write.mode("overwrite").parquet(f"{dim_root}/_late/batch_id={batch_id}")
            batch = batch.where(~is_late)
        batch.write.mode("overwrite").parquet(target)
        latest = batch.agg(F.max("batch_date")).first()[0]
        if latest is not None:
            apply_complete_batches(batch.sparkSession, staged_dir, dim_root, latest - _dt.timedelta(days=1))

    stream = (spark.readStream.schema(schemas.CHANGE_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    query = (stream.writeStream.foreachBatch(stage)
             .option("checkpointLocation", f"{dim_root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if final:
        apply_complete_batches(spark, staged_dir, dim_root, None)
    return read_published(spark, dim_root).select(*schemas.DIMENSION_COLUMNS)
