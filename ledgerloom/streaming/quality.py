"""Running validation figures per delivery day from the arriving feed."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import config
from ledgerloom.operators import quality
from ledgerloom.plans.facts import AS_OF, bronze
from ledgerloom.streaming.bronze import feed_stream

_COUNTS = "day date, rows long, clean long, quarantined long, " + ", ".join(f"{rule} long" for rule in config.RULE_ORDER)


def run_quarantine_reasons_stream(spark: SparkSession, source_dir: str, out_dir: str,
                                  as_of: _dt.date = AS_OF, files_per_batch: int = 4) -> None:
    """Keep per-day row and rule-failure counts current as delivery files arrive.

    Counts of different rows add up, so each micro-batch only counts its own rows and writes them, one row per
    day, to a folder of its own, which a repeated batch replaces. ``read_quarantine_reasons`` adds them up.
    """
    def count(batch: DataFrame, batch_id: int) -> None:
        counts = quality.rule_failure_counts(bronze(batch, as_of), ["day"], config.RULE_ORDER)
        counts.write.mode("overwrite").parquet(f"{out_dir}/counts/batch={batch_id}")

    query = (feed_stream(spark, source_dir, files_per_batch).writeStream
             .foreachBatch(count)
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_quarantine_reasons(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per day and failed rule: quarantined rows and their share of the day's rows."""
    counts = spark.read.schema(_COUNTS).parquet(f"{out_dir}/counts")
    per_day = counts.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("rows", *config.RULE_ORDER)])
    long = per_day.unpivot(["day", "rows"], list(config.RULE_ORDER), "rule", "failing")
    return (long.where(F.col("failing") > 0)
                .select("day", "rule", F.col("failing").alias("rows"),
                        (F.col("failing") / F.col("rows")).cast("double").alias("share")))
