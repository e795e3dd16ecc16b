"""One fact table from both deliveries: the typed feed and the second source's raw JSON Lines."""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerloom import config, schemas
from ledgerloom.operators import quality
from ledgerloom.plans import facts, inputs
from ledgerloom.plans.json_ingest import LINE_COLUMNS, validate_lines
from ledgerloom.session import new_dir, write_text_atomically


def fact_build_both_feeds(spark: SparkSession, tables_dir: str, as_of: _dt.date = facts.AS_OF,
                          out: str | None = None) -> DataFrame:
    """Store the fact table of both feeds in ``out`` (by default a new folder) and return it read back."""
    return build_facts(inputs.feed(spark, tables_dir), inputs.json_lines(spark, tables_dir),
                       inputs.snapshot(spark, tables_dir), out or new_dir(spark, "both-feeds"), as_of)


def build_facts(feed: DataFrame, lines: DataFrame, snapshot: DataFrame, out: str,
                as_of: _dt.date = facts.AS_OF) -> DataFrame:
    """One fact per transaction id, its latest clean version in whichever feed delivered it.

    Both inputs are validated in one pass into ``out/bronze``. ``out/quarantine`` gets the rejected rows as
    JSON with their failed rules and, for lines, where they stood and the text of broken ones; ``out/facts``
    the table by event date; ``out/_stats.json`` the counts. Each replaces an earlier run's.
    """
    spark = feed.sparkSession
    parsed = quality.with_typed_temporal(validate_lines(lines, as_of))
    seen, built = Observation("both feeds"), Observation("facts of both feeds")
    tagged = facts.bronze(feed, as_of).unionByName(parsed, allowMissingColumns=True).observe(
        seen, F.count_if("is_clean").alias("clean_rows"), F.count_if(~F.col("is_clean")).alias("quarantined_rows"))
    tagged.write.mode("overwrite").partitionBy("is_clean").parquet(f"{out}/bronze", compression=config.TABLE_COMPRESSION)
    stored = spark.read.schema(tagged.schema).parquet(f"{out}/bronze")
    origin = [c for c in LINE_COLUMNS if c != "day"]
    (stored.where(~F.col("is_clean")).select(*origin, *schemas.RAW_COLUMNS, "corrupt_record", "failed_rules")
           .write.mode("overwrite").json(f"{out}/quarantine"))
    clean_rows = stored.where("is_clean").select(*schemas.RAW_COLUMNS, "event_dt", "event_ts")
    latest = facts.to_facts(clean_rows, snapshot, by_date=True).observe(built, F.count(F.lit(1)).alias("fact_rows"))
    table = facts.write_facts(latest, f"{out}/facts", by_date=True)
    counts = seen.get | built.get
    counts["duplicates_removed"] = counts["clean_rows"] - counts["fact_rows"]
    write_text_atomically(spark, f"{out}/_stats.json", json.dumps(counts))
    return table
