"""Repairing quarantined rows and merging them into the fact table."""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.operators import quality
from ledgerloom.plans import facts as fact_jobs
from ledgerloom.plans import inputs
from ledgerloom.session import new_dir, observed, run_concurrently, write_text_atomically


def replay_quarantine(spark: SparkSession, out: str, snapshot: DataFrame, as_of: _dt.date = fact_jobs.AS_OF) -> DataFrame:
    """Rebuild ``out/facts`` from the clean and the repairable rows that ``bronze_ingest`` stored under ``out``.

    Rows that pass every rule once case and padding of currency and type are mended leave ``out/quarantine``; how many is
    recorded in ``_replay.json``. The stored rows themselves stay as they were delivered, so a replay that was cut short,
    or is repeated, ends in the same table and quarantine. ``recovered`` marks facts that only a repaired row provides.
    """
    rules = quality.default_rules(as_of)
    stored = fact_jobs.read_bronze(spark, f"{out}/rows")
    mended = quality.with_repaired_domains(stored.withColumns({"_currency": F.col("currency"), "_type": F.col("transaction_type")}))
    mended = mended.withColumn("_passes", quality.all_pass(rules)).withColumn("recovered", F.col("_passes") & ~F.col("is_clean"))

    counted = Observation("replay")
    sound = mended.observe(counted, F.count_if("recovered").alias("recovered_rows")).where("_passes")
    # A clean row that equals a recovered one is kept before it.
    order = [*fact_jobs.fact_version_order(), F.col("recovered").asc()]
    facts = fact_jobs.latest_facts(fact_jobs.packed_versions(sound, ["recovered"]), snapshot, order, ["recovered"], by_date=True)
    left = mended.where("NOT _passes").withColumns({"currency": F.col("_currency"), "transaction_type": F.col("_type")})
    table, _ = run_concurrently(lambda: fact_jobs.write_facts(facts, f"{out}/facts", by_date=True),
                                lambda: fact_jobs.write_quarantine(left, f"{out}/quarantine"))
    write_text_atomically(spark, f"{out}/_replay.json", json.dumps(observed(counted, lambda: mended.agg(F.count_if("recovered").alias("recovered_rows")).first().asDict())))
    return table.select(*schemas.FACT_COLUMNS, "recovered")


def quarantine_replay(spark: SparkSession, tables_dir: str, as_of: _dt.date = fact_jobs.AS_OF, out: str | None = None) -> DataFrame:
    """Validate the feed, then replay its quarantine: the fact table with the rows that only case or padding kept out."""
    out = out or new_dir(spark, "replay")
    fact_jobs.bronze_ingest(spark, tables_dir, as_of, out)
    return replay_quarantine(spark, out, inputs.snapshot(spark, tables_dir), as_of)
