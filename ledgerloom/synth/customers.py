"""A test change batch drawn from the customer snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import config
from ledgerloom.operators.ranking import global_rank
from ledgerloom.operators.scd2 import reduce_snapshot

# Replacement cities for generated changes.
NEW_CITIES = ("Newtown", "Lakeside", "Hillcrest", "Riverbend", "Stonebridge", "Fairhaven")


def change_batch(snapshot: DataFrame, pct: float = 0.05, seed: int = 7) -> DataFrame:
    """``max(1, floor(n * pct))`` distinct customers chosen uniformly by a seeded hash, each with
    a different tier and a new address and city (so every row is a change)."""
    members = reduce_snapshot(snapshot)
    n = members.count()
    k = max(1, int(n * pct))
    h = F.xxhash64(F.lit(seed), F.lit("pick"), F.col("customer_id"))
    ranked = global_rank(members.withColumn("_h", h), [F.col("_h"), F.col("customer_id")])
    chosen = ranked.where(F.col("_rank") <= k)
    tiers = F.array(*[F.lit(t) for t in config.TIERS])
    idx = F.array_position(tiers, F.col("tier"))
    step = F.pmod(F.xxhash64(F.lit(seed), F.lit("tier"), F.col("customer_id")), F.lit(3)) + 1
    new_tier = F.when(idx > 0, F.element_at(tiers, (F.pmod(idx - 1 + step, F.lit(4)) + 1).cast("int"))) \
                .otherwise(F.element_at(tiers, (step).cast("int")))
    house = F.pmod(F.xxhash64(F.lit(seed), F.lit("addr"), F.col("customer_id")), F.lit(900)) + 100
    address = F.format_string("%d Relocation Way, %s", house, F.col("customer_id"))
    cities = F.array(*[F.lit(c) for c in NEW_CITIES])
    cpos = F.pmod(F.xxhash64(F.lit(seed), F.lit("city"), F.col("customer_id")), F.lit(len(NEW_CITIES))) + 1
    city = F.element_at(cities, cpos.cast("int"))
    alt_city = F.element_at(cities, (F.pmod(cpos, F.lit(len(NEW_CITIES))) + 1).cast("int"))
    return chosen.select(
        "customer_id", "name", "email",
        F.when(address == F.col("address"), F.concat(address, F.lit(" B"))).otherwise(address).alias("address"),
        F.when(city.eqNullSafe(F.col("city")), alt_city).otherwise(city).alias("city"),
        "country", new_tier.alias("tier"))


def generate_customers(spark, n: int, seed: int = 11) -> DataFrame:
    """``n`` customers ``CUST-000001`` onwards with templated attributes and a uniformly drawn
    tier; every value is a hash of the seed and the row number, so any partitioning gives the
    same rows."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "n")

    def draw(purpose: str, k: int):
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(purpose), F.col("n")), F.lit(k))

    tiers = F.array(*[F.lit(t) for t in config.TIERS])
    cities = F.array(*[F.lit(c) for c in NEW_CITIES])
    countries = F.array(*[F.lit(c) for c in ("US", "GB", "FR", "DE", "IN")])
    cid = F.format_string("CUST-%06d", F.col("n"))
    return ids.select(
        cid.alias("customer_id"),
        F.format_string("Customer %06d", F.col("n")).alias("name"),
        F.format_string("customer%06d@mail.example", F.col("n")).alias("email"),
        F.format_string("%d Market Street", draw("house", 900) + 100).alias("address"),
        F.element_at(cities, (draw("city", len(NEW_CITIES)) + 1).cast("int")).alias("city"),
        F.element_at(countries, (draw("country", 5) + 1).cast("int")).alias("country"),
        F.element_at(tiers, (draw("tier", 4) + 1).cast("int")).alias("tier"))
