"""Aggregate reports over the fact table and the validated feed.

All are single aggregations (partial aggregation before the shuffle), so a customer or day
holding a large share of the rows contributes one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.schemas import TOTAL
from ledgerloom.functions import week_start


def _total(c: str) -> Column:
    return F.sum(c).cast(TOTAL)


def daily_usd_totals(facts: DataFrame) -> DataFrame:
    """Per event date: fact rows and their exact US-dollar total."""
    return facts.groupBy("event_date").agg(F.count(F.lit(1)).alias("transactions"),
                                           _total("amount_usd").alias("usd_total"))


def daily_amount_checksum(facts: DataFrame) -> DataFrame:
    """Per event date, in date order: rows and the sum of original amounts across currencies."""
    return (facts.groupBy("event_date")
                 .agg(F.count(F.lit(1)).alias("sink_rows"), _total("amount").alias("sink_sum"))
                 .orderBy("event_date"))


def currency_daily_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy("event_date", "currency").agg(
        F.count(F.lit(1)).alias("transactions"),
        _total("amount").alias("amount_total"),
        _total("amount_usd").alias("usd_total"))


def channel_mix_daily(facts: DataFrame) -> DataFrame:
    return facts.groupBy("event_date", "channel").agg(
        F.count(F.lit(1)).alias("transactions"), _total("amount_usd").alias("usd_total"))


def customer_spend(facts: DataFrame) -> DataFrame:
    return facts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        _total("amount_usd").alias("usd_total"),
        F.count_distinct("event_date").alias("active_days"),
        F.max("event_timestamp").alias("last_ts"))


def top_customers(facts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the largest US-dollar total per merchant category.

    ``row_number() <= n`` is planned with a group limit before the shuffle, so each map task
    sends at most ``n`` rows per category however many customers a category has.
    """
    totals = facts.groupBy("merchant_category", "customer_id").agg(_total("amount_usd").alias("usd_total"))
    w = Window.partitionBy("merchant_category").orderBy(F.col("usd_total").desc(), F.col("customer_id").asc())
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
                  .select("merchant_category", F.col("rank").cast("int"), "customer_id", "usd_total"))


def late_arrivals(facts: DataFrame) -> DataFrame:
    lag = F.datediff("day", "event_date").cast("int")
    return (facts.withColumn("lag_days", lag).where(F.col("lag_days") > 0)
                 .groupBy("event_date", "lag_days").agg(F.count(F.lit(1)).alias("transactions")))


def unmatched_customers(facts: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Fact totals per customer id absent from ``customer_ids``.

    Facts are first reduced to one row per customer, so the anti join shuffles customers, not
    transactions.
    """
    per_customer = facts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"), _total("amount_usd").alias("usd_total"),
        F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date"))
    known = customer_ids.select("customer_id").distinct()
    return per_customer.join(known, "customer_id", "left_anti")


def approx_daily_customers(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per day (relative standard deviation ``rsd``)."""
    return facts.groupBy("event_date").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_approx"))


def approx_amount_percentiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile amount per currency from a mergeable quantile sketch
    (rank error about ``1 / accuracy``); each value is one of the amounts."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (facts.groupBy("currency")
                 .agg(F.count(F.lit(1)).alias("transactions"), q.alias("_q"))
                 .select("currency", "transactions",
                         *[F.col("_q")[i].cast("decimal(18,2)").alias(n)
                           for i, n in enumerate(["p50", "p90", "p99"])]))


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample by a seeded hash of the row key: every row is chosen with probability
    ``fraction``, at most once, and the choice does not depend on partitioning."""
    scale = 1 << 30
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(scale))
    return df.where(u < F.lit(int(round(fraction * scale))))


def weekly_tier_spend(facts_with_tier: DataFrame) -> DataFrame:
    return (facts_with_tier.withColumn("week_start", week_start(F.col("event_date")))
            .groupBy("week_start", "tier")
            .agg(F.count(F.lit(1)).alias("transactions"), _total("amount_usd").alias("usd_total")))


def values_not_all_equal(c: str) -> Column:
    """True when a group's values of ``c`` are not all equal, NULL differing from a value."""
    some_null = F.count(F.lit(1)) > F.count(c)
    some_value = F.count(c) > 0
    return (F.max(c) != F.min(c)) | (some_null & some_value)


def key_conflicts(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Keys occurring in more than one row, with the number of distinct rows and the columns
    that differ within the key."""
    flags = [F.when(values_not_all_equal(c), F.lit(c)) for c in columns]
    return (df.groupBy(key)
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.count_distinct(F.struct(key, *columns)).alias("versions"),
                   F.array_compact(F.array(*flags)).alias("differing"))
              .where(F.col("rows") > 1)
              .select(key, "rows", "versions", (F.col("versions") > 1).alias("conflicting"), "differing"))
