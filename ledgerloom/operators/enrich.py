"""Dimension enrichment and currency normalisation of deduplicated transactions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import config
from ledgerloom.functions import to_usd
from ledgerloom.operators.joins import left_join


def one_row_per_key(df: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Reduce to one row per key: the greatest by ``attributes`` in order (NULL lowest).

    A ``max`` over a struct is a plain aggregate, combined map-side before the shuffle, so a key
    repeated many times costs one row per map task.
    """
    return (df.groupBy(key)
              .agg(F.max(F.struct(*attributes)).alias("_best"))
              .select(key, *[F.col(f"_best.{a}").alias(a) for a in attributes]))


def customer_attributes(snapshot: DataFrame) -> DataFrame:
    """One row per customer: ``customer_name``, ``customer_country``, ``customer_tier``."""
    best = one_row_per_key(snapshot, "customer_id", config.CUSTOMER_ATTRIBUTES)
    return best.select("customer_id",
                       F.col("name").alias("customer_name"),
                       F.col("country").alias("customer_country"),
                       F.col("tier").alias("customer_tier"))


def enrich(facts: DataFrame, attributes: DataFrame,
           broadcast_limit: int = config.BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Left join on exact ``customer_id``: unknown customers keep their row with NULL attributes.

    ``attributes`` must hold one row per customer (see :func:`customer_attributes`), so no fact is
    repeated. It is broadcast only when its estimated size is under ``broadcast_limit``; above
    it, adaptive execution splits partitions that a hot customer makes too large.
    """
    return left_join(facts, attributes, "customer_id", broadcast_limit=broadcast_limit)


def with_usd(df: DataFrame, rates: Mapping[str, str] = config.USD_RATES) -> DataFrame:
    """Add ``amount_usd``: the amount at its currency's fixed rate, exact, half up to cents."""
    return df.withColumn("amount_usd", to_usd(F.col("amount"), F.col("currency"), rates))
