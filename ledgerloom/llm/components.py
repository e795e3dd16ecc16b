"""Connected components of a graph given as links between keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.stored import stored_ids


def _finished(links: DataFrame) -> bool:
    """Whether each key either points at one other key or is pointed at, so that every component is a star."""
    roles = links.select(F.col("a").alias("key"), F.lit(1).alias("points")).union(links.select("b", F.lit(0)))
    open_keys = (roles.groupBy("key").agg(F.sum("points").alias("n"), F.min("points").alias("least"))
                      .where("n > 1 OR (n = 1 AND least = 0)"))
    return open_keys.agg(F.count(F.lit(1))).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``key, component`` for every key of ``links`` (``a, b``); a component's name is its smallest key.

    Each round points every key and its neighbours at the smallest key among them, first for larger
    neighbours and then for smaller ones, which halves the depth of long chains. Every round is stored, so a lost
    executor costs one round.
    """
    links = stored_ids(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                       "components")
    while not _finished(links):
        both = links.union(links.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.union(least.where("m < a").select("a", "m")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored_ids(small.union(least.select("a", F.col("m").alias("b"))).distinct(), "components")
    stars = links.select(F.col("a").alias("key"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component")).distinct()
