"""Shards of near-equal size in which equal texts stay together.

Longest-processing-time scheduling: units that must stay together are taken by falling size and
each goes to the shard with the fewest bytes so far, found through a heap. A unit is either one
group of equal texts that is large against a shard, or a bundle of many small groups chosen by a
hash. Large groups hold at least a fixed share of all bytes and the bundles have a fixed number, so
the schedule has a bounded length however many documents there are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import new_dir

BUNDLES = 8192
SALTS = 16


def longest_first(sizes: dict, shards: int) -> dict:
    """Shard of each unit: units by falling size, each to the least loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for unit, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        placed[unit] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def assign_shards(docs: DataFrame, shards: int = 8, bundles: int = BUNDLES) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs`` (``doc_id, text``).

    ``size`` is the text's UTF-8 bytes plus one; a NULL text counts as empty. ``slot`` numbers a
    shard's rows from 0 without gaps, in no particular order across bundles. Repeated ids keep a
    row each. An empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    path = new_dir(spark, "shard-sizes")
    docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                F.crc32(text.cast("binary")).alias("text_crc32"),
                F.xxhash64(text).alias("_group")).write.parquet(path)
    rows = spark.read.parquet(path)

    total = rows.agg(F.sum("size")).first()[0] or 0
    large = (rows.groupBy("_group").agg(F.sum("size").alias("_bytes"))
                 .where(F.col("_bytes") > total / bundles).select("_group", F.lit(True).alias("_large")))
    # At most `bundles` groups can each hold more than 1/bundles of all bytes.
    rows = (rows.join(F.broadcast(large), "_group", "left")
                .withColumn("_large", F.coalesce("_large", F.lit(False)))
                .withColumn("_unit", F.when(F.col("_large"), F.col("_group"))
                                      .otherwise(F.pmod("_group", F.lit(bundles))))
                .withColumn("_salt", F.when(F.col("_large"), F.pmod(F.xxhash64("doc_id", "size"), F.lit(SALTS)))
                                      .otherwise(F.lit(0)).cast("int")))
    cell = ["_large", "_unit", "_salt"]
    cells = sorted(map(tuple, rows.groupBy(*cell).agg(F.sum("size"), F.count(F.lit(1))).collect()))
    sizes: dict = {}
    for is_large, unit, _, size, _ in cells:
        sizes[is_large, unit] = sizes.get((is_large, unit), 0) + size
    placed, filled, plan = longest_first(sizes, shards), [0] * shards, []
    for is_large, unit, salt, _, n in cells:
        shard = placed[is_large, unit]
        plan.append((is_large, unit, salt, shard, filled[shard]))
        filled[shard] += n
    plan_df = spark.createDataFrame(plan, "_large boolean, _unit long, _salt int, shard int, _first long")
    in_cell = Window.partitionBy(*cell).orderBy("doc_id", "size")
    return (rows.withColumn("_row", F.row_number().over(in_cell) - 1)
                .join(F.broadcast(plan_df), cell)
                .select("doc_id", "size", "text_crc32", "shard",
                        (F.col("_first") + F.col("_row")).alias("slot")))
