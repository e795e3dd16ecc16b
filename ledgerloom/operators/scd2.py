"""Type 2 slowly changing dimension as pure DataFrame transforms.

A dimension is one row per version: the customer columns, ``customer_sk``, ``effective_from``,
``effective_to`` (inclusive, day grain; open versions end on 9999-12-31) and ``is_current``.

Two ways to reach the same state:

* :func:`apply_batch` applies one change batch to a stored dimension (a join of the batch with
  the current versions; everything else is carried over unchanged).
* :func:`replay` builds the whole history from the snapshot and every batch in one window pass
  per customer: a version opens at a customer's first record and wherever the tracked values
  differ from the record before. Because an unchanged record equals the current version in
  every tracked value, comparing with the previous record is the same as comparing with the
  current version, so the result equals applying the batches one after another.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom import config
from ledgerloom.functions import any_differs, version_key
from ledgerloom.operators.dedup import keep_first
from ledgerloom.operators.enrich import one_row_per_key
from ledgerloom.operators.joins import left_join
from ledgerloom.schemas import DIMENSION_COLUMNS

KEY = "customer_id"
ATTRS = config.CUSTOMER_ATTRIBUTES
TRACKED = config.TRACKED_ATTRIBUTES


def _open_version(df: DataFrame, effective_from: Column) -> DataFrame:
    return (df.withColumn("effective_from", effective_from)
              .withColumn("customer_sk", version_key(F.col(KEY), F.col("effective_from")))
              .withColumn("effective_to", F.lit(config.OPEN_END))
              .withColumn("is_current", F.lit(True)))


def reduce_snapshot(snapshot: DataFrame) -> DataFrame:
    """One row per customer: exact repeats once, conflicts resolved to the greatest row."""
    return one_row_per_key(snapshot, KEY, ATTRS)


def initial_load(snapshot: DataFrame, load_date: _dt.date) -> DataFrame:
    """One open, current version per customer from ``load_date``."""
    return _open_version(reduce_snapshot(snapshot), F.lit(load_date)).select(*DIMENSION_COLUMNS)


def latest_per_customer(batch: DataFrame) -> DataFrame:
    """A batch reduced to one record per customer: the highest ``change_seq``."""
    return keep_first(batch, [KEY], [F.col("change_seq").desc()])


def current(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("is_current"))


def incoming_vs_current(dim: DataFrame, incoming: DataFrame,
                        tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Each incoming record with ``old_<attr>`` of its current version and ``matched``.

    ``matched`` comes from a marker column of the current side, so a current version whose
    attributes are NULL still counts as a match.
    """
    cur = current(dim).select(KEY, *[F.col(t).alias(f"old_{t}") for t in tracked],
                              F.lit(True).alias("matched"))
    joined = incoming.join(cur, KEY, "left")
    return joined.withColumn("matched", F.coalesce(F.col("matched"), F.lit(False)))


def changed_predicate(tracked: Sequence[str] = TRACKED) -> Column:
    """Any tracked attribute differs from its ``old_`` value, null-safely."""
    return any_differs([(F.col(t), F.col(f"old_{t}")) for t in tracked])


def classify(dim: DataFrame, incoming: DataFrame, tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Incoming records with ``change_type``: ``new``, ``changed`` or ``unchanged``."""
    paired = incoming_vs_current(dim, incoming, tracked)
    kind = (F.when(~F.col("matched"), F.lit("new"))
             .when(changed_predicate(tracked), F.lit("changed"))
             .otherwise(F.lit("unchanged")))
    return paired.withColumn("change_type", kind)


def expire(dim: DataFrame, classified: DataFrame, change_date: _dt.date) -> DataFrame:
    """Close the current version of every changed customer on the day before ``change_date``.

    A change dated on or before that version's ``effective_from`` would invert its interval and
    is refused with an error. All other rows are returned unchanged.
    """
    hit_ids = classified.where(F.col("change_type") == "changed").select(KEY, F.lit(True).alias("_hit"))
    joined = dim.join(hit_ids, KEY, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False)) & F.col("is_current")
    day = F.lit(change_date)
    refused = F.raise_error(F.concat(F.lit("change dated on or before the current version of "),
                                     F.col(KEY)))
    end = (F.when(hit & (F.col("effective_from") >= day), refused.cast("date"))
            .when(hit, F.date_sub(day, 1))
            .otherwise(F.col("effective_to")))
    return (joined.withColumn("effective_to", end)
                  .withColumn("is_current", F.col("is_current") & ~hit)
                  .select(*DIMENSION_COLUMNS))


def insert_versions(classified: DataFrame, change_date: _dt.date) -> DataFrame:
    """Open versions for changed and new customers, every attribute from the incoming record."""
    rows = classified.where(F.col("change_type").isin("changed", "new"))
    return _open_version(rows, F.lit(change_date)).select(*DIMENSION_COLUMNS, "change_type")


def apply_batch(dim: DataFrame, batch: DataFrame, change_date: _dt.date,
                tracked: Sequence[str] = TRACKED) -> DataFrame:
    """The next state after one batch: expired rows plus new versions. An empty batch, or the
    same batch applied again, leaves the state unchanged."""
    classified = classify(dim, latest_per_customer(batch).select(KEY, *ATTRS, "change_seq"), tracked)
    return expire(dim, classified, change_date).unionByName(
        insert_versions(classified, change_date).drop("change_type"))


def _change_log(snapshot: DataFrame, changes: DataFrame, load_date: _dt.date,
                tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Snapshot and batch records per customer in application order, each marked as kept
    (last record of its batch), version-opening, and classified."""
    base = (reduce_snapshot(snapshot)
            .select(KEY, *ATTRS, F.lit(load_date).alias("effective_from"),
                    F.lit(0).alias("_src"), F.lit(None).cast("bigint").alias("change_seq")))
    batches = changes.select(KEY, *ATTRS, F.col("batch_date").alias("effective_from"),
                             F.lit(1).alias("_src"), "change_seq")
    log = base.unionByName(batches)
    w = Window.partitionBy(KEY).orderBy("_src", "effective_from", "change_seq")
    nxt_same_batch = ((F.lead("_src").over(w) == 1) & (F.col("_src") == 1)
                      & (F.lead("effective_from").over(w) == F.col("effective_from")))
    log = log.withColumn("_kept", ~F.coalesce(nxt_same_batch, F.lit(False)))
    kept = log.where("_kept")
    prev = {t: F.lag(t).over(w) for t in tracked}
    first = F.lag("effective_from").over(w).isNull()
    differs = any_differs([(F.col(t), prev[t]) for t in tracked])
    backdated = ~first & differs & (
        F.col("effective_from") <= F.greatest(F.lag("effective_from").over(w), F.first("effective_from").over(w)))
    refused = F.raise_error(F.concat(F.lit("change dated on or before the current version of "), F.col(KEY)))
    kind = (F.when(backdated, refused.cast("string"))
             .when(first, F.lit("new"))
             .when(differs, F.lit("changed"))
             .otherwise(F.lit("unchanged")))
    classified = kept.withColumn("change_type", kind)
    superseded = log.where(~F.col("_kept")).withColumn("change_type", F.lit(None).cast("string"))
    return classified.unionByName(superseded)


def replay(snapshot: DataFrame, changes: DataFrame, load_date: _dt.date,
           tracked: Sequence[str] = TRACKED) -> DataFrame:
    """The full dimension after the initial load on ``load_date`` and every batch in date order."""
    log = _change_log(snapshot, changes, load_date, tracked)
    opened = log.where(F.col("change_type").isin("new", "changed"))
    w = Window.partitionBy(KEY).orderBy("effective_from")
    next_from = F.lead("effective_from").over(w)
    return (opened.withColumn("_next", next_from)
                  .withColumn("customer_sk", version_key(F.col(KEY), F.col("effective_from")))
                  .withColumn("effective_to", F.coalesce(F.date_sub("_next", 1), F.lit(config.OPEN_END)))
                  .withColumn("is_current", F.col("_next").isNull())
                  .select(*DIMENSION_COLUMNS))


def batch_audit(snapshot: DataFrame, changes: DataFrame, load_date: _dt.date,
                tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Per batch date: records, customers, superseded records, and customers changed, new and
    unchanged against the state before the batch."""
    log = _change_log(snapshot, changes, load_date, tracked).where(F.col("_src") == 1)
    kind = F.col("change_type")
    return (log.groupBy(F.col("effective_from").alias("batch_date"))
               .agg(F.count(F.lit(1)).alias("records"),
                    F.count_if(F.col("_kept")).alias("customers"),
                    F.count_if(~F.col("_kept")).alias("superseded"),
                    F.count_if(kind == "changed").alias("changed"),
                    F.count_if(kind == "new").alias("new"),
                    F.count_if(kind == "unchanged").alias("unchanged")))


def as_of(dim: DataFrame, d: _dt.date) -> DataFrame:
    """Versions valid on ``d`` (both interval ends inclusive)."""
    return dim.where(F.lit(d).between(F.col("effective_from"), F.col("effective_to")))


def census(dim: DataFrame) -> DataFrame:
    return dim.agg(F.count(F.lit(1)).alias("total_rows"),
                   F.count_if(F.col("is_current")).alias("current_rows"),
                   F.count_if(~F.col("is_current")).alias("historical_rows"))


def population_as_of(dim: DataFrame, d: _dt.date, attribute: str = "tier") -> DataFrame:
    return (as_of(dim, d).groupBy(attribute)
            .agg(F.count(F.lit(1)).alias("customers")))


def change_history(dim: DataFrame, attribute: str = "tier") -> DataFrame:
    """Per customer, each version whose ``attribute`` differs from the version before."""
    w = Window.partitionBy(KEY).orderBy("effective_from")
    prev = F.lag(attribute).over(w)
    has_prev = F.lag("effective_from").over(w).isNotNull()
    return (dim.select(KEY, "effective_from", attribute,
                       prev.alias("_old"), has_prev.alias("_has_prev"))
               .where(F.col("_has_prev") & ~F.col(attribute).eqNullSafe(F.col("_old")))
               .select(KEY, F.col("effective_from").alias("changed_on"),
                       F.col("_old").alias(f"old_{attribute}"), F.col(attribute).alias(f"new_{attribute}")))


def integrity(dim: DataFrame) -> DataFrame:
    """Per customer: versions, current versions, overlapping pairs, gaps between neighbours, and
    rows whose flag disagrees with the open end date.

    Overlapping pairs are counted by a sweep over interval starts and ends (ends first on equal
    days): at each start, the number of intervals still open is the number of earlier-starting
    versions it overlaps. No pairs of versions are formed.
    """
    starts = dim.select(KEY, F.col("effective_from").alias("_d"), F.lit(1).alias("_delta"))
    ends = dim.select(KEY, F.date_add("effective_to", 1).alias("_d"), F.lit(-1).alias("_delta"))
    sweep = Window.partitionBy(KEY).orderBy("_d", "_delta").rowsBetween(Window.unboundedPreceding, -1)
    open_before = F.coalesce(F.sum("_delta").over(sweep), F.lit(0))
    overlaps = (starts.unionByName(ends)
                .withColumn("_open", open_before)
                .groupBy(KEY)
                .agg(F.sum(F.when(F.col("_delta") == 1, F.col("_open")).otherwise(0)).cast("bigint")
                     .alias("overlaps")))
    w = Window.partitionBy(KEY).orderBy("effective_from", "effective_to")
    prev_end = F.lag("effective_to").over(w)
    bad_current = ~F.col("is_current").eqNullSafe(F.col("effective_to") == F.lit(config.OPEN_END))
    per_key = (dim.withColumn("_prev_end", prev_end)
               .groupBy(KEY).agg(
                   F.count(F.lit(1)).alias("versions"),
                   F.count_if(F.col("is_current")).alias("current_versions"),
                   F.count_if(F.datediff("effective_from", "_prev_end") > 1).alias("gaps"),
                   F.count_if(bad_current).alias("bad_current")))
    return (per_key.join(overlaps, KEY, "left")
            .select(KEY, "versions", "current_versions", F.coalesce("overlaps", F.lit(0)).alias("overlaps"),
                    "gaps", "bad_current")
            .withColumn("ok", (F.col("current_versions") == 1) & (F.col("overlaps") == 0)
                        & (F.col("gaps") == 0) & (F.col("bad_current") == 0)))


def point_in_time(facts: DataFrame, dim: DataFrame,
                  columns: Sequence[str] = ("customer_sk", "tier", "effective_from"),
                  broadcast_limit: int = config.BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Each fact with the version of its customer valid on its ``event_date`` (NULL if none).

    An equi-join on the customer id with the interval as a residual condition; versions do not
    overlap, so a fact matches at most one version and is never repeated.
    """
    d = dim.select(F.col(KEY), *[F.col(c).alias(f"_v_{c}") for c in columns],
                   F.col("effective_from").alias("_from"), F.col("effective_to").alias("_to"))
    extra = (facts["event_date"] >= d["_from"]) & (facts["event_date"] <= d["_to"])
    joined = left_join(facts, d, KEY, extra, broadcast_limit=broadcast_limit)
    return joined.drop("_from", "_to").withColumnsRenamed({f"_v_{c}": c for c in columns})


def transition_counts(dim: DataFrame, attribute: str = "tier") -> DataFrame:
    """Per change date and ``(old, new)`` pair of ``attribute``: how many customers moved."""
    hist = change_history(dim, attribute)
    return hist.groupBy("changed_on", f"old_{attribute}", f"new_{attribute}").agg(
        F.count(F.lit(1)).alias("customers"))
