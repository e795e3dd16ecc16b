"""A dirty transaction feed derived from clean events, with defects and copies at fixed key
positions, and the independent control manifest computed from its labels."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom import config
from ledgerloom.functions import parse_iso_timestamp
from ledgerloom.schemas import AMOUNT, TOTAL

# Event types mapped to transaction types; any other event type becomes a payment.
EVENT_TO_TYPE = {"signup": "deposit", "view": "withdrawal", "click": "transfer"}


def _pick(values, index: Column) -> Column:
    """``values[index]`` (0-based); NULL when the index is NULL."""
    return F.when(index.isNotNull(), F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int")))


def inject_defects(events: DataFrame, channel_from: _dt.date = _dt.date(2024, 1, 16)) -> DataFrame:
    """One feed row per event; ``m = event_id mod 200`` decides the one injected defect."""
    e = F.col("event_id")
    m = e % 200
    uid = F.col("user_id")
    ttype = F.lit("payment")
    for ev, t in reversed(list(EVENT_TO_TYPE.items())):
        ttype = F.when(F.col("event_type") == ev, F.lit(t)).otherwise(ttype)
    amount = F.col("value").cast(AMOUNT)
    ts = F.col("ts")
    return events.select(
        e.alias("event_id"),
        F.when(m == 1, F.lit(None)).otherwise(F.concat(F.lit("T"), e.cast("string"))).cast("string").alias("transaction_id"),
        F.when(m == 2, F.lit(None)).when(m == 11, F.lit("C-UNKNOWN"))
         .otherwise(F.concat(F.lit("C"), uid.cast("string"))).cast("string").alias("customer_id"),
        F.when(m == 3, F.lit(None)).when(m == 4, -amount).when(m == 5, F.lit(0).cast(AMOUNT))
         .otherwise(amount).cast(AMOUNT).alias("amount"),
        F.when(m == 6, F.lit("ZZZZZ")).when(m == 7, F.lit(None))
         .otherwise(_pick(config.CURRENCIES, F.pmod(e, F.lit(4)))).cast("string").alias("currency"),
        F.when(m == 8, F.lit("refund")).otherwise(ttype).alias("transaction_type"),
        _pick(config.MERCHANT_CATEGORIES, F.pmod(uid, F.lit(10))).alias("merchant_category"),
        F.when(m == 9, F.lit("not-a-date")).when(m == 10, F.lit("2099-01-01"))
         .otherwise(F.date_format(ts, "yyyy-MM-dd")).alias("event_date"),
        F.when(m == 12, F.lit("not-a-time"))
         .otherwise(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")).alias("event_timestamp"),
        F.when(F.to_date(ts) >= F.lit(channel_from), _pick(config.CHANNELS, F.pmod(uid, F.lit(4))))
         .cast("string").alias("channel"),
        F.to_date(ts).alias("day"),
        ((m >= 1) & (m <= 10) | F.coalesce(F.col("value") <= 0, F.lit(False))).alias("is_bad"),
    )


def inject_duplicates(feed: DataFrame) -> DataFrame:
    """The feed once (``is_copy`` false), plus exact copies and one-hour-later re-deliveries.

    Copies: ``e mod 100 = 50`` for good rows, ``e mod 400 = 4`` for bad rows. Re-deliveries:
    ``e mod 250 = 99``, with the timestamp text moved one hour on and category ``corrected``.
    Every input row yields its one to three output rows in a single pass (no self-union).
    """
    e = F.col("event_id")
    # Wall-clock arithmetic on a zone-less value, so the session time zone plays no part.
    fmt = "yyyy-MM-dd'T'HH:mm:ss"
    wall = parse_iso_timestamp(F.col("event_timestamp"))
    wall = F.when(wall.isNotNull(), F.try_to_timestamp(F.col("event_timestamp"), F.lit(fmt)).cast("timestamp_ntz"))
    later = F.date_format(wall + F.expr("INTERVAL 1 HOUR"), fmt)
    shifted = F.when(wall.isNotNull(), later).otherwise(F.col("event_timestamp"))
    cols = [c for c in feed.columns]

    def version(is_copy: bool, **changed) -> Column:
        return F.struct(*[changed.get(c, F.col(c)).alias(c) for c in cols], F.lit(is_copy).alias("is_copy"))

    copied = ((e % 100 == 50) & ~F.col("is_bad")) | ((e % 400 == 4) & F.col("is_bad"))
    redelivered = e % 250 == 99
    versions = F.array_compact(F.array(
        version(False),
        F.when(copied, version(True)),
        F.when(redelivered, version(True, event_timestamp=shifted, merchant_category=F.lit("corrected")))))
    return feed.select(F.explode(versions).alias("_v")).select("_v.*")


def control_manifest(labelled: DataFrame) -> DataFrame:
    """Per delivery day, from the injection labels only (never from the validation rules)."""
    good = ~F.col("is_bad") & ~F.col("is_copy")
    return labelled.groupBy("day").agg(
        F.count(F.lit(1)).alias("expected_row_count"),
        F.coalesce(F.sum(F.when(good, F.col("amount"))), F.lit(0)).cast(TOTAL).alias("expected_sum_amount"),
        F.count_if(F.col("is_bad") & ~F.col("is_copy")).alias("bad_records_injected"),
        F.count_if(F.col("is_copy")).alias("duplicates_injected"),
    ).select(F.date_format("day", "yyyy-MM-dd").alias("date"), "expected_row_count", "expected_sum_amount",
             "bad_records_injected", "duplicates_injected")


def _uuid_text(h1: Column, h2: Column) -> Column:
    """UUID-shaped hex text from two 64-bit hashes."""
    hexed = F.lower(F.concat(F.lpad(F.hex(h1), 16, "0"), F.lpad(F.hex(h2), 16, "0")))
    return F.concat_ws("-", *[F.substring(hexed, s, n) for s, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])


def generate_transactions(customers: DataFrame, first_day: _dt.date, days: int, per_day: int,
                          seed: int = 5, channel_from_day: int = 15) -> DataFrame:
    """``per_day`` clean transactions on each of ``days`` days from ``first_day``: a uniformly
    drawn customer, amount uniform in 1.00-50,000.00, uniform currency, type and category, a
    uniform time of day, and ``channel`` from day ``channel_from_day`` (0-based) on.

    Customers are numbered by an exact global rank and each row draws a number, so the pairing
    is an equi-join on that number (broadcast when the customers are few).
    """
    from ledgerloom.operators.ranking import global_rank

    ranked = global_rank(customers.select("customer_id"), [F.col("customer_id")]).withColumnRenamed("_rank", "_pick")
    n_customers = ranked.count()
    spark = customers.sparkSession
    rows = spark.range(days * per_day).withColumnRenamed("id", "n")

    def draw(purpose: str, k: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(purpose), F.col("n")), F.lit(k))

    day_index = (F.col("n") / per_day).cast("int")
    day = F.date_add(F.lit(first_day), day_index)
    ts = F.timestamp_seconds(F.unix_seconds(F.to_timestamp(day)) + draw("time", 86400))
    ttype = F.element_at(F.array(*[F.lit(t) for t in config.TRANSACTION_TYPES]), (draw("type", 4) + 1).cast("int"))
    body = rows.select(
        "n", (draw("customer", max(n_customers, 1)) + 1).alias("_pick"),
        _uuid_text(F.xxhash64(F.lit(seed), F.lit("id1"), F.col("n")),
                   F.xxhash64(F.lit(seed), F.lit("id2"), F.col("n"))).alias("transaction_id"),
        ((draw("amount", 4999901) + 100) / 100).cast(AMOUNT).alias("amount"),
        _pick(config.CURRENCIES, draw("currency", 4)).alias("currency"),
        ttype.alias("transaction_type"),
        _pick(config.MERCHANT_CATEGORIES, draw("category", 10)).alias("merchant_category"),
        F.date_format(day, "yyyy-MM-dd").alias("event_date"),
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss").alias("event_timestamp"),
        F.when(day_index >= channel_from_day, _pick(config.CHANNELS, draw("channel", 4))).alias("channel"),
        day.alias("day"))
    joined = body.join(ranked, "_pick", "left")
    return joined.select("transaction_id", "customer_id", "amount", "currency", "transaction_type",
                         "merchant_category", "event_date", "event_timestamp", "channel", "day")
