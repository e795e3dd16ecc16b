"""Rule-based validation with quarantine.

A rule is a name and a Column that is true when the row passes. Rule columns never evaluate to
NULL: a NULL in a checked value fails the rule, so no row can fall out of both the clean and
the quarantined side.
"""

from __future__ import annotations

import datetime as _dt
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom import config
from ledgerloom.functions import parse_iso_date, parse_iso_timestamp

Rule = tuple[str, Column]


def _passes(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def not_null_rule(columns: Sequence[str] = ("transaction_id", "customer_id", "amount")) -> Rule:
    """Required values are present; empty strings are values and pass."""
    return "not_null", reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def range_rule(column: str = "amount") -> Rule:
    """The amount is strictly positive; zero and NULL fail."""
    return "range", _passes(F.col(column) > 0)


def domain_rule(currencies: Sequence[str] = config.CURRENCIES,
                types: Sequence[str] = config.TRANSACTION_TYPES) -> Rule:
    """Currency and transaction type are exactly one of the allowed values (case and spaces matter)."""
    return "domain", _passes(F.col("currency").isin(list(currencies))
                             & F.col("transaction_type").isin(list(types)))


def temporal_rule(as_of: _dt.date) -> Rule:
    """The business date is a valid ``yyyy-mm-dd`` date no later than ``as_of``."""
    return "temporal", _passes(parse_iso_date(F.col("event_date")) <= F.lit(as_of))


def default_rules(as_of: _dt.date) -> list[Rule]:
    """The feed's rules, in reporting order."""
    return [not_null_rule(), range_rule(), domain_rule(), temporal_rule(as_of)]


def with_typed_temporal(df: DataFrame) -> DataFrame:
    """Add ``event_dt`` and ``event_ts`` parsed from the raw text, leaving the text unchanged."""
    return df.withColumns({
        "event_dt": parse_iso_date(F.col("event_date")),
        "event_ts": parse_iso_timestamp(F.col("event_timestamp")),
    })


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Names of the failing rules, in rule order; empty when every rule holds."""
    return F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in rules]))


def tag_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``failed_rules`` and ``is_clean`` to every row; no row is dropped."""
    return (df.withColumn("failed_rules", failed_rules(rules))
              .withColumn("is_clean", F.size("failed_rules") == 0))


def all_pass(rules: Sequence[Rule]) -> Column:
    """One predicate that holds exactly for clean rows (simple parts reach the Parquet scan)."""
    return reduce(lambda a, b: a & b, [ok for _, ok in rules])


def clean_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows passing every rule, with typed date and timestamp."""
    return with_typed_temporal(df.where(all_pass(rules)))


def repaired_value(value: Column, allowed: Sequence[str]) -> Column:
    """The allowed value that ``value`` equals but for spaces around it and the case of the letters A to Z; any other
    value is returned as it is."""
    plain = F.translate(F.trim(value), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(*[F.when(plain == a.lower(), F.lit(a)) for a in allowed], value)


def with_repaired_domains(df: DataFrame, currencies: Sequence[str] = config.CURRENCIES,
                          types: Sequence[str] = config.TRANSACTION_TYPES) -> DataFrame:
    """Currency and transaction type written as they should be where only case or padding is wrong."""
    return df.withColumns({"currency": repaired_value(F.col("currency"), currencies),
                           "transaction_type": repaired_value(F.col("transaction_type"), types)})


def rule_failure_counts(tagged: DataFrame, group: Sequence[str], rule_names: Sequence[str]) -> DataFrame:
    """Per group: rows, clean, quarantined and one failure count per rule (map-side combined)."""
    aggs = [F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("is_clean")).alias("clean"),
            F.count_if(~F.col("is_clean")).alias("quarantined")]
    aggs += [F.count_if(F.array_contains("failed_rules", name)).alias(name) for name in rule_names]
    return tagged.groupBy(*group).agg(*aggs)
