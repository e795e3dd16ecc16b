"""Null-safe comparisons: NULL versus a value differs, NULL versus NULL does not."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def any_differs(pairs) -> Column:
    """True when any ``(new, old)`` pair differs null-safely; never NULL."""
    terms = [differs(a, b) for a, b in pairs]
    return reduce(lambda x, y: x | y, terms, F.lit(False))
