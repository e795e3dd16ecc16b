"""Column expressions shared by the operators that use DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space. NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def positions(first: int, end: Column) -> Column:
    """``first`` .. ``end - 1`` as an array, empty when there are none."""
    return F.when(end > first, F.sequence(F.lit(first), end - 1)).otherwise(F.array().cast("array<int>"))
