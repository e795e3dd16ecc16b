"""Strict, never-failing parsing of the feed's date and timestamp text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TS_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_iso_date(text: Column) -> Column:
    """``yyyy-mm-dd`` text to a date; any other text, impossible dates and NULL give NULL.

    The exact shape is checked first, so the (fast, formatter-free) cast only ever sees
    ``yyyy-mm-dd`` text and rejects impossible dates itself.
    """
    return F.when(text.rlike(_DATE_SHAPE), text.try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """Zone-less ``yyyy-mm-ddThh:mm:ss`` (or with a space) to a timestamp read as UTC.

    The text is given an explicit ``Z`` offset, so the result does not depend on the
    session time zone; the cast accepts either separator once the shape is checked. Anything
    else gives NULL.
    """
    return F.when(text.rlike(_TS_SHAPE), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def week_start(d: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", d).cast("date")
