"""Deterministic surrogate keys, and ids in few bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def version_key(natural_key: Column, effective_from: Column) -> Column:
    """Lower-case hex SHA-256 of ``<natural key>|<yyyy-mm-dd>``: one key per dimension version."""
    return F.sha2(F.concat_ws("|", natural_key, F.date_format(effective_from, "yyyy-MM-dd")), 256)


_UUID_SHAPE = r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"


def packed_id(text: Column) -> Column:
    """An id as bytes, for shuffles: a lower-case UUID takes 17 bytes instead of 36, any other text one more than it has.

    The first byte tells the two apart, so different ids have different bytes and :func:`unpacked_id` gives each back.
    """
    uuid = F.concat(F.lit(bytearray(b"\x01")), F.unhex(F.replace(text, F.lit("-"), F.lit(""))))
    return F.when(text.rlike(_UUID_SHAPE), uuid).otherwise(F.concat(F.lit(bytearray(b"\x00")), text.cast("binary")))


def unpacked_id(packed: Column) -> Column:
    """The text that :func:`packed_id` made ``packed`` from."""
    uuid = F.concat_ws("-", *[F.lower(F.hex(F.substring(packed, at, n))) for at, n in ((2, 4), (6, 2), (8, 2), (10, 2), (12, 6))])
    return F.when(F.substring(packed, 1, 1) == F.lit(bytearray(b"\x01")), uuid).otherwise(F.substr(packed, F.lit(2)).cast("string"))
