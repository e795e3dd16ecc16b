"""Column expressions shared by the operators. All are built-in Spark functions, so they stay
inside whole-stage code generation."""

from ledgerloom.functions.temporal import parse_iso_date, parse_iso_timestamp, week_start
from ledgerloom.functions.money import to_usd
from ledgerloom.functions.keys import packed_id, unpacked_id, version_key
from ledgerloom.functions.compare import any_differs, differs

__all__ = ["parse_iso_date", "parse_iso_timestamp", "week_start", "to_usd", "version_key",
           "packed_id", "unpacked_id", "any_differs", "differs"]
