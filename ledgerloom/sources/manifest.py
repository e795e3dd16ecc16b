"""Control manifests stored as one JSON document holding an array of daily records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schemas import MANIFEST_SCHEMA


def read_manifest_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the array elements under the declared manifest schema (sum exact to the cent)."""
    return spark.read.schema(MANIFEST_SCHEMA).option("multiLine", True).json(path)
