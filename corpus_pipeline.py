"""From documents to packed training sequences: language, quality, near copies, packing.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import jaccard_join, language_id, packing, quality
from ledgerloom.session import broadcast_if_small, new_dir, read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set ``lang`` to the identified language; texts without letters or like no known language go.

    Languages are learned from the documents that have one. If none has, there is nothing to judge by and all stay.
    """
    model = language_id.fit_on_sample(docs)
    if not model.languages:
        return docs.select(COLUMNS)
    scored = language_id.with_language(docs.select(COLUMNS), model, reject=True)
    return scored.where(F.col("lang_pred") != language_id.UNKNOWN).withColumn("lang", F.col("lang_pred")).select(COLUMNS)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that fail the fixed limits, or are outliers of their language and source, go."""
    return quality.with_verdict(quality.with_statistics(docs.select(COLUMNS))).where("kept").select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id stays."""
    groups = jaccard_join.jaccard_components(docs)
    path = new_dir(spark, "near-copies")
    groups.where("doc_id <> component_id").select("doc_id").write.parquet(path)
    return docs.select(COLUMNS).join(broadcast_if_small(spark.read.parquet(path)), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each part of each document stands in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("identify languages", identify_languages),
    ("apply quality rules", apply_quality_rules),
    ("drop near copies", drop_near_copies),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is stored and read again by the next."""
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, tables_dir)
        if number < len(STAGES) - 1:
            path = new_dir(spark, f"corpus-stage-{number + 1}")
            docs.write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
