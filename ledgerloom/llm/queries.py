"""Jobs over the tables ``documents`` and ``pages``: ``job(spark, tables_dir)`` returns a DataFrame."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (fingerprints, html_text, jaccard_join, language_id, language_model, mixture_packing, packing, piece_sampling,
                            quality, sharding, token_links, url_filter, vector_codes)
from ledgerloom.session import broadcast_if_small, read_table

#: Hosts and path prefixes with a fixed verdict.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def fold(parts: int) -> Column:
    """A document's fold from 0 to ``parts - 1``, by the CRC-32 of its id's digits; -1 without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(-1))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible sampled segmentation of every document."""
    return piece_sampling.sample_pieces(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document the group of near copies to which it belongs."""
    return jaccard_join.jaccard_components(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 2048 words: which part of which document goes where."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of every document; a fifth of the documents takes no part in learning."""
    return language_model.score_texts(read_table(spark, tables_dir, "documents"), fold(5) == 1)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    rows = quality.with_statistics(read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source"))
    return quality.with_verdict(rows.drop("text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance2")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents takes no part in learning."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(4) == 2
    model = language_id.fit_on_sample(docs.where(~held_out))
    return language_id.with_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprints.fingerprint_edits(read_table(spark, tables_dir, "documents"))


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near-equal size; equal texts share one."""
    rows = sharding.assign_shards(read_table(spark, tables_dir, "documents"), 8)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                       F.lit(None).cast("int").alias("grown_shard"))


def vector_code_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte codes of all vectors, with the error of each vector and of all vectors with its label."""
    codes, codebooks = vector_codes.compress(read_table(spark, tables_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return (codes.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("_label")))
                 .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def mixed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens that all have the corpus's own mixture of sources."""
    return mixture_packing.pack_mixture(read_table(spark, tables_dir, "documents"))


def linked_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual its pairs are in the corpus."""
    return token_links.link_tokens(read_table(spark, tables_dir, "documents"))[0]
