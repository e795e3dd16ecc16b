"""Accept or block URLs by host and path rules, and all others by two character language models.

The URLs that rules decide train one variable-order Markov model of accepted and one of blocked URLs. Each
order's estimate is smoothed with the next shorter context's. A URL without a rule is blocked when its log
likelihood under the blocked model exceeds that under the accepted one, per character, by more than a
threshold, which is set so that few accepted URLs kept out of training are blocked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDERS = 5
SLOT_BITS = 14  # contexts of one length share so many slots, which bounds the models' size
CELLS = 1 << (SLOT_BITS + 6)
#: A number below 64 for each byte: letters in either case, digits together, each punctuation mark, the rest of ASCII with the
#: end of a URL, and four kinds of other bytes.
_LETTERS, _END = 26, 59
_SYMBOL = np.full(256, _END, dtype=np.uint32)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(_LETTERS)
_SYMBOL[48:58] = _LETTERS
_SYMBOL[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = np.arange(_LETTERS + 1, _END)
_SYMBOL[128:] = 60 + np.arange(128) // 32
FALSE_BLOCKS = 0.01


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def after_host(url: Column) -> Column:
    """All that follows the host: path, query and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*(.*)$", 1)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules ``host/path prefix`` that fits the host or a domain above it."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{prefix}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _cells(urls: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For every character of every URL its cell in each order's table, and the URLs' lengths."""
    texts = [f"{u}\n".encode("utf-8", "replace") for u in urls]
    codes = _SYMBOL[np.frombuffer(b"".join(texts), dtype=np.uint8)]
    sizes = np.array([len(t) for t in texts])
    place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    context, cells = np.zeros(len(codes), dtype=np.uint32), []
    for order in range(ORDERS):
        cells.append((order << (SLOT_BITS + 6)) + ((context >> np.uint32(32 - SLOT_BITS)) << np.uint32(6)).astype(np.int64) + codes)
        before = np.where(place > order, np.concatenate([np.zeros(order + 1, np.uint32), codes])[:len(codes)], _END)
        context = (context + before.astype(np.uint32) + np.uint32(1)) * np.uint32(0x9E3779B1)
    return np.stack(cells), sizes


def _model(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts by cell, and for each context their sum and how many different characters follow it."""
    table = counts.astype(np.float32).reshape(-1, 64)
    return table.reshape(-1), table.sum(axis=1), (table > 0).sum(axis=1).astype(np.float32)


def _likelihood(model: tuple[np.ndarray, np.ndarray, np.ndarray], cells: np.ndarray) -> np.ndarray:
    counts, totals, kinds = model
    p = np.full(cells.shape[1], 1 / 64)
    for order in cells:
        followed = kinds[order >> 6] + 0.5
        p = (counts[order] + followed * p) / (totals[order >> 6] + followed)
    return np.log(p)


def likelihood_ratios(models: tuple, urls: list[str]) -> np.ndarray:
    """How much likelier each URL is under the blocked model than under the accepted one: mean log ratio of its characters."""
    cells, sizes = _cells(urls)
    accepted, blocked = models
    return np.add.reduceat(_likelihood(blocked, cells) - _likelihood(accepted, cells), np.cumsum(sizes) - sizes) / sizes


def train(urls: DataFrame) -> tuple:
    """The models of accepted and of blocked URLs, from rows ``site, blocked``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            blocked = np.array(rows.column("blocked").to_pylist(), dtype=bool)
            cells, sizes = _cells(rows.column("site").to_pylist())
            values, n = np.unique(cells + np.repeat(blocked, sizes) * ORDERS * CELLS, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(n)], names=["cell", "n"])

    rows = urls.select("site", "blocked").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(2 * ORDERS * CELLS)
    counts[rows["cell"].to_numpy(np.int64)] = rows["n"]
    return _model(counts[:ORDERS * CELLS]), _model(counts[ORDERS * CELLS:])


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id, url, host, path, rule, verdict, score`` for every row of ``pages`` (``page_id, url``).

    ``rules`` maps ``host/path prefix`` to ``allow`` or ``block``. A NULL URL, or one without a host, is
    scored as empty text. If the rules decide no URL either way, all others are allowed. An empty table gives no rows.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    df = pages.select("page_id", "url", host.alias("host"), path.alias("path"), F.concat(host, after_host(F.col("url"))).alias("_site"))
    df = df.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    df = df.withColumn("_by_rule", by_rule)
    known = df.where(F.col("rule").isNotNull()).select(F.col("_site").alias("site"), (F.col("_by_rule") == "block").alias("blocked"))
    check = F.pmod(F.xxhash64("site"), F.lit(5)) == 0
    models = pages.sparkSession.sparkContext.broadcast(train(known.where(~check)))

    @F.pandas_udf("double")
    def ratio(sites):
        return sites.__class__(likelihood_ratios(models.value, sites.tolist()))

    limit = known.where(check & ~F.col("blocked")).agg(F.percentile_approx(ratio("site"), 1 - FALSE_BLOCKS)).first()[0]
    limit = float("inf") if limit is None else max(0.0, limit)
    return (df.withColumn("score", ratio("_site"))
              .withColumn("verdict", F.coalesce("_by_rule", F.when(F.col("score") > limit, "block").otherwise("allow")))
              .select("page_id", "url", "host", "path", "rule", "verdict", "score"))
