"""Score texts with an interpolated trigram model learned from the corpus.

All words are counted, and every pair and triple of words that occurs at least twice is kept, so the model
grows with the corpus. Every estimate is smoothed with the next shorter one by absolute discounting, down to
the exact add-half unigram estimate over all words.

The tokens are dealt into partitions by the word before them. Each partition builds its part of the trie, scores its
tokens with it and writes it to a table, from which new texts are scored later. So no task and no driver holds the
whole model. A word that is too frequent for one partition is spread over several by the word before it, and
the first words of texts by text; the pairs of such words are counted beforehand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import ngram_trie as trie
from ledgerloom.llm.stored import stored
from ledgerloom.llm.word_hashes import WordHasher, distinct, mix, slices
from ledgerloom.session import new_dir

LISTED = 1 << 18  # words whose counts every task holds
LEAST = 2  # pairs and triples that occur less often are left to the shorter estimates
DISCOUNT = 0.75
BLOCK = 1 << 19
PARTITION = 1 << 21  # characters of text whose tokens are scored together
FINE = 1e5  # sums of logarithms travel in steps of 1 / FINE
END = np.uint64(0x5DEECE66D)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with their texts' word hashes, each text closed by ``END``, and token counts."""
    hasher = WordHasher()
    for rows in batches:
        texts = rows.column("text").to_pylist()
        for part in slices(texts):
            found, counts = hasher.hashes(texts[part])
            yield rows.slice(part.start, part.stop - part.start), np.insert(found, np.cumsum(counts), END), counts + 1


def _counts(docs: DataFrame, keys: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``key, n`` over all texts, summed in each task before they are shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def summed():
            values = np.sort(np.concatenate(held))
            first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
            return pa.RecordBatch.from_arrays([pa.array(values[first].view(np.int64)), pa.array(np.diff(np.append(first, len(values))))],
                                              names=["key", "n"])

        for _, tokens, _ in _tokens(batches):
            held.append(keys(tokens))
            size += len(held[-1])
            if size >= BLOCK:
                yield summed()
                held, size = [], 0
        if size:
            yield summed()

    return docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _before(codes: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The tokens one and two places earlier; a text's first tokens follow the end of a text."""
    one = np.concatenate([[end], codes])[:len(codes)]
    two = np.concatenate([[end, end], codes])[:len(codes)]
    return one, np.where(one == end, end, two)


def _packed(*columns: np.ndarray) -> bytes:
    """64-bit columns byte by byte, so that the zeros of small numbers stand together, compressed."""
    return zstandard.ZstdCompressor(1).compress(np.stack(columns).astype(np.int64).reshape(-1).view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpacked(part: bytes, width: int) -> np.ndarray:
    data = np.frombuffer(zstandard.ZstdDecompressor().decompress(part), np.uint8)
    return np.ascontiguousarray(data.reshape(8, -1).T).view(np.int64).reshape(width, -1)


def _all_unpacked(parts: pa.ChunkedArray, width: int) -> np.ndarray:
    """The columns of all ``parts``, one behind the other."""
    return np.concatenate([np.zeros((width, 0), np.int64), *[_unpacked(p, width) for p in parts.to_pylist()]], axis=1)


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and the end."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]])) if len(keys) else np.zeros(1, np.int64)


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in rising order and how often each occurs."""
    keys = np.sort(keys)
    runs = _runs(keys)
    return keys[runs[:-1]], np.diff(runs)


def _place(sorted_values: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """The place of each asked value, or -1."""
    if not len(sorted_values):
        return np.full(len(asked), -1, dtype=np.int64)
    at = np.minimum(np.searchsorted(sorted_values, asked), len(sorted_values) - 1)
    return np.where(sorted_values[at] == asked, at, -1)


class _Dealer:
    """Codes of words and the partition of each token. A listed word's code is its rank, another's its hash."""

    def __init__(self, by_rank: np.ndarray, n: np.ndarray, total: int, kinds: int, partitions: int):
        self.ranks = np.argsort(by_rank)
        self.listed, self.n, self.total, self.partitions = by_rank[self.ranks], n, total, partitions
        self.scale = total + 0.5 * (kinds + 1)
        self.base = (n + 0.5) / self.scale
        self.spread = np.maximum(np.ceil(n / max(n.sum(), 1) * partitions), 1).astype(np.int64)
        self.end = int(self.codes(np.array([END]))[0])

    def codes(self, tokens: np.ndarray) -> np.ndarray:
        at = _place(self.listed, tokens)
        return np.where(at >= 0, self.ranks[at], tokens.view(np.int64))

    def is_listed(self, codes: np.ndarray) -> np.ndarray:
        return (codes >= 0) & (codes < len(self.listed))

    def spread_of(self, codes: np.ndarray) -> np.ndarray:
        listed = self.is_listed(codes)
        return np.where(listed, self.spread[np.where(listed, codes, 0)], 1)

    def partition(self, one: np.ndarray, share: np.ndarray) -> np.ndarray:
        return (mix(mix(one.astype(np.int64).view(np.uint64)) + share.astype(np.uint64)) % np.uint64(self.partitions)).astype(np.int64)

    def deal(self, two: np.ndarray, one: np.ndarray, text: np.ndarray) -> np.ndarray:
        by = np.where(one == self.end, text, two)
        return self.partition(one, mix(by.view(np.uint64)) % self.spread_of(one).astype(np.uint64))

    def local(self, codes: np.ndarray, rare: np.ndarray) -> np.ndarray:
        """Small numbers for the codes of a partition whose unlisted words are ``rare``; -1 for others."""
        out, other = codes.copy(), np.flatnonzero(~self.is_listed(codes))
        at = _place(rare, codes[other])
        out[other] = np.where(at >= 0, at + len(self.listed), -1)
        return out


class Model(NamedTuple):
    """``words`` has the count of each word, ``parts`` the arrays of each partition's part of the trie."""

    words: DataFrame
    parts: DataFrame
    dealer: Broadcast


def _part(dealer: _Dealer, tokens: np.ndarray, spread_pairs: np.ndarray) -> dict[str, np.ndarray]:
    """The part of the trie below the words of a partition.

    ``tokens`` has the rows two before, one before and word. ``spread_pairs`` has the counts ``one before, word,
    n`` for words that are spread over partitions. Nodes without a kept child leave all to the shorter estimate and aren't held.
    """
    every = np.concatenate([tokens.ravel(), spread_pairs[1]])
    rare = np.unique(every[~dealer.is_listed(every)])
    width = len(dealer.listed) + len(rare)
    whole = dealer.spread_of(tokens[1]) == 1
    inner = tokens[1] != dealer.end  # a text's first word has one word before it, the end of a text
    two, one, word = (dealer.local(x, rare) for x in tokens)

    keys, n = _counted(one[whole] * width + word[whole])
    totals = np.bincount(keys // width, n) if len(keys) else np.zeros(0)
    p = (n - DISCOUNT) / totals[keys // width]
    keys, p = keys[n >= LEAST], p[n >= LEAST]
    keys = np.concatenate([keys, spread_pairs[0] * width + dealer.local(spread_pairs[1], rare)])
    p = np.concatenate([p, (spread_pairs[2] - DISCOUNT) / dealer.n[spread_pairs[0]]])
    order = np.argsort(keys)
    keys, p = keys[order], p[order]
    ones = distinct(keys // width)
    parent = np.searchsorted(ones, keys // width)
    levels = {"pair": trie.level(parent, keys % width, p, len(ones))}
    rest = trie.quantise(1 - np.bincount(parent, p, len(ones)))

    context = one[inner] * width + two[inner]
    contexts = distinct(context)
    at = np.searchsorted(contexts, context)
    keys, n = _counted(at * width + word[inner])
    p = (n - DISCOUNT) / np.bincount(at, minlength=len(contexts))[keys // width]
    keys, p = keys[n >= LEAST], p[n >= LEAST]
    held = distinct(keys // width)
    parent = np.searchsorted(held, keys // width)
    contexts = contexts[held]
    levels["context"] = trie.level(np.searchsorted(ones, contexts // width), contexts % width,
                                   1 - np.bincount(parent, p, len(held)), len(ones))
    levels["triple"] = trie.level(parent, keys % width, p, len(held))
    return {"rare": rare, "ones": ones, "rest": rest} | {f"{name} {k}": x for name, parts in levels.items() for k, x in parts.items()}


def _estimates(dealer: _Dealer, part: dict[str, np.ndarray], tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``a, b`` for each token ``two before, one before, word``: its probability is ``a + b * base``."""
    if not part:
        return np.zeros(tokens.shape[1]), np.ones(tokens.shape[1])
    levels = {name: {k.split()[1]: x for k, x in part.items() if k.startswith(name + " ")} for name in ("pair", "context", "triple")}
    two, one, word = (dealer.local(x, part["rare"]) for x in tokens)
    value = lambda codes, at, missing: (np.where(at >= 0, trie.restore(codes[np.maximum(at, 0)]), missing) if len(codes)
                                        else np.full(len(at), missing))
    one_at = _place(part["ones"], one)
    context = trie.find(levels["context"], np.where(tokens[1] == dealer.end, -1, one_at), two)
    gain2, rest2 = value(levels["pair"]["p"], trie.find(levels["pair"], one_at, word), 0.0), value(part["rest"], one_at, 1.0)
    gain3, rest3 = value(levels["triple"]["p"], trie.find(levels["triple"], context, word), 0.0), value(levels["context"]["p"], context, 1.0)
    return gain3 + rest3 * gain2, rest3 * rest2


def _dealt(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """Rows of two kinds for ``doc_id, text, held_out``, each for a partition.

    Tokens of the partition, packed as two before, one before, word, and twice the text's row plus 1 if it is
    learned from; and texts (``tokens`` is NULL) with what the listed words say about them.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealer, held, size, schema = shared.value, [], 0, None

        def rows(**columns: pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(len(columns["part"]), f.type)) for f in schema], schema=schema)

        def dealt() -> Iterator[pa.RecordBatch]:
            columns = np.concatenate(held, axis=1)
            part = dealer.deal(columns[0], columns[1], columns[3] // 2)
            order = np.lexsort((columns[1], part))
            columns, part = columns[:, order], part[order]
            starts = _runs(part)
            for i in range(0, len(starts) - 1, 64):
                some = starts[i:i + 65]
                yield rows(part=pa.array(part[some[:-1]]), tokens=pa.array([_packed(*columns[:, a:b]) for a, b in zip(some[:-1], some[1:])], pa.binary()))

        for batch, tokens, sizes in _tokens(batches):
            schema = schema or pa.schema([
                ("part", pa.int64()), ("tokens", pa.binary()), ("doc_id", batch.schema.field("doc_id").type), ("held_out", pa.bool_()),
                *[(x, pa.int64()) for x in ("row", "n_tokens", "n_known")], ("base_score", pa.float64())])
            codes, starts, row = dealer.codes(tokens), np.cumsum(sizes) - sizes, batch.column("row").to_numpy()
            one, two = _before(codes, dealer.end)
            learned = np.array([x is False for x in batch.column("held_out").to_pylist()])
            held.append(np.stack([two, one, codes, np.repeat(2 * row + learned, sizes)]))
            size += len(codes)
            listed = dealer.is_listed(codes)
            code = np.where(listed, codes, 0)
            yield rows(part=pa.array(row % dealer.partitions), doc_id=batch.column("doc_id"), held_out=batch.column("held_out"), row=pa.array(row),
                       n_tokens=pa.array(sizes), n_known=pa.array(np.add.reduceat((listed & (dealer.n > 0)[code]).astype(np.int64), starts)),
                       base_score=pa.array(np.add.reduceat(np.where(listed, np.log10(dealer.base)[code], 0.0), starts)))  # other words follow by a join
            if size >= BLOCK:
                yield from dealt()
                held, size = [], 0
        if size:
            yield from dealt()

    return docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(deal, f"part long, tokens binary, {_about(docs)}")


def _about(docs: DataFrame) -> str:
    return f"doc_id {dict(docs.dtypes)['doc_id']}, held_out boolean, row long, n_tokens long, n_known long, base_score double"


def _spread_pairs(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """``part, one, word, n``: the pairs of ``docs`` whose first word is spread, for each partition of that word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealer, held, size = shared.value, [], 0

        def counted() -> pa.RecordBatch:
            one, word = np.concatenate(held, axis=1)
            words, word = np.unique(word, return_inverse=True)
            keys, n = _counted(one * len(words) + word)
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (keys // max(len(words), 1), words[keys % max(len(words), 1)], n)], names=["one", "word", "n"])

        for _, tokens, _ in _tokens(batches):
            codes = dealer.codes(tokens)
            one = _before(codes, dealer.end)[0]
            held.append(np.stack([one, codes])[:, dealer.spread_of(one) > 1])
            size += held[-1].shape[1]
            if size >= BLOCK:
                yield counted()
                held, size = [], 0
        if size:
            yield counted()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealer = shared.value
        for batch in batches:
            pairs = np.stack([batch.column(c).to_numpy() for c in ("one", "word", "n")])
            for some in np.array_split(pairs, -(-int(dealer.spread[pairs[0]].sum()) // BLOCK) or 1, axis=1):
                times = dealer.spread[some[0]]
                at = np.repeat(np.arange(len(times)), times)
                part = dealer.partition(some[0][at], np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times))
                at, part = np.divmod(distinct(at * dealer.partitions + part), dealer.partitions)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (part, *some[:, at])], names=["part", "one", "word", "n"])

    pairs = docs.select("text").mapInArrow(count, "one long, word long, n long").groupBy("one", "word").agg(F.sum("n").alias("n"))
    return pairs.where(F.col("n") >= LEAST).mapInArrow(place, "part long, one long, word long, n long")


def _judged(docs: DataFrame, shared: Broadcast, beside: DataFrame, arrays_of: Callable[[np.ndarray, pa.Table], list], keep: bool) -> DataFrame:
    """The stored results of all partitions: sums for texts in blocks of 1024, tokens of unlisted words, texts and,
    if ``keep``, the partition's part of the trie. ``arrays_of`` gets it from the tokens and the rows of ``beside``."""
    def judge(key: tuple, rows: pa.Table, beside: pa.Table) -> pa.Table:
        dealer, is_text = shared.value, rows.column("tokens").is_null()
        columns = _all_unpacked(rows.column("tokens").drop_null(), 4)
        arrays = arrays_of(columns, beside)
        a, b = _estimates(dealer, trie.mapped(arrays), columns[:3])
        word, text = columns[2], columns[3] // 2
        listed = dealer.is_listed(word)
        logs = np.log10(a[listed] + b[listed] * dealer.base[word[listed]])
        texts, at = np.unique(text[listed], return_inverse=True)
        sums, starts = np.round(np.bincount(at, logs, len(texts)) * -FINE), _runs(texts >> 10)
        tables = [
            pa.table({"block": texts[starts[:-1]] >> 10,
                      "sums": pa.array([_packed(np.diff(texts[i:j], prepend=0), sums[i:j]) for i, j in zip(starts[:-1], starts[1:])], pa.binary())}),
            pa.table({"row": text[~listed], "key": word[~listed], "a": a[~listed].astype(np.float32), "b": b[~listed].astype(np.float32)}),
            rows.filter(is_text).drop_columns(["part", "tokens"])]
        held = arrays if keep else []
        tables.append(pa.table({
            "part": pa.array([key[0].as_py()] * len(held), pa.int64()), "name": pa.array([x[0] for x in held], pa.string()),
            "kind": pa.array([x[1] for x in held], pa.string()),
            "content": pa.array([zstandard.ZstdCompressor(1).compress(x[2]) for x in held], pa.binary())}))
        return pa.concat_tables(tables, promote_options="default").select(
            ["block", "sums", "key", "a", "b", "part", "name", "kind", "content", *rows.column_names[2:]])

    return stored(_dealt(docs, shared).groupBy("part").cogroup(beside.groupBy("part")).applyInArrow(
        judge, "block long, sums binary, key long, a float, b float, part long, name string, kind string, content binary, " + _about(docs)), "token-scores")


def _learned(docs: DataFrame) -> tuple[Model, DataFrame]:
    """The model of the rows whose ``held_out`` is false, and the results of all rows."""
    spark = docs.sparkSession
    path = new_dir(spark, "word-counts")
    _counts(docs.where("not held_out"), lambda tokens: tokens).write.parquet(path)
    words = spark.read.parquet(path)
    total, kinds = (int(x or 0) for x in words.agg(F.sum("n"), F.count(F.lit(1))).first())
    top = words.orderBy(F.desc("n"), "key").limit(LISTED).toPandas()
    hashes, n = top["key"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    if not len(top):
        hashes, n = np.array([END]), np.zeros(1, np.int64)
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    shared = spark.sparkContext.broadcast(_Dealer(hashes, n, total, kinds, -(-characters // PARTITION) or 1))

    def build(columns: np.ndarray, pairs: pa.Table) -> list:
        arrays = _part(shared.value, columns[:3, columns[3] % 2 == 1], np.stack([pairs.column(c).to_numpy().astype(np.int64) for c in ("one", "word", "n")]))
        return [(name, x.dtype.str, x.tobytes()) for name, x in arrays.items()]

    results = _judged(docs, shared, _spread_pairs(docs.where("not held_out"), shared), build, keep=True)
    return Model(words, results.where("name is not null").select("part", "name", "kind", "content"), shared), results


def _scores(results: DataFrame, model: Model) -> DataFrame:
    def add(sums: pa.Table) -> pa.Table:
        parts = [_unpacked(x, 2) for x in sums.column("sums").to_pylist()]
        text, log = np.concatenate([np.cumsum(x[0]) for x in parts]), np.concatenate([x[1] for x in parts])
        texts, at = np.unique(text, return_inverse=True)
        return pa.table({"row": texts, "_score": np.bincount(at, log, len(texts)) / -FINE})

    dealer, or_0 = model.dealer.value, lambda name: F.coalesce(name, F.lit(0))
    listed = results.where("block is not null").select("block", "sums").groupBy("block").applyInArrow(add, "row long, _score double")
    base = (F.coalesce("n", F.lit(0)) + 0.5) / F.lit(dealer.scale)
    rare = results.where("key is not null").select("key", "row", "a", "b").join(model.words, "key", "left").groupBy("row").agg(
        F.count("n").alias("_found"), F.sum(F.log10(base)).alias("_base"), F.sum(F.log10(F.col("a") + F.col("b") * base)).alias("_rare"))
    texts = results.where("n_tokens is not null").select("doc_id", "held_out", "row", "n_tokens", "n_known", "base_score")
    return texts.join(listed, "row", "left").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + or_0("_found")).alias("n_known"), F.lit(dealer.total).cast("long").alias("train_tokens"),
        (F.col("base_score") + or_0("_base")).alias("base_score"), (or_0("_score") + or_0("_rare")).alias("score"))


def learn(docs: DataFrame) -> Model:
    """A model of all texts of ``docs``, for ``score_new_texts``."""
    return _learned(docs.select("doc_id", "text", F.lit(False).alias("held_out")))[0]


def score_new_texts(docs: DataFrame, model: Model) -> DataFrame:
    """The columns of ``score_texts`` for texts from which ``model`` has not learned."""
    def read(_: np.ndarray, arrays: pa.Table) -> list:
        return [(x["name"], x["kind"], zstandard.ZstdDecompressor().decompress(x["content"])) for x in arrays.to_pylist()]

    docs = docs.select("doc_id", "text", F.lit(True).alias("held_out"))
    return _scores(_judged(docs, model.dealer, model.parts, read, keep=False), model)


def score_texts(docs: DataFrame, held_out) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    The model learns from rows where ``held_out`` is false. ``base_score`` is the add-half unigram score and
    ``score`` the model's, both log10 probabilities of the text with its end. A NULL or empty text has its end
    only. With nothing to learn from, all words are alike unknown. Other columns are ignored.
    """
    model, results = _learned(docs.select("doc_id", "text", held_out.alias("held_out")))
    return _scores(results, model)
