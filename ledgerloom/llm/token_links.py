"""Which tokens of one vocabulary stand where those of another do, over a whole corpus.

A text is encoded with both vocabularies. Places where a token of each ends cut the text into groups, and every token of
one vocabulary is linked with every token of the other in its group. Each linked pair of ids has a compressed bitmap of the
documents that hold it, in blocks of documents: a sorted list of places, or one bit per document where that is shorter.
Further bitmaps, one per binary digit, hold how many links more than one a document has of the pair. The bitmaps of all blocks
together give the number of documents and of links of a pair; read again, they give each document its scores.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.stored import stored, stored_ids
from ledgerloom.llm.tokenizer_files import byte_level_encoder, byte_level_tokens, tokenizer_file
from ledgerloom.llm.word_hashes import slices
from ledgerloom.session import broadcast_if_small

BLOCK_DOCUMENTS = 1 << 16
BLOCK_ENTRIES = 1 << 22  # pairs in documents that a block holds, unless its last documents have more
BITMAP = BLOCK_DOCUMENTS // 8  # bytes of a bitmap with one bit per document
NO_DOCUMENT = -1


class _Side:
    """One vocabulary: encoder, bytes of each id and the ids as text."""

    def __init__(self, encode, bytes_of: dict[int, bytes]):
        self.encode, size = encode, max(bytes_of) + 1
        self.bytes_of = [bytes_of.get(i, b"") for i in range(size)]
        self.lengths = np.array(list(map(len, self.bytes_of)))
        # An id's text is followed by a comma inside its group and by the other sign at the end of it.
        self.texts = lambda sign: np.array([f"{i}{mark}" for mark in ("," + sign) for i in range(size)], dtype=object)


def byte_level_side(file: str) -> _Side:
    tokens = byte_level_tokens(file)
    encode = byte_level_encoder(tokens)
    return _Side(lambda texts: [encode(" " + t).astype(np.int64) for t in texts], {i: token for token, i in tokens.items()})


def sentencepiece_side(file: str) -> _Side:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=file)
    spelled = lambda i: bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    return _Side(lambda texts: [np.array(ids, np.int64) for ids in model.encode(texts, num_threads=1)],
                 {i: spelled(i) for i in range(model.get_piece_size())})


def _distinct(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys with the sums of their ``n``."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(n[order], first) if len(keys) else n


class _Linker:
    """Groups and linked pairs of texts under two vocabularies."""

    def __init__(self, a: _Side, b: _Side):
        self.a, self.b, self.width = a, b, len(b.bytes_of)
        self.a_texts, self.b_texts = a.texts("|"), b.texts(";")

    def groups(self, text: str | None, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
        """The group of each token, or None if the text has no tokens."""
        raw = (" " + text).encode("utf-8", "surrogatepass") if text else b""
        if not text or any(b"".join(map(side.bytes_of.__getitem__, ids.tolist())) != raw for side, ids in ((self.a, a), (self.b, b))):
            return None
        a_ends, b_ends = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        both = np.intersect1d(a_ends, b_ends, assume_unique=True)
        return np.searchsorted(both, a_ends), np.searchsorted(both, b_ends)

    def digest(self, a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> str:
        """SHA-256 of the groups as text: ``a1,a2|b1;a3|b2,b3``."""
        last = lambda group: np.append(group[1:] != group[:-1], True)
        parts = np.concatenate([self.a_texts[a + len(self.a.bytes_of) * last(in_a)], self.b_texts[b + self.width * last(in_b)]])
        order = np.argsort(np.concatenate([2 * in_a, 2 * in_b + 1]), kind="stable")
        return hashlib.sha256("".join(parts[order])[:-1].encode()).hexdigest()

    def pairs(self, a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs ``a * width + b`` linked in a text and how many links each has."""
        a, n_a = _distinct(in_a * len(self.a.bytes_of) + a, np.ones(len(a), np.int64))
        b, n_b = _distinct(in_b * self.width + b, np.ones(len(b), np.int64))
        in_a, in_b = a // len(self.a.bytes_of), b // self.width
        size = np.bincount(in_b)  # every group has tokens of both vocabularies
        other, total = size[in_a], np.append(0, np.cumsum(size[in_a]))
        at = np.arange(total[-1]) + np.repeat((np.cumsum(size) - size)[in_a] - total[:-1], other)
        return _distinct(np.repeat(a % len(self.a.bytes_of), other) * self.width + b[at] % self.width, np.repeat(n_a, other) * n_b[at])


def bitmaps(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For each distinct key its number of places and their bitmap. Rows are sorted by key and place."""
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    n, data = np.diff(np.append(first, len(keys))), places.astype("<u2").tobytes()
    found = [data[2 * start:2 * (start + size)] if 2 * size < BITMAP
             else np.packbits(np.bincount(places[start:start + size], minlength=BLOCK_DOCUMENTS).astype(bool)).tobytes()
             for start, size in zip(first.tolist(), n.tolist())]
    return keys[first], n, pa.array(found, pa.binary())


def places(maps: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All places of ``maps`` and how many each has."""
    found = [np.flatnonzero(np.unpackbits(np.frombuffer(m, np.uint8))).astype("<u2").tobytes() if len(m) == BITMAP else m for m in maps]
    return np.frombuffer(b"".join(found), "<u2").astype(np.int64), np.fromiter(map(len, found), np.int64, len(found)) // 2


def _linked(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Rows of documents (``digit`` is -1) and of bitmaps (``digit`` 0 for the documents, further ones for additional links)."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        linker, task, number = _Linker(byte_level_side(a_file), sentencepiece_side(b_file)), TaskContext.get().partitionId() << 32, 0
        held, documents, entries = [], 0, 0

        def block():
            # Every pair in a document once: place and pair in one number, sorted by pair.
            keys, n = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(keys)
            pair, place, more = keys[order] >> 16, keys[order] & 0xFFFF, n[order] - 1
            for digit in range(1 + int(more.max(initial=0)).bit_length()):
                some = slice(None) if digit == 0 else (more >> digit - 1 & 1).astype(bool)
                found, sizes, maps = bitmaps(pair[some], place[some])
                yield pa.RecordBatch.from_pydict({
                    "block": np.full(len(found), task + number), "digit": np.full(len(found), digit, np.int32), "a": found // linker.width,
                    "b": found % linker.width, "n": sizes, "documents": maps}
                    | {name: pa.nulls(len(found), of) for name, of in about.items()})

        about = None
        for rows in batches:
            about = {"doc_id": rows.schema.field("doc_id").type, "place": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(),
                     "n_groups": pa.int64(), "n_links": pa.int64(), "groups_sha256": pa.string()}
            texts = rows.column("text").to_pylist()
            for part in slices(texts):
                own = texts[part]
                for start in range(0, len(own), 1024):
                    some = own[start:start + 1024]
                    out = []
                    for text, a, b in zip(some, *(side.encode([t or "" for t in some]) for side in (linker.a, linker.b))):
                        groups = linker.groups(text, a, b)
                        if groups is None:
                            out.append((documents, 0, 0, 0, 0, ""))
                        else:
                            pairs, n = linker.pairs(a, b, *groups)
                            held.append(((pairs << 16) + documents, n))
                            entries += len(n)
                            out.append((documents, len(a), len(b), int(groups[0][-1]) + 1, int(n.sum()), linker.digest(a, b, *groups)))
                        documents += 1
                    place, n_a, n_b, n_groups, n_links, digests = zip(*out)
                    yield pa.RecordBatch.from_pydict({
                        "block": np.full(len(out), task + number), "digit": np.full(len(out), NO_DOCUMENT, np.int32),
                        **{name: pa.nulls(len(out), pa.int64()) for name in ("a", "b", "n")}, "documents": pa.nulls(len(out), pa.binary()),
                        "doc_id": rows.column("doc_id")[part.start + start:part.start + start + len(some)],
                        **{name: pa.array(x, pa.int64()) for name, x in zip(about, (0, place, n_a, n_b, n_groups, n_links)) if name != "doc_id"},
                        "groups_sha256": pa.array(digests)})
                    if entries >= BLOCK_ENTRIES or documents > BLOCK_DOCUMENTS - 1024:
                        if held:
                            yield from block()
                        held, documents, entries, number = [], 0, 0, number + 1
        if held:
            yield from block()

    return stored(docs.select("doc_id", "text").mapInArrow(
        link, f"block long, digit int, a long, b long, n long, documents binary, doc_id {kind}, place long, n_a long, n_b long, "
              "n_groups long, n_links long, groups_sha256 string"), "token-links")


def _scores(documents: pa.Table, maps: pa.Table) -> pa.Table:
    """Scores of one block's documents from the bitmaps of its pairs."""
    found, sizes = places(maps.column("documents").to_pylist())
    column = lambda name: maps.column(name).to_numpy().astype(np.int64)
    links = np.repeat(1 << np.maximum(column("digit") - 1, 0), sizes)
    size = int(documents.column("place").to_numpy().max(initial=-1)) + 1
    place = documents.column("place").to_numpy()
    total = lambda value: np.bincount(found, links * np.repeat(value, sizes), minlength=size).astype(np.int64)[place]
    return documents.drop_columns(["block", "place"]).append_column("n_best", pa.array(total(column("best")))).append_column(
        "count_sum", pa.array(total(column("n_documents"))))


def link_tokens(docs: DataFrame, a_file: str | None = None, b_file: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Links between the tokens of two vocabularies: rows per document, and rows per pair of ids.

    ``docs`` has ``doc_id, text``; other columns are ignored. ``a_file`` is a byte-level vocabulary and ``b_file`` a SentencePiece
    model, by default ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``. Documents have ``doc_id, n_a, n_b`` (tokens), ``n_groups,
    n_links, groups_sha256, n_best`` (links to a partner that the most documents have for their ``a`` token) and ``count_sum`` (over
    links, the documents with the pair). Pairs have ``a, b, n_documents, n_links, best``. A text that is NULL or empty, or that a
    vocabulary cannot give back, has no tokens: zeros and an empty digest. Rows with equal ids count separately.
    """
    rows = _linked(docs, a_file or tokenizer_file("byte_bpe_50k.json"), b_file or tokenizer_file("piece_bpe_32k.model"))
    maps = rows.where(F.col("digit") >= 0).select("block", "digit", "a", "b", "n", "documents")
    links = F.col("n") * F.pow(F.lit(2), F.greatest(F.col("digit") - 1, F.lit(0))).cast("long")
    pairs = maps.groupBy("a", "b").agg(F.sum(F.when(F.col("digit") == 0, F.col("n"))).alias("n_documents"), F.sum(links).alias("n_links"))
    highest = F.max("n_documents").over(Window.partitionBy("a"))  # at most as many rows as the other vocabulary has ids
    pairs = stored_ids(pairs.withColumn("best", F.col("n_documents") == highest), "token-pairs")
    scored = maps.join(broadcast_if_small(pairs.drop("n_links")), ["a", "b"]).select(F.col("block").alias("of_block"), "digit", "documents", "n_documents", "best")
    documents = rows.where(F.col("digit") == NO_DOCUMENT).select("doc_id", "block", "place", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    kind = dict(docs.dtypes)["doc_id"]
    return documents.groupBy("block").cogroup(scored.groupBy("of_block")).applyInArrow(
        _scores, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"), pairs
