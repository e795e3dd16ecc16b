"""Compress vectors to a few bytes: each part of a vector is replaced by the number of the nearest entry of a codebook.

The nearest entry is found in a tree (GNAT). A node has split points taken from the entries, and below each the
entries that are nearest to it. For every split point and subtree it stores the range of distances between them, so a query's
distances to the split points show which subtrees are too far away. A subtree is left out only when it must lie
further away than the best entry so far, with room for rounding; all comparisons of entries are between whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.stored import stored

SCALE = 1024
#: Scaled components beyond this are taken as this, so that sums of squares fit into 64 bits.
LARGEST = 1 << 27
DEGREE = 16
ROUNDING = 1e-9


def _exact(*arrays: np.ndarray) -> type:
    """The type in which squared distances between rows of whole numbers are exact: floats hold whole numbers up to 2 ** 53."""
    largest = max(float(np.abs(a).max(initial=0)) for a in arrays)
    return np.float64 if 8 * arrays[0].shape[1] * largest ** 2 < 2 ** 53 else np.int64


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two arrays of whole numbers."""
    kind = _exact(a, b)
    return _between(a.astype(kind), (a.astype(kind) ** 2).sum(axis=1), b.astype(kind)).astype(np.int64)


def _between(a: np.ndarray, a_squares: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a_squares[:, None] + ((b * b).sum(axis=1) - 2 * (a @ b.T))


class EntryTree:
    """Finds each query's nearest entry; of equally near ones that with the lowest number."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None):
        numbers = np.arange(len(entries)) if numbers is None else numbers
        chosen = [0]
        nearest = squared_distances(entries, entries[:1])[:, 0]
        while len(chosen) < min(DEGREE, len(entries)):  # the next split point is the entry furthest from the others
            nearest[chosen] = -1
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, squared_distances(entries, entries[chosen[-1:]])[:, 0])
        chosen = np.sort(chosen)
        self.entries, self.splits, self.numbers = entries, entries[chosen], numbers[chosen]
        rest = np.setdiff1d(np.arange(len(entries)), chosen)
        between = squared_distances(entries[rest], self.splits)
        below = between.argmin(axis=1)
        self.own = np.unique(below)
        ranges = [np.sqrt(between[below == j]) for j in self.own]
        self.low, self.high = (np.array([f(r, axis=0) for r in ranges]) for f in (np.min, np.max))
        self.children = [EntryTree(entries[rest[below == j]], numbers[rest[below == j]]) for j in self.own]

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each query's nearest entry and its squared distance."""
        kind = _exact(queries, self.entries)
        queries = queries.astype(kind)
        number, least = np.full(len(queries), np.iinfo(np.int64).max), np.full(len(queries), np.iinfo(np.int64).max, kind)
        if len(queries):
            self._visit(queries, (queries * queries).sum(axis=1), np.arange(len(queries)), number, least)
        return number, least.astype(np.int64)

    def _visit(self, queries: np.ndarray, squares: np.ndarray, rows: np.ndarray, number: np.ndarray, least: np.ndarray) -> None:
        """Improve ``number`` and ``least`` of the queries ``rows`` with this tree's entries."""
        between = _between(queries[rows], squares[rows], self.splits.astype(queries.dtype))
        closest = between.argmin(axis=1)
        found, n, before = between[np.arange(len(rows)), closest], self.numbers[closest], least[rows]
        better = (found < before) | ((found == before) & (n < number[rows]))
        least[rows[better]], number[rows[better]] = found[better], n[better]
        if not self.children:
            return
        for j, child in zip(self.own, self.children):  # the subtree of the closest split point makes others easier to leave out
            some = rows[closest == j]
            if len(some):
                child._visit(queries, squares, some, number, least)
        between = np.sqrt(between)
        reach = np.sqrt(least[rows]) + ROUNDING * (1 + between.max(axis=1))
        for j, low, high, child in zip(self.own, self.low, self.high, self.children):
            near = (between - high <= reach[:, None]) & (low - between <= reach[:, None])
            some = rows[near.all(axis=1) & (closest != j)]
            if len(some):
                child._visit(queries, squares, some, number, least)


def _parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """Scaled whole components by part, vector and position."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.clip(np.floor(SCALE * flat), -LARGEST, LARGEST).astype(np.int64)
    return whole.reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def _moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of the parts nearest to it, rounded down; unused entries stay."""
    shared, width = vectors.sparkSession.sparkContext.broadcast(codebooks), codebooks.shape[2]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, sums = [EntryTree(c) for c in shared.value], np.zeros((*shared.value.shape[:2], width + 1), np.int64)
        for rows in batches:
            for part, (tree, own) in enumerate(zip(trees, _parts(rows.column("embedding"), len(trees)))):
                np.add.at(sums[part], tree.nearest(own)[0], np.concatenate([np.ones((len(own), 1), np.int64), own], axis=1))
        part, entry = np.nonzero(sums[:, :, 0])
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), *map(pa.array, sums[part, entry].T)],
                                         names=["part", "entry", "n", *[f"s{i}" for i in range(width)]])

    names = ["n", *[f"s{i}" for i in range(width)]]
    sums = (vectors.select("embedding").mapInArrow(add_up, f"part long, entry long, {', '.join(f'{n} long' for n in names)}")
                   .groupBy("part", "entry").agg(*[F.sum(n).alias(n) for n in names]).toPandas().to_numpy(np.int64))
    moved = codebooks.copy()
    moved[sums[:, 0], sums[:, 1]] = sums[:, 3:] // sums[:, 2:3]
    return moved


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (``vec_id, embedding, label``), and the codebooks by part, entry and position.

    The codes are rows ``vec_id, label, code, error``: two hex digits for each part, and the squared distance between the
    scaled vector and its entries. Vectors that are NULL or hold NULL, NaN or infinite components have no row. All others must
    have one length, a multiple of ``parts``. The codebooks start as the vectors with the smallest ids; rows with equal ids
    are taken in the order of their components, those without an id last. Without vectors there are no codes and no entries.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    kept = vectors.select("vec_id", "embedding", "label").where(F.col("embedding").isNotNull() & F.forall("embedding", finite))
    first = kept.select("vec_id", "embedding").orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).toArrow()
    codebooks = (_parts(first.column("embedding").combine_chunks(), parts) if first.num_rows else np.zeros((parts, 0, 1), np.int64))
    for _ in range(rounds if first.num_rows else 0):
        codebooks = _moved(kept, codebooks)
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(c) for c in shared.value if len(c)]
        for rows in batches:
            if rows.num_rows:
                found = [tree.nearest(own) for tree, own in zip(trees, _parts(rows.column("embedding"), len(trees)))]
                codes = np.stack([n for n, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([rows.column("vec_id"), rows.column("label"), pa.array([c.tobytes().hex() for c in codes]),
                                                  pa.array(sum(d for _, d in found))], names=["vec_id", "label", "code", "error"])

    kinds = dict(vectors.select("vec_id", "label").dtypes)
    return stored(kept.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"), "vector-codes"), codebooks
