"""Find all groups of documents linked by an n-gram Jaccard similarity, exactly.

A document's set holds its distinct word shingles. Shingles have one global order: rare ones by hash,
then frequent ones by how many documents hold them. Two sets that are similar enough must share part of
the front of that order, so only prefixes are indexed. A rare shingle is indexed alone. Frequent ones
are dealt by hash into cells, and combinations of k shingles of one cell are indexed; a cell is worth
k - 1 shingles less, so the prefix is extended until as many shingles count as the similarity allows to
differ, plus one. Documents that share an index entry are compared on their whole sets.

The members of an entry are compared with one of them, the hub, first. Those that link to it are one
component and need no comparison among themselves. The Jaccard distance obeys the triangle inequality, so
a member further than twice the allowed distance from the hub cannot link to them either. The few pairs
that this leaves open go into smaller entries for the next round, until none is open. So a group of
thousands of near copies that link to their hub costs comparisons in proportion to its size.

Whole sets are large, so they travel only where they can matter: small sketches of two sets bound their distance from below,
and only pairs that may link by that bound are compared shingle by shingle.

Heavily edited copies of one text lie just beyond the limit from each other, and no hub tells them apart. Entries that still have
many members after the first round are compared by sketches. Such copies share many entries, so entries that overlap are
compared as one where that is less work. What the sketches do not tell apart falls into groups that have no set in common. A
group is cut into blocks, and each task counts the shingles that the texts of two blocks share. So two texts are compared once,
however many entries they share. That work grows with the square of such a group, but only of the part that no hub has settled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.stored import stored, stored_ids
from ledgerloom.llm.word_hashes import WordHasher, distinct, mix, shingle_sets, slices
from ledgerloom.session import broadcast_if_small

WIDTH = 5
PERCENT = 80
#: A shingle in so many different sets is frequent and is indexed in pairs, from the second figure on in threes.
FREQUENT = ((64, 2), (4096, 3))
#: So many of the most frequent shingles get a place at the end of the order. Others are ordered as rare
#: ones, which costs comparisons and leaves the result as it is.
MAX_FREQUENT = 1 << 18
#: Shingles that are counted together before counts leave a task.
BLOCK = 1 << 21
#: All open pairs of an entry with at most so many members are compared at once: in the first round and in the last.
SMALL = (6, 60)
#: Members of a larger entry or group that a block holds in the last round, and shingles that are counted together there.
MEMBERS = 400
COLUMNS = 1 << 13
#: Each set's shingles, hashed to so many bits, show that most candidate pairs differ too much. Sets of more than half
#: as many shingles have longer sketches, which would otherwise fill up and show nothing.
SKETCH_BITS = 4096
ALLOWED = 1 - PERCENT / 100
SLACK = 1e-9


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray]]:
    """Slices of the batches with each text's shingles and the hash that names its set."""
    hasher = WordHasher()
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            rows = batch.slice(start, 512)
            texts = rows.column("text").to_pylist()
            for part in slices(texts):
                sets = shingle_sets(hasher, texts[part], WIDTH)
                names = np.array([mix(s + np.uint64(len(s))).sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
                yield rows.slice(part.start, part.stop - part.start), sets, mix(names).view(np.int64)


def _sketch(shingles: np.ndarray) -> bytes:
    bits = np.zeros(max(SKETCH_BITS, 1 << (2 * len(shingles) - 1).bit_length()), dtype=bool)
    bits[shingles & np.uint64(len(bits) - 1)] = True
    return np.packbits(bits).tobytes()


def _folded(sketches: list[bytes], width: int) -> np.ndarray:
    """Sketches of at least ``width`` bytes as rows of just as many, as if they had been made so short."""
    return np.frombuffer(b"".join(
        s if len(s) == width else np.bitwise_or.reduce(np.frombuffer(s, np.uint8).reshape(-1, width)).tobytes() for s in sketches),
        np.uint8).reshape(-1, width)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document with its set's name and size, and rows that count shingles over different sets."""
    held, seen, n = [], set(), 0

    def counted():
        values = np.sort(np.concatenate(held)) if held else np.zeros(0, np.uint64)
        first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, int)
        counts = np.diff(np.append(first, len(values)))
        many = counts > 2
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.nulls(int(many.sum()), pa.int64()), "n_shingles": pa.array(counts[many]),
            "set_id": pa.array(values[first[many]].view(np.int64)), "sketch": pa.nulls(int(many.sum()), pa.binary()),
            "counted": pa.array(np.ones(int(many.sum()), bool))})

    for rows, sets, names in _sets(batches):
        yield pa.RecordBatch.from_pydict({
            "doc_id": rows.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_id": pa.array(names), "sketch": pa.array(map(_sketch, sets), pa.binary()),
            "counted": pa.array(np.zeros(len(sets), bool))})
        for name, s in zip(names.tolist(), sets):
            if name not in seen:
                seen.add(name)
                held.append(s)
                n += len(s)
        if n >= BLOCK:
            yield counted()
            held, seen, n = [], set(), 0
    yield counted()


def index_entries(shingles: np.ndarray, frequent: np.ndarray, classes: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The index entries of one set. ``frequent`` is sorted, ``classes`` are the k of its shingles."""
    n = len(shingles)
    need = n - -(-percent * n // 100) + 1
    at = np.minimum(np.searchsorted(frequent, shingles), max(len(frequent) - 1, 0))
    common = frequent[at] == shingles if len(frequent) else np.zeros(n, bool)
    single = shingles[~common][:need]
    missing = need - len(single)
    if not missing:
        return single
    rest, k_of = shingles[common], classes[at[common]]
    order = np.lexsort((rest, k_of))
    rest, k_of = rest[order], k_of[order]
    out = [single]
    # Sets that can be similar differ in size by less than a half, so they share a level or have neighbouring ones.
    low, high = -(-percent * n // 100), n * 100 // percent
    for level in range(low.bit_length(), high.bit_length() + 1):
        cells: dict[tuple[int, int], list[int]] = {}
        worth = 0
        for shingle, k in zip(rest.tolist(), k_of.tolist()):
            cell = cells.setdefault((k, (shingle >> 7) % max(1, (1 << level) // (4 * k))), [])
            cell.append(shingle)
            worth += len(cell) >= k
            if worth == missing:
                break
        found = [(level, k, *c) for (k, _), members in cells.items() for c in combinations(members, k)]
        if worth < missing:  # too few to fill all cells: any common shingle may be the only one
            found += [(level, 1, s) for s in rest.tolist()]
        for k in {f[1] for f in found}:
            rows = np.array([f for f in found if f[1] == k], dtype=np.uint64)
            out.append(mix(sum(mix(rows[:, i] + np.uint64(i)) * np.uint64(2 * i + 1) for i in range(rows.shape[1]))))
    return np.concatenate(out)


def _indexer(frequent, classes):
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets, names in _sets(batches):
            todo = {name: s for name, s in zip(names.tolist(), sets) if len(s) * (100 - PERCENT) >= PERCENT}
            if todo:
                found = [index_entries(s, frequent.value, classes.value) for s in todo.values()]
                sizes = [len(f) for f in found]
                yield pa.RecordBatch.from_pydict({
                    "entry": pa.array(np.concatenate(found).view(np.int64)),
                    "set_id": pa.array(np.repeat(np.array(list(todo)), sizes)),
                    "n": pa.array(np.repeat([len(s) for s in todo.values()], sizes).astype(np.int32))})
    return entries


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, sets, names in _sets(batches):
        yield pa.RecordBatch.from_pydict({"set_id": pa.array(names), "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        shared, either = [], []
        for a, b in zip(rows.column("a_shingles").to_pylist(), rows.column("b_shingles").to_pylist()):
            both = np.sort(np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)]))
            shared.append(int((both[1:] == both[:-1]).sum()))
            either.append(len(both) - shared[-1])
        s, e = np.array(shared, np.int64), np.array(either, np.int64)
        yield pa.RecordBatch.from_arrays([rows.column("a"), rows.column("b"), pa.array(1 - s / np.maximum(e, 1), pa.float64()),
                                          pa.array(100 * s >= PERCENT * e)], names=["a", "b", "distance", "linked"])


def jaccard_components(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest id that can be reached by links. Documents without words are linked
    with nothing, nor are rows without an id. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = stored(docs.mapInArrow(_count, "doc_id long, n_shingles long, set_id long, sketch binary, counted boolean"),
                  "jaccard-documents")
    docs = docs.where("doc_id is not null")  # texts are found again by their ids
    texts = stored_ids(rows.where("not counted and doc_id is not null").groupBy("set_id").agg(F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("x"))
                       .select("set_id", "x.*"), "jaccard-sets")
    members = stored_ids(_open(_entries(docs, rows).withColumn("component", F.col("set_id"))), "jaccard-entries")
    compared = component_of = None
    for limit in SMALL:
        if members.isEmpty():
            break
        first = compared is None
        by_entry = Window.partitionBy("entry")
        small, last = F.col("_size") <= limit, limit == SMALL[-1]
        # The hub comes from the smallest component: it is the one whose links are open.
        hub = F.first(F.struct("set_id", "n")).over(by_entry.orderBy("_peers", "set_id"))
        stars = members.where(F.lit(not last) & ~small).withColumn("_hub", hub).where(F.col("_hub.set_id") != F.col("set_id"))
        pair = lambda x, y: [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]
        stars = stored_ids(stars.select("entry", "set_id", "n", F.col("_hub.set_id").alias("hub"),
                                    *pair(F.col("_hub.set_id"), F.col("set_id"))), "jaccard-stars")
        x, y = members.where(small).alias("x"), members.where(small).alias("y")
        close = 100 * F.least("x.n", "y.n") >= PERCENT * F.greatest("x.n", "y.n")
        within = x.join(y, F.col("x.entry") == F.col("y.entry")).where(
            (F.col("x.set_id") < F.col("y.set_id")) & (F.col("x.component") != F.col("y.component")) & close)
        pairs = stars.select("a", "b").union(within.select("x.set_id", "y.set_id")).distinct()
        pairs = pairs if first else pairs.join(compared, ["a", "b"], "left_anti")
        found = _compared(docs, texts, stored_ids(pairs, "jaccard-pairs"))
        if last:
            found = found.union(_grouped(docs, texts, stored_ids(members.where(~small).select("entry", "set_id", "component", "_size"), "jaccard-clouds")))
        found = stored_ids(found, "jaccard-compared")
        compared = found if first else compared.union(found)
        component_of = stored_ids(connected_components(compared.where("linked").select("a", "b"))
                              .withColumnRenamed("key", "set_id"), "jaccard-components")
        if not last:
            members = stored_ids(_open(_split(stars, compared, component_of)), "jaccard-entries")
    return _labelled(rows.where("not counted").select("doc_id", "n_shingles", "set_id"), component_of)


def _entries(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``entry, set_id, n``: each set's index entries, in an order that has frequent shingles last."""
    top = (rows.where("counted").groupBy("set_id").agg(F.sum("n_shingles").alias("n")).where(F.col("n") >= FREQUENT[0][0])
               .orderBy(F.desc("n"), "set_id").limit(MAX_FREQUENT).toPandas())
    shingles = top["set_id"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    k_of = np.ones(len(top), dtype=np.int8)
    for least, k in FREQUENT:
        k_of[top["n"].to_numpy() >= least] = k
    share = docs.sparkSession.sparkContext.broadcast
    return docs.mapInArrow(_indexer(share(shingles[order]), share(k_of[order])), "entry long, set_id long, n int")


def _open(members: DataFrame) -> DataFrame:
    """Entries whose members belong to more than one component; each member once.

    ``_size`` counts the entry's members, ``_peers`` those of the member's own component.
    """
    by_entry = Window.partitionBy("entry")
    return (members.withColumn("_most", F.max("component").over(by_entry))
                   .withColumn("_least", F.min("component").over(by_entry))
                   .where("_most <> _least").drop("_most", "_least").distinct()
                   .withColumn("_size", F.count(F.lit(1)).over(by_entry))
                   .withColumn("_peers", F.count(F.lit(1)).over(Window.partitionBy("entry", "component"))))


def _split(stars: DataFrame, compared: DataFrame, component_of: DataFrame) -> DataFrame:
    """What is still open in entries whose members were compared with a hub, as new entries.

    The distance of members that do not link may be a lower bound, which leaves more open, never less.

    ``far``: members that do not link to the hub, among themselves. ``near``: members of other components at
    up to twice the allowed distance, with those linked members that can be close enough to them.
    """
    labels = broadcast_if_small(component_of)
    df = (stars.join(broadcast_if_small(compared.select("a", "b", "distance", "linked")), ["a", "b"])
               .join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
               .join(labels.toDF("hub", "_of_hub"), "hub", "left").withColumn("_of_hub", F.coalesce("_of_hub", "hub")))
    between = ~F.col("linked") & (F.col("distance") <= 2 * ALLOWED + SLACK) & (F.col("component") != F.col("_of_hub"))
    closest = F.min(F.when(between, F.col("distance"))).over(Window.partitionBy("entry"))
    df = df.withColumn("_reach", F.col("linked") & (F.col("distance") >= closest - ALLOWED - SLACK))
    near = (between | F.col("_reach")) & F.max("_reach").over(Window.partitionBy("entry"))
    df = df.withColumn("_near", near)
    kinds = F.array_compact(F.array(F.when(~F.col("linked"), F.lit("far")), F.when(F.col("_near"), F.lit("near"))))
    return (df.withColumn("_kind", F.explode(kinds))
              .select(F.xxhash64("entry", "_kind").alias("entry"), "set_id", "n", "component"))


def _most_shared(a_n: np.ndarray, b_n: np.ndarray, only_a: np.ndarray, only_b: np.ndarray) -> np.ndarray:
    """The most shingles that two sets can share: a sketch bit that only one has is a shingle that only one has."""
    return np.minimum(a_n - only_a, b_n - only_b)


def _bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least distance that two sketches allow."""
    for rows in batches:
        a_sketch, b_sketch = (rows.column(f"{s}_sketch").to_pylist() for s in "ab")
        a_n, b_n = (rows.column(f"{s}_n").to_numpy() for s in "ab")
        widths = np.array([min(len(a), len(b)) for a, b in zip(a_sketch, b_sketch)], int)
        only_a, only_b = np.zeros(len(widths), np.int64), np.zeros(len(widths), np.int64)
        for width in np.unique(widths).tolist():
            at = np.flatnonzero(widths == width)
            a, b = (_folded([sketches[i] for i in at], width) for sketches in (a_sketch, b_sketch))
            only_a[at], only_b[at] = np.bitwise_count(a & ~b).sum(axis=1), np.bitwise_count(b & ~a).sum(axis=1)
        shared = _most_shared(a_n, b_n, only_a, only_b)
        yield pa.RecordBatch.from_arrays([rows.column("a"), rows.column("b"), pa.array(1 - shared / (a_n + b_n - shared), pa.float64()),
                                          pa.array(np.zeros(rows.num_rows, bool))], names=["a", "b", "distance", "linked"])


def _both(pairs: DataFrame, sets: DataFrame, columns: list[tuple[str, str]], how) -> DataFrame:
    side = lambda s: sets.select(F.col("set_id").alias(s), *[F.col(c).alias(f"{s}_{n}") for c, n in columns])
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(how, "a long, b long, distance double, linked boolean")


def _compared(docs: DataFrame, texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """``a, b, distance, linked`` for pairs of sets. Pairs whose sketches show that they cannot
    link keep that bound as their distance; the others are compared shingle by shingle."""
    bounds = stored_ids(_both(pairs, texts, [("sketch", "sketch"), ("n_shingles", "n")], _bound), "jaccard-bounds")
    apart = F.col("distance") > ALLOWED + SLACK
    pairs = bounds.where(~apart).select("a", "b")
    sets = _whole_sets(docs, texts, pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")))
    return bounds.where(apart).union(_both(pairs, sets, [("shingles", "shingles")], _compare))


def _whole_sets(docs: DataFrame, texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set_id, shingles`` of the sets named in ``wanted``."""
    chosen = stored_ids(texts.join(wanted.distinct(), "set_id", "left_semi").select("doc_id"), "jaccard-chosen")
    return stored(docs.join(broadcast_if_small(chosen), "doc_id", "left_semi")
                      .mapInArrow(_shingles, "set_id long, shingles binary"), "jaccard-shingles")


def _first_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the first row that it reaches, itself included."""
    np.fill_diagonal(linked, True)
    group, before = np.arange(len(linked)), None
    while before is None or (group != before).any():
        before = group
        group = np.where(linked, group, len(linked)).min(axis=1)
        group = np.minimum(group, group[group])
    return group


def possible_groups(sketches: list[bytes], sizes: np.ndarray, components: np.ndarray) -> np.ndarray:
    """For each of some sets the first one that it reaches by links that their sketches allow between different components."""
    widths, possible = np.array([len(s) for s in sketches]), np.zeros((len(sketches), len(sketches)), bool)
    for width in np.unique(widths).tolist():  # two longer sketches are compared again at their own width
        rows = np.flatnonzero(widths >= width)
        folded, n = _folded([sketches[i] for i in rows], width), sizes[rows]
        both = np.zeros((len(rows), len(rows)), np.float32)
        for start in range(0, width, SKETCH_BITS // 8):
            bits = np.unpackbits(folded[:, start:start + SKETCH_BITS // 8], axis=1).astype(np.float32)
            both += bits @ bits.T
        both = both.astype(np.int64)
        held = both.diagonal()
        shared = _most_shared(n[:, None], n, held[:, None] - both, held - both)
        possible[np.ix_(rows, rows)] = 100 * shared >= PERCENT * (n[:, None] + n - shared)
    return _first_reached(possible & (components[:, None] != components))


def linked_groups(sets: list[np.ndarray]) -> np.ndarray:
    """For each of some sets the first one that it reaches by links among them."""
    sizes = np.array([len(s) for s in sets])
    kinds, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), np.zeros((len(sets), len(sets)), np.float32)
    several = held[column] > 1  # a shingle of a single set is shared with none
    row, column = row[several], (np.cumsum(held > 1) - 1)[column[several]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int((held > 1).sum()), COLUMNS):
        some = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[row[some], column[some] - start] = 1
        shared += holds @ holds.T
    return _first_reached(100 * shared.astype(np.int64) >= PERCENT * (sizes[:, None] + sizes - shared.astype(np.int64)))


def _merged(clouds: DataFrame) -> DataFrame:
    """``clouds`` (``entry, set_id, component, _size``) with entries that overlap, directly or through others, made one.

    They stay apart where their blocks hold fewer rows than those of the merged entry would, as in a long chain.
    """
    first = F.min("set_id").over(Window.partitionBy("entry"))
    merged = connected_components(clouds.select(F.col("set_id").alias("a"), first.alias("b"))).toDF("set_id", "_merged")
    rows = lambda size: size * F.ceil(size / MEMBERS)
    clouds = clouds.join(broadcast_if_small(merged), "set_id")
    apart = clouds.groupBy("_merged").agg(F.sum(F.ceil(F.col("_size") / MEMBERS)).alias("_apart"))
    whole = (merged.groupBy("_merged").agg(F.count(F.lit(1)).alias("_whole")).join(apart, "_merged")
                   .where(rows(F.col("_whole")) <= F.col("_apart")).drop("_apart"))
    clouds = clouds.join(broadcast_if_small(whole), "_merged", "left")
    together = F.col("_whole").isNotNull()
    return stored_ids(clouds.select(F.when(together, F.col("_merged")).otherwise(F.col("entry")).alias("entry"), "set_id", "component",
                                    F.coalesce("_whole", "_size").alias("_size")).distinct(), "jaccard-merged")


def _in_blocks(clouds: DataFrame) -> DataFrame:
    """``clouds`` (``entry, set_id, _size``) with ``i, j``: each member goes to one block of its entry, and each pair of blocks to one task."""
    blocks = F.ceil(F.col("_size") / MEMBERS).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    return (clouds.withColumn("_block", F.pmod(F.xxhash64("set_id"), blocks).cast("int")).withColumn("_other", other)
                  .withColumn("i", F.least("_block", "_other")).withColumn("j", F.greatest("_block", "_other"))
                  .drop("_block", "_other", "_size"))


def _joined(names: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each set that is not the first of its group, with the first."""
    others = np.flatnonzero(group != np.arange(len(group)))
    a, b = names[others], names[group[others]]
    return np.minimum(a, b), np.maximum(a, b)


def _undecided(texts: DataFrame, clouds: DataFrame) -> DataFrame:
    """``entry, set_id, _size``: groups of sets from ``clouds`` that may link by their sketches. Each set is in one group."""
    def compare(rows: pa.Table) -> pa.Table:
        sizes, components = rows.column("n_shingles").to_numpy(), rows.column("component").to_numpy()
        a, b = _joined(rows.column("set_id").to_numpy(), possible_groups(rows.column("sketch").to_pylist(), sizes, components))
        return pa.table({"a": a, "b": b})

    links = (_in_blocks(clouds).join(texts.select("set_id", "n_shingles", "sketch"), "set_id").groupBy("entry", "i", "j")
                               .applyInArrow(compare, "a long, b long"))
    groups = connected_components(links).select(F.col("component").alias("entry"), F.col("key").alias("set_id"))
    return stored_ids(groups.withColumn("_size", F.count(F.lit(1)).over(Window.partitionBy("entry"))), "jaccard-undecided")


def _grouped(docs: DataFrame, texts: DataFrame, clouds: DataFrame) -> DataFrame:
    """Rows like those of ``_compared`` that join all linked members of the entries in ``clouds`` (``entry, set_id, component, _size``)."""
    if clouds.isEmpty():
        return docs.sparkSession.createDataFrame([], "a long, b long, distance double, linked boolean")
    groups = _undecided(texts, _merged(clouds))

    def compare(rows: pa.Table) -> pa.Table:
        a, b = _joined(rows.column("set_id").to_numpy(),
                       linked_groups([np.frombuffer(s, np.uint64) for s in rows.column("shingles").to_pylist()]))
        return pa.table({"a": a, "b": b, "distance": np.zeros(len(a)), "linked": np.ones(len(a), bool)})

    return (_in_blocks(groups).join(_whole_sets(docs, texts, groups.select("set_id")), "set_id").groupBy("entry", "i", "j")
                              .applyInArrow(compare, "a long, b long, distance double, linked boolean"))


def _labelled(rows: DataFrame, component_of: DataFrame | None) -> DataFrame:
    if component_of is None:
        rows = rows.withColumn("component", F.col("set_id"))
    else:
        rows = (rows.join(broadcast_if_small(component_of), "set_id", "left")
                    .withColumn("component", F.coalesce("component", "set_id")))
    least = stored_ids(rows.groupBy("component").agg(F.min("doc_id").alias("_least"), F.count(F.lit(1)).alias("_n"))
                       .where("_n > 1").drop("_n"), "jaccard-least")
    linked = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    return rows.join(broadcast_if_small(least), "component", "left").select(
        "doc_id", "n_shingles", F.when(linked, F.coalesce("_least", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))
