"""Pack documents into training sequences in which every source has its target share of the tokens.

The documents of a source form a queue. A deficit round-robin serves the queues: each sequence adds to what a
queue is owed its share of the sequence, the queue with the largest debt has the first turn, and what it is still owed, or
has had too much of, is carried to the next sequence. A turn serves some tokens at least, so that small sources come in
readable pieces every few sequences instead of single tokens in each.

The queues are cut into partitions at equal parts of their length, so each partition has the mixture of the whole and is
filled on its own. It starts inside the sequence in which the partition before it ends, with the debts left there. A source
that makes up much of the corpus is thus spread over all partitions.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.stored import stored, stored_ids
from ledgerloom.llm.tokenizer_files import byte_level_encoder, byte_level_tokens, tokenizer_file
from ledgerloom.session import broadcast_if_small

LENGTH = 1024
TURN = 64  # tokens that a turn serves at least
PARTITION = 1 << 22  # tokens that are arranged together
END = 0  # the id after each document


def schedule(queues: np.ndarray, rooms: np.ndarray, owed: np.ndarray, turn: int = TURN) -> np.ndarray:
    """Rows ``window, queue, n`` in the order of service. ``rooms`` are the windows' sizes and add up to those of the queues;
    ``owed`` is what each queue is owed at the start."""
    share, left, owed, out = queues / max(queues.sum(), 1), queues.copy(), owed.astype(np.float64), []
    for window, room in enumerate(rooms.tolist()):
        owed += share * room
        while room:
            order = np.argsort(-owed, kind="stable")
            wanted = np.minimum(left, np.maximum(np.ceil(owed), turn).astype(np.int64))[order]
            served = np.diff(np.minimum(np.cumsum(wanted), room), prepend=0)
            order, served = order[served > 0], served[served > 0]
            out.append(np.stack([np.full(len(order), window), order, served]))
            left[order] -= served
            owed[order] -= served
            room -= int(served.sum())
    return np.concatenate(out, axis=1).T if out else np.zeros((0, 3), np.int64)


def sequence_starts(first: int, last: int, total: int, length: int = LENGTH) -> tuple[int, np.ndarray]:
    """The number of the sequence that holds token ``first``, and the starts of this and all later ones before token ``last``.

    What is left after the last full sequence forms sequences whose lengths are powers of two, so none needs padding.
    """
    full, rest = divmod(total, length)
    powers = [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
    short = full * length + np.cumsum([0, *powers[:-1]]) if powers else np.zeros(0, np.int64)
    number = min(first // length, full)
    starts = np.concatenate([np.arange(number, min(full, -(-last // length))) * length, short])
    skipped = int(np.searchsorted(starts, first, side="right")) - 1
    return number + skipped, starts[skipped:np.searchsorted(starts, last)].astype(np.int64)


def phases(tokens: list[int], shares: list[float]) -> list[list[float]]:
    """What part of each class has been served at the end of each phase. A phase ends when a class runs out."""
    ends = [n / share if n else 0.0 for n, share in zip(tokens, shares)]
    return [[1.0 if end <= now else now / end for end in ends] for now in sorted({e for e in ends if e})]


def _arranger(length: int):
    def arrange(rows: pa.Table) -> pa.Table:
        """Pieces of one partition, from slices of its documents."""
        column = lambda name: rows.column(name).to_numpy()
        queue, _ = pd.factorize(rows.column("source").to_pandas(), use_na_sentinel=False)
        order = np.lexsort((column("at"), queue))
        queue, sizes = queue[order], column("n")[order]
        ids = np.frombuffer(b"".join(rows.column("tokens").take(pa.array(order)).to_pylist()), "<u2").astype("<u4")
        slice_starts = np.cumsum(sizes) - sizes
        queues = np.bincount(queue, sizes).astype(np.int64)
        owed = np.zeros(len(queues))
        owed[queue] = column("owed")[order]

        first, total = int(column("first")[0]), int(column("total")[0])
        number, starts = sequence_starts(first, first + len(ids), total, length)
        rooms = np.diff(np.concatenate([[first], starts[1:], [first + len(ids)]]))
        window, served, n = schedule(queues, rooms, owed).T
        # Turns in the order of the queues' tokens; a piece ends where a turn or a slice ends.
        place = np.cumsum(n) - n + first - starts[window]
        by_queue = np.argsort(served, kind="stable")
        turn_starts = np.cumsum(n[by_queue]) - n[by_queue]
        piece_starts = np.union1d(turn_starts, slice_starts)
        lengths = np.diff(np.append(piece_starts, len(ids)))
        turn = np.searchsorted(turn_starts, piece_starts, side="right") - 1
        part = np.searchsorted(slice_starts, piece_starts, side="right") - 1
        data = memoryview(ids.tobytes())
        doc = pa.array(order[part])
        return pa.table({
            "doc_id": rows.column("doc_id").take(doc), "source": rows.column("source").take(doc),
            "start": column("start")[order][part] + piece_starts - slice_starts[part], "length": lengths,
            "ids_crc32": np.array([zlib.crc32(data[4 * a:4 * (a + k)]) for a, k in zip(piece_starts.tolist(), lengths.tolist())], np.int64),
            "doc_tokens": column("doc_tokens")[order][part], "sequence_id": number + window[by_queue][turn],
            "offset": place[by_queue][turn] + piece_starts - turn_starts[turn]})
    return arrange


def _tokenised(docs: DataFrame, file: str) -> DataFrame:
    """Each document's ids and its place ``at`` in the part of its source's queue that its task holds."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, task, before = byte_level_encoder(byte_level_tokens(file)), TaskContext.get().partitionId(), defaultdict(int)
        for rows in batches:
            tokens, sizes, at = [], [], []
            for text, source in zip(rows.column("text").to_pylist(), rows.column("source").to_pylist()):
                ids = np.append(ids_of(text or ""), END)
                tokens.append(ids.astype("<u2").tobytes())
                sizes.append(len(ids))
                at.append(before[source])
                before[source] += len(ids)
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), rows.column("source"), pa.array(np.full(len(at), task)), pa.array(at, pa.int64()),
                pa.array(sizes, pa.int64()), pa.array(tokens, pa.binary())],
                names=["doc_id", "source", "task", "at", "doc_tokens", "tokens"])

    kinds = dict(docs.select("doc_id", "source").dtypes)
    return stored(docs.select("doc_id", "source", "text").mapInArrow(
        encode, f"doc_id {kinds['doc_id']}, source {kinds['source']}, task long, at long, doc_tokens long, tokens binary"), "packing-tokens")


def _sections(queues: DataFrame, shares: dict[str, float]) -> DataFrame:
    """For each source and phase the tokens ``low`` to ``high`` of its queue and the partitions that share them."""
    named = list(shares)
    kind = F.coalesce(F.array_position(F.array(*map(F.lit, named)).cast("array<string>"), F.col("source").cast("string")), F.lit(0))
    sources = queues.groupBy("source").agg(F.max("total").alias("total")).withColumn("class", kind)
    found = {r["class"]: r["n"] for r in sources.groupBy("class").agg(F.sum("total").alias("n")).collect()}
    tokens, rest = [found.get(i, 0) for i in range(len(named) + 1)], 1 - sum(shares.values())
    if min(shares.values(), default=1) <= 0 or rest < -1e-9 or tokens[0] and rest < 1e-9:
        raise ValueError("shares must be positive and leave some of the whole to sources without one")
    done, first, parts = [0.0] * len(tokens), 0, []
    for ends in phases(tokens, [rest, *shares.values()]):
        n = max(1, math.ceil(sum((b - a) * t for a, b, t in zip(done, ends, tokens)) / PARTITION))
        parts += [(i, a, b, first, n) for i, (a, b) in enumerate(zip(done, ends)) if a < b]
        done, first = ends, first + n
    phase = queues.sparkSession.createDataFrame(parts, "class int, begun double, ended double, first_part long, parts long")
    border = lambda c: F.floor(F.col("total") * F.col(c))
    return (sources.join(F.broadcast(phase), "class")
                   .select(F.col("source").alias("_source"), border("begun").alias("low"), border("ended").alias("high"), "first_part", "parts"))


def pack_mixture(docs: DataFrame, file: str | None = None, shares: dict[str, float] | None = None, length: int = LENGTH) -> DataFrame:
    """One row per piece of a document: ``doc_id, source, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    ``docs`` has ``doc_id, text, source``; other columns are ignored. A document is its token ids by the byte-level vocabulary
    ``file`` (``byte_bpe_50k.json`` by default) and one id 0; a NULL or empty text has only the latter. A NULL source is a source of
    its own. ``shares`` are target shares of some sources, by name; the others divide the rest by their size. Without it all
    sources have the share of the corpus that is theirs. When a source runs out, the others keep their proportions.
    An empty table gives no pieces.
    """
    tokens = _tokenised(docs, file or tokenizer_file("byte_bpe_50k.json"))
    by_source = Window.partitionBy("source")
    queues = stored_ids(
        tokens.groupBy("source", "task").agg(F.sum("doc_tokens").alias("n"))
              .withColumn("total", F.sum("n").over(by_source))
              .withColumn("before", F.sum("n").over(by_source.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)))
              .select("source", "task", "total", F.coalesce("before", F.lit(0)).alias("before")), "packing-queues")
    sections = stored_ids(_sections(queues, shares or {}), "packing-sections")
    begun = broadcast_if_small(queues.select(F.col("source").alias("_of"), F.col("task").alias("_task"), "before"))
    rows = tokens.join(begun, F.col("source").eqNullSafe(F.col("_of")) & (F.col("task") == F.col("_task")))
    rows = rows.withColumn("at", F.col("at") + F.col("before")).join(broadcast_if_small(sections), F.col("source").eqNullSafe(F.col("_source")))

    low, high, size = F.greatest("at", "low"), F.least(F.col("at") + F.col("doc_tokens"), F.col("high")), F.col("high") - F.col("low")
    near = lambda token, off: F.least(F.greatest(F.floor((token - F.col("low")) / size * F.col("parts")) + off, F.lit(0)), F.col("parts") - 1)
    border = lambda part: size * (part / F.col("parts"))
    rows = (rows.where(low < high).withColumn("_part", F.explode(F.sequence(near(low, -1), near(high, 1))))
                .withColumn("_from", F.greatest("at", F.col("low") + F.floor(border(F.col("_part")))))
                .withColumn("n", F.least(F.col("at") + F.col("doc_tokens"), F.col("low") + F.floor(border(F.col("_part") + 1))) - F.col("_from"))
                .where("n > 0"))
    slices = rows.select(
        "doc_id", "source", (F.col("first_part") + F.col("_part")).alias("part"), F.col("_from").alias("at"), "n", "doc_tokens",
        (F.col("_from") - F.col("at")).alias("start"), (border(F.col("_part")) - F.floor(border(F.col("_part")))).alias("owed"),
        F.substring("tokens", (2 * (F.col("_from") - F.col("at")) + 1).cast("int"), (2 * F.col("n")).cast("int")).alias("tokens"))
    # One row per partition of some million tokens.
    everything = Window.orderBy("part")
    parts = (slices.groupBy("part").agg(F.sum("n").alias("_n")).withColumn("_upto", F.sum("_n").over(everything))
                   .select("part", (F.col("_upto") - F.col("_n")).alias("first"), F.sum("_n").over(Window.partitionBy()).alias("total")))
    kinds = dict(docs.select("doc_id", "source").dtypes)
    return slices.join(broadcast_if_small(stored_ids(parts, "packing-parts")), "part").groupBy("part").applyInArrow(
        _arranger(length), f"doc_id {kinds['doc_id']}, source {kinds['source']}, start long, length long, ids_crc32 long, doc_tokens long, "
                           "sequence_id long, offset long")
