"""Pack documents into training sequences of a fixed length, keeping like documents apart.

Best fit with conflicts: a document goes into the fullest sequence that still has room for it and holds
neither a copy of it nor another document of its source. Sequences stand in order of their free room and
carry one bitmap of sources and one of duplicate clusters; the search starts at the smallest sufficient
room and continues upwards until a compatible sequence is found; if there is none, a new one is opened, so a
source with many documents takes at least as many sequences. Documents are dealt by a hash into groups
of bounded size that are packed independently, longest first.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.columns import words

CAPACITY = 2048
GROUP = 4096


def _bits(keys: list) -> list[int]:
    """A bit for each key that occurs more than once, else 0. Missing keys conflict with nothing."""
    counts: dict = {}
    for key in keys:
        counts[key] = counts.get(key, 0) + 1
    shared = {key: 1 << i for i, key in enumerate(k for k, n in counts.items() if n > 1 and not pd.isna(k))}
    return [shared.get(key, 0) for key in keys]


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """The sequence number of each item, in the order given. No item is larger than ``capacity``."""
    source_bits = _bits(sources)
    cluster_bits = _bits(clusters)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set when some sequence has room r
    held: list[list[int]] = []
    out = []
    for size, source, cluster in zip(sizes, source_bits, cluster_bits):
        larger, found = rooms >> size << size, None
        while larger and found is None:
            room = (larger & -larger).bit_length() - 1
            found = next((i for i, b in enumerate(by_room[room])
                          if not (held[b][0] & source or held[b][1] & cluster)), None)
            larger &= larger - 1
        if found is None:
            room, number = capacity, len(held)
            held.append([0, 0])
        else:
            number = by_room[room].pop(found)
            if not by_room[room]:
                rooms ^= 1 << room
        held[number][0] |= source
        held[number][1] |= cluster
        if room > size:
            by_room[room - size].append(number)
            rooms |= 1 << (room - size)
        out.append(number)
    return out


def pack_documents(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: ``doc_id, source, start, length, sequence, position``, lengths in words.

    A document takes its words and one separator. A longer one than ``capacity`` is cut into full pieces and
    a rest, none of which is dropped; ``start`` is the piece's first word. Equal texts, apart from case and
    white space, are copies. A NULL or empty text is a lone separator. Documents without a source are not kept apart from
    each other. An empty table gives no pieces. Other columns are ignored.
    """
    text_words = words(F.lower("text"))
    rows = docs.select("doc_id", "source", F.xxhash64(text_words).alias("cluster"), (F.size(text_words) + 1).alias("n"))
    groups = max(1, -(-docs.count() // GROUP))
    pieces = (rows.withColumn("start", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(capacity))))
                  .withColumn("length", F.least(F.lit(capacity), F.col("n") - F.col("start"))).drop("n")
                  .withColumn("_group", F.pmod(F.xxhash64("doc_id", "cluster", "start"), F.lit(groups))))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable")
        numbers = best_fit(part["length"].tolist(), part["source"].tolist(), part["cluster"].tolist(), capacity)
        part["sequence"] = [(int(part["_group"].iloc[0]) << 32) + n for n in numbers]
        part["position"] = part.groupby("sequence").cumcount()
        return part[["doc_id", "source", "start", "length", "sequence", "position"]]

    kinds = dict(docs.select("doc_id", "source").dtypes)
    return pieces.groupBy("_group").applyInPandas(
        pack, f"doc_id {kinds['doc_id']}, source {kinds['source']}, start int, length int, sequence long, position int")
