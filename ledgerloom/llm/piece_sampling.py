"""Sampled segmentations of texts into the pieces of a SentencePiece vocabulary, and their exact decoding.

A text is cut before each space and around other white space; all pieces that match inside such a part form
its lattice. Forward filtering gives each place of the lattice the total weight of the ways that lead to it,
and backward sampling draws one way from the end in proportion to its weight. The draws come from a hash of the
row's key, so a row always gets the same segmentation. Each distinct part is filtered once; all parts of a batch
are sampled together.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.word_hashes import mix, slices

SPACE = "▁"
_PART = re.compile(rf" ?[^\s{SPACE}]+|[\s{SPACE}]")
_CHARACTER = 1 << 21  # codes from here on stand for a character that is written as bytes
_MOST_EDGES = 1 << 24
_TOGETHER = 1 << 17  # characters of parts that are filtered together
_BASE = 0x9E3779B97F4A7C15


class Vocabulary:
    """Pieces with their ids and weights. A piece at rank r of the vocabulary weighs ``(r + 2) ** -sharpness``."""

    def __init__(self, model_file: str, sharpness: float = 1.0):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.byte_ids = {int(model.id_to_piece(i)[3:-1], 16): i for i in ids if model.is_byte(i)}
        normal = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.pieces = {model.id_to_piece(i): (i, (rank + 2.0) ** -sharpness)
                       for rank, i in enumerate(sorted(normal, key=lambda i: (-model.get_score(i), i)))}
        self.longest = max(map(len, self.pieces))
        self.bytes_of = {i: piece.replace(SPACE, " ").encode() for piece, (i, _) in self.pieces.items()}
        self.bytes_of |= {i: bytes([b]) for b, i in self.byte_ids.items()}

    @cached_property
    def sampler(self) -> Sampler:
        """One for all tasks of a worker process, so that they share the parts already filtered."""
        return Sampler(self)

    def decode(self, ids: list[int]) -> str:
        """The text from which ``ids`` were sampled."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "surrogatepass")


class Sampler:
    """Filters each distinct part of the texts once and samples whole batches."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.longest = vocabulary.longest
        self.byte_ids = np.array([vocabulary.byte_ids.get(b, 0) for b in range(256)])
        by_length: list[dict] = [{} for _ in range(self.longest + 1)]
        for piece, found in vocabulary.pieces.items():
            by_length[len(piece)][sum((ord(c) + 1) * pow(_BASE, i, 1 << 64) for i, c in enumerate(reversed(piece))) % (1 << 64)] = found
        self.pieces = [(np.array(sorted(own), np.uint64), np.array([own[h][0] for h in sorted(own)], np.int64),
                        np.array([own[h][1] for h in sorted(own)])) for own in by_length]
        self._clear()

    def _clear(self) -> None:
        self.ends: dict[str, int] = {}
        self.reached, self.code, self.length = array("d"), array("i"), array("b")
        self.places = 0

    def _matches(self, codes: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weights and ids of the pieces that end at each character, a column for each length, the longest first."""
        weights, ids = np.zeros((len(codes), self.longest)), np.zeros((len(codes), self.longest), np.int64)
        hashes, factor = np.zeros(len(codes), np.uint64), 1
        for length in range(1, self.longest + 1):
            hashes[length - 1:] += (codes[:len(codes) - length + 1] + np.uint64(1)) * np.uint64(factor)
            factor = factor * _BASE % (1 << 64)
            known, numbers, worth = self.pieces[length]
            if len(known):
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                found = np.flatnonzero((known[at] == hashes) & (place >= length - 1))
                weights[found, -length], ids[found, -length] = worth[at[found]], numbers[at[found]]
        return weights, ids

    def _filter(self, parts: list[str]) -> None:
        """Add the lattices of ``parts``, which come longest first, and note the last place of each in ``ends``."""
        sizes = np.array([len(p) for p in parts])
        starts = np.cumsum(sizes) - sizes
        written = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        codes, place = written.copy(), np.arange(len(written)) - np.repeat(starts, sizes)
        first = written[starts]
        codes[starts] = np.where(first == ord(" "), ord(SPACE), np.where(first == ord(SPACE), 0, first))  # a written mark is no space
        weights, ids = self._matches(codes, place)
        alone = np.flatnonzero(weights[:, -1] == 0)  # the character alone is no piece
        weights[alone, -1], ids[alone, -1] = 1e-9, _CHARACTER + written[alone].astype(np.int64)

        # The ways to the last few places of each part, relative to the last one; all parts take a step together.
        ways, upto = np.zeros((len(parts), self.longest)), np.zeros_like(weights)
        ways[:, -1] = 1
        for step in range(int(sizes[0])):
            n = np.searchsorted(-sizes, -step)  # parts longer than that
            rows = starts[:n] + step
            sums = np.cumsum(weights[rows] * ways[:n], axis=1)
            upto[rows] = sums / sums[:, -1:]
            ways[:n, :-1] = ways[:n, 1:] / sums[:, -1:]
            ways[:n, -1] = 1
        upto[:, -1] = 1
        row, column = np.nonzero(weights)
        length = self.longest - column
        self.reached.frombytes((self.places + row + upto[row, column]).tobytes())
        self.code.frombytes(ids[row, column].astype(np.int32).tobytes())
        self.length.frombytes(np.where(place[row] + 1 == length, -length, length).astype(np.int8).tobytes())  # negative: the part's first piece
        self.ends.update(zip(parts, (self.places + starts + sizes - 1).tolist()))
        self.places += len(written)

    def sample(self, texts: list[str | None], seeds: np.ndarray) -> list[np.ndarray]:
        """Piece ids of each text; ``seeds`` has a 64-bit number for each."""
        if len(self.reached) > _MOST_EDGES:
            self._clear()
        parts = [_PART.findall(t or "") for t in texts]
        sizes = np.array([len(p) for p in parts], dtype=np.int64)
        ends = self.ends
        new = sorted(set(chain.from_iterable(parts)).difference(ends), key=len, reverse=True)
        for some in slices(new, _TOGETHER):
            self._filter(new[some])
        at = np.fromiter(map(ends.__getitem__, chain.from_iterable(parts)), np.int64, int(sizes.sum()))
        reached, code, step = (np.frombuffer(a, k) if len(a) else np.zeros(0, k) for a, k in (
            (self.reached, np.float64), (self.code, np.int32), (self.length, np.int8)))
        place_in_text = np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        draw = mix(np.repeat(seeds, sizes) + place_in_text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        open_parts, taken, length = np.arange(len(at)), [], np.zeros(len(at), dtype=np.int64)
        while len(open_parts):
            draw = mix(draw + np.uint64(1))
            edge = np.searchsorted(reached, at + (draw >> np.uint64(11)) * 2.0 ** -53, side="right")
            taken.append((open_parts, code[edge]))
            length[open_parts] += 1
            more = step[edge] > 0
            at, draw, open_parts = (at - step[edge])[more], draw[more], open_parts[more]
        last = np.cumsum(length)
        out = np.zeros(int(last[-1]) if len(last) else 0, dtype=np.int64)
        for step, (which, codes) in enumerate(taken):
            out[last[which] - 1 - step] = codes
        text_ends = np.append(0, last)[np.cumsum(sizes)]
        return [self._spelled(ids) for ids in np.split(out, text_ends[:-1])] if len(texts) else []

    def _spelled(self, ids: np.ndarray) -> np.ndarray:
        """``ids`` with characters that are no pieces written as the ids of their UTF-8 bytes."""
        character = ids - _CHARACTER
        if not (character >= 0).any():
            return ids
        sizes = 1 + sum((character >= least).astype(np.int64) for least in (0x80, 0x800, 0x10000))
        character, size = np.repeat(character, sizes), np.repeat(sizes, sizes)
        place = np.arange(len(size)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[size]
        byte = np.maximum(character, 0) >> 6 * (size - 1 - place)
        byte = np.where(place > 0, 0x80 | byte & 0x3F, lead | byte)
        return np.where(character >= 0, self.byte_ids[np.where(character >= 0, byte, 0)], np.repeat(ids, sizes))


def sample_pieces(docs: DataFrame, model_file: str | None = None, sharpness: float = 1.0, seed: int = 0) -> DataFrame:
    """``doc_id, n_pieces, pieces`` for every row of ``docs`` (``doc_id, text``), texts taken whole.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names. A NULL or empty
    text has no pieces. Rows with equal ids draw alike. Other columns are ignored.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file, sharpness))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = shared.value.sampler
        for rows in batches:
            texts, seeds = rows.column("text").to_pylist(), rows.column("seed").to_numpy().view(np.uint64)
            for part in slices(texts):
                found = sampler.sample(texts[part], seeds[part])
                sizes = np.array([len(f) for f in found])
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id")[part.start:part.stop], pa.array(sizes), pa.ListArray.from_arrays(
                        pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(np.concatenate(found).astype(np.int32)))],
                    names=["doc_id", "n_pieces", "pieces"])

    kind = dict(docs.dtypes)["doc_id"]
    return (docs.select("doc_id", "text", F.xxhash64("doc_id", F.lit(seed)).alias("seed"))
                .mapInArrow(sample, f"doc_id {kind}, n_pieces long, pieces array<int>"))
