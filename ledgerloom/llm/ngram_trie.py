"""A compact trie of word pairs and triples, held in files and read through a memory map.

Each level holds the children of all nodes above it, one node after the other and in rising order. Where a
node's children start is a rising sequence and Elias-Fano coded: its low bytes stand in an array, its high parts
as counts in unary. Probabilities are quantised to 16 bits.
"""

from __future__ import annotations

import mmap
import tempfile

import numpy as np

STEPS = 4096  # quantisation steps for each power of ten


def quantise(p: np.ndarray) -> np.ndarray:
    return np.clip(np.round(-np.log10(np.maximum(p, 1e-15)) * STEPS), 0, 65535).astype(np.uint16)


def restore(code: np.ndarray) -> np.ndarray:
    return 10.0 ** (code.astype(np.float64) / -STEPS)


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """Elias-Fano parts of a sequence that never falls; the steeper it is, the more low bytes."""
    steep = int(values[-1]) // len(values)
    low = next(k for k in (np.uint8, np.uint16, np.uint32) if steep >> 8 * k().itemsize == 0)
    shift = 8 * low().itemsize
    high = (values >> shift).astype(np.int64)
    bits = np.zeros(-(-(len(values) + int(high[-1]) + 1) // 64) * 64, dtype=np.uint8)
    bits[high + np.arange(len(values))] = 1
    return {"low": (values & ((1 << shift) - 1)).astype(low), "high": np.packbits(bits),
            "ones": np.cumsum(bits.reshape(-1, 64).sum(axis=1, dtype=np.int64))}


def decode(parts: dict[str, np.ndarray], at: np.ndarray) -> np.ndarray:
    """The values at the places ``at``: a place's one among the unary counts says its high part."""
    block = np.searchsorted(parts["ones"], at, side="right")
    before = np.where(block > 0, parts["ones"][np.maximum(block - 1, 0)], 0)
    counted = np.cumsum(np.unpackbits(parts["high"].reshape(-1, 8)[block], axis=1), axis=1, dtype=np.uint8)
    high = block * 64 + (counted > (at - before)[:, None]).argmax(axis=1) - at
    return (high << 8 * parts["low"].dtype.itemsize) + parts["low"][at]


def level(parents: np.ndarray, words: np.ndarray, p: np.ndarray, nodes: int) -> dict[str, np.ndarray]:
    """The level below ``nodes`` nodes. ``parents`` rises, and so do the words of one parent."""
    starts = np.concatenate([[0], np.cumsum(np.bincount(parents, minlength=nodes))])
    return {**encode(starts), "words": words.astype(np.uint32), "p": quantise(p)}


def find(level: dict[str, np.ndarray], parents: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The place of each word among the children of its parent, or -1; a parent of -1 has no children."""
    places = np.full(len(parents), -1, dtype=np.int64)
    asked = np.flatnonzero((parents >= 0) & (words >= 0))
    if not len(asked) or not len(level["words"]):
        return places
    parents, words = parents[asked], words[asked]
    seen = np.bincount(parents)
    used = np.flatnonzero(seen)
    bounds = np.zeros((2, len(seen)), dtype=np.int64)
    bounds[:, used] = decode(level, used), decode(level, used + 1)
    (low, end), last = bounds[:, parents], len(level["words"]) - 1
    high = end.copy()
    while (low < high).any():
        middle = (low + high) // 2
        less = (low < high) & (level["words"][np.minimum(middle, last)] < words)
        low, high = np.where(less, middle + 1, low), np.where(less | (low >= high), high, middle)
    found = (low < end) & (level["words"][np.minimum(low, last)] == words)
    places[asked[found]] = low[found]
    return places


def mapped(arrays: list[tuple[str, str, bytes]]) -> dict[str, np.ndarray]:
    """``name, dtype, content`` of arrays as views of one memory-mapped file, which goes with the last view."""
    with tempfile.TemporaryFile() as file:
        starts = []
        for _, _, content in arrays:
            starts.append(file.tell())
            file.write(content + bytes(-len(content) % 8))
        file.write(bytes(8))
        file.flush()
        held = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    return {name: np.frombuffer(held, kind, len(content) // np.dtype(kind).itemsize, start)
            for (name, kind, content), start in zip(arrays, starts)}
