"""64-bit hashes of the words of many texts at once, computed on whole byte buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """The sorted distinct values of ``x``."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])] if len(x) else x


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_LETTER = mix(np.arange(1, 257, dtype=np.uint64))
_LETTER[65:91] = _LETTER[97:123]  # A-Z count as a-z


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class WordHasher:
    """Hashes words (runs of characters other than ASCII white space, A-Z lower-cased)."""

    def __init__(self) -> None:
        self._up = self._down = np.zeros(0, dtype=np.uint64)

    def hashes(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words in order, and each text's number of words. NULL has none."""
        parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        data = np.frombuffer(b" ".join([*parts, b""]) or b" ", dtype=np.uint8)
        if len(data) > len(self._up):
            size = len(data) * 5 // 4
            self._up, self._down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        inside = ~_SPACE[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTER[data] * self._up[:len(data)], dtype=np.uint64)])
        found = mix((sums[ends] - sums[starts]) * self._down[starts])
        text_ends = np.cumsum([len(p) + 1 for p in parts])
        upto = np.searchsorted(starts, text_ends)
        return found, np.diff(upto, prepend=0)


def slices(texts: list[str | None], chars: int = 1 << 20) -> Iterator[slice]:
    """Cut a list of texts into runs of about ``chars`` characters; a longer text stands alone."""
    start = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t or "") > chars:
            yield slice(start, i)
            start, size = i, 0
        size += len(t or "") + 1
    if start < len(texts):
        yield slice(start, len(texts))


def shingle_sets(hasher: WordHasher, texts: list[str | None], width: int) -> list[np.ndarray]:
    """Each text's distinct ``width``-word shingles as sorted hashes.

    A text with fewer words has its whole sequence as its only shingle; one without words has none.
    """
    words, counts = hasher.hashes(texts)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64))
    rows = len(words) - width + 1
    grams = np.zeros(max(rows, 0), dtype=np.uint64)
    for k in range(width if rows > 0 else 0):
        grams += mix(words[k:k + rows] + factors[k])
    grams, out, start = mix(grams), [], 0
    for n in counts.tolist():
        if n >= width:
            out.append(distinct(grams[start:start + n - width + 1]))
        elif n:
            short = mix(words[start:start + n] + factors[:n]).sum(dtype=np.uint64)
            out.append(mix(np.array([short + _U(n)])))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
        start += n
    return out
