"""Vectorised hashes of words and word runs for whole batches of texts.

Words are ``[^\\x20\\x09-\\x0D]+``. A batch of texts is laid out as one byte array;
prefix sums of a polynomial give the 64-bit hash of every word, and the same trick
over word hashes gives the hash of every run of k words, without a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_RUN = 0xD6E8FEB86659FD93 | 1
_UPPER_TO_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


_BYTE = mix(np.arange(1, 257, dtype=U) * U(_BASE))


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """At least n powers of an odd base and of its inverse modulo 2**64, kept for later calls."""
    if base not in _POWERS or len(_POWERS[base][0]) < n:
        size = 1 << max(12, n.bit_length())
        up = np.full(size, base, dtype=U)
        down = np.full(size, pow(base, -1, 1 << 64), dtype=U)
        up[0] = down[0] = 1
        _POWERS[base] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _POWERS[base]


def _runs(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for every pair, independent of where the run lies."""
    up, down = _powers(len(values) + 1, base)
    total = np.zeros(len(values) + 1, dtype=U)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(U))


@dataclass
class Words:
    """Word hashes of several texts; text i owns words[first[i]:first[i + 1]]."""

    words: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: bytes

    def run_hashes(self, k: int) -> np.ndarray:
        """Hash of the k words starting at every word; runs that leave their text are wrong and unused."""
        n = len(self.words)
        start = np.arange(n)
        return _runs(self.words, start, np.minimum(start + k, n), _RUN)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of words[start:end] for every pair."""
        return _runs(self.words, start, end, _RUN)


def hash_words(texts: Sequence[str | None], lower: bool) -> Words:
    """Hash every word of every text; a missing text has no words."""
    parts = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
    data = b" ".join(parts) + b" "
    raw = np.frombuffer(data.translate(_UPPER_TO_LOWER) if lower else data, dtype=np.uint8)
    space = _SPACE[raw]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], space)).view(np.int8)))
    start, end = edge[0::2], edge[1::2]
    offsets = np.concatenate(([0], np.cumsum([len(p) + 1 for p in parts])))
    return Words(_runs(_BYTE[raw], start, end, _BASE), np.searchsorted(start, offsets), start, end, data)


def in_chunks(texts: Sequence[str | None], limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``limit`` characters each; a longer text stands alone."""
    begin = size = 0
    for i, t in enumerate(texts):
        n = len(t) if t is not None else 0
        if i > begin and size + n > limit:
            yield begin, i
            begin, size = i, 0
        size += n
    if begin < len(texts):
        yield begin, len(texts)
