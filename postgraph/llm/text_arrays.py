"""Array arithmetic over the bytes of many texts at once, for use inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
#: Lower case for A-Z, every other byte as it is.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: The bytes that separate words.
IS_SPACE = np.isin(_BYTES, [32, *range(9, 14)])

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for the next call."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit digests evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8; null as empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def slices(texts: list[bytes], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold at most ``limit`` bytes, or a single row."""
    start, held = 0, 0
    for i, t in enumerate(texts):
        if i > start and held + len(t) > limit:
            yield start, i
            start, held = i, 0
        held += len(t) + 1
    if start < len(texts):
        yield start, len(texts)


class RangeDigests:
    """64-bit digests of any byte range of ``data``, equal for equal bytes wherever they stand."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * powers(_BASE, len(data)), out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        moved = powers(_INVERSE, len(self.sums))[starts]
        return mix((self.sums[ends] - self.sums[starts]) * moved)


def word_digests(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A digest of every word of ``texts`` in order, and the position where each text's words start.

    Words are what stands between white space, with A-Z in lower case.
    """
    data = LOWER[np.frombuffer(b" ".join([*texts, b""]) or b" ", np.uint8)]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return RangeDigests(data)(starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct digests of each text's runs of ``size`` words.

    A text with fewer words gives its whole sequence as one; without words the set is empty.
    """
    words, at = word_digests(texts)
    n = max(0, len(words) - size + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(size):
        runs = runs * np.uint64(_BASE) + words[k : k + n]
    runs = mix(runs)
    for a, b in zip(at[:-1], at[1:]):
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        elif b > a:
            whole = np.uint64(b - a)
            for w in words[a:b]:
                whole = mix(np.array([whole], np.uint64) * np.uint64(_BASE) + w)[0]
            yield np.array([whole], np.uint64)
        else:
            yield np.zeros(0, np.uint64)
