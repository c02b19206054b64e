"""Texts as flat numpy arrays, and hashes of any of their substrings.

Tasks get texts in Arrow batches. The functions here view a run of texts as one array of
bytes or code points with offsets, cut into slices of bounded size, so that work on
characters is done by a few array operations per slice instead of a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: bytes of text worked on at once; the arrays of a task take some 60 times as many
SLICE_BYTES = 1 << 18
_MULTIPLIER = 0x9E3779B97F4A7C15
#: numbers worked on at once, so that they stay in the processor's cache
BLOCK = 1 << 14
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(rows, bytes, offsets) for runs of rows of at most ``limit`` bytes, one row at least.

    A null text counts as empty. ``offsets`` has one entry more than the run has rows.
    """
    texts = batch.column(column).fill_null("").cast(pa.large_binary())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield slice(first, last), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of UTF-8 ``data`` and the texts' offsets counted in them."""
    starts = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32), starts[offsets]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of all texts: runs of anything but ASCII white space."""
    inside = np.ones(len(data) + 2, bool)
    inside[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    body = inside[1:-1]
    starts = np.flatnonzero(body & (~inside[:-2] | edge[:-1]))
    return starts, np.flatnonzero(body & (~inside[2:] | edge[1:])) + 1


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit number (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, out=out)


_PRIME = (1 << 31) - 1
_PRIME_BASE = 1_768_912_331


def _fold(x: np.ndarray) -> np.ndarray:
    """A smaller number with the same remainder by ``_PRIME``."""
    return (x & np.uint64(_PRIME)) + (x >> np.uint64(31))


def _powers_by_prime(base: int, n: int) -> np.ndarray:
    out = np.ones(n + 1, np.uint64)
    done = 1
    while done <= n:
        more = min(done, n + 1 - done)
        out[done : done + more] = out[:more] * np.uint64(pow(base, done, _PRIME)) % np.uint64(_PRIME)
        done += more
    return out


class SubstringHashes:
    """64-bit hashes of substrings of one symbol array, each in constant time.

    Symbols are numbers below ``symbols``, or any 64-bit numbers if that is 0. They are first
    replaced by random-looking values, then summed with position weights; ``fold_case`` gives
    A-Z the values of a-z. One sum is kept modulo 2 ** 64 and one modulo
    a prime: the first alone is equal for some long strings of two alternating patterns.
    """

    def __init__(self, symbols: int, fold_case: bool = False):
        codes = np.arange(symbols, dtype=np.uint64)
        if fold_case:
            codes[65:91] += np.uint64(32)
        self._values = mix(codes + np.uint64(_MULTIPLIER))
        self._up = self._down = np.zeros(0, np.uint64)

    def load(self, data: np.ndarray) -> None:
        if len(self._up) <= len(data):
            size = max(len(data), SLICE_BYTES)
            self._up, self._down = _powers(_MULTIPLIER, size), _powers(_INVERSE, size)
            self._up_by_prime = _powers_by_prime(_PRIME_BASE, size)
            self._down_by_prime = _powers_by_prime(pow(_PRIME_BASE, -1, _PRIME), size)
            self._room = np.zeros((2, size + 1), np.uint64)
        self._sums, self._sums_by_prime = self._room[:, : len(data) + 1]
        for a in range(0, len(data), BLOCK):
            part = data[a : a + BLOCK]
            b = a + len(part)
            values = self._values[part] if len(self._values) else mix(part)
            np.cumsum(values * self._up[a:b], out=self._sums[a + 1 : b + 1])
            np.cumsum(_fold((values >> np.uint64(33)) * self._up_by_prime[a:b]), out=self._sums_by_prime[a + 1 : b + 1])
            self._sums[a + 1 : b + 1] += self._sums[a]
            self._sums_by_prime[a + 1 : b + 1] += self._sums_by_prime[a]

    def _joined(self, sums: np.ndarray, by_prime: np.ndarray, down: np.ndarray, down_by_prime: np.ndarray) -> np.ndarray:
        rest = _fold(_fold(_fold(_fold(by_prime)) * down_by_prime))
        rest = _fold(rest + np.uint64(1)) - np.uint64(1)  # the prime itself counts as zero
        return mix(sums * down ^ rest * np.uint64(_MULTIPLIER))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._joined(
            self._sums[ends] - self._sums[starts], self._sums_by_prime[ends] - self._sums_by_prime[starts],
            self._down[starts], self._down_by_prime[starts],
        )

    def windows(self, width: int) -> np.ndarray:
        """The hash of every substring of ``width`` symbols, by start."""
        out = np.empty(max(0, len(self._sums) - width), np.uint64)
        for a in range(0, len(out), BLOCK):
            b = min(a + BLOCK, len(out))
            out[a:b] = self._joined(
                self._sums[a + width : b + width] - self._sums[a:b], self._sums_by_prime[a + width : b + width] - self._sums_by_prime[a:b],
                self._down[a:b], self._down_by_prime[a:b],
            )
        return out


def spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True."""
    edges = np.flatnonzero(np.diff(mask.view(np.int8), prepend=np.int8(0), append=np.int8(0)))
    return edges[::2], edges[1::2]
