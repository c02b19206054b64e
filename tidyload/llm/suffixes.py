"""Suffix arrays and common prefixes of a byte array, in array operations."""

from __future__ import annotations

import numpy as np


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one number, the first byte highest."""
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    return np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(text)].copy().view(">u8").ravel().astype(np.uint64)


def suffix_array(text: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by the refinement of Larsson and Sadakane.

    Suffixes are sorted by eight bytes, then by twice as many in each round, and only the
    groups that are still tied are sorted again: by the rank that the round before gave to
    what follows the bytes compared so far. A suffix sorts before the longer ones it begins.
    """
    size = len(text)
    order = np.argsort(words)
    rank = np.zeros(size, np.int64)
    tied, keys, depth = np.arange(size), words[order], 8
    while True:
        begins = np.ones(len(tied) + 1, bool)
        begins[1:-1] = keys[1:] != keys[:-1]
        rank[order[tied]] = np.maximum.accumulate(np.where(begins[:-1], tied, 0))
        tied = tied[~(begins[:-1] & begins[1:])]
        if not len(tied):
            return order
        suffixes = order[tied]
        after = suffixes + depth
        # a suffix that ends before that ranks first, the shortest at the very front
        following = np.where(after < size, rank[np.minimum(after, size - 1)] + depth + 1, depth - (after - size))
        keys = (rank[suffixes].astype(np.uint64) << np.uint64(32)) | following.astype(np.uint64)
        sorting = np.argsort(keys)
        order[tied], keys = suffixes[sorting], keys[sorting]
        depth *= 2


def common_prefixes(text: np.ndarray, words: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many bytes each suffix shares with the one sorted before it, by text position.

    This is Kasai's rule in text order: a suffix whose preceding byte equals the preceding
    byte of its sorted neighbour shares one byte less than the suffix one position earlier.
    Only the others are compared, eight bytes at a time.
    """
    size = len(text)
    before = np.full(size, -1)
    before[order[1:]] = order[:-1]
    position = np.arange(size)
    follows = (position > 0) & (before > 0)
    follows[follows] = text[position[follows] - 1] == text[before[follows] - 1]
    start = np.flatnonzero(~follows)
    shared = np.zeros(size, np.int64)
    at = start[before[start] >= 0]
    while len(at):
        a, b = at + shared[at], before[at] + shared[at]
        inside = np.maximum(a, b) < size
        at, a, b = at[inside], a[inside], b[inside]
        differs = words[a] ^ words[b]
        equal = np.full(len(at), 8)
        for byte in range(7, -1, -1):
            equal[differs >= np.uint64(1 << (8 * (7 - byte)))] = byte
        shared[at] += np.minimum(equal, size - np.maximum(a, b))
        at = at[equal == 8]
    last = np.maximum.accumulate(np.where(follows, 0, position))
    return np.maximum(shared[last] - (position - last), 0)
