"""Sorting suffixes of a byte text by comparing hashes.

Prefix sums of a polynomial give the hash of any substring at once, so a binary search finds
how far two suffixes agree, and a comparison takes a logarithmic number of steps. The
suffixes are merge-sorted with that comparison, all merges of one width at a time.
"""

from __future__ import annotations

import numpy as np

_BASE = 6364136223846793005  # odd, so that powers can be undone modulo 2**64
_U = np.uint64


def _powers(base: int, count: int) -> np.ndarray:
    values = np.full(count, base, np.uint64)
    values[:1] = 1
    return np.cumprod(values, dtype=np.uint64)


class HashedText:
    """A byte text of which any two substrings can be compared by hash."""

    def __init__(self, text: np.ndarray):
        self.text = text
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((text.astype(np.uint64) + _U(1)) * _powers(_BASE, len(text)), out=self.sums[1:])
        self.undo = _powers(pow(_BASE, -1, 1 << 64), len(text) + 1)

    def hashes(self, starts: np.ndarray, length) -> np.ndarray:
        return (self.sums[starts + length] - self.sums[starts]) * self.undo[starts]

    def common(self, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` share, up to ``limit``."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), limit, np.int64)
        for _ in range(limit.bit_length()):
            middle = (low + high + 1) >> 1
            same = self.hashes(a, middle) == self.hashes(b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def compare(self, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
        """-1, 0 or 1 as the first ``limit`` bytes at ``a`` sort before, with or after ``b``'s."""
        shared = self.common(a, b, limit)
        at = np.minimum(shared, limit - 1)
        return np.where(shared >= limit, 0, np.sign(
            self.text[a + at].astype(np.int64) - self.text[b + at]))


def leading_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts like them."""
    packed = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        packed = (packed[:-width] << _U(8 * width)) | packed[width:]
    return packed[:len(text)]


def equal_prefixes(text: np.ndarray, starts: np.ndarray, limit: int) -> np.ndarray:
    """Class numbers for the suffixes at ``starts``: equal exactly if the first ``limit`` (at
    least 8) bytes are. Each suffix must be that long.

    The suffixes are sorted, neighbours compared, and what the hashes call equal is verified on
    the bytes; should a hash have collided, the order is made from the bytes themselves.
    """
    lead = leading_bytes(text)
    hashed = HashedText(text)
    order = _sorted(hashed, lead[starts], starts, limit)
    places = [*range(0, limit - 8, 8), limit - 8]

    def changes(order: np.ndarray) -> np.ndarray:
        one, two = starts[order[:-1]], starts[order[1:]]
        return np.logical_or.reduce([lead[one + p] != lead[two + p] for p in places])

    new = changes(order)
    if (new != (hashed.common(starts[order[:-1]], starts[order[1:]], limit) < limit)).any():
        order = np.lexsort([lead[starts + p] for p in reversed(places)])
        new = changes(order)
    classes = np.empty(len(starts), np.int64)
    classes[order] = np.cumsum(np.concatenate([np.zeros(min(1, len(starts)), np.int64), new]))
    return classes


def _sorted(hashed: HashedText, lead: np.ndarray, starts: np.ndarray, limit: int) -> np.ndarray:
    """Indices of ``starts`` in suffix order. Suffixes with other leading bytes are apart from
    the first; within a group of equal ones, sorted runs are merged two by two."""
    order = np.argsort(lead, kind="stable")
    new = np.flatnonzero(np.diff(lead[order], prepend=lead[order[:1]] + _U(1)) != 0)
    sizes = np.diff(np.append(new, len(order)))
    first, size = np.repeat(new, sizes), np.repeat(sizes, sizes)
    rank, width = np.arange(len(order)) - first, 1
    while True:
        at = np.flatnonzero(size > width)
        if not len(at):
            return order
        own, pair = rank[at] % width, rank[at] // (2 * width) * (2 * width)
        right = rank[at] // width % 2 == 1
        low = first[at] + np.minimum(np.where(right, pair, pair + width), size[at])
        high = first[at] + np.minimum(np.where(right, pair + width, pair + 2 * width), size[at])
        begin = low.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) >> 1
            sign = hashed.compare(starts[order[middle]], starts[order[at[open_]]], limit)
            before = np.where(right[open_], sign <= 0, sign < 0)  # equal ones keep their order
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        merged = order.copy()
        merged[first[at] + pair + own + low - begin] = order[at]
        order, width = merged, 2 * width
