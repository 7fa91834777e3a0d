"""Find token windows that may repeat across a corpus, without listing them all.

A document of ``n`` tokens has about ``n`` windows of ``width`` tokens. To learn
which of them repeat it is enough to compare a few: every window picks one
shorter *core* inside it, the one with the smallest hash, so equal windows pick
equal cores at equal offsets. Neighbouring windows mostly pick the same core and
form a *run*. A window can only repeat if its run's core does.
"""

from __future__ import annotations

import numpy as np

#: Windows examined at a time in one document, so that memory stays bounded.
SEGMENT = 1 << 19
POSITION_BITS = np.uint64(20)
POSITION_MASK = np.uint64((1 << 20) - 1)
#: Two odd multipliers of the rolling hashes.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(32))


def _power_table(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` and its inverse modulo 2**64, for i below n."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = max(1 << 14, 1 << (n - 1).bit_length())
        steps = []
        for factor in (base, pow(base, -1, 1 << 64)):
            row = np.full(size, factor, np.uint64)
            row[0] = 1
            steps.append(np.multiply.accumulate(row))
        have = _powers[base] = (steps[0], steps[1])
    return have


class RollingHash:
    """Hashes of any stretch of a token array, from one pass over it."""

    def __init__(self, tokens: np.ndarray, base: int):
        power, self.inverse = _power_table(base, len(tokens) + 1)
        self.sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(tokens * power[: len(tokens)], out=self.sums[1:])

    def each(self, width: int) -> np.ndarray:
        """Hash of the ``width`` tokens from every position."""
        sums = self.sums[width:] - self.sums[:-width]
        return mix(sums * self.inverse[: len(sums)])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the tokens in [start, end), one for each pair."""
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + end.astype(np.uint64) - start.astype(np.uint64))


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours, in log2(width) passes."""
    done = 1
    while 2 * done <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    return np.minimum(x[: len(x) - (width - done)], x[width - done :])


def window_runs(tokens: np.ndarray, width: int, core: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that pick the same core.

    Returns the first window start of each run, the number of windows in it, the
    hash of its core, and the hash of everything the run's windows cover. Runs
    with equal values of both hashes hold equal windows in equal order.
    """
    parts = []
    for at in range(0, max(0, len(tokens) - width + 1), SEGMENT):
        piece = tokens[at : at + SEGMENT + width - 1]
        rolling, second = RollingHash(piece, BASES[0]), RollingHash(piece, BASES[1])
        cores = rolling.each(core)
        ranked = (cores & ~POSITION_MASK) | np.arange(len(cores), dtype=np.uint64)
        picked = (sliding_min(ranked, width - core + 1) & POSITION_MASK).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], picked[1:] != picked[:-1])))
        last = np.append(first[1:], len(picked)) - 1
        whole = second.between(first, last + width) ^ mix((picked[first] - first).astype(np.uint64))
        parts.append((first + at, last - first + 1, cores[picked[first]], whole))
    if not parts:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mask of the positions below ``length`` that lie in any [start, end)."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0
