"""Hashes of consecutive symbols (words or bytes) in many texts at once, and anchors chosen by winnowing.

Arrays hold the symbols of all texts of a batch in order.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash

ODD = 0x9E3779B97F4A7C15
SHORT = 1 << 17  # so many powers are kept from one batch to the next


def word_hashes(words: pa.Array) -> np.ndarray:
    """The XXH64 of each word; every distinct word is hashed once."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.cast("binary").to_pylist()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct))
    return hashes[coded.indices.to_numpy()] if len(distinct) else hashes


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ODD and of its inverse, modulo 2 ** 64."""
    return tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, factor, np.uint64)]))
                 for factor in (ODD, pow(ODD, -1, 1 << 64)))


_short_powers = lru_cache(maxsize=1)(_powers)


class WindowHashes:
    """Polynomial hashes of any run of ``symbols``, each from two running sums."""

    def __init__(self, symbols: np.ndarray) -> None:
        n = len(symbols)
        self.powers, inverses = _short_powers(SHORT) if n <= SHORT else _powers(n)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * inverses[:n], out=self.sums[1:])  # a run of zeros is no zero

    def at(self, places: np.ndarray, length: int) -> np.ndarray:
        """The hash of the ``length`` symbols from each of ``places`` on, all of which must exist."""
        return _mixed((self.sums[places + length] - self.sums[places]) * self.powers[places + (length - 1)])

    def all(self, length: int) -> np.ndarray:
        """The hashes from every place on that ``length`` symbols follow."""
        count = max(0, len(self.sums) - length)
        return _mixed((self.sums[length:] - self.sums[:count]) * self.powers[length - 1:length - 1 + count])


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (the least or greatest) of each ``width`` neighbouring values; ``width - 1`` fewer than there are values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = pick(values[:-step], values[step:])
        size += step
    return values


def anchors(symbols: np.ndarray, offsets: np.ndarray, seed: int, match: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of seeds (``seed`` symbols each) such that equal runs of ``match`` symbols share one.

    Of the seeds inside every run of ``match`` symbols the one with the least
    hash is chosen, so the choice depends on the run's content alone.
    ``offsets`` tell where each text starts and ends.
    """
    if len(symbols) < match:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes, width = WindowHashes(symbols).all(seed), match - seed + 1
    least = _slide(hashes, width, np.minimum)
    for end in offsets[1:-1].tolist():
        least[max(0, end - match + 1):end] = 0  # these runs would leave their text
    edge = np.zeros(width - 1, np.uint64)
    highest = _slide(np.concatenate([edge, least, edge]), width, np.maximum)  # over the runs that hold a place
    places = np.flatnonzero((highest == hashes) & (hashes != 0))
    return places, hashes[places]


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` symbols lie in a window of ``length`` from one of ``starts`` on."""
    edge = np.zeros(n + length + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + length, -1)
    return np.cumsum(edge)[:n] > 0
