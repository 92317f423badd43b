"""A log-frequency Bloom filter of n-gram counts (Talbot and Osborne, 2007).

Counts are quantised to levels on a logarithmic scale. An n-gram at level q is inserted q times, as
the pairs (key, 1) to (key, q), and a lookup probes those pairs until one is missing. Most n-grams
are rare and take few bits. A level can be overestimated but never underestimated, and the
probability of an error decays geometrically with its size.

The filter is sharded by key range so that each shard is built by one task. Besides its bit array, a
shard stores exact unigram counts, as there are far fewer unigrams than n-grams.

The high 32 bits of a key select the shard and the low 32 bits select the positions within it, so a
shard needs only the low half of an n-gram's key. With a million keys, about one in 4,000 collides.
That is far below the filter's false positive rate, and likewise only overestimates a count.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from showtally.llm.ngrams import mix64, hash_to_bucket

SHARD_SCHEMA = (
    "shard int, cells binary, words binary, counts binary, n_words long, n_tokens long"
)

_BITS_PER_PROBE = 5
# The Fibonacci hashing constant: 2 ** 64 divided by the golden ratio. Odd, with well-mixed bits.
_LEVEL_STEP = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class FilterShape:
    """Filter parameters: the log base for quantisation and the number of bits per entry.

    With 12 bits per entry, the false positive rate is about 1% per probe.
    """

    base: float = 2.0
    bits_per_entry: int = 12

    def __post_init__(self):
        if self.base <= 1 or self.bits_per_entry < 1:
            raise ValueError(
                "the base must be above 1, and an entry needs at least one bit"
            )

    @cached_property
    def floors(self) -> np.ndarray:
        """The minimum count of each level, starting at level 0."""
        powers = self.base ** np.arange(math.ceil(math.log(2**62, self.base)))
        return np.unique(np.ceil(np.append(0, powers)).astype(np.int64))

    @cached_property
    def level_type(self) -> np.dtype:
        """The smallest integer dtype that can hold every level."""
        return np.min_scalar_type(len(self.floors))

    def estimate(self, levels: np.ndarray) -> np.ndarray:
        """Estimate counts as the midpoint of each level's range."""
        return ((self.floors[:-1] + self.floors[1:] - 1) / 2).take(levels, mode="clip")


def key_dtype(n: int) -> type:
    """Return the key dtype a shard needs: 64 bits for exact unigram counts, otherwise 32."""
    return np.uint64 if n == 1 else np.uint32


def _probe_positions(
    keys: np.ndarray, level: int, shard_sizes: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index within the shard and the bit mask for each (key, level) pair."""
    hashes = mix64(keys.astype(np.uint32) + np.uint64(level * _LEVEL_STEP % 2**64))
    masks = np.zeros_like(hashes)
    for i in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
    return hash_to_bucket(hashes, shard_sizes), masks


def build_shard(
    shard_id: int,
    unigrams: tuple[np.ndarray, np.ndarray],
    ngrams: tuple[np.ndarray, np.ndarray],
    shape: FilterShape,
) -> dict:
    """Build a ``SHARD_SCHEMA`` row from the (keys, counts) of unigrams and higher-order n-grams.

    Unigrams must be sorted by ascending key.
    """
    keys, counts = (np.concatenate(parts) for parts in zip(unigrams, ngrams))
    levels = np.searchsorted(shape.floors, counts, "right") - 1
    cells = np.zeros(int(levels.sum()) * shape.bits_per_entry // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(cells, *_probe_positions(keys, level, len(cells)))
    return {
        "shard": shard_id,
        "cells": cells.tobytes(),
        "words": unigrams[0].tobytes(),
        "counts": unigrams[1].tobytes(),
        "n_words": len(unigrams[0]),
        "n_tokens": int(unigrams[1].sum()),
    }


class CountFilter:
    """An in-memory filter over some or all shards, which must be given in ascending order."""

    def __init__(self, shards: Iterable, n_shards: int):
        # Missing shards point to this leading zero cell, so they read as empty.
        cells = bytearray(8)
        words = bytearray()
        counts = bytearray()
        self._first_cell = np.zeros(n_shards, np.int64)
        self._sizes = np.ones(n_shards, np.uint64)
        for shard in shards:
            self._first_cell[shard["shard"]] = len(cells) // 8
            self._sizes[shard["shard"]] = len(shard["cells"]) // 8
            cells += shard["cells"]
            words += shard["words"]
            counts += shard["counts"]
        self._cells = np.frombuffer(cells, np.uint64)
        self._words = np.frombuffer(words, np.uint64)
        self._counts = np.frombuffer(counts, np.int64)

    def levels(self, keys: np.ndarray, max_level: int) -> np.ndarray:
        """Look up each key's level, capped at ``max_level``."""
        shard_ids = hash_to_bucket(keys, len(self._sizes))
        levels = np.zeros(len(keys), np.int32)
        active = np.arange(len(keys))
        for level in range(1, max_level + 1):
            cells, masks = _probe_positions(
                keys[active], level, self._sizes[shard_ids[active]]
            )
            active = active[
                self._cells[self._first_cell[shard_ids[active]] + cells] & masks
                == masks
            ]
            if not len(active):
                break
            levels[active] = level
        return levels

    def word_counts(self, keys: np.ndarray) -> np.ndarray:
        """Look up the exact count of each unigram key."""
        if not len(self._words):
            return np.zeros(len(keys), np.int64)
        indices = np.minimum(np.searchsorted(self._words, keys), len(self._words) - 1)
        return np.where(self._words[indices] == keys, self._counts[indices], 0)
