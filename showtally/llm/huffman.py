"""Canonical, length-limited Huffman coding of token ids.

A canonical code is fully determined by its code lengths: codes are assigned in order of length,
then id. Limiting the length lets a single lookup table, indexed by the next bits, decode any id.
"""

from functools import cached_property

import numpy as np

# The decoder reads four bytes from the byte in which a code starts, so the code must fit in them.
MAX_CODE_LENGTH = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute the optimal code length for each id with the package-merge algorithm.

    See Larmore and Hirschberg (1990). Ids with a count of 0 are not assigned a code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot have codes of up to {max_bits} bits"
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids].astype(np.int64)
    weights, leaf_masks = leaves[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, weights[:-1:2] + weights[1::2]])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        leaf_masks.append(order < len(leaves))
    num_selected = 2 * len(leaves) - 2
    for is_leaf in reversed(leaf_masks):
        num_selected_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths, with a checkpoint every ``interval`` ids."""

    def __init__(self, lengths: np.ndarray, interval: int):
        self.lengths, self.interval = lengths, interval
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._slots = 1 << (self._width - lengths[self._ids].astype(np.int64))

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each id, left-aligned in a 64-bit word."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ids] = np.cumsum(self._slots) - self._slots
        return codes << np.uint64(64 - self._width)

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, mapping each ``_width``-bit string to the id whose code prefixes it."""
        return np.resize(
            np.repeat(self._ids.astype(np.uint32), self._slots), 1 << self._width
        )

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Return the MSB-first encoded bitstream and the bit offset of each checkpoint."""
        lengths = self.lengths[ids]
        if not lengths.all():
            raise ValueError(
                "an id has no code; has the input changed since it was counted?"
            )
        if not len(ids):
            return b"", np.zeros(0, np.uint64)
        ends = np.cumsum(lengths, dtype=np.uint64)
        starts = ends - lengths
        # A code that starts in one 32-bit word may overflow into the next.
        word_indices = starts >> np.uint64(5)
        first_in_word = np.concatenate(
            [[0], np.flatnonzero(word_indices[1:] != word_indices[:-1]) + 1]
        )
        double_words = np.bitwise_or.reduceat(
            self._codes[ids] >> (starts & np.uint64(31)), first_in_word
        )
        packed = np.append(double_words >> np.uint64(32), np.uint64(0))
        packed[1:] |= double_words & np.uint64(0xFFFFFFFF)
        num_bytes = (int(ends[-1]) + 7) // 8
        return packed.astype(">u4").tobytes()[:num_bytes], starts[:: self.interval]

    def decode(self, payload: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """Decode ``count`` ids, starting at the first of the given consecutive checkpoints.

        Segments between checkpoints are independent, so each vectorized step decodes one id from
        every segment.
        """
        padded = bytes(payload) + bytes(4)
        windows = np.ndarray(len(payload) + 1, ">u4", padded, strides=1).astype(
            np.uint32
        )
        offsets = checkpoints.astype(np.int64)
        ids = np.empty((min(self.interval, count), len(offsets)), np.uint32)
        for step_ids in ids:
            lookahead = windows.take(offsets >> 3, mode="clip") >> (
                32 - self._width - (offsets & 7)
            )
            step_ids[:] = self._table[lookahead & (len(self._table) - 1)]
            offsets += self.lengths[step_ids]
        return ids.T.ravel()[:count]
