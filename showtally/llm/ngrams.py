"""Vectorized n-gram hashing for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from showtally.llm.tasks import sizes_to_offsets, list_parts

# End-of-sequence token, also the context for a text's first word. A space is never a word.
EOS_HASH = np.uint64(xxhash.xxh3_64_intdigest(" "))
# Sentinel for an n-gram that would extend past the start of its text.
PADDING_HASH = np.uint64(0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_to_bucket(hashes: np.ndarray, num_buckets: np.ndarray | int) -> np.ndarray:
    """Map hashes to indices in ``[0, num_buckets)``, using the high bits to preserve order."""
    buckets = (hashes >> np.uint64(32)) * np.asarray(
        num_buckets, np.uint64
    ) >> np.uint64(32)
    return buckets.view(np.int64)


def previous(values: np.ndarray, offsets: np.ndarray, fill_value: object) -> np.ndarray:
    """Lag values by one token within each text, using ``fill_value`` for the first token."""
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted


def ngram_keys(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-gram hashes ending at each token, for n up to ``order``, and the text offsets.

    Each text is ASCII-lowercased, split on ASCII whitespace and terminated with ``EOS_HASH``.
    """
    words, offsets = list_parts(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    is_word = pc.binary_length(words).to_numpy() > 0
    offsets = sizes_to_offsets(is_word)[offsets]
    words = words.cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64
    )
    tokens = np.insert(hashes[words.indices.to_numpy()[is_word]], offsets[1:], EOS_HASH)
    offsets += np.arange(len(offsets))
    keys = [tokens]
    for context_length in range(1, order):
        context = previous(
            keys[-1], offsets, EOS_HASH if context_length == 1 else PADDING_HASH
        )
        keys.append(
            np.where(context == PADDING_HASH, PADDING_HASH, mix64(context) + tokens)
        )
    return keys, offsets


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the total count for each."""
    sort_order = np.argsort(keys)
    keys = keys[sort_order]
    group_starts = np.flatnonzero(
        np.concatenate([keys[:1] == keys[:1], keys[1:] != keys[:-1]])
    )
    return keys[group_starts], np.add.reduceat(counts[sort_order], group_starts)
