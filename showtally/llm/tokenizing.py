"""Text encoding with a tokenizer file from the ``tokenizers`` library.

A byte-level tokenizer never merges a word with the whitespace or punctuation that follows it, so a
text can be split at those boundaries and encoded piece by piece with the same result. Most pieces
repeat, so each worker caches their token ids.

In DataFrames, ``token_ids`` is a binary column of little-endian unsigned 32-bit integers, which
``numpy.frombuffer`` can read directly.
"""

import json
import os
import string
from collections.abc import Callable, Iterable
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from showtally.llm.tasks import (
    sizes_to_offsets,
    to_byte_buffers,
    to_binary_array,
    list_parts,
    get_worker_state,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MEMO_BYTES = 64 << 20
_PIECES_PER_CALL = 256
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_IS_MULTIBYTE_SPACE_BYTE = np.isin(np.arange(256), (0x80, 0x81, 0x9A, 0xC2))


def read_tokenizer(path: str | None) -> str:
    """Read a tokenizer file, defaulting to the byte-level tokenizer in ``TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def is_plain_byte_level(definition: dict) -> bool:
    """Return whether this is byte-level BPE with no normalizer and standard pre-tokenization."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
        and all(
            token["content"].split() == [token["content"]]
            and not (token["single_word"] or token["lstrip"] or token["rstrip"])
            for token in definition["added_tokens"]
        )
    )


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack flat token ids into a ``token_ids`` column, with rows delimited by ``offsets``."""
    return to_binary_array(np.ascontiguousarray(ids, "<u4"), 4 * offsets)


def unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a ``token_ids`` column into flat token ids and row offsets."""
    data, byte_offsets = to_byte_buffers(packed)
    if (byte_offsets % 4).any():
        raise ValueError("token_ids must hold four bytes for each id")
    return data.view("<u4"), byte_offsets // 4


def _to_list_array(lists: list[list[int]]) -> pa.Array:
    ids = np.fromiter(chain.from_iterable(lists), np.uint32)
    return pa.LargeListArray.from_arrays(
        sizes_to_offsets(np.fromiter(map(len, lists), np.int64)), ids
    )


def _write_with_resize(target: np.ndarray, at: int, values: np.ndarray) -> np.ndarray:
    """Write ``values`` at index ``at`` and return the array, reallocating it if it is too small."""
    end = at + len(values)
    if end > len(target):
        existing = target[:at]
        target = np.empty(2 * end, target.dtype)
        target[:at] = existing
    target[at:end] = values
    return target


class _RaggedArray:
    """Variable-length lists in a growable flat buffer. Only the first ``count`` lists are valid."""

    def __init__(self, kind: type):
        self.count = 0
        self._values = np.empty(0, kind)
        self._bounds = np.zeros(1, np.int64)

    def parts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat values and the list offsets."""
        offsets = self._bounds[: self.count + 1]
        return self._values[: offsets[-1]], offsets

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> None:
        """Append the lists given as flat values and offsets."""
        end = self._bounds[self.count]
        self._values = _write_with_resize(self._values, end, values)
        self._bounds = _write_with_resize(self._bounds, self.count, end + offsets)
        self.count += len(offsets) - 1


class CachingPieceEncoder:
    """Encodes texts piece by piece, keeping the results in a size-bounded cache."""

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], list[list[int]]],
        added_tokens: Iterable[str],
    ):
        self._encode_pieces = encode_pieces
        self._pieces = _RaggedArray(np.uint8)
        self._ids = _RaggedArray(np.uint32)
        # Exclude punctuation that occurs in an added token, as splitting there could break it.
        delimiters = set(string.punctuation).difference(*added_tokens)
        self._may_start_piece = np.isin(
            np.arange(256), [ord(char) for char in (*delimiters, *" \n")]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids of all texts and each text's offsets into them."""
        data, text_offsets = to_byte_buffers(texts)
        piece_offsets = self._piece_bounds(data, text_offsets)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        cache_indices = self._learn(pieces.dictionary)
        cached_ids, cached_offsets = self._ids.parts()
        cached_lists = pa.LargeListArray.from_arrays(cached_offsets, cached_ids)
        ids, offsets = list_parts(cached_lists.take(cache_indices).take(pieces.indices))
        return ids.to_numpy(), offsets[np.searchsorted(piece_offsets, text_offsets)]

    def _piece_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of text boundaries and guaranteed pre-tokenizer splits.

        A split is guaranteed before ASCII punctuation that follows an ASCII letter, before a space
        or newline that follows non-whitespace, and after such a newline if a visible character
        comes next.
        """
        positions = np.flatnonzero(self._may_start_piece[data[2:-1]]) + 2
        current = data[positions]
        previous = data[positions - 1]
        after_letter = (previous | 0x20) - np.uint8(ord("a")) < 26
        after_word = (previous > 0x20) & (
            (previous < 0x80) | ~_IS_MULTIBYTE_SPACE_BYTE[data[positions - 2]]
        )
        positions = positions[np.where(current > 0x20, after_letter, after_word)]
        line_starts = positions[data[positions] == ord("\n")] + 1
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[line_starts] = (data[line_starts] > 0x20) & (
            data[line_starts] < 0x80
        )
        is_boundary[positions] = is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, encoding and caching any misses."""
        while (
            sum(part.nbytes for part in self._pieces.parts() + self._ids.parts())
            > _MEMO_BYTES
        ):
            # Frequent pieces tend to be cached early, so evict the newest entries.
            self._pieces.count = self._ids.count = self._pieces.count * 3 // 4
        # This argument order builds the hash table from the smaller side.
        matches = (
            pc.index_in(to_binary_array(*self._pieces.parts()), pieces)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = self._pieces.count + np.arange(len(misses))
        new_pieces = pieces.take(misses)
        batches = batched(
            new_pieces.view(pa.large_string()).to_numpy(False), _PIECES_PER_CALL
        )
        encoded = [
            _to_list_array(self._encode_pieces(list(batch))) for batch in batches
        ]
        self._pieces.extend(*to_byte_buffers(new_pieces))
        for ids, offsets in map(list_parts, encoded):
            self._ids.extend(ids.to_numpy(), offsets)
        return cache_indices


class TextEncoder:
    """Encodes texts as ``tokenizers`` does, without adding special tokens, truncating or padding."""

    def __init__(self, definition: str):
        config = json.loads(definition) | dict.fromkeys(
            ("truncation", "padding", "post_processor")
        )
        self._tokenizer = Tokenizer.from_str(json.dumps(config))
        vocabulary = self._tokenizer.get_vocab()
        added_tokens = {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        is_plain = is_plain_byte_level(config)
        self._memo = (
            CachingPieceEncoder(self._library_ids, added_tokens.values())
            if is_plain
            else None
        )
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added_tokens)] = [
            len(content.encode()) for content in added_tokens.values()
        ]

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids of all texts and each text's offsets into them."""
        if self._memo:
            return self._memo.encode(texts)
        ids, offsets = list_parts(_to_list_array(self._library_ids(texts.to_pylist())))
        return ids.to_numpy(), offsets

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token start and end positions, and each text's offsets into them.

        Positions are code point indices into the concatenated texts. A token that covers only some
        bytes of a character spans the whole character.
        """
        if self._memo:
            ids, offsets = self._memo.encode(texts)
            byte_offsets = sizes_to_offsets(self._token_bytes[ids])
            char_counts = np.cumsum(
                to_byte_buffers(texts)[0] & 0xC0 != 0x80, dtype=np.int32
            )
            return (
                char_counts[byte_offsets[:-1]] - 1,
                char_counts[byte_offsets[1:] - 1],
                offsets,
            )
        encodings = self._tokenizer.encode_batch(
            texts.to_pylist(), add_special_tokens=False
        )
        token_counts = list(map(len, encodings))
        spans = np.array(
            [span for enc in encodings for span in enc.offsets], np.int64
        ).reshape(-1, 2)
        text_starts = np.repeat(
            sizes_to_offsets(pc.utf8_length(texts).to_numpy())[:-1], token_counts
        )
        return (
            spans[:, 0] + text_starts,
            spans[:, 1] + text_starts,
            sizes_to_offsets(token_counts),
        )

    def _library_ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [enc.ids for enc in encodings]


def get_worker_encoder(definition: str) -> TextEncoder:
    """Return the encoder shared by all tasks in this Python worker."""
    # Disable tokenizer parallelism, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return get_worker_state(TextEncoder, definition)
