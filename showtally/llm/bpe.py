"""Byte-level BPE encoding and decoding of documents with a tokenization automaton.

Each worker compiles the tokenizer's merges into an automaton once. Text is pre-tokenized into
words, a word's token ids are the transitions on its path through the automaton, and decoding
concatenates their labels. Results match the ``tokenizers`` library, which is used here only for
pre-tokenization so that both agree on every Unicode character. No shuffle is needed.

Each function returns one row per input row, regardless of its id. Null text is treated as empty and
yields no tokens. Texts are never truncated.
"""

import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from showtally.llm.bpe_automaton import BpeAutomaton
from showtally.llm.corpus import read_table, select_texts
from showtally.llm.tasks import (
    Batches,
    to_byte_buffers,
    to_binary_array,
    map_batches,
    iter_text_chunks,
    get_worker_state,
)
from showtally.llm.tokenizing import (
    CachingPieceEncoder,
    is_plain_byte_level,
    pack_ids,
    read_tokenizer,
    unpack_ids,
)


class BpeCodec:
    """Encodes and decodes arrays of texts for one tokenizer file."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        vocabulary = config["model"]["vocab"]
        merges = config["model"]["merges"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._automaton = BpeAutomaton(vocabulary, pairs)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._split_added = re.compile(f"({added_pattern or '(?!)'})").split
        self._split_words = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._labels = _build_token_bytes(vocabulary, self._added)
        self._memo = CachingPieceEncoder(
            lambda pieces: list(map(self._encode_piece, pieces)), self._added
        )

    def _encode_piece(self, piece: str) -> list[int]:
        ids = []
        for part in self._split_added(piece):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for word, _ in self._split_words(part):
                    ids += self._automaton.encode(word)
        return ids

    def encode(self, strings: pa.Array) -> pa.Array:
        """Encode each text as packed ``token_ids``."""
        return pack_ids(*self._memo.encode(strings))

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to text."""
        ids, row_offsets = unpack_ids(token_ids)
        data, byte_offsets = to_byte_buffers(
            self._labels.take(np.minimum(ids, len(self._labels) - 1))
        )
        contents = to_binary_array(data, byte_offsets[row_offsets]).to_pylist()
        return pa.array(
            [content.decode(errors="replace") for content in contents], pa.string()
        )


def _build_token_bytes(
    vocabulary: dict[str, int], added_tokens: dict[str, int]
) -> pa.Array:
    """Return each token's bytes, indexed by id, with a trailing empty entry for unknown ids."""
    # Printable Latin-1 bytes map to themselves; the rest map to code points from U+0100, in order.
    alphabet = set(ByteLevel.alphabet())
    unprintable = dict(
        enumerate((b for b in range(256) if chr(b) not in alphabet), 0x100)
    )
    token_bytes = {
        t: label.translate(unprintable).encode("latin-1")
        for label, t in vocabulary.items()
    }
    token_bytes |= {token: content.encode() for content, token in added_tokens.items()}
    return pa.array(
        [token_bytes.get(token, b"") for token in range(max(token_bytes) + 2)],
        pa.large_binary(),
    )


def _map_with_codec(
    df: DataFrame,
    transform: Callable[[BpeCodec, pa.Array], dict],
    schema: str,
    path: str | None,
) -> DataFrame:
    """Apply ``transform`` to the second of two columns, and return its output with ``doc_id``."""
    tokenizer_json = read_tokenizer(path)
    if not is_plain_byte_level(json.loads(tokenizer_json)):
        raise ValueError("the tokenizer must be byte-level BPE without normalization")
    broadcast_json = df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def process_batches(batches: Batches) -> Iterator[dict]:
        for chunk in iter_text_chunks(batches):
            codec = get_worker_state(BpeCodec, broadcast_json.value)
            yield {"doc_id": chunk["doc_id"], **transform(codec, chunk["text"])}

    return map_batches(
        df.toDF("doc_id", "text"), process_batches, f"doc_id long, {schema}"
    )


def _encode_batch(codec: BpeCodec, strings: pa.Array) -> dict:
    token_ids = codec.encode(strings)
    return {
        "n_tokens": pc.divide(pc.binary_length(token_ids), 4),
        "token_ids": token_ids,
    }


def encode_documents(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens`` and ``token_ids``."""
    return _map_with_codec(
        select_texts(documents),
        _encode_batch,
        "n_tokens long, token_ids binary",
        tokenizer_path,
    )


def decode_documents(
    encoded: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    Null ``token_ids`` yield empty text, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    def decode_batch(codec: BpeCodec, token_ids: pa.Array) -> dict:
        return {"text": codec.decode(token_ids)}

    df = encoded.select(
        F.col("doc_id").cast("long"), F.coalesce("token_ids", F.lit(b""))
    )
    return _map_with_codec(df, decode_batch, "text string", tokenizer_path)


def round_trip(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode as ``encode_documents`` does, adding the ``decoded`` text and a ``lossless`` flag."""

    def round_trip_batch(codec: BpeCodec, strings: pa.Array) -> dict:
        columns = _encode_batch(codec, strings)
        decoded = codec.decode(columns["token_ids"])
        return columns | {"decoded": decoded, "lossless": pc.equal(decoded, strings)}

    schema = "n_tokens long, token_ids binary, decoded string, lossless boolean"
    return _map_with_codec(
        select_texts(documents), round_trip_batch, schema, tokenizer_path
    )


def query_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    return round_trip(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "lossless",
    )
