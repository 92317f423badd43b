"""Test the state that a Python worker caches between tasks."""

import weakref

import pyarrow as pa

from showtally.llm import tokenizing
from showtally.llm.bpe import BpeCodec
from showtally.llm.tasks import get_worker_state
from showtally.llm.tokenizing import CachingPieceEncoder, read_tokenizer


def test_worker_caches_only_latest_operator_state():
    definition = read_tokenizer(None)
    codec_ref = weakref.ref(get_worker_state(BpeCodec, definition))
    assert id(get_worker_state(BpeCodec, definition)) == id(codec_ref())
    get_worker_state(bytearray, 1)
    assert codec_ref() is None


def test_cache_eviction_and_regrowth_preserve_earlier_results(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 500)
    cache_misses = []

    def encode_as_bytes(pieces):
        cache_misses.extend(pieces)
        return [list(piece.encode()) for piece in pieces]

    encoder = CachingPieceEncoder(encode_as_bytes, [])
    texts = [
        "first " + " ".join(f"w{size}x{n}" for n in range(size))
        for size in (3, 600, 9, 40)
    ]
    texts += ["", *texts]
    results = [encoder.encode(pa.array([text]))[0] for text in texts]
    assert [bytes(ids.tolist()).decode() for ids in results] == texts
    assert cache_misses.count("first") == 1 and cache_misses.count(" w600x500") == 2
