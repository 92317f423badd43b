"""Score documents with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Training pre-aggregates n-gram counts per text chunk, so a frequent n-gram is shuffled only once per
chunk. Each filter shard is then built from the counts in its key range.

A token's probability starts from an add-one smoothed unigram estimate and is refined for each
longer context with a Dirichlet prior (MacKay and Peto, 1995):
``(c(context, word) + prior * p) / (c(context) + prior)``, where ``p`` is the probability given the
shorter context. All counts are read from the filter. An n-gram's count is capped at the counts of
its subsequences, which corrects most of the filter's errors.

The filter is broadcast, so scoring needs no shuffle. A filter too large to broadcast stays sharded,
and each chunk's distinct n-grams are shuffled to the shards; the scores are identical. With many
shards, a chunk has only a few keys per shard, so tasks process these rows in batches.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.llm.corpus import in_fold, read_table, select_texts
from showtally.llm.count_filter import (
    SHARD_SCHEMA,
    CountFilter,
    FilterShape,
    build_shard,
    key_dtype,
)
from showtally.llm.ngrams import (
    PADDING_HASH,
    sum_by_key,
    ngram_keys,
    previous,
    hash_to_bucket,
)
from showtally.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    SharedFolder,
    iter_column_batches,
    to_byte_buffers,
    to_binary_array,
    iter_groups,
    iter_rows,
    map_batches,
    iter_text_chunks,
)
from showtally.llm.text_blocks import read_block, write_blocks
from showtally.operators.frames import union_by_name
from showtally.workspace import materialize_as_parquet, make_unique_path

# (fold, number of folds) of the documents excluded from training and used for evaluation.
HELD_OUT_FOLD = (2, 7)

_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_MERGE_BATCH_KEYS = 2_000_000
_BLOCKS_PER_TASK = 32

# Maps n and ascending keys to their quantized count levels and, for unigrams, their exact counts.
_Probe = Callable[[int, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ModelMetadata:
    """Parameters and training statistics needed for scoring, in addition to the filter."""

    order: int
    prior: float
    shape: FilterShape
    n_shards: int
    train_tokens: int
    vocabulary: int


class LanguageModel(NamedTuple):
    """The materialized filter shards and the model metadata."""

    shards: DataFrame
    facts: ModelMetadata


def fit_language_model(
    documents: DataFrame,
    order: int = 2,
    prior: float = 500.0,
    shape: FilterShape = FilterShape(),
    shard_text_bytes: int = 8 << 20,
) -> LanguageModel:
    """Fit a model by counting all n-grams of up to ``order`` tokens, without pruning.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. A null or
    empty text yields only the end token. Duplicate rows are counted each time they occur.
    """
    if order < 1 or prior <= 0:
        raise ValueError("the order must be at least 1, and the prior above 0")
    texts = select_texts(documents).select("text")
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = 1 + text_bytes * max(order - 1, 1) // shard_text_bytes

    def count_ngrams(batches: Batches) -> Iterator[dict]:
        for chunk in iter_text_chunks(batches):
            for n, keys in enumerate(ngram_keys(chunk["text"], order)[0], 1):
                keys, counts = np.unique(keys[keys != PADDING_HASH], return_counts=True)
                yield _split_by_shard(n_shards, n, keys, counts=counts.astype(np.int32))

    def build_shards(batches: Batches) -> Iterator[dict]:
        for shard_id, shard_batches in iter_groups(batches, "shard"):
            totals = {
                n: _merge_partial_counts(n, group)
                for n, group in iter_groups(shard_batches, "n")
            }
            unigrams = totals.pop(1, _merge_partial_counts(1, []))
            higher_order = tuple(
                map(np.concatenate, zip(_merge_partial_counts(2, []), *totals.values()))
            )
            yield from iter_column_batches(
                [build_shard(shard_id, unigrams, higher_order, shape)], 1
            )

    partial_counts = map_batches(
        texts, count_ngrams, "shard int, n int, keys binary, counts binary"
    )
    n_partitions = min(
        n_shards, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partial_counts = partial_counts.repartitionById(
        n_partitions, F.col("shard") % n_partitions
    )
    partial_counts = partial_counts.sortWithinPartitions("shard", "n")
    shards = materialize_as_parquet(
        map_batches(partial_counts, build_shards, SHARD_SCHEMA)
    )
    n_tokens, vocab_size = shards.agg(F.sum("n_tokens"), F.sum("n_words")).first()
    return LanguageModel(
        shards,
        ModelMetadata(order, prior, shape, n_shards, n_tokens or 0, vocab_size or 0),
    )


def _split_by_shard(
    n_shards: int, n: int, keys: np.ndarray, **values: np.ndarray
) -> dict:
    """Pack ascending keys and their values into one row per shard."""
    shards, starts = np.unique(hash_to_bucket(keys, n_shards), return_index=True)
    bounds = np.append(starts, len(keys))
    arrays = {"keys": keys.astype(key_dtype(n)), **values}
    packed = {
        name: to_binary_array(array, array.itemsize * bounds)
        for name, array in arrays.items()
    }
    return {"shard": shards, "n": np.full(len(shards), n), **packed}


def _values(batch: pa.RecordBatch, col_name: str, dtype: type | np.dtype) -> np.ndarray:
    """Return the arrays packed in a binary column as one flat array."""
    return to_byte_buffers(batch[col_name])[0].view(dtype)


def _merge_partial_counts(n: int, batches: Batches) -> tuple[np.ndarray, np.ndarray]:
    """Sum partial counts incrementally, so memory use scales with the number of distinct keys."""
    keys = [np.zeros(0, key_dtype(n))]
    counts = [np.zeros(0, np.int64)]
    n_pending = 0
    for batch in batches:
        keys.append(_values(batch, "keys", key_dtype(n)))
        counts.append(_values(batch, "counts", np.int32))
        if (n_pending := n_pending + len(keys[-1])) > _MERGE_BATCH_KEYS:
            merged = sum_by_key(np.concatenate(keys), np.concatenate(counts))
            keys = [merged[0]]
            counts = [merged[1]]
            n_pending = 0
    return sum_by_key(np.concatenate(keys), np.concatenate(counts))


def score_documents(
    documents: DataFrame, model: LanguageModel, broadcast_bytes: int = 256 << 20
) -> DataFrame:
    """Return the log10 probability of the full text of each input row, regardless of its id.

    ``score`` comes from the model, and ``base_score`` from an add-one smoothed unigram baseline
    with exact counts. ``n_known`` is how many of the ``n_tokens`` were seen in training. A model
    trained on no documents gives scores of 0.
    """
    texts = select_texts(documents)
    shards = model.shards
    metadata = model.facts
    filter_bytes = F.sum(F.length("cells") + 16 * F.col("n_words"))
    if (shards.agg(filter_bytes).first()[0] or 0) > broadcast_bytes:
        return _score_with_shuffle(texts, model)
    count_filter = CountFilter(
        shards.orderBy("shard").toLocalIterator(), metadata.n_shards
    )
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(count_filter)

    def score_batches(batches: Batches) -> Iterator[dict]:
        # Each worker also holds the filter in memory, so use smaller chunks.
        for chunk in iter_text_chunks(batches, CHUNK_BYTES // 4):
            yield _score_chunk(
                chunk,
                metadata,
                lambda n, keys: _probe(broadcast_filter.value, metadata, n, keys),
            )

    return map_batches(texts, score_batches, _SCORE_SCHEMA)


def _probe(
    count_filter: CountFilter, metadata: ModelMetadata, n: int, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    max_level = (
        int(np.searchsorted(metadata.shape.floors, metadata.train_tokens, "right")) - 1
    )
    levels = count_filter.levels(keys, max_level).astype(metadata.shape.level_type)
    return levels, count_filter.word_counts(keys if n == 1 else keys[:0])


def _score_chunk(chunk: pa.RecordBatch, metadata: ModelMetadata, probe: _Probe) -> dict:
    keys, bounds = ngram_keys(chunk["text"], metadata.order)
    denominator = metadata.train_tokens + metadata.vocabulary + 1
    unique_keys, inverse = np.unique(keys[0], return_inverse=True)
    levels, exact_counts = (values[inverse] for values in probe(1, unique_keys))
    probs = (metadata.shape.estimate(levels) + 1) / denominator
    for n, ngrams in enumerate(keys[1:], 2):
        # A document's first word has the end token as context, which is also last in every chunk.
        context_levels = previous(levels, bounds, levels[-1] if n == 2 else 0)
        unique_keys, inverse = np.unique(ngrams, return_inverse=True)
        levels = np.minimum(
            probe(n, unique_keys)[0][inverse], np.minimum(levels, context_levels)
        )
        smoothed_counts = metadata.shape.estimate(levels) + metadata.prior * probs
        probs = smoothed_counts / (
            metadata.shape.estimate(context_levels) + metadata.prior
        )
    metrics = {
        "n_known": (exact_counts > 0).astype(np.int64),
        "base_score": np.log10((exact_counts + 1) / denominator),
        "score": np.log10(np.minimum(probs, 1)),
    }
    metrics = {
        name: np.add.reduceat(values, bounds[:-1]) for name, values in metrics.items()
    }
    return {"doc_id": chunk["doc_id"], "n_tokens": np.diff(bounds), **metrics}


def _score_with_shuffle(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Shuffle each chunk's keys to the shards, then the counts to a task that scores the chunk."""
    spark, metadata = texts.sparkSession, model.facts
    folder = SharedFolder.make(spark, make_unique_path(spark, "blocks"))
    blocks = write_blocks(texts, folder)
    n_partitions = max(
        spark.sparkContext.defaultParallelism, blocks.count() // _BLOCKS_PER_TASK
    )

    def copartition(messages: DataFrame, targets: DataFrame, key: str) -> DataFrame:
        """Partition both inputs by key, sorting each target row (``n`` = 0) before its messages."""
        combined = union_by_name(targets.withColumn("n", F.lit(0)), messages)
        return combined.repartition(n_partitions, key).sortWithinPartitions(
            key, "n", "shard"
        )

    def build_requests(batches: Batches) -> Iterator[dict]:
        for block_ref in iter_rows(batches):
            chunk = read_block(folder, block_ref)
            for n, keys in enumerate(ngram_keys(chunk["text"], metadata.order)[0], 1):
                shard_requests = _split_by_shard(
                    metadata.n_shards, n, np.unique_counts(keys).values
                )
                yield shard_requests | {
                    "block": np.full(len(shard_requests["n"]), block_ref["block"])
                }

    def serve_requests(batches: Batches) -> Iterator[dict]:
        for _, shard_batches in iter_groups(batches, "shard"):
            count_filter = CountFilter([], 1)
            for n, group in iter_groups(shard_batches, "n"):
                if n == 0:
                    count_filter = CountFilter(
                        [row | {"shard": 0} for row in iter_rows(group)], 1
                    )
                else:
                    yield from (
                        _lookup_counts(batch, count_filter, metadata, n)
                        for batch in group
                    )

    def score_blocks(batches: Batches) -> Iterator[dict]:
        for _, block_batches in iter_groups(batches, "block"):
            batches_by_n = {
                n: list(group) for n, group in iter_groups(block_batches, "n")
            }
            (block_ref,) = iter_rows(batches_by_n[0])
            yield _score_chunk(
                read_block(folder, block_ref),
                metadata,
                _make_replay_probe(batches_by_n, metadata.shape),
            )

    routing_schema = "block long, shard int, n int"
    requests = map_batches(
        blocks.repartition(n_partitions, "block"),
        build_requests,
        f"{routing_schema}, keys binary",
    )
    requests = copartition(requests, model.shards, "shard")
    responses = map_batches(
        requests, serve_requests, f"{routing_schema}, levels binary, exact binary"
    )
    return map_batches(
        copartition(responses, blocks, "block"), score_blocks, _SCORE_SCHEMA
    )


def _lookup_counts(
    requests: pa.RecordBatch, count_filter: CountFilter, metadata: ModelMetadata, n: int
) -> dict:
    """Look up all keys in the batch with a single probe, and return one response per request row."""
    data, byte_offsets = to_byte_buffers(requests["keys"])
    keys = data.view(key_dtype(n))
    levels, exact_counts = _probe(count_filter, metadata, n, keys)
    bounds = byte_offsets // keys.itemsize
    return {
        **{name: requests[name] for name in ("block", "shard", "n")},
        "levels": to_binary_array(levels, levels.itemsize * bounds),
        "exact": to_binary_array(
            exact_counts, exact_counts.itemsize * np.minimum(bounds, len(exact_counts))
        ),
    }


def _make_replay_probe(responses: dict[int, Batches], shape: FilterShape) -> _Probe:
    """Build a probe that replays a chunk's responses. Their shard order matches its key order."""

    def probe(n: int, _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        batch = pa.concat_batches(responses[n])
        return _values(batch, "levels", shape.level_type), _values(
            batch, "exact", np.int64
        )

    return probe


def query_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a bigram model trained on all but the held-out fold."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(*HELD_OUT_FOLD)
    model = fit_language_model(documents.filter(~is_held_out))
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.facts.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
