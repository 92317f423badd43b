"""Compression-based document quality classifier.

One Zstandard dictionary is trained on good texts and one on bad. A document is compressed with
each, and its compression gain is the bytes saved by the good dictionary divided by its size. Platt
scaling (Platt, 1999) converts the gain to the probability of being good. Calibration uses
out-of-fold gains, because a dictionary overfits its own training texts.

On a long text, the compressor's own history soon outweighs the dictionary. The full text is
therefore compressed in short, independent windows, so the gain does not depend on text length.

The model is fitted on a bounded sample. Scoring reads only the text and requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.llm.corpus import clean_text, in_fold, read_table, select_texts
from showtally.llm.tasks import ship_package, get_worker_state
from showtally.operators.frames import union_by_name
from showtally.workspace import materialize_as_parquet

DEFAULT_THRESHOLD = 0.7
# (fold, number of folds) of the labels excluded from training and reserved for evaluation.
HELD_OUT_FOLD = (2, 4)

_COMPRESSION_LEVEL = 3
_CALIBRATION_FOLDS = 4
_WINDOW_BYTES = 1024
# Weight in bytes, capped at the text's size, of the prior that smooths gains toward the median.
# This keeps a byte or two of noise from deciding the score of a very short text.
_PRIOR_BYTES = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Dictionary size and training sample limits.

    For each class, the ``sample_rows`` labels with the lowest hashes are sampled. Their texts are
    then included, without truncation, up to a budget of ``sample_bytes``.
    """

    sample_rows: int = 4000
    sample_bytes: int = 8 << 20
    dictionary_bytes: int = 512 << 10


class QualityModel(NamedTuple):
    """Per-class dictionaries, median compression gain (``typical``) and logistic coefficients."""

    bad: bytes
    good: bytes
    typical: float
    slope: float
    intercept: float

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that the full text is good. Null text is scored as empty."""
        ship_package(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = broadcast_model.value
            scorer = get_worker_state(_CompressionScorer, model.bad, model.good)
            for batch in batches:
                measurements = [scorer.measure(text.as_buffer()) for text in batch]
                gains = _compression_gains(measurements, model.typical)
                yield pa.array(_sigmoid(model.slope * gains + model.intercept))

        return probability(clean_text(text))


class _CompressionScorer:
    """Compares a text's compressed size under the good and bad dictionaries."""

    def __init__(self, bad_dictionary: bytes, good_dictionary: bytes):
        self._bad, self._good = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dictionary),
                write_dict_id=False,
            )
            for dictionary in (bad_dictionary, good_dictionary)
        )

    def measure(self, text: bytes) -> tuple[int, int]:
        """Return the bytes saved by the good dictionary across all windows, and the text size."""
        size, bytes_saved = len(text), 0
        num_windows = size // _WINDOW_BYTES + 1
        for i in range(num_windows):
            window = memoryview(text)[
                size * i // num_windows : size * (i + 1) // num_windows
            ]
            bytes_saved += len(self._bad.compress(window)) - len(
                self._good.compress(window)
            )
        return bytes_saved, size


def _compression_gains(
    measurements: Sequence[tuple[int, int]], prior_gain: float
) -> np.ndarray:
    bytes_saved, sizes = np.reshape(measurements, (-1, 2)).T
    prior_bytes = np.minimum(sizes, _PRIOR_BYTES)
    return (bytes_saved + prior_gain * prior_bytes) / np.maximum(sizes + prior_bytes, 1)


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit a model on the documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    Other label values, null ids and labels without a document are ignored. Texts are deduplicated
    within each class. If either class has no examples, there is no basis for rejecting a text, so
    all texts score 1.
    """
    labels = labels.filter(F.isnotnull("doc_id") & F.col("quality").isin(0, 1))
    labels = labels.select(
        F.col("doc_id").cast("long"), F.col("quality").cast("int")
    ).distinct()
    sample = _sample_training_rows(documents, labels, config)
    if {row.quality for row in sample} != {0, 1}:
        return QualityModel(b"", b"", 0.0, 0.0, np.inf)
    measurements, y_true = [], []
    for fold in range(_CALIBRATION_FOLDS):
        train_rows = [
            row for row in sample if row.text_hash % _CALIBRATION_FOLDS != fold
        ]
        validation_rows = [
            row for row in sample if row.text_hash % _CALIBRATION_FOLDS == fold
        ]
        scorer = _CompressionScorer(*_train_dictionaries(train_rows, config))
        measurements += [scorer.measure(row.text) for row in validation_rows]
        y_true += [row.quality for row in validation_rows]
    # Sampling is stratified by class, so reweight to match the full label distribution.
    class_counts = dict(labels.groupBy("quality").count().collect())
    weights = (np.array([class_counts[0], class_counts[1]]) / np.bincount(y_true))[
        y_true
    ]
    median_gain = np.quantile(
        _compression_gains(measurements, 0), 0.5, method="inverted_cdf", weights=weights
    )
    coefs = _fit_logistic_regression(
        _compression_gains(measurements, median_gain), np.array(y_true), weights
    )
    return QualityModel(
        *_train_dictionaries(sample, config), float(median_gain), *coefs
    )


def _sample_training_rows(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> list:
    """Collect a sample of ``quality``, ``text_hash`` and ``text`` rows in deterministic order."""
    class_dfs = (labels.filter(F.col("quality") == label) for label in (0, 1))
    sampled_dfs = (
        df.orderBy(F.xxhash64("doc_id")).limit(config.sample_rows) for df in class_dfs
    )
    examples = materialize_as_parquet(
        select_texts(documents)
        .join(F.broadcast(union_by_name(*sampled_dfs)), "doc_id")
        .select(
            "quality",
            F.xxhash64("text").alias("text_hash"),
            F.col("text").cast("binary"),
        )
        .distinct()
    )
    sizes = examples.select("text_hash", "quality", F.length("text"))
    remaining_bytes = [config.sample_bytes] * 2
    selected_keys = []
    for text_hash, label, size in sizes.sort("text_hash", "quality").take(
        2 * config.sample_rows
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_keys.append(f"({text_hash}L, {label})")
    if not selected_keys:
        return []
    return sorted(
        examples.filter(
            f"(text_hash, quality) IN ({', '.join(selected_keys)})"
        ).collect()
    )


def _train_dictionaries(sample: Sequence, config: TrainingConfig) -> Iterator[bytes]:
    for label in (0, 1):
        examples = [bytes(row.text) for row in sample if row.quality == label]
        try:
            size = config.dictionary_bytes
            yield zstandard.train_dictionary(
                size, examples, k=256, d=8, level=_COMPRESSION_LEVEL
            ).as_bytes()
        except zstandard.ZstdError:
            # Too little text to train on, so use all of it as a raw-content dictionary.
            yield b"".join(examples)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_logistic_regression(
    gains: np.ndarray, y_true: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept by Newton's method. Label smoothing keeps them finite."""
    num_good = y_true.sum()
    num_bad = (1 - y_true).sum()
    targets = np.where(y_true == 1, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2))
    features = np.column_stack([gains, np.ones(len(gains))])

    def log_loss(coefs: np.ndarray) -> float:
        log_odds = features @ coefs
        return weights @ (np.logaddexp(0, log_odds) - targets * log_odds)

    coefs = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(features @ coefs)
        hessian = (features.T * weights * probs * (1 - probs)) @ features
        step = np.linalg.pinv(hessian) @ (features.T * weights) @ (targets - probs)
        coefs = min((coefs + step / 2**halvings for halvings in range(8)), key=log_loss)
    return float(coefs[0]), float(coefs[1])


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` for every input row, regardless of its id.

    ``predicted`` is 1 if the score is at or above the threshold, and 0 otherwise.
    """
    score = model.score(documents.sparkSession, F.col("text"))
    scored = documents.select(F.col("doc_id").cast("long"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score at or above the threshold, unchanged."""
    return documents.filter(
        model.score(documents.sparkSession, documents["text"]) >= threshold
    )


def fit_from_tables(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a model on the documents and labels in ``data_dir``, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*HELD_OUT_FOLD))
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def query_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    model = fit_from_tables(spark, data_dir)
    scored = score_quality(read_table(spark, data_dir, "documents"), model)
    return scored.select(
        "doc_id", in_fold(*HELD_OUT_FOLD).alias("held_out"), "score", "predicted"
    )
