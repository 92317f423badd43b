"""Segment payers with k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.analytics.revenue.payers import RFM_COLUMNS, payer_rfm_metrics
from showtally.operators.frames import literal_frame
from showtally.sinks.parquet import VersionedTable
from showtally.sources.inputs import Sources
from showtally.workspace import materialize, make_unique_path

# One row per segment. Each of the three RFM metrics is scaled as (ln(1 + metric) - mean) * scale.
MODEL_SCHEMA = (
    "segment int, centre array<double>, mean array<double>, scale array<double>"
)
_SEED = 7
# Smaller standard deviations are floating-point noise on a constant feature.
_MIN_STDDEV = 1e-12


def _scale_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (F.log1p(name) - mean) * scale
        for name, mean, scale in zip(RFM_COLUMNS, means, scales)
    ]


def _nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    distances = F.array(
        *(
            sum((x - c) ** 2 for x, c in zip(features, centroid))
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _fit_centroids(points: DataFrame, k: int) -> list[list[float]]:
    first_rows = points.take(k + 1)
    if len(first_rows) <= k:
        return [row.features.tolist() for row in first_rows]
    model = KMeans(k=k, seed=_SEED, weightCol="count", maxIter=100, tol=1e-3).fit(
        points
    )
    return [centroid.tolist() for centroid in model.clusterCenters()]


def fit_segments(payers: DataFrame, num_segments: int = 5) -> DataFrame:
    """Fit the scaling and k-means centroids, numbering segments by ascending mean amount."""
    spark = payers.sparkSession
    log_features = [F.log1p(name) for name in RFM_COLUMNS]
    count, means, stddevs = payers.agg(
        F.count("*"),
        F.array(*map(F.avg, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    ).first()
    if not count:
        return literal_frame(spark, [], MODEL_SCHEMA)
    scales = [1 / stddev if stddev > _MIN_STDDEV else 0.0 for stddev in stddevs]
    features = _scale_features(means, scales)
    rfm_counts = payers.groupBy(*RFM_COLUMNS).count()
    points = materialize(
        rfm_counts.withColumn("features", array_to_vector(F.array(*features)))
    )
    centroids = _fit_centroids(points, num_segments)
    mean_amounts = payers.groupBy(
        _nearest_centroid(features, centroids).alias("cluster")
    ).agg(F.avg("amount").alias("amount"))
    clusters = sorted(mean_amounts.collect(), key=lambda row: (row.amount, row.cluster))
    rows = [
        (segment, centroids[row.cluster], means, scales)
        for segment, row in enumerate(clusters)
    ]
    return literal_frame(spark, rows, MODEL_SCHEMA)


def assign_segments(payers: DataFrame, model: DataFrame) -> DataFrame:
    """Assign each payer the ``segment`` of the nearest centroid."""
    segments = sorted(model.collect())
    if not segments:
        return payers.withColumn("segment", F.lit(None).cast("int"))
    features = _scale_features(segments[0].mean, segments[0].scale)
    return payers.withColumn(
        "segment", _nearest_centroid(features, [row.centre for row in segments])
    )


def query_spender_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payer's segment, from 0 (lowest spend) to 4 (highest spend)."""
    payers = materialize(payer_rfm_metrics(Sources.parquet(spark, data_dir).payments))
    model_table = VersionedTable(spark, make_unique_path(spark, "segment-model"))
    model_table.publish(fit_segments(payers))
    return assign_segments(payers, model_table.read(MODEL_SCHEMA))
