"""Collapse duplicate rows into counts for processing, then restore them.

Exact duplicates cannot be salted by content, and they compress so well that adaptive query
execution (AQE) does not detect them as skew. They are therefore collapsed first and expanded last.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MIN_CHUNK_SIZE = 500


def collapse_duplicates(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of ``columns``, with their row count in ``copies``."""
    return df.groupBy(*columns).agg(F.count("*").alias("copies"))


def expand_duplicates(counts_df: DataFrame, *columns: str) -> DataFrame:
    """Repeat each row's ``columns`` ``copies`` times, chunking large counts across tasks."""
    num_partitions = int(
        counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    chunk_size = F.greatest(F.ceil(F.sqrt("copies")), F.lit(_MIN_CHUNK_SIZE))
    chunk_end = F.least(F.col("_first") + chunk_size - 1, F.col("copies"))
    return (
        counts_df.select(*columns, "copies")
        .withColumn("_first", F.explode(F.sequence(F.lit(1), "copies", chunk_size)))
        .repartition(num_partitions, *columns, "_first")
        .withColumn("_copy", F.explode(F.sequence("_first", chunk_end)))
        .select(*columns)
    )
