"""Add group-level aggregates to each row, using a salted join to handle skewed groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_SALTS = 1024


def with_group_aggregates(
    df: DataFrame, key: str, salt_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add aggregates computed per ``key`` to each row with a non-null key.

    A window function would send a whole group to one task. Instead, groups are partially aggregated
    map-side, and each result is replicated to the salts present in its group, which are hashes of
    ``salt_cols``. Later filters on the aggregates are pushed below the join. ``df`` is read twice.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(*salt_cols), F.lit(_NUM_SALTS)))
    aggregated = salted.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items()),
        F.collect_set("_salt").alias("_salt"),
    )
    return salted.join(
        aggregated.withColumn("_salt", F.explode("_salt")), [key, "_salt"]
    ).drop("_salt")
