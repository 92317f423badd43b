"""Store intermediate results in the cluster's shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_OPTION = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    Only a local session may leave it unconfigured, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SHARED_FOLDER_OPTION, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_OPTION} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="showtally-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage with a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as Parquet and read them back.

    A checkpoint retains its plan's size estimate, which multiplies with every join in a loop.
    A Parquet table reports its actual size, so Spark can choose better strategies for later joins.
    """
    path = make_unique_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
