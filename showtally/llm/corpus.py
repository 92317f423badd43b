"""Helpers for reading corpus tables, and the conventions shared by all operators.

Operators select only the columns they need, so extra columns may have any name. Null text is
treated as empty, and invalid UTF-8 is replaced with U+FFFD. Ids may be null or duplicated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.operators.salting import broadcast_if_small


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def clean_text(text: Column) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the cleaned ``text``."""
    return documents.select(
        F.col("doc_id").cast("long"), clean_text(F.col("text")).alias("text")
    )


def document_key(documents: DataFrame) -> Column:
    """Return a non-null join key that distinguishes texts with duplicate or null ids."""
    return F.struct(
        documents["doc_id"].cast("long").alias("doc_id"),
        F.xxhash64(clean_text(documents["text"])).alias("text_hash"),
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the document ``key`` and the cleaned ``text``."""
    text = clean_text(F.col("text"))
    return documents.select(document_key(documents).alias("key"), text.alias("text"))


def filter_by_keys(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join against a materialized table of keys.

    A small key table is broadcast to avoid shuffling the texts.
    """
    keys = broadcast_if_small(keys.select("key"))
    return documents.join(keys, document_key(documents) == keys["key"], how)


def in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership by the CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
