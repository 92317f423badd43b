"""From raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES TARGET

Each stage takes the session, the previous stage's output and the table directory. Its result is
materialized as Parquet, so losing an executor recomputes at most part of one stage.
The first three stages only filter rows and preserve the input schema. Every stage treats null text
as an empty string, never truncates text, and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from showtally.llm.bpe import round_trip
from showtally.llm.corpus import read_table
from showtally.llm.decontamination import drop_contaminated
from showtally.llm.near_duplicates import drop_near_duplicates
from showtally.llm.quality import drop_low_quality, fit_from_tables
from showtally.session import build_session
from showtally.workspace import materialize_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a text-only classifier trained on the labelled data in ``sf_dir``."""
    return drop_low_quality(docs, fit_from_tables(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster linked by 80% five-word shingle similarity.

    Duplicate rows form one cluster, null ids sort last, and texts without words are always kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps a benchmark item in ``sf_dir``, regardless of their ids."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and a ``lossless`` round-trip flag per row."""
    return round_trip(docs).drop("decoded")


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("target", help="new folder for the tokenized documents")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.target)


if __name__ == "__main__":
    main()
