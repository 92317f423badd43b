"""Threshold-scaled fingerprints: every shingle hash in the lowest fraction of the hash range.

A sketch of fixed size samples a long document more thinly than a short one, and cannot tell whether
one lies inside the other. A scaled sketch (Broder, 1997; Irber and others, 2022) samples all texts
alike. So the sketch of a union is the union of the sketches, and containment can be estimated
between a paragraph and a book, or a document and a whole corpus.

A short text may have no hash under the threshold. Its sketch then holds its smallest hash, so that
it is not taken for other short texts. That hash plays no part in containment. Everything is done
with built-in functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.llm.corpus import clean_text
from showtally.llm.shingles import bind_once, shingle_hashes
from showtally.operators.salting import join_lookup
from showtally.workspace import materialize_as_parquet


@dataclass(frozen=True)
class ScaledSketch:
    """Sketches that retain one in ``scale`` of all shingles, as ascending signed hashes."""

    shingle_words: int = 5
    scale: int = 8

    def __post_init__(self):
        if self.scale < 1:
            raise ValueError("the scale must be at least 1")

    def sampled(self, hashes: Column) -> Column:
        """The hashes under the threshold. This also thins a sketch made with a smaller scale."""
        largest = (1 << 64) // self.scale - (1 << 63) - 1
        return F.filter(hashes, lambda value: value <= largest)

    def _retained(self, hashes: Column) -> Column:
        def or_smallest(sample: Column) -> Column:
            smallest = F.array_compact(F.array(F.array_min(hashes)))
            return F.when(F.size(sample) > 0, sample).otherwise(smallest)

        return F.sort_array(
            F.array_distinct(bind_once(self.sampled(hashes), or_smallest))
        )

    def of(self, text: Column) -> Column:
        """The sketch of a whole text. It is empty for a null text and one without words."""
        return bind_once(
            shingle_hashes(clean_text(text), self.shingle_words), self._retained
        )

    def merge(self, *sketches: Column) -> Column:
        """The sketch of all shingles of these sketches' texts."""
        return bind_once(F.concat(*sketches), self._retained)

    def containment(self, part: Column, whole: Column) -> Column:
        """The estimated share of one text's shingles in another; null if none was sampled."""
        return bind_once(self.sampled(part), lambda sample: _containment(sample, whole))


def _containment(hashes: Column, others: Column) -> Column:
    return F.try_divide(F.size(F.array_intersect(hashes, others)), F.size(hashes))


def estimate_jaccard(a: Column, b: Column) -> Column:
    """The estimated Jaccard similarity of two sketches' texts. Two without words are alike."""
    share = F.try_divide(F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b)))
    return F.when(a == b, 1.0).otherwise(share)


def sketch_to_hex(sketch: Column) -> Column:
    """The sketch as one string, with 16 hexadecimal digits for each hash."""
    return F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def sketch_documents(
    documents: DataFrame, kind: ScaledSketch = ScaledSketch()
) -> DataFrame:
    """The ``doc_id`` and ``sketch`` of every row, whatever its id. Nothing is shuffled."""
    return documents.select(
        F.col("doc_id").cast("long"), kind.of(F.col("text")).alias("sketch")
    )


def merge_sketches(
    sketches: DataFrame, *by: str, kind: ScaledSketch = ScaledSketch()
) -> DataFrame:
    """The sketch of each group, or of all rows. It has no bound, so each ``hash`` is a row."""
    return sketches.select(
        *by, F.explode(kind.sampled(F.col("sketch"))).alias("hash")
    ).distinct()


def estimate_containment(
    sketches: DataFrame, merged: DataFrame, kind: ScaledSketch = ScaledSketch()
) -> DataFrame:
    """For each ``doc_id``, the estimated ``containment`` of its shingles in a merged sketch.

    It rests on ``n_hashes`` sampled shingles, and is null without any. Rows with the same id, or
    with none, count as one document.
    """
    sample = F.explode_outer(kind.sampled(F.col("sketch"))).alias("hash")
    hashes = materialize_as_parquet(sketches.select("doc_id", sample).distinct())
    known = materialize_as_parquet(
        merged.select("hash", F.lit(True).alias("known")).distinct()
    )
    return (
        join_lookup(hashes, known, "hash", "left")
        .groupBy("doc_id")
        .agg(
            F.count("hash").alias("n_hashes"),
            F.try_divide(F.count("known"), F.count("hash")).alias("containment"),
        )
    )
