"""Near-duplicate similarity criteria and the candidate filters they imply for bottom-k sketches."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.llm.shingles import shingle_hashes
from showtally.operators.salting import with_node_values


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their shingle sets is at least ``percent``.

    A sketch holds the ``sketch_size`` smallest hashes of a set. The smallest hashes of a union are
    a random sample of it, so for a match each is shared with at least the threshold probability.
    Each sketch filter is tuned to a false negative rate of about ``miss_rate`` for pairs exactly at
    the threshold, and far less for more similar pairs. A posting list is short if it has at most
    ``short_list`` documents; this setting shifts work between the two candidate generation
    strategies and does not change the result.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_rate: float = 1e-7
    short_list: int = 8

    def __post_init__(self):
        if not 70 <= self.percent <= 100:
            raise ValueError("percent must be from 70 to 100")
        if self._least_shared(adjacent=True) < 1:
            raise ValueError("sketches of this size cannot keep to this miss rate")

    def _least_shared(self, adjacent: bool) -> int:
        """Return the minimum shared hashes, or adjacent shared pairs, in a match's union sketch."""
        threshold = self.percent / 100
        p_last_shared, p_last_unshared = np.zeros((2, self.sketch_size + 1))
        p_last_unshared[0] = 1
        for _ in range(self.sketch_size):
            p_if_shared = np.roll(p_last_shared, 1) + np.roll(
                p_last_unshared, 0 if adjacent else 1
            )
            p_last_shared, p_last_unshared = threshold * p_if_shared, (
                1 - threshold
            ) * (p_last_shared + p_last_unshared)
        return int(
            np.searchsorted(
                np.cumsum(p_last_shared + p_last_unshared), self.miss_rate, "right"
            )
        )

    def shingles(self, text: Column) -> Column:
        """Return a text's distinct shingle hashes in ascending order."""
        return F.sort_array(F.array_distinct(shingle_hashes(text, self.shingle_words)))

    def reaches(self, intersection_size: Column, union_size: Column) -> Column:
        """Check whether the intersection and union sizes meet the Jaccard threshold."""
        return 100 * intersection_size.cast("long") >= self.percent * union_size.cast(
            "long"
        )

    def least_lists(self, size: Column) -> Column:
        """Return the minimum number of posting lists a set of this size shares with any match.

        If the union fits in a sketch, each unshared hash breaks at most one adjacent pair.
        """
        lower_bound = F.ceil((2 * self.percent - 100) * size.cast("long") / 100) - 1
        return F.greatest(
            F.lit(1), F.least(lower_bound, F.lit(self._least_shared(adjacent=True)))
        )

    def plausible(self, pairs: DataFrame, sketches: DataFrame) -> DataFrame:
        """Keep the materialized pairs that may meet the threshold, based on their union sketch."""
        a, b = F.col("value_a"), F.col("value_b")
        union_sketch = F.slice(F.sort_array(F.array_union(a, b)), 1, self.sketch_size)
        num_shared = F.size(F.array_intersect(F.array_intersect(a, b), union_sketch))
        min_shared = self._least_shared(adjacent=False)
        is_candidate = (num_shared >= min_shared) | self.reaches(
            num_shared, F.size(union_sketch)
        )
        return (
            with_node_values(pairs, sketches).filter(is_candidate).select(pairs.columns)
        )

    def confirmed(self, pairs: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Keep the materialized pairs whose exact Jaccard similarity meets the threshold."""
        a, b = F.col("value_a"), F.col("value_b")
        num_shared = F.size(F.array_intersect(a, b))
        is_match = self.reaches(num_shared, F.size(a) + F.size(b) - num_shared)
        return (
            with_node_values(pairs, shingle_sets).filter(is_match).select(pairs.columns)
        )
