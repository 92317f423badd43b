"""Detect benchmark contamination in training documents, tolerating a few word substitutions.

A document overlaps a benchmark item if they share a window of consecutive words that differs in at
most a few positions. A spaced seed hashes the words at the 1 positions of a mask and ignores those
at the 0 positions. The masks guarantee that every overlap shares a seed, wherever the substitutions
fall. Both sides are joined on the seed, and each hit is verified against its surrounding words.

Nearly all of a corpus has no match. A fixed-size Bloom filter over the benchmark seeds discards
those positions during the scan, so only likely hits reach the join, regardless of benchmark size.
Only built-in Spark functions are used.

Items often share a phrase, such as an instruction. Its seeds are hot keys: comparing each hit with
all their items would approach a cross join. Instead, the windows around such a hit are hashed once
per combination of ignored words and looked up, at a cost independent of the number of items.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.llm.corpus import (
    clean_text,
    filter_by_keys,
    select_keyed_texts,
    read_table,
)
from showtally.llm.groups import with_group_aggregates
from showtally.llm.shingles import word_hashes
from showtally.operators.salting import join_lookup
from showtally.workspace import materialize_as_parquet

_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"
# The Bloom filter has at most 2 ** 21 64-bit cells: a 3% false positive rate at 15 million seeds.
_CELL_BITS = 21
_MATCH_COLUMNS = ("key", "item_id", "first_word", "end_word", "substitutions")


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria and the spaced seed masks used to detect overlaps.

    Words are lowercased runs of letters and digits. An item shorter than the window must match
    exactly and in full. Items with fewer than ``shortest_item`` words are too generic to indicate
    contamination and never match. A seed is a hot key if it occurs more than ``crowded_above``
    times in the benchmark; this setting affects performance only, not the result.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110010111")
    shortest_item: int = 8
    crowded_above: int = 512

    def __post_init__(self):
        if not self.shortest_mask <= self.shortest_item <= self.window <= 32:
            raise ValueError(
                "sizes must rise from the shortest mask to item to window, up to 32"
            )
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(self._avoids(mask, substituted) for mask in self.masks):
                raise ValueError(
                    f"the masks miss a window with substitutions at {substituted}"
                )

    def _avoids(self, mask: str, substituted: tuple[int, ...]) -> bool:
        return any(
            all(shift + offset not in substituted for offset in _mask_offsets(mask))
            for shift in range(self.window - len(mask) + 1)
        )

    @property
    def shortest_mask(self) -> int:
        """The minimum number of words spanned by a seed."""
        return min(map(len, self.masks))

    @property
    def reach(self) -> int:
        """The maximum number of words by which a window can start before a seed it contains."""
        return self.window - self.shortest_mask

    @property
    def window_masks(self) -> list[tuple[int, int]]:
        """All overlap patterns, each as a width and a bitmask of the positions that must match."""
        exact_masks = [
            (width, 2**width - 1) for width in range(self.shortest_item, self.window)
        ]
        return exact_masks + [
            (self.window, 2**self.window - 1 - sum(2**pos for pos in substituted))
            for count in range(self.substitutions + 1)
            for substituted in combinations(range(self.window), count)
        ]


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark ``item_id``.

    ``first_word`` and ``end_word`` (zero-based, end exclusive) span all matching windows in the
    document, and ``substitutions`` is the minimum over those windows. Duplicate rows count once,
    and items with identical words are deduplicated to the smallest id. Null and empty texts never
    match, and a null id is reported as null. Texts are never truncated.
    """
    matches = _find_matching_windows(documents, benchmark, config, every_item=True)
    return (
        matches.groupBy("key", "item_id")
        .agg(*_match_span_aggregates())
        .select("key.doc_id", "*")
        .drop("key")
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return a ``contaminated`` flag and a summary of ``find_overlaps`` for each input row.

    ``first_item`` is the smallest id among the overlapping items.
    """
    matches = _find_matching_windows(documents, benchmark, config)
    matches = matches.groupBy("key").agg(
        F.min("item_id").alias("first_item"), *_match_span_aggregates()
    )
    return (
        select_keyed_texts(documents)
        .join(matches, "key", "left")
        .select(
            "key.doc_id",
            F.isnotnull("first_word").alias("contaminated"),
            "first_item",
            "first_word",
            "end_word",
            "substitutions",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows that overlap a benchmark item. Rows that share an id are checked independently."""
    contaminated_keys = (
        _find_matching_windows(documents, benchmark, config).select("key").distinct()
    )
    return filter_by_keys(documents, materialize_as_parquet(contaminated_keys), "anti")


def _find_matching_windows(
    documents: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig,
    every_item: bool = False,
) -> DataFrame:
    """Find all matching windows. Without ``every_item``, tied items may reduce to the lowest id."""
    index = _build_seed_index(benchmark, config)
    tokenized = select_keyed_texts(documents).select(
        "key", _words(F.col("text")).alias("words")
    )
    hits = _apply_bloom_filter(_explode_seeds(tokenized, config), index)
    hits = hits.select("key", "at", "seed", _seed_context(config).alias("context"))
    is_hot = F.col("count") > config.crowded_above
    hot_seeds = index.groupBy("seed").count().filter(is_hot)
    if hot_seeds.isEmpty():
        return _verify_hits(hits.join(index, "seed"), config)
    hits = materialize_as_parquet(hits)
    index = with_group_aggregates(
        index, "seed", ["item_id", "item_context"], count=F.count("*")
    )
    index = materialize_as_parquet(index)
    verified = _verify_hits(hits.join(index.filter(~is_hot), "seed"), config)
    item_windows = _item_windows(index.filter(is_hot), config, every_item)
    return verified.union(
        _lookup_masked_windows(
            join_lookup(hits, hot_seeds, "seed"), item_windows, config
        )
    )


def _apply_bloom_filter(df: DataFrame, index: DataFrame) -> DataFrame:
    """Keep the rows whose ``seed`` passes a Bloom filter built from the seeds in ``index``."""
    cell, bits = _bloom_position(F.col("seed"))
    bloom_filter = index.groupBy(cell.alias("cell")).agg(F.bit_or(bits).alias("bits"))
    might_contain = (cell == F.col("cell")) & (bits.bitwiseAND(F.col("bits")) == bits)
    return df.join(F.broadcast(bloom_filter), might_contain).drop("cell", "bits")


def _match_span_aggregates() -> list[Column]:
    agg_funcs = {"first_word": F.min, "end_word": F.max, "substitutions": F.min}
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def _words(text: Column) -> Column:
    return word_hashes(F.lower(text), _SEPARATOR_PATTERN)


def _build_seed_index(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Index the items' distinct seeds and contexts, materialized so Spark has size statistics."""
    items = (
        benchmark.select("item_id", _words(clean_text(F.col("text"))).alias("words"))
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
        .filter(F.size("words") >= config.shortest_item)
    )
    seeds = _explode_seeds(items, config).select(
        "seed", "item_id", F.size("words"), _seed_context(config)
    )
    return materialize_as_parquet(
        seeds.toDF("seed", "item_id", "item_words", "item_context").distinct()
    )


def _explode_seeds(df: DataFrame, config: OverlapConfig) -> DataFrame:
    """Explode to one row per position ``at`` in ``words`` and per mask that fits there."""
    pos, num_words = F.col("at"), F.size("words")
    last_pos = num_words - config.shortest_mask
    seeds = [
        F.when(
            pos + len(mask) <= num_words,
            F.xxhash64(
                F.lit(mask_id),
                *(F.get("words", pos + offset) for offset in _mask_offsets(mask)),
            ),
        )
        for mask_id, mask in enumerate(config.masks)
    ]
    return (
        df.withColumn(
            "at", F.explode(F.when(last_pos >= 0, F.sequence(F.lit(0), last_pos)))
        )
        .withColumn("seed", F.explode(F.array(*seeds)))
        .filter(F.isnotnull("seed"))
    )


def _bloom_position(seed: Column) -> tuple[Column, Column]:
    """Return a seed's Bloom filter cell and the bitmask of its three bits in that cell."""
    positions = (
        F.shiftright(seed, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos) for pos in positions
    )
    return F.shiftrightunsigned(seed, 64 - _CELL_BITS), reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )


def _seed_context(config: OverlapConfig) -> Column:
    """Return the words covered by all windows around a seed, null-padded outside the text."""
    offsets = range(-config.reach, config.window)
    return F.array(*(F.get("words", F.col("at") + offset) for offset in offsets))


def _explode_window_offsets(config: OverlapConfig) -> Column:
    """Explode to one row per possible window start offset within a context."""
    return F.explode(F.lit(list(range(config.reach + 1))))


def _verify_hits(hits: DataFrame, config: OverlapConfig) -> DataFrame:
    """Compare document and item contexts, and return one row per matching window around a hit."""
    word_matches = [
        F.get("context", pos) == F.get("item_context", pos)
        for pos in range(config.reach + config.window)
    ]

    def to_bitmask(conditions: list[Column]) -> Column:
        bits = (
            F.when(condition, 1 << pos).otherwise(0)
            for pos, condition in enumerate(conditions)
        )
        return sum(bits, F.lit(0).cast("long"))

    def count_window_bits(col_name: str) -> Column:
        return F.expr(
            f"bit_count(shiftright({col_name}, shift) & (shiftleft(1L, width) - 1))"
        )

    first_word = F.col("at") - config.reach + F.col("shift")
    max_substitutions = F.when(
        F.col("width") == config.window, config.substitutions
    ).otherwise(0)
    comparison_cols = {
        "same": to_bitmask(word_matches),
        "different": to_bitmask([~is_match for is_match in word_matches]),
        "width": F.least("item_words", F.lit(config.window)),
    }
    return (
        hits.withColumns(comparison_cols)
        .withColumn("shift", _explode_window_offsets(config))
        .withColumn("substitutions", count_window_bits("different"))
        .filter(F.col("substitutions") <= max_substitutions)
        .filter(count_window_bits("same") + F.col("substitutions") == F.col("width"))
        .withColumns(
            {"first_word": first_word, "end_word": first_word + F.col("width")}
        )
        .select(*_MATCH_COLUMNS)
    )


def _masked_windows(
    df: DataFrame, config: OverlapConfig, *keep_cols: Column | str
) -> DataFrame:
    """Hash each window in ``context`` under each mask to 128 bits: ``seed`` and ``check``."""
    window = F.slice("context", F.col("shift") + 1, config.window).alias("window")
    windows = df.withColumn("shift", _explode_window_offsets(config)).select(
        *keep_cols, window
    )
    masks_sql = ", ".join(f"({width}, {mask}L)" for width, mask in config.window_masks)
    masked_words = [
        F.when(F.getbit("mask", F.lit(pos)) == 1, F.get("window", pos))
        for pos in range(config.window)
    ]
    # An explicit partition count stops Spark from coalescing these few rows before they explode.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        windows.filter(F.isnotnull(F.get("window", 0)))
        .distinct()
        .repartition(num_partitions)
        .select("*", F.inline(F.expr(f"array({masks_sql})")).alias("width", "mask"))
        .filter(F.isnotnull(F.get("window", F.col("width") - 1)))
        .withColumn("seed", F.xxhash64("width", "mask", *masked_words))
        .withColumn("check", F.xxhash64(*masked_words, "width", "mask"))
        .drop("window")
    )


def _item_windows(
    index: DataFrame, config: OverlapConfig, every_item: bool
) -> DataFrame:
    """Return the masked windows around indexed seeds, with all item ids or only the smallest."""
    width = F.least("item_words", F.lit(config.window)).alias("item_width")
    index = index.withColumnRenamed("item_context", "context")
    windows = _masked_windows(index, config, "item_id", width).filter(
        "width = item_width"
    )
    windows = windows.select("seed", F.col("check").alias("item_check"), "item_id")
    first_items = windows.groupBy("seed", "item_check").agg(
        F.min("item_id").alias("item_id")
    )
    return materialize_as_parquet(windows.distinct() if every_item else first_items)


def _lookup_masked_windows(
    hits: DataFrame, item_windows: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return one row per masked window around a hit that also occurs in a benchmark item.

    Masked-out words count as ``substitutions``, so the minimum per window is the true count.
    """
    first_word = (F.col("at") - config.reach + F.col("shift")).alias("first_word")
    windows = _apply_bloom_filter(
        _masked_windows(hits, config, "key", first_word), item_windows
    )
    return (
        join_lookup(windows, item_windows, "seed")
        .filter(F.col("check") == F.col("item_check"))
        .withColumn("end_word", F.col("first_word") + F.col("width"))
        .withColumn("substitutions", F.col("width") - F.bit_count("mask"))
        .select(*_MATCH_COLUMNS)
    )


def query_contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document overlaps the benchmark."""
    documents = read_table(spark, data_dir, "documents")
    return flag_contaminated(documents, read_table(spark, data_dir, "benchmark"))
