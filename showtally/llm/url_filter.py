"""URL filtering with allow and block rules on hosts and paths, using hashed lookups.

A rule matches its host and all subdomains when the URL's path starts with the rule's path. Testing
every rule against every URL would require a cross join, so each URL is instead exploded into
candidate host suffixes and path prefixes. These are equi-joined to the rules on the first four
bytes of their SHA-256, and matches are verified against the full digest. No UDFs are used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.llm.corpus import clean_text, read_table
from showtally.llm.shingles import lower_ascii
from showtally.operators.copies import collapse_duplicates, expand_duplicates
from showtally.operators.frames import literal_frame
from showtally.operators.salting import join_lookup

RULE_SCHEMA = "verdict string, host string, path string"
CRAWL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

_VERDICTS = ("allow", "block")
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_HASH_PREFIX_BYTES = 4


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each input row.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased, and
    the path from there to the next ``?`` or ``#``. Nothing else is normalized. Both are empty if
    the URL is null or has no ``://``. Null ids and duplicate rows are preserved.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns. The longest matching rule wins, with
    ties going to the longer host and then to ``block``. If no rule matches, the verdict is
    ``default``. A null path matches all paths. Rules without a host or a valid verdict are ignored.
    """
    if default not in _VERDICTS:
        raise ValueError(f"the default must be one of {', '.join(_VERDICTS)}")
    rules = rules.select(
        "verdict",
        lower_ascii(clean_text(F.col("host"))).alias("suffix"),
        clean_text(F.col("path")).alias("prefix"),
    ).filter(F.col("verdict").isin(*_VERDICTS) & (F.col("suffix") != ""))
    rule_lookup = (
        _with_hashes(rules)
        .groupBy("short_hash", F.col("digest").alias("rule_digest"))
        .agg(F.bool_or(F.col("verdict") == "block").alias("blocks"))
    )
    host, path = (
        F.regexp_extract(clean_text(F.col("url")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = collapse_duplicates(
        urls.withColumn("host", lower_ascii(F.col("host"))), *urls.columns
    )
    rule = F.concat("suffix", "prefix")
    precedence = F.struct(
        F.length(rule), F.length("suffix"), "blocks", rule.alias("rule")
    )
    verdicts = (
        join_lookup(
            _with_hashes(_expand_url_expressions(urls, rules)),
            rule_lookup,
            "short_hash",
            "left",
        )
        .groupBy(urls.columns)
        .agg(
            F.max(F.when(F.col("digest") == F.col("rule_digest"), precedence)).alias(
                "best"
            )
        )
    )
    is_blocked = F.col("best.blocks")
    verdict = F.when(is_blocked, "block").when(~is_blocked, "allow").otherwise(default)
    verdicts = verdicts.withColumns({"rule": F.col("best.rule"), "verdict": verdict})
    return expand_duplicates(verdicts, "page_id", "host", "path", "rule", "verdict")


def _expand_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into host ``suffix`` and path ``prefix`` pairs of the sizes used by rules.

    The longest rule therefore bounds both the sizes collected to the driver and the rows generated
    per URL, regardless of URL length. A URL with no candidate pair keeps one row, with nulls.
    """
    sizes = (
        rules.select(F.size(F.split("suffix", r"\.")), F.length("prefix"))
        .distinct()
        .collect()
    )
    sizes = F.lit([list(size) for size in sorted(sizes)]).cast("array<array<int>>")
    label_count = F.size(F.split("host", r"\."))
    path_length = F.length("path")
    candidate_sizes = F.filter(
        sizes, lambda size: (size[0] <= F.col("labels")) & (size[1] <= F.col("end"))
    )
    return (
        urls.withColumns({"labels": label_count, "end": path_length})
        .withColumn("size", F.explode_outer(candidate_sizes))
        .withColumn("suffix", F.expr("substring_index(host, '.', -size[0])"))
        .withColumn("prefix", F.left("path", F.col("size")[1]))
    )


def _with_hashes(expressions: DataFrame) -> DataFrame:
    # "?" is a safe separator because it cannot occur in a URL's host or path.
    digest = F.unhex(F.sha2(F.concat("suffix", F.lit("?"), "prefix"), 256))
    short_hash = F.substring("digest", 1, _HASH_PREFIX_BYTES)
    return expressions.withColumn("digest", digest).withColumn("short_hash", short_hash)


def query_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the crawl rules to every page's URL and return the verdicts."""
    rules = literal_frame(spark, CRAWL_RULES, RULE_SCHEMA)
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)
