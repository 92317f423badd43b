"""Counts of input rows that the report silently drops, double-counts or fails to join."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.operators.frames import union_by_name
from showtally.settings import VCY, VFC
from showtally.sources.access_log import parse_lines
from showtally.sources.inputs import Sources
from showtally.sources.schemas import DEVICES, GIFTS, PAYMENTS


def _aggregate_checks(counts_df: DataFrame, **checks: Column) -> DataFrame:
    """Sum ``count`` and each check's failing rows in a single pass, returning one row per check."""
    totals = counts_df.agg(
        F.sum("count").alias("total_rows"),
        *(F.sum(bad_count).alias(name) for name, bad_count in checks.items()),
    )
    results = totals.unpivot("total_rows", list(checks), "check_name", "bad_rows")
    return results.select("check_name", "total_rows", "bad_rows")


def _with_unit_count(df: DataFrame) -> DataFrame:
    return df.withColumn("count", F.lit(1))


def _count_when(condition: Column) -> Column:
    return F.when(condition, F.col("count"))


def _count_nulls(*columns: str) -> Column:
    return _count_when(F.expr(" OR ".join(f"{name} IS NULL" for name in columns)))


def _join_reference_keys(
    df: DataFrame, join_key: str, reference_keys: DataFrame
) -> DataFrame:
    """Count rows per ``join_key`` and left join the reference; ``known`` is null if unmatched."""
    key_counts = df.groupBy(join_key).count()
    return key_counts.join(
        reference_keys.toDF("known").distinct(),
        F.col(join_key) == F.col("known"),
        "left",
    )


def source_quality_audit(sources: Sources) -> DataFrame:
    """Run 14 data quality checks and return the total and failing row counts for each."""
    gifts = sources.gifts
    accounts = sources.accounts
    devices = sources.devices
    duplicate_count = F.col("count") - 1
    is_missing_identity = F.col("ts").isNotNull() & (
        F.coalesce("identity", F.lit("")) == ""
    )
    is_other_currency = ~F.coalesce(F.col("money_type").isin(VCY, VFC), F.lit(False))
    device_counts = devices.groupBy("did").agg(
        F.count("*").alias("count"), F.count("app_id").alias("with_app")
    )
    return union_by_name(
        _aggregate_checks(
            _with_unit_count(parse_lines(sources.log_lines)),
            log_unreadable=_count_nulls("ts"),
            log_no_identity=_count_when(is_missing_identity),
        ),
        _aggregate_checks(
            _with_unit_count(sources.shows),
            show_null_key=_count_nulls("rid", "start_time"),
            show_unclosed=_count_nulls("close_time"),
            show_reversed=_count_when(F.col("close_time") < F.col("start_time")),
        ),
        _aggregate_checks(
            _with_unit_count(sources.games),
            game_incomplete=_count_nulls("room_id", "game_start", "game_end"),
        ),
        _aggregate_checks(
            gifts.groupBy(*GIFTS.types).count(),
            gift_other_currency=_count_when(is_other_currency),
            gift_repeated=duplicate_count,
        ),
        _aggregate_checks(
            _join_reference_keys(gifts, "uuid", accounts.select("uuid")),
            gift_unknown_sender=_count_nulls("known"),
        ),
        _aggregate_checks(
            sources.payments.groupBy(*PAYMENTS.types).count(),
            payment_incomplete=_count_nulls(*PAYMENTS.types),
            payment_repeated=duplicate_count,
        ),
        _aggregate_checks(
            _join_reference_keys(
                accounts, "active_device", sources.read(DEVICES).select("did")
            ),
            account_unknown_device=_count_nulls("known"),
        ),
        _aggregate_checks(
            device_counts,
            device_repeated_id=F.when(F.col("did").isNotNull(), duplicate_count),
            device_no_app_id=F.col("count") - F.col("with_app"),
        ),
    ).fillna(0)


def query_source_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of malformed, incomplete, duplicate and unmatched rows for each source."""
    return source_quality_audit(Sources.parquet(spark, data_dir))
