"""Pivot daily gift value into a wide table with one column per currency in the data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions.money import MONEY_TYPE
from showtally.operators.frames import empty_frame, filter_not_null
from showtally.operators.series import group_by_day
from showtally.sinks.parquet import VersionedTable
from showtally.sources.inputs import Sources
from showtally.workspace import materialize, make_unique_path

_PLAIN_PREFIX = "amount_"
_HEX_PREFIX = "amount_hex_"


def _encode_column_name(currency: Column) -> Column:
    # Column names are case-insensitive, so hex-encode values like "VCY" and "vfc " to avoid collisions.
    return F.when(
        currency.rlike(r"\A[a-z0-9]+\z"), F.concat(F.lit(_PLAIN_PREFIX), currency)
    ).otherwise(F.concat(F.lit(_HEX_PREFIX), F.hex(currency)))


def _decode_column_name(column_name: Column) -> Column:
    suffix = F.substring_index(column_name, "_", -1)
    is_hex = column_name.startswith(_HEX_PREFIX)
    return F.when(is_hex, F.unhex(suffix).cast("string")).otherwise(suffix)


def pivot_gift_value(gifts: DataFrame) -> DataFrame:
    """Return one row per day with columns like ``amount_vcy``, null if there was no priced gift.

    Spark infers the currencies and fails if there are more than ``spark.sql.pivotMaxValues``.
    """
    daily_totals = materialize(
        group_by_day(filter_not_null(gifts, "money_type"), "send_time", "money_type")
        .agg(F.sum("t_price").cast(MONEY_TYPE).alias("amount"))
        .withColumn("column_name", _encode_column_name(F.col("money_type")))
    )
    return daily_totals.groupBy("day").pivot("column_name").agg(F.max("amount"))


def unpivot_gift_value(wide_df: DataFrame) -> DataFrame:
    """Unpivot the wide table to one row per day and currency, decoding the currency names."""
    if wide_df.columns == ["day"]:
        return empty_frame(
            wide_df.sparkSession, f"day date, money_type string, amount {MONEY_TYPE}"
        )
    long_df = wide_df.unpivot("day", None, "column_name", "amount")
    return long_df.select(
        "day", _decode_column_name(F.col("column_name")).alias("money_type"), "amount"
    )


def query_gift_value_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily gift value pivoted by currency and read it back in long format."""
    table = VersionedTable(spark, make_unique_path(spark, "gift-value"))
    table.publish(pivot_gift_value(Sources.parquet(spark, data_dir).gifts))
    return unpivot_gift_value(table.read())
