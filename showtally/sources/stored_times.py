"""Filter and convert times stored as local timestamps, zoned timestamps or epoch seconds."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, TimestampType

from showtally.functions.times import (
    EPOCH,
    MICROSECOND,
    day_key,
    day_start,
    timestamp_lit,
    interval_lit,
)
from showtally.sources.schemas import EXTRACT_DAY_COLUMN


def filter_date_range(
    df: DataFrame, time_column: str, first: date | None, last: date | None, zone: str
) -> DataFrame:
    """Filter rows to an inclusive range of business days. A ``None`` bound leaves that side open.

    The bounds are converted instead of the column, so predicate pushdown works for any column
    type. Extracted tables also get partition pruning.
    """
    data_type = df.schema[time_column].dataType
    is_partitioned = EXTRACT_DAY_COLUMN in df.columns
    in_range = F.lit(True)
    if first:
        in_range &= F.col(time_column) >= _start_of_day(F.lit(first), data_type, zone)
    if last:
        in_range &= F.col(time_column) < _start_of_day(
            F.date_add(F.lit(last), 1), data_type, zone
        )
    if first and is_partitioned:
        in_range &= F.col(EXTRACT_DAY_COLUMN) >= first
    if last and is_partitioned:
        in_range &= F.col(EXTRACT_DAY_COLUMN) <= last
    return df.filter(in_range)


def _start_of_day(day: Column, data_type: DataType, zone: str) -> Column:
    if isinstance(data_type, NumericType):
        return day_key(day, zone)
    if isinstance(data_type, TimestampType):
        return F.timestamp_seconds(day_key(day, zone))
    return day_start(day)


def to_local_time(df: DataFrame, zone: str) -> DataFrame:
    """Convert every zoned timestamp column to local time in ``zone``."""
    for field in df.schema:
        if isinstance(field.dataType, TimestampType):
            utc_time = timestamp_lit(EPOCH) + F.unix_micros(
                F.col(field.name)
            ) * interval_lit(MICROSECOND)
            df = df.withColumn(
                field.name, F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_time)
            )
    return df
