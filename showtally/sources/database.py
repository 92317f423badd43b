"""Read operational tables over JDBC using parallel range partitions."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, time
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StructField,
    TimestampType,
)

from showtally.functions.times import DAY
from showtally.settings import Settings
from showtally.sources.schemas import Table
from showtally.sources.stored_times import to_local_time

Bound = int | datetime | None


@dataclass(frozen=True)
class Database:
    """A JDBC connection.

    ``options`` are passed to Spark's JDBC source unchanged (``user``, ``password`` and so on).
    ``connections`` is the number of partitions of a table that are read in parallel.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def load(
        self, spark: SparkSession, relation: str, predicates: list[str] | None = None
    ) -> DataFrame:
        """Load a table or subquery with one partition per predicate, fetching rows in batches."""
        options = {"fetchsize": "10000", "preferTimestampNTZ": "true", **self.options}
        return spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=options
        )

    def read(
        self,
        spark: SparkSession,
        table: Table,
        settings: Settings,
        first: date | None = None,
        last: date | None = None,
    ) -> DataFrame:
        """Read a table, optionally limited to a range of business days, in equal-width partitions.

        The partition column is the table's time column, or its first column if it has none.
        """
        column = table.time_column or next(iter(table.types))
        source_schema = self.load(spark, table.name).schema
        data_type = {f.name.lower(): f.dataType for f in source_schema}.get(column)
        start, end = get_day_bounds(data_type, first, last, settings)
        low, high = start, end
        if start is None or end is None:
            (range_filter,) = build_partition_predicates(column, start, end, [])
            bounds_sql = f"MIN({column}) AS low, MAX({column}) AS high FROM {table.name} WHERE {range_filter}"
            low, high = self.load(spark, f"(SELECT {bounds_sql}) extent").first()
            if low is not None and isinstance(data_type, TimestampType):
                low = low.astimezone(settings.tzinfo)
                high = high.astimezone(settings.tzinfo)
        predicates = build_partition_predicates(
            column, start, end, compute_split_points(low, high, self.connections)
        )
        columns = [
            _widen_numeric_type(source_field, table.types[name]).alias(name)
            for source_field in source_schema
            if (name := source_field.name.lower()) in table.types
        ]
        return to_local_time(
            self.load(spark, table.name, predicates).select(columns), settings.zone
        )


def get_day_bounds(
    data_type: DataType, first: date | None, last: date | None, settings: Settings
) -> tuple[Bound, Bound]:
    """Return half-open bounds covering business days ``first`` to ``last``, as ``data_type``."""

    def start_of_day(day: date) -> Bound:
        midnight = datetime.combine(day, time(), settings.tzinfo)
        if isinstance(data_type, NumericType):
            return int(midnight.timestamp())
        return (
            midnight
            if isinstance(data_type, TimestampType)
            else midnight.replace(tzinfo=None)
        )

    return first and start_of_day(first), (
        start_of_day(last + DAY) if last and last < date.max else None
    )


def compute_split_points(low: Bound, high: Bound, num_partitions: int) -> list[Bound]:
    """Return the values that split a range into equal partitions, fewer if the range is narrow."""
    if low == high:
        return []
    return sorted(
        {low + (high - low) * i // num_partitions for i in range(1, num_partitions)}
    )


def build_partition_predicates(
    column: str, start: Bound, end: Bound, split_points: list[Bound]
) -> list[str]:
    """Build predicates that match each row in a range once, including nulls if it has no bounds.

    Spark's built-in JDBC partitioning rejects timestamps without a time zone, and its bounds never
    filter rows.
    """

    def range_predicate(low: Bound, high: Bound) -> str:
        comparisons = [
            (op, bound) for op, bound in ((">=", low), ("<", high)) if bound is not None
        ]
        return (
            " AND ".join(
                f"{column} {op} {_to_sql_literal(bound)}" for op, bound in comparisons
            )
            or "1 = 1"
        )

    predicates = [
        range_predicate(low, high)
        for low, high in pairwise([start, *split_points, end])
    ]
    if split_points and start is None and end is None:
        predicates[0] += f" OR {column} IS NULL"
    return predicates


def _to_sql_literal(value: Bound) -> str:
    return f"'{value}'" if isinstance(value, datetime) else str(value)


def _widen_numeric_type(source_field: StructField, declared_type: str) -> Column:
    """Cast a numeric column to its declared type if that is lossless; leave others unchanged."""
    column = F.col(source_field.name)
    data_type = source_field.dataType
    if isinstance(data_type, IntegralType) and declared_type == "bigint":
        return column.cast(declared_type)
    if (
        isinstance(data_type, DecimalType)
        and declared_type.startswith("decimal")
        and data_type.scale <= 2
    ):
        return column.cast(declared_type)
    return column
