"""DataFrame helpers for schema conformance, empty and literal DataFrames, and unions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def parse_column_types(schema: str) -> dict[str, str]:
    """Map column names to types for a flat DDL schema of the form ``name type, name type``."""
    return dict(column.split(" ") for column in schema.split(", "))


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to the schema's types."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in parse_column_types(schema).items()
        )
    )


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty and can prune from joins and unions."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{name}`"
        for name, dtype in parse_column_types(schema).items()
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def literal_frame(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame from literals. Unlike ``createDataFrame``, it runs no Python task."""
    if not rows:
        return empty_frame(spark, schema)
    structs = (F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows)
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed to the scan."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
