"""Daily metrics defined in a config file, so that adding one requires no code changes.

The file is TOML, with one ``[[metric]]`` table per ``MetricDefinition``; see
``example_metrics.toml``. Metrics with the same source and time column share one aggregation.
"""

import re
import tomllib
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType

from showtally.functions.money import MONEY_TYPE
from showtally.jobs.warehouse import create_temp_warehouse
from showtally.operators.series import align_series, group_by_day
from showtally.sinks.parquet import PartitionedTable
from showtally.sources.inputs import Sources
from showtally.sources.schemas import DATED_TABLES
from showtally.workspace import materialize

EXAMPLE_FILE = Path(__file__).with_name("example_metrics.toml")

_REQUESTS_SOURCE = "requests"
_TABLES = {table.name: table for table in DATED_TABLES}
# Maps each source to the time column that determines which days appear in the report.
_SOURCE_TIME_COLUMNS = {name: table.time_column for name, table in _TABLES.items()} | {
    _REQUESTS_SOURCE: "ts"
}
_AGGREGATIONS = {"rows": F.count, "distinct": F.count_distinct, "sum": F.sum}


class InvalidDefinitionError(ValueError):
    """Raised when a metric definition is invalid."""


@dataclass(frozen=True)
class MetricDefinition:
    """A daily aggregate over the rows of ``source`` that match the SQL predicate ``where``.

    ``measure`` is a row count (``rows``), or the ``distinct`` count or ``sum`` of ``column``.
    """

    name: str
    source: str
    time: str
    measure: str
    column: str | None = None
    where: str = "true"

    def aggregate(self) -> Column:
        """Build the aggregate expression for this metric."""
        value = F.when(F.expr(self.where), F.col(self.column) if self.column else 1)
        return _AGGREGATIONS[self.measure](value).cast(MONEY_TYPE)


def read_definitions(path: str | Path) -> list[MetricDefinition]:
    """Load metric definitions from a TOML config file."""
    try:
        entries = tomllib.loads(Path(path).read_text(encoding="utf-8")).get(
            "metric", []
        )
        return [MetricDefinition(**fields) for fields in entries]
    except (TypeError, tomllib.TOMLDecodeError) as error:
        raise InvalidDefinitionError(f"{path}: {error}") from error


def defined_metrics(
    sources: Sources, definitions: Sequence[MetricDefinition]
) -> DataFrame:
    """Compute each metric for every day with a show, game, gift, payment or request (default 0)."""
    names = [definition.name for definition in definitions]
    if not names or len(set(names)) < len(names):
        raise InvalidDefinitionError(
            "at least one metric must be defined, and no name twice"
        )
    for definition in definitions:
        if error_message := _get_validation_error(sources, definition):
            raise InvalidDefinitionError(f"{definition.name}: {error_message}")
    aggregates = {
        key: [F.count("*").alias("activity")] for key in _SOURCE_TIME_COLUMNS.items()
    }
    for definition in definitions:
        value = definition.aggregate().alias(f"value_{definition.name}")
        aggregates.setdefault((definition.source, definition.time), []).append(value)
    series = (
        group_by_day(_rows(sources, source), time_col).agg(*exprs)
        for (source, time_col), exprs in aggregates.items()
    )
    values = (F.coalesce(f"value_{name}", F.lit(0)).cast(MONEY_TYPE) for name in names)
    metric_entries = F.explode(F.map_from_arrays(F.lit(names), F.array(*values)))
    active_days = align_series(*series).filter(F.col("activity") > 0)
    return active_days.select("day", metric_entries.alias("metric", "metric_value"))


def store_defined_metrics(
    sources: Sources, definitions: Sequence[MetricDefinition], table: PartitionedTable
) -> None:
    """Upsert the values by day and metric. Nothing is written unless all definitions are valid."""
    updates = materialize(defined_metrics(sources, definitions))
    existing = table.read(only=[definition.name for definition in definitions])
    unchanged = existing.join(updates, ["day", "metric"], "left_anti")
    table.replace_partitions(updates.unionByName(unchanged))


def _rows(sources: Sources, source: str) -> DataFrame:
    return (
        sources.requests
        if source == _REQUESTS_SOURCE
        else sources.read(_TABLES[source])
    )


def _get_validation_error(sources: Sources, definition: MetricDefinition) -> str | None:
    if not re.fullmatch("[a-z][a-z0-9_]*", str(definition.name)):
        return "a name consists of lower-case letters, digits and underscores"
    if definition.source not in _SOURCE_TIME_COLUMNS:
        return f"the source must be one of {', '.join(_SOURCE_TIME_COLUMNS)}"
    if definition.measure not in _AGGREGATIONS:
        return f"the measure must be one of {', '.join(_AGGREGATIONS)}"
    if (definition.measure == "rows") == bool(definition.column):
        return "a column goes with the measures distinct and sum, and only with those"
    df = _rows(sources, definition.source)
    column_types = {field.name: field.dataType for field in df.schema}
    if not isinstance(column_types.get(definition.time), DateType | TimestampNTZType):
        return f"{definition.source} has no time column {definition.time}"
    if definition.column and definition.column not in column_types:
        return f"{definition.source} has no column {definition.column}"
    if definition.measure == "sum" and not isinstance(
        column_types[definition.column], NumericType
    ):
        return f"{definition.column} is not a number"
    try:
        df.filter(definition.where)
    except AnalysisException as error:
        return f"the condition is wrong: {error.getMessage()}"
    return None


def query_defined_metrics_report(
    spark: SparkSession, data_dir: str, definitions_path: str | Path = EXAMPLE_FILE
) -> DataFrame:
    """Store the daily values of the metrics in a config file and return the resulting table."""
    table = create_temp_warehouse(spark).defined_metrics
    store_defined_metrics(
        Sources.parquet(spark, data_dir), read_definitions(definitions_path), table
    )
    return table.read()
