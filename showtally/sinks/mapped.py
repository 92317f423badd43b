"""Column mapping for target tables with different column names, order or types."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from showtally.operators.frames import parse_column_types, conform_to_schema
from showtally.sinks.database import DatabaseTable
from showtally.sinks.parquet import DayPartitionedTable


@dataclass(frozen=True)
class MappedTable:
    """An adapter that maps the columns of ``schema`` to those of ``table`` by position.

    The first column is the key. Reads and writes fail fast if the stored table is missing a column.
    Any extra columns in the stored table keep their values.
    """

    table: DayPartitionedTable | DatabaseTable
    schema: str

    def read(self) -> DataFrame:
        """Read the table and map its columns to ``schema``."""
        stored = (
            self.table.as_stored().read().select(*parse_column_types(self.table.schema))
        )
        return conform_to_schema(
            stored.toDF(*parse_column_types(self.schema)), self.schema
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert new rows and update existing rows by key."""
        table = self.table.as_stored()
        target_columns = list(parse_column_types(self.table.schema))
        df = conform_to_schema(df, self.schema).toDF(*target_columns)
        if extra_columns := [
            name
            for name in parse_column_types(table.schema)
            if name not in target_columns
        ]:
            df = df.join(
                table.read().select(target_columns[0], *extra_columns),
                target_columns[0],
                "left",
            )
        table.upsert(df)
