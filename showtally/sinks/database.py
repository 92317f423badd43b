"""JDBC sink for report tables in a relational database."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from showtally.operators.frames import conform_to_schema
from showtally.sources.database import Database
from showtally.sources.schemas import require_columns


@dataclass(frozen=True)
class DatabaseTable:
    """An existing table with a unique ``key``, in a database that supports standard ``MERGE``.

    Spark's JDBC writer cannot upsert and commits each task separately. Rows are therefore written
    to a staging table and merged in a single atomic statement.
    """

    spark: SparkSession
    database: Database
    name: str
    schema: str
    key: str = "id"

    def upsert(self, df: DataFrame) -> None:
        """Insert new rows and update existing rows by key."""
        self._merge(df, update=True)

    def insert_new(self, df: DataFrame) -> None:
        """Insert only the rows whose key is not already in the table."""
        self._merge(df, update=False)

    def read(self) -> DataFrame:
        """Read the table with the declared schema."""
        return conform_to_schema(self.database.load(self.spark, self.name), self.schema)

    def as_stored(self) -> Self:
        """Validate that the database table has the declared columns and return ``self``."""
        actual_columns = [
            name.lower() for name in self.database.load(self.spark, self.name).columns
        ]
        require_columns(self.name, self.schema.lower(), actual_columns)
        return self

    def _merge(self, df: DataFrame, update: bool) -> None:
        df = conform_to_schema(df, self.schema)
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        columns = ", ".join(df.columns)
        values = ", ".join(f"s.{name}" for name in df.columns)
        assignments = ", ".join(
            f"{name} = s.{name}" for name in df.columns if name != self.key
        )
        merge_sql = (
            f"MERGE INTO {self.name} t USING {staging_table} s ON t.{self.key} = s.{self.key}"
            + (f" WHEN MATCHED THEN UPDATE SET {assignments}" if update else "")
            + f" WHEN NOT MATCHED THEN INSERT ({columns}) VALUES ({values})"
        )
        with self._statements() as execute:
            execute(
                f"CREATE TABLE {staging_table} AS SELECT {columns} FROM {self.name} WITH NO DATA"
            )
            try:
                df.write.jdbc(
                    self.database.url,
                    staging_table,
                    "append",
                    dict(self.database.options),
                )
                execute(merge_sql)
            finally:
                execute(f"DROP TABLE {staging_table}")

    @contextmanager
    def _statements(self) -> Iterator[Callable[[str], object]]:
        # Reading the schema fails fast if the table is missing, and loads the JDBC driver classes.
        self.read()
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.database.options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.database.url, properties)
        with closing(connection), closing(connection.createStatement()) as statement:
            yield statement.execute
