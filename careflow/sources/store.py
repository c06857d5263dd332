"""A namespace of stored Parquet tables, listed in the session catalog.

A :class:`TableStore` is one catalog database whose tables live under one
folder. It creates typed empty tables, appends by column name, stores
snapshots (copies that later source changes never reach), attaches existing
Parquet folders without copying them, and registers views that re-read their
sources on every use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careflow.session import unique_name


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class TableStore:
    """One database of Parquet tables rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or unique_name("clinical")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def create_table(self, name: str, schema: T.StructType, if_absent: bool = True) -> None:
        """Create an empty typed table; with ``if_absent`` an existing one is kept."""
        clause = "IF NOT EXISTS " if if_absent else ""
        self.spark.sql(f"CREATE TABLE {clause}{self.qualified(name)} ({_ddl(schema)}) USING parquet")

    def attach(self, name: str, path: str, schema: T.StructType | None = None) -> None:
        """List an existing Parquet folder or file as a table without copying it."""
        columns = f"({_ddl(schema)}) " if schema is not None else ""
        self.spark.sql(f"CREATE TABLE {self.qualified(name)} {columns}USING parquet LOCATION '{path}'")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def append(self, df: DataFrame, name: str) -> None:
        """Append rows, matching columns by name and casting to the stored types."""
        target = self.table(name).schema
        aligned = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
        aligned.write.insertInto(self.qualified(name))

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Store the rows of ``df`` as a new table and return that stored copy."""
        df.write.format("parquet").saveAsTable(self.qualified(name))
        return self.table(name)

    def register_view(self, name: str, sql: str) -> str:
        """A session view named ``name`` whose SQL resolves table names in this store.

        The view keeps its text and is re-resolved on every read, so changes
        to the stored tables show up at the next read.
        """
        view = f"{self.database}_{name}"
        previous = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{view}` AS {sql}")
        finally:
            self.spark.catalog.setCurrentDatabase(previous)
        return view

    def table_names(self) -> list[str]:
        """Stored tables of the namespace; views are not listed."""
        return sorted(
            t.name for t in self.spark.catalog.listTables(self.database)
            if not t.isTemporary and (t.tableType or "").upper() != "VIEW"
        )

    def row_counts(self, names: list[str] | None = None) -> DataFrame:
        """``(table_name, table_rows)``: one exact count per stored table."""
        from careflow.operators.stats import table_row_counts

        names = self.table_names() if names is None else names
        return table_row_counts(self.spark, {n: self.table(n) for n in names})
