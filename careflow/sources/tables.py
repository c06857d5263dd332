"""Reading tables under their declared schemas and building small ones from rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careflow.schemas import NAMESPACE_TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, which knows every storage that Spark reads, and the path as its object."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    files, hadoop = file_system(spark, path)
    return files.exists(hadoop) and files.getFileStatus(hadoop).isDirectory()


def conform(df: DataFrame, schema: T.StructType, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Expose ``df`` under declared names and types.

    ``renames`` maps stored column names to declared ones. Columns are cast to
    the declared type and put in declared order; other columns are dropped.
    """
    if renames:
        df = df.withColumnsRenamed(dict(renames))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table of the folder ``root``.

    Clinical tables are read with their declared schema, so no footer is
    sampled to infer types and every column has its declared type.
    """
    schema = schema or NAMESPACE_TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def load_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read several tables of one folder, keyed by name."""
    return {name: load(spark, root, name) for name in names}


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType) -> DataFrame:
    """A DataFrame of literal rows under an explicit schema; NULLs and Unicode pass through."""
    return spark.createDataFrame(list(rows), schema)
