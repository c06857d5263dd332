"""Table-size statistics: exact row counts, their mean, and a metadata estimate."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW_COUNT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("table_rows", T.LongType(), False),
])


def table_row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, table_rows)`` with one exact count per table.

    Each count is a global aggregate over its own scan; no column is read, so
    a Parquet scan only walks row-group metadata. The per-table results are
    combined lazily with ``unionByName``.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("table_rows")).select(
            F.lit(name).alias("table_name"), F.col("table_rows")
        )
        for name, df in tables.items()
    ]
    if not parts:
        return spark.createDataFrame([], ROW_COUNT_SCHEMA)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def avg_table_rows(counts: DataFrame) -> DataFrame:
    """``avg_row_count``: mean of ``table_rows``, rounded half up to 4 places.

    No tables gives NULL. ``round`` on a decimal rounds half up, so the mean
    is taken exactly as a decimal before it is turned into a double.
    """
    mean = F.sum(F.col("table_rows").cast("decimal(38,0)")) / F.count(F.lit(1))
    return counts.agg(F.round(mean, 4).cast("double").alias("avg_row_count"))


AVG_TABLE_ROWS_SQL = """
SELECT CAST(ROUND(AVG(CAST(n AS DECIMAL(38,4))), 4) AS DOUBLE) AS avg_row_count FROM (
  SELECT COUNT(*) AS n FROM departments UNION ALL SELECT COUNT(*) FROM rooms
  UNION ALL SELECT COUNT(*) FROM patients UNION ALL SELECT COUNT(*) FROM nurses
  UNION ALL SELECT COUNT(*) FROM diagnoses UNION ALL SELECT COUNT(*) FROM medications
  UNION ALL SELECT COUNT(*) FROM visits
)
"""


def footer_row_counts(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """``(table_name, table_rows)`` from Parquet footer metadata, not from a scan.

    The counts are planned on Spark's second-generation Parquet source with
    aggregate push-down, so each task reads only the row counts stored in
    its files' footers and no column data (the plan shows ``PushedAggregation:
    [COUNT(*)]``). Both settings apply only while these counts run; the one
    small row per table is then returned as a DataFrame.
    """
    overrides = {
        "spark.sql.sources.useV1SourceList": ",".join(
            name for name in spark.conf.get("spark.sql.sources.useV1SourceList").split(",")
            if name.strip().lower() != "parquet"
        ),
        "spark.sql.parquet.aggregatePushdown": "true",
    }
    previous = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        rows = [
            (name, spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n")).first()["n"])
            for name, path in paths.items()
        ]
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    return spark.createDataFrame(rows, ROW_COUNT_SCHEMA)


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS table_rows FROM {name}"
    for name in [
        "departments", "rooms", "patients", "nurses", "diagnoses", "medications", "visits",
        "patient_visits", "patient_medications", "dosage_updates", "dosage_requests",
    ]
)
