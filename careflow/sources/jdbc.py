"""Reading the visits table from an external SQL database.

The client object model names the visit columns ``date_of_visit`` and
``duration_of_visit``; the canonical schema calls them ``visit_date`` and
``visit_duration``. :func:`read_ranges` reads a table in parallel key
ranges, :func:`conform_client_visits` maps the client names onto the
canonical schema, and :func:`count_client_visits` is the client's threshold
count on the mapped rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.operators.counts import count_visits
from careflow.schemas import CLIENT_VISIT_COLUMNS, VISITS
from careflow.sources.tables import conform


def read_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    partitions: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """A table of a JDBC database read by ``partitions`` parallel range queries.

    Spark splits ``[lower_bound, upper_bound)`` into equal strides of
    ``partition_column``; the first range is open below (and takes NULL
    keys) and the last open above, so the bounds only steer parallelism and
    every row is read whatever they are. Filters and column choices on the
    result are sent to the database with each range query.
    """
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
        numPartitions=partitions, properties=dict(properties or {}),
    )


def conform_client_visits(df: DataFrame) -> DataFrame:
    """Client-model visit rows under the canonical names and types; dates stay text."""
    return conform(df, VISITS, renames=CLIENT_VISIT_COLUMNS)


def read_visits(
    spark: SparkSession, url: str, table: str = "visits", lower_bound: int = 0, upper_bound: int = 1 << 31,
    partitions: int = 8, properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """The database's visits table, read in parallel ranges of ``visit_id`` and conformed."""
    raw = read_ranges(spark, url, table, "visit_id", lower_bound, upper_bound, partitions, properties)
    return conform_client_visits(raw)


def count_client_visits(client_visits: DataFrame, duration: int | None = 60) -> DataFrame:
    """``(duration, visit_count)`` for client-model visit rows lasting at least ``duration``."""
    counted = count_visits(conform_client_visits(client_visits), duration)
    return counted.select(F.lit(duration).cast("int").alias("duration"), "visit_count")
