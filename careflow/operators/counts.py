"""Counting visits that last at least a number of minutes.

The single-threshold count is a filtered global count: the bound reaches the
Parquet scan as a pushed filter and each task counts its own rows before one
tiny final merge. Many thresholds, or a threshold per row, are answered from
a histogram of durations (one row per distinct duration, built with a
map-side combine) and a suffix sum over it, so the visits table is scanned
once whatever the number of thresholds.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Thresholds of the legacy console query, plus a NULL one.
DEFAULT_THRESHOLDS: tuple[int | None, ...] = (30, 45, 60, 75, 90, 120, 121, None)


def count_visits(visits: DataFrame, duration: int | None = 60, column: str = "visit_duration") -> DataFrame:
    """``visit_count``: rows whose ``column`` is not NULL and at least ``duration``.

    A NULL threshold compares unknown for every row and so counts 0, as does
    an empty table.
    """
    bound = F.lit(duration).cast("int")
    return visits.where(F.col(column) >= bound).agg(F.count(F.lit(1)).alias("visit_count"))


def count_visits_sql(duration: int | None = 60) -> str:
    """SQL twin of :func:`count_visits`."""
    value = "NULL" if duration is None else str(int(duration))
    return f"SELECT COUNT(*) AS visit_count FROM visits WHERE visit_duration >= CAST({value} AS INTEGER)"


COUNT_VISITS_SQL = count_visits_sql(60)


def duration_histogram(visits: DataFrame, column: str = "visit_duration") -> DataFrame:
    """``(duration, n, at_least)``: rows per distinct non-NULL duration and the
    number of rows lasting at least that long.

    Distinct durations are few (minutes of a day and some outliers), so the
    suffix sum runs over a small table; the single-partition window is bounded
    by the number of distinct durations, not by the number of visits.
    """
    hist = (
        visits.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("duration"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    suffix = Window.orderBy(F.col("duration").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hist.withColumn("at_least", F.sum("n").over(suffix))


def thresholds_frame(spark: SparkSession, thresholds: Iterable[int | None] = DEFAULT_THRESHOLDS) -> DataFrame:
    """A one-column table ``duration int`` of thresholds."""
    schema = T.StructType([T.StructField("duration", T.IntegerType(), True)])
    return spark.createDataFrame([(t,) for t in thresholds], schema)


def count_visits_many(visits: DataFrame, thresholds: DataFrame, column: str = "visit_duration") -> DataFrame:
    """``(duration, visit_count)`` for each distinct threshold.

    Thresholds are merged into the duration histogram as empty entries, and a
    suffix sum over the merged keys (a range frame, so equal keys share one
    total) gives every threshold the number of visits at or above it. Both
    inputs are reduced to distinct values first, so the window sees a small
    table. A NULL threshold, or one above every duration, gets 0.
    """
    hist = (
        visits.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("duration"))
        .agg(F.count(F.lit(1)).alias("n"), F.lit(False).alias("is_threshold"))
    )
    wanted = (
        thresholds.select(F.col("duration").cast("int").alias("duration")).distinct()
        .select("duration", F.lit(0).cast("long").alias("n"), F.lit(True).alias("is_threshold"))
    )
    suffix = Window.orderBy(F.col("duration").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    merged = hist.unionByName(wanted).withColumn("at_least", F.sum("n").over(suffix))
    return merged.where("is_threshold").select(
        "duration",
        F.when(F.col("duration").isNull(), F.lit(0)).otherwise(F.col("at_least")).cast("long").alias("visit_count"),
    )


COUNT_VISITS_MANY_SQL = """
WITH t(duration) AS (VALUES (30), (45), (60), (75), (90), (120), (121), (NULL))
SELECT t.duration, (SELECT COUNT(*) FROM visits v WHERE v.visit_duration >= t.duration) AS visit_count
FROM (SELECT DISTINCT CAST(duration AS INTEGER) AS duration FROM t) t
"""


def count_visits_many_estimate(
    visits: DataFrame, thresholds: DataFrame, column: str = "visit_duration", relative_error: float = 0.001
) -> DataFrame:
    """Approximate ``(duration, visit_count)`` from a quantile sketch.

    One pass builds a mergeable quantile summary of the non-NULL durations
    (``percentile_approx`` at 1,001 evenly spaced ranks, rank error at most
    ``relative_error``) together with the exact count N. For a threshold t,
    the estimate is N times the share of sketch ranks whose value is below
    t, subtracted from N. The error is within about 0.001·N + 0.001·N, well
    inside 0.01·N; counts never rise with t, stay in [0, N], and a NULL
    threshold gives 0.
    """
    ranks = [i / 1000.0 for i in range(1001)]
    summary = visits.where(F.col(column).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(column), ranks, int(1.0 / relative_error)).alias("q"),
    )
    # Sketch points and thresholds in one small table: each threshold counts
    # the points strictly below it with a range frame ending one minute
    # earlier, and takes N from the point rows.
    points = summary.select(F.col("n"), F.explode("q").alias("v")).select(
        "n", F.col("v").cast("int").alias("v"), F.lit(1).alias("w"), F.lit(False).alias("is_threshold")
    )
    wanted = thresholds.select(F.col("duration").cast("int").alias("v")).distinct().select(
        F.lit(None).cast("long").alias("n"), "v", F.lit(0).alias("w"), F.lit(True).alias("is_threshold")
    )
    below = F.sum("w").over(Window.orderBy("v").rangeBetween(Window.unboundedPreceding, -1))
    total = F.max("n").over(Window.partitionBy(F.lit(0)))
    merged = points.unionByName(wanted).select("v", "is_threshold", below.alias("below"), total.alias("total"))
    share = F.when(F.coalesce(F.col("below"), F.lit(0)) == 0, F.lit(0.0)).otherwise((F.col("below") - F.lit(0.5)) / F.lit(1000.0))
    estimate = F.greatest(F.lit(0), F.least(F.col("total"), F.round(F.col("total") * (1 - share)).cast("long")))
    return merged.where("is_threshold").select(
        F.col("v").alias("duration"),
        F.when(F.col("v").isNull() | F.col("total").isNull(), F.lit(0)).otherwise(estimate).cast("long").alias("visit_count"),
    )


def register_count_visits(spark: SparkSession, visits_table: str, name: str = "count_visits") -> str:
    """Register ``name(duration INT)`` as a session SQL function over ``visits_table``.

    The body is a scalar subquery over a view of the duration histogram of
    ``visits_table``, so it is evaluated on each query and never memoised.
    Called with a column, Catalyst decorrelates it with a domain join: the
    distinct argument values meet the histogram (both as small as the number
    of distinct durations), and the totals join back on equality. A body over
    the raw visits would broadcast every visit instead.
    """
    histogram = f"{name}_durations"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {histogram} AS "
        f"SELECT visit_duration AS duration, COUNT(*) AS n FROM {visits_table} "
        f"WHERE visit_duration IS NOT NULL GROUP BY visit_duration"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(duration INT) RETURNS BIGINT "
        f"RETURN (SELECT COALESCE(SUM(n), 0) FROM {histogram} WHERE {histogram}.duration >= {name}.duration)"
    )
    return name


COUNT_VISITS_PER_VISIT_SQL = """
SELECT v.visit_id, v.visit_duration,
       (SELECT COUNT(*) FROM visits w WHERE w.visit_duration >= v.visit_duration) AS visit_count
FROM visits v
"""
