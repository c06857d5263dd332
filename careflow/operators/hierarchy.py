"""Levels and breaks in a forest stored as child-to-parent pointers.

Rows whose parent is NULL are roots at level 1; a row whose parent is a row
at level L is at level L+1. The walk goes down one level per step: the
frontier of the last level meets the whole table on ``parent == id``. That
takes one join per level, so the cost grows with depth and table size, never
with the square of either.

Each level is written to a table in the shared checkpoint folder, which
keeps lineage flat and lets a lost executor recompute only one level. Spark
knows the size of the written level and chooses the join by it.

What no root reaches is found the other way round: every row follows its
pointer upwards, and the pointers double their reach in each step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careflow.session import work_dir


class DepthExceeded(RuntimeError):
    """A row would sit deeper than the allowed number of levels."""


def _descend(nodes: DataFrame, roots: DataFrame, id_col: str, parent_col: str, max_depth: int | None) -> DataFrame:
    """``(id, level)`` of the rows reached from ``roots`` (level 1) downwards.

    Only the two pointer columns take part in the walk, so every level scans
    and writes two columns. Each level is written once as ``level=L`` of a Parquet
    table in a fresh folder below the checkpoint root and read back for the
    next join, which keeps lineage one level deep; the result is one scan of
    that table.
    """
    spark = nodes.sparkSession
    folder = work_dir(spark, "levels")
    children = nodes.select(id_col, parent_col).where(F.col(parent_col).isNotNull())
    frontier = roots.select(id_col, parent_col)
    schema = frontier.schema
    level = 1
    while True:
        frontier.write.parquet(f"{folder}/level={level}")
        frontier = spark.read.schema(schema).parquet(f"{folder}/level={level}")
        if frontier.isEmpty():
            break
        if max_depth is not None and level > max_depth:
            raise DepthExceeded(f"a row lies below level {max_depth}")
        level += 1
        keys = frontier.select(F.col(id_col).alias("_parent"))
        frontier = children.join(keys, F.col(parent_col) == F.col("_parent"), "left_semi")
    levels = T.StructType(schema.fields + [T.StructField("level", T.IntegerType())])
    return spark.read.schema(levels).parquet(folder).where(F.col("level") < F.lit(level)).select(id_col, "level")


def hierarchy_levels(
    nodes: DataFrame,
    id_col: str = "nurse_id",
    parent_col: str = "supervisor_id",
    max_depth: int | None = 100,
) -> DataFrame:
    """All input columns and ``level`` for every row that a root reaches.

    Rows below a missing parent, on a cycle, or below a cycle are left out.
    If any row would be deeper than ``max_depth`` the job raises
    :class:`DepthExceeded` instead of returning a cut result. Ids must be
    unique for every reached row to appear once.
    """
    roots = nodes.where(F.col(parent_col).isNull())
    levels = _descend(nodes, roots, id_col, parent_col, max_depth)
    # Ids are unique, so this join adds the other columns to each reached row once.
    return nodes.join(levels, id_col).select(*nodes.columns, "level")


def hierarchy_unreachable(
    nodes: DataFrame,
    id_col: str = "nurse_id",
    parent_col: str = "supervisor_id",
) -> DataFrame:
    """``(id, parent, reason)`` for every row that no root reaches.

    Following parents upwards, a chain either ends at a root, ends at a parent
    id that is no row (``missing_supervisor``), or returns to a row already on
    it (``cycle``; a row that is its own parent is one, and so are the rows below).

    Each step replaces a row's pointer by the pointer of the row it points to, so
    a chain of any depth ends after logarithmically many steps. Once a step ends
    no further chain, all that are left run into cycles. Ids must be unique.
    """
    spark = nodes.sparkSession
    parent = F.col(parent_col)
    # Parents that are no row, found on distinct parents so that a parent of
    # very many rows weighs one row here.
    absent = (
        nodes.where(parent.isNotNull()).select(parent.alias("_to")).distinct()
        .join(nodes.select(F.col(id_col).alias("_to")), "_to", "left_anti").withColumn("_absent", F.lit(True))
    )
    ending = F.when(parent.isNull(), "root").when(F.col("_absent"), "missing_supervisor")
    state = nodes.select(id_col, parent_col, parent.alias("_to")).join(absent, "_to", "left").select(
        id_col, parent_col, "_to", ending.alias("_end"))
    schema, before = state.schema, None
    while True:
        folder = work_dir(spark, "pointers")
        state.write.parquet(folder)
        state = spark.read.schema(schema).parquet(folder)
        left = state.where("_end IS NULL").count()
        if left in (0, before):
            break
        before = left
        above = state.select(F.col(id_col).alias("_to"), F.col("_to").alias("_next"), F.col("_end").alias("_above"))
        state = state.where("_end IS NOT NULL").unionByName(
            state.where("_end IS NULL").join(above, "_to").select(
                id_col, parent_col, F.col("_next").alias("_to"), F.col("_above").alias("_end")))
    reason = F.coalesce("_end", F.lit("cycle"))
    return state.select(id_col, parent_col, reason.alias("reason")).where("reason <> 'root'")


def _written(state: DataFrame) -> DataFrame:
    """Write one step's state to the shared checkpoint folder and read it back."""
    folder = work_dir(state.sparkSession, "pointers")
    state.write.parquet(folder)
    return state.sparkSession.read.schema(state.schema).parquet(folder)


def _cycles(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """``(id, cycle)`` of the rows that lie on a cycle, which is named by its least id.

    Pointers double their reach until they lead nowhere but to rows on cycles
    and no least id met on the way gets smaller.
    """
    looping = hierarchy_unreachable(nodes, id_col, parent_col).where("reason = 'cycle'")
    state = _written(looping.select(F.col(id_col).alias("id"), F.col(parent_col).alias("to"), F.col(id_col).alias("cycle")))
    before = None
    while True:
        now = state.agg(F.count_distinct("to"), F.sum(F.col("cycle").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        ahead = state.select(F.col("id").alias("to"), F.col("to").alias("next"), F.col("cycle").alias("ahead"))
        state = _written(state.join(ahead, "to").select(
            "id", F.col("next").alias("to"), F.least("cycle", "ahead").alias("cycle")))
    return _written(state.join(state.select(F.col("to").alias("id")), "id", "left_semi").select("id", "cycle"))


def team_sizes(nodes: DataFrame, id_col: str = "nurse_id", parent_col: str = "supervisor_id") -> DataFrame:
    """``(id, direct_reports, team_size)``: the other rows right below each row, and at any depth below it.

    Rows on a cycle are below each other, so each has the whole cycle and all
    below it in its team. Every step adds up the rows within twice the distance
    of the step before, so deep chains take logarithmically many. Ids must be unique.
    """
    pointers = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("to"))
    cycles = _cycles(nodes, id_col, parent_col)
    # With the pointers of cycle rows cut, what is left is a forest.
    cut = pointers.join(cycles, "id", "left").select("id", F.when(F.col("cycle").isNull(), F.col("to")).alias("to"))
    state = _written(cut.withColumn("size", F.lit(1).cast("long")))
    while not (moving := state.where("to IS NOT NULL")).isEmpty():
        gained = moving.groupBy("to").agg(F.sum("size").alias("gained")).withColumnRenamed("to", "id")
        ahead = state.select(F.col("id").alias("to"), F.col("to").alias("next")).where("next IS NOT NULL")
        moved = moving.join(ahead, "to", "left").select("id", F.col("next").alias("to"), "size")
        state = _written(
            moved.unionByName(state.where("to IS NULL")).join(gained, "id", "left")
            .select("id", "to", (F.col("size") + F.coalesce("gained", F.lit(0))).alias("size")))
    whole = cycles.join(state, "id").groupBy("cycle").agg(F.sum("size").alias("whole"))
    direct = pointers.where("to <> id").groupBy("to").agg(F.count("*").alias("direct")).withColumnRenamed("to", "id")
    return (
        state.join(cycles.join(whole, "cycle"), "id", "left").join(direct, "id", "left")
        .select(F.col("id").alias(id_col), F.coalesce("direct", F.lit(0)).alias("direct_reports"),
                (F.coalesce("whole", "size") - 1).alias("team_size"))
    )


NURSE_TEAM_SIZES_SQL = """
WITH RECURSIVE chains AS (
  SELECT nurse_id, supervisor_id AS above FROM nurses WHERE supervisor_id IS NOT NULL
  UNION
  SELECT c.nurse_id, n.supervisor_id FROM chains c JOIN nurses n ON c.above = n.nurse_id
  WHERE n.supervisor_id IS NOT NULL
),
direct AS (SELECT supervisor_id, count(*) AS reports FROM nurses WHERE supervisor_id <> nurse_id GROUP BY ALL),
teams AS (SELECT above, count(*) AS members FROM chains WHERE above <> nurse_id GROUP BY ALL)
SELECT n.nurse_id, coalesce(d.reports, 0) AS direct_reports, coalesce(t.members, 0) AS team_size
FROM nurses n LEFT JOIN direct d ON d.supervisor_id = n.nurse_id LEFT JOIN teams t ON t.above = n.nurse_id
"""

NURSE_HIERARCHY_LEVELS_SQL = """
WITH RECURSIVE h AS (
  SELECT nurse_id, last_name, first_name, department_id, supervisor_id, 1 AS level
  FROM nurses WHERE supervisor_id IS NULL
  UNION ALL
  SELECT n.nurse_id, n.last_name, n.first_name, n.department_id, n.supervisor_id, h.level + 1
  FROM nurses n JOIN h ON n.supervisor_id = h.nurse_id
)
SELECT nurse_id, last_name, first_name, department_id, supervisor_id, CAST(level AS INTEGER) AS level FROM h
"""

NURSE_HIERARCHY_UNREACHABLE_SQL = """
WITH RECURSIVE up AS (
  SELECT nurse_id AS start_id, nurse_id AS cur, supervisor_id AS nxt, 0 AS steps FROM nurses
  UNION ALL
  SELECT up.start_id, n.nurse_id, n.supervisor_id, up.steps + 1
  FROM up JOIN nurses n ON up.nxt = n.nurse_id
  WHERE up.steps < (SELECT COUNT(*) FROM nurses)
),
ends AS (
  SELECT start_id, nxt, steps FROM up
  QUALIFY ROW_NUMBER() OVER (PARTITION BY start_id ORDER BY steps DESC) = 1
)
SELECT n.nurse_id, n.supervisor_id,
       CASE WHEN e.nxt IS NOT NULL AND e.nxt NOT IN (SELECT nurse_id FROM nurses) THEN 'missing_supervisor'
            ELSE 'cycle' END AS reason
FROM nurses n JOIN ends e ON n.nurse_id = e.start_id
WHERE e.nxt IS NOT NULL
"""
