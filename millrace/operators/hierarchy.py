"""Parent-key hierarchies walked from their roots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import checkpoint_root


def walk_down(spark: SparkSession, edges: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Every node reachable from a root (NULL parent) once, with its parent,
    root and depth, level by level with no depth limit.

    A node with several parents takes the shortest chain, then the smallest
    root, then the smallest parent. Each level joins the last one with the
    edges and drops nodes already reached, so a cycle ends the walk. Levels
    are written with a reliable checkpoint; the driver only asks whether one
    is empty. Nodes whose chain never reaches a root give no row.
    """
    checkpoint_root(spark)
    edges = edges.select(F.col(id_col).alias("_child"), F.col(parent_col).alias("_parent")).distinct().checkpoint()
    children = edges.filter(F.col("_parent").isNotNull())
    level = edges.filter(F.col("_parent").isNull()).select(
        F.col("_child").alias(id_col), F.lit(None).cast("string").alias("parent_id"),
        F.col("_child").alias("root_id"), F.lit(0).alias("depth"))
    reached, depth = level, 0
    while not level.isEmpty():
        depth += 1
        found = (level.select(F.col(id_col).alias("_parent"), "root_id").join(children, "_parent")
                 .groupBy("_child").agg(F.min(F.struct("root_id", "_parent")).alias("_by")))
        seen = reached.select(F.col(id_col).alias("_seen"))
        level = (found.join(seen, F.col("_child").eqNullSafe(F.col("_seen")), "left_anti")
                 .select(F.col("_child").alias(id_col), F.col("_by._parent").alias("parent_id"),
                         F.col("_by.root_id").alias("root_id"), F.lit(depth).alias("depth"))
                 .checkpoint())
        reached = reached.unionByName(level)
    return reached
