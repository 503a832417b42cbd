"""Table changes and layouts: the statements a warehouse runs in place,
written as transforms that return a table's next state.

Parquet tables cannot be updated in place, so ``update_where`` and
``delete_where`` return the changed table, which the caller writes as the
next version; ``rows_affected`` reports what such a change touches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from millrace.session import checkpoint_root

# Bits of ``monotonically_increasing_id`` that hold the row's position within
# its partition; the partition id sits above them.
_ROW_BITS = 33


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE ... SET ... WHERE cond``: rows where ``cond`` is true take the
    assignments; a NULL condition leaves the row alone."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """``DELETE ... WHERE cond``: rows where ``cond`` is true go; NULL keeps."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def rows_affected(df: DataFrame, cond: Column) -> int:
    """Number of rows a change with condition ``cond`` touches, counted in one
    aggregate (``SQLROWCOUNT``; zero means not found)."""
    return df.select(F.count_if(F.coalesce(cond, F.lit(False)))).first()[0]


def write_changed(df: DataFrame, path: str, columns: Sequence[str], deleted: Column, updated: Column,
                  assignments: Mapping[str, Column]) -> tuple[int, int, int]:
    """Write the state of ``df`` after a delete and an update, in ``columns``,
    to the new folder ``path``. Returns the rows before, deleted and updated,
    counted while they are written. A deleted row isn't updated."""
    seen = Observation()
    gone = F.coalesce(deleted, F.lit(False))
    changed = ~gone & F.coalesce(updated, F.lit(False))
    counted = df.observe(seen, F.count(F.lit(1)).alias("before"), F.count_if(gone).alias("deleted"),
                         F.count_if(changed).alias("updated"))
    update_where(delete_where(counted, deleted), updated, assignments).select(*columns).write.parquet(path)
    return seen.get["before"], seen.get["deleted"], seen.get["updated"]


def apply_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add the columns missing from ``df`` with their default values, and
    fill NULLs of those present. Values may be literals or Columns such as
    ``F.current_timestamp()`` for a load stamp."""
    as_col = {c: v if isinstance(v, Column) else F.lit(v) for c, v in defaults.items()}
    return df.withColumns({c: F.coalesce(F.col(c), v) if c in df.columns else v
                           for c, v in as_col.items()})


def sync_schema(target: DataFrame, delta: DataFrame) -> DataFrame:
    """The target's rows in the delta's columns: columns the delta added
    appear as NULL, columns it dropped are dropped (schema follows the
    model on each incremental run)."""
    aligned = target.unionByName(delta.limit(0), allowMissingColumns=True)
    return aligned.select(*delta.columns)


def reindex(df: DataFrame, keys: Sequence[str], spine: DataFrame) -> DataFrame:
    """Conform ``df`` to the key set ``spine``: every spine key once per
    matching row, keys without rows with NULL values, other keys dropped."""
    return spine.select(*keys).join(df, list(keys), "left")


def extremes_with_ties(df: DataFrame, measure: str) -> DataFrame:
    """Every row holding the highest and every row holding the lowest
    non-NULL ``measure``, tagged ``highest`` or ``lowest``. The two bounds
    come from one aggregate (a single row reaches the driver), then one pass
    filters the rows without a shuffle."""
    bounds = df.agg(F.max(measure).alias("hi"), F.min(measure).alias("lo")).first()
    extremes = F.array(F.when(F.col(measure) == F.lit(bounds["hi"]), "highest"),
                       F.when(F.col(measure) == F.lit(bounds["lo"]), "lowest"))
    return df.withColumn("extreme", F.explode(F.array_compact(extremes)))


def assign_ids(df: DataFrame, order: Sequence[Column | str], id_col: str = "id",
               start: int = 1, step: int = 1) -> DataFrame:
    """Sequence values ``start, start + step, ...`` in ``order`` (which
    should be total), without funnelling rows through one task.

    Rows are range-partitioned and sorted by ``order``, and the sorted rows
    are checkpointed so both passes see the same layout. The first pass
    counts rows per partition (one small row per partition), the second adds
    each row's position within its partition to its partition's offset.
    Pass ``start`` as the table's current maximum plus ``step`` to continue a
    sequence.
    """
    checkpoint_root(df.sparkSession)
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    placed = (df.orderBy(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id()
                            - F.shiftleft(F.spark_partition_id().cast("bigint"), _ROW_BITS))
                .checkpoint())
    counts = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition: bounded by the partition count, so safe to broadcast.
    numbered = placed.join(F.broadcast(offsets), "_pid")
    value = F.lit(start) + F.lit(step) * (F.col("_off") + F.col("_pos"))
    return numbered.withColumn(id_col, value.cast("bigint")).drop("_pid", "_pos", "_off")


def write_clustered(df: DataFrame, path: str, keys: Sequence[str],
                    partition_by: Sequence[str] = (), files: int | None = None,
                    mode: str = "overwrite") -> None:
    """Write ``df`` laid out by ``keys`` so filters on them skip files.

    Rows are range-partitioned on ``keys`` (each output file covers a narrow
    key range, and Parquet min/max statistics prune it) and sorted within each
    file; ``partition_by`` adds folder partitions for low-cardinality columns.
    """
    n = files or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    laid = df.repartitionByRange(int(n), *keys).sortWithinPartitions(*keys)
    writer = laid.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
