"""What both vector searches share: clean input, blocks of work and the final ranking."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from millrace.llm.tables import settle

# Rows and queries of a region that meet in one task.
BLOCK_ROWS = 8192


def usable(df: DataFrame, key: str, vector: str, query: Column, nonzero: bool) -> DataFrame:
    """Rows (row, key, vector, query) that can be compared.

    Leaves out null and empty vectors and those with null or non-finite
    components, and zero vectors on request. Vectors whose length isn't the most
    frequent one are left out too.
    """
    values = F.col("vector")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"),
                     F.coalesce(query, F.lit(False)).alias("query")).where((F.size(values) > 0) & finite)
    if nonzero:
        rows = rows.where(F.exists(values, lambda x: x != 0))
    rows = settle(rows.withColumn("row", F.monotonically_increasing_id()), "vectors")
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (length["length"] if length else 0))


def candidates(rows: DataFrame, count: int) -> DataFrame:
    """Of each group of equal vectors those that a list of ``count`` can hold, the smallest keys."""
    order = Window.partitionBy("vector").orderBy("key", "row")
    return rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= count + 1).drop("n", "query")


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best_rows(points: np.ndarray, keys: np.ndarray, own: np.ndarray, query: np.ndarray, scores: np.ndarray,
              count: int, query_row: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` rows with the largest inner products, ties to smaller keys, and their scores.

    ``scores`` are approximate by rounding. The rows near the limit are scored
    again one by one, so that equal vectors have equal scores.
    """
    if len(scores) > count + 1:
        limit = np.partition(scores, len(scores) - count - 1)[len(scores) - count - 1]
        near = np.flatnonzero(scores >= limit - 1e-9 * (1 + abs(limit)))
    else:
        near = np.arange(len(scores))
    near = near[own[near] != query_row]
    exact = (points[near] * query).sum(axis=1)
    order = np.lexsort((own[near], keys[near], -exact))[:count]
    return near[order], exact[order]


def meet(rows: DataFrame, queries: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
    """Let the queries of each region meet all its rows, in blocks of bounded size.

    Both have the column ``region``. ``search`` gets a block of rows and one of
    queries and returns (query_row, query, found_row, found, score).
    """
    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("region").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias(name))

    sizes = settle(blocks(rows, "row_blocks").join(blocks(queries, "query_blocks"), "region"), "regions")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        return df.join(sizes, "region").withColumns({
            own: F.pmod(F.xxhash64("row"), F.col(f"{own}s")),
            other: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"{other}s") - 1))}).drop(f"{own}s", f"{other}s")

    cell = ["region", "row_block", "query_block"]
    key = rows.schema["key"].dataType.simpleString()
    return (dealt(rows, "row_block", "query_block").groupBy(*cell)
            .cogroup(dealt(queries, "query_block", "row_block").groupBy(*cell))
            .applyInArrow(search, f"query_row long, query {key}, found_row long, found {key}, score double"))


def found_table(schema_key: pa.DataType, parts: list[tuple]) -> pa.Table:
    """Results of a block as a table; each part is (query row, query, rows, keys, scores)."""
    counts = [len(p[2]) for p in parts]

    def joined(n: int) -> np.ndarray:
        return np.concatenate([np.asarray(p[n]) for p in parts]) if parts else np.empty(0)

    return pa.table({
        "query_row": pa.array(np.repeat([p[0] for p in parts], counts).astype(np.int64)),
        "query": pa.array([p[1] for p, n in zip(parts, counts) for _ in range(n)], schema_key),
        "found_row": pa.array(joined(2).astype(np.int64)), "found": pa.array(joined(3).tolist(), schema_key),
        "score": pa.array(joined(4).astype(np.float64))})


def ranked(found: DataFrame, count: int) -> DataFrame:
    """The best ``count`` results of each query: (query, rank, found, score)."""
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "found", "found_row")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query", "rank", "found", "score"))
