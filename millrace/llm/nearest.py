"""Approximate nearest neighbours by inner product with a tree of k-means cells.

The tree is fitted on a bounded sample; every row is then filed under its leaf. A
query visits leaves best bin first: a priority queue holds the cells seen so far
by their distance. How many leaves a query visits is calibrated on queries whose
true neighbours are known, and widened until the wanted recall is reached.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from millrace.llm import vectors
from millrace.llm.tables import settle, unit_hash


class CellTree:
    """Hierarchical k-means; ``norm`` is the largest length of any vector.

    Vectors get one more component that makes all of them equally long, and
    queries a zero. The nearest point is then the one with the largest product.
    """

    def __init__(self, sample: np.ndarray, norm: float, leaf_points: int, branches: int = 8, seed: int = 1):
        self.norm = norm
        self.centres: list[np.ndarray] = []     # of the children of each inner node
        self.children: list[list[int]] = []     # inner nodes from 0, leaves as -1 - number
        self.leaves = 0
        self.root = self._grow(self.lifted(sample), leaf_points, branches, np.random.default_rng(seed))

    def lifted(self, points: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.norm ** 2 - (points ** 2).sum(axis=1), 0)
        return np.column_stack([points, np.sqrt(rest)])

    def _grow(self, points: np.ndarray, leaf_points: int, branches: int, draw: np.random.Generator) -> int:
        if len(points) > leaf_points:
            centres = points[draw.choice(len(points), branches, replace=False)]
            for _ in range(10):
                nearest = _distances(points, centres).argmin(axis=1)
                used = np.unique(nearest)
                centres = np.array([points[nearest == c].mean(axis=0) for c in used])
            nearest = _distances(points, centres).argmin(axis=1)
            used = np.unique(nearest)
            if len(used) > 1:
                node = len(self.centres)
                self.centres.append(centres[used])
                self.children.append([])
                self.children[node] = [self._grow(points[nearest == c], leaf_points, branches, draw) for c in used]
                return node
        self.leaves += 1
        return -self.leaves

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf under which each row is filed."""
        lifted, found = self.lifted(points), np.empty(len(points), dtype=np.int64)
        waiting = [(self.root, np.arange(len(points)))]
        while waiting:
            node, rows = waiting.pop()
            if node < 0:
                found[rows] = -1 - node
            elif len(rows):
                nearest = _distances(lifted[rows], self.centres[node]).argmin(axis=1)
                waiting += [(child, rows[nearest == n]) for n, child in enumerate(self.children[node])]
        return found

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        length = np.sqrt((query ** 2).sum())
        point = np.append(query * (self.norm / length if length else 0), 0)
        waiting = [(0.0, self.root)]
        while waiting:
            _, node = heapq.heappop(waiting)
            if node < 0:
                yield -1 - node
            else:
                for far, child in zip(_distances(point[None], self.centres[node])[0].tolist(), self.children[node]):
                    heapq.heappush(waiting, (far, child))

    def visits_with(self, query: np.ndarray, leaves: int, rows: int, filled: np.ndarray) -> Iterator[int]:
        """The first ``leaves`` leaves, and more until they hold ``rows`` rows; ``filled`` counts those of each."""
        held = 0
        for turn, leaf in enumerate(self.visits(query)):
            if turn >= leaves and held >= rows:
                return
            held += filled[leaf]
            yield leaf


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances without the points' own lengths, which don't change an order."""
    return (points ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1) - 2 * points @ centres.T


def _block_search(count: int):
    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        parts = []
        if len(rows) and len(queries):
            points, asked = vectors.matrix(rows["vector"]), vectors.matrix(queries["vector"])
            keys, own = rows["key"].to_numpy(), rows["row"].to_numpy()
            names, numbers = queries["key"].to_pylist(), queries["row"].to_numpy()
            for at in range(0, len(asked), 512):
                for n, scores in enumerate(asked[at:at + 512] @ points.T, at):
                    best, exact = vectors.best_rows(points, keys, own, asked[n], scores, count, numbers[n])
                    parts.append((numbers[n], names[n], own[best], keys[best], exact))
        return vectors.found_table(rows.schema.field("key").type, parts)
    return search


def search(df: DataFrame, key: str, vector: str, query: Column, count: int, recall: float = 0.96,
           sample_rows: int = 20_000, calibration_queries: int = 200, leaves: int = 64) -> DataFrame:
    """Find for each row where ``query`` holds the ``count`` other rows with the largest inner product.

    Returns (query, rank from 1, found, score), ties to smaller keys. The tree is
    fitted on about ``sample_rows`` rows and has some more than ``leaves`` leaves;
    all rows are indexed, and large leaves are searched in blocks. Leaf visits
    are calibrated on about ``calibration_queries`` queries to reach ``recall``,
    and go on where the leaves hold too few rows for a full list.
    Rows that repeat a key are rows of their own. Unusable vectors (see
    ``vectors.usable``) and zero vectors take no part.
    """
    rows = vectors.usable(df, key, vector, query, nonzero=True)
    total, asked, norm = rows.agg(F.count("*"), F.count_if("query"), F.max(
        F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
    if not asked:
        return rows.where(F.lit(False)).select(F.col("key").alias("query"), F.lit(0).alias("rank"),
                                               F.col("key").alias("found"), F.lit(0.0).alias("score"))
    sample = rows.where(unit_hash(1, "row") < sample_rows / total).select("vector").toArrow()
    points = vectors.matrix(sample["vector"]) if len(sample) else np.zeros((0, 1))
    tree = CellTree(points, float(norm) ** 0.5, max(8, len(points) // leaves))

    def file_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = tree.leaf_of(vectors.matrix(batch.column("vector")))
            yield batch.append_column("region", pa.array(leaves))

    kept = vectors.candidates(rows, count)
    filed = settle(kept.mapInArrow(file_rows, _with(kept, "region long")), "leaves")

    # The true neighbours of some queries tell how many leaves have to be visited.
    known = rows.where("query").where(unit_hash(2, "row") < calibration_queries / asked)
    one_region = F.pmod(F.xxhash64("row"), F.lit(max(1, total // vectors.BLOCK_ROWS)))
    spread = filed.select("key", "vector", "row", one_region.alias("region"))
    everywhere = known.withColumn("region", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.lit(max(1, total // vectors.BLOCK_ROWS) - 1).cast("bigint"))))
    order = vectors.Window.partitionBy("query_row").orderBy(F.desc("score"), "found", "found_row")
    truth = (vectors.meet(spread, everywhere.drop("query"), _block_search(count))
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
             .join(filed.select(F.col("row").alias("found_row"), "region"), "found_row")
             .groupBy("query_row").agg(F.collect_list("region").alias("regions"))
             .join(known.select(F.col("row").alias("query_row"), "vector"), "query_row")).toArrow()
    needed = []
    for wanted, point in zip(truth["regions"].to_pylist(), truth["vector"].to_pylist()):
        turn = {leaf: n for n, leaf in enumerate(tree.visits(np.array(point)), 1)}
        needed += [turn[leaf] for leaf in wanted]
    visits = int(np.quantile(needed, recall, method="higher")) if needed else tree.leaves
    filled = np.zeros(tree.leaves, dtype=np.int64)
    for leaf in filed.groupBy("region").count().collect():
        filled[leaf["region"]] = leaf["count"]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                leaves = [list(tree.visits_with(q, visits, count + 1, filled)) for q in vectors.matrix(part.column("vector"))]
                again = part.take(pa.array(np.repeat(np.arange(len(leaves)), [len(v) for v in leaves])))
                yield again.append_column("region", pa.array([leaf for v in leaves for leaf in v], pa.int64()))

    queries = rows.where("query").drop("query")
    queries = queries.mapInArrow(ask, _with(queries, "region long"))
    return vectors.ranked(vectors.meet(filed, queries, _block_search(count)), count)


def _with(df: DataFrame, added: str) -> StructType:
    return StructType(df.schema.fields + StructType.fromDDL(added).fields)
