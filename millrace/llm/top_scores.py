"""Exact largest inner products by a dual-tree search over cover trees.

Rows and queries are filed under the same centres. For each pair of a group of
queries and a group of rows, the centres and covering radii bound every score
between them. Queries first meet the group of their own centre; then only groups
that can still hold a score above the worst of a query group's lists are visited.
Within a task, both groups are indexed by cover trees and searched in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from millrace.llm import vectors
from millrace.llm.tables import settle, unit_hash


class CoverNode:
    """Points within ``radius`` of ``centre``; the children cover them with half the radius.

    Points that are too far apart to share children stay together as a leaf.
    """

    def __init__(self, points: np.ndarray, rows: np.ndarray, centre: np.ndarray, leaf_points: int = 128):
        self.rows, self.centre = rows, centre
        far = np.sqrt(((points[rows] - centre) ** 2).sum(axis=1))
        self.radius, self.length = float(far.max()), float(np.sqrt((centre ** 2).sum()))
        self.children: list[CoverNode] = []
        most = len(rows) // 16
        if len(rows) <= leaf_points or not self.radius:
            return
        groups, left = [], rows
        while len(left) and len(groups) < most:
            near = ((points[left] - points[left[0]]) ** 2).sum(axis=1) <= self.radius ** 2 / 4
            groups.append(left[near])
            left = left[~near]
        if not len(left):
            self.children = [CoverNode(points, g, points[g[0]], leaf_points) for g in groups]


def most_between(one_centre, one_length, one_radius, two_centre, two_length, two_radius):
    """No inner product between the two balls is larger; rounding is allowed for."""
    bound = one_centre @ two_centre + one_length * two_radius + two_length * one_radius + one_radius * two_radius
    return bound + 1e-9 * (1 + abs(bound))


class DualSearch:
    """Searches a block of rows for a block of queries, starting from known worst scores."""

    def __init__(self, points: np.ndarray, keys: np.ndarray, own: np.ndarray,
                 asked: np.ndarray, asked_rows: np.ndarray, floors: np.ndarray, count: int):
        self.points, self.keys, self.own, self.count = points, keys, own, count
        self.asked, self.asked_rows = asked, asked_rows
        self.floors = floors.copy()
        self.found = [(np.empty(0, dtype=np.int64), np.empty(0)) for _ in asked]

    def run(self) -> list[tuple[np.ndarray, np.ndarray]]:
        roots = (CoverNode(p, np.arange(len(p)), p.mean(axis=0)) for p in (self.asked, self.points))
        self._visit(*roots)
        return self.found

    def _visit(self, queries: CoverNode, rows: CoverNode) -> None:
        if self._bound(queries, rows) < self.floors[queries.rows].min():
            return
        if not queries.children and not rows.children:
            self._compare(queries.rows, rows.rows)
            return
        pairs = [(q, r) for q in queries.children or [queries] for r in rows.children or [rows]]
        for pair in sorted(pairs, key=lambda p: -self._bound(*p)):
            self._visit(*pair)

    @staticmethod
    def _bound(one: CoverNode, two: CoverNode) -> float:
        return most_between(one.centre, one.length, one.radius, two.centre, two.length, two.radius)

    def _compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        points = self.points[rows]
        for at in range(0, len(queries), 256):
            part = queries[at:at + 256]
            scores = self.asked[part] @ points.T
            for n in np.flatnonzero(scores.max(axis=1) >= self.floors[part] - 1e-6):
                query = part[n]
                best, _ = vectors.best_rows(points, self.keys[rows], self.own[rows], self.asked[query],
                                            scores[n], self.count, self.asked_rows[query])
                both = np.concatenate([self.found[query][0], rows[best]])
                exact = (self.points[both] * self.asked[query]).sum(axis=1)
                order = np.lexsort((self.own[both], self.keys[both], -exact))[:self.count]
                self.found[query] = both[order], exact[order]
                if len(order) == self.count:
                    self.floors[query] = max(self.floors[query], exact[order[-1]])


def _block_search(count: int):
    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        parts = []
        if len(rows) and len(queries):
            keys, own = rows["key"].to_numpy(), rows["row"].to_numpy()
            names, numbers = queries["key"].to_pylist(), queries["row"].to_numpy()
            found = DualSearch(vectors.matrix(rows["vector"]), keys, own, vectors.matrix(queries["vector"]),
                               numbers, queries["floor"].to_numpy(), count).run()
            parts = [(numbers[n], names[n], own[best], keys[best], scores) for n, (best, scores) in enumerate(found)]
        return vectors.found_table(rows.schema.field("key").type, parts)
    return search


def spread_centres(sample: np.ndarray, count: int) -> np.ndarray:
    """Points far from one another: each next one is the farthest from those before."""
    chosen, far = [0], ((sample - sample[0]) ** 2).sum(axis=1)
    while len(chosen) < count and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


def search(df: DataFrame, key: str, vector: str, query: Column, count: int, groups: int = 32,
           sample_rows: int = 5000) -> DataFrame:
    """Find for each row where ``query`` holds the ``count`` other rows with the largest inner product.

    Returns (query, rank from 1, found, score), ties to smaller keys; the result is
    exact for whole numbers whose products stay below 2^53, and up to rounding
    else. ``groups`` centres come from a sample of about ``sample_rows``; the choice
    affects the speed only. Rows that repeat a key are rows of their own. Unusable
    vectors (see ``vectors.usable``) take no part; zero vectors do.
    """
    rows = vectors.usable(df, key, vector, query, nonzero=False)
    total = rows.count()
    sample = rows.where(unit_hash(4, "row") < sample_rows / max(1, total)).select("vector").toArrow()
    centres = spread_centres(vectors.matrix(sample["vector"]), groups) if len(sample) else np.zeros((1, 1))

    def file_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = vectors.matrix(batch.column("vector"))
            if len(sample):
                far = (points ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1) - 2 * points @ centres.T
                nearest = far.argmin(axis=1)
                radius = np.sqrt(((points - centres[nearest]) ** 2).sum(axis=1))
            else:
                nearest, radius = np.zeros(len(points), int), np.sqrt((points ** 2).sum(axis=1))
            yield batch.append_column("region", pa.array(nearest, pa.int64())).append_column("far", pa.array(radius))

    def filed(part: DataFrame, name: str) -> DataFrame:
        schema = StructType(part.schema.fields + StructType.fromDDL("region long, far double").fields)
        return settle(part.mapInArrow(file_rows, schema), name)

    data = filed(vectors.candidates(rows, count), "rows")
    asked = filed(rows.where("query").drop("query"), "queries").withColumn("floor", F.lit(float("-inf")))
    near = settle(vectors.meet(data, asked, _block_search(count)), "near")

    # The worst score that each query's list has so far, and the worst of each group.
    order = vectors.Window.partitionBy("query_row").orderBy(F.desc("score"), "found", "found_row")
    floors = (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == count)
              .select(F.col("query_row").alias("row"), F.col("score").alias("reached")))
    asked = settle(asked.join(floors, "row", "left").withColumn("floor", F.coalesce("reached", "floor")).drop("reached"),
                   "floors")
    worst = {r[0]: r[1:] for r in asked.groupBy("region").agg(F.min("floor"), F.max("far")).collect()}
    radii = dict(data.groupBy("region").agg(F.max("far")).collect())
    lengths = np.sqrt((centres ** 2).sum(axis=1))
    open_pairs = [(q, d) for q, (floor, wide) in worst.items() for d, radius in radii.items() if q != d and
                  most_between(centres[q], lengths[q], wide, centres[d], lengths[d], radius) >= floor]
    pairs = df.sparkSession.createDataFrame(open_pairs, "home long, region long")
    rest = asked.withColumnRenamed("region", "home").join(pairs, "home").drop("home")
    return vectors.ranked(near.union(vectors.meet(data, rest, _block_search(count))), count)
