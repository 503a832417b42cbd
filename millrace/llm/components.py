"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from millrace.llm.tables import settle


def connected(links: DataFrame) -> DataFrame:
    """Give every linked node its component's smallest node: ``node``, ``root``.

    ``links`` has the longs ``a`` and ``b``. Each round hangs the neighbours of a
    node below its smallest neighbour, first the larger ones and then the smaller
    ones, until every node hangs directly below a root. The number of rounds
    grows with the logarithm of the longest path. A hub's links are spread by key
    and value, so none has to be gathered in one task.
    """
    links = settle(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while True:
        # Larger neighbours of each node go to its smallest neighbour, or to itself.
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Then each node and its smaller neighbours go to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        links = settle(large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .union(least).distinct(), "links")
        if links.join(links.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
