"""Mix a corpus from its sources to target weights and deal it to output shards."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from millrace.llm.tables import settle, small_table, unit_hash

# Documents of one block: a source is taken in whole blocks but for its last one.
BLOCK_DOCS = 256
# Slices in which the last block is looked for, first over the source and then within a slice.
SLICES = 1024
STEPS = "steps array<struct<after:long,limit:long,whole:long,last:array<double>>>"
NOT_SPACE = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of runs without white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(NOT_SPACE)), F.lit(0)).cast("bigint")


@dataclass
class Source:
    name: str | None
    docs: int
    size: int
    target: float = 0.0

    @property
    def blocks(self) -> int:
        return max(1, -(-self.docs // BLOCK_DOCS))


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight, none above ``most`` times its size.

    What a source can't take goes to the others by weight, until none is above.
    If all sources together can't take ``total``, each gets its most.
    """
    open_, targets, left = set(range(len(sizes))), [0.0] * len(sizes), total
    while open_:
        level = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if level * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else level * weights[i]
            left -= targets[i] if full else 0
        if not full:
            break
        open_ -= full
    return targets


class SplittingTree:
    """Deals the blocks of all sources to shards, exact in number for each source.

    Each node halves its shards and draws from a multivariate hypergeometric
    distribution how many blocks of each source go to the left half. A node's
    draw depends on the seed and its place alone, so every task can walk to the
    shards it needs without the rest of the tree.
    """

    def __init__(self, blocks: Sequence[int], shards: int, seed: int):
        self.blocks, self.shards, self.seed = np.array(blocks, dtype=np.int64), shards, seed

    def shard_of(self, source: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The shard of each block, given its source and its rank among that source's blocks."""
        shards = np.zeros(len(rank), dtype=np.int64)
        waiting = [(0, self.shards, self.blocks, np.arange(len(rank)), rank)]
        while waiting:
            low, high, counts, rows, ranks = waiting.pop()
            if high - low == 1 or not len(rows):
                shards[rows] = low
                continue
            middle = (low + high) // 2
            draw = np.random.default_rng([self.seed, low, high]).multivariate_hypergeometric(
                counts, int(counts.sum()) * (middle - low) // (high - low), method="marginals")
            left = ranks < draw[source[rows]]
            waiting.append((low, middle, draw, rows[left], ranks[left]))
            waiting.append((middle, high, counts - draw, rows[~left], (ranks - draw[source[rows]])[~left]))
        return shards


def _permuted(rank: np.ndarray, count: np.ndarray, seed: int) -> np.ndarray:
    """A permutation of the ranks below ``count``, which differs by ``count``."""
    out = np.empty_like(rank)
    for n in np.unique(count):
        here = count == n
        draw = np.random.default_rng([seed, int(n)])
        step = int(draw.integers(1, n + 1))
        while math.gcd(step, int(n)) != 1:
            step = step % int(n) + 1
        out[here] = (rank[here] * step + int(draw.integers(n))) % n
    return out


def _last_docs(rows: pd.DataFrame) -> pd.DataFrame:
    """Of a source's last block, documents that fill what is left of its target.

    Takes what fits by falling size, which fills half at least, and in each of a
    few random orders, and keeps the fullest choice.
    """
    number, block, budget = (int(rows[c].iloc[0]) for c in ("number", "block", "left"))
    sizes = rows.groupby("place")["size"].sum()
    places, sizes, draw = sizes.index.tolist(), sizes.tolist(), np.random.default_rng(len(rows))
    best: tuple[int, list[int]] = (budget + 1, [])
    for turn in range(25):
        left, taken = budget, []
        for at in draw.permutation(len(sizes)) if turn else np.argsort(sizes)[::-1]:
            if sizes[at] <= left:
                left -= sizes[at]
                taken.append(at)
        best = min(best, (left, taken), key=lambda choice: choice[0])
    return pd.DataFrame({"number": [number], "block": [block], "left": [best[0]],
                         "last": [[places[at] for at in best[1]]]})


@dataclass
class Fill:
    """How the last, partial pass over a source is filled, in steps along its blocks.

    Each step (after, limit, whole, last) takes the documents up to ``limit`` words
    of the blocks between ``after`` and ``whole``, and those at the places ``last``
    of the block ``whole``. Blocks past the source's end stand for second copies.
    """
    budget: int
    left: int
    end: int
    first: float | None = None
    after: int = -1
    steps: list[tuple[int, int, int, list[float]]] = field(default_factory=list)

    @property
    def open(self) -> bool:
        return self.left > self.budget / 1000 and self.after < self.end


def _fill(docs: DataFrame, fills: dict[int, Fill]) -> None:
    """Go on along the blocks with documents that still fit until each budget is used up.

    ``docs`` has (number, size, place, block). What is left at least halves with
    each turn, and mostly vanishes in the first.
    """
    spark = docs.sparkSession
    while any(f.open for f in fills.values()):
        state = settle(small_table(
            spark, [(n, f.after, f.left, f.first, max(1, -(-f.end // SLICES))) for n, f in fills.items() if f.open],
            "number int, after long, budget long, first double, wide long"), "fills")
        fitting = (docs.join(state, "number")
                   .where((F.col("block") > F.col("after")) & (F.col("size") <= F.col("budget"))
                          & ~F.col("place").eqNullSafe(F.col("first"))))
        sums = settle(fitting.groupBy("number", "block").agg(
            F.sum("size").alias("size"), F.first("budget").alias("budget"),
            F.first(F.floor(F.col("block") / F.col("wide"))).alias("slice")), "block_sizes")
        slices = _crossing(sums, "slice", "budget")
        blocks = _crossing(sums.drop("budget").join(slices, ["number", "slice"]), "block", "left")
        last = {r["number"]: r for r in fitting.join(blocks, ["number", "block"]).select("number", "block", "place", "size", "left")
                .groupBy("number").applyInPandas(_last_docs, "number int, block long, left long, last array<double>").collect()}
        totals = {r["number"]: r["size"] for r in sums.groupBy("number").agg(F.sum("size").alias("size")).collect()}
        for n, f in fills.items():
            if f.open:
                row = last.get(n)
                whole = row["block"] if row else f.end
                f.steps.append((f.after, f.left, whole, row["last"] if row else []))
                f.left, f.after = row["left"] if row else f.left - totals.get(n, 0), whole


def _taken(steps: Column, size: Column, place: Column, block: Column) -> Column:
    """Whether the steps take a document at this block of its source's order."""
    return F.exists(steps, lambda s: (block > s["after"]) & (block < s["whole"]) & (size <= s["limit"])
                    | (block == s["whole"]) & F.array_contains(s["last"], place))


def _fill_with_long(docs: DataFrame, fills: dict[int, Fill]) -> None:
    """Where all that fits was taken and words are missing, begin with a longer document if that ends nearer."""
    short = {n: f for n, f in fills.items() if f.left > f.budget / 1000}
    if not short:
        return
    state = settle(small_table(
        docs.sparkSession, [(n, f.left, f.steps) for n, f in short.items()], f"number int, left long, {STEPS}"), "fills")
    longer = (docs.join(state, "number").where(F.col("size") > F.col("left"))
              .where(~_taken(F.col("steps"), F.col("size"), F.col("place"), F.col("block")))
              .groupBy("number").agg(F.min(F.struct("size", "place")).alias("doc")).collect())
    again = {r["number"]: Fill(short[r["number"]].budget, short[r["number"]].budget - r["doc"]["size"],
                               short[r["number"]].end, r["doc"]["place"]) for r in longer}
    _fill(docs, again)
    fills.update({n: f for n, f in again.items() if abs(f.left) < short[n].left})


def mix_sources(docs: DataFrame, key: str, source: str, size: Column, weights: Sequence[float],
                share: float, most: float = 2.0, shard_size: int = 5_000_000, seed: int = 11) -> DataFrame:
    """Tell for each row how often the mix takes it and the shards that get the copies.

    The mix holds ``share`` times the size of all documents. Sources, in the order
    of their names with null last, have ``weights``, repeated as needed, and none
    is taken more than ``most`` times. A source is taken whole as often as its
    target allows and then in part: whole blocks of documents in a random but
    repeatable order, then documents of the next blocks that still fit, and second
    copies where ``most`` allows them. A document too long for what is left is
    taken if the source ends nearer to its target with it.

    Returns ``row`` (all columns of ``docs`` as they are), ``size``,
    ``source_size``, ``target`` (of its source), ``place`` (in the order of its
    source), ``copies`` and ``shards`` (one number for each copy). Rows equal in key and size are taken or left
    together. A source without words has the target 0. One row for each source
    passes through the driver; everything else stays distributed. A shard holds
    about ``shard_size`` words, which one task sorts and writes: some tens of MB.
    """
    sized = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), size.alias("size"),
                        unit_hash(seed, F.col(key), size).alias("place"))
    small = settle(sized.select("source", "size", "place"), "sizes")
    listed = small.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("size")).collect()
    sources = [Source(r["source"], r["docs"], r["size"]) for r in sorted(
        listed, key=lambda r: (r["source"] is None, (r["source"] or "").encode()))]
    targets = share_out([s.size for s in sources], [weights[i % len(weights)] for i in range(len(sources))],
                        share * sum(s.size for s in sources), most)
    plan = []
    for number, (s, s.target) in enumerate(zip(sources, targets)):
        passes, rest = divmod(round(s.target), s.size) if s.size else (0, 0)
        plan.append((number, s.name, s.size, s.target, s.blocks, passes, rest))
    spark = docs.sparkSession
    table = settle(small_table(
        spark, plan, "number int, name string, source_size long, target double, blocks long, passes int, rest long"), "sources")

    at_block = F.floor(F.col("place") * F.col("blocks"))
    # The last, partial pass over each source; its order is repeated as often as copies are allowed.
    fills = {number: Fill(rest, rest, blocks * max(1, int(most) - passes))
             for number, _, _, _, blocks, passes, rest in plan if rest}
    inside = (small.join(table.where("rest > 0"), F.col("source").eqNullSafe(F.col("name")))
              .withColumn("turn", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.lit(int(most) - 1) - F.col("passes")))))
              .select("number", "size", "place", (at_block + F.col("turn") * F.col("blocks")).alias("block")))
    _fill(inside, fills)
    _fill_with_long(inside, fills)
    # Blocks that the partial pass adds to the shards; documents of later ones join these.
    added = {n: min(blocks, max(1, f.steps[0][2] + 1 if f.steps else 1))
             for n, _, _, _, blocks, _, _ in plan if (f := fills.get(n))}
    quotas = small_table(spark, [(n, f.first, added[n], f.steps) for n, f in fills.items()],
                         f"number int, first double, added long, {STEPS}")
    table = settle(table.join(quotas, "number", "left"), "quotas")
    dealt = [passes * blocks + added.get(n, 0) for n, _, _, _, blocks, passes, _ in plan]
    tree = SplittingTree(dealt, max(1, math.ceil(sum(targets) / shard_size)), seed)
    counts = np.array(dealt, dtype=np.int64)

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def shards_of(number: pd.Series, block: pd.Series, blocks: pd.Series, passes: pd.Series, copies: pd.Series) -> pd.Series:
        times = copies.to_numpy()
        rows = np.repeat(np.arange(len(times)), times)
        turn = np.arange(len(rows)) - np.repeat(np.cumsum(times) - times, times)
        of = number.to_numpy()[rows]
        before, place = np.minimum(turn, passes.to_numpy()[rows]) * blocks.to_numpy()[rows], block.to_numpy()[rows]
        place = np.where(turn < passes.to_numpy()[rows], place, place % np.maximum(1, counts[of] - before))
        rank = _permuted(before + place, counts[of], seed)
        return pd.Series(np.split(tree.shard_of(of, rank), np.cumsum(times)[:-1]))

    # Spark would compute the shards once more to filter by them, in a second Python worker for each task.
    shards_of = shards_of.asNondeterministic()

    extra = F.coalesce((F.col("place") == F.col("first")).cast("int"), F.lit(0))
    for turn in range(max(1, int(most))):
        block = at_block + turn * F.col("blocks")
        extra += F.coalesce((_taken(F.col("steps"), F.col("size"), F.col("place"), block)
                             & ~F.col("place").eqNullSafe(F.col("first"))).cast("int"), F.lit(0))
    return (sized.join(table, F.col("source").eqNullSafe(F.col("name")))
            .withColumns({"copies": F.col("passes") + extra, "block": at_block})
            .select("row", "size", "source_size", "target", "place", "copies",
                    shards_of("number", "block", "blocks", "passes", "copies").alias("shards")))


def _crossing(rows: DataFrame, part: str, budget: str) -> DataFrame:
    """For each source the part, in order, in which its running size passes the
    budget, and what of the budget is ``left`` there."""
    sums = rows.groupBy("number", part).agg(F.sum("size").alias("size"), F.first(budget).alias("budget"))
    running = F.sum("size").over(Window.partitionBy("number").orderBy(part).rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    return (sums.withColumn("before", running - F.col("size"))
            .where((F.col("before") <= F.col("budget")) & (F.col("budget") < F.col("before") + F.col("size")))
            .select("number", part, (F.col("budget") - F.col("before")).alias("left")))


def mixed_rows(mixed: DataFrame, seed: int = 11) -> DataFrame:
    """The mix itself: the original rows, one for each copy, gathered by shard in random order."""
    copies = mixed.select("row", "place", F.posexplode("shards").alias("copy", "shard"))
    return (copies.withColumn("turn", unit_hash(seed, "place", "copy"))
            .repartition("shard").sortWithinPartitions("shard", "turn").select("row.*"))
