"""Near-duplicate documents by SuperMinHash signatures, confirmed on full shingle sets.

Texts with the same set of shingles form a class, of which only one goes on. Bands
of the class signatures lead to buckets. In every bucket each class is compared
with the bucket's leaders, and confirmed links join classes to components. While
that links most of what is still apart, new leaders are chosen. Classes that then
stand outside their bucket's largest component are compared with the members of
other components there, as far as size, sketch and the shingles that hardly any
class has leave room for a link. So no link that a bucket holds is lost to the
components, and pairs within a component aren't compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import StructType

from millrace.llm.components import connected
from millrace.llm.shingles import MULTIPLIER, mix, shingle_sets
from millrace.llm.tables import BATCHES, giving_memory_back, settle


@dataclass(frozen=True)
class Likeness:
    """Two sets are alike if they share ``percent`` of their union.

    With 32 bands of 8 values, a pair just at 85 percent meets in a bucket with a
    chance of 0.99996, and one at 50 percent with 0.12.
    """
    percent: int = 85
    shingle_words: int = 5
    bands: int = 32
    rows: int = 8


def super_minhash(shingles: np.ndarray, bounds: np.ndarray, width: int, at_once: int = 1 << 14) -> np.ndarray:
    """Signatures of ``width`` values for many sets.

    Each element deals the values 0+r, 1+r, 2+r, ... to the places in an order of
    its own, and each place keeps its smallest. A set is done as soon as all its
    places are below the next value, which is after few steps for larger sets.
    Elements take turns of ``at_once``, so memory doesn't grow with the sets.
    """
    owners = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    least = np.full((len(bounds) - 1, width), np.iinfo(np.uint64).max, dtype=np.uint64)
    for begin in range(0, len(shingles), at_once):
        elements, rows = shingles[begin:begin + at_once], owners[begin:begin + at_once]
        first = rows[0]
        part, rows = least[first:rows[-1] + 1], rows - first
        places = np.tile(np.arange(width, dtype=np.uint16), (len(elements), 1))
        active = np.arange(len(elements))
        for step in range(width):
            waiting = part.max(axis=1) >= np.uint64(step << 32)
            active = active[waiting[rows[active]]]
            if not len(active):
                break
            draw = mix(elements[active] + np.uint64((step + 1) * MULTIPLIER & 0xFFFFFFFFFFFFFFFF))
            chosen = step + ((draw >> np.uint64(32)) * np.uint64(width - step) >> np.uint64(32)).astype(np.int64)
            place = places[active, chosen]
            places[active, chosen] = places[active, step]
            np.minimum.at(part.reshape(-1), rows[active] * width + place,
                          np.uint64(step << 32) | draw & np.uint64(0xFFFFFFFF))
    return least


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.reshape(-1)))


def _signatures(texts: DataFrame, like: Likeness) -> DataFrame:
    """For each row: the size of its text's set, two checksums of the set,
    its bands and a sketch with one bit of each value of the signature."""
    schema = StructType(texts.select("key", "mark_a", "mark_b").schema.fields + StructType.fromDDL(
        "size long, sum long, mark long, bands array<long>, sketch array<long>").fields)
    band_salt = mix(np.arange(like.bands, dtype=np.uint64) + np.uint64(1))

    @giving_memory_back
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, shingles, bounds in shingle_sets(batch.column("text"), like.shingle_words):
                sizes = np.diff(bounds)
                sums, marks = (np.where(sizes > 0, np.add.reduceat(np.append(v, np.uint64(0)), bounds[:-1]), np.uint64(0))
                               for v in (shingles, mix(shingles ^ np.uint64(MULTIPLIER))))
                least = super_minhash(shingles, bounds, like.bands * like.rows).reshape(-1, like.bands, like.rows)
                bands = np.zeros(least.shape[:2], dtype=np.uint64) + band_salt
                for n in range(like.rows):
                    bands = mix(bands + least[:, :, n])
                bits = np.packbits((least & np.uint64(1)).astype(bool).reshape(len(sizes), -1), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(rows.start, rows.stop - rows.start).select(["key", "mark_a", "mark_b"]).columns,
                     pa.array(sizes, pa.int64()),
                     pa.array(sums.view(np.int64)), pa.array(marks.view(np.int64)),
                     _lists(bands.view(np.int64)), _lists(bits.view(np.int64))], names=schema.names)

    return texts.mapInArrow(signed, schema)


def _sets(texts: DataFrame, like: Likeness) -> DataFrame:
    """The checksums of each text's set and the set itself, six bytes for each shingle."""
    @giving_memory_back
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, shingles, bounds in shingle_sets(batch.column(0), like.shingle_words):
                short = shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:]
                sets = [short[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                padded = np.append(shingles, np.uint64(0))
                sums = np.where(np.diff(bounds) > 0, np.add.reduceat(padded, bounds[:-1]), np.uint64(0))
                yield pa.RecordBatch.from_arrays([pa.array(sums.view(np.int64)), pa.array(sets, pa.binary())],
                                                 names=["sum", "shingles"])

    return texts.select("text").mapInArrow(packed, "sum long, shingles binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, like: Likeness) -> DataFrame:
    """Those pairs (a, b) whose full sets are alike."""
    @giving_memory_back
    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for left, right in zip(batch.column(2), batch.column(3)):
                one, two = (np.frombuffer(s.as_buffer(), dtype="V6") for s in (left, right))
                shared = len(one) + len(two) - len(np.unique(_wide(np.concatenate([one, two]))))
                kept.append(100 * shared >= like.percent * (len(one) + len(two) - shared))
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    two = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "left", "right").mapInArrow(alike, "a long, b long")


def _wide(short: np.ndarray) -> np.ndarray:
    """Six-byte numbers as 64-bit ones."""
    wide = np.zeros((len(short), 8), dtype=np.uint8)
    wide[:, :6] = short.view(np.uint8).reshape(-1, 6)
    return wide.view(np.uint64).reshape(-1)


def _could_be_alike(like: Likeness, one: str, two: str) -> Column:
    """Whether sizes and sketches of two classes leave room for a link.

    Alike sets can't differ much in size, and the sketches of two sets agree in a
    bit with a chance of (1 + likeness) / 2. The limit stands five standard
    deviations below what a pair just alike has; it misses one in three million.
    """
    bits, chance = like.bands * like.rows, (1 + like.percent / 100) / 2
    least = math.floor(bits * chance - 5 * math.sqrt(bits * chance * (1 - chance)))
    apart = sum((F.bit_count(F.get(f"{one}.sketch", F.lit(n)).bitwiseXOR(F.get(f"{two}.sketch", F.lit(n))))
                 for n in range(bits // 64)), F.lit(0))
    sizes = 100 * F.least(f"{one}.size", f"{two}.size") >= like.percent * F.greatest(f"{one}.size", f"{two}.size")
    return sizes & (apart <= bits - least)


def _links(classes: DataFrame, sets_of, like: Likeness) -> DataFrame:
    """Confirmed links that connect all alike classes which share a bucket."""
    buckets = classes.select(F.struct("node", "size", "sketch").alias("own"), F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1").select("bucket")
    buckets = settle(buckets.join(shared, "bucket"), "buckets")
    sets = settle(sets_of(buckets.select("own.node").distinct()), "sets", BATCHES)
    links, rest, turn = None, buckets, 0
    while True:
        # Like buckets choose alike, so a class meets few leaders; each turn has others.
        order = F.xxhash64(F.pmod("bucket", F.lit(3)), F.lit(turn), "own.node")
        leaders = (buckets if links is None else buckets.join(rest.select("bucket").distinct(), "bucket", "left_semi")
                   ).groupBy("bucket").agg(F.min_by("own", order).alias("leader"))
        pairs = (rest.join(leaders, "bucket").where("own.node != leader.node").where(_could_be_alike(like, "own", "leader"))
                 .select(F.col("own.node").alias("a"), F.col("leader.node").alias("b")).distinct())
        found = settle(_confirmed(pairs, sets, like), "found", BATCHES)
        links = found if links is None else links.union(found)
        placed = settle(buckets.withColumn("node", F.col("own.node")).join(connected(links), "node", "left")
                        .select("bucket", "own", F.coalesce("root", "node").alias("root")), "placed")
        # The largest component of each bucket, and what stands outside of it.
        parts = placed.groupBy("bucket", "root").agg(F.count("*").alias("part"))
        largest = parts.groupBy("bucket").agg(F.max_by("root", F.struct("part", "root")).alias("main"),
                                              F.count("*").alias("parts")).where("parts > 1").drop("parts")
        rest = settle(placed.join(largest, "bucket").where("root != main").drop("main"), "outside")
        turn += 1
        if 2 * found.count() < rest.select("own.node").distinct().count() or found.isEmpty():
            break
    return links.union(settle(_confirmed(_pairs_apart(classes, placed, rest, sets, like), sets, like), "found", BATCHES))


def _held_by_few(sets: DataFrame) -> DataFrame:
    """How many shingles only the classes ``a`` and ``b`` have, or only one class, which then is both."""
    @giving_memory_back
    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                nodes, shingles = batch.slice(at, 256).columns
                counts = pc.binary_length(shingles).to_numpy() // 6
                wide = _wide(np.frombuffer(b"".join(shingles.to_pylist()), dtype="V6"))
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(nodes.to_numpy(), counts)), pa.array(wide.view(np.int64))],
                                                 names=["node", "shingle"])

    return (sets.select("node", "shingles").mapInArrow(single, "node long, shingle long").groupBy("shingle")
            .agg(F.min("node").alias("a"), F.max("node").alias("b"), F.count("*").alias("holders")).where("holders <= 2")
            .groupBy("a", "b").agg(F.count("*").alias("shared")))


def _pairs_apart(classes: DataFrame, placed: DataFrame, rest: DataFrame, sets: DataFrame, like: Likeness) -> DataFrame:
    """Pairs of ``rest`` and other components of its buckets that could be alike.

    Two classes share at most the shingles of either that three or more classes
    have, and those that only these two have. In a large group of similar texts
    that rules out most pairs, and many classes altogether, by counts alone.
    """
    others = placed.join(rest.select("bucket").distinct(), "bucket", "left_semi")
    nodes = others.select("own.node").distinct()
    few = settle(_held_by_few(sets.join(nodes, "node", "left_semi")), "held_by_few", BATCHES)
    rare = (few.select(F.explode(F.array_distinct(F.array("a", "b"))).alias("node"), "shared")
            .groupBy("node").agg(F.sum("shared").alias("rare")))
    counted = settle(classes.join(nodes, "node", "left_semi").join(rare, "node", "left").select(
        "node", F.struct("node", "size", "sketch", "bands", (F.col("size") - F.coalesce("rare", F.lit(0))).alias("common"))
        .alias("own")), "counted")

    def enough(one: str, two: str, more: Column) -> Column:
        return ((100 + like.percent) * (F.least(f"{one}.common", f"{two}.common") + more)
                >= like.percent * (F.col(f"{one}.size") + F.col(f"{two}.size")))

    able = counted.where(100 * F.col("own.common") >= like.percent * F.col("own.size"))
    one, two = (rows.select("bucket", "root", "own.node").join(able, "node").drop("node") for rows in (rest, others))
    two = two.select("bucket", F.col("root").alias("other_root"), F.col("own").alias("other"))
    # A pair that shares several buckets is taken in one of them.
    once = F.col("bucket") == F.array_min(F.array_intersect("own.bands", "other.bands"))
    in_buckets = (one.join(two, "bucket").where("root != other_root")
                  .where(_could_be_alike(like, "own", "other") & enough("own", "other", F.lit(0)) & once)
                  .select(F.least("own.node", "other.node").alias("a"), F.greatest("own.node", "other.node").alias("b")))
    left, right = (counted.select(F.col("node").alias(end), F.col("own").alias(name)) for end, name in (("a", "left"), ("b", "right")))
    by_few = few.where("a != b").join(left, "a").join(right, "b").where(enough("left", "right", F.col("shared"))).select("a", "b")
    return in_buckets.union(by_few).distinct()


def _marked(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Each row with its key, text and two checksums by which it can be found again."""
    return docs.select("*", F.xxhash64(F.lit(1), key, text).alias("mark_a"), F.xxhash64(F.lit(2), text, key).alias("mark_b"))


def _grouped(docs: DataFrame, key: str, text: str, like: Likeness) -> DataFrame:
    """Each row's key, marks and set size, the root of its component and the smallest key there."""
    texts = _marked(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "key", "text")
    signed = settle(_signatures(texts, like), "signatures", BATCHES)
    same = ["size", "sum", "mark"]
    classes = settle(signed.where("size > 0").groupBy(same).agg(
        F.min("key").alias("least"), F.first("bands").alias("bands"),
        F.first("sketch").alias("sketch"))
        .withColumn("node", F.monotonically_increasing_id()), "classes")

    def sets_of(nodes: DataFrame) -> DataFrame:
        wanted = classes.join(nodes, "node").select("node", "sum")
        return _sets(texts, like).join(wanted, "sum").groupBy("node").agg(F.first("shingles").alias("shingles"))

    roots = connected(_links(classes, sets_of, like))
    placed = classes.join(roots, "node", "left").select(*same, "least", F.coalesce("root", "node").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("least").alias("component"))
    found = placed.join(smallest, "root").select(*same, "root", "component")
    return signed.drop("bands", "sketch").join(found, same, "left")


def group_near_copies(docs: DataFrame, key: str, text: str, like: Likeness = Likeness()) -> DataFrame:
    """Return one row per document: ``key``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked if their sets of word shingles are alike, and
    ``component_id`` is the smallest key that links lead to, the document's own
    included. ``kept`` tells whether that is its own key; rows that repeat a kept
    key are kept too. Words are runs without white space, with A-Z lower-cased.
    Null texts and texts without words have no shingles and no links. Null keys
    count only where a component has no other.
    """
    return _grouped(docs, key, text, like).select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("key")).alias("component_id")
    ).withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))


def drop_near_copies(docs: DataFrame, key: str, text: str, like: Likeness = Likeness()) -> DataFrame:
    """Keep exactly one row of each group of near copies, the one with the smallest key.

    Rows without words stay, each key and text once. All columns stay as they are.
    """
    grouped = _grouped(docs, key, text, like)
    first = F.min(F.struct(F.col("key").isNull(), "key", "mark_a", "mark_b")).alias("first")
    wordless = F.when(F.col("size") == 0, F.col("mark_a"))
    winners = grouped.groupBy("root", wordless.alias("apart")).agg(first).select("first.mark_a", "first.mark_b")
    rows = _marked(docs.select(F.struct("*").alias("row")), f"row.`{key}`", f"row.`{text}`")
    again = Window.partitionBy("mark_a", "mark_b").orderBy("mark_a")
    return (rows.join(winners, ["mark_a", "mark_b"], "left_semi")
            .withColumn("n", F.row_number().over(again)).where("n = 1").select("row.*"))
