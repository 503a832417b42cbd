"""Phrases whose words occur together more often than their frequencies suggest.

Occurrences are kept as relations sorted by place, one row for each block of texts.
Longer phrases come from joining a relation with itself: two phrases at adjacent
places of a piece, which share all but their outer words, make one that is a word
longer. Only phrases that are frequent in the whole language go on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window, functions as F

from millrace.llm.shingles import mix
from millrace.llm.tables import giving_memory_back, groups_for, settle
from millrace.llm.word_blocks import word_blocks

# A-Z become a-z, and a full stop stands for everything that ends a piece.
PIECE_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else 0x2E if b in b".,;:!?\n\v\f\r" else 0x20 if b == 0x09 else b
                    for b in range(256))
GAP = b"."

BLOCK_WORDS = 1_000_000        # words of the texts in one row of a relation
BUCKET_WORDS = 4_000_000       # words of all texts for each bucket of pairs that are counted together

RELATION = "block long, lang string, places binary, ids binary"
COUNTED_WORDS = "lang string, block long, found binary, word array<string>, a array<long>, id array<long>"
COUNTED_PAIRS = "lang string, block long, found binary, left array<long>, right array<long>, a array<long>, id array<long>"


def _packed(numbers: np.ndarray, kind: str = "<i4") -> bytes:
    return zstandard.compress(numbers.astype(kind).tobytes(), 1)


def _unpacked(numbers: bytes, kind: str = "<i4") -> np.ndarray:
    return np.frombuffer(zstandard.decompress(numbers), kind)


def words_and_gaps(text: bytes) -> list[bytes]:
    """The words of a text, with a full stop after each piece."""
    return (text.translate(PIECE_BYTES).replace(GAP, b" . ") + b" .").split()


@giving_memory_back
def _word_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as relations: at each place the number of its word, 0 between pieces; and the words with their counts.

    The different words of a block are one text, divided by blanks, so that they move between tasks as a single value.
    """
    for rows, lengths, numbers, words in word_blocks(batches, words_and_gaps, (GAP,), BLOCK_WORDS):
        langs = rows.column("lang").combine_chunks().dictionary_encode()
        of_word = np.repeat(langs.indices.to_numpy(), lengths)
        every_word = pa.array(words, pa.binary())
        for number, lang in enumerate(langs.dictionary.to_pylist()):
            used, places, counts = np.unique(np.append(0, numbers[of_word == number]), return_inverse=True,
                                             return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang]), "places": pa.array([_packed(places[1:])]),
                "words": pa.array([b" ".join(every_word.take(pa.array(used[1:])).to_pylist())]).cast(pa.string()),
                "counts": pa.array([_packed(counts[1:])]), "size": pa.array([counts[1:].sum()], pa.int64())})


def _pairs(places: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Join the phrases of a relation with those one place later.

    Returns the different pairs' left and right phrases, their counts and, at each
    place, the number of its pair, 0 where there is none.
    """
    at = _unpacked(places).astype(np.int64)
    left, right = at[:-1], at[1:]
    joined = np.flatnonzero((left > 0) & (right > 0))
    width = int(at.max(initial=0)) + 1
    pairs, numbers, counts = np.unique(left[joined] * width + right[joined], return_inverse=True, return_counts=True)
    paired = np.zeros(len(at), dtype=np.int64)
    paired[joined] = numbers + 1
    return pairs // width, pairs % width, counts, paired


def _pairs_by_bucket(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The different pairs of adjacent phrases in each block, dealt into ``buckets`` by a hash of the pair.

    A row has all of a block's pairs in one bucket: left and right phrase, count and number in the block.
    """
    @giving_memory_back
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block, lang, places, ids = [column[row].as_py() for column in batch.columns]
                left, right, counts, _ = _pairs(places)
                ids = np.append(0, np.frombuffer(ids, "<i8"))
                pairs = np.stack([ids[left], ids[right], counts, np.arange(1, len(counts) + 1)])
                bucket = (mix(mix(pairs[0].astype(np.uint64)) ^ pairs[1].astype(np.uint64)) % np.uint64(buckets)).astype(int)
                pairs = pairs[:, np.argsort(bucket, kind="stable")]
                ends = np.cumsum(np.bincount(bucket, minlength=buckets))
                parts = [(n, part) for n, part in enumerate(np.split(pairs, ends[:-1], axis=1)) if part.size]
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(parts), pa.string()), "bucket": pa.array([n for n, _ in parts], pa.int64()),
                    "block": pa.array([block] * len(parts), pa.int64()),
                    "pairs": pa.array([_packed(part, "<i8") for _, part in parts], pa.binary())})

    return dealt


def _words_by_bucket(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The different words of each block with their counts and numbers, dealt into ``buckets`` by a checksum."""
    @giving_memory_back
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block, lang, words, counts = [column[row].as_py() for column in batch.columns]
                words = words.encode().split()
                bucket = np.fromiter((crc32(w) % buckets for w in words), np.int64, len(words))
                order = np.argsort(bucket, kind="stable")
                used, sizes = np.unique(bucket, return_counts=True)
                ends = np.append(0, np.cumsum(sizes))
                by_bucket = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words, pa.binary()).take(pa.array(order)))
                counted = np.stack([_unpacked(counts)[order], order + 1])
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(used), pa.string()), "bucket": pa.array(used),
                    "block": pa.array([block] * len(used), pa.int64()),
                    "words": pc.binary_join(by_bucket, b" ").cast(pa.string()),
                    "counted": pa.array([_packed(counted[:, begin:end]) for begin, end in zip(ends, ends[1:])], pa.binary())})

    return dealt


def _chosen(rows: pa.Table, sizes: np.ndarray, numbers: np.ndarray, key: np.ndarray, totals: np.ndarray,
            least: int) -> tuple[np.ndarray, pa.Table]:
    """Which keys are frequent, and for each row's block the numbers and ids of its frequent ones.

    Entries of ``key``, each key's place in ``totals``, belong to the rows by ``sizes``.
    """
    frequent = totals >= least
    ids = np.where(frequent, np.cumsum(frequent) + (rows.column("bucket")[0].as_py() << 32), 0)
    own, ends, found = ids[key], np.cumsum(sizes), []
    for begin, end in zip([0, *ends], ends):
        kept = np.flatnonzero(own[begin:end]) + begin
        found.append(_packed(np.stack([numbers[kept], own[kept]]), "<i8") if len(kept) else None)
    replies = pa.table({"lang": rows.column("lang"), "block": rows.column("block"), "found": pa.array(found, pa.binary())})
    return ids, replies.filter(pa.array([f is not None for f in found]))


def _with_phrases(replies: pa.Table, lang: str, **phrases: pa.Array) -> pa.Table:
    """The replies to blocks and one row without block for the frequent phrases themselves."""
    whole = {name: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for name, v in phrases.items()}
    own = pa.table({"lang": pa.array([lang]), "block": pa.array([None], pa.int64()), "found": pa.array([None], pa.binary()), **whole})
    return pa.concat_tables([replies, own], promote_options="default")


def _count_words(least: int) -> Callable[[pa.Table], pa.Table]:
    """Add up the words of one language and bucket over all blocks and give the frequent ones an id within the language."""
    def counted(rows: pa.Table) -> pa.Table:
        words = pc.split_pattern(rows.column("words"), " ").combine_chunks()
        counts, numbers = np.concatenate([_unpacked(part).reshape(2, -1) for part in rows.column("counted").to_pylist()], axis=1)
        coded = words.flatten().dictionary_encode()
        key, totals = coded.indices.to_numpy(), np.zeros(len(coded.dictionary), dtype=np.int64)
        np.add.at(totals, key, counts)
        ids, replies = _chosen(rows, words.value_lengths().to_numpy(), numbers, key, totals, least)
        kept = np.flatnonzero(ids)
        return _with_phrases(replies, rows.column("lang")[0].as_py(), word=coded.dictionary.take(pa.array(kept)),
                             a=pa.array(totals[kept]), id=pa.array(ids[kept]))

    return counted


def _count_pairs(least: int) -> Callable[[pa.Table], pa.Table]:
    """Add up the pairs of one language and bucket over all blocks and give the frequent ones an id within the language."""
    def counted(rows: pa.Table) -> pa.Table:
        parts = [_unpacked(part, "<i8").reshape(4, -1) for part in rows.column("pairs").to_pylist()]
        left, right, counts, numbers = np.concatenate(parts, axis=1)
        order = np.lexsort((right, left))
        fresh = np.append(True, (np.diff(left[order]) != 0) | (np.diff(right[order]) != 0))
        key = np.empty(len(order), dtype=np.int64)
        key[order] = np.cumsum(fresh) - 1
        totals = np.add.reduceat(counts[order], np.flatnonzero(fresh))
        ids, replies = _chosen(rows, np.array([part.shape[1] for part in parts]), numbers, key, totals, least)
        kept = np.flatnonzero(ids)
        first = order[fresh][kept]
        return _with_phrases(replies, rows.column("lang")[0].as_py(), left=pa.array(left[first]), right=pa.array(right[first]),
                             a=pa.array(totals[kept]), id=pa.array(ids[kept]))

    return counted


def _semi_join(relation: DataFrame, counted: DataFrame, paired: bool) -> DataFrame:
    """The occurrences of a relation, or of its pairs, that are of a frequent phrase.

    ``counted`` has in ``found`` the numbers and ids of the frequent phrases of each ``block``.
    """
    def keep(rows: pa.Table, phrases: pa.Table) -> pa.Table:
        if not len(rows) or not len(phrases):
            return pa.table({name: pa.array([], kind) for name, kind in (
                ("block", pa.int64()), ("lang", pa.string()), ("places", pa.binary()), ("ids", pa.binary()))})
        places = rows.column("places")[0].as_py()
        places = _pairs(places)[3] if paired else _unpacked(places)
        numbers, ids = np.concatenate([_unpacked(f, "<i8").reshape(2, -1) for f in phrases.column("found").to_pylist()], axis=1)
        renumbered = np.zeros(int(places.max(initial=0)) + 1, dtype=np.int32)
        renumbered[numbers] = np.arange(1, len(numbers) + 1)
        return pa.table({"block": rows.column("block"), "lang": rows.column("lang"),
                         "places": pa.array([_packed(renumbered[places])]),
                         "ids": pa.array([ids.astype("<i8").tobytes()])})

    return relation.select("block", "lang", "places").groupBy("block").cogroup(
        counted.where("block is not null").select(F.col("block").alias("of_block"), "found").groupBy("of_block")).applyInArrow(keep, RELATION)


def find_collocations(docs: DataFrame, text: str, lang: str, least: int = 100, longest: int = 5,
                      most: int = 2000) -> DataFrame:
    """The phrases of each language that stick together most.

    Words are what white space separates within a piece; punctuation and line ends
    divide pieces. A phrase has two to ``longest`` words and occurs at least
    ``least`` times. Cut in two, its score is 1000 times how often it occurs for
    each time that its parts would meet by chance, rounded down; the cut with the
    lowest score counts, the first of equal ones. Phrases that occur only within one
    longer phrase are left out.

    Returns for each language the first ``most``: ``lang``, ``rank``, ``phrase``, its
    count ``a``, those of its parts ``l`` and ``r``, the language's words ``n`` and
    ``score``. Ties go to the more frequent phrase, then in byte order. A null text
    has no words and a null language is ``und``; repeated rows count each time; an
    empty table gives no rows.
    """
    texts = settle(
        docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                    F.col(text).cast("binary").alias("text"))
        .mapInArrow(_word_places, "lang string, places binary, words string, counts binary, size long")
        .withColumn("block", F.monotonically_increasing_id()), "word_places")
    sizes = texts.groupBy("lang").agg(F.sum("size").alias("n"))
    buckets = groups_for(sizes.agg(F.sum("n")).first()[0] or 0, BUCKET_WORDS)
    words = texts.select("block", "lang", "words", "counts").mapInArrow(
        _words_by_bucket(buckets), "lang string, bucket long, block long, words string, counted binary")
    counted = settle(words.groupBy("lang", "bucket").applyInArrow(_count_words(least), COUNTED_WORDS), "frequent_words")
    frequent = counted.where("block is null").select("lang", F.inline(F.arrays_zip("word", "a", "id")))
    relation = _semi_join(texts, counted, paired=False)
    phrases = frequent.select("lang", "id", F.col("word").alias("phrase"), F.col("word").alias("last"), "a")
    known, candidates = phrases.select("lang", "phrase", "a"), None
    for _ in range(2, longest + 1):
        relation = settle(relation, "phrase_places")
        pairs = relation.mapInArrow(_pairs_by_bucket(buckets), "lang string, bucket long, block long, pairs binary")
        counted = settle(pairs.groupBy("lang", "bucket").applyInArrow(_count_pairs(least), COUNTED_PAIRS), "frequent_pairs")
        frequent = counted.where("block is null").select("lang", F.inline(F.arrays_zip("left", "right", "a", "id")))
        relation = _semi_join(relation, counted, paired=True)
        # A phrase is whole within a longer one if that occurs as often.
        around = (frequent.select("lang", F.explode(F.array("left", "right")).alias("id"), "a")
                  .groupBy("lang", "id").agg(F.max("a").alias("around")))
        if candidates is not None:
            candidates = candidates.unionByName(_standing_alone(phrases, around))
        else:
            candidates = phrases.select("lang", "phrase", "a").limit(0)
        begins, ends = [phrases.select("lang", F.col("id").alias(side), part)
                        for side, part in (("left", "phrase"), ("right", "last"))]
        phrases = settle(
            frequent.join(begins, ["lang", "left"]).join(ends, ["lang", "right"])
            .select("lang", "id", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "a"), "phrases")
        known = known.unionByName(phrases.select("lang", "phrase", "a"))
    candidates = candidates.unionByName(phrases.select("lang", "phrase", "a"))

    part = F.split("phrase", " ")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.size(part) - 1)).alias("cut")).select(
        "*", F.array_join(F.slice(part, F.lit(1), F.col("cut")), " ").alias("first"),
        F.array_join(F.slice(part, F.col("cut") + 1, F.size(part)), " ").alias("rest"))

    def counted(name: str, count: str) -> DataFrame:
        return known.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))

    def exact(name: str) -> Column:
        return F.col(name).cast("decimal(16,0)")

    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * exact("a") * exact("n"), exact("l") * exact("r"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (cuts.join(counted("first", "l"), ["lang", "first"]).join(counted("rest", "r"), ["lang", "rest"])
            .join(sizes, "lang").withColumn("score", score)
            .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
            .select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def _standing_alone(phrases: DataFrame, around: DataFrame) -> DataFrame:
    """Phrases that also occur outside every longer frequent phrase."""
    return (phrases.join(around, ["lang", "id"], "left").where("around is null or around < a").select("lang", "phrase", "a"))
