"""Drop lines that several documents share from all but one of them, reversibly.

An index knows which document holds which line. Documents can be added and
removed at any time; a removed document gives its lines back to the others.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, functions as F
from pyspark.sql.types import StructType

from millrace.llm.tables import groups_for, settle
from millrace.sources.tables import read_or_empty

LINE_SPACE = " \t\n\v\f\r"
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SLOTS = 4              # fingerprints in a bucket
MOST_MOVES = 500       # of fingerprints that make room for a new one
SPREAD = 0x5BD1E995    # turns a fingerprint into the step between its buckets


def line_digest(line: str, shortest: int) -> bytes | None:
    """128-bit digest of a line without outer white space and with a-z for A-Z; None if it is too short."""
    line = line.strip(LINE_SPACE)
    if len(line) < shortest:
        return None
    return hashlib.blake2b(line.encode().translate(LOWER), digest_size=16).digest()


class CuckooFilter:
    """A compact multiset of digests: tells how often one was put in, seldom too often, never too seldom.

    Each digest's fingerprint lies in one of two buckets, so it can be found and
    taken out again without the digest itself.
    """

    def __init__(self, slots: bytes):
        self.slots = np.frombuffer(slots, "<u2").tolist()
        self.free = self.slots.count(0)

    @classmethod
    def for_count(cls, count: int) -> CuckooFilter:
        buckets = 1 << max(2, int(np.ceil(np.log2(max(1, count) / (SLOTS * 0.85)))))
        return cls(bytes(2 * SLOTS * buckets))

    def __bytes__(self) -> bytes:
        return np.array(self.slots, "<u2").tobytes()

    def has_room(self, count: int) -> bool:
        return self.free - count > 0.1 * len(self.slots)

    def _places(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and both buckets of each digest, given as two 64-bit numbers."""
        prints = digests[:, 1] % np.uint64(0xFFFF) + np.uint64(1)
        last = np.uint64(len(self.slots) // SLOTS - 1)
        first = digests[:, 0] & last
        second = first ^ prints * np.uint64(SPREAD) & last
        return prints.astype(np.int64), first.astype(np.int64), second.astype(np.int64)

    def copies(self, digests: np.ndarray) -> np.ndarray:
        """How many copies of each digest the filter seems to hold."""
        prints, first, second = self._places(digests)
        table = np.array(self.slots, "<u2").reshape(-1, SLOTS)
        found = (table[first] == prints[:, None]).sum(1)
        return found + np.where(first != second, (table[second] == prints[:, None]).sum(1), 0)

    def add(self, digests: np.ndarray) -> np.ndarray:
        """Put digests in; returns the positions of those that found no place."""
        slots, last, left = self.slots, len(self.slots) // SLOTS - 1, []
        for n, (mark, *buckets) in enumerate(zip(*map(np.ndarray.tolist, self._places(digests)))):
            moved = []
            while True:
                at = next((slots.index(0, SLOTS * b, SLOTS * b + SLOTS) for b in buckets
                           if 0 in slots[SLOTS * b:SLOTS * b + SLOTS]), None)
                if at is not None:
                    slots[at] = mark
                    self.free -= 1
                    break
                if len(moved) == MOST_MOVES:
                    for at, mark in reversed(moved):      # as it was before
                        slots[at] = mark
                    left.append(n)
                    break
                at = SLOTS * buckets[-1] + len(moved) % SLOTS
                moved.append((at, slots[at]))
                slots[at], mark = mark, slots[at]
                buckets = [at // SLOTS ^ mark * SPREAD & last]
        return np.array(left, dtype=np.int64)

    def remove(self, digests: np.ndarray) -> np.ndarray:
        """Take one copy of each digest out; returns the positions of those that weren't there."""
        slots, left = self.slots, []
        for n, (mark, *buckets) in enumerate(zip(*map(np.ndarray.tolist, self._places(digests)))):
            at = next((slots.index(mark, SLOTS * b, SLOTS * b + SLOTS) for b in buckets
                       if mark in slots[SLOTS * b:SLOTS * b + SLOTS]), None)
            if at is None:
                left.append(n)
            else:
                slots[at] = 0
                self.free += 1
        return np.array(left, dtype=np.int64)


def _numbers(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 2)


class LineIndex:
    """Which documents hold which lines, in a shared folder.

    ``references`` is the exact table: one row for each line and document that an
    update added or removed. ``filters`` has cuckoo filters by shard of the lines;
    a line held by one document is in its filter once, a line held by more twice.
    So a filter tells new lines from known ones, and shared lines from single
    ones, and only lines that pass it are looked up in the exact table. Each update
    writes to a folder of its own. A row in ``updates``, written last, makes it
    count; one that stopped earlier can be repeated.

    Lines shorter than ``shortest`` code points take no part. ``shards`` stays the
    same for the life of an index; a shard should have some million lines at most.
    """

    REFERENCES = "key binary, document long, shard int, held boolean, number int"
    FILTERS = "shard int, slots binary"

    def __init__(self, spark: SparkSession, folder: str, shards: int = 64, shortest: int = 10):
        self.spark, self.folder, self.shards, self.shortest = spark, folder, shards, shortest

    def _stored(self, table: str, columns: str, updates: list[Row]) -> DataFrame:
        if not updates:
            return self.spark.createDataFrame([], columns)
        return self.spark.read.schema(columns).parquet(*[f"{self.folder}/{u.name}/{table}" for u in updates])

    def _state(self) -> tuple[int, DataFrame, DataFrame]:
        """Number of updates so far, the references of all and the filters of the last."""
        updates = read_or_empty(self.spark, f"{self.folder}/updates", "number int, name string").orderBy("number").collect()
        return (len(updates), self._stored("references", self.REFERENCES, updates),
                self._stored("filters", self.FILTERS, updates[-1:]))

    def _held_lines(self, docs: DataFrame, key: str, text: str, *kept: str) -> DataFrame:
        """``key`` of each different line of each document, with ``document``, ``shard`` and the columns ``kept``."""
        chosen = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("document"), text, *kept)
        schema = StructType([chosen.schema[n] for n in ("document", *kept)]).add("key", "binary")
        shortest = self.shortest

        def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, found = [], []
                for row, content in enumerate(batch.column(1).to_pylist()):
                    digests = {line_digest(line, shortest) for line in (content or "").split("\n")} - {None}
                    rows += [row] * len(digests)
                    found += digests
                others = [column.take(pa.array(rows, pa.int64())) for column in (batch.column(0), *batch.columns[2:])]
                yield pa.RecordBatch.from_arrays([*others, pa.array(found, pa.binary())], names=schema.names)

        return chosen.mapInArrow(lines, schema).withColumn(
            "shard", F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int"))

    @staticmethod
    def _copies(keys: DataFrame, filters: DataFrame) -> DataFrame:
        """Add ``copies``: how often the filters seem to hold each ``key``."""
        def probe(lines: pa.Table, filters: pa.Table) -> pa.Table:
            copies = np.zeros(len(lines), np.int64)
            for slots in filters.column("slots").to_pylist():
                copies += CuckooFilter(slots).copies(_numbers(lines.column("key")))
            return lines.append_column("copies", pa.array(copies))

        schema = StructType.fromJson(keys.schema.jsonValue()).add("copies", "long")
        return keys.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(probe, schema)

    def add(self, docs: DataFrame, key: str, text: str) -> None:
        """Add documents. One that is there already changes nothing, so repeated rows don't either."""
        self._update(docs, key, text, held=True)

    def remove(self, docs: DataFrame, key: str, text: str) -> None:
        """Remove documents, given with the text they were added with. Others are left alone."""
        self._update(docs, key, text, held=False)

    def _update(self, docs: DataFrame, key: str, text: str, held: bool) -> None:
        last, references, filters = self._state()
        name = uuid.uuid4().hex
        (self._held_lines(docs, key, text).distinct()
         .withColumns({"held": F.lit(held), "number": F.lit(last + 1)})
         .write.parquet(f"{self.folder}/{name}/references"))
        batch = self.spark.read.schema(self.REFERENCES).parquet(f"{self.folder}/{name}/references")
        # Only lines that a filter knows can have earlier references.
        known = self._copies(batch.select("key", "shard").distinct(), filters).where("copies > 0").select("key")
        earlier = references.join(known, "key", "left_semi")
        now = F.max_by("held", "number")
        before = F.coalesce(F.max_by("held", F.when(F.col("number") <= last, F.col("number"))), F.lit(False))
        lines = (earlier.unionByName(batch).groupBy("shard", "key", "document")
                 .agg(before.alias("before"), now.alias("now")).groupBy("shard", "key")
                 .agg(F.count_if("before").alias("before"), F.count_if("now").alias("now")))
        change = F.least("now", F.lit(2)) - F.least("before", F.lit(2))
        changed = lines.select("shard", "key", change.cast("int").alias("change")).where("change != 0")

        def refill(changes: pa.Table, filters: pa.Table) -> pa.Table:
            tables = [CuckooFilter(slots) for slots in filters.column("slots").to_pylist()]
            shard = (changes if len(changes) else filters).column("shard")[0]
            digests, change = _numbers(changes.column("key")), changes.column("change").to_numpy()
            gone = np.repeat(digests, np.maximum(-change, 0), axis=0)
            for table in tables:
                gone = gone[table.remove(gone)]
            new = np.repeat(digests, np.maximum(change, 0), axis=0)
            if tables and tables[-1].has_room(len(new)):
                new = new[tables[-1].add(new)]
            while len(new):
                tables.append(CuckooFilter.for_count(max([len(new), *[len(t.slots) for t in tables]])))
                new = new[tables[-1].add(new)]
            return pa.table({"shard": pa.array([shard.as_py()] * len(tables), pa.int32()),
                             "slots": pa.array(map(bytes, tables), pa.binary())})

        changed.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(refill, self.FILTERS).write.parquet(
            f"{self.folder}/{name}/filters")
        self.spark.createDataFrame([(last + 1, name)], "number int, name string").coalesce(1).write.mode(
            "append").parquet(f"{self.folder}/updates")

    def without_shared_lines(self, docs: DataFrame, key: str, text: str, group_rows: int = 2000) -> DataFrame:
        """Each document without the lines that a document with a smaller key holds.

        Returns ``key``, ``n_lines`` before, ``n_dropped`` and the remaining
        ``text``, one row for each of ``docs``. A null or empty text is one empty
        line. The document that keeps a line keeps all its copies of it. A document
        without a key loses nothing. The index decides, so the documents should be
        in it. A line that very many documents hold is looked up once for each
        group of about ``group_rows`` documents, never gathered by line.
        """
        _, references, filters = self._state()
        groups = groups_for(docs.count(), group_rows)
        dealt = docs.select(F.col(key).alias("document"), F.col(text).alias("text"),
                            F.pmod(F.xxhash64(key), F.lit(groups)).alias("group"))
        lines = self._held_lines(dealt, "document", "text", "group").select("shard", "key", "group").distinct()
        shared = settle(self._copies(lines, filters).where("copies > 1"), "shared_lines")
        holders = (references.join(shared.select("key").distinct(), "key", "left_semi")
                   .groupBy("key", "document").agg(F.max_by("held", "number").alias("held")).where("held")
                   .groupBy("key").agg(F.count("*").alias("holders"), F.min("document").alias("first")))
        owners = shared.join(holders.where("holders > 1"), "key").select("group", "key", "first")
        shortest = self.shortest

        def drop(documents: pa.Table, owners: pa.Table) -> pa.Table:
            first = dict(zip(owners.column("key").to_pylist(), owners.column("first").to_pylist()))
            counts, dropped, texts = [], [], []
            for document, content in zip(documents.column("document").to_pylist(), documents.column("text").to_pylist()):
                all_lines = (content or "").split("\n")
                kept = [line for line in all_lines if document is None
                        or first.get(line_digest(line, shortest), document) == document]
                counts.append(len(all_lines))
                dropped.append(len(all_lines) - len(kept))
                texts.append("\n".join(kept))
            return pa.table({key: documents.column("document"), "n_lines": pa.array(counts, pa.int64()),
                             "n_dropped": pa.array(dropped, pa.int64()), "text": pa.array(texts, pa.string())})

        schema = StructType([docs.schema[key]]).add("n_lines", "long").add("n_dropped", "long").add("text", "string")
        return dealt.groupBy("group").cogroup(owners.groupBy("group")).applyInArrow(drop, schema)
