"""Cut tokenized texts into pieces and pack them into sequences of fixed length."""

from __future__ import annotations

import os
from collections.abc import Iterator
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from millrace.llm.tables import BATCHES, giving_memory_back, groups_for, settle, trim_memory, unit_hash

# Words kept with their ids in each Python worker; a full table is started anew.
REMEMBERED_WORDS = 1_000_000
# Words of letters encoded together.
LINE_WORDS = 200
# Texts whose words are looked up together.
TEXTS_AT_ONCE = 1024


def _parts(word: str) -> tuple[str, str]:
    """A word of letters in lower case and the stops after it; other words whole.

    Capital sigma stays as it is, since its lower case depends on its place, and so
    do letters whose lower case has marks, which take part in splitting the word.
    """
    body = word.rstrip(".,")
    lower = body.lower()
    return (lower, word[len(body):]) if body.isalpha() and lower.isalpha() and "\u03a3" not in body else (word, "")


class WordTokens:
    """Token ids of texts, looked up by word.

    For tokenizers that ignore case and whose tokens hold no white space, nor
    letters together with punctuation: a word's ids then don't depend on its
    neighbours, so each is encoded only once.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"     # the tasks already share out the cores
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {"": b""}
        vocabulary, suffix = self.tokenizer.get_vocab(), self.tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        if suffix:
            self.ends_word[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True
        del vocabulary
        trim_memory()           # reading the file takes several times what the tokenizer keeps

    def _encode(self, parts: list[str]) -> list[np.ndarray]:
        return [np.array(coded.ids, dtype="<u4")
                for coded in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def _remember(self, parts: set[str]) -> None:
        """Encode new parts: words of letters many at a time, cut again at the tokens that end a word."""
        words, single = [p for p in parts if p.isalpha()], [p for p in parts if not p.isalpha()]
        lines = [words[at:at + LINE_WORDS] for at in range(0, len(words), LINE_WORDS)]
        for line, ids in zip(lines, self._encode([" ".join(line) for line in lines])):
            cuts = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            if len(cuts) == len(line):
                coded = ids.tobytes()
                self.known.update(zip(line, map(coded.__getitem__, map(slice, [0, *cuts], cuts))))
            else:
                single += line
        self.known.update(zip(single, map(np.ndarray.tobytes, self._encode(single))))

    def _look_up(self, parts: pa.Array) -> pa.Array:
        """Ids of words, or of parts of ASCII words, each encoded when it is first seen."""
        coded = parts.dictionary_encode()
        different = coded.dictionary.to_pylist()
        new = [part for part in different if part not in self.known]
        cut = [(word, *_parts(word)) for word in new if not word.isascii()]
        self._remember({part for part in new if part.isascii()}.union(
            part for _, *both in cut for part in both if part not in self.known))
        for word, body, tail in cut:
            self.known[word] = self.known[body] + self.known[tail]
        return pa.array([self.known[part] for part in different], pa.large_binary()).take(coded.indices)

    def ids(self, texts: list[str | None] | pa.Array) -> Iterator[bytes]:
        """For each text its ids as little-endian unsigned 32-bit numbers; a null text has none."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {"": b""}
        texts = texts.cast(pa.large_string()) if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        split = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        # ASCII letters and the stops after them are looked up apart, in lower case.
        words = coded.dictionary
        body = pc.ascii_lower(pc.ascii_rtrim(words, ".,"))
        letters = pc.ascii_is_alpha(body)
        tail = pc.if_else(letters, pc.ascii_ltrim(words, ascii_letters), "")
        tokens = pc.binary_join_element_wise(
            self._look_up(pc.if_else(letters, body, words)), self._look_up(tail), pa.scalar(b"", pa.large_binary()))
        # The ids of all words in a row, and where each text's begin there.
        joined = tokens.take(coded.indices)
        ends = np.frombuffer(joined.buffers()[1], np.int64)
        cuts = ends[np.append(0, np.cumsum(pc.list_value_length(split).to_numpy()))].tolist()
        data = memoryview(joined.buffers()[2] or b"")
        for begin, end in zip(cuts, cuts[1:]):
            yield data[begin:end].tobytes()


def token_pieces(docs: DataFrame, key: str, text: str, tokenizer: str,
                 capacity: int, closing: int) -> DataFrame:
    """Tokenize each text, append the id ``closing`` and cut what is longer than ``capacity``.

    ``tokenizer`` is a file that every executor can read. Returns ``key``,
    ``piece`` from 0, ``start`` (ids of the text before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit). A null or empty text is the closing
    id alone. Repeated rows give repeated pieces.
    """
    schema = StructType(docs.select(key).schema.fields + StructType.fromDDL(
        "piece int, start long, length long, ids binary").fields)
    end = np.array([closing], dtype="<u4").tobytes()

    @giving_memory_back
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                rows, numbers, starts, ids = [], [], [], []
                for row, coded in enumerate(words.ids(part.column(1))):
                    coded += end
                    for n, begin in enumerate(range(0, len(coded), 4 * capacity)):
                        rows.append(row)
                        numbers.append(n)
                        starts.append(begin // 4)
                        ids.append(coded[begin:begin + 4 * capacity])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=[key, "piece", "start", "length", "ids"])

    return docs.select(key, text).mapInArrow(pieces, schema)


class OpenBins:
    """Open bins by what still fits in them, under a segment tree over that number."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.width = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.width)       # open bins below each node
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.count = 0

    def _change(self, room: int, by: int) -> None:
        node = self.width + room
        while node:
            self.tree[node] += by
            node >>= 1

    def _tightest(self, length: int) -> int | None:
        """The smallest room of ``length`` or more that some open bin has."""
        node = self.width + length
        if not self.tree[node]:
            while node & 1 or not self.tree[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.width:
                node = 2 * node if self.tree[2 * node] else 2 * node + 1
        return node - self.width

    def put(self, length: int) -> tuple[int, int]:
        """Place a piece; returns its bin and the offset there."""
        room = self._tightest(length)
        if room is None:
            room, chosen = self.capacity, self.count
            self.count += 1
        else:
            chosen = self.bins[room].pop()
            self._change(room, -1)
        if room > length:
            self.bins[room - length].append(chosen)
            self._change(room - length, 1)
        return chosen, self.capacity - room


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin and offset of each length, longest placed first."""
    bins, chosen, offsets = OpenBins(capacity), np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for at in np.argsort(-lengths, kind="stable"):
        chosen[at], offsets[at] = bins.put(int(lengths[at]))
    return chosen, offsets


def pack(pieces: DataFrame, capacity: int, length: str = "length", group_rows: int = 10_000,
         seed: int = 7) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each piece stands in a sequence of ``capacity``.

    Pieces are dealt at random into groups of about ``group_rows``, each packed
    by best-fit decreasing in one task; a group costs at most about one sequence
    more than packing all at once. Lengths are from 1 to ``capacity``. The input
    is written to the shared folder first, so the groups stay as they are when a
    task is repeated. An empty input gives an empty result.
    """
    pieces = settle(pieces, "pieces", BATCHES)
    groups = groups_for(pieces.count(), group_rows)
    dealt = pieces.select(F.struct("*").alias("row"), F.col(length).cast("long").alias("length"),
                          F.floor(unit_hash(seed, F.monotonically_increasing_id()) * groups).alias("group"))
    schema = StructType(dealt.select("row").schema.fields + StructType.fromDDL("sequence_id long, offset long").fields)

    def placed(group: pa.Table) -> pa.Table:
        chosen, offsets = best_fit(group.column("length").to_numpy(), capacity)
        first = group.column("group")[0].as_py() << 32
        return pa.table({"row": group.column("row"), "sequence_id": chosen + first, "offset": offsets})

    return dealt.groupBy("group").applyInArrow(placed, schema).select("row.*", "sequence_id", "offset")
