"""Language identification by unigram models over a fixed piece vocabulary.

Each language has a probability for every piece of a public tokenizer's
vocabulary. A word's probability is the sum over all ways to cut it into pieces,
by the forward algorithm; a text's is the product over its words. The piece
probabilities are learned by expectation-maximization from labelled texts.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from millrace.llm.shingles import MULTIPLIER, mix
from millrace.llm.tables import trim_memory, unit_hash

UNDETERMINED = "und"
# Longer runs of letters, rare in labelled texts, are scored but not learned from.
LEARNED_BYTES = 64
# Places of all words that are looked up at once.
PLACES_AT_ONCE = 1 << 16
REMEMBERED_WORDS = 300_000
# Signs such as fractions and circled digits belong to words in regular expressions, but aren't letters.
NUMBER_SIGNS = "".join(c for c in map(chr, range(sys.maxunicode)) if c.isnumeric() and not c.isalpha())
LETTERS = re.compile(rf"[^\W\d_{NUMBER_SIGNS}]+")
LETTERS_AND_SIGNS = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    """Runs of letters in lower case. The search for signs is slow, so only runs that hold one are searched."""
    runs = LETTERS_AND_SIGNS.findall(text.lower())
    if text.isascii():
        return runs
    return [word for run in runs for word in ([run] if run.isalpha() else LETTERS.findall(run))]


def _byte_symbols() -> dict[str, int]:
    """The printable symbol that stands for each byte in byte-level vocabularies."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Pieces:
    """A vocabulary of byte strings, each inside a word or at its end, found by 64-bit hashes.

    A piece's hash comes from two prefix sums of its word, so all pieces at many
    places are looked up at once, whatever their length.
    """

    def __init__(self, pieces: set[tuple[bytes, bool]]):
        self.longest = max(len(piece) for piece, _ in pieces)
        self.names = sorted(pieces)
        hashes = np.array([_sums(np.frombuffer(piece, np.uint8)[None])[0, -1] for piece, _ in self.names], dtype=np.uint64)
        keys = self._keys(hashes, np.array([len(p) for p, _ in self.names]), np.array([end for _, end in self.names]))
        self.rows = np.argsort(keys)
        self.keys = keys[self.rows]

    def __len__(self) -> int:
        return len(self.names)

    @staticmethod
    def _keys(hashes: np.ndarray, sizes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix(hashes ^ mix((2 * sizes + ends).astype(np.uint64)))

    def find(self, sums: np.ndarray, lengths: np.ndarray, first: int, last: int) -> np.ndarray:
        """By end from ``first`` up to ``last``, size (from 1) and word: the row of
        the piece there, or the number of pieces where there is none."""
        ends = np.arange(first, last)[:, None]
        sizes = np.arange(1, min(self.longest, last - 1) + 1)
        found = np.full((last - first, len(sizes), len(lengths)), len(self), dtype=np.int32)
        at, size, word = np.nonzero((ends >= sizes)[:, :, None] & (ends <= lengths)[:, None, :])
        end, size_of = at + first, size + 1
        start = end - size_of
        back = np.full(last, INVERSE, dtype=np.uint64)
        back[0] = 1
        hashes = (sums[word, end] - sums[word, start]) * np.multiply.accumulate(back)[start]
        keys = self._keys(hashes, size_of, end == lengths[word])
        place = np.minimum(np.searchsorted(self.keys, keys), len(self) - 1)
        found[at, size, word] = np.where(self.keys[place] == keys, self.rows[place], len(self))
        return found


INVERSE = pow(MULTIPLIER, -1, 1 << 64)


def _sums(letters: np.ndarray) -> np.ndarray:
    """For rows of bytes: running sums of scrambled bytes, each weighed by its place."""
    powers = np.full(letters.shape[1], MULTIPLIER, dtype=np.uint64)
    powers[:1] = 1
    weighed = mix(letters.astype(np.uint64) + np.uint64(1)) * np.multiply.accumulate(powers)
    return np.hstack([np.zeros((len(letters), 1), np.uint64), np.add.accumulate(weighed, axis=1)])


def read_pieces(path: str, word_end: str = "</w>") -> Pieces:
    """All pieces of the vocabulary, with all single bytes."""
    symbols = _byte_symbols()
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    pieces = {(bytes([b]), end) for b in range(256) for end in (False, True)}
    for piece in vocabulary:
        body = piece.removesuffix(word_end)
        if body and all(c in symbols for c in body):
            pieces.add((bytes(symbols[c] for c in body), piece != body))
    return Pieces(pieces)


def _alike_long(words: list[bytes]) -> Iterator[np.ndarray]:
    """Numbers of the words in groups of similar length, of bounded size unless one word is longer."""
    order = np.array(sorted(range(len(words)), key=lambda i: len(words[i])), dtype=np.int64)
    begin = 0
    while begin < len(order):
        end = min(begin + 4096, len(order))
        while end > begin + 1 and (end - begin) * len(words[order[end - 1]]) > PLACES_AT_ONCE:
            end = begin + (end - begin) // 2
        yield order[begin:end]
        begin = end


class PieceModel:
    """Piece log-probabilities of some languages; ``chances`` is pieces x languages."""

    def __init__(self, pieces: Pieces, languages: list[str], chances: np.ndarray | None = None):
        self.pieces, self.languages = pieces, languages
        even = np.full((len(pieces), len(languages)), 1 / len(pieces))
        self.chances = np.vstack([even if chances is None else chances, np.zeros(len(languages))])

    @staticmethod
    def _letters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Lengths of the words and the running sums of their bytes."""
        lengths = np.array([len(w) for w in words])
        width = int(lengths.max())
        return lengths, _sums(np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width))

    def _forward(self, lengths: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Chance of each word's first bytes by end, word and language."""
        reach = np.zeros((found.shape[0] + 1, len(lengths), len(self.languages)))
        reach[0] = 1
        for end in range(1, len(reach)):
            for size in range(1, min(end, found.shape[1]) + 1):
                reach[end] += reach[end - size] * self.chances[found[end - 1, size - 1]]
        return reach

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Log-probability of each word in each language, over all segmentations."""
        scores = np.empty((len(words), len(self.languages)))
        for rows in _alike_long(words):
            lengths, sums = self._letters([words[i] for i in rows])
            width = int(lengths.max())
            longest = min(width, self.pieces.longest)
            # Chances of the last places, the newest first, each word and language in a scale of its own.
            recent = np.zeros((longest, len(rows), len(self.languages)))
            recent[0], scale = 1, np.zeros(recent.shape[1:])
            step = max(1, PLACES_AT_ONCE // (longest * len(rows)))
            for first in range(1, width + 1, step):
                for end, pieces in enumerate(self.pieces.find(sums, lengths, first, min(first + step, width + 1)), first):
                    used = min(end, len(pieces))
                    reached = (recent[:used] * self.chances[pieces[:used]]).sum(axis=0)
                    done = lengths == end
                    if done.any():
                        scores[rows[done]] = np.log(reached[done]) + scale[done]
                    recent[1:] = recent[:-1].copy()
                    recent[0] = reached
                    if end % 16 == 0:
                        most = recent.max(axis=0)
                        most[most == 0] = 1
                        recent /= most
                        scale += np.log(most)
        return scores

    def learn(self, words: list[bytes], counts: np.ndarray, rounds: int = 3) -> None:
        """Expectation-maximization from words and how often each language has them."""
        parts = list(_alike_long(words))
        lattices = []
        for part in parts:
            lengths, sums = self._letters([words[i] for i in part])
            lattices.append((lengths, self.pieces.find(sums, lengths, 1, int(lengths.max()) + 1)))
        for _ in range(rounds):
            expected = np.full(self.chances.shape, 0.05)
            for part, (lengths, found) in zip(parts, lattices):
                reach, rows = self._forward(lengths, found), np.arange(len(part))
                rest = np.zeros_like(reach)
                rest[lengths, rows] = counts[part] / reach[lengths, rows]
                for end in range(len(reach) - 1, 0, -1):
                    for size in range(1, min(end, found.shape[1]) + 1):
                        pieces = found[end - 1, size - 1]
                        flow = self.chances[pieces] * rest[end]
                        for language in range(len(self.languages)):
                            expected[:, language] += np.bincount(
                                pieces, flow[:, language] * reach[end - size, :, language], len(expected))
                        rest[end - size] += flow
            expected[-1] = 0
            self.chances = expected / expected.sum(axis=0)


def learn_languages(docs: DataFrame, text: str, language: str, row_key: str, vocabulary: str,
                    texts_per_language: int = 200) -> PieceModel:
    """Fit a model on a sample of labelled texts.

    The sample holds about ``texts_per_language`` whole texts of each language,
    chosen by a hash of ``row_key``, so its size doesn't grow with the input. Rows
    without text or label don't count. Their word counts are gathered in Spark; words
    of more than ``LEARNED_BYTES`` bytes are left out of the fit.
    """
    labelled = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(language).count().collect()}
    languages = sorted(sizes)
    model = PieceModel(read_pieces(vocabulary), languages)
    if not languages:
        return model
    shares = F.create_map(*[F.lit(v) for name in languages for v in (name, texts_per_language / sizes[name])])
    words = (labelled.where(unit_hash(3, row_key) < F.element_at(shares, F.col(language)))
             .select(F.col(language).alias("language"),
                     F.explode(F.split(F.lower(text), r"[^\p{L}]+")).alias("word"))
             .where("word != ''").groupBy("word").pivot("language", languages).count().na.fill(0).toPandas())
    coded = [word.encode() for word in words["word"]]
    learned = [row for row, word in enumerate(coded) if len(word) <= LEARNED_BYTES]
    if learned:
        model.learn([coded[row] for row in learned], words[languages].to_numpy(float)[learned])
    return model


class TextScorer:
    """Scores texts, with the scores of frequent words kept between batches."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.empty((0, len(self.model.languages)))

    def best(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language of each text, and its probability among the model's languages."""
        words = [words_of(text) if text else [] for text in texts]
        if len(self.rows) > REMEMBERED_WORDS:
            self._forget()
        new = list(set().union(*words).difference(self.rows))
        if new and self.model.languages:
            scores = self.model.word_scores([word.encode() for word in new])
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.scores = np.vstack([self.scores, scores])
        found, sure = [], np.zeros(len(texts))
        for n, own in enumerate(words):
            if not own or not self.model.languages:
                found.append(UNDETERMINED)
                continue
            total = self.scores[np.fromiter(map(self.rows.__getitem__, own), np.int64, len(own))].sum(axis=0)
            found.append(self.model.languages[int(total.argmax())])
            sure[n] = 1 / np.exp(total - total.max()).sum()
        return found, sure


def identify(docs: DataFrame, text: str, model: PieceModel,
             predicted: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the language of each row's whole text and its probability (0 to 1).

    Null texts and texts without a letter are ``und`` with the score 0. Columns of
    ``docs`` with the two added names are replaced.
    """
    @F.arrow_udf("language string, sure double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = TextScorer(model)
        for batch in batches:
            languages, chances = [], []
            for at in range(0, len(batch), 256):
                found, sure = scorer.best(batch.slice(at, 256).to_pylist())
                languages += found
                chances.append(sure)
            yield pa.StructArray.from_arrays(
                [pa.array(languages, pa.string()), pa.array(np.concatenate([*chances, np.empty(0)]))],
                names=["language", "sure"])
        # The worker lives on; what its batches took is free for others.
        batch = batches = scorer = None
        pa.default_memory_pool().release_unused()
        trim_memory()

    found = scored(text)
    return docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in (predicted.lower(), score.lower())],
                       found["language"].alias(predicted), found["sure"].alias(score))


def fold(row_key: str | Column, folds: int = 4) -> Column:
    """The cross-validation fold of a row, by a checksum of its key; null for a null key."""
    return F.crc32(F.col(row_key).cast("string") if isinstance(row_key, str) else row_key) % folds
