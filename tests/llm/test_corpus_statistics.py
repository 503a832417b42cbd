"""Shared lines, source comparison and collocations against plain-Python versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm import collocations, language_id, line_dedup, packing, queries, source_audit
from millrace.llm.tables import BATCH_LIMIT, settle
from millrace.llm.transducer import Transducer
from millrace.session import fresh_dir
from millrace.sources.tables import read_table

DOCS = "doc_id long, text string, lang string, source string, term string, document string, n long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_docs() -> list[tuple]:
    """Texts with few different words, some lines common to many of them, nulls, repeats and a very long one."""
    draw = np.random.default_rng(5)
    words = ["den", "Den", "été", "a", "x1", "ß·q", "mill", "race", "O'Neil", "né"]
    common = ["A line that many texts have", "  a LINE that many texts have\t", "short", "", "Noch eine Zeile, überall gleich."]
    rows = []
    for n in range(150):
        lines = [draw.choice([" ", "  ", ", ", "\t"]).join(draw.choice(words, draw.integers(0, 12), p=np.arange(1, 11) / 55))
                 for _ in range(draw.integers(0, 5))] + list(draw.choice(common, draw.integers(0, 3)))
        draw.shuffle(lines)
        rows.append((n * 3 % 150, "\n".join(lines), ["en", "de", None, ""][n % 7 % 4], ["s1", "s2", None, "é", "s4"][n % 11 % 5]))
    rows += [(900, None, "en", "s1"), (901, "", None, None), (902, "Den den " * 20_000, "en", "s2"), (903, "x\n\n", "fr", "s1"),
             (904, "a line that many texts have", "fr", "s2")]
    return [(*row, "clash", "clash", 1) for row in rows]


def line_digests(docs: list[tuple], held: list[tuple] | None = None) -> dict:
    """Per document its lines, the dropped ones and the digest of the rest; ``held`` are the documents that count."""
    def key(line):
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    first, holders = {}, defaultdict(set)
    for number, text, *_ in docs if held is None else held:
        for line in map(key, (text or "").split("\n")):
            holders[line].add(number)
            first[line] = min(number, first.get(line, number))
    result = {}
    for number, text, *_ in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or first[key(x)] == number]
        result[number] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return result


def test_shared_lines_stay_in_the_first_document_only(spark):
    rows = made_up_docs()
    index = line_dedup.LineIndex(spark, fresh_dir(spark, "line-test"), shards=3)

    def digests():
        return {r.doc_id: (r.n_lines, r.n_dropped, hashlib.sha256(r.text.encode()).hexdigest())
                for r in index.without_shared_lines(spark.createDataFrame(rows, DOCS), "doc_id", "text", 40).collect()}

    index.add(spark.createDataFrame(rows[:90] + rows[:5], DOCS), "doc_id", "text")
    index.add(spark.createDataFrame(rows[80:], DOCS), "doc_id", "text")
    assert digests() == line_digests(rows)
    gone = [r for r in rows if r[0] % 3 == 0 or r[0] < 60]
    index.remove(spark.createDataFrame(gone + gone[:3], DOCS), "doc_id", "text")
    left = [r for r in rows if r not in gone]
    found, wanted = digests(), line_digests(left)
    assert {n: found[n] for n in wanted} == wanted
    index.add(spark.createDataFrame(gone, DOCS), "doc_id", "text")
    assert digests() == line_digests(rows)


def test_line_index_without_rows_or_keys(spark):
    index = line_dedup.LineIndex(spark, fresh_dir(spark, "line-test"))
    empty = spark.createDataFrame([], DOCS)
    index.add(empty, "doc_id", "text")
    assert index.without_shared_lines(empty, "doc_id", "text").count() == 0
    rows = spark.createDataFrame([(None, "one line of some length"), (7, "one line of some length")], "doc_id long, text string")
    index.add(rows, "doc_id", "text")
    assert {tuple(r) for r in index.without_shared_lines(rows, "doc_id", "text").collect()} == {
        (None, 1, 0, "one line of some length"), (7, 1, 0, "one line of some length")}


def test_cuckoo_filter_finds_every_digest_until_removed():
    digests = np.random.default_rng(3).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    table = line_dedup.CuckooFilter.for_count(len(digests))
    assert not len(table.add(digests))
    table = line_dedup.CuckooFilter(bytes(table))
    assert (table.copies(digests) >= 1).all() and (table.copies(digests + np.uint64(9)) > 0).mean() < 0.01
    assert not len(table.remove(digests[:2500]))
    assert (table.copies(digests[2500:]) >= 1).all() and (table.copies(digests[:2500]) > 0).mean() < 0.01
    full = line_dedup.CuckooFilter(bytes(2 * 4 * 4))
    left = full.add(digests[:40])
    kept = np.delete(digests[:40], left, axis=0)
    assert len(left) >= 24 and (full.copies(kept) >= 1).all()


def test_transducer_numbers_words_in_byte_order():
    words = sorted({w.encode() for w in re.findall(r"\w+", open(collocations.__file__).read() + " é ü über z zz")} | {b""})
    vocabulary = Transducer(words)
    assert [vocabulary.ordinal(w) for w in words] == list(range(len(words))) and len(vocabulary) == len(words)
    assert vocabulary.ordinal(b"defghij") is None and vocabulary.ordinal(b"zzz") is None
    assert len(Transducer()) == 0 and Transducer().ordinal(b"") is None
    shared = Transducer([b"nation", b"ration", b"station"])
    assert len(shared.words) == 8      # the common ending is stored once
    with pytest.raises(ValueError):
        Transducer([b"b", b"a"])


def source_gaps(docs: list[tuple]) -> set[tuple]:
    documents, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in docs:
        lang, source = lang or "", source or ""
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        documents[lang].update(set(terms))
        counts[lang, source].update(terms)
        groups[lang].add(source)
    result = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(found):
            size = sum(found[t] for t in kept)
            return {t: 1 + 10**9 * (found[t] + 1) // (size + len(kept)) for t in kept}

        share = {s: shares(counts[lang, s]) for s in sources}
        typical = shares(whole)
        for s in sources:
            pairs = [(sum((share[s][t] - share[o][t]) ** 2 // share[o][t] for t in kept), o) for o in sources if o != s]
            terms = [((share[s][t] - typical[t]) ** 2 // typical[t], t) for t in kept
                     if counts[lang, s][t] and share[s][t] > typical[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda f: (-f[0], f[1].encode()))
                result |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(found, 1)
                           if part == "pair" or rank <= 200}
    return result


def test_sources_are_compared_exactly(spark):
    rows = made_up_docs()
    found = source_audit.compare_sources(spark.createDataFrame(rows, DOCS), "text", "lang", "source").collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == source_gaps(rows)
    assert source_audit.compare_sources(spark.createDataFrame([], DOCS), "text", "lang", "source").count() == 0


def test_source_comparison_reads_each_text_twice(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def read(text):
        reads.add(1)
        return text

    docs = spark.createDataFrame(made_up_docs(), DOCS)
    source_audit.compare_sources(docs.withColumn("text", read("text")), "text", "lang", "source")
    assert reads.value == 2 * docs.count()


def test_counts_of_a_term_are_added_up_across_batches():
    rows = [("de", "ab", None, None), ("de", "b", None, None), ("de", "aa", [1], [9]), ("de", "ab", [1, 2], [1, 2]),
            ("de", "ab", [2], [4]), ("de", "ab", [3], [1]), ("de", "b", [1], [5]), ("fr", "b", None, None), ("fr", "b", [7], [2])]
    schema = pa.schema([("lang", pa.string()), ("term", pa.string()), ("groups", pa.list_(pa.int32())),
                        ("counts", pa.list_(pa.int64()))])
    for size in range(1, len(rows) + 1):
        batches = (pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows[at:at + size]], schema)
                   for at in range(0, len(rows), size))
        found = [tuple(row.values()) for batch in source_audit._recount(batches) for row in batch.to_pylist()]
        assert found == [("de", 0, "ab", 8, [1, 2, 3], [1, 6, 1]), ("de", 1, "b", 5, [1], [5]), ("fr", 2, "b", 2, [7], [2])]


def test_a_task_adds_up_all_terms_of_two_sources():
    # Terms far apart in number, each in two or three of four sources.
    rows = [{"group": g, "ordinal": n << 20, "own": 50 + 7 * n + g, "none": 3 + g}
            for n in range(40) for g in range(4) if (n + g) % 4 > n % 2]
    expected = Counter()
    for a in rows:
        for b in rows:
            if a["ordinal"] == b["ordinal"] and a["group"] != b["group"]:
                expected[a["group"], b["group"]] += sum(
                    sign * ((a[p] - b[q]) ** 2 // b[q])
                    for sign, p, q in ((1, "own", "own"), (-1, "own", "none"), (-1, "none", "own"), (1, "none", "none")))
    for size in (1, 7, len(rows)):
        batches = (pa.RecordBatch.from_pylist(rows[at:at + size]) for at in range(0, len(rows), size))
        found = [tuple(row.values()) for batch in source_audit._shared_gaps(batches) for row in batch.to_pylist()]
        assert len(found) == len(expected) and {(a, b): value for a, b, value in found} == expected


def sticking_phrases(docs: list[tuple], least: int, most: int = 2000) -> set[tuple]:
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang, *_ in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[at:at + size]) for size in range(1, 6) for at in range(len(words) - size + 1))
    result = set()
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p in frequent for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and frequent[p] >= frequent[p[i:j]]}
        found = []
        for p, a in frequent.items():
            if p not in inner:
                score, cut = min((1000 * a * sizes[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        result |= {(lang, rank, p.decode(), -a, l, r, sizes[lang], -score)
                   for rank, (score, a, p, l, r) in enumerate(sorted(found), 1) if rank <= most}
    return result


def test_collocations_have_exact_counts_and_scores(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BUCKET_WORDS", 5000)       # so pairs are counted in several buckets
    rows = made_up_docs()
    found = collocations.find_collocations(spark.createDataFrame(rows, DOCS), "text", "lang", least=4).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == sticking_phrases(rows, 4)
    few = collocations.find_collocations(spark.createDataFrame(rows, DOCS), "text", "lang", least=4, most=3).collect()
    assert {tuple(r) for r in few} == sticking_phrases(rows, 4, 3)
    assert collocations.find_collocations(spark.createDataFrame([], DOCS), "text", "lang").count() == 0


def test_words_of_a_block_are_one_text():
    rows = pa.RecordBatch.from_pydict({"lang": ["en", "de", "en"], "text": pa.array(["B a, b\n", None, "é b"], pa.binary())})
    found = {row["lang"]: (row["words"], row["size"]) for batch in collocations._word_places([rows]) for row in batch.to_pylist()}
    assert found == {"en": ("b a é", 5), "de": ("", 0)}
    dealt = [row for batch in collocations._words_by_bucket(3)(
        batch.append_column("block", pa.array([7])).select(["block", "lang", "words", "counts"])
        for batch in collocations._word_places([rows])) for row in batch.to_pylist()]
    assert sorted(w for row in dealt for w in row["words"].split(" ")) == ["a", "b", "é"]


def test_words_keep_the_white_space_that_does_not_divide_them(spark):
    words = ["a\u00a0b", "c\x1cd", "e\u2003", "\x85f"]        # unusual characters, made up for the test
    rows = [(n, " ".join(words), lang, "s", "", "", n) for n in range(3) for lang in ("en", None)]
    found = collocations.find_collocations(spark.createDataFrame(rows, DOCS), "text", "lang", least=2).collect()
    assert {tuple(r) for r in found} == sticking_phrases(rows, 2) and {r.phrase for r in found} == {" ".join(words)}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_corpus_jobs_return_what_plain_python_computes(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    rows = [tuple(r) for r in read_table(spark, root, "documents").select("doc_id", "text", "lang", "source").collect()]
    lines = {r.doc_id: tuple(r)[1:] for r in queries.documents_without_shared_lines(spark, root).collect()}
    assert lines == line_digests(rows)
    assert {tuple(r) for r in queries.source_divergence(spark, root).collect()} == source_gaps(rows)
    assert {tuple(r) for r in queries.phrase_collocations(spark, root).collect()} == sticking_phrases(rows, 100)


def test_highest_scores_leave_out_vectors_that_are_not_finite(spark):
    draw = np.random.default_rng(8)
    rows = [(n, [float(x) for x in draw.normal(size=4)]) for n in range(0, 150, 2)]
    odd = [(201, [float("nan"), 1, 1, 1]), (250, [float("inf"), 9, 9, 9]), (203, [None, 1.0, 1.0, 1.0]), (300, None),
           (205, [float("-inf"), 0, 0, 0])]
    root = fresh_dir(spark, "vectors-test")
    spark.createDataFrame(rows + [(n, v and [None if x is None else float(x) for x in v]) for n, v in odd],
                          "vec_id long, embedding array<float>").write.parquet(f"{root}/embeddings.parquet")
    levels = {n: np.floor(256 * np.float32(v).astype(float)).astype(int) for n, v in rows}
    wanted = {(q, rank, n, score) for q in levels if q % 50 == 0 for rank, (score, n) in enumerate(sorted(
        ((int(levels[q] @ levels[n]), n) for n in levels if n != q), key=lambda f: (-f[0], f[1]))[:5], 1)}
    assert {tuple(r) for r in queries.highest_scores(spark, root).collect()} == wanted


def test_word_tokens_equal_those_of_the_tokenizer():
    path = queries.word_tokenizer()
    texts = ["İstanbul İ. İZMİR, Iİ", "ΣΑΣ. ǅ ŉ. ẞ, ﬁ. K.", "ÀÉ. Ω, Å."]
    coded = packing.WordTokens(path).ids(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in coded] == [
        Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids for t in texts]


def test_signs_without_letters_have_no_language():
    assert [language_id.LETTERS.findall(t) for t in ("½ ① Ⅷ ² 7_7", "a½b", "一二 ñ")] == [[], ["a", "b"], ["一二", "ñ"]]


def test_forms_of_a_word_are_remembered_once():
    path = queries.word_tokenizer()
    texts = ["Word word, WORD. word...\nwOrd.,", None, "", " Word  it's, x.Y. 3,5 ÉTÉ, \t."]
    tokens = packing.WordTokens(path)
    coded = list(tokens.ids(texts[:3]))
    assert set(tokens.known) == {"", "word", ",", ".", "...", ".,"}
    assert [np.frombuffer(ids, "<u4").tolist() for ids in coded + list(tokens.ids(texts[3:]))] == [
        Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids for t in texts]


def test_python_functions_get_batches_of_bounded_size(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["bytes"])

    texts = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    found = [r["bytes"] for r in settle(texts.mapInArrow(sizes, "bytes long"), "sizes", "8m").collect()]
    assert sum(found) > 40_000_000 > 4 * max(found)
    assert spark.conf.get(BATCH_LIMIT, None) is None
