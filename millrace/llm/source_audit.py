"""How far the sources of each language differ in the words they use.

Sources are compared by the relative frequency of every term that enough documents
of the language have. All figures are whole numbers, so reruns agree exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from millrace.llm.tables import settle
from millrace.llm.transducer import Transducer

SCALE = 1_000_000_000          # relative frequencies are counted in these parts
BLOCK_BYTES = 1 << 24          # text whose terms are counted together
PAIRS_AT_ONCE = 1 << 20        # gaps of two sources held before they are added up

# A-Z become a-z; all other ASCII characters but letters separate terms.
TERM_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b > 0x7F else 0x20 for b in range(256))


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin, and the end of the last."""
    fresh = np.ones(len(keys[0]) + 1, dtype=bool)
    fresh[1:-1] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(fresh)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in blocks of about ``BLOCK_BYTES`` of the last column, a binary one."""
    rows, gathered = [], 0
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(batch.num_columns - 1)).to_numpy(zero_copy_only=False), dtype=np.int64)
        begin = 0
        while begin < batch.num_rows:
            before = ends[begin - 1] if begin else 0
            end = min(int(np.searchsorted(ends, before + BLOCK_BYTES - gathered)) + 1, batch.num_rows)
            rows.append(batch.slice(begin, end - begin))
            gathered, begin = gathered + ends[end - 1] - before, end
            if gathered >= BLOCK_BYTES:
                yield pa.Table.from_batches(rows).combine_chunks()
                rows, gathered = [], 0
    if rows:
        yield pa.Table.from_batches(rows).combine_chunks()


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The terms of binary texts: for each the row it stands in and its number, and the different terms by number.

    Terms are runs of letters and non-ASCII characters, with a-z for A-Z.
    """
    texts = texts.cast(pa.large_binary())
    limits = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    plain = data.slice(limits[0], limits[-1] - limits[0]).to_pybytes().translate(TERM_BYTES) if data else b""
    words = pc.ascii_split_whitespace(pa.Array.from_buffers(
        pa.large_string(), len(texts), [None, pa.py_buffer(limits - limits[0]), pa.py_buffer(plain)]))
    coded = words.flatten().dictionary_encode()
    rows, numbers = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy()), coded.indices.to_numpy()
    # Space at either end of a text leaves an empty word there.
    empty = pc.index(coded.dictionary, pa.scalar("", pa.large_string())).as_py()
    real = numbers != empty
    return rows[real], numbers[real].astype(np.int64), coded.dictionary.cast(pa.string())


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and how often each occurs."""
    keys = np.sort(keys)
    cuts = _runs(keys) if len(keys) else np.zeros(1, np.int64)
    return keys[cuts[:-1]], np.diff(cuts)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of some texts of a language each term occurs."""
    for block in _blocks(batches):
        langs = block.column("lang").combine_chunks().dictionary_encode()
        texts, numbers, terms = terms_of(block.column("text").combine_chunks())
        different, _ = _counted(numbers * block.num_rows + texts)
        lang = langs.indices.to_numpy()[different % block.num_rows]
        pairs, documents = _counted(different // block.num_rows * len(langs.dictionary) + lang)
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(pairs % len(langs.dictionary))),
             terms.take(pa.array(pairs // len(langs.dictionary))), pa.array(documents)], names=["lang", "term", "documents"])


def _source_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each term of a language occurs in some texts, by group."""
    for block in _blocks(batches):
        langs = block.column("lang").combine_chunks().dictionary_encode()
        groups, lang_at, of_text = np.unique(block.column("group").to_numpy(), return_index=True, return_inverse=True)
        lang = langs.indices.to_numpy()[lang_at]
        texts, numbers, terms = terms_of(block.column("text").combine_chunks())
        if not len(numbers):
            continue
        pairs, counts = _counted(numbers * len(groups) + of_text[texts])
        term, group = pairs // len(groups), pairs % len(groups)
        cuts = _runs(term, lang[group])          # groups are numbered by language
        begin, offsets = cuts[:-1], pa.array(cuts, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(lang[group[begin]])), terms.take(pa.array(term[begin])),
             pa.ListArray.from_arrays(offsets, pa.array(groups[group], pa.int32())),
             pa.ListArray.from_arrays(offsets, pa.array(counts))], names=["lang", "term", "groups", "counts"])


def _changes(terms: pa.Array) -> np.ndarray:
    """The rows whose term differs from the one before."""
    return np.flatnonzero(pc.not_equal(terms.slice(1), terms.slice(0, len(terms) - 1)).to_numpy(zero_copy_only=False)) + 1


def _whole_terms(batches: Iterator[pa.RecordBatch], term: str = "term") -> Iterator[pa.RecordBatch]:
    """The same rows, with neighbours of one term never divided between two batches."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if rest and rest[-1].column(term)[-1] != batch.column(term)[0]:
            yield pa.concat_batches(rest)
            rest = []
        changes = _changes(batch.column(term))
        if len(changes):
            yield pa.concat_batches([*rest, batch.slice(0, changes[-1])])
            rest = []
        rest.append(batch.slice(changes[-1] if len(changes) else 0))
    if rest:
        yield pa.concat_batches(rest)


def _recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send counted terms through the transducer of the kept ones and add up what it knows.

    Rows come by language, first the kept terms in order, then the counted ones, also in order.
    """
    current, before, vocabulary, kept = None, 0, Transducer(), []     # before: terms of earlier languages
    for batch in _whole_terms(batches):
        counted = batch.column("groups").is_valid().to_numpy(zero_copy_only=False)
        cuts = _runs(batch.column("lang").dictionary_encode().indices.to_numpy(), counted)
        for begin, end in zip(cuts, cuts[1:]):
            part, lang = batch.slice(begin, end - begin), batch.column("lang")[begin].as_py()
            if lang != current:
                current, before, vocabulary, kept = lang, before + len(vocabulary), Transducer(), []
            if not counted[begin]:
                kept += part.column("term").cast(pa.binary()).to_pylist()
                continue
            if kept:
                vocabulary, kept = Transducer(kept), []
            found = _known_counts(part, vocabulary)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(found[0])), pa.array(found[0] + before), *found[1:]], schema=RECOUNTED)


def _known_counts(rows: pa.RecordBatch, vocabulary: Transducer) -> tuple:
    """Place, term, total, groups and their counts for each term of the rows that the vocabulary has."""
    begins = np.append(0, _changes(rows.column("term")))
    terms = rows.column("term").take(pa.array(begins))
    places = np.array([-1 if (place := vocabulary.ordinal(term)) is None else place
                       for term in terms.cast(pa.binary()).to_pylist()], dtype=np.int64)
    # One entry for each group of each row; those of unknown terms go.
    entries = pc.list_value_length(rows.column("groups")).to_numpy()
    term = np.repeat(np.repeat(np.arange(len(begins)), np.diff(np.append(begins, rows.num_rows))), entries)
    known = places[term] >= 0
    term, group, count = (v[known] for v in (term, rows.column("groups").flatten().to_numpy(),
                                             rows.column("counts").flatten().to_numpy()))
    order = np.lexsort((group, term))
    term, group, count = term[order], group[order].astype(np.int64), count[order]
    if not len(term):
        none = pa.array([], pa.list_(pa.int64()))
        return places[:0], terms.slice(0, 0), pa.array([], pa.int64()), none, none
    cuts = _runs(term, group)[:-1]
    term, group, count = term[cuts], group[cuts], np.add.reduceat(count, cuts)
    cuts = _runs(term)
    offsets, own = pa.array(cuts, pa.int32()), term[cuts[:-1]]
    return (places[own], terms.take(pa.array(own)), pa.array(np.add.reduceat(count, cuts[:-1])),
            pa.ListArray.from_arrays(offsets, pa.array(group)), pa.ListArray.from_arrays(offsets, pa.array(count)))


RECOUNTED = pa.schema([("lang", pa.string()), ("place", pa.int64()), ("term", pa.string()), ("total", pa.int64()),
                       ("groups", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])


def _frequency(count: Column | str, words: Column | str, terms: Column | str) -> Column:
    """Parts of ``SCALE``, at least 1, that ``count`` has of ``words`` occurrences of ``terms`` terms."""
    count, words, terms = [F.col(c) if isinstance(c, str) else c for c in (count, words, terms)]
    parts = F.lit(SCALE).cast("decimal(10,0)") * (count + 1).cast("decimal(19,0)")
    return F.call_function("div", parts, F.greatest(words + terms, F.lit(1)).cast("decimal(19,0)")) + 1


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _shared_gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each two groups, over the terms that both have: what their gap adds to the gaps of each with a group without the term.

    Rows come by term. All terms of a task are added up, so it returns each pair once, unless it meets very many pairs.
    """
    parts, held = [], 0
    for batch in _whole_terms(batches, "ordinal"):
        term, group, own, none = (batch.column(name).to_numpy() for name in ("ordinal", "group", "own", "none"))
        for step in range(1, len(term)):
            at = np.flatnonzero(term[step:] == term[:-step])
            if not len(at):
                break
            for a, b in ((at, at + step), (at + step, at)):
                value = sum(sign * ((p - q) ** 2 // q) for sign, p, q in (
                    (1, own[a], own[b]), (-1, own[a], none[b]), (-1, none[a], own[b]), (1, none[a], none[b])))
                parts.append(pa.table({"group": group[a], "other": group[b], "value": value}))
            held += 2 * len(at)
            if held >= PAIRS_AT_ONCE:
                parts = [_added_up(parts)]
                if len(parts[0]) >= PAIRS_AT_ONCE // 2:
                    yield from parts.pop().to_batches()
                held = sum(map(len, parts))
    if parts:
        yield from _added_up(parts).to_batches()


def _added_up(parts: list[pa.Table]) -> pa.Table:
    """Each pair of groups once, with the sum of its values."""
    sums = pa.concat_tables(parts).group_by(["group", "other"], use_threads=False).aggregate([("value", "sum")])
    return sums.select(["group", "other", "value_sum"]).rename_columns(["group", "other", "value"])


def compare_sources(docs: DataFrame, text: str, lang: str, source: str,
                    least_documents: int = 3, most_terms: int = 200) -> DataFrame:
    """Rank, for each source of each language, the other sources and its typical terms by how far frequencies differ.

    A language keeps the terms that ``least_documents`` of its documents have. A
    term's frequency is its share, in parts of a billion, of the kept terms'
    occurrences, each counted once more than it occurs. The gap between two
    frequencies is their squared difference divided by the second, rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part
    ``pair`` has every other source of the language and the sum of the gaps over
    all kept terms. Part ``term`` has the terms more frequent in the source than in
    the language, with their gap, at most ``most_terms``. Ties go in byte order.
    Nulls count as empty text; repeated rows are documents of their own; an empty
    table gives no rows.

    The vocabulary is never in one place: terms are dealt into parts, each with its
    own transducer, and the counts of every block of texts meet it there.
    """
    chosen = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                           for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    by_name = Window.orderBy("lang", "source")       # one row for each source
    groups = settle(chosen.select("lang", "source").distinct().select(
        "lang", "source", F.row_number().over(by_name).alias("group")), "source_groups")
    content = F.col("text").cast("binary")
    kept = settle(chosen.select("lang", content).mapInArrow(_document_counts, "lang string, term string, documents long")
                  .groupBy("lang", "term").agg(F.sum("documents").alias("documents"))
                  .where(F.col("documents") >= least_documents).select("lang", "term"), "kept_terms")
    counted = chosen.join(groups, ["lang", "source"]).select("lang", "group", content).mapInArrow(
        _source_counts, "lang string, term string, groups array<int>, counts array<long>")
    recounted = settle(
        kept.unionByName(counted, allowMissingColumns=True).repartition("lang", "term")
        .sortWithinPartitions("lang", F.col("groups").isNotNull(), "term")
        .mapInArrow(_recount, "lang string, place long, term string, total long, groups array<long>, counts array<long>")
        .withColumn("ordinal", F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("place")), "recounted_terms")

    languages = recounted.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_words"))
    single = recounted.select("lang", "ordinal", "term", "total", F.inline(F.arrays_zip(
        F.col("groups").alias("group"), F.col("counts").alias("count"))))
    words = single.groupBy("group").agg(F.sum("count").alias("words"))
    groups = groups.join(words, "group", "left").join(languages, "lang", "left").fillna(0)
    groups = settle(groups.withColumn("none", _frequency(F.lit(0), "words", "terms")), "source_sizes")
    found = single.join(groups.drop("lang"), "group").withColumn("own", _frequency("count", "words", "terms"))

    typical = _frequency("total", "lang_words", "terms")
    first = Window.partitionBy("group").orderBy(F.desc("value"), "item")
    terms = (found.withColumn("typical", typical).where("own > typical")
             .select("lang", "source", "group", F.lit("term").alias("part"), F.col("term").alias("item"),
                     _gap(F.col("own"), F.col("typical")).alias("value"))
             .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= most_terms))

    # The gap of two sources: as if neither had any term, then what each one's terms change, then those of both.
    other = groups.select("lang", F.col("group").alias("other"), F.col("none").alias("other_none"))
    apart = F.col("group") != F.col("other")
    neither = groups.join(other, "lang").where(apart).select(
        "group", "other", (F.col("terms") * _gap(F.col("none"), F.col("other_none"))).alias("value"))
    alike = found.groupBy("lang", "group", "none", "own").agg(F.count("*").alias("n")).join(other, "lang").where(apart)

    def change(p: str, q: str, p_before: str, q_before: str) -> Column:
        return F.col("n") * (_gap(F.col(p), F.col(q)) - _gap(F.col(p_before), F.col(q_before)))

    one = alike.select(F.inline(F.array(
        F.struct("group", "other", change("own", "other_none", "none", "other_none").alias("value")),
        F.struct(F.col("other").alias("group"), F.col("group").alias("other"),
                 change("other_none", "own", "other_none", "none").alias("value")))))
    both = (found.select(F.col("group").cast("long").alias("group"), "ordinal", "own", "none").repartition("ordinal")
            .sortWithinPartitions("ordinal").mapInArrow(_shared_gaps, "group long, other long, value long"))
    names = groups.select("lang", F.col("group").alias("other"), F.col("source").alias("item"))
    nearest = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = (neither.unionByName(one).unionByName(both).groupBy("group", "other").agg(F.sum("value").alias("value"))
             .join(names, "other").join(groups.select("group", "source"), "group")
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
             .withColumn("rank", F.row_number().over(nearest)))
    return pairs.unionByName(terms.select(pairs.columns))
