"""Find license names and notices in texts by diagonal voting.

Every pair of neighbouring words of a text is hashed and joined to the same
hashes of the templates. Each hit whose words agree votes for a diagonal: the
place in the text where the template would begin. A copied notice gathers its
votes on one diagonal; inserted or dropped words move the rest to a neighbouring
one, so near diagonals are merged before the share of the template that was found
is checked. Everything runs in DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """``exact`` templates count only where all their words stand consecutively."""
    label: str
    text: str
    exact: bool = False


# Names that state a license by themselves.
LICENSE_NAMES = (
    Template("mit", "mit license", exact=True),
    Template("apache", "apache license", exact=True),
    Template("gpl", "general public license", exact=True),
)

# Opening words of public license notices, which are found also after small edits.
LICENSE_NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy "
                    "of this software and associated documentation files"),
    Template("apache", "you may not use this file except in compliance with the license you may "
                       "obtain a copy of the license at"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under "
                    "the terms of the gnu general public license as published by the free software foundation"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification "
                    "are permitted provided that the following conditions are met"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license"),
    Template("cc", "this work is licensed under a creative commons attribution"),
)


def words_of(text: Column) -> Column:
    """Lower-cased words: runs of letters, digits and characters beyond ASCII."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def _pair_hash(words: str, at: Column) -> Column:
    """Hash of the word at ``at``, counted from 0, and the next one."""
    return F.xxhash64(F.get(words, at), F.get(words, at + 1))


def _template_grams(spark: SparkSession, templates: tuple[Template, ...], gram_words: int) -> DataFrame:
    """One row for each word pair of each template, with the longer gram that begins there."""
    listed = F.array(*[F.struct(F.lit(n).alias("template"), F.lit(t.label).alias("label"),
                                F.lit(t.text).alias("text"), F.lit(t.exact).alias("exact"))
                       for n, t in enumerate(templates)])
    words = spark.range(1).select(F.inline(listed)).select(
        "template", "label", "exact", words_of(F.col("text")).alias("t_words"))
    gram = F.when(F.col("exact"), F.size("t_words")).otherwise(F.least(F.lit(gram_words), F.size("t_words")))
    return (words.withColumn("gram_size", gram)
            .withColumn("grams", F.size("t_words") - F.col("gram_size") + 1)
            .select("*", F.posexplode("t_words").alias("t_at", "word"))
            .where(F.col("t_at") < F.col("grams"))
            .withColumn("pair", _pair_hash("t_words", F.col("t_at")))
            .select("template", "label", "exact", "grams", "gram_size", "t_at", "pair",
                    F.slice("t_words", F.col("t_at") + 1, F.col("gram_size")).alias("gram")))


def scan_licenses(docs: DataFrame, key: str, text: str,
                  templates: tuple[Template, ...] = LICENSE_NAMES + LICENSE_NOTICES,
                  gram_words: int = 4, slack: int = 4, least_share: float = 0.7) -> DataFrame:
    """Return one row per row of ``docs``: ``key``, ``n_words``, ``best`` and ``spans``.

    ``spans`` lists the accepted places as (start, label, exact, share), words
    counted from 0, in order. ``share`` is the part of the template's grams found
    there; a notice needs ``least_share``, an exact template all words. ``best`` is
    the largest share any template reached, 0 without a hit. Templates have two
    words or more. Diagonals up to ``slack`` apart are merged for notices. Null
    and empty texts have no words and no spans; repeated rows are kept apart.
    """
    grams = _template_grams(docs.sparkSession, templates, gram_words)
    # Each text also sends its word count along, in a place before its first
    # word, which meets an entry of its own.
    marker = docs.sparkSession.range(1).select(F.lit(-1).alias("template"), F.lit(0).alias("t_at"),
                                               F.lit(0).cast("bigint").alias("pair"))
    read = (docs.select(F.col(key).alias("key"), words_of(F.col(text)).alias("words"))
            .withColumn("row", F.monotonically_increasing_id()))
    places = read.select("row", "key", "words", F.posexplode(
        F.concat(F.array(F.lit("")), "words")).alias("place", "word")).withColumn(
        "at", F.col("place") - 1).withColumn(
        "pair", F.when(F.col("at") < 0, F.lit(0).cast("bigint")).otherwise(_pair_hash("words", F.col("at"))))
    same_words = F.slice("words", F.greatest("place", F.lit(1)), F.coalesce("gram_size", F.lit(1))) == F.col("gram")
    # The templates are a short list given by the caller, so their grams are sent to every task.
    votes = (places.join(F.broadcast(grams.unionByName(marker, allowMissingColumns=True)), "pair")
             .where(F.when(F.col("template") < 0, F.col("at") < 0).otherwise((F.col("at") >= 0) & same_words))
             .select("row", "key", "template", "label", "exact", "grams", "t_at",
                     (F.col("at") - F.col("t_at")).alias("diagonal"),
                     F.when(F.col("template") < 0, F.size("words")).alias("n_words"))
             .repartition("row"))
    of_template = ["row", "template"]
    before = F.lag("diagonal").over(Window.partitionBy(of_template).orderBy("diagonal"))
    apart = F.when(F.col("exact"), F.lit(0)).otherwise(F.lit(slack))
    lines = (votes.groupBy(*of_template, "diagonal")
             .agg(*[F.first(c).alias(c) for c in ("key", "label", "exact", "grams", "n_words")],
                  F.collect_set("t_at").alias("found"))
             .withColumn("fresh", F.coalesce((F.col("diagonal") - before > apart).cast("int"), F.lit(0)))
             .withColumn("span", F.sum("fresh").over(
                 Window.partitionBy(of_template).orderBy("diagonal").rowsBetween(Window.unboundedPreceding, 0))))
    spans = (lines.groupBy(*of_template, "span")
             .agg(*[F.first(c).alias(c) for c in ("key", "label", "exact", "grams", "n_words")],
                  F.greatest(F.min("diagonal"), F.lit(0)).alias("start"),
                  F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("hits"))
             .withColumn("share", F.when(F.col("template") >= 0, F.col("hits") / F.col("grams"))))
    accepted = (F.col("share") >= F.when(F.col("exact"), F.lit(1.0)).otherwise(F.lit(least_share)))
    return (spans.groupBy("row").agg(
        F.first("key").alias(key), F.max("n_words").cast("bigint").alias("n_words"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("best"),
        F.array_sort(F.collect_list(F.when(accepted, F.struct(
            F.col("start").cast("bigint").alias("start"), "label", "exact", "share")))).alias("spans"))
        .drop("row"))
