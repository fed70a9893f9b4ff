"""License notices in texts: named phrases, and an exact set-similarity join with notice templates.

A template matches a block of text if the block holds at least ``CONTAINMENT``
of the template's distinct words. Blocks are 64 words long and start every 32
words, so a notice of up to 32 words lies whole in some block wherever lines
break. The join is exact and avoids comparing every block with every template:

* prefix: words are ordered from rare to frequent over the whole corpus. A
  block that misses all of a template's first words cannot reach the threshold.
* length: a block with too few template words cannot reach it either.
* position: nor can one whose common word stands too late in either order.

Defined cases: a NULL or empty text has no words, no labels and score 0. Other
columns are ignored, and rows that share a ``doc_id`` are judged one by one.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayspark.llm.storage import Workspace, small_side
from stayspark.llm.words import text_key, words_of

CONTAINMENT = 0.9
WIDTH, STEP = 64, 32

PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

TEMPLATES = (
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("gpl", "licensed under the gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl", "subject to the terms of the mozilla public license"),
)


def phrase_starts(words: Column, phrase: str) -> Column:
    """Word positions (from 0) at which the words of ``phrase`` stand in a row."""
    parts = phrase.split()

    def at(i: Column) -> Column:
        here = F.get(words, i) == parts[0]
        for k, part in enumerate(parts[1:], 1):
            here = here & F.coalesce(F.get(words, i + k) == part, F.lit(False))
        return here

    return F.filter(F.sequence(F.lit(0), F.size(words) - 1), at)


def _by_frequency(documents: DataFrame, vocabulary: list[str]) -> list[str]:
    """``vocabulary`` from the rarest to the most frequent word of the corpus (by documents holding it)."""
    literal = F.array(*[F.lit(w) for w in vocabulary])
    found = documents.select(F.explode(F.array_intersect(literal, words_of(F.col("text")))).alias("word"))
    counts = {r["word"]: r["n"] for r in found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}  # a row per template word
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def template_matches(documents: DataFrame, templates=TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """(key, label, score) of the templates found in the texts of ``documents`` (text); score is the best containment."""
    too_long = [text for _, text in templates if len(text.split()) > WIDTH - STEP]
    if too_long:
        raise ValueError(f"templates may have at most {WIDTH - STEP} words: {too_long}")
    order = _by_frequency(documents, sorted({w for _, text in templates for w in text.split()}))
    index, prefixes = [], set()
    for label, text in templates:
        tokens = sorted(set(text.split()), key=order.index)
        need = ceil(containment * len(tokens))
        first = tokens[:len(tokens) - need + 1]
        prefixes.update(first)
        index += [F.struct(F.lit(token).alias("token"), F.lit(i).alias("i"), F.lit(label).alias("label"), F.lit(need).alias("need"),
                           F.array(*[F.lit(t) for t in tokens]).alias("template")) for i, token in enumerate(first)]

    words = documents.select(text_key(F.col("text")).alias("key"), words_of(F.col("text")).alias("words")).where(
        F.arrays_overlap("words", F.array(*[F.lit(w) for w in sorted(prefixes)])))
    starts = F.sequence(F.lit(1), F.size("words"), F.lit(STEP))
    block = words.select("key", F.explode(F.transform(starts, lambda s: F.slice("words", s, WIDTH))).alias("block"))
    # Intersecting with the ordered vocabulary leaves the block's template words, distinct and from rare to frequent.
    block = block.select("key", F.array_intersect(F.array(*[F.lit(w) for w in order]), "block").alias("tokens"))
    block = block.select("key", "tokens", F.posexplode("tokens").alias("j", "token"))

    entries = documents.sparkSession.range(1).select(F.inline(F.array(*index)))  # a few rows per template
    room = F.least(F.size("template") - F.col("i"), F.size("tokens") - F.col("j"))
    pairs = block.join(F.broadcast(entries), "token").where((F.size("tokens") >= F.col("need")) & (room >= F.col("need")))
    common = F.size(F.array_intersect("tokens", "template"))
    return pairs.where(common >= F.col("need")).groupBy("key", "label").agg(F.max(common / F.size("template")).alias("score"))


def scan_licenses(documents: DataFrame, phrases=PHRASES, templates=TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """License phrases and notices per row of ``documents`` (doc_id, text).

    ``starts`` holds the word position of every phrase, ``base_labels`` the
    phrases' labels, ``labels`` those and the matching templates' labels, and
    ``score`` the best containment of a template.
    """
    work = Workspace(documents.sparkSession, "licenses")
    found = work.save(template_matches(documents, templates, containment), "matches").groupBy("key").agg(
        F.collect_set("label").alias("matched"), F.max("score").alias("score"))  # at most one entry per label
    last_words = F.array(*[F.lit(w) for w in sorted({p.split()[-1] for p, _ in phrases})])
    # Kept apart so that the positions are searched only in texts that hold a phrase's last word.
    none = F.array().cast("array<int>")
    starts = [F.when(F.col("hinted"), phrase_starts(F.col("words"), p)).otherwise(none) for p, _ in phrases]
    base = F.filter(F.array(*[F.when(F.size(f"s{i}") > 0, F.lit(label)) for i, (_, label) in enumerate(phrases)]), lambda x: x.isNotNull())
    rows = (documents.select("doc_id", text_key(F.col("text")).alias("key"), words_of(F.col("text")).alias("words"))
            .withColumn("hinted", F.arrays_overlap("words", last_words))
            .select("doc_id", "key", F.size("words").cast("bigint").alias("n_words"), *[s.alias(f"s{i}") for i, s in enumerate(starts)]))
    rows = rows.select("doc_id", "key", "n_words", F.array_sort(F.concat(*[f"s{i}" for i in range(len(phrases))])).alias("starts"),
                       F.array_sort(F.array_distinct(base)).alias("base_labels"))
    found = small_side(work.save(found.select(F.col("key").alias("of"), "matched", "score"), "labels"))
    return rows.join(found, F.col("key") == F.col("of"), "left").select(
        "doc_id", "n_words", "starts", "base_labels",
        F.array_sort(F.array_union("base_labels", F.coalesce("matched", F.array().cast("array<string>")))).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        "doc_id", "n_words", F.size("starts").cast("bigint").alias("n_base"),
        F.array_min("starts").cast("bigint").alias("first_word"), F.array_max("starts").cast("bigint").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
