"""Passages of benchmark items in documents, by SimHash windows and exact verification.

1. Words that a document shares with an item in runs of five place the item in
   the document: a window as long as the item, starting where the item would.
   A window without such a run has similarity 0 and needs no fingerprint.
2. Each window and item gets a SimHash of its five-word shingles, weighted by
   how often they occur: 192 bits in 64 blocks.
3. Windows and items of one length are joined on equal blocks. Two fingerprints
   that differ in at most 63 bits share a block, so none within that radius is
   missed. Shingle sets of similarity 0.75 differ in about 33 bits, with a
   standard deviation of 5.
4. Survivors are verified by their exact weighted Jaccard similarity.

Defined cases: texts and items without words match nothing. Items of fewer than
five words match as a whole. Equal texts are searched once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayspark.llm.storage import Workspace, small_side
from stayspark.llm.words import text_key, words_of

SHINGLE = 5
THRESHOLD = 0.75
BLOCKS = 64
BITS_PER_BLOCK = 3
RADIUS = BLOCKS - 1


def _runs(words: Column, size: int) -> Column:
    """(at, h) of the runs of ``size`` words: first word's position and hash."""
    def run(i: Column) -> Column:
        return F.struct(i.cast("int").alias("at"), F.xxhash64(*[F.get(words, i + k) for k in range(size)]).alias("h"))
    none = F.array().cast("array<struct<at:int,h:bigint>>")
    return F.when(F.size(words) >= size, F.transform(F.sequence(F.lit(0), F.size(words) - size), run)).otherwise(none)


def _shingles(words: Column) -> Column:
    """The five-word runs, or the whole sequence if it is shorter."""
    out = _runs(words, SHINGLE)
    for n in range(1, SHINGLE):
        out = F.when(F.size(words) == n, _runs(words, n)).otherwise(out)
    return out


def _weighted(rows: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys``: ``bag``, the distinct shingles of ``words`` with their number of occurrences."""
    return (rows.select(*keys, F.inline(_shingles(F.col("words")))).groupBy(*keys, "h").agg(F.count(F.lit(1)).cast("int").alias("n"))
            .groupBy(*keys).agg(F.collect_list(F.struct("h", "n")).alias("bag")))


def _fingerprint(bag: Column) -> Column:
    """64 blocks of 3 bits: bit b is set if the shingles whose hash has it outweigh the others."""
    def bit(block: Column, k: int) -> Column:
        balance = F.aggregate(bag, F.lit(0), lambda total, s: total + s["n"] * (
            F.getbit(F.xxhash64(s["h"], F.lit(k)), block).cast("int") * 2 - 1))
        return F.when(balance > 0, F.lit(1 << k)).otherwise(F.lit(0))
    return F.transform(F.sequence(F.lit(0), F.lit(BLOCKS - 1)), lambda b: sum((bit(b, k) for k in range(1, BITS_PER_BLOCK)), bit(b, 0)))


def _differing_bits(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)


def _similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard: each occurrence of a shingle counts as an element of its own."""
    def elements(bag: Column) -> Column:
        return F.flatten(F.transform(bag, lambda s: F.transform(F.sequence(F.lit(1), s["n"]), lambda k: F.struct(s["h"].alias("h"), k.alias("k")))))
    both = F.size(F.array_intersect(elements(a), elements(b)))
    return both / (F.size(elements(a)) + F.size(elements(b)) - both)


def _windows(texts: DataFrame, items: DataFrame, work: Workspace) -> DataFrame:
    """(key, start, length): where an item would stand in a text, judged by each run of words they share."""
    places = work.save(items.select("length", F.inline(_shingles(F.col("words"))).alias("offset", "h")).distinct(), "places")
    widths = [r[0] for r in items.select(F.least("length", F.lit(SHINGLE))).distinct().collect()]  # at most five values
    words = texts.select("key", words_of(F.col("text")).alias("words"))
    runs = words.select("key", F.size("words").alias("n"), F.inline(F.concat(*[_runs(F.col("words"), w) for w in widths or [SHINGLE]])))
    latest = F.greatest(F.col("n") - F.col("length"), F.lit(0))
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("offset"), latest))
    return work.save(runs.join(small_side(places), "h").select("key", start.alias("start"), "length").distinct(), "windows")


def find_passages(documents: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD, work: Workspace | None = None) -> DataFrame:
    """(key, item_id, start, similarity): items of ``benchmark`` (item_id, text) found in texts of ``documents`` (text).

    ``key`` is the text's key, ``start`` the window's first word. An item gives
    one row per window that reaches the threshold.
    """
    work = work or Workspace(documents.sparkSession, "decontamination")
    items = work.save(benchmark.select("item_id", words_of(F.col("text")).alias("words")).where("item_id is not null and size(words) > 0")
                      .distinct().select("item_id", "words", F.size("words").alias("length")), "items")
    texts = documents.select(text_key(F.col("text")).alias("key"), "text")
    windows = _windows(texts, items, work)

    held = small_side(work.save(windows.select(F.col("key").alias("of")).distinct(), "held"))
    held_texts = texts.join(held, F.col("key") == F.col("of")).select("key", "text").dropDuplicates(["key"])
    spans = work.save(windows.join(held_texts, "key").select(
        "key", "start", "length", F.slice(words_of(F.col("text")), F.col("start") + 1, F.col("length")).alias("words")), "spans")
    prints = work.save(_weighted(spans, "key", "start", "length").withColumn("print", _fingerprint(F.col("bag"))), "window_prints")
    # Item ids may repeat with other texts, so the words are part of an item's identity.
    wanted = work.save(_weighted(items.withColumn("item", F.xxhash64("item_id", "words")), "item_id", "item", "length", "words").drop("words")
                       .withColumn("print", _fingerprint(F.col("bag"))), "item_prints")

    left = prints.select("key", "start", "length", F.posexplode("print").alias("block", "value"))
    right = wanted.select("item_id", "item", "length", F.posexplode("print").alias("block", "value"))
    pairs = left.join(small_side(work.save(right, "item_blocks")), ["length", "block", "value"]).select("key", "start", "length", "item").distinct()
    side = wanted.select("item", "item_id", F.col("bag").alias("item_bag"), F.col("print").alias("item_print"))
    near = pairs.join(prints, ["key", "start", "length"]).join(small_side(side), "item").where(
        _differing_bits(F.col("print"), F.col("item_print")) <= RADIUS)
    return near.select("key", "item_id", "start", _similarity(F.col("bag"), F.col("item_bag")).alias("similarity")).where(
        F.col("similarity") >= threshold)


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, item_id, start, similarity): the best window for each item in each document."""
    work = Workspace(documents.sparkSession, "decontamination")
    best = find_passages(documents, benchmark, threshold, work).groupBy("key", "item_id").agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best"))
    best = small_side(work.save(best.select(F.col("key").alias("of"), "item_id", (-F.col("best.back")).alias("start"), "best.similarity"), "best"))
    return documents.select("doc_id", text_key(F.col("text")).alias("key")).join(best, F.col("key") == F.col("of")).select(
        "doc_id", "item_id", "start", "similarity")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` without those that hold a passage of ``benchmark``."""
    work = Workspace(documents.sparkSession, "decontamination")
    found = work.save(find_passages(documents, benchmark, threshold, work).select(F.col("key").alias("_found")).distinct(), "found")
    return documents.join(small_side(found), text_key(documents["text"]) == found["_found"], "left_anti")


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """Every benchmark item found in every document."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    return contaminated_documents(read("documents"), read("benchmark"))
