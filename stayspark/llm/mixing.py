"""Mixing of sources to target weights by weighted sampling without replacement.

Every source gets a budget of words. Whole budgets of a source's size are
complete passes (epochs) over it. For the rest, documents are ordered by an
exponential key divided by their quality weight (Efraimidis-Spirakis), so
better documents tend to come first, and are taken until the budget is full.
The last one is cut to fit.

The order is never sorted as a whole. Key ranges of about ``ROWS_PER_RANGE``
documents are summed first, and only the range in which a source's budget ends
is sorted. All other documents are decided by comparing their key with the
source's cut, so a source holding most rows costs no more than many small ones.

Defined cases: NULL texts have size 0 and are never taken. A NULL source is a
source of its own, last in order. Keys come from ``doc_id``, so reruns agree.
Equal rows at the cut share what is left. Missing or non-positive quality
counts as 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayspark.llm.storage import Workspace, set_apart, small_side
from stayspark.llm.words import BLANKS, split_words

FIRST_WORDS = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
ROWS_PER_RANGE = 5000


def word_count(text: Column) -> Column:
    return F.size(split_words(text, BLANKS)).cast("bigint")


def _order(quality: Column, size: Column) -> Column:
    """Sort key: position in (0, 1) of the exponential key, then id and size."""
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 52)) + F.lit(0.5)) / float(1 << 52)
    weight = F.when(quality > 0, quality.cast("double")).otherwise(F.lit(1.0))
    return F.struct((F.lit(1.0) - F.pow(uniform, F.lit(1.0) / weight)).alias("at"),
                    F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)).alias("id"), size.alias("size"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, volume: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to (source, rows, source_size): one row per source, sources being few.

    The mix holds ``volume`` times all words, shared by weight. Sources in code
    point order take the weights in turn. No source gives more than ``most``
    times its size; the excess goes to the others by weight. Budgets are then
    min(cap, weight * level) for one common level, found by going through the
    sources in the order in which they reach their caps.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("cap", F.col("source_size") * float(most)).withColumn("full_at", F.col("cap") / F.col("weight"))
    by_cap = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * float(volume)
    levels = ranked.withColumn("level", (total - before) / left)
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    target = F.coalesce(F.least(F.col("cap"), F.col("weight") * level), F.col("cap"))
    return levels.select("source", "rows", "source_size", target.alias("target"))


def mixing_plan(docs: DataFrame, work: Workspace, weights: tuple[float, ...] = WEIGHTS, volume: float = 1.5,
                most: float = 2.0) -> tuple[DataFrame, DataFrame]:
    """(sized rows, one plan row per source) for ``docs`` (doc_id, source, size, quality).

    A plan row tells the passes over its source and the cut: the order key of
    the last document taken in the partial pass and the words taken of it.
    """
    sized = work.save(docs.select("doc_id", "source", "size", _order(F.col("quality"), F.col("size")).alias("key")), "sized")
    sizes = sized.groupBy("source").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("source_size"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = work.save(source_targets(sizes, weights, volume, most).withColumn("passes", passes.cast("bigint")).withColumn(
        "rest", (F.round("target") - F.col("passes") * F.col("source_size")).cast("bigint")), "targets")

    ranges = F.ceil(F.col("rows") / ROWS_PER_RANGE)
    t = small_side(targets.select(F.col("source").alias("of"), "rows", "rest"))
    placed = sized.join(t, F.col("source").eqNullSafe(F.col("of"))).where("rest > 0").select(
        "source", "rest", "key", "size", F.least(F.floor(F.col("key.at") * ranges), ranges - 1).alias("range"))
    sums = placed.groupBy("source", "rest", "range").agg(F.sum("size").alias("words"))
    reached = F.sum("words").over(Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, 0))
    last = sums.withColumn("start", reached - F.col("words")).where("start < rest and start + words >= rest")
    last = work.save(last.select(F.col("source").alias("of"), F.col("range").alias("in_range"), "start"), "ranges")

    edge = placed.join(small_side(last), F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in_range")))
    edge = edge.groupBy("source", "rest", "start", "key").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("copies"))
    upto = F.col("start") + F.sum("words").over(Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, 0))
    cut = edge.withColumn("begin", upto - F.col("words")).where("begin < rest and begin + words >= rest").select(
        F.col("source").alias("of"), F.col("key").alias("cut"), F.floor((F.col("rest") - F.col("begin")) / F.col("copies")).alias("part"))
    plan = targets.join(cut, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("of_source"), "source_size", "target", "passes", "cut", "part")
    return sized, work.save(plan, "plan")


def _partial(key: Column) -> Column:
    """Words that the partial pass takes of a document."""
    return F.when(key < F.col("cut"), key["size"]).when(key == F.col("cut"), F.col("part")).otherwise(F.lit(0)).cast("bigint")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, volume: float = 1.5, most: float = 2.0) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``docs`` (doc_id, source, size, quality)."""
    work = Workspace(docs.sparkSession, "mixing")
    sized, plan = mixing_plan(docs, work, weights, volume, most)
    return sized.join(small_side(plan), F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("passes") * F.col("size") + _partial(F.col("key"))).alias("taken"))


def labelled_quality(spark, folder: str) -> DataFrame:
    """(labelled, quality): a row per document id in ``<folder>/labels.parquet``; good documents weigh 2, poor ones 0.5."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("doc_id is not null").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max("quality").alias("label"))
    return labels.select("labelled", F.when(F.col("label") == 1, 2.0).when(F.col("label") == 0, 0.5).otherwise(1.0).alias("quality"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, volume: float = 1.5, most: float = 2.0,
                    quality: DataFrame | None = None) -> DataFrame:
    """The mix itself: a row of ``docs`` for every pass that takes it, with ``mix_pass`` numbering the passes.

    ``quality`` (labelled, quality) weighs documents by id, with at most one row for each; all others weigh 1.
    The document at a source's cut is shortened to the words that fit.
    """
    work = Workspace(docs.sparkSession, "mixing")
    columns = docs.columns
    docs, restore = set_apart(docs, "doc_id", "source", "text")
    rated = docs.withColumn("_quality", F.lit(1.0))
    if quality is not None:
        weighed = work.save(quality.select(F.col("labelled").alias("_labelled"), F.col("quality").alias("_quality")), "quality")
        rated = docs.join(small_side(weighed), F.col("doc_id") == F.col("_labelled"), "left")
    measured = rated.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.col("_quality").alias("quality"))
    _, plan = mixing_plan(measured, work, weights, volume, most)
    key = _order(F.col("_quality"), word_count(F.col("text")))
    rows = rated.join(small_side(plan), rated["source"].eqNullSafe(F.col("of_source"))).select(
        *docs.columns, key.alias("_key"), "cut", "part", F.col("passes").alias("_passes")).withColumn("_partial", _partial(F.col("_key")))
    rows = rows.where("_key.size > 0").withColumn(
        "mix_pass", F.explode(F.filter(F.sequence(F.lit(1), F.col("_passes") + 1), lambda k: (k <= F.col("_passes")) | (F.col("_partial") > 0))))
    shortened = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(FIRST_WORDS), F.lit(0)), 1, F.greatest(F.col("_partial"), F.lit(1)).cast("int")), "")
    cut_here = (F.col("mix_pass") > F.col("_passes")) & (F.col("_partial") < F.col("_key.size"))
    rows = rows.withColumn("text", F.when(cut_here, shortened).otherwise(F.col("text")))
    return restore(rows, "mix_pass").select(*columns, *([] if "mix_pass" in columns else ["mix_pass"]))


def document_mix(spark, folder: str) -> DataFrame:
    """Words taken of every document in a mix of 1.5 times the corpus, sources weighing 3, 1 and 2 in turn.

    Documents labelled as good weigh 2 in the order of a partial pass, those labelled as poor 0.5.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    measured = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(measured.join(labelled_quality(spark, folder), F.col("doc_id") == F.col("labelled"), "left").select(
        "doc_id", "source", "size", "quality"))
