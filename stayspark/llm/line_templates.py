"""Removal of lines that recur across documents, found by a fixed-depth template tree.

Lines are parsed like log messages. Numbers are masked. A line then falls into
a leaf by its number of words and its first words. In a leaf, a template is a
line in which the words at every fourth position may vary, so variable words do
not hide a recurring line. A leaf can hold any number of templates, and each
line belongs to one template per choice of positions and to its own wording.

Lines are read sentence by sentence, so a passage inside a line is found wherever
it stands. A short sentence counts only together with its neighbour in the line.

A template recurs if it stands in at least ``FAMILIES`` unrelated documents.
For a line of at least ``LONG`` words in the same wording two are enough, as
those do not agree by chance. Copies of one document, edited ones included,
count as one family. So a document with many copies keeps its lines, and whole
copies are left to document-level de-duplication. Pages that share a header or
footer are not copies.

Defined cases: NULL and empty texts stay as they are. Lines of one word are
kept, except in scripts written without blanks, where characters take the place
of words. A text with nothing but recurring lines stays whole: only a comparison
of documents can tell which copy is the one to keep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayspark.llm.copies import copy_families
from stayspark.llm.storage import Workspace, set_apart, small_side
from stayspark.llm.words import text_key

FAMILIES = 5
LONG = 8  # words from which two unrelated documents are enough
SHORT = 40  # characters below which a sentence is read with its neighbour
GOES_ON = "\x01\x02\x01"  # ends a part whose line goes on with another sentence
CUT = "\x01\x03\x01"  # stands for a part that was cut
DEPTH = 3  # leading words that a leaf is chosen by
VARIED = 5  # words from which some may vary
STRIDE = 4  # every fourth word may vary
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]{4}"  # Thai to Khmer, Japanese, Chinese


def _masked(text: Column) -> Column:
    return F.regexp_replace(text, "[0-9]+", "0")


def _parts(text: Column) -> Column:
    """The sentences of all lines. Plain replacements and a split at one character take a fraction of a pattern's time."""
    for end in ".!?":
        text = F.replace(text, F.lit(f"{end} "), F.lit(f"{end}{GOES_ON}\n"))
    return F.split(text, "\n")


def _lines(parts: Column) -> Column:
    """What each of ``parts`` is compared as: itself, or a short sentence with the next one of its line, the last with the one before."""

    def line(part: Column, i: Column) -> Column:
        before = F.get(parts, i - 1)
        return F.when(F.length(part) >= SHORT, part).when(part.endswith(GOES_ON), F.concat(part, F.get(parts, i + 1))).when(
            before.endswith(GOES_ON), F.concat(before, part)).otherwise(part)

    return F.transform(parts, lambda part, i: F.trim(F.replace(line(part, i), F.lit(GOES_ON), F.lit(" "))))


def _joined(parts: Column) -> Column:
    """The text of ``parts`` without those that were cut and without lines of which nothing is left."""
    text = F.array_join(parts, "\n")
    for gone in (f"{CUT}{GOES_ON}\n", f"{GOES_ON}\n{CUT}", f"{CUT}\n", f"\n{CUT}", CUT):
        text = F.replace(text, F.lit(gone), F.lit(""))
    return F.replace(text, F.lit(f"{GOES_ON}\n"), F.lit(" "))


def _words(line: Column) -> Column:
    return F.when(line.contains(" "), F.split(line, " ")).otherwise(F.split(line, ""))


def _leaf(line: Column) -> Column:
    blanks = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))  # cheaper than a split to count words
    return F.when(line.contains(" "), F.xxhash64(_masked(F.substring_index(line, " ", DEPTH)), blanks + 1)).otherwise(
        F.xxhash64(_masked(F.substring(line, 1, DEPTH)), F.length(line)))


def _templates(words: Column, families: int) -> Column:
    """(template, enough): the line's own wording and, per choice of positions, the words at all others."""
    own = F.struct(F.xxhash64(words, F.lit(-1)).alias("template"), F.when(F.size(words) >= LONG, min(families, 2)).otherwise(families).alias("enough"))
    varied = F.transform(F.sequence(F.lit(0), F.lit(STRIDE - 1)), lambda k: F.struct(
        F.xxhash64(F.filter(words, lambda _, i: i % STRIDE != k), k).alias("template"), F.lit(families).alias("enough")))
    return F.when(F.size(words) >= VARIED, F.concat(F.array(own), varied)).otherwise(F.array(own))


def recurring_lines(documents: DataFrame, families: int = FAMILIES, work: Workspace | None = None) -> DataFrame:
    """(key, lines): per text of ``documents`` (text), the hashes of its lines whose template recurs."""
    work = work or Workspace(documents.sparkSession, "line_templates")
    copies = small_side(copy_families(documents, work))
    keyed = documents.select(text_key(F.col("text")).alias("key"), "text").join(copies, F.col("key.hash") == F.col("node"), "left")
    lines = keyed.select("key", F.coalesce("root", "key.hash").alias("family"), _parts(F.col("text")).alias("parts"))
    lines = lines.select("key", "family", F.explode(_lines(F.col("parts"))).alias("words"))
    lines = lines.where(F.col("words").contains(" ") | F.col("words").rlike(UNSPACED))
    lines = work.save(lines.select("key", "family", _leaf(F.col("words")).alias("leaf"), F.xxhash64("words").alias("line"), "words"), "lines")

    # Only a leaf that unrelated documents share can hold a recurring template.
    shared = lines.groupBy("leaf").agg(F.min("family").alias("low"), F.max("family").alias("high")).where("low < high").select("leaf")
    in_shared = lines.join(small_side(work.save(shared, "leaves"), 2_000_000), "leaf")
    in_shared = in_shared.select("leaf", "line", "family", _words(_masked(F.col("words"))).alias("words"))
    placed = in_shared.select("leaf", "line", "family", F.inline(_templates(F.col("words"), families)))
    placed = work.save(placed.distinct(), "templates")
    recurring = placed.groupBy("leaf", "template").agg(F.count_distinct("family").alias("n"), F.min("enough").alias("enough")).where("n >= enough")
    recurring = work.save(recurring.select("leaf", "template"), "recurring")
    dropped = work.save(placed.join(small_side(recurring), ["leaf", "template"]).select("leaf", "line").distinct(), "dropped")
    found = lines.join(small_side(dropped), ["leaf", "line"])
    return found.groupBy("key").agg(F.collect_set("line").alias("lines"))  # at most one text's own lines


def without_recurring_lines(documents: DataFrame, families: int = FAMILIES) -> DataFrame:
    """``documents`` with recurring lines cut from ``text``, and ``lines_dropped``, the number of lines and sentences cut.

    ``n_chars``, if there is such a column, follows the text.
    """
    work = Workspace(documents.sparkSession, "line_templates")
    documents, restore = set_apart(documents, "text", "n_chars")
    found = work.save(recurring_lines(documents, families, work).select(F.col("key").alias("_of"), F.col("lines").alias("_drop")), "found")
    joined = documents.join(small_side(found), text_key(documents["text"]) == F.col("_of"), "left")

    def left(part: Column, line: Column) -> Column:
        cut = F.when(part.endswith(GOES_ON), CUT + GOES_ON).otherwise(CUT)
        return F.when(F.array_contains("_drop", F.xxhash64(line)), cut).otherwise(part)

    joined = joined.withColumn("_parts", F.when(F.col("_drop").isNotNull(), _parts(F.col("text"))))
    joined = joined.withColumn("_left", F.zip_with("_parts", _lines(F.col("_parts")), left))
    dropped = F.size(F.filter("_left", lambda part: part.startswith(CUT)))
    out = joined.withColumn("_kept", _joined(F.col("_left"))).withColumn("_cut", F.coalesce(F.trim(F.replace("_kept", F.lit("\n"), F.lit(""))) != "", F.lit(False)))
    out = out.withColumn("lines_dropped", F.when(F.col("_cut"), dropped).otherwise(0).cast("bigint"))
    out = out.withColumn("text", F.when(F.col("_cut"), F.col("_kept")).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return restore(out, "lines_dropped")


def documents_without_recurring_lines(spark, folder: str) -> DataFrame:
    """Every document's text without the lines that recur across unrelated documents."""
    return without_recurring_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
