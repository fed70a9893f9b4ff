"""Families of copied texts, by sketches of their word pairs, in native column expressions.

A text's sketch holds the smallest hashes of its pairs of neighbouring words.
Texts are copies of each other if their sketches show that they share most
pairs. So an edited copy still counts as a copy, while pages that share only a
long header or footer do not.

Several independent minima of the sketch choose the candidates. Each text is
compared with one leader per minimum and not with every other text, so a text
with many copies costs a few comparisons per copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayspark.functions.components import connected_components
from stayspark.llm.storage import Workspace, small_side

SKETCH = 128
BANDS, ROWS = 8, 3  # texts that share 80 % of their pairs meet in no band with a probability below 1 %
ALIKE = 0.72  # share of common word pairs from which texts are copies


def _sketch(text: Column) -> Column:
    words = F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " ")
    pairs = F.zip_with(words, F.slice(words, 2, 1 << 30), lambda a, b: F.hash(a, b))
    return F.slice(F.sort_array(F.array_distinct(pairs)), 1, SKETCH)


def _alike(a: Column, b: Column) -> Column:
    """Estimated share of common pairs: that among the smallest hashes of both sketches."""
    lowest = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    return F.size(F.array_intersect(F.array_intersect(lowest, a), b)) / F.size(lowest)


def copy_families(documents: DataFrame, work: Workspace, alike: float = ALIKE) -> DataFrame:
    """(node, root) for every text of ``documents`` (text) that has a copy with other wording.

    ``node`` is the text's ``xxhash64`` and ``root`` the smallest one of its family.
    """
    texts = documents.where("text is not null").select(F.xxhash64("text").alias("node"), _sketch(F.col("text")).alias("sketch"))
    sketches = work.save(texts.dropDuplicates(["node"]), "sketches")

    def band(k: int) -> Column:
        return F.slice(F.filter("sketch", lambda x: F.pmod(x, F.lit(BANDS)) == k), 1, ROWS)

    bands = sketches.select("node", F.posexplode(F.array(*[band(k) for k in range(BANDS)])).alias("band", "lowest")).where(F.size("lowest") > 0)
    bands = work.save(bands.select("node", F.xxhash64("band", "lowest").alias("value")), "bands")
    leaders = bands.groupBy("value").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1").select("value", "leader")
    pairs = bands.join(small_side(work.save(leaders, "leaders")), "value").where("node <> leader").select("node", "leader").distinct()
    both = pairs.join(sketches, "node").join(sketches.select(F.col("node").alias("leader"), F.col("sketch").alias("other")), "leader")
    links = both.where(_alike(F.col("sketch"), F.col("other")) >= alike).select(F.col("node").alias("a"), F.col("leader").alias("b"))
    return work.save(connected_components(links, work.save), "families")
