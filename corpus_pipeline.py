"""From raw documents to a training mix: five stages, each written before the next one reads it.

``run(spark, folder)`` applies them to ``<folder>/documents.parquet``. A stage is a
function of (spark, docs, folder). All but the last return the columns of
``docs``; the last adds ``mix_pass``, the pass over the source that a row is for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayspark.llm.decontamination import drop_contaminated
from stayspark.llm.languages import keep_identified, learn_languages
from stayspark.llm.line_templates import without_recurring_lines
from stayspark.llm.mixing import labelled_quality, mixed_documents
from stayspark.llm.near_duplicates import drop_near_duplicates
from stayspark.llm.storage import Workspace


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in no known language; fill in missing languages."""
    return keep_identified(docs, learn_languages(docs))


def remove_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that recur across unrelated documents."""
    return without_recurring_lines(docs).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of ``<folder>/benchmark.parquet``."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and select documents so that sources reach their target weights, those labelled as good first."""
    return mixed_documents(docs, quality=labelled_quality(spark, folder))


STAGES = [
    ("language", identify_language),
    ("recurring lines", remove_recurring_lines),
    ("near duplicates", remove_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of ``<folder>/documents.parquet``."""
    work = Workspace(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
