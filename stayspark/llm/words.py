"""Native column expressions over the words of a text: lower-case runs of ASCII letters, digits and all non-ASCII characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLANKS = r"[\x20\x09-\x0D]+"


def split_words(text: Column, between: str) -> Column:
    """What stands between the matches of ``between``; an empty array for NULL.

    Splitting reads the text once, while ``regexp_extract_all`` copies it for every match.
    """
    return F.coalesce(F.array_remove(F.split(text, between), ""), F.array().cast("array<string>"))


def words_of(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for NULL. Lower-casing neither joins nor splits words."""
    return split_words(F.lower(text), BETWEEN)


def text_key(text: Column) -> Column:
    """Identifies a whole text, so that equal texts are handled once and rows need no unique id."""
    return F.struct(F.xxhash64(text).alias("hash"), F.coalesce(F.length(text), F.lit(-1)).alias("length"))
