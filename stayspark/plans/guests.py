"""Guests registered more than once: found by email or passport and merged into one."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayspark.functions.components import connected_components
from stayspark.schema import BOOKING_COLUMNS
from stayspark.sources.parquet import read_version, write_side_by_side, write_version
from stayspark.tables import Tables


def repeated_guests(guest: DataFrame, save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """One row per guest: guestid, personid (the person's smallest guestid) and guestids, how many the person has.

    Guests with the same email (any case, outer spaces ignored) or the same
    passport (trailing spaces ignored) are one person, over any chain of such
    links. Empty values link nobody. ``save`` writes intermediate tables.
    """
    marks = F.create_map(F.lit("email"), F.lower(F.trim("email")), F.lit("passport"), F.rtrim("passport"))
    held = guest.select("guestid", F.explode(marks).alias("kind", "value")).where("value <> ''")
    first = held.groupBy("kind", "value").agg(F.min("guestid").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = held.join(first, ["kind", "value"]).select(F.col("guestid").alias("a"), F.col("first").alias("b"))
    people = save(connected_components(links, save), "people")
    sizes = people.groupBy("root").agg(F.count(F.lit(1)).alias("guestids"))
    merged = people.join(sizes, "root").select(F.col("node").alias("guestid"), F.col("root").alias("personid"), "guestids")
    return guest.select("guestid").join(merged, "guestid", "left").select(
        "guestid", F.coalesce("personid", "guestid").alias("personid"),
        F.coalesce("guestids", F.lit(1).cast("long")).alias("guestids"))


def merge_duplicate_guests(spark: SparkSession, t: Tables, root: str) -> DataFrame:
    """Write guest with one row per person and booking with the persons' ids; return who was merged into whom."""
    def save(df: DataFrame, name: str) -> DataFrame:
        return read_version(spark, write_version(df, os.path.join(root, "_staging"), name))

    persons = read_version(spark, write_version(repeated_guests(t.guest, save), root, "guest_persons"))
    moved = persons.where("guestid <> personid").select("guestid", "personid")
    booking = t.bookings.join(moved, "guestid", "left").withColumn(
        "guestid", F.coalesce("personid", "guestid")).select(*BOOKING_COLUMNS)
    write_side_by_side({
        "guest": partial(write_version, t.guest.join(moved, "guestid", "left_anti").select(*t.guest.columns), root, "guest"),
        "booking": partial(write_version, booking, root, "booking"),
    })
    return persons


MERGE_DUPLICATE_GUESTS_SQL = """
WITH RECURSIVE held AS (
  SELECT guestid, 'email' AS kind, lower(trim(email)) AS value FROM guest
  UNION ALL SELECT guestid, 'passport', rtrim(passport) FROM guest),
links AS (SELECT DISTINCT a.guestid AS a, b.guestid AS b FROM held a JOIN held b ON a.kind = b.kind AND a.value = b.value
          WHERE a.value <> '' AND a.guestid <> b.guestid),
reach AS (SELECT guestid, guestid AS other FROM guest UNION SELECT r.guestid, l.b FROM reach r JOIN links l ON l.a = r.other)
SELECT guestid, min(other) AS personid, count(*) AS guestids FROM reach GROUP BY guestid
"""
