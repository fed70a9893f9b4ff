"""The eleven reservation tables plus the change feed, read with declared types."""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass, fields, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayspark.schema import BOUNDED_TABLES, CHANGE_FEED_SCHEMA, SCHEMAS

ROWS_PER_TASK = 500_000  # short rows that one task sorts or hashes


@dataclass(frozen=True)
class Tables:
    """Lazily scanned tables of one data set. Only ``rows`` touches the data."""

    administrator: DataFrame
    manager: DataFrame
    discount: DataFrame
    additionalservice: DataFrame
    hotel: DataFrame
    room: DataFrame
    hotelservice: DataFrame
    guest: DataFrame
    booking: DataFrame
    bookingservice: DataFrame
    payment: DataFrame
    change_feed: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> Tables:
        """Scan ``<folder>/<table>.parquet`` for every table with its declared schema."""
        frames = {
            name: read_table(spark, os.path.join(folder, f"{name}.{fmt}"), name, fmt)
            for name in SCHEMAS
        }
        feed_path = os.path.join(folder, f"change_feed.{fmt}")
        feed = (
            spark.read.schema(CHANGE_FEED_SCHEMA).format(fmt).load(feed_path)
            if exists(spark, feed_path)
            else None
        )
        return cls(change_feed=feed, **frames)

    def with_(self, **frames: DataFrame) -> Tables:
        """A copy with some tables replaced, e.g. a new booking version."""
        return replace(self, **frames)

    def as_dict(self) -> dict[str, DataFrame]:
        out = {f.name: getattr(self, f.name) for f in fields(self)}
        return {k: v for k, v in out.items() if v is not None}

    @cached_property
    def rows(self) -> dict[str, int]:
        """The number of rows of every table that grows with the data. For Parquet tables, Spark reads only footers."""
        counts = [df.agg(F.lit(name).alias("name"), F.count(F.lit(1)).alias("n")) for name, df in self.as_dict().items() if name not in BOUNDED_TABLES]
        return {row["name"]: row["n"] for row in reduce(DataFrame.unionByName, counts).collect()}

    @property
    def bookings(self) -> DataFrame:
        """Booking rows taken once per bookingid (rows sharing a bookingid are re-sent copies).

        Collapsing on the id alone gives the same rows as a full-row distinct, and
        leaves them partitioned by id, so a later join on bookingid reuses that
        partitioning instead of shuffling the full rows again.
        """
        return once_per_key(self.booking, "bookingid")

    def bookings_with(self, *cols: str) -> DataFrame:
        """bookingid and ``cols`` of the bookings, once per bookingid.

        Re-sent copies are equal in every column, so a distinct over the id and
        the needed columns keeps exactly one row per booking. Unlike a
        de-duplication on the id alone, it lets later filters on those columns
        reach the Parquet scan and shuffles only the columns a query needs.
        """
        return self.booking.select(*dict.fromkeys(("bookingid", *cols))).distinct()

    def bounded(self, name: str) -> DataFrame:
        """A reference table of bounded size, marked for broadcast joins."""
        if name not in BOUNDED_TABLES:
            raise ValueError(f"{name} grows with the data and must not be broadcast blindly")
        return F.broadcast(getattr(self, name))


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one table with its declared schema (never inferred)."""
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(path)


def once_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key value; the rows sharing a key are exact copies.

    Planned as a hash aggregate with a map-side partial step, so copies collapse
    before the shuffle and a hot key costs one row per map task.
    """
    return df.dropDuplicates(list(keys))


def spread_by(df: DataFrame, key: Iterable[str], rows: int) -> DataFrame:
    """``df`` partitioned by ``key`` over a number of partitions that grows with ``rows`` and that adaptive execution keeps.

    A fixed number of shuffle partitions gives each task more rows as tables grow, and adaptive
    execution merges partitions by their compressed size. Runs of ids compress so well that it
    would leave millions of keys to one task. No core stays idle on small tables.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(spark.sparkContext.defaultParallelism, shuffle_partitions // 4, rows // ROWS_PER_TASK + 1), *key)


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))
