"""Parquet persistence: new table versions and the partitioned booking layout.

Tables are never updated in place. Each change writes a new version folder,
so a retry always starts from the same input version and no job overwrites the
files it is reading.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayspark.schema import BOOKING_COLUMNS, SCHEMAS


def write_version(df: DataFrame, root: str, name: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as table ``name`` under ``root`` (a folder new to this run) and return its path.

    The write fails if the folder already holds data, so a version is written
    once; Spark's commit protocol makes a retried task or a lost executor
    leave no partial files in the committed output.
    """
    path = os.path.join(root, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_side_by_side(writes: dict[str, Callable[[], object]], parallel: int = 4) -> dict[str, object]:
    """Run independent writes as concurrent Spark jobs and return each result by name.

    Outputs derived from the same staged inputs do not depend on each other;
    submitting them together lets small writes share the cluster with large
    ones. The first failure is raised once every submitted write has ended.
    """
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = {name: pool.submit(write) for name, write in writes.items()}
        return {name: future.result() for name, future in futures.items()}


def read_version(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Scan a written table, with its declared schema when it is one of the eleven tables."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(path)


def write_bookings_by_month(booking: DataFrame, path: str) -> None:
    """Write bookings partitioned by check-in year and month (NULL check-ins get their own partition).

    Rows are range-partitioned on check-in (the id breaks ties), so each task
    covers a contiguous run of days and writes to one or two month folders,
    while a month holding many rows is still split across several tasks.
    """
    (
        booking.repartitionByRange("datecheckin", "bookingid")
        .withColumn("checkin_year", F.year("datecheckin"))
        .withColumn("checkin_month", F.month("datecheckin"))
        .sortWithinPartitions("checkin_year", "checkin_month")
        .write.mode("errorifexists")
        .partitionBy("checkin_year", "checkin_month")
        .parquet(path)
    )


def read_bookings_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Scan the month-partitioned booking table back with the declared booking columns and types.

    A filter on ``datecheckin`` still returns the right rows; adding a filter on
    ``checkin_year``/``checkin_month`` lets Spark prune whole partitions.
    """
    return spark.read.parquet(path).select(
        *[F.col(f.name).cast(f.dataType) for f in SCHEMAS["booking"].fields]
    ).select(*BOOKING_COLUMNS)


def read_bookings_partitions(spark: SparkSession, path: str) -> DataFrame:
    """The month-partitioned booking table with its partition columns, for pruned period scans."""
    return spark.read.parquet(path)
