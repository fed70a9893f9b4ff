"""Jobs that publish tables: each decides once, writes the decisions, then derives every output.

Decisions are written first and read back, so the new table version, the
audit table and the rejected table all come from the same computed rows
(lineage is cut at a durable table, which also lets a lost executor's work be
redone from files rather than from the whole plan). In strict mode a job
decides once before that and fails if a row is rejected, leaving no files.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayspark.functions import DateLike, key_text
from stayspark.operators import changes, quality
from stayspark.plans.feed import apply_change_feed
from stayspark.schema import BOOKING_COLUMNS, LARGE_TABLES, PASSPORT_LENGTH, PRIMARY_KEYS, TABLE_NAMES
from stayspark.sources import csv as source_csv
from stayspark.sources.parquet import (
    read_bookings_by_month,
    read_version,
    write_bookings_by_month,
    write_side_by_side,
    write_version,
)
from stayspark.tables import Tables


class RejectedRows(RuntimeError):
    """Raised in strict mode when a batch holds rejected rows; nothing has been published."""


def _stage(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    return spark.read.parquet(write_version(df, os.path.join(root, "_staging"), name))


def _stage_table(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    """Stage one of the eleven tables and scan it back with its declared schema."""
    return read_version(spark, write_version(df, os.path.join(root, "_staging"), name), name)


def _write_all(root: str, outputs: dict[str, DataFrame]) -> dict[str, str]:
    """Write independent outputs under ``root`` side by side; their paths by name."""
    return write_side_by_side({name: partial(write_version, df, root, name) for name, df in outputs.items()})


def _decide(spark: SparkSession, decisions: DataFrame, root: str, name: str, strict: bool) -> DataFrame:
    """Stage ``decisions``; in strict mode fail before anything is written if one of them is a rejection."""
    if strict and decisions.where(~F.col("accepted")).limit(1).count():
        raise RejectedRows(f"{name}: rejected rows present; nothing was written")
    return _stage(spark, decisions, root, name)


def publish_admissions(spark: SparkSession, t: Tables, root: str, strict: bool = False) -> DataFrame:
    """Admit the feed's new bookings: a booking version with them appended, notices, rejections."""
    decisions = _decide(spark, changes.admit_decisions(t), root, "admissions", strict)
    booking = t.bookings.select(*BOOKING_COLUMNS).unionByName(changes.admitted_booking_rows(decisions))
    _write_all(root, {
        "booking": booking,
        "booking_insert_audit": changes.admission_notices(decisions),
        "booking_insert_rejected": changes.admission_rejections(decisions),
    })
    return decisions.select(*changes.ADMIT_COLUMNS)


def publish_status_changes(spark: SparkSession, t: Tables, root: str, strict: bool = False) -> DataFrame:
    """Apply status changes: a booking version with the latest statuses, notices, rejections."""
    decisions = _decide(spark, changes.status_decisions(t), root, "status_changes", strict)
    _write_all(root, {
        "booking": changes.with_statuses(t.bookings, changes.latest_statuses(decisions)),
        "booking_status_audit": decisions.where("accepted").select(*changes.STATUS_COLUMNS),
        "booking_status_rejected": decisions.where(~F.col("accepted")).select(*changes.STATUS_COLUMNS),
    })
    return decisions.select(*changes.STATUS_COLUMNS)


def publish_price_changes(spark: SparkSession, t: Tables, root: str, strict: bool = False) -> DataFrame:
    """Apply room price changes: a room version, one audit row per change, refused changes."""
    decisions = _decide(spark, changes.price_decisions(t), root, "price_changes", strict)
    _write_all(root, {
        "room": changes.repriced_rooms(t.room, decisions),
        "room_price_audit": decisions.select(*changes.PRICE_COLUMNS),
        "room_price_rejected": decisions.where(~F.col("accepted")).select(*changes.PRICE_COLUMNS),
    })
    return decisions.select(*changes.PRICE_COLUMNS)


def publish_guest_deletions(spark: SparkSession, t: Tables, root: str) -> DataFrame:
    """Delete requested guests without bookings: a guest version, notices, refusals."""
    decisions = _stage(spark, changes.delete_guests(t), root, "guest_deletions")
    _write_all(root, {
        "guest": changes.remaining_guests(t.guest, decisions),
        "guest_deletion_audit": decisions.where(F.col("outcome") == "deleted"),
        "guest_deletion_rejected": decisions.where(F.col("outcome") == "refused"),
    })
    return decisions.select(*changes.DELETE_COLUMNS)


def publish_change_feed(spark: SparkSession, t: Tables, root: str) -> DataFrame:
    """Apply the whole feed in seq order as one batch and publish every output.

    Each decision set is staged before the steps that depend on it. Writes the
    next booking, room and guest versions, the audit and rejected table of each
    kind of change, and returns the new booking table as written.
    """
    outcome = apply_change_feed(t, t.change_feed, stage=lambda df, name: _stage(spark, df, root, name))
    outputs = {
        "booking_insert_audit": changes.admission_notices(outcome.admissions),
        "booking_insert_rejected": changes.admission_rejections(outcome.admissions),
        "booking_status_audit": outcome.statuses.where("accepted").select(*changes.STATUS_COLUMNS),
        "booking_status_rejected": outcome.statuses.where(~F.col("accepted")).select(*changes.STATUS_COLUMNS),
        "room_price_audit": outcome.prices.select(*changes.PRICE_COLUMNS),
        "room_price_rejected": outcome.prices.where(~F.col("accepted")).select(*changes.PRICE_COLUMNS),
        "guest_deletion_audit": outcome.deletions.where(F.col("outcome") == "deleted"),
        "guest_deletion_rejected": outcome.deletions.where(F.col("outcome") == "refused"),
        "room": outcome.room,
        "guest": outcome.guest,
        "booking": outcome.booking,
    }
    return read_version(spark, _write_all(root, outputs)["booking"], "booking")


# --- bulk load ------------------------------------------------------------------------------------

def _stage_once(spark: SparkSession, df: DataFrame, root: str, name: str, n_rows: int) -> DataFrame:
    """Stage the rows of table ``name`` without exact copies.

    Copies share a primary key, so in a large table only rows whose key is repeated
    or NULL are compared as a whole; the others are written without a shuffle.
    """
    if name not in LARGE_TABLES:
        return _stage_table(spark, df.distinct(), root, name)
    pk = PRIMARY_KEYS[name]
    repeated = _stage(spark, quality.repeated_keys(df, name, pk, n_rows), root, f"{name}_repeated_keys")
    marked = df.join(repeated.withColumn("_repeated", F.lit(True)), list(pk), "left")
    alone = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in pk]) & F.col("_repeated").isNull()
    single, shared = (marked.where(rows).select(*df.columns) for rows in (alone, ~alone))
    return _stage_table(spark, single.unionByName(shared.distinct()), root, name)


def load_hotel_tables(spark: SparkSession, t: Tables, root: str, strict: bool = False,
                      as_of: DateLike = dt.date(2025, 12, 31), parallel_tables: int = 4) -> DataFrame:
    """Load the eleven tables: drop exact copies, check every rule, write accepted and quarantined rows.

    Rules are evaluated on the de-duplicated tables, and a rejected parent does
    not cascade to its children. Each row's failed rules are decided on the row
    itself (see ``quality.mark_rows``). Accepted guests get nine-character
    passports (short ones right-padded); accepted bookings gain
    ``numberofnights``. The quarantine keeps each rejected row, led by its
    ``row_key``, with the sorted list of rules it broke. The de-duplicated
    tables are staged first; up to ``parallel_tables`` tables are written at a
    time. ``t`` is read only during the call, not by the returned counts.
    """
    if strict:
        distinct = Tables(**{name: getattr(t, name).distinct() for name in TABLE_NAMES})
        broken = [name for name in TABLE_NAMES
                  if quality.mark_rows(distinct, name, as_of).where(F.size("failed_rules") > 0).limit(1).count()]
        if broken:
            raise RejectedRows(f"load_hotel_tables: rejected rows in {', '.join(broken)}; nothing was written")
    rows_read = write_side_by_side({name: getattr(t, name).count for name in TABLE_NAMES}, parallel_tables)
    # Copies are dropped once per table and staged: every rule reads the staged rows.
    deduped = Tables(**write_side_by_side({
        name: partial(_stage_once, spark, getattr(t, name), root, name, rows_read[name]) for name in TABLE_NAMES
    }, parallel_tables))

    def publish_table(name: str) -> dict[str, str]:
        # Both outputs mark the rows with the same few broken keys, found once.
        broken = _stage(spark, quality.broken_key_rules(deduped, name), root, f"{name}_broken_keys")
        marked = quality.mark_rows(deduped, name, as_of, broken)
        accepted = marked.where(F.size("failed_rules") == 0).drop("failed_rules")
        if name == "guest":
            accepted = accepted.withColumn("passport", F.rpad("passport", PASSPORT_LENGTH, " "))
        if name == "booking":
            accepted = changes.derive_nights(accepted)
        rejected = marked.where(F.size("failed_rules") > 0).select(
            key_text(*PRIMARY_KEYS[name]).alias("row_key"), *marked.columns)
        return {
            "accepted": write_version(accepted, os.path.join(root, "accepted"), name),
            "rejected": write_version(rejected, os.path.join(root, "quarantine"), name),
        }

    written = write_side_by_side({name: partial(publish_table, name) for name in TABLE_NAMES}, parallel_tables)
    tallies = [spark.createDataFrame(list(rows_read.items()), "table_name string, read long").select(
        "table_name", F.lit("read").alias("kind"), F.col("read").alias("n"))]
    for name in TABLE_NAMES:
        for kind, path in written[name].items():
            tallies.append(spark.read.parquet(path).select(
                F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), F.lit(1).cast("long").alias("n")))
    total = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0).cast("long")).alias(kind)
    counts = reduce(DataFrame.unionByName, tallies).groupBy("table_name").agg(*map(total, ("read", "accepted", "rejected")))
    order = F.array_position(F.array(*[F.lit(n) for n in TABLE_NAMES]), F.col("table_name"))
    return counts.orderBy(order).select(
        "table_name", F.col("read").alias("rows_read"),
        (F.col("read") - F.col("accepted") - F.col("rejected")).alias("copies_dropped"),
        "accepted", "rejected",
    )


def load_csv_folder(spark: SparkSession, folder: str, root: str, strict: bool = False, **load) -> DataFrame:
    """Load a folder of the source system's CSV files as ``load_hotel_tables`` loads the tables.

    All files are parsed before anything is written, so a missing file, an
    unreadable value or a wrong number of columns leaves no output. The parsed rows
    are kept on the executors' disks during the load, so each file is parsed once.
    """
    t = Tables(**{name: source_csv.read_source_csv(spark, os.path.join(folder, file), name).persist(StorageLevel.DISK_ONLY)
                  for name, file in source_csv.SOURCE_FILES.items()})
    try:
        write_side_by_side({name: df.count for name, df in t.as_dict().items()})
        return load_hotel_tables(spark, t, root, strict, **load)
    finally:
        for df in t.as_dict().values():
            df.unpersist()


# --- round trips ----------------------------------------------------------------------------------

def table_roundtrip(spark: SparkSession, t: Tables, root: str) -> DataFrame:
    """Write booking (copies included) partitioned by check-in year and month, and scan it back."""
    path = os.path.join(root, "booking_by_month")
    write_bookings_by_month(t.booking, path)
    return read_bookings_by_month(spark, path)


def compare_rows(written: DataFrame, read: DataFrame) -> DataFrame:
    """One row: rows_written, rows_read, and whether both hold the same rows as multisets.

    The two sides are tagged and grouped on every column in one shuffle (NULLs
    group together), with a partial step, so a row repeated many times costs
    one partial row per task; the counts come from the same aggregation.
    """
    cols = written.columns
    tagged = written.select(*cols, F.lit(True).alias("_written")).unionByName(
        read.select(*cols, F.lit(False).alias("_written")))
    per_row = tagged.groupBy(*cols).agg(F.count_if("_written").alias("_w"), F.count_if(~F.col("_written")).alias("_r"))
    return per_row.agg(
        F.coalesce(F.sum("_w"), F.lit(0).cast("long")).alias("rows_written"),
        F.coalesce(F.sum("_r"), F.lit(0).cast("long")).alias("rows_read"),
        (~F.coalesce(F.bool_or(F.col("_w") != F.col("_r")), F.lit(False))).alias("identical"),
    )


def csv_ingest(spark: SparkSession, t: Tables, root: str) -> DataFrame:
    """Export each table in the source CSV dialect, read it back typed, and compare as multisets.

    The exports are written side by side; the comparison is one lazy job over
    all tables, and a malformed row fails it when it runs.
    """
    def export(name: str) -> str:
        path = os.path.join(root, "csv", name)
        source_csv.write_source_csv(getattr(t, name), path, name)
        return path

    paths = write_side_by_side({name: partial(export, name) for name in TABLE_NAMES})
    results = [
        compare_rows(getattr(t, name), source_csv.read_source_csv(spark, paths[name], name)).select(
            F.lit(name).alias("table_name"), "rows_written", "rows_read", "identical")
        for name in TABLE_NAMES
    ]
    return reduce(DataFrame.unionByName, results)


# The round trip returns booking exactly as stored, copies included.
TABLE_ROUNDTRIP_SQL = "SELECT * FROM booking"

# Every table's export reads back whole and identical.
CSV_INGEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_written, count(*) AS rows_read, true AS identical FROM {name}"
    for name in TABLE_NAMES
)
