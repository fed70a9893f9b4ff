"""Booking statuses over time: every status a booking has had, with the period it was valid."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayspark.operators import changes
from stayspark.plans.feed import decide_statuses
from stayspark.sources.parquet import read_version, write_version
from stayspark.tables import Tables, once_per_key


def status_periods(t: Tables, admissions: DataFrame) -> DataFrame:
    """One row per booking and period of one status, oldest first (version 1, 2, ...).

    Covers stored bookings and the accepted ones of ``admissions``. The first
    period of a stored booking has no known start, the last period no end. A
    change to the status a booking already has starts no period.
    """
    feed = once_per_key(t.change_feed, "change_id")
    changed = decide_statuses(t, feed, admissions).where("accepted")
    stored = t.bookings_with("status").select(
        "bookingid", F.lit(-1).cast("long").alias("seq"), "status", F.lit(None).cast("timestamp").alias("valid_from"))
    since = lambda df: df.select("bookingid", "seq", "status", F.col("event_time").alias("valid_from"))
    events = stored.unionByName(since(admissions.where("accepted"))).unionByName(since(changed))

    by_seq = Window.partitionBy("bookingid").orderBy("seq")
    starts = events.withColumn("first", F.row_number().over(by_seq) == 1).withColumn("before", F.lag("status").over(by_seq)).where(
        F.col("first") | ~F.col("status").eqNullSafe(F.col("before")))
    return starts.select("bookingid", F.row_number().over(by_seq).alias("version"), "status", "valid_from",
                         F.lead("valid_from").over(by_seq).alias("valid_to"))


def publish_status_history(spark: SparkSession, t: Tables, root: str) -> DataFrame:
    """Write the status history of all bookings, those admitted from the feed included, and scan it back."""
    admissions = read_version(spark, write_version(changes.admit_decisions(t), os.path.join(root, "_staging"), "admissions"))
    return read_version(spark, write_version(status_periods(t, admissions), root, "booking_status_history"))


BOOKING_STATUS_HISTORY_SQL = f"""
WITH admitted AS ({changes.ADMIT_BOOKINGS_SQL}),
ins AS (SELECT a.bookingid, f.seq, coalesce(f.status, 'Pending') AS status, f.event_time AS valid_from
        FROM admitted a JOIN (SELECT DISTINCT change_id, seq, status, event_time FROM change_feed) f ON f.change_id = a.change_id
        WHERE a.accepted),
first AS (SELECT DISTINCT bookingid, -1 AS seq, status, CAST(NULL AS TIMESTAMPTZ) AS valid_from FROM booking
          UNION ALL SELECT * FROM ins),
ch AS (SELECT DISTINCT change_id, c.bookingid, c.seq, c.status, c.event_time AS valid_from
       FROM change_feed c JOIN first f ON f.bookingid = c.bookingid AND f.seq < c.seq
       WHERE entity = 'booking' AND op = 'update' AND c.status IN ('Pending', 'Confirmed', 'CheckedIn', 'CheckedOut', 'Cancelled')),
every AS (SELECT * FROM first UNION ALL SELECT bookingid, seq, status, valid_from FROM ch),
marked AS (SELECT *, row_number() OVER w AS k, lag(status) OVER w AS before FROM every WINDOW w AS (PARTITION BY bookingid ORDER BY seq))
SELECT bookingid, CAST(row_number() OVER w AS INTEGER) AS version, status, valid_from, lead(valid_from) OVER w AS valid_to
FROM marked WHERE k = 1 OR status IS DISTINCT FROM before
WINDOW w AS (PARTITION BY bookingid ORDER BY seq)
"""
