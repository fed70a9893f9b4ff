"""The whole change feed applied in seq order: admissions, status changes, price changes, deletions.

Admissions are decided as by ``admit_bookings``. Status changes and guest
deletions also see bookings admitted from the feed, but only those admitted
at an earlier seq; price changes are decided as by ``update_room_prices``.
Each decision set can be staged (written and read back) before the steps that
depend on it, so no step recomputes another's plan; sets that do not depend on
each other are staged at the same time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayspark.operators import changes
from stayspark.schema import BOOKING_COLUMNS, BOOKING_STATUSES
from stayspark.sources.parquet import write_side_by_side
from stayspark.tables import Tables, once_per_key

Stage = Callable[[DataFrame, str], DataFrame]


@dataclass(frozen=True)
class FeedOutcome:
    admissions: DataFrame
    statuses: DataFrame
    prices: DataFrame
    deletions: DataFrame
    booking: DataFrame
    room: DataFrame
    guest: DataFrame


def _since(t: Tables, admissions: DataFrame, col: str, asked: DataFrame) -> DataFrame:
    """Per value of ``col`` in ``asked``: the seq from which a booking with it exists (-1 for stored bookings).

    Stored bookings are filtered by the few values asked for as they are scanned, before any grouping.
    """
    keys = asked.select(col).where(F.col(col).isNotNull()).distinct()
    stored = t.booking.select(col).join(keys, col, "left_semi").distinct().withColumn("_since", F.lit(-1).cast("long"))
    admitted = admissions.where("accepted").join(keys, col, "left_semi").groupBy(col).agg(F.min("seq").alias("_since"))
    return stored.unionByName(admitted).groupBy(col).agg(F.min("_since").alias("_since"))


def _kind(feed: DataFrame, entity: str, op: str) -> DataFrame:
    return feed.where((F.col("entity") == entity) & (F.col("op") == op))


def decide_statuses(t: Tables, feed: DataFrame, admissions: DataFrame) -> DataFrame:
    """Status changes, accepted when the booking exists at their seq and the status is valid."""
    status_changes = _kind(feed, "booking", "update").select("change_id", "seq", "bookingid", "status", "event_time")
    tz = feed.sparkSession.conf.get("spark.sql.session.timeZone")
    accepted = F.coalesce(F.col("_since") < F.col("seq"), F.lit(False)) & F.coalesce(
        F.col("status").isin(*BOOKING_STATUSES), F.lit(False))
    return status_changes.join(_since(t, admissions, "bookingid", status_changes), "bookingid", "left").select(
        "change_id", "seq", "bookingid", "status", "event_time", accepted.alias("accepted"),
        F.when(accepted, changes.status_notice(F.col("bookingid"), F.col("status"),
                                               changes.utc_text("event_time", tz))).alias("message"),
    )


def decide_deletions(t: Tables, feed: DataFrame, admissions: DataFrame) -> DataFrame:
    """Deletion requests (once per guest, at its first seq), refused when the guest has a booking by then."""
    requests = (
        _kind(feed, "guest", "delete").where(F.col("guestid").isNotNull())
        .groupBy("guestid").agg(F.min("seq").alias("seq"))
    )
    requested = t.guest.select("guestid", "firstname", "surname").join(requests, "guestid")
    booked_from = _since(t, admissions.select("guestid", "seq", "accepted"), "guestid", requests)
    refused = F.coalesce(F.col("_since") < F.col("seq"), F.lit(False))
    return requested.join(booked_from, "guestid", "left").select(
        "guestid", "firstname", "surname",
        F.when(refused, F.lit("refused")).otherwise(F.lit("deleted")).alias("outcome"),
        F.when(~refused, F.format_string("Guest with ID %d and Name %s %s was deleted.",
                                         "guestid", "firstname", "surname")).alias("message"),
    )


def apply_change_feed(t: Tables, feed: DataFrame, stage: Stage | None = None) -> FeedOutcome:
    """Decide every change of ``feed`` (once per change_id) and derive the next table versions.

    ``stage(df, name)`` may write a decision set and return it read back; the
    later steps then read the written rows instead of recomputing them.
    """
    keep = stage or (lambda df, name: df)

    def keep_all(sets: dict[str, DataFrame]) -> dict[str, DataFrame]:
        # decision sets that do not depend on each other are staged side by side
        return write_side_by_side({name: partial(keep, df, name) for name, df in sets.items()})

    feed = keep(once_per_key(feed, "change_id"), "changes")
    first = keep_all({
        "admissions": changes.admit_decisions(t, _kind(feed, "booking", "insert")),
        "room_price_audit": changes.price_decisions(t, _kind(feed, "room", "update").select(
            "change_id", "seq", "roomid", "new_price")),
    })
    admissions, prices = first["admissions"], first["room_price_audit"]
    second = keep_all({
        "status_changes": decide_statuses(t, feed, admissions),
        "guest_decisions": decide_deletions(t, feed, admissions),
    })
    statuses, deletions = second["status_changes"], second["guest_decisions"]
    all_bookings = t.bookings.select(*BOOKING_COLUMNS).unionByName(changes.admitted_booking_rows(admissions))
    booking = changes.with_statuses(all_bookings, changes.latest_statuses(statuses))
    room = changes.repriced_rooms(t.room, prices)
    guest = changes.remaining_guests(t.guest, deletions)
    return FeedOutcome(admissions, statuses, prices, deletions, booking, room, guest)
