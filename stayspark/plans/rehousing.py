"""Double bookings: stays that share a room and a night, moved to a free room of the same kind."""

from __future__ import annotations

from bisect import bisect_left

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayspark.schema import BOOKING_COLUMNS
from stayspark.sources.parquet import read_version, write_version
from stayspark.tables import Tables

Spans = list[tuple[int, int]]  # taken nights as disjoint [start, end) spans in order


def _free(taken: Spans, start: int, end: int) -> bool:
    before = bisect_left(taken, (end,))
    return before == 0 or taken[before - 1][1] <= start


def _take(taken: Spans, start: int, end: int) -> None:
    stop = first = bisect_left(taken, (end,))
    while first and taken[first - 1][1] > start:
        first -= 1
    if first < stop:
        start, end = min(start, taken[first][0]), max(end, taken[stop - 1][1])
    taken[first:stop] = [(start, end)]


def _assign(stays: pd.DataFrame, rooms: pd.DataFrame) -> pd.DataFrame:
    """Rooms for the stays of one hotel and room type; begun stays first, then by bookingid."""
    rooms = rooms.sort_values("roomid")
    beds = dict(zip(rooms["roomid"], rooms["bedspace"], strict=True))
    usable = rooms.loc[rooms["status"] != "Maintenance", "roomid"].tolist()
    taken: dict[int, Spans] = {room: [] for room in beds}
    placed, waiting = [], []
    for s in stays.sort_values(["begun", "bookingid"], ascending=[False, True]).itertuples(index=False):
        if s.begun or _free(taken[s.roomid], s.start, s.end):
            _take(taken[s.roomid], s.start, s.end)
            placed.append((s.bookingid, s.roomid, s.roomid, "kept"))
        else:
            waiting.append(s)
    for s in waiting:
        room = next((r for r in usable if beds[r] >= beds[s.roomid] and _free(taken[r], s.start, s.end)), None)
        if room is not None:
            _take(taken[room], s.start, s.end)
        placed.append((s.bookingid, s.roomid, room, "unplaced" if room is None else "moved"))
    return pd.DataFrame(placed, columns=["bookingid", "roomid", "new_roomid", "outcome"], dtype=object)


def rehouse_double_bookings(t: Tables) -> DataFrame:
    """One row per stay: bookingid, roomid, new_roomid (NULL if no room is free) and outcome.

    Stays that have begun or ended keep their room. Pending and Confirmed ones
    keep theirs, in order of bookingid, unless it is taken; the others then get
    the first free room of the same hotel and type with enough beds. Each
    choice depends on those before it, but only within one hotel and room type.
    So Spark deals the stays out by hotel and type, and a task holds
    the few columns of one such group, whose size a hotel's rooms bound.
    """
    rooms = t.room.select("roomid", "hotelid", "roomtype", "bedspace", "status")
    b = t.bookings_with("roomid", "datecheckin", "datecheckout", "status").where(
        (F.col("datecheckout") > F.col("datecheckin")) & F.col("status").isin("Pending", "Confirmed", "CheckedIn", "CheckedOut"))
    stays = b.select(
        "bookingid", "roomid", F.unix_date("datecheckin").alias("start"), F.unix_date("datecheckout").alias("end"),
        F.col("status").isin("CheckedIn", "CheckedOut").alias("begun")).join(
        rooms.select("roomid", F.col("hotelid").alias("at_hotel"), F.col("roomtype").alias("of_type")), "roomid")
    return stays.groupBy("at_hotel", "of_type").cogroup(rooms.groupBy("hotelid", "roomtype")).applyInPandas(
        _assign, "bookingid bigint, roomid bigint, new_roomid bigint, outcome string")


def publish_rehoused(spark: SparkSession, t: Tables, root: str) -> DataFrame:
    """Write the room of every stay and a booking version with the moved stays in their new rooms."""
    decided = read_version(spark, write_version(rehouse_double_bookings(t), root, "rehoused_stays"))
    moved = decided.where("outcome = 'moved'").select("bookingid", "new_roomid")
    booking = t.bookings.join(moved, "bookingid", "left").withColumn("roomid", F.coalesce("new_roomid", "roomid"))
    write_version(booking.select(*BOOKING_COLUMNS), root, "booking")
    return decided
