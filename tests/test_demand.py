"""Peak nights, survival of bookings, different guests, the forecast and the notice log against plain Python."""

import datetime as dt
import os
import tempfile
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from builders import booking, change, day, guest, hotel, make_tables, room
from pyspark.sql import functions as F

from stayspark.operators import demand
from stayspark.plans import history, notices
from stayspark.tables import Tables

OCCUPYING = ("Pending", "Confirmed", "CheckedIn", "CheckedOut")


def _nights(t):
    """(hotelid, night) of every stay, night by night."""
    at = {r.roomid: r.hotelid for r in t.room.collect()}
    for b in set(t.booking.select("bookingid", "roomid", "datecheckin", "datecheckout", "status").collect()):
        if b.roomid in at and b.status in OCCUPYING and b.datecheckin and b.datecheckout:
            for k in range((b.datecheckout - b.datecheckin).days):
                yield at[b.roomid], b.datecheckin + dt.timedelta(k)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_peak_nights_match_a_count_of_every_night(spark, folder, sf0001, odd_dir):
    t = Tables.read(spark, sf0001 if folder == "sf0.001" else odd_dir)
    per_night = defaultdict(Counter)
    for hotelid, night in _nights(t):
        per_night[hotelid][night] += 1
    rooms = Counter(r.hotelid for r in t.room.collect())
    want = Counter()
    for h in t.hotel.collect():
        peak = max(per_night[h.hotelid].values(), default=0)
        nights = [n for n, stays in per_night[h.hotelid].items() if stays == peak]
        want[h.hotelid, rooms[h.hotelid], peak, min(nights, default=None), max(nights, default=None), len(nights)] += 1
    assert Counter(map(tuple, demand.hotel_peak_nights(t).collect())) == want


def test_leaving_and_arriving_on_one_day_share_no_night(spark):
    t = make_tables(spark, hotel=[hotel(1), hotel(2)], room=[room(1)], booking=[
        booking(1, checkin="2025-07-01", checkout="2025-07-03"), booking(2, checkin="2025-07-03", checkout="2025-07-04"),
        booking(2, checkin="2025-07-03", checkout="2025-07-04"), booking(3, checkin="2025-07-08", checkout="2025-07-08")])
    assert sorted(map(tuple, demand.hotel_peak_nights(t).collect())) == [
        (1, 1, 1, day("2025-07-01"), day("2025-07-03"), 3), (2, 0, 0, None, None, 0)]


def test_cancellation_curve_of_hand_worked_bookings(spark):
    moment = lambda text: dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    rows = [
        (1, 1, "Pending", "2025-01-01 00:00:00"), (1, 2, "Cancelled", "2025-01-02 23:59:59"), (1, 3, "Confirmed", "2025-01-09 00:00:00"),  # 1 day
        (2, 1, "Pending", "2025-01-01 00:00:00"), (2, 2, "Confirmed", "2025-01-02 00:00:00"), (2, 3, "CheckedIn", "2025-01-04 00:00:00"),  # 3 days
        (3, 1, "Pending", "2025-01-08 00:00:00"),  # open for 3 days
        (4, 1, "CheckedIn", "2025-01-05 00:00:00"),  # 0 days
        (5, 1, "Pending", "2025-01-01 00:00:00"), (5, 2, "Cancelled", "2025-01-04 12:00:00"),  # 3 days
        (6, 1, "Pending", None), (6, 2, "Cancelled", "2025-01-04 12:00:00"),  # made at an unknown time
        (7, 1, "Pending", "2025-01-01 00:00:00"), (7, 2, "Cancelled", "2025-01-10 00:00:00"),  # 9 days, the last one
    ]
    periods = spark.createDataFrame([(b, v, s, at and moment(at)) for b, v, s, at in rows], "bookingid long, version int, status string, valid_from timestamp")
    got = demand.cancellation_curve(periods, F.lit(moment("2025-01-11 06:00:00"))).orderBy("days").collect()
    assert [tuple(r)[:5] for r in got] == [(0, 6, 0, 1, 0), (1, 5, 1, 0, 0), (3, 4, 1, 1, 1), (9, 1, 1, 0, 0)]
    assert [r.survival for r in got] == pytest.approx([1, 4 / 5, 4 / 5 * 3 / 4, 0])


def test_cancellation_curve_counts_each_booking_once(spark, sf0001):
    t = Tables.read(spark, sf0001)
    periods = history.publish_status_history(spark, t, tempfile.mkdtemp(prefix="history-"))
    got = demand.cancellation_curve(periods, t.change_feed.select(F.max("event_time")).scalar()).orderBy("days").collect()
    assert sum(r.cancelled + r.arrived + r.still_open for r in got) == periods.where("version = 1 and valid_from is not null").count() > 0
    assert all(a.survival >= b.survival for a, b in zip(got, got[1:], strict=False))


def _exact_guests(t):
    at = {r.roomid: r.hotelid for r in t.room.collect()}
    towns = {h.hotelid: h.address.split(",")[0].strip(" ") for h in t.hotel.collect()}
    known = {g.guestid for g in t.guest.select("guestid").collect()}
    seen = defaultdict(set)
    for b in t.booking.collect():
        h = at.get(b.roomid)
        if h in towns and b.status in ("CheckedIn", "CheckedOut") and b.datecheckin and b.guestid in known:
            for month in (b.datecheckin.replace(day=1), None):
                for place in ((towns[h], h), (towns[h], None), (None, None)):
                    seen[(month, *place)].add(b.guestid)
    return {key: len(guests) for key, guests in seen.items()}


def test_distinct_guests_stay_close_to_exact_counts_as_months_are_added(spark, sf001):
    t = Tables.read(spark, sf001)
    path = os.path.join(tempfile.mkdtemp(prefix="guests-"), "summaries")
    early = t.with_(booking=t.booking.where("datecheckin < '2025-04-01'"))
    demand.update_guest_summaries(spark, early, path)
    first_files = set(os.listdir(path))
    # The old bookings are gone by now, as only those of new months are read.
    summaries = demand.update_guest_summaries(spark, t.with_(booking=t.booking.where("datecheckin >= '2025-04-01'")), path)
    assert first_files < set(os.listdir(path))
    want = _exact_guests(t)
    got = {(r.month, r.city, r.hotelid): r.guests for r in demand.distinct_guests(summaries, t.hotel).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[key] - n) <= max(1, 0.05 * n) for key, n in want.items())
    again = demand.update_guest_summaries(spark, t, path)
    assert again.count() == summaries.count()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecast_beats_last_year_and_sees_only_the_past(spark, folder, sf0001, sf001):
    t = Tables.read(spark, sf0001 if folder == "sf0.001" else sf001)
    nights = demand.hotel_month_nights(t).persist()
    counted = Counter((h, n.replace(day=1)) for h, n in _nights(t))
    assert {(r.hotelid, r.month): r.nights for r in nights.collect()} == counted
    got = demand.occupancy_forecast(t, nights).collect()
    assert len(got) == 12 * t.hotel.count() and min(r.forecast for r in got) >= 0
    assert all(r.actual == counted[r.hotelid, r.month] and r.last_year == counted[r.hotelid, r.month.replace(year=2025)] for r in got)
    assert sum(abs(r.forecast - r.actual) for r in got) <= 0.9 * sum(abs(r.last_year - r.actual) for r in got)
    past = demand.occupancy_forecast(t, nights.where("month < '2026-01-01'")).collect()
    assert {(r.hotelid, r.month): r.forecast for r in past} == pytest.approx({(r.hotelid, r.month): r.forecast for r in got})


def test_forecast_without_any_stay(spark):
    t = make_tables(spark, hotel=[hotel(1)])
    assert {tuple(r)[2:] for r in demand.occupancy_forecast(t, demand.hotel_month_nights(t)).collect()} == {(0.0, 0, 0)}


def test_notice_log_of_hand_worked_changes(spark):
    stay = dict(guestid=1, managerid=1, roomid=1, datecheckin="2025-07-01", datecheckout="2025-07-03")
    feed = [
        change(1, 10, "booking", "insert", "2025-03-01 10:00:00", bookingid=50, **stay),
        change(2, 11, "booking", "insert", bookingid=51, **{**stay, "roomid": 9}),  # refused: unknown room
        change(3, 12, "booking", "update", "2025-03-02 10:00:00", bookingid=1, status="Cancelled"),
        change(4, 13, "room", "update", roomid=1, new_price="120"), change(5, 14, "room", "update", roomid=1, new_price="-1"),
        change(6, 15, "room", "update", roomid=7, new_price="80"),  # an unknown room has no old price
        change(8, 17, "guest", "delete", guestid=2), change(7, 16, "guest", "delete", guestid=2), change(9, 18, "guest", "delete", guestid=1),
    ]
    t = make_tables(spark, room=[room(1)], guest=[guest(1), guest(2)], manager=[(1, 1, "Max", "Lee", None, "m", "x")],
                    booking=[booking(1)], change_feed=feed + feed[:4])
    got = {r.change_id: (r.seq, r.kind, r.message) for r in notices.notices(t).collect()}
    assert got[3][:2] == (12, "status") and got[3][2].startswith("Booking ID 1 has been cancelled on 2025-03-02 10:00:00")
    when = got[3][2].split(" on ")[1].replace("2025-03-02", "2025-03-01")
    assert {k: v for k, v in got.items() if k != 3} == {
        1: (10, "booking", f"New booking inserted: BookingID 50, GuestID 1, RoomID 1, Nights 2, Amount {Decimal('200.00')}, Created at {when}"),
        4: (13, "price", "Room ID 1: Price updated from 100.00 to 120.00"),
        6: (15, "price", "Room ID 7: Price updated from <NULL> to 80.00"),
        7: (16, "guest", "Guest with ID 2 and Name Ada Stone was deleted."),
    }
