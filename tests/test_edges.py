"""Edge cases on small hand-built rows: bounds, ties, NULLs, rounding and order."""

import datetime as dt
from decimal import Decimal

import pytest
from builders import D, booking, change, guest, hotel, make_tables, room

from stayspark.operators import changes, lookups, pricing, quality, reports


def test_calendar_age_birthdays_and_leap_day(spark):
    t = make_tables(spark, guest=[
        guest(1, birthdate="1995-12-31"),   # 30th birthday on the as-of date
        guest(2, birthdate="1996-01-01"),   # turns 30 the next day
        guest(3, birthdate="1996-02-29"),   # born on a leap day
        guest(4, birthdate="1990-01-31"),   # born on the 31st
        guest(5, birthdate=None),
    ])
    rows = {r.birthdate.isoformat(): r for r in lookups.guests_min_age(t, as_of=dt.date(2025, 12, 31),
                                                                        min_years=0).collect()}
    assert (rows["1995-12-31"].age_years, rows["1995-12-31"].age_months, rows["1995-12-31"].age_days) == (30, 0, 0)
    assert (rows["1996-01-01"].age_years, rows["1996-01-01"].age_months, rows["1996-01-01"].age_days) == (29, 11, 30)
    assert (rows["1996-02-29"].age_years, rows["1996-02-29"].age_months) == (29, 10)
    assert (rows["1990-01-31"].age_years, rows["1990-01-31"].age_months, rows["1990-01-31"].age_days) == (35, 11, 0)
    assert len(rows) == 4
    leap = lookups.guests_min_age(t, as_of=dt.date(2025, 2, 28), min_years=0).where("birthdate = '1996-02-29'")
    assert leap.first().age_years == 28
    leap = lookups.guests_min_age(t, as_of=dt.date(2025, 3, 1), min_years=0).where("birthdate = '1996-02-29'")
    assert leap.first().age_years == 29
    assert [r.age for r in lookups.guests_age_multiple(t, n=5).where("birthdate = '1995-12-31'").collect()] == [30]


def test_adult_check_on_eighteenth_birthday(spark):
    t = make_tables(spark, guest=[guest(1, birthdate="2007-12-31"), guest(2, birthdate="2008-01-01"),
                                  guest(3, birthdate=None)])
    assert [r.row_key for r in quality.check_adult(t, as_of=dt.date(2025, 12, 31)).collect()] == ["2"]


def test_free_rooms_period_bounds(spark):
    t = make_tables(spark, room=[room(i) for i in range(1, 7)], booking=[
        booking(1, roomid=1, checkin="2025-06-20", checkout="2025-07-01"),  # leaves on the first day: blocks
        booking(2, roomid=2, checkin="2025-07-31", checkout="2025-08-03"),  # arrives on the last day: blocks
        booking(3, roomid=3, checkin="2025-06-01", checkout="2025-09-01"),  # covers the period
        booking(4, roomid=4, checkin="2025-07-10", checkout="2025-07-12", status="Cancelled"),
        booking(5, roomid=5, checkin="2025-06-01", checkout="2025-06-30"),  # before the period
        booking(6, roomid=6, checkin=None, checkout="2025-07-05"),          # NULL date blocks nothing
    ])
    assert sorted(r.roomid for r in lookups.free_rooms(t).collect()) == [5, 6]


def test_period_totals_empty_and_null_amounts(spark):
    t = make_tables(spark, booking=[booking(1, checkin="2025-11-02", checkout="2025-11-05", amount=None)])
    assert reports.period_totals(t).collect()[0].asDict() == {"total_bookings": 1, "total_revenue": None}
    empty = make_tables(spark)
    assert reports.period_totals(empty).collect()[0].asDict() == {"total_bookings": 0, "total_revenue": None}


def test_average_exactly_at_threshold_is_not_returned(spark):
    t = make_tables(spark, booking=[booking(1, amount="400.00"), booking(2, amount="600.00"),
                                    booking(3, checkin="2025-08-30", checkout="2025-09-02", amount="9000.00")])
    assert reports.average_booking_amount(t).count() == 0
    assert reports.average_booking_amount(t, over=499).first().average_booking_amount == Decimal("500.000000")


def test_number_bookings_is_one_to_n_with_nulls_last(spark):
    rows = [booking(i, checkin="2025-01-01", checkout=f"2025-01-{2 + i % 3:02d}") for i in range(1, 40)]
    rows += [booking(100, checkin=None, checkout=None), booking(5, checkin="2025-01-01", checkout="2025-01-04")]
    t = make_tables(spark, booking=rows + [booking(0, checkin="2024-12-31", checkout="2025-01-02")])
    out = {r.bookingid: r.row_num for r in reports.number_bookings(t).collect()}
    assert sorted(out.values()) == list(range(1, len(out) + 1))
    assert out[0] == 1 and out[100] == len(out)
    ordered = sorted((b for b in out if b not in (0, 100)), key=lambda b: ((2 + b % 3), b))
    assert [out[b] for b in ordered] == list(range(2, len(out)))


def test_sorted_listings(spark):
    t = make_tables(
        spark, hotel=[hotel(1, title="Beta"), hotel(2, title="Alpha")],
        room=[room(1, hotelid=1), room(2, hotelid=2)],
        booking=[booking(1, roomid=1, amount="5.00"), booking(2, roomid=1, amount=None),
                 booking(3, roomid=2, amount="7.00"), booking(4, roomid=1, amount="9.00")])
    rows = [(r.title, r.amount) for r in reports.bookings_by_hotel(t).collect()]
    assert rows == [("Alpha", D("7.00")), ("Beta", None), ("Beta", D("9.00")), ("Beta", D("5.00"))]
    top = reports.most_booked_room(t, start="2025-01-01", end="2025-12-31", k=1).collect()
    assert [(r.roomid, r.total_bookings) for r in top] == [(1, 3)]


def test_loyalty_factor_rounding_and_tiers(spark):
    # One guest with five Confirmed bookings (factor 0.90), one with two (0.95), one with one (1.00).
    rows = [booking(i, guestid=1, checkin="2025-01-01", checkout="2025-01-02") for i in range(1, 6)]
    rows += [booking(10, guestid=2, checkin="2025-01-01", checkout="2025-01-02"),
             booking(11, guestid=2, checkin="2025-01-01", checkout="2025-01-02"),
             booking(12, guestid=3, checkin="2025-01-01", checkout="2025-01-02", status="CheckedOut"),
             booking(13, guestid=4, roomid=99)]
    t = make_tables(spark, room=[room(1, price="10.30")], booking=rows,
                    guest=[guest(1), guest(2), guest(3), guest(4), guest(5)])
    quotes = {r.bookingid: r.amount for r in pricing.quote_bookings(t).collect()}
    assert quotes[1] == D("9.27") and quotes[10] == D("9.79") and quotes[12] == D("10.30")
    assert quotes[13] is None
    tiers = {r.guestid: (r.confirmed_bookings, r.factor) for r in pricing.loyalty_tiers(t).collect()}
    assert tiers == {1: (5, D("0.90")), 2: (2, D("0.95")), 3: (0, D("1.00")), 4: (1, D("1.00")), 5: (0, D("1.00"))}


def test_reprice_is_idempotent_and_discount_compounds(spark):
    t = make_tables(spark, room=[room(1, price="99.99")], guest=[guest(1)],
                    booking=[booking(1, checkin="2025-06-10", checkout="2025-06-13", amount="1.00")])
    once = pricing.reprice_bookings(t)
    twice = pricing.reprice_bookings(t.with_(booking=once))
    assert once.collect() == twice.collect()
    d1 = pricing.apply_seasonal_discount(t.with_(booking=once))
    d2 = pricing.apply_seasonal_discount(t.with_(booking=d1))
    assert [r.amount for r in d1.collect()] == [D("269.97")]
    assert [r.amount for r in d2.collect()] == [D("242.97")]


def test_services_counted_once_per_stay(spark):
    t = make_tables(
        spark, additionalservice=[(1, "Transfer"), (2, "Breakfast")],
        hotelservice=[(1, 1, 1, D("20.00")), (2, 1, 2, D("20.00")), (3, 1, 11, D("5.00"))],
        bookingservice=[(1, 1), (1, 1), (1, 2), (1, 3), (2, 9)],
        booking=[booking(1), booking(2), booking(3)])
    out = {r.bookingid: (r.service_count, r.service_total) for r in pricing.service_charges(t).collect()}
    assert out == {1: (2, D("40.00")), 2: (0, D("0.00")), 3: (0, D("0.00"))}


def test_assign_ids_continue_after_largest(spark):
    feed = [change(1, 3, "booking", "insert"), change(2, 1, "booking", "insert"),
            change(3, 2, "booking", "insert", bookingid=500), change(3, 2, "booking", "insert", bookingid=500)]
    t = make_tables(spark, booking=[booking(7)], change_feed=feed)
    out = {r.change_id: (r.bookingid, r.assigned) for r in changes.assign_ids(t).collect()}
    assert out == {2: (501, True), 1: (502, True), 3: (500, False)}


def test_admission_reasons_in_order(spark):
    ins = dict(guestid=1, managerid=1, roomid=1)
    feed = [
        change(1, 1, "booking", "insert", bookingid=10, datecheckin=None, datecheckout="2025-01-02", **ins),
        change(2, 2, "booking", "insert", bookingid=11, datecheckin="2025-01-02", datecheckout="2025-01-02", **ins),
        change(3, 3, "booking", "insert", bookingid=12, datecheckin="2025-01-01", datecheckout="2025-01-03",
               status="confirmed", **ins),
        change(4, 4, "booking", "insert", bookingid=13, datecheckin="2025-01-01", datecheckout="2025-01-03",
               guestid=1, managerid=1, roomid=99),
        change(5, 5, "booking", "insert", bookingid=14, datecheckin="2025-01-01", datecheckout="2025-01-04",
               amount="1.00", **ins),
        change(6, 6, "booking", "insert", bookingid=14, datecheckin="2025-01-01", datecheckout="2025-01-04", **ins),
        change(7, 7, "booking", "insert", bookingid=1, datecheckin="2025-01-01", datecheckout="2025-01-04", **ins),
        change(8, 8, "booking", "insert", bookingid=15, datecheckin="2025-01-01", datecheckout="2025-01-02",
               discountid=77, **ins),
    ]
    t = make_tables(spark, booking=[booking(1)], room=[room(1, price="80.00")], guest=[guest(1)],
                    manager=[(1, 1, "Max", "Lee", None, "m1", "x")], change_feed=feed)
    out = {r.change_id: (r.reason, r.nights, r.amount) for r in changes.admit_bookings(t).collect()}
    assert out == {
        1: ("null_date", None, None), 2: ("dates", None, None), 3: ("status", None, None),
        4: ("unknown_room", None, None), 5: (None, 3, D("240.00")), 6: ("duplicate", None, None),
        7: ("duplicate", None, None), 8: ("unknown_discount", None, None),
    }


def test_room_price_changes_in_seq_order(spark):
    feed = [
        change(1, 1, "room", "update", roomid=1, new_price="120.00"),
        change(2, 3, "room", "update", roomid=1, new_price="-5.00"),
        change(3, 2, "room", "update", roomid=1, new_price="120.00"),
        change(4, 4, "room", "update", roomid=1, new_price="130.00"),
        change(5, 5, "room", "update", roomid=42, new_price="10.00"),
    ]
    t = make_tables(spark, room=[room(1, price="100.00")], change_feed=feed)
    out = {r.change_id: (r.old_price, r.new_price, r.accepted) for r in changes.update_room_prices(t).collect()}
    assert out == {1: (D("100.00"), D("120.00"), True), 3: (D("120.00"), D("120.00"), True),
                   2: (D("120.00"), D("-5.00"), False), 4: (D("120.00"), D("130.00"), True),
                   5: (None, D("10.00"), True)}
    rooms = changes.repriced_rooms(t.room, changes.price_decisions(t)).collect()
    assert [r.pricepernight for r in rooms] == [D("130.00")]


def test_status_notices_even_for_unchanged_status(spark):
    feed = [change(1, 1, "booking", "update", event="2025-05-01 08:30:00.25", bookingid=1, status="Confirmed"),
            change(2, 2, "booking", "update", bookingid=1, status="Checked In"),
            change(3, 3, "booking", "update", bookingid=9, status="Pending")]
    t = make_tables(spark, booking=[booking(1, status="Confirmed")], change_feed=feed)
    out = {r.change_id: (r.accepted, r.message) for r in changes.update_booking_status(t).collect()}
    assert out[1] == (True, "Booking ID 1 has been confirmed on 2025-05-01 08:30:00.250000")
    assert out[2] == (False, None) and out[3] == (False, None)


def test_guest_deletions(spark):
    feed = [change(1, 1, "guest", "delete", guestid=1), change(2, 2, "guest", "delete", guestid=2),
            change(3, 3, "guest", "delete", guestid=2), change(4, 4, "guest", "delete", guestid=9)]
    t = make_tables(spark, guest=[guest(1, firstname=" Ada"), guest(2), guest(3)],
                    booking=[booking(1, guestid=2, status="Cancelled")], change_feed=feed)
    out = {r.guestid: (r.outcome, r.message) for r in changes.delete_guests(t).collect()}
    assert out == {1: ("deleted", "Guest with ID 1 and Name  Ada Stone was deleted."), 2: ("refused", None)}


def test_passports_conform_to_nine_characters(spark):
    t = make_tables(spark, guest=[guest(1, passport="AB123456"), guest(2, passport="AB1234567"),
                                  guest(3, passport="AB12345678"), guest(4, passport=None)])
    out = {r.guestid: (r.passport, r.accepted, r.reason) for r in changes.conform_types(t).collect()}
    assert out == {1: ("AB123456 ", True, None), 2: ("AB1234567", True, None),
                   3: ("AB12345678", False, "passport_length"), 4: (None, True, None)}


def test_defaults_only_for_omitted_columns(spark):
    t = make_tables(spark, booking=[booking(1, status=None), booking(2)])
    omitted = changes.apply_defaults(t.booking.drop("status"), "booking")
    assert {r.status for r in omitted.collect()} == {"Pending"}
    kept = changes.apply_defaults(t.booking, "booking")
    assert sorted((r.bookingid, r.status) for r in kept.collect()) == [(1, None), (2, "Confirmed")]


def test_validation_finds_each_planted_breach(spark):
    t = make_tables(
        spark,
        discount=[(1, D("101.00"), "Regular", None), (2, D("5.00"), "regular", D("1.00"))],
        hotel=[hotel(1, stars=6), hotel(2, stars=None)],
        room=[room(1, bedspace=0, price="-1.00", status="available"), room(2, hotelid=9)],
        guest=[guest(1, passport="AB12345678", email="same@x"), guest(2, email="same@x")],
        booking=[booking(1, checkin="2025-01-05", checkout="2025-01-05", guestid=1, roomid=1),
                 booking(1, checkin="2025-01-05", checkout="2025-01-05", guestid=1, roomid=1),
                 booking(2, guestid=1, roomid=1, status=None, discountid=None, amount=None)],
    )
    found = {(r.table_name, r.rule, r.row_key) for r in quality.validate_hotel_tables(t).collect()}
    for expected in [("discount", "range:dscpercent", "1"), ("discount", "domain:dsccondition", "2"),
                     ("hotel", "range:numberofstars", "1"), ("room", "range:bedspace", "1"),
                     ("room", "range:pricepernight", "1"), ("room", "domain:status", "1"),
                     ("room", "foreign_key:hotelid", "2"), ("guest", "length:passport", "1"),
                     ("guest", "unique:email", "1"), ("guest", "unique:email", "2"),
                     ("booking", "dates:datecheckout", "1"), ("booking", "unique:bookingid", "1"),
                     ("booking", "not_null:status", "2")]:
        assert expected in found
    assert ("hotel", "range:numberofstars", "2") not in found
    assert not any(r[2] == "2" and r[1] in ("not_null:discountid", "not_null:amount") for r in found)


@pytest.mark.parametrize("fragment", ["kyiv", "KYIV"])
def test_location_match_is_case_insensitive(spark, fragment):
    t = make_tables(spark, hotel=[hotel(1, address="Zhytomyr, Kyivska St, 3"), hotel(2, address="Lviv, Park St, 1")],
                    room=[room(1, hotelid=1), room(2, hotelid=2)], guest=[guest(1)],
                    booking=[booking(1, roomid=1), booking(2, roomid=2)])
    assert [r.address for r in lookups.guests_by_location(t, fragment=fragment).collect()] == [
        "Zhytomyr, Kyivska St, 3"]


def test_guest_room_pairs_repeat_each_guest_once_per_room(spark):
    t = make_tables(spark, guest=[guest(1), guest(2, firstname="Eli")], room=[room(i) for i in range(1, 4)])
    rows = lookups.guest_room_pairs(t).collect()
    assert sorted(r.firstname for r in rows) == ["Ada"] * 3 + ["Eli"] * 3
    assert lookups.guest_room_pairs(make_tables(spark, guest=[guest(1)])).count() == 0


def test_hotel_occupancy_splits_stays_by_month(spark):
    t = make_tables(
        spark,
        hotel=[hotel(1, title="Inn"), hotel(2, title="Lodge")],
        room=[room(1, hotelid=1), room(2, hotelid=1), room(3, hotelid=2), room(4, hotelid=99)],
        booking=[
            booking(1, roomid=1, checkin="2025-01-30", checkout="2025-02-02"),   # 2 nights in Jan, 1 in Feb
            booking(1, roomid=1, checkin="2025-01-30", checkout="2025-02-02"),   # a re-sent copy
            booking(2, roomid=2, checkin="2025-02-01", checkout="2025-03-01", status="CheckedOut"),
            booking(3, roomid=2, checkin="2025-02-10", checkout="2025-02-12", status="Cancelled"),
            booking(4, roomid=3, checkin="2024-12-31", checkout="2025-01-01", status="Pending"),
            booking(5, roomid=3, checkin="2025-03-05", checkout="2025-03-05"),   # no night
            booking(6, roomid=3, checkin=None, checkout="2025-03-05"),
            booking(7, roomid=4, checkin="2025-01-01", checkout="2025-01-05"),   # room of no hotel
            booking(8, roomid=3, checkin="2025-01-10", checkout="2025-01-11", status="confirmed"),
        ],
    )
    got = {(r.hotelid, r.month.isoformat()): r for r in reports.hotel_occupancy(t).collect()}
    assert set(got) == {(1, "2025-01-01"), (1, "2025-02-01"), (2, "2024-12-01")}
    jan, feb = got[(1, "2025-01-01")], got[(1, "2025-02-01")]
    assert (jan.rooms, jan.booked_nights, jan.room_nights) == (2, 2, 62)
    assert (feb.booked_nights, feb.room_nights) == (1 + 28, 56)
    assert feb.occupancy == pytest.approx(29 / 56)
    assert got[(2, "2024-12-01")].booked_nights == 1
    clipped = reports.hotel_occupancy(t, start=dt.date(2025, 2, 15), end=dt.date(2025, 2, 20)).collect()
    assert [(r.hotelid, r.month.isoformat(), r.booked_nights) for r in clipped] == [(1, "2025-02-01", 29)]


def test_hotel_cancellations_count_each_booking_once(spark):
    t = make_tables(
        spark,
        hotel=[hotel(1, title="Inn")],
        room=[room(1, hotelid=1), room(2, hotelid=1), room(3, hotelid=9)],
        booking=[
            booking(1, roomid=1, checkin="2025-03-02", status="Cancelled", amount="120.00"),
            booking(1, roomid=1, checkin="2025-03-02", status="Cancelled", amount="120.00"),  # a re-sent copy
            booking(2, roomid=2, checkin="2025-03-30", checkout="2025-04-02", status="Confirmed"),
            booking(3, roomid=2, checkin="2025-03-15", status="Cancelled", amount=None),
            booking(4, roomid=2, checkin="2025-03-16", status="cancelled"),   # not a valid status
            booking(5, roomid=1, checkin=None, status="Cancelled"),
            booking(6, roomid=3, checkin="2025-03-03", status="Cancelled"),   # room of no hotel
            booking(7, roomid=1, checkin="2025-04-01", status="CheckedOut"),
        ],
    )
    got = {r.month.isoformat(): r for r in reports.hotel_cancellations(t).collect()}
    assert set(got) == {"2025-03-01", "2025-04-01"}
    march, april = got["2025-03-01"], got["2025-04-01"]
    assert (march.bookings, march.cancelled, march.cancelled_amount) == (3, 2, Decimal("120.00"))
    assert march.cancellation_rate == pytest.approx(2 / 3)
    assert (april.bookings, april.cancelled, april.cancellation_rate, april.cancelled_amount) == (1, 0, 0.0, None)
