"""Lookups: filters, predicates, joins, subqueries and set operations.

Each operator takes the ``Tables`` of a data set plus its parameters and returns
a lazy DataFrame. Joins are declared as equi-joins and semi/anti joins so the
optimizer picks the algorithm from table sizes; only the bounded reference
tables are marked for broadcast. Each ``*_SQL`` constant states the same result
in plain SQL over the raw tables, for cross-checking with another engine.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayspark.functions import (
    DateLike,
    arrives,
    calendar_age,
    date_lit,
    decimal_lit,
    nights,
    overlaps,
)
from stayspark.tables import Tables


def contains_ci(col: str | Column, fragment: str) -> Column:
    """Case-insensitive substring test; the fragment is literal text, not a pattern."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c).contains(fragment.lower())


def large_payments(t: Tables, min_amount: int | str = 2500) -> DataFrame:
    """Payments whose amount reaches a threshold, any currency or status."""
    return t.payment.where(F.col("amount") >= decimal_lit(min_amount)).select("bookingid", "amount")


def guests_by_initial(t: Tables, prefixes: Sequence[str] = ("A", "E"),
                      born_outside: tuple[DateLike, DateLike] = ("1990-01-01", "1995-12-31")) -> DataFrame:
    """Guests whose first name starts (case-sensitively) with a prefix and born outside a range."""
    starts = reduce(lambda a, b: a | b, [F.col("firstname").startswith(p) for p in prefixes])
    born_in = F.col("birthdate").between(date_lit(born_outside[0]), date_lit(born_outside[1]))
    return t.guest.where(starts & ~born_in).select("firstname", "surname")


def promo_stays(t: Tables, nights_over: int = 3,
                statuses: Sequence[str] = ("Confirmed", "CheckedIn")) -> DataFrame:
    """Long active stays carrying a promo code."""
    b = t.bookings_with("datecheckin", "datecheckout", "status", "promocode", "amount").withColumn(
        "numberofnights", nights())
    return b.where(
        (F.col("numberofnights") > nights_over)
        & F.col("status").isin(list(statuses))
        & F.col("promocode").isNotNull()
    ).select("numberofnights", "status", "amount")


def guests_min_age(t: Tables, as_of: DateLike = dt.date(2025, 12, 31), min_years: int = 30) -> DataFrame:
    """Guests of at least ``min_years`` completed years, with calendar age."""
    years, months, days = calendar_age("birthdate", as_of)
    g = t.guest.where(F.col("birthdate").isNotNull()).select(
        "firstname", "surname", "birthdate",
        years.alias("age_years"), months.alias("age_months"), days.alias("age_days"),
    )
    return g.where(F.col("age_years") >= min_years)


def guests_age_multiple(t: Tables, as_of: DateLike = dt.date(2025, 12, 31), n: int = 5) -> DataFrame:
    """Guests whose completed age in years is a multiple of ``n``."""
    years = calendar_age("birthdate", as_of)[0]
    g = t.guest.where(F.col("birthdate").isNotNull()).select(
        "firstname", "surname", "birthdate", years.alias("age"))
    return g.where(F.col("age") % n == 0)


def arrivals_in_months(t: Tables, months: Sequence[int] = (6, 7, 8)) -> DataFrame:
    """Bookings whose check-in month is in ``months``, any year."""
    return t.bookings_with("datecheckin", "status", "amount").where(F.month("datecheckin").isin(list(months))).select(
        "bookingid", "datecheckin", "status", "amount")


def rooms_in_price_band(t: Tables, low: int | str = 100, high: int | str = 250,
                        status: str = "Available") -> DataFrame:
    """Rooms in a status whose nightly price lies in [low, high]."""
    return t.room.where(
        F.col("pricepernight").between(decimal_lit(low), decimal_lit(high)) & (F.col("status") == status)
    ).select("roomid", "roomtype", "pricepernight")


def hotels_by_phone(t: Tables, fragment: str = "3805") -> DataFrame:
    """Hotels whose stored phone text contains ``fragment`` anywhere."""
    return t.hotel.where(contains_ci("phonenumber", fragment)).select("title", "numberofstars", "phonenumber")


def admin_hotels(t: Tables) -> DataFrame:
    """Administrators paired with the hotels they run."""
    return t.hotel.join(t.bounded("administrator"), "adminid").select(
        "firstname", "surname", "title")


def rooms_with_hotel(t: Tables) -> DataFrame:
    """Every room with its hotel's title (NULL for an unknown hotel)."""
    return t.room.join(t.hotel.select("hotelid", "title"), "hotelid", "left").select(
        "roomid", "roomtype", "status", "title")


def guests_in_booked_rooms(t: Tables, room_status: str = "Booked") -> DataFrame:
    """Guests with any booking of a room now in ``room_status``; one row per guest."""
    rooms = t.room.where(F.col("status") == room_status).select("roomid")
    booked = t.booking.select("guestid", "roomid").join(rooms, "roomid", "left_semi")
    return t.guest.join(booked, "guestid", "left_semi").select("firstname", "surname")


def guests_with_declined_payment(t: Tables, payment_status: str = "Declined") -> DataFrame:
    """Guests with a booking that has a payment in ``payment_status``; one row per guest."""
    paid = t.payment.where(F.col("status") == payment_status).select("bookingid")
    bookings = t.booking.select("guestid", "bookingid").join(paid, "bookingid", "left_semi")
    return t.guest.join(bookings, "guestid", "left_semi").select("firstname", "surname")


# Rows generated per step when repeating each guest once per room; keeps every
# generated array small however many rooms there are.
_PAIR_CHUNK = 1 << 16
# Pairs that one task makes: a few seconds of writing. Very large products get larger tasks, not more than Spark schedules well.
_PAIRS_PER_TASK = 8_000_000
_MAX_PAIR_TASKS = 10_000


def guest_room_pairs(t: Tables) -> DataFrame:
    """Every (guest, room) combination, showing only the guest's name.

    Only the guest columns are shown, so each guest row is repeated once per room
    row. The room table contributes nothing but its row count (a scalar
    subquery), and the repetition is generated per (guest, chunk of rooms); no
    room rows are shipped or paired. The (guest, chunk) rows, far fewer than the
    output, are spread over tasks first (an explicit count, so adaptive
    coalescing keeps them apart). Their number grows with the output, not the
    input, so that no core waits long for the last tasks.
    """
    n_rooms = t.room.select(F.count(F.lit(1))).scalar()
    last_chunk = (F.ceil(n_rooms / _PAIR_CHUNK) - 1).cast("long")
    chunks = F.when(n_rooms > 0, F.sequence(F.lit(0).cast("long"), last_chunk)).otherwise(
        F.array().cast("array<bigint>"))
    shuffle_partitions = int(t.guest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(shuffle_partitions, min(_MAX_PAIR_TASKS, t.guest.count() * t.room.count() // _PAIRS_PER_TASK + 1))
    g = (t.guest.select("guestid", "firstname", "surname", F.explode(chunks).alias("chunk"))
         .repartition(tasks, "guestid", "chunk"))
    size = F.least(F.lit(_PAIR_CHUNK).cast("long"), n_rooms - F.col("chunk") * _PAIR_CHUNK)
    return g.select("firstname", "surname", F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("i")).drop("i")


def guests_by_location(t: Tables, fragment: str = "Kyiv") -> DataFrame:
    """Bookings at hotels whose address mentions ``fragment``, with hotel and guest details."""
    hotels = t.hotel.where(contains_ci("address", fragment)).select(
        "hotelid", "title", "numberofstars", "address")
    rooms = t.room.select("roomid", "hotelid").join(hotels, "hotelid")
    return (
        t.bookings_with("roomid", "guestid")
        .join(rooms, "roomid")
        .join(t.guest.select("guestid", "firstname", "surname"), "guestid")
        .select("title", "numberofstars", "address", "firstname", "surname")
    )


def manager_bookings(t: Tables) -> DataFrame:
    """Managers and the bookings they handled, ordered by manager first name (binary order).

    The booking id breaks ties, so the range partitioning of the sort can split
    a common first name over several tasks.
    """
    return (
        t.bookings_with("managerid", "status")
        .join(t.bounded("manager").select("managerid", "firstname", "surname"), "managerid")
        .select("firstname", "surname", "bookingid", "status")
        .orderBy("firstname", "bookingid")
    )


def guests_without_bookings(t: Tables) -> DataFrame:
    """Guests who never booked, with an always-NULL booking id."""
    return t.guest.join(t.booking.select("guestid"), "guestid", "left_anti").select(
        "firstname", "surname", F.lit(None).cast(T.LongType()).alias("bookingid"))


def bookings_of_available_rooms(t: Tables, room_status: str = "Available") -> DataFrame:
    """Bookings of rooms whose current status is ``room_status``."""
    rooms = t.room.where(F.col("status") == room_status).select("roomid", "roomtype")
    return t.bookings_with("roomid").join(rooms, "roomid").select(
        "roomid", "roomtype", "bookingid")


def staff_directory(t: Tables) -> DataFrame:
    """Distinct union of administrators and managers tagged with a role."""
    admins = t.administrator.select("adminid", "firstname", "surname", F.lit("Administrator").alias("role"))
    managers = t.manager.select(
        F.col("managerid").alias("adminid"), "firstname", "surname", F.lit("Manager").alias("role"))
    return admins.union(managers).distinct()


def top_hotels_in_locations(t: Tables, fragments: Sequence[str] = ("Kyiv", "Odesa"),
                            stars: int = 5) -> DataFrame:
    """Distinct hotels in one of several places that have exactly ``stars`` stars."""
    cols = ["title", "numberofstars", "address"]
    placed = t.hotel.where(reduce(lambda a, b: a | b, [contains_ci("address", f) for f in fragments]))
    rated = t.hotel.where(F.col("numberofstars") == stars)
    return placed.select(cols).intersect(rated.select(cols))


def free_rooms(t: Tables, start: DateLike = dt.date(2025, 7, 1), end: DateLike = dt.date(2025, 7, 31)) -> DataFrame:
    """Available rooms with no booking of any status overlapping the period."""
    busy = t.booking.where(overlaps(start, end)).select("roomid")
    return (
        t.room.where(F.col("status") == "Available")
        .join(busy, "roomid", "left_anti")
        .select("roomid", "roomtype", "bedspace", "pricepernight")
    )


def no_show_guests(t: Tables, start: DateLike = dt.date(2025, 1, 1), end: DateLike = dt.date(2025, 12, 31),
                   statuses: Sequence[str] = ("Pending", "Confirmed", "Cancelled")) -> DataFrame:
    """Guests whose booking arrives in the period and was never checked in or out; one row per booking."""
    b = t.bookings_with("guestid", "datecheckin", "status").where(
        arrives(start, end) & F.col("status").isin(list(statuses))).select("guestid")
    return b.join(t.guest.select("guestid", "firstname", "surname", "patronymic"), "guestid").select(
        "firstname", "surname", "patronymic")


# Reference SQL over the raw tables. Booking copies collapse with DISTINCT *.
BOOKINGS_ONCE_SQL = "(SELECT DISTINCT * FROM booking)"

LARGE_PAYMENTS_SQL = "SELECT bookingid, amount FROM payment WHERE amount >= 2500"

GUESTS_BY_INITIAL_SQL = """
SELECT firstname, surname FROM guest
WHERE (starts_with(firstname, 'A') OR starts_with(firstname, 'E'))
  AND birthdate NOT BETWEEN DATE '1990-01-01' AND DATE '1995-12-31'
"""

PROMO_STAYS_SQL = f"""
SELECT CAST(datecheckout - datecheckin AS INTEGER) AS numberofnights, status, amount
FROM {BOOKINGS_ONCE_SQL} b
WHERE datecheckout - datecheckin > 3 AND status IN ('Confirmed', 'CheckedIn') AND promocode IS NOT NULL
"""

_AGE_SQL = """
  SELECT *,
    CASE WHEN day(DATE '2025-12-31') < day(birthdate) THEN 1 ELSE 0 END AS borrow,
    12 * (2025 - year(birthdate)) + 12 - month(birthdate)
      - CASE WHEN day(DATE '2025-12-31') < day(birthdate) THEN 1 ELSE 0 END AS m
  FROM guest WHERE birthdate IS NOT NULL
"""

GUESTS_MIN_AGE_SQL = f"""
SELECT firstname, surname, birthdate,
  CAST(floor(m / 12) AS INTEGER) AS age_years,
  CAST(m - 12 * floor(m / 12) AS INTEGER) AS age_months,
  CAST(31 - day(birthdate) + borrow * day(last_day(birthdate)) AS INTEGER) AS age_days
FROM ({_AGE_SQL}) a
WHERE floor(m / 12) >= 30
"""

GUESTS_AGE_MULTIPLE_SQL = f"""
SELECT firstname, surname, birthdate, CAST(floor(m / 12) AS INTEGER) AS age
FROM ({_AGE_SQL}) a
WHERE CAST(floor(m / 12) AS INTEGER) % 5 = 0
"""

ARRIVALS_IN_MONTHS_SQL = f"""
SELECT bookingid, datecheckin, status, amount FROM {BOOKINGS_ONCE_SQL} b
WHERE month(datecheckin) IN (6, 7, 8)
"""

ROOMS_IN_PRICE_BAND_SQL = """
SELECT roomid, roomtype, pricepernight FROM room
WHERE pricepernight BETWEEN 100 AND 250 AND status = 'Available'
"""

HOTELS_BY_PHONE_SQL = """
SELECT title, numberofstars, phonenumber FROM hotel WHERE contains(lower(phonenumber), '3805')
"""

ADMIN_HOTELS_SQL = """
SELECT a.firstname, a.surname, h.title FROM administrator a JOIN hotel h ON a.adminid = h.adminid
"""

ROOMS_WITH_HOTEL_SQL = """
SELECT r.roomid, r.roomtype, r.status, (SELECT h.title FROM hotel h WHERE h.hotelid = r.hotelid) AS title
FROM room r
"""

GUESTS_IN_BOOKED_ROOMS_SQL = """
SELECT firstname, surname FROM guest
WHERE guestid IN (SELECT guestid FROM booking WHERE roomid IN (SELECT roomid FROM room WHERE status = 'Booked'))
"""

GUESTS_WITH_DECLINED_PAYMENT_SQL = """
SELECT g.firstname, g.surname FROM guest g
WHERE EXISTS (SELECT 1 FROM booking b WHERE b.guestid = g.guestid
  AND EXISTS (SELECT 1 FROM payment p WHERE p.bookingid = b.bookingid AND p.status = 'Declined'))
"""

GUEST_ROOM_PAIRS_SQL = "SELECT g.firstname, g.surname FROM guest g CROSS JOIN room r"

GUESTS_BY_LOCATION_SQL = f"""
SELECT h.title, h.numberofstars, h.address, g.firstname, g.surname
FROM {BOOKINGS_ONCE_SQL} b
JOIN room r ON r.roomid = b.roomid
JOIN hotel h ON h.hotelid = r.hotelid
JOIN guest g ON g.guestid = b.guestid
WHERE contains(lower(h.address), 'kyiv')
"""

MANAGER_BOOKINGS_SQL = f"""
SELECT m.firstname, m.surname, b.bookingid, b.status
FROM manager m JOIN {BOOKINGS_ONCE_SQL} b ON m.managerid = b.managerid
ORDER BY m.firstname
"""

GUESTS_WITHOUT_BOOKINGS_SQL = """
SELECT g.firstname, g.surname, CAST(NULL AS BIGINT) AS bookingid FROM guest g
WHERE NOT EXISTS (SELECT 1 FROM booking b WHERE b.guestid = g.guestid)
"""

BOOKINGS_OF_AVAILABLE_ROOMS_SQL = f"""
SELECT r.roomid, r.roomtype, b.bookingid
FROM room r RIGHT JOIN {BOOKINGS_ONCE_SQL} b ON r.roomid = b.roomid
WHERE r.status = 'Available'
"""

STAFF_DIRECTORY_SQL = """
SELECT adminid, firstname, surname, 'Administrator' AS role FROM administrator
UNION
SELECT managerid AS adminid, firstname, surname, 'Manager' AS role FROM manager
"""

TOP_HOTELS_IN_LOCATIONS_SQL = """
SELECT title, numberofstars, address FROM hotel
WHERE contains(lower(address), 'kyiv') OR contains(lower(address), 'odesa')
INTERSECT
SELECT title, numberofstars, address FROM hotel WHERE numberofstars = 5
"""

FREE_ROOMS_SQL = """
SELECT r.roomid, r.roomtype, r.bedspace, r.pricepernight FROM room r
WHERE r.status = 'Available' AND NOT EXISTS (
  SELECT 1 FROM booking b WHERE b.roomid = r.roomid
    AND b.datecheckin <= DATE '2025-07-31' AND b.datecheckout >= DATE '2025-07-01')
"""

NO_SHOW_GUESTS_SQL = f"""
SELECT g.firstname, g.surname, g.patronymic
FROM guest g JOIN {BOOKINGS_ONCE_SQL} b ON g.guestid = b.guestid
WHERE b.datecheckin BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  AND b.status IN ('Pending', 'Confirmed', 'Cancelled')
"""
