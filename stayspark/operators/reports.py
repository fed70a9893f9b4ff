"""Reports: period aggregates, per-hotel revenue, rankings, numbering and sorted listings.

Aggregates are declared with ``groupBy().agg`` so Spark plans a partial
(map-side) step before the shuffle: a hot guest, room or hotel title costs one
partial row per map task, never a whole group in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayspark.functions import DateLike, date_lit, decimal_lit, nights, within
from stayspark.functions.numbering import number_rows
from stayspark.schema import BOOKING_STATUSES, TOTAL
from stayspark.tables import Tables


def _stays(t: Tables, bookings: DataFrame | None = None) -> DataFrame:
    """Bookings (once per id) joined to an existing room and that room's hotel."""
    b = t.bookings if bookings is None else bookings
    rooms = t.room.select("roomid", "hotelid", "roomtype")
    hotels = t.hotel.select("hotelid", "title")
    return b.join(rooms, "roomid").join(hotels, "hotelid")


def period_totals(t: Tables, start: DateLike = dt.date(2025, 11, 1),
                  end: DateLike = dt.date(2025, 11, 30)) -> DataFrame:
    """Count and total amount of all bookings lying wholly within the period; always one row."""
    return t.bookings_with("datecheckin", "datecheckout", "amount").where(within(start, end)).agg(
        F.count(F.lit(1)).alias("total_bookings"),
        F.sum("amount").cast(TOTAL).alias("total_revenue"),
    )


def hotel_revenue(t: Tables, start: DateLike = dt.date(2025, 6, 1), end: DateLike = dt.date(2025, 11, 30),
                  status: str = "Confirmed", bookings: DataFrame | None = None) -> DataFrame:
    """Revenue of bookings in ``status`` lying within the period, per hotel title."""
    b = t.bookings_with("roomid", "datecheckin", "datecheckout", "status", "amount") if bookings is None else bookings
    b = b.where(within(start, end) & (F.col("status") == status))
    return (
        _stays(t, b.select("roomid", "amount"))
        .groupBy("title")
        .agg(F.sum("amount").cast(TOTAL).alias("total_revenue"))
        .select("title", F.lit(status).alias("status"), "total_revenue")
    )


def repeat_guests(t: Tables, more_than: int = 1) -> DataFrame:
    """Guests with more than ``more_than`` distinct bookings; namesakes stay apart."""
    counts = t.bookings_with("guestid").groupBy("guestid").agg(F.count(F.lit(1)).alias("total_bookings"))
    return (
        counts.where(F.col("total_bookings") > more_than)
        .join(t.guest.select("guestid", "firstname", "surname"), "guestid")
        .select("firstname", "surname", "total_bookings")
    )


def average_booking_amount(t: Tables, start: DateLike = dt.date(2025, 6, 1), end: DateLike = dt.date(2025, 8, 31),
                           over: int | str = 500) -> DataFrame:
    """Mean amount of bookings within the period, as one row only when it exceeds ``over``."""
    avg = t.bookings_with("datecheckin", "datecheckout", "amount").where(within(start, end)).agg(F.avg("amount").alias("average_booking_amount"))
    return avg.where(F.col("average_booking_amount") > decimal_lit(over))


def number_bookings(t: Tables) -> DataFrame:
    """Number every booking 1..n by check-in, then check-out, then id; NULL dates last.

    A single global window would pull the whole table into one task, so rows are
    numbered per pair of dates, of which there are few (see ``number_rows``).
    """
    b = t.bookings_with("datecheckin", "datecheckout", "amount")
    return number_rows(b, [F.col("datecheckin"), F.col("datecheckout")], [F.col("bookingid").asc()]).withColumn("row_num", F.col("row_num").cast("int"))


def hotel_room_types(t: Tables, sep: str = ", ") -> DataFrame:
    """Per hotel title, its distinct room types sorted in binary order and joined by ``sep``."""
    pairs = t.room.select("hotelid", "roomtype").join(t.hotel.select("hotelid", "title"), "hotelid")
    return (
        pairs.select("title", "roomtype").distinct()
        .groupBy("title")
        .agg(F.array_join(F.sort_array(F.collect_list("roomtype")), sep).alias("room_types"))
    )


def bookings_by_hotel(t: Tables) -> DataFrame:
    """All bookings with hotel title and room type, by title, then amount highest first (NULL first).

    The booking id breaks the remaining ties before it is projected away, so
    the range partitioning of the sort can split a hot (title, amount) value.
    """
    return (
        _stays(t, t.bookings_with("roomid", "status", "amount"))
        .select("title", "roomtype", "status", "amount", "bookingid")
        .orderBy(F.col("title").asc(), F.col("amount").desc_nulls_first(), F.col("bookingid").asc())
        .drop("bookingid")
    )


def most_booked_room(t: Tables, start: DateLike = dt.date(2025, 1, 1), end: DateLike = dt.date(2025, 12, 31),
                     k: int = 1) -> DataFrame:
    """The ``k`` rooms with the most bookings within the period; ties go to the smaller room id."""
    counts = t.bookings_with("roomid", "datecheckin", "datecheckout").where(within(start, end)).groupBy("roomid").agg(
        F.count(F.lit(1)).alias("total_bookings"))
    return (
        _stays(t, counts)
        .select(F.col("title").alias("hotel_title"), "roomid", "roomtype", "total_bookings")
        .orderBy(F.col("total_bookings").desc(), F.col("roomid").asc())
        .limit(k)
    )


def frequent_discount_guests(t: Tables, start: DateLike = dt.date(2025, 1, 1), end: DateLike = dt.date(2025, 12, 31),
                             condition: str = "Regular", more_than: int = 3) -> DataFrame:
    """Hotel-title and guest-name groups with more than ``more_than`` bookings carrying a discount kind."""
    discounts = t.bounded("discount").where(F.col("dsccondition") == condition).select(
        "discountid", "dsccondition")
    b = (t.bookings_with("roomid", "guestid", "discountid", "datecheckin", "datecheckout")
         .where(within(start, end)).select("roomid", "guestid", "discountid").join(discounts, "discountid"))
    keys = ["hotel_title", "firstname", "surname", "patronymic", "dsccondition"]
    return (
        _stays(t, b)
        .join(t.guest.select("guestid", "firstname", "surname", "patronymic"), "guestid")
        .withColumnRenamed("title", "hotel_title")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > more_than)
        .select(*keys)
    )


# Statuses of stays that hold their room: every valid status but Cancelled.
OCCUPYING_STATUSES = ("Pending", "Confirmed", "CheckedIn", "CheckedOut")


def _nights_by_month(t: Tables, start: DateLike | None, end: DateLike | None,
                     statuses: tuple[str, ...]) -> DataFrame:
    """Per stay and calendar month it touches: roomid, month, the stay's nights in that month
    (``_nights``), all its nights (``_stay_nights``) and its amount.

    A stay holds its room on the nights from check-in up to the day before
    check-out. Each stay is split into the months it touches with a bounded
    ``explode(sequence)``, never a calendar product. ``start`` and ``end`` keep
    the whole months they fall in.
    """
    lo, hi = F.col("datecheckin"), F.col("datecheckout")
    if start is not None:
        lo = F.greatest(lo, F.trunc(date_lit(start), "month"))
    if end is not None:
        hi = F.least(hi, F.add_months(F.trunc(date_lit(end), "month"), 1))
    stays = (
        t.bookings_with("roomid", "datecheckin", "datecheckout", "status", "amount")
        .where(F.col("status").isin(*statuses) & (F.col("datecheckout") > F.col("datecheckin")))
        .select("roomid", "amount", nights().alias("_stay_nights"), lo.alias("_from"), hi.alias("_to"))
        .where(F.col("_from") < F.col("_to"))
    )
    month = F.col("month")
    return (
        stays.select("roomid", "amount", "_stay_nights", "_from", "_to", F.explode(F.sequence(
            F.trunc("_from", "month"), F.trunc(F.date_sub("_to", 1), "month"), F.expr("INTERVAL 1 MONTH"),
        )).alias("month"))
        .select("roomid", "month", "amount", "_stay_nights",
                F.datediff(F.least("_to", F.add_months(month, 1)), F.greatest("_from", month)).alias("_nights"))
    )


def _per_hotel_month(t: Tables, per_room: DataFrame, sums: list[str]) -> DataFrame:
    """Room-level monthly sums rolled up per hotel and month, with the hotel's room count and title."""
    rooms = t.room.select("roomid", "hotelid")
    hotels = t.hotel.select("hotelid", "title")
    capacity = rooms.join(hotels.select("hotelid"), "hotelid").groupBy("hotelid").agg(
        F.count(F.lit(1)).alias("rooms"))
    booked = per_room.join(rooms, "roomid").groupBy("hotelid", "month").agg(*[F.sum(c).alias(c) for c in sums])
    room_nights = (F.col("rooms") * F.dayofmonth(F.last_day("month"))).cast("long")
    return booked.join(capacity, "hotelid").join(hotels, "hotelid").withColumn("room_nights", room_nights)


def hotel_occupancy(t: Tables, start: DateLike | None = None, end: DateLike | None = None,
                    statuses: tuple[str, ...] = OCCUPYING_STATUSES) -> DataFrame:
    """Booked room-nights per hotel and calendar month over the hotel's room count.

    Stays are split by month (see ``_nights_by_month``). Nights are summed per
    (room, month) before the room join, so only one row per room and month is
    shuffled, then per (hotel, month) with a map-side partial step: a busy
    hotel never gathers its stays in one task. Only months with a booked night
    appear. occupancy is booked_nights / room_nights, where room_nights is the
    hotel's room count times the days of the month; double bookings can push it
    above 1.
    """
    per_room = _nights_by_month(t, start, end, statuses).groupBy("roomid", "month").agg(
        F.sum("_nights").cast("long").alias("booked_nights"))
    return _per_hotel_month(t, per_room, ["booked_nights"]).select(
        "hotelid", "title", "month", "rooms", "booked_nights", "room_nights",
        (F.col("booked_nights") / F.col("room_nights")).alias("occupancy"))


def hotel_revpar(t: Tables, start: DateLike | None = None, end: DateLike | None = None,
                 statuses: tuple[str, ...] = OCCUPYING_STATUSES) -> DataFrame:
    """Room revenue, average daily rate and revenue per available room, per hotel and calendar month.

    A stay's amount is spread evenly over its nights, so a month receives
    amount x (nights in the month) / (nights of the stay), kept exact until the
    monthly sum is rounded to cents. Stays with a NULL or negative amount hold
    their room (booked_nights) but bring no revenue and no priced nights.
    adr = revenue / priced_nights and revpar = revenue / room_nights, each
    rounded to cents. As in ``hotel_occupancy``, sums are taken per (room,
    month) first and only months with a booked night appear.
    """
    split = _nights_by_month(t, start, end, statuses)
    priced = F.col("amount").isNotNull() & (F.col("amount") >= 0)
    per_room = split.groupBy("roomid", "month").agg(
        F.sum("_nights").cast("long").alias("booked_nights"),
        F.sum(F.when(priced, F.col("_nights"))).cast("long").alias("priced_nights"),
        F.sum(F.when(priced, F.col("amount") * F.col("_nights") / F.col("_stay_nights"))).alias("revenue"),
    )
    out = _per_hotel_month(t, per_room, ["booked_nights", "priced_nights", "revenue"])
    revenue = F.coalesce(F.col("revenue").cast(TOTAL), decimal_lit("0.00").cast(TOTAL))
    return out.select(
        "hotelid", "title", "month", "rooms", "booked_nights",
        F.coalesce("priced_nights", F.lit(0).cast("long")).alias("priced_nights"), "room_nights",
        revenue.alias("revenue"),
    ).select(
        "*",
        F.when(F.col("priced_nights") > 0, (F.col("revenue") / F.col("priced_nights")).cast(TOTAL)).alias("adr"),
        (F.col("revenue") / F.col("room_nights")).cast(TOTAL).alias("revpar"),
    )


def hotel_cancellations(t: Tables) -> DataFrame:
    """Per hotel and check-in month: bookings, cancellations, their rate and the amount cancelled.

    Bookings count once per id when their status is one of the five valid
    values and the check-in date is known; the room and its hotel must exist.
    Counts are taken per (room, month) before the room join, then per (hotel,
    month), each with a map-side partial step. cancelled_amount sums the known
    amounts of the cancelled bookings and is NULL when none has one.
    """
    month = F.trunc("datecheckin", "month")
    cancelled = F.col("status") == "Cancelled"
    per_room = (
        t.bookings_with("roomid", "datecheckin", "status", "amount")
        .where(F.col("status").isin(*BOOKING_STATUSES) & F.col("datecheckin").isNotNull())
        .groupBy("roomid", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("bookings"), F.count_if(cancelled).alias("cancelled"),
             F.sum(F.when(cancelled, F.col("amount"))).alias("cancelled_amount"))
    )
    rooms = t.room.select("roomid", "hotelid")
    per_hotel = per_room.join(rooms, "roomid").groupBy("hotelid", "month").agg(
        F.sum("bookings").alias("bookings"), F.sum("cancelled").alias("cancelled"),
        F.sum("cancelled_amount").cast(TOTAL).alias("cancelled_amount"))
    return per_hotel.join(t.hotel.select("hotelid", "title"), "hotelid").select(
        "hotelid", "title", "month", "bookings", "cancelled",
        (F.col("cancelled") / F.col("bookings")).alias("cancellation_rate"), "cancelled_amount")


_B = "(SELECT DISTINCT * FROM booking)"

def guest_retention(t: Tables) -> DataFrame:
    """How many guests of each month of first stay come back in each later month.

    A stay is a CheckedIn or CheckedOut booking of a known guest. Stays shrink
    to one row per guest and month before anything is compared, so a guest with
    very many bookings weighs no more than one with a stay a month.
    """
    stays = t.booking.where(F.col("status").isin("CheckedIn", "CheckedOut") & F.col("datecheckin").isNotNull())
    months = stays.select("guestid", F.trunc("datecheckin", "month").alias("month")).distinct().join(
        t.guest.select("guestid"), "guestid", "left_semi")
    cohorts = months.groupBy("guestid").agg(F.min("month").alias("cohort"))
    later = F.months_between("month", "cohort").cast("int")
    seen = months.join(cohorts, "guestid").groupBy("cohort", later.alias("months_later")).agg(
        F.count(F.lit(1)).alias("guests"))
    sizes = seen.where("months_later = 0").select("cohort", F.col("guests").alias("cohort_guests"))
    return seen.join(sizes, "cohort").select(
        "cohort", "months_later", "guests", "cohort_guests", (F.col("guests") / F.col("cohort_guests")).alias("retention"))


GUEST_RETENTION_SQL = """
WITH stay AS (
  SELECT DISTINCT guestid, date_trunc('month', datecheckin) AS month FROM booking
  WHERE status IN ('CheckedIn', 'CheckedOut') AND datecheckin IS NOT NULL AND guestid IN (SELECT guestid FROM guest)),
own AS (SELECT guestid, min(month) AS cohort FROM stay GROUP BY guestid),
size AS (SELECT cohort, count(*) AS n FROM own GROUP BY cohort)
SELECT CAST(o.cohort AS DATE) AS cohort, CAST(date_diff('month', o.cohort, s.month) AS INTEGER) AS months_later,
  count(*) AS guests, z.n AS cohort_guests, count(*) / z.n AS retention
FROM stay s JOIN own o ON o.guestid = s.guestid JOIN size z ON z.cohort = o.cohort
GROUP BY o.cohort, s.month, z.n
"""

PERIOD_TOTALS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_bookings, CAST(sum(amount) AS DECIMAL(20,2)) AS total_revenue
FROM {_B} b WHERE datecheckin >= DATE '2025-11-01' AND datecheckout <= DATE '2025-11-30'
"""

HOTEL_REVENUE_SQL = f"""
SELECT h.title, b.status, CAST(sum(b.amount) AS DECIMAL(20,2)) AS total_revenue
FROM {_B} b JOIN room r ON r.roomid = b.roomid JOIN hotel h ON h.hotelid = r.hotelid
WHERE b.datecheckin >= DATE '2025-06-01' AND b.datecheckout <= DATE '2025-11-30' AND b.status = 'Confirmed'
GROUP BY h.title, b.status
"""

REPEAT_GUESTS_SQL = f"""
SELECT g.firstname, g.surname, CAST(count(*) AS BIGINT) AS total_bookings
FROM guest g JOIN {_B} b ON g.guestid = b.guestid
GROUP BY g.guestid, g.firstname, g.surname HAVING count(*) > 1
"""

AVERAGE_BOOKING_AMOUNT_SQL = f"""
SELECT CAST(avg(amount) AS DECIMAL(14,6)) AS average_booking_amount
FROM {_B} b WHERE datecheckin >= DATE '2025-06-01' AND datecheckout <= DATE '2025-08-31'
HAVING avg(amount) > 500
"""

NUMBER_BOOKINGS_SQL = f"""
SELECT bookingid, datecheckin, datecheckout, amount,
  CAST(row_number() OVER (ORDER BY datecheckin NULLS LAST, datecheckout NULLS LAST, bookingid) AS INTEGER) AS row_num
FROM {_B} b
"""

HOTEL_ROOM_TYPES_SQL = """
SELECT h.title, string_agg(DISTINCT r.roomtype, ', ' ORDER BY r.roomtype) AS room_types
FROM hotel h JOIN room r ON r.hotelid = h.hotelid GROUP BY h.title
"""

BOOKINGS_BY_HOTEL_SQL = f"""
SELECT h.title, r.roomtype, b.status, b.amount
FROM {_B} b JOIN room r ON r.roomid = b.roomid JOIN hotel h ON h.hotelid = r.hotelid
ORDER BY h.title, b.amount DESC NULLS FIRST
"""

MOST_BOOKED_ROOM_SQL = f"""
SELECT h.title AS hotel_title, r.roomid, r.roomtype, CAST(count(*) AS BIGINT) AS total_bookings
FROM {_B} b JOIN room r ON r.roomid = b.roomid JOIN hotel h ON h.hotelid = r.hotelid
WHERE b.datecheckin >= DATE '2025-01-01' AND b.datecheckout <= DATE '2025-12-31'
GROUP BY h.title, r.roomid, r.roomtype
ORDER BY total_bookings DESC, r.roomid LIMIT 1
"""

FREQUENT_DISCOUNT_GUESTS_SQL = f"""
SELECT h.title AS hotel_title, g.firstname, g.surname, g.patronymic, d.dsccondition
FROM {_B} b
JOIN room r ON r.roomid = b.roomid
JOIN hotel h ON h.hotelid = r.hotelid
JOIN guest g ON g.guestid = b.guestid
JOIN discount d ON d.discountid = b.discountid
WHERE b.datecheckin >= DATE '2025-01-01' AND b.datecheckout <= DATE '2025-12-31' AND d.dsccondition = 'Regular'
GROUP BY h.title, g.firstname, g.surname, g.patronymic, d.dsccondition
HAVING count(*) > 3
"""

HOTEL_OCCUPANCY_SQL = """
WITH b AS (SELECT DISTINCT bookingid, roomid, datecheckin, datecheckout FROM booking
           WHERE status IN ('Pending', 'Confirmed', 'CheckedIn', 'CheckedOut') AND datecheckout > datecheckin),
m AS (SELECT roomid, datecheckin, datecheckout,
        CAST(unnest(generate_series(date_trunc('month', datecheckin), date_trunc('month', datecheckout - 1),
                                    INTERVAL 1 MONTH)) AS DATE) AS month
      FROM b),
n AS (SELECT roomid, month,
        datediff('day', greatest(datecheckin, month), least(datecheckout, CAST(month + INTERVAL 1 MONTH AS DATE)))
          AS nights
      FROM m),
cap AS (SELECT r.hotelid, count(*) AS rooms FROM room r JOIN hotel h ON h.hotelid = r.hotelid GROUP BY r.hotelid)
SELECT h.hotelid, h.title, n.month, CAST(cap.rooms AS BIGINT) AS rooms, CAST(sum(n.nights) AS BIGINT) AS booked_nights,
  CAST(cap.rooms * day(last_day(n.month)) AS BIGINT) AS room_nights,
  sum(n.nights) / (cap.rooms * day(last_day(n.month))) AS occupancy
FROM n JOIN room r ON r.roomid = n.roomid JOIN hotel h ON h.hotelid = r.hotelid JOIN cap ON cap.hotelid = h.hotelid
GROUP BY h.hotelid, h.title, n.month, cap.rooms
"""

HOTEL_CANCELLATIONS_SQL = """
WITH b AS (SELECT DISTINCT bookingid, roomid, datecheckin, status, amount FROM booking
           WHERE status IN ('Pending', 'Confirmed', 'CheckedIn', 'CheckedOut', 'Cancelled')
             AND datecheckin IS NOT NULL)
SELECT h.hotelid, h.title, CAST(date_trunc('month', b.datecheckin) AS DATE) AS month,
  CAST(count(*) AS BIGINT) AS bookings,
  CAST(count(*) FILTER (WHERE b.status = 'Cancelled') AS BIGINT) AS cancelled,
  count(*) FILTER (WHERE b.status = 'Cancelled') / count(*) AS cancellation_rate,
  CAST(sum(b.amount) FILTER (WHERE b.status = 'Cancelled') AS DECIMAL(20,2)) AS cancelled_amount
FROM b JOIN room r ON r.roomid = b.roomid JOIN hotel h ON h.hotelid = r.hotelid
GROUP BY h.hotelid, h.title, date_trunc('month', b.datecheckin)
"""
