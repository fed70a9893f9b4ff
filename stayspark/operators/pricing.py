"""Bulk pricing of bookings with exact decimal arithmetic.

The source prices one booking per call: it fetches nights and price, loops over
the booking's service prices, counts the guest's Confirmed bookings and applies
a loyalty factor. Here every step is one set-based plan over all bookings: two
aggregates (services per booking, Confirmed bookings per guest), joins and a
projection. Services are aggregated before joining to bookings, so the room
cost is never counted once per service.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayspark.functions import DateLike, date_lit, money, nights
from stayspark.schema import BOOKING_COLUMNS, TOTAL
from stayspark.tables import Tables, once_per_key

Ids = DataFrame | Sequence[int] | None

FACTOR = T.DecimalType(3, 2)

# Loyalty price factors by the number of Confirmed bookings of the guest.
TIER_TOP_FACTOR = Decimal("0.90")  # more than 4
TIER_MID_FACTOR = Decimal("0.95")  # 2 to 4
TIER_BASE_FACTOR = Decimal("1.00")  # otherwise


def pick_ids(df: DataFrame, col: str, ids: Ids) -> DataFrame:
    """Rows of ``df`` whose ``col`` is among ``ids`` (None keeps all rows).

    A list becomes an IN filter pushed to the scan; a DataFrame of keys becomes
    a semi join, so any number of ids scales.
    """
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        keys = ids.select(F.col(ids.columns[0]).cast("long").alias(col))
        return df.join(keys, col, "left_semi")
    return df.where(F.col(col).isin([int(i) for i in ids]))


def requested_ids(t: Tables, col: str, ids: Ids, source: DataFrame) -> DataFrame:
    """The distinct requested ids as a one-column DataFrame (all of ``source`` when None)."""
    if ids is None:
        return source.select(col).distinct()
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).cast("long").alias(col)).distinct()
    spark = source.sparkSession
    return spark.createDataFrame([(int(i),) for i in dict.fromkeys(ids)], T.StructType(
        [T.StructField(col, T.LongType())]))


def loyalty_factor(confirmed: Column) -> Column:
    """Price factor earned by a count of Confirmed bookings."""
    return (
        F.when(confirmed > 4, F.lit(TIER_TOP_FACTOR))
        .when(confirmed.between(2, 4), F.lit(TIER_MID_FACTOR))
        .otherwise(F.lit(TIER_BASE_FACTOR))
        .cast(FACTOR)
    )


def confirmed_counts(bookings: DataFrame) -> DataFrame:
    """Per guestid, the number of distinct bookings with status exactly Confirmed.

    A grouped count with a partial step before the shuffle, so a corporate
    account holding a large share of bookings is pre-counted in every task.
    """
    return (
        bookings.where(F.col("status") == "Confirmed")
        .groupBy("guestid")
        .agg(F.count(F.lit(1)).alias("confirmed_bookings"))
    )


def service_totals(t: Tables) -> DataFrame:
    """Per booking id in bookingservice: count and price total of its distinct, known services."""
    services = t.hotelservice.select("hotelserviceid", "serviceid", "price").join(
        t.bounded("additionalservice").select("serviceid"), "serviceid", "left_semi")
    pairs = t.bookingservice.select("bookingid", "hotelserviceid").distinct()
    return (
        pairs.join(services.select("hotelserviceid", "price"), "hotelserviceid")
        .groupBy("bookingid")
        .agg(F.count(F.lit(1)).alias("service_count"), F.sum("price").cast(TOTAL).alias("service_total"))
    )


def service_charges(t: Tables, ids: Ids = None) -> DataFrame:
    """Per booking: number and total price of additional services, each charged once per stay."""
    booked = pick_ids(t.booking.select("bookingid").distinct(), "bookingid", ids)
    return booked.join(service_totals(t), "bookingid", "left").select(
        "bookingid",
        F.coalesce("service_count", F.lit(0).cast("long")).alias("service_count"),
        F.coalesce("service_total", F.lit(Decimal("0.00")).cast(TOTAL)).alias("service_total"),
    )


def loyalty_tiers(t: Tables) -> DataFrame:
    """Per guest, including guests without bookings: Confirmed bookings and the factor they earn."""
    counts = confirmed_counts(t.bookings_with("guestid", "status"))
    confirmed = F.coalesce("confirmed_bookings", F.lit(0).cast("long"))
    return t.guest.select("guestid").join(counts, "guestid", "left").select(
        "guestid", confirmed.alias("confirmed_bookings"), loyalty_factor(confirmed).alias("factor"))


def _quotes(t: Tables, bookings: DataFrame) -> DataFrame:
    """bookings plus a ``quote`` column: (nights x price + services) x loyalty factor, to the cent."""
    rooms = t.room.select("roomid", "pricepernight")
    services = service_totals(t).select("bookingid", "service_total")
    factors = confirmed_counts(t.bookings_with("guestid", "status")).select(
        "guestid", loyalty_factor(F.col("confirmed_bookings")).alias("factor"))
    priced = (
        bookings.join(rooms, "roomid", "left")
        .join(services, "bookingid", "left")
        .join(factors, "guestid", "left")
    )
    base = nights() * F.col("pricepernight")
    total = (base + F.coalesce("service_total", F.lit(Decimal("0.00")))) * F.coalesce(
        "factor", F.lit(TIER_BASE_FACTOR))
    return priced.withColumn("quote", money(total))


def quote_bookings(t: Tables, ids: Ids = None) -> DataFrame:
    """Price quote per distinct booking id, writing nothing; discounts and stored amounts are not read."""
    b = pick_ids(t.bookings_with("guestid", "roomid", "datecheckin", "datecheckout"), "bookingid", ids)
    return _quotes(t, b).select("bookingid", F.col("quote").alias("amount"))


def reprice_bookings(t: Tables, ids: Ids = None) -> DataFrame:
    """Every booking (once per id) with its amount set to its quote.

    A NULL quote (unknown room or a missing date) gives a NULL amount; a negative
    quote keeps the old amount. Only the selected ids change. Running it again
    on its own output changes nothing.

    Copies are collapsed per booking id (they are exact), which leaves the full
    rows partitioned by id. The quote joins rooms, services and loyalty factors
    on a narrow projection and is joined back on the id, so the full rows are
    shuffled once.
    """
    b = once_per_key(t.booking, "bookingid")
    chosen = pick_ids(b.select("bookingid", "guestid", "roomid", "datecheckin", "datecheckout"), "bookingid", ids)
    quotes = _quotes(t, chosen).select("bookingid", "quote", F.lit(True).alias("_chosen"))
    kept = F.col("_chosen").isNull() | (F.col("quote") < 0)
    return b.join(quotes, "bookingid", "left").withColumn(
        "amount", F.when(kept, F.col("amount")).otherwise(F.col("quote"))).select(*BOOKING_COLUMNS)


def at_quoted_amounts(t: Tables, bookings: DataFrame) -> DataFrame:
    """``bookings`` with the amounts that ``reprice_bookings`` gives them.

    For reports on few columns: filters on the result reach the scan of ``bookings``.
    """
    quoted = _quotes(t, bookings)
    return quoted.withColumn("amount", F.when(F.col("quote") < 0, F.col("amount")).otherwise(F.col("quote"))).select(*bookings.columns)


def apply_seasonal_discount(t: Tables, percent: int | str = 10, start: DateLike = dt.date(2025, 6, 1),
                            end: DateLike = dt.date(2025, 8, 31), bookings: DataFrame | None = None) -> DataFrame:
    """Cut by ``percent`` the amount of bookings whose both dates lie in the season, any status.

    Each application rounds to the cent, so applying it twice compounds.
    """
    b = t.bookings if bookings is None else bookings
    factor = Decimal(1) - Decimal(str(percent)) / Decimal(100)
    s, e = date_lit(start), date_lit(end)
    in_season = F.col("datecheckin").between(s, e) & F.col("datecheckout").between(s, e)
    amount = F.when(in_season, money(F.col("amount") * F.lit(factor))).otherwise(F.col("amount"))
    return b.withColumn("amount", amount).select(*BOOKING_COLUMNS)


def base_booking_total(t: Tables, ids: Ids = None) -> DataFrame:
    """Per requested booking id: nights x the room's current price; NULL when unknown."""
    wanted = requested_ids(t, "bookingid", ids, t.booking)
    b = t.bookings_with("roomid", "datecheckin", "datecheckout")
    rooms = t.room.select("roomid", "pricepernight")
    return (
        wanted.join(b, "bookingid", "left")
        .join(rooms, "roomid", "left")
        .select("bookingid", money(nights() * F.col("pricepernight")).alias("total_booking_amount"))
    )


def room_type_and_price(t: Tables, ids: Ids = (3,)) -> DataFrame:
    """Type and nightly price of the requested rooms; unknown ids give no row."""
    return pick_ids(t.room, "roomid", ids).select("roomid", "roomtype", "pricepernight")


def guest_bookings(t: Tables, ids: Ids = (18,)) -> DataFrame:
    """Every booking of the requested (existing) guests with the guest's name."""
    b = pick_ids(t.bookings_with("guestid", "datecheckin", "datecheckout", "status", "amount"), "guestid", ids)
    g = pick_ids(t.guest.select("guestid", "firstname", "surname"), "guestid", ids)
    return b.join(g, "guestid").select(
        "bookingid", "firstname", "surname", "datecheckin", "datecheckout", "status", "amount")


def guest_loyalty_report(t: Tables, more_than: int = 2) -> DataFrame:
    """Every guest's booking count (any status) and whether, with the notice text, the guest is loyal."""
    counts = t.bookings_with("guestid").groupBy("guestid").agg(F.count(F.lit(1)).alias("bookings_count"))
    n = F.coalesce("bookings_count", F.lit(0).cast("long"))
    loyal = n > more_than
    message = F.when(
        loyal, F.format_string("Guest %s %s is a loyal customer with %d bookings.", "firstname", "surname", n)
    ).otherwise(F.format_string("Guest %s %s has %d bookings and is not loyal.", "firstname", "surname", n))
    return t.guest.select("guestid", "firstname", "surname").join(counts, "guestid", "left").select(
        "guestid", "firstname", "surname", n.alias("bookings_count"), loyal.alias("is_loyal"),
        message.alias("message"))


_B = "(SELECT DISTINCT * FROM booking)"

_SERVICES_SQL = """
SELECT p.bookingid, count(*) AS service_count, sum(hs.price) AS service_total
FROM (SELECT DISTINCT bookingid, hotelserviceid FROM bookingservice) p
JOIN hotelservice hs ON hs.hotelserviceid = p.hotelserviceid
JOIN additionalservice a ON a.serviceid = hs.serviceid
GROUP BY p.bookingid
"""

_FACTORS_SQL = f"""
SELECT guestid, CASE WHEN count(*) > 4 THEN 0.90 WHEN count(*) BETWEEN 2 AND 4 THEN 0.95 ELSE 1.00 END AS factor
FROM {_B} b WHERE status = 'Confirmed' GROUP BY guestid
"""

SERVICE_CHARGES_SQL = f"""
SELECT b.bookingid, CAST(coalesce(s.service_count, 0) AS BIGINT) AS service_count,
  CAST(coalesce(s.service_total, 0) AS DECIMAL(20,2)) AS service_total
FROM (SELECT DISTINCT bookingid FROM booking) b LEFT JOIN ({_SERVICES_SQL}) s ON s.bookingid = b.bookingid
"""

LOYALTY_TIERS_SQL = f"""
SELECT g.guestid, CAST(coalesce(c.n, 0) AS BIGINT) AS confirmed_bookings,
  CAST(CASE WHEN coalesce(c.n, 0) > 4 THEN 0.90 WHEN coalesce(c.n, 0) BETWEEN 2 AND 4 THEN 0.95 ELSE 1.00 END
       AS DECIMAL(3,2)) AS factor
FROM guest g LEFT JOIN (SELECT guestid, count(*) AS n FROM {_B} b WHERE status = 'Confirmed' GROUP BY guestid) c
  ON c.guestid = g.guestid
"""

_QUOTES_SQL = f"""
SELECT b.*, CAST(((b.datecheckout - b.datecheckin) * r.pricepernight + coalesce(s.service_total, 0))
    * coalesce(f.factor, 1.00) AS DECIMAL(10,2)) AS quote
FROM {_B} b
LEFT JOIN room r ON r.roomid = b.roomid
LEFT JOIN ({_SERVICES_SQL}) s ON s.bookingid = b.bookingid
LEFT JOIN ({_FACTORS_SQL}) f ON f.guestid = b.guestid
"""

QUOTE_BOOKINGS_SQL = f"SELECT bookingid, quote AS amount FROM ({_QUOTES_SQL}) q"

REPRICE_BOOKINGS_SQL = f"""
SELECT bookingid, guestid, managerid, roomid, discountid, datecheckin, datecheckout, status, promocode,
  CASE WHEN quote < 0 THEN amount ELSE quote END AS amount
FROM ({_QUOTES_SQL}) q
"""

# Only bookings of rooms with an accepted price change are priced anew, at the new prices.
REPRICE_CHOSEN_BOOKINGS_SQL = f"""
WITH latest AS (SELECT roomid, arg_max(new_price, seq) AS new_price FROM change_feed
  WHERE entity = 'room' AND op = 'update' AND new_price >= 0 AND roomid IN (SELECT roomid FROM room) GROUP BY roomid),
new_room AS (SELECT r.roomid, coalesce(l.new_price, r.pricepernight) AS pricepernight
  FROM room r LEFT JOIN latest l ON l.roomid = r.roomid)
SELECT bookingid, guestid, managerid, roomid, discountid, datecheckin, datecheckout, status, promocode,
  CASE WHEN quote < 0 OR roomid NOT IN (SELECT roomid FROM latest) THEN amount ELSE quote END AS amount
FROM ({_QUOTES_SQL.replace("JOIN room r", "JOIN new_room r")}) q
"""

APPLY_SEASONAL_DISCOUNT_SQL = f"""
SELECT bookingid, guestid, managerid, roomid, discountid, datecheckin, datecheckout, status, promocode,
  CASE WHEN datecheckin BETWEEN DATE '2025-06-01' AND DATE '2025-08-31'
        AND datecheckout BETWEEN DATE '2025-06-01' AND DATE '2025-08-31'
       THEN CAST(amount * 0.90 AS DECIMAL(10,2)) ELSE amount END AS amount
FROM {_B} b
"""

REPRICE_THEN_DISCOUNT_SQL = f"""
SELECT bookingid, guestid, managerid, roomid, discountid, datecheckin, datecheckout, status, promocode,
  CASE WHEN datecheckin BETWEEN DATE '2025-06-01' AND DATE '2025-08-31'
        AND datecheckout BETWEEN DATE '2025-06-01' AND DATE '2025-08-31'
       THEN CAST(amount * 0.90 AS DECIMAL(10,2)) ELSE amount END AS amount
FROM ({REPRICE_BOOKINGS_SQL}) rb
"""

REPRICED_HOTEL_REVENUE_SQL = f"""
SELECT h.title, b.status, CAST(sum(b.amount) AS DECIMAL(20,2)) AS total_revenue
FROM ({REPRICE_BOOKINGS_SQL}) b JOIN room r ON r.roomid = b.roomid JOIN hotel h ON h.hotelid = r.hotelid
WHERE b.datecheckin >= DATE '2025-06-01' AND b.datecheckout <= DATE '2025-11-30' AND b.status = 'Confirmed'
GROUP BY h.title, b.status
"""

BASE_BOOKING_TOTAL_SQL = f"""
SELECT i.bookingid, CAST((b.datecheckout - b.datecheckin) * r.pricepernight AS DECIMAL(10,2)) AS total_booking_amount
FROM (SELECT DISTINCT bookingid FROM booking) i
LEFT JOIN {_B} b ON b.bookingid = i.bookingid
LEFT JOIN room r ON r.roomid = b.roomid
"""

ROOM_TYPE_AND_PRICE_SQL = "SELECT roomid, roomtype, pricepernight FROM room WHERE roomid IN (3)"

GUEST_BOOKINGS_SQL = f"""
SELECT b.bookingid, g.firstname, g.surname, b.datecheckin, b.datecheckout, b.status, b.amount
FROM {_B} b JOIN guest g ON g.guestid = b.guestid WHERE b.guestid IN (18)
"""

GUEST_LOYALTY_REPORT_SQL = f"""
SELECT g.guestid, g.firstname, g.surname, CAST(coalesce(c.n, 0) AS BIGINT) AS bookings_count,
  coalesce(c.n, 0) > 2 AS is_loyal,
  CASE WHEN coalesce(c.n, 0) > 2
    THEN 'Guest ' || g.firstname || ' ' || g.surname || ' is a loyal customer with ' || coalesce(c.n, 0) || ' bookings.'
    ELSE 'Guest ' || g.firstname || ' ' || g.surname || ' has ' || coalesce(c.n, 0) || ' bookings and is not loyal.'
  END AS message
FROM guest g LEFT JOIN (SELECT guestid, count(*) AS n FROM {_B} b GROUP BY guestid) c ON c.guestid = g.guestid
"""
