"""The booking views and lookup functions, published for SQL users of the session.

Views are temporary views over the DataFrame operators. The functions are SQL
functions whose bodies are queries; Catalyst inlines and decorrelates them into
joins, so calling one per row of a large table is one distributed join, not a
loop of lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayspark.operators import views
from stayspark.tables import Tables

# Stay price before services and discounts; NULL for an unknown booking or room. The id matches at
# most one booking and one room; the aggregate states that, so the optimizer turns a call per row
# into an equi-join instead of a nested-loop join that checks for several matches.
BOOKING_TOTAL_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION booking_total(p_bookingid BIGINT) RETURNS DECIMAL(10,2)
RETURN (SELECT max(CAST(datediff(b.datecheckout, b.datecheckin) * r.pricepernight AS DECIMAL(10,2)))
        FROM booking b JOIN room r ON r.roomid = b.roomid WHERE b.bookingid = p_bookingid)
"""

# Type and nightly price of one room: zero rows or one.
ROOM_TYPE_AND_PRICE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION room_type_and_price(p_roomid BIGINT)
RETURNS TABLE (roomtype STRING, pricepernight DECIMAL(10,2))
RETURN SELECT roomtype, pricepernight FROM room WHERE roomid = p_roomid
"""

# Every booking of one guest with the guest's name.
GUEST_BOOKINGS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION guest_bookings(p_guestid BIGINT)
RETURNS TABLE (bookingid BIGINT, firstname STRING, surname STRING, datecheckin DATE, datecheckout DATE,
               status STRING, amount DECIMAL(10,2))
RETURN SELECT b.bookingid, g.firstname, g.surname, b.datecheckin, b.datecheckout, b.status, b.amount
       FROM booking b JOIN guest g ON g.guestid = b.guestid WHERE b.guestid = p_guestid
"""

# Every booking priced through the published functions.
PRICED_BOOKINGS_QUERY = """
SELECT b.bookingid, booking_total(b.bookingid) AS total_booking_amount, r.roomtype, r.pricepernight
FROM booking b, LATERAL room_type_and_price(b.roomid) r
"""


def publish_sql_surface(spark: SparkSession, t: Tables) -> None:
    """Register the tables, the booking views and the lookup functions in the session.

    ``booking_info`` is registered in its extended form, which replaces the
    basic view as in the source; ``client_booking_history`` reads only the
    basic columns, so its result does not change.
    """
    t.bookings.createOrReplaceTempView("booking")
    for name in ("room", "hotel", "guest"):
        getattr(t, name).createOrReplaceTempView(name)
    views.booking_info_extended(t).createOrReplaceTempView("booking_info")
    views.client_booking_history(t).createOrReplaceTempView("client_booking_history")
    for statement in (BOOKING_TOTAL_FUNCTION, ROOM_TYPE_AND_PRICE_FUNCTION, GUEST_BOOKINGS_FUNCTION):
        spark.sql(statement)


def sql_booking_functions(spark: SparkSession, t: Tables) -> DataFrame:
    """Publish the SQL surface and price every booking through it."""
    publish_sql_surface(spark, t)
    return spark.sql(PRICED_BOOKINGS_QUERY)


SQL_BOOKING_FUNCTIONS_SQL = """
SELECT b.bookingid, CAST((b.datecheckout - b.datecheckin) * r.pricepernight AS DECIMAL(10,2)) AS total_booking_amount,
  r.roomtype, r.pricepernight
FROM (SELECT DISTINCT * FROM booking) b JOIN room r ON r.roomid = b.roomid
"""
