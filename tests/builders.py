"""Small tables built by the tests themselves; unspecified tables are empty with their declared schema."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stayspark.schema import CHANGE_FEED_SCHEMA, SCHEMAS
from stayspark.tables import Tables

D = Decimal


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def make_tables(spark, **rows) -> Tables:
    frames = {}
    for name, schema in SCHEMAS.items():
        frames[name] = spark.createDataFrame(rows.get(name, []), schema)
    feed = spark.createDataFrame(rows.get("change_feed", []), CHANGE_FEED_SCHEMA)
    return Tables(change_feed=feed, **frames)


def booking(bookingid, guestid=1, roomid=1, checkin="2025-07-01", checkout="2025-07-05", status="Confirmed",
            amount="100.00", managerid=1, discountid=None, promocode=None):
    return (bookingid, guestid, managerid, roomid, discountid, day(checkin) if checkin else None,
            day(checkout) if checkout else None, status, promocode, D(amount) if amount is not None else None)


def room(roomid, hotelid=1, roomtype="Standard", bedspace=2, price="100.00", status="Available"):
    return (roomid, hotelid, roomtype, bedspace, D(price), status)


def guest(guestid, firstname="Ada", surname="Stone", patronymic=None, birthdate="1980-05-05",
          passport="AB1234567", email=None):
    return (guestid, firstname, surname, patronymic, "380000000000", email or f"g{guestid}@example.test", passport,
            day(birthdate) if birthdate else None)


def hotel(hotelid, title="Inn", stars=3, address="Kyiv, Main St, 1", adminid=1, phone="380441112233"):
    return (hotelid, adminid, title, stars, address, phone, f"h{hotelid}@example.test")


def change(change_id, seq, entity, op, event="2025-03-01 10:00:00", arrival=None, **values):
    event_time = dt.datetime.fromisoformat(event).replace(tzinfo=dt.timezone.utc)
    arrival_time = dt.datetime.fromisoformat(arrival).replace(tzinfo=dt.timezone.utc) if arrival else event_time
    cols = ["bookingid", "guestid", "managerid", "roomid", "discountid", "datecheckin", "datecheckout", "status",
            "promocode", "amount", "new_price"]
    vals = []
    for c in cols:
        v = values.get(c)
        if c in ("datecheckin", "datecheckout") and isinstance(v, str):
            v = day(v)
        if c in ("amount", "new_price") and isinstance(v, str):
            v = D(v)
        vals.append(v)
    return (change_id, event_time, arrival_time, entity, op, seq, *vals)
