"""Declared schemas, value rules and keys of the lodging reservation tables.

Every table is read with the schema declared here; nothing is inferred. The
rule lists drive the validation jobs in ``stayspark.operators.quality``, so
adding or dropping a constraint is an edit to this module only.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
PERCENT = T.DecimalType(5, 2)
TOTAL = T.DecimalType(20, 2)

TABLE_NAMES = (
    "administrator",
    "manager",
    "discount",
    "additionalservice",
    "hotel",
    "room",
    "hotelservice",
    "guest",
    "booking",
    "bookingservice",
    "payment",
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "administrator": _struct(
        ("adminid", T.LongType()),
        ("firstname", T.StringType()),
        ("surname", T.StringType()),
        ("patronymic", T.StringType()),
        ("login", T.StringType()),
        ("passwrd", T.StringType()),
    ),
    "manager": _struct(
        ("managerid", T.LongType()),
        ("adminid", T.LongType()),
        ("firstname", T.StringType()),
        ("surname", T.StringType()),
        ("patronymic", T.StringType()),
        ("login", T.StringType()),
        ("passwrd", T.StringType()),
    ),
    "discount": _struct(
        ("discountid", T.LongType()),
        ("dscpercent", PERCENT),
        ("dsccondition", T.StringType()),
        ("amount", MONEY),
    ),
    "additionalservice": _struct(
        ("serviceid", T.LongType()),
        ("servicename", T.StringType()),
    ),
    "hotel": _struct(
        ("hotelid", T.LongType()),
        ("adminid", T.LongType()),
        ("title", T.StringType()),
        ("numberofstars", T.IntegerType()),
        ("address", T.StringType()),
        ("phonenumber", T.StringType()),
        ("email", T.StringType()),
    ),
    "room": _struct(
        ("roomid", T.LongType()),
        ("hotelid", T.LongType()),
        ("roomtype", T.StringType()),
        ("bedspace", T.IntegerType()),
        ("pricepernight", MONEY),
        ("status", T.StringType()),
    ),
    "hotelservice": _struct(
        ("hotelserviceid", T.LongType()),
        ("hotelid", T.LongType()),
        ("serviceid", T.LongType()),
        ("price", MONEY),
    ),
    "guest": _struct(
        ("guestid", T.LongType()),
        ("firstname", T.StringType()),
        ("surname", T.StringType()),
        ("patronymic", T.StringType()),
        ("phonenumber", T.StringType()),
        ("email", T.StringType()),
        ("passport", T.StringType()),
        ("birthdate", T.DateType()),
    ),
    "booking": _struct(
        ("bookingid", T.LongType()),
        ("guestid", T.LongType()),
        ("managerid", T.LongType()),
        ("roomid", T.LongType()),
        ("discountid", T.LongType()),
        ("datecheckin", T.DateType()),
        ("datecheckout", T.DateType()),
        ("status", T.StringType()),
        ("promocode", T.StringType()),
        ("amount", MONEY),
    ),
    "bookingservice": _struct(
        ("bookingid", T.LongType()),
        ("hotelserviceid", T.LongType()),
    ),
    "payment": _struct(
        ("paymentid", T.LongType()),
        ("bookingid", T.LongType()),
        ("paymentmethod", T.StringType()),
        ("amount", MONEY),
        ("currency", T.StringType()),
        ("status", T.StringType()),
        ("paymenttime", T.TimestampNTZType()),
    ),
}

CHANGE_FEED_SCHEMA = _struct(
    ("change_id", T.LongType()),
    ("event_time", T.TimestampType()),
    ("arrival_time", T.TimestampType()),
    ("entity", T.StringType()),
    ("op", T.StringType()),
    ("seq", T.LongType()),
    ("bookingid", T.LongType()),
    ("guestid", T.LongType()),
    ("managerid", T.LongType()),
    ("roomid", T.LongType()),
    ("discountid", T.LongType()),
    ("datecheckin", T.DateType()),
    ("datecheckout", T.DateType()),
    ("status", T.StringType()),
    ("promocode", T.StringType()),
    ("amount", MONEY),
    ("new_price", MONEY),
)

BOOKING_COLUMNS = tuple(f.name for f in SCHEMAS["booking"].fields)

# Primary keys, in the order their values are joined into a row key.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "administrator": ("adminid",),
    "manager": ("managerid",),
    "discount": ("discountid",),
    "additionalservice": ("serviceid",),
    "hotel": ("hotelid",),
    "room": ("roomid",),
    "hotelservice": ("hotelserviceid",),
    "guest": ("guestid",),
    "booking": ("bookingid",),
    "bookingservice": ("bookingid", "hotelserviceid"),
    "payment": ("paymentid",),
}

# Unique keys that survive the schema amendments (phone numbers and titles may repeat).
UNIQUE_KEYS: dict[str, tuple[tuple[str, ...], ...]] = {
    "additionalservice": (("servicename",),),
    "administrator": (("login",),),
    "manager": (("login",),),
    "guest": (("email",), ("passport",)),
    "hotel": (("email",),),
    "hotelservice": (("hotelid", "serviceid"),),
    "payment": (("bookingid",),),
}

# Columns that may hold NULL; every other column is required.
NULLABLE: dict[str, tuple[str, ...]] = {
    "discount": ("amount",),
    "administrator": ("patronymic",),
    "manager": ("patronymic",),
    "guest": ("patronymic",),
    "booking": ("discountid", "promocode", "amount"),
}

# Enumerated text values allowed in each column, in declaration order.
BOOKING_STATUSES = ("Pending", "Confirmed", "CheckedIn", "CheckedOut", "Cancelled")
DOMAINS: dict[str, dict[str, tuple[str, ...]]] = {
    "discount": {"dsccondition": ("Soldier", "Promocode", "Student", "Birthday", "Regular")},
    "additionalservice": {
        "servicename": (
            "Transfer", "Breakfast", "SPA", "Excursion", "Gym",
            "Parking", "Security", "Airport Shuttle", "WiFi", "Room Service",
        )
    },
    "room": {
        "roomtype": ("Standard", "Junior Suite", "Suite", "Deluxe"),
        "status": ("Available", "Booked", "Maintenance"),
    },
    "booking": {"status": BOOKING_STATUSES},
    "payment": {
        "paymentmethod": ("Cash", "Card", "Crypto"),
        "currency": ("UAH", "EUR", "USD", "BTC", "USDT"),
        "status": ("Applied", "Declined", "Pending"),
    },
}

# Numeric ranges: (table, column, low, high); None means unbounded, bounds inclusive.
RANGES: tuple[tuple[str, str, object, object], ...] = (
    ("discount", "dscpercent", 0, 100),
    ("discount", "amount", 0, None),
    ("hotel", "numberofstars", 1, 5),
    ("room", "bedspace", 1, None),
    ("room", "pricepernight", 0, None),
    ("hotelservice", "price", 0, None),
    ("booking", "amount", 0, None),
    ("payment", "amount", 0, None),
)

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("manager", "adminid", "administrator", "adminid"),
    ("hotel", "adminid", "administrator", "adminid"),
    ("room", "hotelid", "hotel", "hotelid"),
    ("hotelservice", "hotelid", "hotel", "hotelid"),
    ("hotelservice", "serviceid", "additionalservice", "serviceid"),
    ("booking", "guestid", "guest", "guestid"),
    ("booking", "managerid", "manager", "managerid"),
    ("booking", "roomid", "room", "roomid"),
    ("booking", "discountid", "discount", "discountid"),
    ("bookingservice", "bookingid", "booking", "bookingid"),
    ("bookingservice", "hotelserviceid", "hotelservice", "hotelserviceid"),
    ("payment", "bookingid", "booking", "bookingid"),
)

# Declared column defaults applied when an incoming batch omits the column.
DEFAULTS: dict[str, dict[str, str]] = {
    "booking": {"status": "Pending"},
    "payment": {"currency": "UAH"},
}

PASSPORT_LENGTH = 9
ADULT_YEARS = 18

# Reference tables whose size is bounded regardless of data volume, so joining
# them by broadcast never grows with the fact tables.
BOUNDED_TABLES = ("administrator", "manager", "discount", "additionalservice")

# Tables that grow with guests and bookings: their keys are too many for one task or a broadcast.
LARGE_TABLES = ("guest", "booking", "bookingservice", "payment")
