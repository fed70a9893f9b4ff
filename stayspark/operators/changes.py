"""Change-feed jobs: the source's row triggers and update routines as set-based transforms.

A batch of changes becomes three outputs: the next version of the changed
table, audit (notice) rows, and rejected rows with a reason. Several changes
to one key are decided in ``seq`` order; the last valid one wins and every
valid one is audited, as with successive calls in the source. Replayed feed
rows (same ``change_id``) are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayspark.functions import money, nights
from stayspark.functions.numbering import number_rows
from stayspark.functions.sequences import SLICE as SEQ_SLICE
from stayspark.functions.sequences import last_valid_before
from stayspark.schema import BOOKING_COLUMNS, BOOKING_STATUSES, DEFAULTS, PASSPORT_LENGTH
from stayspark.tables import Tables, once_per_key

ADMIT_COLUMNS = ("change_id", "bookingid", "guestid", "roomid", "nights", "amount", "event_time",
                 "accepted", "reason")
STATUS_COLUMNS = ("change_id", "bookingid", "status", "event_time", "accepted", "message")
PRICE_COLUMNS = ("change_id", "roomid", "old_price", "new_price", "accepted")
DELETE_COLUMNS = ("guestid", "firstname", "surname", "outcome", "message")


def feed_changes(feed: DataFrame, entity: str, op: str) -> DataFrame:
    """One row per ``change_id`` of one kind of change (replays are exact copies)."""
    return once_per_key(feed.where((F.col("entity") == entity) & (F.col("op") == op)), "change_id")


def _flag(keys: DataFrame, col: str, name: str) -> DataFrame:
    """Distinct key values with a TRUE marker column, for existence tests by left join."""
    return keys.select(col).where(F.col(col).isNotNull()).distinct().withColumn(name, F.lit(True))


def _known(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(False))


def utc_text(ts: str | Column, spark_tz: str) -> Column:
    """A timestamp written in UTC as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.to_utc_timestamp(c, spark_tz), "yyyy-MM-dd HH:mm:ss.SSSSSS")


# --- new bookings -----------------------------------------------------------------------------

def booking_inserts(t: Tables) -> DataFrame:
    """Booking inserts of the change feed, once per change_id."""
    return feed_changes(t.change_feed, "booking", "insert")


def apply_defaults(batch: DataFrame, table: str) -> DataFrame:
    """Add each declared default column that ``batch`` omits; a column that is present, NULLs
    included, is left alone (an explicit NULL is a violation for validation to find)."""
    out = batch
    for col, value in DEFAULTS.get(table, {}).items():
        if col not in batch.columns:
            out = out.withColumn(col, F.lit(value))
    return out


def assign_ids(t: Tables, inserts: DataFrame | None = None, largest_supplied: Column | None = None) -> DataFrame:
    """Give inserts without a bookingid new ids m+1, m+2, ... in seq order.

    m is the largest bookingid in booking and among the supplied ids of the
    inserts (0 if none). ``largest_supplied`` replaces the latter when the
    inserts are only the undecided part of a longer feed. Output: change_id,
    bookingid, assigned.
    """
    ins = booking_inserts(t) if inserts is None else inserts
    largest_existing = t.booking.select(F.max("bookingid")).scalar()
    if largest_supplied is None:
        largest_supplied = ins.select(F.max("bookingid")).scalar()
    m = F.greatest(F.coalesce(largest_existing, F.lit(0).cast("long")),
                   F.coalesce(largest_supplied, F.lit(0).cast("long")))
    missing = ins.where(F.col("bookingid").isNull()).select("change_id", "seq")
    numbered = number_rows(missing, [F.floor(F.col("seq") / SEQ_SLICE)], [F.col("seq").asc(), F.col("change_id").asc()],
                           "_new_id", start=m + 1)
    return ins.select("change_id", "bookingid").join(numbered.select("change_id", "_new_id"), "change_id", "left").select(
        "change_id",
        F.coalesce("bookingid", "_new_id").alias("bookingid"),
        F.col("bookingid").isNull().alias("assigned"),
    )


def admit_decisions(t: Tables, inserts: DataFrame | None = None,
                    existing_ids: DataFrame | None = None, largest_supplied: Column | None = None) -> DataFrame:
    """Decide every booking insert: id, defaults, first failing reason, nights and amount.

    Reasons, the first that applies: null_date, dates, status, unknown_room,
    unknown_guest, unknown_manager, unknown_discount, duplicate (the id is
    already booked, or an earlier insert by seq with that id was accepted).
    Accepted stays are priced nights x the room's nightly price, overwriting a
    supplied amount. ``existing_ids`` (default: booking's ids) are the ids
    already taken; ``largest_supplied`` is passed on to ``assign_ids``.
    """
    ins = booking_inserts(t) if inserts is None else inserts
    ids = assign_ids(t, ins, largest_supplied)
    taken = t.booking.select("bookingid") if existing_ids is None else existing_ids
    rows = (
        apply_defaults(ins.drop("bookingid"), "booking")
        .withColumn("status", F.coalesce("status", F.lit(DEFAULTS["booking"]["status"])))
        .join(ids.select("change_id", "bookingid", "assigned"), "change_id")
        .join(t.room.select("roomid", "pricepernight").withColumn("_room", F.lit(True)), "roomid", "left")
        .join(_flag(t.guest, "guestid", "_guest"), "guestid", "left")
        .join(F.broadcast(_flag(t.manager, "managerid", "_manager")), "managerid", "left")
        .join(F.broadcast(_flag(t.discount, "discountid", "_discount")), "discountid", "left")
        .join(_flag(taken, "bookingid", "_taken"), "bookingid", "left")
    )
    reason = (
        F.when(F.col("datecheckin").isNull() | F.col("datecheckout").isNull(), F.lit("null_date"))
        .when(F.col("datecheckout") <= F.col("datecheckin"), F.lit("dates"))
        .when(~F.col("status").isin(list(BOOKING_STATUSES)), F.lit("status"))
        .when(~_known("_room"), F.lit("unknown_room"))
        .when(~_known("_guest"), F.lit("unknown_guest"))
        .when(~_known("_manager"), F.lit("unknown_manager"))
        .when(F.col("discountid").isNotNull() & ~_known("_discount"), F.lit("unknown_discount"))
        .when(_known("_taken"), F.lit("duplicate"))
    )
    checked = rows.withColumn("_reason", reason)
    firsts = (
        checked.where(F.col("_reason").isNull())
        .groupBy("bookingid")
        .agg(F.min(F.struct("seq", "change_id")).alias("_first"))
        .select("bookingid", F.col("_first.change_id").alias("_first_change"))
    )
    decided = checked.join(firsts, "bookingid", "left").withColumn(
        "reason",
        F.when(F.col("_reason").isNotNull(), F.col("_reason"))
        .when(F.col("change_id") != F.col("_first_change"), F.lit("duplicate")),
    )
    accepted = F.col("reason").isNull()
    n = nights()
    return decided.select(
        "change_id", "seq", "bookingid", "guestid", "managerid", "roomid", "discountid",
        "datecheckin", "datecheckout", "status", "promocode",
        F.when(accepted, n).alias("nights"),
        F.when(accepted, money(n * F.col("pricepernight"))).alias("amount"),
        "event_time", accepted.alias("accepted"), "reason", "assigned",
    )


def admit_bookings(t: Tables, inserts: DataFrame | None = None) -> DataFrame:
    """One row per distinct insert: change_id, bookingid, guestid, roomid, nights, amount, event_time,
    accepted, reason."""
    return admit_decisions(t, inserts).select(*ADMIT_COLUMNS)


def admitted_booking_rows(decisions: DataFrame) -> DataFrame:
    """Accepted inserts as booking rows, ready to append to a booking version."""
    return decisions.where("accepted").select(*BOOKING_COLUMNS)


def admission_notices(decisions: DataFrame) -> DataFrame:
    """One audit row per accepted insert, with the insert notice text."""
    return decisions.where("accepted").select(
        "change_id", "bookingid", "guestid", "roomid", "nights", "amount", "event_time",
        F.format_string(
            "New booking inserted: BookingID %d, GuestID %d, RoomID %d, Nights %d, Amount %s, Created at %s",
            "bookingid", "guestid", "roomid", "nights", F.col("amount").cast("string"),
            F.col("event_time").cast("string"),
        ).alias("message"),
    )


def admission_rejections(decisions: DataFrame) -> DataFrame:
    """Rejected inserts with their reason and supplied values."""
    return decisions.where(~F.col("accepted")).drop("nights", "amount", "accepted")


# --- status changes ---------------------------------------------------------------------------

def status_changes(t: Tables) -> DataFrame:
    return feed_changes(t.change_feed, "booking", "update").select(
        "change_id", "seq", "bookingid", "status", "event_time")


def status_notice(bookingid: Column, status: Column, when_text: Column) -> Column:
    """The notice for an assigned booking status."""
    def fmt(text: str) -> Column:
        return F.format_string(text, bookingid, when_text)
    return (
        F.when(status == "CheckedIn", fmt("Booking ID %d has been checked in on %s"))
        .when(status == "CheckedOut", fmt("Booking ID %d has been checked out on %s"))
        .when(status == "Cancelled", fmt("Booking ID %d has been cancelled on %s"))
        .when(status == "Confirmed", fmt("Booking ID %d has been confirmed on %s"))
        .when(status == "Pending", fmt("Booking ID %d is pending as of %s"))
    )


def status_decisions(t: Tables, changes: DataFrame | None = None,
                     known_ids: DataFrame | None = None) -> DataFrame:
    """Decide status changes: accepted when the booking exists and the status is one of the five.

    Every accepted assignment gets a notice, even one repeating the current status.
    """
    ch = status_changes(t) if changes is None else changes
    known = t.booking.select("bookingid") if known_ids is None else known_ids
    tz = ch.sparkSession.conf.get("spark.sql.session.timeZone")
    decided = ch.join(_flag(known, "bookingid", "_known"), "bookingid", "left")
    accepted = _known("_known") & F.coalesce(F.col("status").isin(list(BOOKING_STATUSES)), F.lit(False))
    return decided.select(
        "change_id", "seq", "bookingid", "status", "event_time", accepted.alias("accepted"),
        F.when(accepted, status_notice(F.col("bookingid"), F.col("status"), utc_text("event_time", tz)))
        .alias("message"),
    )


def update_booking_status(t: Tables, changes: DataFrame | None = None) -> DataFrame:
    """One row per status change: change_id, bookingid, status, event_time, accepted, message."""
    return status_decisions(t, changes).select(*STATUS_COLUMNS)


def latest_statuses(decisions: DataFrame) -> DataFrame:
    """Per booking, the status of its accepted change with the largest seq (a grouped max_by,
    pre-aggregated in every task)."""
    return decisions.where("accepted").groupBy("bookingid").agg(
        F.max_by("status", "seq").alias("_new_status"), F.max("seq").alias("_status_seq"))


def with_statuses(bookings: DataFrame, latest: DataFrame) -> DataFrame:
    """``bookings`` with each status replaced by its latest accepted change."""
    return bookings.join(latest.select("bookingid", "_new_status"), "bookingid", "left").withColumn(
        "status", F.coalesce("_new_status", "status")).select(*BOOKING_COLUMNS)


# --- room prices ------------------------------------------------------------------------------

def price_changes(t: Tables) -> DataFrame:
    return feed_changes(t.change_feed, "room", "update").select("change_id", "seq", "roomid", "new_price")


def price_decisions(t: Tables, changes: DataFrame | None = None) -> DataFrame:
    """Audit every room price change in seq order with the price it replaces.

    A change is refused when the new price is NULL or negative. old_price is
    the price current at the change's seq: the stored price before the room's
    first accepted change, then the last accepted new price. A room that does
    not exist reports a NULL old price; the change is accepted and alters
    nothing.
    """
    ch = price_changes(t) if changes is None else changes
    rooms = t.room.select("roomid", F.col("pricepernight").alias("_stored")).withColumn("_room", F.lit(True))
    j = ch.join(rooms, "roomid", "left")
    known = _known("_room")
    accepted = ~known | (F.col("new_price").isNotNull() & (F.col("new_price") >= 0))
    j = j.withColumn("_known_room", known).withColumn("_accepted", accepted)
    prior = last_valid_before(j, "roomid", ["seq", "change_id"], "new_price",
                              F.col("_accepted") & F.col("_known_room"), name="_last_price")
    return prior.select(
        "change_id", "seq", "roomid",
        F.when(F.col("_known_room"), F.coalesce("_last_price", "_stored")).alias("old_price"),
        "new_price", F.col("_accepted").alias("accepted"), F.col("_known_room").alias("known_room"),
    )


def update_room_prices(t: Tables, changes: DataFrame | None = None) -> DataFrame:
    """One audit row per price change: change_id, roomid, old_price, new_price, accepted."""
    return price_decisions(t, changes).select(*PRICE_COLUMNS)


def repriced_rooms(room: DataFrame, decisions: DataFrame) -> DataFrame:
    """The room table with each room's price from its last accepted change by seq."""
    latest = decisions.where(F.col("accepted") & F.col("known_room")).groupBy("roomid").agg(
        F.max_by("new_price", "seq").alias("_new_price"))
    return room.join(latest, "roomid", "left").withColumn(
        "pricepernight", F.coalesce("_new_price", "pricepernight")).select(*room.columns)


def price_notices(decisions: DataFrame) -> DataFrame:
    """Accepted changes with the source's notice text."""
    return decisions.where("accepted").select(
        "change_id", "roomid", "old_price", "new_price",
        F.format_string("Room ID %d: Price updated from %s to %s", "roomid",
                        F.coalesce(F.col("old_price").cast("string"), F.lit("")),
                        F.col("new_price").cast("string")).alias("message"))


# --- guest deletions --------------------------------------------------------------------------

def deletion_requests(t: Tables) -> DataFrame:
    """Requested guest ids, once each."""
    return feed_changes(t.change_feed, "guest", "delete").select("guestid").where(
        F.col("guestid").isNotNull()).distinct()


def delete_guests(t: Tables, requests: DataFrame | None = None,
                  booked_guests: DataFrame | None = None) -> DataFrame:
    """Decide deletions of existing guests: refused when the guest has any booking.

    Output: guestid, firstname, surname, outcome ('deleted' or 'refused') and the
    deletion notice for deleted guests. Unknown guests give no row.
    """
    req = deletion_requests(t) if requests is None else requests
    booked = t.booking.select("guestid") if booked_guests is None else booked_guests
    g = t.guest.select("guestid", "firstname", "surname").join(req, "guestid", "left_semi")
    decided = g.join(_flag(booked, "guestid", "_booked"), "guestid", "left")
    deleted = ~_known("_booked")
    return decided.select(
        "guestid", "firstname", "surname",
        F.when(deleted, F.lit("deleted")).otherwise(F.lit("refused")).alias("outcome"),
        F.when(deleted, F.format_string("Guest with ID %d and Name %s %s was deleted.",
                                        "guestid", "firstname", "surname")).alias("message"),
    )


def remaining_guests(guest: DataFrame, decisions: DataFrame) -> DataFrame:
    """The guest table without the deleted guests."""
    gone = decisions.where(F.col("outcome") == "deleted").select("guestid")
    return guest.join(gone, "guestid", "left_anti")


# --- type conformance and generated columns ---------------------------------------------------

def conform_types(t: Tables) -> DataFrame:
    """Conform passports to the fixed nine-character type.

    Up to nine characters: right-padded with spaces to nine (existing spaces
    kept). Longer: rejected with reason 'passport_length', value as given. NULL
    is accepted and stays NULL.
    """
    p = F.col("passport")
    fits = p.isNull() | (F.length(p) <= PASSPORT_LENGTH)
    return t.guest.select(
        "guestid",
        F.when(p.isNotNull() & fits, F.rpad(p, PASSPORT_LENGTH, " ")).otherwise(p).alias("passport"),
        fits.alias("accepted"),
        F.when(~fits, F.lit("passport_length")).alias("reason"),
    )


def derive_nights(booking: DataFrame) -> DataFrame:
    """Booking rows as given plus the generated ``numberofnights`` (check-out minus check-in)."""
    cols = list(booking.columns)
    at = cols.index("datecheckout") + 1
    return booking.select(*cols[:at], nights().alias("numberofnights"), *cols[at:])


_STATUS_LIST = ", ".join(f"'{s}'" for s in BOOKING_STATUSES)
_INSERTS_SQL = "(SELECT DISTINCT * FROM change_feed WHERE entity = 'booking' AND op = 'insert')"

ASSIGN_IDS_SQL = f"""
WITH ins AS {_INSERTS_SQL},
num AS (SELECT change_id, row_number() OVER (ORDER BY seq, change_id) AS k FROM ins WHERE bookingid IS NULL)
SELECT i.change_id,
  CAST(coalesce(i.bookingid, greatest(coalesce((SELECT max(bookingid) FROM booking), 0),
                                     coalesce((SELECT max(bookingid) FROM ins), 0)) + n.k) AS BIGINT) AS bookingid,
  i.bookingid IS NULL AS assigned
FROM ins i LEFT JOIN num n ON n.change_id = i.change_id
"""

ADMIT_BOOKINGS_SQL = f"""
WITH ins AS {_INSERTS_SQL},
ids AS ({ASSIGN_IDS_SQL}),
r AS (
  SELECT i.change_id, i.seq, ids.bookingid, i.guestid, i.roomid, i.event_time, i.datecheckin, i.datecheckout,
    rm.pricepernight,
    CASE WHEN i.datecheckin IS NULL OR i.datecheckout IS NULL THEN 'null_date'
         WHEN i.datecheckout <= i.datecheckin THEN 'dates'
         WHEN coalesce(i.status, 'Pending') NOT IN ({_STATUS_LIST}) THEN 'status'
         WHEN rm.roomid IS NULL THEN 'unknown_room'
         WHEN NOT EXISTS (SELECT 1 FROM guest g WHERE g.guestid = i.guestid) THEN 'unknown_guest'
         WHEN NOT EXISTS (SELECT 1 FROM manager m WHERE m.managerid = i.managerid) THEN 'unknown_manager'
         WHEN i.discountid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM discount d WHERE d.discountid = i.discountid)
           THEN 'unknown_discount'
         WHEN EXISTS (SELECT 1 FROM booking b WHERE b.bookingid = ids.bookingid) THEN 'duplicate'
    END AS pre
  FROM ins i JOIN ids ON ids.change_id = i.change_id LEFT JOIN room rm ON rm.roomid = i.roomid),
d AS (
  SELECT *, CASE WHEN pre IS NOT NULL THEN pre
                 WHEN row_number() OVER (PARTITION BY bookingid ORDER BY pre IS NOT NULL, seq, change_id) > 1
                   THEN 'duplicate' END AS reason
  FROM r)
SELECT change_id, bookingid, guestid, roomid,
  CASE WHEN reason IS NULL THEN CAST(datecheckout - datecheckin AS INTEGER) END AS nights,
  CASE WHEN reason IS NULL THEN CAST((datecheckout - datecheckin) * pricepernight AS DECIMAL(10,2)) END AS amount,
  event_time, reason IS NULL AS accepted, reason
FROM d
"""

_UTC_TEXT_SQL = "strftime(CAST(event_time AT TIME ZONE 'UTC' AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f')"

UPDATE_BOOKING_STATUS_SQL = f"""
WITH ch AS (SELECT DISTINCT change_id, seq, bookingid, status, event_time FROM change_feed
            WHERE entity = 'booking' AND op = 'update'),
a AS (SELECT ch.*, (EXISTS (SELECT 1 FROM booking b WHERE b.bookingid = ch.bookingid)
                    AND coalesce(status IN ({_STATUS_LIST}), false)) AS accepted FROM ch)
SELECT change_id, bookingid, status, event_time, accepted,
  CASE WHEN accepted THEN CASE status
    WHEN 'CheckedIn' THEN 'Booking ID ' || bookingid || ' has been checked in on ' || {_UTC_TEXT_SQL}
    WHEN 'CheckedOut' THEN 'Booking ID ' || bookingid || ' has been checked out on ' || {_UTC_TEXT_SQL}
    WHEN 'Cancelled' THEN 'Booking ID ' || bookingid || ' has been cancelled on ' || {_UTC_TEXT_SQL}
    WHEN 'Confirmed' THEN 'Booking ID ' || bookingid || ' has been confirmed on ' || {_UTC_TEXT_SQL}
    WHEN 'Pending' THEN 'Booking ID ' || bookingid || ' is pending as of ' || {_UTC_TEXT_SQL}
  END END AS message
FROM a
"""

UPDATE_ROOM_PRICES_SQL = """
WITH ch AS (SELECT DISTINCT change_id, seq, roomid, new_price FROM change_feed WHERE entity = 'room' AND op = 'update'),
j AS (SELECT ch.*, r.pricepernight AS stored, r.roomid IS NOT NULL AS known
      FROM ch LEFT JOIN room r ON r.roomid = ch.roomid),
a AS (SELECT *, (NOT known OR (new_price IS NOT NULL AND new_price >= 0)) AS accepted FROM j)
SELECT change_id, roomid,
  CASE WHEN known THEN coalesce(last_value(CASE WHEN accepted THEN new_price END IGNORE NULLS) OVER (
    PARTITION BY roomid ORDER BY seq, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), stored)
  END AS old_price,
  new_price, accepted
FROM a
"""

DELETE_GUESTS_SQL = """
WITH req AS (SELECT DISTINCT guestid FROM change_feed WHERE entity = 'guest' AND op = 'delete' AND guestid IS NOT NULL),
g AS (SELECT guestid, firstname, surname,
        EXISTS (SELECT 1 FROM booking b WHERE b.guestid = guest.guestid) AS booked
      FROM guest WHERE guestid IN (SELECT guestid FROM req))
SELECT guestid, firstname, surname, CASE WHEN booked THEN 'refused' ELSE 'deleted' END AS outcome,
  CASE WHEN NOT booked THEN 'Guest with ID ' || guestid || ' and Name ' || firstname || ' ' || surname
    || ' was deleted.' END AS message
FROM g
"""

CONFORM_TYPES_SQL = """
SELECT guestid,
  CASE WHEN passport IS NOT NULL AND length(passport) <= 9 THEN rpad(passport, 9, ' ') ELSE passport END AS passport,
  (passport IS NULL OR length(passport) <= 9) AS accepted,
  CASE WHEN length(passport) > 9 THEN 'passport_length' END AS reason
FROM guest
"""

DERIVE_NIGHTS_SQL = """
SELECT bookingid, guestid, managerid, roomid, discountid, datecheckin, datecheckout,
  CAST(datecheckout - datecheckin AS INTEGER) AS numberofnights, status, promocode, amount
FROM booking
"""
