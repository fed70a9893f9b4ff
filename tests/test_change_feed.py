"""The whole change feed applied as one batch, against a change-by-change replay in plain Python."""

import os

import pyarrow.parquet as pq
import pytest
from builders import D, booking, change, day, guest, make_tables, room
from compare import spark_rows
from pyspark.errors import AnalysisException

from stayspark.plans.publish import publish_change_feed
from stayspark.schema import BOOKING_STATUSES, CHANGE_FEED_SCHEMA, SCHEMAS
from stayspark.tables import Tables
from stayspark.session import new_run_dir

MANAGER = [(1, 1, "Ivan", "Koval", None, "ikoval", "ab12")]
DISCOUNT = [(1, D("10.00"), "Student", None)]

STORED = [
    booking(10, guestid=1, roomid=1),
    booking(10, guestid=1, roomid=1),  # a re-sent copy
    booking(11, guestid=2, roomid=2, status="Pending"),
]
ROOMS = [room(1, price="100.00"), room(2, price="80.50"), room(3, price="60.00")]
GUESTS = [guest(g, firstname=f"G{g}") for g in (1, 2, 3, 4, 5, 6)]

FEED = [
    # inserts: supplied id, missing ids, a replay, every rejection reason, a duplicate pair
    change(1, 1, "booking", "insert", bookingid=20, guestid=3, managerid=1, roomid=1,
           datecheckin="2025-08-01", datecheckout="2025-08-04"),
    change(1, 1, "booking", "insert", bookingid=20, guestid=3, managerid=1, roomid=1,
           datecheckin="2025-08-01", datecheckout="2025-08-04"),
    change(2, 2, "booking", "insert", guestid=4, managerid=1, roomid=2, status="Confirmed",
           datecheckin="2025-09-01", datecheckout="2025-09-03", amount="1.00"),
    change(3, 3, "booking", "insert", guestid=4, managerid=1, roomid=2, datecheckin="2025-09-05"),
    change(4, 4, "booking", "insert", bookingid=21, guestid=4, managerid=1, roomid=2,
           datecheckin="2025-09-05", datecheckout="2025-09-05"),
    change(5, 5, "booking", "insert", bookingid=21, guestid=4, managerid=1, roomid=2, status="confirmed",
           datecheckin="2025-09-05", datecheckout="2025-09-06"),
    change(6, 6, "booking", "insert", bookingid=21, guestid=4, managerid=1, roomid=99,
           datecheckin="2025-09-05", datecheckout="2025-09-06"),
    change(7, 7, "booking", "insert", bookingid=21, guestid=99, managerid=1, roomid=2,
           datecheckin="2025-09-05", datecheckout="2025-09-06"),
    change(8, 8, "booking", "insert", bookingid=21, guestid=4, managerid=9, roomid=2,
           datecheckin="2025-09-05", datecheckout="2025-09-06"),
    change(9, 9, "booking", "insert", bookingid=21, guestid=4, managerid=1, roomid=2, discountid=7,
           datecheckin="2025-09-05", datecheckout="2025-09-06"),
    change(10, 10, "booking", "insert", bookingid=10, guestid=4, managerid=1, roomid=2,
           datecheckin="2025-09-05", datecheckout="2025-09-06"),
    change(11, 11, "booking", "insert", bookingid=21, guestid=4, managerid=1, roomid=3, discountid=1,
           datecheckin="2025-10-01", datecheckout="2025-10-08", promocode="AUTUMN"),
    change(12, 12, "booking", "insert", bookingid=21, guestid=5, managerid=1, roomid=3,
           datecheckin="2025-10-01", datecheckout="2025-10-02"),
    change(13, 31, "booking", "insert", bookingid=15, guestid=3, managerid=1, roomid=1, status="",
           datecheckin="2025-11-01", datecheckout="2025-11-02"),
    # status changes: stored and admitted bookings, too early, invalid, unknown, repeated
    change(20, 13, "booking", "update", bookingid=10, status="CheckedIn"),
    change(21, 14, "booking", "update", bookingid=10, status="CheckedIn"),
    change(22, 15, "booking", "update", bookingid=11, status="Cancelled "),
    change(23, 16, "booking", "update", bookingid=21, status="Confirmed"),
    change(24, 0, "booking", "update", bookingid=20, status="Cancelled"),
    change(25, 17, "booking", "update", bookingid=404, status="Confirmed"),
    change(26, 18, "booking", "update", bookingid=10, status=None),
    change(27, 19, "booking", "update", bookingid=10, status="CheckedOut"),
    # price changes: several on one room, refused values, an unknown room
    change(30, 20, "room", "update", roomid=1, new_price="120.00"),
    change(31, 21, "room", "update", roomid=1, new_price="-5.00"),
    change(32, 22, "room", "update", roomid=1, new_price=None),
    change(33, 23, "room", "update", roomid=2, new_price="0.00"),
    change(34, 24, "room", "update", roomid=77, new_price="-1.00"),
    change(35, 25, "room", "update", roomid=1, new_price="130.00"),
    # deletions: booked guest, booked only later, booked earlier from the feed, free, repeated, unknown
    change(40, 26, "guest", "delete", guestid=1),
    change(41, 0, "guest", "delete", guestid=5),
    change(42, 27, "guest", "delete", guestid=4),
    change(43, 28, "guest", "delete", guestid=6),
    change(44, 29, "guest", "delete", guestid=6),
    change(45, 30, "guest", "delete", guestid=404),
]

# column positions in the builder tuples
B_ID, B_GUEST, B_STATUS = 0, 1, 7
F_ID, F_SEQ, F_ENTITY, F_OP = 0, 5, 3, 4
VALUE_COLS = ["bookingid", "guestid", "managerid", "roomid", "discountid", "datecheckin", "datecheckout",
              "status", "promocode", "amount", "new_price"]


def _values(row) -> dict:
    return dict(zip(VALUE_COLS, row[6:]))


def replay(stored, rooms, guests, feed, managers=MANAGER, discounts=DISCOUNT):
    """Apply the distinct changes one at a time in (seq, change_id) order."""
    manager_ids, discount_ids = {m[0] for m in managers}, {d[0] for d in discounts}
    changes = sorted({r[F_ID]: r for r in feed}.values(), key=lambda r: (r[F_SEQ], r[F_ID]))
    bookings = {r[B_ID]: list(r) for r in stored}
    prices = {r[0]: r[4] for r in rooms}
    stored_prices = dict(prices)
    guest_ids = {g[0] for g in guests}
    inserts = [r for r in changes if (r[F_ENTITY], r[F_OP]) == ("booking", "insert")]
    # ids for inserts without one continue after the largest id stored or supplied anywhere in the feed
    top = max([*bookings, *[_values(r)["bookingid"] or 0 for r in inserts]])
    new_ids = {r[F_ID]: top + k for k, r in enumerate((r for r in inserts if _values(r)["bookingid"] is None), 1)}
    booked_guests = {r[B_GUEST] for r in stored}
    deleted, decided_guests = set(), set()
    for r in changes:
        v, kind = _values(r), (r[F_ENTITY], r[F_OP])
        if kind == ("booking", "insert"):
            bid = new_ids[r[F_ID]] if v["bookingid"] is None else v["bookingid"]
            # only a missing status takes the default; an empty one is kept and refused
            status = "Pending" if v["status"] is None else v["status"]
            ok = (v["datecheckin"] is not None and v["datecheckout"] is not None
                  and v["datecheckout"] > v["datecheckin"] and status in BOOKING_STATUSES
                  and v["roomid"] in prices and v["guestid"] in guest_ids
                  and v["managerid"] in manager_ids
                  and (v["discountid"] is None or v["discountid"] in discount_ids)
                  and bid not in bookings)
            if ok:
                n = (v["datecheckout"] - v["datecheckin"]).days
                # admissions are priced with the stored nightly price
                price = stored_prices[v["roomid"]]
                bookings[bid] = [bid, v["guestid"], v["managerid"], v["roomid"], v["discountid"], v["datecheckin"],
                                 v["datecheckout"], status, v["promocode"], (n * price).quantize(D("0.01"))]
                booked_guests.add(v["guestid"])
        elif kind == ("booking", "update"):
            if v["bookingid"] in bookings and v["status"] in BOOKING_STATUSES:
                bookings[v["bookingid"]][B_STATUS] = v["status"]
        elif kind == ("room", "update"):
            if v["roomid"] in prices and v["new_price"] is not None and v["new_price"] >= 0:
                prices[v["roomid"]] = v["new_price"]
        elif kind == ("guest", "delete"):
            g = v["guestid"]
            if g in guest_ids and g not in decided_guests:
                decided_guests.add(g)
                if g not in booked_guests:
                    deleted.add(g)
    final_rooms = [(r[0], r[1], r[2], r[3], prices[r[0]], r[5]) for r in rooms]
    final_guests = [g for g in guests if g[0] not in deleted]
    return [tuple(b) for b in bookings.values()], final_rooms, final_guests


@pytest.fixture(scope="module")
def published(spark):
    t = make_tables(spark, booking=STORED, room=ROOMS, guest=GUESTS, manager=MANAGER, discount=DISCOUNT,
                    change_feed=FEED)
    root = new_run_dir(spark, "change-feed-test")
    return publish_change_feed(spark, t, root), root


def _rows(df):
    return sorted(spark_rows(df)[1], key=repr)


def _expected(spark, rows, name):
    t = make_tables(spark, **{name: rows})
    return _rows(getattr(t, name))


def test_final_tables_equal_the_replay(spark, published):
    booking_table, root = published
    want_bookings, want_rooms, want_guests = replay(STORED, ROOMS, GUESTS, FEED)
    assert _rows(booking_table) == _expected(spark, want_bookings, "booking")
    assert _rows(spark.read.parquet(os.path.join(root, "room"))) == _expected(spark, want_rooms, "room")
    assert _rows(spark.read.parquet(os.path.join(root, "guest"))) == _expected(spark, want_guests, "guest")


def test_new_ids_and_statuses(spark, published):
    booking_table, _ = published
    got = {r["bookingid"]: r for r in booking_table.collect()}
    # two id-less inserts: the first is admitted with an id after the largest supplied one (21)
    assert got[22]["status"] == "Confirmed" and got[22]["amount"] == D("161.00")
    assert 23 not in got and 15 not in got  # an empty status is not a missing one
    # the status change at seq 0 predates the admission of booking 20 and is refused
    assert got[20]["status"] == "Pending"
    assert got[10]["status"] == "CheckedOut" and got[11]["status"] == "Pending"
    assert got[21]["datecheckin"] == day("2025-10-01") and got[21]["amount"] == D("420.00")


def test_outputs_partition_the_feed(spark, published):
    _, root = published

    def count(name):
        return spark.read.parquet(os.path.join(root, name)).count()

    distinct = {(r[F_ENTITY], r[F_OP], r[F_ID]) for r in FEED}
    inserts = sum(1 for k in distinct if k[:2] == ("booking", "insert"))
    statuses = sum(1 for k in distinct if k[:2] == ("booking", "update"))
    assert count("booking_insert_audit") + count("booking_insert_rejected") == inserts
    assert count("booking_status_audit") + count("booking_status_rejected") == statuses
    assert count("room_price_audit") == sum(1 for k in distinct if k[:2] == ("room", "update"))
    assert count("guest_deletion_audit") == 2 and count("guest_deletion_rejected") == 2


def test_rerun_is_a_new_version(spark, published):
    _, root = published
    t = make_tables(spark, booking=STORED, room=ROOMS, guest=GUESTS, manager=MANAGER, discount=DISCOUNT,
                    change_feed=FEED)
    with pytest.raises(AnalysisException):
        publish_change_feed(spark, t, root)
    # the first version stays whole after the refused rewrite
    assert spark.read.parquet(os.path.join(root, "booking")).count() == len(replay(STORED, ROOMS, GUESTS, FEED)[0])


def _tuples(folder, name, schema):
    cols = schema.fieldNames()
    return [tuple(r[c] for c in cols) for r in pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()]


@pytest.mark.parametrize("folder_name", ["odd", "sf0.01"])
def test_whole_feed_equals_the_replay(spark, folder_name, odd_dir, sf001):
    folder = odd_dir if folder_name == "odd" else sf001
    rows = {name: _tuples(folder, name, SCHEMAS[name]) for name in ("booking", "room", "guest", "manager", "discount")}
    feed = _tuples(folder, "change_feed", CHANGE_FEED_SCHEMA)
    want_bookings, want_rooms, want_guests = replay(rows["booking"], rows["room"], rows["guest"], feed,
                                                    rows["manager"], rows["discount"])
    root = new_run_dir(spark, "change-feed-replay")
    booking_table = publish_change_feed(spark, Tables.read(spark, folder), root)
    assert _rows(booking_table) == _expected(spark, want_bookings, "booking")
    assert _rows(spark.read.parquet(os.path.join(root, "room"))) == _expected(spark, want_rooms, "room")
    assert _rows(spark.read.parquet(os.path.join(root, "guest"))) == _expected(spark, want_guests, "guest")
