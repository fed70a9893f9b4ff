"""Jobs that merge guests, reconcile payments, rehouse stays and reprice chosen bookings."""

import os

import pytest
from builders import booking, guest, make_tables, room
from compare import assert_same

from stayspark import jobs
from stayspark.operators import pricing
from stayspark.plans import guests, payments, rehousing, repricing
from stayspark.tables import Tables

CASES = {
    "merge_duplicate_guests": (jobs.merge_duplicate_guests, guests.MERGE_DUPLICATE_GUESTS_SQL),
    "payment_reconciliation": (jobs.payment_reconciliation, payments.PAYMENT_RECONCILIATION_SQL),
    "reprice_chosen_bookings": (jobs.reprice_chosen_bookings, pricing.REPRICE_CHOSEN_BOOKINGS_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder_name, sf001, odd_dir):
    folder = sf001 if folder_name == "sf0.01" else odd_dir
    job, sql = CASES[name]
    assert_same(job(spark, folder), folder, sql)


def test_merged_guests_merge_no_further(spark, tmp_path):
    t = make_tables(spark, guest=[
        guest(5, email="Ann@x.test ", passport="P1"), guest(3, email="ann@x.test", passport="P2"),
        guest(9, email="other@x.test", passport="P2 "), guest(1, email=" ", passport="p2"), guest(2, email=" ", passport=" "),
    ], booking=[booking(1, guestid=9), booking(1, guestid=9), booking(2, guestid=77), booking(3, guestid=1)])
    root = str(tmp_path / "first")
    persons = guests.merge_duplicate_guests(spark, t, root)
    assert {tuple(r) for r in persons.collect()} == {(5, 3, 3), (3, 3, 3), (9, 3, 3), (1, 1, 1), (2, 2, 1)}
    written = t.with_(guest=spark.read.parquet(f"{root}/guest"), booking=spark.read.parquet(f"{root}/booking"))
    assert sorted((r.bookingid, r.guestid) for r in written.booking.collect()) == [(1, 3), (2, 77), (3, 1)]
    again = guests.merge_duplicate_guests(spark, written, str(tmp_path / "second"))
    assert {tuple(r) for r in again.collect()} == {(3, 3, 1), (1, 1, 1), (2, 2, 1)}


def _rehoused_night_by_night(stays, rooms):
    """The same rules over sets of (room, night)."""
    rooms = {r.roomid: r for r in rooms}
    stays = sorted((s for s in stays if s.roomid in rooms and s.datecheckin and s.datecheckout and s.datecheckin < s.datecheckout
                    and s.status in ("Pending", "Confirmed", "CheckedIn", "CheckedOut")), key=lambda s: s.bookingid)
    nights = lambda s, r: {(r, n) for n in range(s.datecheckin.toordinal(), s.datecheckout.toordinal())}
    taken, out, waiting = set(), set(), []
    for begun in (True, False):
        for s in stays:
            if s.status.startswith("Checked") != begun:
                continue
            if begun or not nights(s, s.roomid) & taken:
                taken |= nights(s, s.roomid)
                out.add((s.bookingid, s.roomid, s.roomid, "kept"))
            else:
                waiting.append(s)
    for s in waiting:
        old = rooms[s.roomid]
        fits = [r.roomid for r in rooms.values() if (r.hotelid, r.roomtype) == (old.hotelid, old.roomtype)
                and r.bedspace >= old.bedspace and r.status != "Maintenance" and not nights(s, r.roomid) & taken]
        new = min(fits, default=None)
        taken |= nights(s, new) if new else set()
        out.add((s.bookingid, s.roomid, new, "moved" if new else "unplaced"))
    return out


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_rehousing_agrees_with_a_night_by_night_search(spark, folder_name, sf0001, odd_dir):
    t = Tables.read(spark, sf0001 if folder_name == "sf0.001" else odd_dir)
    rows = [tuple(r) for r in rehousing.rehouse_double_bookings(t).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == _rehoused_night_by_night(t.booking.distinct().collect(), t.room.collect())


def test_rehousing_moves_and_leaves_unplaced(spark, tmp_path):
    t = make_tables(spark, room=[room(1), room(2, status="Maintenance"), room(3, bedspace=1), room(4), room(5, roomtype="Suite")], booking=[
        booking(1, status="Confirmed"), booking(2, status="CheckedIn"), booking(3, status="Pending"),
        booking(4, checkin="2025-07-05", checkout="2025-07-06"), booking(5, status="Cancelled"), booking(6, roomid=99)])
    rows = rehousing.publish_rehoused(spark, t, str(tmp_path / "run")).collect()
    assert {tuple(r) for r in rows} == {(1, 1, 4, "moved"), (2, 1, 1, "kept"), (3, 1, None, "unplaced"), (4, 1, 1, "kept")}
    written = spark.read.parquet(str(tmp_path / "run" / "booking"))
    assert sorted((r.bookingid, r.roomid) for r in written.collect()) == [(1, 4), (2, 1), (3, 1), (4, 1), (5, 1), (6, 99)]


def test_repricing_every_id_equals_the_full_repricing(spark, sf0001, tmp_path):
    t = Tables.read(spark, sf0001)
    root = str(tmp_path / "run")
    chosen = repricing.reprice_chosen_bookings(spark, t, root, ids=t.booking.select("bookingid"))
    full = pricing.reprice_bookings(t.with_(room=spark.read.parquet(os.path.join(root, "room"))))
    assert sorted(map(tuple, chosen.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)


def test_revenue_filters_reach_the_scan_of_repriced_bookings(spark, sf0001):
    plan = repricing.repriced_hotel_revenue(Tables.read(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    # The line above a scan is its filter; one of the two booking scans is for the loyalty counts.
    filters = [plan[i - 1] for i, line in enumerate(plan) if "Relation [bookingid" in line and "datecheckin" in line]
    assert any("datecheckin" in line and "datecheckout" in line and "Confirmed" in line for line in filters), plan
