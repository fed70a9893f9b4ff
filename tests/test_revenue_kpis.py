"""Monthly revenue KPIs per hotel against a night-by-night computation in plain Python."""

import datetime as dt
import math
import os
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from builders import booking, hotel, make_tables, room

from stayspark.operators import reports
from stayspark.tables import Tables


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _cents(q: Fraction) -> Decimal:
    """Round half up to cents (the values here are never negative)."""
    return Decimal(math.floor(q * 100 + Fraction(1, 2))) / 100


def night_by_night(bookings, rooms, hotels):
    """Walk every booked night of every stay once per booking id."""
    once = {b["bookingid"]: b for b in bookings}
    hotel_of = {r["roomid"]: r["hotelid"] for r in rooms}
    titles = {h["hotelid"]: h["title"] for h in hotels}
    capacity = defaultdict(int)
    for r in rooms:
        if r["hotelid"] in titles:
            capacity[r["hotelid"]] += 1
    booked, priced, revenue = defaultdict(int), defaultdict(int), defaultdict(Fraction)
    for b in once.values():
        cin, cout = b["datecheckin"], b["datecheckout"]
        if b["status"] not in reports.OCCUPYING_STATUSES or cin is None or cout is None or cout <= cin:
            continue
        hid = hotel_of.get(b["roomid"])
        if hid not in titles:
            continue
        stay = (cout - cin).days
        ok = b["amount"] is not None and b["amount"] >= 0
        day = cin
        while day < cout:
            key = (hid, day.replace(day=1))
            booked[key] += 1
            if ok:
                priced[key] += 1
                revenue[key] += Fraction(b["amount"]) / stay
            day += dt.timedelta(days=1)
    out = {}
    for (hid, month), n in booked.items():
        days = ((month.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - month).days
        room_nights = capacity[hid] * days
        rev = _cents(revenue[(hid, month)])
        adr = _cents(Fraction(rev) / priced[(hid, month)]) if priced[(hid, month)] else None
        out[(hid, month)] = (titles[hid], capacity[hid], n, priced[(hid, month)], room_nights, rev, adr,
                             _cents(Fraction(rev) / room_nights))
    return out


def _spark_kpis(df):
    return {(r.hotelid, r.month): (r.title, r.rooms, r.booked_nights, r.priced_nights, r.room_nights, r.revenue,
                                   r.adr, r.revpar) for r in df.collect()}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_revpar_equals_night_by_night(spark, folder_name, sf001, odd_dir):
    folder = sf001 if folder_name == "sf0.01" else odd_dir
    want = night_by_night(_rows(folder, "booking"), _rows(folder, "room"), _rows(folder, "hotel"))
    got = _spark_kpis(reports.hotel_revpar(Tables.read(spark, folder)))
    assert got == want


def test_revpar_spreads_amounts_over_nights(spark):
    t = make_tables(
        spark,
        hotel=[hotel(1)],
        room=[room(1, hotelid=1), room(2, hotelid=1)],
        booking=[
            booking(1, roomid=1, checkin="2025-01-31", checkout="2025-02-03", amount="100.01"),  # 1 + 2 nights
            booking(2, roomid=2, checkin="2025-02-10", checkout="2025-02-12", amount=None),
            booking(3, roomid=2, checkin="2025-01-05", checkout="2025-01-06", amount="-10.00"),
        ],
    )
    got = _spark_kpis(reports.hotel_revpar(t))
    jan, feb = got[(1, dt.date(2025, 1, 1))], got[(1, dt.date(2025, 2, 1))]
    assert jan[2:] == (2, 1, 62, Decimal("33.34"), Decimal("33.34"), Decimal("0.54"))
    assert feb[2:] == (4, 2, 56, Decimal("66.67"), Decimal("33.34"), Decimal("1.19"))
    clipped = _spark_kpis(reports.hotel_revpar(t, start=dt.date(2025, 2, 1), end=dt.date(2025, 2, 28)))
    assert list(clipped) == [(1, dt.date(2025, 2, 1))] and clipped[(1, dt.date(2025, 2, 1))][5] == Decimal("66.67")
