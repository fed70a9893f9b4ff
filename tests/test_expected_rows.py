"""Lookups, reports, views and prices on one small made-up hotel chain, against rows worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from builders import booking, day, guest, hotel, make_tables, room

from stayspark.operators import lookups, reports
from stayspark.plans import payments, repricing, sql_surface


@pytest.fixture(scope="module")
def t(spark):
    def paid(paymentid, bookingid, amount, status, currency="UAH"):
        return (paymentid, bookingid, "Card", D(amount), currency, status, dt.datetime(2025, 7, 5, 12))

    def stay(bookingid, guestid, roomid, checkin, checkout, status, amount, discountid=None, promocode=None, managerid=1):
        return booking(bookingid, guestid, roomid, checkin, checkout, status, amount, managerid, discountid, promocode)

    first = stay(1, 1, 1, "2025-07-01", "2025-07-05", "Confirmed", "400.00", 1, "SUN")
    return make_tables(
        spark,
        administrator=[(1, "Ora", "Hill", None, "a1", "x"), (2, "Max", "Lee", None, "a2", "x")],
        manager=[(1, 1, "Zed", "Fox", None, "m1", "x"), (2, 1, "Max", "Lee", None, "m2", "x")],
        discount=[(1, D("10.00"), "Regular", None), (2, D("5.00"), "Promocode", None)],
        additionalservice=[(1, "Transfer"), (2, "Breakfast")],
        hotelservice=[(10, 1, 1, D("20.00")), (11, 1, 2, D("7.50"))],
        bookingservice=[(1, 10), (1, 10), (5, 11)],
        hotel=[hotel(1, "Inn", 5, "Kyiv, Main St, 1", 1, "380501112233"), hotel(2, "Inn", 5, "Odesa, Sea St, 2", 2, "0441"),
               hotel(3, "Spa", 4, "kyiv region, Lake, 3", 1, "+3805"), hotel(4, "Lodge", None, "Lviv", 9, "12")],
        room=[room(1, 1, "Standard", 2, "100.00", "Available"), room(2, 1, "Suite", 2, "250.00", "Booked"),
              room(3, 2, "Standard", 2, "99.99", "Available"), room(4, 3, "Deluxe", 2, "250.01", "Available"),
              room(5, 9, "Standard", 2, "150.00", "Available")],
        guest=[guest(1, "Ada", "Stone", None, "1980-05-05"), guest(2, "Eve", "Moss", "Ann", "1992-06-01"), guest(3, "Abe", "Reed", None, None),
               guest(4, "Ian", "Wood", None, "1990-01-01"), guest(5, "Eli", "Penn", None, "1996-01-01")],
        booking=[
            first, first,
            stay(2, 1, 1, "2025-08-10", "2025-08-12", "Confirmed", "200.00", 1, "SUN"),
            stay(3, 1, 3, "2025-06-01", "2025-06-02", "Confirmed", "99.99", 1),
            stay(4, 1, 1, "2025-12-30", "2026-01-02", "CheckedIn", "300.00", 1, "NY"),
            stay(5, 2, 2, "2024-07-10", "2024-07-20", "Cancelled", None, None, "X"),
            stay(6, 2, 5, "2025-03-01", "2025-03-09", "Pending", "400.00"),  # a room of an unknown hotel
            stay(7, 4, 77, None, None, "Confirmed", "10.00"),  # an unknown room
            stay(8, 99, 2, "2025-09-01", "2025-09-08", "CheckedIn", "1750.00", None, "SUN", 2),  # an unknown guest
            stay(9, 1, 2, "2025-10-01", "2025-10-03", "Confirmed", "500.00", 1),
        ],
        payment=[paid(1, 1, "2500.00", "Applied"), paid(2, 2, "2499.99", "Declined", None), paid(3, 5, "9000.00", "Pending", "USD"),
                 paid(4, 7, "1.00", "Declined", "EUR"), paid(5, 77, "3000.00", "Declined")],
    )


ADA, EVE, ABE, IAN, ELI = ("Ada", "Stone"), ("Eve", "Moss"), ("Abe", "Reed"), ("Ian", "Wood"), ("Eli", "Penn")
INFO = {
    1: ("Inn", *ADA, None, "Standard", D("400.00")), 2: ("Inn", *ADA, None, "Standard", D("200.00")), 3: ("Inn", *ADA, None, "Standard", D("99.99")),
    4: ("Inn", *ADA, None, "Standard", D("300.00")), 5: ("Inn", *EVE, "Ann", "Suite", None), 9: ("Inn", *ADA, None, "Suite", D("500.00")),
}
STAYS = {
    1: (day("2025-07-01"), day("2025-07-05"), "Confirmed"), 2: (day("2025-08-10"), day("2025-08-12"), "Confirmed"),
    3: (day("2025-06-01"), day("2025-06-02"), "Confirmed"), 4: (day("2025-12-30"), day("2026-01-02"), "CheckedIn"),
    5: (day("2024-07-10"), day("2024-07-20"), "Cancelled"), 6: (day("2025-03-01"), day("2025-03-09"), "Pending"),
    9: (day("2025-10-01"), day("2025-10-03"), "Confirmed"),
}


def test_managers_are_listed_by_first_name(t):
    assert [tuple(r) for r in lookups.manager_bookings(t).collect()] == [("Max", "Lee", 8, "CheckedIn")] + [
        ("Zed", "Fox", i, status) for i, status in [*((i, STAYS[i][2]) for i in range(1, 7)), (7, "Confirmed"), (9, "Confirmed")]]


def test_repriced_then_discounted_amounts(spark, t, tmp_path):
    got = {r.bookingid: r.amount for r in repricing.reprice_then_discount(spark, t, str(tmp_path)).collect()}
    # In the summer season of 2025: 399.00, 190.00 and 94.99, each less 10 %.
    assert got == {1: D("359.10"), 2: D("171.00"), 3: D("85.49"), 4: D("285.00"), 5: D("2507.50"), 6: D("1200.00"), 7: None, 8: D("1750.00"), 9: D("475.00")}


def test_prices_through_sql_functions(spark, t):
    got = {r.bookingid: (r.total_booking_amount, r.roomtype, r.pricepernight) for r in sql_surface.sql_booking_functions(spark, t).collect()}
    assert got == {
        1: (D("400.00"), "Standard", D("100.00")), 2: (D("200.00"), "Standard", D("100.00")), 3: (D("99.99"), "Standard", D("99.99")),
        4: (D("300.00"), "Standard", D("100.00")), 5: (D("2500.00"), "Suite", D("250.00")), 6: (D("1200.00"), "Standard", D("150.00")),
        8: (D("1750.00"), "Suite", D("250.00")), 9: (D("500.00"), "Suite", D("250.00"))}
    assert [tuple(r) for r in spark.sql("SELECT * FROM guest_bookings(2) ORDER BY bookingid").collect()] == [
        (5, *EVE, *STAYS[5], None), (6, *EVE, *STAYS[6], D("400.00"))]


def test_payments_at_the_rate_of_their_day(spark):
    def paid(paymentid, bookingid, amount, currency, status="Applied", on="2025-07-05"):
        return (paymentid, bookingid, "Card", D(amount), currency, status, dt.datetime.fromisoformat(f"{on} 12:00:00"))

    t = make_tables(spark, booking=[booking(i, amount=a) for i, a in ((1, "100.00"), (2, "100.00"), (3, "100.00"), (4, "100.00"), (5, None), (6, "100.00"))], payment=[
        paid(1, 1, "60.00", "UAH"), paid(2, 1, "1.00", "EUR"), paid(3, 1, "5.00", "UAH", "Declined"),  # 60 + 40
        paid(4, 2, "3.00", "EUR", on="2025-07-08"),  # 3 * 50
        paid(5, 3, "10.00", "UAH"), paid(6, 3, "90.00", "UAH", "Pending"),
        paid(7, 5, "10.00", "UAH"), paid(8, 6, "1.00", "EUR", on="2025-06-30"),  # before the first rate
    ])
    rates = spark.createDataFrame([(1, "EUR", day("2025-07-01"), D("39")), (2, "EUR", day("2025-07-01"), D("40")), (3, "EUR", day("2025-07-07"), D("50"))],
                                  payments.EXCHANGE_RATE_SCHEMA)
    got = payments.reconcile_payments(t, payments.in_home_currency(t.payment, rates)).collect()
    assert {(r.bookingid, r.currency): (r.applied, r.declined, r.pending, r.paid_uah, r.outcome) for r in got} == {
        (1, "UAH"): (60, 5, 0, 100, "paid"), (1, "EUR"): (1, 0, 0, 100, "paid"), (2, "EUR"): (3, 0, 0, 150, "overpaid"),
        (3, "UAH"): (10, 0, 90, 10, "part paid"), (4, None): (0, 0, 0, 0, "unpaid"), (5, "UAH"): (10, 0, 0, 10, None), (6, "EUR"): (1, 0, 0, None, None)}
