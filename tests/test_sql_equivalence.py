"""Each query against its reference SQL, run by DuckDB over the same Parquet files."""

import pytest

from compare import assert_same
from stayspark.operators import changes, lookups, pricing, quality, reports
from stayspark.plans import history, repricing
from stayspark.tables import Tables

CASES = {
    "large_payments": (lookups.large_payments, lookups.LARGE_PAYMENTS_SQL),
    "guests_by_initial": (lookups.guests_by_initial, lookups.GUESTS_BY_INITIAL_SQL),
    "promo_stays": (lookups.promo_stays, lookups.PROMO_STAYS_SQL),
    "guests_min_age": (lookups.guests_min_age, lookups.GUESTS_MIN_AGE_SQL),
    "guests_age_multiple": (lookups.guests_age_multiple, lookups.GUESTS_AGE_MULTIPLE_SQL),
    "arrivals_in_months": (lookups.arrivals_in_months, lookups.ARRIVALS_IN_MONTHS_SQL),
    "rooms_in_price_band": (lookups.rooms_in_price_band, lookups.ROOMS_IN_PRICE_BAND_SQL),
    "hotels_by_phone": (lookups.hotels_by_phone, lookups.HOTELS_BY_PHONE_SQL),
    "admin_hotels": (lookups.admin_hotels, lookups.ADMIN_HOTELS_SQL),
    "rooms_with_hotel": (lookups.rooms_with_hotel, lookups.ROOMS_WITH_HOTEL_SQL),
    "guests_in_booked_rooms": (lookups.guests_in_booked_rooms, lookups.GUESTS_IN_BOOKED_ROOMS_SQL),
    "guests_with_declined_payment": (lookups.guests_with_declined_payment,
                                     lookups.GUESTS_WITH_DECLINED_PAYMENT_SQL),
    "guests_by_location": (lookups.guests_by_location, lookups.GUESTS_BY_LOCATION_SQL),
    "manager_bookings": (lookups.manager_bookings, lookups.MANAGER_BOOKINGS_SQL),
    "guests_without_bookings": (lookups.guests_without_bookings, lookups.GUESTS_WITHOUT_BOOKINGS_SQL),
    "bookings_of_available_rooms": (lookups.bookings_of_available_rooms,
                                    lookups.BOOKINGS_OF_AVAILABLE_ROOMS_SQL),
    "staff_directory": (lookups.staff_directory, lookups.STAFF_DIRECTORY_SQL),
    "top_hotels_in_locations": (lookups.top_hotels_in_locations, lookups.TOP_HOTELS_IN_LOCATIONS_SQL),
    "free_rooms": (lookups.free_rooms, lookups.FREE_ROOMS_SQL),
    "no_show_guests": (lookups.no_show_guests, lookups.NO_SHOW_GUESTS_SQL),
    "period_totals": (reports.period_totals, reports.PERIOD_TOTALS_SQL),
    "hotel_revenue": (reports.hotel_revenue, reports.HOTEL_REVENUE_SQL),
    "repeat_guests": (reports.repeat_guests, reports.REPEAT_GUESTS_SQL),
    "average_booking_amount": (reports.average_booking_amount, reports.AVERAGE_BOOKING_AMOUNT_SQL),
    "number_bookings": (reports.number_bookings, reports.NUMBER_BOOKINGS_SQL),
    "hotel_room_types": (reports.hotel_room_types, reports.HOTEL_ROOM_TYPES_SQL),
    "bookings_by_hotel": (reports.bookings_by_hotel, reports.BOOKINGS_BY_HOTEL_SQL),
    "most_booked_room": (reports.most_booked_room, reports.MOST_BOOKED_ROOM_SQL),
    "frequent_discount_guests": (reports.frequent_discount_guests, reports.FREQUENT_DISCOUNT_GUESTS_SQL),
    "guest_retention": (reports.guest_retention, reports.GUEST_RETENTION_SQL),
    "hotel_occupancy": (reports.hotel_occupancy, reports.HOTEL_OCCUPANCY_SQL),
    "hotel_cancellations": (reports.hotel_cancellations, reports.HOTEL_CANCELLATIONS_SQL),
    "service_charges": (pricing.service_charges, pricing.SERVICE_CHARGES_SQL),
    "loyalty_tiers": (pricing.loyalty_tiers, pricing.LOYALTY_TIERS_SQL),
    "quote_bookings": (pricing.quote_bookings, pricing.QUOTE_BOOKINGS_SQL),
    "reprice_bookings": (pricing.reprice_bookings, pricing.REPRICE_BOOKINGS_SQL),
    "apply_seasonal_discount": (pricing.apply_seasonal_discount, pricing.APPLY_SEASONAL_DISCOUNT_SQL),
    "base_booking_total": (pricing.base_booking_total, pricing.BASE_BOOKING_TOTAL_SQL),
    "room_type_and_price": (pricing.room_type_and_price, pricing.ROOM_TYPE_AND_PRICE_SQL),
    "guest_bookings": (pricing.guest_bookings, pricing.GUEST_BOOKINGS_SQL),
    "guest_loyalty_report": (pricing.guest_loyalty_report, pricing.GUEST_LOYALTY_REPORT_SQL),
    "repriced_hotel_revenue": (repricing.repriced_hotel_revenue, pricing.REPRICED_HOTEL_REVENUE_SQL),
    "check_not_null": (quality.check_not_null, quality.CHECK_NOT_NULL_SQL),
    "check_domains": (quality.check_domains, quality.CHECK_DOMAINS_SQL),
    "check_ranges": (quality.check_ranges, quality.CHECK_RANGES_SQL),
    "check_adult": (quality.check_adult, quality.CHECK_ADULT_SQL),
    "check_unique": (quality.check_unique, quality.CHECK_UNIQUE_SQL),
    "check_foreign_keys": (quality.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    "validate_hotel_tables": (quality.validate_hotel_tables, quality.VALIDATE_HOTEL_TABLES_SQL),
    "assign_ids": (changes.assign_ids, changes.ASSIGN_IDS_SQL),
    "admit_bookings": (changes.admit_bookings, changes.ADMIT_BOOKINGS_SQL),
    "update_booking_status": (changes.update_booking_status, changes.UPDATE_BOOKING_STATUS_SQL),
    "update_room_prices": (changes.update_room_prices, changes.UPDATE_ROOM_PRICES_SQL),
    "delete_guests": (changes.delete_guests, changes.DELETE_GUESTS_SQL),
    "booking_status_history": (lambda t: history.status_periods(t, changes.admit_decisions(t)),
                               history.BOOKING_STATUS_HISTORY_SQL),
    "conform_types": (changes.conform_types, changes.CONFORM_TYPES_SQL),
    "derive_nights": (lambda t: changes.derive_nights(t.booking), changes.DERIVE_NIGHTS_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder_name, sf001, odd_dir):
    folder = sf001 if folder_name == "sf0.01" else odd_dir
    op, sql = CASES[name]
    assert_same(op(Tables.read(spark, folder)), folder, sql)


def test_guest_room_pairs_matches_sql(spark, sf0001):
    assert_same(lookups.guest_room_pairs(Tables.read(spark, sf0001)), sf0001, lookups.GUEST_ROOM_PAIRS_SQL)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_sorted_listings_keep_their_order(spark, folder_name, sf001, odd_dir):
    folder = sf001 if folder_name == "sf0.01" else odd_dir
    t = Tables.read(spark, folder)
    assert_same(lookups.manager_bookings(t), folder, lookups.MANAGER_BOOKINGS_SQL, ordered_by=1)
    rows = reports.bookings_by_hotel(t).collect()
    keys = [(r.title, r.amount is not None, -(r.amount or 0)) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0].encode("utf-8"), k[1], k[2]))
