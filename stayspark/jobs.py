"""Runnable jobs: each takes a session and the folder holding the tables.

Every function reads the whole data set in ``folder`` (``<table>.parquet``
files) with the declared schemas and returns the job's result as a lazy
DataFrame, with the default parameters of the underlying operator. Jobs that
also publish tables write them under a fresh folder of the cluster's shared
root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayspark.operators import changes, demand, lookups, pricing, quality, reports, views
from stayspark.plans import guests, history, notices, payments, publish, rehousing, repricing, sql_surface
from stayspark.session import new_run_dir
from stayspark.sources.parquet import read_version, write_version
from stayspark.streaming import feed as streams
from stayspark.tables import Tables


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables.read(spark, folder)


# Lookups
def large_payments(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.large_payments(_t(spark, folder))


def guests_by_initial(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.guests_by_initial(_t(spark, folder))


def promo_stays(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.promo_stays(_t(spark, folder))


def guests_min_age(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.guests_min_age(_t(spark, folder))


def guests_age_multiple(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.guests_age_multiple(_t(spark, folder))


def arrivals_in_months(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.arrivals_in_months(_t(spark, folder))


def rooms_in_price_band(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.rooms_in_price_band(_t(spark, folder))


def hotels_by_phone(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.hotels_by_phone(_t(spark, folder))


def admin_hotels(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.admin_hotels(_t(spark, folder))


def rooms_with_hotel(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.rooms_with_hotel(_t(spark, folder))


def guests_in_booked_rooms(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.guests_in_booked_rooms(_t(spark, folder))


def guests_with_declined_payment(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.guests_with_declined_payment(_t(spark, folder))


def guest_room_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.guest_room_pairs(_t(spark, folder))


def guests_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.guests_by_location(_t(spark, folder))


def manager_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.manager_bookings(_t(spark, folder))


def guests_without_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.guests_without_bookings(_t(spark, folder))


def bookings_of_available_rooms(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.bookings_of_available_rooms(_t(spark, folder))


def staff_directory(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.staff_directory(_t(spark, folder))


def top_hotels_in_locations(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.top_hotels_in_locations(_t(spark, folder))


def free_rooms(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.free_rooms(_t(spark, folder))


def no_show_guests(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.no_show_guests(_t(spark, folder))


# Reports
def period_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.period_totals(_t(spark, folder))


def hotel_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hotel_revenue(_t(spark, folder))


def repeat_guests(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeat_guests(_t(spark, folder))


def average_booking_amount(spark: SparkSession, folder: str) -> DataFrame:
    return reports.average_booking_amount(_t(spark, folder))


def number_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return reports.number_bookings(_t(spark, folder))


def hotel_room_types(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hotel_room_types(_t(spark, folder))


def bookings_by_hotel(spark: SparkSession, folder: str) -> DataFrame:
    return reports.bookings_by_hotel(_t(spark, folder))


def most_booked_room(spark: SparkSession, folder: str) -> DataFrame:
    return reports.most_booked_room(_t(spark, folder))


def hotel_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hotel_occupancy(_t(spark, folder))


def hotel_revpar(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hotel_revpar(_t(spark, folder))


def hotel_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hotel_cancellations(_t(spark, folder))


def guest_retention(spark: SparkSession, folder: str) -> DataFrame:
    return reports.guest_retention(_t(spark, folder))


def frequent_discount_guests(spark: SparkSession, folder: str) -> DataFrame:
    return reports.frequent_discount_guests(_t(spark, folder))


# Views
def booking_info(spark: SparkSession, folder: str) -> DataFrame:
    return views.booking_info(_t(spark, folder))


def booking_info_extended(spark: SparkSession, folder: str) -> DataFrame:
    return views.booking_info_extended(_t(spark, folder))


def client_booking_history(spark: SparkSession, folder: str) -> DataFrame:
    return views.client_booking_history(_t(spark, folder))


# Pricing
def service_charges(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.service_charges(_t(spark, folder))


def loyalty_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.loyalty_tiers(_t(spark, folder))


def quote_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.quote_bookings(_t(spark, folder))


def base_booking_total(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.base_booking_total(_t(spark, folder))


def room_type_and_price(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.room_type_and_price(_t(spark, folder))


def guest_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.guest_bookings(_t(spark, folder))


def guest_loyalty_report(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.guest_loyalty_report(_t(spark, folder))


def reprice_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Reprice every booking and publish the result as a new booking version."""
    return repricing.publish_repriced(spark, _t(spark, folder), new_run_dir(spark, "reprice_bookings"))


def apply_seasonal_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Discount the summer stays and publish the result as a new booking version."""
    return repricing.publish_discounted(spark, _t(spark, folder), new_run_dir(spark, "apply_seasonal_discount"))


def reprice_then_discount(spark: SparkSession, folder: str) -> DataFrame:
    return repricing.reprice_then_discount(spark, _t(spark, folder), new_run_dir(spark, "reprice_then_discount"))


def repriced_hotel_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return repricing.repriced_hotel_revenue(_t(spark, folder))


# Validation and loading
def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(_t(spark, folder))


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_domains(_t(spark, folder))


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_ranges(_t(spark, folder))


def check_adult(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_adult(_t(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(_t(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(_t(spark, folder))


def validate_hotel_tables(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_hotel_tables(_t(spark, folder))


def load_hotel_tables(spark: SparkSession, folder: str) -> DataFrame:
    return publish.load_hotel_tables(spark, _t(spark, folder), new_run_dir(spark, "load_hotel_tables"))


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    return changes.conform_types(_t(spark, folder))


def derive_nights(spark: SparkSession, folder: str) -> DataFrame:
    return changes.derive_nights(_t(spark, folder).booking)


def table_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    return publish.table_roundtrip(spark, _t(spark, folder), new_run_dir(spark, "table_roundtrip"))


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return publish.csv_ingest(spark, _t(spark, folder), new_run_dir(spark, "csv_ingest"))


# Change feed
def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    return changes.assign_ids(_t(spark, folder))


def admit_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return publish.publish_admissions(spark, _t(spark, folder), new_run_dir(spark, "admit_bookings"))


def update_booking_status(spark: SparkSession, folder: str) -> DataFrame:
    return publish.publish_status_changes(spark, _t(spark, folder), new_run_dir(spark, "update_booking_status"))


def update_room_prices(spark: SparkSession, folder: str) -> DataFrame:
    return publish.publish_price_changes(spark, _t(spark, folder), new_run_dir(spark, "update_room_prices"))


def delete_guests(spark: SparkSession, folder: str) -> DataFrame:
    return publish.publish_guest_deletions(spark, _t(spark, folder), new_run_dir(spark, "delete_guests"))


def apply_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    return publish.publish_change_feed(spark, _t(spark, folder), new_run_dir(spark, "apply_change_feed"))


def booking_status_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.publish_status_history(spark, _t(spark, folder), new_run_dir(spark, "booking_status_history"))


def reprice_chosen_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Publish new room prices and reprice the bookings of those rooms."""
    return repricing.reprice_chosen_bookings(spark, _t(spark, folder), new_run_dir(spark, "reprice_chosen_bookings"))


def merge_duplicate_guests(spark: SparkSession, folder: str) -> DataFrame:
    return guests.merge_duplicate_guests(spark, _t(spark, folder), new_run_dir(spark, "merge_duplicate_guests"))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Payments against booking amounts, at the rates of ``exchange_rate.parquet``."""
    rates = spark.read.schema(payments.EXCHANGE_RATE_SCHEMA).parquet(f"{folder}/exchange_rate.parquet")
    return payments.publish_reconciliation(spark, _t(spark, folder), rates, new_run_dir(spark, "payment_reconciliation"))


def rehouse_double_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return rehousing.publish_rehoused(spark, _t(spark, folder), new_run_dir(spark, "rehouse_double_bookings"))


def notice_log(spark: SparkSession, folder: str) -> DataFrame:
    return notices.publish_notices(spark, _t(spark, folder), new_run_dir(spark, "notice_log"))


# Demand
def hotel_peak_nights(spark: SparkSession, folder: str) -> DataFrame:
    return demand.hotel_peak_nights(_t(spark, folder))


def cancellation_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Survival of the bookings admitted from the feed; open ones are seen until its newest change."""
    t = _t(spark, folder)
    periods = history.publish_status_history(spark, t, new_run_dir(spark, "cancellation_curve"))
    return demand.cancellation_curve(periods, t.change_feed.select(F.max("event_time")).scalar())


def distinct_guests(spark: SparkSession, folder: str) -> DataFrame:
    """Different guests per month, hotel and city, from summaries written under a fresh folder."""
    t = _t(spark, folder)
    path = f"{new_run_dir(spark, 'distinct_guests')}/guest_summaries"
    return demand.distinct_guests(demand.update_guest_summaries(spark, t, path), t.hotel)


def occupancy_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast for 2026; the booked nights per month are written first, as several steps read them."""
    t = _t(spark, folder)
    path = write_version(demand.hotel_month_nights(t), new_run_dir(spark, "occupancy_forecast"), "hotel_month_nights")
    return demand.occupancy_forecast(t, read_version(spark, path))


# Streaming over the change feed
def _feed(folder: str) -> str:
    return f"{folder.rstrip('/')}/change_feed.parquet"


def stream_status_notices(spark: SparkSession, folder: str) -> DataFrame:
    return streams.stream_status_notices(spark, _t(spark, folder), _feed(folder),
                                         new_run_dir(spark, "stream_status_notices"))


def stream_guest_deletions(spark: SparkSession, folder: str) -> DataFrame:
    return streams.stream_guest_deletions(spark, _t(spark, folder), _feed(folder),
                                          new_run_dir(spark, "stream_guest_deletions"))


def stream_room_price_audit(spark: SparkSession, folder: str) -> DataFrame:
    return streams.stream_room_price_audit(spark, _t(spark, folder), _feed(folder),
                                           new_run_dir(spark, "stream_room_price_audit"))


def stream_admit_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return streams.stream_admit_bookings(spark, _t(spark, folder), _feed(folder),
                                         new_run_dir(spark, "stream_admit_bookings"))


def booking_change_stream(spark: SparkSession, folder: str) -> DataFrame:
    return streams.booking_change_stream(spark, _t(spark, folder), _feed(folder),
                                         new_run_dir(spark, "booking_change_stream"))


# SQL surface
def sql_booking_functions(spark: SparkSession, folder: str) -> DataFrame:
    return sql_surface.sql_booking_functions(spark, _t(spark, folder))
