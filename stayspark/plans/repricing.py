"""Repricing jobs that publish new booking versions and reports computed on them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stayspark.operators import pricing, reports
from stayspark.plans.publish import publish_price_changes
from stayspark.sources.parquet import read_version, write_version
from stayspark.tables import Tables


def publish_repriced(spark: SparkSession, t: Tables, root: str) -> DataFrame:
    """Write the repriced booking table as a new version under ``root`` and scan it back."""
    return read_version(spark, write_version(pricing.reprice_bookings(t), root, "booking"), "booking")


def publish_discounted(spark: SparkSession, t: Tables, root: str, **season) -> DataFrame:
    """Write the seasonally discounted booking table as a new version under ``root`` and scan it back."""
    out = pricing.apply_seasonal_discount(t, **season)
    return read_version(spark, write_version(out, root, "booking"), "booking")


def reprice_then_discount(spark: SparkSession, t: Tables, root: str, **season) -> DataFrame:
    """Reprice every booking, then discount the season's stays; each stage is its own version.

    The discount stage reads the written repriced version, so a retry of either
    stage starts from the same input and the order (reprice first) is fixed.
    """
    repriced = read_version(spark, write_version(pricing.reprice_bookings(t), root, "booking_repriced"), "booking")
    discounted = pricing.apply_seasonal_discount(t, bookings=repriced, **season)
    return read_version(spark, write_version(discounted, root, "booking_discounted"), "booking")


def reprice_chosen_bookings(spark: SparkSession, t: Tables, root: str, ids: pricing.Ids = None) -> DataFrame:
    """Publish the feed's room prices, then reprice only the bookings of ``ids`` and return the new booking version.

    Without ``ids``, those are the bookings of every known room with an accepted price change.
    """
    prices = publish_price_changes(spark, t, root)
    room = read_version(spark, os.path.join(root, "room"), "room")
    if ids is None:
        changed = room.join(prices.where("accepted"), "roomid", "left_semi").select("roomid")
        ids = t.booking.select("bookingid", "roomid").join(changed, "roomid", "left_semi").select("bookingid")
    return read_version(spark, write_version(pricing.reprice_bookings(t.with_(room=room), ids), root, "booking"), "booking")


def repriced_hotel_revenue(t: Tables, **period) -> DataFrame:
    """Hotel revenue evaluated on freshly repriced amounts instead of the stored ones.

    The period and status filters reach the booking scan, so only the bookings
    that count are priced; loyalty counts still see all bookings.
    """
    bookings = t.bookings_with("guestid", "roomid", "datecheckin", "datecheckout", "status", "amount")
    return reports.hotel_revenue(t, bookings=pricing.at_quoted_amounts(t, bookings), **period)
