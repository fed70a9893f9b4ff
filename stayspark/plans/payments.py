"""Payments of every booking against its amount, with foreign currencies at the day's exchange rate."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayspark.sources.parquet import read_version, write_side_by_side, write_version
from stayspark.tables import Tables

HOME_CURRENCY = "UAH"
SUM = T.DecimalType(24, 2)
EXCHANGE_RATE_SCHEMA = "rateid bigint, currency string, ratedate date, rate decimal(18,6)"


def in_home_currency(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """``payments`` plus ``uah``: the amount at the latest rate on or before the payment's day; NULL without one.

    Rates are spread to one row per currency and day, so payments find theirs
    by an equal key. Days after the last rate take that of the last day. The
    latest correction (the largest rateid) of a day's rate counts.
    """
    last = rates.agg(F.max("ratedate")).scalar()
    following = F.lead("ratedate").over(Window.partitionBy("currency").orderBy("ratedate"))
    daily = (
        rates.groupBy("currency", "ratedate").agg(F.max_by("rate", "rateid").alias("_rate"))
        .withColumn("_until", F.coalesce(F.date_sub(following, 1), last))
        .select("currency", F.explode(F.sequence("ratedate", "_until")).alias("_day"), "_rate"))
    priced = payments.withColumn("_day", F.least(F.to_date("paymenttime"), last)).join(daily, ["currency", "_day"], "left")
    uah = F.when(F.col("currency") == HOME_CURRENCY, F.col("amount").cast(SUM)).otherwise((F.col("amount") * F.col("_rate")).cast(SUM))
    return priced.select(*payments.columns, uah.alias("uah"))


def reconcile_payments(t: Tables, payments: DataFrame) -> DataFrame:
    """One row per booking and currency of its ``payments`` (with ``uah``), telling whether the booking is paid.

    Sums per status are in the payment's currency; ``paid_uah`` is the total of
    all Applied payments of the booking, NULL if one of them has no rate.
    """
    applied = F.col("status") == "Applied"
    total = lambda status: F.coalesce(F.sum(F.when(F.col("status") == status, F.col("amount"))), F.lit(0)).cast(SUM)
    sums = payments.groupBy("bookingid", "currency").agg(
        total("Applied").alias("applied"), total("Declined").alias("declined"), total("Pending").alias("pending"),
        F.sum(F.when(applied, F.col("uah"))).alias("_uah"), F.count_if(applied & F.col("uah").isNull()).alias("_unrated"))
    whole = Window.partitionBy("bookingid")
    sums = sums.withColumn("_paid", F.when(F.sum("_unrated").over(whole) == 0, F.coalesce(F.sum("_uah").over(whole), F.lit(0))))
    paid = F.when(F.col("applied").isNull(), F.lit(0)).otherwise(F.col("_paid")).cast(SUM)
    none = F.lit(0).cast(SUM)
    amount, paid_uah = F.col("booking_amount"), F.col("paid_uah")
    return t.bookings_with("amount").withColumnRenamed("amount", "booking_amount").join(sums, "bookingid", "left").select(
        "bookingid", "currency", *[F.coalesce(c, none).alias(c) for c in ("applied", "declined", "pending")],
        "booking_amount", paid.alias("paid_uah")).withColumn(
        "outcome", F.when(amount.isNull() | paid_uah.isNull(), F.lit(None)).when(paid_uah == amount, "paid")
        .when(paid_uah > amount, "overpaid").when(paid_uah > 0, "part paid").otherwise("unpaid"))


def publish_reconciliation(spark: SparkSession, t: Tables, rates: DataFrame, root: str) -> DataFrame:
    """Write the reconciliation and two follow-up tables: payments of unknown bookings, Applied ones without a rate."""
    payments = in_home_currency(t.payment, rates)
    outputs = {
        "payment_reconciliation": reconcile_payments(t, payments),
        "payment_unknown_booking": t.payment.join(t.booking.select("bookingid"), "bookingid", "left_anti").select(*t.payment.columns),
        "payment_without_rate": payments.where("status = 'Applied' and uah is null").drop("uah"),
    }
    paths = write_side_by_side({name: partial(write_version, df, root, name) for name, df in outputs.items()})
    return read_version(spark, paths["payment_reconciliation"])


PAYMENT_RECONCILIATION_SQL = """
WITH rates AS (SELECT currency, ratedate, arg_max(rate, rateid) AS rate FROM exchange_rate GROUP BY currency, ratedate),
p AS (SELECT p.*, CAST(CASE WHEN p.currency = 'UAH' THEN p.amount ELSE CAST(p.amount * r.rate AS DECIMAL(24,2)) END AS DECIMAL(24,2)) AS uah
      FROM payment p ASOF LEFT JOIN rates r ON p.currency = r.currency AND CAST(p.paymenttime AS DATE) >= r.ratedate),
paid AS (SELECT bookingid, CASE WHEN count(*) = count(uah) THEN sum(uah) END AS uah FROM p WHERE status = 'Applied' GROUP BY bookingid),
per AS (SELECT bookingid, currency, sum(amount) FILTER (status = 'Applied') AS applied,
          sum(amount) FILTER (status = 'Declined') AS declined, sum(amount) FILTER (status = 'Pending') AS pending
        FROM payment GROUP BY bookingid, currency),
j AS (SELECT b.bookingid, per.currency, coalesce(applied, 0) AS applied, coalesce(declined, 0) AS declined,
        coalesce(pending, 0) AS pending, b.amount AS booking_amount,
        CASE WHEN paid.bookingid IS NULL THEN 0 ELSE paid.uah END AS paid_uah
      FROM (SELECT DISTINCT * FROM booking) b LEFT JOIN per ON per.bookingid = b.bookingid
      LEFT JOIN paid ON paid.bookingid = b.bookingid)
SELECT *, CASE WHEN paid_uah IS NULL OR booking_amount IS NULL THEN NULL WHEN paid_uah = booking_amount THEN 'paid'
  WHEN paid_uah > booking_amount THEN 'overpaid' WHEN paid_uah > 0 THEN 'part paid' ELSE 'unpaid' END AS outcome
FROM j
"""
