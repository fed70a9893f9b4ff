"""Demand: each hotel's fullest nights, how long bookings survive, different guests, and a forecast of booked nights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayspark.functions import DateLike, date_lit
from stayspark.operators.reports import OCCUPYING_STATUSES
from stayspark.tables import Tables, exists

SKETCH_SIZE = 14  # a sketch has 2^14 counters: its standard error is 0.8 %


def _hotel_stays(t: Tables) -> DataFrame:
    """(hotelid, datecheckin, datecheckout) of the bookings that occupy a known room for at least a night."""
    stays = t.bookings_with("roomid", "datecheckin", "datecheckout", "status").where(
        F.col("status").isin(*OCCUPYING_STATUSES) & (F.col("datecheckout") > F.col("datecheckin")))
    return stays.join(t.room.select("roomid", "hotelid"), "roomid").select("hotelid", "datecheckin", "datecheckout")


def hotel_peak_nights(t: Tables) -> DataFrame:
    """Per hotel: its rooms, the most stays that share a night, the first and last such night and their number.

    The number of stays changes only on days of arrival or departure. Arrivals and departures are
    added up per hotel and day before the running sum, so a hotel's window has one
    row per day, however many stays it has and however long they are.
    """
    stays = _hotel_stays(t)
    changes = stays.select("hotelid", F.inline(F.array(
        F.struct(F.col("datecheckin").alias("day"), F.lit(1).alias("change")),
        F.struct(F.col("datecheckout").alias("day"), F.lit(-1).alias("change")))))
    per_day = changes.groupBy("hotelid", "day").agg(F.sum("change").alias("change"))
    by_day = Window.partitionBy("hotelid").orderBy("day")
    spans = per_day.select("hotelid", "day", F.sum("change").over(by_day).alias("stays"), F.lead("day").over(by_day).alias("until"))
    highest = F.max("stays").over(Window.partitionBy("hotelid"))
    peaks = spans.withColumn("peak_stays", highest).where("stays = peak_stays").groupBy("hotelid", "peak_stays").agg(
        F.min("day").alias("first_peak"), F.date_sub(F.max("until"), 1).alias("last_peak"), F.sum(F.datediff("until", "day")).alias("peak_nights"))
    rooms = t.room.groupBy("hotelid").agg(F.count(F.lit(1)).alias("rooms"))
    none = lambda name: F.coalesce(name, F.lit(0).cast("bigint")).alias(name)
    return t.hotel.select("hotelid").join(rooms, "hotelid", "left").join(peaks, "hotelid", "left").select(
        "hotelid", none("rooms"), none("peak_stays"), "first_peak", "last_peak", none("peak_nights"))


def cancellation_curve(periods: DataFrame, until: Column) -> DataFrame:
    """How likely a booking is to be still uncancelled so many days after it was made (Kaplan-Meier).

    ``periods`` is the status history; bookings whose beginning it doesn't know are left
    out. A booking waits until it is cancelled or its guest arrives; open ones wait until
    ``until``. They count as at risk for as long as they were seen, so they don't pass for uncancelled.
    """
    ended = F.col("status").isin("Cancelled", "CheckedIn", "CheckedOut")
    per_booking = periods.groupBy("bookingid").agg(
        F.min_by("valid_from", "version").alias("made"),
        F.min(F.when(ended, F.struct("version", "status", "valid_from"))).alias("end")).where("made is not null")
    waited = F.unix_micros(F.coalesce("end.valid_from", until)) - F.unix_micros("made")
    waits = per_booking.select(F.greatest(F.floor(waited / 86_400_000_000), F.lit(0)).cast("int").alias("days"), F.col("end.status").alias("status"))
    per_day = waits.groupBy("days").agg(
        F.count(F.lit(1)).alias("ending"), F.count_if(F.col("status") == "Cancelled").alias("cancelled"),
        F.count_if(F.col("status").isin("CheckedIn", "CheckedOut")).alias("arrived"), F.count_if(F.col("status").isNull()).alias("still_open"))
    # From here on there is one row per number of days.
    so_far = Window.orderBy("days")
    staying = F.sum("ending").over(Window.orderBy(F.desc("days")))
    left = per_day.withColumn("at_risk", staying).withColumn("kept", 1 - F.col("cancelled") / F.col("at_risk"))
    survival = F.when(F.min("kept").over(so_far) <= 0, F.lit(0.0)).otherwise(
        F.exp(F.sum(F.when(F.col("kept") > 0, F.ln("kept"))).over(so_far)))
    return left.select("days", "at_risk", "cancelled", "arrived", "still_open", survival.alias("survival"))


def guest_summaries(t: Tables, after: DateLike | None = None) -> DataFrame:
    """(month, hotelid, sketch): the different guests of each hotel and month, as a sketch that can be merged.

    A stay is a CheckedIn or CheckedOut booking of a known guest, and belongs to the month of
    its arrival. With ``after``, only bookings of later months than that date's are read.
    """
    stays = t.booking.where(F.col("status").isin("CheckedIn", "CheckedOut") & F.col("datecheckin").isNotNull())
    if after is not None:
        stays = stays.where(F.col("datecheckin") > F.last_day(date_lit(after)))
    known = stays.select("guestid", "roomid", F.trunc("datecheckin", "month").alias("month")).join(t.guest.select("guestid"), "guestid", "left_semi")
    return known.join(t.room.select("roomid", "hotelid"), "roomid").groupBy("month", "hotelid").agg(
        F.hll_sketch_agg("guestid", SKETCH_SIZE).alias("sketch"))


def update_guest_summaries(spark: SparkSession, t: Tables, path: str) -> DataFrame:
    """Add the months after the last one summarised under ``path`` and return all summaries."""
    after = spark.read.parquet(path).agg(F.max("month")).first()[0] if exists(spark, path) else None
    guest_summaries(t, after).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def distinct_guests(summaries: DataFrame, hotel: DataFrame) -> DataFrame:
    """Different guests per month, hotel and city, and in total over each of them, from merged summaries."""
    city = F.trim(F.substring_index("address", ",", 1))
    rows = summaries.join(hotel.select("hotelid", city.alias("city")), "hotelid")
    month, town, house = F.col("month"), F.col("city"), F.col("hotelid")
    merged = rows.groupingSets([[month, town, house], [month, town], [month], [town, house], [town], []], month, town, house).agg(
        F.hll_union_agg("sketch").alias("sketch"))
    return merged.where("sketch is not null").select("month", "city", "hotelid", F.hll_sketch_estimate("sketch").cast("double").alias("guests")).where("guests > 0")


def hotel_month_nights(t: Tables) -> DataFrame:
    """(hotelid, month, nights): booked nights of each hotel and calendar month with any."""
    first, last = F.trunc("datecheckin", "month"), F.trunc(F.date_sub("datecheckout", 1), "month")
    split = _hotel_stays(t).select("*", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    nights = F.datediff(F.least("datecheckout", F.add_months("month", 1)), F.greatest("datecheckin", "month"))
    return split.groupBy("hotelid", "month").agg(F.sum(nights).cast("bigint").alias("nights"))


def occupancy_forecast(t: Tables, nights: DataFrame, start: DateLike = "2026-01-01", years: int = 2) -> DataFrame:
    """Expected booked nights per hotel for the twelve months from ``start``, beside last year's and the actual ones.

    ``nights`` is ``hotel_month_nights``; only months before ``start`` shape the forecast. A hotel's level is its mean over
    the last ``years`` years, and the season is that of all hotels together. A hotel's own season counts as far
    as hotels differ by more than chance would have it: its nights are Poisson counts around
    level and season times a factor of its own, whose spread over the hotels is estimated from the data.
    """
    begin = date_lit(start)
    past = nights.where((F.col("month") < begin) & (F.col("month") >= F.add_months(begin, -12 * years)))
    of_year = past.groupBy("hotelid", F.month("month").alias("m")).agg(F.sum("nights").alias("seen"))
    months = F.explode(F.sequence(F.lit(0), F.lit(11))).alias("ahead")
    ahead = t.hotel.select("hotelid", months).select("hotelid", F.add_months(begin, F.col("ahead")).alias("month")).withColumn("m", F.month("month"))
    season = of_year.groupBy("m").agg(F.sum("seen").alias("in_month")).withColumn("share", F.col("in_month") / F.sum("in_month").over(Window.partitionBy()))
    level = of_year.groupBy("hotelid").agg(F.sum("seen").alias("all_seen"))
    none = lambda name: F.coalesce(name, F.lit(0))
    rows = ahead.join(F.broadcast(season.select("m", "share")), "m", "left").join(level, "hotelid", "left").join(of_year, ["hotelid", "m"], "left").select(
        "hotelid", "month", none("seen").alias("seen"), (none("all_seen") * none("share")).alias("expected"))
    # Method of moments: beyond the Poisson variance, a count's variance is spread * expected^2.
    spread = rows.agg(F.greatest(F.lit(0.0), F.try_divide(F.sum(F.pow(F.col("seen") - F.col("expected"), 2) - F.col("expected")), F.sum(F.col("expected") * F.col("expected")))))
    factor = (1 + F.col("spread") * F.col("seen")) / (1 + F.col("spread") * F.col("expected"))
    seen_in = lambda months_back, name: nights.select("hotelid", F.add_months("month", months_back).alias("month"), F.col("nights").alias(name))
    return rows.withColumn("spread", F.coalesce(spread.scalar(), F.lit(0.0))).join(seen_in(12, "last_year"), ["hotelid", "month"], "left").join(
        seen_in(0, "actual"), ["hotelid", "month"], "left").select(
        "hotelid", "month", (F.col("expected") * factor / years).alias("forecast"), none("last_year").cast("bigint").alias("last_year"),
        none("actual").cast("bigint").alias("actual"))
