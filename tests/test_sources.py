"""Source dialect reads, exports, partitioned round trips, the validated load and strict mode."""

import datetime as dt
import os
import random
import tempfile

import pytest
from builders import booking, change, guest, hotel, make_tables, room
from compare import spark_rows
from pyspark.sql import functions as F

from stayspark.functions import key_text
from stayspark.operators import changes, quality
from stayspark.plans import publish
from stayspark.plans.feed import apply_change_feed
from stayspark.schema import PRIMARY_KEYS, TABLE_NAMES
from stayspark.tables import Tables


def _write(text: str, newline: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(text.replace("\n", newline))
    return folder


# Made-up hotel rows in the source export dialect.
HOTELS = (
    "HotelID,AdminID,Title,NumberOfStars,Address,PhoneNumber,Email\n"
    '1,2,Hotel Dnipro,5,"Kyiv, Main St, 1","""380500000001""",one@example.test\n'
    '2,2,"Say ""Hi"" Inn",,"Lviv, Park St, 2",+380500000002,""\n'
)


def test_round_trip_by_month_prunes_partitions(spark):
    t = make_tables(spark, booking=[booking(1, checkin="2025-07-01"), booking(1, checkin="2025-07-01"),
                                    booking(2, checkin=None, checkout=None),
                                    booking(3, checkin="2024-02-29", checkout="2024-03-02", promocode="ЛІТО" * 100)])
    root = tempfile.mkdtemp(prefix="roundtrip-")
    back = publish.table_roundtrip(spark, t, root)
    assert sorted(spark_rows(back)[1], key=repr) == sorted(spark_rows(t.booking)[1], key=repr)
    months = os.listdir(os.path.join(root, "booking_by_month"))
    assert "checkin_year=__HIVE_DEFAULT_PARTITION__" in months
    part = spark.read.parquet(os.path.join(root, "booking_by_month")).where(
        (F.col("checkin_year") == 2025) & (F.col("checkin_month") == 7))
    text = part.sparkSession._jvm.PythonSQLUtils.explainString(part._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [isnotnull(checkin_year" in text
    assert part.count() == 2


def test_load_counts_add_up_and_quarantine_keeps_rules(spark):
    t = make_tables(spark, room=[room(1), room(2, bedspace=0)], guest=[guest(1, passport="AB12345"), guest(2)],
                    hotel=[hotel(1)], administrator=[(1, "Ora", "Hill", None, "a1", "x")],
                    manager=[(1, 1, "Max", "Lee", None, "m1", "x")],
                    booking=[booking(1, roomid=1, guestid=1), booking(1, roomid=1, guestid=1),
                             booking(2, roomid=7, guestid=1)])
    root = tempfile.mkdtemp(prefix="load-")
    counts = {r.table_name: r for r in publish.load_hotel_tables(spark, t, root).collect()}
    for r in counts.values():
        assert r.rows_read == r.copies_dropped + r.accepted + r.rejected
    assert (counts["booking"].copies_dropped, counts["booking"].accepted, counts["booking"].rejected) == (1, 1, 1)
    bookings = spark.read.parquet(os.path.join(root, "accepted", "booking"))
    assert "numberofnights" in bookings.columns and bookings.first().numberofnights == 4
    guests = spark.read.parquet(os.path.join(root, "accepted", "guest")).orderBy("guestid").collect()
    assert [len(g.passport) for g in guests] == [9, 9]
    rejected = spark.read.parquet(os.path.join(root, "quarantine", "booking")).first()
    assert "foreign_key:roomid" in rejected.failed_rules
    rooms = spark.read.parquet(os.path.join(root, "quarantine", "room")).first()
    assert rooms.failed_rules == ["range:bedspace"]


def test_strict_mode_fails_before_writing(spark):
    ins = dict(guestid=1, managerid=1, roomid=1)
    t = make_tables(spark, room=[room(1)], guest=[guest(1)], manager=[(1, 1, "Max", "Lee", None, "m", "x")],
                    change_feed=[change(1, 1, "booking", "insert", bookingid=5, datecheckin="2025-01-03",
                                        datecheckout="2025-01-02", **ins)])
    root = tempfile.mkdtemp(prefix="strict-")
    with pytest.raises(publish.RejectedRows):
        publish.publish_admissions(spark, t, root, strict=True)
    assert os.listdir(root) == []
    out = publish.publish_admissions(spark, t, os.path.join(root, "lenient")).collect()
    assert out[0].reason == "dates"


def test_feed_batch_matches_separate_jobs_where_independent(spark, sf001):
    t = Tables.read(spark, sf001)
    outcome = apply_change_feed(t, t.change_feed)
    assert sorted(spark_rows(outcome.admissions.select(*changes.ADMIT_COLUMNS))[1], key=repr) == sorted(
        spark_rows(changes.admit_bookings(t))[1], key=repr)
    assert sorted(spark_rows(outcome.prices.select(*changes.PRICE_COLUMNS))[1], key=repr) == sorted(
        spark_rows(changes.update_room_prices(t))[1], key=repr)
    assert outcome.booking.count() == t.bookings.count() + outcome.admissions.where("accepted").count()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_row_marks_agree_with_the_violation_report(spark, folder_name, sf001, odd_dir):
    folder = sf001 if folder_name == "sf0.01" else odd_dir
    t = Tables.read(spark, folder)
    deduped = Tables(**{name: getattr(t, name).distinct() for name in TABLE_NAMES})
    report = quality.validate_hotel_tables(deduped).groupBy("table_name", "row_key").agg(
        F.sort_array(F.collect_set("rule")).alias("rules"))
    for name in TABLE_NAMES:
        marked = quality.mark_rows(deduped, name).withColumn("row_key", key_text(*PRIMARY_KEYS[name]))
        assert marked.count() == deduped.as_dict()[name].count()
        got = marked.where(F.size("failed_rules") > 0).groupBy("row_key").agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("failed_rules")))).alias("rules"))
        want = report.where(F.col("table_name") == name).select("row_key", "rules")
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty(), name


def test_compare_rows_is_a_multiset_comparison(spark):
    def frame(rows):
        return spark.createDataFrame(rows, "a bigint, b string")

    one = frame([(1, "x"), (1, "x"), (2, None)])
    same = frame([(2, None), (1, "x"), (1, "x")])
    other = frame([(1, "x"), (2, None), (2, None)])  # equal size, different multiplicities
    empty = frame([])
    assert publish.compare_rows(one, same).first().asDict() == {"rows_written": 3, "rows_read": 3, "identical": True}
    assert publish.compare_rows(one, other).first().identical is False
    assert publish.compare_rows(empty, empty).first().asDict() == {"rows_written": 0, "rows_read": 0, "identical": True}
    assert publish.compare_rows(one, empty).first().asDict() == {"rows_written": 3, "rows_read": 0, "identical": False}


def test_strict_load_fails_before_publishing(spark):
    t = make_tables(spark, room=[room(1, bedspace=0)], hotel=[hotel(1)],
                    administrator=[(1, "Ora", "Hill", None, "a1", "x")])
    root = tempfile.mkdtemp(prefix="strict-load-")
    with pytest.raises(publish.RejectedRows):
        publish.load_hotel_tables(spark, t, root, strict=True)
    assert os.listdir(root) == []


def test_load_finds_broken_keys_once_and_drops_copies(spark, monkeypatch):
    found, once = [], publish.quality.broken_key_rules
    monkeypatch.setattr(publish.quality, "broken_key_rules", lambda t, name: found.append(name) or once(t, name))
    nameless = (None, *booking(1)[1:])
    t = make_tables(spark, booking=[booking(1), booking(1), booking(2), nameless, nameless, booking(3), booking(3, roomid=2)])
    counts = publish.load_hotel_tables(spark, t, tempfile.mkdtemp(prefix="load-once-")).where("table_name = 'booking'").first()
    assert (counts.rows_read, counts.copies_dropped, counts.accepted + counts.rejected) == (7, 2, 5)
    assert sorted(found) == sorted(publish.TABLE_NAMES)  # not once more for the second output
