"""The change-feed streams, stopped and resumed from their checkpoint, against the batch jobs."""

import os
import tempfile

import pytest
from builders import change, make_tables, room
from compare import spark_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from stayspark.operators import changes
from stayspark.plans.feed import apply_change_feed
from stayspark.schema import CHANGE_FEED_SCHEMA
from stayspark.streaming import feed as streams
from stayspark.tables import Tables


def _same(a, b):
    ca, ra = spark_rows(a)
    cb, rb = spark_rows(b)
    assert ca == cb
    assert sorted(ra, key=repr) == sorted(rb, key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed_parts(request, spark, sf0001, odd_dir):
    """The feed split into four files in arrival order (replays stay where they arrived)."""
    t = Tables.read(spark, sf0001 if request.param == "sf0.001" else odd_dir)
    # A single-partition window is fine here: the test feed has a few hundred rows.
    feed = t.change_feed.withColumn("_part", F.ntile(4).over(Window.orderBy("arrival_time", "change_id")))
    parts = tempfile.mkdtemp(prefix="feed-parts-")
    for i in range(1, 5):
        feed.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(parts, f"part{i}"))
    return t, parts


def _source_with(parts: str, upto: int, source: str) -> None:
    """Make ``source`` hold the first ``upto`` part files (each file added once, in order)."""
    os.makedirs(source, exist_ok=True)
    for i in range(1, upto + 1):
        target = os.path.join(source, f"part{i}.parquet")
        if os.path.exists(target):
            continue
        (name,) = [f for f in os.listdir(os.path.join(parts, f"part{i}")) if f.endswith(".parquet")]
        os.link(os.path.join(parts, f"part{i}", name), target)


CASES = {
    "stream_admit_bookings": (streams.stream_admit_bookings, changes.admit_bookings),
    "stream_status_notices": (streams.stream_status_notices, changes.update_booking_status),
    "stream_room_price_audit": (streams.stream_room_price_audit, changes.update_room_prices),
    "stream_guest_deletions": (streams.stream_guest_deletions, changes.delete_guests),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_stopped_and_resumed_equals_batch(spark, feed_parts, name):
    t, parts = feed_parts
    stream_job, batch_job = CASES[name]
    work = tempfile.mkdtemp(prefix="stream-run-")
    source, root = os.path.join(work, "source"), os.path.join(work, "out")
    _source_with(parts, 2, source)
    kwargs = {"finish": False} if name in ("stream_admit_bookings", "stream_room_price_audit") else {}
    stream_job(spark, t, source, root, max_files_per_trigger=1, **kwargs)
    _source_with(parts, 4, source)
    resumed = stream_job(spark, t, source, root, max_files_per_trigger=1)
    _same(resumed, batch_job(t))
    assert resumed.count() == resumed.select("change_id" if "change_id" in resumed.columns else "guestid").distinct().count()
    decided = {"stream_admit_bookings": "admissions", "stream_room_price_audit": "room_price_audit"}.get(name)
    if decided:
        # changes whose earlier changes have all arrived are decided before the feed is finished
        early = spark.read.parquet(os.path.join(root, decided)).where(F.col("batch_id") != "final")
        assert early.count() > 0


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_continued_after_a_finished_run_equals_batch(spark, feed_parts, name):
    t, parts = feed_parts
    stream_job, batch_job = CASES[name]
    work = tempfile.mkdtemp(prefix="stream-run-")
    source, root = os.path.join(work, "source"), os.path.join(work, "out")
    for part_count in (2, 4):
        _source_with(parts, part_count, source)
        continued = stream_job(spark, t, source, root, max_files_per_trigger=1)
    _same(continued, batch_job(t))


def test_booking_change_stream_continued_equals_batch(spark, feed_parts):
    t, parts = feed_parts
    work = tempfile.mkdtemp(prefix="stream-run-")
    source, root = os.path.join(work, "source"), os.path.join(work, "out")
    _source_with(parts, 2, source)
    streams.booking_change_stream(spark, t, source, root)  # finished, then continued with more input
    _source_with(parts, 4, source)
    final = streams.booking_change_stream(spark, t, source, root)

    def stage(df, name):
        df.write.parquet(os.path.join(work, "batch", name))
        return spark.read.parquet(os.path.join(work, "batch", name))

    batch = apply_change_feed(t, t.change_feed, stage)
    _same(final, batch.booking)
    _same(spark.read.parquet(os.path.join(root, "tables", "room")), batch.room)
    _same(spark.read.parquet(os.path.join(root, "tables", "guest")), batch.guest)

    decided = {
        "booking_insert_audit": changes.admission_notices(batch.admissions),
        "booking_insert_rejected": changes.admission_rejections(batch.admissions),
        "booking_status_audit": batch.statuses.where("accepted").select(*changes.STATUS_COLUMNS),
        "booking_status_rejected": batch.statuses.where(~F.col("accepted")).select(*changes.STATUS_COLUMNS),
        "room_price_audit": batch.prices,
        "room_price_rejected": batch.prices.where(~F.col("accepted")).select(*changes.PRICE_COLUMNS),
        "guest_deletion_audit": batch.deletions.where(F.col("outcome") == "deleted"),
        "guest_deletion_rejected": batch.deletions.where(F.col("outcome") == "refused"),
    }
    for name, want in decided.items():
        written = spark.read.parquet(os.path.join(root, name))
        _same(written.drop("batch_id"), want)
        if name.endswith("_audit") and want.count() > 20:  # most changes are decided before the feed ends
            assert written.where(F.col("batch_id") != "final").count() > 0, name


def test_changes_later_than_allowed_are_listed(spark):
    """Made-up price changes: the third file's first change is three days old when it arrives, its second one is not."""
    source, root = tempfile.mkdtemp(prefix="late-source-"), tempfile.mkdtemp(prefix="late-run-")
    days = [[("2025-03-01", "2025-03-01")], [("2025-03-05", "2025-03-05")], [("2025-03-02", "2025-03-05"), ("2025-03-04", "2025-03-05")]]
    number = 0
    for i, batch in enumerate(days):
        rows = []
        for event, arrival in batch:
            number += 1
            rows.append(change(number, number, "room", "update", f"{event} 10:00:00", f"{arrival} 11:00:00", roomid=1, new_price="5"))
        out = tempfile.mkdtemp(prefix="late-part-")
        spark.createDataFrame(rows, CHANGE_FEED_SCHEMA).coalesce(1).write.mode("overwrite").parquet(out)
        (name,) = [f for f in os.listdir(out) if f.endswith(".parquet")]
        os.link(os.path.join(out, name), os.path.join(source, f"part{i}.parquet"))
        os.utime(os.path.join(source, f"part{i}.parquet"), (1000 + i, 1000 + i))
    t = make_tables(spark, room=[room(1)])
    assert streams.stream_room_price_audit(spark, t, source, root, max_files_per_trigger=1).count() == 4
    assert [r.change_id for r in spark.read.parquet(os.path.join(root, "late_changes")).collect()] == [3]
    state = [name for _, _, names in os.walk(os.path.join(root, "_checkpoint", "state")) for name in names]
    assert any(name.endswith((".zip", ".changelog")) for name in state)  # written by the disk-backed store
