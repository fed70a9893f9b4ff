"""Structured Streaming jobs over the change feed.

Every job reads the feed with its declared schema as a file stream, drops
replayed ``change_id``s with streaming de-duplication (the seen ids live in the
checkpointed state store, so a replay in any later micro-batch is dropped and
a restart resumes exactly where the last committed batch ended), and handles
each micro-batch in ``foreachBatch``:

* the batch's new changes are appended to a durable change log, in a folder
  named by the batch id; a re-run batch rewrites the same folder with the same
  rows, so outputs are idempotent;
* decisions that no later arrival can change are written at once, also in
  batch-id folders: status notices and guest deletions depend on no order;
  room price audits and inserts with a supplied id depend only on earlier
  changes, which have all arrived once the change's event time is older than
  the newest arrival minus ``allowed_lateness``;
* the order-dependent streams carry only what later batches need from one
  batch to the next: the changes not yet decided, a one-row clock (newest
  arrival, largest supplied id) and, for prices, the last accepted price per
  room. A batch reads those of the batch before it, never the whole log, so
  its work does not grow with the length of the stream;
* a change that arrives later than ``allowed_lateness`` is still decided, but changes
  after it may have been decided already; such changes are listed in the output
  ``late_changes``, one row each;
* what only the whole feed can decide (ids for inserts without one, which
  continue after the largest id anywhere in the feed) is written when the
  stream has consumed its input, as the final batch.

The union of the written batches equals the batch job over the whole feed.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayspark.operators import changes
from stayspark.plans.feed import decide_deletions, decide_statuses
from stayspark.schema import BOOKING_COLUMNS, CHANGE_FEED_SCHEMA
from stayspark.sources.parquet import write_side_by_side
from stayspark.tables import Tables

FINAL_BATCH = "final"
DEFAULT_LATENESS = dt.timedelta(hours=48)
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def feed_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed as a stream; ``path`` is a folder of Parquet files or one Parquet file."""
    if _is_file(spark, path):
        path = os.path.join(os.path.dirname(path), "{" + os.path.basename(path) + "}")
    reader = spark.readStream.schema(CHANGE_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


class StreamRun:
    """Folders of one streaming job: checkpoint, change log and per-batch outputs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.checkpoint = os.path.join(root, "_checkpoint")

    def batch_path(self, name: str, batch_id: int | str) -> str:
        return os.path.join(self.root, name, f"batch_id={batch_id}")

    def write(self, df: DataFrame, name: str, batch_id: int | str) -> DataFrame:
        """Write one batch's rows of output ``name`` (replacing an earlier attempt of the same batch)."""
        path = self.batch_path(name, batch_id)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def read(self, name: str, but: tuple[int | str, ...] = ()) -> DataFrame | None:
        """All written batches of output ``name`` except those in ``but``, or None before the first one.

        The final batch is provisional: a later run over more input decides its
        changes again, so numbered batches must not build on it.
        """
        path = os.path.join(self.root, name)
        if not _is_dir(self.spark, path):
            return None
        df = self.spark.read.option("basePath", path).parquet(os.path.join(path, "batch_id=*"))
        if but:
            df = df.where(~F.col("batch_id").cast("string").isin([str(b) for b in but]))
        return df.drop("batch_id")

    def write_all(self, batch_id: int | str, outputs: dict[str, DataFrame]) -> None:
        """Write one batch's independent outputs side by side."""
        write_side_by_side({name: partial(self.write, df, name, batch_id) for name, df in outputs.items()})

    def write_table(self, df: DataFrame, name: str) -> DataFrame:
        """Write a current table derived when the feed is finished (a re-run rewrites it)."""
        path = os.path.join(self.root, "tables", name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def is_written(self, name: str, batch_id: int) -> bool:
        """Whether output ``name`` has a committed folder of this batch."""
        fs, p = _fs(self.spark, os.path.join(self.batch_path(name, batch_id), "_SUCCESS"))
        return fs.exists(p)

    def batches(self, name: str) -> list[int]:
        """Numeric batch ids with a committed folder of output ``name``."""
        fs, p = _fs(self.spark, os.path.join(self.root, name))
        if not fs.exists(p):
            return []
        ids = []
        for status in fs.listStatus(p):
            folder = status.getPath().getName()
            if folder.startswith("batch_id=") and folder[9:].isdigit() and fs.exists(
                    status.getPath().suffix("/_SUCCESS")):
                ids.append(int(folder[9:]))
        return sorted(ids)

    def previous(self, name: str, batch_id: int | str) -> DataFrame | None:
        """Output ``name`` of the latest numeric batch before ``batch_id`` (before the final batch: the
        latest of all), or None. A re-run batch therefore reads what the batch before it left.

        Nearly always that is the batch just before, so the folders of all earlier ones need no listing."""
        if batch_id != FINAL_BATCH and self.is_written(name, int(batch_id) - 1):
            return self.spark.read.parquet(self.batch_path(name, int(batch_id) - 1))
        ids = [i for i in self.batches(name) if batch_id == FINAL_BATCH or i < int(batch_id)]
        return self.spark.read.parquet(self.batch_path(name, ids[-1])) if ids else None


def run_stream(run: StreamRun, stream: DataFrame, handle: Callable[[DataFrame, int], None],
               available_now: bool = True) -> None:
    """Run ``stream`` through ``handle`` until its available input is consumed (restartable)."""
    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = run.write(batch, "change_log", batch_id)
        handle(fresh, batch_id)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", run.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # The ids seen so far outgrow an executor's memory, so they are kept on its disk. A checkpoint keeps the store it began with.
    before = run.spark.conf.get(STATE_STORE, None)
    run.spark.conf.set(STATE_STORE, DISK_STATE_STORE)
    try:
        query = writer.start()
    finally:
        run.spark.conf.unset(STATE_STORE) if before is None else run.spark.conf.set(STATE_STORE, before)
    query.awaitTermination()


def _kind(entity: str, op: str):
    return (F.col("entity") == entity) & (F.col("op") == op)


def _keys(batch: DataFrame, col: str) -> DataFrame:
    """The batch's distinct non-NULL values of ``col``: a small side for semi joins that filter a
    large table as it is scanned, instead of shuffling all of its keys every micro-batch."""
    return batch.select(col).where(F.col(col).isNotNull()).distinct()


def _carry(run: StreamRun, name: str, batch_id: int | str, arrived: DataFrame | None) -> DataFrame | None:
    """The undecided rows left by the previous batch plus the rows that arrived in this one."""
    frames = [df for df in (run.previous(name, batch_id), arrived) if df is not None]
    return frames[0].unionByName(frames[1]) if len(frames) == 2 else (frames[0] if frames else None)


def _advance_clock(run: StreamRun, batch_id: int | str, arrived: DataFrame | None, **maxima: str) -> DataFrame:
    """A one-row table of running maxima (newest arrival and ``maxima`` columns), written per batch."""
    names = {"max_arrival": "arrival_time", **maxima}
    now = [] if arrived is None else [arrived.agg(*[F.max(col).alias(n) for n, col in names.items()])]
    before = run.previous("clock", batch_id)
    frames = ([before] if before is not None else []) + now
    if not frames:
        return None
    clock = frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])
    clock = clock.agg(*[F.max(n).alias(n) for n in names])
    return clock if arrived is None else run.write(clock, "clock", batch_id)


def _horizon(clock: DataFrame, lateness: dt.timedelta) -> Column:
    return clock.select(F.col("max_arrival") - F.expr(f"INTERVAL {int(lateness.total_seconds())} SECONDS")).scalar()


def _list_late(run: StreamRun, batch_id: int | str, arrived: DataFrame | None, lateness: dt.timedelta) -> None:
    """Write the changes of this batch that are older than what earlier batches took as complete."""
    before = run.previous("clock", batch_id)
    if arrived is not None and before is not None:
        late = arrived.where(F.col("event_time") < _horizon(before, lateness))
        run.write(late.select("change_id", "event_time", "arrival_time"), "late_changes", batch_id)


def _ready(pending: DataFrame, clock: DataFrame, lateness: dt.timedelta) -> DataFrame:
    """Changes older than the newest arrival minus ``lateness``: every change of a smaller seq has
    arrived, since no change arrives later than ``lateness`` after its event time."""
    return pending.where(F.col("event_time") < _horizon(clock, lateness))


# --- order-free streams ---------------------------------------------------------------------------

def stream_status_notices(spark: SparkSession, t: Tables, feed_path: str, root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Status changes become notices per micro-batch; the current status per booking is kept as
    per-batch latest (seq, status) partials, merged by largest seq."""
    run = StreamRun(spark, root)
    stream = feed_source(spark, feed_path, max_files_per_trigger).where(_kind("booking", "update")).dropDuplicates(
        ["change_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        status_changes = batch.select("change_id", "seq", "bookingid", "status", "event_time")
        known = t.booking.select("bookingid").join(_keys(status_changes, "bookingid"), "bookingid", "left_semi")
        decided = run.write(changes.status_decisions(t, status_changes, known_ids=known), "status_notices", batch_id)
        run.write(changes.latest_statuses(decided), "status_partials", batch_id)

    run_stream(run, stream, handle)
    notices = run.read("status_notices")
    if notices is None:
        return spark.createDataFrame([], changes.update_booking_status(t, t.change_feed.limit(0)).schema)
    partials = run.read("status_partials")
    if partials is not None:
        current = partials.groupBy("bookingid").agg(F.max_by("_new_status", "_status_seq").alias("_new_status"))
        run.write_table(changes.with_statuses(t.bookings, current), "booking")
    return notices.select(*changes.STATUS_COLUMNS)


def stream_guest_deletions(spark: SparkSession, t: Tables, feed_path: str, root: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Deletion requests decided per micro-batch; a guest already decided is dropped by the stream's
    de-duplication on guestid."""
    run = StreamRun(spark, root)
    stream = (feed_source(spark, feed_path, max_files_per_trigger)
              .where(_kind("guest", "delete") & F.col("guestid").isNotNull()).dropDuplicates(["guestid"]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        requests = batch.select("guestid")
        booked = t.booking.select("guestid").join(_keys(requests, "guestid"), "guestid", "left_semi")
        decided = run.write(changes.delete_guests(t, requests, booked_guests=booked), "guest_decisions", batch_id)
        run.write_all(batch_id, {
            "guest_deletion_audit": decided.where(F.col("outcome") == "deleted"),
            "guest_deletion_rejected": decided.where(F.col("outcome") == "refused"),
        })

    run_stream(run, stream, handle)
    decisions = run.read("guest_decisions")
    if decisions is None:
        return spark.createDataFrame([], changes.delete_guests(t, t.guest.limit(0).select("guestid")).schema)
    run.write_table(changes.remaining_guests(t.guest, decisions), "guest")
    return decisions.select(*changes.DELETE_COLUMNS)


# --- order-dependent streams ----------------------------------------------------------------------

def _decide_prices(run: StreamRun, t: Tables, ready: DataFrame, batch_id: int | str) -> None:
    """Audit the price changes ``ready`` and leave each room's last accepted price to the next batch."""
    state = run.previous("price_state", batch_id)
    rooms = t.room
    if state is not None:
        rooms = rooms.join(state.select("roomid", "_price"), "roomid", "left").withColumn(
            "pricepernight", F.coalesce("_price", "pricepernight")).select(*t.room.columns)
    decided = run.write(changes.price_decisions(t.with_(room=rooms), ready.select(
        "change_id", "seq", "roomid", "new_price")), "room_price_audit", batch_id)
    latest = decided.where(F.col("accepted") & F.col("known_room")).select(
        "roomid", F.col("new_price").alias("_price"), F.col("seq").alias("_seq"))
    if state is not None:
        latest = state.unionByName(latest)
    run.write_all(batch_id, {
        "price_state": latest.groupBy("roomid").agg(F.max_by("_price", "_seq").alias("_price"), F.max("_seq").alias("_seq")),
        "room_price_rejected": decided.where(~F.col("accepted")).select(*changes.PRICE_COLUMNS),
    })


def stream_room_price_audit(spark: SparkSession, t: Tables, feed_path: str, root: str,
                            max_files_per_trigger: int | None = None,
                            allowed_lateness: dt.timedelta = DEFAULT_LATENESS, finish: bool = True) -> DataFrame:
    """Room price changes audited in seq order; a change is emitted once every earlier change has arrived.

    With ``finish`` the feed is taken as complete once the available input is
    consumed: the remaining changes are decided and the current room table is
    written. Without it the run only advances the stream (a later run resumes
    from the checkpoint).
    """
    run = StreamRun(spark, root)
    stream = feed_source(spark, feed_path, max_files_per_trigger).where(_kind("room", "update")).dropDuplicates(
        ["change_id"])
    cols = ["change_id", "seq", "roomid", "new_price", "event_time", "arrival_time"]

    def decide(batch: DataFrame | None, batch_id: int | str) -> None:
        arrived = None if batch is None else batch.select(*cols)
        pending = _carry(run, "price_pending", batch_id, arrived)
        _list_late(run, batch_id, arrived, allowed_lateness)
        clock = _advance_clock(run, batch_id, arrived)
        if pending is None:
            return
        ready = pending if batch is None else _ready(pending, clock, allowed_lateness)
        _decide_prices(run, t, ready, batch_id)
        run.write(pending.join(ready.select("change_id"), "change_id", "left_anti"), "price_pending", batch_id)

    run_stream(run, stream, decide)
    if finish:
        decide(None, FINAL_BATCH)
    audit = run.read("room_price_audit", but=() if finish else (FINAL_BATCH,))
    if audit is None:
        return spark.createDataFrame([], "change_id bigint, roomid bigint, old_price decimal(10,2), "
                                         "new_price decimal(10,2), accepted boolean")
    if finish:
        run.write_table(changes.repriced_rooms(t.room, audit), "room")
    return audit.select(*changes.PRICE_COLUMNS)


def stream_admit_bookings(spark: SparkSession, t: Tables, feed_path: str, root: str,
                          max_files_per_trigger: int | None = None,
                          allowed_lateness: dt.timedelta = DEFAULT_LATENESS, finish: bool = True) -> DataFrame:
    """New bookings admitted from the stream, with notices and rejections per micro-batch.

    Inserts with a supplied id are decided once all earlier changes have
    arrived; inserts without one get their ids when the feed is finished
    (``finish``), because the ids continue after the largest supplied id.
    """
    run = StreamRun(spark, root)
    stream = feed_source(spark, feed_path, max_files_per_trigger).where(_kind("booking", "insert")).dropDuplicates(
        ["change_id"])

    def decide(batch: DataFrame | None, batch_id: int | str) -> None:
        if batch is not None:
            # inserts without an id wait for the final batch in an append-only folder
            run.write(batch.where(F.col("bookingid").isNull()), "idless_inserts", batch_id)
        arrived = None if batch is None else batch.where(F.col("bookingid").isNotNull())
        pending = _carry(run, "insert_pending", batch_id, arrived)
        _list_late(run, batch_id, arrived, allowed_lateness)
        clock = _advance_clock(run, batch_id, arrived, max_supplied="bookingid")
        if batch is None:
            idless = run.read("idless_inserts")
            ready = pending if idless is None else (idless if pending is None else pending.unionByName(idless))
        else:
            ready = _ready(pending, clock, allowed_lateness)
        if ready is None:
            return
        admitted = run.read("admissions", but=(batch_id, FINAL_BATCH))
        taken = t.booking.select("bookingid")
        if admitted is not None:
            taken = taken.unionByName(admitted.where("accepted").select("bookingid"))
        # Only ids this batch decides can collide; the batch's ids are few, so the semi join filters
        # the taken ids as they are scanned instead of shuffling all of them.
        taken = taken.join(_keys(ready, "bookingid"), "bookingid", "left_semi")
        largest = None if clock is None else clock.select("max_supplied").scalar()
        written = run.write(changes.admit_decisions(t, ready, existing_ids=taken, largest_supplied=largest),
                            "admissions", batch_id)
        outputs = {
            "booking_inserts": changes.admitted_booking_rows(written),
            "booking_insert_audit": changes.admission_notices(written),
            "booking_insert_rejected": changes.admission_rejections(written),
        }
        if batch is not None:
            outputs["insert_pending"] = pending.join(ready.select("change_id"), "change_id", "left_anti")
        run.write_all(batch_id, outputs)

    run_stream(run, stream, decide)
    if finish:
        decide(None, FINAL_BATCH)
    admissions = run.read("admissions", but=() if finish else (FINAL_BATCH,))
    if admissions is None:
        return spark.createDataFrame([], changes.admit_bookings(t, t.change_feed.limit(0)).schema)
    return admissions.select(*changes.ADMIT_COLUMNS)


def booking_change_stream(spark: SparkSession, t: Tables, feed_path: str, root: str,
                          max_files_per_trigger: int | None = None,
                          allowed_lateness: dt.timedelta = DEFAULT_LATENESS, finish: bool = True) -> DataFrame | None:
    """Keep booking, room and guest tables current from the whole feed, decided in seq order.

    Each micro-batch decides the changes whose earlier changes have all arrived
    and writes their accepted, audit and rejected rows. Inserts without an id,
    and status changes that may name such an insert, wait until the feed is
    finished (``finish``). Then the current tables are written, and the booking
    table is returned.
    """
    run = StreamRun(spark, root)
    stream = feed_source(spark, feed_path, max_files_per_trigger).dropDuplicates(["change_id"])
    is_insert, is_status = _kind("booking", "insert"), _kind("booking", "update")

    def decide(batch: DataFrame | None, batch_id: int | str) -> None:
        final = batch is None
        pending = _carry(run, "pending", batch_id, batch)
        _list_late(run, batch_id, batch, allowed_lateness)
        if pending is None:
            pending = spark.createDataFrame([], CHANGE_FEED_SCHEMA)
        clock = _advance_clock(run, batch_id, None if final else batch.withColumn(
            "supplied", F.when(is_insert, F.col("bookingid"))), max_supplied="supplied")
        supplied = F.lit(None).cast("long") if clock is None else clock.select("max_supplied").scalar()
        if final:
            waiting = run.read("waiting", but=(FINAL_BATCH,))
            ready = (pending if waiting is None else pending.unionByName(waiting)).withColumn("waits", F.lit(False))
        else:
            # Ids given out at the end lie above every stored and supplied id.
            largest = F.greatest(t.booking.select(F.max("bookingid")).scalar(), supplied, F.lit(0).cast("long"))
            waits = (is_insert & F.col("bookingid").isNull()) | (is_status & (F.col("bookingid") > largest))
            ready = _ready(pending, clock, allowed_lateness).withColumn("waits", F.coalesce(waits, F.lit(False)))
        ready = run.write(ready, "ready", batch_id)

        # Inserts that wait are decided here too, as guests with a booking to come cannot be deleted.
        inserts = ready.where(is_insert).drop("waits")
        before = run.read("insert_decisions", but=(batch_id, FINAL_BATCH))
        firm_before = None if before is None else before.where(~F.col("assigned"))
        taken = t.booking.select("bookingid")
        if before is not None:
            taken = taken.unionByName(firm_before.where("accepted").select("bookingid"))
        taken = taken.join(_keys(inserts, "bookingid"), "bookingid", "left_semi")
        decided = run.write(changes.admit_decisions(t, inserts, existing_ids=taken, largest_supplied=supplied),
                            "insert_decisions", batch_id)
        firm = decided if final else decided.where(~F.col("assigned"))
        known = firm if before is None else firm_before.unionByName(firm)
        booked = decided if before is None else before.unionByName(decided)

        deletions = ready.where(_kind("guest", "delete"))
        gone = run.read("guest_decisions", but=(batch_id, FINAL_BATCH))
        if gone is not None:
            deletions = deletions.join(gone.select("guestid"), "guestid", "left_anti")
        statuses = run.write(decide_statuses(t, ready.where(~F.col("waits")), known), "status_decisions", batch_id)
        deleted = run.write(decide_deletions(t, deletions, booked), "guest_decisions", batch_id)
        _decide_prices(run, t, ready.where(_kind("room", "update")), batch_id)
        outputs = {
            "booking_inserts": changes.admitted_booking_rows(firm),
            "booking_insert_audit": changes.admission_notices(firm),
            "booking_insert_rejected": changes.admission_rejections(firm),
            "booking_status_audit": statuses.where("accepted").select(*changes.STATUS_COLUMNS),
            "booking_status_rejected": statuses.where(~F.col("accepted")).select(*changes.STATUS_COLUMNS),
            "guest_deletion_audit": deleted.where(F.col("outcome") == "deleted"),
            "guest_deletion_rejected": deleted.where(F.col("outcome") == "refused"),
        }
        if not final:
            outputs["waiting"] = ready.where("waits").drop("waits")
            outputs["pending"] = pending.join(ready.select("change_id"), "change_id", "left_anti")
        run.write_all(batch_id, outputs)

    run_stream(run, stream, decide)
    if not finish:
        return None
    decide(None, FINAL_BATCH)
    bookings = t.bookings.select(*BOOKING_COLUMNS).unionByName(run.read("booking_inserts"))
    tables = write_side_by_side({name: partial(run.write_table, df, name) for name, df in {
        "room": changes.repriced_rooms(t.room, run.read("room_price_audit")),
        "guest": changes.remaining_guests(t.guest, run.read("guest_decisions")),
        "booking": changes.with_statuses(bookings, changes.latest_statuses(run.read("status_decisions"))),
    }.items()})
    return tables["booking"]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
