"""The notice log: what the source database tells its users about each change, collected in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayspark.operators import changes
from stayspark.sources.parquet import read_version, write_version
from stayspark.tables import Tables, once_per_key, spread_by


def notices(t: Tables) -> DataFrame:
    """(change_id, seq, event_time, kind, message): one notice per admitted booking, assigned status, accepted
    room price and deleted guest.

    Each kind is decided on the stored tables alone. Refused changes and replays send nothing; a
    guest's deletion is dated by the first request. A missing value reads ``<NULL>``.

    Changes and the stored ids they are looked up among are spread by the size of their tables, so a
    task's share doesn't grow with them.
    """
    booked_ids, booked_guests = (spread_by(t.booking.select(col), [col], t.rows["booking"]) for col in ("bookingid", "guestid"))
    t = t.with_(change_feed=spread_by(t.change_feed, ["change_id"], t.rows["change_feed"]), guest=spread_by(t.guest, ["guestid"], t.rows["booking"]))
    feed = once_per_key(t.change_feed, "change_id")
    at = feed.select("change_id", F.col("seq").alias("at_seq"), F.col("event_time").alias("at"))
    tz = feed.sparkSession.conf.get("spark.sql.session.timeZone")
    text = lambda col: F.coalesce(F.col(col).cast("string"), F.lit("<NULL>"))

    admitted = changes.admit_decisions(t, existing_ids=booked_ids).where("accepted").select("change_id", F.lit("booking").alias("kind"), F.format_string(
        "New booking inserted: BookingID %s, GuestID %s, RoomID %s, Nights %s, Amount %s, Created at %s",
        *[text(c) for c in ("bookingid", "guestid", "roomid", "nights", "amount")], changes.utc_text("event_time", tz)).alias("message"))
    statuses = changes.status_decisions(t, known_ids=booked_ids).where("accepted").select("change_id", F.lit("status").alias("kind"), "message")
    prices = changes.price_decisions(t).where("accepted").select("change_id", F.lit("price").alias("kind"), F.format_string(
        "Room ID %s: Price updated from %s to %s", text("roomid"), text("old_price"), text("new_price")).alias("message"))
    requests = feed.where("entity = 'guest' and op = 'delete' and guestid is not null").groupBy("guestid").agg(
        F.min_by("change_id", F.struct("seq", "change_id")).alias("change_id"))
    deleted = changes.delete_guests(t, booked_guests=booked_guests).where("outcome = 'deleted'").join(requests, "guestid").select(
        "change_id", F.lit("guest").alias("kind"), "message")
    sent = admitted.unionByName(statuses).unionByName(prices).unionByName(deleted)
    return sent.join(at, "change_id").select("change_id", F.col("at_seq").alias("seq"), F.col("at").alias("event_time"), "kind", "message")


def publish_notices(spark: SparkSession, t: Tables, root: str) -> DataFrame:
    """Write the notice log and scan it back."""
    return read_version(spark, write_version(notices(t), root, "notice_log"))
