"""WARC archives: written by Spark's text writer, read back from any split by following record lengths.

Reading starts at every ``WARC/1.1`` line, real or part of a payload. Each
task emits a candidate's offset and that of its successor, as the candidate's
Content-Length gives it. Only candidates that a chain from the file's start
reaches are records. Candidates that follow one another without a gap form a
run. Runs are few, and pointer jumping doubles the distance covered over them
in each round, so a long file needs few rounds.

Defined cases: a NULL page has an empty payload. Line breaks in URLs are
percent-encoded. A page without id has its row's number as record id and reads back as NULL.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayspark.llm.storage import Workspace, small_side

MAGIC = "WARC/1.1\r\n"
GAP = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
RECORDS_PER_FILE = 100_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1: 160 bits as four groups of 40 bits, eight letters each."""
    hexed = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(hexed, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, work: Workspace, least_bytes: int = 0, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write a record per row of ``pages`` (page_id, url, html) under ``path``, all dated ``date`` so that reruns agree.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest page_id is a response and the others revisit it.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), payload_digest(F.encode(html, "UTF-8")).alias("digest"), F.octet_length(html).alias("size"))
    first = rows.select("digest", "page_id", "size").where(F.col("size") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    first = small_side(work.save(first.select(F.col("digest").alias("of"), "first"), "repeated"))
    rows = rows.join(first, (F.col("digest") == F.col("of")) & (F.col("page_id") > F.col("first")) & (F.col("size") >= least_bytes), "left")
    revisit = F.col("first").isNotNull()
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    block = F.when(revisit, F.lit(HTTP_HEAD + GAP)).otherwise(F.concat(F.lit(HTTP_HEAD + GAP), "html"))
    none = F.lit("")
    nameless = F.concat(F.lit("row:"), F.monotonically_increasing_id().cast("string"))
    record = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:"), F.coalesce(F.concat(F.lit("page:"), F.col("page_id").cast("string")), nameless),
        F.lit(f">\r\nWARC-Date: {date}"), F.when(revisit, F.lit(f"\r\nWARC-Profile: {SAME_PAYLOAD}")).otherwise(none),
        F.coalesce(F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">")), none),
        F.lit("\r\nWARC-Target-URI: "), url, F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(GAP), block)
    rows.select(record.alias("value")).write.option("lineSep", GAP).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _segments(spark, path: str) -> DataFrame:
    """(file, offset, value): what follows each magic line up to the next, and the magic's byte offset.

    Spark gives no offsets of rows. They are the sizes of the earlier rows of a
    split, plus those of the file's earlier splits.
    """
    rows = spark.read.option("lineSep", MAGIC).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"))
    return rows.withColumn("size", F.octet_length("value") + len(MAGIC))


def _with_offsets(rows: DataFrame) -> DataFrame:
    """Replace (split, row, size) by ``offset``; a file's first row stands before any magic line and is left out."""
    before = Window.partitionBy("file", "split").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("at", F.coalesce(F.sum("size").over(before), F.lit(0)))
    splits = rows.groupBy("file", "split").agg(F.sum("size").alias("bytes")).withColumn("base", F.coalesce(
        F.sum("bytes").over(Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return local.join(splits.select("file", "split", "base"), ["file", "split"]).withColumn(
        "offset", F.col("base") + F.col("at") - len(MAGIC)).where("offset >= 0").drop("split", "row", "size", "at", "base")


def _reachable(candidates: DataFrame, work: Workspace) -> DataFrame:
    """The rows of ``candidates`` (file, offset, next) that a chain from offset 0 reaches."""
    order = Window.partitionBy("file").orderBy("offset")
    rows = candidates.withColumn("joined", F.coalesce(F.lag("next").over(order) == F.col("offset"), F.lit(False)))
    jumps = candidates.withColumn("follower", F.lead("offset").over(order)).where("next <> follower or follower is null").select(
        "file", F.col("next").alias("offset"), F.lit(True).alias("landed")).distinct()
    rows = rows.join(jumps, ["file", "offset"], "left").withColumn("head", F.max(
        F.when(~F.col("joined") | F.col("landed"), F.col("offset"))).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    rows = work.save(rows.drop("joined", "landed"), "candidates")
    jump = work.save(rows.groupBy("file", "head").agg(F.max_by("next", "offset").alias("to")), "runs")
    heads = jump.select("file", "head")
    reached = work.save(jump.where("head = 0").select("file", "head"), "reached")
    count = reached.count()
    while True:
        further = reached.join(jump, ["file", "head"]).select("file", F.col("to").alias("head")).join(heads, ["file", "head"])
        grown = work.save(reached.unionByName(further).distinct(), "reached")
        now = grown.count()
        if now == count:
            return rows.join(reached, ["file", "head"]).drop("head", "next")
        reached, count = grown, now
        ahead = jump.select("file", F.col("head").alias("to"), F.col("to").alias("beyond"))
        jump = work.save(jump.join(ahead, ["file", "to"]).select("file", "head", F.col("beyond").alias("to")), "runs")


def _field(head: Column, name: str) -> Column:
    found = F.regexp_extract(head, rf"(?:^|\r\n){name}: *([^\r\n]*)", 1)
    return F.when(found != "", found)


def read_archives(spark, path: str, work: Workspace) -> DataFrame:
    """(page_id, record_type, refers_to, payload_bytes, payload_digest) of every record under ``path``.

    Size and digest are taken from the payload itself; a revisit has those of the page it refers to.
    """
    segments = _segments(spark, path)
    head = F.substring_index("value", GAP, 1)
    to_payload = F.octet_length(F.substring_index("value", GAP, 2)) + len(GAP)  # after the archive's and the page's own header
    to_block = F.octet_length(head) + len(GAP)
    length = F.expr("try_cast(length as bigint)")
    parsed = segments.select(
        "file", "split", "row", "size", to_block.alias("to_block"), to_payload.alias("to_payload"), _field(head, "Content-Length").alias("length"),
        _field(head, "WARC-Type").alias("record_type"), F.regexp_extract(head, r"\r\nWARC-Record-ID: <urn:page:(-?\d+)>", 1).alias("id"),
        F.regexp_extract(head, r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>", 1).alias("first"), F.encode("value", "UTF-8").alias("bytes"))
    parsed = parsed.withColumn("end", F.col("to_block") + length)
    payload = F.substring(F.col("bytes"), F.col("to_payload") + 1, (F.col("end") - F.col("to_payload")).cast("int"))
    whole = (F.col("end") <= F.col("size") - len(MAGIC)) & (F.col("end") >= F.col("to_payload"))
    parsed = parsed.select("file", "split", "row", "size", "record_type", "id", "first", "to_payload", "end",
                           F.when(whole, payload_digest(payload)).alias("digest"))
    candidates = _with_offsets(parsed).where("end is not null").withColumn("next", F.col("offset") + len(MAGIC) + F.col("end") + len(GAP))
    records = work.save(_reachable(candidates, work), "records")

    # Payloads that hold a magic line themselves were cut there; put their parts together again.
    cut = work.save(records.where("digest is null").select("file", F.col("offset").alias("begin"), "to_payload", "end"), "cut")
    if cut.take(1):
        parts = _with_offsets(segments).join(small_side(cut), "file").where(F.col("offset").between(F.col("begin"), F.col("begin") + F.col("end") + len(MAGIC) - 1))
        joined = parts.groupBy("file", "begin", "to_payload", "end").agg(F.array_sort(F.collect_list(F.struct("offset", "value"))).alias("parts"))
        text = F.encode(F.array_join(F.transform("parts", lambda p: p["value"]), MAGIC), "UTF-8")
        mended = joined.select("file", F.col("begin").alias("offset"), payload_digest(
            F.substring(text, F.col("to_payload") + 1, (F.col("end") - F.col("to_payload")).cast("int"))).alias("mended"))
        records = records.join(mended, ["file", "offset"], "left").withColumn("digest", F.coalesce("digest", "mended"))

    number = lambda name: F.expr(f"try_cast(nullif({name}, '') as bigint)")
    pages = work.save(records.select(number("id").alias("page_id"), "record_type", number("first").alias("refers_to"),
                                     (F.col("end") - F.col("to_payload")).alias("payload_bytes"), F.col("digest").alias("payload_digest")), "pages")
    named = pages.where("record_type = 'response'").join(pages.select(F.col("refers_to").alias("page_id")).distinct(), "page_id").groupBy(
        F.col("page_id").alias("named")).agg(F.first(F.struct("payload_bytes", "payload_digest")).alias("full"))
    revisit = F.col("record_type") == "revisit"
    return pages.join(named, F.col("refers_to") == F.col("named"), "left").select(
        "page_id", F.when(revisit, F.col("full.payload_bytes")).otherwise(F.col("payload_bytes")).cast("bigint").alias("payload_bytes"),
        F.when(revisit, F.col("full.payload_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"), "record_type", "refers_to")


def archived_pages(spark, folder: str) -> DataFrame:
    """Archive every page, read the archives back and list their records."""
    work = Workspace(spark, "warc")
    path = os.path.join(work.path, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path, work)
    return read_archives(spark, path, work)
