"""URL filtering by host and path rules, then by a cascade of Bloom filters.

The cascade answers "is this host listed?" exactly for every host of the
corpus, without a join. Its first filter holds the listed hosts, the second the
corpus's other hosts that the first wrongly accepts, the third the listed hosts
that the second wrongly accepts, and so on until no host is misjudged. The
first filter that lacks a host decides.

Defined cases: a NULL URL or one without ``://`` has an empty host and path, fits
no rule and is not listed. Of the rules that fit, the longest wins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayspark.llm.storage import Workspace

HASHES = 4
BITS_PER_KEY = 10
MAX_BITS = 1 << 27  # 16 MB a filter; beyond it hosts are looked up with a join

RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """A struct (verdict, rule) of the longest rule that fits, else NULL."""
    found = None
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r)):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        value = F.struct(F.lit(verdict).alias("verdict"), F.lit(rule_host + rule_path).alias("rule"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return found if found is not None else F.lit(None).cast("struct<verdict:string,rule:string>")


@dataclass(frozen=True)
class BloomLevel:
    words: DataFrame  # one row: the filter's bits as an array of 64-bit words
    bits: int
    number: int

    def holds(self, key: Column) -> Column:
        words = self.words.scalar()
        found = F.lit(True)
        for k in range(HASHES):
            at = _position(key, self.number, k, self.bits)
            word = F.get(words, F.shiftright(at, 6).cast("int"))
            found = found & (F.getbit(word, (at % 64).cast("int")) == 1)
        return found


def _position(key: Column, level: int, k: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level), F.lit(k)), F.lit(bits))


def _level(keys: DataFrame, n: int, number: int, work: Workspace) -> BloomLevel:
    bits = max(64, 1 << (n * BITS_PER_KEY - 1).bit_length())
    spark = keys.sparkSession
    at = keys.select(F.explode(F.array(*[_position(F.col("key"), number, k, bits) for k in range(HASHES)])).alias("at"))
    filled = at.groupBy(F.shiftright("at", 6).alias("id")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("word"))
    dense = spark.range(bits // 64).join(filled, "id", "left").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("id", F.coalesce("word", F.lit(0)).alias("word")))), lambda x: x["word"]).alias("words"))
    return BloomLevel(work.save(dense, f"filter_{number}"), bits, number)


def build_cascade(universe: DataFrame, work: Workspace) -> list[BloomLevel] | None:
    """The filters for ``universe`` (key, listed), which must hold every key that will be asked for.

    None if the list is too long for filters of ``MAX_BITS``.
    """
    levels: list[BloomLevel] = []
    universe = work.save(universe, "universe")
    rest = {True: universe.where("listed").select("key"), False: universe.where("not listed").select("key")}
    side = True
    while n := rest[side].count():
        if n * BITS_PER_KEY > MAX_BITS:
            return None
        levels.append(_level(rest[side], n, len(levels), work))
        side = not side
        rest[side] = work.save(rest[side].where(levels[-1].holds(F.col("key"))), f"accepted_{len(levels)}")
    return levels


def listed_in(key: Column, levels: list[BloomLevel]) -> Column:
    """Whether a key of the cascade's universe is listed."""
    answer = F.lit(len(levels) % 2 == 1)
    for level in reversed(levels):
        answer = F.when(~level.holds(key), F.lit(level.number % 2 == 1)).otherwise(answer)
    return answer


def judge_urls(pages: DataFrame, listed: DataFrame, rules=RULES) -> DataFrame:
    """Add host, path, rule and verdict to ``pages`` (url and any other columns).

    A rule's verdict comes first. Else a host in ``listed`` (host) is blocked
    and any other allowed. Columns of these names are replaced.
    """
    work = Workspace(pages.sparkSession, "url_filter")
    parsed = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    names = listed.where("host is not null and host <> ''").select("host").distinct().withColumn("on_list", F.lit(True))
    universe = parsed.select("host").distinct().join(names, "host", "left").select(
        F.col("host").alias("key"), F.coalesce("on_list", F.lit(False)).alias("listed"))
    levels = build_cascade(universe, work)
    if levels is None:
        blocked = parsed.join(names, "host", "left").withColumn("on_list", F.coalesce("on_list", F.lit(False)))
    else:
        blocked = parsed.withColumn("on_list", listed_in(F.col("host"), levels))
    ruled = blocked.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce("rule.verdict", F.when(F.col("on_list"), "block").otherwise("allow"))
    return ruled.withColumn("verdict", verdict).withColumn("rule", F.col("rule.rule")).drop("on_list")


def mostly_blocked_hosts(pages: DataFrame, rules=RULES) -> DataFrame:
    """Hosts (host) of which the rules block more than half of the pages."""
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    blocked = F.coalesce(rule_for(host, path, rules)["verdict"] == "block", F.lit(False)).cast("int")
    return pages.select(host.alias("host"), blocked.alias("blocked")).groupBy("host").agg(F.avg("blocked").alias("share")).where("share > 0.5").select("host")


def page_verdicts(spark, folder: str) -> DataFrame:
    """Allow or block every page by its URL: by rule, else by whether its host is mostly blocked."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, mostly_blocked_hosts(pages)).select("page_id", "host", "path", "rule", "verdict")
