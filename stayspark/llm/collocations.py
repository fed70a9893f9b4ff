"""Phrase collocations: word sequences that stand together far more often than their parts do elsewhere.

Each task counts the phrases of its documents in a HAT-trie: a shallow trie over
word ids whose leaves are hash containers. A container that grows too large
bursts into two at a word prefix. When the trie reaches its size limit, whole
subtrees are written out, largest first, as runs sorted by phrase. The runs of
all tasks are then dealt to partitions by phrase prefix, and each partition
merges its own. Ranges are cut by the number of rows, so a frequent first word spreads over
several partitions.

Phrases are counted by length, as a phrase can't be more frequent than its parts:
a Bloom filter of the frequent phrases with one word less tells tasks what not to count. It never
rejects a frequent phrase, so its fixed size costs work on huge corpora, not results.

Texts are lower-cased (A-Z only) and split into pieces at punctuation and line
ends, and pieces into words at blanks and tabs. Phrases don't cross pieces.

Defined cases: a NULL text is empty; a NULL language counts as ``und``. Repeated
rows count each time. An empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayspark.llm.storage import Workspace

LONGEST = 3  # words in a phrase
LEAST_COUNT = 10
COVER_PERCENT = 50  # a phrase is dropped if a longer one makes up this share of its occurrences
TOP = 2_000
SLICES = 64

WORD_BITS = 21  # a phrase is its word ids side by side in 63 bits
BURST = 50_000  # phrases in a container
HELD = 1_500_000  # phrases in a task's tries
CHUNK = 500_000  # words counted at a time

FILTER_BITS = 1 << 26
FILTER_HASHES = 4

PIECE_END = 0  # word id of what separates pieces
_BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"." * 9 + b" ")


class PhraseTrie:
    """Counts phrases given as keys: the ids of up to ``LONGEST`` words, the first in the highest bits, 0 where there is none.

    Container k holds the phrases from prefix k up to the next one. Prefixes are as short as an even split allows.
    """

    def __init__(self):
        self.prefixes = [0]
        self.containers: list[dict[int, int]] = [{}]
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Count ``keys`` (ascending, distinct)."""
        ends = [*np.searchsorted(keys, self.prefixes[1:]).tolist(), len(keys)]
        keys, counts, begin = keys.tolist(), counts.tolist(), 0
        for held, end in zip(self.containers, ends, strict=True):
            before = len(held)
            for key, n in zip(keys[begin:end], counts[begin:end], strict=True):
                held[key] = held.get(key, 0) + n
            self.size += len(held) - before
            begin = end
        for k in reversed(range(len(self.containers))):
            if len(self.containers[k]) > BURST:
                self._burst(k)

    def _burst(self, k: int) -> None:
        """Divide a container where the first word changes near its middle, or else the second, and so on."""
        held = self.containers[k]
        keys = np.sort(np.fromiter(held, np.int64, len(held)))
        for below in reversed(range(LONGEST)):
            prefix = int(keys[len(keys) // 2]) >> (WORD_BITS * below) << (WORD_BITS * below)
            if prefix > keys[0]:
                break
        self.prefixes.insert(k + 1, prefix)
        self.containers[k:k + 1] = [{key: n for key, n in held.items() if key < prefix}, {key: n for key, n in held.items() if key >= prefix}]

    def spill(self, keep: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Take out whole containers, largest first, until at most ``keep`` phrases are left; (keys, counts) of each."""
        out = []
        for k in sorted(range(len(self.containers)), key=lambda k: -len(self.containers[k])):
            held = self.containers[k]
            if self.size <= keep:
                break
            out.append((np.fromiter(held, np.int64, len(held)), np.fromiter(held.values(), np.int64, len(held))))
            self.size -= len(held)
            self.containers[k] = {}
        return out


def _extend(phrase, word):
    """The hash of a phrase and one more word; for whole arrays or single numbers."""
    return (phrase * np.uint64(0x9E3779B97F4A7C15) ^ word) * np.uint64(0xC2B2AE3D27D4EB4F)


def _places(hashes: np.ndarray):
    """The filter's bits for each hash."""
    for k in range(FILTER_HASHES):
        yield (hashes >> np.uint64(9 * k)) % np.uint64(FILTER_BITS - k)


def _word_hash(word: bytes) -> np.uint64:
    return np.uint64(xxhash.xxh3_64_intdigest(word))


def _phrase_filter(phrases: DataFrame) -> np.ndarray:
    """A Bloom filter of ``phrases`` (lang, phrase), as packed bits."""
    def fill(batches):
        bits = np.zeros(FILTER_BITS, bool)
        with np.errstate(over="ignore"):
            for batch in batches:
                hashes = np.zeros(batch.num_rows, np.uint64)
                for i, (lang, phrase) in enumerate(zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist(), strict=True)):
                    h = _word_hash(lang.encode())
                    for word in phrase.encode().split(b" "):
                        h = _extend(h, _word_hash(word))
                    hashes[i] = h
                for places in _places(hashes):
                    bits[places] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits).tobytes()])], ["bits"])

    merged = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in phrases.coalesce(8).mapInArrow(fill, "bits binary").toLocalIterator():
        merged |= np.frombuffer(row.bits, np.uint8)
    return merged


def _keys(ids: np.ndarray, length: int, lang: str, hashes: np.ndarray, frequent: np.ndarray | None) -> np.ndarray:
    """The keys of all phrases of ``length`` words within pieces that start in the first ``CHUNK`` words and whose parts are frequent."""
    count_of = max(0, min(len(ids) - length + 1, CHUNK))
    key, inside = np.zeros(count_of, np.int64), np.ones(count_of, bool)
    for k in range(length):
        word = ids[k:k + count_of]
        inside &= word != PIECE_END
        key |= word << (WORD_BITS * (LONGEST - 1 - k))
    if frequent is not None:
        with np.errstate(over="ignore"):
            part = np.full(count_of + 1, _word_hash(lang.encode()))
            for k in range(length - 1):
                part = _extend(part, hashes[ids[k:k + count_of + 1]])
        known = np.ones(len(part), bool)
        for places in _places(part):
            known &= frequent[places >> np.uint64(3)] >> (np.uint8(7) - (places & np.uint64(7)).astype(np.uint8)) & 1 == 1
        inside &= known[:-1] & known[1:]
    return key[inside]


def _runs(batches, length: int, frequent: np.ndarray | None = None):
    """Count a task's phrases of ``length`` words; yields sorted runs of (lang, phrase, n)."""
    tries: dict[str, PhraseTrie] = {}
    ids: dict[bytes, int] = {b".": PIECE_END}
    hashes = np.zeros(1, np.uint64)

    def run(lang: str, spilled) -> list[pa.RecordBatch]:
        keys, counts = (np.concatenate(part) for part in zip(*spilled, strict=True))
        vocabulary = pa.array([w.decode() for w in ids], pa.string())
        words = [vocabulary.take(pa.array(keys >> (WORD_BITS * (LONGEST - 1 - k)) & ((1 << WORD_BITS) - 1))) for k in range(length)]
        table = pa.table({"lang": pa.array([lang] * len(keys)), "phrase": pc.binary_join_element_wise(*words, " "), "n": counts})
        return table.sort_by("phrase").to_batches(max_chunksize=50_000)

    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500).to_pydict()
            by_lang: dict[str, list[bytes]] = {}
            for lang, text in zip(part["lang"], part["text"], strict=True):
                by_lang.setdefault(lang, []).append((text or "").encode().translate(_BYTES))
            for lang, texts in by_lang.items():
                words = b".".join(texts).replace(b".", b" . ").split()
                for at in range(0, len(words), CHUNK):
                    chunk = words[at:at + CHUNK + length - 1]
                    fresh = list(set(chunk).difference(ids))
                    ids.update(zip(fresh, count(len(ids))))
                    if frequent is not None:
                        hashes = np.concatenate([hashes, np.array([_word_hash(w) for w in fresh], np.uint64)])
                    codes = np.fromiter(map(ids.__getitem__, chunk), np.int64, len(chunk))
                    tries.setdefault(lang, PhraseTrie()).add(*np.unique(_keys(codes, length, lang, hashes, frequent), return_counts=True))
                    # Without ids left for new words, everything goes out.
                    full = len(ids) > 1 << (WORD_BITS - 1)
                    while any(t.size for t in tries.values()) and (full or sum(t.size for t in tries.values()) > HELD):
                        largest = max(tries, key=lambda k: tries[k].size)
                        yield from run(largest, tries[largest].spill(0 if full else tries[largest].size // 2))
                    if full:
                        ids, hashes = {b".": PIECE_END}, np.zeros(1, np.uint64)
    for lang, trie in tries.items():
        if trie.size:
            yield from run(lang, trie.spill(0))


def count_phrases(docs: DataFrame, work: Workspace, least: int) -> tuple[DataFrame, DataFrame]:
    """How often phrases of 1 to ``LONGEST`` words occur in ``docs`` (text, lang).

    Returns those of at least ``least`` occurrences as (lang, n_words, phrase, n), and the number of all words as (lang, n).
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    levels, frequent, totals = [], None, None
    for length in range(1, LONGEST + 1):
        count_level = lambda batches, length=length, frequent=frequent: _runs(batches, length, frequent)
        runs = work.save(texts.mapInArrow(count_level, "lang string, phrase string, n bigint"), f"runs_{length}")
        totals = totals or runs.groupBy("lang").agg(F.sum("n").alias("n"))
        merged = runs.repartitionByRange("phrase", "lang").groupBy("phrase", "lang").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        levels.append(work.save(merged.select("lang", F.lit(length).alias("n_words"), "phrase", "n"), f"phrases_{length}"))
        if length < LONGEST:
            frequent = _phrase_filter(levels[-1])
    return reduce(DataFrame.unionByName, levels), totals


def mine_collocations(docs: DataFrame, work: Workspace, least: int = LEAST_COUNT, cover_percent: int = COVER_PERCENT,
                      top: int = TOP) -> DataFrame:
    """The ``top`` collocations of each language of ``docs`` (text, lang).

    A phrase of a occurrences is cut into two parts of l and r occurrences where
    a * a / (l * r) is smallest; score is that ratio in millionths. Phrases mostly found
    inside one longer phrase are left out.
    """
    frequent, totals = count_phrases(docs, work, least)
    candidates = frequent.where("n_words > 1").select("lang", "phrase", "n_words", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    joined = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = candidates.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"), "n_words", "words").select(
        "lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("n_words") - F.col("k")).alias("right"))
    part = lambda name, as_name: frequent.select("lang", F.col("phrase").alias(name), F.col("n").alias(as_name))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    millionths = F.lit(1_000_000).cast("decimal(7,0)") * (exact("a") * exact("a")).cast("decimal(31,0)")
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).withColumn(
        "score", F.call_function("div", millionths, exact("l") * exact("r")))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = candidates.where("n_words > 2").select("lang", "a", "n_words", "words", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)).alias("length")).select(
        "lang", "a", "length", "words", F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("length") + 1)).alias("start")).select(
        "lang", joined(F.col("start"), F.col("length")).alias("phrase"), "a")
    covering = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = lowest.join(covering, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < cover_percent * F.col("a")))
    # The best of each slice first, so that no task sorts all phrases of a language.
    order = [F.desc("cut.score"), F.desc("a"), F.col("phrase")]
    in_slice = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SLICES))).orderBy(*order))
    best = kept.withColumn("rank", in_slice).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n",
        F.col("cut.score").alias("score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of ``<folder>/documents.parquet``."""
    return mine_collocations(spark.read.parquet(f"{folder}/documents.parquet"), Workspace(spark, "collocations"))
