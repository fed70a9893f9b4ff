"""Near-duplicate documents by MinHash, sequential Bayesian pruning and exact verification.

Documents link when their sets of five-word shingles have a Jaccard similarity
of at least ``threshold``; linked documents form groups (connected components).

1. Every text is hashed once into a sketch: its set size, a 128-bit key of the
   whole set and a MinHash signature. Equal sets collapse into one class.
2. Signatures are cut into bands. Classes that share a band value are
   candidates. Each class is first compared with one leader per band value, so
   a group of n near copies costs about n comparisons, not n * n.
3. Candidates are compared one batch of hashes after another. After each batch
   a pair is dropped if the posterior probability that its similarity reaches
   the threshold is below ``miss``. Survivors are verified on their full sets.
4. Band values that still hold classes of different groups are compared in
   full, block against block, so no candidate pair across groups is skipped.
   Each pair is looked at in the first band it shares. The tasks verify
   survivors themselves and report only links that join two groups, so the
   rows they emit grow with the classes and not with the pairs.

Defined cases: texts without words (or NULL) have an empty set and link with
nothing. Texts of fewer than five words have one shingle, the whole sequence.
Rows without ``doc_id`` link with nothing. Rows that repeat a ``doc_id`` are one
document for linking. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayspark.functions.components import connected_components
from stayspark.llm.shingles import mix, shingle_set, text_bytes, word_hashes
from stayspark.llm.storage import Workspace, small_side

BANDS, ROWS = 40, 5  # at a similarity of 0.75 a pair shares no band with probability 2e-5
THRESHOLD = 0.75
MISS = 1e-6
BATCH = 40
BLOCK = 512  # classes of one band value compared at a time

_HASHES = BANDS * ROWS
_rng = np.random.default_rng(20240501)
_FACTOR = (_rng.integers(0, 1 << 31, _HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_SHIFT = _rng.integers(0, 1 << 32, _HASHES, dtype=np.uint32)[:, None]


def signature(shingles: np.ndarray) -> bytes:
    """The lowest value of each of 200 hash functions over the set, 16 bits each."""
    low = np.full(_HASHES, 0xFFFFFFFF, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(low, (short[None, at:at + 4096] * _FACTOR + _SHIFT).min(axis=1), out=low)
    return (low >> np.uint32(16)).astype(np.uint16).tobytes()


def fewest_matches(threshold: float = THRESHOLD, miss: float = MISS, batch: int = BATCH) -> list[tuple[int, int]]:
    """(hashes compared, fewest matches to go on) after each batch.

    With m of n hashes equal and a uniform prior, the similarity has a
    Beta(m + 1, n - m + 1) posterior. Its mass above the threshold equals the
    probability of at most m successes in n + 1 trials at the threshold.
    """
    out = []
    for n in range(batch, _HASHES + 1, batch):
        mass, m = 0.0, -1
        while mass < miss:
            m += 1
            mass += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        out.append((n, m))
    return out


def _stack(signatures) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), dtype=np.uint16).reshape(-1, _HASHES)


def similar_enough(a: np.ndarray, b: np.ndarray, bounds: list[tuple[int, int]]) -> np.ndarray:
    """Positions of the row pairs (a[i], b[i]) that pass every batch's bound."""
    alive, matches, done = np.arange(len(a)), np.zeros(len(a), dtype=np.int32), 0
    for n, least in bounds:
        matches = matches + (a[alive, done:n] == b[alive, done:n]).sum(axis=1)
        keep = matches >= least
        alive, matches, done = alive[keep], matches[keep], n
        if not len(alive):
            break
    return alive


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, high, low, signatures = [], [], [], []
        for raw in text_bytes(batch.column(1)):
            s = shingle_set(word_hashes(raw))
            sizes.append(len(s))
            high.append(int(s.sum(dtype=np.uint64).astype(np.int64)) if len(s) else 0)
            low.append(int(mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).astype(np.int64)) if len(s) else 0)
            signatures.append(signature(s) if len(s) else None)
        yield pa.record_batch(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(high, pa.int64()), pa.array(low, pa.int64()),
             pa.array(signatures, pa.binary())],
            names=["doc_id", "n_shingles", "high", "low", "signature"])


def _survivors(bounds: list[tuple[int, int]]):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            if len(pairs):
                yield pairs.iloc[similar_enough(_stack(pairs["sig_a"]), _stack(pairs["sig_b"]), bounds)][["a", "b"]]
    return compare


def _verified(threshold: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in batches:
            linked = [_linked(np.frombuffer(x.tobytes(), np.uint64), np.frombuffer(y.tobytes(), np.uint64), threshold)
                      for x, y in zip(text_bytes(pairs.column("set_a")), text_bytes(pairs.column("set_b")), strict=True)]
            yield pairs.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return verify


def _linked(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Whether two shingle sets reach the threshold."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= 100 * threshold * (len(a) + len(b) - both)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(word_hashes(raw)).tobytes() for raw in text_bytes(batch.column(1))]
        yield pa.record_batch([batch.column(0), pa.array(sets, pa.binary())], names=["node", "shingles"])


def _crossing_pairs(left: pd.DataFrame, right: pd.DataFrame, bounds: list[tuple[int, int]]) -> Iterator[tuple[int, np.ndarray]]:
    """(i, js): the classes of ``right`` in other groups that may be similar to class i of ``left``.

    Only pairs whose first shared band is the block's own, so other band values do not repeat them.
    """
    if not len(left) or not len(right):
        return
    sig_l, sig_r = _stack(left["signature"]), _stack(right["signature"])
    root_l, root_r, band = left["root"].to_numpy(), right["root"].to_numpy(), left["band"].iat[0]
    for i in range(len(left)):
        js = np.flatnonzero(root_r != root_l[i])
        js = js[similar_enough(np.broadcast_to(sig_l[i], (len(js), _HASHES)), sig_r[js], bounds)]
        if len(js):
            equal = (sig_r[js] == sig_l[i]).reshape(len(js), BANDS, ROWS).all(axis=2)
            js = js[equal.argmax(axis=1) == band]
        if len(js):
            yield i, js


def _suspects(bounds: list[tuple[int, int]]):
    """The classes of a block pair that have a possible partner in another group."""

    def find(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        a, b = np.zeros(len(left), dtype=bool), np.zeros(len(right), dtype=bool)
        for i, js in _crossing_pairs(left, right, bounds):
            a[i] = b[js] = True
        return pd.concat([left[a], right[b]])[["value", "i", "j", "node"]].drop_duplicates()
    return find


def _joining_links(bounds: list[tuple[int, int]], threshold: float):
    """Verified links between the groups of a block pair, at most one for each two groups it joins."""

    def find(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        sets_l, sets_r = ([np.frombuffer(x, np.uint64) for x in side["shingles"]] for side in (left, right))
        parent = {root: root for root in {*left["root"], *right["root"]}}

        def top(root: int) -> int:
            while parent[root] != root:
                parent[root] = root = parent[parent[root]]
            return root

        found = []
        for i, js in _crossing_pairs(left, right, bounds):
            for j in js:
                mine, other = top(left["root"].iat[i]), top(right["root"].iat[j])
                if mine != other and _linked(sets_l[i], sets_r[j], threshold):
                    parent[mine] = other
                    found.append((left["node"].iat[i], right["node"].iat[j]))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return find


def _by_block(compare):
    """Apply ``compare`` to the two sides of each block pair; the rows of one arrive together."""

    def sides(rows: pd.DataFrame) -> pd.DataFrame:
        return compare(rows[rows["side"] < 2], rows[rows["side"] != 1])  # 0: on both sides, 1: left, 2: right

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for rows in batches:
            if not len(rows):
                continue
            rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
            keys = [rows[k].to_numpy() for k in ("value", "i", "j")]
            starts = [0, *(np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1).tolist()]
            for start, end in zip(starts, starts[1:], strict=False):
                yield sides(rows.iloc[start:end])
            held = rows.iloc[starts[-1]:]
        if held is not None:
            yield sides(held)
    return run


def near_duplicate_groups(docs: DataFrame, threshold: float = THRESHOLD, miss: float = MISS) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable through links, the
    document itself included.
    """
    work = Workspace(docs.sparkSession, "near_duplicates")
    bounds = fewest_matches(threshold, miss)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = work.save(
        texts.mapInArrow(_sketch, "doc_id bigint, n_shingles bigint, high bigint, low bigint, signature binary"), "sketches")

    linkable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = work.save(linkable.groupBy("high", "low").agg(F.min("doc_id").alias("node")), "classes")
    members = linkable.select("doc_id", "high", "low").join(classes, ["high", "low"])
    # An id that repeats with other texts belongs to several classes, which the shared id links.
    same_id = members.where("doc_id <> node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    signatures = work.save(
        linkable.join(classes, ["high", "low"]).where("doc_id = node").groupBy("node").agg(F.min("signature").alias("signature")),
        "signatures")

    banded = signatures.select("node", F.posexplode(F.array(*[
        F.xxhash64(F.lit(k), F.expr(f"substring(signature, {2 * ROWS * k + 1}, {2 * ROWS})")) for k in range(BANDS)])).alias("band", "value"))
    leaders = banded.groupBy("value").agg(
        F.min(F.struct(F.xxhash64("node").alias("turn"), "node")).alias("first"), F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = work.save(banded.join(leaders.select("value", F.col("first.node").alias("leader"), "size"), "value"), "shared")

    first = shared.where("node <> leader").select(
        F.greatest("node", "leader").alias("a"), F.least("node", "leader").alias("b")).distinct()
    links = work.save(_verify(_prune(first, signatures, bounds), texts, threshold, work), "links")
    roots = work.save(connected_components(links.unionByName(same_id), work.save), "roots")

    more = _links_across(shared, roots, signatures, texts, threshold, bounds, work)
    if more is not None:
        roots = work.save(connected_components(links.unionByName(same_id).unionByName(more), work.save), "roots")

    found = sketches.select("doc_id", "n_shingles").join(roots, F.col("doc_id") == F.col("node"), "left")
    return found.select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def _prune(pairs: DataFrame, signatures: DataFrame, bounds) -> DataFrame:
    """The pairs (a, b) whose signatures leave the threshold possible."""
    side = lambda name: signatures.select(F.col("node").alias(name), F.col("signature").alias(f"sig_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(_survivors(bounds), "a bigint, b bigint")


def _links_across(shared: DataFrame, roots: DataFrame, signatures: DataFrame, texts: DataFrame, threshold: float, bounds,
                  work: Workspace) -> DataFrame | None:
    """Links between groups that share a band value; None if there is nothing to look at."""
    labelled = shared.select("value", "band", "node", "size").join(roots, "node", "left").select(
        "value", "band", "node", "size", F.coalesce("root", "node").alias("root"))
    open_values = labelled.groupBy("value").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo <> hi")
    blocks = F.expr(f"cast(ceil(size / {BLOCK}) as int)")
    rows = (
        labelled.join(open_values.select("value"), "value").join(signatures, "node")
        .withColumn("own", F.pmod(F.xxhash64("node", F.lit(7)), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("value", "band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"),
                "node", "root", "signature"))

    def compared(rows: DataFrame, compare, schema: str) -> DataFrame:
        return rows.repartition("value", "i", "j").sortWithinPartitions("value", "i", "j").mapInPandas(_by_block(compare), schema)

    suspects = work.save(compared(rows, _suspects(bounds), "value bigint, i int, j int, node bigint"), "suspects")
    if not suspects.take(1):
        return None
    sets = _shingles_of(suspects.select(F.col("node").alias("doc_id")), texts, work)
    rows = rows.join(suspects, ["value", "i", "j", "node"]).join(sets, "node")
    return work.save(compared(rows, _joining_links(bounds, threshold), "a bigint, b bigint"), "links")


def _shingles_of(ids: DataFrame, texts: DataFrame, work: Workspace) -> DataFrame:
    """(node, shingles) of the documents in ``ids`` (doc_id)."""
    nodes = small_side(work.save(ids.distinct(), "nodes"))
    return texts.join(nodes, "doc_id").select("doc_id", "text").mapInArrow(_sets, "node bigint, shingles binary")


def _verify(pairs: DataFrame, texts: DataFrame, threshold: float, work: Workspace) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    pairs = work.save(pairs, "survivors")
    sets = _shingles_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), texts, work)
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"set_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .mapInArrow(_verified(threshold), "a bigint, b bigint").distinct())


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id."""
    groups = near_duplicate_groups(docs, threshold)
    extra = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_copy")).distinct()
    extra = Workspace(docs.sparkSession, "near_duplicates").save(extra, "copies")
    return docs.join(small_side(extra), docs["doc_id"] == extra["_copy"], "left_anti")


def document_duplicates(spark, folder: str) -> DataFrame:
    """Set size, group and whether it is kept for every document; the smallest id of a group is kept."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
