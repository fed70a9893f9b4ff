"""Merkle manifest: one digest per data set, and proofs that single documents belong to it.

The documents of a source, ascending by doc_id, are the leaves of a tree. While a
level has several nodes, each 16 consecutive ones are hashed into their
parent; the last run may be shorter. The tops of the sources' trees are in
turn the leaves of the tree that ends in the data set's root.

Proofs are made for whole partitions of leaves at once (an Octopus multiproof). A partition
first lists the coordinates of the nodes that its leaves cannot derive, each once.
These are fetched in one join. Then it derives all shared interior nodes and
expands the proof of every single leaf from them.

Defined cases: a NULL field counts as absent, which differs from empty. Documents
without source form a source of their own, before all others. Documents without
doc_id come first in their source. Rows with the same doc_id are ordered by
digest, and equal ones stay separate leaves. An empty table has no root and no proofs.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayspark.llm.storage import Workspace, small_side

ARITY = 16
BLOCK = ARITY ** 3  # neighbouring leaves that are proven together
ROOT_TREE = "root"


class Manifest(NamedTuple):
    """Written tables of a data set's trees.

    leaves: tree, position, size (leaves of the tree), digest and the other columns of the records.
    nodes: tree, level, position, digest of every node, leaves included.
    sources: the tree over the sources' tops, as another manifest; None for that tree itself.
    root: the last digest, or None without leaves.
    """

    leaves: DataFrame
    nodes: DataFrame
    sources: Manifest | None
    root: str | None


def record_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each written with its length in bytes so that no two records read alike."""
    written = [F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*written), 256)


def source_key(source: Column) -> Column:
    """A tree's name: never NULL, and in the order of the sources with NULL first."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _placed(records: DataFrame, order: list[str], work: Workspace) -> DataFrame:
    """Add ``position`` and ``size`` within each tree, without sorting a tree in one task."""
    keys = ["tree", *order]
    rows = work.save(records.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id()), "ordered")
    rows = rows.withColumn("part", F.shiftrightunsigned("row", 33))
    whole = Window.partitionBy("tree")
    spans = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "tree", "part", "first", F.sum("n").over(whole).alias("size"),
        F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    spans = small_side(work.save(spans, "spans"))
    return rows.join(spans, ["tree", "part"]).withColumn("position", F.col("before") + F.col("row") - F.col("first")).drop("part", "row", "first", "before")


def _grow(records: DataFrame, order: list[str], work: Workspace) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(leaves, nodes, tops) of the trees over ``records`` (tree, digest, columns of ``order``)."""
    leaves = work.save(_placed(records, order, work), "leaves")
    level = leaves.select("tree", F.lit(0).alias("level"), "position", "size", "digest")
    nodes, largest, height = level, leaves.agg(F.max("size")).first()[0] or 0, 0
    while largest > 1:
        height += 1
        run = F.transform(F.array_sort(F.collect_list(F.struct("position", "digest"))), lambda child: child["digest"])
        level = work.save(level.where("size > 1").groupBy(
            "tree", F.floor(F.col("position") / ARITY).alias("position"), F.ceil(F.col("size") / ARITY).alias("size")).agg(
            F.sha2(F.array_join(run, ""), 256).alias("digest")).select("tree", F.lit(height).alias("level"), "position", "size", "digest"), "level")
        nodes, largest = nodes.unionByName(level), -(-largest // ARITY)
    return leaves, nodes.drop("size"), nodes.where("size = 1").select("tree", "digest")


def build_manifest(records: DataFrame, work: Workspace) -> Manifest:
    """The manifest of ``records`` (tree, doc_id, digest and any other columns)."""
    leaves, nodes, tops = _grow(records, ["doc_id", "digest"], work)
    top_leaves, top_nodes, top = _grow(tops.select(F.lit(ROOT_TREE).alias("tree"), F.col("tree").alias("source_tree"), "digest"), ["source_tree"], work)
    root = top.first()
    root = root and root.digest
    return Manifest(leaves, nodes, Manifest(top_leaves, top_nodes, None, root), root)


def _missing(key: tuple[pa.Scalar, ...], leaves: pa.Table) -> pa.Table:
    """The fewest nodes that, with these leaves, give every node above them."""
    known, size, level, out = set(leaves["position"].to_pylist()), leaves["size"][0].as_py(), 0, []
    while size > 1:
        parents = {position // ARITY for position in known}
        out += [(level, child) for parent in parents for child in range(parent * ARITY, min((parent + 1) * ARITY, size)) if child not in known]
        known, size, level = parents, -(-size // ARITY), level + 1
    return pa.table({
        "tree": pa.array([key[0].as_py()] * len(out), pa.string()), "block": pa.array([key[1].as_py()] * len(out), pa.int64()),
        "level": pa.array([node[0] for node in out], pa.int32()), "position": pa.array([node[1] for node in out], pa.int64())})


def _expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Add ``top`` and ``path`` to ``leaves``, from the fetched nodes and, at level -1, the path above the tree."""
    import hashlib

    nodes, above = {}, []
    for level, position, digest, path in zip(*[fetched[c].to_pylist() for c in ("level", "position", "digest", "above")], strict=True):
        if level < 0:
            above = path or []
        else:
            nodes.setdefault(level, {})[position] = digest
    known, size, runs = dict(zip(leaves["position"].to_pylist(), leaves["digest"].to_pylist(), strict=True)), leaves["size"][0].as_py(), []
    while size > 1:
        level = known | nodes.get(len(runs), {})
        run = {p: [level[c] for c in range(p * ARITY, min((p + 1) * ARITY, size))] for p in {position // ARITY for position in known}}
        runs.append((list(known), run))
        known, size = {p: hashlib.sha256("".join(digests).encode()).hexdigest() for p, digests in run.items()}, -(-size // ARITY)
    paths = {0: above}
    for positions, run in reversed(runs):
        paths = {p: ["".join(run[p // ARITY][:p % ARITY]), "".join(run[p // ARITY][p % ARITY + 1:]), *paths[p // ARITY]] for p in positions}
    return leaves.drop_columns(["tree", "block", "position", "size"]).append_column(
        "top", pa.array([known[0]] * len(leaves), pa.string())).append_column(
        "path", pa.array([paths[p] for p in leaves["position"].to_pylist()], pa.list_(pa.string())))


def prove(manifest: Manifest, work: Workspace, leaves: DataFrame | None = None) -> DataFrame:
    """The proofs of ``leaves`` (all rows of ``manifest.leaves`` or some of them).

    Adds ``top``, the digest of the leaf's tree, and ``path``: from the leaf up to the root, what
    stands left and what stands right of the node's digest when its parent is hashed.
    """
    leaves = (manifest.leaves if leaves is None else leaves).withColumn("block", F.floor(F.col("position") / BLOCK))
    places = leaves.select("tree", "block", "position", "size")
    missing = work.save(places.groupBy("tree", "block").applyInArrow(_missing, "tree string, block bigint, level int, position bigint"), "missing")
    no_path = F.lit(None).cast("array<string>")
    fetched = missing.join(manifest.nodes, ["tree", "level", "position"]).select("tree", "block", "level", "position", "digest", no_path.alias("above"))
    if manifest.sources:
        above = prove(manifest.sources, work).select(F.col("source_tree").alias("tree"), F.col("path").alias("above"))
        fetched = fetched.unionByName(places.select("tree", "block").distinct().join(work.save(above, "above"), "tree").select(
            "tree", "block", F.lit(-1).alias("level"), F.lit(0).cast("bigint").alias("position"), F.lit("").alias("digest"), "above"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema if f.name not in ("tree", "block", "position", "size"))
    fetched = work.save(fetched, "fetched")
    return leaves.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(_expand, f"{kept}, top string, path array<string>")


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's ``digest`` and its ``path``; any change to the leaf changes it."""
    steps = F.sequence(F.lit(1), F.size(path) - 1, F.lit(2))
    return F.when(F.size(path) == 0, digest).otherwise(F.aggregate(
        steps, digest, lambda value, k: F.sha2(F.concat(F.get(path, k - 1), value, F.get(path, k)), 256)))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document of ``<folder>/documents.parquet``, and show that proofs fail for altered texts.

    Where 5 divides the checksum of its id, a document is checked with its text in lower case.
    """
    work = Workspace(spark, "manifest")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    digest_of = lambda text: record_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    records = docs.select(source_key(F.col("source")).alias("tree"), "doc_id", digest_of(F.col("text")).alias("digest"),
                          F.when(altered, digest_of(lower)).alias("altered_digest"))
    manifest = build_manifest(work.save(records, "records"), work)
    proven = prove(manifest, work).select(
        "doc_id", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), F.lit(manifest.root).alias("root"),
        F.sha2(F.array_join("path", ""), 256).alias("proof_sha256"),
        fold(F.coalesce("altered_digest", "digest"), F.col("path")).alias("folded_root"))
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
