"""Near-duplicate vectors by an exact metric range join.

Vectors of one label link when their cosine reaches ``COSINE``. On unit vectors
that is a Euclidean distance of at most r = sqrt(2 - 2 * cosine).

Sampled pivots divide each label's vectors into cells: a vector's home is the
cell of its nearest pivot. By the triangle inequality, a vector farther than r
from the plane between two pivots has no partner behind it. So a vector is also
sent to just those cells whose border lies within r, and every cell can be
joined on its own without losing a pair. Cells are compared in blocks of
bounded size, which report link counts and local groups, never all pairs.

Equal vectors are compared once and counted as often as they occur. Defined
cases: vectors that are NULL, zero or hold NULL or non-finite numbers, and
those without a label, link with nothing. Vectors of different length never link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayspark.functions.components import connected_components
from stayspark.llm.storage import Workspace

COSINE = 0.98
CELL = 2000  # vectors per pivot aimed at
MAX_PIVOTS = 4096  # over all labels: bounds what every task is handed
BLOCK = 2048

_POINT = "space string, node bigint, copies bigint, unit binary"


def _units(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), dtype=np.float64).reshape(len(vectors), -1)


def _normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = []
        for v in batch.column(3).to_pylist():
            v = np.array(v, dtype=np.float64)
            v = v / np.abs(v).max()  # keeps the squares of very large or small numbers in range
            units.append((v / np.linalg.norm(v)).tobytes())
        yield pa.record_batch([*batch.columns[:3], pa.array(units, pa.binary())], names=["space", "node", "copies", "unit"])


def _spread(pivots: dict[str, np.ndarray], reach: float):
    """Send each vector to its home cell and to the cells whose border is within ``reach``."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for space, part in rows.groupby("space", sort=False):
                centres = pivots.get(space)
                if centres is None:
                    yield part.assign(cell=0, home=True)
                    continue
                x = _units(part["unit"])
                squared = 2 - 2 * (x @ centres.T)
                home = squared.argmin(axis=1)
                gaps = np.sqrt(np.maximum(0, 2 - 2 * (centres @ centres.T)))[home]
                beyond = squared - squared[np.arange(len(x)), home][:, None]
                row, cell = np.nonzero(beyond <= 2 * reach * gaps + 1e-9)
                yield part.iloc[row].assign(cell=cell, home=cell == home[row])
    return send


def _compare(cosine: float):
    """Links of one pair of blocks: ``links`` of each home vector, and each linked vector's local group."""

    def links(block: pd.DataFrame) -> pd.DataFrame:
        left, right = block[block["left"]], block[block["right"]]
        a, b = left["node"].to_numpy(), right["node"].to_numpy()
        if not len(a) or not len(b):
            return pd.DataFrame({"node": a[:0], "links": a[:0], "root": a[:0]})
        near = (_units(left["unit"]) @ _units(right["unit"]).T >= cosine) & (a[:, None] != b[None, :])
        row, col = np.nonzero(near)
        count = np.bincount(row, weights=right["copies"].to_numpy()[col], minlength=len(a)).astype(np.int64)
        root_a, root_b = a.copy(), b.copy()
        while True:  # spread the smallest id along the links
            before = root_a.copy(), root_b.copy()
            np.minimum.at(root_a, row, root_b[col])
            np.minimum.at(root_b, col, root_a[row])
            if (before[0] == root_a).all() and (before[1] == root_b).all():
                break
        found, linked = count > 0, np.unique(col)
        return pd.DataFrame({"node": np.concatenate([a[found], b[linked]]), "root": np.concatenate([root_a[found], root_b[linked]]),
                             "links": np.concatenate([count[found], np.zeros(len(linked), dtype=np.int64)])})
    return links


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of ``vectors`` (vec_id, embedding, label)."""
    work = Workspace(vectors.sparkSession, "vector_duplicates")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite, F.lit(False))
    rows = work.save(vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", usable.alias("usable"),
        F.concat_ws(":", F.size("embedding").cast("string"), F.col("label").cast("string")).alias("space"),
        F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2")), "rows")
    classes = work.save(rows.where("usable").groupBy("space", "h1", "h2").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")), "classes")
    points = work.save(classes.select("space", "node", "copies", "embedding").mapInArrow(_normalise, _POINT), "points")

    share = min(1.0 / CELL, MAX_PIVOTS / max(1, points.count()) / 2)
    drawn = points.where(F.pmod(F.xxhash64("node", F.lit(3)), F.lit(1 << 40)) < share * (1 << 40)).select("space", "unit").toPandas()
    pivots = {space: np.unique(_units(part["unit"]), axis=0) for space, part in drawn.groupby("space")}
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine)))
    cells = work.save(points.mapInPandas(_spread(pivots, reach), f"{_POINT}, cell bigint, home boolean"), "cells")

    blocks = F.expr(f"cast(ceil(members / {BLOCK}) as int)")
    sized = cells.join(cells.groupBy("space", "cell").agg(F.count(F.lit(1)).alias("members")), ["space", "cell"])
    own = F.pmod(F.xxhash64("node", F.lit(5)), blocks).cast("int")
    # Home vectors of block i meet all vectors of block j.
    tasks = sized.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).withColumn(
        "role", F.explode(F.when(F.col("own") == F.col("other"), F.array(F.lit(0))).otherwise(F.array(F.lit(1), F.lit(2)))))
    tasks = tasks.where("home or role <> 1").select(
        "space", "cell", F.when(F.col("role") == 2, F.col("other")).otherwise(F.col("own")).alias("i"),
        F.when(F.col("role") == 2, F.col("own")).otherwise(F.col("other")).alias("j"),
        (F.col("home") & (F.col("role") != 2)).alias("left"), (F.col("role") != 1).alias("right"), "node", "copies", "unit")
    found = work.save(tasks.groupBy("space", "cell", "i", "j").applyInPandas(_compare(cosine), "node bigint, links bigint, root bigint"), "links")

    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")), work.save)
    judged = classes.select("space", "h1", "h2", "node", "copies").join(counts, "node", "left").join(roots, "node", "left").select(
        "space", "h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("root"),
        F.lit(True).alias("usable"))
    return rows.select("vec_id", "space", "h1", "h2", "usable").join(judged, ["space", "h1", "h2", "usable"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))


def embedding_duplicates(spark, folder: str) -> DataFrame:
    """Links, group and whether it is kept for every vector; the smallest id of a group is kept."""
    found = near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
