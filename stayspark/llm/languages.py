"""Language identification by nearest centroid over TF-IDF vectors of character n-grams.

A text becomes a vector of hashed byte pairs and triples of its letters,
weighted by TF-IDF and scaled to length one. Each language has several
centroids, clustered from a bounded sample of labelled texts. A text takes the
language of the centroid with the highest cosine. It is rejected if that
cosine is nearer to what texts of other languages reach against the language's
centroids than to what its own texts of similar length reach.

Defined cases: NULL texts and texts without a letter get ``und`` with score 0
and are rejected, and so is every text if there is nothing to learn from.
Rows without ``doc_id`` or language are not learned from. Ties go to the
language that sorts first. Whole texts are read, whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayspark.llm.shingles import text_bytes
from stayspark.llm.storage import Workspace

DIMENSIONS = 4096
SAMPLE_PER_LANGUAGE = 1000  # labelled texts that centroids are clustered from
CENTROIDS = 6
SLACK = 0.25  # share of the usual cosine under which a text is rejected if there is no other language to compare with
PIECE_BYTES = 1 << 19
UNKNOWN = "und"

_LETTER = np.full(256, 32, dtype=np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]  # one per centroid
    centroids: np.ndarray  # (centroids, dimensions)
    weights: np.ndarray  # inverse document frequencies
    floors: np.ndarray  # per centroid, the lowest accepted cosine by the text's binary order of magnitude


def ngram_counts(texts: list[np.ndarray]) -> np.ndarray:
    """(texts, dimensions) counts of the hashed byte pairs and triples."""
    out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    for first, last, raw, owner in _pieces(texts):
        b = _LETTER[raw]
        pair = b[:-1] * np.uint32(257) + b[1:]
        same = owner[:-1] == owner[1:]
        triple = pair[:-1] * np.uint32(263) + b[2:]
        cells = [(owner[:-1] * DIMENSIONS + _cell(pair))[same],
                 (owner[:-2] * DIMENSIONS + _cell(triple))[same[:-1] & same[1:]]]
        out[first:last] += np.bincount(np.concatenate(cells), minlength=(last - first) * DIMENSIONS).reshape(-1, DIMENSIONS)
    return out


def _cell(code: np.ndarray) -> np.ndarray:
    return ((code * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)


def _pieces(texts: list[np.ndarray]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of short texts, and long texts in overlapping parts: (first, last, bytes, text of each byte)."""
    first = 0
    while first < len(texts):
        if len(texts[first]) > PIECE_BYTES:
            for at in range(0, len(texts[first]) - 2, PIECE_BYTES):
                part = texts[first][at:at + PIECE_BYTES + 2]
                yield first, first + 1, part, np.zeros(len(part), dtype=np.int64)
            first += 1
            continue
        last, size = first, 0
        while last < len(texts) and size + len(texts[last]) <= PIECE_BYTES and last - first < 256:
            size += len(texts[last])
            last += 1
        if size > 2:
            run = texts[first:last]
            yield first, last, np.concatenate(run), np.repeat(np.arange(last - first), [len(t) for t in run])
        first = last


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    v = np.log1p(counts) * weights
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)


def _magnitude(counts: np.ndarray) -> np.ndarray:
    return np.log2(1 + counts.sum(axis=1)).astype(int).clip(0, 31)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n = np.zeros(DIMENSIONS, dtype=np.int64), 0
    for batch in batches:
        texts = list(text_bytes(batch.column(0)))
        for at in range(0, len(texts), 256):
            total += (ngram_counts(texts[at:at + 256]) > 0).sum(axis=0)
        n += len(texts)
    yield pa.record_batch([pa.array(np.arange(-1, DIMENSIONS)), pa.array(np.concatenate(([n], total)))], names=["cell", "texts"])


def _cluster(weights: np.ndarray, centroids: int):
    """Spherical k-means over one language's sample."""

    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        texts = [np.frombuffer(t.encode(), dtype=np.uint8) for t in sample.sort_values("turn")["text"]]
        counts = np.concatenate([ngram_counts(texts[at:at + 256]) for at in range(0, len(texts), 256)])
        v = _vectors(counts, weights).astype(np.float32)
        centres = v[:1]
        while len(centres) < min(centroids, len(v)):  # start from texts far from each other
            centres = np.vstack([centres, v[np.argmin((v @ centres.T).max(axis=1))]])
        for _ in range(12):
            nearest = np.argmax(v @ centres.T, axis=1)
            sums = np.stack([v[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k] for k in range(len(centres))])
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        return pd.DataFrame({"lang": sample["lang"].iat[0], "centroid": [c.astype(np.float32).tobytes() for c in centres]})
    return fit


def _cosines(languages: list[str], centroids: np.ndarray, weights: np.ndarray):
    """Each sample text's highest cosine to every language's centroids."""
    names = sorted(set(languages))
    of = [np.flatnonzero(np.array(languages) == name) for name in names]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = list(text_bytes(batch.column(0))), np.array(batch.column(1).to_pylist(), dtype=object)
            for at in range(0, len(texts), 256):
                counts = ngram_counts(texts[at:at + 256])
                cosine = _vectors(counts, weights).astype(np.float32) @ centroids.T
                for name, columns in zip(names, of, strict=True):
                    yield pa.record_batch([pa.array([name] * len(counts), pa.string()), pa.array(langs[at:at + 256] == name, pa.bool_()),
                                           pa.array(_magnitude(counts), pa.int64()), pa.array(cosine[:, columns].max(axis=1).astype(float))],
                                          names=["lang", "own", "size", "cosine"])
    return measure


def _floors(reached: pd.DataFrame, slack: float) -> dict[str, np.ndarray]:
    """Per language, the lowest accepted cosine for each size, from (lang, own, size, low, high).

    It lies halfway between the language's own texts and those of other
    languages, and never above its own. Sizes not seen take the nearest seen.
    """
    out = {}
    for lang, rows in reached.groupby("lang"):
        own, other = (rows[rows["own"] == side].set_index("size") for side in (True, False))
        low = own["low"]
        high = other["high"].reindex(low.index).fillna(other["high"].max())
        floor = np.minimum(low, (low + high) / 2).to_numpy() if len(other) else (low * slack).to_numpy()
        known = low.index.to_numpy()
        out[lang] = floor[np.abs(np.arange(32)[:, None] - known).argmin(axis=1)].astype(np.float32)
    return out


def learn_languages(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE,
                    centroids: int = CENTROIDS, slack: float = SLACK) -> LanguageModel | None:
    """Fit a model to ``labelled`` (doc_id, text, lang); None if it holds no usable row.

    Document frequencies cover all rows. Centroids come from about
    ``sample_per_language`` texts of each language, chosen by a hash of the id.
    """
    rows = labelled.select("doc_id", "text", "lang").where("doc_id is not null and lang is not null and text is not null")
    found = (rows.select("text").mapInArrow(_document_frequencies, "cell bigint, texts bigint")
             .groupBy("cell").agg(F.sum("texts").alias("texts")).toPandas().sort_values("cell")["texts"].to_numpy())
    if not len(found) or not found[0]:
        return None
    weights = (np.log((1 + found[0]) / (1 + found[1:])) + 1).astype(np.float32)
    share = rows.groupBy("lang").agg((F.lit(float(sample_per_language)) / F.count(F.lit(1))).alias("share"))
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    fitted = (rows.select("doc_id", "lang", turn.alias("turn")).join(F.broadcast(share), "lang").where("turn < share")
              .select("doc_id", "turn"))
    work = Workspace(labelled.sparkSession, "languages")
    sample = work.save(rows.join(F.broadcast(fitted), "doc_id"), "sample")  # about sample_per_language ids of each language
    model = sample.groupBy("lang").applyInPandas(_cluster(weights, centroids), "lang string, centroid binary")
    parts = model.toPandas().sort_values("lang", kind="stable")
    if not len(parts):
        return None
    languages, centres = parts["lang"].tolist(), np.stack([np.frombuffer(c, dtype=np.float32) for c in parts["centroid"]])
    reached = sample.select("text", "lang").mapInArrow(_cosines(languages, centres, weights), "lang string, own boolean, size bigint, cosine double")
    floors = _floors(reached.groupBy("lang", "own", "size").agg(
        F.percentile_approx("cosine", 0.01).alias("low"), F.percentile_approx("cosine", 0.99).alias("high")).toPandas(), slack)
    return LanguageModel(languages, centres, weights, np.stack([floors[lang] for lang in languages]))


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """A struct per text: lang, score (the cosine, 0 to 1) and rejected."""
    kind = "struct<lang:string,score:double,rejected:boolean>"
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected")).cast(kind)

    @F.arrow_udf(kind)
    def nearest(column: pa.Array) -> pa.Array:
        column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        texts, langs, scores, rejected = list(text_bytes(column)), [], [], []
        for at in range(0, len(texts), 256):
            counts = ngram_counts(texts[at:at + 256])
            cosine = _vectors(counts, model.weights).astype(np.float32) @ model.centroids.T
            best = cosine.argmax(axis=1)
            score = cosine[np.arange(len(best)), best]
            langs += [model.languages[k] for k in best]
            scores += score.clip(0, 1).astype(float).tolist()
            rejected += (score < model.floors[best, _magnitude(counts)]).tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                                           pa.array(rejected, pa.bool_())], ["lang", "score", "rejected"])

    readable = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    found = nearest(F.when(readable, text))
    return F.when(readable, found).otherwise(
        F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected")).cast(kind))


def keep_identified(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` without the rejected texts; a missing ``lang`` is filled with the language found."""
    name = "_found"
    while name in docs.columns:
        name += "_"
    judged = docs.withColumn(name, language_of(F.col("text"), model)).where(~F.col(f"{name}.rejected"))
    return judged.withColumn("lang", F.coalesce("lang", f"{name}.lang")).drop(name)


def document_languages(spark, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones.

    The held-out quarter (by a checksum of the id) measures accuracy.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
        F.col("found.rejected").alias("rejected"))
