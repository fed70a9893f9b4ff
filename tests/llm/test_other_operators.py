"""Corpus operators over pages, URLs and vectors, on small made-up rows, and the pipeline."""

import base64
import hashlib
import os
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from stayspark.llm.storage import Workspace
from stayspark.llm.url_filter import judge_urls
from stayspark.llm.vector_duplicates import near_duplicate_vectors
from stayspark.llm.warc import GAP, MAGIC, read_archives, write_archives


def _digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_archives_survive_magic_lines_and_small_splits(spark):
    rng = random.Random(1)
    fake = f"{MAGIC}WARC-Type: response\r\nContent-Length: 5{GAP}abcde{GAP}"
    html = [None, "", "é" * 50, fake * 3, f"x{MAGIC}", f"{fake}{MAGIC}WARC-Type: response\r\nContent-Length: 999999{GAP}"]
    html += ["<p>" + "ü" * rng.randrange(3000) + fake * rng.randrange(2) for _ in range(60)] + ["same page"] * 4
    pages = spark.createDataFrame([(i, f"http://h/\n{i}", h, "x") for i, h in enumerate(html)], "page_id long, url string, html string, value string")
    work = Workspace(spark, "warc")
    path = os.path.join(work.path, "archives")
    write_archives(pages.repartition(3), path, work)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4099")
    try:
        got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in read_archives(spark, path, work).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    first = {}
    for i, h in enumerate(html):
        first.setdefault(h or "", i)
    assert got == {i: (len((h or "").encode()), _digest(h), "response" if first[h or ""] == i else "revisit",
                       None if first[h or ""] == i else first[h or ""]) for i, h in enumerate(html)}


def test_archives_have_every_required_header(spark):
    pages = spark.createDataFrame([(1, "http://h/1", "same"), (2, "http://h/2", "same"), (None, "http://h/3", "x"), (None, "http://h/4", "y")], "page_id long, url string, html string")
    work = Workspace(spark, "warc")
    path = os.path.join(work.path, "archives")
    write_archives(pages, path, work)
    heads = [r.value.split(GAP)[0] for r in spark.read.option("lineSep", MAGIC).text(path).collect() if r.value]
    fields = [dict(line.split(": ", 1) for line in head.split("\r\n")) for head in heads]
    assert len({f["WARC-Record-ID"] for f in fields}) == 4
    assert all({"WARC-Date", "WARC-Type", "Content-Length"} <= f.keys() for f in fields)
    assert ["WARC-Profile" in f for f in fields] == [f["WARC-Type"] == "revisit" for f in fields]


def test_pipeline_stages_keep_columns_of_any_name(spark, sf0001):
    names = ["part", "cut", "passes", "_key", "_of", "_drop", "_cut", "_kept", "_parts", "_others", "_copy", "_found", "_quality", "size", "rows", "a b", "hash", "key"]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    named = docs.select("*", *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in names])
    for _, stage in corpus_pipeline.STAGES:
        out = stage(spark, named, sf0001)
        assert out.columns[:len(named.columns)] == named.columns
        rows = out.select("doc_id", *[F.col(f"`{name}`") for name in names]).collect()
        assert rows and all(r[name] == f"{name} {r.doc_id}" for r in rows for name in names)


def test_url_rules_and_exact_host_list(spark):
    hosts = [f"h{i}.example.org" for i in range(3000)]
    urls = [None, "", "no-scheme.net/", "http://A.NET/x", "http://a.net", "https://x.example.net/en/1?q=/de/", "http://example.com/de/", "http://b.org/fr/1#x"]
    rows = [(i, u, "x") for i, u in enumerate(urls + [f"http://{h}/p" for h in hosts])]
    listed = spark.createDataFrame([(h,) for h in hosts[::7]] + [(None,), ("unseen.example",)], "host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(
        spark.createDataFrame(rows, "page_id long, url string, rule string"), listed).collect()}
    assert [got[i] for i in range(8)] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("a.net", "/x", "net/", "block"), ("a.net", "", None, "allow"),
        ("x.example.net", "/en/1", "example.net/en/", "allow"), ("example.com", "/de/", "example.com/de/", "block"), ("b.org", "/fr/1", "org/fr/", "allow")]
    assert [got[8 + i][3] for i in range(3000)] == ["block" if i % 7 == 0 else "allow" for i in range(3000)]


def test_near_duplicate_vectors_match_brute_force(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(40, 16))
    vectors = [(base[i % 40] + rng.normal(scale=0.05 * (i % 5), size=16)).tolist() for i in range(3000)] + [base[0].tolist()] * 300
    labels = [i % 3 for i in range(len(vectors))]
    odd = [(None, 1), ([0.0] * 16, 1), ([float("nan")] * 16, 1), ([None] * 16, 1), (vectors[0], None), ([], 1), ([1.0, 2.0], 1)]
    rows = [(i, v, k) for i, (v, k) in enumerate([*zip(vectors, labels, strict=True), *odd])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels))
    root = np.arange(len(vectors))
    while True:
        lower = np.where(near, root, len(root)).min(axis=1)
        if (lower == root).all():
            break
        root = lower
    assert got == {**{i: (int(near[i].sum()) - 1, int(root[i])) for i in range(len(vectors))}, **{len(vectors) + k: (0, len(vectors) + k) for k in range(len(odd))}}


def test_pipeline_runs_on_small_and_odd_tables(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        mixed = corpus_pipeline.run(spark, folder)
        assert mixed.columns == [*docs.columns, "mix_pass"]
        assert 0 < mixed.select("doc_id").distinct().count() <= docs.count()
