"""The partition-spanning numbering and running-value scans against brute force, with a hot key."""

import random
from contextlib import contextmanager

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stayspark.functions.numbering import number_rows
from stayspark.functions.sequences import last_valid_before


@contextmanager
def many_partitions(spark, n=7):
    keys = ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")
    old = [spark.conf.get(k) for k in keys]
    spark.conf.set(keys[0], "false")
    spark.conf.set(keys[1], str(n))
    try:
        yield
    finally:
        for k, v in zip(keys, old, strict=True):
            spark.conf.set(k, v)


def _rows(seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(600):
        key = 1 if rng.random() < 0.6 else rng.choice([2, 3, 4, None])  # key 1 holds most rows
        value = rng.choice([None, rng.randint(-5, 50)])
        rows.append((i, key, rng.randint(0, 10_000), value))
    return rows


def test_last_valid_before_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k long, seq long, v long")
    with many_partitions(spark):
        got = {r.id: r.previous for r in last_valid_before(
            df, "k", ["seq", "id"], "v", F.col("v") >= 0, slice_width=500).collect()}
    expected = {}
    for rid, k, seq, _ in rows:
        earlier = [(s, i, v) for i, kk, s, v in rows if kk == k and k is not None and (s, i) < (seq, rid)
                   and v is not None and v >= 0]
        if k is None:
            earlier = [(s, i, v) for i, kk, s, v in rows if kk is None and (s, i) < (seq, rid)
                       and v is not None and v >= 0]
        expected[rid] = max(earlier)[2] if earlier else None
    assert got == expected


def test_number_rows_is_a_dense_total_order(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "id long, k long, seq long, v long")
    with many_partitions(spark):
        got = {r.id: r.n for r in number_rows(
            df, [F.col("k")], [F.col("id").asc()], "n", start=10).collect()}
    order = sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[0]))
    assert got == {r[0]: 10 + i for i, r in enumerate(order)}


@pytest.mark.parametrize("merged", ["true", "false"])
def test_number_rows_keeps_every_row_of_a_large_table(spark, merged):
    n = 1_000_000
    df = spark.range(n).select("id", (F.col("id") * 7919 % 400).alias("day"), F.repeat(F.lit("x"), 20).alias("extra"))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
    try:
        got = number_rows(df, [F.col("day")], [F.col("id")], "n")
        # In each day ids are n / 400 rows apart in number, so a row's place follows from its day and id.
        rank = F.row_number().over(Window.partitionBy("day").orderBy("id")) + F.col("day") * (n // 400)
        wrong = got.withColumn("expected", rank).where("n <> expected").count()
        assert (got.count(), got.select("n").distinct().count(), wrong) == (n, n, 0)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_last_valid_before_agrees_with_a_plain_window_on_a_hot_key(spark):
    df = spark.range(1_000_000).select(
        F.col("id").alias("seq"), F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") * 31 % 5000).alias("room"),
        (F.col("id") * 17 % 101 - 5).alias("price"), F.repeat(F.lit("x"), 20).alias("extra"))
    got = last_valid_before(df, "room", ["seq"], "price", F.col("price") >= 0)
    plain = F.last(F.when(F.col("price") >= 0, F.col("price")), ignorenulls=True).over(
        Window.partitionBy("room").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1))
    assert got.withColumn("expected", plain).where("not (previous <=> expected)").count() == 0
    assert got.count() == 1_000_000
