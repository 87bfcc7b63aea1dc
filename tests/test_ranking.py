"""Order-dependent primitives against brute force on hand-built rows with a hot key."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewatch.operators.ranking import (
    _partitions, exact_quantiles, max_before, rank_within, rolling_mean, sample_exact, with_bounded_windows,
)


def _rows(seed: int = 7):
    rng = random.Random(seed)
    rows = []
    rid = 0
    # one hot key holding most rows, several small keys, ties in the order column
    for key, size in [("hot", 400), ("a", 1), ("b", 4), ("c", 5), ("d", 37)]:
        for _ in range(size):
            rid += 1
            rows.append((key, rng.randint(0, 50), rid, float(rng.randint(0, 1))))
    rng.shuffle(rows)
    return rows


def _expected_ranks(rows):
    out = {}
    by_key = {}
    for k, o, rid, _v in rows:
        by_key.setdefault(k, []).append((o, rid))
    for k, items in by_key.items():
        for pos, (_o, rid) in enumerate(sorted(items), start=1):
            out[rid] = (pos, len(items))
    return out


def test_rank_within_equals_per_key_row_number(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, o int, id long, v double")
    ranked = rank_within(df, ["k"], ["o", "id"], "r", "n", num_partitions=7).collect()
    expected = _expected_ranks(rows)
    assert len(ranked) == len(rows)
    for r in ranked:
        assert (r["r"], r["n"]) == expected[r["id"]]


def test_rank_within_without_key_numbers_the_whole_table(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, "k string, o int, id long, v double")
    ranked = {r["id"]: r["r"] for r in rank_within(df, [], ["o", "id"], "r", num_partitions=5).collect()}
    order = sorted((o, rid) for _k, o, rid, _v in rows)
    assert [ranked[rid] for _o, rid in order] == list(range(1, len(rows) + 1))


def test_rolling_mean_with_small_blocks_equals_plain_window(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "k string, o int, id long, v double")
    got = rolling_mean(df, ["k"], ["o", "id"], F.col("v"), 3, "m", block_rows=5)
    plain = df.withColumn(
        "m2", F.avg("v").over(Window.partitionBy("k").orderBy("o", "id").rowsBetween(-3, 0))
    )
    joined = got.join(plain.select("id", "m2"), "id").collect()
    assert len(joined) == len(rows)
    assert all(abs(r["m"] - r["m2"]) < 1e-12 for r in joined)


def test_max_before_equals_brute_force(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "k string, o int, id long, v double")
    got = {r["id"]: r["mb"] for r in max_before(df, ["k"], ["id"], "o", "mb", num_partitions=6).collect()}
    for k in {r[0] for r in rows}:
        items = sorted((rid, o) for kk, o, rid, _v in rows if kk == k)
        best = None
        for rid, o in items:
            assert got[rid] == best
            best = o if best is None else max(best, o)


def test_exact_quantiles_equal_numpy_linear_percentiles(spark):
    rng = np.random.default_rng(1)
    values = np.concatenate([rng.normal(size=3000), np.full(200, 0.25), rng.integers(0, 5, 300)]).astype(float)
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "s double")
    probs = [0.05, 0.07, 0.09, 0.11, 0.13, 0.15, 0.5, 1.0, 0.0]
    # a coarse sketch forces wide brackets; the result must still be exact
    got = exact_quantiles(df, "s", probs, accuracy=50)
    want = np.percentile(values, [p * 100 for p in probs])
    assert np.allclose(got, want, rtol=0, atol=1e-12)


def test_sample_exact_count_and_reproducibility(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "record_id")
    a = {r["record_id"] for r in sample_exact(df.repartition(3), 137, 42, "record_id").collect()}
    b = {r["record_id"] for r in sample_exact(df.repartition(9), 137, 42, "record_id").collect()}
    c = {r["record_id"] for r in sample_exact(df, 137, 43, "record_id").collect()}
    assert len(a) == 137 and a == b and a != c
    assert sample_exact(df, 5000, 42, "record_id").count() == 2000


def test_ranges_of_a_large_table_are_small(spark):
    assert _partitions(spark.range(8_000_000), None) == 4  # 64 MB


def test_windows_of_a_large_group_are_cut_into_small_blocks(spark):
    ranked = spark.range(1, 250_001).select(F.lit(1).alias("k"), F.col("id").alias("rank"))
    out = with_bounded_windows(ranked, ["k"], "rank", 10, lambda part, w: part.withColumn("n", F.count("*").over(
        w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    assert out.agg(F.count("*"), F.max("n")).first() == (250_000, 100_010)
