"""Chronological split, rare classes, boosting and protected sampling on hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewatch.operators import split


def _split_rows(spark, spec):
    """spec: label -> (train rows, test rows); one capture file per label, test rows after train rows."""
    rows = []
    rid = 0
    for label, (n_train, n_test) in spec.items():
        for i in range(n_train + n_test):
            rid += 1
            rows.append((rid, f"cap-{label}.csv", i + 2, label, "train" if i < n_train else "test"))
    return spark.createDataFrame(rows, "record_id long, source_file string, line_no long, label string, split string")


def test_split_takes_floor_of_eighty_percent_per_file(spark):
    rows = []
    rid = 0
    for source, n in [("one", 1), ("four", 4), ("five", 5), ("six", 6)]:
        for i in range(n):
            rid += 1
            rows.append((rid, source, 100 - i, "BENIGN"))  # line numbers descending in id order
    df = spark.createDataFrame(rows, "record_id long, source_file string, line_no long, label string")
    out = split.chronological_split(df)
    train = {r["source_file"]: r["c"] for r in out.filter("split = 'train'").groupBy("source_file").agg(F.count("*").alias("c")).collect()}
    assert train.get("one", 0) == 0 and train["four"] == 3 and train["five"] == 4 and train["six"] == 4
    # the first lines of a file train: the largest line number of 'four' is a test row
    last = out.filter("source_file = 'four'").orderBy(F.col("line_no").desc()).first()
    assert last["split"] == "test"


def test_rare_classes_and_boost_boundaries(spark):
    spec = {
        "BENIGN": (10, 5),      # never rare while it has train rows
        "A299": (299, 10),      # needs 1, moves 1
        "B300": (300, 10),      # rare (< 500) but needs nothing
        "C499": (499, 5),       # rare, needs nothing
        "D500": (500, 5),       # not rare
        "E_test_only": (0, 10),  # rare: moves floor(0.8 * 10) = 8
        "F_one_test": (0, 1),   # rare: floor(0.8) = 0 moves
        "G_no_test": (3, 0),    # rare: nothing available
    }
    rows = _split_rows(spark, spec)
    rare = {r["label"]: r["is_rare"] for r in split.rare_classes(rows).collect()}
    assert rare == {
        "BENIGN": False, "A299": True, "B300": True, "C499": True, "D500": False,
        "E_test_only": True, "F_one_test": True, "G_no_test": True,
    }
    boosted = split.boost_rare_classes(rows, split.rare_classes(rows))
    moved = {r["label"]: r["c"] for r in boosted.filter("moved").groupBy("label").agg(F.count("*").alias("c")).collect()}
    assert moved == {"A299": 1, "E_test_only": 8}
    # the earliest test rows move, and train/test still partition the rows
    e_moved = sorted(r["line_no"] for r in boosted.filter("moved AND label = 'E_test_only'").collect())
    assert e_moved == list(range(2, 10))
    assert boosted.count() == rows.count()
    assert boosted.filter("moved AND split <> 'train'").count() == 0


def test_protected_sample_keeps_rare_rows_and_exact_size(spark):
    rows = _split_rows(spark, {"BENIGN": (300, 0), "X": (20, 0)})
    train = rows.filter("split = 'train'")
    rare = split.rare_classes(rows)
    kept = split.protected_sample(train, rare, n=100, seed=42)
    assert kept.count() == 100
    assert kept.filter("label = 'X'").count() == 20
    assert split.protected_sample(train, rare, n=1000, seed=42).count() == 320


def test_label_index_is_dense_and_code_point_ordered(spark):
    df = spark.createDataFrame([("b",), ("BENIGN",), ("a",), ("Z",), ("a",)], "label string")
    got = {r["label"]: r["idx"] for r in split.label_index(df).collect()}
    assert got == {"BENIGN": 0, "Z": 1, "a": 2, "b": 3}
