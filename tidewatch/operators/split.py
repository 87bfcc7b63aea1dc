"""Cleaning, the chronological train/test split and rare-class protection.

The training job treats the line order of each capture file as time: the
first 80 % of a file's clean rows train, the rest test.  Classes with few
training rows are protected: some of their earliest test rows move into train
(never more than 80 % of their test rows) and down-sampling keeps all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.expressions import all_finite, clean_label, ratio, pct
from tidewatch.operators.ranking import rank_within, sample_exact
from tidewatch.schema import (
    BENIGN,
    DEFAULT_SAMPLE_SIZE,
    DEFAULT_SEED,
    FEATURES,
    MIN_TRAIN_ROWS,
    MOVABLE_FRACTION,
    RARE_THRESHOLD,
    TEST_SAMPLE_RATIO,
    TRAIN_FRACTION,
)
from tidewatch.session import reliable_checkpoint


def clean_flows(raw: DataFrame) -> DataFrame:
    """Rows whose 78 features are all present and finite, label trimmed ('nan' when missing)."""
    return raw.filter(all_finite(FEATURES)).withColumn("label", clean_label("label"))


def source_rank(clean: DataFrame) -> DataFrame:
    """Add ``rank`` (1-based position in the capture file by line_no) and ``n`` (clean rows of the file)."""
    return rank_within(clean, ["source_file"], ["line_no", "record_id"], "rank", "n")


def chronological_split(clean: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``split``: 'train' for the first floor(fraction·n) clean rows of each file, else 'test'.

    Select the columns later steps need before calling: the ranked rows are
    checkpointed as they are.
    """
    ranked = source_rank(clean)
    train = F.col("rank") <= F.floor(F.col("n") * F.lit(fraction))
    return ranked.withColumn("split", F.when(train, F.lit("train")).otherwise(F.lit("test"))).drop("rank", "n")


def split_counts(split: DataFrame) -> DataFrame:
    """label, train_count, test_count over a split table (one small aggregate)."""
    return split.groupBy("label").agg(
        F.count_if(F.col("split") == "train").alias("train_count"),
        F.count_if(F.col("split") == "test").alias("test_count"),
    )


def rare_classes(split: DataFrame, threshold: int = RARE_THRESHOLD) -> DataFrame:
    """Per clean label: train and test counts and whether the class needs protection.

    Rare: an attack class with fewer than ``threshold`` train rows, or any class
    (BENIGN included) with test rows but no train row.
    """
    counts = split_counts(split)
    is_rare = ((F.col("label") != F.lit(BENIGN)) & (F.col("train_count") < F.lit(threshold))) | (
        (F.col("train_count") == 0) & (F.col("test_count") > 0)
    )
    return counts.withColumn("is_rare", is_rare)


def test_only_classes(split: DataFrame) -> DataFrame:
    """Classes with test rows but no train row, with their test counts."""
    return (
        split_counts(split)
        .filter((F.col("train_count") == 0) & (F.col("test_count") > 0))
        .select("label", "test_count")
    )


def boost_rare_classes(
    split: DataFrame,
    rare: DataFrame,
    min_train: int = MIN_TRAIN_ROWS,
    movable: float = MOVABLE_FRACTION,
) -> DataFrame:
    """Move the earliest test rows of rare classes into train.

    For each rare class: needed = min_train − train_count, available = its test
    rows; moved = min(needed, floor(movable·available)) when both are positive.
    The earliest test rows by (source_file, line_no) move.  Adds ``moved`` and
    updates ``split``; train and test stay a partition of the rows.

    At most ``min_train`` rows move per class, so the per-class top-k runs as a
    partial top-k before the shuffle and the moved-row set is bounded by
    min_train × classes, which makes its broadcast safe.
    """
    quota = (
        F.broadcast(rare)
        .filter(F.col("is_rare"))
        .select(
            "label",
            F.when(
                (F.lit(min_train) - F.col("train_count") > 0) & (F.col("test_count") > 0),
                F.least(
                    F.lit(min_train) - F.col("train_count"),
                    F.floor(F.col("test_count") * F.lit(movable)).cast("long"),
                ),
            )
            .otherwise(F.lit(0))
            .alias("to_move"),
        )
        .filter(F.col("to_move") > 0)
    )
    candidates = split.filter(F.col("split") == "test").select("record_id", "label", "source_file", "line_no")
    candidates = candidates.join(F.broadcast(quota), "label", "inner")
    pos = F.row_number().over(Window.partitionBy("label").orderBy("source_file", "line_no", "record_id"))
    moved = (
        candidates.withColumn("_pos", pos)
        .filter(F.col("_pos") <= F.lit(min_train))
        .filter(F.col("_pos") <= F.col("to_move"))
        .select("record_id", F.lit(True).alias("moved"))
    )
    out = split.join(F.broadcast(moved), "record_id", "left").withColumn(
        "moved", F.coalesce(F.col("moved"), F.lit(False))
    )
    return out.withColumn("split", F.when(F.col("moved"), F.lit("train")).otherwise(F.col("split")))


def carry_split(rows: DataFrame, decided: DataFrame) -> DataFrame:
    """``rows`` with the ``split`` and ``moved`` that :func:`boost_rare_classes` gave the same rows in ``decided``.

    The last train line of each capture file and the moved rows (at most min_train per
    class) say it all, so wide rows stay where they were read.  Rows that repeat both
    line and id at the cut all go to train.
    """
    # Stored, as both the cuts and the moved rows are read from it.
    decided = reliable_checkpoint(decided.select("source_file", "line_no", "record_id", "split", "moved"))
    place = F.struct("line_no", "record_id")
    cuts = (
        decided.filter((F.col("split") == "train") & ~F.col("moved"))
        .groupBy(F.col("source_file").alias("_file")).agg(F.max(place).alias("_cut"))
    )
    moved = decided.filter("moved").select(F.col("record_id").alias("_id")).distinct()
    out = rows.join(F.broadcast(cuts), F.col("source_file").eqNullSafe(F.col("_file")), "left")
    out = out.join(F.broadcast(moved), F.col("record_id") == F.col("_id"), "left")
    early = F.coalesce(place <= F.col("_cut"), F.lit(False))
    return (
        out.withColumn("moved", F.col("_id").isNotNull())
        .withColumn("split", F.when(early | F.col("moved"), F.lit("train")).otherwise(F.lit("test")))
        .drop("_file", "_cut", "_id")
    )


def protected_sample(
    train: DataFrame, rare: DataFrame, n: int = DEFAULT_SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Down-sample train rows to ``n`` keeping every rare-class row.

    If train has at most n rows all are kept; otherwise all rare rows plus
    exactly max(0, n − rare rows) common rows drawn uniformly by seeded hash.
    Adds ``is_rare``.
    """
    flags = F.broadcast(rare.select("label", "is_rare"))
    tagged = train.join(flags, "label", "left").withColumn("is_rare", F.coalesce("is_rare", F.lit(False)))
    total = tagged.count()
    if total <= n:
        return tagged
    rare_rows = tagged.filter(F.col("is_rare"))
    common = tagged.filter(~F.col("is_rare"))
    budget = max(0, n - rare_rows.count())
    return rare_rows.unionByName(sample_exact(common, budget, seed, "record_id"))


def sample_test_exact(
    test: DataFrame, n: int = DEFAULT_SAMPLE_SIZE, seed: int = DEFAULT_SEED, ratio_: float = TEST_SAMPLE_RATIO
) -> DataFrame:
    """Exactly floor(ratio·n) test rows (all if fewer), uniform and reproducible per seed."""
    m = int(n * ratio_)
    return sample_exact(test, m, seed, "record_id")


def diagnose_split(split: DataFrame) -> DataFrame:
    """Per class: train/test counts, test share, missing-from-train and low-train flags."""
    return split_counts(split).select(
        "label",
        "train_count",
        "test_count",
        pct(F.col("test_count"), F.col("train_count") + F.col("test_count")).alias("test_pct"),
        (F.col("train_count") == 0).alias("missing_from_train"),
        ((F.col("train_count") > 0) & (F.col("train_count") < 100)).alias("low_train"),
    )


def class_distribution(clean: DataFrame) -> DataFrame:
    """Rows per clean label, largest first (label ascending on ties)."""
    return clean.groupBy("label").agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.col("count").desc(), F.col("label").asc()
    )


def label_index(clean: DataFrame) -> DataFrame:
    """Dense 0-based index of every clean label in ascending code-point order.

    The distinct-label table has one row per class, so ordering it in one task
    is cheap whatever the data size.
    """
    labels = clean.select("label").distinct()
    return labels.select(
        "label",
        (F.row_number().over(Window.orderBy("label")) - 1).cast("int").alias("idx"),
        (F.col("label") == F.lit(BENIGN)).alias("is_benign"),
    )


def class_weights(train: DataFrame, cap: float = 20.0) -> DataFrame:
    """Inverse-frequency class weights min(cap, N/(K·c)) over train rows."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    # N and K as totals over the per-class table (one row per class, so one task is enough).
    every = Window.partitionBy()
    return counts.select(
        "label",
        "count",
        F.least(
            F.lit(float(cap)),
            ratio(F.sum("count").over(every), F.count(F.lit(1)).over(every) * F.col("count")),
        ).alias("weight"),
    )
