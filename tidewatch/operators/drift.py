"""Drift of features between the rows a detector was trained on and the rows it scores now.

Both sides are reduced to counts of distinct (feature, value) pairs in one pass over
their rows.  The training side's tenths are then read off running totals of those
counts, so ties cost nothing and no task ever holds all values of a feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.expressions import col_ref
from tidewatch.operators.ranking import running_total
from tidewatch.schema import FEATURES

LEAST_SHARE = 0.0001
DRIFTED_PSI = 0.2


def named_values(rows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """One (feature, value) pair for each feature column of each row."""
    pairs = [F.struct(F.lit(f).alias("feature"), col_ref(f).cast("double").alias("value")) for f in features]
    return rows.select(F.inline(F.array(*pairs)))


def count_values(pairs: DataFrame) -> DataFrame:
    """``feature``, ``value`` and ``n``, how often the pair occurs in ``pairs``; null and NaN values are left out."""
    return pairs.where("value IS NOT NULL AND NOT isnan(value)").groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))


def cut_points(counted: DataFrame, parts: int = 10) -> DataFrame:
    """Where values counted by :func:`count_values` split into ``parts`` equal shares, per feature.

    Cut point d is the smallest value that at least d of ``parts`` shares of the rows don't
    exceed; equal ones count once.  Returns feature, rows, mean and cuts, an ascending array
    of (value, up_to) with the number of rows up to that value.
    """
    # The running totals start from stored rows, so taking the sums from them costs no second count.
    reached = running_total(counted, ["feature"], ["value"], "n", "up_to")
    totals = reached.groupBy("feature").agg(
        F.sum("n").alias("rows"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean")
    )
    reached = reached.join(F.broadcast(totals), "feature")
    reached = reached.withColumn("after", F.expr(f"least({parts - 1}, up_to * {parts} div rows)"))
    reached = reached.withColumn("before", F.expr(f"least({parts - 1}, (up_to - n) * {parts} div rows)"))
    cuts = reached.where("after > before").groupBy("feature").agg(F.sort_array(F.collect_list(F.struct("value", "up_to"))).alias("cuts"))
    return totals.join(cuts, "feature")


def feature_drift(train: DataFrame, live: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Population stability index of each feature between two tables of :func:`count_values`.

    The bins end at the tenths of the training rows, each included in the bin below it; the
    last bin holds what lies above all.  Shares under ``LEAST_SHARE`` count as that much.
    Every feature has a row: without training rows there is one bin, and a side without
    rows has a null mean and no share in any bin.
    """
    names = train.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    empty = F.array().cast("array<struct<value:double,up_to:bigint>>")
    trained = names.join(cut_points(train), "feature", "left").select(
        "feature", F.col("mean").alias("train_mean"), F.coalesce("rows", F.lit(0)).alias("train_rows"),
        F.coalesce("cuts", empty).alias("cuts"),
    )
    # One row per feature with at most nine cut points: small enough for every task.
    placed = live.join(F.broadcast(trained.select("feature", "cuts")), "feature").groupBy(
        "feature", F.size(F.filter("cuts", lambda c: c["value"] < F.col("value"))).alias("bin")
    ).agg(F.sum("n").alias("n"), F.sum(F.col("value") * F.col("n")).alias("total"))
    seen = placed.groupBy("feature").agg(
        F.sum("n").alias("live_rows"), (F.sum("total") / F.sum("n")).alias("live_mean"),
        F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("in_bin"),
    )
    both = trained.join(seen, "feature", "left")
    ends = F.concat(F.array(F.lit(0).cast("long")), F.col("cuts.up_to"), F.array("train_rows"))

    def share(n, rows):
        return F.greatest(F.coalesce(F.try_divide(n, rows), F.lit(0.0)), F.lit(LEAST_SHARE))

    shares = F.transform(F.sequence(F.lit(0), F.size("cuts")), lambda i: F.struct(
        share(F.get(ends, i + 1) - F.get(ends, i), F.col("train_rows")).alias("t"),
        share(F.try_element_at("in_bin", i), F.col("live_rows")).alias("l"),
    ))
    psi = F.aggregate(shares, F.lit(0.0), lambda total, s: total + (s["l"] - s["t"]) * F.ln(s["l"] / s["t"]))
    return both.select("feature", "train_mean", "live_mean", psi.alias("psi")).withColumn("drifted", F.col("psi") > DRIFTED_PSI)
