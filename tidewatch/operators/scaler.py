"""The shared feature standardiser.

Fitting is one aggregation pass (mean and population standard deviation of
every feature); the fitted scaler is a 78-row table.  Applying it turns those
rows into literal ``(x − mean) / scale`` expressions, so scaling runs inside
generated code with no join and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.expressions import col_ref
from tidewatch.schema import FEATURES

SCALER_COLUMNS = ["feature", "pos", "mean", "std", "scale"]


class DegenerateScalerError(RuntimeError):
    """Raised when a fitted scaler is the identity (every mean ≈ 0, every scale ≈ 1)."""


def fit_scaler(train: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """One row per feature: position, mean, population std, and scale (std, or 1.0 when std is 0).

    The rows are turned into (position, value) pairs and aggregated per
    position: two aggregates instead of two per feature, with the partial
    aggregation done before the shuffle (at most one row per feature per task).
    """
    values = F.array(*[col_ref(f).cast("double") for f in features])
    pairs = train.select(F.posexplode(values).alias("pos", "value"))
    stats = pairs.groupBy("pos").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))
    names = F.array(*[F.lit(f) for f in features])
    return stats.select(
        F.try_element_at(names, F.col("pos") + 1).alias("feature"),
        F.col("pos").cast("int").alias("pos"),
        "mean",
        "std",
        F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")).alias("scale"),
    )


def scaler_params(scaler: DataFrame) -> dict[str, tuple[float, float]]:
    """feature → (mean, scale) of a fitted scaler (one small row per feature)."""
    return {r["feature"]: (r["mean"], r["scale"]) for r in scaler.select("feature", "mean", "scale").collect()}


def scaled_columns(params: dict[str, tuple[float, float]], features: Sequence[str] = FEATURES) -> list:
    """``(x − mean) / scale`` expressions, matched to the input by feature name."""
    out = []
    for f in features:
        mean, scale = params[f]
        out.append(((col_ref(f).cast("double") - F.lit(mean)) / F.lit(scale)).alias(f))
    return out


def apply_scaler(df: DataFrame, params: dict[str, tuple[float, float]], features: Sequence[str] = FEATURES,
                 out_col: str = "scaled") -> DataFrame:
    """Add ``out_col``: array of the scaled features in the given order."""
    return df.withColumn(out_col, F.array(*scaled_columns(params, features)))


def is_identity(scaler: DataFrame) -> DataFrame:
    """One row: n_features and whether every mean ≈ 0 and every scale ≈ 1 (allclose tolerances)."""
    return scaler.agg(
        F.count(F.lit(1)).cast("int").alias("n_features"),
        F.bool_and(
            (F.abs(F.col("mean")) <= F.lit(1e-8)) & (F.abs(F.col("scale") - 1.0) <= F.lit(1e-8 + 1e-5))
        ).alias("is_identity"),
    )


def assert_real_scaler(scaler: DataFrame) -> DataFrame:
    """The identity check; raises :class:`DegenerateScalerError` when the scaler is the identity."""
    check = is_identity(scaler)
    row = check.first()
    if row is None or row["is_identity"]:
        raise DegenerateScalerError("the fitted scaler is an identity transform; features were not standardised")
    return check


def save_scaler(scaler: DataFrame, path: str) -> None:
    scaler.select(*SCALER_COLUMNS).coalesce(1).write.parquet(path)


def load_scaler(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
