"""Explanation jobs over flagged detections.

A detection is flagged when tier 1 predicted an attack class or tier 2 found
it anomalous.  ``top_contributions`` and ``build_verdict`` rank the scaled
feature values of the flow as a stand-in contribution (what the console
shows when no model is at hand); ``explain_rows`` attributes the trained
classifier's probability of the predicted class to the features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.expressions import feature_array
from tidewatch.operators import explain, scaler
from tidewatch.plans import inputs
from tidewatch.plans.training import detector_path, fit_scaler, load_detector
from tidewatch.schema import BENIGN, FEATURES


def _flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged outcomes joined with their clean flow row (all features)."""
    out = inputs.outcomes(spark, data_dir).filter(
        F.coalesce(F.col("predicted_class") != F.lit(BENIGN), F.lit(True)) | F.col("anomalous")
    ).select("detection_id", "record_id", "predicted_class", "confidence")
    clean = inputs.clean_flows(spark, data_dir).select("record_id", *FEATURES)
    return out.join(clean, "record_id")


def top_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five features per flagged detection by scaled value (stand-in contribution)."""
    params = scaler.scaler_params(fit_scaler(spark, data_dir))
    rows = scaler.apply_scaler(_flagged(spark, data_dir), params, FEATURES, "scaled")
    return rows.select(
        "detection_id", explain.top_contributions(feature_array(FEATURES), F.col("scaled")).alias("top_features")
    )


def build_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyst sentence per flagged detection from its top features."""
    params = scaler.scaler_params(fit_scaler(spark, data_dir))
    rows = scaler.apply_scaler(_flagged(spark, data_dir), params, FEATURES, "scaled")
    top = rows.select(
        "detection_id", "predicted_class", "confidence",
        explain.top_contributions(feature_array(FEATURES), F.col("scaled")).alias("top_features"),
    )
    return explain.verdicts(top).select("detection_id", "verdict")


def explain_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flagged detection: bias and per-feature contributions to the logged predicted class's
    probability under the trained classifier (bias + sum = probability).

    A class that the classifier never saw has probability 0: bias and contributions are 0."""
    det = load_detector(spark, detector_path(spark, data_dir))
    rows = scaler.apply_scaler(_flagged(spark, data_dir), det.scaler, FEATURES, "scaled")
    seen = F.coalesce(F.col("predicted_class").isin(*det.classes), F.lit(False))
    attributions = explain.path_attributions(
        spark, rows.filter(seen), f"{det.path}/classifier", det.classes, id_col="detection_id",
    )
    unseen = rows.filter(~seen).select(
        "detection_id", F.col("predicted_class").alias("explained_class"), F.lit(0.0).alias("bias"),
        F.array_repeat(F.lit(0.0), len(FEATURES)).alias("contributions"),
    )
    attributions = attributions.select("detection_id", "explained_class", "bias", "contributions")
    return attributions.unionByName(unseen).select(
        "detection_id", "explained_class", "bias",
        F.arrays_zip(F.array(*[F.lit(f) for f in FEATURES]).alias("feature"),
                     F.col("contributions").alias("contribution")).alias("contributions"),
    )
