"""Grading logged detections: the base table of every report and console view.

``grade_detections`` reads the detector's own output log, counts redelivered
records once, and derives the tier-1 decision (class and confidence), the
tier-2 anomaly flag under the settings version the detector ran with, the
response action and the alert level.  ``detection_outcomes`` adds the true
class of the captured flow and is what the evaluation reports aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.expressions import action_name, alert_level, argmax_class, clean_label
from tidewatch.schema import BENIGN

GRADED_COLUMNS = [
    "detection_id", "logged_at", "host_id", "predicted_class", "confidence", "anomaly_score",
    "anomalous", "action", "alert_level", "is_threat", "processing_ms",
]

OUTCOME_COLUMNS = [
    "detection_id", "record_id", "true_class", "predicted_class", "confidence", "anomalous",
    "action", "alert_level", "is_attack",
]


def dedupe_detections(log: DataFrame) -> DataFrame:
    """One row per detection_id; redelivered copies are identical, so any copy is kept.

    A hash aggregate on the unique id: partial dedup runs before the shuffle,
    and no id is hot, so it spreads evenly at any size.
    """
    return log.dropDuplicates(["detection_id"])


def grade_detections(log: DataFrame, config: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Grade every distinct detection (see module docstring).

    ``config`` is the typed settings table (one row per version, a handful of
    rows that do not grow with the log), joined by broadcast on the version.
    ``deduplicated`` skips the dedup step for input that is already distinct.
    """
    predicted, confidence = argmax_class(F.col("class_probs"))
    thresholds = F.broadcast(config.select("config_version", F.col("threshold").alias("_threshold")))
    distinct = log if deduplicated else dedupe_detections(log)
    graded = (
        distinct.join(thresholds, "config_version", "left")
        .withColumn("predicted_class", predicted)
        .withColumn("confidence", confidence)
        .withColumn(
            "anomalous",
            F.coalesce(F.col("anomaly_score") < F.col("_threshold"), F.lit(False)),
        )
        .withColumn("action", action_name("action_code"))
    )
    graded = graded.withColumn("alert_level", alert_level("predicted_class", "anomalous", "action"))
    return graded.withColumn(
        "is_threat",
        F.coalesce(F.col("predicted_class") != F.lit(BENIGN), F.lit(True))
        | F.col("alert_level").isin("ORANGE", "RED"),
    ).drop("_threshold")


def detection_outcomes(graded: DataFrame, flows: DataFrame) -> DataFrame:
    """Graded detections of captured flows with the flow's true class.

    Only detections whose record_id matches a flow_records row are kept.  The
    join is an equi-join on the unique record_id, so neither side has a hot key;
    only record_id and label are read from the flow table.
    """
    truth = flows.select("record_id", clean_label("label").alias("true_class"))
    return (
        graded.filter(F.col("record_id").isNotNull())
        .join(truth, "record_id", "inner")
        .withColumn("is_attack", F.col("true_class") != F.lit(BENIGN))
    )
