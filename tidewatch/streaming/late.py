"""Daily batch companion of the detection streams: re-score flows whose detections
arrived beyond the stream watermark and merge them back into the log.

A detection counts as late when its logged_at lies more than ``delay`` behind
the newest logged_at among the records that arrived before it (arrival order
is the detection_id sequence).  That running maximum is a prefix maximum over
the whole log, computed on a range partitioning (no single-task window).  Late
detections of captured flows are re-scored with the trained detector and
replace their logged version; every other record is kept once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.expressions import action_code_of, best_action
from tidewatch.operators.grading import dedupe_detections
from tidewatch.operators.ranking import max_before
from tidewatch.plans import inputs
from tidewatch.schema import BENIGN
from tidewatch.session import reliable_checkpoint

MERGED_COLUMNS = [
    "detection_id", "logged_at", "record_id", "request_id", "host_id", "config_version", "class_probs",
    "anomaly_score", "action_code", "processing_ms", "rescored",
]


def late_detections(log: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """Distinct detections whose logged_at is more than ``delay_seconds`` behind earlier arrivals."""
    distinct = dedupe_detections(log)
    seen = max_before(
        distinct.select("detection_id", "logged_at"), [], ["detection_id"], "logged_at", "_newest_before"
    )
    behind = F.col("_newest_before") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    return seen.filter(F.col("logged_at") < behind).select("detection_id")


def stream_rescore_late(spark: SparkSession, data_dir: str, delay_seconds: int = 600) -> DataFrame:
    """The detection log with late detections of captured flows re-scored, one row per detection."""
    from tidewatch.plans.training import detector_path, load_detector, score_rows

    log = dedupe_detections(inputs.detections(spark, data_dir))
    late_ids = late_detections(inputs.detections(spark, data_dir), delay_seconds)
    # Stored, as the flows to score and the merge both start from them.
    late = reliable_checkpoint(log.join(late_ids, "detection_id", "left_semi").filter(F.col("record_id").isNotNull()))
    det = load_detector(spark, detector_path(spark, data_dir))
    flows = inputs.clean_flows(spark, data_dir).join(late.select("record_id"), "record_id", "left_semi")
    scored = score_rows(spark, flows, det.scaler, det.classes, det.classifier, det.forest, det.threshold)
    benign_pos = det.classes.index(BENIGN) + 1 if BENIGN in det.classes else None
    p_benign = F.try_element_at(F.col("probs"), F.lit(benign_pos)) if benign_pos else F.lit(0.0)
    action, _v = best_action(F.lit(1.0) - p_benign)
    latest_version = inputs.config(spark, data_dir).agg(F.max("config_version")).first()[0]
    fresh = scored.select(
        "record_id",
        F.map_from_arrays(F.array(*[F.lit(c) for c in det.classes]), F.col("probs")).alias("class_probs"),
        "anomaly_score",
        action_code_of(action).cast("int").alias("action_code"),
    )
    rescored = late.drop("class_probs", "anomaly_score", "action_code").join(fresh, "record_id").select(
        "detection_id", "logged_at", "record_id", "request_id", "host_id",
        F.lit(latest_version).cast("long").alias("config_version"), "class_probs", "anomaly_score", "action_code",
        F.lit(None).cast("double").alias("processing_ms"), F.lit(True).alias("rescored"),
    )
    # Stored, so that flows are read and scored once for both sides of the merge.
    rescored = reliable_checkpoint(rescored)
    kept = log.join(rescored.select("detection_id"), "detection_id", "left_anti").withColumn("rescored", F.lit(False))
    return kept.select(*MERGED_COLUMNS).unionByName(rescored.select(*MERGED_COLUMNS))
