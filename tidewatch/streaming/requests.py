"""Streaming intake and scoring of scoring requests.

Requests are read as a file stream.  A client retry repeats a request_id with
the same body and a later arrival time, and files may arrive in any order, so
the intake keeps, per request_id, the earliest arrival (a streaming
aggregation in update mode); each micro-batch validates and aligns its
updated requests with the batch parser and upserts them into the sink, and
invalid bodies also go to a quarantine sink with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.sources.requests import REQUEST_COLUMNS, parse_requests
from tidewatch.session import new_run_dir
from tidewatch.streaming.common import batch_folder_writer, latest_per_key, read_batches, read_table_stream, run_available


def first_copies_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Per request_id, the earliest arrival seen so far (re-emitted when an earlier copy shows up)."""
    stream = read_table_stream(spark, data_dir, "packet_requests", max_files)
    return stream.groupBy("request_id").agg(
        F.min("received_at").alias("received_at"), F.min_by("body", "received_at").alias("body")
    )


def stream_validate_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Validated, aligned requests (one row per request_id) and a quarantine sink of invalid ones."""
    out = out_dir or new_run_dir(spark, "stream_requests")

    def prepare(batch: DataFrame, _batch_id: int) -> DataFrame:
        return parse_requests(batch)

    writer = batch_folder_writer(
        f"{out}/requests", prepare,
        {f"{out}/quarantine": lambda rows: rows.filter(F.col("status") == "invalid").select(
            "request_id", "received_at", "reason")},
    )
    run_available(first_copies_stream(spark, data_dir, max_files), writer, f"{out}/checkpoint", output_mode="update")
    return validated_sink(spark, out)


def validated_sink(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(read_batches(spark, f"{out}/requests"), ["request_id"]).select(*REQUEST_COLUMNS)


def stream_score_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files: int | None = None, detector: str | None = None) -> DataFrame:
    """Score valid requests with a trained detector and the deployed settings, and append them as detection records.

    Each micro-batch runs the batch scorer (scaler, classifier, forest,
    expected-reward action, alert level) on its valid requests; flagged ones whose
    body does not decline it get their top features and a verdict.  The detector
    (the folder ``detector``, or one trained on the same data) is read from storage
    once, before the stream starts.
    """
    from tidewatch.plans import training
    from tidewatch.schema import FEATURES

    out = out_dir or new_run_dir(spark, "stream_scoring")
    det = training.chosen_detector(spark, data_dir, detector)
    threshold = training.deployed_threshold(spark, data_dir, det)

    def prepare(batch: DataFrame, _batch_id: int) -> DataFrame:
        ok = parse_requests(batch).filter(F.col("status") == "ok")
        rows = ok.select("request_id", "received_at", "include_shap", *[F.col("features")[f].alias(f) for f in FEATURES])
        scored = training.score_rows(spark, rows, det.scaler, det.classes, det.classifier, det.forest, threshold)
        told = training.with_explanations(spark, training.with_response(scored, det.classes), det, F.col("include_shap"))
        return told.select(
            "request_id", F.col("received_at").alias("logged_at"),
            F.map_from_arrays(F.array(*[F.lit(c) for c in det.classes]), F.col("probs")).alias("class_probs"),
            "predicted_class", "confidence", "anomaly_score", "anomalous", "action", "alert_level", "top_features", "verdict",
        )

    run_available(first_copies_stream(spark, data_dir, max_files), batch_folder_writer(f"{out}/detections", prepare),
                  f"{out}/checkpoint", output_mode="update")
    return latest_per_key(read_batches(spark, f"{out}/detections"), ["request_id"])
