"""Catalogue of the jobs by name, for the command line and for tests.

Every job is a function ``job(spark, data_dir) -> DataFrame``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewatch.plans import deployment, detections, drift, evaluation, explanations, flows, requests, training, tuning
from tidewatch.streaming import detections as stream_detections
from tidewatch.streaming import late
from tidewatch.streaming import requests as stream_requests

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = [flows, detections, evaluation, training, requests, tuning, explanations, deployment, drift]

JOB_NAMES: list[str] = [
    # raw flow export
    "check_flow_source", "ingest_flow_files", "drop_nonfinite_flows", "impute_nonfinite_flows", "clean_labels",
    "flow_to_payload", "source_rank", "chronological_split", "rare_classes", "test_only_classes", "diagnose_split",
    "boost_rare_classes", "protected_sample", "sample_test_exact", "class_distribution", "label_index",
    "class_weights", "replay_slice", "replay_feed", "unscored_flows",
    # detection log
    "load_detector_config", "dedupe_detections", "grade_detections", "detection_outcomes", "predicted_class",
    "top_classes", "class_prob_vector", "observe_stateless", "rolling_threat_rate", "rolling_threat_rate_global",
    "observe_windowed", "host_threat_summary", "stale_config_detections", "choose_action", "action_reward",
    "alert_log", "alert_incidents", "recent_alerts", "alert_counts", "live_feed", "alert_timeline", "threat_class_counts",
    "level_counts", "action_counts", "last_threat",
    # evaluation reports
    "classification_report", "confusion_matrix", "tier1_sanity", "tier2_catch_rate", "tier2_catch_by_type",
    "tier2_false_alarms", "system_detection", "action_distribution", "alert_distribution", "alert_crosstab",
    "agent_correctness", "action_by_attack_type", "missed_attacks", "policy_value", "evaluate_agent",
    "evaluate_detector", "detection_by_version",
    # training and scoring
    "fit_scaler", "apply_scaler", "assert_real_scaler", "fit_classifier", "score_classifier",
    "fit_isolation_forest", "score_isolation_forest", "save_load_detector", "check_detector", "score_flows",
    "train_detector", "challenge_detector", "feature_drift", "score_requests",
    # tuning and explanations
    "candidate_thresholds", "approx_candidate_thresholds", "sweep_threshold", "fit_policy_table",
    "fit_policy_table_apply", "compare_policies",
    "top_contributions", "build_verdict", "explain_rows",
]

STREAM_JOBS: dict[str, Job] = {
    "stream_alerts": stream_detections.stream_alerts,
    "stream_kpis": stream_detections.stream_kpis,
    "stream_minute_counts": stream_detections.stream_minute_counts,
    "stream_explain": stream_detections.stream_explain,
    "stream_observe": stream_detections.stream_observe,
    "stream_validate_requests": stream_requests.stream_validate_requests,
    "stream_score_requests": stream_requests.stream_score_requests,
    "stream_rescore_late": late.stream_rescore_late,
}


def job(name: str) -> Job:
    """The job function registered under ``name``."""
    if name in STREAM_JOBS:
        return STREAM_JOBS[name]
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and name in JOB_NAMES:
            return fn
    raise KeyError(f"unknown job {name!r}")


def all_jobs() -> dict[str, Job]:
    """Every job by name."""
    return {name: job(name) for name in [*JOB_NAMES, *STREAM_JOBS]}
