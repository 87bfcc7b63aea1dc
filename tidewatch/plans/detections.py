"""Jobs over the detector's output log: grading, tier-1 views, history features,
settings checks, the alert table and the console views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.expressions import argmax_class, best_action, reward
from tidewatch.operators import alerts as alert_ops
from tidewatch.operators import grading, windows
from tidewatch.plans import inputs
from tidewatch.schema import BENIGN
from tidewatch.session import new_run_dir
from tidewatch.sources.tables import is_folder


def load_detector_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every settings version as one typed row with its validity interval."""
    return inputs.config(spark, data_dir)


def dedupe_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detection log with redelivered copies removed."""
    return grading.dedupe_detections(inputs.detections(spark, data_dir)).select(
        "detection_id", "logged_at", "record_id", "request_id", "host_id", "config_version",
        "anomaly_score", "action_code", "processing_ms",
    )


def grade_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct detection graded under its own settings version."""
    return inputs.graded(spark, data_dir).select(*grading.GRADED_COLUMNS)


def detection_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded detections of captured flows with the flow's true class."""
    return inputs.outcomes(spark, data_dir).select(*grading.OUTCOME_COLUMNS)


def predicted_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier-1 decision per detection: class, its index among the row's sorted keys, confidence."""
    log = grading.dedupe_detections(inputs.detections(spark, data_dir))
    best, top = argmax_class(F.col("class_probs"))
    return log.select(
        "detection_id",
        best.alias("predicted_class"),
        (F.array_position(F.array_sort(F.map_keys("class_probs")), best) - 1).cast("int").alias("class_idx"),
        top.alias("confidence"),
    )


def top_classes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most probable classes of each detection, probabilities rounded to 4 decimals (half even)."""
    log = grading.dedupe_detections(inputs.detections(spark, data_dir))
    entries = F.map_entries("class_probs")

    def before(a, b):
        pa = F.coalesce(a["value"], F.lit(float("-inf")))
        pb = F.coalesce(b["value"], F.lit(float("-inf")))
        return (
            F.when(pa > pb, F.lit(-1))
            .when(pa < pb, F.lit(1))
            .when(a["key"] < b["key"], F.lit(-1))
            .when(a["key"] > b["key"], F.lit(1))
            .otherwise(F.lit(0))
        )

    ranked = F.slice(F.array_sort(entries, before), 1, k)
    shaped = F.transform(
        ranked, lambda e: F.struct(e["key"].alias("class_name"), F.bround(e["value"], 4).alias("prob"))
    )
    return log.select("detection_id", shaped.alias("top_classes"))


def class_prob_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense probability vector per detection over all classes in alphabetical order."""
    log = grading.dedupe_detections(inputs.detections(spark, data_dir))
    classes = windows.class_names(log)
    return log.select("detection_id", windows.prob_vector(classes).alias("probs"))


def observe_stateless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving-style 5-slot observation of each detection (threat rate 0)."""
    log = grading.dedupe_detections(inputs.detections(spark, data_dir))
    classes = windows.class_names(log)
    return windows.observe_stateless(log, classes)


def rolling_threat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, share of threat predictions over the current and up to 100 previous detections."""
    rated = windows.rolling_threat_rate(inputs.graded(spark, data_dir), ["host_id"], carry=[])
    return rated.select("detection_id", "host_id", "logged_at", "rate")


def rolling_threat_rate_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same rate over the whole log in time order, without a key."""
    rated = windows.rolling_threat_rate(inputs.graded(spark, data_dir), [], carry=[])
    return rated.select("detection_id", "logged_at", "rate")


def observe_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, the 85-wide observation of the last five detections' signals."""
    graded = inputs.graded(spark, data_dir)
    # Copies of a detection hold the same classes, so the log need not be dealt out by id to name them.
    classes = windows.class_names(inputs.detections(spark, data_dir))
    observed = windows.observe_windowed(graded, classes, ["host_id"], carry=[])
    return observed.select("detection_id", "host_id", "logged_at", "observation")


def host_threat_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: detections, threats, RED/ORANGE alerts, peak rolling rate, first/last seen."""
    rated = windows.rolling_threat_rate(
        inputs.graded(spark, data_dir), ["host_id"], carry=["is_threat", "alert_level"]
    )
    return alert_ops.host_threat_summary(rated)


def stale_config_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections that ran a settings version other than the latest one written before them.

    The settings table is a handful of versions that does not grow with the
    log: its rows are turned into one CASE expression (as-of lookup by
    written_at), so the log is only projected and filtered, never joined.
    """
    config = inputs.config(spark, data_dir)
    versions = config.select("config_version", "written_at", "threshold").orderBy("written_at", "config_version").collect()
    expected = F.lit(None).cast("long")
    for row in versions:
        expected = F.when(F.col("logged_at") >= F.lit(row["written_at"]), F.lit(row["config_version"])).otherwise(expected)
    log = grading.dedupe_detections(inputs.detections(spark, data_dir)).withColumn("expected_version", expected)
    stale = log.filter(
        F.col("expected_version").isNull() | ~F.col("config_version").eqNullSafe(F.col("expected_version"))
    )
    used = F.broadcast(config.select(F.col("config_version"), F.col("threshold").alias("used_threshold")))
    wanted = F.broadcast(
        config.select(F.col("config_version").alias("expected_version"), F.col("threshold").alias("expected_threshold"))
    )
    return (
        stale.join(used, "config_version", "left")
        .join(wanted, "expected_version", "left")
        .select("detection_id", "logged_at", "config_version", "expected_version", "used_threshold", "expected_threshold")
    )


def choose_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response with the highest expected reward from q = 1 − P(BENIGN) per detection."""
    log = grading.dedupe_detections(inputs.detections(spark, data_dir))
    benign = F.try_element_at(F.col("class_probs"), F.lit(BENIGN))
    q = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce(F.lit(1.0) - benign, F.lit(1.0))))
    with_q = log.select("detection_id", q.alias("q"))
    action, value = best_action(F.col("q"))
    return with_q.select("detection_id", "q", action.alias("best_action"), value.alias("expected_reward"))


def action_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reward each logged response earned given whether the flow was an attack."""
    out = inputs.outcomes(spark, data_dir)
    return out.select("detection_id", "action", "is_attack", reward("action", "is_attack").alias("reward"))


def alert_log(spark: SparkSession, data_dir: str, alerts_table: str | None = None) -> DataFrame:
    """Append every ORANGE/RED detection to the alerts table and return the appended alerts.

    The append is idempotent: alerts already in the table (by detection_id)
    are not written again, so re-running a day never duplicates alerts.
    """
    table = alerts_table or f"{new_run_dir(spark, 'alerts')}/alerts"
    records = inputs.alerts(spark, data_dir)
    fresh = records
    if is_folder(spark, table):
        fresh = records.join(spark.read.parquet(table).select("detection_id"), "detection_id", "left_anti")
    fresh.write.mode("append").parquet(table)
    written = spark.read.parquet(table)
    return written.join(records.select("detection_id"), "detection_id", "left_semi").select(*alert_ops.ALERT_COLUMNS)


def alert_incidents(spark: SparkSession, data_dir: str, gap_seconds: int = 600) -> DataFrame:
    """Each host's alerts grouped into incidents, so that an analyst gets one case per attack wave."""
    table = f"{new_run_dir(spark, 'incidents')}/incidents"
    alert_ops.alert_incidents(inputs.graded(spark, data_dir), gap_seconds).write.parquet(table)
    return spark.read.parquet(table)


def recent_alerts(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """The newest alerts, at most ``limit`` and never more than 200."""
    return alert_ops.recent_alerts(inputs.alerts(spark, data_dir), limit)


def alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """RED, ORANGE and total counts over the newest 200 alerts."""
    return alert_ops.alert_counts(inputs.alerts(spark, data_dir))


def live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The console's packet table: the newest 100 detections with display texts."""
    return alert_ops.live_feed(inputs.graded(spark, data_dir), inputs.linked_labels(spark, data_dir))


def alert_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest 100 detections in time order with level ordinals."""
    return alert_ops.alert_timeline(inputs.graded(spark, data_dir))


def threat_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threats per predicted class, top 8."""
    return alert_ops.threat_class_counts(inputs.graded(spark, data_dir))


def level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections per alert level, all four present."""
    return alert_ops.level_counts(inputs.graded(spark, data_dir))


def action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections per action, all four present."""
    return alert_ops.action_counts(inputs.graded(spark, data_dir))


def last_threat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest threat for the console's headline card."""
    return alert_ops.last_threat(inputs.graded(spark, data_dir))
