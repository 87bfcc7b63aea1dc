"""The evaluation job: reports of the logged detections against the true classes.

All reports read the same compact outcome cube (see
:mod:`tidewatch.operators.reports`); ``evaluate_detector`` writes the long
report table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.expressions import pct
from tidewatch.schema import BENIGN

from tidewatch.operators import reports
from tidewatch.plans import inputs
from tidewatch.session import new_run_dir


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.classification_report(inputs.cube(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.confusion_matrix(inputs.cube(spark, data_dir))


def tier1_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tier1_sanity(inputs.cube(spark, data_dir))


def tier2_catch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tier2_catch_rate(inputs.cube(spark, data_dir))


def tier2_catch_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tier2_catch_by_type(inputs.cube(spark, data_dir))


def tier2_false_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tier2_false_alarms(inputs.cube(spark, data_dir))


def system_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.system_detection(inputs.cube(spark, data_dir))


def action_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.action_distribution(inputs.cube(spark, data_dir))


def alert_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.alert_distribution(inputs.cube(spark, data_dir))


def alert_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.alert_crosstab(inputs.cube(spark, data_dir))


def agent_correctness(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.agent_correctness(inputs.cube(spark, data_dir))


def action_by_attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.action_by_attack_type(inputs.cube(spark, data_dir))


def missed_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.missed_attacks(inputs.cube(spark, data_dir))


def policy_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.policy_value(inputs.cube(spark, data_dir))


def evaluate_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.evaluate_agent(inputs.cube(spark, data_dir))


def evaluate_detector(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the long evaluation report (section, class, metric, value) and return it.

    The cube is written once and every section reads the written cube, so the
    log is scanned once and the report is deterministic for the same input.
    """
    out = out_dir or new_run_dir(spark, "evaluation")
    inputs.cube(spark, data_dir).write.parquet(f"{out}/outcome_cube")
    cube = spark.read.parquet(f"{out}/outcome_cube")
    reports.evaluate_detector(cube).orderBy("section", "class", "metric").write.parquet(
        f"{out}/report"
    )
    return spark.read.parquet(f"{out}/report")


def detection_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection and false-alarm rates per settings version the detector ran with.

    Each version has its own anomaly threshold, so this shows what every
    deployed setting caught (attacks flagged by either tier) and what it cost
    (BENIGN flows flagged), next to the threshold itself.  One aggregation over
    the outcomes; the settings table joins by broadcast.
    """
    caught = F.coalesce(F.col("predicted_class") != F.lit(BENIGN), F.lit(True)) | F.col("anomalous")
    benign = F.col("true_class") == F.lit(BENIGN)
    per_version = inputs.outcomes(spark, data_dir).groupBy("config_version").agg(
        F.count_if(F.col("is_attack")).alias("attacks"),
        F.count_if(F.col("is_attack") & caught).alias("detected"),
        F.count_if(benign).alias("benign"),
        F.count_if(benign & caught).alias("false_alarms"),
        F.count_if(benign & F.col("anomalous")).alias("t2_false_alarms"),
    )
    config = F.broadcast(inputs.config(spark, data_dir).select("config_version", "threshold"))
    return per_version.join(config, "config_version", "left").select(
        "config_version",
        "threshold",
        "attacks",
        "detected",
        pct(F.col("detected"), F.col("attacks")).alias("detection_pct"),
        "benign",
        "false_alarms",
        pct(F.col("false_alarms"), F.col("benign")).alias("false_alarm_pct"),
        pct(F.col("t2_false_alarms"), F.col("benign")).alias("t2_false_alarm_pct"),
    )
