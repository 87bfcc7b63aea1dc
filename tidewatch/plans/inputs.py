"""Shared inputs of the jobs: the tables of a data folder and the tables derived from them.

Each function builds a lazy DataFrame from a data folder; nothing is cached
between jobs, so every job reads its inputs fresh and Catalyst prunes the
columns and pushes the filters of that job down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import grading, reports, split
from tidewatch.operators.alerts import alert_records
from tidewatch.sources.settings import detector_config
from tidewatch.sources.tables import check_source, read_table


def flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flow_records")


def clean_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finite flow rows with cleaned labels (all input columns)."""
    return split.clean_flows(check_source(spark, data_dir, "flow_records"))


def split_rows(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Chronological 80/20 split of the clean rows (``split`` column), without boosting."""
    clean = clean_flows(spark, data_dir)
    cols = columns or ["record_id", "source_file", "line_no", "label"]
    return split.chronological_split(clean.select(*cols))


def boosted_split(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Chronological split after rare-class boosting (``split`` and ``moved`` columns)."""
    rows = split_rows(spark, data_dir, columns)
    rare = split.rare_classes(rows)
    return split.boost_rare_classes(rows, rare)


def config(spark: SparkSession, data_dir: str) -> DataFrame:
    return detector_config(read_table(spark, data_dir, "detector_settings"))


def detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detection_log")


def graded(spark: SparkSession, data_dir: str) -> DataFrame:
    return grading.grade_detections(detections(spark, data_dir), config(spark, data_dir))


def outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return grading.detection_outcomes(graded(spark, data_dir), flow_records(spark, data_dir))


def cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.outcome_cube(outcomes(spark, data_dir))


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_records(graded(spark, data_dir))


def linked_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """record_id and trimmed label of every flow (for display joins)."""
    return flow_records(spark, data_dir).select(
        "record_id", F.regexp_replace(F.col("label"), r"^\s+|\s+$", "").alias("flow_label")
    )
