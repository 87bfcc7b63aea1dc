"""Row-level rules: argmax, actions, alert levels, rewards, labels, settings parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidewatch.functions.expressions import (
    action_name,
    alert_level,
    argmax_class,
    best_action,
    clean_label,
    utc_text,
)
from tidewatch.sources.settings import detector_config


# Expected levels by class for: no anomaly, anomaly; each under ALLOW, THROTTLE, DROP, HONEYPOT.
LEVELS = {
    "BENIGN": "GREEN GREEN GREEN GREEN ORANGE ORANGE ORANGE ORANGE",
    "DDoS": "RED RED RED RED RED RED RED RED",
    "DoS GoldenEye": "RED RED RED RED RED RED RED RED",
    "DoS Hulk": "RED RED RED RED RED RED RED RED",
    "Heartbleed": "RED RED RED RED RED RED RED RED",
    "PortScan": "YELLOW YELLOW ORANGE ORANGE YELLOW YELLOW ORANGE ORANGE",
    "Unknown": "YELLOW YELLOW ORANGE ORANGE YELLOW YELLOW ORANGE ORANGE",
}


def test_alert_levels(spark):
    cases = [(a, act) for a in (False, True) for act in ("ALLOW", "THROTTLE", "DROP", "HONEYPOT")]
    rows = [(c, *case, level) for c, levels in LEVELS.items() for case, level in zip(cases, levels.split())]
    df = spark.createDataFrame(rows, "p string, a boolean, act string, expected string")
    assert df.filter(alert_level("p", "a", "act") != F.col("expected")).collect() == []


def test_action_codes(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (3,), (4,), (-1,), (7,), (None,)], "c int")
    assert [r[0] for r in df.select(action_name("c")).collect()] == [
        "ALLOW", "THROTTLE", "DROP", "HONEYPOT", "DROP", "DROP", "DROP", "DROP"
    ]


def test_best_action_boundaries(spark):
    eps = 1e-9
    qs = [0.0, 11 / 51 - eps, 11 / 51, 11 / 51 + eps, 1 / 3 - eps, 1 / 3, 1 / 3 + eps, 1.0]
    df = spark.createDataFrame([(q,) for q in qs], "q double")
    action, value = best_action(F.col("q"))
    got = [r[0] for r in df.select(action).collect()]
    assert got == ["ALLOW", "ALLOW", "ALLOW", "THROTTLE", "THROTTLE", "THROTTLE", "DROP", "DROP"]
    vals = [r[0] for r in df.select(value).collect()]
    assert abs(vals[0] - 5.0) < 1e-12 and abs(vals[-1] - 8.0) < 1e-12


def test_argmax_ties_and_nulls(spark):
    df = spark.createDataFrame(
        [({"b": 0.4, "a": 0.4, "c": None},), ({"x": None},), ({"B": 0.1, "a": 0.1},)], "m map<string,double>"
    )
    best, top = argmax_class(F.col("m"))
    got = [(r[0], r[1]) for r in df.select(best, top).collect()]
    assert got == [("a", 0.4), (None, None), ("B", 0.1)]


def test_clean_label(spark):
    df = spark.createDataFrame([(" BENIGN",), ("DoS Hulk \t",), (None,), ("dos hulk",)], "label string")
    assert [r[0] for r in df.select(clean_label("label")).collect()] == ["BENIGN", "DoS Hulk", "nan", "dos hulk"]


def test_utc_text_truncates_to_milliseconds(spark):
    ts = dt.datetime(2026, 3, 2, 8, 1, 11, 829999)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    assert df.select(utc_text("ts")).first()[0] == "2026-03-02T08:01:11.829Z"


def test_settings_parsing_handles_dirty_lines(spark):
    at = dt.datetime(2026, 3, 1)
    later = dt.datetime(2026, 3, 2)
    # made-up settings lines with the usual dirt: comment, blank, padding, repeated key, free text with '='
    lines = [
        (1, at, 1, "OPTIMAL_OPERATIONAL_PERCENTILE=9"),
        (1, at, 2, "SECURITY_THRESHOLD=0.0794188"),
        (1, at, 3, "BENIGN_INDEX=0"),
        (2, later, 1, "# tuned"),
        (2, later, 2, ""),
        (2, later, 3, "  OPTIMAL_OPERATIONAL_PERCENTILE = 13 "),
        (2, later, 4, "SECURITY_THRESHOLD=0.071"),
        (2, later, 5, "SECURITY_THRESHOLD=0.066112"),
        (2, later, 6, "NOTE=threshold=percentile"),
    ]
    df = spark.createDataFrame(lines, "config_version long, written_at timestamp, line_no int, line string")
    got = {r["config_version"]: r for r in detector_config(df).collect()}
    assert got[1]["percentile"] == 9 and got[1]["threshold"] == 0.079419 and got[1]["benign_index"] == 0
    assert got[1]["valid_to"] == later and got[2]["valid_to"] is None
    assert got[2]["percentile"] == 13 and got[2]["threshold"] == 0.066112 and got[2]["benign_index"] is None
