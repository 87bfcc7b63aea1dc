"""The training job and the jobs that read its artifacts, on the sf0.01 tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidewatch.operators import windows
from tidewatch.plans import detections, training
from tidewatch.plans.catalog import job


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_classifier_laws(spark, folder):
    rows = training.fit_classifier(spark, folder).collect()
    assert rows
    for r in rows[:200]:
        assert all(0.0 <= p <= 1.0 for p in r["probs"]) and abs(sum(r["probs"]) - 1.0) < 1e-6
        assert r["confidence"] == max(r["probs"])
    split = job("boost_rare_classes")(spark, folder).filter("split = 'test'").select("record_id", "label")
    scored = training.fit_classifier(spark, folder).join(split, "record_id")
    stats = scored.agg(F.avg((F.col("predicted_class") == F.col("label")).cast("double")).alias("acc")).first()
    majority = split.groupBy("label").count().agg(F.max("count")).first()[0] / split.count()
    assert stats["acc"] >= majority


def test_forest_training_scores_have_five_percent_below_zero(spark, folder):
    scores = training.fit_isolation_forest(spark, folder).toPandas()["anomaly_score"]
    assert abs((scores < 0).mean() - 0.05) <= 0.01


def test_scores_identical_from_storage_and_under_repartitioning(spark, folder):
    a = training.score_isolation_forest(spark, folder).orderBy("record_id").toPandas()
    b = training.score_isolation_forest(spark, folder).repartition(3).orderBy("record_id").toPandas()
    assert np.array_equal(a["anomaly_score"].to_numpy(), b["anomaly_score"].to_numpy())
    c = training.score_classifier(spark, folder)
    assert c.count() == a.shape[0]


def test_check_detector_and_flow_scoring(spark, folder):
    check = training.check_detector(spark, folder).first()
    assert 0 < check["rows_checked"] <= 10 and check["matches"] <= check["rows_checked"]
    scored = training.score_flows(spark, folder)
    levels = {r["alert_level"] for r in scored.select("alert_level").distinct().collect()}
    assert levels <= {"GREEN", "YELLOW", "ORANGE", "RED"}
    explained = training.score_flows(spark, folder, explain=True)
    flagged = explained.filter((F.col("predicted_class") != "BENIGN") | F.col("anomalous"))
    assert flagged.filter(F.col("verdict").isNull()).count() == 0


def test_observe_windowed_equals_brute_force(spark):
    folder = data_dir("sf0.001")
    got = {r["detection_id"]: r for r in detections.observe_windowed(spark, folder).collect()}
    graded = job("grade_detections")(spark, folder).join(
        job("class_prob_vector")(spark, folder), "detection_id"
    ).orderBy("host_id", "logged_at", "detection_id").collect()
    by_host = {}
    for r in graded:
        by_host.setdefault(r["host_id"], []).append(r)
    for rows in by_host.values():
        flags = []
        signals = []
        for i, r in enumerate(rows):
            flags.append(0.0 if r["predicted_class"] == "BENIGN" else 1.0)
            rate = float(np.mean(flags[-101:]))
            signals.append(list(r["probs"]) + [r["anomaly_score"] if r["anomaly_score"] is not None else 0.0, rate])
            want = [v for j in range(5) for v in signals[max(0, i - 4 + j)]]
            assert np.allclose(got[r["detection_id"]]["observation"], want, rtol=0, atol=1e-12)


def test_classes_are_named_without_dealing_out_the_log(spark, monkeypatch):
    read, named = [], windows.class_names
    monkeypatch.setattr(windows, "class_names", lambda log: read.append(log) or named(log))
    detections.observe_windowed(spark, data_dir("sf0.001"))
    assert [("Exchange" in log._jdf.queryExecution().executedPlan().toString()) for log in read] == [False]


def test_observations_with_missing_values_carry_only_what_is_asked_for(spark):
    rows = [
        (1, None, 10, "BENIGN", {"BENIGN": 0.75}, None, True), (2, None, 20, None, None, 0.5, False),
        (3, "a", 20, "Bot", {"Bot": None, "BENIGN": 0.25}, -0.5, True),
    ]
    graded = spark.createDataFrame(
        rows, "detection_id long, host_id string, logged_at long, predicted_class string, class_probs map<string,double>, anomaly_score double, done boolean"
    )
    observed = windows.observe_windowed(graded, ["BENIGN", "Bot"], carry=["done"])
    assert set(observed.columns) == {"detection_id", "host_id", "logged_at", "done", "rate", "observation"}
    first, second, other = [0.75, 0.0, 0.0, 0.0], [0.0, 0.0, 0.5, 0.5], [0.25, 0.0, -0.5, 1.0]
    found = {r["detection_id"]: (r["rate"], r["observation"]) for r in observed.collect()}
    assert found == {1: (0.0, first * 5), 2: (0.5, first * 4 + second), 3: (1.0, other * 5)}
    whole = windows.observe_windowed(graded, ["BENIGN", "Bot"])
    assert set(whole.columns) == {*graded.columns, "rate", "observation"}
