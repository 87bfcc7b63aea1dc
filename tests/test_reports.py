"""Reports on edge-case cubes: empty groups, classes only predicted or only true."""

from __future__ import annotations

from tidewatch.operators import reports

CUBE = "true_class string, predicted_class string, anomalous boolean, action string, alert_level string, is_attack boolean, n long"


def test_reports_on_all_benign_rows(spark):
    cube = spark.createDataFrame([("BENIGN", "BENIGN", False, "ALLOW", "GREEN", False, 10)], CUBE)
    catch = reports.tier2_catch_rate(cube).first()
    assert catch["attacks"] == 0 and catch["missed_pct"] == 0.0 and catch["caught_pct"] == 0.0
    agent = {r["scope"]: r for r in reports.agent_correctness(cube).collect()}
    assert agent["attack"]["rows"] == 0 and agent["attack"]["correct_pct"] == 0.0 and agent["benign"]["correct_pct"] == 100.0
    dist = {(r["scope"], r["action"]): r["count"] for r in reports.action_distribution(cube).collect()}
    assert len(dist) == 12 and dist[("attack", "DROP")] == 0 and dist[("all", "ALLOW")] == 10
    verdict = reports.evaluate_agent(cube).first()
    assert verdict["verdict"] == "DEGENERATE" and verdict["top_action"] == "ALLOW"


def test_classification_report_with_predicted_only_class(spark):
    rows = [
        ("BENIGN", "BENIGN", False, "ALLOW", "GREEN", False, 8),
        ("BENIGN", "Bot", False, "DROP", "ORANGE", False, 2),
        ("DDoS", "BENIGN", True, "ALLOW", "ORANGE", True, 5),
    ]
    cube = spark.createDataFrame(rows, CUBE)
    report = {r["class"]: r for r in reports.classification_report(cube).collect()}
    assert report["Bot"]["support"] == 0 and report["Bot"]["precision"] == 0.0 and report["Bot"]["f1"] == 0.0
    assert report["DDoS"]["recall"] == 0.0
    assert abs(report["accuracy"]["precision"] - 8 / 15) < 1e-12 and report["accuracy"]["support"] == 15
    matrix = reports.confusion_matrix(cube).collect()
    assert len(matrix) == 9 and sum(r["count"] for r in matrix) == 15
    by_type = reports.tier2_catch_by_type(cube).collect()
    assert [(r["true_class"], r["missed"], r["caught"], r["rate_pct"]) for r in by_type] == [("DDoS", 5, 5, 100.0)]
