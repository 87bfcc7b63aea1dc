"""Saved detectors on new data, and the competition for the deployed place."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidewatch.plans import deployment, flows, training


@pytest.fixture(scope="module")
def trained(spark):
    return training.detector_path(spark, data_dir("sf0.001"))


def test_saved_detector_scores_another_folder(spark, trained):
    """Nothing is trained on the folder that is scored, and its settings give the threshold."""
    folder = data_dir("sf0.01")
    scored = training.score_flows(spark, folder, explain=True, detector=trained).cache()
    classes = {r[0] for r in spark.read.parquet(f"{trained}/labels").select("label").collect()}
    assert {r[0] for r in scored.select("predicted_class").distinct().collect()} <= classes
    threshold = training.inputs.config(spark, folder).orderBy(F.desc("written_at")).first()["threshold"]
    assert scored.filter(F.col("anomalous") != (F.col("anomaly_score") < threshold)).count() == 0
    flagged = (F.col("predicted_class") != "BENIGN") | F.col("anomalous")
    assert scored.filter(flagged & (F.col("verdict").isNull() | (F.size("top_features") != 5))).count() == 0
    assert scored.filter(~flagged & (F.col("verdict").isNotNull() | F.col("top_features").isNotNull())).count() == 0
    assert scored.count() == flows.drop_nonfinite_flows(spark, folder).count()


CAUGHT = [
    ("as good", [("DDoS", True, True), ("DDoS", False, False), ("BENIGN", True, True), ("BENIGN", False, False)], True),
    ("misses more", [("DDoS", True, False), ("Bot", True, True), ("BENIGN", False, False)], False),
    ("more false alarms", [("DDoS", False, True), ("BENIGN", False, True)], False),
    ("other attacks caught", [("DDoS", True, False), ("Bot", False, True)], True),
    ("nothing judged", [], True),
]


@pytest.mark.parametrize("case, rows, promote", CAUGHT)
def test_promotion_rule(spark, case, rows, promote):
    logged = spark.createDataFrame([(i, c, old) for i, (c, old, _) in enumerate(rows)], "record_id long, true_class string, caught boolean")
    scored = spark.createDataFrame([(i, new) for i, (_, _, new) in enumerate(rows)] + [(99, True)], "record_id long, caught boolean")
    found = {r["true_class"]: r for r in deployment.compare_catches(logged, scored).collect()}
    assert set(found) == {c for c, _, _ in rows} | {"__attacks__"}
    assert {r["promote"] for r in found.values()} == {promote}
    attacks = [r for r in rows if r[0] != "BENIGN"]
    assert tuple(found["__attacks__"])[1:4] == (len(attacks), sum(r[1] for r in attacks), sum(r[2] for r in attacks))


def test_failed_installation_leaves_the_old_detector(spark, trained, scratch_dir):
    store = f"{scratch_dir}/store"
    assert deployment.installed_detector(spark, store) is None
    deployment.install_detector(spark, store, trained, 5)
    assert deployment.installed_detector(spark, store) == trained
    with pytest.raises(Exception):
        deployment.install_detector(spark, store, f"{scratch_dir}/no-detector", 6)
    # an entry whose writer died before the commit marker
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{store}/entry-2")
    assert deployment.installed_detector(spark, store) == trained
    assert deployment.install_detector(spark, store, trained, 6) == 3
    assert {r["config_version"] for r in deployment.installed_entry(spark, store).collect()} == {6}


def test_challenge_installs_only_a_winner(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    rows = deployment.challenge_detector(spark, data_dir("sf0.001"), store).collect()
    assert any(r["true_class"] == "__attacks__" for r in rows)
    assert (deployment.installed_detector(spark, store) is not None) == rows[0]["promote"]


def test_repeated_flows_may_differ_in_key_and_time(spark, scratch_dir):
    """Host, features and trimmed label make a repeat; null equals only null."""
    one = training.inputs.flow_records(spark, data_dir("sf0.001")).limit(1)
    rows = one.withColumns({"source_file": F.lit("a"), "label": F.lit("Bot"), "flow_bytes_per_s": F.lit(1.0)})
    again = rows.withColumns({"line_no": F.lit(9).cast("long"), "flow_key": F.lit("k"), "ts": F.col("ts") + F.expr("interval 1 hour"), "label": F.lit(" Bot ")})
    other = rows.withColumn("flow_bytes_per_s", F.lit(None).cast("double"))
    rows.union(again).union(other).union(rows.withColumn("host_id", F.lit(-5).cast("long"))).write.parquet(f"{scratch_dir}/flow_records.parquet")
    assert flows.check_flow_source(spark, scratch_dir).first()["repeated_rows"] == 1


def test_stream_scores_and_explains_on_demand(spark, trained):
    """Every valid request is scored by the saved detector; only flagged ones that don't decline it get a verdict."""
    from tidewatch.plans.requests import score_requests
    from tidewatch.streaming.requests import stream_score_requests

    folder = data_dir("sf0.001")
    valid = {r["request_id"]: r["include_shap"] for r in score_requests(spark, folder).where("status = 'ok'").collect()}
    rows = stream_score_requests(spark, folder, detector=trained).collect()
    assert sorted(r["request_id"] for r in rows) == sorted(valid)
    for r in rows:
        flagged = r["predicted_class"] != "BENIGN" or r["anomalous"]
        assert (r["verdict"] is not None) == (flagged and valid[r["request_id"]])


def test_stream_scores_small_files_together(spark, trained, scratch_dir):
    from tidewatch.sources.tables import read_table
    from tidewatch.streaming.requests import stream_score_requests

    requests = read_table(spark, data_dir("sf0.001"), "packet_requests")
    requests.repartition(3).write.parquet(f"{scratch_dir}/packet_requests.parquet")
    stream_score_requests(spark, scratch_dir, f"{scratch_dir}/out", detector=trained)
    assert os.listdir(f"{scratch_dir}/out/detections") == ["batch_id=0"]
