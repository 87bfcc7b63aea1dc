"""Jobs without reference SQL, checked against pandas brute force or their stated laws (sf0.001 tables)."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.conftest import data_dir
from tidewatch.plans.catalog import job

REWARD = {
    ("ALLOW", False): 5.0, ("THROTTLE", False): -0.5, ("DROP", False): -2.0, ("HONEYPOT", False): -1.0,
    ("ALLOW", True): -15.0, ("THROTTLE", True): 5.0, ("DROP", True): 8.0, ("HONEYPOT", True): 6.0,
}


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def outcomes(spark, folder):
    out = job("detection_outcomes")(spark, folder).toPandas()
    log = pd.read_parquet(f"{folder}/detection_log.parquet").drop_duplicates("detection_id")
    split = job("boost_rare_classes")(spark, folder).toPandas()[["record_id", "split"]]
    return out.merge(log[["detection_id", "anomaly_score", "class_probs", "host_id", "logged_at"]], on="detection_id") \
        .merge(split, on="record_id", how="left")


def test_sweep_threshold_brute_force(spark, folder, outcomes):
    got = job("sweep_threshold")(spark, folder).toPandas().set_index("percentile")
    train = outcomes[(outcomes["split"] == "train") & (outcomes["true_class"] == "BENIGN")]["anomaly_score"].dropna()
    calib = outcomes[(outcomes["split"] == "test") & outcomes["anomaly_score"].notna()]
    leaked = calib[calib["is_attack"] & (calib["predicted_class"] == "BENIGN")]
    benign = calib[calib["true_class"] == "BENIGN"]
    best = None
    for p in [5, 7, 9, 11, 13, 15]:
        thr = float(np.percentile(train, p))
        tpr = 100.0 * (leaked["anomaly_score"] < thr).sum() / len(leaked) if len(leaked) else 100.0
        fpr = 100.0 * (benign["anomaly_score"] < thr).sum() / len(benign) if len(benign) else 0.0
        assert abs(got.loc[p, "threshold"] - thr) < 1e-12
        assert abs(got.loc[p, "tpr"] - tpr) < 1e-9 and abs(got.loc[p, "fpr"] - fpr) < 1e-9
        if fpr <= 5.0 and (best is None or tpr > best[1]):
            best = (p, tpr)
    chosen = got[got["chosen"]].index.tolist()
    assert chosen == [best[0] if best else 5]


def test_approx_candidates_rank_error(spark, folder, outcomes):
    got = job("approx_candidate_thresholds")(spark, folder).toPandas().sort_values("percentile")
    train = np.sort(outcomes[(outcomes["split"] == "train") & (outcomes["true_class"] == "BENIGN")]["anomaly_score"].dropna())
    n = len(train)
    assert list(got["threshold"]) == sorted(got["threshold"])
    for p, thr in zip(got["percentile"], got["threshold"]):
        lo = np.searchsorted(train, thr, side="left")
        hi = np.searchsorted(train, thr, side="right")
        target = p / 100.0 * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_top_classes_and_probability_vectors(spark, folder):
    log = pd.read_parquet(f"{folder}/detection_log.parquet").drop_duplicates("detection_id").set_index("detection_id")
    classes = sorted({k for m in log["class_probs"] for k, _v in m})
    top = {r["detection_id"]: r["top_classes"] for r in job("top_classes")(spark, folder).collect()}
    vec = {r["detection_id"]: r["probs"] for r in job("class_prob_vector")(spark, folder).collect()}
    obs = {r["detection_id"]: r["observation"] for r in job("observe_stateless")(spark, folder).collect()}
    for did, row in log.iterrows():
        m = dict(row["class_probs"])
        want = sorted(m.items(), key=lambda kv: (-(kv[1] if kv[1] is not None else -1e300), kv[0]))[:5]
        assert [(t["class_name"], t["prob"]) for t in top[did]] == [(k, round(v, 4)) for k, v in want]
        dense = [m.get(c) if m.get(c) is not None else 0.0 for c in classes]
        assert vec[did] == dense
        score = row["anomaly_score"] if not pd.isna(row["anomaly_score"]) else 0.0
        assert obs[did] == (dense + [score, 0.0]) * 5


def test_policy_table_brute_force(spark, folder, outcomes):
    rates = job("rolling_threat_rate")(spark, folder).toPandas()[["detection_id", "rate"]]
    rows = outcomes[outcomes["split"] == "train"].merge(rates, on="detection_id")
    rows = rows.assign(
        conf_decile=np.minimum(9, np.floor(rows["confidence"] * 10)).astype(int),
        rate_bucket=np.minimum(3, np.floor(rows["rate"] * 4)).astype(int),
    )
    want = rows.groupby(["predicted_class", "conf_decile", "anomalous", "rate_bucket"]).agg(
        rows=("is_attack", "size"), attack_rate=("is_attack", "mean")
    )
    got = job("fit_policy_table")(spark, folder).toPandas().set_index(
        ["predicted_class", "conf_decile", "anomalous", "rate_bucket"]
    )
    assert len(got) == len(want)
    for key, r in want.iterrows():
        q = r["attack_rate"]
        values = [5 - 20 * q, -0.5 + 5.5 * q, -2 + 10 * q, -1 + 7 * q]
        best = ["ALLOW", "THROTTLE", "DROP", "HONEYPOT"][int(np.argmax(np.array(values) >= max(values) - 1e-12))]
        assert got.loc[key, "rows"] == r["rows"] and abs(got.loc[key, "attack_rate"] - q) < 1e-12
        assert got.loc[key, "best_action"] == best


def test_compare_policies_logged_value(spark, folder, outcomes):
    got = job("compare_policies")(spark, folder).toPandas().set_index("policy")
    test = outcomes[outcomes["split"] == "test"]
    logged = sum(REWARD[(a, bool(t))] for a, t in zip(test["action"], test["is_attack"]))
    assert got.loc["logged", "rows"] == len(test)
    assert abs(got.loc["logged", "total_reward"] - logged) < 1e-9
    assert set(got.index) == {"logged", "expected_reward", "learned_table"}


def test_explain_rows_are_additive(spark):
    folder = data_dir("sf0.01")
    rows = job("explain_rows")(spark, folder).limit(50).collect()
    assert rows
    for r in rows:
        total = r["bias"] + sum(c["contribution"] for c in r["contributions"])
        assert -1e-9 <= total <= 1.0 + 1e-9
        assert len(r["contributions"]) == 78
