"""Feature drift against a plain numpy computation, and its laws on small made-up rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.compare import duck
from tests.conftest import data_dir
from tidewatch.operators.drift import count_values, feature_drift, named_values
from tidewatch.operators.ranking import running_total
from tidewatch.plans import drift
from tidewatch.plans.reference_sql import SPLIT_CTE
from tidewatch.plans.requests import score_requests
from tidewatch.schema import FEATURES


def brute_force(train: np.ndarray, live: np.ndarray) -> float:
    ordered = np.sort(train)
    cuts = sorted({ordered[-(-d * len(ordered) // 10) - 1] for d in range(1, 10)}) if len(ordered) else []
    edges = [-math.inf, *cuts, math.inf]
    total = 0.0
    for low, high in zip(edges[:-1], edges[1:]):
        t, l = (max(((x > low) & (x <= high)).mean() if len(x) else 0.0, 0.0001) for x in (train, live))
        total += (l - t) * math.log(l / t)
    return total


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_equals_brute_force(spark, folder):
    where = data_dir(folder)
    found = {r["feature"]: r for r in drift.feature_drift(spark, where).collect()}
    train = duck(where).sql(f"WITH {SPLIT_CTE} SELECT {', '.join(FEATURES)} FROM boosted WHERE split = 'train'").df()
    requests = [r["features"] for r in score_requests(spark, where).where("status = 'ok'").select("features").collect()]
    assert set(found) == set(FEATURES)
    for f in FEATURES:
        t, l = train[f].to_numpy(float), np.array([r[f] for r in requests])
        row = found[f]
        assert row["psi"] == pytest.approx(brute_force(t, l), rel=1e-9, abs=1e-12), f
        assert row["train_mean"] == pytest.approx(t.mean()) and row["live_mean"] == pytest.approx(l.mean())
        assert row["drifted"] == (row["psi"] > 0.2)


def test_constant_moved_and_missing_features(spark):
    train = spark.createDataFrame([(5.0, float(i), None) for i in range(100)], "a double, b double, c double")
    live = spark.createDataFrame([(5.0, 1000.0 + i, 1.0) for i in range(20)], "a double, b double, c double")
    names = ["a", "b", "c"]
    sides = [count_values(named_values(side, names)) for side in (train, live)]
    rows = {r["feature"]: r for r in feature_drift(*sides, names).collect()}
    assert rows["a"]["psi"] == 0 and not rows["a"]["drifted"]
    assert rows["b"]["drifted"] and rows["b"]["live_mean"] == 1009.5
    assert rows["c"]["train_mean"] is None and rows["c"]["live_mean"] == 1.0
    none = count_values(named_values(train.limit(0), names))
    assert [(r["train_mean"], r["psi"]) for r in feature_drift(none, none, names).collect()] == [(None, 0.0)] * 3


def test_running_total_crosses_partitions(spark):
    rows = [("x" if i % 5 else "y", i, i % 7) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, i long, n long")
    totals, wanted = {"x": 0, "y": 0}, {}
    for k, i, n in rows:
        totals[k] += n
        wanted[i] = totals[k]
    found = running_total(df, ["k"], ["i"], "n", "total", num_partitions=6).collect()
    assert {r["i"]: r["total"] for r in found} == wanted
