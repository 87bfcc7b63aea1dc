"""Isolation forest laws, classifier probabilities and attribution additivity on synthetic rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tidewatch.operators import explain


@pytest.fixture(scope="module")
def blobs(spark):
    rng = np.random.default_rng(0)
    normal = rng.normal(0.0, 1.0, size=(3000, 4))
    outliers = rng.normal(0.0, 1.0, size=(10, 4)) + 12.0
    rows = [(i, [float(v) for v in x]) for i, x in enumerate(np.vstack([normal, outliers]))]
    return spark.createDataFrame(rows, "record_id long, x array<double>")


def test_verdict_sentences(spark):
    top = [
        {"feature": "syn_flag_count", "value": 2.0, "contribution": 1.23456, "direction": "toward_attack"},
        {"feature": "min_seg_size_forward", "value": 20.0, "contribution": -0.5, "direction": "toward_benign"},
        {"feature": "fwd_packet_length_std", "value": 63.1547, "contribution": 0.25, "direction": "toward_attack"},
    ]
    rows = [(1, "BENIGN", 0.9125, top), (2, "DDoS", 0.5, [top[1]]), (3, "DDoS", 0.81234, top), (4, "Bot", None, None)]
    schema = "id int, predicted_class string, confidence double, top_features " + explain.TOP_FEATURES_SCHEMA.simpleString()
    found = {r["id"]: r["verdict"] for r in explain.verdicts(spark.createDataFrame(rows, schema)).collect()}
    assert found == {
        1: "Traffic classified as normal with 91.2% confidence.",
        2: "Classified as DDoS with 50.0% confidence. No dominant attack features identified.",
        3: "Classified as DDoS with 81.2% confidence. Primary indicator: 'syn_flag_count' (value=2.0, "
        "contribution=+1.235), supported by 'fwd_packet_length_std' (contribution=+0.250). Mitigating factor: "
        "'min_seg_size_forward' suggests partial normal behavior (contribution=-0.500).",
        4: "Classified as Bot with 0.0% confidence. No dominant attack features identified.",
    }


def test_top_contributions_order_and_ties(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0, 4.0], [0.5, -0.5, 0.0, 0.25])], "v array<double>, c array<double>")
    top = df.select(explain.top_contributions(F.col("v"), F.col("c"), n=3, features=["f0", "f1", "f2", "f3"])).first()[0]
    assert [(t["feature"], t["direction"]) for t in top] == [
        ("f0", "toward_attack"), ("f1", "toward_benign"), ("f3", "toward_attack")
    ]
