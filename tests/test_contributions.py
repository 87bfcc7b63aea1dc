"""top_contributions and build_verdict against a pandas brute force on the sf0.001 tables."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tests.conftest import data_dir
from tidewatch.plans.catalog import job
from tidewatch.schema import FEATURES


def test_top_contributions_and_verdicts_match_brute_force(spark):
    folder = data_dir("sf0.001")
    flows = pd.read_parquet(f"{folder}/flow_records.parquet")
    split = job("boost_rare_classes")(spark, folder).toPandas()
    train = flows.merge(split[split["split"] == "train"][["record_id"]], on="record_id")
    x = train[FEATURES].astype(float)
    mean = x.mean()
    std = x.std(ddof=0)
    scale = std.where(std != 0, 1.0)
    outcomes = job("detection_outcomes")(spark, folder).toPandas()
    flagged = outcomes[(outcomes["predicted_class"] != "BENIGN") | outcomes["anomalous"]]
    clean_ids = set(job("drop_nonfinite_flows")(spark, folder).select("record_id").toPandas()["record_id"])
    flagged = flagged[flagged["record_id"].isin(clean_ids)]
    got = {r["detection_id"]: r["top_features"] for r in job("top_contributions")(spark, folder).collect()}
    verdicts = {r["detection_id"]: r["verdict"] for r in job("build_verdict")(spark, folder).collect()}
    by_id = flows.set_index("record_id")
    assert set(got) == set(flagged["detection_id"])
    for row in flagged.itertuples(index=False):
        raw = by_id.loc[row.record_id, FEATURES].astype(float)
        contrib = ((raw - mean) / scale).to_numpy()
        entries = sorted(
            range(len(FEATURES)), key=lambda i: (-abs(round(contrib[i], 4)), i)
        )[:5]
        want = [(FEATURES[i], "toward_attack" if contrib[i] > 0 else "toward_benign") for i in entries]
        have = [(t["feature"], t["direction"]) for t in got[row.detection_id]]
        assert have == want
        for t, i in zip(got[row.detection_id], entries):
            assert abs(t["contribution"] - contrib[i]) <= 5e-5 and abs(t["value"] - raw.iloc[i]) <= 5e-5
        named = [t["feature"] for t in got[row.detection_id] if f"'{t['feature']}'" in verdicts[row.detection_id]]
        drivers = [name for name, direction in have if direction == "toward_attack"][:2]
        calming = [name for name, direction in have if direction == "toward_benign"][:1]
        silent = row.predicted_class == "BENIGN" or not drivers
        assert set(named) == (set() if silent else {*drivers, *calming})
    assert np.isfinite(mean).all()


def test_every_flagged_detection_is_explained(spark):
    folder = data_dir("sf0.01")
    flagged = {r[0] for r in job("top_contributions")(spark, folder).select("detection_id").collect()}
    rows = job("explain_rows")(spark, folder).select("detection_id").collect()
    assert len(rows) == len(flagged) and {r[0] for r in rows} == flagged
