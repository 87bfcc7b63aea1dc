"""Jobs that choose rows by their place in a capture file and leave the feature columns where they are."""

from __future__ import annotations

import pandas as pd
from conftest import data_dir

from tidewatch.operators import split
from tidewatch.plans import flows, inputs
from tidewatch.streaming import late


def test_carried_split_equals_the_decided_one(spark):
    folder = data_dir("sf0.01")
    decided = inputs.boosted_split(spark, folder)
    columns = ["record_id", "split", "moved"]
    carried = split.carry_split(inputs.clean_flows(spark, folder), decided)
    wanted = sorted(map(tuple, decided.select(*columns).collect()))
    assert {r[1] for r in wanted} == {"train", "test"}
    assert sorted(map(tuple, carried.select(*columns).collect())) == wanted


def test_replay_takes_a_slice_of_each_file(spark):
    folder, start, n = data_dir("sf0.001"), 5, 12
    raw = inputs.flow_records(spark, folder).select("record_id", "source_file", "line_no", "label").toPandas()
    raw = raw.sort_values(["source_file", "line_no", "record_id"])
    raw["r"] = raw.groupby("source_file").cumcount() + 1
    inside = raw[(raw["r"] >= start) & (raw["r"] < start + n)]
    found = flows.replay_slice(spark, folder, start, n).collect()
    assert len(inside) and sorted(map(tuple, found)) == sorted(zip(inside["record_id"], inside["source_file"], inside["r"]))

    attack = inside["label"] != "BENIGN"
    wanted = pd.concat([inside[attack].groupby("source_file").head(2), inside[~attack].groupby("source_file").head(3)])
    fed = flows.replay_feed(spark, folder, start, n, attack_quota=2, benign_quota=3)
    assert sorted(r["record_id"] for r in fed.collect()) == sorted(wanted["record_id"])


def test_code_for_wide_rows_is_short_enough_to_be_compiled(spark):
    key = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(key)
    try:
        spark.conf.unset(key)
        inputs.clean_flows(spark, data_dir("sf0.001"))
        assert int(spark.conf.get(key)) <= 8000
        spark.conf.set(key, "20000")
        inputs.clean_flows(spark, data_dir("sf0.001"))
        assert spark.conf.get(key) == "20000"
    finally:
        spark.conf.set(key, before)


def test_the_split_is_decided_once(spark):
    folder = data_dir("sf0.001")
    carried = split.carry_split(inputs.clean_flows(spark, folder), inputs.boosted_split(spark, folder))
    assert "Window" not in carried._jdf.queryExecution().optimizedPlan().toString()


def test_late_flows_are_scored_once(spark):
    merged = late.stream_rescore_late(spark, data_dir("sf0.001"))
    assert not [f for f in merged.inputFiles() if "flow_records" in f]
