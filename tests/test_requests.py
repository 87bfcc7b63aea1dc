"""Request validation and feature alignment on made-up request bodies."""

from __future__ import annotations

import datetime as dt
import json

from tidewatch.schema import FEATURES
from tidewatch.sources.requests import first_copy, parse_requests

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def _parse(spark, bodies):
    rows = [(i, T0 + dt.timedelta(seconds=i), "sensor", b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp, client_id string, body string")
    return {r["request_id"]: r for r in parse_requests(df).collect()}


def test_spellings_tokens_and_unknown_keys(spark):
    # made-up bodies in the four spellings, with NaN/Infinity tokens and unknown keys
    bodies = [
        '{"features": {"Flow Bytes/s": 12.5, "Fwd Header Length.1": 3, "Init_Win_bytes_forward": 8, "Src Port": 1}}',
        '{"features": {" Flow Duration ": 7, "Flow_Packets/s": NaN, "fwd_avg_bytes_per_bulk": Infinity}, "include_shap": true}',
        '{"features": {"flow_duration": 1, "Flow Duration": 2}}',
        '{"features": {}}',
    ]
    got = _parse(spark, bodies)
    a = got[0]
    assert a["status"] == "ok" and a["n_unknown"] == 1 and a["include_shap"] is True
    assert a["features"]["flow_bytes_per_s"] == 12.5 and a["features"]["fwd_header_length_1"] == 3.0
    assert a["features"]["init_win_bytes_forward"] == 8.0 and len(a["features"]) == 78
    b = got[1]
    assert b["status"] == "ok" and b["include_shap"] is True
    assert b["features"]["flow_duration"] == 7.0 and b["features"]["flow_packets_per_s"] == 0.0
    assert b["features"]["fwd_avg_bytes_per_bulk"] == 0.0
    assert got[2]["features"]["flow_duration"] == 2.0  # the last matching key wins
    assert got[3]["status"] == "ok" and set(got[3]["features"].values()) == {0.0}


def test_invalid_bodies_are_quarantined(spark):
    # made-up broken bodies: string value, null value, list, truncated JSON, nested object, no features
    bodies = [
        '{"features": {"Flow Duration": "n/a"}}',
        '{"features": {"Flow Duration": null}}',
        '{"features": [1, 2, 3]}',
        '{"features": {"Flow Duration": 1',
        '{"features": {"Flow Duration": {"x": 1}}}',
        '{"include_shap": true}',
        '{"features": {"Flow Duration": "12"}}',
    ]
    got = _parse(spark, bodies)
    assert all(r["status"] == "invalid" and r["features"] is None for r in got.values())
    assert got[3]["reason"] == "bad_json" and got[5]["reason"] == "missing_features"
    assert got[2]["reason"] == "features_not_object" and got[0]["reason"] == "non_numeric_value"


def test_only_strict_json_with_plain_numbers_is_valid(spark):
    # made-up bodies: what looks like a number in quotes, features as text, junk behind the body, single quotes
    bodies = [
        '{"features": {"Flow Duration": "NaN"}}',
        '{"features": "{\\"Flow Duration\\": 1}"}',
        '{"features": {"Flow Duration": 1}} junk',
        '{"features": {"Flow Duration": 1}}, {}',
        '{"features": {"Flow Duration": 1}}] [',
        "{'features': {'Flow Duration': 1}}",
        '"{\\"features\\": {}}"',
        '[{"features": {}}]',
        "",
        None,
    ]
    got = _parse(spark, bodies)
    assert {i for i, r in got.items() if r["status"] == "ok"} == set()
    assert all(r["include_shap"] is None and r["n_unknown"] is None for r in got.values())


def test_colons_in_names_and_switches(spark):
    # made-up bodies
    got = _parse(spark, [
        '{"features": {"Flow Duration": 3, "note:": 1, "x: NaN, y": 2}, "include_shap": false}',
        ' {"include_shap": true, "features": {"flow_duration": -Infinity , "flow_bytes_per_s": 1e2}} ',
    ])
    assert got[0]["status"] == "ok" and got[0]["n_unknown"] == 2 and got[0]["include_shap"] is False
    assert got[1]["features"]["flow_duration"] == 0.0 and got[1]["features"]["flow_bytes_per_s"] == 100.0


def test_payload_round_trip(spark):
    values = {f: float(i) * 1.5 for i, f in enumerate(FEATURES)}
    got = _parse(spark, [json.dumps({"features": values, "include_shap": False})])[0]
    assert got["features"] == values


def test_retries_keep_the_earliest_copy(spark):
    body = '{"features": {"flow_duration": 1}}'
    rows = [(5, T0 + dt.timedelta(minutes=3), None, body), (5, T0, "c", body), (6, T0, "c", body)]
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp, client_id string, body string")
    got = {r["request_id"]: r["received_at"] for r in first_copy(df).collect()}
    assert got == {5: T0, 6: T0}
