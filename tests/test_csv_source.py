"""Reading a made-up raw CSV export with dirty headers and values."""

from __future__ import annotations

import os

import pytest

from tidewatch.schema import FEATURES
from tidewatch.sources.flows import canonical_columns, read_flow_csv
from tidewatch.sources.tables import SourceError

RAW_NAMES = {
    "flow_bytes_per_s": "Flow Bytes/s", "flow_packets_per_s": "Flow Packets/s", "down_up_ratio": "Down/Up Ratio",
    "fwd_header_length_1": "Fwd Header Length", "init_win_bytes_forward": "Init_Win_bytes_forward",
    "fwd_avg_bytes_per_bulk": "Fwd Avg Bytes/Bulk",
}


def _raw(name: str) -> str:
    if name in RAW_NAMES:
        return RAW_NAMES[name]
    return " ".join(w.capitalize() for w in name.split("_"))


def test_canonical_columns_handles_spellings_and_repeats():
    names = [" Flow Bytes/s", "Fwd Header Length", "Fwd Header Length", "Init_Win_bytes_forward ", "Label"]
    assert canonical_columns(names) == [
        "flow_bytes_per_s", "fwd_header_length", "fwd_header_length_1", "init_win_bytes_forward", "label"
    ]


def test_read_flow_csv(spark, scratch_dir):
    header = ",".join(f" {_raw(f)} " for f in FEATURES) + ", Label"
    # made-up export rows: one clean, one with Infinity/NaN rates, one malformed (too few fields)
    row1 = ",".join("1" for _ in FEATURES) + ",BENIGN"
    values2 = ["2"] * len(FEATURES)
    values2[FEATURES.index("flow_bytes_per_s")] = "Infinity"
    values2[FEATURES.index("flow_packets_per_s")] = "NaN"
    row2 = ",".join(values2) + ", DDoS"
    folder = os.path.join(scratch_dir, "export")
    os.makedirs(folder)
    with open(os.path.join(folder, "monday.csv"), "w") as fh:
        fh.write("\n".join([header, row1, row2, "1,2,3"]) + "\n")
    df = read_flow_csv(spark, folder)
    rows = sorted(df.collect(), key=lambda r: r["line_no"])
    assert [r["line_no"] for r in rows] == [2, 3]
    assert rows[0]["source_file"] == "monday.csv" and rows[0]["destination_port"] == 1
    assert rows[1]["flow_bytes_per_s"] == float("inf") and rows[1]["flow_packets_per_s"] != rows[1]["flow_packets_per_s"]
    assert rows[1]["fwd_header_length_1"] == 2 and rows[1]["label"] == " DDoS"


def test_missing_export_fails_fast(spark, scratch_dir):
    with pytest.raises(SourceError):
        read_flow_csv(spark, os.path.join(scratch_dir, "nothing-here"))
