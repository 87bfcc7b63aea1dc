"""Rows of CSV exports whose files differ, whose values hold line breaks, and which many tasks read in splits.

All rows are made up for the test.
"""

from __future__ import annotations

import csv
import os

import pytest

from tidewatch.plans.flows import ingest_csv_export
from tidewatch.schema import FEATURES
from tidewatch.sources.flows import export_rows, parse_export
from tidewatch.sources.tables import SourceError

LABELS = ["DDoS", 'a "quoted", name', "two\nlines", "three\n\n\"lines\"\r\n,", " padded ", ""]


@pytest.fixture()
def export(scratch_dir):
    folder = os.path.join(scratch_dir, "export")
    os.makedirs(folder)
    orders = {"mon.csv": [*FEATURES, "label"], "tue.csv": ["label", *reversed(FEATURES)]}
    for name, order in orders.items():
        with open(os.path.join(folder, name), "w", newline="") as file:
            rows = csv.writer(file, lineterminator="\n" if name == "mon.csv" else "\r\n")
            rows.writerow([f" {c.upper()} " if name == "tue.csv" else c for c in order])
            for i in range(300):
                values = {f: i * 1000 + k for k, f in enumerate(FEATURES)} | {"label": LABELS[i % 6]}
                if i % 50 == 7:
                    values["flow_bytes_per_s"] = ["NaN", "Infinity", ""][i % 3]
                row = [values[c] for c in order]
                rows.writerow(row[:30] if i % 50 == 9 else row)
    return folder


@pytest.mark.parametrize("split_bytes", ["128m", "3000", "700"])
def test_rows_keep_their_places_and_values(spark, export, scratch_dir, split_bytes):
    """However small the splits that tasks read, the same rows come out."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        if split_bytes != "128m":
            assert spark.read.text(export).rdd.getNumPartitions() > 20
        found = {(r["source_file"], r["line_no"]): r for r in ingest_csv_export(spark, export, f"{scratch_dir}/out").collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert set(found) == {(f, i + 2) for f in ("mon.csv", "tue.csv") for i in range(300)}
    for (_, line), row in found.items():
        i = line - 2
        status = "malformed" if i % 50 == 9 else "nonfinite" if i % 50 == 7 else "ok"
        assert row["status"] == status
        if status == "ok":
            assert row["label"] == (LABELS[i % 6].strip() or "nan")
            assert row["features"] == {f: float(i * 1000 + k) for k, f in enumerate(FEATURES)}
        else:
            assert row["label"] is None and row["features"] is None
    quarantined = spark.read.parquet(f"{scratch_dir}/out/quarantine").select("source_file", "line_no").collect()
    assert {tuple(r) for r in quarantined} == {k for k, r in found.items() if r["status"] == "malformed"}
    assert spark.read.parquet(f"{scratch_dir}/out/clean_flows").count() == sum(r["status"] == "ok" for r in found.values())


def test_rows_stay_where_they_are_read(spark, export):
    """Only the small tables of splits and headers move to the rows, never the rows to them."""
    plan = parse_export(spark, export)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_headers_after_blank_lines_and_over_several_lines(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "headers")
    os.makedirs(folder)
    texts = {
        "blank.csv": "\n \n" * 200 + "Label,Flow Duration\nDDoS,7\n\nBot,8\n",
        "broken.csv": '"' + "note\n" * 200 + '",Flow Duration,Label\nx,7,DDoS\n"y\n",8,Bot\n',
        "only.csv": "Flow Duration,Label\n",
    }
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", newline="") as file:
            file.write(text)
    sizes = {"spark.sql.files.maxPartitionBytes": "100", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in sizes}
    for key, value in sizes.items():
        spark.conf.set(key, value)
    try:
        rows = parse_export(spark, folder).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    duration = FEATURES.index("flow_duration")
    found = {(r["source_file"], r["line_no"], r["malformed"], r["values"][duration], r["values"][-1]) for r in rows}
    assert len(rows) == 4 and found == {(f, n, False, *v) for f in ("blank.csv", "broken.csv") for n, v in ((2, ("7", "DDoS")), (3, ("8", "Bot")))}


def test_no_files(spark, scratch_dir):
    with pytest.raises(SourceError):
        export_rows(spark, f"{scratch_dir}/none")
    os.makedirs(f"{scratch_dir}/empty")
    with pytest.raises(SourceError):
        export_rows(spark, f"{scratch_dir}/empty")
