"""Streaming jobs equal their batch counterparts, with files in shuffled order and a restart."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import same_rows
from tests.conftest import data_dir
from tidewatch.plans import inputs
from tidewatch.streaming import requests as sr
from tidewatch.streaming.common import batch_folder_writer, read_batches
from tidewatch.streaming.late import late_detections
from tidewatch.sources.requests import first_copy, parse_requests
from tidewatch.sources.tables import read_table


def _split_table(src_dir: str, dst_dir: str, name: str, parts: int) -> list[str]:
    """Write table ``name`` as a folder of ``parts`` files, rows dealt out in reverse order."""
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    folder = f"{dst_dir}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    size = (n + parts - 1) // parts
    paths = []
    for i in range(parts):
        chunk = table.slice(max(0, n - (i + 1) * size), size if n - (i + 1) * size >= 0 else n - i * size)
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


@pytest.fixture()
def staged(scratch_dir):
    src = data_dir("sf0.001")
    dst = f"{scratch_dir}/data"
    os.makedirs(dst)
    for t in ("detector_settings", "flow_records"):
        shutil.copy(f"{src}/{t}.parquet", f"{dst}/{t}.parquet")
    return src, dst


def test_stream_requests_equal_batch(spark, scratch_dir):
    src = data_dir("sf0.01")
    dst = f"{scratch_dir}/data"
    os.makedirs(dst)
    paths = _split_table(src, f"{scratch_dir}/all", "packet_requests", 3)
    os.makedirs(f"{dst}/packet_requests.parquet")
    for p in paths:
        shutil.copy(p, f"{dst}/packet_requests.parquet")
    streamed = sr.stream_validate_requests(spark, dst, f"{scratch_dir}/req")
    batch = parse_requests(first_copy(read_table(spark, src, "packet_requests"))).select(*streamed.columns)
    ok, why = same_rows(streamed.collect(), batch.collect())
    assert ok, why


def test_late_detections_found_by_arrival_order(spark):
    t0 = dt.datetime(2026, 3, 2, 12, 0)
    rows = [(1, t0), (2, t0 + dt.timedelta(minutes=30)), (3, t0 + dt.timedelta(minutes=5)), (4, t0 + dt.timedelta(minutes=29))]
    log = spark.createDataFrame(rows, "detection_id long, logged_at timestamp")
    late = {r["detection_id"] for r in late_detections(log, 600).collect()}
    assert late == {3}


def test_rows_of_a_failed_attempt_do_not_count(spark, scratch_dir):
    sink = f"{scratch_dir}/sink"
    batch_folder_writer(sink)(spark.range(5), 0)
    failed = f"{sink}/batch_id=0/attempt=failed"
    spark.range(5).write.parquet(failed)
    os.remove(f"{failed}/_SUCCESS")
    assert read_batches(spark, sink).count() == 5


@pytest.mark.parametrize("job, sink", [
    (sr.stream_validate_requests, "requests"),
])
def test_small_files_share_a_micro_batch(spark, staged, scratch_dir, job, sink):
    src, dst = staged
    for table in ("detection_log", "packet_requests"):
        _split_table(src, dst, table, 3)
    job(spark, dst, f"{scratch_dir}/out")
    assert os.listdir(f"{scratch_dir}/out/{sink}") == ["batch_id=0"]
