"""The request intake job: validate scoring requests and align them to feature rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.schema import FEATURES
from tidewatch.session import new_run_dir
from tidewatch.sources.requests import REQUEST_COLUMNS, first_copy, parse_requests
from tidewatch.sources.tables import read_table


def feature_rows(parsed: DataFrame) -> DataFrame:
    """Valid requests as one column per canonical feature."""
    ok = parsed.filter(F.col("status") == "ok")
    return ok.select(
        "request_id", "received_at", "include_shap", *[F.col("features")[f].alias(f) for f in FEATURES]
    )


def score_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per distinct request (earliest copy) with status, alignment and feature map.

    Valid requests are written as feature rows, invalid ones to a quarantine
    table with the reason; the returned rows are read back from both tables.
    """
    out = out_dir or new_run_dir(spark, "requests")
    parsed = parse_requests(first_copy(read_table(spark, data_dir, "packet_requests")))
    parsed.write.parquet(f"{out}/parsed")
    stored = spark.read.parquet(f"{out}/parsed")
    feature_rows(stored).write.parquet(f"{out}/feature_rows")
    stored.filter(F.col("status") == "invalid").select("request_id", "received_at", "reason").write.parquet(
        f"{out}/quarantine"
    )
    return stored.select(*REQUEST_COLUMNS)
