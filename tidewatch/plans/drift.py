"""The job that tells when live traffic no longer looks like the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import drift, split
from tidewatch.plans import inputs
from tidewatch.schema import FEATURES
from tidewatch.sources.requests import first_copy, parse_requests
from tidewatch.sources.tables import read_table


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of every feature between the train rows and the valid scoring requests, retries counted once."""
    clean = inputs.clean_flows(spark, data_dir).select("record_id", "source_file", "line_no", *FEATURES)
    train = split.carry_split(clean, inputs.boosted_split(spark, data_dir)).where("split = 'train'")
    requests = parse_requests(first_copy(read_table(spark, data_dir, "packet_requests")))
    live = requests.where("status = 'ok'").select(F.explode("features").alias("feature", "value"))
    return drift.feature_drift(drift.count_values(drift.named_values(train)), drift.count_values(live))
