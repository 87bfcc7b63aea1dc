"""Reading corpus tables and keeping intermediate ones in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.session import new_run_dir


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The corpus table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back.

    Later steps then start from stored rows: nothing is computed twice, a lost
    executor costs no recomputation, and Spark knows the real size when it
    decides whether a join side can be broadcast.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def if_small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """A join side of a few narrow columns, marked for broadcast if it has at most ``rows`` rows; else Spark shuffles."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
