"""Reading the detector's tables with their declared schemas.

A data folder holds one Parquet dataset per table (``<dir>/<name>.parquet``).
Schemas are always declared, never inferred, so a malformed export fails here
instead of silently changing column types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewatch.schema import TABLE_SCHEMAS
from tidewatch.session import compile_wide_rows


class SourceError(RuntimeError):
    """Raised when an input table is missing or holds no data file."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever storage Spark reads it from."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Whether a data folder has the table ``name``; other storage errors are raised."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    compile_wide_rows(spark)
    schema = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def check_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and fail fast when its path is missing or lists no data file."""
    path = table_path(data_dir, name)
    try:
        df = read_table(spark, data_dir, name)
        files = df.inputFiles()
    except Exception as exc:  # Spark raises an AnalysisException for a missing path.
        raise SourceError(f"input table {name!r} not found at {path}") from exc
    if not files:
        raise SourceError(f"input table {name!r} at {path} holds no data file")
    return df
