"""Session settings and the shared working folder of a run.

Jobs that write tables (models, reports, stream sinks) or cut lineage put their
files under one working folder.  On a cluster that folder is the shared
checkpoint folder the cluster names in ``spark.checkpoint.dir``; only when the
session has none does the library fall back to a folder under the session's
warehouse location and register it as the checkpoint folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

_WORK_SUBDIR = "tidewatch-work"
# Longer methods are never compiled by HotSpot.
JIT_METHOD_BYTES = 8000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings the library is tuned for.

    AQE on (runtime coalescing and skew-join splitting), UTC session time zone
    (alert texts are UTC), Arrow for the pandas-backed operators, RocksDB state
    for the streaming jobs and no web UI.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName("tidewatch")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def compile_wide_rows(spark: SparkSession) -> None:
    """Have Spark split the code that it generates for rows of many columns.

    The JVM only interprets methods of more than 8000 bytes, and a flow's 78 features make
    longer ones.  A limit that the session sets itself stays; results never depend on it.
    """
    key, default = "spark.sql.codegen.hugeMethodLimit", "65535"
    if spark.conf.get(key, default) == default:
        spark.conf.set(key, str(JIT_METHOD_BYTES))


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def work_root(spark: SparkSession) -> str:
    """The shared folder under which this library writes its tables.

    ``spark.checkpoint.dir`` when the session names one (or the context has a
    checkpoint folder), else ``<warehouse>/tidewatch-work``, which is then also
    registered as the checkpoint folder so ``DataFrame.checkpoint`` works.
    """
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured is None:
        configured = spark.sparkContext.getCheckpointDir()
        if configured:
            # The context adds a random subfolder; the parent is the shared root.
            configured = configured.rstrip("/").rsplit("/", 1)[0]
    if configured:
        return configured.rstrip("/")
    warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    root = warehouse.rstrip("/") + "/" + _WORK_SUBDIR
    if "://" not in root:
        root = os.path.abspath(root.replace("file:", ""))
    spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    if spark.sparkContext.getCheckpointDir():
        return
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
    else:
        work_root(spark)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the working root."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows (row positions that
    depend on partition layout); a reliable checkpoint survives executor loss.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
