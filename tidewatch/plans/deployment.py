"""Which detector is deployed, and the job that lets a new one compete for the place.

A store is a folder with one numbered entry for each installation: the detector's
folder and the lines of its settings version, written together.  An entry counts once
its commit marker is there, and the latest one that counts is deployed.  So a switch
happens at once or not at all: an installation that fails leaves the old detector in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.plans import inputs
from tidewatch.plans.training import detector_path, load_detector, score_rows
from tidewatch.schema import BENIGN
from tidewatch.session import new_run_dir, work_root
from tidewatch.sources.settings import settings_lines

ALL_ATTACKS = "__attacks__"
_ENTRY = "detector string, config_version long, written_at timestamp, line_no int, line string"


def _entries(spark: SparkSession, store: str, committed: bool) -> list[int]:
    """Numbers of the entries of a store, ascending."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{store}/entry-*" + ("/_SUCCESS" if committed else ""))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = [st.getPath().getParent() if committed else st.getPath() for st in found]
    return sorted(int(folder.getName().rsplit("-", 1)[1]) for folder in folders)


def install_detector(spark: SparkSession, store: str, path: str, config_version: int) -> int:
    """Deploy the saved detector in the folder ``path`` with a new settings version; returns the entry's number.

    The detector is read once before, so a folder that holds none is never deployed.
    """
    det = load_detector(spark, path)
    number = max(_entries(spark, store, committed=False), default=0) + 1
    lines = settings_lines(config_version, None, det.percentile, det.threshold, det.benign_index)
    entry = spark.createDataFrame([(path, *line) for line in lines], _ENTRY).withColumn("written_at", F.current_timestamp())
    # Writing fails if someone else has taken the number meanwhile.
    entry.coalesce(1).write.mode("errorifexists").parquet(f"{store}/entry-{number}")
    return number


def installed_entry(spark: SparkSession, store: str) -> DataFrame | None:
    """Detector folder and settings lines of the deployed entry, if there is one."""
    numbers = _entries(spark, store, committed=True)
    return spark.read.schema(_ENTRY).parquet(f"{store}/entry-{numbers[-1]}") if numbers else None


def installed_detector(spark: SparkSession, store: str) -> str | None:
    """The folder of the deployed detector, as scoring jobs take it; none before the first installation."""
    entry = installed_entry(spark, store)
    return None if entry is None else entry.first()["detector"]


def compare_catches(logged: DataFrame, scored: DataFrame) -> DataFrame:
    """How many flows of each true class two detectors catch, and whether the new one deserves the place.

    ``logged`` (record_id, true_class, caught) is what the deployed detector made of the flows,
    ``scored`` (record_id, caught) the new one.  Only flows that both judged count.  The new
    detector is promoted if it catches no fewer attacks and raises no more false alarms.
    """
    both = logged.join(scored.withColumnRenamed("caught", "newly"), "record_id")
    figures = [
        F.count(F.lit(1)).alias("detections"), F.count_if("caught").alias("deployed_caught"), F.count_if("newly").alias("new_caught"),
    ]
    classes = both.groupBy("true_class").agg(*figures)
    attack = F.col("true_class") != BENIGN

    def total(column: str, of: Column) -> Column:
        return F.coalesce(F.sum(F.when(of, F.col(column))), F.lit(0))

    sums = classes.agg(
        *[total(c, attack).alias(c) for c in ("detections", "deployed_caught", "new_caught")],
        ((total("new_caught", attack) >= total("deployed_caught", attack))
         & (total("new_caught", ~attack) <= total("deployed_caught", ~attack))).alias("promote"),
    )
    together = sums.select(F.lit(ALL_ATTACKS).alias("true_class"), "detections", "deployed_caught", "new_caught")
    return classes.unionByName(together).crossJoin(F.broadcast(sums.select("promote")))  # one row


def challenge_detector(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Train a detector anew and install it if it does no worse than the deployed one on the same held-out flows.

    One row per true class, and one for all attacks together: flows that both judged, and how
    many each caught.  The deployed side is what the detection log says.  The new detector and its
    settings version go into ``store`` (by default one under the working folder) only if ``promote`` is true.
    """
    det = load_detector(spark, detector_path(spark, data_dir))
    test = spark.read.parquet(f"{det.path}/split").filter("split = 'test'")
    new = score_rows(spark, test, det.scaler, det.classes, det.classifier, det.forest, det.threshold)
    caught = (F.coalesce(F.col("predicted_class") != BENIGN, F.lit(True)) | F.col("anomalous")).alias("caught")
    report = new_run_dir(spark, "challenge")
    compare_catches(
        inputs.outcomes(spark, data_dir).select("record_id", "true_class", caught), new.select("record_id", caught)
    ).coalesce(1).write.parquet(report)
    result = spark.read.parquet(report)
    if result.first()["promote"]:
        latest = inputs.config(spark, data_dir).agg(F.max("config_version")).first()[0] or 0
        store = store or f"{work_root(spark)}/deployed"
        entry = installed_entry(spark, store)
        own = 0 if entry is None else entry.first()["config_version"]
        install_detector(spark, store, det.path, max(latest, own) + 1)
    return result
