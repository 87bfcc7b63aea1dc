"""The training job and the jobs that use its artifacts.

``train_detector`` runs the whole training job: clean, split chronologically,
boost rare classes, down-sample, fit the scaler, the classifier and the
isolation forest, sweep the anomaly threshold and write a new settings
version.  All artifacts go to one folder (scaler and label tables, the Spark
ML model, the forest node table, the sweep table and the settings lines); the
scoring jobs always read them back from storage.

Artifacts are keyed by the input files and the training parameters, so jobs
that only need a trained detector reuse the one already written for the same
input instead of training again.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.expressions import alert_level, best_action, feature_array
from tidewatch.operators import classifier as clf
from tidewatch.operators import explain as explain_ops
from tidewatch.operators import iforest, scaler, split, thresholds
from tidewatch.plans import inputs
from tidewatch.schema import (
    ANOMALY_FEATURES,
    BENIGN,
    DEFAULT_SAMPLE_SIZE,
    DEFAULT_SEED,
    FEATURES,
    SWEEP_PERCENTILES,
)
from tidewatch.session import work_root
from tidewatch.sources.settings import settings_lines
from tidewatch.sources.tables import table_exists


@dataclass
class Detector:
    """A trained detector as read back from its artifact folder."""

    path: str
    scaler: dict[str, tuple[float, float]]
    classes: list[str]
    classifier: RandomForestClassificationModel
    forest: iforest.IsolationForestModel
    percentile: int
    threshold: float
    benign_index: int


def _input_key(spark: SparkSession, data_dir: str, params: tuple) -> str:
    """Fingerprint of the flow files (path, size, modification time) and the parameters."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [repr(params)]
    for f in sorted(inputs.flow_records(spark, data_dir).inputFiles()):
        p = jvm.org.apache.hadoop.fs.Path(f)
        st = p.getFileSystem(conf).getFileStatus(p)
        parts.append(f"{f}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]


def _boosted_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with all features, the boosted split and the moved flag; only their places are ever shuffled."""
    clean = inputs.clean_flows(spark, data_dir).select("record_id", "source_file", "line_no", "label", *FEATURES)
    return split.carry_split(clean, inputs.boosted_split(spark, data_dir))


def train_detector_artifacts(
    spark: SparkSession,
    data_dir: str,
    out: str,
    sample_size: int = DEFAULT_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> str:
    """Run the training job and write every artifact under ``out``; returns ``out``."""
    # 1. Split once and write it: every later step reads the written table.
    _boosted_wide(spark, data_dir).write.parquet(f"{out}/split")
    boosted = spark.read.parquet(f"{out}/split")
    train = boosted.filter(F.col("split") == "train")
    test = boosted.filter(F.col("split") == "test")
    rare = split.rare_classes(boosted.select("label", "split"))

    # 2. Shared scaler on all train rows; label index over all clean rows.
    fitted = scaler.fit_scaler(train, FEATURES)
    scaler.save_scaler(fitted, f"{out}/scaler")
    params = scaler.scaler_params(spark.read.parquet(f"{out}/scaler"))
    scaler.assert_real_scaler(spark.read.parquet(f"{out}/scaler"))
    split.label_index(boosted.select("label")).coalesce(1).write.parquet(f"{out}/labels")
    labels = spark.read.parquet(f"{out}/labels")

    # 3. Tier 1 on the protected sample.
    sample = split.protected_sample(train, rare, sample_size, seed)
    frame = clf.training_frame(scaler.apply_scaler(sample, params), labels)
    model = clf.fit_classifier(frame, seed=seed)
    model.write().save(f"{out}/classifier")

    # 4. Tier 2 on scaled BENIGN train rows, anomaly features only.
    # The candidate thresholds are percentiles of the same training scores as the
    # forest's offset, so they come out of the same exact-quantile pass.
    benign = scaler.apply_scaler(train.filter(F.col("label") == F.lit(BENIGN)), params, ANOMALY_FEATURES, "x")
    probs = [p / 100.0 for p in SWEEP_PERCENTILES]
    forest = iforest.fit_isolation_forest(benign, "x", "record_id", seed=seed, feature_names=ANOMALY_FEATURES,
                                          path=f"{out}/forest", extra_quantiles=probs)

    # 5. Threshold sweep: candidates from BENIGN train scores, calibration on test rows.
    candidates = [(p, forest.score_quantiles.get(q)) for p, q in zip(SWEEP_PERCENTILES, probs)]
    classes = [r["label"] for r in labels.orderBy("idx").collect()]
    calib = score_rows(spark, test, params, classes, model, forest, threshold=None)
    table = thresholds.sweep(spark, candidates, calib.withColumn("true_class", F.col("label"))
                             .withColumn("is_attack", F.col("label") != F.lit(BENIGN)))
    table.coalesce(1).write.parquet(f"{out}/sweep")
    chosen = spark.read.parquet(f"{out}/sweep").filter("chosen").first()
    benign_index = classes.index(BENIGN) if BENIGN in classes else -1
    lines = settings_lines(1, None, int(chosen["percentile"]), float(chosen["threshold_6dp"]), benign_index)
    spark.createDataFrame(lines, "config_version long, written_at timestamp, line_no int, line string") \
        .withColumn("written_at", F.current_timestamp()).coalesce(1).write.parquet(f"{out}/settings")
    spark.createDataFrame(
        [(int(chosen["percentile"]), float(chosen["threshold_6dp"]), benign_index, len(classes))],
        "percentile int, threshold double, benign_index int, classes int",
    ).coalesce(1).write.parquet(f"{out}/manifest")
    return out


def _committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first attempt folder under ``folder`` whose manifest was committed, if any."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/*/manifest/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern)
    if not found:
        return None
    paths = sorted(str(st.getPath().getParent().getParent().toString()) for st in found)
    return paths[0]


def detector_path(spark: SparkSession, data_dir: str, sample_size: int = DEFAULT_SAMPLE_SIZE,
                  seed: int = DEFAULT_SEED) -> str:
    """Artifact folder of a detector trained on ``data_dir`` (trained now if not there yet).

    Every training run writes a fresh attempt folder; the manifest is written
    last, so an attempt counts only once it is complete and nothing is ever
    overwritten.
    """
    key = _input_key(spark, data_dir, (sample_size, seed, "rf", clf.DEFAULT_TREES, clf.DEFAULT_DEPTH,
                                       iforest.DEFAULT_TREES))
    folder = f"{work_root(spark)}/detectors/{key}"
    done = _committed_attempt(spark, folder)
    if done is not None:
        return done
    return train_detector_artifacts(spark, data_dir, f"{folder}/{uuid.uuid4().hex}", sample_size, seed)


_LOADED: dict[tuple[str, str], Detector] = {}


def load_detector(spark: SparkSession, path: str) -> Detector:
    """Read every artifact of a trained detector back from storage.

    A committed artifact folder never changes, so a detector read once is kept
    for the rest of the application.
    """
    key = (spark.sparkContext.applicationId, path)
    if key not in _LOADED:
        _LOADED[key] = _read_detector(spark, path)
    return _LOADED[key]


def _read_detector(spark: SparkSession, path: str) -> Detector:
    manifest = spark.read.parquet(f"{path}/manifest").first()
    labels = spark.read.parquet(f"{path}/labels")
    return Detector(
        path=path,
        scaler=scaler.scaler_params(spark.read.parquet(f"{path}/scaler")),
        classes=[r["label"] for r in labels.orderBy("idx").collect()],
        classifier=RandomForestClassificationModel.load(f"{path}/classifier"),
        forest=iforest.load_forest(spark, f"{path}/forest"),
        percentile=int(manifest["percentile"]),
        threshold=float(manifest["threshold"]),
        benign_index=int(manifest["benign_index"]),
    )


def score_rows(
    spark: SparkSession,
    rows: DataFrame,
    params: dict[str, tuple[float, float]],
    classes: list[str],
    model: RandomForestClassificationModel,
    forest: iforest.IsolationForestModel,
    threshold: float | None,
) -> DataFrame:
    """Tier 1 and tier 2 on raw flow rows: probs, predicted_class, confidence, anomaly_score[, anomalous].

    Input columns are kept.  The classifier runs on the 78 scaled features and
    the forest on the 20 scaled anomaly features of the same rows, appended in
    one Arrow pass: no join, no shuffle.
    """
    scaled = scaler.apply_scaler(rows, params, FEATURES, "scaled")
    scaled = scaler.apply_scaler(scaled, params, ANOMALY_FEATURES, "_x")
    tier1 = clf.score_classifier(model, scaled, classes).drop("scaled")
    out = iforest.with_anomaly_score(spark, forest, tier1, "_x")
    if threshold is not None:
        out = out.withColumn("anomalous", F.coalesce(F.col("anomaly_score") < F.lit(threshold), F.lit(False)))
    return out


def chosen_detector(spark: SparkSession, data_dir: str, detector: str | None) -> Detector:
    """The saved detector in the folder ``detector``; without one, that trained on ``data_dir``."""
    return load_detector(spark, detector or detector_path(spark, data_dir))


def deployed_threshold(spark: SparkSession, data_dir: str, det: Detector) -> float:
    """The anomaly threshold of the latest settings version of a data folder; the detector's own if there is none."""
    if not table_exists(spark, data_dir, "detector_settings"):
        return det.threshold
    latest = inputs.config(spark, data_dir).filter("threshold IS NOT NULL").orderBy(F.desc("written_at"), F.desc("config_version"))
    row = latest.select("threshold").first()
    return det.threshold if row is None else float(row[0])


def with_response(scored: DataFrame, classes: list[str]) -> DataFrame:
    """Add the action with the best expected reward and the alert level to rows scored by both tiers."""
    benign_pos = classes.index(BENIGN) + 1 if BENIGN in classes else None
    p_benign = F.try_element_at(F.col("probs"), F.lit(benign_pos)) if benign_pos else F.lit(0.0)
    action, _value = best_action(F.lit(1.0) - p_benign)
    return scored.withColumn("action", action).withColumn("alert_level", alert_level("predicted_class", "anomalous", "action"))


def with_explanations(spark: SparkSession, scored: DataFrame, det: Detector, wanted: Column | None = None) -> DataFrame:
    """Add ``top_features`` and ``verdict`` to the flagged rows of scored flows (all features present); null in others.

    Flagged are rows with an attack class or an anomaly; ``wanted`` restricts them further.
    """
    flag = F.coalesce((F.col("predicted_class") != F.lit(BENIGN)) | F.col("anomalous"), F.lit(True))
    flag = flag if wanted is None else flag & wanted
    rows = scaler.apply_scaler(scored.withColumn("_flag", flag), det.scaler, FEATURES, "_scaled")
    features = F.when(F.col("_flag"), F.col("_scaled"))
    rows = rows.withColumn(
        "_parts", explain_ops.contribution_column(spark, f"{det.path}/classifier", det.classes, features, "predicted_class")
    )
    top = explain_ops.top_contributions(feature_array(FEATURES), F.col("_parts"))
    told = explain_ops.verdicts(rows.withColumn("top_features", F.when(F.col("_flag"), top)))
    return told.withColumn("verdict", F.when(F.col("_flag"), F.col("verdict"))).drop("_flag", "_scaled", "_parts")


def score_flows(spark: SparkSession, data_dir: str, explain: bool = False, detector: str | None = None) -> DataFrame:
    """Batch scoring of every clean flow with a trained detector and the deployed settings.

    Scale → class probabilities → anomaly score → action with the best expected
    reward → alert level; with ``explain`` the flagged rows also get their top
    feature contributions.  ``detector`` is the folder of a saved detector; without
    it, the one trained on the same data is used.
    """
    det = chosen_detector(spark, data_dir, detector)
    clean = inputs.clean_flows(spark, data_dir)
    threshold = deployed_threshold(spark, data_dir, det)
    scored = with_response(score_rows(spark, clean, det.scaler, det.classes, det.classifier, det.forest, threshold), det.classes)
    names = F.array(*[F.lit(c) for c in det.classes])
    class_probs = F.map_from_arrays(names, F.transform("probs", lambda p: F.bround(p, 4)))
    scored = scored.withColumn("class_probs", class_probs)
    out = [
        "record_id", "source_file", "line_no", "host_id", "ts", "probs", "class_probs",
        "predicted_class", "confidence", "anomaly_score", "anomalous", "action", "alert_level",
    ]
    if explain:
        return with_explanations(spark, scored, det).select(*out, "top_features", "verdict")
    return scored.select(*out)


def train_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run (or reuse) the training job and return its sweep table with the chosen threshold."""
    path = detector_path(spark, data_dir)
    return spark.read.parquet(f"{path}/sweep")


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared scaler fitted on the boosted train rows (one row per feature)."""
    train = _boosted_wide(spark, data_dir).filter(F.col("split") == "train")
    return scaler.fit_scaler(train, FEATURES).select(*scaler.SCALER_COLUMNS)


def apply_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean flow standardised by the fitted train scaler (78 values in canonical order)."""
    params = scaler.scaler_params(fit_scaler(spark, data_dir))
    clean = inputs.clean_flows(spark, data_dir)
    return scaler.apply_scaler(clean, params, FEATURES, "scaled").select("record_id", "scaled")


def assert_real_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity check of the fitted scaler; raises when it is an identity."""
    return scaler.assert_real_scaler(fit_scaler(spark, data_dir))


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (or reuse) the tier-1 model and return its probabilities on every boosted test row."""
    det = load_detector(spark, detector_path(spark, data_dir))
    test = spark.read.parquet(f"{det.path}/split").filter(F.col("split") == "test")
    scaled = scaler.apply_scaler(test, det.scaler, FEATURES, "scaled")
    return clf.score_classifier(det.classifier, scaled, det.classes).select(
        "record_id", "probs", "predicted_class", "confidence"
    )


def score_classifier(spark: SparkSession, data_dir: str, detector: str | None = None) -> DataFrame:
    """The saved tier-1 model applied to every clean flow."""
    det = chosen_detector(spark, data_dir, detector)
    clean = inputs.clean_flows(spark, data_dir)
    scaled = scaler.apply_scaler(clean, det.scaler, FEATURES, "scaled")
    return clf.score_classifier(det.classifier, scaled, det.classes).select(
        "record_id", "probs", "predicted_class", "confidence"
    )


def fit_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (or reuse) the forest and return the anomaly score of every training row."""
    det = load_detector(spark, detector_path(spark, data_dir))
    train = spark.read.parquet(f"{det.path}/split").filter(
        (F.col("split") == "train") & (F.col("label") == F.lit(BENIGN))
    )
    x = scaler.apply_scaler(train, det.scaler, ANOMALY_FEATURES, "x")
    return iforest.score_isolation_forest(spark, det.forest, x, "record_id", "x")


def score_isolation_forest(spark: SparkSession, data_dir: str, detector: str | None = None) -> DataFrame:
    """The saved forest applied to every clean flow."""
    det = chosen_detector(spark, data_dir, detector)
    clean = inputs.clean_flows(spark, data_dir)
    x = scaler.apply_scaler(clean.select("record_id", *ANOMALY_FEATURES), det.scaler, ANOMALY_FEATURES, "x")
    return iforest.score_isolation_forest(spark, det.forest, x, "record_id", "x")


def save_load_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every artifact, load it back and score the boosted test rows with the loaded detector."""
    det = load_detector(spark, detector_path(spark, data_dir))
    test = spark.read.parquet(f"{det.path}/split").filter(F.col("split") == "test")
    scored = score_rows(spark, test, det.scaler, det.classes, det.classifier, det.forest, deployed_threshold(spark, data_dir, det))
    return scored.select("record_id", "label", "predicted_class", "confidence", "anomaly_score", "anomalous")


def check_detector(spark: SparkSession, data_dir: str, first_rows: int = 10) -> DataFrame:
    """Score the first real attack test rows raw-to-prediction from stored artifacts and report.

    rows_checked, matches and a warning when none match; accuracy and exact
    attack recall over all test rows with a warning below 10 %.
    """
    det = load_detector(spark, detector_path(spark, data_dir))
    test = spark.read.parquet(f"{det.path}/split").filter(F.col("split") == "test")
    scaled = scaler.apply_scaler(test, det.scaler, FEATURES, "scaled")
    scored = clf.score_classifier(det.classifier, scaled, det.classes)
    first = (
        scored.filter(F.col("label") != F.lit(BENIGN))
        .orderBy("source_file", "line_no", "record_id")
        .limit(first_rows)
        .agg(F.count(F.lit(1)).alias("rows_checked"),
             F.count_if(F.col("predicted_class") == F.col("label")).alias("matches"))
    )
    overall = scored.agg(
        F.avg((F.col("predicted_class") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(F.when(F.col("label") != F.lit(BENIGN), (F.col("predicted_class") == F.col("label")).cast("double")))
        .alias("attack_recall"),
    )
    a = first.first()
    b = overall.first()
    accuracy = float(b["accuracy"] or 0.0)
    recall = float(b["attack_recall"] or 0.0)
    row = (int(a["rows_checked"]), int(a["matches"]), int(a["matches"]) == 0, accuracy, recall, recall < 0.10)
    return spark.createDataFrame(
        [row], "rows_checked int, matches int, warn boolean, accuracy double, attack_recall double, warn_recall boolean"
    )
