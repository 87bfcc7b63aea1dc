"""Jobs over the raw flow export: validation, ingestion, cleaning, splitting, replay.

Every job takes a session and the folder holding the tables and returns a
DataFrame; jobs that must persist a table write it under the run's working
folder (see :mod:`tidewatch.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.expressions import (
    any_nonfinite,
    clean_label,
    count_bad_values,
    feature_map,
)
from tidewatch.operators import ranking, split
from tidewatch.plans import inputs
from tidewatch.schema import BENIGN, DEFAULT_SAMPLE_SIZE, DEFAULT_SEED, FEATURES
from tidewatch.session import new_run_dir
from tidewatch.sources.flows import parse_export, typed_columns
from tidewatch.sources.tables import SourceError, check_source, read_table

SLICE_START = 15_000
SLICE_ROWS = 5_000
REPLAY_ATTACK_QUOTA = 70
REPLAY_BENIGN_QUOTA = 30


def check_flow_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture file: rows, non-finite rows, unlabeled and padded labels, time range,
    out-of-order (late) rows and rows repeating a flow of an earlier row of the file.

    A flow repeats when host, features and trimmed label do; its key and time may differ.

    Fails fast when the table is missing, lists no file or holds no rows.
    """
    raw = check_source(spark, data_dir, "flow_records")
    if raw.isEmpty():
        raise SourceError("flow_records holds no rows")
    label = F.col("label")
    trimmed = F.regexp_replace(label, r"^\s+|\s+$", "")
    base = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(any_nonfinite(FEATURES)).alias("nonfinite_rows"),
        F.count_if(label.isNull() | (trimmed == "")).alias("null_labels"),
        F.count_if(label.isNotNull() & (trimmed != label)).alias("padded_labels"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )
    prior = ranking.max_before(
        raw.select("source_file", "line_no", "record_id", "ts"), ["source_file"], ["line_no", "record_id"], "ts", "_prior_max"
    )
    late = prior.groupBy("source_file").agg(F.count_if(F.col("ts") < F.col("_prior_max")).alias("late_rows"))
    # Rows are compared through two independent content hashes (96 bits), so
    # only (file, hashes) is shuffled instead of whole rows; a false match needs
    # a collision in both.
    content = [F.col("host_id"), trimmed, *[F.col(f) for f in FEATURES]]
    repeated = (
        raw.select("source_file", F.xxhash64(*content).alias("_h1"), F.hash(*content, *[F.isnull(c) for c in content]).alias("_h2"))
        .groupBy("source_file", "_h1", "_h2")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy("source_file")
        .agg(F.sum(F.col("_copies") - 1).alias("repeated_rows"))
    )
    return (
        base.join(late, "source_file", "left")
        .join(repeated, "source_file", "left")
        .select(
            "source_file", "rows", "nonfinite_rows", "null_labels", "padded_labels", "min_ts", "max_ts",
            F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
            F.coalesce("repeated_rows", F.lit(0)).cast("long").alias("repeated_rows"),
        )
    )


def ingest_flow_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the raw export with its declared schema, keep finite rows with cleaned labels,
    write the clean flow table (input columns and types) and return it with a feature map.

    The numbers of read and dropped rows are counted in the same pass as the
    write (a Spark observation) and written next to the table.
    """
    from pyspark.sql import Observation

    raw = check_source(spark, data_dir, "flow_records")
    out = out_dir or new_run_dir(spark, "ingest")
    seen = Observation("ingest")
    observed = raw.observe(
        seen,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(any_nonfinite(FEATURES)).alias("rows_dropped_nonfinite"),
    )
    clean = split.clean_flows(observed)
    clean.write.parquet(f"{out}/clean_flows")
    metrics = seen.get
    spark.createDataFrame(
        [(int(metrics["rows_read"]), int(metrics["rows_dropped_nonfinite"]))],
        "rows_read long, rows_dropped_nonfinite long",
    ).write.parquet(f"{out}/ingest_counts")
    written = spark.read.parquet(f"{out}/clean_flows")
    return written.select(
        "record_id", "source_file", "line_no", "host_id", "ts", "label", feature_map(FEATURES).alias("features")
    )


def ingest_csv_export(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Read the flow meter's CSV files under ``path``, write the clean flow table and quarantine malformed rows.

    One row per data row of all files: source_file, line_no, status, label and features.  status is
    'malformed' (fields are missing or too many), 'nonfinite' (a feature is missing, NaN or infinite) or
    'ok'; only ok rows have a label and features.  Under ``out_dir``, clean_flows holds the ok rows in
    flow_records layout, quarantine the malformed ones with their text, and counts the rows per file and status.
    """
    out = out_dir or new_run_dir(spark, "csv_ingest")
    rows = parse_export(spark, path).select("source_file", "line_no", "record", "malformed", *typed_columns())
    status = F.when(F.col("malformed"), "malformed").when(any_nonfinite(FEATURES), "nonfinite").otherwise("ok")
    ok = F.col("status") == "ok"
    rows = rows.withColumn("status", status)
    rows.select(
        "source_file", "line_no", "status", F.when(F.col("malformed"), F.col("record")).alias("record"),
        *[F.when(ok, F.col(f)).alias(f) for f in FEATURES], F.when(ok, clean_label("label")).alias("label"),
    ).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    clean = rows.where(ok).select(F.xxhash64("source_file", "line_no").alias("record_id"), "source_file", "line_no", *FEATURES, "label")
    clean.write.parquet(f"{out}/clean_flows")
    rows.where("status = 'malformed'").select("source_file", "line_no", "record").write.parquet(f"{out}/quarantine")
    rows.groupBy("source_file", "status").agg(F.count(F.lit(1)).alias("rows")).write.parquet(f"{out}/counts")
    return rows.select("source_file", "line_no", "status", "label", F.when(ok, feature_map(FEATURES)).alias("features"))


def drop_nonfinite_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow rows whose 78 features are all present and finite, label untouched."""
    raw = inputs.flow_records(spark, data_dir)
    return raw.filter(~any_nonfinite(FEATURES)).select(
        "record_id", "source_file", "line_no", "flow_key", "host_id", "ts", "label",
        feature_map(FEATURES).alias("features"),
    )


def impute_nonfinite_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flow row with null/NaN/infinite features set to 0.0 and the number replaced."""
    raw = inputs.flow_records(spark, data_dir)
    return raw.select(
        "record_id", "source_file", "line_no", "host_id", "ts", "label",
        count_bad_values(FEATURES).cast("int").alias("n_imputed"),
        feature_map(FEATURES, impute=True).alias("features"),
    )


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flow row's label trimmed, a missing label as 'nan'."""
    return inputs.flow_records(spark, data_dir).select("record_id", clean_label("label").alias("label"))


def flow_to_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring-request payload per flow: canonical feature map (bad values 0.0), no explanation."""
    return inputs.flow_records(spark, data_dir).select(
        "record_id", feature_map(FEATURES, impute=True).alias("features"), F.lit(False).alias("include_shap")
    )


def source_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each clean row in its capture file and the file's clean row count."""
    clean = inputs.clean_flows(spark, data_dir).select("record_id", "source_file", "line_no")
    return split.source_rank(clean).select("record_id", "source_file", "line_no", "rank", "n")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows labelled 'train' (first 80 % of each file) or 'test'."""
    return inputs.split_rows(spark, data_dir).select("record_id", "source_file", "line_no", "label", "split")


def rare_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test counts per class and whether the class is protected."""
    return split.rare_classes(inputs.split_rows(spark, data_dir))


def test_only_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes that occur only in the test split."""
    return split.test_only_classes(inputs.split_rows(spark, data_dir))


def diagnose_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class comparison of the unboosted split."""
    return split.diagnose_split(inputs.split_rows(spark, data_dir))


def boost_rare_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final split after moving the earliest test rows of rare classes into train."""
    return inputs.boosted_split(spark, data_dir).select("record_id", "label", "split", "moved")


def protected_sample(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Boosted train rows down-sampled to n, every rare-class row kept."""
    rows = inputs.split_rows(spark, data_dir)
    rare = split.rare_classes(rows)
    boosted = split.boost_rare_classes(rows, rare)
    train = boosted.filter(F.col("split") == "train")
    return split.protected_sample(train, rare, n, seed).select("record_id", "label", "is_rare")


def sample_test_exact(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Held-out sample: exactly floor(0.25·n) boosted test rows (all if fewer)."""
    test = inputs.boosted_split(spark, data_dir).filter(F.col("split") == "test")
    return split.sample_test_exact(test, n, seed).select("record_id", "label")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per class, largest first."""
    return split.class_distribution(inputs.clean_flows(spark, data_dir).select("label"))


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alphabetical dense class index over all clean rows."""
    return split.label_index(inputs.clean_flows(spark, data_dir).select("label"))


def class_weights(spark: SparkSession, data_dir: str, cap: float = 20.0) -> DataFrame:
    """Capped inverse-frequency weights of the boosted train classes."""
    train = inputs.boosted_split(spark, data_dir).filter(F.col("split") == "train")
    return split.class_weights(train, cap)


def _file_positions(spark: SparkSession, data_dir: str, start: int, n: int) -> DataFrame:
    """record_id, source_file, line_no and position ``r`` of the rows at [start, start + n) of every capture file."""
    places = inputs.flow_records(spark, data_dir).select("record_id", "source_file", "line_no")
    ranked = ranking.rank_within(places, ["source_file"], ["line_no", "record_id"], "r")
    inside = (F.col("r") >= F.lit(start)) & (F.col("r") < F.lit(start + n))
    return ranked.filter(inside)


def replay_slice(spark: SparkSession, data_dir: str, start: int = SLICE_START, n: int = SLICE_ROWS) -> DataFrame:
    """Rows at data-row positions [start, start + n) of every capture file."""
    return _file_positions(spark, data_dir, start, n).select("record_id", "source_file", "r")


def replay_feed(
    spark: SparkSession,
    data_dir: str,
    start: int = SLICE_START,
    n: int = SLICE_ROWS,
    attack_quota: int = REPLAY_ATTACK_QUOTA,
    benign_quota: int = REPLAY_BENIGN_QUOTA,
) -> DataFrame:
    """The console's replay sample: per file, the first attack and BENIGN rows of the slice in
    fixed quotas (labels compared untrimmed), bad values set to 0.0."""
    place = F.struct("line_no", "record_id")
    ends = (
        _file_positions(spark, data_dir, start, n).groupBy(F.col("source_file").alias("_file"))
        .agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
    )
    # One row per capture file, so that the features of all other rows are never moved.
    sliced = inputs.flow_records(spark, data_dir).join(
        F.broadcast(ends), F.col("source_file").eqNullSafe(F.col("_file")) & place.between(F.col("_first"), F.col("_last"))
    )
    is_attack = ~F.coalesce(F.col("label") == F.lit(BENIGN), F.lit(False))
    tagged = sliced.withColumn("is_attack", is_attack)
    pos = F.row_number().over(Window.partitionBy("source_file", "is_attack").orderBy("line_no", "record_id"))
    quota = F.when(F.col("is_attack"), F.lit(attack_quota)).otherwise(F.lit(benign_quota))
    kept = tagged.withColumn("_q", pos).filter(F.col("_q") <= F.lit(max(attack_quota, benign_quota)))
    kept = kept.filter(F.col("_q") <= quota)
    return kept.select(
        "record_id", "source_file", "line_no", "is_attack", feature_map(FEATURES, impute=True).alias("features")
    )


def unscored_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows no detection refers to (coverage check of the scorer)."""
    flows = inputs.flow_records(spark, data_dir)
    scored = read_table(spark, data_dir, "detection_log").select("record_id").filter(F.col("record_id").isNotNull())
    return flows.join(scored, "record_id", "left_anti").select(
        "record_id", "source_file", "line_no", "ts", clean_label("label").alias("label")
    )
