"""Jobs that tune the detector from its own logged detections: anomaly-threshold
candidates and sweep, and the learned response table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.expressions import best_action, reward
from tidewatch.operators import thresholds, windows
from tidewatch.plans import inputs
from tidewatch.schema import BENIGN
from tidewatch.session import new_run_dir
from tidewatch.sources.settings import settings_lines


def _outcomes_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged outcomes (with scores) of flows in the boosted split, with their ``split``.

    Both sides are keyed by the unique record_id; only (record_id, split) of
    the split is joined.
    """
    split = inputs.boosted_split(spark, data_dir).select("record_id", "split")
    return inputs.outcomes(spark, data_dir).join(split, "record_id")


def _train_benign_scores(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(
        (F.col("split") == "train") & (F.col("true_class") == F.lit(BENIGN)) & F.col("anomaly_score").isNotNull()
    )


def candidate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 5th…15th percentiles of the logged BENIGN training anomaly scores."""
    scores = _train_benign_scores(_outcomes_with_split(spark, data_dir))
    pairs = thresholds.candidate_thresholds(spark, scores, "anomaly_score")
    return spark.createDataFrame(pairs, thresholds.CANDIDATE_SCHEMA)


def approx_candidate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same candidates from one bounded-memory sketch pass (rank error ≤ 0.01 %)."""
    scores = _train_benign_scores(_outcomes_with_split(spark, data_dir))
    return thresholds.approx_candidate_thresholds(scores, "anomaly_score")


def sweep_threshold(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Choose the threshold on test-flow calibration rows and write it as a new settings version."""
    outcomes = _outcomes_with_split(spark, data_dir)
    candidates = thresholds.candidate_thresholds(spark, _train_benign_scores(outcomes), "anomaly_score")
    calibration = outcomes.filter(F.col("split") == "test")
    table = thresholds.sweep(spark, candidates, calibration)
    out = out_dir or new_run_dir(spark, "sweep")
    table.write.parquet(f"{out}/sweep")
    table = spark.read.parquet(f"{out}/sweep")
    chosen = table.filter("chosen").first()
    config = inputs.config(spark, data_dir)
    latest = config.agg(F.max("config_version").alias("v"), F.max_by("benign_index", "config_version").alias("b")).first()
    version = int(latest["v"] or 0) + 1
    if chosen is not None:
        lines = settings_lines(version, None, int(chosen["percentile"]), float(chosen["threshold_6dp"]),
                               int(latest["b"] if latest["b"] is not None else 0))
        spark.createDataFrame(lines, "config_version long, written_at timestamp, line_no int, line string") \
            .withColumn("written_at", F.current_timestamp()).write.parquet(f"{out}/detector_settings")
    return table


def fit_policy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response table learned from train-flow outcomes, per state bucket.

    Bucket = (predicted class, confidence decile, anomaly flag, rolling-rate
    quarter); each bucket gets its observed attack rate and the action with the
    best expected reward at that rate.
    """
    rates = windows.rolling_threat_rate(inputs.graded(spark, data_dir), ["host_id"], carry=[]).select(
        "detection_id", "rate"
    )
    rows = _outcomes_with_split(spark, data_dir).filter(F.col("split") == "train").join(rates, "detection_id")
    bucketed = rows.select(
        "predicted_class",
        F.least(F.lit(9), F.floor(F.col("confidence") * 10)).cast("int").alias("conf_decile"),
        "anomalous",
        F.least(F.lit(3), F.floor(F.col("rate") * 4)).cast("int").alias("rate_bucket"),
        "is_attack",
    )
    table = bucketed.groupBy("predicted_class", "conf_decile", "anomalous", "rate_bucket").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col("is_attack").cast("double")).alias("attack_rate")
    )
    action, _value = best_action(F.col("attack_rate"))
    return table.withColumn("best_action", action)


def fit_policy_table_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every detection's response by the learned table, or by the expected-reward rule where the table has no row."""
    rated = windows.rolling_threat_rate(
        inputs.graded(spark, data_dir), ["host_id"], carry=["class_probs", "confidence", "anomalous"]
    )
    scored = rated.withColumn("q", attack_probability())
    return apply_policy_table(scored, fit_policy_table(spark, data_dir)).select(
        "detection_id", "predicted_class", "conf_decile", "anomalous", "rate_bucket", "from_table", "action"
    )


def attack_probability() -> Column:
    """1 − P(BENIGN) of a detection, between 0 and 1; 1 when the class is missing."""
    p_benign = F.try_element_at(F.col("class_probs"), F.lit(BENIGN))
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce(F.lit(1.0) - p_benign, F.lit(1.0))))


def apply_policy_table(scored: DataFrame, table: DataFrame) -> DataFrame:
    """Action per scored row from a learned table; rows in unseen buckets fall back to the expected-reward rule.

    Adds conf_decile, rate_bucket, from_table and action.

    ``scored`` needs predicted_class, confidence, anomalous, rate and q (attack
    probability).  The table has at most classes × 10 × 2 × 4 rows and is broadcast.
    """
    keyed = scored.withColumn("conf_decile", F.least(F.lit(9), F.floor(F.col("confidence") * 10)).cast("int")) \
        .withColumn("rate_bucket", F.least(F.lit(3), F.floor(F.col("rate") * 4)).cast("int"))
    joined = keyed.join(
        F.broadcast(table.select("predicted_class", "conf_decile", "anomalous", "rate_bucket",
                                 F.col("best_action").alias("_table_action"))),
        ["predicted_class", "conf_decile", "anomalous", "rate_bucket"],
        "left",
    )
    fallback, _v = best_action(F.col("q"))
    return joined.withColumns({
        "from_table": F.col("_table_action").isNotNull(), "action": F.coalesce(F.col("_table_action"), fallback),
    }).drop("_table_action")


def compare_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline value of three response policies on the detections of test flows.

    'logged' is the action the detector took; 'expected_reward' picks the best
    expected reward from q = 1 − P(BENIGN); 'learned_table' looks the state up
    in the response table learned from train-flow detections (falling back to
    the expected-reward rule for unseen states).  Each row: rows, total and
    mean reward under the reward table given the true class.
    """
    graded = inputs.graded(spark, data_dir)
    rates = windows.rolling_threat_rate(graded, ["host_id"], carry=[]).select("detection_id", "rate")
    outcomes = _outcomes_with_split(spark, data_dir).join(rates, "detection_id")
    test = outcomes.filter(F.col("split") == "test").withColumn("q", attack_probability())
    table = fit_policy_table(spark, data_dir)
    rule_action, _v = best_action(F.col("q"))
    learned = apply_policy_table(test.withColumnRenamed("action", "logged_action"), table)
    per_row = learned.select(
        "is_attack",
        F.col("logged_action"),
        rule_action.alias("rule_action"),
        F.col("action").alias("table_action"),
    )
    scored = per_row.select(
        F.explode(
            F.array(
                F.struct(F.lit("logged").alias("policy"), reward(F.col("logged_action"), F.col("is_attack")).alias("r")),
                F.struct(F.lit("expected_reward").alias("policy"), reward(F.col("rule_action"), F.col("is_attack")).alias("r")),
                F.struct(F.lit("learned_table").alias("policy"), reward(F.col("table_action"), F.col("is_attack")).alias("r")),
            )
        ).alias("p")
    ).select("p.policy", "p.r")
    return scored.groupBy("policy").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("r").alias("total_reward"), F.avg("r").alias("mean_reward")
    )
