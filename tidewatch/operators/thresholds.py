"""Tier-2 threshold selection under a false-alarm budget.

Candidates are percentiles of the BENIGN training anomaly scores.  Each
candidate is tried on calibration rows: its catch rate on attacks tier 1
missed (tpr) and its false-alarm rate on BENIGN rows (fpr).  The chosen
threshold has the highest tpr with fpr within the budget (lowest percentile on
ties, the first candidate if none qualifies).  All candidates are evaluated in
one aggregation pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.ranking import exact_quantiles
from tidewatch.schema import BENIGN, FPR_BUDGET, SWEEP_PERCENTILES

SWEEP_SCHEMA = "percentile int, threshold double, tpr double, fpr double, chosen boolean, threshold_6dp double"
CANDIDATE_SCHEMA = "percentile int, threshold double"


def candidate_thresholds(
    spark: SparkSession, scores: DataFrame, col: str, percentiles: Sequence[int] = SWEEP_PERCENTILES
) -> list[tuple[int, float | None]]:
    """Exact linearly interpolated percentiles of the non-null scores."""
    values = exact_quantiles(scores, col, [p / 100.0 for p in percentiles])
    return list(zip(percentiles, values))


def approx_candidate_thresholds(
    scores: DataFrame, col: str, percentiles: Sequence[int] = SWEEP_PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Candidates from one bounded-memory sketch pass (rank error ≤ 1/accuracy)."""
    probs = [p / 100.0 for p in percentiles]
    approx = scores.filter(F.col(col).isNotNull()).agg(
        F.percentile_approx(F.col(col), probs, accuracy).alias("t")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(int(p)) for p in percentiles]).alias("percentile"), F.col("t").alias("threshold"))
    return approx.select(F.explode(pairs).alias("c")).select(
        F.col("c.percentile").cast("int").alias("percentile"), F.col("c.threshold").cast("double").alias("threshold")
    )


def sweep(
    spark: SparkSession,
    candidates: Sequence[tuple[int, float | None]],
    calibration: DataFrame,
    score_col: str = "anomaly_score",
    budget: float = FPR_BUDGET,
) -> DataFrame:
    """The candidate table with tpr, fpr and the chosen row.

    ``calibration`` needs ``true_class``, ``predicted_class``, ``is_attack`` and
    the score column; rows with a null score are left out.
    """
    rows = calibration.filter(F.col(score_col).isNotNull())
    leaked = F.col("is_attack") & (F.col("predicted_class") == F.lit(BENIGN))
    benign = F.col("true_class") == F.lit(BENIGN)
    score = F.col(score_col)
    aggs = [F.count_if(leaked).alias("leaked"), F.count_if(benign).alias("benign")]
    for i, (_p, thr) in enumerate(candidates):
        t = F.lit(thr if thr is not None else float("nan"))
        aggs.append(F.count_if(leaked & (score < t)).alias(f"l{i}"))
        aggs.append(F.count_if(benign & (score < t)).alias(f"b{i}"))
    counts = rows.agg(*aggs).first()
    table = []
    for i, (p, thr) in enumerate(candidates):
        tpr = 100.0 * counts[f"l{i}"] / counts["leaked"] if counts["leaked"] else 100.0
        fpr = 100.0 * counts[f"b{i}"] / counts["benign"] if counts["benign"] else 0.0
        table.append([int(p), thr, tpr, fpr])
    eligible = [r for r in table if r[3] <= budget and r[1] is not None]
    if eligible:
        best = max(eligible, key=lambda r: (r[2], -r[0]))[0]
    else:
        best = table[0][0] if table else None
    out = [
        (p, thr, tpr, fpr, p == best, None if thr is None else round_half_away(thr, 6))
        for p, thr, tpr, fpr in table
    ]
    return spark.createDataFrame(out, SWEEP_SCHEMA)


def round_half_away(x: float, digits: int) -> float:
    """Round half away from zero on the decimal text of a double (the settings file precision)."""
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))
