"""History features of the response policy over the detection log.

* class probability vectors in a fixed alphabetical class layout;
* the rolling threat rate: share of tier-1 threat predictions over the current
  and up to 100 previous detections, per destination host or over the whole log;
* observations: the 17 signals of a detection (K class probabilities, anomaly
  score, threat rate) for the last five detections, oldest first.

Rolling frames go through :mod:`tidewatch.operators.ranking`, so the busiest
host is cut into blocks like any other host instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.operators.ranking import BLOCK_ROWS, rank_within, with_bounded_windows
from tidewatch.schema import BENIGN, OBSERVATION_SLOTS, ROLLING_PRECEDING


def class_names(detections: DataFrame, probs: str = "class_probs") -> list[str]:
    """All class names used as probability keys, in ascending code-point order.

    One row per class reaches the driver (the class layout, like a pivot's values).
    """
    rows = detections.select(F.explode(F.map_keys(probs)).alias("c")).distinct().collect()
    return sorted(r["c"] for r in rows if r["c"] is not None)


def prob_vector(classes: Sequence[str], probs: str = "class_probs") -> F.Column:
    """array<double> of the map's probabilities in ``classes`` order, 0.0 when absent or null."""
    m = F.col(probs)
    return F.array(*[F.coalesce(F.try_element_at(m, F.lit(c)), F.lit(0.0)) for c in classes])


def observe_stateless(graded: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Serving-style observation: [probs, score, 0.0] repeated for every slot."""
    signal = F.concat(
        prob_vector(classes), F.array(F.coalesce(F.col("anomaly_score"), F.lit(0.0)), F.lit(0.0))
    )
    return graded.select("detection_id", F.flatten(F.array_repeat(signal, OBSERVATION_SLOTS)).alias("observation"))


def threat_flag() -> F.Column:
    """1.0 when tier 1 predicted an attack class, else 0.0."""
    return F.when(F.col("predicted_class") == F.lit(BENIGN), F.lit(0.0)).otherwise(F.lit(1.0))


def _narrow(graded: DataFrame, keys: Sequence[str], carry: Sequence[str] | None, needed: Sequence[str]) -> DataFrame:
    """Only the columns the ranking and the caller need travel through the range shuffle."""
    if carry is None:
        return graded
    cols = list(dict.fromkeys([*keys, "logged_at", "detection_id", *needed, *carry]))
    return graded.select(*cols)


def rolling_threat_rate(
    graded: DataFrame,
    keys: Sequence[str] = ("host_id",),
    preceding: int = ROLLING_PRECEDING,
    block_rows: int = BLOCK_ROWS,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``rate``: mean threat flag over the current and up to ``preceding`` earlier detections.

    Ordered by (logged_at, detection_id) within ``keys`` (empty: the whole log).
    With ``carry`` only those columns (plus keys and order) are kept.
    """
    keys = list(keys)
    rows = _narrow(graded, keys, carry, ["predicted_class"])
    ranked = rank_within(rows.withColumn("_flag", threat_flag()), keys, ["logged_at", "detection_id"], "_rank")

    def compute(part: DataFrame, w) -> DataFrame:
        return part.withColumn("rate", F.avg("_flag").over(w.rowsBetween(-preceding, 0)))

    return with_bounded_windows(ranked, keys, "_rank", preceding, compute, block_rows).drop("_flag", "_rank")


def observe_windowed(
    graded: DataFrame,
    classes: Sequence[str],
    keys: Sequence[str] = ("host_id",),
    preceding: int = ROLLING_PRECEDING,
    slots: int = OBSERVATION_SLOTS,
    block_rows: int = BLOCK_ROWS,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``rate`` and ``observation``: signals of the last ``slots`` detections of the key, oldest first.

    Rows before the first detection of the key repeat that first detection.
    Rate and lags are evaluated in one pass over blocks whose halo covers both
    frames (``preceding + slots − 1`` rows).  With ``carry`` only those columns (plus keys and order) are kept.
    """
    keys = list(keys)
    # The signals travel as one array of numbers; the map with its class names and the predicted class stay behind.
    told = F.concat(prob_vector(classes), F.array(F.coalesce(F.col("anomaly_score"), F.lit(0.0))))
    rows = _narrow(graded.withColumns({"_flag": threat_flag(), "_told": told}), keys, carry, ["_flag", "_told"])
    ranked = rank_within(rows, keys, ["logged_at", "detection_id"], "_rank")
    halo = preceding + slots - 1

    def compute(part: DataFrame, w) -> DataFrame:
        with_rate = part.withColumn("rate", F.avg("_flag").over(w.rowsBetween(-preceding, 0)))
        with_sig = with_rate.withColumn("_sig", F.concat("_told", F.array("rate")))
        # Missing history only occurs in a key's first block, whose first row is the key's first detection.
        first = F.first("_sig").over(w.rowsBetween(Window.unboundedPreceding, 0))
        lagged = [F.coalesce(F.lag("_sig", k).over(w), first) for k in range(slots - 1, 0, -1)]
        return with_sig.withColumn("observation", F.flatten(F.array(*lagged, F.col("_sig"))))

    out = with_bounded_windows(ranked, keys, "_rank", halo, compute, block_rows)
    return out.drop("_flag", "_told", "_rank", "_sig")
