"""Explanations of flagged flows.

* :func:`top_contributions` ranks per-feature contributions (largest absolute
  rounded contribution first, feature order on ties) and keeps the top five
  with the raw value, rounded contribution and direction.
* :func:`verdicts` writes the analyst sentence; formatting ('.1%', '+.3f',
  shortest float text) follows Python's correctly rounded formatting, so it
  runs as an Arrow-batched pandas UDF over the flagged rows only.
* :func:`path_attributions` splits a random-forest class probability into a
  bias plus one contribution per feature by walking every tree (the change of
  the class share at each split is credited to the split's feature).  The
  trees are read from the saved model; their size is bounded by the model
  parameters, so they are broadcast.  Bias plus contributions equals the
  model's probability for the explained class.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions.shipping import ship_with_tasks
from tidewatch.schema import BENIGN, FEATURES

ship_with_tasks(__name__)

TOP_FEATURES_SCHEMA = T.ArrayType(
    T.StructType([
        T.StructField("feature", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("contribution", T.DoubleType()),
        T.StructField("direction", T.StringType()),
    ])
)


def top_contributions(values: Column, contributions: Column, n: int = 5,
                      features: Sequence[str] = FEATURES) -> Column:
    """array<struct<feature, value, contribution, direction>> of the ``n`` largest contributions.

    ``values`` and ``contributions`` are arrays in ``features`` order.  Values
    and contributions are rounded to 4 decimals (half even); ranking uses the
    absolute rounded contribution, ties by feature position; direction is
    'toward_attack' when the unrounded contribution is positive.
    """
    zipped = F.arrays_zip(
        F.array(*[F.lit(f) for f in features]).alias("feature"),
        values.alias("value"),
        contributions.alias("c"),
        F.sequence(F.lit(0), F.lit(len(features) - 1)).alias("pos"),
    )
    rounded = F.transform(
        zipped,
        lambda z: F.struct(
            z["pos"].alias("pos"),
            z["feature"].alias("feature"),
            F.bround(z["value"], 4).alias("value"),
            F.bround(z["c"], 4).alias("contribution"),
            z["c"].alias("raw"),
        ),
    )

    def before(a, b):
        aa = F.abs(a["contribution"])
        ab = F.abs(b["contribution"])
        return (
            F.when(aa > ab, F.lit(-1))
            .when(aa < ab, F.lit(1))
            .when(a["pos"] < b["pos"], F.lit(-1))
            .when(a["pos"] > b["pos"], F.lit(1))
            .otherwise(F.lit(0))
        )

    best = F.slice(F.array_sort(rounded, before), 1, n)
    return F.transform(
        best,
        lambda e: F.struct(
            e["feature"].alias("feature"),
            e["value"].alias("value"),
            e["contribution"].alias("contribution"),
            F.when(e["raw"] > 0, F.lit("toward_attack")).otherwise(F.lit("toward_benign")).alias("direction"),
        ),
    )


@F.pandas_udf(T.StringType())
def _number_text(numbers: pd.Series, style: pd.Series) -> pd.Series:
    """Correctly rounded text of numbers in Python's format styles; null stays null."""
    return pd.Series([None if pd.isna(x) else format(float(x), f) for x, f in zip(numbers, style)])


def verdicts(df: DataFrame, predicted: str = "predicted_class", confidence: str = "confidence",
             top: str = "top_features") -> DataFrame:
    """Add ``verdict`` (the analyst sentence) to rows carrying a top-features array.

    Each clause is null when its feature is missing, and joining the clauses skips nulls.
    """
    features = F.coalesce(F.col(top), F.array().cast(TOP_FEATURES_SCHEMA))
    drivers = F.filter(features, lambda f: f["direction"] == "toward_attack")
    calming = F.get(F.filter(features, lambda f: f["direction"] == "toward_benign"), 0)
    main, second = F.get(drivers, 0), F.get(drivers, 1)

    def weight(feature: Column) -> Column:
        return F.concat(F.lit("contribution="), _number_text(feature["contribution"], F.lit("+.3f")))

    share = _number_text(F.coalesce(F.col(confidence), F.lit(0.0)), F.lit(".1%"))
    reasons = F.concat_ws(
        "",
        F.concat(F.lit(" Primary indicator: '"), main["feature"], F.lit("' (value="),
                 _number_text(main["value"], F.lit("")), F.lit(", "), weight(main), F.lit(")")),
        F.concat(F.lit(", supported by '"), second["feature"], F.lit("' ("), weight(second), F.lit(")")),
        F.concat(F.lit(". Mitigating factor: '"), calming["feature"],
                 F.lit("' suggests partial normal behavior ("), weight(calming), F.lit(")")),
        F.lit("."),
    )
    attack = F.concat(
        F.lit("Classified as "), F.coalesce(F.col(predicted), F.lit("None")), F.lit(" with "), share, F.lit(" confidence."),
        F.when(main.isNull(), F.lit(" No dominant attack features identified.")).otherwise(reasons),
    )
    normal = F.concat(F.lit("Traffic classified as normal with "), share, F.lit(" confidence."))
    return df.withColumn("verdict", F.when(F.col(predicted) == BENIGN, normal).otherwise(attack))


def forest_arrays(spark: SparkSession, model_path: str, num_classes: int) -> dict:
    """Node arrays of a saved random forest: split feature/threshold, children, class shares."""
    nodes = spark.read.parquet(f"{model_path}/data").select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.try_element_at(F.col("nodeData.split.leftCategoriesOrThreshold"), F.lit(1)).alias("threshold"),
        F.col("nodeData.impurityStats").alias("stats"),
    ).toPandas()
    trees = int(nodes["treeID"].max()) + 1
    width = int(nodes["id"].max()) + 1
    feature = np.full((trees, width), -1, dtype=np.int32)
    threshold = np.zeros((trees, width))
    left = np.zeros((trees, width), dtype=np.int32)
    right = np.zeros((trees, width), dtype=np.int32)
    share = np.zeros((trees, width, num_classes))
    for row in nodes.itertuples(index=False):
        t, i = int(row.treeID), int(row.id)
        stats = np.asarray(row.stats, dtype=float)
        total = stats.sum()
        share[t, i, : len(stats)] = stats / total if total > 0 else stats
        if row.left is not None and row.left >= 0:
            feature[t, i] = int(row.feature)
            threshold[t, i] = float(row.threshold)
            left[t, i] = int(row.left)
            right[t, i] = int(row.right)
    roots = nodes.groupby("treeID")["id"].min().reindex(range(trees)).fillna(0).astype(int).to_numpy()
    return {"feature": feature, "threshold": threshold, "left": left, "right": right, "share": share,
            "roots": roots}


def attribute(forest: dict, x: np.ndarray, cls: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bias, contributions n × features) of class ``cls`` (per row) for the rows of ``x``."""
    n = x.shape[0]
    feature, share = forest["feature"], forest["share"]
    trees = feature.shape[0]
    contrib = np.zeros((n, x.shape[1]))
    bias = np.zeros(n)
    rows = np.arange(n)
    for t in range(trees):
        node = np.full(n, forest["roots"][t], dtype=np.int32)
        bias += share[t, node, cls]
        for _ in range(feature.shape[1]):
            f = feature[t, node]
            inner = f >= 0
            if not inner.any():
                break
            go_left = x[rows, np.where(inner, f, 0)] <= forest["threshold"][t, node]
            nxt = np.where(go_left, forest["left"][t, node], forest["right"][t, node])
            nxt = np.where(inner, nxt, node)
            gain = share[t, nxt, cls] - share[t, node, cls]
            np.add.at(contrib, (rows[inner], f[inner]), gain[inner])
            node = nxt
    return bias / trees, contrib / trees


def path_attributions(spark: SparkSession, rows: DataFrame, model_path: str, classes: Sequence[str],
                      scaled_col: str = "scaled", class_col: str = "predicted_class",
                      id_col: str = "record_id", keep: Sequence[str] = ()) -> DataFrame:
    """(id, explained_class, bias, contributions array<double>[, keep…]) for every row of ``rows``.

    ``keep`` columns are passed through the Arrow batches unchanged.
    """
    forest = spark.sparkContext.broadcast(forest_arrays(spark, model_path, len(classes)))
    index = {c: i for i, c in enumerate(classes)}
    keep = [c for c in keep if c not in (id_col, class_col, scaled_col)]
    kept_fields = [f for f in rows.schema.fields if f.name in keep]
    schema = T.StructType([
        rows.schema[id_col],
        T.StructField("explained_class", T.StringType()),
        T.StructField("bias", T.DoubleType()),
        T.StructField("contributions", T.ArrayType(T.DoubleType())),
        *kept_fields,
    ])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        arrays = forest.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf[scaled_col].to_numpy()).astype(float)
            cls = np.array([index.get(c, 0) for c in pdf[class_col]], dtype=np.int64)
            bias, contrib = attribute(arrays, x, cls)
            out = pd.DataFrame({
                id_col: pdf[id_col].to_numpy(),
                "explained_class": pdf[class_col].to_numpy(),
                "bias": bias,
                "contributions": list(contrib),
            })
            for c in keep:
                out[c] = pdf[c].to_numpy()
            yield out

    return rows.select(id_col, class_col, scaled_col, *keep).mapInPandas(run, schema)


def contribution_column(spark: SparkSession, model_path: str, classes: Sequence[str], scaled: Column | str,
                        predicted: Column | str) -> Column:
    """array<double> of each feature's contribution to the predicted class; null where ``scaled`` is null.

    As a column function it sends nothing but the features through Python, and rows keep their place.
    """
    forest = spark.sparkContext.broadcast(forest_arrays(spark, model_path, len(classes)))
    index = {c: i for i, c in enumerate(classes)}

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def contributions(features: pd.Series, named: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(features), dtype=object)
        there = np.flatnonzero(features.notna().to_numpy())
        if there.size:
            x = np.stack(features.iloc[there].to_numpy()).astype(float)
            cls = np.array([index.get(c, 0) for c in named.iloc[there]], dtype=np.int64)
            for i, row in zip(there, attribute(forest.value, x, cls)[1]):
                out.iat[i] = row
        return out

    return contributions(scaled, predicted)
