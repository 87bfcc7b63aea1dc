"""Scoring requests: validation and alignment of the JSON bodies to the 78 features.

A body is valid when it is JSON whose ``features`` is an object of numbers
(NaN and Infinity tokens count).  Feature names arrive in several spellings;
each body key is normalised (trimmed, lower-cased, '/s' → '_per_s', '/bulk' →
'_per_bulk', then '/', '.' and spaces → '_') and matched to the canonical
names, the last matching key winning.  Missing, NaN and infinite values become
0.0; keys that match no feature are counted and ignored.  Everything is
built-in JSON and higher-order functions: no Python per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.schema import FEATURES

REQUEST_COLUMNS = ["request_id", "received_at", "status", "include_shap", "n_unknown", "features"]

# JSON has no such numbers, but clients send them; as feature values they count as 0.
_NO_NUMBER = r"(:\s*)(?:NaN|-?Infinity)(?=\s*[,}])"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def normalise_name(name: Column) -> Column:
    """Canonical spelling of a feature name from any of its export spellings."""
    n = F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))
    n = F.replace(n, F.lit("/s"), F.lit("_per_s"))
    n = F.replace(n, F.lit("/bulk"), F.lit("_per_bulk"))
    return F.regexp_replace(n, r"[/. ]", "_")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it.

    An array's only element is bound to a variable; a plain column may be computed
    anew wherever it is named, inside loops over arrays too.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def first_copy(requests: DataFrame) -> DataFrame:
    """One row per request_id: its earliest received_at (retries share the body)."""
    return requests.groupBy("request_id").agg(
        F.min("received_at").alias("received_at"), F.min_by("body", "received_at").alias("body")
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Validate and align request bodies.

    Output columns: request_id, received_at, status ('ok'/'invalid'), reason
    (null when ok), include_shap (true unless the body says otherwise), n_unknown
    and features (all three null when invalid).
    """
    body = F.regexp_replace("body", _NO_NUMBER, "$1 0")
    # A value after the body shows that the body is one complete JSON text, with nothing behind it.
    end = F.md5("body")
    framed = F.from_json(F.concat(F.lit("["), body, F.lit(',"'), end, F.lit('"]')), "array<string>", _STRICT)
    parsed = requests.select(
        "request_id", "received_at",
        ((F.size(framed) == 2) & (F.try_element_at(framed, F.lit(2)) == end)).alias("_complete"),
        F.from_json(body, "features STRING, include_shap STRING", _STRICT).alias("_p"),
        F.from_json(
            body, "features MAP<STRING, DOUBLE>, _corrupt STRING", _STRICT | {"columnNameOfCorruptRecord": "_corrupt"}
        ).alias("_n"),
    ).withColumn("_m", F.col("_n.features"))
    text = F.col("_p.features")
    reason = (
        F.when(~F.coalesce("_complete", F.lit(False)), F.lit("bad_json"))
        .when(text.isNull(), F.lit("missing_features"))
        .when(~text.startswith("{"), F.lit("features_not_object"))
        .when(
            F.col("_n._corrupt").isNotNull() | F.col("_m").isNull() | F.exists(F.map_values("_m"), lambda v: v.isNull()),
            F.lit("non_numeric_value"),
        )
    )
    parsed = parsed.withColumn("reason", reason)
    entries = F.transform(
        F.map_entries("_m"), lambda e: F.struct(normalise_name(e["key"]).alias("k"), e["value"].alias("v"))
    )
    parsed = parsed.withColumn("_e", entries)
    known = F.array(*[F.lit(f) for f in FEATURES])
    # Last spelling wins: keep an entry only where its key does not occur again later.

    def last_of_each(newest_first: Column) -> Column:
        def kept(keys: Column) -> Column:
            return F.map_from_entries(F.filter(newest_first, lambda e, i: F.array_position(keys, e["k"]) == i + 1))

        return _bound(F.transform(newest_first, lambda e: e["k"]), kept)

    def values(given: Column) -> Column:
        def value_of(feature: Column) -> Column:
            v = F.try_element_at(given, feature)
            return F.when(v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), F.lit(0.0)).otherwise(v)

        return F.transform(known, value_of)

    ok = F.col("reason").isNull()
    features = F.map_from_arrays(known, _bound(_bound(F.reverse("_e"), last_of_each), values))
    return parsed.select(
        "request_id",
        "received_at",
        F.when(ok, F.lit("ok")).otherwise(F.lit("invalid")).alias("status"),
        "reason",
        F.when(ok, F.coalesce(F.lower(F.col("_p.include_shap")) == F.lit("true"), F.lit(True))).alias("include_shap"),
        F.when(ok, F.size(F.filter("_e", lambda e: ~F.array_contains(known, e["k"])))).cast("int").alias("n_unknown"),
        F.when(ok, features).alias("features"),
    )
