"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatch.schema import (
    ACTIONS,
    ATTACK_REWARDS,
    BENIGN,
    BENIGN_REWARDS,
    DEFAULT_ACTION,
    FEATURES,
    LEVELS,
    NULL_LABEL,
    RED_CLASSES,
    WHOLE_FEATURES,
)

_INF = float("inf")


def col_ref(name: str) -> Column:
    """Column by name, safe for names with dots or spaces."""
    return F.col(f"`{name}`")


def is_bad_value(name: str) -> Column:
    """True when a feature value is null, NaN or +/-Infinity."""
    c = col_ref(name)
    if name in WHOLE_FEATURES:
        return c.isNull()
    return c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(_INF))


def any_nonfinite(features: Sequence[str] = FEATURES) -> Column:
    """True when any of ``features`` is null, NaN or +/-Infinity."""
    expr = F.lit(False)
    for name in features:
        expr = expr | is_bad_value(name)
    return expr


def all_finite(features: Sequence[str] = FEATURES) -> Column:
    """True when every one of ``features`` is present and finite."""
    return ~any_nonfinite(features)


def count_bad_values(features: Sequence[str] = FEATURES) -> Column:
    """Number of null/NaN/infinite values among ``features`` (int)."""
    total = F.lit(0)
    for name in features:
        total = total + is_bad_value(name).cast("int")
    return total


def imputed_value(name: str, fill: float = 0.0) -> Column:
    """The feature as double with null/NaN/infinity replaced by ``fill``."""
    return F.when(is_bad_value(name), F.lit(fill)).otherwise(col_ref(name).cast("double"))


def feature_map(features: Sequence[str] = FEATURES, impute: bool = False) -> Column:
    """map<string,double> from canonical feature name to the row's value."""
    keys = F.array(*[F.lit(f) for f in features])
    if impute:
        values = F.array(*[imputed_value(f) for f in features])
    else:
        values = F.array(*[col_ref(f).cast("double") for f in features])
    return F.map_from_arrays(keys, values)


def feature_array(features: Sequence[str] = FEATURES) -> Column:
    """array<double> of the features in the given order."""
    return F.array(*[col_ref(f).cast("double") for f in features])


def clean_label(label: Column | str = "label") -> Column:
    """Label with surrounding white space removed; a missing label becomes 'nan'."""
    c = F.col(label) if isinstance(label, str) else label
    trimmed = F.regexp_replace(c.cast("string"), r"^\s+|\s+$", "")
    return F.coalesce(trimmed, F.lit(NULL_LABEL))


def argmax_class(probs: Column | str = "class_probs") -> tuple[Column, Column]:
    """(class, probability) of the largest value in a class->probability map.

    Null probabilities are ignored; equal top values go to the alphabetically
    first class name (code-point order).
    """
    m = F.col(probs) if isinstance(probs, str) else probs
    entries = F.filter(F.map_entries(m), lambda e: e["value"].isNotNull())
    top = F.array_max(F.transform(entries, lambda e: e["value"]))
    best = F.array_min(
        F.transform(F.filter(entries, lambda e: e["value"] == top), lambda e: e["key"])
    )
    return best, top


def action_name(code: Column | str = "action_code") -> Column:
    """Action name of a code: 0 ALLOW, 1 THROTTLE, 2 DROP, 3 HONEYPOT, else DROP."""
    c = F.col(code) if isinstance(code, str) else code
    expr = F.when(c.isNull(), F.lit(DEFAULT_ACTION))
    for i, name in enumerate(ACTIONS):
        expr = expr.when(c == i, F.lit(name))
    return expr.otherwise(F.lit(DEFAULT_ACTION))


def action_code_of(name: Column | str) -> Column:
    """Code of an action name (inverse of :func:`action_name`)."""
    c = F.col(name) if isinstance(name, str) else name
    expr = None
    for i, a in enumerate(ACTIONS):
        expr = F.when(c == a, F.lit(i)) if expr is None else expr.when(c == a, F.lit(i))
    return expr


def alert_level(predicted: Column | str, anomalous: Column | str, action: Column | str) -> Column:
    """Alert level by the ordered rule cascade (first rule that holds wins).

    predicted BENIGN and not anomalous -> GREEN; predicted BENIGN and anomalous
    -> ORANGE; predicted a flood/DoS/Heartbleed class -> RED; action DROP or
    HONEYPOT -> ORANGE; otherwise YELLOW.
    """
    p = F.col(predicted) if isinstance(predicted, str) else predicted
    a = F.col(anomalous) if isinstance(anomalous, str) else anomalous
    act = F.col(action) if isinstance(action, str) else action
    is_benign = F.coalesce(p == F.lit(BENIGN), F.lit(False))
    return (
        F.when(is_benign & ~a, F.lit("GREEN"))
        .when(is_benign & a, F.lit("ORANGE"))
        .when(F.coalesce(p.isin(*RED_CLASSES), F.lit(False)), F.lit("RED"))
        .when(act.isin("DROP", "HONEYPOT"), F.lit("ORANGE"))
        .otherwise(F.lit("YELLOW"))
    )


def level_ordinal(level: Column | str) -> Column:
    """1-based ordinal of an alert level (GREEN 1 ... RED 4)."""
    c = F.col(level) if isinstance(level, str) else level
    expr = None
    for i, name in enumerate(LEVELS, start=1):
        expr = F.when(c == name, F.lit(i)) if expr is None else expr.when(c == name, F.lit(i))
    return expr


def reward(action: Column | str, is_attack: Column | str) -> Column:
    """Reward of a response given whether the flow was an attack."""
    act = F.col(action) if isinstance(action, str) else action
    atk = F.col(is_attack) if isinstance(is_attack, str) else is_attack
    expr = None
    for name, r_benign, r_attack in zip(ACTIONS, BENIGN_REWARDS, ATTACK_REWARDS):
        value = F.when(atk, F.lit(r_attack)).otherwise(F.lit(r_benign))
        expr = F.when(act == name, value) if expr is None else expr.when(act == name, value)
    return expr


def expected_rewards(q: Column) -> list[Column]:
    """Expected reward of each action (in code order) for attack probability ``q``."""
    # r_benign·(1−q) + r_attack·q written as intercept + slope·q: ALLOW 5−20q, THROTTLE −0.5+5.5q, ...
    return [
        F.lit(r_benign) + F.lit(r_attack - r_benign) * q
        for r_benign, r_attack in zip(BENIGN_REWARDS, ATTACK_REWARDS)
    ]


def best_action(q: Column) -> tuple[Column, Column]:
    """(action, expected reward) with the highest expected reward for attack probability ``q``.

    Equal expected rewards go to the lowest action code.  Values within 1e-12
    of the maximum count as equal, so the 1/3 crossing of the three defensive
    actions never flips on floating-point noise.
    """
    rewards = expected_rewards(q)
    best_value = F.greatest(*rewards)
    # First action (lowest code) whose expected reward reaches the maximum.
    expr = None
    for name, value in zip(ACTIONS, rewards):
        hit = value >= best_value - F.lit(1e-12)
        expr = F.when(hit, F.lit(name)) if expr is None else expr.when(hit, F.lit(name))
    return expr, best_value


def pct(numerator: Column, denominator: Column) -> Column:
    """numerator/denominator*100 as double, 0 when the denominator is 0 or null."""
    return F.coalesce(
        F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double")), F.lit(0.0)
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator/denominator as double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def utc_text(ts: Column | str) -> Column:
    """Timestamp as 'yyyy-MM-ddTHH:mm:ss.SSSZ' text in UTC, truncated to milliseconds."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
