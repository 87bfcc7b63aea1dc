"""Evaluation reports of the detector, all computed from one compact cube.

Every report of the evaluation job is a function of the counts per
(true_class, predicted_class, anomalous, action, alert_level).  That cube is
built in one aggregation over the outcomes (partial counts are combined before
the shuffle), it has at most classes² × 2 × 4 × 4 rows whatever the log size,
and every report below only reads it.  Zero-filled dimensions (actions,
levels, class pairs) are produced by exploding small dimension arrays, never
by joining the data with itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.expressions import pct, ratio, reward
from tidewatch.schema import ACTIONS, BENIGN, LEVELS

ALL = "__all__"


def outcome_cube(outcomes: DataFrame) -> DataFrame:
    """Counts ``n`` per (true_class, predicted_class, anomalous, action, alert_level, is_attack)."""
    return outcomes.groupBy(
        "true_class", "predicted_class", "anomalous", "action", "alert_level", "is_attack"
    ).agg(F.count(F.lit(1)).alias("n"))


def _sum_if(cond) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, F.col("n")).otherwise(F.lit(0))), F.lit(0)).cast("long")


def _classes(cube: DataFrame) -> DataFrame:
    """Distinct classes seen as true or predicted (one row per class)."""
    return (
        cube.select(F.col("true_class").alias("class"))
        .union(cube.select(F.col("predicted_class").alias("class")))
        .filter(F.col("class").isNotNull())
        .distinct()
    )


def _per_class(cube: DataFrame) -> DataFrame:
    """class, support, predicted, tp (zero-filled over true ∪ predicted classes)."""
    true_side = cube.groupBy(F.col("true_class").alias("class")).agg(
        _sum_if(F.lit(True)).alias("support"),
        _sum_if(F.col("true_class") == F.col("predicted_class")).alias("tp"),
    )
    pred_side = (
        cube.filter(F.col("predicted_class").isNotNull())
        .groupBy(F.col("predicted_class").alias("class"))
        .agg(_sum_if(F.lit(True)).alias("predicted"))
    )
    return true_side.join(pred_side, "class", "full_outer").select(
        "class",
        F.coalesce("support", F.lit(0)).cast("long").alias("support"),
        F.coalesce("predicted", F.lit(0)).cast("long").alias("predicted"),
        F.coalesce("tp", F.lit(0)).cast("long").alias("tp"),
    )


def _f1(p: F.Column, r: F.Column) -> F.Column:
    return F.when(p + r == 0, F.lit(0.0)).otherwise(F.lit(2.0) * p * r / (p + r))


def classification_report(cube: DataFrame) -> DataFrame:
    """Per-class precision/recall/F1/support plus accuracy, macro and weighted averages."""
    per = _per_class(cube)
    per = per.select(
        "class",
        ratio(F.col("tp"), F.col("predicted")).alias("precision"),
        ratio(F.col("tp"), F.col("support")).alias("recall"),
        "support",
        "tp",
    ).withColumn("f1", _f1(F.col("precision"), F.col("recall")))
    totals = per.agg(
        F.sum("support").alias("total"),
        F.sum("tp").alias("tp"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    total = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    acc = ratio(F.col("tp"), F.col("total"))
    summary = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("accuracy").alias("class"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"), total.alias("support")),
                F.struct(F.lit("macro avg").alias("class"), F.coalesce("mp", F.lit(0.0)).alias("precision"), F.coalesce("mr", F.lit(0.0)).alias("recall"), F.coalesce("mf", F.lit(0.0)).alias("f1"), total.alias("support")),
                F.struct(F.lit("weighted avg").alias("class"), ratio(F.col("wp"), F.col("total")).alias("precision"), ratio(F.col("wr"), F.col("total")).alias("recall"), ratio(F.col("wf"), F.col("total")).alias("f1"), total.alias("support")),
            )
        ).alias("s")
    ).select("s.*")
    return per.select("class", "precision", "recall", "f1", "support").unionByName(summary)


def confusion_matrix(cube: DataFrame) -> DataFrame:
    """Counts for every ordered pair of classes seen on either side, zeros included."""
    names = _classes(cube).agg(F.collect_list("class").alias("c"))
    grid = names.select(F.explode("c").alias("true_class"), "c").select(
        "true_class", F.explode("c").alias("predicted_class")
    )
    counts = cube.groupBy("true_class", "predicted_class").agg(F.sum("n").alias("count"))
    return grid.join(counts, ["true_class", "predicted_class"], "left").select(
        "true_class", "predicted_class", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def tier1_sanity(cube: DataFrame) -> DataFrame:
    """rows, accuracy, exact-class attack recall and a warning below 10 %."""
    agg = cube.agg(
        _sum_if(F.lit(True)).alias("rows"),
        _sum_if(F.col("true_class") == F.col("predicted_class")).alias("hit"),
        _sum_if(F.col("is_attack")).alias("attacks"),
        _sum_if(F.col("is_attack") & (F.col("true_class") == F.col("predicted_class"))).alias("attack_hit"),
    )
    recall = ratio(F.col("attack_hit"), F.col("attacks"))
    return agg.select(
        "rows",
        ratio(F.col("hit"), F.col("rows")).alias("accuracy"),
        recall.alias("attack_recall"),
        (recall < F.lit(0.10)).alias("warn"),
    )


def tier2_catch_rate(cube: DataFrame) -> DataFrame:
    """Attacks missed by tier 1, caught by tier 2, and past both."""
    missed = F.col("is_attack") & (F.col("predicted_class") == F.lit(BENIGN))
    agg = cube.agg(
        _sum_if(F.col("is_attack")).alias("attacks"),
        _sum_if(missed).alias("missed"),
        _sum_if(missed & F.col("anomalous")).alias("caught"),
    )
    return agg.select(
        "attacks",
        "missed",
        pct(F.col("missed"), F.col("attacks")).alias("missed_pct"),
        "caught",
        pct(F.col("caught"), F.col("missed")).alias("caught_pct"),
        (F.col("missed") - F.col("caught")).alias("past_both"),
        pct(F.col("missed") - F.col("caught"), F.col("attacks")).alias("past_both_pct"),
    )


def tier2_catch_by_type(cube: DataFrame) -> DataFrame:
    """Per attack class missed by tier 1: missed, caught by tier 2, rate (1 decimal, half even)."""
    missed = cube.filter(F.col("is_attack") & (F.col("predicted_class") == F.lit(BENIGN)))
    agg = missed.groupBy("true_class").agg(
        _sum_if(F.lit(True)).alias("missed"), _sum_if(F.col("anomalous")).alias("caught")
    )
    return agg.select(
        "true_class",
        "missed",
        "caught",
        F.bround(pct(F.col("caught"), F.col("missed")), 1).alias("rate_pct"),
    ).orderBy(F.col("missed").desc(), F.col("true_class").asc())


def _tier2_figures(cube: DataFrame) -> DataFrame:
    """Tier-2 catch and false-alarm figures in one aggregate."""
    missed = F.col("is_attack") & (F.col("predicted_class") == F.lit(BENIGN))
    benign = F.col("true_class") == F.lit(BENIGN)
    agg = cube.agg(
        _sum_if(F.col("is_attack")).alias("attacks"),
        _sum_if(missed).alias("missed"),
        _sum_if(missed & F.col("anomalous")).alias("caught"),
        _sum_if(benign).alias("benign"),
        _sum_if(benign & F.col("anomalous")).alias("flagged"),
    )
    return agg.select(
        "attacks",
        "missed",
        "caught",
        (F.col("missed") - F.col("caught")).alias("past_both"),
        pct(F.col("caught"), F.col("missed")).alias("caught_pct"),
        pct(F.col("flagged"), F.col("benign")).alias("fa_pct"),
    )


def tier2_false_alarms(cube: DataFrame) -> DataFrame:
    """Share of true BENIGN rows the anomaly tier flags."""
    benign = F.col("true_class") == F.lit(BENIGN)
    agg = cube.agg(_sum_if(benign).alias("benign"), _sum_if(benign & F.col("anomalous")).alias("flagged"))
    return agg.select("benign", "flagged", pct(F.col("flagged"), F.col("benign")).alias("fa_pct"))


def _caught() -> F.Column:
    return F.coalesce(F.col("predicted_class") != F.lit(BENIGN), F.lit(True)) | F.col("anomalous")


def system_detection(cube: DataFrame) -> DataFrame:
    """Detection rate on attacks and false-alarm rate on BENIGN when either tier flags."""
    benign = F.col("true_class") == F.lit(BENIGN)
    agg = cube.agg(
        _sum_if(F.col("is_attack")).alias("attacks"),
        _sum_if(F.col("is_attack") & _caught()).alias("detected"),
        _sum_if(benign).alias("benign"),
        _sum_if(benign & _caught()).alias("false_alarms"),
    )
    return agg.select(
        "attacks",
        "detected",
        pct(F.col("detected"), F.col("attacks")).alias("detection_pct"),
        "benign",
        "false_alarms",
        pct(F.col("false_alarms"), F.col("benign")).alias("false_alarm_pct"),
    )


def _dim(values: list[str], name: str) -> F.Column:
    return F.explode(F.array(*[F.lit(v) for v in values])).alias(name)


def _scoped(cube: DataFrame) -> DataFrame:
    """Cube rows tagged with each scope they belong to: 'all' and 'attack' or 'benign'."""
    scope = F.array(F.lit("all"), F.when(F.col("is_attack"), F.lit("attack")).otherwise(F.lit("benign")))
    return cube.withColumn("scope", F.explode(scope))


def action_distribution(cube: DataFrame) -> DataFrame:
    """Count and share of each action overall, on attacks and on BENIGN; 12 rows always."""
    scoped = _scoped(cube)
    counts = scoped.groupBy("scope", "action").agg(F.sum("n").alias("count"))
    totals = scoped.groupBy("scope").agg(F.sum("n").alias("_rows"))
    grid = cube.sparkSession.range(1).select(_dim(["all", "attack", "benign"], "scope")).select(
        "scope", _dim(ACTIONS, "action")
    )
    out = grid.join(counts, ["scope", "action"], "left").join(F.broadcast(totals), "scope", "left")
    count = F.coalesce("count", F.lit(0)).cast("long")
    return out.select("scope", "action", count.alias("count"), pct(count, F.col("_rows")).alias("pct"))


def alert_distribution(cube: DataFrame) -> DataFrame:
    """Count and share of each alert level; 4 rows always."""
    counts = cube.groupBy("alert_level").agg(F.sum("n").alias("count"))
    grid = cube.sparkSession.range(1).select(_dim(LEVELS, "alert_level"))
    out = grid.join(counts, "alert_level", "left")
    count = F.coalesce("count", F.lit(0)).cast("long")
    # Four rows: the total is a window sum over them.
    total = F.sum(count).over(Window.partitionBy())
    return out.select("alert_level", count.alias("count"), pct(count, total).alias("pct"))


def alert_crosstab(cube: DataFrame) -> DataFrame:
    """Rows per (true class, alert level), zero-filled over the four levels."""
    grid = cube.select("true_class").distinct().select("true_class", _dim(LEVELS, "alert_level"))
    counts = cube.groupBy("true_class", "alert_level").agg(F.sum("n").alias("count"))
    return grid.join(counts, ["true_class", "alert_level"], "left").select(
        "true_class", "alert_level", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def _correct() -> F.Column:
    return (~F.col("is_attack") & (F.col("action") == "ALLOW")) | (F.col("is_attack") & (F.col("action") != "ALLOW"))


def agent_correctness(cube: DataFrame) -> DataFrame:
    """rows, correct and correct_pct per scope (all, attack, benign); 3 rows always."""
    scoped = _scoped(cube)
    agg = scoped.groupBy("scope").agg(_sum_if(F.lit(True)).alias("rows"), _sum_if(_correct()).alias("correct"))
    grid = cube.sparkSession.range(1).select(_dim(["all", "attack", "benign"], "scope"))
    out = grid.join(agg, "scope", "left")
    rows = F.coalesce("rows", F.lit(0)).cast("long")
    correct = F.coalesce("correct", F.lit(0)).cast("long")
    return out.select("scope", rows.alias("rows"), correct.alias("correct"), pct(correct, rows).alias("correct_pct"))


def action_by_attack_type(cube: DataFrame) -> DataFrame:
    """Per true class and action: count (zero-filled) and share of the class's rows."""
    grid = cube.select("true_class").distinct().select("true_class", _dim(ACTIONS, "action"))
    counts = cube.groupBy("true_class", "action").agg(F.sum("n").alias("count"))
    totals = cube.groupBy("true_class").agg(F.sum("n").alias("_rows"))
    out = grid.join(counts, ["true_class", "action"], "left").join(totals, "true_class", "left")
    count = F.coalesce("count", F.lit(0)).cast("long")
    return out.select("true_class", "action", count.alias("count"), pct(count, F.col("_rows")).alias("pct"))


def missed_attacks(cube: DataFrame) -> DataFrame:
    """Attacks let through (ALLOW) per attack class and in total ('__all__')."""
    attacks = cube.filter(F.col("is_attack"))
    per = attacks.groupBy("true_class").agg(
        _sum_if(F.lit(True)).alias("attacks"), _sum_if(F.col("action") == "ALLOW").alias("allowed")
    )
    total = attacks.agg(
        _sum_if(F.lit(True)).alias("attacks"), _sum_if(F.col("action") == "ALLOW").alias("allowed")
    ).select(F.lit(ALL).alias("true_class"), "attacks", "allowed")
    both = per.unionByName(total)
    return both.select("true_class", "attacks", "allowed", pct(F.col("allowed"), F.col("attacks")).alias("allowed_pct"))


def policy_value(cube: DataFrame) -> DataFrame:
    """Total and mean reward of the logged actions per true class and overall ('__all__')."""
    rewarded = cube.withColumn("_r", reward("action", "is_attack") * F.col("n"))
    per = rewarded.groupBy("true_class").agg(F.sum("n").alias("rows"), F.sum("_r").alias("total_reward"))
    total = rewarded.agg(F.sum("n").alias("rows"), F.sum("_r").alias("total_reward")).select(
        F.lit(ALL).alias("true_class"), "rows", "total_reward"
    )
    both = per.unionByName(total).filter(F.col("rows").isNotNull())
    return both.select(
        "true_class",
        F.col("rows").cast("long").alias("rows"),
        F.col("total_reward").cast("double").alias("total_reward"),
        ratio(F.col("total_reward"), F.col("rows")).alias("mean_reward"),
    )


def evaluate_agent(cube: DataFrame) -> DataFrame:
    """One-row response-agent report with the policy verdict."""
    agg = cube.agg(
        _sum_if(F.lit(True)).alias("n"),
        _sum_if(_correct()).alias("correct"),
        _sum_if(F.col("is_attack")).alias("attacks"),
        _sum_if(F.col("is_attack") & (F.col("action") != "ALLOW")).alias("attacks_stopped"),
        _sum_if(~F.col("is_attack")).alias("benign"),
        _sum_if(~F.col("is_attack") & (F.col("action") != "ALLOW")).alias("benign_stopped"),
        *[_sum_if(F.col("action") == a).alias(f"_a{i}") for i, a in enumerate(ACTIONS)],
    )
    top_count = F.greatest(*[F.col(f"_a{i}") for i in range(len(ACTIONS))])
    # Most frequent action; equal counts go to the lowest action code.
    top_action = None
    for i, a in enumerate(ACTIONS):
        hit = F.col(f"_a{i}") == top_count
        top_action = F.when(hit, F.lit(a)) if top_action is None else top_action.when(hit, F.lit(a))
    recall = pct(F.col("attacks_stopped"), F.col("attacks"))
    fa = pct(F.col("benign_stopped"), F.col("benign"))
    top_pct = pct(top_count, F.col("n"))
    verdict = (
        F.when(top_pct > 90, F.lit("DEGENERATE"))
        .when((recall > 70) & (fa < 10), F.lit("HEALTHY"))
        .when(recall > 50, F.lit("PARTIALLY_LEARNED"))
        .otherwise(F.lit("WEAK"))
    )
    return agg.select(
        "n",
        pct(F.col("correct"), F.col("n")).alias("accuracy_pct"),
        recall.alias("attack_recall_pct"),
        fa.alias("false_alarm_pct"),
        top_action.alias("top_action"),
        top_pct.alias("top_action_pct"),
        verdict.alias("verdict"),
    )


def evaluate_detector(cube: DataFrame) -> DataFrame:
    """Long report (section, class, metric, value) of the whole evaluation job."""
    report = classification_report(cube)
    per_class = report.filter(~F.col("class").isin("accuracy", "macro avg", "weighted avg"))
    class_rows = per_class.select(
        F.lit("class").alias("section"),
        "class",
        F.explode(
            F.array(
                F.struct(F.lit("precision").alias("metric"), F.col("precision").alias("value")),
                F.struct(F.lit("recall").alias("metric"), F.col("recall").alias("value")),
                F.struct(F.lit("f1").alias("metric"), F.col("f1").alias("value")),
                F.struct(F.lit("support").alias("metric"), F.col("support").cast("double").alias("value")),
            )
        ).alias("m"),
    ).select("section", "class", "m.metric", "m.value")
    summary = report.filter(F.col("class").isin("accuracy", "macro avg", "weighted avg")).select(
        F.lit("class").alias("section"),
        F.lit(ALL).alias("class"),
        F.when(F.col("class") == "accuracy", F.lit("accuracy"))
        .when(F.col("class") == "macro avg", F.lit("macro_f1"))
        .otherwise(F.lit("weighted_f1"))
        .alias("metric"),
        F.when(F.col("class") == "accuracy", F.col("precision")).otherwise(F.col("f1")).alias("value"),
    )
    tier2 = _tier2_figures(cube).select(
        F.lit("tier2").alias("section"),
        F.lit(ALL).alias("class"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("metric"), F.col(src).cast("double").alias("value"))
                    for name, src in [
                        ("attacks", "attacks"),
                        ("missed_by_t1", "missed"),
                        ("caught_by_t2", "caught"),
                        ("past_both", "past_both"),
                        ("t2_catch_pct", "caught_pct"),
                        ("t2_false_alarm_pct", "fa_pct"),
                    ]
                ]
            )
        ).alias("m"),
    ).select("section", "class", "m.metric", "m.value")
    system = system_detection(cube).select(
        F.lit("system").alias("section"),
        F.lit(ALL).alias("class"),
        F.explode(
            F.array(
                F.struct(F.lit("detection_pct").alias("metric"), F.col("detection_pct").alias("value")),
                F.struct(F.lit("false_alarm_pct").alias("metric"), F.col("false_alarm_pct").alias("value")),
            )
        ).alias("m"),
    ).select("section", "class", "m.metric", "m.value")
    return class_rows.unionByName(summary).unionByName(tier2).unionByName(system)
