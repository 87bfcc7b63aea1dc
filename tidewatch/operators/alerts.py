"""Alert records and the console's views of the detection log.

An alert is an ORANGE or RED detection.  The alert log of the console keeps
only the newest 200; the console's counters, feed and timeline are small
views over the graded detections.  Every "latest N" view is a top-N by
(logged_at desc, detection_id desc), which Spark runs as a per-partition
top-N followed by a merge of at most N rows per partition; numbering the N
rows afterwards touches only those N rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.expressions import level_ordinal, pct, utc_text
from tidewatch.schema import ACTIONS, BENIGN, LEVELS

ALERT_LOG_CAPACITY = 200

ALERT_COLUMNS = [
    "detection_id", "logged_at", "alert_time", "alert_level", "threat_class", "confidence",
    "action", "anomaly_score", "subject",
]


def _newest_first() -> list[Column]:
    return [F.col("logged_at").desc(), F.col("detection_id").desc()]


def alert_subject(level: Column, threat_class: Column, action: Column) -> Column:
    """Mail subject of an alert: '[NIDS LEVEL] class detected — action: ACTION'."""
    return F.concat(
        F.lit("[NIDS "), level, F.lit("] "), threat_class, F.lit(" detected — action: "), action
    )


def alert_records(graded: DataFrame) -> DataFrame:
    """Every ORANGE or RED detection as an alert record (UTC text time, rounded figures, subject)."""
    alerts = graded.filter(F.col("alert_level").isin("ORANGE", "RED"))
    return alerts.select(
        "detection_id",
        "logged_at",
        utc_text("logged_at").alias("alert_time"),
        "alert_level",
        F.col("predicted_class").alias("threat_class"),
        F.bround("confidence", 4).alias("confidence"),
        "action",
        F.bround("anomaly_score", 4).alias("anomaly_score"),
        alert_subject(F.col("alert_level"), F.col("predicted_class"), F.col("action")).alias("subject"),
    )


def alert_incidents(graded: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """The alerts of each host as incidents: an alert at most ``gap_seconds`` after the one before it joins its incident.

    Two alerts within one span of that length always belong together, so alerts are first
    counted per host and span; only these counts are put in order, however busy a host is.
    Alerts without a time form one incident of their own per host.
    """
    gap, micros = gap_seconds * 10**6, F.unix_micros("logged_at")
    spans = (
        graded.filter(F.col("alert_level").isin("ORANGE", "RED"))
        .groupBy("host_id", F.floor(micros / gap).alias("span"))
        .agg(
            F.min("logged_at").alias("started_at"), F.max("logged_at").alias("ended_at"),
            F.count(F.lit(1)).alias("alerts"), F.count_if(F.col("alert_level") == "RED").alias("red"),
            F.count_if(F.col("action") == "ALLOW").alias("let_through"), F.collect_set("predicted_class").alias("classes"),
        )
    )
    in_order = Window.partitionBy("host_id").orderBy("span")
    pause = F.unix_micros("started_at") - F.lag(F.unix_micros("ended_at")).over(in_order)
    opened = spans.withColumn("opens", F.coalesce(pause > gap, F.lit(True)).cast("int"))
    return (
        opened.withColumn("incident", F.sum("opens").over(in_order)).groupBy("host_id", "incident")
        .agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
            *[F.sum(c).alias(c) for c in ("alerts", "red", "let_through")],
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("classes")))).alias("classes"),
        )
        .drop("incident")
    )


def newest(df: DataFrame, n: int, position_col: str = "position") -> DataFrame:
    """The ``n`` newest rows by (logged_at desc, detection_id desc), numbered 1..n."""
    top = df.orderBy(*_newest_first()).limit(n)
    # At most n rows: numbering them in one task is cheap.
    return top.withColumn(position_col, F.row_number().over(Window.orderBy(*_newest_first())).cast("int"))


def recent_alerts(alerts: DataFrame, limit: int = 50) -> DataFrame:
    """The first min(limit, 200) alerts newest first, with their 1-based position."""
    k = max(0, min(int(limit), ALERT_LOG_CAPACITY))
    return newest(alerts, k).select(
        "position", "detection_id", "alert_time", "alert_level", "threat_class", "confidence",
        "action", "anomaly_score",
    )


def alert_counts(alerts: DataFrame) -> DataFrame:
    """RED, ORANGE and total counts among the newest 200 alerts."""
    kept = alerts.orderBy(*_newest_first()).limit(ALERT_LOG_CAPACITY)
    return kept.agg(
        F.count_if(F.col("alert_level") == "RED").alias("red"),
        F.count_if(F.col("alert_level") == "ORANGE").alias("orange"),
        F.count(F.lit(1)).alias("total"),
    )


def live_feed(graded: DataFrame, labels: DataFrame, n: int = 100) -> DataFrame:
    """The console's packet table: the newest ``n`` detections with display texts.

    ``labels`` is (record_id, flow_label); only the n feed rows are joined.
    """
    top = newest(graded, n)
    # Cut the flow table down to the feed's records first (broadcast semi-join on ≤ n ids).
    wanted = labels.join(F.broadcast(top.select("record_id")), "record_id", "left_semi")
    linked = top.join(wanted, "record_id", "left")
    return linked.select(
        "position",
        "detection_id",
        F.coalesce(F.col("flow_label"), F.lit("UNKNOWN")).alias("true_label"),
        "predicted_class",
        F.concat(F.bround(F.col("confidence") * 100, 0).cast("long").cast("string"), F.lit("%")).alias("confidence_text"),
        F.when(F.col("anomalous"), F.lit("WARN")).otherwise(F.lit("OK")).alias("t2"),
        F.when(F.col("anomaly_score").isNull(), F.lit(""))
        .otherwise(F.format_string("%.3f", F.col("anomaly_score")))
        .alias("score_text"),
        "action",
        "alert_level",
        "processing_ms",
    )


def alert_timeline(graded: DataFrame, n: int = 100) -> DataFrame:
    """The newest ``n`` detections in time order (seq 1..n) with the level as an ordinal."""
    top = graded.orderBy(*_newest_first()).limit(n)
    seq = F.row_number().over(Window.orderBy("logged_at", "detection_id")).cast("int")
    return top.select(
        seq.alias("seq"),
        "detection_id",
        "logged_at",
        "alert_level",
        level_ordinal("alert_level").cast("int").alias("level_ordinal"),
    )


def threat_class_counts(graded: DataFrame, top: int = 8) -> DataFrame:
    """Threats per predicted class, the ``top`` largest (class ascending on ties), ranked."""
    counts = graded.filter(F.col("is_threat")).groupBy("predicted_class").agg(F.count(F.lit(1)).alias("threats"))
    order = [F.col("threats").desc(), F.col("predicted_class").asc()]
    best = counts.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "predicted_class", "threats")


def _zero_filled(counts: DataFrame, key: str, values: list[str]) -> DataFrame:
    grid = counts.sparkSession.range(1).select(F.explode(F.array(*[F.lit(v) for v in values])).alias(key))
    return grid.join(counts, key, "left").select(key, F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def level_counts(graded: DataFrame) -> DataFrame:
    """Detections per alert level, all four levels present."""
    return _zero_filled(graded.groupBy("alert_level").agg(F.count(F.lit(1)).alias("count")), "alert_level", LEVELS)


def action_counts(graded: DataFrame) -> DataFrame:
    """Detections per action, all four actions present."""
    return _zero_filled(graded.groupBy("action").agg(F.count(F.lit(1)).alias("count")), "action", ACTIONS)


def last_threat(graded: DataFrame) -> DataFrame:
    """The newest threat (none if no threat), BENIGN predictions shown as 'Anomaly (LEVEL)'."""
    top = graded.filter(F.col("is_threat")).orderBy(*_newest_first()).limit(1)
    shown = F.when(
        F.col("predicted_class") == F.lit(BENIGN), F.concat(F.lit("Anomaly ("), F.col("alert_level"), F.lit(")"))
    ).otherwise(F.col("predicted_class"))
    return top.select("detection_id", "logged_at", shown.alias("threat_class"), "confidence", "action", "alert_level")


def host_threat_summary(rated: DataFrame) -> DataFrame:
    """Per host: detections, threats, RED/ORANGE counts, peak rolling rate, first and last seen.

    ``rated`` is graded detections with a ``rate`` column.  Busiest hosts first.
    """
    per_host = rated.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("detections"),
        F.count_if(F.col("is_threat")).alias("threats"),
        F.count_if(F.col("alert_level") == "RED").alias("red"),
        F.count_if(F.col("alert_level") == "ORANGE").alias("orange"),
        F.max("rate").alias("peak_rate"),
        F.min("logged_at").alias("first_seen"),
        F.max("logged_at").alias("last_seen"),
    )
    return per_host.orderBy(F.col("detections").desc(), F.col("host_id").asc())


def kpis(graded: DataFrame) -> DataFrame:
    """packets, threats, threat share and mean latency (0 when empty)."""
    agg = graded.agg(
        F.count(F.lit(1)).alias("packets"),
        F.count_if(F.col("is_threat")).alias("threats"),
        F.avg("processing_ms").alias("_lat"),
    )
    return agg.select(
        "packets", "threats", pct(F.col("threats"), F.col("packets")).alias("threat_pct"),
        F.coalesce("_lat", F.lit(0.0)).alias("mean_latency_ms"),
    )
