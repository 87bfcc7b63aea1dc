"""The detector's KEY=VALUE settings file, one row per line and version.

``detector_config`` turns every version into one typed row (operating
percentile, anomaly threshold, BENIGN index) plus its validity interval, which
is what the grading jobs join on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.schema import KEY_BENIGN_INDEX, KEY_PERCENTILE, KEY_THRESHOLD


def parse_setting_lines(settings: DataFrame) -> DataFrame:
    """(config_version, written_at, line_no, key, value) for every KEY=VALUE line.

    Lines are trimmed; blank and '#' comment lines are skipped; a line splits
    at its first '='; key and value are trimmed.
    """
    line = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    eq = F.instr(line, "=")
    return (
        settings.withColumn("_line", line)
        .filter((F.length("_line") > 0) & ~F.col("_line").startswith("#") & (F.instr("_line", "=") > 0))
        .select(
            "config_version",
            "written_at",
            "line_no",
            F.regexp_replace(F.substring(F.col("_line"), F.lit(1), eq - 1), r"^\s+|\s+$", "").alias("key"),
            F.regexp_replace(F.expr("substring(_line, instr(_line, '=') + 1)"), r"^\s+|\s+$", "").alias("value"),
        )
    )


def detector_config(settings: DataFrame) -> DataFrame:
    """One typed row per settings version.

    Within a version the line with the highest line_no wins for a repeated key;
    unknown keys are ignored; a missing key gives null.  threshold is rounded
    to 6 decimals (half away from zero) because that is the precision the
    detector stores and compares with.  valid_to is the next version's
    written_at (null for the latest).  The settings table is a handful of rows
    and does not grow with the data.
    """
    lines = parse_setting_lines(settings).filter(
        F.col("key").isin(KEY_PERCENTILE, KEY_THRESHOLD, KEY_BENIGN_INDEX)
    )
    latest = lines.groupBy("config_version", "key").agg(
        F.max_by("value", "line_no").alias("value"), F.first("written_at").alias("written_at")
    )
    versions = settings.groupBy("config_version").agg(F.min("written_at").alias("written_at"))
    wide = latest.groupBy("config_version").agg(
        *[F.max(F.when(F.col("key") == k, F.col("value"))).alias(k) for k in (KEY_PERCENTILE, KEY_THRESHOLD, KEY_BENIGN_INDEX)]
    )
    # A fixed-size table of versions: a single ordered window over it is cheap.
    order = Window.orderBy("written_at", "config_version")
    return (
        versions.join(wide, "config_version", "left")
        .select(
            F.col("config_version"),
            F.col("written_at"),
            F.lead("written_at").over(order).alias("valid_to"),
            F.col(KEY_PERCENTILE).try_cast("double").try_cast("int").alias("percentile"),
            F.round(F.col(KEY_THRESHOLD).try_cast("double"), 6).alias("threshold"),
            F.col(KEY_BENIGN_INDEX).try_cast("double").try_cast("int").alias("benign_index"),
        )
    )


def settings_lines(version: int, written_at, percentile: int, threshold: float, benign_index: int) -> list[tuple]:
    """Rows of a new settings version in the table's (version, written_at, line_no, line) layout."""
    return [
        (version, written_at, 1, f"{KEY_PERCENTILE}={percentile}"),
        (version, written_at, 2, f"{KEY_THRESHOLD}={threshold:.6f}"),
        (version, written_at, 3, f"{KEY_BENIGN_INDEX}={benign_index}"),
    ]
