"""Order-dependent operators that never put a whole group into one task.

Capture files, hosts and the whole log are ordered sequences, and one file or
one host may hold a large share of all rows.  A window partitioned by that key
would send the whole group to one task, so these operators work on a global
range partitioning instead:

* :func:`rank_within` numbers the rows of each key group in order.  Rows are
  range-partitioned on (key, order) and sorted inside each partition; a small
  table of per-(partition, key) counts gives each partition's offset, so the
  position of a row is its local position plus the rows of the same key in
  earlier partitions.  Work per task is bounded by the partition size, not by
  the group size.
* :func:`with_bounded_windows` evaluates ROWS frames with a bounded number of
  preceding rows (rolling means, lags) per key: rows are cut into fixed-size
  blocks of their rank and each block also receives a copy of the last rows
  of the block before it (a halo), so every frame is complete inside one block.
* :func:`exact_quantiles` gives exact linearly interpolated percentiles from an
  approximate sketch plus one bounded pass over the few rows between two
  bracketing values.
* :func:`sample_exact` draws exactly n rows uniformly without replacement by a
  seeded hash, touching only about n candidate rows after one filter pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.session import reliable_checkpoint

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits.


TARGET_PARTITION_BYTES = 16 * 1024 * 1024
BLOCK_ROWS = 100_000


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    """Range partitions for ``df``: about 16 MB of estimated input each.

    The estimate rests on compressed files; sorted in memory, rows take several times that.
    The estimate is the optimizer's size statistic of the plan; the count is
    kept between 1 and four times the session's shuffle partitions, so tiny
    inputs do not pay for hundreds of empty tasks and large ones spread out.
    """
    if num_partitions:
        return num_partitions
    shuffle = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return shuffle
    return max(1, min(4 * shuffle, -(-size // TARGET_PARTITION_BYTES)))


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    out = left.join(right, cond, "inner")
    for k in keys:
        out = out.drop(right[k])
    return out


def _ranged(df: DataFrame, keys: Sequence[str], order: Sequence[str], num_partitions: int | None) -> DataFrame:
    """Rows range-partitioned and sorted on (keys, order) with partition id and local position.

    Checkpointed so that the partition-local positions are fixed even if a
    task is re-run after an executor loss.
    """
    cols = [*keys, *order]
    parts = _partitions(df, num_partitions)
    pid = F.spark_partition_id().cast("long")
    ranged = (
        df.repartitionByRange(parts, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_pid", pid)
        .withColumn("_loc", F.monotonically_increasing_id() - F.shiftleft(pid, _LOCAL_BITS))
    )
    return reliable_checkpoint(ranged)


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rank_col: str = "rank",
    count_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row in its ``keys`` group by ``order``.

    ``order`` must be a total order inside a group (end it with a unique id).
    With ``count_col`` the group's row count is attached as well.  An empty
    ``keys`` numbers the whole table.
    """
    ranged = _ranged(df, keys, order, num_partitions)
    stats = ranged.groupBy("_pid", *keys).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_loc").alias("_first")
    )
    # At most (partitions + groups) rows: partition offsets per group.
    by_key = Window.partitionBy(*keys) if keys else Window.partitionBy()
    stats = stats.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_cnt").over(by_key.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    if count_col:
        stats = stats.withColumn(count_col, F.sum("_cnt").over(by_key))
    out = _join_null_safe(ranged, stats, ["_pid", *keys])
    out = out.withColumn(rank_col, F.col("_loc") - F.col("_first") + F.col("_offset") + F.lit(1))
    return out.drop("_pid", "_loc", "_cnt", "_first", "_offset")


def max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the largest ``value`` among earlier rows of the same key group (null if none).

    A prefix maximum over an ordered group without a single-task window: the
    running maximum inside each range partition, combined with the maximum of
    the same group in earlier partitions.
    """
    ranged = _ranged(df, keys, order, num_partitions)
    local = ranged.withColumn(
        "_local_max",
        F.max(value).over(
            Window.partitionBy("_pid", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    stats = ranged.groupBy("_pid", *keys).agg(F.max(value).alias("_part_max"))
    by_key = Window.partitionBy(*keys) if keys else Window.partitionBy()
    stats = stats.withColumn(
        "_carry", F.max("_part_max").over(by_key.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    ).drop("_part_max")
    out = _join_null_safe(local, stats, ["_pid", *keys])
    return out.withColumn(out_col, F.greatest("_local_max", "_carry")).drop("_pid", "_loc", "_local_max", "_carry")


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over the rows of the same key group up to and including this one.

    As in :func:`max_before`, each range partition sums its own rows and the sums of
    earlier partitions are added, so a large group spreads over many tasks.
    """
    ranged = _ranged(df, keys, order, num_partitions)
    local = ranged.withColumn(
        "_local_sum",
        F.sum(value).over(Window.partitionBy("_pid", *keys).orderBy("_loc").rowsBetween(Window.unboundedPreceding, 0)),
    )
    by_key = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = ranged.groupBy("_pid", *keys).agg(F.sum(value).alias("_part_sum"))
    stats = stats.withColumn("_carry", F.coalesce(F.sum("_part_sum").over(by_key), F.lit(0))).drop("_part_sum")
    out = _join_null_safe(local, stats, ["_pid", *keys])
    return out.withColumn(out_col, F.col("_local_sum") + F.col("_carry")).drop("_pid", "_loc", "_local_sum", "_carry")


def with_bounded_windows(
    ranked: DataFrame,
    keys: Sequence[str],
    rank_col: str,
    halo: int,
    compute: Callable[[DataFrame, Window], DataFrame],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Evaluate window columns whose frames reach at most ``halo`` rows back.

    ``compute(df, w)`` adds the window columns using ``w`` (partitioned by the
    keys and a block number, ordered by rank).  Each block gets a copy of the
    last ``halo`` rows of the previous block, the copies are dropped afterwards,
    so results equal a plain per-key window while no task holds more than
    ``block_rows + halo`` rows.
    """
    if block_rows < halo:
        raise ValueError("block_rows must be at least the halo size")
    r0 = F.col(rank_col) - F.lit(1)
    block = F.floor(r0 / F.lit(block_rows)).cast("long")
    in_halo = (r0 % F.lit(block_rows)) >= F.lit(block_rows - halo)
    exploded = ranked.withColumn("_home", block).withColumn(
        "_block", F.explode(F.when(in_halo, F.array(block, block + F.lit(1))).otherwise(F.array(block)))
    )
    w = Window.partitionBy(*keys, "_block").orderBy(rank_col)
    out = compute(exploded, w)
    return out.filter(F.col("_block") == F.col("_home")).drop("_block", "_home")


def rolling_mean(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    preceding: int,
    out_col: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Mean of ``value`` over the current row and up to ``preceding`` earlier rows per key."""
    ranked = rank_within(df.withColumn("_value", value), keys, order, "_rank")

    def compute(part: DataFrame, w: Window) -> DataFrame:
        return part.withColumn(out_col, F.avg("_value").over(w.rowsBetween(-preceding, 0)))

    out = with_bounded_windows(ranked, keys, "_rank", preceding, compute, block_rows)
    return out.drop("_value", "_rank")


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float], accuracy: int = 100_000) -> list[float | None]:
    """Exact linearly interpolated quantiles (continuous quantile) of ``col``.

    Position (n−1)·p between the sorted non-null values.  A percentile sketch
    brackets each needed order statistic; one pass counts the rows below each
    bracket and one pass ranks only the rows inside the brackets, about
    4·n/accuracy rows per quantile.  Only a few scalars reach the driver.
    """
    from pyspark import StorageLevel

    values = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    # Three passes read the values: keep the one column in memory (spilling to disk) meanwhile.
    values = values.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _exact_quantiles(values, probs, accuracy)
    finally:
        values.unpersist()


def _exact_quantiles(values: DataFrame, probs: Sequence[float], accuracy: int) -> list[float | None]:
    eps = 1.0 / accuracy
    margin = 3.0 * eps
    for _attempt in range(4):
        lows = [max(0.0, p - margin) for p in probs]
        highs = [min(1.0, p + margin) for p in probs]
        row = values.agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("v", lows + highs, accuracy).alias("b"),
            F.min("v").alias("lo"),
            F.max("v").alias("hi"),
        ).first()
        n = row["n"]
        if not n:
            return [None for _ in probs]
        bounds = row["b"]
        k = len(probs)
        brackets = []
        for i, p in enumerate(probs):
            a = bounds[i] if lows[i] > 0 else row["lo"]
            b = bounds[k + i] if highs[i] < 1 else row["hi"]
            pos = (n - 1) * p
            brackets.append((a, b, int(math.floor(pos)), int(math.ceil(pos)), pos - math.floor(pos)))
        below = values.agg(
            *[F.count_if(F.col("v") < F.lit(a)).alias(f"lt{i}") for i, (a, *_r) in enumerate(brackets)],
            *[F.count_if(F.col("v") <= F.lit(b)).alias(f"le{i}") for i, (_a, b, *_r) in enumerate(brackets)],
        ).first()
        ok = all(below[f"lt{i}"] <= lo_r and below[f"le{i}"] >= hi_r + 1 for i, (_a, _b, lo_r, hi_r, _f) in enumerate(brackets))
        if ok:
            break
        margin *= 8
    else:
        brackets = [(row["lo"], row["hi"], *b[2:]) for b in brackets]
        below = {f"lt{i}": 0 for i in range(len(brackets))}
    tags = F.array(*[
        F.when((F.col("v") >= F.lit(a)) & (F.col("v") <= F.lit(b)), F.lit(i))
        for i, (a, b, *_r) in enumerate(brackets)
    ])
    inside = values.select("v", F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("t"))
    wanted = []
    for i, (_a, _b, lo_r, hi_r, _f) in enumerate(brackets):
        base = below[f"lt{i}"]
        wanted.append((i, lo_r - base + 1))
        wanted.append((i, hi_r - base + 1))
    picked_rank = F.row_number().over(Window.partitionBy("t").orderBy("v"))
    want = F.array(*[F.struct(F.lit(i).alias("t"), F.lit(r).alias("r")) for i, r in wanted])
    rows = (
        inside.withColumn("r", picked_rank)
        .filter(F.array_contains(want, F.struct(F.col("t").cast("int").alias("t"), F.col("r").cast("int").alias("r"))))
        .select("t", "r", "v")
        .collect()
    )
    found = {(int(r["t"]), int(r["r"])): r["v"] for r in rows}
    result = []
    for i, (_a, _b, lo_r, hi_r, frac) in enumerate(brackets):
        base = below[f"lt{i}"]
        v_lo = found[(i, lo_r - base + 1)]
        v_hi = found[(i, hi_r - base + 1)]
        result.append(v_lo + (v_hi - v_lo) * frac)
    return result


def uniform_hash(id_col: str, seed: int) -> Column:
    """A reproducible uniform number in [0, 1) from a row id and a seed."""
    h = F.xxhash64(F.col(id_col).cast("long"), F.lit(int(seed)))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def sample_exact(df: DataFrame, n: int, seed: int, id_col: str) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, uniform without replacement, reproducible per seed.

    Rows are ordered by a seeded hash of ``id_col`` (unique per row) and the
    first n are kept.  A filter pass keeps only rows whose hash falls below a
    cut expected to pass about n + 6·sqrt(n) rows; only those are ranked.
    """
    total = df.count()
    if total <= n:
        return df
    if n <= 0:
        return df.limit(0)
    keyed = df.withColumn("_u", uniform_hash(id_col, seed))
    cut = min(1.0, (n + 6.0 * math.sqrt(n) + 10.0) / total)
    while True:
        candidates = keyed.filter(F.col("_u") < F.lit(cut))
        if cut >= 1.0 or candidates.count() >= n:
            break
        cut = min(1.0, cut * 2.0)
    ranked = rank_within(candidates, [], ["_u", id_col], "_r")
    return ranked.filter(F.col("_r") <= F.lit(n)).drop("_u", "_r")
