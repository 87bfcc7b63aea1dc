"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into equal cells; every shard owns the cells that follow its
virtual nodes.  A row belongs to the cell of its key's hash and goes to the
cell's shard, unless that shard is full: then it continues clockwise to the
next virtual node whose shard has room.  Only counts per cell are needed to
decide how far each shard reaches into each cell, so the decision works on a
table whose size is fixed by the ring, whatever the number of rows.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.tables import corpus_table

RING_BITS = 12
VIRTUAL_NODES = 64


def ring_owners(shards: int, virtual_nodes: int = VIRTUAL_NODES, ring_bits: int = RING_BITS) -> list[int]:
    """The shard of each ring cell: that of the first virtual node at or after it, clockwise.

    Adding a shard only adds nodes, so a cell changes hands only to the new shard.
    """
    cells = 1 << ring_bits
    nodes: dict[int, tuple[int, int]] = {}
    for shard in range(shards):
        for i in range(virtual_nodes):
            digest = zlib.crc32(f"shard {shard} node {i}".encode())
            cell, order = digest >> (32 - ring_bits), digest
            nodes[cell] = min(nodes.get(cell, (order, shard)), (order, shard))
    owners, owner = [0] * cells, nodes[min(nodes)][1]
    for cell in reversed(range(cells)):
        owner = nodes[cell][1] if cell in nodes else owner
        owners[cell] = owner
    return owners


def place_cells(counts: list[int], owners: list[int], capacity: list[int]) -> list[dict[str, int]]:
    """Which rows of each cell go to which shard, in the order of their rank in the cell.

    Every cell first offers its rows to its own shard; what does not fit moves one
    owner clockwise per turn.  Returns pieces (cell, first, last, shard, slot): ranks
    ``first`` to ``last - 1`` of the cell take the slots from ``slot`` on.
    """
    if sum(capacity) < sum(counts):
        raise ValueError("the shards cannot hold all rows")
    cells = len(counts)
    after = list(range(1, cells)) + [0]
    for cell in reversed(range(2 * cells)):
        cell, following = cell % cells, (cell + 1) % cells
        after[cell] = following if owners[following] != owners[cell] else after[following]
    used = [0] * len(capacity)
    pieces = []
    waiting = [(cell, cell, 0, n) for cell, n in enumerate(counts) if n]
    while waiting:
        moved = []
        for cell, at, first, last in waiting:
            shard = owners[at]
            taken = min(last - first, capacity[shard] - used[shard])
            if taken:
                pieces.append({"cell": cell, "first": first, "last": first + taken, "shard": shard, "slot": used[shard]})
                used[shard] += taken
            if first + taken < last:
                moved.append((cell, after[at], first + taken, last))
        waiting = moved
    return pieces


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (0, 1, 2 ... within the shard).

    Shard sizes differ by one row at most.  Equal rows are counted together before
    they are ranked, so a row that repeats any number of times makes no large group;
    rows with a null key share one place on the ring and spill over like all others.
    An empty table gives an empty result.
    """
    spark, columns = rows.sparkSession, rows.columns
    place = F.xxhash64(F.col(key))
    cell = F.shiftrightunsigned(place, 64 - RING_BITS).cast("int")
    order = Window.partitionBy("_cell").orderBy("_place", *columns).rowsBetween(Window.unboundedPreceding, 0)
    counted = (
        rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
        .withColumns({"_place": place, "_cell": cell})
    )
    counts = dict(counted.groupBy("_cell").agg(F.sum("_copies")).collect())  # a row for each ring cell at most
    counts = [counts.get(c, 0) for c in range(1 << RING_BITS)]
    total = sum(counts)
    capacity = [total // shards + (s < total % shards) for s in range(shards)]
    pieces = json.dumps(place_cells(counts, ring_owners(shards), capacity))
    schema = "array<struct<cell:int,first:bigint,last:bigint,shard:int,slot:bigint>>"
    reach = spark.range(1).select(F.inline(F.from_json(F.lit(pieces), schema)))
    ranked = (
        counted.withColumn("_end", F.sum("_copies").over(order))
        .withColumn("_rank", F.explode(F.sequence(F.col("_end") - F.col("_copies"), F.col("_end") - 1)))
    )
    inside = (F.col("_cell") == F.col("cell")) & (F.col("_rank") >= F.col("first")) & (F.col("_rank") < F.col("last"))
    return ranked.join(F.broadcast(reach), inside).select(  # a few pieces for each ring cell
        *columns, "shard", (F.col("slot") + F.col("_rank") - F.col("first")).alias("slot")
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """All documents in ``shards`` shards of equal row counts, with their sizes and checksums.

    A null text counts as empty: size 8 and checksum 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = corpus_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(rows, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
