"""Nearest neighbours by inner product, found with a forest of random-projection trees.

Every tree splits the vectors again and again at the median of their projections on a
random direction, so that each leaf holds vectors that lie together.  A query walks all
trees through one priority queue: whichever branch it misses by the least comes next,
in whatever tree.  The vectors of the leaves it reaches are then compared exactly.

The trees are fitted on a bounded sample; every vector is indexed.  How many leaves a
query visits is measured on that sample: as few as give the wanted recall there.  In data
without clusters that is most of them, in clustered data a few.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.shipping import ship_with_tasks
from tidewatch.llm.similarity_join import grouped
from tidewatch.llm.tables import corpus_table, saved

ship_with_tasks(__name__)

NEIGHBOURS = 20
TREES = 3
# A leaf has about so many vectors at most.  Comparing a query with some thousand vectors at once costs less than
# sending it to more leaves.  Smaller tables get FEWEST_SPLITS levels, so that they are searched in part, too.
LEAF_ROWS, FEWEST_SPLITS = 16384, 4
# The trees are fitted on so many vectors at most, and the number of leaves to visit on so many queries of these.
SAMPLE_ROWS, SAMPLE_QUERIES, LEAST_SAMPLE_PER_LEAF = 16384, 300, 16
RECALL = 0.96
# Vectors and queries that are compared in one piece; larger leaves are cut into several.
CELL_ROWS, CELL_QUERIES, QUERIES_AT_ONCE = 8192, 8192, 256

_HITS = "query_id bigint, vec_id bigint, score double"


@dataclass
class Forest:
    """Trees whose inner nodes stand in level order: one direction and one border for each.

    Vectors get one more component that brings all to the length ``reach``; then the largest
    inner product with a query is also the smallest distance.
    """

    directions: np.ndarray  # trees x nodes x (components + 1)
    borders: np.ndarray  # trees x nodes
    depth: int
    reach: float
    least: int  # so many vectors at least must lie in the leaves that a query visits in one of the trees
    held: np.ndarray  # vectors of the sample in each leaf
    visits: int = 1

    @property
    def leaves(self) -> int:
        return 1 << self.depth

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.reach**2 - (vectors**2).sum(1), 0))
        return np.column_stack([vectors, rest])

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree; leaves are numbered through all trees."""
        lifted, out = self.lifted(vectors), np.zeros((len(vectors), len(self.borders)), np.int32)
        for tree, (directions, borders) in enumerate(zip(self.directions, self.borders)):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                side = np.einsum("ij,ij->i", lifted, directions[node]) > borders[node]
                node = 2 * node + 1 + side
            out[:, tree] = node - (self.leaves - 1) + tree * self.leaves
        return out

    def misses(self, queries: np.ndarray) -> np.ndarray:
        """How far each query lies beyond the border of each node: queries x trees x nodes."""
        scaled = queries * (self.reach / np.sqrt((queries**2).sum(1, keepdims=True)))
        return np.einsum("qc,tnc->qtn", scaled, self.directions[:, :, :-1], optimize=True) - self.borders

    def search(self, misses: np.ndarray, visits: int) -> list[int]:
        """The first ``visits`` leaves for one query, over all trees; more only if these hold too few vectors."""
        queue = [(0.0, tree, 0) for tree in range(len(misses))]
        found: list[int] = []
        inner, met = self.leaves - 1, [0] * len(misses)
        while queue and (len(found) < visits or max(met) < self.least):
            missed, tree, node = heapq.heappop(queue)
            while node < inner:
                beyond = misses[tree, node]
                near = 2 * node + 1 + (beyond > 0)
                heapq.heappush(queue, (max(missed, abs(beyond)), tree, 4 * node + 3 - near))
                node = near
            found.append(node - inner + tree * self.leaves)
            met[tree] += self.held[found[-1]]
        return found


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def fit_forest(sample: np.ndarray, rows: int, reach: float, neighbours: int, trees: int, leaf_rows: int) -> Forest:
    """A forest for ``rows`` vectors, of which ``sample`` are some."""
    rng = np.random.default_rng(7)
    depth = 0
    while (rows >> depth > leaf_rows or depth < FEWEST_SPLITS) and len(sample) >> depth > LEAST_SAMPLE_PER_LEAF:
        depth += 1
    nodes = (1 << depth) - 1
    forest = Forest(
        np.zeros((trees, nodes, sample.shape[1] + 1)), np.zeros((trees, nodes)), depth, reach, neighbours + 1, np.zeros(trees << depth, int)
    )
    lifted = forest.lifted(sample)
    for tree in range(trees):
        parts = [np.arange(len(sample))]
        for node in range(nodes):
            part = parts[node]
            one, other = lifted[rng.choice(part, 2)] if len(part) else lifted[:2]
            direction = one - other if (one != other).any() else rng.standard_normal(len(one))
            direction /= np.linalg.norm(direction)
            projected = lifted[part] @ direction
            border = float(np.median(projected)) if len(part) else 0.0
            forest.directions[tree, node], forest.borders[tree, node] = direction, border
            parts += [part[projected <= border], part[projected > border]]
    forest.held = np.bincount(forest.places(sample).ravel(), minlength=trees << depth)
    forest.visits = needed_visits(forest, sample, rows, neighbours)
    return forest


def needed_visits(forest: Forest, sample: np.ndarray, rows: int, neighbours: int) -> int:
    """How many leaves a query must visit to meet RECALL of its nearest, as measured on the sample."""
    queries = sample[: SAMPLE_QUERIES]
    nearest = min(-(-neighbours * len(sample) // rows) + 1, len(sample))  # with the query itself
    truth = np.argsort(-(queries @ sample.T), axis=1)[:, :nearest]
    places, misses, every = forest.places(sample), forest.misses(queries), forest.leaves * len(forest.borders)
    met = np.zeros(every + 1)
    for i, near in enumerate(truth):
        turn = np.empty(every, np.int64)
        turn[forest.search(misses[i], every)] = np.arange(1, every + 1)
        met += np.bincount(turn[places[near[near != i]]].min(1), minlength=every + 1)
    return int(np.searchsorted(np.cumsum(met), RECALL * met.sum())) or 1


def with_leaves(vectors: DataFrame, forest: Forest, searching: bool) -> DataFrame:
    """``vectors`` (vec_id, embedding) with the leaves that hold them or, when ``searching``, those that they visit."""
    shared = vectors.sparkSession.sparkContext.broadcast(forest)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            data = matrix(batch.column("embedding"))
            if searching:
                leaves = [trees.search(m, trees.visits) for at in range(0, len(data), 256) for m in trees.misses(data[at : at + 256])]
            else:
                leaves = trees.places(data).tolist()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int32()))], ["vec_id", "embedding", "leaves"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInArrow(add, f"vec_id bigint, embedding {kind}, leaves array<int>")


def compare_cells(neighbours: int):
    """For each query of a cell, the nearest of the cell's vectors with their exact inner products."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in grouped(batches, "cell"):
            cell, asks, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("cell", "asks", "vec_id"))
            data = matrix(batch.column("embedding"))
            starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
            for start, end in zip(starts, np.r_[starts[1:], len(cell)]):
                split = start + int(np.searchsorted(asks[start:end], True))
                if start < split < end:
                    yield from nearest_of(data[start:split], ids[start:split], data[split:end], ids[split:end], neighbours)

    return compare


def nearest_of(
    vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, neighbours: int
) -> Iterator[pa.RecordBatch]:
    """The ``neighbours`` nearest of ``vectors`` for each query; equal vectors get equal scores."""
    keep = min(neighbours, len(vectors))
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        some = queries[at : at + QUERIES_AT_ONCE]
        rough = some @ vectors.T
        last = np.partition(rough, len(vectors) - keep, axis=1)[:, len(vectors) - keep]
        hits = []
        for i, (query, scores) in enumerate(zip(some, rough)):
            # The matrix product may differ in the last digits between equal vectors; sums row by row don't.
            near = np.flatnonzero(scores >= last[i] - 1e-9 * (1 + abs(last[i])))
            exact = (vectors[near] * query).sum(1)
            order = np.lexsort((ids[near], -exact))[:keep]
            hits.append((np.full(len(order), query_ids[at + i]), ids[near][order], exact[order]))
        columns = [np.concatenate(c) for c in zip(*hits)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the vectors that can be compared, one for each id."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(~bad & some)
    length = whole.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    whole = whole.where(F.size("embedding") == (length["n"] if length else 0))
    return whole.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min("embedding").alias("embedding"))


def nearest_neighbours(
    vectors: DataFrame, asking: Column, neighbours: int = NEIGHBOURS, trees: int = TREES, leaf_rows: int = LEAF_ROWS
) -> DataFrame:
    """The nearest other ``vectors`` (vec_id, embedding) of each one for which ``asking`` holds.

    Returns query_id, rank (from 1), vec_id and score, the inner product in double precision;
    equal scores are ordered by vec_id.  Other columns are not read.  Vectors that are null, zero,
    or hold null or non-finite components take no part, nor do those of another length than most.
    A vec_id that repeats counts once, with its smallest vector.  An empty table gives an empty result.

    Of equal vectors, only as many as a result can hold are indexed, those with the smallest ids.
    """
    spark = vectors.sparkSession
    rows = saved(usable(vectors), "vectors")
    alike = Window.partitionBy("embedding").orderBy("vec_id")
    points = rows.withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= neighbours + 1).drop("copy")
    total, reach = rows.agg(
        F.count(F.lit(1)), F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    ).first()
    if not total:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    sample = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()
    forest = fit_forest(matrix(sample.column(0)), total, float(np.sqrt(reach)), neighbours, trees, leaf_rows)

    placed = saved(with_leaves(points, forest, False), "placed-vectors")
    visits = saved(with_leaves(rows.where(asking), forest, True), "visited-leaves")

    def per_leaf(table: DataFrame, pieces: str, size: int) -> DataFrame:
        leaf = F.explode("leaves").alias("leaf")
        return table.select(leaf).groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(pieces))

    # One row for each leaf of the forest, whose size the sample bounds.
    cuts = F.broadcast(per_leaf(placed, "blocks", CELL_ROWS).join(per_leaf(visits, "parts", CELL_QUERIES), "leaf"))

    def dealt(table: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        """Each row goes to one piece of its own side and meets all pieces of the other."""
        at = {own: F.pmod(F.xxhash64("vec_id"), F.col(own)), other: F.explode(F.sequence(F.lit(0), F.col(other) - 1))}
        table = table.withColumn("leaf", F.explode("leaves")).join(cuts, "leaf")
        table = table.select("vec_id", "embedding", "leaf", at[own].alias("mine"), at[other].alias("theirs"))
        block, part = ("theirs", "mine") if asks else ("mine", "theirs")
        cell = F.shiftleft(F.col("leaf").cast("bigint"), 40) + F.shiftleft(F.col(block).cast("bigint"), 20) + F.col(part)
        return table.select(cell.alias("cell"), F.lit(asks).alias("asks"), "vec_id", "embedding")

    cells = dealt(placed, "blocks", "parts", False).union(dealt(visits, "parts", "blocks", True))
    hits = cells.repartition("cell").sortWithinPartitions("cell", "asks", "vec_id").mapInArrow(compare_cells(neighbours + 1), _HITS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        hits.where("query_id <> vec_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for each whose id is divisible by 20."""
    return nearest_neighbours(corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
