"""Documents grouped by the Jaccard similarity of their word shingles.

Two sets that are similar enough must share one of their first tokens in any
order of all tokens.  Each order in turn splits the documents further: within the
groups found so far, those sharing a first token, and whose sketches allow the
required overlap, stay together.  What every order leaves in one group is
verified on the whole sets.  Popular tokens come last in each order, so passages
that many documents share rarely bring them together.

Documents with equal sets are one class throughout, and the steps return trees
of links and never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.shipping import ship_with_tasks
from tidewatch.llm.components import connect
from tidewatch.llm.shingles import ShingleHasher, mix, text_chunks
from tidewatch.llm.tables import corpus_table, if_small, saved

ship_with_tasks(__name__)

ORDERS = 2
# Token classes of a sketch, and those added for sets of more than LONG tokens.
SKETCH, FINE, LONG = 64, 256, 1000
# Tokens counted together before those seen once are set aside.
COUNTED_TOGETHER = 2_000_000
# A token in so many documents is popular; only so many of the most popular are told apart from the rest.
POPULAR, MOST_POPULAR = 32, 1 << 18
# Sets, and tokens of sets, that fill a block; the sets of a block are verified together.
BLOCK_SETS, BLOCK_TOKENS = 1000, 4_000_000
# Sets that share a first token and whose sketches are compared together; more of them are dealt to blocks.
BUCKET_SETS = 20_000


def sketches(sets: list[np.ndarray]) -> list[bytes]:
    """How many tokens of each set fall into each class, up to 255; long sets are counted in finer classes, too."""

    def counts(s: np.ndarray, classes: int) -> bytes:
        found = np.bincount((s & np.uint64(classes - 1)).astype(np.int64), minlength=classes)
        return np.minimum(found, 255).astype(np.uint8).tobytes()

    return [counts(s, SKETCH) + (counts(s, FINE) if len(s) > LONG else b"") for s in sets]


class Sketches:
    """Tells which sets may be similar enough, by an upper bound of what they share."""

    def __init__(self, n: np.ndarray, raw: list[bytes], percent: int):
        self.n, self.percent = n, percent
        self.coarse = np.frombuffer(b"".join(r[:SKETCH] for r in raw), np.uint8).reshape(-1, SKETCH)
        self.fine = {i: np.frombuffer(r, np.uint8, offset=SKETCH) for i, r in enumerate(raw) if len(r) > SKETCH}

    def enough(self, n: np.ndarray, m: np.ndarray, apart: np.ndarray) -> np.ndarray:
        shared = np.minimum((n + m - apart) // 2, np.minimum(n, m))
        return 100 * shared >= self.percent * (n + m - shared)

    def allow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of set numbers (a, b), or one a and many b."""
        apart = np.abs(self.coarse[a].astype(np.int16) - self.coarse[b]).sum(-1)
        allowed = self.enough(self.n[a], self.n[b], apart)
        for k in np.flatnonzero(allowed) if self.fine else ():
            i, j = int(a if np.ndim(a) == 0 else a[k]), int(b[k])
            if i in self.fine and j in self.fine:
                allowed[k] = self.enough(self.n[i], self.n[j], np.abs(self.fine[i].astype(np.int16) - self.fine[j]).sum())
        return allowed


def first_tokens(tokens: np.ndarray, order: int, percent: int, popular: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The first tokens of a set under an order, of which a similar set has at least one, too."""
    rank = mix(tokens ^ np.uint64(0x5851F42D4C957F2D * (order + 1) & (1 << 64) - 1)) >> np.uint64(24)
    names, levels = popular
    if len(names):
        at = np.minimum(np.searchsorted(names, tokens), len(names) - 1)
        rank = rank + np.where(names[at] == tokens, levels[at], 0).astype(np.uint64) * np.uint64(1 << 40)
    n = len(tokens)
    keep = n - -(-percent * n // 100) + 1
    return tokens[np.argpartition(rank, keep - 1)[:keep]] if keep < n else tokens


def components_of(near: Callable[[int, np.ndarray], np.ndarray], n: int) -> np.ndarray:
    """The first member of each member's component; ``near(i, others)`` tells which of the others i is linked with."""
    leader, left = np.full(n, -1), np.arange(n)
    while len(left):
        start, front = left[0], [left[0]]
        left = left[1:]
        leader[start] = start
        while front and len(left):
            found = near(front.pop(), left)
            leader[left[found]] = start
            front += left[found].tolist()
            left = left[~found]
    return leader


def grouped(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Batches of rows sorted by ``key``, cut so that the rows of a key stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.concat_batches(held)
            held = []
        if cut:
            yield pa.concat_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.concat_batches(held)


def edges_table(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def plausible_links(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links the sets of each bucket whose sizes and sketches allow the required overlap."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in grouped(batches, "bucket"):
            bucket, key, n = (batch.column(c).to_numpy() for c in ("bucket", "key", "n"))
            marks = Sketches(n, batch.column("sketch").to_pylist(), percent)
            starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
            sizes = np.diff(np.r_[starts, len(bucket)])
            two = starts[sizes == 2]
            two = two[marks.allow(two, two + 1)]
            yield edges_table(key[two + 1], key[two])
            for a, m in zip(starts[sizes > 2], sizes[sizes > 2]):
                leader = components_of(lambda i, others: marks.allow(a + i, a + others), m)
                yield edges_table(key[a : a + m], key[a + leader])

    return link


def verified_links(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links the sets of each group that are similar enough, by trees over their components."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in grouped(batches, "bucket"):
            bucket, key, n = (batch.column(c).to_numpy() for c in ("bucket", "key", "n"))
            starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
            for a, b in zip(starts, np.r_[starts[1:], len(bucket)]):
                if b - a < 2:
                    continue
                tokens = np.frombuffer(b"".join(batch.column("tokens").slice(a, b - a).to_pylist()), np.uint64)
                sizes, keys = n[a:b], key[a:b]
                shared = intersections(tokens, np.repeat(np.arange(b - a), sizes), b - a)

                def similar(i: int, others: np.ndarray) -> np.ndarray:
                    both = shared[i, others].astype(np.int64)
                    return 100 * both >= percent * (sizes[i] + sizes[others] - both)

                yield edges_table(keys, keys[components_of(similar, b - a)])

    return link


def intersections(tokens: np.ndarray, owner: np.ndarray, sets: int, slice_: int = 4096) -> np.ndarray:
    """Intersection sizes of all sets, by products of their membership matrix, a slice of tokens at a time."""
    names, number, count = np.unique(tokens, return_inverse=True, return_counts=True)
    common = count[number] > 1
    number, owner = (np.cumsum(count > 1) - 1)[number[common]], owner[common]
    by_number = np.argsort(number, kind="stable")
    number, owner = number[by_number], owner[by_number]
    shared = np.zeros((sets, sets), np.float32)
    for first in range(0, int((count > 1).sum()), slice_):
        a, b = np.searchsorted(number, [first, first + slice_])
        member = np.zeros((sets, min(slice_, int(number[-1]) + 1 - first)), np.float32)
        member[owner[a:b], number[a:b] - first] = 1
        shared += member @ member.T
    return shared


def shared_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different rows (bucket, key) of buckets with several keys, from rows sorted by both.

    ``beyond`` marks the keys that a bucket has after its first ``BUCKET_SETS``.  Only the last
    row is carried from batch to batch, so a bucket may be of any size.  Buckets that lie within
    a batch are renamed after their keys, so those with the same keys become the same rows.
    """

    def rows(bucket: np.ndarray, key: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(key), pa.array(place >= BUCKET_SETS)], ["bucket", "key", "beyond"])

    last, before = (np.empty(0, np.int64), np.empty(0, np.int64)), 0  # a row that waits for the next one, and its place
    for batch in batches:
        if not batch.num_rows:
            continue
        bucket, key = (np.concatenate([held, batch.column(c).to_numpy()]) for held, c in zip(last, ("bucket", "key")))
        new = np.r_[True, (bucket[1:] != bucket[:-1]) | (key[1:] != key[:-1])]
        bucket, key = bucket[new], key[new]
        starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        sizes = np.diff(np.r_[starts, len(bucket)])
        place = np.arange(len(bucket)) - np.repeat(starts, sizes)
        place[bucket == bucket[0]] += before
        kept = np.flatnonzero((place[:-1] > 0) | (bucket[1:] == bucket[:-1]))
        names = mix(np.add.reduceat(mix(key.view(np.uint64)), starts)).view(np.int64)
        names[-1] = bucket[-1]  # may go on in the next batch
        if before:
            names[0] = bucket[0]
        yield rows(np.repeat(names, sizes)[kept], key[kept], place[kept])
        last, before = (bucket[-1:], key[-1:]), int(place[-1])
    if before:
        yield rows(*last, np.array([before]))


def in_buckets(rows: DataFrame, step: Callable, schema: str = "a bigint, b bigint", order: tuple[str, ...] = ("bucket",)) -> DataFrame:
    """``step`` over ``rows`` with the rows of a bucket side by side."""
    return rows.repartition("bucket").sortWithinPartitions(*order).mapInArrow(step, schema)


def plausible_groups(buckets: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """(node, component) of the ``classes`` (key, n, sketch) that plausible links within ``buckets`` (bucket, key) lead to."""
    # Near copies share many tokens, which make buckets of the same sets; one of these is enough.
    shared = saved(
        in_buckets(buckets, shared_buckets, "bucket bigint, key bigint, beyond boolean", ("bucket", "key")).distinct(), "shared-buckets"
    )
    large = saved(shared.where("beyond").select("bucket").distinct(), "large-buckets")
    if large.isEmpty():
        return saved(connect(in_buckets(shared.drop("beyond").join(classes, "key"), plausible_links(percent))), "similar-groups")
    small = shared.drop("beyond").join(large, "bucket", "left_anti")
    links = in_buckets(small.join(classes, "key"), plausible_links(percent))
    crowded = shared.join(large, "bucket").select(F.col("key").alias("node"), F.col("bucket").alias("component"))
    trees = linked_in_blocks(classes, crowded, plausible_links(percent), F.lit(1 / BUCKET_SETS))
    return saved(connect(links.union(trees)), "similar-groups")


def similar_sets(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """(node, component) of the ``sets`` (key, n, tokens) that are similar enough, or linked by such, within ``groups`` (node, component)."""
    return linked_in_blocks(sets, groups, verified_links(percent), F.lit(1 / BLOCK_SETS) + F.col("n") / BLOCK_TOKENS)


def linked_in_blocks(sets: DataFrame, groups: DataFrame, links_of: Callable, volume: Column) -> DataFrame:
    """(node, component) of the ``sets`` (key, n and others) that links lead from one to another within ``groups`` (node, component).

    ``links_of`` finds the links of a block, and ``volume`` is the share of a block that a set
    fills.  A set may be in several groups.

    A group of more than one block is first dealt to blocks at random, twice, which joins
    most of what belongs together at a cost that grows with the group and not with its
    square.  After that only blocks that hold sets of different components meet.
    """
    sized = saved(
        groups.select(F.col("node").alias("key"), F.col("component").alias("group")).join(sets.select("key", volume.alias("volume")), "key"),
        "similar-sizes",
    )
    blocks = sized.groupBy("group").agg(F.ceil(F.sum("volume")).alias("blocks"))
    placed = saved(sized.join(blocks, "group"), "similar-blocks")
    deals = F.explode(F.when(F.col("blocks") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
    dealt = placed.withColumn("deal", deals).select(
        "key", F.xxhash64("group", "deal", F.pmod(F.xxhash64("deal", "key"), F.col("blocks"))).alias("bucket")
    )
    links = saved(in_buckets(sets.join(if_small(dealt), "key"), links_of), "similar-links")
    linked = saved(connect(links), "similar-components")

    parts = placed.where("blocks > 1").join(linked, F.col("key") == F.col("node"), "left").select(
        "key", "group", "volume", F.coalesce("component", "key").alias("part")
    )
    several = parts.groupBy("group").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least < most")
    parts = saved(parts.join(several.select("group"), "group"), "similar-parts")
    if parts.isEmpty():
        return linked
    # A part that fills a block has blocks of its own, which need not meet each other; smaller parts share blocks.
    sizes = parts.groupBy("group", "part").agg(F.sum("volume").alias("filled"))
    sizes = sizes.withColumn("alone", F.col("filled") >= 1).withColumn("home", F.when(F.col("alone"), F.col("part")).otherwise(0))
    homes = sizes.groupBy("group", "alone", "home").agg(F.ceil(F.sum("filled")).alias("blocks"))
    block = F.xxhash64("group", "alone", "home", "number").alias("block")
    own = saved(
        parts.join(sizes, ["group", "part"]).join(homes, ["group", "alone", "home"])
        .withColumn("number", F.pmod(F.xxhash64("key"), F.col("blocks"))).select("key", "group", "alone", "home", block),
        "similar-blocks",
    )
    known = own.select("group", "alone", "home", "block").distinct()
    one, other = known.alias("one"), known.alias("other")
    meetings = one.join(other, F.expr(
        "one.group = other.group AND one.block <= other.block AND NOT (one.alone AND other.alone AND one.home = other.home)"
    )).select(
        F.xxhash64("one.block", "other.block").alias("bucket"),
        F.explode(F.array_distinct(F.array("one.block", "other.block"))).alias("block"),
    )
    met = saved(own.select("key", "block").join(meetings, "block").select("bucket", "key"), "similar-meetings")
    more = in_buckets(sets.join(if_small(met), "key"), links_of)
    return saved(connect(links.union(more)), "similar-components")


def similar_documents(documents: DataFrame, width: int, percent: int, orders: int = ORDERS) -> DataFrame:
    """Which rows of ``documents`` (doc_id, text) belong together.

    Two documents are linked when their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100.  Returns doc_id, n_shingles and component_id, the
    smallest doc_id that links lead to.  Documents without words are linked with nothing.
    Rows that repeat an id are compared like others and returned each.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, waiting, held = ShingleHasher(width), [], 0

        def counted() -> tuple[np.ndarray, np.ndarray]:
            names, n = np.unique(np.concatenate(waiting or [np.empty(0, np.uint64)]), return_counts=True)
            return names[n > 1], n[n > 1]

        def rows(ids: pa.Array, sets: list[np.ndarray], tokens: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
            names, n = tokens
            keys = [int((mix(s).sum(dtype=np.uint64) + np.uint64(len(s))).view(np.int64)) for s in sets]
            return pa.RecordBatch.from_arrays([
                pa.concat_arrays([ids, pa.nulls(len(names), pa.int64())]),
                pa.array(keys + names.view(np.int64).tolist(), pa.int64()),
                pa.array([len(s) for s in sets] + n.tolist(), pa.int64()),
                pa.array(sketches(sets) + [None] * len(names), pa.binary()),
            ], ["doc_id", "key", "n", "sketch"])

        none = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            sets = [np.unique(s) for d, o in text_chunks(batch.column("text")) for s in hasher.shingles(d, o)]
            yield rows(batch.column("doc_id"), sets, none)
            for s in sets:
                waiting.append(s)
                held += len(s)
                if held >= COUNTED_TOGETHER:
                    yield rows(pa.array([], pa.int64()), [], counted())
                    waiting, held = [], 0
        yield rows(pa.array([], pa.int64()), [], counted())

    summary = saved(documents.mapInArrow(summarise, "doc_id bigint, key bigint, n bigint, sketch binary"), "shingle-sets")
    members = summary.where("sketch IS NOT NULL")
    ranked = (
        summary.where("sketch IS NULL").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= POPULAR)
        .orderBy(F.desc("n"), "key").limit(MOST_POPULAR).collect()
    )
    names = np.array([r["key"] for r in ranked], np.int64).view(np.uint64)
    levels = np.array([min(int(r["n"]), (1 << 23) - 1) for r in ranked], np.int64)
    popular = names[np.argsort(names)], levels[np.argsort(names)]

    def first_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(width)
        for batch in batches:
            for d, o in text_chunks(batch.column("text")):
                sets = [s for s in map(np.unique, hasher.shingles(d, o)) if len(s)]
                firsts = [first_tokens(s, 0, percent, popular) for s in sets]
                keys = [(mix(s).sum(dtype=np.uint64) + np.uint64(len(s))).view(np.int64) for s in sets]
                if sets:
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.concatenate(firsts).view(np.int64)),
                        pa.array(np.repeat(np.array(keys, np.int64), [len(f) for f in firsts])),
                    ], ["bucket", "key"])

    classes = saved(
        members.where("n > 0").groupBy("key").agg(F.first("n").alias("n"), F.first("sketch").alias("sketch")), "similar-sketches"
    )
    groups = plausible_groups(documents.mapInArrow(first_buckets, "bucket bigint, key bigint"), classes, percent)

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(width)
        for batch in batches:
            sets = [np.unique(s) for d, o in text_chunks(batch.column("text")) for s in hasher.shingles(d, o)]
            yield pa.RecordBatch.from_arrays([
                batch.column("key"), batch.column("component"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([s.tobytes() for s in sets], pa.binary()),
            ], ["key", "component", "n", "tokens"])

    one_each = saved(
        members.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
        .join(groups, F.col("key") == F.col("node")).select("doc_id", "key", "component"),
        "similar-classes",
    )
    sets = saved(
        documents.join(if_small(one_each), "doc_id").select("text", "key", "component")
        .mapInArrow(whole_sets, "key bigint, component bigint, n bigint, tokens binary"),
        "similar-sets",
    )
    for order in range(1, orders):

        def next_buckets(batches: Iterator[pa.RecordBatch], order: int = order) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                firsts = [
                    first_tokens(np.frombuffer(t, np.uint64), order, percent, popular) ^ mix(np.array([c], np.int64).view(np.uint64))
                    for t, c in zip(batch.column("tokens").to_pylist(), batch.column("component").to_pylist())
                ]
                row = pa.array(np.repeat(np.arange(len(firsts)), [len(f) for f in firsts]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(firsts).view(np.int64)), batch.column("key").take(row)], ["bucket", "key"]
                )

        narrowed = sets.select("key", "component", "tokens").mapInArrow(next_buckets, "bucket bigint, key bigint")
        groups = plausible_groups(narrowed, classes, percent)
        if order + 1 < orders:
            sets = sets.drop("component").join(groups.withColumnRenamed("node", "key"), "key")

    linked = similar_sets(sets.select("key", "n", "tokens"), groups, percent)
    named = members.join(linked, F.col("key") == F.col("node"), "left").withColumn(
        "component", F.when(F.col("n") > 0, F.coalesce("component", "key"))
    )
    smallest = named.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents grouped by 4-word shingles at a similarity of 0.85."""
    return similar_documents(corpus_table(spark, data_dir, "documents"), 4, 85)
