"""Removal of long byte strings that occur more than once in a corpus.

Suffixes are ranked by prefixes of growing length, and a position leaves the
race as soon as its rank is its own.  A first ranking of every position would
move many times the corpus, so it starts from chosen positions: each window of
hashes elects its smallest, and equal strings elect the same place.  Spark
sorts the names of what follows these places.  Where a name repeats, the
strings of full length around it are compared: all at once if even the longest
string around them repeats, else position by position.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.shipping import ship_with_tasks
from tidewatch.llm.shingles import WordHasher, mix, text_chunks
from tidewatch.llm.tables import corpus_table, saved

ship_with_tasks(__name__)

STRING_BYTES = 400
# Hashed strings that elect a place, and how long each of them is.
WINDOW, GRAM = 100, 16

_RANKED = "name bigint, around bigint, doc_id bigint, version bigint, first int, n int"


def byte_hasher() -> WordHasher:
    return WordHasher(b"", fold_case=False)


def elected(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher, length: int, window: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts that elect the same place, and the names to rank them by.

    Returns, per run: its text, first start, number of starts, the name of the bytes after
    the place that all its strings share, and the name of everything its strings cover.
    """
    starts = [np.arange(a, b - length + 1) for a, b in zip(offsets[:-1], offsets[1:]) if b - a >= length]
    if not starts:
        return (np.empty(0, np.int64),) * 5
    p = np.concatenate(starts)
    sums = hasher.sums(data)
    grams = np.arange(len(data) - GRAM + 1)
    bits = max(21, len(data).bit_length())
    place = np.uint64((1 << bits) - 1)
    value = hasher.hashes(sums, grams, grams + GRAM) & ~place | grams.astype(np.uint64)  # the leftmost wins a tie
    padded = np.full((len(value) // window + 2) * window, ~np.uint64(0))
    padded[: len(value)] = value
    blocks = padded.reshape(-1, window)
    so_far = np.minimum.accumulate(blocks, 1).ravel()
    from_here = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    chosen = (np.minimum(from_here[p], so_far[p + window - 1]) & place).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (chosen[1:] != chosen[:-1]) | (p[1:] != p[:-1] + 1)])
    first, last, chosen = p[new], p[np.r_[new[1:], len(p)] - 1], chosen[new]
    name = hasher.hashes(sums, chosen, chosen + length - window)
    shape = ((chosen - first) * window + last - first).astype(np.uint64)
    around = mix(hasher.hashes(sums, first, last + length) + mix(shape))
    return np.searchsorted(offsets, first, "right") - 1, first, last - first + 1, name, around


def with_neighbours(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Sorted batches with, for each key, whether each row equals the one before; one more entry tells of the row after the last."""

    def equal(batch: pa.RecordBatch, before: list, after: list) -> list[np.ndarray]:
        columns = [batch.column(k).to_numpy() for k in keys]
        return [np.r_[b is not None and c[0] == b, c[1:] == c[:-1], a is not None and c[-1] == a] for c, b, a in zip(columns, before, after)]

    held, before = None, [None] * len(keys)
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            yield held, equal(held, before, [batch.column(k)[0].as_py() for k in keys])
            before = [held.column(k)[-1].as_py() for k in keys]
        held = batch
    if held is not None:
        yield held, equal(held, before, [None] * len(keys))


def repeated_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose name repeats: ``whole`` if all around it does; ``open`` if other rows of the name differ around it.

    Of the equal rows among different ones, the first and the last stay open, as witnesses.
    """
    for batch, (name, around) in with_neighbours(batches, ["name", "around"]):
        same, differ = name & around, name & ~around
        whole, open_ = same[:-1] | same[1:], differ[:-1] | differ[1:]
        kept = batch.drop_columns(["name", "around"]).append_column("whole", pa.array(whole)).append_column("open", pa.array(open_))
        yield kept.filter(pa.array(whole | open_))


def repeated_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, (same,) in with_neighbours(batches, ["name"]):
        yield batch.drop_columns(["name"]).filter(pa.array(same[:-1] | same[1:]))


def covered(first: np.ndarray, n: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal spans that strings of ``length`` bytes cover, given runs of their starts."""
    order = np.argsort(first, kind="stable")
    start, end = first[order].astype(np.int64), np.maximum.accumulate((first + n - 1)[order].astype(np.int64) + length)
    new = np.flatnonzero(np.r_[True, start[1:] > end[:-1]])
    return start[new], end[np.r_[new[1:], len(end)] - 1]


def find_repeats(documents: DataFrame, length: int = STRING_BYTES, window: int = WINDOW) -> DataFrame:
    """Where strings of ``length`` bytes start that occur elsewhere, too, as runs (first, n) per document.

    ``documents`` has doc_id, version and text.
    """

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = byte_hasher()
        for batch in batches:
            done = 0
            for data, offsets in text_chunks(batch.column("text")):
                text, first, n, name, around = elected(data, offsets, hasher, length, window)
                row = pa.array(text + done)
                yield pa.RecordBatch.from_arrays([
                    pa.array(name.view(np.int64)), pa.array(around.view(np.int64)), batch.column("doc_id").take(row),
                    batch.column("version").take(row), pa.array((first - offsets[text]).astype(np.int32)), pa.array(n.astype(np.int32)),
                ], ["name", "around", "doc_id", "version", "first", "n"])
                done += len(offsets) - 1

    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = byte_hasher()
        for batch in batches:
            done = 0
            for data, offsets in text_chunks(batch.column("text")):
                runs = batch.column("runs").slice(done, len(offsets) - 1)
                flat, each = runs.flatten(), np.diff(runs.offsets.to_numpy())
                first, n = (flat.field(i).to_numpy().astype(np.int64) for i in (0, 1))
                text = np.repeat(np.repeat(np.arange(len(each)), each), n)
                p = np.repeat(first, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                at = p + offsets[text]
                name = hasher.hashes(hasher.sums(data), at, at + length)
                row = pa.array(text + done)
                yield pa.RecordBatch.from_arrays([
                    pa.array(name.view(np.int64)), batch.column("doc_id").take(row), batch.column("version").take(row),
                    pa.array(p.astype(np.int32)),
                ], ["name", "doc_id", "version", "first"])
                done += len(offsets) - 1

    ranked = documents.mapInArrow(rank, _RANKED)
    repeated = saved(
        ranked.repartition("name").sortWithinPartitions("name", "around")
        .mapInArrow(repeated_runs, "doc_id bigint, version bigint, first int, n int, whole boolean, open boolean"),
        "repeated-runs",
    )
    open_ = (
        repeated.where("open").groupBy(F.col("doc_id").alias("id"), F.col("version").alias("of"))
        .agg(F.collect_set(F.struct("first", "n")).alias("runs"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of"))
    single = (
        documents.join(open_, same).select("doc_id", "version", "text", "runs")
        .mapInArrow(spell_out, "name bigint, doc_id bigint, version bigint, first int")
        .repartition("name").sortWithinPartitions("name")
        .mapInArrow(repeated_names, "doc_id bigint, version bigint, first int")
    )
    return repeated.where("whole").select("doc_id", "version", "first", "n").union(single.withColumn("n", F.lit(1)))


def remove_repeats(documents: DataFrame, length: int = STRING_BYTES) -> DataFrame:
    """What is left of ``documents`` (doc_id, text) without the strings of ``length`` bytes that occur more than once.

    All occurrences go, the first one, too, and overlapping ones in the same text.  Returns
    doc_id, n_bytes, n_removed, n_spans, kept_sha256, removed_spans (start and end bytes) and
    text, the remaining text.  n_bytes is the length before removal, and kept_sha256 is taken
    of all remaining bytes; text leaves out what remains of a character that was cut in two.
    Null texts count as empty.  Rows that repeat both id and text count as two documents.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("version"), F.coalesce("text", F.lit("")).alias("text")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                data = (text.as_py() or "").encode()
                spans = []
                if runs.is_valid:
                    first, n = (runs.values.field(i).to_numpy() for i in (0, 1))
                    spans = list(zip(*(x.tolist() for x in covered(first, n, length))))
                kept = [data[a:b] for a, b in zip([0, *(b for _, b in spans)], [*(a for a, _ in spans), len(data)])]
                rows.append((
                    len(data), sum(b - a for a, b in spans), len(spans), hashlib.sha256(b"".join(kept)).hexdigest(),
                    [{"start": a, "end": b} for a, b in spans],
                    # Piece by piece: halves of two characters must not meet and make a third.
                    "".join(piece.decode(errors="ignore") for piece in kept),
                ))
            columns = list(zip(*rows)) or [[]] * 6
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), spans_type, pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed_spans", "text"],
            )

    runs = (
        find_repeats(texts, length).groupBy(F.col("doc_id").alias("id"), F.col("version").alias("of"))
        .agg(F.collect_list(F.struct("first", "n")).alias("runs"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of"))
    return texts.join(runs, same, "left").select("doc_id", "text", "runs").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, "
        "removed_spans array<struct<start:bigint,end:bigint>>, text string"
    )


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without byte strings of length 400 that occur more than once."""
    return remove_repeats(corpus_table(spark, data_dir, "documents"))
