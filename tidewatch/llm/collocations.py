"""Phrases whose words come together more often than chance would have it.

Frequent phrases are found in two passes over the texts.  The first one mines shards of
bounded size completely, each at a support lowered to its share of the corpus: a phrase
that is frequent in all is frequent enough in one of them.  Where a shard does not name a
phrase, it has it less often than its lowered support, so what the others counted shows
which phrases may still be frequent in all.  The second pass counts these exactly; a task adds
up what it finds before it passes on a phrase, so each core reports a phrase once and not each shard.

A phrase is then rated by its weakest cut: how much more often both sides stand together
than if each came on its own.  Phrases that only ever occur inside a longer one are left out.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.shipping import ship_with_tasks
from tidewatch.llm.marks import have_marks, marked
from tidewatch.llm.shingles import WordHasher, mix, text_chunks
from tidewatch.llm.tables import corpus_table, if_small, saved

ship_with_tasks(__name__)

SUPPORT, LONGEST, TOP = 100, 5, 2000
NO_LANGUAGE = "und"
BREAKS = b".,;:!?\n\v\f\r"
# Words that are mined together; a third of them are counted together, which leaves room for the counts.
SHARD_WORDS = 3_000_000
# Counts that a task adds up before it passes them on, and the most text that one task counts.
TALLY_BYTES, TASK_BYTES = 1 << 25, 1 << 30
HASHED_AT_ONCE = 1 << 18
ROWS_AT_ONCE = 50_000

_PLACES = mix(np.arange(1, LONGEST + 1, dtype=np.uint64)) | np.uint64(1)


@dataclass
class Words:
    """Words of one language in a shard, in text order."""

    hashes: list[np.ndarray] = field(default_factory=list)
    pieces: list[np.ndarray] = field(default_factory=list)  # a number for each stretch that phrases stay within
    spans: list[np.ndarray] = field(default_factory=list)  # first and last-plus-one bytes in the shard's text
    size: int = 0
    whole: int = 1

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and pieces of all words; the parts are let go."""
        both = np.concatenate(self.hashes), np.concatenate(self.pieces)
        self.hashes, self.pieces = [], []
        return both


def shards(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[tuple[dict[str, Words], list[np.ndarray]]]:
    """The words of (lang, whole, text) rows by language, a shard at a time; ``with_text``, smaller shards and their text.

    ``whole`` is the language's size in bytes.
    """
    enough = SHARD_WORDS // 3 if with_text else SHARD_WORDS
    hasher = WordHasher(b" \t" + BREAKS)
    breaks = np.zeros(256, bool)
    breaks[list(BREAKS)] = True
    shard: dict[str, Words] = defaultdict(Words)
    text: list[np.ndarray] = []
    words = pieces = held = 0
    for batch in batches:
        langs, wholes, row = batch.column("lang").to_pylist(), batch.column("whole").to_pylist(), 0
        for data, offsets in text_chunks(batch.column("text")):
            texts = len(offsets) - 1
            starts, ends, at = hasher.find(data, offsets)
            hashes = hasher.hashes(hasher.sums(data), starts, ends)
            owner = np.repeat(np.arange(texts), np.diff(at))
            passed = np.cumsum(breaks[data], dtype=np.int64)
            apart = np.ones(len(starts), np.int64)
            apart[1:] = (passed[starts[1:]] != passed[ends[:-1] - 1]) | (owner[1:] != owner[:-1])
            piece = np.cumsum(apart) + pieces
            pieces += len(starts)
            sizes, of_lang = np.diff(offsets), defaultdict(list)
            for i in range(texts):
                of_lang[langs[row + i]].append(i)
            for lang, some in of_lang.items():
                own = np.zeros(texts, bool)
                own[some] = True
                mine, part = own[owner], shard[lang]
                part.hashes.append(hashes[mine])
                part.pieces.append(piece[mine].astype(np.int32))
                if with_text:
                    part.spans.append((np.stack([starts[mine], ends[mine]]) + held).astype(np.uint32))
                part.size += int(sizes[some].sum())
                part.whole = wholes[row + some[0]]
            row += texts
            if with_text:
                text.append(data)
            words, held = words + len(starts), held + len(data)
            if words >= enough:
                yield shard, text
                shard, text, words, pieces, held = defaultdict(Words), [], 0, 0, 0
    if shard:
        yield shard, text


def salt(lang: str) -> np.uint64:
    return np.uint64(int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little"))


def phrase_hashes(words: np.ndarray, at: np.ndarray, length: int, salted: np.uint64) -> np.ndarray:
    """Hashes of the phrases of ``length`` words that start at the given words."""
    out = np.empty(len(at), np.uint64)
    for start in range(0, len(at), HASHED_AT_ONCE):
        some = at[start : start + HASHED_AT_ONCE]
        total = np.full(len(some), salted + np.uint64(length), np.uint64)
        for i in range(length):
            total += words[some + i] * _PLACES[i]
        out[start : start + HASHED_AT_ONCE] = mix(total)
    return out


def longer(at: np.ndarray, length: int, pieces: np.ndarray) -> np.ndarray:
    """Starts of the phrases of ``length`` words of which both shorter ones, without the last and the first word, start in ``at``."""
    if length == 1:
        return np.arange(len(pieces))
    there = np.zeros(len(pieces) + 1, bool)
    there[at] = True
    at = at[there[at + 1] & (at + length <= len(pieces))]
    return at[pieces[at] == pieces[at + length - 1]]


def mine(part: Words, salted: np.uint64, support: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes and counts of all phrases that occur ``support`` times or more."""
    words, pieces = part.joined()
    at = np.empty(0, np.int64)
    seen = np.empty(1 << 24, bool)
    for length in range(1, LONGEST + 1):
        at = longer(at, length, pieces)
        if not len(at):
            return
        hashes = phrase_hashes(words, at, length, salted)
        ordered = np.sort(hashes)
        first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        times = np.diff(np.r_[first, len(ordered)])
        frequent = ordered[first[times >= support]]
        yield frequent, times[times >= support]
        seen[:] = False
        seen[frequent >> np.uint64(40)] = True
        at = at[seen[hashes >> np.uint64(40)]]


def locally_frequent(documents: DataFrame, support: int) -> DataFrame:
    """Phrases that are frequent in a shard of ``documents`` (lang, whole, text) for its size.

    Returns (language, hash, above) for each shard: how much more often it has the phrase than
    one that it need not name.  A null hash stands for all that need not be named, with the
    largest count they can have.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, _ in shards(batches, with_text=False):
            for lang, part in shard.items():
                salted = salt(lang)
                unnamed = max(1, -(-support * part.size // max(part.whole, 1))) - 1
                rest = pa.array([None], pa.int64()), np.array([unnamed])
                named = ((pa.array(h.view(np.int64)), n - unnamed) for h, n in mine(part, salted, unnamed + 1))
                for hashes, above in chain([rest], named):
                    language = pa.array(np.full(len(above), salted).view(np.int64))
                    yield pa.RecordBatch.from_arrays([language, hashes, pa.array(above, pa.int64())], ["language", "hash", "above"])

    return documents.select("lang", "whole", "text").mapInArrow(run, "language bigint, hash bigint, above bigint")


def candidates(named: DataFrame, support: int) -> DataFrame:
    """Hashes of the phrases that may occur ``support`` times in all shards together, from what each of them ``named``."""
    sums = saved(named.groupBy("language", "hash").agg(F.sum("above").alias("above")), "shard-phrases")
    unnamed = sums.where("hash IS NULL").select("language", F.col("above").alias("unnamed"))
    return sums.where("hash IS NOT NULL").join(if_small(unnamed), "language").where(F.col("above") + F.col("unnamed") >= support)


def tallied(counts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``counts`` (lang, phrase, n) with those of the same phrase added up, unless there are too many phrases to hold."""

    def total() -> list[pa.RecordBatch]:
        sums = pa.Table.from_batches(held).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
        return sums.select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "n"]).to_batches(ROWS_AT_ONCE)

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in counts:
        held.append(batch)
        size += batch.nbytes
        if size >= TALLY_BYTES:
            held = total()
            size = sum(b.nbytes for b in held)
            if size >= TALLY_BYTES // 2:
                yield from held
                held, size = [], 0
            # What the sums no longer need goes back before the next shard takes its own.
            pa.default_memory_pool().release_unused()
    if held:
        yield from total()


def counted(documents: DataFrame, marks: np.ndarray) -> DataFrame:
    """(lang, phrase, n) of each task for the phrases whose hashes have ``marks``; the phrase '' counts all words."""
    shared = documents.sparkSession.sparkContext.broadcast(marks)

    def count(part: Words, text: bytes, salted: np.uint64) -> Iterator[tuple[list[str], np.ndarray]]:
        (words, pieces), (starts, ends) = part.joined(), np.concatenate(part.spans, axis=1)
        yield [""], np.array([len(words)])
        at = np.empty(0, np.int64)
        for length in range(1, LONGEST + 1):
            at = longer(at, length, pieces)
            hashes = phrase_hashes(words, at, length, salted)
            kept = have_marks(hashes, shared.value)
            at = at[kept]
            _, first, times = np.unique(hashes[kept], return_index=True, return_counts=True)
            first = at[first]
            for i in range(0, len(first), ROWS_AT_ONCE):
                some = first[i : i + ROWS_AT_ONCE]
                places = zip(starts[some].tolist(), ends[some + length - 1].tolist())
                yield [b" ".join(text[a:b].split()).decode() for a, b in places], times[i : i + ROWS_AT_ONCE]

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, parts in shards(batches, with_text=True):
            text = b"".join(parts).lower()
            parts.clear()
            for lang, part in shard.items():
                for phrases, times in count(part, text, salt(lang)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.string()), pa.array(times, pa.int64())],
                        ["lang", "phrase", "n"],
                    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from tallied(counts(batches))

    return documents.select("lang", "whole", "text").mapInArrow(run, "lang string, phrase string, n bigint")


def frequent_phrases(documents: DataFrame, support: int = SUPPORT) -> DataFrame:
    """(lang, phrase, n) of all phrases of up to LONGEST words that ``documents`` (lang, text) have ``support`` times.

    The phrase '' stands for all words of a language, however few.
    """
    texts = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    sizes = saved(texts.groupBy("lang").agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("whole")), "language-sizes")
    texts = texts.join(if_small(sizes), "lang")
    marks = marked(candidates(locally_frequent(texts, support), support))
    # A task for each core keeps the phrases that are reported more than once few, however many files there are.
    tasks = max(documents.sparkSession.sparkContext.defaultParallelism, (sizes.agg(F.sum("whole")).first()[0] or 0) // TASK_BYTES + 1)
    totals = counted(texts.coalesce(tasks), marks).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return saved(totals.where((F.col("n") >= support) | (F.col("phrase") == "")), "frequent-phrases")


def find_collocations(documents: DataFrame, support: int = SUPPORT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of 2 to 5 words in each language of ``documents`` (lang, text; other columns are not read).

    A-Z are lower-cased; punctuation and line ends part phrases, spaces and tabs part words.  Returns
    lang, rank, phrase, its count a, the counts l and r of both sides of its weakest cut, the number
    n of words in the language, and score, the whole part of 1000 * a * n / (l * r).  Phrases with
    fewer than ``support`` occurrences, and those that always stand inside the same longer one,
    are left out.  A null text is empty, a null language counts as 'und', repeated rows count each
    time, and a table without frequent phrases gives an empty result.
    """
    known = frequent_phrases(documents, support)
    words = F.split("phrase", " ")
    totals = known.where("phrase = ''").select("lang", F.col("n").alias("total"))
    phrases = known.where("phrase <> ''").withColumn("words", words)
    several = phrases.where(F.size("words") > 1)

    # A phrase that is contained in a much longer one is also contained in one that has just one more word.
    shorter = [F.array_join(F.slice("words", start, F.size("words") - 1), " ") for start in (1, 2)]
    around = (
        several.where(F.size("words") > 2).select("lang", F.explode(F.array(*shorter)).alias("phrase"), F.col("n").alias("outer"))
        .groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))
    )
    alone = several.join(around, ["lang", "phrase"], "left").where("outer IS NULL OR outer < n").drop("outer")

    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    sides = alone.select("lang", "phrase", F.col("n").alias("a"), "words", cut).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"),
    )
    for side, count in (("left", "l"), ("right", "r")):
        sides = sides.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr("(cast(1000 * a as decimal(19, 0)) * cast(total as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    rated = (
        sides.join(if_small(totals), "lang").withColumn("score", score)
        .groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        rated.withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading phrases of all documents, by language."""
    return find_collocations(corpus_table(spark, data_dir, "documents"))
