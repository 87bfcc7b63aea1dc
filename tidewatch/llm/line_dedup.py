"""Removal of lines and sentences that repeat across a corpus.

Lines are split at sentence ends, too, since a repeated passage may begin and end inside
them.  These units are compared by a digest of their words, in lower case and without
punctuation.  A unit that is long enough is compared on its own, shorter ones in runs:
from each unit on, and up to each unit, as many as make the length.  These runs cover every
longer one, so a passage is found however short its lines and sentences are.

The first occurrence, by document id and place, stays; all later ones are cut out, and the
places they had in the original text are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions.shipping import ship_with_tasks
from tidewatch.llm.marks import have_marks, marked
from tidewatch.llm.tables import corpus_table, saved

ship_with_tasks(__name__)

# Less than that in a row (headings, greetings, licence lines) may repeat.
MIN_WORDS = 20
# So many characters count as a word at least; in scripts without spaces, so many letters.
WORD_CHARS, WORD_LETTERS = 10, 2
UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
# A unit begins with a line end, with the space after a sentence, or right after a full stop of a script without spaces.
UNIT_START = "\x1e"
UNIT_STARTS = [(r"(\n)", "\x1e\\1"), (r"([.!?。！？])([ \t\r\f])", "\\1\x1e\\2"), (r"([。！？])([^ \t\r\f\n\x1e。！？])", "\\1\x1e\\2")]
# Texts whose units are taken together.
TEXTS_AT_ONCE = 64

_SPAN = T.StructType().add("start", "long").add("end", "long")
_CUT = T.StructType().add("text", "string").add("spans", T.ArrayType(_SPAN))


def units_of(texts: pa.Array) -> pa.Array:
    """Lists of the units of each text; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    for pattern, marked_start in UNIT_STARTS:
        texts = pc.replace_substring_regex(texts, pattern, marked_start)
    return pc.split_pattern(texts, UNIT_START)


def normalised(lines: pa.Array) -> pa.Array:
    """Words in lower case, joined by single spaces."""
    return pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(lines), r"[^\p{L}\p{N}]+", " "), " ")


def lengths_in_words(lines: pa.Array) -> np.ndarray:
    """How many words each of the normalised ``lines`` counts for; 0 only without any."""
    chars = pc.utf8_length(lines).to_numpy(zero_copy_only=False)
    spaces = pc.count_substring(lines, " ").to_numpy(zero_copy_only=False)
    letters = pc.count_substring_regex(lines, UNSPACED).to_numpy(zero_copy_only=False)
    return np.maximum.reduce([spaces + (chars > 0), chars // WORD_CHARS, letters // WORD_LETTERS]).astype(np.int64)


def shortest_runs(sizes: np.ndarray, text: np.ndarray, least: int) -> np.ndarray:
    """First and last line of the shortest runs of ``least`` words from each line on and up to each line, within its text."""
    upto, each = np.cumsum(sizes), np.arange(len(sizes))
    last = np.searchsorted(upto, upto - sizes + least)
    first = np.searchsorted(upto - sizes, upto - least, "right") - 1
    runs = np.concatenate([np.stack([each, last], 1), np.stack([first, each], 1)])
    runs = runs[(runs[:, 0] >= 0) & (runs[:, 1] < len(sizes))]
    return np.unique(runs[text[runs[:, 0]] == text[runs[:, 1]]], axis=0)


def unit_runs(documents: DataFrame, min_words: int, marks: np.ndarray | None = None) -> DataFrame:
    """Runs of units of ``documents`` (doc_id, version, text) that are compared.

    Returns the first and last unit and a digest (hash, rest); with ``marks``, only of runs
    whose hash may be in that set; without, only the hashes.
    """
    shared = None if marks is None else documents.sparkSession.sparkContext.broadcast(marks)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                split = units_of(part.column("text"))
                counts = pc.list_value_length(split).to_numpy(zero_copy_only=False)
                text = np.repeat(np.arange(len(counts)), counts)
                number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
                units = normalised(pc.list_flatten(split))
                sizes = lengths_in_words(units)
                there = np.flatnonzero(sizes)
                found = shortest_runs(sizes[there], text[there], min_words)
                words = [w.encode() for w in units.take(pa.array(there)).to_pylist()]
                ends = np.cumsum([len(w) + 1 for w in words], dtype=np.int64)
                starts, joined = ends - [len(w) + 1 for w in words], b" ".join(words)
                digests = b"".join([
                    blake2b(joined[a:b], digest_size=16).digest()
                    for a, b in zip(starts[found[:, 0]].tolist(), (ends[found[:, 1]] - 1).tolist())
                ])
                digests = np.frombuffer(digests, np.int64).reshape(-1, 2)
                if shared is None:
                    yield pa.RecordBatch.from_arrays([pa.array(digests[:, 0])], ["hash"])
                    continue
                again = have_marks(np.ascontiguousarray(digests[:, 0]), shared.value)
                found, digests = found[again], digests[again]
                rows, (first, last) = pa.array(text[there][found[:, 0]]), number[there][found].T
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(rows), part.column("version").take(rows),
                    pa.array(first, pa.int32()), pa.array(last, pa.int32()), pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                ], ["doc_id", "version", "number", "last", "hash", "rest"])
            # The worker lives on, and its memory would be missing in the joins that follow.
            pa.default_memory_pool().release_unused()

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    columns = "hash bigint" if marks is None else f"doc_id {doc_id}, version bigint, number int, last int, hash bigint, rest bigint"
    return documents.select("doc_id", "version", "text").mapInArrow(runs, columns)


def without_units(text: str, units: list[str], drop: set[int]) -> tuple[str, list[dict[str, int]]]:
    """``text`` without some of its ``units``, and the character spans that went, adjacent ones as one.

    The line end or space that parts a unit from the one before goes with it, but is not in its span.
    """
    kept, gone, at = [], [], 0
    for i, unit in enumerate(units):
        # A start mark that the text has itself belongs to the unit that it begins.
        end = at + len(unit) + (i > 0 and text[at : at + 1] == UNIT_START)
        if i not in drop:
            kept.append(text[at:end])
        elif gone and gone[-1]["end"] == at:
            gone[-1]["end"] = end
        else:
            gone.append({"start": at + (i > 0 and text[at] in "\n "), "end": end})
        at = end
    rest = "".join(kept)
    return rest[1:] if 0 in drop and rest[:1] in ("\n", " ") else rest, gone


@F.pandas_udf(_CUT)
def cut_units(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
    """Each text without the given runs of units, and the character spans these had; null where nothing is cut.

    A run is its first unit times 2 ** 32 plus its last one.
    """
    kept, spans = [], []
    for text, dropped in zip(texts, runs):
        if text is None:
            rest, gone = None, []
        else:
            drop = {number for run in dropped for number in range(int(run) >> 32, (int(run) & 0xFFFFFFFF) + 1)}
            rest, gone = without_units(text, units_of(pa.array([text]))[0].as_py(), drop)
        kept.append(rest)
        spans.append(gone)
    return pd.DataFrame({"text": kept, "spans": spans})


def drop_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` (doc_id, text and any other columns) without repeated lines and sentences.

    Adds ``removed_spans``, the (start, end) characters of the cut stretches in the original
    text; a column of that name gives way.  Lines and sentences count as repeated when they, or a run of
    them, have at least ``min_words`` words.  Null and empty texts stay as they are, texts of any
    length are compared whole, and an empty table stays empty.  A passage repeated inside one
    document is cut there too.  Rows that repeat both doc_id and text count as one document and
    are all treated alike.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"])
    rows = documents.select(others.alias("row"), "doc_id", "text", F.xxhash64("text").alias("version"))
    # Most runs occur once.  Their hashes alone show which don't, and only these go on with their places.
    repeated = unit_runs(rows, min_words).groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    units = saved(unit_runs(rows, min_words, marked(repeated)), "unit-digests")
    place = F.struct("doc_id", "version", "number", "last")
    first = (
        units.groupBy("hash", "rest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").drop("n")
    )
    # A run that begins inside its first occurrence, as in a list of equal lines, leaves that one whole.
    inside = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("version") == F.col("first.version"))
    start = F.when(inside, F.greatest("number", F.col("first.last") + 1)).otherwise(F.col("number"))
    cut = (
        units.join(first, ["hash", "rest"]).where(~place.eqNullSafe(F.col("first")))
        .select(F.col("doc_id").alias("id"), F.col("version").alias("of"), (F.shiftleft(start.cast("bigint"), 32) + F.col("last")).alias("run"))
        .groupBy("id", "of").agg(F.collect_set("run").alias("runs"))
    )
    joined = rows.join(cut, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of")), "left")
    done = joined.withColumn("cut", cut_units(F.when(F.col("runs").isNotNull(), F.col("text")), "runs"))
    text = F.when(F.col("runs").isNotNull(), F.col("cut.text")).otherwise(F.col("text"))
    return done.select(
        *[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in documents.columns if c != "removed_spans"],
        F.coalesce("cut.spans", F.array()).alias("removed_spans"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines and sentences that an earlier one already has, and with their new lengths."""
    kept = drop_repeated_lines(corpus_table(spark, data_dir, "documents"))
    return kept.withColumn("n_chars", F.coalesce(F.char_length("text"), F.lit(0)).cast("bigint"))
