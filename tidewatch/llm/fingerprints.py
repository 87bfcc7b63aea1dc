"""Document fingerprints that add up.

A fingerprint is a sum of wide vectors, one for each paragraph, modulo powers of
two.  So it does not depend on the order of the paragraphs, and one can be added or
taken away without reading the rest.  Eight 64-bit lanes, hashed from the whole
paragraph, tell equal texts from different ones.  256 lanes of 32 bits count the
paragraph's word pairs with random signs; the length of the difference of two
such vectors estimates how many word pairs the texts do not share.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions.shipping import ship_with_tasks
from tidewatch.llm.shingles import WordHasher, mix, text_chunks
from tidewatch.llm.tables import corpus_table

ship_with_tasks(__name__)

EXACT_LANES = 8
LIKENESS_LANES = 256
_SEEDS = mix(np.arange(1, EXACT_LANES + 1, dtype=np.uint64)) | np.uint64(1)
# Text that one range of documents holds, about, and rows that are compared at once.
RANGE_BYTES, ROWS_AT_ONCE = 64 << 20, 1000

_COMPARED = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)
_BYTES = 8 * EXACT_LANES + 4 * LIKENESS_LANES


def vectors(data: np.ndarray, offsets: np.ndarray, words: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """Exact lanes and likeness lanes of each text."""
    texts = len(offsets) - 1
    sums = words.sums(data)
    breaks = np.flatnonzero(data == 10)
    # A paragraph starts with its text or after a line feed, so an empty text has one, too.
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    paragraphs = np.searchsorted(breaks, offsets[1:]) - np.searchsorted(breaks, offsets[:-1]) + 1
    owner = np.repeat(np.arange(texts), paragraphs)
    ends = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    exact = np.zeros((texts, EXACT_LANES), np.uint64)
    digest = words.hashes(sums, starts, ends) + mix((ends - starts).astype(np.uint64))
    first = np.concatenate([[0], np.cumsum(paragraphs)[:-1]])
    for lane, seed in enumerate(_SEEDS):
        exact[:, lane] = np.add.reduceat(mix(digest * seed), first)

    a, b, at = words.find(data, offsets)
    hashes = words.hashes(sums, a, b)
    together = np.searchsorted(ends, a, "right")  # the paragraph that a word is in
    pairs = np.flatnonzero(together[1:] == together[:-1])
    mixed = mix(hashes[pairs] * _SEEDS[0] + hashes[pairs + 1] * _SEEDS[1])
    text = owner[np.minimum(together[pairs], len(owner) - 1)]
    lane = (mixed >> np.uint64(56)).astype(np.int64)
    sign = (mixed & np.uint64(1)).astype(np.int64) * 2 - 1
    counts = np.bincount(text * LIKENESS_LANES + lane, sign, texts * LIKENESS_LANES).astype(np.int64)
    return exact, counts.astype(np.uint32).reshape(texts, LIKENESS_LANES)


def encode(exact: np.ndarray, likeness: np.ndarray) -> str:
    return base64.b64encode(exact.astype("<u8").tobytes() + likeness.astype("<u4").tobytes()).decode()


def decode(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    raw = base64.b64decode(fingerprint)
    return np.frombuffer(raw, "<u8", EXACT_LANES), np.frombuffer(raw, "<u4", offset=8 * EXACT_LANES)


def text_fingerprint(text: str) -> str:
    """The fingerprint of one text."""
    data = np.frombuffer(text.encode(), np.uint8)
    exact, likeness = vectors(data, np.array([0, len(data)]), paragraph_words())
    return encode(exact[0], likeness[0])


def insert(fingerprint: str, paragraphs: str) -> str:
    """The fingerprint of a text after further paragraphs were added to it."""
    (a, b), (c, d) = decode(fingerprint), decode(text_fingerprint(paragraphs))
    return encode(a + c, b + d)


def delete(fingerprint: str, paragraphs: str) -> str:
    """The fingerprint of a text after some of its paragraphs were taken out."""
    (a, b), (c, d) = decode(fingerprint), decode(text_fingerprint(paragraphs))
    return encode(a - c, b - d)


def paragraph_words() -> WordHasher:
    return WordHasher(b" \t\n\v\f\r", fold_case=False)


def fingerprints_of(texts: pa.Array, words: WordHasher) -> pa.Array:
    """Fingerprints of texts; a null text counts as empty."""
    chunks = (vectors(d, o, words) for d, o in text_chunks(texts))
    return pa.array([encode(e, v) for exact, likeness in chunks for e, v in zip(exact, likeness)], pa.string())


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprints of texts as a column function."""
    return fingerprints_of(texts, paragraph_words())


def likenesses(left: pa.Array, right: pa.Array) -> np.ndarray:
    """1 for equal fingerprints; else how much of the counts of word pairs both have in common, as estimated."""
    a, b = (np.frombuffer(b"".join(map(base64.b64decode, x.to_pylist())), np.uint8).reshape(-1, _BYTES) for x in (left, right))

    def squares(lanes: np.ndarray) -> np.ndarray:
        return (lanes.view("<i4").astype(float) ** 2).sum(1)

    c, d = (np.ascontiguousarray(x[:, 8 * EXACT_LANES :]).view("<u4") for x in (a, b))
    both = squares(c) + squares(d)
    near = np.clip(1 - squares(c - d) / np.maximum(both, 1), 0, 1) * (both > 0)
    return np.where((a == b).all(1), 1.0, near)


@F.arrow_udf(T.DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """The likeness of two fingerprints as a column function."""
    return pa.array(likenesses(left, right))


def with_next(documents: DataFrame, columns: list[str]) -> DataFrame:
    """``documents`` (doc_id, text and others) with ``next_<column>`` from the row with the next doc_id.

    After the last one comes the first.

    Documents are dealt into ranges of ids, as many as their texts need.  The first one of each range is also given to
    the range before, so each document meets its successor without a global sort in one task.
    Null ids come first, dealt and ordered by a hash of their texts; so are equal ids ordered.
    """
    spark = documents.sparkSession
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // RANGE_BYTES)
    bounds = sorted(set(documents.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges) or []))
    limits = F.array(*[F.lit(int(b)) for b in bounds]).cast("array<bigint>")
    text_hash = F.xxhash64("text")
    # Ranges of null ids have negative numbers.
    without_id = F.least(F.floor((text_hash / 2.0**64 + 0.5) * ranges), F.lit(ranges - 1)) - ranges
    part = F.when(F.col("doc_id").isNull(), without_id).otherwise(F.size(F.filter(limits, lambda b: b <= F.col("doc_id")))).cast("int")
    rows = documents.withColumn("place", F.struct("doc_id", text_hash.alias("hash"))).withColumn("part", part)
    firsts = sorted(rows.groupBy("part").agg(F.min("place").alias("first")).collect())  # one row for each range
    before = [(*f["first"], firsts[i - 1]["part"]) for i, f in enumerate(firsts)]
    seams = spark.createDataFrame(before, "id bigint, hash bigint, before int")
    seam = F.col("place.doc_id").eqNullSafe(F.col("id")) & (F.col("place.hash") == F.col("hash"))
    own = F.struct(F.col("part"), F.lit(False).alias("guest"))
    guests = F.when(F.col("before").isNull(), F.array(own)).otherwise(
        F.array(own, F.struct(F.col("before").alias("part"), F.lit(True).alias("guest")))
    )
    dealt = rows.join(F.broadcast(seams), seam, "left").select(*documents.columns, "place", F.inline(guests))
    order = Window.partitionBy("part").orderBy("guest", "place")
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return dealt.withColumns(following).where("NOT guest").drop("place", "part", "guest")


def compare_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of ``documents`` (doc_id, text) beside those of edited texts and of the next documents.

    In the edited text the last quarter of the characters is replaced by as many from the
    start of the next document.  Null texts count as empty; other columns are not read; an
    empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # A text is fingerprinted before it meets its successor, so that only edited texts pass through Python afterwards.
    rows = with_next(texts.withColumn("fingerprint", fingerprint("text")), ["text", "fingerprint"])
    n = F.char_length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next_text", F.lit(1), quarter))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = paragraph_words()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                doc_id, n_chars, digest, own, following, text = batch.slice(at, ROWS_AT_ONCE).columns
                changed = fingerprints_of(text, words)
                yield pa.RecordBatch.from_arrays(
                    [doc_id, n_chars, digest, own, changed, pa.array(likenesses(own, changed)), pa.array(likenesses(own, following))],
                    ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
                )

    return rows.select("doc_id", n.cast("bigint").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "next_fingerprint", "edited"
    ).mapInArrow(compare, _COMPARED)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents."""
    return compare_fingerprints(corpus_table(spark, data_dir, "documents"))
