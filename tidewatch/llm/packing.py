"""Documents packed into token sequences of a fixed length.

Only how many pieces there are of each length matters for a packing, and there
are no more lengths than tokens in a sequence.  So the packing is planned on
these counts: a piece's gap is closed by one, two or three other pieces whose
lengths sum up to it exactly, as often as their counts allow, and what is left
is packed best-fit.  The plan is a list of patterns; pieces take their places in
them by their number within their length.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.shipping import ship_with_tasks
from tidewatch.llm.tables import corpus_table, saved

ship_with_tasks(__name__)

SEQUENCE_TOKENS = 2048
# How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PARTS = 400_000

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class TokenIds(dict):
    """Token ids of texts, as little-endian unsigned 32-bit bytes.

    A single space between two visible characters always begins a token, so the parts
    of a text between such spaces are encoded once and then looked up.  ``added`` tokens
    stand for themselves wherever a text has them, and what lies between them is encoded alone.
    """

    def __init__(self, ranks: bytes, added: dict[str, int] | None = None):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.wide_space = re.compile(r"\s \s").search
        self.added = {token: np.array([i], "<u4").tobytes() for token, i in (added or {}).items()}
        longest_first = sorted(map(re.escape, self.added), key=len, reverse=True)
        self.split = re.compile(f"({'|'.join(longest_first)})").split if self.added else lambda text: [text]

    def __missing__(self, part: str) -> bytes:
        if len(self) >= CACHED_PARTS:
            self.clear()
        ids = self[part] = self.whole(" " + part)
        return ids

    def whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def of(self, text: str) -> bytes:
        return b"".join(self.added[part] if i % 2 else self.between(part) for i, part in enumerate(self.split(text)))

    def between(self, text: str) -> bytes:
        if self.wide_space(text):
            return self.whole(text)
        first, *parts = text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, parts))


def cut(ids: bytes, tokens: int) -> Iterator[tuple[int, bytes]]:
    """Start and ids of a document's pieces: all full but the first, which takes the remainder."""
    total = len(ids) // 4
    end = total % tokens or min(tokens, total)
    start = 0
    while start < total:
        yield start, ids[4 * start : 4 * end]
        start, end = end, end + tokens


def added_tokens(vocabulary: bytes) -> dict[str, int]:
    """Ids of the tokens that a vocabulary in JSON has besides those it merges."""
    tokens = json.loads(vocabulary)["added_tokens"]
    for token in tokens:
        if token["single_word"] or token["lstrip"] or token["rstrip"]:
            raise ValueError(f"added token {token['content']!r} depends on what stands beside it, which is not supported")
    return {token["content"]: token["id"] for token in tokens}


def token_pieces(documents: DataFrame, ranks: bytes, added: dict[str, int], tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of ``documents`` (doc_id, text): token ids, closed by id 0, cut to ``tokens`` at most.

    A null text counts as empty and so has one piece with id 0 alone.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenIds(ranks, added)
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.of(text.as_py() or "") + b"\0\0\0\0"
                rows += [(doc, i, s, len(p) // 4, zlib.crc32(p)) for i, (s, p) in enumerate(cut(ids, tokens))]
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(pieces, _PIECES)


def plan_patterns(counts: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns (times, lengths) that place every piece; ``counts[n]`` pieces have length n.

    From the longest length down, the gap beside a piece is filled exactly by a single
    length, a pair or a triple, as often as all of them are available.  Lengths with no
    exact complement left go best-fit, longest first, into the smallest gap that takes them.
    """
    left, size = counts.astype(np.int64).copy(), len(counts) - 1
    patterns: list[tuple[int, tuple[int, ...]]] = []
    rest: list[tuple[int, int]] = []

    def take(*lengths: int) -> bool:
        need = np.bincount(lengths, minlength=size + 1)
        used = np.flatnonzero(need)
        times = int((left[used] // need[used]).min())
        if times:
            left[used] -= times * need[used]
            patterns.append((times, lengths))
        return times > 0

    def pair(gap: int, ready: np.ndarray) -> tuple[int, int] | None:
        a = np.arange(1, gap // 2 + 1)
        both = np.flatnonzero(ready[a] & ready[gap - a] & ((2 * a != gap) | (left[a] > 1)))
        return (int(gap - a[both[-1]]), int(a[both[-1]])) if len(both) else None

    for length in range(size, 0, -1):
        while left[length]:
            gap = size - length
            if not gap:
                take(length)
                continue
            if left[gap] and take(length, gap):
                continue
            left[length] -= 1
            ready = left > 0
            found = pair(gap, ready)
            if not found:
                for third in np.flatnonzero(ready[: gap // 3 + 1])[::-1]:
                    left[third] -= 1
                    found = pair(gap - int(third), left > 0)
                    left[third] += 1
                    if found:
                        found += (int(third),)
                        break
            left[length] += 1
            if not (found and take(length, *found)):
                rest.append((length, int(left[length])))
                left[length] = 0
    return patterns + best_fit(rest, size)


def best_fit(pieces: list[tuple[int, int]], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Best-fit packing of (length, count) pairs, longest first, many equal sequences at a time."""
    open_: dict[int, dict[tuple[int, ...], int]] = {}  # gap: lengths so far: number of such sequences
    for length, n in sorted(pieces, reverse=True):
        while n:
            gap = min((g for g in open_ if g >= length), default=None)
            if gap is None:
                each = min(size // length, n)
                lengths, times, new_gap = (length,) * each, n // each, size - each * length
                n -= times * each
            else:
                before, there = open_[gap].popitem()
                each = min(gap // length, n)
                times = min(there, n // each)
                if there > times:
                    open_[gap][before] = there - times
                if not open_[gap]:
                    del open_[gap]
                lengths, new_gap = before + (length,) * each, gap - each * length
                n -= times * each
            same = open_.setdefault(new_gap, {})
            same[lengths] = same.get(lengths, 0) + times
    return [(times, lengths) for same in open_.values() for lengths, times in same.items()]


def pack(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (doc_id, piece, length and any others) with ``sequence_id`` and ``offset``.

    Pieces are numbered within their length by blocks of rows as they were stored, so a
    length that a third of all pieces share makes no large group.
    """
    spark = pieces.sparkSession
    stored = saved(pieces.withColumn("block", F.spark_partition_id()), "token-pieces")
    blocks = stored.groupBy("length", "block").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = saved(blocks.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-blocks")
    counts = np.zeros(tokens + 1, np.int64)
    for length, n in blocks.groupBy("length").agg(F.sum("n")).collect():  # at most one row for each length
        counts[length] = n
    places, sequence, used = [], 0, np.zeros(tokens + 1, np.int64)
    for times, lengths in plan_patterns(counts):
        offset = 0
        for length in lengths:
            places.append((length, int(used[length]), int(used[length]) + times, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    reach = spark.createDataFrame(places, "of_length bigint, first bigint, last bigint, sequence bigint, offset bigint")
    within = Window.partitionBy("length", "block").orderBy("doc_id", "piece")
    numbered = stored.join(blocks.drop("n"), ["length", "block"]).withColumn(
        "number", F.col("before") + F.row_number().over(within) - 1
    )
    here = (F.col("length") == F.col("of_length")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("last"))
    return numbered.join(F.broadcast(reach), here).select(  # a few places for each length
        *pieces.columns, (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset"
    )


def pack_documents(documents: DataFrame, vocabulary: str | None = None, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """All of ``documents`` (doc_id, text) in sequences of at most ``tokens`` tokens.

    ``vocabulary`` is the file of byte-level token ranks, by default ``byte_bpe_50k.tiktoken``
    in the folder that TOKENIZER_DIR names; it is read here and travels with the tasks.  The
    added tokens are those of the .json file beside it; only a given ``vocabulary`` may lack one.
    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()
    added, beside = {}, os.path.splitext(path)[0] + ".json"
    if vocabulary is None or os.path.exists(beside):
        with open(beside, "rb") as file:
            added = added_tokens(file.read())
    return pack(token_pieces(documents, ranks, added, tokens), tokens)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(corpus_table(spark, data_dir, "documents"))
