"""How the tokens of two tokenizers line up in the same text.

Both tokenizers cut a text's bytes into tokens.  Where tokens of both end at the same
byte, the text falls into groups: the shortest stretches that both spell with whole
tokens.  Inside a group, tokens are linked where they share bytes.  Over a corpus, the
number of documents with a link tells which token of one vocabulary stands for which of
the other.

Linking is a merge of two sorted lists, the ends of both tokenizations.  Binary searches
along the diagonals of that merge cut it into pieces of equal work that need nothing of
each other; their links are then stitched into groups.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.shipping import ship_with_tasks
from tidewatch.llm.packing import SPLIT
from tidewatch.llm.tables import corpus_table, saved

ship_with_tasks(__name__)

# Ends that are merged in one piece, and characters of text that are aligned together (a longer text alone).
PIECE_ENDS, CHUNK_CHARS = 1 << 15, 1 << 20
CACHED_PARTS = 300_000
# Links in so many different pairs at most are looked up in a table that all tasks hold; the rest are joined.
FREQUENT_PAIRS = 500_000

_ALIGNED = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
    "pairs array<bigint>, times array<bigint>"
)


def printable_bytes() -> dict[str, int]:
    """The byte for each character of byte-level vocabularies: bytes without a visible form take characters from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(c): b for c, b in [*zip(visible, visible), *zip(range(256, 512), hidden)]}


class TokenPair:
    """Token ids of texts under a byte-level tokenizer (A) and a sentence-piece one (B), both with a space in front.

    Neither lets a token run on from a visible character into a space, so the parts of a
    text between such places are encoded once and then looked up.
    """

    def __init__(self, vocabulary: str, model: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        # Ids of a byte-level vocabulary follow the order of its merges.  Added tokens are no part of it, so their
        # strings are ordinary text.
        byte, entries = printable_bytes(), json.loads(vocabulary)["model"]["vocab"]
        ranks = {bytes(byte[c] for c in entry): i for entry, i in entries.items()}
        self.encode_a = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.b = SentencePieceProcessor(model_proto=model)
        self.bytes_a = [b""] * (max(entries.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        if any(re.search(r"\S ", token.decode(errors="replace")) for token in [*self.bytes_a, *self.bytes_b]):
            raise ValueError("a token goes on after a space, so texts cannot be encoded in parts")
        self.space = self.b.piece_to_id("▁")
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in side], np.int64) for side in (self.bytes_a, self.bytes_b))
        self.parts = re.compile(r"(?<=\S) ").split
        self.ids_a: dict[str, bytes] = {}
        self.ids_b: dict[str, bytes] = {}
        self.misspelled: set[str] = set()
        names = [str(i).encode() for i in range(max(len(self.bytes_a), len(self.bytes_b)))]
        # Decimal ids with what follows them: inside a group, and at the end of its A or B tokens.
        self.names = [name + end for end in (b",", b"|", b";") for name in names]
        self.inside, self.last_a, self.last_b = (i * len(names) for i in range(3))

    def learn(self, parts: set[str]) -> None:
        """Encode those of ``parts`` that are not known yet; ids are kept as 32-bit numbers."""
        new = list(parts.difference(self.ids_a))
        if len(self.ids_a) + len(new) > CACHED_PARTS:
            self.ids_a.clear(), self.ids_b.clear(), self.misspelled.clear()
            new = list(parts)
        spelled = self.bytes_b.__getitem__
        for part, b in zip(new, self.b.encode(new, num_threads=1)):
            b = b or [self.space]
            if b"".join(map(spelled, b)) != b" " + part.encode():
                self.misspelled.add(part)
            self.ids_a[part] = array("i", self.encode_a(" " + part)).tobytes()
            self.ids_b[part] = array("i", b).tobytes()

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """Both sides' ids; none at all for an empty text or one that B does not spell byte for byte."""
        split = [self.parts(text) if text else [] for text in texts]
        self.learn(set().union(*split))
        return [
            (b"".join(map(self.ids_a.__getitem__, parts)), b"".join(map(self.ids_b.__getitem__, parts)))
            if self.misspelled.isdisjoint(parts) else (b"", b"")
            for parts in split
        ]


def equal_pieces(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the merge of two sorted lists stands after each ``size`` steps: how many of ``a`` and of ``b`` are taken.

    Of equal values, that of ``a`` comes first.
    """
    steps = np.append(np.arange(0, len(a) + len(b), size), len(a) + len(b))
    low, high = np.maximum(steps - len(b), 0), np.minimum(steps, len(a))
    while (low < high).any():
        open_, middle = low < high, (low + high) // 2
        taken = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(steps - middle - 1, 0, len(b) - 1)]
        low, high = np.where(open_ & taken, middle + 1, low), np.where(open_ & ~taken, middle, high)
    return low, steps - low


def links_of_piece(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between tokens of one piece, given their ends: one for each end, with the token of the other side around it.

    Returns both tokens' places in the piece and the end.  The place after the last one
    stands for the first token of a later piece.
    """
    return (
        np.concatenate([np.arange(len(a)), np.searchsorted(a, b)]),
        np.concatenate([np.searchsorted(b, a), np.arange(len(b))]),
        np.concatenate([a, b]),
    )


def align(ends_a: np.ndarray, ends_b: np.ndarray, size: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links (token of A, token of B) in text order, and which of them close a group.

    The ends are those of the same bytes, so the last ones are equal.
    """
    at_a, at_b = equal_pieces(ends_a, ends_b, size)
    a, b, closes = [], [], []
    for i, (i0, i1, j0, j1) in enumerate(zip(at_a[:-1], at_a[1:], at_b[:-1], at_b[1:])):
        left, right, end = links_of_piece(ends_a[i0:i1], ends_b[j0:j1])
        left, right = left + i0, right + j0
        # An end that both sides have is one link.  Its two halves may lie in adjacent pieces; the first one counts.
        of_b = np.arange(len(end)) >= i1 - i0
        both = np.where(of_b, False, ends_b[np.minimum(right, len(ends_b) - 1)] == end)
        again = of_b & (ends_a[np.minimum(left, len(ends_a) - 1)] == end)
        if i and i0 and j1 > j0:
            again |= of_b & (end == ends_a[i0 - 1])
        order = np.argsort(end[~again], kind="stable")
        a.append(left[~again][order])
        b.append(right[~again][order])
        closes.append(both[~again][order])
    return np.concatenate(a), np.concatenate(b), np.concatenate(closes)


def align_texts(texts: list[str | None], pair: TokenPair) -> dict[str, list | np.ndarray]:
    """The columns of an alignment for some texts, without their ids."""
    sides = pair.encode(texts)
    a, b = (np.frombuffer(b"".join([s[i] for s in sides]), "<i4").astype(np.int64) for i in (0, 1))
    n_a, n_b = (np.array([len(s[i]) // 4 for s in sides], np.int64) for i in (0, 1))
    upto_a, upto_b = np.cumsum(n_a), np.cumsum(n_b)
    if not len(a):
        none = np.zeros(len(texts), np.int64)
        return {"n_a": none, "n_b": none, "n_groups": none, "n_links": none, "groups": [""] * len(texts),
                "pairs": none[:0], "times": none[:0], "upto": none}
    left, right, closes = align(np.cumsum(pair.sizes_a[a]), np.cumsum(pair.sizes_b[b]))
    text = np.searchsorted(upto_a, left, "right")

    # Each group is written as its A tokens and then its B tokens.
    last_a, last_b = left[closes], right[closes]
    group_a, group_b = (np.searchsorted(last, np.arange(len(x))) for last, x in ((last_a, a), (last_b, b)))
    written = np.empty(len(a) + len(b), np.int64)
    name_a, name_b = a + pair.inside, b + pair.inside
    name_a[last_a], name_b[last_b] = a[last_a] + pair.last_a, b[last_b] + pair.last_b
    written[np.arange(len(a)) + np.append(0, last_b + 1)[group_a]] = name_a
    written[np.arange(len(b)) + last_a[group_b] + 1] = name_b
    names, groups, start = pair.names, [], 0
    for end in (upto_a + upto_b).tolist():
        spelled = b"".join([names[i] for i in written[start:end].tolist()])[:-1]
        groups.append(hashlib.sha256(spelled).hexdigest() if spelled else "")
        start = end

    ids = a[left] * len(pair.bytes_b) + b[right]
    order = np.lexsort((ids, text))
    ids, owner = ids[order], text[order]
    first = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (owner[1:] != owner[:-1])])
    count = lambda x: np.bincount(x, minlength=len(texts))
    return {"n_a": n_a, "n_b": n_b, "n_groups": count(text[closes]), "n_links": count(text), "groups": groups,
            "pairs": ids[first], "times": np.diff(np.r_[first, len(ids)]), "upto": np.cumsum(count(owner[first]))}


def aligned_documents(documents: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """``documents`` (doc_id, text) with their groups, and how often each pair of ids is linked in them.

    A pair is the A id times the size of the B vocabulary plus the B id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenPair(vocabulary, model)
        for batch in batches:
            sizes = np.cumsum([len(t) if (t := x.as_py()) else 0 for x in batch.column("text")])
            start = 0
            while start < batch.num_rows:
                done = sizes[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(sizes, done + CHUNK_CHARS, "right")))
                some = batch.slice(start, end - start)
                found = align_texts(some.column("text").to_pylist(), pair)
                upto = pa.array(np.append(0, found["upto"]), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    some.column("doc_id"), *(pa.array(found[c], pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")),
                    pa.array(found["groups"], pa.string()),
                    *(pa.ListArray.from_arrays(upto, pa.array(found[c], pa.int64())) for c in ("pairs", "times")),
                ], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])
                start = end

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, _ALIGNED)


def align_tokenizers(documents: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """How the tokens of two tokenizers line up in each of ``documents`` (doc_id, text; other columns are not read).

    ``vocabulary`` is the JSON text of a byte-level tokenizer (A), ``model`` a sentence-piece model (B).
    Returns for each row doc_id, the numbers of tokens, groups and links, and a digest of the groups.
    n_best counts the links whose pair no other pair of the same A id exceeds in documents;
    count_sum adds up the documents of each link's pair.  A null or empty text has no tokens, and
    neither has one that a tokenizer does not spell byte for byte.  Rows that repeat count as
    documents of their own.  An empty table gives an empty result.
    """
    width = len_of_model(model)
    rows = saved(
        aligned_documents(documents, vocabulary, model).withColumn("row", F.monotonically_increasing_id()), "aligned-tokens"
    )
    links = rows.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    holders = links.groupBy("pair").agg(F.count(F.lit(1)).alias("holders"))
    same_a = Window.partitionBy(F.expr(f"pair div {width}"))
    holders = saved(holders.withColumn("best", F.col("holders") == F.max("holders").over(same_a)), "token-pairs")

    # No more than FREQUENT_PAIRS pairs can have this many documents each.  Only rare pairs are joined
    # by a shuffle, so none of its keys is hot.
    all_links = holders.agg(F.coalesce(F.sum("holders"), F.lit(0))).first()[0]
    frequent = F.col("holders") * FREQUENT_PAIRS >= all_links
    common = F.broadcast(holders.where(frequent))
    rated = links.join(common, "pair").unionByName(links.join(common, "pair", "left_anti").join(holders.where(~frequent), "pair"))
    sums = rated.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("holders")).alias("count_sum")
    )
    return rows.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_best", "count_sum")],
        "groups_sha256",
    )


def len_of_model(model: bytes) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model).get_piece_size()


def document_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents under two public vocabularies, read from ``tokenizer_dir`` (by default what TOKENIZER_DIR names)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return align_tokenizers(corpus_table(spark, data_dir, "documents"), json.dumps(json.load(a)), b.read())
