"""Language identification with string kernels.

Two texts are as similar as the sets of their byte n-grams of one to four bytes
(a blended spectrum of presences).  Kernel values against a few landmark texts
stand for the whole kernel (Nystroem), a ridge regression on them tells each
language from the rest, and texts are scored in batches by matrix products.

A long text has nearly every hashed n-gram, whatever its language.  So it is cut
into even pieces, which together have all its n-grams, and its scores are the means of theirs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions.shipping import ship_with_tasks
from tidewatch.llm.samples import held_out, labelled_sample
from tidewatch.llm.shingles import text_chunks
from tidewatch.llm.tables import corpus_table

ship_with_tasks(__name__)

FEATURE_BITS = 13
# The longest piece of a text whose n-grams are taken together, and how many pieces are scored at once.
PIECE_BYTES, PIECES_AT_ONCE = 4096, 512
LANDMARKS = 200
TRAINING_ROWS = 4000
RIDGE = 1e-3


def pieces_of(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Offsets of the pieces of each text, the end of the text each piece is from, and the first piece of each text."""
    lengths = np.diff(offsets)
    counts = np.maximum(-(-lengths // PIECE_BYTES), 1)
    first = np.cumsum(counts) - counts
    text = np.repeat(np.arange(len(counts)), counts)
    starts = offsets[text] + lengths[text] * (np.arange(len(text)) - first[text]) // counts[text]
    return np.append(starts, offsets[-1]), offsets[text + 1], first


def ngram_presence(data: np.ndarray, offsets: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Which hashed n-grams begin in each piece, as a matrix of zeros and ones; they may reach on to the end of its text."""
    pieces, lengths = len(offsets) - 1, np.diff(offsets)
    present = np.zeros((pieces, 1 << FEATURE_BITS), np.float32)
    flat = present.reshape(-1)
    data = data[offsets[0] : offsets[-1] + 3]
    base = np.repeat(np.arange(pieces, dtype=np.int64) << FEATURE_BITS, lengths)
    remaining = np.repeat(text_ends - offsets[0], lengths) - np.arange(len(base))
    code = np.zeros(len(data), np.uint32)
    for n in range(1, 5):
        code = code[: len(data) - n + 1] * np.uint32(257) + data[n - 1 :] + np.uint32(1)
        place = (code * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)
        begun = min(len(code), len(base))
        whole = remaining[:begun] >= n  # no n-gram reaches into the next text
        flat[(base[:begun] + place[:begun])[whole]] = 1
    return present


@dataclass
class LanguageModel:
    """Landmark texts as packed presence bits, and the weight of each landmark for each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def __post_init__(self) -> None:
        self.unpacked = None

    def kernel(self, present: np.ndarray) -> np.ndarray:
        if self.unpacked is None:
            marks = np.unpackbits(self.landmarks, axis=1).astype(np.float32)
            self.unpacked = (marks / np.sqrt(np.maximum(marks.sum(1, keepdims=True), 1))).T.copy()
        return present @ self.unpacked / np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))

    def scores(self, present: np.ndarray) -> np.ndarray:
        return np.clip(self.kernel(present) @ self.weights, 0, 1)

    def text_scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Scores of whole texts: the means over their pieces."""
        bounds, ends, first = pieces_of(offsets)
        scores = np.concatenate([
            self.scores(ngram_presence(data, bounds[a : a + PIECES_AT_ONCE + 1], ends[a : a + PIECES_AT_ONCE]))
            for a in range(0, len(ends), PIECES_AT_ONCE)
        ])
        return np.add.reduceat(scores, first) / np.diff(np.append(first, len(ends)))[:, None]


def fit_language_model(bits: np.ndarray, labels: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """One ridge regression per language on the kernel values against evenly drawn landmarks."""
    languages = sorted(set(labels))
    by_label = {c: [i for i, x in enumerate(labels) if x == c] for c in languages}
    share = max(1, landmarks // max(1, len(languages)))
    marks = bits[[i for c in languages for i in by_label[c][:share]]]
    model = LanguageModel(languages, marks, np.zeros((len(marks), len(languages)), np.float32))
    if not languages:
        return model
    to_marks = model.kernel(np.unpackbits(bits, axis=1).astype(np.float32)).astype(np.float64)
    among = model.kernel(np.unpackbits(marks, axis=1).astype(np.float32)).astype(np.float64)
    wanted = np.array([[x == c for c in languages] for x in labels], float)
    # Each language weighs the same, however rare it is.
    weight = np.array([1 / len(by_label[x]) for x in labels])[:, None] * len(labels) / len(languages)
    left = to_marks.T @ (weight * to_marks) + ridge * len(labels) * (among + 1e-6 * np.eye(len(marks)))
    model.weights = np.linalg.solve(left, to_marks.T @ (weight * wanted)).astype(np.float32)
    model.unpacked = None  # tasks unpack the bits themselves
    return model


@F.arrow_udf(T.BinaryType())
def presence_bits(texts: pa.Array) -> pa.Array:
    """The n-grams of each text as bits; of a long text, those of its middle piece, as an example of what is scored."""
    rows: list[bytes] = []
    for data, offsets in text_chunks(texts):
        bounds, ends, first = pieces_of(offsets)
        for i in (first + np.append(first[1:], len(ends))) // 2:
            rows.append(np.packbits(ngram_presence(data, bounds[i : i + 2], ends[i : i + 1]) > 0).tobytes())
    return pa.array(rows, pa.binary())


def identify_language(documents: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """The language of every row of ``documents`` (doc_id, text, lang), read from its whole text.

    Learns from at most ``rows`` labelled documents outside the held-out quarter.  Returns
    doc_id, held_out, lang_pred and score.  A null text, or one without any letter, is
    ``und`` with score 0, and so is every text when nothing is labelled.
    """
    sample = labelled_sample(documents, documents.select("doc_id", "lang"), "lang", rows)
    learned = sample.where(F.col("text").rlike(r"\p{L}")).select("label", presence_bits("text")).limit(2 * rows).collect()
    bits = np.array([np.frombuffer(r[1], np.uint8) for r in learned], np.uint8).reshape(len(learned), (1 << FEATURE_BITS) // 8)
    model = fit_language_model(bits, [r[0] for r in learned])

    @F.arrow_udf("struct<language:string,score:double>")
    def best(texts: pa.Array) -> pa.Array:
        scores = [model.text_scores(d, o) for d, o in text_chunks(texts)]
        scores = np.concatenate(scores) if scores else np.zeros((0, len(model.languages)))
        names = pa.array(model.languages, pa.string()).take(pa.array(scores.argmax(1)))
        return pa.StructArray.from_arrays([names, pa.array(scores.max(1).astype(float))], ["language", "score"])

    found = best("text") if model.languages else F.lit(None).cast("struct<language:string,score:double>")
    guessed = documents.select("doc_id", F.col("text").rlike(r"\p{L}").alias("readable"), found.alias("best"))
    known = F.coalesce("readable", F.lit(False)) & F.col("best").isNotNull()
    return guessed.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"),
        F.when(known, F.col("best.language")).otherwise("und").alias("lang_pred"),
        F.when(known, F.col("best.score")).otherwise(0.0).alias("score"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return identify_language(corpus_table(spark, data_dir, "documents"))
