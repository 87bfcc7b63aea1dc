"""Toxicity of texts by a small bidirectional recurrent network.

Every word enters as the sum of three learned vectors: one for the word, one
for its first characters and one for its last ones.  Gated recurrent units read
each window of words in both directions, attention pools their states, and a
text scores as its most toxic window.  The network is trained with numpy on
labelled texts whose toxic part is unknown: in each pass, the window that
scores highest stands for its text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions.shipping import ship_with_tasks
from tidewatch.llm.samples import held_out, labelled_sample
from tidewatch.llm.shingles import WordHasher, text_chunks
from tidewatch.llm.tables import corpus_table

ship_with_tasks(__name__)

WINDOW, STRIDE = 32, 24
BUCKET_BITS = 15
WIDTH, HIDDEN = 8, 8
FIRST_BYTES, LAST_BYTES = 4, 3
TRAINING_ROWS = 4000
THRESHOLD = 0.3
PASSES = 9
# Passes until the texts' highest windows are looked for anew.
SEARCH_EVERY = 3
# A word or word part needs this many texts before it starts with an opinion of its own.
LEAST_TEXTS = 5


def word_features(words: WordHasher, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word, its beginning and its end, and the number of words before each text."""
    starts, ends, at = words.find(data, offsets)
    sums = words.sums(data)
    spans = (starts, ends), (starts, np.minimum(ends, starts + FIRST_BYTES)), (np.maximum(starts, ends - LAST_BYTES), ends)
    buckets = [
        (words.hashes(sums, a, b) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32) + (i << BUCKET_BITS)
        for i, (a, b) in enumerate(spans)
    ]
    return np.stack(buckets, 1), at


def letters_only() -> WordHasher:
    """ASCII punctuation, digits and white space separate words here."""
    return WordHasher(bytes(b for b in range(128) if not chr(b).isalpha()))


def windows(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all overlapping windows (-1: none), and the number of windows before each text.

    Every text has a window, even without words, and its last window reaches its last word.
    """
    lengths = np.diff(at)
    each = 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE))
    before = np.concatenate([[0], np.cumsum(each)])
    turn = np.arange(before[-1]) - np.repeat(before[:-1], each)
    first = np.repeat(at[:-1], each) + turn * STRIDE
    number = first[:, None] + np.arange(WINDOW)
    return np.where(number < np.repeat(at[1:], each)[:, None], number, -1), before


def own_words(features: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features of the words in some windows alone, and the windows' word numbers into them."""
    there = numbers >= 0
    within = np.full(numbers.shape, -1)
    within[there] = np.arange(there.sum())
    return features[numbers[there]], within


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class ToxicityNetwork:
    """Embeddings, two gated recurrent layers (forwards, backwards), attention and a logistic output."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        self.p = {
            "E": draw(3 << BUCKET_BITS, WIDTH) * np.float32(0.1),
            **{f"{k}{d}": v for d in "fb" for k, v in (
                ("W", draw(WIDTH, 3 * HIDDEN)), ("U", draw(HIDDEN, 3 * HIDDEN)), ("c", np.zeros(3 * HIDDEN, np.float32)))},
            "a": draw(2 * HIDDEN), "o": draw(2 * HIDDEN), "b": np.zeros(1, np.float32),
        }
        self.slope, self.level = 1.0, 0.0
        self.plain = 0.0  # highest window of an ordinary text, which stands for texts without words

    def read(self, x: np.ndarray, mask: np.ndarray, d: str, keep: list | None = None) -> np.ndarray:
        """States of one direction for inputs (time, window, width); ``keep`` gathers what training needs."""
        W, U, c = self.p["W" + d], self.p["U" + d], self.p["c" + d]
        given = x @ W + c
        h = np.zeros((x.shape[1], HIDDEN), np.float32)
        states = np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)) if d == "f" else reversed(range(len(x))):
            own = h @ U
            gates = sigmoid(given[t, :, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            n = np.tanh(given[t, :, 2 * HIDDEN :] + r * own[:, 2 * HIDDEN :])
            new = np.where(mask[t][:, None], n + z * (h - n), h)
            if keep is not None:
                keep.append((t, h, z, r, n, own[:, 2 * HIDDEN :]))
            states[t] = h = new
        return states

    def forward(self, features: np.ndarray, numbers: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Logits of windows given as word numbers into ``features``."""
        embedded = self.p["E"][features].sum(1) if len(features) else np.zeros((1, WIDTH), np.float32)
        mask = (numbers >= 0).T
        x = embedded[np.maximum(numbers, 0).T] * mask[..., None]
        steps: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self.read(x, mask, d, steps[d] if keep is not None else None) for d in "fb"], 2)
        weight = np.exp(np.clip(states @ self.p["a"], -30, 30)) * mask
        weight /= np.maximum(weight.sum(0), 1e-9)
        pooled = (states * weight[..., None]).sum(0)
        if keep is not None:
            keep.update(x=x, mask=mask, steps=steps, states=states, weight=weight, pooled=pooled)
        return pooled @ self.p["o"] + self.p["b"][0]

    def logits(self, features: np.ndarray, numbers: np.ndarray, at_once: int = 4096) -> np.ndarray:
        """Logits of any number of windows, some at a time."""
        return np.concatenate([self.forward(*own_words(features, numbers[i : i + at_once])) for i in range(0, len(numbers), at_once)])

    def gradients(self, features: np.ndarray, numbers: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss, by backpropagation through time."""
        k: dict = {}
        slope = (sigmoid(self.forward(features, numbers, k)) - wanted).astype(np.float32) / len(wanted)
        g = {"o": k["pooled"].T @ slope, "b": slope.sum(keepdims=True)}
        to_pooled = slope[:, None] * self.p["o"]
        to_weight = (k["states"] * to_pooled).sum(2)
        to_logit = k["weight"] * (to_weight - (to_weight * k["weight"]).sum(0))
        g["a"] = np.einsum("tw,twh->h", to_logit, k["states"])
        to_states = k["weight"][..., None] * to_pooled + to_logit[..., None] * self.p["a"]
        to_x = np.zeros_like(k["x"])
        for d, part in ("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None)):
            W, U = self.p["W" + d], self.p["U" + d]
            gW, gU, gc = np.zeros_like(W), np.zeros_like(U), np.zeros(3 * HIDDEN, np.float32)
            carried = np.zeros((len(wanted), HIDDEN), np.float32)
            for t, h, z, r, n, own in reversed(k["steps"][d]):
                live = k["mask"][t][:, None]
                total = carried + to_states[t, :, part]
                new = total * live
                to_n = new * (1 - z) * (1 - n * n)
                to_z = new * (h - n) * z * (1 - z)
                to_r = to_n * own * r * (1 - r)
                inner = np.concatenate([to_z, to_r, to_n], 1)
                outer = np.concatenate([to_z, to_r, to_n * r], 1)
                gW += k["x"][t].T @ inner
                gc += inner.sum(0)
                gU += h.T @ outer
                to_x[t] += inner @ W.T
                carried = total * ~live + new * z + outer @ U.T
            g |= {"W" + d: gW, "U" + d: gU, "c" + d: gc}
        live = k["mask"]
        g["E"] = np.zeros_like(self.p["E"])
        np.add.at(g["E"], features[numbers.T[live]], to_x[live][:, None, :])
        return g

    def score(self, features: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Probability for each text: that of its highest window."""
        numbers, before = windows(at)
        highest = np.maximum.reduceat(self.logits(features, numbers), before[:-1])
        return sigmoid(self.slope * np.where(np.diff(at) > 0, highest, self.plain) + self.level)


def label_opinion(features: np.ndarray, at: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """How much more often each bucket occurs in positive texts, as a smoothed log ratio; 0 where it is rare.

    Texts labelled -1 are left out.
    """
    text = np.repeat(np.arange(len(labels)), np.diff(at))
    counts = np.zeros((2, 3 << BUCKET_BITS))
    for column in features.T:
        pairs = np.unique(text.astype(np.int64) << 32 | column)
        pairs = pairs[labels[pairs >> 32] >= 0]
        np.add.at(counts, (labels[pairs >> 32], pairs & 0xFFFFFFFF), 1)
    share = (counts + 1) / (np.bincount(labels[labels >= 0], minlength=2)[:, None] + 2)
    return np.where(counts.sum(0) >= LEAST_TEXTS, np.log(share[1] / share[0]), 0).astype(np.float32)


def fit_toxicity_network(features: np.ndarray, at: np.ndarray, labels: np.ndarray, passes: int = PASSES) -> ToxicityNetwork:
    """Trains on texts given by their word features, the words before each text, and 0/1 labels.

    Every fifth text is kept for the calibration of the scores.
    """
    net, rng = ToxicityNetwork(), np.random.default_rng(0)
    numbers, before = windows(at)
    text = np.repeat(np.arange(len(labels)), np.diff(before))
    learned = np.arange(len(labels)) % 5 != 4
    if len(set(labels[learned])) < 2 or len(set(labels[~learned])) < 2:
        learned[:] = True
    opinion = label_opinion(features, at, np.where(learned, labels, -1))
    for i in range(3):  # one input dimension starts out as the opinion on words, beginnings and ends each
        own = slice(i << BUCKET_BITS, (i + 1) << BUCKET_BITS)
        net.p["E"][own, i] = opinion[own] / 2
    summed = np.concatenate([np.zeros(1), opinion[features].sum(1)])
    value = summed[numbers + 1].max(1)
    others = np.flatnonzero((labels[text] == 0) & learned[text])
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items()}
    step = 0
    for turn in range(passes):
        if turn and turn % SEARCH_EVERY == 0:
            value = net.logits(features, numbers)
        highest = np.lexsort((value, text))[before[1:] - 1][learned]  # the last of each text's windows
        chosen = rng.permutation(np.concatenate([highest, rng.choice(others, min(len(highest), len(others)))]))
        for batch in np.array_split(chosen, -(-len(chosen) // 128)):
            step += 1
            wanted = labels[text[batch]].astype(np.float32)
            for k, g in net.gradients(*own_words(features, numbers[batch]), wanted).items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                net.p[k] -= 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    unseen = ~learned if not learned.all() else learned
    highest = np.maximum.reduceat(net.logits(features, numbers), before[:-1])
    net.plain = float(np.median(highest[labels == 0]))
    calibrate(net, highest[unseen], labels[unseen])
    return net


def calibrate(net: ToxicityNetwork, highest: np.ndarray, labels: np.ndarray) -> None:
    """A logistic regression from a text's highest window to its label, by damped Newton steps."""
    middle, spread = highest.mean(), highest.std() + 1e-6
    x = np.stack([(highest - middle) / spread, np.ones(len(highest))], 1).astype(float)
    w = np.zeros(2)
    for _ in range(200):
        p = sigmoid(x @ w)
        curve = (x.T * (p * (1 - p))) @ x + np.eye(2)
        w = w - 0.5 * np.linalg.solve(curve, x.T @ (p - labels) + 0.1 * w)
    net.slope = float(max(w[0], 1e-3) / spread)
    net.level = float(w[1] - net.slope * middle)


@F.arrow_udf(T.BinaryType())
def packed_features(texts: pa.Array) -> pa.Array:
    words, rows = letters_only(), []
    for data, offsets in text_chunks(texts):
        features, at = word_features(words, data, offsets)
        rows += [features[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]
    return pa.array(rows, pa.binary())


def score_toxicity(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Toxicity of every row of ``documents`` (doc_id, text and any others), from its whole text.

    Learns from at most ``rows`` rows of ``labels`` (doc_id, toxic) outside the held-out
    quarter.  Adds ``toxicity`` (0 to 1); empty and null texts get the score of a text
    without toxic words.  Without any labels, or with labels of one kind only, the score is
    their mean, or 0.
    """
    learned = labelled_sample(documents, labels.select("doc_id", "toxic"), "toxic", rows)
    learned = learned.select("label", packed_features("text")).limit(2 * rows).collect()
    marks = np.array([r[0] for r in learned], np.int64)
    if len(set(marks)) < 2:
        return documents.withColumn("toxicity", F.lit(float(marks.mean()) if len(marks) else 0.0))
    parts = [np.frombuffer(r[1], np.int32).reshape(-1, 3) for r in learned]
    net = fit_toxicity_network(np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])]), marks)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        words = letters_only()
        scores = [net.score(*word_features(words, d, o)) for d, o in text_chunks(texts)]
        return pa.array(np.concatenate(scores).astype(float) if scores else [], pa.float64())

    return documents.withColumn("toxicity", toxicity("text"))


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Score of every document, and whether it reaches the threshold."""
    scored = score_toxicity(
        corpus_table(spark, data_dir, "documents").select("doc_id", "text"), corpus_table(spark, data_dir, "labels")
    )
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"),
    )
