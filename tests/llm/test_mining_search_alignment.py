"""Phrase mining, nearest neighbours and token alignment against brute force.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidewatch.llm import alignment, collocations, neighbours
from tidewatch.llm.marks import MARK_BITS

TEXTS = "doc_id bigint, text string, lang string, n bigint, phrase string, whole string, row string"


def odd_texts() -> list[tuple[str | None, str | None]]:
    rng = random.Random(5)
    some = ["alpha", "beta", "Gamma", "delta.", "eps,", "ZETA", "eé", "日本", "x▁y"]
    texts = [" ".join(rng.choices(some, [9, 9, 5, 3, 2, 4, 2, 1, 0.2], k=rng.randrange(60))) for _ in range(60)]
    texts += ["new  york\tcity"] * 15 + ["New York city is"] * 9 + [None, "", " ", "a a a a a a a a a", "one\ntwo;three", "<|endoftext|> </s> <0x0A>"]
    texts += [" ".join(rng.choices(some, k=20000)), " lead", "trail ", "a  b \n c \U0001f389 fí"]
    return [(t, rng.choice(["en", "fr", None])) for t in texts]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, lang, 1, "p", "w", "r") for i, (t, lang) in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[0], (None, "alpha beta", None, None, None, None, None)], TEXTS).repartition(5)


def leading_phrases(rows: list[tuple[str | None, str | None]], support: int, top: int) -> dict[str, list[tuple]]:
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = {}
    for lang, f in counts.items():
        frequent = [p for p in f if len(p) > 1 and f[p] >= support]
        rows = []
        for p in frequent:
            if any(len(q) > len(p) and f[q] >= f[p] and any(q[i : i + len(p)] == p for i in range(len(q))) for q in frequent):
                continue
            score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]], total[lang]))
        out[lang] = [(i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right, n) in enumerate(sorted(rows)[:top])]
    return {lang: found for lang, found in out.items() if found}


@pytest.mark.parametrize("shard_words", [200, 3_000_000])
def test_phrases_equal_brute_force(texts, monkeypatch, shard_words):
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard_words)
    rows = [(r.text, r.lang) for r in texts.collect()]
    found = defaultdict(list)
    for r in collocations.find_collocations(texts, support=8, top=300).orderBy("lang", "rank").collect():
        found[r.lang].append((r["rank"], r.phrase, r.a, r.l, r.r, r.n, r.score))
    assert dict(found) == leading_phrases(rows, 8, 300)
    assert any(p[1] == "new york city" for rows in found.values() for p in rows)


def test_a_task_reports_a_phrase_once(spark, texts, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_WORDS", 200)
    every = np.full(1 << (MARK_BITS - 6), ~np.uint64(0))
    rows = texts.selectExpr("coalesce(lang, 'und') AS lang", "1L AS whole", "text").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)  # a shard ends with a batch at the earliest
    try:
        found = collocations.counted(rows, every).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len({(r.lang, r.phrase) for r in found}) > 1000
    assert sum(r.n for r in found if r.phrase == "") == sum(len(re.findall(r"[^ \t.,;:!?\n-\r]+", r.text or "")) for r in rows.collect())


def test_no_phrases(texts):
    assert collocations.find_collocations(texts.limit(0)).count() == 0
    assert collocations.find_collocations(texts.where("text IS NULL")).count() == 0


VECTORS = "vec_id bigint, embedding array<float>, cell string, leaf string, leaves string, query_id string"


def nearest(vectors: dict[int, np.ndarray], query: int, k: int) -> list[int]:
    scores = sorted((-float((v.astype(float) * vectors[query]).sum()), i) for i, v in vectors.items() if i != query)
    return [i for _, i in scores[:k]]


def test_neighbours_equal_brute_force_where_all_leaves_count(spark, monkeypatch):
    """With every leaf visited, ties, copies and odd vectors come out as in an exhaustive search."""
    monkeypatch.setattr(neighbours, "needed_visits", lambda *_: 1 << 30)
    monkeypatch.setattr(neighbours, "CELL_ROWS", 50)
    monkeypatch.setattr(neighbours, "CELL_QUERIES", 7)
    rng = np.random.default_rng(1)
    good = {i: rng.standard_normal(6).astype(np.float32) * (1 + i % 3) for i in range(400)}
    good |= {i: good[3] for i in range(400, 520)}  # one vector many times
    odd = [None, [], [0.0] * 6, [1.0, None] + [0.0] * 4, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in good.items()] + [(1000 + i, v) for i, v in enumerate(odd)] + [(None, [1.0] * 6), (7, good[7].tolist())]
    table = spark.createDataFrame([(*r, "a", "b", "c", "d") for r in rows], VECTORS).repartition(4)
    found = defaultdict(list)
    result = neighbours.nearest_neighbours(table, neighbours.F.col("vec_id") % 20 == 0, 20, leaf_rows=60)
    for r in result.orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
        assert r.score == pytest.approx(float(good[r.query_id].astype(float) @ good[r.vec_id]), abs=1e-12)
    assert found == {q: nearest(good, q, 20) for q in good if q % 20 == 0}


def test_neighbours_recall_in_clusters(spark):
    """In clustered vectors, few leaves are searched and the wanted recall is met."""
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 16)) * 4
    good = {i: (centres[i % 40] + rng.standard_normal(16)).astype(np.float32) for i in range(4000)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in good.items()], "vec_id bigint, embedding array<float>")
    found = defaultdict(set)
    for r in neighbours.nearest_neighbours(table, neighbours.F.col("vec_id") % 20 == 0, 10, leaf_rows=100).collect():
        found[r.query_id].add(r.vec_id)
    assert np.mean([len(found[q] & set(nearest(good, q, 10))) / 10 for q in range(0, 4000, 20)]) >= 0.9


def test_neighbours_of_few(spark):
    two = spark.createDataFrame([(0, [1.0, 0.0]), (20, [0.5, 0.5])], "vec_id bigint, embedding array<double>")
    ask = neighbours.F.col("vec_id") % 20 == 0
    assert sorted(map(tuple, neighbours.nearest_neighbours(two, ask).collect())) == [(0, 1, 20, 0.5), (20, 1, 0, 0.5)]
    assert neighbours.nearest_neighbours(two.limit(1), ask).count() == 0
    assert neighbours.nearest_neighbours(two.limit(0), ask).count() == 0


def test_neighbours_among_many_copies(spark):
    """Whatever leaf a query starts in, it gets as many neighbours as there can be."""
    rows = [(i, [1.0, 1.0, 0.0]) for i in range(300)] + [(300 + i, [1.0, float(i), 1.0]) for i in range(25)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(table, neighbours.F.col("vec_id") % 20 == 0).groupBy("query_id").count().collect()
    assert len(found) == 17 and all(r["count"] == 20 for r in found)


def aligned(text: str | None, tokenizer, model) -> tuple[int, int, int, Counter, str]:
    """Token counts, groups, links and the digest for one text, each token compared with each other one."""
    spelled = " " + (text or "")
    a, b = tokenizer.encode(spelled, add_special_tokens=False), model.encode(text or "")
    byte = alignment.printable_bytes()
    of_a = [bytes(byte[c] for c in tokenizer.id_to_token(i)) for i in a.ids]
    of_b = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [model.id_to_piece(i)]]
    if not text or b"".join(of_a) != spelled.encode() or b"".join(of_b) != spelled.encode():
        return 0, 0, 0, Counter(), ""
    ends_a, ends_b = (np.cumsum([len(t) for t in side]).tolist() for side in (of_a, of_b))
    starts_a, starts_b = [0, *ends_a], [0, *ends_b]
    links, j0 = Counter(), 0
    for i, id_a in enumerate(a.ids):
        while ends_b[j0] <= starts_a[i]:
            j0 += 1
        j = j0
        while j < len(b) and starts_b[j] < ends_a[i]:
            links[id_a, b[j]] += 1
            j += 1
    groups, i, j = [], 0, 0
    for end in sorted({*ends_a} & {*ends_b}):
        i2, j2 = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
        groups.append(",".join(map(str, a.ids[i:i2])) + "|" + ",".join(map(str, b[j:j2])))
        i, j = i2, j2
    return len(a.ids), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()


@pytest.mark.parametrize("frequent", [0, 50, 500_000])
def test_alignment_equals_brute_force(texts, monkeypatch, frequent):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    monkeypatch.setattr(alignment, "CHUNK_CHARS", 3000)
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        vocabulary, model = a.read(), b.read()
    tokenizer, pieces = Tokenizer.from_str(vocabulary), SentencePieceProcessor(model_proto=model)
    tokenizer.encode_special_tokens = True
    each = [(r.doc_id, aligned(r.text, tokenizer, pieces)) for r in texts.select("doc_id", "text").collect()]
    holders = Counter(pair for _, found in each for pair in found[3])
    most = Counter()
    for (a_id, _), n in holders.items():
        most[a_id] = max(most[a_id], n)
    wanted = sorted((
        (-1 if doc is None else doc, n_a, n_b, groups, sum(links.values()), sum(t for p, t in links.items() if holders[p] == most[p[0]]),
         sum(t * holders[p] for p, t in links.items()), digest)
        for doc, (n_a, n_b, groups, links, digest) in each
    ))
    got = alignment.align_tokenizers(texts, vocabulary, model).collect()
    assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in got) == wanted
    assert alignment.align_tokenizers(texts.limit(0), vocabulary, model).count() == 0


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_merge_in_pieces(size):
    """Cutting the merge anywhere gives the same links."""
    rng = np.random.default_rng(size)
    for _ in range(20):
        a, b = (np.unique(np.append(rng.integers(1, 60, rng.integers(1, 40)), 60)) for _ in range(2))
        left, right, closes = alignment.align(a, b, size)
        ends = np.union1d(a, b)
        assert left.tolist() == np.searchsorted(a, ends).tolist() and right.tolist() == np.searchsorted(b, ends).tolist()
        assert ends[closes].tolist() == np.intersect1d(a, b).tolist()
