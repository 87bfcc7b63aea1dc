"""All stages of the corpus pipeline on odd documents.  All texts here are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

CLASHING = ["toxicity", "removed_spans", "found_in", "component_id", "document", "row", "id", "n", "hash", "version"]


def text(seed: int, sentences: int) -> str:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    return " ".join(" ".join(word() for _ in range(10)).capitalize() + "." for _ in range(sentences))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    shared = text(1, 7)
    texts = {i: text(100 + i, 12) for i in range(20)}
    texts |= {20: texts[3], 21: texts[4].replace("a", "a", 1) + " one more", 22: None, 23: ""}
    texts |= {24: f"{text(201, 9)} {shared} {text(202, 9)}", 25: f"{text(203, 9)} {shared} {text(204, 9)}"}
    texts[26] = f"{text(205, 8)} {text(2, 4)} {text(206, 8)}"
    rows = [(i, t, "en", len(t or ""), *[f"own {i}"] * len(CLASHING)) for i, t in texts.items()]
    rows += [rows[5], rows[5], (None, text(300, 5), None, None, *["no id"] * len(CLASHING))]
    columns = "doc_id bigint, text string, lang string, n_chars bigint, " + ", ".join(f"{c} string" for c in CLASHING)
    spark.createDataFrame(rows, columns).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, text(2, 4))], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(10)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r["doc_id"]: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "n_chars", *CLASHING], name
    rows = docs.collect()
    ids = sorted(-1 if r["doc_id"] is None else r["doc_id"] for r in rows)
    assert ids == [-1, *range(20), 22, 23, 24, 25]  # without copies, the contaminated document and repeated rows
    for r in rows:
        assert [r[c] for c in CLASHING] == [before[r["doc_id"]][c] for c in CLASHING]
        assert r["n_chars"] == (None if r["text"] is None else len(r["text"]))
    left = {r["doc_id"]: r["text"] for r in rows}
    assert text(1, 7) in left[24] and left[25] == f"{text(203, 9)} {text(204, 9)}"


def test_toxicity_stage_keeps_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns and kept.exceptAll(docs).count() == 0


def test_empty_corpus(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
