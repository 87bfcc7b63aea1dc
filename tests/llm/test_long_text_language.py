"""Language identification of texts of several hundred KB; all texts are made up for the test."""

from __future__ import annotations

import random

from tidewatch.llm.language import identify_language


def test_long_held_out_texts(spark):
    rng, rows = random.Random(8), []
    # The languages use the same letters, each some of them more often.
    letters = "abcdefghijklmnopqrstuvwxyz"
    weights = {lang: [rng.choice([1, 1, 4]) for _ in letters] for lang in ("xx", "yy", "zz")}

    def text(lang, n):
        drawn = "".join(rng.choices(letters, weights[lang], k=n))
        return " ".join(drawn[i : i + 6] for i in range(0, n, 6))

    rows = [(i, text(lang, 1500), lang) for i, lang in enumerate(["xx", "yy", "zz"] * 80)]
    long = [(1000 + i, text(lang, 400_000), lang) for i, lang in enumerate(["xx", "yy", "zz"] * 2)]
    documents = spark.createDataFrame(rows + [(i, t, None) for i, t, _ in long], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in identify_language(documents).collect()}
    assert [found[i]["lang_pred"] for i, _, _ in long] == [lang for _, _, lang in long]
    assert min(found[i]["score"] for i, _, _ in long) > 0.6
