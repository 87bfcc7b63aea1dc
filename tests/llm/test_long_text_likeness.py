"""The likeness of fingerprints of very long texts, whose frequent word pairs occur many thousand times."""

from __future__ import annotations

import random

from tidewatch.llm import fingerprints


def test_likeness_of_long_texts(spark):
    rng = random.Random(9)
    names = [f"w{i}" for i in range(300)]
    drawn = rng.choices(names, [1 / (i + 1) for i in range(300)], k=400_000)
    other = rng.choices(names[::-1], [1 / (i + 1) for i in range(300)], k=40_000)
    pair = [fingerprints.text_fingerprint(" ".join(w)) for w in (drawn, drawn[:360_000] + other)]
    near = spark.createDataFrame([tuple(pair)], "a string, b string").select(fingerprints.likeness("a", "b")).first()[0]
    assert near > 0.97
