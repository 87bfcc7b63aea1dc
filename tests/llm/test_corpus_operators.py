"""Corpus operators against brute force, round trips and held-out accuracy on small rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tidewatch.llm import fingerprints, packing, similarity_join, toxicity
from tidewatch.llm.components import connect
from tidewatch.llm.decontamination import find_items
from tidewatch.llm.language import identify_language
from tidewatch.llm.line_dedup import drop_repeated_lines
from tidewatch.llm.repeated_strings import remove_repeats
from tidewatch.llm.sharding import assign_shards, ring_owners
from tidewatch.llm.similarity_join import similar_documents
from tidewatch.llm.url_filter import judge_pages, spread

SCHEMA = "doc_id bigint, text string, lang string, source string, row string"


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


def odd_rows() -> list[tuple]:
    """Copies, near copies, a shared passage, long, empty and null texts, repeated rows and null ids."""
    base, shared = words(120, 1), " ".join(words(90, 2))
    near = base[:60] + ["changed"] + base[61:]
    texts = [" ".join(base), " ".join(base), " ".join(near), "", None, " \n ", "one two", "one two", "ONE two"]
    texts += [" ".join(words(40, 10 + i)) + "\n" + shared + "\n" + " ".join(words(30, 50 + i)) for i in range(4)]
    texts += ["a" * 1000, " ".join(words(6000, 99)), "äöü ß " * 80]
    rows = [(i, t, "en", "s", "x") for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[9], (None, texts[0], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_strings_equal_brute_force(documents, nothing):
    data = [(r[0], (r[1] or "").encode()) for r in odd_rows()]
    seen = Counter(t[p : p + 400] for _, t in data for p in range(len(t) - 399))
    wanted = []
    for doc, text in data:
        gone = bytearray(len(text))
        for p in range(len(text) - 399):
            if seen[text[p : p + 400]] > 1:
                gone[p : p + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(b > a for a, b in zip(b"\0" + bytes(gone), gone))
        wanted.append((doc, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    found = [tuple(r)[:5] for r in remove_repeats(documents).collect()]
    assert sorted(found, key=repr) == sorted(wanted, key=repr)
    assert remove_repeats(nothing).count() == 0


def test_text_without_repeated_strings(spark):
    """The shared bytes begin and end inside characters, whose other halves would make an é in the first text."""
    shared = " ".join(words(90, 2))
    texts = {0: f"aé{shared}éb", 1: f"cĩ{shared}èd", 2: "één", 3: None}
    found = remove_repeats(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {0: "ab", 1: "cd", 2: "één", 3: ""}
    assert {r.doc_id: r.kept_sha256 for r in found}[0] == hashlib.sha256("aéb".encode()).hexdigest()


def test_similar_documents_equal_brute_force(documents, nothing):
    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    rows = [(r[0], shingles(r[1])) for r in odd_rows() if r[0] is not None]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = {g: min(rows[i][0] for i, h in enumerate(group) if h == g) for g in group}
    wanted = sorted((doc, len(s), lowest[g]) for (doc, s), g in zip(rows, group))
    found = similar_documents(documents.where("doc_id IS NOT NULL"), 4, 85).collect()
    assert sorted(map(tuple, found)) == wanted
    assert similar_documents(documents, 4, 85).count() == len(odd_rows())
    assert similar_documents(nothing, 4, 85).count() == 0


def test_large_groups_keep_every_link(spark, monkeypatch):
    """Chains of slowly changing sets in one group of many blocks, in which only neighbours are similar."""
    monkeypatch.setattr(similarity_join, "BLOCK_SETS", 4)
    rng, rows, wanted = random.Random(5), [], {}
    for chain, length in enumerate((40, 9, 1, 3)):
        tokens = [chain * 10_000 + i for i in range(60)]
        keys = [rng.randrange(-(1 << 60), 1 << 60) for _ in range(length)]
        for turn, key in enumerate(keys):
            tokens = [*tokens[4:], *(chain * 10_000 + 100 + turn * 4 + i for i in range(4))]
            rows.append((key, len(tokens), np.sort(np.array(tokens, np.uint64)).tobytes()))
            wanted[key] = min(keys)
    sets = spark.createDataFrame(rows, "key bigint, n bigint, tokens binary").repartition(3)
    groups = spark.createDataFrame([(r[0], 1) for r in rows], "node bigint, component bigint")
    found = dict(map(tuple, similarity_join.similar_sets(sets, groups, 85).collect()))
    assert {k: found.get(k, k) for k in wanted} == wanted


def test_crowded_buckets_are_compared_in_blocks(spark, monkeypatch):
    """Near copies that share their first tokens never come together in a block larger than allowed, and all links are found."""
    monkeypatch.setattr(similarity_join, "BUCKET_SETS", 8)
    rng, rows, wanted = random.Random(6), [], {}
    for family in range(2):
        keys = [rng.randrange(-(1 << 60), 1 << 60) for _ in range(60)]
        for key in keys:
            tokens = np.array([family * 1000 + i * 7 for i in range(90)] + [rng.randrange(1 << 60) for _ in range(5)], np.uint64)
            rows.append((key, len(tokens), similarity_join.sketches([tokens])[0]))
            wanted[key] = min(keys)
    classes = spark.createDataFrame(rows, "key bigint, n bigint, sketch binary").repartition(3)
    buckets = spark.createDataFrame([(b, r[0]) for r in rows for b in (1, 1, 2)] + [(3, rows[0][0])], "bucket bigint, key bigint")
    compared, dealt = [], similarity_join.in_buckets

    def counted(sets, *args):
        if "sketch" in sets.columns:
            compared.append(sets.groupBy("bucket").count().agg({"count": "max"}).first()[0] or 0)
        return dealt(sets, *args)

    monkeypatch.setattr(similarity_join, "in_buckets", counted)
    found = dict(map(tuple, similarity_join.plausible_groups(buckets, classes, 85).collect()))
    assert len({found[k] for k in wanted}) <= 2 and all(found[k] == found[wanted[k]] for k in wanted)
    assert max(compared) < 60


@pytest.mark.parametrize("cut", [4, 7, 100])
def test_buckets_of_the_same_sets_become_one(cut):
    """Wherever the batches end, buckets keep their sets, and those within a batch that hold the same sets are the same rows."""
    members = {1: [5, 6], 2: [5, 6], 3: [9], 4: [-7, 5, 6], 5: [5, 6], 6: [-7, 5, 6], 7: [5, 8]}
    pairs = [(b, k) for b, keys in members.items() for k in keys for _ in range(1 + (b == 4))]
    batches = [pa.RecordBatch.from_arrays([*map(pa.array, zip(*pairs[i : i + cut]))], ["bucket", "key"]) for i in range(0, len(pairs), cut)]
    found = {}
    for row in pa.Table.from_batches(similarity_join.shared_buckets(iter(batches))).to_pylist():
        found.setdefault(row["bucket"], set()).add(row["key"])
    assert {frozenset(keys) for keys in found.values()} == {frozenset(keys) for keys in members.values() if len(keys) > 1}
    assert len(found) == 3 if cut == 100 else len(found) < 6


def test_components(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 30), (30, 50), (7, 7)], "a long, b long")
    found = dict(map(tuple, connect(edges).collect()))
    assert found == {i: 0 for i in range(21)} | {30: 30, 40: 30, 50: 30}


def test_repeated_lines_keep_the_first(documents, nothing):
    rows = drop_repeated_lines(documents).where("doc_id IS NOT NULL").collect()
    texts = {r["doc_id"]: r["text"] for r in rows}
    passage = " ".join(words(90, 2))
    assert [passage in texts[i] for i in range(9, 13)] == [True, False, False, False]
    before = {r[0]: r[1] for r in odd_rows()}
    for r in rows:
        cut = "".join(before[r["doc_id"]][s["start"] : s["end"]] for s in r["removed_spans"])
        assert len(cut) == 0 or cut in (passage, before[0])
    assert texts[4] is None and texts[3] == "" and texts[6] == texts[7]
    assert drop_repeated_lines(nothing).columns == [*nothing.columns, "removed_spans"]


def test_repeated_passages_of_short_lines(spark):
    """A passage wrapped into short lines, one in a script without spaces, a short line alone and a list of equal lines."""
    wrapped = "\n".join(" ".join(words(60, 3)[i : i + 6]) for i in range(0, 60, 6))
    unspaced = "".join(chr(0x4E00 + 7 * i) for i in range(90))
    own = ["\n".join(words(4, 20 + i)) for i in range(6)]
    texts = [
        f"{own[0]}\n{wrapped}\n{own[1]}", f"{own[2]}\n{wrapped}\n{own[3]}", f"{own[4]}\n{unspaced}", f"{own[5]}\n{unspaced}",
        "see below\n" + " ".join(words(30, 31)), "see below\n" + " ".join(words(30, 32)), "\n".join(["again"] * 50),
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["text"] for r in drop_repeated_lines(documents).collect()}
    wanted = [texts[0], f"{own[2]}\n{own[3]}", texts[2], own[5], texts[4], texts[5], "\n".join(["again"] * 20)]
    assert [found[i] for i in range(len(texts))] == wanted


def test_items_inside_documents(spark, documents, nothing):
    items = [(1, " ".join(words(6000, 99)[3000:3030])), (2, " ".join(words(90, 2)[10:40])), (3, " ".join(words(30, 777))), (4, None), (5, "one two")]
    most = words(90, 2)[40:70]
    items.append((6, " ".join(["other"] + most)))
    items = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_items(documents, items).collect()}
    assert found == {(14, 1), (6, 5), (7, 5), (8, 5)} | {(d, i) for d in range(9, 13) for i in (2, 6)}
    assert find_items(nothing, items).count() == 0
    assert find_items(documents, items.where("false")).count() == 0


def test_short_and_unspaced_benchmark_items_are_found(spark):
    # made-up questions and documents
    texts = ["He asked: who wrote Hamlet? Nobody knew.", "Hamlet wrote who", "问题是中国的首都是哪里呢", "首都 北京", None, "", "?!"]
    questions = ["Who wrote Hamlet?", "中国的首都是哪里", "", None, "...", "北京"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["containment"]) for r in find_items(documents, items).collect()}
    assert found == {(0, 0, 1.0), (2, 1, 1.0), (3, 5, 1.0)}


def test_shards_are_even_and_move_little(documents, nothing):
    rows = assign_shards(documents.select("doc_id", "text"), "doc_id", 5).collect()
    assert len(rows) == len(odd_rows())
    sizes = Counter(r["shard"] for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
    assert assign_shards(nothing.select("doc_id"), "doc_id", 5).count() == 0
    before, after = ring_owners(24), ring_owners(25)
    assert {b for a, b in zip(before, after) if a != b} == {24}


def test_url_verdicts(spark):
    pages = [
        (1, "http://A.com/x?y", "see b.org."), (2, "http://www.example.com/en/1", ""), (3, "https://t.example.com/en/1#a", None),
        (4, "http://b.org/1", "t.example.com"), (5, "http://c.org", "see t.example.com or t.example.com"), (6, None, "x"), (7, "no host", "x"),
        (8, "http://n.net/fr/1", ""), (8, "http://n.net/fr/1", ""), (9, "http://d.org/", "nothing"), (10, "http://com/", ""),
    ]
    rows = judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows}
    assert len(rows) == len(pages)
    assert found[1] == ("a.com", "/x", "com/", "allow")
    assert found[2][2:] == ("www.example.com/en/", "allow") and found[3][2:] == ("example.com/en/", "block")
    assert found[5] == ("c.org", "", None, "block")
    assert found[6] == found[7] == ("", "", None, "allow")
    assert found[8][2:] == ("net/fr/", "block") and found[9][2:] == (None, "allow") and found[10][2:] == ("com/", "allow")


def test_packing_round_trip(documents, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    size = 64
    rows = packing.pack_documents(documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), tokens=size).collect()
    for doc, text in {r[0]: r[1] for r in odd_rows() if r[0] is not None}.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["piece"])
        assert [r["start"] for r in pieces] == [sum(p["length"] for p in pieces[:i]) for i in range(len(pieces))]
        assert all(r["length"] == size for r in pieces[1:]) and sum(r["length"] for r in pieces) == len(ids)
        for r in pieces:
            part = b"".join(i.to_bytes(4, "little") for i in ids[r["start"] : r["start"] + r["length"]])
            assert zlib.crc32(part) == r["ids_crc32"]
    for sequence in {r["sequence_id"] for r in rows}:
        held = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == sequence)
        assert all(a + n == b for (a, n), (b, _) in zip(held, held[1:])) and held[0][0] == 0 and sum(held[-1]) <= size
    assert packing.pack_documents(nothing).count() == 0


def test_token_ids_with_odd_white_space():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ids = packing.TokenIds(file.read())
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choice(["a", "b1", " ", " ", "\n", "\t", "'s", "é", "!", " "]) for _ in range(rng.randrange(12)))
        assert ids.of(text) == ids.whole(text), repr(text)


def test_fingerprints(spark, documents, nothing):
    text = "first paragraph here\nsecond one\n\nthird and last"
    mixed = "\n".join(reversed(text.split("\n")))
    assert fingerprints.text_fingerprint(text) == fingerprints.text_fingerprint(mixed) != fingerprints.text_fingerprint(text + ".")
    more = fingerprints.insert(fingerprints.text_fingerprint(text), "new words\nin two")
    assert more == fingerprints.text_fingerprint(text + "\nnew words\nin two")
    assert fingerprints.delete(more, "in two\nsecond one") == fingerprints.text_fingerprint("first paragraph here\n\nthird and last\nnew words")
    rows = {r["doc_id"]: r for r in fingerprints.compare_fingerprints(documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])).collect()}
    texts = [(r[1] or "") for r in odd_rows()][: len(rows)]
    for i, t in enumerate(texts):
        following, q = texts[(i + 1) % len(texts)], len(t) // 4
        edited = t[: len(t) - q] + following[:q]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i]["fingerprint"] == fingerprints.text_fingerprint(t)
        assert rows[i]["edited_fingerprint"] == fingerprints.text_fingerprint(edited)
    assert rows[0]["near_next"] == 1.0 and rows[1]["near_next"] > 0.9 and rows[9]["near_edited"] > 0.6 and rows[14]["near_edited"] > 0.3 > rows[14]["near_next"]
    assert fingerprints.compare_fingerprints(documents).count() == len(odd_rows())
    assert fingerprints.compare_fingerprints(nothing).count() == 0


def test_language_on_held_out_texts(spark, nothing):
    rng, rows = random.Random(3), []
    parts = {"xx": ["ba", "lo", "mi"], "yy": ["sch", "ung", "keit"], "zz": ["ción", "que", "ñas"]}
    for i in range(240):
        lang = "xyz"[i % 3] * 2
        rows.append((i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30)), lang))
    rows += [(900, None, "xx"), (901, "12 !", "xx"), (902, "", None), (None, rows[0][1], "xx")]
    found = identify_language(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert len(found) == len(rows)
    truth = {r[0]: r[2] for r in rows[:240]}
    assert all(r["lang_pred"] == truth[r["doc_id"]] for r in found if r["doc_id"] in truth and r["held_out"])
    assert {r["lang_pred"] for r in found if r["doc_id"] in (900, 901, 902)} == {"und"}
    assert all(0 <= r["score"] <= 1 for r in found)
    assert identify_language(nothing).count() == 0


def test_toxicity_on_held_out_texts(spark, nothing):
    rng, rows, labels, common = random.Random(4), [], [], words(300, 5)
    for i in range(500):
        text = rng.choices(common, k=rng.randrange(20, 200))
        if i % 4 == 0:
            for _ in range(3):
                text.insert(rng.randrange(len(text)), "grumble" + rng.choice("abc"))
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 4 == 0)))
    rows += [(900, None), (901, ""), (902, "..."), (None, "grumblea")]
    labels += [(None, 1), (3, None), (8, 1)]
    documents, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(documents, labels).collect()}
    held = [i for i in range(500) if zlib.crc32(str(i).encode()) % 4 == 2]
    right = sum((scores[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in held)
    assert right >= 0.9 * len(held)
    assert all(0 <= s <= 1 for s in scores.values()) and scores[900] == scores[901] < toxicity.THRESHOLD
    assert toxicity.score_toxicity(documents, labels.where("false")).where("toxicity <> 0").count() == 0
    assert toxicity.score_toxicity(nothing, labels).count() == 0


def test_repeated_passages_inside_lines(spark):
    """Passages that begin and end inside lines are cut, in scripts with and without spaces, wherever they stand."""
    sentences = [" ".join(words(9, 400 + i)).capitalize() + "." for i in range(8)]
    passage, unspaced = " ".join(sentences), "".join("".join(chr(0x4E00 + 11 * i + j) for j in range(25)) + "。" for i in range(4))
    own = [" ".join(words(7, 500 + i)) + "." for i in range(12)]
    texts = [
        f"{own[0]} {passage} {own[1]}", f"{own[2]} {passage} {own[3]}", f"{passage} {own[4]}\n{own[5]}", f"{own[6]}\x1e {passage}",
        f"{own[7]}{unspaced}{own[8]}", f"{own[9]} {unspaced}{own[10]}",
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in drop_repeated_lines(documents).collect()}
    wanted = [texts[0], f"{own[2]} {own[3]}", f"{own[4]}\n{own[5]}", own[6]]
    assert [found[i]["text"] for i in range(4)] == wanted
    assert found[4]["text"] == texts[4] and len(found[5]["text"]) < len(texts[5]) - 70
    for i, text in enumerate(texts):
        rest, at = "", 0
        for span in found[i]["removed_spans"]:
            rest, at = rest + text[at : span["start"]], span["end"]
        assert (rest + text[at:]).split() == found[i]["text"].split()


def test_trust_reaches_hosts_far_from_any_seed(spark):
    chain = [("trust", f"h{i}", f"h{i + 1}", 1.0) for i in range(12)] + [("trust", "h12", "h0", 1.0)]
    links = spark.createDataFrame(chain, "kind string, src string, dst string, share double")
    seeds = spark.createDataFrame([("h0", "trust", 1.0)], "host string, kind string, score double")
    scores = {h: s for h, s in spread(seeds, links).groupBy("host").agg({"score": "sum"}).collect()}
    for i in range(13):  # the closed form of a walk around a ring
        assert scores[f"h{i}"] == pytest.approx(0.15 * 0.85**i / (1 - 0.85**13), abs=1e-4)
