"""Benchmark items found inside documents.

Items are short and documents long, so the search is by containment: an item
counts as present when a document holds most of its word shingles.  Items are
partitioned by size; the size sets how many minimum hashes of an item are
indexed, just enough that a document holding the required share of its
shingles must hold one of those.  Candidates are then verified on all shingles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.tables import corpus_table, saved

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


# Scripts that write no spaces between words; each of their characters counts as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def with_words(text: Column, use: Callable[[Column], Column]) -> Column:
    """The array ``use(words)`` for the words of a text, ignoring case and punctuation."""
    spaced = F.regexp_replace(F.lower(text), UNSPACED, " $0 ")
    words = F.split(F.trim(F.regexp_replace(spaced, r"[^\p{L}\p{N}]+", " ")), " ")
    # As an array's only element the words are bound to a variable, so they are split once and not for every run.
    return F.flatten(F.transform(F.array(words), use))


def runs(words: Column, width: Column) -> Column:
    """Hashes of all runs of ``width`` words; empty for fewer words and for texts without any."""
    enough = (F.size(words) >= width) & (F.get(words, F.lit(0)) != "")
    starts = F.when(enough, F.sequence(F.lit(1), F.size(words) - width + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, width)))


def item_shingles(text: Column, width: int) -> Column:
    """Structs (words, shingle) of an item: its runs of ``width`` words, or all its words as one run if it has fewer."""
    def of(words: Column) -> Column:
        size = F.least(F.size(words), F.lit(width))
        return F.transform(runs(words, size), lambda run: F.struct(size.alias("words"), run.alias("shingle")))

    return with_words(text, of)


def find_items(
    documents: DataFrame, items: DataFrame, containment: float = CONTAINMENT, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Pairs of ``documents`` (doc_id, text) and ``items`` (item_id, text) that they contain.

    Returns doc_id, item_id, n_shingles (distinct ones of the item), n_found and
    containment.  An item with fewer than ``width`` words counts as one shingle, so a document
    holds it when all its words follow each other there.  Null texts and texts without words
    contain nothing and are found nowhere; rows that share an id count as one document or item.
    """
    found = saved(items.select("item_id", F.inline(item_shingles(F.col("text"), width))).distinct(), "item-shingles")
    # Documents are read in runs of each length that items have: ``width``, and less only for short items.
    lengths = sorted(r["words"] for r in found.select("words").distinct().collect()) or [width]
    parts = found.select("item_id", "shingle").distinct()

    def shingles(text: Column) -> Column:
        return with_words(text, lambda words: F.concat(*[runs(words, F.lit(n)) for n in lengths]))

    of_item = Window.partitionBy("item_id")
    size = F.count(F.lit(1)).over(of_item)
    # The largest size of the item's partition: sizes from one power of two to the next.
    largest = F.pow(F.lit(2), F.floor(F.log2("n_shingles")) + 1) - 1
    hashes = largest - F.ceil(largest * containment - 1e-9) + 1
    sized = saved(
        parts.withColumn("n_shingles", size)
        .withColumn("place", F.row_number().over(of_item.orderBy(F.xxhash64(F.lit(0), "shingle"), "shingle")))
        .withColumn("indexed", F.col("place") <= hashes).drop("place"),
        "item-index",
    )
    index = saved(sized.where("indexed").select("item_id", "shingle"), "item-minima")
    texts = documents.select("doc_id", "text")
    held = texts.select("doc_id", F.explode(shingles(F.col("text"))).alias("shingle"))
    candidates = saved(
        held.join(index, "shingle").select("item_id", F.col("doc_id").alias("found_in")).distinct(), "item-candidates"
    )
    suspects = candidates.select(F.col("found_in").alias("id")).distinct()
    checked = (
        texts.join(suspects, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
        .select("doc_id", F.explode(shingles(F.col("text"))).alias("shingle"))
        .join(sized.select("item_id", "shingle", "n_shingles"), "shingle")
        .groupBy("doc_id", "item_id", "n_shingles").agg(F.count_distinct("shingle").alias("n_found"))
    )
    return checked.withColumn("containment", F.col("n_found") / F.col("n_shingles")).where(
        F.col("n_found") >= F.col("n_shingles") * containment - 1e-9
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that contain benchmark items, with those items."""
    return find_items(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
