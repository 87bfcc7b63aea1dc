"""A text corpus made ready for training: filtered, deduplicated, decontaminated and packed.

Each stage takes (spark, docs, data_dir) and returns what the next one works on;
between stages the rows are written to the shared working folder and read again.

Documents need the columns doc_id and text and may have any others, which all stages but
the last one keep as they are (n_chars is renewed when a text gets shorter).  Null and empty
texts stay, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.decontamination import find_items
from tidewatch.llm.line_dedup import drop_repeated_lines
from tidewatch.llm.packing import pack_documents
from tidewatch.llm.similarity_join import similar_documents
from tidewatch.llm.tables import corpus_table, if_small, saved
from tidewatch.llm.toxicity import THRESHOLD, score_toxicity

NEAR_WORDS, NEAR_PERCENT = 5, 80


def packed_rows(docs: DataFrame) -> DataFrame:
    """doc_id, text and all columns but the text as one, so that those which a stage adds never meet them."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document"))


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from packed ``rows``."""
    return rows.select(*["text" if c == "text" else F.col(f"document.`{c}`") for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    scored = score_toxicity(packed_rows(docs), corpus_table(spark, data_dir, "labels"))
    return unpacked(scored.where(F.col("toxicity") < THRESHOLD), docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Of rows that repeat both doc_id and text, one stays.  Rows without an id all stay.
    """
    groups = similar_documents(docs.where("doc_id IS NOT NULL"), NEAR_WORDS, NEAR_PERCENT)
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    kept = packed_rows(docs).join(copies, "doc_id", "left_anti")
    # Only ids that repeat are compared by their texts; the others never move.
    again = if_small(docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id"))
    once = kept.join(again, "doc_id", "left_semi").groupBy("doc_id", "text").agg(F.first("document").alias("document"))
    return unpacked(kept.join(again, "doc_id", "left_anti").unionByName(once), docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines and sentences that an earlier one has, and with their new lengths."""
    kept = unpacked(drop_repeated_lines(packed_rows(docs)), docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = find_items(docs, corpus_table(spark, data_dir, "benchmark")).select(F.col("doc_id").alias("found_in")).distinct()
    return unpacked(packed_rows(docs).join(found, F.col("doc_id").eqNullSafe(F.col("found_in")), "left_anti"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents and their places in sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_similar),
    ("repeated lines", cut_repeated_lines),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
