"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a table, which is stored and
read again as the next stage's documents.  All stages but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm import linededup, nearcopies, packing, repeats, toxicity
from cinemetric.llm.labelled import labelled_sample
from cinemetric.llm.queries import tokenizer_file
from cinemetric.llm.store import read, stored


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose doc_id is not in ``rejected``."""
    return docs.join(stored(rejected.select("doc_id"), "rejected"), "doc_id", "left_anti").select(docs.columns)


def with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs``; the number of characters follows the text."""
    columns = changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed
    return columns.select(docs.columns)


def one_row_each(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with one row, that of the longest text, for each doc_id that ``ids`` has more than once."""
    repeated = stored(ids.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    longest = F.max_by(F.struct(*docs.columns), F.struct(F.length("text"), "text")).alias("row")
    rows = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(longest).select("row.*")
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(rows)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with a toxicity score of one half or more."""
    sample = labelled_sample(docs, read(spark, folder, "labels", "doc_id", "toxic"), "toxic", most=16_000)
    return without(docs, toxicity.classify(docs, sample).filter("score >= 0.5"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that three documents or more share, but for the last of them."""
    return with_text(docs, linededup.dedup_lines(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the last document of each group of near copies, as shared lines are left in the last one too.

    Of rows that repeat a doc_id one stays; otherwise each would count as a
    repeat of the other and lose its passages.
    """
    groups = stored(nearcopies.near_copy_groups(docs.select("doc_id", "text")), "near-copies")
    last = groups.groupBy("component_id").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    kept = without(docs, groups.join(stored(last, "last-copies"), "component_id").filter("doc_id < last"))
    return one_row_each(kept, groups)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages of 200 bytes or more that occur elsewhere, with any character they split."""
    cut = repeats.remove_repeats(docs, whole_characters=True)
    return with_text(docs, cut.withColumn("text", F.col("text").cast("string")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 1024."""
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read(spark, folder, "documents", "*")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
