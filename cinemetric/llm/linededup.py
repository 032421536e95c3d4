"""Removal of lines that many documents share.

Everything runs on built-in column expressions.  Line hashes are counted per
key before they meet, so a line that a third of all documents hold costs one
row per task; the lines of repeated keys are then range-partitioned by
document with a secondary sort by position, and streamed into one compressed
bitmap per document.  Texts never take part in the comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.store import stored

WHITE = "\t\n\x0b\x0c\r "
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = 63  # lines per bitmap word, so that a word is never negative


def line_array(text: str) -> Column:
    """The lines of a text column; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def repeated_lines(docs: DataFrame, least_length: int = 20, least_docs: int = 3) -> DataFrame:
    """Positions of lines to drop: doc_id, position (from 0).

    A line's key is the line without white space at its ends and with A-Z in
    lower case.  A key of ``least_length`` code points or more in
    ``least_docs`` documents or more loses its lines everywhere but in the
    document with the largest doc_id.  Keys are compared by 128-bit hash.
    """
    key = F.translate(F.btrim(F.col("line"), F.lit(WHITE)), UPPER, LOWER)
    lines = (
        docs.select("doc_id", F.posexplode(line_array("text")).alias("position", "line"))
        .filter(F.length("line") >= least_length)
        .select("doc_id", "position", key.alias("key"))
        .filter(F.length("key") >= least_length)
        .select("doc_id", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key", F.length("key")).alias("h2"))
    )
    # Distinct (key, document) pairs first, then a count with partial sums: no
    # grouping gathers the lines of a hot key.  The stored keys have a known
    # size, so the planner broadcasts a few and splits hot keys of many.
    keys = (
        lines.select("h1", "h2", "doc_id").distinct()
        .groupBy("h1", "h2").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
        .filter(F.col("n") >= least_docs)
    )
    return lines.join(stored(keys, "repeated-lines"), ["h1", "h2"]).filter("doc_id < keeper").select("doc_id", "position")


def drop_bitmaps(positions: DataFrame) -> DataFrame:
    """One compressed bitmap per document: doc_id, dropped (number of lines), bits.

    ``bits`` maps the number of a 63-line word to the word, whose bit i is set
    if that line goes; words without such a line are left out.
    """
    words = (
        positions.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "position")
        .groupBy("doc_id", F.floor(F.col("position") / WORD).cast("int").alias("word"))
        .agg(F.expr(f"bit_or(shiftleft(1L, position % {WORD}))").alias("bits"))
    )
    return words.groupBy("doc_id").agg(
        F.sum(F.bit_count("bits")).cast("long").alias("dropped"), F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bits")
    )


def dedup_lines(docs: DataFrame, least_length: int = 20, least_docs: int = 3) -> DataFrame:
    """Documents with shared lines dropped: the columns of ``docs`` plus n_lines and n_dropped.

    The text keeps its other lines in order.  A document whose lines all go
    has an empty text, as has one with a null text.  Repeated rows of one
    doc_id are one document here: all of them keep or lose a line together.
    """
    bitmaps = stored(drop_bitmaps(repeated_lines(docs, least_length, least_docs)), "line-bitmaps")
    bitmaps = bitmaps.select(F.col("doc_id").alias("_id"), F.col("dropped").alias("_dropped"), F.col("bits").alias("_bits"))
    goes = lambda i: F.getbit(F.coalesce(F.col("_bits")[F.floor(i / WORD).cast("int")], F.lit(0)), i % WORD) == 1
    lines = line_array("text")
    text = F.when(F.col("_bits").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(F.filter(lines, lambda _, i: ~goes(i)), "\n"))
    # The texts move once at every corpus size; hashing the small bitmaps spares sorting them.
    return docs.join(bitmaps.hint("shuffle_hash"), F.col("doc_id") == F.col("_id"), "left").select(
        *[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns],
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce("_dropped", F.lit(0)).alias("n_dropped"),
    )
