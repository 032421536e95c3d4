"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_LABELLED = 4_000


def fold(folds: int):
    """The part, 0 to ``folds`` - 1, that a document belongs to by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, column: str, most: int = MOST_LABELLED) -> DataFrame:
    """Texts with a 0/1 ``label`` taken from ``labels`` (doc_id and ``column``): doc_id, text, label.

    At most ``most`` / 2 documents of each label, the first by a hash of their
    ids; null labels and unknown ids have no part.  The ids are bounded by
    ``most`` and therefore broadcast, so texts are not shuffled.
    """
    known = labels.select("doc_id", F.col(column).cast("int").alias("label")).filter("doc_id is not null")
    ordered = [known.filter(F.col("label") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2) for y in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(ordered[0].unionByName(ordered[1])), "doc_id")
