"""Quality rules: repetition and length limits, then a target-likelihood ratio.

Everything runs on built-in column expressions.  The ratio compares hashed
word and word-pair frequencies of trusted documents with those of the whole
corpus; a document's mean log ratio decides, whatever its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.store import stored

BUCKETS = 1 << 16
SYMBOLS = "#*$%&|<>"
WINDOW = 8


def words(text: str) -> Column:
    """Runs of anything but ASCII white space; null has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each row.

    ``n_repeat_words`` counts the words that lie in a window of 8 words found
    twice or more in the text, the first find included.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashed = docs.select(
        "doc_id",
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long").alias("n_dup_lines"),
        words("text").alias("words"),
    ).select(
        "doc_id", "n_symbols", "n_dup_lines",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("h"),
    )
    # A lambda over a one-element array holds a value that is used several times.
    let = lambda value, use: F.transform(F.array(value), use)[0]
    windows = lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - WINDOW + 1), lambda i: F.xxhash64(F.slice(h, i, WINDOW)))
    same = lambda a, b: F.coalesce(a["x"] == b["x"], F.lit(False))
    starts = lambda s: F.array_sort(
        F.transform(
            F.filter(s, lambda e, i: same(e, F.get(s, i - 1)) | same(e, F.get(s, i + 1))),
            lambda e: e["i"],
        )
    )
    covered = lambda p: F.aggregate(
        F.transform(p, lambda e, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - e, F.lit(WINDOW)))), F.lit(0), lambda a, x: a + x
    )
    order = lambda w: F.array_sort(F.transform(w, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
    repeats = let(
        windows(F.col("h")),
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(let(let(order(w), starts), covered)),
    )
    return hashed.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.when(F.size("h") <= WINDOW, F.lit(0)).otherwise(repeats).cast("long").alias("n_repeat_words"),
    )


def word_buckets(docs: DataFrame) -> DataFrame:
    """One row per word and per pair of neighbours: the columns of ``docs`` but text, and a hash bucket."""
    listed = docs.withColumn("_w", words("text")).drop("text")
    pairs = listed.select(*[c for c in listed.columns if c != "_w"], F.explode(F.arrays_zip(F.col("_w").alias("a"), F.slice("_w", 2, F.greatest(F.size("_w") - 1, F.lit(0))).alias("b"))).alias("p"))
    both = F.array(F.xxhash64("p.a"), F.when(F.col("p.b").isNotNull(), F.xxhash64("p.a", "p.b")))
    exploded = pairs.withColumn("_h", F.explode(both)).drop("p").filter("_h is not null")
    return exploded.withColumn("bucket", F.pmod("_h", F.lit(BUCKETS)).cast("int")).drop("_h")


def target_weights(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Log ratio of trusted to corpus frequency for every hash bucket in use: bucket, weight.

    The texts are joined with the ids of ``trusted`` by a shuffle at every size,
    so a larger corpus changes nothing but the amounts, and are counted once for both.
    """
    ids = trusted.select("doc_id").filter("doc_id is not null").distinct().withColumn("_trusted", F.lit(1)).hint("shuffle_hash")
    flagged = docs.select("doc_id", "text").join(ids, "doc_id", "left").select("text", "_trusted")
    both = stored(word_buckets(flagged).groupBy("bucket").agg(F.count("*").alias("raw"), F.count("_trusted").alias("target")), "bucket-counts")
    raws, targets = both.agg(F.sum("raw"), F.sum("target")).first()
    share = lambda n, of: (F.col(n) + 0.5) / ((of or 0) + 0.5 * BUCKETS)
    return both.select("bucket", F.log(share("target", targets) / share("raw", raws)).alias("weight"))


def assess(docs: DataFrame, trusted: DataFrame, threshold: float = -0.1, least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """The verdict on every document of ``docs`` (doc_id, text; ids unique).

    ``trusted`` names the good ones among them by doc_id.
    Columns: those of ``text_statistics``, base_failed (fewer than
    ``least_words`` words, or over ``most_repeated`` percent of them repeated),
    target_ratio (mean log ratio of its words and pairs; null without words)
    and kept, true where the base rules hold and the ratio reaches
    ``threshold``.  Without trusted documents every ratio is the same for all
    words, and only the base rules decide.
    """
    weights = target_weights(docs, trusted) if not trusted.isEmpty() else None
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    found = text_statistics(docs).withColumn("base_failed", failed)
    if weights is None:
        return found.withColumn("target_ratio", F.lit(None).cast("double")).withColumn("kept", ~F.col("base_failed"))
    ratios = (
        word_buckets(docs.select("doc_id", "text"))
        .join(F.broadcast(weights), "bucket")  # at most BUCKETS rows
        .groupBy(F.col("doc_id").alias("_id")).agg(F.avg("weight").alias("target_ratio"))
    )
    return found.join(ratios, F.col("doc_id") == F.col("_id"), "left").drop("_id").withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("target_ratio", F.lit(0.0)) >= threshold)
    )
