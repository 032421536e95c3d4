"""Each operator applied to the whole tables of a folder, with production settings.

Every function takes (spark, folder), where ``folder`` holds ``documents``,
``pages``, ``labels`` and ``embeddings`` as Parquet.  Tokenizer files come from
the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm import bpe, linededup, nearcopies, nearest, packing, quality, repeats, rules, simhash, toxicity, vectorcodes, warc
from cinemetric.llm.labelled import fold, labelled_sample
from cinemetric.llm.store import read, stored


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 1024: place and checksum of every piece."""
    pieces = packing.token_pieces(read(spark, folder, "documents", "doc_id", "text"), tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back: size, digest and kind of every record."""
    return warc.archive_round_trip(read(spark, folder, "pages", "page_id", "url", "html"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that three or more share: line counts and digest of the text kept."""
    docs = linededup.dedup_lines(read(spark, folder, "documents", "doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labelled ones."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    sample = labelled_sample(docs, read(spark, folder, "labels", "doc_id", "toxic").filter(fold(5) != 0), "toxic", most=16_000)
    return with_prediction(toxicity.classify(docs, sample), fold(5) == 0)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from two thirds of the labelled ones."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    sample = labelled_sample(docs, read(spark, folder, "labels", "doc_id", "quality").filter(fold(3) != 1), "quality")
    return with_prediction(quality.classify(docs, sample), fold(3) == 1)


def with_prediction(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded and decoded with the lower-casing word tokenizer: token counts and digests."""
    path = tokenizer_file("word_bpe_49k.json")
    texts = bpe.decode(bpe.encode(read(spark, folder, "documents", "doc_id", "text"), path), path)
    decimal = F.array_join(F.col("ids").cast("array<string>"), " ")
    return texts.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(decimal, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


FINITE = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others, in units of 1/1024."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = read(spark, folder, "embeddings", "vec_id", "embedding").filter(FINITE).select("vec_id", scaled.alias("v"))
    return nearest.top_products(vectors, vectors.filter("vec_id % 100 = 0"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Length, repetition and target-likelihood verdict on all documents; all labelled good ones are the target."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    good = read(spark, folder, "labels", "doc_id", "quality").filter(F.col("quality").cast("int") == 1)
    return rules.assess(docs, good)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return nearcopies.near_copy_groups(read(spark, folder, "documents", "doc_id", "text"), size=4, percent=85)


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 200 bytes that occur elsewhere: sizes and digest of the bytes kept."""
    cut = repeats.remove_repeats(read(spark, folder, "documents", "doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings, in units of 1/256, as 16 codes of two hex digits, with errors per vector and per label."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = read(spark, folder, "embeddings", "vec_id", "label", "embedding").filter(FINITE)
    codes, books = vectorcodes.compress(vectors.select("vec_id", "label", scaled.alias("v")))
    codes = stored(codes, "codes")
    errors = stored(codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    digits = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return codes.join(errors, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", digits.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in two bits or fewer."""
    groups = simhash.near_copy_groups(read(spark, folder, "documents", "doc_id", "text"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
