"""The six landing feeds: declared CSV schemas and access to their bronze tables.

A bronze table holds every landed CSV line under the feed's declared schema,
plus ``_rescued_data`` (the raw line when it was malformed, else NULL) and the
file lineage columns ``file_name``, ``file_path`` and ``load_ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESCUE_COL = "_rescued_data"
LINEAGE_COLS = ["file_name", "file_path", "load_ts"]

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# Declared CSV columns of each feed, in header order.  Fields the cleaning
# reads leniently (rating text, rating time text, watch date) stay strings;
# the others are typed so that a bad value is caught at ingestion.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "movies": _schema(("movieId", _L), ("title", _S), ("genres", _S)),
    "rating_history": _schema(
        ("userId", _L), ("movieId", _L), ("rating", _S), ("tstamp", _S)
    ),
    "additional_ratings": _schema(
        ("userId", _L), ("movieId", _L), ("rating", _S), ("tstamp", _S)
    ),
    "beliefs": _schema(
        ("userId", _L),
        ("movieId", _L),
        ("isSeen", _I),
        ("watchDate", _S),
        ("userElicitRating", _D),
        ("userPredictRating", _D),
        ("userCertainty", _I),
        ("tstamp", _L),
        ("month_idx", _I),
        ("source", _I),
        ("systemPredictRating", _D),
    ),
    "elicitation_set": _schema(
        ("movieId", _L), ("month_idx", _I), ("source", _I), ("tstamp", _L)
    ),
    "recommendations": _schema(
        ("userId", _L), ("tstamp", _L), ("movieId", _L), ("predictedRating", _D)
    ),
}

FEEDS = list(FEED_SCHEMAS)

# Other accepted header spellings of a column, per feed.
HEADER_ALIASES: dict[str, dict[str, str]] = {"beliefs": {"movie_idx": "month_idx"}}


def bronze_schema(feed: str) -> T.StructType:
    """Declared columns plus the rescue and lineage columns of a bronze table."""
    fields = list(FEED_SCHEMAS[feed].fields)
    fields.append(T.StructField(RESCUE_COL, _S, True))
    fields.append(T.StructField("file_name", _S, True))
    fields.append(T.StructField("file_path", _S, True))
    fields.append(T.StructField("load_ts", T.TimestampType(), True))
    return T.StructType(fields)


def read_bronze(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Read the stored bronze table of one feed from ``folder/<feed>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{feed}.parquet")


def bronze_state(spark: SparkSession, folder: str) -> str:
    """A text that changes whenever a file of the bronze tables in ``folder`` is added, removed or rewritten."""
    paths = [f"{folder.rstrip('/')}/{feed}.parquet" for feed in FEEDS]
    # Without the content column Spark lists the files and reads none of them.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths).select("path", "length", "modificationTime")
    found = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)"))).first()
    return f"{found[0]} {found[1]}"
