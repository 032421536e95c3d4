"""Films that the catalogue probably lists under two ids.

Titles are compared within their year by edit distance.  To find all close
pairs without comparing every pair, the longer title is cut into one piece more
than the edits it may have: at least one piece then survives in the other
title, near its own place.  Titles meet on such pieces only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS_PER_EDIT = 5  # one edit for every five letters of the longer title


def bare_title(title: Column) -> Column:
    """The title in lower case with its letters, marks and numbers alone."""
    return F.regexp_replace(F.lower(title), r"[^\p{L}\p{M}\p{N}]", "")


def close_titles(titles: DataFrame) -> DataFrame:
    """Pairs of different close titles of one year: year_movie, text, other_text, distance.

    ``titles`` has year_movie and text, without repeats.  Each pair comes once,
    with the longer title (of equally long ones the greater) as ``other_text``.
    """
    sized = titles.withColumn("size", F.length("text"))
    # Piece i of n starts at i * size div n, counted from 0; a title with e edits allowed has e + 1 pieces.
    longer = (
        sized.withColumn("edits", F.expr(f"size div {LETTERS_PER_EDIT}")).where("edits > 0")
        .withColumn("i", F.explode(F.expr("sequence(0L, edits)")))
        .withColumn("place", F.expr("i * size div (edits + 1)"))
        .withColumn("piece", F.expr("substring(text, cast(place + 1 as int), cast((i + 1) * size div (edits + 1) - place as int))"))
        .select("year_movie", "piece", F.col("text").alias("other_text"), F.col("size").alias("other_size"), "edits", "i", "place")
    )
    # With one edit per five letters a piece has two to five of them, and three or four at least if the title is long.
    sizes = f"sequence(fewest, least({LETTERS_PER_EDIT}, size - at))"
    shorter = (
        sized.where("size > 1").withColumn("fewest", F.expr("case when size >= 20 then 4 when size >= 10 then 3 else 2 end"))
        .withColumn("at", F.explode(F.expr("sequence(0, size - fewest)")))
        .withColumn("letters", F.explode(F.expr(sizes)))
        .select("year_movie", F.expr("substring(text, at + 1, letters)").alias("piece"), "text", "size", "at")
    )
    # Of the pieces that survive, one has at most i edits before it and edits - i after it.
    near = """size <= other_size and other_size - size <= edits and (size < other_size or text < other_text)
              and abs(at - place) <= i and abs((size - at) - (other_size - place)) <= edits - i"""
    # Pieces are many times the titles they come from, which the planner does not foresee: never broadcast them.
    met = shorter.hint("merge").join(longer, ["year_movie", "piece"]).where(near)
    # Few of the titles that meet are close, so distances come before repeats are removed.
    distance = F.expr("levenshtein(text, other_text, cast(edits as int))")  # -1 beyond the edits allowed
    return met.select("year_movie", "text", "other_text", distance.alias("distance")).where("distance >= 0").distinct()


def duplicate_catalogue_titles(movies: DataFrame) -> DataFrame:
    """Pairs of movie ids with a close title in the same year: movie_id, other_movie_id, distance.

    ``distance`` is the smallest among the pair's titles.  Case, spaces and
    punctuation do not matter; accents do.  Rows without id, title or year have
    no part, nor have titles without any letter or number.
    """
    known = (
        movies.where("movie_id is not null and title is not null and year_movie is not null")
        .select("movie_id", "year_movie", bare_title(F.col("title")).alias("text")).where("text <> ''").distinct()
    )
    others = known.select(F.col("movie_id").alias("other_movie_id"), "year_movie", F.col("text").alias("other_text"))
    same = known.join(others, (known["year_movie"] == others["year_movie"]) & (F.col("text") == F.col("other_text")) & (F.col("movie_id") < F.col("other_movie_id")))
    close = (
        close_titles(known.select("year_movie", "text").distinct())
        .join(known, ["year_movie", "text"]).join(others, ["year_movie", "other_text"]).where("movie_id <> other_movie_id")
        .select(F.least("movie_id", "other_movie_id").alias("movie_id"), F.greatest("movie_id", "other_movie_id").alias("other_movie_id"), "distance")
    )
    pairs = same.select("movie_id", "other_movie_id", F.lit(0).alias("distance")).unionByName(close)
    return pairs.groupBy("movie_id", "other_movie_id").agg(F.min("distance").cast("int").alias("distance"))
