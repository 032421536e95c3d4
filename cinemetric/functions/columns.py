"""Scalar column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation; nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Survey answer codes and their labels (the seen flag of a belief).
SEEN_LABELS = {1: "seen", 0: "not_seen", -1: "no_response"}
SEEN_LABEL_VALUES = ["seen", "not_seen", "no_response", "unknown"]

# Elicitation strategy codes and their labels.
STRATEGY_LABELS = {
    1: "popularity",
    2: "highly_rated",
    3: "popular_recent",
    4: "trending",
    5: "serendipity",
}
STRATEGY_LABEL_VALUES = [
    "popularity",
    "highly_rated",
    "popular_recent",
    "trending",
    "serendipity",
    "unknown",
]

# Feed tags of the cleaned rating union.
RATING_FEED_TAGS = ["rating_history", "additional_rating"]

# Prediction quality tiers of the per-movie accuracy mart.
QUALITY_TIERS = ["good", "fair", "poor"]

# Genre list elements that are not genres.
NON_GENRES = ["IMAX", "(no genres listed)"]

# Largest magnitude of epoch seconds that still fits a Spark timestamp
# (microseconds in a signed 64-bit integer).
MAX_EPOCH_SECONDS = 9_223_372_036_854

# Seconds in a UTC day.
DAY_SECONDS = 86_400

_DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_SPECIAL_NUMBERS = ["nan", "infinity", "+infinity", "-infinity"]
_WHOLE_NUMBER = r"^[+-]?[0-9]+$"
# White space as regular expressions define it: space, tab, newline, vertical
# tab, form feed, carriage return.
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def strip_edges(text: Column) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, newlines)."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def lenient_double(text: Column) -> Column:
    """A decimal number (sign, exponent optional) or NaN / Infinity; else NULL."""
    t = strip_edges(text)
    return (
        F.when(t.rlike(_DECIMAL_NUMBER), t.try_cast("double"))
        .when(F.lower(t).isin(*_SPECIAL_NUMBERS), t.try_cast("double"))
    )


def lenient_epoch_seconds(text: Column) -> Column:
    """Whole Unix seconds written as text (white space ignored) to a timestamp."""
    t = strip_edges(text)
    secs = F.when(t.rlike(_WHOLE_NUMBER), t.try_cast("bigint"))
    return epoch_to_timestamp(secs)


def epoch_to_timestamp(secs: Column) -> Column:
    """Unix seconds to a timestamp; NULL stays NULL, out-of-range gives NULL."""
    return F.when(
        secs.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(secs)
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(DAY_SECONDS)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def lenient_date(text: Column) -> Column:
    """YYYY-MM-DD, YYYY-MM (first day) or YYYY (1 January); anything else NULL."""
    t = strip_edges(text)
    return F.when(
        t.rlike(r"^[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?$"), t.try_cast("date")
    )


def label_code(code: Column, labels: dict[int, str], other: str = "unknown") -> Column:
    """Map integer codes to labels; any other code or NULL becomes ``other``."""
    expr = None
    for value, label in labels.items():
        expr = F.when(code == value, label) if expr is None else expr.when(code == value, label)
    return expr.otherwise(other)


def title_without_year(title: Column) -> Column:
    """Drop one trailing ``(dddd)`` with white space around it, then trim spaces."""
    return F.trim(F.regexp_replace(title, r"\s*\([0-9]{4}\)\s*$", ""))


def year_of_title(title: Column) -> Column:
    """Digits of the first bracketed four-digit number anywhere in the title."""
    digits = F.regexp_extract(title, r"\(([0-9]{4})\)", 1)
    return F.when(digits != "", digits.cast("int"))


def genre_list(genres: Column) -> Column:
    """Split a pipe-separated genre list exactly: no trimming, empties kept."""
    return F.split(genres, r"\|", -1)


def quality_tier(mae: Column) -> Column:
    """'good' up to 0.5, 'fair' up to 1.0, else 'poor' (inclusive bounds)."""
    return F.when(mae <= 0.5, "good").when(mae <= 1.0, "fair").otherwise("poor")


def finite(x: Column) -> Column:
    """Whether a double is a number other than infinity (NULL stays NULL)."""
    return ~F.isnan(x) & (F.abs(x) != float("inf"))


def r(x: Column, places: int) -> Column:
    """Half-up rounding to ``places`` decimals, as a double."""
    return F.round(x, places).cast("double")


def pct(part: Column, whole: Column, places: int = 2) -> Column:
    """Rounded percentage ``100 * part / whole`` as a double; NULL for 0 / 0."""
    return r(F.try_divide(part.cast("double") * 100.0, whole.cast("double")), places)


def ratio(part: Column, whole: Column, places: int = 4) -> Column:
    """Rounded ratio ``part / whole`` as a double; NULL when ``whole`` is 0."""
    return r(F.try_divide(part.cast("double"), whole.cast("double")), places)
