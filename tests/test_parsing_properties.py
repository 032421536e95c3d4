"""Lenient parsing of rating, time and date texts against a plain statement of the rules."""

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinemetric.functions import columns as C

WS = " \t\n\x0b\x0c\r"
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def expected_number(text):
    if text is None:
        return None
    t = text.strip(WS)
    if DECIMAL.fullmatch(t) or t.lower() in ("nan", "infinity", "+infinity", "-infinity"):
        return float(t)
    return None


def expected_seconds(text):
    if text is None:
        return None
    t = text.strip(WS)
    if re.fullmatch(r"[+-]?[0-9]+", t) and abs(int(t)) <= C.MAX_EPOCH_SECONDS:
        return int(t)
    return None


def expected_date(text):
    if text is None:
        return None
    t = text.strip(WS)
    try:
        if re.fullmatch(r"[0-9]{4}", t):
            return dt.date(int(t), 1, 1)
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}", t):
            return dt.date(int(t[:4]), int(t[5:7]), 1)
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
            return dt.date(int(t[:4]), int(t[5:7]), int(t[8:10]))
    except ValueError:
        return None
    return None


pieces = st.sampled_from(["1", "4", "0", "5", ".", "5", "e", "E", "+", "-", " ", "\t", ",", "d", "NaN", "nan",
                          "Infinity", "inf", "x", "NA", "2022", "-09", "-31", "-02", "-30", "\n"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=6).map("".join))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=300, max_size=300))
def test_parsing_matches_the_rules(spark, values):
    values = values + ["1e400", " 3.5", "3.5d", "0x10", "1.", ".5", "-.5e-1", "+Infinity", "-nan", "2022-13", "1700000000000"]
    df = spark.createDataFrame([(v,) for v in values], "t string").select(
        "t",
        C.lenient_double(F.col("t")).alias("num"),
        F.unix_seconds(C.lenient_epoch_seconds(F.col("t"))).alias("secs"),
        C.lenient_date(F.col("t")).alias("day"),
    )
    for row in df.collect():
        want = expected_number(row["t"])
        got = row["num"]
        if want is None or got is None:
            assert got == want, row
        elif math.isnan(want):
            assert math.isnan(got), row
        else:
            assert got == want, row
        assert row["secs"] == expected_seconds(row["t"]), row
        assert row["day"] == expected_date(row["t"]), row
