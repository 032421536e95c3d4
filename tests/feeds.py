"""Small bronze tables built in tests (all rows made up for the tests)."""

import datetime as dt

from cinemetric.sources.feeds import bronze_schema

LOAD = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def bronze(spark, feed, rows, file_name="f1.csv", load_ts=LOAD):
    """Bronze rows from tuples of declared fields; a tuple ("RESCUED", text) is a malformed line."""
    schema = bronze_schema(feed)
    width = len(schema.fields) - 4
    out = []
    for row in rows:
        if row and row[0] == "RESCUED":
            out.append((*([None] * width), row[1], file_name, f"/landing/{feed}/{file_name}", load_ts))
        else:
            out.append((*row, None, file_name, f"/landing/{feed}/{file_name}", load_ts))
    return spark.createDataFrame(out, schema)
