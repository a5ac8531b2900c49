"""Column profiles against counts made by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ridgeline.plans import quality


def test_profile_columns(spark):
    rows = [("d1", "é" * i, None, dt.datetime(2026, 3, 1 + i % 2), float(i)) for i in range(5)] + [("d1", "  ", None, None, float("nan")), ("d1", "\t", None, None, None), ("d2", None, None, None, 1.0)]
    df = spark.createDataFrame(rows, "day string, `odd.name` string, empty string, time timestamp, number double")
    got = {tuple(r)[0:3:2]: tuple(r)[1:2] + tuple(r)[3:] for r in quality.profile_columns(df, F.col("day"), ["day"]).collect()}
    assert got == {
        ("d1", "odd.name"): (7, 0, 2, 7, 4),
        ("d1", "empty"): (7, 7, 0, 0, None),
        ("d1", "time"): (7, 2, 0, 2, None),
        ("d1", "number"): (7, 1, 0, 6, None),
        ("d2", "odd.name"): (1, 1, 0, 0, None),
        ("d2", "empty"): (1, 1, 0, 0, None),
        ("d2", "time"): (1, 1, 0, 0, None),
        ("d2", "number"): (1, 0, 0, 1, None),
    }


def test_distinct_counts_stay_close(spark):
    df = spark.range(200_000).select(*[(F.col("id") % n).cast("string").alias(str(n)) for n in (20, 1_000, 1_500, 5_000, 40_000, 200_000)])
    for r in quality.profile_columns(df, F.lit("all"), []).collect():
        assert abs(r.distinct_count - int(r.column_name)) <= 0.05 * int(r.column_name)
        assert int(r.column_name) > 1_000 or r.distinct_count == int(r.column_name)
