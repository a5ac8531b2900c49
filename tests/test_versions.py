"""Latest-version selection: the aggregate form equals a brute-force pick, ignores row order and NULLs never win."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ridgeline.operators.versions import asc, desc, latest_as_of, latest_per_key, latest_per_key_window

SCHEMA = "k string, t timestamp, n int, s string, payload string"


def rows(seed: int, n: int = 300):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 1)
    out = []
    for i in range(n):
        out.append(
            (
                rnd.choice(["a", "b", "c", None]),
                rnd.choice([None, base + dt.timedelta(minutes=rnd.randint(0, 5))]),
                rnd.choice([None, rnd.randint(0, 3)]),
                rnd.choice([None, "x", "y", "z"]),
                f"p{i}",
            )
        )
    return out


def brute(data, key_idx, order):
    """Pick per key the row that sorts first; NULLs last in either direction."""
    groups = {}
    for r in data:
        groups.setdefault(r[key_idx], []).append(r)
    picked = {}
    for k, rs in groups.items():
        def sort_key(r):
            out = []
            for idx, descending in order:
                v = r[idx]
                if v is None:
                    out.append((1, 0))
                else:
                    if isinstance(v, dt.datetime):
                        v = v.timestamp()
                    out.append((0, -v if descending and not isinstance(v, str) else v))
            return out
        best = sorted(rs, key=sort_key)[0]
        picked[k] = best
    return picked


def test_numeric_and_time_orders_match_brute_force(spark):
    data = rows(1)
    df = spark.createDataFrame(data, SCHEMA)
    got = latest_per_key(df, ["k"], [desc("t"), asc("n")]).collect()
    want = brute(data, 0, [(1, True), (2, False)])
    assert len(got) == len(want)
    for r in got:
        w = want[r["k"]]
        assert (r["t"], r["n"]) == (w[1], w[2])


def test_aggregate_and_window_forms_agree(spark):
    df = spark.createDataFrame(rows(2), SCHEMA)
    orders = [desc("t"), desc("n"), desc("s")]
    a = {tuple(r) for r in latest_per_key(df, ["k"], orders).collect()}
    b = {tuple(r) for r in latest_per_key_window(df, ["k"], orders).collect()}
    assert {x[:4] for x in a} == {x[:4] for x in b}


def test_result_ignores_row_order(spark):
    data = rows(3)
    shuffled = list(data)
    random.Random(9).shuffle(shuffled)
    orders = [desc("t"), asc("n")]
    a = sorted(map(tuple, latest_per_key(spark.createDataFrame(data, SCHEMA), ["k"], orders).collect()), key=str)
    b = sorted(map(tuple, latest_per_key(spark.createDataFrame(shuffled, SCHEMA).repartition(7), ["k"], orders).collect()), key=str)
    assert a == b


def test_null_never_wins(spark):
    df = spark.createDataFrame([("a", None, 1, "x", "p1"), ("a", dt.datetime(2020, 1, 1), None, "y", "p2")], SCHEMA)
    (r,) = latest_per_key(df, ["k"], [desc("t")]).collect()
    assert r["payload"] == "p2"
    (r,) = latest_per_key(df, ["k"], [asc("n")]).collect()
    assert r["payload"] == "p1"


def test_mixed_text_directions_fall_back_to_window(spark):
    df = spark.createDataFrame([("a", None, 1, "x", "p1"), ("a", None, 1, "y", "p2"), ("a", None, 1, "y", "p0")], SCHEMA)
    (r,) = latest_per_key(df, ["k"], [desc("s"), asc("payload")]).collect()
    assert r["payload"] == "p0"


def test_as_of_ranks_before_status_test(spark):
    # a later deactivation hides the older active version
    df = spark.createDataFrame(
        [("r1", dt.datetime(2026, 2, 1), "A"), ("r1", dt.datetime(2026, 2, 20), "I"), ("r2", dt.datetime(2026, 2, 1), "A"),
         ("r2", dt.datetime(2026, 3, 5), "I")],
        "k string, t timestamp, status string",
    )
    out = latest_as_of(df, ["k"], [desc("t")], "t", dt.datetime(2026, 3, 2), F.col("status") == "A").collect()
    assert [r["k"] for r in out] == ["r2"]
