"""Retention and account returns against brute-force versions and rows built by hand."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

from ridgeline.plans import leads, returns


def test_retention_equals_a_count_by_hand(spark):
    pick = random.Random(5)
    start = dt.datetime(2026, 2, 27)
    hits = []
    for i in range(400):
        at = start + dt.timedelta(hours=pick.randrange(24 * 40))
        visitor = pick.choice([None, *(f"v{n}" for n in range(60))])
        hits.append((f"{i:03}", visitor, at.date(), at, pick.choice(["email", "search", None])))
    hits += [("b", "tie", start.date(), start, "search"), ("a", "tie", start.date(), start, "email")]

    def week(day):
        return day - dt.timedelta(days=(day.weekday() + 1) % 7)

    firsts, weeks = {}, defaultdict(set)
    for row, visitor, day, at, channel in hits:
        if visitor:
            firsts[visitor] = min(firsts.get(visitor, (dt.datetime.max,)), (at, row, week(day), channel))
            weeks[visitor].add(week(day))
    active, cohorts = defaultdict(int), defaultdict(int)
    for visitor, (_, _, cohort, channel) in firsts.items():
        cohorts[cohort, channel] += 1
        for seen in weeks[visitor]:
            active[cohort, channel, (seen - cohort).days // 7] += 1
    want = {(c, ch, n, cohorts[c, ch], count, count / cohorts[c, ch]) for (c, ch, n), count in active.items()}
    df = spark.createDataFrame(hits, "etl_ztg_id string, visitor_id string, visit_date date, mst_datetime timestamp, marketing_channel string")
    columns = ["cohort_week", "first_channel", "weeks_later", "cohort_visitors", "active_visitors", "retention"]
    got = returns.weekly_retention(df).select(columns).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_assets_and_leads_count_once_each(spark):
    assets = [("x", " Active ", 2.0, 10.0), ("x", "active", None, 5.0), ("x", "ended", 9.0, 9.0), ("y", "active", 1.0, 3.0), ("z", None, 1.0, 1.0)]
    received = [("x", "agent showcase"), ("x", None), ("x", "other"), ("w", "office showcase"), (None, "other"), ("X", "other")]
    accounts = [("x", "Ex", "agent"), ("w", None, "office"), ("q", "Unused", "agent")]
    got = returns.account_return(
        spark.createDataFrame(assets, "accountid string, status string, quantity double, price double"),
        spark.createDataFrame(received, "recipient_salesforce_account_id string, product_tier string"),
        spark.createDataFrame(accounts, "account_id string, account_name string, account_type string"),
    )
    got = got.select("account_id", "account_name", "account_type", "active_assets", "contract_value", "leads", "showcase_leads", "value_per_lead")
    assert sorted(map(tuple, got.collect())) == [
        ("X", None, None, 0, 0.0, 1, 0, 0.0),
        ("w", None, "office", 0, 0.0, 1, 1, 0.0),
        ("x", "Ex", "agent", 2, 20.0, 3, 1, 20.0 / 3),
        ("y", None, None, 1, 3.0, 0, 0, None),
    ]
