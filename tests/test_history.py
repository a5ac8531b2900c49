"""Reports over version logs against brute-force versions, on rows built here."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from statistics import median

import pytest

from ridgeline.operators import intervals
from ridgeline.operators.intervals import highest_cover
from ridgeline.operators.sequences import with_earlier
from ridgeline.plans import history

OPEN = dt.datetime(9999, 12, 31, 23, 59, 59)
LOG = (
    "listingid string, listingdimkey string, listingtype string, listingpostalcode string, effective_from_datetime timestamp, "
    "effective_to_datetime timestamp, modified_created_datetime timestamp, etl_create_date timestamp, listingstatus string, "
    "listingagentofficedatasourceid string, listingagentsourcealiasid string, isdisplayed string, isrental string, "
    "listing_current_price_double double"
)


def made_up_log(pick: random.Random, n: int) -> list[tuple]:
    """Versions that overlap, nest, touch, run backwards and leave gaps; one listing has most of them."""
    day, rows = dt.datetime(2025, 11, 20), []
    for key in range(n):
        start = day + dt.timedelta(days=pick.randrange(200), microseconds=pick.choice([0, 0, 250_000]))
        end = pick.choice([OPEN, start + dt.timedelta(days=pick.randrange(-3, 60)), start + dt.timedelta(days=5)])
        price = pick.choice([None, float("nan"), 100.0, 200.0, 300.0])
        rows.append((pick.choice(["1", "1", "1", "2", "3"]), str(key), "t", pick.choice([None, "85001"]), start, end, start, start, "For Sale", "m", " a", "1", pick.choice(["1", "0", None]), price))
    return rows


def test_highest_cover_equals_all_pairs(spark):
    pick = random.Random(1)
    spans = [(pick.choice("ab"), *(pick.randrange(4 ** pick.randrange(1, 20)) for _ in range(2)), pick.randrange(99)) for _ in range(200)] + [("a", 0, 4**20 - 1, 1), (None, 0, 9, 5)]
    points = [(pick.choice("abc"), pick.randrange(4 ** pick.randrange(1, 20))) for _ in range(300)] + [(k, s + d) for k, s, *_ in spans for d in (-1, 0, 1) if s]
    got = highest_cover(spark.createDataFrame(points, "k string, at long"), spark.createDataFrame(spans, "k string, start long, end long, value int"), "k")
    want = {(k, at): max((v for key, s, e, v in spans if key == k and s <= at < e), default=None) for k, at in points if k}
    assert {(r.k, r.at): r.value for r in got.collect()} == {p: v for p, v in want.items() if v is not None}


@pytest.mark.parametrize(("few", "by_ranges"), [(0, {"a", "b"}), (100, {"a"}), (1000, set())])
def test_only_crowded_keys_are_covered_by_ranges(spark, monkeypatch, few, by_ranges):
    pick, ranged, cover = random.Random(4), [], intervals._cover_by_ranges
    spans = [(k, *(pick.randrange(10**6) for _ in range(2)), pick.choice([None, *range(99)])) for k in "a" * 150 + "b" * 20 + "d" * 150] + [(None, 0, 10**6, 5), ("a", None, 9, 5)]
    points = [(k, pick.randrange(10**6)) for k in "a" * 150 + "b" * 20 + "c" * 150] * 2 + [(None, 3), ("a", None)]

    def noted(points, spans, key):
        ranged.extend(r.k for r in spans.select("k").distinct().collect())
        return cover(points, spans, key)

    monkeypatch.setattr(intervals, "FEW", few)
    monkeypatch.setattr(intervals, "_cover_by_ranges", noted)
    got = highest_cover(spark.createDataFrame(points, "k string, at long"), spark.createDataFrame(spans, "k string, start long, end long, value int"), "k").collect()
    held = {(k, at): [v for key, s, e, v in spans if key == k and None not in (s, at) and s <= at < e] for k, at in points if k}
    assert sorted((r.k, r.at, r.value or -1) for r in got) == sorted((*p, max((v or -1 for v in found if v is not None), default=-1)) for p, found in held.items() if found)
    assert set(ranged) == by_ranges


def test_with_earlier_equals_one_sorted_pass(spark):
    pick = random.Random(2)
    rows = [(pick.choice("ab"), at // 10, at, pick.choice([None, pick.randrange(50)])) for at in range(200)]
    got = with_earlier(spark.createDataFrame(rows, "k string, part int, at int, v int"), "k", "part", ["at"], greatest=["v"], latest=[]).collect()
    last = with_earlier(spark.createDataFrame(rows, "k string, part int, at int, v int"), "k", "part", ["at"], latest=["v"]).collect()
    for r in got:
        assert r.earlier_v == max((v for k, _, at, v in rows if k == r.k and at < r.at and v is not None), default=None)
    for r in last:
        assert r.earlier_v == next((v for k, _, at, v in reversed(rows) if k == r.k and at < r.at and v is not None), None)


def test_leads_with_listing(spark):
    pick = random.Random(3)
    log = made_up_log(pick, 120)
    leads = [(i, pick.choice(["1", "2", "9", "", None]), pick.choice([None, log[pick.randrange(120)][4].replace(microsecond=0) + dt.timedelta(seconds=pick.randrange(2))])) for i in range(300)]
    got = history.leads_with_listing(spark.createDataFrame(leads, "lead int, listing_id string, mst_submit_datetime timestamp"), spark.createDataFrame(log, LOG)).collect()
    assert len(got) == len(leads)
    for r in got:
        valid = [v for v in log if v[0] == r.listing_id and r.mst_submit_datetime and v[4] <= r.mst_submit_datetime < v[5]]
        best = max(valid, key=lambda v: int(v[1]), default=None)
        shown = (r.listing_dim_key, r.listing_status, r.listing_agent_mls_set_id, r.is_displayed, repr(r.listing_current_price))
        assert shown == ((best[1], "for sale", "A-M-A", "y", repr(best[13])) if best else (None, None, None, None, "None"))


def test_audit_of_nested_touching_and_reversed_versions(spark):
    def day(n):
        return dt.datetime(2025, 12, 20) + dt.timedelta(days=n)

    rows = [
        ("sound", "1", day(0), day(5)), ("sound", "2", day(5), OPEN), ("sound", "2", day(5), OPEN),
        ("nested", "9", day(0), day(40)), ("nested", "10", day(2), day(3)), ("nested", "11", day(40), OPEN),
        ("gap", "1", day(0), day(1)), ("gap", "2", day(30), OPEN),
        ("open", "1", day(0), OPEN), ("open", "2", day(0), OPEN), ("open", "2", day(9), day(8)),
    ]
    got = history.audit_versions(spark.createDataFrame(rows, "entity_id string, version_key string, start timestamp, end timestamp"))
    columns = ["entity_id", "version_count", "extra_open", "split_keys", "reversed", "overlaps", "gaps"]
    assert sorted(map(tuple, got.select(columns).collect())) == [("gap", 2, 0, 0, 0, 0, 1), ("nested", 3, 0, 0, 0, 1, 0), ("open", 3, 1, 1, 1, 2, 0)]


def test_market_by_month(spark):
    log = made_up_log(random.Random(5), 60) + [(str(i), *r[1:]) for i, r in enumerate(made_up_log(random.Random(6), 200), 10)]
    log = [(r[0], str(i), *r[2:]) for i, r in enumerate(log)]
    want = defaultdict(lambda: [0, 0, 0, [], []])
    listings = defaultdict(list)
    for r in log:
        listings[r[0]].append(r)
    for versions in listings.values():
        versions.sort(key=lambda r: (r[4], int(r[1])))
        last, known = versions[-1], None
        group = (last[3], "y" if last[12] == "1" else "n")
        want[versions[0][4].date().replace(day=1), *group][0] += 1
        for r in versions:
            if r[13] is not None and r[13] == r[13]:
                want_cut = known is not None and r[13] < known
                if want_cut:
                    want[r[4].date().replace(day=1), *group][1] += 1
                known = r[13]
        if last[5] < dt.datetime(9999, 1, 1):
            row = want[last[5].date().replace(day=1), *group]
            row[2] += 1
            row[3].append((last[5].date() - versions[0][4].date()).days)
            row[4] += [known] if known is not None else []
    got = {tuple(r)[:3]: tuple(r)[3:] for r in history.market_by_month(spark.createDataFrame(log, LOG)).collect()}
    assert got == {k: (*v[:3], *(median(x) if x else None for x in v[3:])) for k, v in want.items()}
