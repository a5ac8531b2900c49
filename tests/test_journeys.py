"""Related listings and channel paths against brute-force versions and a case solved by hand."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from ridgeline.plans import journeys


@pytest.mark.parametrize("long_visit", [1, 4, 100])
def test_related_listings_are_exact_however_visits_are_counted(spark, long_visit):
    pick = random.Random(long_visit)
    visits = {f"v{i}": set(pick.choices(range(60), k=pick.choice([1, 2, 3, 5, 8]))) for i in range(60)}
    visits |= {"bot": set(range(20, 90)), "other bot": set(range(50, 90))}
    current = {i for i in range(90) if i % 4}
    views = spark.createDataFrame([(v, str(i)) for v, shown in visits.items() for i in shown], "visit_id string, listing_id string")
    got = journeys.related(views, spark.createDataFrame([(str(i),) for i in current], "listing_id string"), 3, long_visit).collect()
    shown_in = defaultdict(set)
    for v, shown in visits.items():
        for i in shown:
            shown_in[i].add(v)
    want = set()
    for i, mine in shown_in.items():
        partners = [(-len(mine & theirs), -Fraction(len(mine & theirs), len(mine | theirs)), str(j)) for j, theirs in shown_in.items() if j != i and j in current and mine & theirs]
        want |= {(str(i), j, rank, -n, float(-s)) for rank, (n, s, j) in enumerate(sorted(partners)[:3], 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_views_of_people_leave_out_crawlers(spark):
    rows = [("bot", "bot-1", str(i), "0") for i in range(10)] + [(f"p{i}", f"p{i}-1", listing, event) for i in range(90) for listing, event in [("7", " 0 "), ("7", "0"), ("", "0"), (None, "0"), ("8", "100")]]
    got = journeys.views_of_people(spark.createDataFrame(rows * 3, "visitor_id string, visit_id string, persist_listing_id string, post_page_event string"))
    assert {tuple(r) for r in got.collect()} == {(f"p{i}-1", "7") for i in range(90)} | {("bot-1", str(i)) for i in range(10)}
    busy = spark.createDataFrame(rows + rows[:1] * 90, "visitor_id string, visit_id string, persist_listing_id string, post_page_event string")
    assert {tuple(r) for r in journeys.views_of_people(busy).collect()} == {(f"p{i}-1", "7") for i in range(90)}


def test_channel_moves_follow_visitors_over_days_and_leads(spark):
    def at(day, hour):
        return dt.datetime(2026, 3, day, hour)

    visits = [
        ("a", "a-1", at(1, 9), "email", False), ("a", "a-2", at(1, 9), "search", True), ("a", "a-3", at(4, 1), "email", False),
        ("b", "b-2", at(2, 8), "lead", True), ("c", "c-1", at(3, 8), "email", False), ("c", "c-2", at(5, 8), "email", True),
    ]
    got = journeys.channel_moves(spark.createDataFrame(visits, "visitor_id string, visit_id string, start timestamp, channel string, converts boolean"))
    assert {(*r.origin, *r.target): r.moves for r in got.collect()} == {
        ("start", None, "channel", "email"): 3,
        ("start", None, "channel", "lead"): 1,
        ("channel", "email", "channel", "search"): 1,
        ("channel", "email", "channel", "email"): 1,
        ("channel", "search", "lead", None): 1,
        ("channel", "lead", "lead", None): 1,
        ("channel", "email", "lead", None): 1,
        ("channel", "email", "none", None): 1,
    }


def test_credit_solved_by_hand():
    start, email, search = ("start", None), ("channel", "email"), ("channel", "search")
    moves = {start: {email: 3, search: 1}, email: {search: 2, ("none", None): 2}, search: {("lead", None): 1, email: 1, ("none", None): 1}}
    # From search s = 1/3 + e/3, from email e = s/2, so s = 2/5 and e = 1/5: P = 3/4 * 1/5 + 1/4 * 2/5 = 1/4.
    # Without email P = 1/4 * 1/3 = 1/12; without search nothing is left.
    got = journeys.credit_channels(moves)
    assert got == {"email": (4, pytest.approx(2 / 3), pytest.approx(0.4)), "search": (3, pytest.approx(1), pytest.approx(0.6))}
    assert journeys.credit_channels({start: {email: 1}, email: {("none", None): 1}}) == {"email": (1, 0, 0)}
    assert journeys.credit_channels({}) == {}
