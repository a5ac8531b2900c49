"""The agent directory on profiles and homes made up for the test."""

from __future__ import annotations

import os

from ridgeline.plans import directory

AGENTS = (
    "fulfillment_id string, full_name string, average_rating double, zips array<string>, "
    "mls array<struct<type:string,abbreviation:string,member_id:string>>"
)


def test_agents_are_ranked_by_homes_then_rating_then_id(spark):
    agents = [
        ("1", "One", 2.0, ["10", "10", "", None], [("a", "mls", "1"), ("A", "MLS", "1"), ("a", "mls", "2")]),
        ("2", None, float("nan"), ["10"], None),
        ("3", "Three", None, ["10"], []),
        ("4", "Four", 4.5, ["10"], [("a", None, "1")]),
        ("5", "Five", 1.0, None, [("a", "mls", "2")]),
    ]
    # home h3 has no postal code, and nobody has the membership of h4
    homes = [("h1", "10", "A-MLS-1"), ("h1", "10", "A-MLS-2"), ("h2", "20", "A-MLS-2"), ("h3", None, "A-MLS-1"), ("h4", "20", "A-MLS-9")]
    got = directory.directory(spark.createDataFrame(agents, AGENTS), spark.createDataFrame(homes, "listing_id string, postal_code string, mls_set_id string"))
    assert sorted((r.postal_code, r.rank, r.fulfillment_id, r.live_listings) for r in got.collect()) == [
        ("10", 1, "1", 1), ("10", 2, "5", 1), ("10", 3, "4", 0), ("10", 4, "2", 0), ("10", 5, "3", 0),
        ("20", 1, "1", 1), ("20", 2, "5", 1),
    ]


def test_directory_of_stored_tables(spark):
    got = directory.agent_directory(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).collect()
    assert len({(r.postal_code, r.fulfillment_id) for r in got}) == len(got) > 0
    assert any(r.live_listings for r in got)
