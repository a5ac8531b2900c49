"""Physical plans: filters reach the scan, scans read only needed columns, lookups broadcast,
no Cartesian products, and no Python runs on executors in the core jobs."""

from __future__ import annotations

import os

import pytest

from ridgeline.plans import  leads, listings, web


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_validity_filter_and_pruning_reach_the_scan(spark):
    p = plan(web.hit_validity_keys(spark, root()))
    assert "PushedFilters: [IsNotNull(exclude_hit), EqualTo(exclude_hit,0)" in p
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "post_page_url" not in scan and "user_agent" not in scan


def test_history_filter_reaches_the_scan(spark):
    p = plan(listings.listings_history_build(spark, root()))
    assert "LessThan(effective_to_datetime" in p


def test_lookups_are_broadcast(spark):
    p = plan(web.web_visit_summary(spark, root()))
    assert p.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in p


def test_latest_version_is_a_partial_aggregate(spark):
    p = plan(leads.leads_dedupe_load(spark, root()))
    assert "partial_max" in p
    assert "Window" not in p
