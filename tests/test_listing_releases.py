"""Merged and republished listing tables equal a full rebuild."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from ridgeline.plans import listings, releases
from ridgeline.plans.incremental import HISTORY_STORE_COLUMNS, history_store
from ridgeline.plans.lookups import lookup_rows
from ridgeline.plans.places import flatten_geography
from ridgeline.sources.releases import ReleaseStore
from ridgeline.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_two_merges_equal_a_rebuild(spark, scratch_dir, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(root):
        pytest.skip("no such tables here")
    log, loaded = read_table(spark, root, "listing_changes"), F.col("etl_create_date")
    properties, geography = listings.property_latest(read_table(spark, root, "property_changes")), flatten_geography(lookup_rows(spark, root))
    store, (first, second) = ReleaseStore(spark, scratch_dir), (F.lit(dt.datetime(2025, 6, 1)), F.lit(dt.datetime(2026, 1, 1)))
    old = releases.build_listings(store, log.where(loaded < first), properties, geography)
    releases.merge_listings(store, log.where((loaded >= first) & (loaded < second)), properties, geography)
    live = releases.merge_listings(store, log.where(loaded >= second), properties, geography)
    assert spark_rows(old.read("history")) == spark_rows(history_store(log.where(loaded < first)))  # still whole for its readers
    store.retire()
    assert spark_rows(live.read("current")) == spark_rows(listings.listings_latest_build(spark, root))
    keys = ["listing_dim_key", "year", "listing_id", "mst_effective_to_datetime", "mst_modified_created_datetime"]
    assert spark_rows(live.read("history").select(keys)) == spark_rows(history_store(log).select(keys))
    assert live.read("history").columns == HISTORY_STORE_COLUMNS


def test_release_is_refused_without_geography(spark, scratch_dir, sf0001):
    store, lookups = ReleaseStore(spark, scratch_dir), lookup_rows(spark, sf0001)
    logs = read_table(spark, sf0001, "listing_changes"), read_table(spark, sf0001, "property_changes")
    releases.release_listings(store, *logs, lookups)
    with pytest.raises(RuntimeError, match="geo_metro"):
        releases.release_listings(store, *logs, lookups.where("lookup_name <> 'geo_metro'"))
    assert spark_rows(store.live().read("customer_listing_counts")) == spark_rows(listings.customer_listing_counts(spark, sf0001))
    empty = [log.limit(0) for log in logs]
    assert set(releases.row_counts(releases.release_listings(store, *empty, lookups)).values()) == {0}
