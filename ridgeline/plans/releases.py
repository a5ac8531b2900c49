"""Listing tables that are rebuilt or merged, and then go live together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.columns import typed_select
from ridgeline.operators.versions import latest_per_key
from ridgeline.plans import listings
from ridgeline.plans.incremental import history_store, rank_history, split_by_load
from ridgeline.plans.lookups import assert_dependencies, dependency_counts, lookup_rows
from ridgeline.plans.places import GEO_LEVELS, flatten_geography
from ridgeline.sources.releases import Part, Release, ReleaseStore
from ridgeline.sources.tables import fresh_dir, read_table

# ---------------------------------------------------------------- merging new versions

CURRENT_COLUMNS = "listing_id string, listing_dim_key string, listing_status string, mst_effective_to_datetime timestamp"


def _listing_release(newest: DataFrame, keys: DataFrame, properties: DataFrame, geography: DataFrame) -> dict[str, DataFrame]:
    current = listings.current_listings(newest, keys, properties, geography)
    return {"newest": newest, "current": typed_select(current, listings.LISTING_LATEST_COLUMNS)}


def build_listings(store: ReleaseStore, log: DataFrame, properties: DataFrame, geography: DataFrame) -> Release:
    """Publish the history by end year, the newest version of every listing, and the current listings."""
    tables = _listing_release(listings.newest_versions(log), listings.closed_keys(log), properties, geography)
    return store.publish({"history": Part(history_store(log), "year", []), **tables})


def merge_listings(store: ReleaseStore, delta: DataFrame, properties: DataFrame, geography: DataFrame) -> Release:
    """Merge new listing versions into the published tables; the result equals a full rebuild.

    Of history only the end years of newly closed versions are read whole and
    written again; of the other years a merge reads the surrogate keys alone.
    All tables change at the same moment.
    """
    live = store.live()
    closed = history_store(delta)
    years = [r[0] for r in closed.select("year").distinct().collect()]
    history = rank_history(live.read("history", years).unionByName(closed))
    newest = latest_per_key(live.read("newest").unionByName(listings.conform_listings(delta)), ["listingid"], listings.LATEST_ORDER)
    keys = live.read("history").select(F.col("listing_dim_key").try_cast("decimal(38,0)").alias("__key")).union(listings.closed_keys(delta))
    return store.publish({"history": Part(history, "year", years), **_listing_release(newest, keys, properties, geography)})


def merge_listing_current(spark: SparkSession, root: str) -> DataFrame:
    """Current listings built from rows loaded before 2026, then merged with the later rows."""
    base, delta = split_by_load(read_table(spark, root, "listing_changes"))
    properties = listings.property_latest(read_table(spark, root, "property_changes"))
    geography = flatten_geography(lookup_rows(spark, root))
    store = ReleaseStore(spark, fresh_dir(spark, "listings"))
    build_listings(store, base, properties, geography)
    merged = merge_listings(store, delta, properties, geography)
    store.retire()
    return typed_select(merged.read("current"), CURRENT_COLUMNS)


# ---------------------------------------------------------------- releases

RELEASE_COLUMNS = "table_name string, previous_row_count bigint, row_count bigint"


def listing_tables(listing_log: DataFrame, property_log: DataFrame, lookups: DataFrame) -> dict[str, DataFrame]:
    """The listing, property and listing-count tables of one state of the feeds."""
    return {
        "listings_history_build": typed_select(listings.listing_history(listing_log), listings.LISTING_HISTORY_COLUMNS),
        "listings_latest_build": listings.listings_latest_from(listing_log, property_log, lookups),
        "properties_history_build": typed_select(listings.property_history(property_log), listings.PROPERTY_COLUMNS),
        "properties_latest_build": typed_select(listings.property_latest(property_log), listings.PROPERTY_COLUMNS),
        "customer_listing_counts": listings.listing_counts(listing_log),
        "total_listing_counts": listings.total_counts(listing_log),
    }


def release_listings(store: ReleaseStore, listing_log: DataFrame, property_log: DataFrame, lookups: DataFrame) -> Release:
    """Rebuild all listing tables and put them live at the same moment; refused if a geography lookup is empty."""
    assert_dependencies(dependency_counts(lookups, [f"geo_{level}" for level in GEO_LEVELS]))
    return store.publish(listing_tables(listing_log, property_log, lookups))


def row_counts(release: Release) -> dict[str, int]:
    """Rows of each table of a release."""
    return {name: release.read(name).count() for name in release.tables}


def publish_listing_release(spark: SparkSession, root: str) -> DataFrame:
    """Replace a release built from rows loaded before 2026 by one from all rows; rows live before and after."""
    listing_log, property_log = read_table(spark, root, "listing_changes"), read_table(spark, root, "property_changes")
    lookups = lookup_rows(spark, root)
    store = ReleaseStore(spark, fresh_dir(spark, "listing-release"))
    release_listings(store, split_by_load(listing_log)[0], split_by_load(property_log)[0], lookups)
    before = row_counts(store.live())
    release_listings(store, listing_log, property_log, lookups)
    after = row_counts(store.live())
    store.retire()
    return spark.createDataFrame([(name, before.get(name, 0), rows) for name, rows in after.items()], RELEASE_COLUMNS)
