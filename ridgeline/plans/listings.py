"""Listing and property dimensions from type-2 change logs, and listing counts.

A version is *open* when its end is on or after the horizon (9999-01-01 by
default), else *closed*. History tables keep closed versions, one per
surrogate key and end year (filter first, then rank); latest tables rank
each natural id first and only then require the winner to be open and
absent from history, so a closed newest version hides the listing.
Surrogate keys are text and compared as numbers ('9' < '10').
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.columns import typed_select, numeric_key, yn
from ridgeline.operators.versions import asc, desc, latest_per_key
from ridgeline.plans.lookups import lookup_rows
from ridgeline.plans.places import flatten_geography
from ridgeline.sources.writers import publish_staged
from ridgeline.sources.tables import ensure_checkpoint_dir, fresh_dir, read_table

HORIZON = dt.datetime(9999, 1, 1)
COUNT_INSTANT = dt.datetime(2026, 3, 1)
EXCLUDED_CITY = "BINDER"


def mls_set(prefix: str, mls_id: str, alias: str) -> Column:
    """``upper(prefix-trim(mls)-trim(alias))``; NULL when a part is NULL."""
    return F.upper(F.concat(F.lit(prefix + "-"), F.trim(F.col(mls_id)), F.lit("-"), F.trim(F.col(alias))))


# Raw listing columns kept next to the conformed ones: the ranking and filter inputs.
RAW_LISTING_COLUMNS = [
    "listingid",
    "listingdimkey",
    "listingstatus",
    "listingcity",
    "isdisplayed",
    "isrental",
    "effective_from_datetime",
    "effective_to_datetime",
    "modified_created_datetime",
    "etl_create_date",
]


def conform_listings(log: DataFrame) -> DataFrame:
    """Conformed listing columns next to the raw ranking and filter columns (long text left out)."""
    return log.select(
        *RAW_LISTING_COLUMNS,
        F.col("listingdimkey").alias("listing_dim_key"),
        F.col("listingid").alias("listing_id"),
        F.col("propertyid").alias("property_id"),
        F.lower("listingstatus").alias("listing_status"),
        F.col("listingtype").alias("listing_type"),
        F.lower("listingaddress").alias("listing_address"),
        F.col("listingcity").alias("listing_city"),
        F.col("listingpostalcode").alias("listing_postal_code"),
        F.col("listingagentofficedatasourceid").alias("mls_id"),
        F.col("listingsourcealiasid").alias("mls_property_id"),
        mls_set("A", "listingagentofficedatasourceid", "listingagentsourcealiasid").alias("listing_agent_mls_set_id"),
        mls_set("O", "listingagentofficedatasourceid", "listingofficesourcealiasid").alias("listing_office_mls_set_id"),
        yn(F.col("isdisplayed") == "1").alias("is_displayed"),
        F.col("listing_current_price_double").alias("listing_current_price"),
        F.col("effective_from_datetime").alias("mst_effective_from_datetime"),
        F.col("effective_to_datetime").alias("mst_effective_to_datetime"),
        F.col("modified_created_datetime").alias("mst_modified_created_datetime"),
        numeric_key("listingdimkey").alias("__key"),
    )


LISTING_COLUMNS = (
    "listing_dim_key string, listing_id string, property_id string, listing_status string, listing_type string, "
    "listing_address string, listing_city string, listing_postal_code string, mls_id string, mls_property_id string, "
    "listing_agent_mls_set_id string, listing_office_mls_set_id string, is_displayed string, "
    "listing_current_price double, mst_effective_from_datetime timestamp, mst_effective_to_datetime timestamp, "
    "mst_modified_created_datetime timestamp"
)
LISTING_HISTORY_COLUMNS = LISTING_COLUMNS + ", bucket string, year string"
LISTING_LATEST_COLUMNS = (
    LISTING_COLUMNS + ", latitude double, longitude double, county_name string, state_name string, bucket string, year string"
)

HISTORY_ORDER = [
    desc("modified_created_datetime"),
    asc("effective_to_datetime"),
    desc("etl_create_date"),
]


def listing_history(log: DataFrame, horizon: dt.datetime = HORIZON) -> DataFrame:
    """Closed versions, one per (end year, numeric key); filtered before ranking."""
    closed = conform_listings(log.filter(F.col("effective_to_datetime") < F.lit(horizon)))
    closed = closed.withColumn("year", F.year("effective_to_datetime").cast("string"))
    picked = latest_per_key(closed, ["year", "__key"], HISTORY_ORDER)
    return picked.withColumn("bucket", F.lit("historical"))


def listings_history_build(spark: SparkSession, root: str) -> DataFrame:
    """Closed-version listing history, one row per surrogate key and end year."""
    return typed_select(listing_history(read_table(spark, root, "listing_changes")), LISTING_HISTORY_COLUMNS)


LATEST_ORDER = [
    desc("__key"),
    desc("modified_created_datetime"),
    desc("etl_create_date"),
    asc("effective_to_datetime"),
]


def newest_versions(log: DataFrame) -> DataFrame:
    """The newest version of every listing, open or closed."""
    return latest_per_key(conform_listings(log), ["listingid"], LATEST_ORDER)


def current_listings(
    newest: DataFrame,
    history_keys: DataFrame,
    properties: DataFrame,
    geography: DataFrame,
    horizon: dt.datetime = HORIZON,
) -> DataFrame:
    """Newest versions that are open and whose key is not in history, with coordinates and geography."""
    cur = newest.filter(F.col("effective_to_datetime") >= F.lit(horizon))
    cur = cur.join(history_keys.select(F.col("__key").alias("__hkey")).distinct(), F.col("__key") == F.col("__hkey"), "left_anti")
    props = properties.select(
        F.col("property_id").alias("__pid"), F.col("latitude"), F.col("longitude")
    )
    geo = geography.select(F.col("postal_code").alias("__postal"), "county_name", "state_name")
    cur = cur.join(props, F.col("property_id") == F.col("__pid"), "left")
    cur = cur.join(geo, F.col("listing_postal_code") == F.col("__postal"), "left")
    return cur.withColumn("bucket", F.lit("latest")).withColumn("year", F.lit("9999"))


def closed_keys(log: DataFrame, horizon: dt.datetime = HORIZON) -> DataFrame:
    """``__key`` of every closed version, which are the keys that history holds."""
    return log.filter(F.col("effective_to_datetime") < F.lit(horizon)).select(numeric_key("listingdimkey").alias("__key")).distinct()


def listings_latest_from(log: DataFrame, prop_log: DataFrame, rows: DataFrame) -> DataFrame:
    out = current_listings(newest_versions(log), closed_keys(log), property_latest(prop_log), flatten_geography(rows))
    return typed_select(out, LISTING_LATEST_COLUMNS)


def listings_latest_build(spark: SparkSession, root: str) -> DataFrame:
    """Current listings: newest version per listing if open and not in history, with coordinates and geography."""
    return listings_latest_from(
        read_table(spark, root, "listing_changes"),
        read_table(spark, root, "property_changes"),
        lookup_rows(spark, root),
    )


# ---------------------------------------------------------------- version dedupe

LISTING_DEDUPE_COLUMNS = (
    "listing_dim_key string, listing_id string, mst_effective_from_datetime timestamp, "
    "mst_effective_to_datetime timestamp, effective_to_date date, mst_modified_created_datetime timestamp, "
    "etl_create_date timestamp"
)
DEDUPE_ORDER = [
    asc("effective_to_datetime"),
    desc("etl_create_date"),
    desc("modified_created_datetime"),
    desc("effective_from_datetime"),
    asc("listingid"),
]


VERSION_COLUMNS = [
    "listingdimkey",
    "listingid",
    "listingtype",
    "listingpostalcode",
    "effective_from_datetime",
    "effective_to_datetime",
    "modified_created_datetime",
    "etl_create_date",
]


def dedupe_versions(log: DataFrame, *carried: str) -> DataFrame:
    """One row per numeric surrogate key; the earliest end wins so a closed copy beats its open copy.

    ``carried`` names more columns of the log to keep.
    """
    keyed = log.select(*VERSION_COLUMNS, *carried).withColumn("__key", numeric_key("listingdimkey"))
    return latest_per_key(keyed, ["__key"], DEDUPE_ORDER)


def listing_version_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Listing versions collapsed to one row per surrogate key."""
    picked = dedupe_versions(read_table(spark, root, "listing_changes"))
    out = picked.select(
        F.col("__key").cast("string").alias("listing_dim_key"),
        F.col("listingid").alias("listing_id"),
        F.col("effective_from_datetime").alias("mst_effective_from_datetime"),
        F.col("effective_to_datetime").alias("mst_effective_to_datetime"),
        F.to_date("effective_to_datetime").alias("effective_to_date"),
        F.col("modified_created_datetime").alias("mst_modified_created_datetime"),
        "etl_create_date",
    )
    return typed_select(out, LISTING_DEDUPE_COLUMNS)


# ---------------------------------------------------------------- properties

PROPERTY_COLUMNS = (
    "property_dim_key string, property_id string, latitude double, longitude double, property_postal_code string, "
    "mst_effective_from_datetime timestamp, mst_effective_to_datetime timestamp, bucket string, year string"
)


def conform_properties(log: DataFrame) -> DataFrame:
    return log.select(
        "propertyid",
        "propertydimkey",
        "effective_from_datetime_mst",
        "effective_to_datetime_mst",
        "etl_create_date",
        F.col("propertydimkey").alias("property_dim_key"),
        F.col("propertyid").alias("property_id"),
        F.col("latitude").try_cast("double").alias("__lat"),
        F.col("longitude").try_cast("double").alias("__lon"),
        F.col("propertypostalcode").alias("property_postal_code"),
        F.col("effective_from_datetime_mst").alias("mst_effective_from_datetime"),
        F.col("effective_to_datetime_mst").alias("mst_effective_to_datetime"),
        numeric_key("propertydimkey").alias("__key"),
    ).drop("latitude", "longitude").withColumnRenamed("__lat", "latitude").withColumnRenamed("__lon", "longitude")


def property_history(log: DataFrame, horizon: dt.datetime = HORIZON) -> DataFrame:
    closed = conform_properties(log.filter(F.col("effective_to_datetime_mst") < F.lit(horizon)))
    closed = closed.withColumn("year", F.year("effective_to_datetime_mst").cast("string"))
    picked = latest_per_key(
        closed,
        ["year", "__key"],
        [desc("effective_from_datetime_mst"), asc("effective_to_datetime_mst"), desc("etl_create_date")],
    )
    return picked.withColumn("bucket", F.lit("historical"))


def property_latest(log: DataFrame, horizon: dt.datetime = HORIZON) -> DataFrame:
    closed = log.filter(F.col("effective_to_datetime_mst") < F.lit(horizon))
    history = closed.select(numeric_key("propertydimkey").alias("__hkey")).distinct()
    ranked = latest_per_key(conform_properties(log), ["propertyid"], [desc("__key"), desc("etl_create_date")])
    cur = ranked.filter(F.col("effective_to_datetime_mst") >= F.lit(horizon))
    cur = cur.join(history, F.col("__key") == F.col("__hkey"), "left_anti")
    return cur.withColumn("bucket", F.lit("latest")).withColumn("year", F.lit("9999"))


def properties_history_build(spark: SparkSession, root: str) -> DataFrame:
    """Closed-version property history, one row per surrogate key and end year."""
    return typed_select(property_history(read_table(spark, root, "property_changes")), PROPERTY_COLUMNS)


def properties_latest_build(spark: SparkSession, root: str) -> DataFrame:
    """Current properties: newest version per property if open and not in history."""
    return typed_select(property_latest(read_table(spark, root, "property_changes")), PROPERTY_COLUMNS)


# ---------------------------------------------------------------- listing counts

CLC_COLUMNS = "customer_mls_set_id string, listing_type string, listing_postal_code string, listing_count bigint"
TOTAL_CLC_COLUMNS = "customer_class string, listing_type string, listing_postal_code string, listing_count bigint"


def live_listings(log: DataFrame, t: dt.datetime, closed_start: bool, excluded_city: str) -> DataFrame:
    """Displayed sale/rent versions valid at ``t`` outside the excluded city (NULL city drops)."""
    conf = conform_listings(log)
    city = F.upper("listingcity")
    start_ok = (F.col("effective_from_datetime") <= F.lit(t)) if closed_start else (F.col("effective_from_datetime") < F.lit(t))
    return conf.filter(
        F.lower("listingstatus").isin("for sale", "for rent")
        & (F.col("isdisplayed") == "1")
        & city.isNotNull()
        & (city != excluded_city)
        & start_ok
        & (F.lit(t) <= F.col("effective_to_datetime"))
    )


def credited_identities(live: DataFrame, address: Column, second: str) -> DataFrame:
    """Listing groups credited to agent and office sets, with the tighter identity chosen per customer.

    Returns ``customer``, ``identity`` and ``__key`` (the greatest key of each group).
    """
    groups = live.groupBy(
        address.alias("__addr"),
        F.col(second).alias("__second"),
        F.col("property_id"),
        F.col("listing_agent_mls_set_id"),
        F.col("listing_office_mls_set_id"),
    ).agg(F.max("__key").alias("__key"))
    # credit each group to its agent set and its office set
    stacked = groups.select(
        "*",
        F.explode(F.array("listing_agent_mls_set_id", "listing_office_mls_set_id")).alias("customer"),
    ).filter(F.col("customer").isNotNull())
    stacked = stacked.withColumn("__addr_id", F.concat(F.col("__addr"), F.col("__second")))
    sizes = stacked.groupBy("customer").agg(
        F.count_distinct("property_id").alias("__a"),
        F.count_distinct("__addr_id").alias("__b"),
    )
    chosen = stacked.join(sizes, "customer").withColumn(
        "identity", F.when(F.col("__a") < F.col("__b"), F.col("property_id")).otherwise(F.col("__addr_id"))
    )
    return chosen.groupBy("customer", "identity").agg(F.max("__key").alias("__key"))


def _key_attributes(log: DataFrame) -> DataFrame:
    """Listing type and postal code of the version that the version dedupe picks per key."""
    picked = dedupe_versions(log)
    return picked.select(
        F.col("__key").alias("__vkey"),
        F.col("listingtype").alias("listing_type"),
        F.col("listingpostalcode").alias("listing_postal_code"),
    )


def listing_counts(log: DataFrame, t: dt.datetime = COUNT_INSTANT, excluded_city: str = EXCLUDED_CITY) -> DataFrame:
    """Distinct live listings per customer MLS set by type and postal code."""
    live = live_listings(log, t, False, excluded_city)
    ids = credited_identities(live, F.coalesce(F.col("listing_address"), F.lit("")), "mls_property_id")
    attrs = _key_attributes(log)
    out = ids.join(attrs, F.col("__key") == F.col("__vkey"), "left")
    out = out.groupBy(F.col("customer").alias("customer_mls_set_id"), "listing_type", "listing_postal_code").agg(
        F.count_distinct("__key").alias("listing_count")
    )
    return typed_select(out, CLC_COLUMNS)


def customer_listing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live listing counts per agent or office MLS set at 2026-03-01 00:00."""
    return listing_counts(read_table(spark, root, "listing_changes"))


def total_counts(log: DataFrame, t: dt.datetime = COUNT_INSTANT, excluded_city: str = EXCLUDED_CITY) -> DataFrame:
    """Live listing counts totalled by the first letter of the customer id, closed bounds."""
    live = live_listings(log, t, True, excluded_city)
    ids = credited_identities(live, F.col("listing_address"), "mls_id")
    attrs = _key_attributes(log)
    per = ids.join(attrs, F.col("__key") == F.col("__vkey"), "left")
    per = per.groupBy("customer", "listing_type", "listing_postal_code").agg(F.count_distinct("__key").alias("n"))
    out = per.groupBy(F.substring("customer", 1, 1).alias("customer_class"), "listing_type", "listing_postal_code").agg(
        F.sum("n").alias("listing_count")
    )
    return typed_select(out, TOTAL_CLC_COLUMNS)


def total_listing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live listing counts at 2026-03-01 00:00 by customer class (agent or office)."""
    return total_counts(read_table(spark, root, "listing_changes"))


# ---------------------------------------------------------------- export

EXPORT_COLUMNS = "listing_dim_key string, year_bucket string, line string, export_year string, export_month string"
EXPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def plain_decimal(x: str) -> Column:
    """Double as plain decimal text (never exponent notation)."""
    c = F.col(x)
    small = c.cast("string")
    wide = F.regexp_replace(F.regexp_replace(c.cast("decimal(38,10)").cast("string"), "0+$", ""), r"\.$", ".0")
    plain = (F.abs(c) < 1e7) & ((F.abs(c) >= 1e-3) | (c == 0))
    return F.when(F.isnan(c), F.lit("NaN")).when(plain, small).otherwise(wide)


def export_lines(history: DataFrame) -> DataFrame:
    """One caret-joined line per history row; NULL as ''."""
    fields = [
        F.col("listing_dim_key"),
        F.col("listing_id"),
        F.col("property_id"),
        F.col("listing_status"),
        F.col("listing_type"),
        F.col("listing_address"),
        F.col("listing_city"),
        F.col("listing_postal_code"),
        F.col("listing_agent_mls_set_id"),
        F.col("listing_office_mls_set_id"),
        F.when(F.col("is_displayed") == "y", "1").otherwise("0"),
        plain_decimal("listing_current_price"),
        F.date_format("mst_effective_from_datetime", EXPORT_TIME_FORMAT),
        F.date_format("mst_effective_to_datetime", EXPORT_TIME_FORMAT),
        F.date_format("mst_modified_created_datetime", EXPORT_TIME_FORMAT),
    ]
    line = F.concat_ws("^", *[F.coalesce(f.cast("string"), F.lit("")) for f in fields])
    stamp = F.coalesce("mst_modified_created_datetime", "mst_effective_from_datetime")
    out = history.select(
        "listing_dim_key",
        F.col("year").alias("year_bucket"),
        line.alias("line"),
        F.date_format(stamp, "yyyy").alias("export_year"),
        F.date_format(stamp, "MM").alias("export_month"),
    )
    return typed_select(out, EXPORT_COLUMNS)


def write_export(lines: DataFrame, target: str) -> None:
    """Write the lines as text files partitioned by export year and month."""
    (
        lines.select("line", "export_year", "export_month")
        .hint("rebalance", "export_year", "export_month")
        .write.mode("overwrite")
        .partitionBy("export_year", "export_month")
        .text(target)
    )


def listing_history_export(spark: SparkSession, root: str) -> DataFrame:
    """Write listing history as caret-delimited text filed by year and month of last change; returns the lines written."""
    ensure_checkpoint_dir(spark)
    lines = export_lines(listing_history(read_table(spark, root, "listing_changes"))).checkpoint()
    write_export(lines, fresh_dir(spark, "listing-export"))
    return lines


def publish_listing_tables(spark: SparkSession, root: str, target: str) -> None:
    """Publish the listing table: the whole history under ``bucket=historical`` and the
    current rows under ``bucket=latest/year=9999``, each replaced through a staged folder."""
    history = listings_history_build(spark, root)
    publish_staged(history.drop("bucket"), f"{target}/bucket=historical", ["year"])
    latest = listings_latest_build(spark, root)
    publish_staged(latest.drop("bucket", "year"), f"{target}/bucket=latest/year=9999")


def publish_property_tables(spark: SparkSession, root: str, target: str) -> None:
    """Publish the property table with the same historical/latest layout as the listing table."""
    publish_staged(properties_history_build(spark, root).drop("bucket"), f"{target}/bucket=historical", ["year"])
    publish_staged(properties_latest_build(spark, root).drop("bucket", "year"), f"{target}/bucket=latest/year=9999")
