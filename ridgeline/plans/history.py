"""Reports over version logs: the listing a lead saw, contradictions, and the market by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.columns import numeric_key, typed_select, yn
from ridgeline.operators.intervals import highest_cover
from ridgeline.operators.sequences import with_earlier
from ridgeline.plans.leads import IDENTITY_COLUMNS, dedupe_leads
from ridgeline.plans.listings import HORIZON, dedupe_versions, mls_set
from ridgeline.sources.tables import read_table

# ---------------------------------------------------------------- leads with the listing they saw

LEAD_LISTING_COLUMNS = (
    "identity_tier int, lead_id string, lead_id_xleads string, session_id string, listing_id string, "
    "advertiser_id string, contact_value string, agent_id string, office_id string, mst_submit_datetime timestamp, "
    "listing_dim_key string, listing_status string, listing_agent_mls_set_id string, is_displayed string, "
    "listing_current_price double"
)
FIRST_SECOND = 62_135_596_800  # from year 1 to 1970


def _second(time: str) -> Column:
    """The first whole second at or after a time, counted from year 1."""
    return F.expr(f"(unix_micros(cast({time} as timestamp)) + 999999 + {FIRST_SECOND}000000L) div 1000000")


def leads_with_listing(leads: DataFrame, log: DataFrame) -> DataFrame:
    """Each lead with the listing version valid when it was submitted.

    Of several valid versions the one with the greatest surrogate key wins.
    Leads without a valid version stay, with NULL in the listing's columns.
    """
    versions = dedupe_versions(log, "listingstatus", "listingagentofficedatasourceid", "listingagentsourcealiasid", "isdisplayed", "listing_current_price_double")
    points = leads.where("listing_id is not null and mst_submit_datetime is not null").select("listing_id", _second("mst_submit_datetime").alias("at"))
    valid = versions.select(F.col("listingid").alias("listing_id"), _second("effective_from_datetime").alias("start"), _second("effective_to_datetime").alias("end"), F.col("__key").alias("value"))
    found = highest_cover(points, valid, "listing_id")
    named = versions.select(
        F.col("__key").alias("value"),
        F.col("__key").cast("string").alias("listing_dim_key"),
        F.lower("listingstatus").alias("listing_status"),
        mls_set("A", "listingagentofficedatasourceid", "listingagentsourcealiasid").alias("listing_agent_mls_set_id"),
        yn(F.col("isdisplayed") == "1").alias("is_displayed"),
        F.col("listing_current_price_double").alias("listing_current_price"),
    )
    return leads.withColumn("at", _second("mst_submit_datetime")).join(found.join(named, "value"), ["listing_id", "at"], "left")


def lead_listing_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each deduplicated lead with its listing's version of that moment."""
    leads = dedupe_leads(read_table(spark, root, "lead_events")).select(*IDENTITY_COLUMNS, "mst_submit_datetime")
    return typed_select(leads_with_listing(leads, read_table(spark, root, "listing_changes")), LEAD_LISTING_COLUMNS)


# ---------------------------------------------------------------- audit

VERSION_AUDIT_COLUMNS = (
    "log string, entity_id string, version_count bigint, extra_open bigint, split_keys bigint, reversed bigint, "
    "overlaps bigint, gaps bigint"
)


def audit_versions(versions: DataFrame) -> DataFrame:
    """Ids whose versions contradict each other, with the number of contradictions of each kind.

    ``versions`` has ``entity_id``, ``version_key``, ``start`` and ``end``.
    Each start is compared with the latest end among all earlier versions, so
    a short version inside a long one does not make a gap appear after it.
    """
    rows = versions.distinct().withColumn("year", F.coalesce(F.year("start"), F.lit(0))).withColumn("number", numeric_key("version_key"))
    swept = with_earlier(rows, "entity_id", "year", ["start", "end", "number"], greatest=["end"])
    per_key = swept.groupBy("entity_id", "version_key").agg(
        F.count("*").alias("versions"),
        F.count_if(F.col("end") >= F.lit(HORIZON)).alias("open"),
        F.count_if(F.col("end") < F.col("start")).alias("reversed"),
        F.count_if(F.col("start") < F.col("earlier_end")).alias("overlaps"),
        F.count_if(F.col("start") > F.col("earlier_end")).alias("gaps"),
    )
    found = per_key.groupBy("entity_id").agg(
        F.sum("versions").alias("version_count"),
        F.greatest(F.sum("open") - 1, F.lit(0)).alias("extra_open"),
        F.count_if(F.col("versions") > 1).alias("split_keys"),
        *[F.sum(c).alias(c) for c in ("reversed", "overlaps", "gaps")],
    )
    return found.where("extra_open + split_keys + reversed + overlaps + gaps > 0")


def version_log_audit(spark: SparkSession, root: str) -> DataFrame:
    """Listings and properties whose version logs contradict themselves."""
    logs = {
        "listing": ("listing_changes", "listingid", "listingdimkey", "effective_from_datetime", "effective_to_datetime"),
        "property": ("property_changes", "propertyid", "propertydimkey", "effective_from_datetime_mst", "effective_to_datetime_mst"),
    }
    audits = []
    for log, (table, *columns) in logs.items():
        versions = read_table(spark, root, table).select(*[F.col(c).alias(n) for c, n in zip(columns, ["entity_id", "version_key", "start", "end"])])
        audits.append(audit_versions(versions).withColumn("log", F.lit(log)))
    return typed_select(audits[0].unionByName(audits[1]), VERSION_AUDIT_COLUMNS)


# ---------------------------------------------------------------- market by month

MARKET_TRENDS_COLUMNS = (
    "month date, postal_code string, is_rental string, new_listings bigint, price_cuts bigint, closed_listings bigint, "
    "median_days_on_market double, median_last_price double"
)


def market_by_month(log: DataFrame) -> DataFrame:
    """New, cut and closed listings per month, postal code and rental flag, with exact medians of those closed.

    A listing's last version names its postal code and rental flag for all
    its months. Prices that are NULL or not a number are unknown, and a cut is
    told from the last price known before it.
    """
    price = F.col("listing_current_price_double")
    versions = dedupe_versions(log, "isrental", "listing_current_price_double").select(
        "listingid",
        F.col("effective_from_datetime").alias("start"),
        F.col("effective_to_datetime").alias("end"),
        F.year("effective_from_datetime").alias("year"),
        "__key",
        F.col("listingpostalcode").alias("postal_code"),
        yn(F.col("isrental") == "1").alias("is_rental"),
        F.when(~F.isnan(price), price).alias("price"),
    )
    order = F.struct("start", "__key")
    listings = versions.groupBy("listingid").agg(
        F.min("start").alias("first_start"),
        F.max_by(F.struct("end", "postal_code", "is_rental"), order).alias("last"),
        F.max_by("price", F.when(F.col("price").isNotNull(), order)).alias("last_price"),
    )
    listings = listings.select("listingid", "first_start", "last.*", "last_price")
    priced = with_earlier(versions.select("listingid", "year", "start", "__key", "price"), "listingid", "year", ["start", "__key"], latest=["price"])
    cuts = priced.where("price < earlier_price").groupBy("listingid", F.trunc("start", "month").alias("month")).agg(F.count("*").alias("cuts"))
    none, days, last_price = F.lit(0).cast("long"), F.lit(None).cast("int"), F.lit(None).cast("double")
    group = ["postal_code", "is_rental"]
    closed = listings.where(F.col("end") < F.lit(HORIZON))
    events = (
        listings.select(F.trunc("first_start", "month").alias("month"), *group, F.lit(1).alias("new"), none.alias("cuts"), none.alias("closed"), days.alias("days"), last_price.alias("last_price"))
        .union(cuts.join(listings, "listingid").select("month", *group, none, "cuts", none, days, last_price))
        .union(closed.select(F.trunc("end", "month"), *group, none, none, F.lit(1), F.datediff("end", "first_start"), "last_price"))
    )
    return events.groupBy("month", *group).agg(
        F.sum("new").alias("new_listings"),
        F.sum("cuts").alias("price_cuts"),
        F.sum("closed").alias("closed_listings"),
        F.median("days").alias("median_days_on_market"),
        F.median("last_price").alias("median_last_price"),
    )


def market_trends_monthly(spark: SparkSession, root: str) -> DataFrame:
    """The listing market of every month, postal code and rental flag."""
    return typed_select(market_by_month(read_table(spark, root, "listing_changes")), MARKET_TRENDS_COLUMNS)
