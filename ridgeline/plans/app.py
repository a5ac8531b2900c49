"""App beacon fact, summaries and listing impressions.

Beacons carry query-string fields with their ``params__querystring__``
prefix. Times are epoch milliseconds in UTC as text; the fact shows them as
wall time at UTC-7. Impression beacons pack the listings shown into three
bracketed lists; ``listing_impressions`` unpacks all three with a single
explode per beacon.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions import rules
from ridgeline.functions.columns import typed_select, digits_after, is_all_digits, norm
from ridgeline.plans.lookups import calendar, lookup
from ridgeline.plans.web import visit_summary
from ridgeline.sources.tables import read_table

Q = "params__querystring__"
WALL_CLOCK_OFFSET_HOURS = 7


def q(name: str) -> Column:
    return F.col(Q + name)


def load_beacons(spark: SparkSession, root: str) -> DataFrame:
    """App beacons, one row per ``etl_ztg_id`` (re-delivered copies are identical)."""
    return read_table(spark, root, "app_beacons").dropDuplicates(["etl_ztg_id"])


def local_time(tm: Column) -> Column:
    """Epoch milliseconds (text) floored to seconds, as UTC wall time minus 7 hours; NULL if not a number."""
    ms = tm.try_cast("decimal(38,3)")
    secs = F.floor(ms / 1000).cast("bigint")
    utc_wall = F.timestamp_add("SECOND", secs, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.timestamp_add("HOUR", F.lit(-WALL_CLOCK_OFFSET_HOURS), utc_wall)


def event_types(spark: SparkSession, root: str) -> DataFrame:
    et = lookup(spark, root, "event_type")
    picked = et.select(
        F.col("col_00").alias("__et_id"),
        F.col("col_01").alias("event_type_group"),
        F.col("col_02").alias("event_type_description"),
    )
    return picked


def classify_beacons(beacons: DataFrame) -> DataFrame:
    """Local time, visit keys, page and status classes, listing and role ids."""
    page = norm(q("page"))
    chnl = norm(q("chnl"))
    group = (
        F.when(page.isin(*rules.APP_LDP_PAGES), "ldp")
        .when(page == "srp", "srp")
        .when((page == "nfs") & (chnl == "rcsd"), "ldp")
        .otherwise("others")
    )
    status = (
        F.when(chnl.isin(*rules.APP_FOR_SALE_CODES) & page.isNotNull() & (page != "nfs"), "for sale")
        .when(chnl == "rnt", "for rent")
        .when(chnl == "rcsd", "not for sale")
        .otherwise("others")
    )
    sub = None
    for code, label in rules.APP_STATUS_SUB:
        sub = F.when(chnl == code, label) if sub is None else sub.when(chnl == code, label)
    sub = sub.otherwise("not available")
    lid = q("lid")
    lid_len = F.length(F.trim(lid))
    roles = q("adtsid")
    agent = F.coalesce(digits_after(roles, "a"), F.when(is_all_digits(F.trim(roles)), F.trim(roles)))
    return beacons.select(
        "*",
        local_time(q("tm")).alias("mst_datetime"),
        norm(q("visitor")).alias("visitor_id"),
        norm(q("session")).alias("visit_id"),
        group.alias("page_type_group"),
        status.alias("property_status"),
        sub.alias("property_status_sub"),
        F.when(lid_len == 9, lid).alias("listing_id"),
        F.when(lid_len == 10, lid).alias("mpr_id"),
        agent.alias("agent_advertiser_id"),
        q("ptnid").alias("event_type_id"),
    )


APP_FACT_COLUMNS = (
    "etl_ztg_id string, mst_datetime timestamp, visitor_id string, visit_id string, page_type_group string, "
    "property_status string, property_status_sub string, listing_id string, mpr_id string, "
    "agent_advertiser_id string, event_type_id string, event_type_group string, event_type_description string"
)


def app_fact(beacons: DataFrame, types: DataFrame) -> DataFrame:
    out = classify_beacons(beacons).join(types, F.col("event_type_id") == F.col("__et_id"), "left")
    return typed_select(out, APP_FACT_COLUMNS)


def app_hit_fact_load(spark: SparkSession, root: str) -> DataFrame:
    """The app beacon fact: every beacon once, classified and labelled."""
    return app_fact(load_beacons(spark, root), event_types(spark, root))


def app_page_views(spark: SparkSession, root: str) -> DataFrame:
    """Classified beacons with a known time, with the page-view gate."""
    b = classify_beacons(load_beacons(spark, root)).filter(F.col("mst_datetime").isNotNull())
    return b.withColumn("visit_date", F.to_date("mst_datetime")).withColumn(
        "__pv", F.coalesce(norm(q("ptnid")) == rules.APP_PAGE_VIEW_TYPE, F.lit(False))
    )


APP_SUMMARY_COLUMNS = (
    "visit_date date, visitor_id string, visit_id string, page_type_group string, property_status string, "
    "page_view_count bigint"
)


def app_summary_from(beacons: DataFrame) -> DataFrame:
    pv = beacons.filter(F.col("__pv"))
    out = pv.groupBy("visit_date", "visitor_id", "visit_id", "page_type_group", "property_status").agg(
        F.count(F.lit(1)).alias("page_view_count")
    )
    return typed_select(out, APP_SUMMARY_COLUMNS)


def app_summary(spark: SparkSession, root: str) -> DataFrame:
    """App page views by date, visitor, visit, page group and property status."""
    return app_summary_from(app_page_views(spark, root))


# Page-view counters of an app visit: (name, column, accepted values).
APP_VISIT_COUNTERS = [
    ("srp_pageview_count", "page_type_group", ["srp"]),
    ("ldp_pageview_count", "page_type_group", ["ldp"]),
    ("pdp_pageview_count", "property_status", ["not for sale"]),
    ("for_sale_pageview_count", "property_status", ["for sale"]),
    ("for_rent_pageview_count", "property_status", ["for rent"]),
    ("others_pageview_count", "property_status", ["others"]),
]
APP_VISIT_SUMMARY_COLUMNS = (
    "visitor_id string, visit_id string, visit_date date, week_start date, month_start date, "
    "visit_start_time timestamp, visit_end_time timestamp, event_count bigint, "
    + ", ".join(f"{n} bigint" for n, _, _ in APP_VISIT_COUNTERS)
)


def app_visit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each app visit per day: start, end, beacon count and six page-view counters."""
    b = app_page_views(spark, root)
    out = visit_summary(b, calendar(spark, root), ["visitor_id", "visit_id", "visit_date"], APP_VISIT_COUNTERS, F.col("__pv"))
    return typed_select(out, APP_VISIT_SUMMARY_COLUMNS)


# ---------------------------------------------------------------- impressions

IMPRESSION_COLUMNS = (
    "etl_ztg_id string, event_type_id string, list_name string, item_position int, listing_id string, "
    "listing_rank string, ad_types string, campaign_id string, roles string, agent_id string, office_id string, "
    "broker_id string"
)
_ITEM = "struct<list_name:string,item_position:int,item:string>"


def _list_items(col: str, name: str) -> Column:
    parts = F.split(F.regexp_replace(F.col(col), r"[\[\]]", ""), ",")
    tagged = F.transform(
        parts, lambda x, i: F.struct(F.lit(name).alias("list_name"), (i + 1).alias("item_position"), x.alias("item"))
    )
    return F.coalesce(tagged, F.array().cast(f"array<{_ITEM}>"))


def unpack_impressions(beacons: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per listing shown in impression beacons; one bare row per other typed beacon.

    ``carry`` names extra beacon columns to keep next to the published ones.
    """
    carry = list(carry or [])
    p = F.trim(q("ptnid"))
    items = F.concat(*[_list_items(col, name) for col, name in rules.IMPRESSION_LISTS])
    items = F.filter(items, lambda s: s["item"] != "")
    bare = F.array(F.struct(F.lit(None).cast("string").alias("list_name"), F.lit(None).cast("int").alias("item_position"), F.lit(None).cast("string").alias("item")))
    chosen = (
        F.when(p.isin(*rules.APP_IMPRESSION_TYPES), items)
        .when(p.isNotNull(), bare)
        .otherwise(F.array().cast(f"array<{_ITEM}>"))
    )
    turbo = F.regexp_replace(q("turbo_active_lid"), r"[\[\]]", "")
    staged = beacons.select(
        "etl_ztg_id",
        *carry,
        p.alias("event_type_id"),
        F.coalesce(turbo != "", F.lit(False)).alias("__turbo"),
        F.explode(chosen).alias("__it"),
    )
    fields = F.split(F.col("__it.item"), ":")
    n = F.size(fields)
    typ = F.col("event_type_id")
    t186 = (typ == "186") & (n == 4)
    t202_5 = (typ == "202") & F.col("__turbo") & (n == 5)
    t202_4 = (typ == "202") & F.col("__turbo") & (n == 4)
    ok = t186 | t202_5 | t202_4

    def part(i: int) -> Column:
        return F.get(fields, i)

    roles = F.when(t186 | t202_5 | t202_4, part(n - 1))
    out = staged.select(
        "etl_ztg_id",
        *carry,
        "event_type_id",
        F.col("__it.list_name").alias("list_name"),
        F.col("__it.item_position").alias("item_position"),
        F.when(ok, part(0)).alias("listing_id"),
        F.when(ok, part(1)).alias("listing_rank"),
        F.when(t186 | t202_5, part(2)).alias("ad_types"),
        F.when(t202_5, part(3)).when(t202_4, part(2)).alias("campaign_id"),
        roles.alias("roles"),
    )
    out = out.select(
        "*",
        digits_after("roles", "a").alias("agent_id"),
        digits_after("roles", "o").alias("office_id"),
        digits_after("roles", "b").alias("broker_id"),
    )
    if carry:
        return out
    return typed_select(out, IMPRESSION_COLUMNS)


def listing_impressions(spark: SparkSession, root: str) -> DataFrame:
    """Impression lists of app beacons unpacked to one row per listing shown."""
    return unpack_impressions(load_beacons(spark, root))
