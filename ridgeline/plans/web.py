"""Web hit fact, classifications and summaries.

Raw web hits arrive filed by arrival hour, with about 1% re-delivered
copies. Every job starts from ``valid_hits``: ordinary (``hit_source`` 1 or
2), not excluded, one row per ``etl_ztg_id``. Classification columns are
added by narrow ``with_*`` projections so Catalyst keeps them in one
whole-stage-codegen span and prunes the ones a job does not use.

Scale notes: the dedupe is an aggregate (``dropDuplicates``) that combines
map-side, so a massively re-delivered id cannot crowd one task; Spark picks
the join with the device lookup from the sizes it measures; summaries are group-bys with
partial aggregation, so the crawler visitor (a tenth of all hits) is
pre-aggregated in each input task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions import rules
from ridgeline.functions.columns import typed_select, digits_after, is_all_digits, norm, strict_concat, yn
from ridgeline.plans.lookups import calendar, lookup, lookup_rows, newest_by_id
from ridgeline.sources.tables import read_table


def is_valid_hit() -> Column:
    return (F.col("exclude_hit") == "0") & F.col("hit_source").isin("1", "2")


# Raw columns that each step below reads.
KEYS = ["post_cust_hit_datetime_mst", "post_visid_high", "post_visid_low", "visit_num", "visit_page_num", "year", "month", "day"]
PLATFORM = ["mobile_id", "post_evar17", "post_channel", "post_mobileappid", "post_mobileosversion"]
STATUS = ["post_prop31", "post_prop32", "post_evar117", "post_evar118"]
PAGES = ["post_prop40", "post_channel", "post_page_event"]
CHANNELS = ["va_closer_id", "va_finder_id"]
EVENTS = ["post_page_event", "post_event_list", "post_evar87", "post_evar88"]
ROLES = ["post_evar81", "post_channel"]


def valid_hits(raw: DataFrame, *used: list[str]) -> DataFrame:
    """Valid web hits, one row per ``etl_ztg_id`` (re-delivered copies are identical).

    With lists of the columns that the caller reads, only these go through
    the dedupe, and since copies are identical they can all be its key: Spark
    then hashes short rows instead of sorting long ones.
    """
    hits = raw.filter(is_valid_hit())
    if not used:
        return hits.dropDuplicates(["etl_ztg_id"])
    return hits.select("etl_ztg_id", *dict.fromkeys(c for columns in used for c in columns)).distinct()


def load_valid_hits(spark: SparkSession, root: str, *used: list[str]) -> DataFrame:
    return valid_hits(read_table(spark, root, "web_hits"), *used)


def with_keys(hits: DataFrame) -> DataFrame:
    """Visitor, visit and date keys; a NULL part makes a key NULL."""
    visitor = strict_concat("post_visid_high", "post_visid_low", sep="-")
    return hits.select(
        "*",
        F.col("post_cust_hit_datetime_mst").alias("mst_datetime"),
        visitor.alias("visitor_id"),
        strict_concat(visitor, "visit_num", sep="-").alias("visit_id"),
        F.col("visit_page_num").alias("visit_page_number"),
        F.to_date("post_cust_hit_datetime_mst").alias("visit_date"),
        F.concat("year", "month", "day").alias("source_date"),
    )


def devices(spark: SparkSession, root: str) -> DataFrame:
    """Device lookup: newest file per mobile id, with device type and OS."""
    dev = lookup(spark, root, "mobile_attributes")
    picked = dev.select(
        F.col("col_00").alias("__device_id"),
        F.col("col_03").alias("__device_type"),
        F.col("col_04").alias("__device_os"),
    )
    return picked


def browser_labels(spark: SparkSession, root: str) -> DataFrame:
    """Name and type of each browser id, from the two lookups that share the ids."""
    rows = newest_by_id(lookup_rows(spark, root), ["browser", "browser_type"])

    def label(name: str) -> Column:
        return F.max(F.when(F.col("lookup_name") == name, norm("col_01")))

    return rows.groupBy(F.col("col_00").alias("__browser_id")).agg(label("browser").alias("browser_name"), label("browser_type").alias("browser_type"))


def with_browser(hits: DataFrame, labels: DataFrame) -> DataFrame:
    """Browser name and type of each hit; unknown ids give NULL."""
    return hits.join(labels, F.col("browser") == F.col("__browser_id"), "left").drop("__browser_id")


def with_platform(hits: DataFrame, device_lookup: DataFrame) -> DataFrame:
    """Experience, experience type, device type and app type of each hit; ``device_lookup`` comes from ``devices``."""
    joined = hits.join(device_lookup, F.col("mobile_id") == F.col("__device_id"), "left")
    e = norm("post_evar17")
    c = norm("post_channel")
    a = norm("post_mobileappid")
    os_ = norm("__device_os")
    osv = norm("post_mobileosversion")
    android = (os_ == "android") | osv.contains("android")
    ios = (os_ == "ios") | osv.contains("ios")
    experience_type = (
        F.when((e == "site-responsive") & os_.isin("android", "ios"), "mobile web")
        .when(e == "site-responsive", "web")
        .when(
            android & ((c == "core-android") | a.startswith("homesapp")) & (e == "app-android-instant"),
            "android instant apps",
        )
        .when(e.isin("app-core", "app-rentals"), "mobile apps")
        .otherwise("others")
    )
    dtype = norm("__device_type")
    device_type = (
        F.when(
            (F.col("mobile_id") == "0") & c.isNotNull() & ~c.isin(*rules.APP_CHANNELS),
            "desktop",
        )
        .when(dtype == "tablet", "tablet")
        .when(dtype == "mobile phone", "mobile phone")
        .otherwise("others")
    )
    android_app = android & ((c == "core-android") | a.startswith("homesapp"))
    ios_app = ios & ((c == "core-ios") | a.startswith("homesapp"))
    apps_type = (
        F.when(android_app & (e != "app-android-instant"), "android core apps")
        .when(android_app & (e == "app-android-instant"), "android instant apps")
        .when(ios_app & (e == "app-core"), "ios core apps")
        .when(android & ((c == "rentals-android") | a.startswith("rentals")) & (e == "app-rentals"), "rentals android core apps")
        .when(ios & ((c == "rentals-ios") | a.startswith("rentals")) & (e == "app-rentals"), "rentals ios core apps")
        .otherwise("others")
    )
    return joined.select(
        *hits.columns,
        e.alias("experience"),
        experience_type.alias("experience_type"),
        device_type.alias("device_type"),
        apps_type.alias("apps_type"),
    )


def _legacy_tokens() -> Column:
    """Status tokens of the legacy detail and search tags, page prefix dropped."""

    def toks(col: str) -> Column:
        parts = F.split(F.regexp_replace(norm(col), "-", "_"), ":")
        return F.coalesce(F.filter(parts, lambda _, i: i > 0), F.array().cast("array<string>"))

    return F.concat(toks("post_prop31"), toks("post_prop32"))


def _any_token(tokens: Column, values: list[str]) -> Column:
    return F.arrays_overlap(tokens, F.array(*[F.lit(v) for v in values]))


def with_property_status(hits: DataFrame) -> DataFrame:
    """Property status and sub-status; the new tags win over the legacy ones."""
    n = norm("post_evar117")
    m = norm("post_evar118")
    sale = n.isin(*rules.SALE_STATUSES)
    new_status = F.when(n.isNotNull() & (n != ""), F.when(sale, "for sale").when(n == "for_rent", "for rent").when(n == "not_for_sale", "not for sale").otherwise("others"))
    four = ["off_market", "recently_sold", "foreclosure", "new_plan"]
    new_sub = (
        F.when((n == "not_for_sale") & (m == "off_market"), "off market")
        .when((n == "not_for_sale") & (m == "recently_sold"), "recently sold")
        .when(sale & (m == "foreclosure"), "foreclosure")
        .when(sale & (m == "new_plan"), "new plan")
        .when(m.isNotNull() & ~m.isin(*four), "not available")
    )
    t = F.col("__tokens")
    legacy_status = (
        F.when(_any_token(t, rules.LEGACY_FOR_SALE), "for sale")
        .when(_any_token(t, rules.LEGACY_NOT_FOR_SALE), "not for sale")
        .when(_any_token(t, rules.LEGACY_FOR_RENT), "for rent")
        .otherwise("others")
    )
    legacy_sub = None
    for values, label in rules.LEGACY_SUB:
        cond = _any_token(t, values)
        legacy_sub = F.when(cond, label) if legacy_sub is None else legacy_sub.when(cond, label)
    legacy_sub = legacy_sub.otherwise("not available")
    return (
        hits.withColumn("__tokens", _legacy_tokens())
        .withColumn("property_status", F.coalesce(new_status, legacy_status))
        .withColumn("property_status_sub", F.coalesce(new_sub, legacy_sub))
        .drop("__tokens")
    )


def with_page_classes(hits: DataFrame) -> DataFrame:
    """Page type, page type group and site section."""
    pt = norm("post_prop40")
    group = (
        F.when(pt.isin(*rules.LDP_PAGE_TYPES), "ldp")
        .when(pt.isin(*rules.SRP_PAGE_TYPES), "srp")
        .when(pt == "home", "home")
        .otherwise("others")
    )
    c = norm("post_channel")
    section = None
    for values, label in rules.SITE_SECTION_EXACT:
        section = F.when(c.isin(*values), label) if section is None else section.when(c.isin(*values), label)
    for prefix, label in rules.SITE_SECTION_PREFIX:
        section = section.when(c.startswith(prefix), label)
    section = section.when(c == rules.SITE_SECTION_LOCAL, "local").otherwise("others")
    return hits.select("*", pt.alias("page_type"), group.alias("page_type_group"), section.alias("site_section"))


def _channel_name(idcol: Column) -> Column:
    m = F.create_map(*[x for k, v in rules.CHANNEL_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, idcol), F.lit("unknown"))


def _grouping(idcol: Column, rules_: list, rest: str) -> Column:
    known = idcol.isin(*rules.CHANNEL_NAMES.keys())
    out = F.when(~known | idcol.isNull(), "unknown")
    for ids, label in rules_:
        out = out.when(idcol.isin(*ids), label)
    return out.otherwise(rest)


def with_channels(hits: DataFrame) -> DataFrame:
    """Last- and first-touch channel names and four groupings of the last touch."""
    last = norm("va_closer_id")
    first = norm("va_finder_id")
    return hits.select(
        "*",
        _channel_name(last).alias("marketing_channel"),
        _channel_name(first).alias("first_touch_marketing_channel"),
        _grouping(last, rules.CORPORATE_VIEW, rules.CORPORATE_VIEW_REST).alias("corporate_view"),
        _grouping(last, rules.KPI_CHANNEL_VIEW, rules.KPI_CHANNEL_VIEW_REST).alias("kpi_channel_view"),
        _grouping(last, rules.MARKETING_CHANNEL_GROUP, rules.MARKETING_CHANNEL_GROUP_REST).alias("marketing_channel_group"),
        _grouping(last, rules.PAID_VS_ORGANIC, rules.PAID_VS_ORGANIC_REST).alias("paid_vs_organic"),
    )


def with_event_flags(hits: DataFrame) -> DataFrame:
    """y/n activity flags and gated listing ids from the event-code list."""
    gate = norm("post_page_event").isin("0", "100")
    codes = F.transform(F.split(norm("post_event_list"), ","), lambda x: F.trim(x))
    staged = hits.withColumn("__gate", gate).withColumn("__codes", codes)
    g = F.col("__gate")
    cs = F.col("__codes")

    def has(code: str) -> Column:
        return F.coalesce(F.array_contains(cs, F.lit(code)), F.lit(False))

    flags = [yn(g & has(code)).alias(name) for name, code in rules.EVENT_FLAGS.items()]
    listing = F.when(g & has(rules.LISTING_VIEW_CODE), norm("post_evar87"))
    mpr = F.when(g & has(rules.MASTER_PROPERTY_VIEW_CODE), norm("post_evar88"))
    return staged.select(
        *hits.columns,
        *flags,
        listing.alias("listing_id"),
        mpr.alias("mpr_id"),
        norm("post_evar87").alias("persist_listing_id"),
    )


def with_role_ids(hits: DataFrame) -> DataFrame:
    """Agent, broker and office advertiser ids from the role field."""
    r = norm("post_evar81")
    agent = digits_after(r, "a")
    bare = (r != "null") & is_all_digits(r) & (norm("post_channel") == "agent-finder")
    return hits.select(
        "*",
        r.alias("advertiser_id_raw"),
        F.coalesce(agent, F.when(bare, r)).alias("agent_advertiser_id"),
        digits_after(r, "b").alias("broker_advertiser_id"),
        digits_after(r, "o").alias("office_advertiser_id"),
    )


def is_page_view() -> Column:
    return F.trim(F.lower(F.col("post_page_event"))) == "0"


def classified_hits(spark: SparkSession, root: str) -> DataFrame:
    """Valid hits with every classification column."""
    hits = with_keys(load_valid_hits(spark, root, KEYS, PLATFORM, STATUS, PAGES, CHANNELS, EVENTS, ROLES))
    hits = with_platform(hits, devices(spark, root))
    hits = with_property_status(hits)
    hits = with_page_classes(hits)
    hits = with_channels(hits)
    hits = with_event_flags(hits)
    return with_role_ids(hits)


# ---------------------------------------------------------------- per-hit views

HIT_VALIDITY_KEYS_COLUMNS = (
    "etl_ztg_id string, mst_datetime timestamp, visitor_id string, visit_id string, "
    "visit_page_number string, visit_date date, source_date string"
)


def hit_validity_keys(spark: SparkSession, root: str) -> DataFrame:
    """Valid web hits once each, with visitor, visit and date keys."""
    return typed_select(with_keys(load_valid_hits(spark, root, KEYS)), HIT_VALIDITY_KEYS_COLUMNS)


def hit_platform_classes(spark: SparkSession, root: str) -> DataFrame:
    """Experience and device type of each valid hit."""
    hits = with_platform(load_valid_hits(spark, root, PLATFORM), devices(spark, root))
    return typed_select(hits, "etl_ztg_id string, experience string, experience_type string, device_type string")


def hit_property_status(spark: SparkSession, root: str) -> DataFrame:
    """Property status and sub-status of each valid hit."""
    hits = with_property_status(load_valid_hits(spark, root, STATUS))
    return typed_select(hits, "etl_ztg_id string, property_status string, property_status_sub string")


def hit_page_classes(spark: SparkSession, root: str) -> DataFrame:
    """Page type group and site section of each valid hit."""
    hits = with_page_classes(load_valid_hits(spark, root, PAGES))
    return typed_select(hits, "etl_ztg_id string, page_type string, page_type_group string, site_section string")


HIT_CHANNEL_COLUMNS = (
    "etl_ztg_id string, marketing_channel string, first_touch_marketing_channel string, corporate_view string, "
    "kpi_channel_view string, marketing_channel_group string, paid_vs_organic string"
)


def hit_channel_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Last- and first-touch channel of each valid hit, with four groupings."""
    return typed_select(with_channels(load_valid_hits(spark, root, CHANNELS)), HIT_CHANNEL_COLUMNS)


HIT_EVENT_FLAG_COLUMNS = (
    "etl_ztg_id string, "
    + ", ".join(f"{k} string" for k in rules.EVENT_FLAGS)
    + ", listing_id string, mpr_id string, persist_listing_id string"
)


def hit_event_flags(spark: SparkSession, root: str) -> DataFrame:
    """Activity flags and gated listing ids of each valid hit."""
    return typed_select(with_event_flags(load_valid_hits(spark, root, EVENTS)), HIT_EVENT_FLAG_COLUMNS)


def hit_role_ids(spark: SparkSession, root: str) -> DataFrame:
    """Agent, broker and office advertiser ids of each valid hit."""
    hits = with_role_ids(load_valid_hits(spark, root, ROLES))
    return typed_select(
        hits,
        "etl_ztg_id string, advertiser_id_raw string, agent_advertiser_id string, broker_advertiser_id string, office_advertiser_id string",
    )


def hit_browser_labels(spark: SparkSession, root: str) -> DataFrame:
    """Browser name and type of each valid hit."""
    hits = with_browser(load_valid_hits(spark, root, ["browser"]), browser_labels(spark, root)).withColumn("browser_id", F.col("browser"))
    return typed_select(hits, "etl_ztg_id string, browser_id string, browser_name string, browser_type string")


DISTINCT_HITS_COLUMNS = (
    "etl_ztg_id string, post_cust_hit_datetime_mst timestamp, post_visid_high string, post_visid_low string, "
    "visit_num string, etl_source_filename string, year string, month string, day string, hour string"
)


def distinct_hits(spark: SparkSession, root: str) -> DataFrame:
    """Web hits with re-delivered copies removed (one row per etl_ztg_id)."""
    raw = read_table(spark, root, "web_hits")
    return typed_select(raw.dropDuplicates(["etl_ztg_id"]), DISTINCT_HITS_COLUMNS)


# ---------------------------------------------------------------- summaries

WEB_SUMMARY_COLUMNS = (
    "visit_date date, visitor_id string, visit_id string, experience_type string, device_type string, "
    "page_type_group string, site_section string, property_status string, marketing_channel string, "
    "page_view_count bigint"
)
WEB_SUMMARY_KEYS = [
    "visit_date",
    "visitor_id",
    "visit_id",
    "experience_type",
    "device_type",
    "page_type_group",
    "site_section",
    "property_status",
    "marketing_channel",
]


def web_summary_from(hits: DataFrame) -> DataFrame:
    pv = hits.filter(is_page_view())
    out = pv.groupBy(*WEB_SUMMARY_KEYS).agg(F.count(F.lit(1)).alias("page_view_count"))
    return typed_select(out, WEB_SUMMARY_COLUMNS)


def web_summary(spark: SparkSession, root: str) -> DataFrame:
    """Web page views by date, visitor, visit, page, platform and channel."""
    return web_summary_from(with_channels(visit_hits(load_valid_hits(spark, root, KEYS, PLATFORM, STATUS, PAGES, CHANNELS), devices(spark, root))))


# Page-view counters of a web visit: (name, column, accepted values).
VISIT_COUNTERS = [
    ("srp_pageview_count", "page_type_group", ["srp"]),
    ("ldp_pageview_count", "page_type_group", ["ldp"]),
    ("pdp_pageview_count", "property_status", ["not for sale"]),
    ("for_sale_pageview_count", "property_status", ["for sale"]),
    ("for_rent_pageview_count", "property_status", ["for rent"]),
    ("local_pageview_count", "site_section", ["local"]),
    ("newsinsights_pageview_count", "site_section", ["news and insights"]),
    ("far_pageview_count", "site_section", ["far"]),
    ("others_pageview_count", "site_section", ["others", "marketing", "advertising"]),
]

WEB_VISIT_SUMMARY_COLUMNS = (
    "visitor_id string, visit_id string, experience_type string, device_type string, visit_date date, "
    "week_start date, month_start date, visit_start_time timestamp, visit_end_time timestamp, "
    "event_count bigint, " + ", ".join(f"{n} bigint" for n, _, _ in VISIT_COUNTERS)
)


def conditional_counts(counters: list[tuple[str, str, list[str]]], gate: Column | None = None) -> list[Column]:
    """``count_if`` aggregates of (name, column, accepted values); groups with no passing row give 0."""
    out = []
    for name, col, values in counters:
        cond = F.col(col).isin(*values)
        full = cond if gate is None else (gate & cond)
        out.append(F.count_if(F.coalesce(full, F.lit(False))).alias(name))
    return out


def visit_summary(hits: DataFrame, cal: DataFrame, keys: list[str], counters, gate: Column) -> DataFrame:
    """Per visit and day: span, event count and gated conditional counters, with calendar weeks."""
    agg = hits.groupBy(*keys).agg(
        F.min("mst_datetime").alias("visit_start_time"),
        F.max("mst_datetime").alias("visit_end_time"),
        F.count(F.lit(1)).alias("event_count"),
        *conditional_counts(counters, gate),
    )
    return agg.join(cal, F.col("visit_date") == F.col("cal_date"), "inner")


def web_visit_summary_from(hits: DataFrame, cal: DataFrame) -> DataFrame:
    keys = ["visitor_id", "visit_id", "experience_type", "device_type", "visit_date"]
    out = visit_summary(hits, cal, keys, VISIT_COUNTERS, is_page_view())
    return typed_select(out, WEB_VISIT_SUMMARY_COLUMNS)


def visit_hits(hits: DataFrame, device_lookup: DataFrame) -> DataFrame:
    """Valid hits with the keys and classes that visits are counted by."""
    return with_page_classes(with_property_status(with_platform(with_keys(hits), device_lookup)))


def web_visit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each web visit per day: start, end, event count and page-view counters."""
    hits = visit_hits(load_valid_hits(spark, root, KEYS, PLATFORM, STATUS, PAGES), devices(spark, root))
    return web_visit_summary_from(hits, calendar(spark, root))


VISITOR_AGGREGATE_COLUMNS = (
    "visit_date date, visitor_id string, visit_id string, marketing_channel string, hit_count bigint, "
    "page_view_count bigint, click_count bigint, ldp_view_count bigint, srp_view_count bigint, "
    "lead_hit_count bigint, sign_in_count bigint, distinct_listing_count bigint"
)


def visitor_aggregate_from(hits: DataFrame) -> DataFrame:
    pv = is_page_view()
    click = F.trim(F.lower(F.col("post_page_event"))) == "100"
    lead = None
    for f in rules.LEAD_FLAGS:
        c = F.col(f) == "y"
        lead = c if lead is None else (lead | c)
    out = hits.groupBy("visit_date", "visitor_id", "visit_id", "marketing_channel").agg(
        F.count(F.lit(1)).alias("hit_count"),
        F.count_if(F.coalesce(pv, F.lit(False))).alias("page_view_count"),
        F.count_if(F.coalesce(click, F.lit(False))).alias("click_count"),
        F.count_if(F.coalesce(pv & (F.col("page_type_group") == "ldp"), F.lit(False))).alias("ldp_view_count"),
        F.count_if(F.coalesce(pv & (F.col("page_type_group") == "srp"), F.lit(False))).alias("srp_view_count"),
        F.count_if(lead).alias("lead_hit_count"),
        F.count_if(F.col("sign_in") == "y").alias("sign_in_count"),
        F.count_distinct("listing_id").alias("distinct_listing_count"),
    )
    return typed_select(out, VISITOR_AGGREGATE_COLUMNS)


def visitor_aggregate_hits(spark: SparkSession, root: str) -> DataFrame:
    """Valid hits with only the classifications the visit aggregate needs."""
    hits = with_keys(load_valid_hits(spark, root, KEYS, PAGES, CHANNELS, EVENTS))
    return with_event_flags(with_channels(with_page_classes(hits)))


def visitor_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Per visit, day and last-touch channel: hits, page views, clicks, listing views, leads."""
    return visitor_aggregate_from(visitor_aggregate_hits(spark, root))


CHANNEL_LEAD_COLUMNS = (
    "visit_date date, marketing_channel string, visits bigint, converting_visits bigint, conversion_rate double"
)


def channel_lead_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Visits and converting visits per day and last-touch channel, with a conversion rate."""
    va = visitor_aggregate(spark, root)
    out = va.groupBy("visit_date", "marketing_channel").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col("lead_hit_count") > 0).alias("converting_visits"),
    )
    out = out.withColumn("conversion_rate", F.try_divide(F.col("converting_visits").cast("double"), F.col("visits")))
    return typed_select(out, CHANNEL_LEAD_COLUMNS)


# ---------------------------------------------------------------- page traffic of browsers

PAGE_TRAFFIC_KEYS = [
    "event_date",
    "visitor_id",
    "visit_id",
    "page",
    "page_type",
    "traffic_source",
    "closer_detail",
    "mobile_id",
    "manufacturer",
    "device_type",
    "operating_system",
    "channel",
]
PAGE_TRAFFIC_COLUMNS = ", ".join(f"{name} string" for name in PAGE_TRAFFIC_KEYS) + ", page_view_count bigint"
APP_HIT_SOURCES = ["5", "7", "8", "9"]
APP_CHANNELS = ["core-ios", "core-android", "core-windows"]


def is_browser_hit() -> Column:
    """Hits of visits by browser: a stricter rule than ``is_valid_hit``, which lets apps through."""
    app_free = F.col("post_mobileappid").isNull() | (F.col("post_mobileappid") == "")
    return (F.col("exclude_hit") == "0") & ~F.col("hit_source").isin(APP_HIT_SOURCES) & ~F.col("post_channel").isin(APP_CHANNELS) & app_free


def page_traffic(raw: DataFrame, mobile_attributes: DataFrame) -> DataFrame:
    """Page views of browser visits per source day, visit, page, traffic source and device; rows without views stay."""
    used = ["etl_ztg_id", "post_visid_high", "post_visid_low", "visit_num", "visit_page_num", "post_cust_hit_datetime_mst", "year", "month", "day"]
    used += ["post_pagename", "post_prop40", "va_closer_id", "va_finder_id", "va_closer_detail", "mobile_id", "post_channel", "post_page_event"]
    devices_ = mobile_attributes.select(
        F.col("col_00").alias("mobile_id"), F.col("col_01").alias("manufacturer"), F.col("col_03").alias("device_type"), F.col("col_04").alias("operating_system")
    )
    hits = with_channels(with_keys(raw.where(is_browser_hit()).select(used).distinct())).join(devices_, "mobile_id", "left")
    named = hits.withColumnsRenamed(
        {
            "source_date": "event_date",
            "post_pagename": "page",
            "post_prop40": "page_type",
            "marketing_channel": "traffic_source",
            "va_closer_detail": "closer_detail",
            "post_channel": "channel",
        }
    )
    return named.groupBy(*PAGE_TRAFFIC_KEYS).agg(F.count_if(F.coalesce(F.col("post_page_event") == "0", F.lit(False))).alias("page_view_count"))


def web_page_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Page traffic of visits by browser, apps left out."""
    return typed_select(page_traffic(read_table(spark, root, "web_hits"), lookup(spark, root, "mobile_attributes")), PAGE_TRAFFIC_COLUMNS)
