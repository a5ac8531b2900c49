"""Cross-domain reports: listing engagement, agent performance, daily KPIs,
approximate aggregates, visitor identity and crawler scoring.

Reports combine several business tables. Each input is first reduced to
its grouping key with a partial aggregate, and only the small per-key
counts are unioned or joined, so no fact table is joined to another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions.columns import typed_select, norm
from ridgeline.operators.graph import connected_components
from ridgeline.plans import app, customers, leads, listings, web
from ridgeline.sources.tables import ensure_checkpoint_dir, read_table

KPI_FIRST_DAY = dt.date(2026, 2, 20)
KPI_LAST_DAY = dt.date(2026, 4, 10)


def _web_page_views(spark: SparkSession, root: str, *used: list[str]) -> DataFrame:
    return web.with_keys(web.load_valid_hits(spark, root, web.KEYS, ["post_page_event"], *used)).filter(web.is_page_view())


# ---------------------------------------------------------------- listing engagement

LISTING_ENGAGEMENT_COLUMNS = (
    "listing_id string, day date, web_views bigint, app_impressions bigint, leads bigint, current_status string"
)


def listing_engagement_daily(spark: SparkSession, root: str) -> DataFrame:
    """Web listing views, app impressions and leads per listing and day, with current status."""
    pv = web.with_event_flags(_web_page_views(spark, root, web.EVENTS))
    web_views = (
        pv.filter(F.col("persist_listing_id").isNotNull())
        .groupBy(F.col("persist_listing_id").alias("listing_id"), F.col("visit_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("web_views"))
    )
    beacons = app.classify_beacons(app.load_beacons(spark, root)).withColumnRenamed("listing_id", "__beacon_listing")
    imps = app.unpack_impressions(beacons, carry=["mst_datetime"])
    app_imps = (
        imps.filter(F.col("listing_id").isNotNull() & F.col("mst_datetime").isNotNull())
        .groupBy("listing_id", F.to_date("mst_datetime").alias("day"))
        .agg(F.count(F.lit(1)).alias("app_impressions"))
    )
    lead_rows = leads.leads_dedupe_load(spark, root)
    lead_counts = (
        lead_rows.filter(F.col("listing_id").isNotNull())
        .groupBy("listing_id", F.try_to_date("mst_submit_date", "yyyyMMdd").alias("day"))
        .agg(F.count(F.lit(1)).alias("leads"))
        .filter(F.col("day").isNotNull())
    )
    zero = F.lit(0).cast("bigint")
    parts = [
        web_views.select("listing_id", "day", "web_views", zero.alias("app_impressions"), zero.alias("leads")),
        app_imps.select("listing_id", "day", zero.alias("web_views"), "app_impressions", zero.alias("leads")),
        lead_counts.select("listing_id", "day", zero.alias("web_views"), zero.alias("app_impressions"), "leads"),
    ]
    allc = parts[0].unionByName(parts[1]).unionByName(parts[2])
    per = allc.groupBy("listing_id", "day").agg(
        F.sum("web_views").alias("web_views"),
        F.sum("app_impressions").alias("app_impressions"),
        F.sum("leads").alias("leads"),
    )
    log = read_table(spark, root, "listing_changes")
    newest = listings.newest_versions(log).filter(F.col("effective_to_datetime") >= F.lit(listings.HORIZON))
    newest = newest.join(listings.closed_keys(log), "__key", "left_anti")
    current = newest.select(F.col("listing_id").alias("__cur_id"), F.col("listing_status").alias("current_status"))
    out = per.join(current, F.col("listing_id") == F.col("__cur_id"), "left")
    return typed_select(out, LISTING_ENGAGEMENT_COLUMNS)


# ---------------------------------------------------------------- agent performance

AGENT_PERFORMANCE_COLUMNS = (
    "agent_mls_set_id string, agent_advertiser_id string, live_listings bigint, leads bigint, web_views bigint"
)


def agent_performance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per agent MLS set: live listings, leads received and web views of pages naming the agent."""
    hier = customers.customer_hierarchy_snapshot(spark, root)
    agents = hier.filter(F.col("agent_mls_set_id").isNotNull()).select("agent_mls_set_id", "agent_advertiser_id").distinct()
    counts = listings.customer_listing_counts(spark, root)
    live = counts.groupBy(F.col("customer_mls_set_id").alias("__set")).agg(F.sum("listing_count").alias("live_listings"))
    lead_rows = leads.leads_dedupe_load(spark, root)
    lead_counts = lead_rows.filter(F.col("agent_id").isNotNull()).groupBy(F.col("agent_id").alias("__lead_agent")).agg(
        F.count(F.lit(1)).alias("leads")
    )
    pv = web.with_role_ids(_web_page_views(spark, root, web.ROLES))
    views = pv.filter(F.col("agent_advertiser_id").isNotNull()).groupBy(
        F.col("agent_advertiser_id").alias("__view_agent")
    ).agg(F.count(F.lit(1)).alias("web_views"))
    out = (
        agents.join(live, F.col("agent_mls_set_id") == F.col("__set"), "left")
        .join(lead_counts, F.col("agent_advertiser_id") == F.col("__lead_agent"), "left")
        .join(views, F.col("agent_advertiser_id") == F.col("__view_agent"), "left")
    )
    out = out.select(
        "agent_mls_set_id",
        "agent_advertiser_id",
        F.coalesce("live_listings", F.lit(0)).alias("live_listings"),
        F.coalesce("leads", F.lit(0)).alias("leads"),
        F.coalesce("web_views", F.lit(0)).alias("web_views"),
    )
    return typed_select(out, AGENT_PERFORMANCE_COLUMNS)


# ---------------------------------------------------------------- daily KPIs

DAILY_KPI_COLUMNS = (
    "day date, web_visits bigint, web_visitors bigint, web_page_views bigint, app_page_views bigint, leads bigint"
)


def daily_kpi_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily web visits, visitors, page views, app page views and deduplicated leads."""
    hits = web.with_keys(web.load_valid_hits(spark, root, web.KEYS, ["post_page_event"]))
    web_daily = hits.groupBy(F.col("visit_date").alias("day")).agg(
        F.count_distinct("visit_id").alias("web_visits"),
        F.count_distinct("visitor_id").alias("web_visitors"),
        F.count_if(F.coalesce(web.is_page_view(), F.lit(False))).alias("web_page_views"),
    )
    app_daily = app.app_summary(spark, root).groupBy(F.col("visit_date").alias("day")).agg(
        F.sum("page_view_count").alias("app_page_views")
    )
    lead_daily = (
        leads.leads_dedupe_load(spark, root)
        .groupBy(F.try_to_date("mst_submit_date", "yyyyMMdd").alias("day"))
        .agg(F.count(F.lit(1)).alias("leads"))
    )
    zero = F.lit(0).cast("bigint")
    allc = (
        web_daily.select("day", "web_visits", "web_visitors", "web_page_views", zero.alias("app_page_views"), zero.alias("leads"))
        .unionByName(app_daily.select("day", zero.alias("web_visits"), zero.alias("web_visitors"), zero.alias("web_page_views"), "app_page_views", zero.alias("leads")))
        .unionByName(lead_daily.select("day", zero.alias("web_visits"), zero.alias("web_visitors"), zero.alias("web_page_views"), zero.alias("app_page_views"), "leads"))
    )
    allc = allc.filter(F.col("day").between(F.lit(KPI_FIRST_DAY), F.lit(KPI_LAST_DAY)))
    out = allc.groupBy("day").agg(*[F.sum(c).alias(c) for c in ["web_visits", "web_visitors", "web_page_views", "app_page_views", "leads"]])
    return typed_select(out, DAILY_KPI_COLUMNS)


# ---------------------------------------------------------------- approximate aggregates

# Accuracy of the quantile sketch: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000
TOP_VIEWED_LIMIT = 100


def daily_unique_visitors(hits: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct visitors per day and experience type.

    Without ``rsd`` the count is exact in two aggregation steps: distinct
    (day, type, visitor) triples first (combined map-side, so a busy visitor
    is reduced in every task), then a count per (day, type); the shuffle
    grows with daily uniques, not with hits. With ``rsd`` a HyperLogLog++
    sketch of that relative standard deviation is used instead (bounded
    state per group, mergeable across days).
    """
    if rsd is not None:
        return hits.groupBy("visit_date", "experience_type").agg(
            F.approx_count_distinct("visitor_id", rsd=rsd).alias("unique_visitors")
        )
    triples = hits.groupBy("visit_date", "experience_type", "visitor_id").agg(F.lit(1).alias("__one"))
    return triples.groupBy("visit_date", "experience_type").agg(F.count("visitor_id").alias("unique_visitors"))


def approx_daily_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct web visitors per day and experience type (exact, which meets any error bound)."""
    hits = web.with_platform(web.with_keys(web.load_valid_hits(spark, root, web.KEYS, web.PLATFORM)), web.devices(spark, root))
    return typed_select(daily_unique_visitors(hits), "visit_date date, experience_type string, unique_visitors bigint")


def approx_visit_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of web visit duration per day (quantile sketch)."""
    visits = web.web_visit_summary(spark, root)
    dur = (F.unix_micros("visit_end_time") - F.unix_micros("visit_start_time")) / F.lit(1_000_000.0)
    q = F.percentile_approx(dur, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = visits.groupBy("visit_date").agg(F.count(F.lit(1)).alias("visit_count"), q.alias("__q"))
    out = out.select(
        "visit_date",
        "visit_count",
        F.col("__q")[0].alias("p50_seconds"),
        F.col("__q")[1].alias("p90_seconds"),
        F.col("__q")[2].alias("p99_seconds"),
    )
    return typed_select(
        out, "visit_date date, visit_count bigint, p50_seconds double, p90_seconds double, p99_seconds double"
    )


def approx_top_viewed_listings(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most viewed listings on detail pages over the whole period.

    Counts are exact: a partial aggregate per listing combines map-side, so
    even a listing holding a large share of views is reduced before the
    shuffle, and the top 100 are taken per partition and merged.
    """
    pv = web.with_page_classes(_web_page_views(spark, root, web.PAGES, web.EVENTS))
    lid = norm("post_evar87")
    views = pv.filter((F.col("page_type_group") == "ldp") & lid.isNotNull() & (lid != "")).select(lid.alias("listing_id"))
    counts = views.groupBy("listing_id").agg(F.count(F.lit(1)).alias("view_count"))
    top = counts.orderBy(F.col("view_count").desc(), F.col("listing_id").asc()).limit(TOP_VIEWED_LIMIT)
    # ranking 100 rows in one partition is the report itself
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("view_count").desc(), F.col("listing_id").asc()))
    )
    return typed_select(ranked, "listing_id string, view_count bigint, rank int")


# ---------------------------------------------------------------- visitor identity

def visitor_identity_components(spark: SparkSession, root: str) -> DataFrame:
    """Web visitors grouped into persons through shared signed-in member ids (transitively)."""
    ensure_checkpoint_dir(spark)
    hits = web.with_keys(web.load_valid_hits(spark, root, web.KEYS, ["post_evar68"])).filter(F.col("visitor_id").isNotNull())
    member = F.trim(F.col("post_evar68"))
    links = hits.select(F.col("visitor_id").alias("node"), F.when(member != "", member).alias("attr")).distinct().checkpoint()
    comp = connected_components(links)
    members = links.filter(F.col("attr").isNotNull()).join(comp, "node")
    stats = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    mstats = members.groupBy("component").agg(F.count_distinct("attr").alias("member_count"))
    out = comp.join(stats, "component").join(mstats, "component", "left").select(
        F.col("node").alias("visitor_id"),
        F.col("component").alias("component_id"),
        "component_size",
        F.coalesce("member_count", F.lit(0)).alias("member_count"),
    )
    return typed_select(out, "visitor_id string, component_id string, component_size bigint, member_count bigint")


# ---------------------------------------------------------------- crawler scoring

# Robust z-score (median / MAD) above which a visitor is an outlier.
CRAWLER_Z_CUT = 3.5
# At most this share of visitors is flagged.
CRAWLER_MAX_SHARE = 0.005
# Visitors holding at least this share of all hits are always flagged.
CRAWLER_HEAVY_SHARE = 0.05
CRAWLER_COLUMNS = "visitor_id string, hits bigint, active_hours bigint, score double, is_crawler boolean"


def visitor_behaviour(spark: SparkSession, root: str) -> DataFrame:
    """Per visitor: hits and distinct active event hours."""
    hits = web.with_keys(web.load_valid_hits(spark, root, web.KEYS)).filter(F.col("visitor_id").isNotNull())
    return hits.groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct(F.date_trunc("hour", "mst_datetime")).alias("active_hours"),
    )


def crawler_visitor_flagging(spark: SparkSession, root: str) -> DataFrame:
    """Unsupervised machine-likeness score per visitor with a crawler flag.

    Machines hit often and stay active around the clock, so the features
    are log volume and log active hours. Each becomes a robust z-score from
    the median and MAD over visitors (quantile sketch: one aggregate pass;
    the standard deviation stands in when the MAD is 0), and a logistic of
    their mean is the score. Visitors with 5% of all hits, of whom there are
    20 at most, are always flagged: they share the upper half of the scores,
    and all others the lower half. Of the others, outliers above the 99.5th
    percentile are flagged too, so their share stays under half a percent.
    """
    ensure_checkpoint_dir(spark)
    feats = visitor_behaviour(spark, root).withColumns({"f1": F.log1p("hits"), "f2": F.log1p("active_hours")}).checkpoint()
    stats = feats.agg(
        F.percentile_approx("f1", 0.5, QUANTILE_ACCURACY).alias("m1"),
        F.percentile_approx("f2", 0.5, QUANTILE_ACCURACY).alias("m2"),
        F.stddev_pop("f1").alias("s1"),
        F.stddev_pop("f2").alias("s2"),
        F.sum("hits").alias("total"),
    ).first()
    if stats["total"] is None:
        return spark.createDataFrame([], CRAWLER_COLUMNS)
    dev = feats.agg(
        F.percentile_approx(F.abs(F.col("f1") - F.lit(stats["m1"])), 0.5, QUANTILE_ACCURACY).alias("d1"),
        F.percentile_approx(F.abs(F.col("f2") - F.lit(stats["m2"])), 0.5, QUANTILE_ACCURACY).alias("d2"),
    ).first()
    # a feature most visitors share (MAD 0) falls back to its standard deviation as scale
    d1 = max(float(dev["d1"]) * 1.4826, float(stats["s1"]), 1e-6)
    d2 = max(float(dev["d2"]) * 1.4826, float(stats["s2"]), 1e-6)
    z = ((F.col("f1") - F.lit(stats["m1"])) / F.lit(d1) + (F.col("f2") - F.lit(stats["m2"])) / F.lit(d2)) / 2
    odds = F.lit(1.0) / (F.lit(1.0) + F.exp(-(z - F.lit(CRAWLER_Z_CUT))))
    heavy = F.col("hits") >= F.lit(CRAWLER_HEAVY_SHARE * stats["total"])
    scored = feats.withColumn("heavy", heavy).withColumn("score", (odds + F.when(heavy, 1.0).otherwise(0.0)) / 2)
    rest = scored.where("not heavy").agg(F.percentile_approx("score", 1 - CRAWLER_MAX_SHARE + 2 / QUANTILE_ACCURACY, QUANTILE_ACCURACY)).first()[0]
    cut = max(0.25, rest or 0.0)  # 0.25 is the score of a visitor at the outlier cut
    return typed_select(scored.withColumn("is_crawler", F.col("heavy") | (F.col("score") > F.lit(cut))), CRAWLER_COLUMNS)
