"""Incremental loads: pending source days, daily fact loads, snapshots, ledgers and merges.

A *source day* is ``year||month||day`` of a row's arrival partition; it is
complete when all 24 hours arrived. Loads find the complete days that the
target lacks (an anti join with the target's partition values), filter the
raw feed to them in one scan (partition columns, so the filter reaches the
files) and overwrite only those partitions. The target itself is the
cursor, so a stopped run resumes where it stopped and a rerun with no new
data changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions.columns import stamp_load, typed_select
from ridgeline.functions import rules
from ridgeline.operators.versions import asc, desc, latest_per_key
from ridgeline.plans import app, customers, leads, listings, web
from ridgeline.plans.lookups import (
    DAILY_LOAD_DEPENDENCIES,
    assert_dependencies,
    dependency_counts,
    lookup_rows,
)
from ridgeline.sources import readers, writers
from ridgeline.sources.tables import fresh_dir, read_table

FEEDS = ["web_hits", "app_beacons", "tag_clicks"]
HOURS_PER_DAY = 24


def source_day() -> Column:
    return F.concat("year", "month", "day")


def on_days(days: list[str]) -> Column:
    """Rows of the given source days, as equalities on the bare partition columns (prunable)."""
    return readers.selection_predicate([{"year": d[:4], "month": d[4:6], "day": d[6:8]} for d in days])


def source_days(raw: DataFrame) -> DataFrame:
    """Per source day: distinct arrival hours and rows as delivered."""
    return raw.groupBy(source_day().alias("source_day")).agg(
        F.count_distinct("hour").alias("hour_count"),
        F.count(F.lit(1)).alias("row_count"),
    )


def _day_text(d: dt.date) -> str:
    return d.strftime("%Y%m%d")


def pending_days(days: DataFrame, loaded: DataFrame | None, first: dt.date | None, last_exclusive: dt.date | None) -> DataFrame:
    """Complete source days in ``[first, last_exclusive)`` that ``loaded`` lacks."""
    out = days.filter(F.col("hour_count") == HOURS_PER_DAY)
    if first is not None:
        out = out.filter(F.col("source_day") >= _day_text(first))
    if last_exclusive is not None:
        out = out.filter(F.col("source_day") < _day_text(last_exclusive))
    if loaded is not None:
        out = out.join(loaded.select(F.col("source_day")).distinct(), "source_day", "left_anti")
    return out


PENDING_COLUMNS = "feed string, source_day string, hour_count bigint, row_count bigint, recency_rank int"
PENDING_TODAY = dt.date(2026, 4, 10)
PENDING_LOOKBACK_DAYS = 60
LOADED_FIRST = dt.date(2026, 3, 1)
LOADED_LAST = dt.date(2026, 3, 7)


def loaded_days(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """Source days ``first``..``last`` as a target ledger (a short parameter range)."""
    n = (last - first).days + 1
    return spark.createDataFrame([(_day_text(first + dt.timedelta(days=i)),) for i in range(n)], "source_day string")


def pending_report(spark: SparkSession, root: str, today: dt.date, lookback_days: int, loaded: DataFrame | None) -> DataFrame:
    frames = []
    for feed in FEEDS:
        days = source_days(read_table(spark, root, feed))
        pend = pending_days(days, loaded, today - dt.timedelta(days=lookback_days), today)
        frames.append(pend.withColumn("feed", F.lit(feed)))
    allp = frames[0]
    for f in frames[1:]:
        allp = allp.unionByName(f)
    # a handful of days per feed: ranking them is cheap
    ranked = allp.withColumn("recency_rank", F.row_number().over(Window.partitionBy("feed").orderBy(F.col("source_day").desc())))
    return typed_select(ranked, PENDING_COLUMNS)


def pending_source_days(spark: SparkSession, root: str) -> DataFrame:
    """Complete, recent source days of each feed not yet in a target holding 2026-03-01..07."""
    return pending_report(spark, root, PENDING_TODAY, PENDING_LOOKBACK_DAYS, loaded_days(spark, LOADED_FIRST, LOADED_LAST))


# ---------------------------------------------------------------- web hit fact

WEB_FACT_SOURCE_COLUMNS = [
    "etl_ztg_id",
    "post_visid_high",
    "post_visid_low",
    "visit_num",
    "post_page_event",
    "post_event_list",
    "mobile_id",
    "browser",
    "post_mobileappid",
    "post_mobileosversion",
    "post_channel",
    "post_pagename",
    "post_prop31",
    "post_prop32",
    "post_evar117",
    "post_evar118",
    "va_closer_id",
    "va_finder_id",
    "va_closer_detail",
    "post_evar81",
    "post_evar68",
    "post_page_url",
    "user_agent",
    "etl_source_filename",
]


def web_hit_fact(hits: DataFrame, device_lookup: DataFrame, browsers: DataFrame, by_day: bool = False) -> DataFrame:
    """The daily web hit fact: one row per valid hit, named, cleaned and classified; ``event_date`` = source day.

    With ``by_day`` the rows come grouped by source day, ready to be written
    to day partitions. They are grouped after the last join and before the
    other columns are derived, so that few columns are shuffled.
    """
    h = web.with_browser(web.with_platform(web.valid_hits(hits), device_lookup), browsers)
    if by_day:
        h = h.hint("rebalance", "year", "month", "day")
    h = web.with_property_status(web.with_keys(h))
    h = web.with_page_classes(h)
    h = web.with_channels(h)
    h = web.with_event_flags(h)
    h = web.with_role_ids(h)
    classified = [
        "browser_name",
        "browser_type",
        "experience",
        "experience_type",
        "device_type",
        "apps_type",
        "property_status",
        "property_status_sub",
        "page_type",
        "page_type_group",
        "site_section",
        "marketing_channel",
        "first_touch_marketing_channel",
        "corporate_view",
        "kpi_channel_view",
        "marketing_channel_group",
        "paid_vs_organic",
        *rules.EVENT_FLAGS.keys(),
        "listing_id",
        "mpr_id",
        "persist_listing_id",
        "advertiser_id_raw",
        "agent_advertiser_id",
        "broker_advertiser_id",
        "office_advertiser_id",
    ]
    return h.select(
        F.col("mst_datetime").cast("timestamp").alias("mst_datetime"),
        "visitor_id",
        "visit_id",
        "visit_page_number",
        "visit_date",
        F.hour("mst_datetime").alias("visit_hour"),
        *WEB_FACT_SOURCE_COLUMNS,
        F.lower(F.trim("post_prop31")).alias("ldp_property_status_raw"),
        F.lower(F.trim("post_prop32")).alias("srp_property_status_raw"),
        F.lower(F.trim("post_evar117")).alias("property_status_new_raw"),
        F.lower(F.trim("post_evar118")).alias("property_status_sub_new_raw"),
        *classified,
        F.col("source_date").alias("event_date"),
    )


def web_hit_fact_load(spark: SparkSession, root: str) -> DataFrame:
    """The web hit fact over all source days (partition column ``event_date``)."""
    return web_hit_fact(read_table(spark, root, "web_hits"), web.devices(spark, root), web.browser_labels(spark, root))


def target_days(spark: SparkSession, target: str, column: str) -> DataFrame | None:
    """Source days already present in a day-partitioned target, or None when it does not exist."""
    if not writers.path_exists(spark, target):
        return None
    parts = spark.read.option("basePath", target).parquet(target).select(F.col(column).cast("string").alias("source_day"))
    return parts.distinct()


def load_days(
    spark: SparkSession,
    raw: DataFrame,
    transform,
    target: str,
    days: list[str],
    partition_col: str = "event_date",
    rebalance: bool = True,
) -> list[str]:
    """Build the given source days in one scan and overwrite only their partitions.

    ``rebalance`` is False for a ``transform`` that groups its rows by day itself.
    """
    if not days:
        return []
    picked = raw.filter(on_days(days))
    writers.overwrite_partitions(transform(picked), target, [partition_col], rebalance)
    return days


def load_pending_days(
    spark: SparkSession,
    raw: DataFrame,
    transform,
    target: str,
    first: str | None = None,
    last: str | None = None,
    cap: int | None = None,
    rebalance: bool = True,
) -> list[str]:
    """Load complete source days of a feed that the target lacks, newest first; returns the days loaded.

    ``transform`` builds the target rows (with ``event_date`` = source day)
    from raw rows. ``first``/``last`` bound an inclusive day range; ``cap``
    limits the days of one run. If both name the same day, that day is loaded
    again even if the target has it, and replaces what was there. The
    target's partitions are the cursor: a stopped run resumes with the days
    still missing, and a rerun with no new source days writes nothing.
    ``rebalance`` is as in ``load_days``.
    """
    days = source_days(raw).filter(F.col("hour_count") == HOURS_PER_DAY)
    if first is not None:
        days = days.filter(F.col("source_day") >= first)
    if last is not None:
        days = days.filter(F.col("source_day") <= last)
    done = target_days(spark, target, "event_date")
    if done is not None and (first is None or first != last):
        days = days.join(done, "source_day", "left_anti")
    ordered = days.select("source_day").orderBy(F.col("source_day").desc())
    if cap is not None:
        ordered = ordered.limit(cap)
    chosen = [r["source_day"] for r in ordered.collect()]
    return load_days(spark, raw, transform, target, chosen, rebalance=rebalance)


def require_daily_dependencies(spark: SparkSession, root: str) -> None:
    """Refuse a daily load when a lookup it depends on is empty."""
    assert_dependencies(dependency_counts(lookup_rows(spark, root), DAILY_LOAD_DEPENDENCIES))


def load_pending_web_days(
    spark: SparkSession,
    root: str,
    target: str,
    first: str | None = None,
    last: str | None = None,
    cap: int | None = None,
) -> list[str]:
    """Load complete source days of web hits into the web hit fact (see ``load_pending_days``)."""
    require_daily_dependencies(spark, root)
    devices, browsers, started = web.devices(spark, root), web.browser_labels(spark, root), dt.datetime.now(dt.timezone.utc)

    def build(raw: DataFrame) -> DataFrame:
        return stamp_load(web_hit_fact(raw, devices, browsers, by_day=True), started, "web_hit_fact")

    return load_pending_days(spark, read_table(spark, root, "web_hits"), build, target, first, last, cap, rebalance=False)


def load_pending_app_days(spark: SparkSession, root: str, target: str) -> list[str]:
    """Load complete source days of app beacons into the app beacon fact, one ``event_date`` partition per day."""
    require_daily_dependencies(spark, root)
    types, started = app.event_types(spark, root), dt.datetime.now(dt.timezone.utc)

    def build(raw: DataFrame) -> DataFrame:
        fact = app.app_fact(raw.dropDuplicates(["etl_ztg_id"]), types)
        days = raw.dropDuplicates(["etl_ztg_id"]).select("etl_ztg_id", source_day().alias("event_date"))
        return stamp_load(fact.join(days, "etl_ztg_id"), started, "app_beacon_fact")

    return load_pending_days(spark, read_table(spark, root, "app_beacons"), build, target)


DAILY_LOAD_COLUMNS = "event_date string, hit_count bigint, first_event timestamp, last_event timestamp"


def loaded_partitions(spark: SparkSession, target: str) -> DataFrame:
    fact = spark.read.option("basePath", target).parquet(target)
    out = fact.groupBy(F.col("event_date").cast("string").alias("event_date")).agg(
        F.count(F.lit(1)).alias("hit_count"),
        F.min("mst_datetime").alias("first_event"),
        F.max("mst_datetime").alias("last_event"),
    )
    return typed_select(out, DAILY_LOAD_COLUMNS)


def web_hit_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every complete web-hit source day into an empty fact target, rerun, and report the partitions.

    The second run finds nothing pending and changes nothing. The new
    partitions are registered in the catalog under a run-specific name.
    """
    target = fresh_dir(spark, "web-hit-fact")
    load_pending_web_days(spark, root, target)
    load_pending_web_days(spark, root, target)
    if not writers.path_exists(spark, target):
        return spark.createDataFrame([], DAILY_LOAD_COLUMNS)
    table = f"web_hit_fact_{uuid.uuid4().hex[:8]}"
    spark.catalog.createTable(table, path=target, source="parquet")
    spark.catalog.recoverPartitions(table)
    return loaded_partitions(spark, target)


RANGE_FIRST = "20260305"
RANGE_LAST = "20260326"
RANGE_CAP = 9


def load_days_range(spark: SparkSession, root: str) -> DataFrame:
    """One run over days 20260305..20260326: the newest 9 pending complete days, with valid hit counts."""
    target = fresh_dir(spark, "web-hit-range")
    loaded = load_pending_web_days(spark, root, target, RANGE_FIRST, RANGE_LAST, RANGE_CAP)
    if not loaded:
        return spark.createDataFrame([], "source_day string, row_count bigint")
    fact = spark.read.option("basePath", target).parquet(target)
    out = fact.filter(F.col("event_date").cast("string").isin(*loaded)).groupBy(
        F.col("event_date").cast("string").alias("source_day")
    ).agg(F.count(F.lit(1)).alias("row_count"))
    return typed_select(out, "source_day string, row_count bigint")


# ---------------------------------------------------------------- daily snapshot

SNAPSHOT_SEED = dt.date(2026, 3, 1)
SNAPSHOT_CLOCK = dt.datetime(2026, 3, 5, 10, 0)
WALL_CLOCK_OFFSET = dt.timedelta(hours=7)


def snapshot_cursor(spark: SparkSession, target: str, seed: dt.date) -> dt.date:
    """The next snapshot date: the target's newest date plus one, or the seed for an empty target."""
    if not writers.path_exists(spark, target):
        return seed
    newest = spark.read.parquet(target).agg(F.max("snapshot_date")).first()[0]
    return seed if newest is None else newest + dt.timedelta(days=1)


def advance_snapshot_once(spark: SparkSession, build, target: str, seed: dt.date, clock_utc: dt.datetime) -> dt.date | None:
    """One run: write the snapshot for min(cursor, yesterday at UTC-7); None when it exists already.

    ``build(snapshot_date)`` returns the snapshot rows. The cursor is the
    target's newest snapshot date plus one, so it moves only once the
    snapshot partition has been written.
    """
    yesterday = (clock_utc - WALL_CLOCK_OFFSET).date() - dt.timedelta(days=1)
    snap = min(snapshot_cursor(spark, target, seed), yesterday)
    if writers.path_exists(spark, target):
        have = spark.read.parquet(target).filter(F.col("snapshot_date") == F.lit(snap)).limit(1).count()
        if have:
            return None
    writers.write_snapshot(build(snap).drop("snapshot_date"), target, "snapshot_date", snap)
    return snap


def advance_hierarchy_snapshots(spark: SparkSession, root: str, target: str, seed: dt.date, clock_utc: dt.datetime) -> list[dt.date]:
    """Write customer hierarchy snapshots from the cursor up to yesterday; returns the dates written."""
    refs = read_table(spark, root, "party_refs")
    links = read_table(spark, root, "party_links")
    parties = read_table(spark, root, "party_changes")
    written = []
    while (d := advance_snapshot_once(
        spark, lambda day: customers.customer_hierarchy(refs, links, parties, day), target, seed, clock_utc
    )) is not None:
        written.append(d)
    return written


def advance_daily_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Advance the customer-map snapshot from the seed up to yesterday; one row per snapshot written."""
    target = fresh_dir(spark, "customer-map")
    refs = read_table(spark, root, "party_refs")
    while advance_snapshot_once(spark, lambda day: customers.customer_map(refs, day), target, SNAPSHOT_SEED, SNAPSHOT_CLOCK) is not None:
        pass
    snaps = spark.read.parquet(target)
    out = snaps.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("party_id").alias("active_party_count"),
    )
    out = out.withColumn("cutoff", F.to_timestamp(F.date_add("snapshot_date", 1)))
    return typed_select(out, "snapshot_date date, cutoff timestamp, row_count bigint, active_party_count bigint")


# ---------------------------------------------------------------- lead ledger

LEDGER_SEED = [("2026", "03", "01"), ("2026", "03", "02")]
LEDGER_BATCH = 2


def _ledger_entries(spark: SparkSession, ledger: str) -> DataFrame | None:
    if not writers.path_exists(spark, ledger):
        return None
    return spark.read.parquet(ledger)


def record_batch(spark: SparkSession, ledger: str, batch_number: int, source: list[tuple], destination: list[str]) -> None:
    """Append one ledger entry per source partition of a finished batch."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(batch_number, y, m, d, destination, now) for (y, m, d) in source]
    spark.createDataFrame(
        rows, "batch_number int, year string, month string, day string, destination_partitions array<string>, recorded_at timestamp"
    ).coalesce(1).write.mode("append").parquet(ledger)


IDENTITY_BUCKETS = 32


def stored_identities(leads_: DataFrame) -> DataFrame:
    """Hashed identity of each lead with its bucket and the submit date it is stored under."""
    found = leads.with_identity(leads_).select(F.xxhash64(*leads.IDENTITY_PARTS).alias("identity"), F.col("mstleadsubmitdate").alias("submit_date"))
    return found.distinct().withColumn("bucket", F.pmod("identity", F.lit(IDENTITY_BUCKETS)).cast("int"))


def identity_index(target: str) -> str:
    """Where the identities of the leads in ``target`` are listed, by bucket."""
    return f"{target.rstrip('/')}-identities"


def add_identities(found: DataFrame, target: str) -> None:
    found.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(identity_index(target))


def dates_of_identities(spark: SparkSession, found: DataFrame, target: str) -> DataFrame:
    """Submit dates under which the identities ``found`` may be stored, read from their buckets alone."""
    buckets = [r[0] for r in found.select("bucket").distinct().collect()]
    known = spark.read.schema("identity long, submit_date string, bucket int").parquet(identity_index(target))
    return known.where(F.col("bucket").isin(buckets)).join(found.select("identity"), "identity", "left_semi").select("submit_date")


def load_lead_batch(spark: SparkSession, raw: DataFrame, target: str, batch: list[tuple]) -> list[str | None]:
    """Deduplicate a batch together with the stored leads it touches; overwrite only their partitions.

    Touched are the submit dates of the batch and those under which its
    identities are stored already, so a lead has one row in the whole table.
    The latter come from an index of hashed identities, of which a batch reads
    only its own buckets; no stored lead outside the touched dates is read.

    The index gets its entries before the leads are written. An entry may
    therefore be out of date, or stand for another identity with the same
    hash: then one more date is read, and the result is the same.
    """
    cond = F.lit(False)
    for y, m, d in batch:
        cond = cond | ((F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d))
    new = leads.lead_fields(raw.filter(cond))
    identities, dates, merged = stored_identities(new), new.select("mstleadsubmitdate"), new
    known = writers.path_exists(spark, target)
    if known:
        schema = readers.partition_schema_as_text(spark, target, ["mstleadsubmitdate"])
        stored = spark.read.schema(schema).parquet(target)
        if not writers.path_exists(spark, identity_index(target)):
            add_identities(stored_identities(stored), target)
        dates = dates.union(dates_of_identities(spark, identities, target))
    touched = [r[0] for r in dates.distinct().collect()]
    if known:
        date = F.col("mstleadsubmitdate")
        undated = date.isNull() if None in touched else F.lit(False)
        merged = new.unionByName(stored.filter(date.isin([d for d in touched if d is not None]) | undated).select(*new.columns))
    add_identities(identities, target)
    # stage before replacing partitions that were read to build the merge
    staging = fresh_dir(spark, "lead-stage")
    winners = leads.latest_raw_leads(merged)
    winners.write.parquet(staging)
    staged = spark.read.schema(winners.schema).parquet(staging)
    writers.overwrite_partitions(staged, target, ["mstleadsubmitdate"])
    left = {r[0] for r in staged.select("mstleadsubmitdate").distinct().collect()}
    for date in set(touched) - left:  # all its leads were submitted again on another day
        folder = "__HIVE_DEFAULT_PARTITION__" if date is None else date
        staged.limit(0).drop("mstleadsubmitdate").write.mode("overwrite").parquet(f"{target}/mstleadsubmitdate={folder}")
    writers.remove_staging(spark, staging)
    return touched


def run_ledger_batches(spark: SparkSession, root: str, target: str, ledger: str, full_refresh: bool = False) -> int:
    """Process unrecorded lead partitions, oldest first, ``LEDGER_BATCH`` per run, recording each run.

    With ``full_refresh`` the ledger is ignored: every source partition is
    deduplicated at once into a staged table that replaces the target, and
    all partitions are recorded as one run.
    """
    raw = read_table(spark, root, "lead_events")
    parts = raw.select("year", "month", "day").distinct()
    if full_refresh:
        everything = [tuple(r) for r in parts.orderBy("year", "month", "day").collect()]
        winners = leads.latest_raw_leads(raw.drop("year", "month", "day"))
        add_identities(stored_identities(winners), target)
        writers.publish_staged(winners, target, ["mstleadsubmitdate"])
        last = _ledger_entries(spark, ledger)
        start = 0 if last is None else (last.agg(F.max("batch_number")).first()[0] or 0)
        touched = [r[0] for r in winners.select("mstleadsubmitdate").distinct().collect()]
        record_batch(spark, ledger, start + 1, everything, touched)
        return 1
    done = _ledger_entries(spark, ledger)
    if done is not None:
        parts = parts.join(done.select("year", "month", "day"), ["year", "month", "day"], "left_anti")
    todo = [tuple(r) for r in parts.orderBy("year", "month", "day").collect()]
    start = 0 if done is None else (done.agg(F.max("batch_number")).first()[0] or 0)
    runs = 0
    for i in range(0, len(todo), LEDGER_BATCH):
        batch = todo[i : i + LEDGER_BATCH]
        touched = load_lead_batch(spark, raw, target, batch)
        record_batch(spark, ledger, start + runs + 1, batch, touched)
        runs += 1
    return runs


def ledger_partition_batches(spark: SparkSession, root: str) -> DataFrame:
    """Lead partitions processed through a load ledger seeded with 2026/03/01-02, two per batch."""
    base = fresh_dir(spark, "lead-ledger")
    target, ledger = f"{base}/leads", f"{base}/ledger"
    seed = spark.createDataFrame(
        [(0, y, m, d, [], dt.datetime(2026, 3, 3)) for (y, m, d) in LEDGER_SEED],
        "batch_number int, year string, month string, day string, destination_partitions array<string>, recorded_at timestamp",
    )
    seed.write.mode("overwrite").parquet(ledger)
    run_ledger_batches(spark, root, target, ledger)
    entries = spark.read.parquet(ledger).filter(F.col("batch_number") > 0)
    raw = read_table(spark, root, "lead_events")
    touched = raw.groupBy("year", "month", "day").agg(F.count_distinct("mstleadsubmitdate").alias("touched_submit_dates"))
    out = entries.join(touched, ["year", "month", "day"], "left")
    return typed_select(out, "year string, month string, day string, batch_number int, touched_submit_dates bigint")


# ---------------------------------------------------------------- listing merges

MERGE_SPLIT = dt.datetime(2026, 1, 1)
HISTORY_STORE_COLUMNS = [
    "listing_dim_key",
    "listing_id",
    "property_id",
    "listing_status",
    "listing_type",
    "listing_address",
    "listing_city",
    "listing_postal_code",
    "mls_id",
    "mls_property_id",
    "listing_agent_mls_set_id",
    "listing_office_mls_set_id",
    "is_displayed",
    "listing_current_price",
    "mst_effective_from_datetime",
    "mst_effective_to_datetime",
    "mst_modified_created_datetime",
    "etl_create_date",
    "bucket",
    "year",
]


def history_store(log: DataFrame) -> DataFrame:
    """History rows as stored: conformed columns plus the load time used for ranking."""
    return listings.listing_history(log).select(*HISTORY_STORE_COLUMNS)


def rank_history(rows: DataFrame) -> DataFrame:
    """Stored and new history rows, reduced to one per end year and surrogate key by the history rule."""
    keyed = rows.withColumn("__key", F.col("listing_dim_key").try_cast("decimal(38,0)"))
    order = [desc("mst_modified_created_datetime"), asc("mst_effective_to_datetime"), desc("etl_create_date")]
    return latest_per_key(keyed, ["year", "__key"], order).select(*HISTORY_STORE_COLUMNS)


def merge_history(spark: SparkSession, history_path: str, delta: DataFrame) -> list[str]:
    """Merge new listing versions into a stored history; replace only the touched end years.

    Touched years are those of the delta's closed versions. Their stored
    rows and the delta are ranked together by the history rule, staged,
    and then written over exactly those year partitions; other years stay
    as they are.
    """
    new_hist = history_store(delta)
    years = [r[0] for r in new_hist.select("year").distinct().collect()]
    if not years:
        return []
    old = spark.read.parquet(history_path).filter(F.col("year").cast("string").isin(*years))
    old = old.select(*[F.col(c).cast("string").alias(c) if c in ("year", "bucket") else F.col(c) for c in HISTORY_STORE_COLUMNS])
    staging = fresh_dir(spark, "history-stage")
    ranked = rank_history(old.unionByName(new_hist))
    ranked.write.parquet(staging)
    writers.overwrite_partitions(spark.read.schema(ranked.schema).parquet(staging), history_path, ["bucket", "year"])
    writers.remove_staging(spark, staging)
    return years


def split_by_load(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    return log.filter(F.col("etl_create_date") < F.lit(MERGE_SPLIT)), log.filter(F.col("etl_create_date") >= F.lit(MERGE_SPLIT))


def merge_listing_history(spark: SparkSession, root: str) -> DataFrame:
    """History built from rows loaded before 2026, then merged with the later rows."""
    log = read_table(spark, root, "listing_changes")
    base, delta = split_by_load(log)
    path = fresh_dir(spark, "listing-history")
    history_store(base).write.mode("overwrite").partitionBy("bucket", "year").parquet(path)
    merge_history(spark, path, delta)
    back = spark.read.parquet(path)
    return typed_select(
        back.withColumn("year", F.col("year").cast("string")),
        "listing_dim_key string, year string, listing_id string, mst_effective_to_datetime timestamp, "
        "mst_modified_created_datetime timestamp",
    )
