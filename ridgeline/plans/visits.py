"""The written web visit summary, kept right as late hits arrive.

Hits of one visit day arrive over several source days. Each source day's load
writes its own share of the summary, one partition per visit day, and then
rebuilds only those visit days from the shares of all source days. A share is
replaced whole when its source day is loaded again, and shares add up in any
order, so repeated, restarted and late loads end with the same summary.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.columns import typed_select
from ridgeline.plans import web
from ridgeline.plans.incremental import on_days, source_days
from ridgeline.plans.lookups import calendar
from ridgeline.sources.tables import ensure_checkpoint_dir, fresh_dir, read_table
from ridgeline.sources.writers import overwrite_partitions

VISIT_KEYS = ["visitor_id", "visit_id", "experience_type", "device_type"]
SHARE_COLUMNS = web.WEB_VISIT_SUMMARY_COLUMNS + ", source_date string"
COUNTERS = ["event_count", *[name for name, _, _ in web.VISIT_COUNTERS]]


def shares_path(target: str) -> str:
    return f"{target.rstrip('/')}-shares"


def written(spark: SparkSession, target: str) -> DataFrame:
    """The summary written at ``target``."""
    return typed_select(spark.read.schema(web.WEB_VISIT_SUMMARY_COLUMNS).parquet(target), web.WEB_VISIT_SUMMARY_COLUMNS)


def written_shares(spark: SparkSession, target: str) -> DataFrame:
    """What each source day has added to the summary at ``target``."""
    return spark.read.schema(SHARE_COLUMNS).parquet(shares_path(target))


def summary_shares(hits: DataFrame, days: DataFrame) -> DataFrame:
    """What the given raw hits add to each visit of each day of the calendar ``days``."""
    keys = [*VISIT_KEYS, "visit_date", "source_date"]
    return typed_select(web.visit_summary(hits, days, keys, web.VISIT_COUNTERS, web.is_page_view()), SHARE_COLUMNS)


def add_up(shares: DataFrame) -> DataFrame:
    """The visit summary that the shares of all source days make."""
    return shares.groupBy(*VISIT_KEYS, "visit_date", "week_start", "month_start").agg(
        F.min("visit_start_time").alias("visit_start_time"), F.max("visit_end_time").alias("visit_end_time"), *[F.sum(c).alias(c) for c in COUNTERS]
    )


def load_source_day(spark: SparkSession, raw: DataFrame, devices: DataFrame, days: DataFrame, target: str, day: str) -> list[dt.date]:
    """Bring one source day's hits into the summary at ``target``; returns the visit days rewritten."""
    hits = web.visit_hits(web.valid_hits(raw.filter(on_days([day])), web.KEYS, web.PLATFORM, web.STATUS, web.PAGES), devices)
    overwrite_partitions(summary_shares(hits, days), shares_path(target), ["visit_date", "source_date"])
    shares = written_shares(spark, target)
    changed = [r[0] for r in shares.where(F.col("source_date") == day).select("visit_date").distinct().collect()]
    if changed:
        overwrite_partitions(add_up(shares.where(F.col("visit_date").isin(changed))), target, ["visit_date"])
    return sorted(changed)


RESTATEMENT_COLUMNS = "source_date string, visit_date date, hit_count bigint, new_rows bigint, changed_rows bigint, is_restated string"


def restatements(shares: DataFrame) -> DataFrame:
    """What each source day changed, if they were loaded from the oldest to the newest.

    A summary row is new with the first source day that has a share in it, and
    changed by every later one.
    """
    rows = shares.groupBy(*VISIT_KEYS, "visit_date").agg(F.min("source_date").alias("first"), F.collect_list(F.struct("source_date", "event_count")).alias("loads"))
    loads = rows.select("visit_date", "first", F.inline("loads"))
    starts = shares.groupBy("visit_date").agg(F.min("source_date").alias("started"))
    counted = loads.groupBy("source_date", "visit_date").agg(
        F.sum("event_count").alias("hit_count"),
        F.count_if(F.col("source_date") == F.col("first")).alias("new_rows"),
        F.count_if(F.col("source_date") > F.col("first")).alias("changed_rows"),
    )
    return counted.join(starts, "visit_date").withColumn("is_restated", F.when(F.col("started") < F.col("source_date"), "y").otherwise("n"))


def load_summary(spark: SparkSession, root: str, target: str) -> None:
    """Load every source day, oldest first."""
    ensure_checkpoint_dir(spark)
    raw, devices, days = read_table(spark, root, "web_hits"), web.devices(spark, root).checkpoint(), calendar(spark, root).checkpoint()
    for day in sorted(r.source_day for r in source_days(raw).select("source_day").collect()):
        load_source_day(spark, raw, devices, days, target, day)


def restate_visit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Write the visit summary source day by source day; which visit days each load changed, and by how much."""
    target = fresh_dir(spark, "visit-summary")
    load_summary(spark, root, target)
    return typed_select(restatements(written_shares(spark, target)), RESTATEMENT_COLUMNS)
