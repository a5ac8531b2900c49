"""Writing jobs: loads resume and rerun idempotently, snapshots advance their cursor, tables publish whole."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ridgeline.plans import incremental, leads, listings, lookups, web
from ridgeline.sources import readers
from ridgeline.sources.tables import read_table


def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_app_day_loads_resume_and_rerun(spark, scratch_dir):
    target = os.path.join(scratch_dir, "app")
    raw = spark.read.parquet(os.path.join(root(), "app_beacons.parquet"))
    days = incremental.source_days(raw).filter("hour_count = 24").count()
    first = incremental.load_pending_app_days(spark, root(), target)
    assert len(first) == days
    assert incremental.load_pending_app_days(spark, root(), target) == []
    loaded = spark.read.parquet(target).select(F.col("event_date").cast("string")).distinct().count()
    assert loaded == days


def test_web_day_range_second_run_takes_older_days(spark, scratch_dir):
    target = os.path.join(scratch_dir, "web")
    a = incremental.load_pending_web_days(spark, root(), target, "20260305", "20260326", 2)
    b = incremental.load_pending_web_days(spark, root(), target, "20260305", "20260326", 2)
    assert len(a) == 2 and a == sorted(a, reverse=True)
    assert not set(a) & set(b) and (not b or max(b) < min(a))


def test_hits_are_grouped_by_day_before_they_are_classified(spark):
    hits, devices, browsers = web.load_valid_hits(spark, root()), web.devices(spark, root()), web.browser_labels(spark, root())
    fact = incremental.web_hit_fact(hits, devices, browsers, by_day=True)
    node = fact._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "RebalancePartitions":
        node = node.children().head()
    shuffled = node.output().mkString(" ")
    assert "post_page_url" in shuffled and "marketing_channel" not in shuffled and "visitor_id" not in shuffled
    plain = incremental.web_hit_fact(hits, devices, browsers)
    assert sorted(map(str, fact.collect())) == sorted(map(str, plain.collect()))


def test_hierarchy_snapshots_advance_to_yesterday(spark, scratch_dir):
    target = os.path.join(scratch_dir, "hier")
    clock = dt.datetime(2026, 3, 5, 10, 0)
    written = incremental.advance_hierarchy_snapshots(spark, root(), target, dt.date(2026, 3, 1), clock)
    assert written == [dt.date(2026, 3, d) for d in (1, 2, 3, 4)]
    assert incremental.advance_hierarchy_snapshots(spark, root(), target, dt.date(2026, 3, 1), clock) == []


def test_full_refresh_equals_batched_ledger_load(spark, scratch_dir):
    a_target, a_ledger = os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "al")
    b_target, b_ledger = os.path.join(scratch_dir, "b"), os.path.join(scratch_dir, "bl")
    incremental.run_ledger_batches(spark, root(), a_target, a_ledger)
    incremental.run_ledger_batches(spark, root(), b_target, b_ledger, full_refresh=True)

    def read(path):
        schema = readers.partition_schema_as_text(spark, path, ["mstleadsubmitdate"])
        df = spark.read.schema(schema).parquet(path)
        return sorted(map(tuple, df.select(sorted(df.columns)).collect()), key=str)

    assert read(a_target) == read(b_target)
    assert incremental.run_ledger_batches(spark, root(), a_target, a_ledger) == 0


def test_listing_tables_publish_history_and_latest(spark, scratch_dir):
    target = os.path.join(scratch_dir, "listings")
    for _ in range(3):
        listings.publish_listing_tables(spark, root(), target)
    back = spark.read.parquet(target)
    hist = listings.listings_history_build(spark, root()).count()
    latest = listings.listings_latest_build(spark, root()).count()
    assert back.count() == hist + latest
    assert back.filter("bucket = 'historical'").count() == hist
    assert back.filter("bucket = 'latest' AND CAST(year AS STRING) = '9999'").count() == latest


def test_lookup_publish_refuses_empty(spark, scratch_dir):
    refreshed = lookups.lookup_refresh(spark, root())
    names = lookups.publish_lookups(refreshed, os.path.join(scratch_dir, "lk"), ["browser", "country"])
    assert "browser" in names
    assert sorted(os.listdir(os.path.join(scratch_dir, "lk")))[0].startswith(("_", ".", "lookup_name="))
    with pytest.raises(ValueError):
        lookups.publish_lookups(refreshed.filter("lookup_name <> 'country'"), os.path.join(scratch_dir, "lk2"), ["country"])
    assert not os.path.exists(os.path.join(scratch_dir, "lk2"))


def test_a_lead_submitted_again_on_another_day_has_one_row(spark, scratch_dir):
    target = os.path.join(scratch_dir, "leads-again")
    raw = spark.read.parquet(os.path.join(root(), "lead_events.parquet")).limit(1).drop("year", "month", "day", "leadid", "etl_rd_arrival_day", "mstleadsubmitdate")

    def delivery(day):
        return raw.selectExpr("*", "'made-up-lead' AS leadid", f"'{day}' AS etl_rd_arrival_day", f"'202603{day}' AS mstleadsubmitdate", "'2026' AS year", "'03' AS month", f"'{day}' AS day")

    for day in ("04", "05"):
        incremental.load_lead_batch(spark, delivery(day), target, [("2026", "03", day)])
    back = spark.read.parquet(target)
    assert [str(r.mstleadsubmitdate) for r in back.collect()] == ["20260305"]


def test_rows_that_arrive_later_are_read(spark, scratch_dir):
    path = os.path.join(scratch_dir, "late.parquet")
    spark.range(5).write.parquet(path)
    assert read_table(spark, scratch_dir, "late").count() == 5
    spark.range(5).write.mode("append").parquet(path)
    assert read_table(spark, scratch_dir, "late").count() == 10


def test_lead_batches_keep_undated_leads_and_follow_moved_ones(spark, scratch_dir):
    raw = read_table(spark, root(), "lead_events").withColumn("mstleadsubmitdate", F.when(F.crc32("leadid") % 4 > 0, F.col("mstleadsubmitdate")))
    target, whole = os.path.join(scratch_dir, "leads"), leads.latest_raw_leads(raw)
    days = sorted(tuple(r) for r in raw.select("year", "month", "day").distinct().collect())
    for at in range(0, len(days), 7):
        incremental.load_lead_batch(spark, raw, target, days[at : at + 7])

    def read():
        schema = readers.partition_schema_as_text(spark, target, ["mstleadsubmitdate"])
        return sorted(map(str, spark.read.schema(schema).parquet(target).select(whole.columns).collect()))

    assert read() == sorted(map(str, whole.collect()))
    # Made up for the test: one lead is delivered again, now under another date.
    moved = raw.where("leadid <> '00000000-0000-0000-0000-000000000000' and mstleadsubmitdate is not null").limit(1)
    moved = moved.withColumns({"mstleadsubmitdate": F.lit("20300101"), "etl_rd_arrival_year": F.lit("2030"), "year": F.lit("2030")})
    moved = spark.createDataFrame(moved.collect(), raw.schema)
    before = len(read())
    old_date = [r[0] for r in moved.join(whole.withColumnRenamed("mstleadsubmitdate", "old"), "leadid").select("old").collect()]
    touched = incremental.load_lead_batch(spark, moved, target, [tuple(r) for r in moved.select("year", "month", "day").collect()])
    assert set(touched) == {"20300101", *old_date} and len(read()) == before


def test_a_loaded_web_day_is_replaced_when_asked_for_by_date(spark, scratch_dir):
    target = os.path.join(scratch_dir, "web")
    first = incremental.load_pending_web_days(spark, root(), target, cap=2)

    def rows():
        fact = spark.read.parquet(target)
        return fact.count(), {str(r[0]): r[1] for r in fact.groupBy("event_date").agg(F.max("etl_load_time")).collect()}

    count, before = rows()
    assert incremental.load_pending_web_days(spark, root(), target, first[0], first[0]) == [first[0]]
    again, after = rows()
    assert again == count and [d for d in first if after[d] > before[d]] == [first[0]]
    assert {r[0] for r in spark.read.parquet(target).select("etl_job_name").distinct().collect()} == {"web_hit_fact"}
    assert spark.read.parquet(target).where("browser_name is not null and browser_type is not null").count() > 0


def test_export_is_written_as_text_by_month(spark, scratch_dir):
    lines = listings.export_lines(listings.listing_history(read_table(spark, root(), "listing_changes")))
    for _ in range(2):
        listings.write_export(lines, scratch_dir)
    back = spark.read.schema("value string, export_year string, export_month string").text(scratch_dir)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, lines.select("line", "export_year", "export_month").collect()))
