"""Streaming jobs on small arrival slices: late rows count, copies count once, windows close at the end.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ridgeline.streaming import jobs

COLS = ["etl_ztg_id", "post_cust_hit_datetime_mst", "post_visid_high", "post_visid_low", "visit_num", "visit_page_num", "exclude_hit",
        "hit_source", "post_page_event", "post_channel", "post_prop40", "year", "month", "day", "hour"]
SCHEMA = ", ".join(f"{c} {'timestamp' if c == 'post_cust_hit_datetime_mst' else 'string'}" for c in COLS)
T0 = dt.datetime(2026, 3, 1, 10, 0)


def hit(i, ts, visitor="v", visit="1", arrival=(2026, 3, 1), pe="0", valid=True):
    y, m, d = arrival
    return (f"h{i}", ts, visitor, "1", visit, "1", "0" if valid else "1", "1", pe, "homes", "ldp",
            f"{y}", f"{m:02d}", f"{d:02d}", "00")


def slices(spark, folder, batches, with_end=True):
    for rows in batches:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    if with_end:
        end = (jobs.END_OF_INPUT_ID, jobs.END_OF_INPUT, "end", "end", "0", "1", "0", "1", "0", None, None, "9999", "01", "01", "00")
        spark.createDataFrame([end], SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def run(spark, scratch, query, folder):
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    jobs.run_to_end(query, out, ck)
    return spark.read.parquet(out)


def test_sessions_split_only_on_gaps_over_30_minutes(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    day1 = [hit(1, T0), hit(2, T0 + dt.timedelta(minutes=30)), hit(3, T0 + dt.timedelta(minutes=60, microseconds=1)),
            hit(9, T0, visitor="w", valid=False)]
    # a copy re-delivered a day later and a hit arriving 40 hours late
    day2 = [hit(2, T0 + dt.timedelta(minutes=30), arrival=(2026, 3, 2)), hit(4, T0 + dt.timedelta(minutes=61), arrival=(2026, 3, 2), pe="100")]
    slices(spark, folder, [day1, day2])
    stream = jobs.file_stream(spark, folder, spark.createDataFrame([], SCHEMA).schema)
    got = run(spark, scratch_dir, jobs.session_stream(stream), folder).filter(F.col("visitor_id") != "end-end")
    rows = sorted((r["session_start"], r["session_end"], r["hit_count"], r["page_view_count"]) for r in got.collect())
    assert rows == [
        (T0, T0 + dt.timedelta(minutes=30), 2, 2),
        (T0 + dt.timedelta(minutes=60, microseconds=1), T0 + dt.timedelta(minutes=61), 2, 1),
    ]


def test_hit_dedupe_passes_each_id_once(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    slices(spark, folder, [[hit(1, T0), hit(2, T0)], [hit(2, T0, arrival=(2026, 3, 2)), hit(3, T0, arrival=(2026, 3, 2))]])
    stream = jobs.file_stream(spark, folder, spark.createDataFrame([], SCHEMA).schema)
    got = run(spark, scratch_dir, jobs.hit_dedupe_stream(stream), folder)
    assert sorted(r["etl_ztg_id"] for r in got.collect()) == ["h1", "h2", "h3"]


def test_hourly_page_views_count_visitors_exactly(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    slices(spark, folder, [
        [hit(1, T0), hit(2, T0 + dt.timedelta(minutes=5)), hit(3, T0 + dt.timedelta(minutes=6), visitor="w")],
        [hit(4, T0 + dt.timedelta(minutes=59), visitor="x", arrival=(2026, 3, 3)), hit(1, T0, arrival=(2026, 3, 3))],
    ])
    stream = jobs.file_stream(spark, folder, spark.createDataFrame([], SCHEMA).schema)
    got = run(spark, scratch_dir, jobs.hourly_page_views_stream(stream), folder).collect()
    assert [(r["window_start"], r["site_section"], r["page_view_count"], r["distinct_visitors"]) for r in got] == [
        (T0, "buy sell", 4, 3)
    ]


def test_state_has_few_partitions_and_session_keeps_its_settings(spark, scratch_dir):
    folder, name = os.path.join(scratch_dir, "in"), "spark.sql.shuffle.partitions"
    slices(spark, folder, [[hit(1, T0)], [hit(1, T0), hit(2, T0)]])
    stream = jobs.file_stream(spark, folder, spark.createDataFrame([], SCHEMA).schema, files=3)
    before = spark.conf.get(name)
    spark.conf.set(name, "40")
    try:
        got = run(spark, scratch_dir, jobs.hit_dedupe_stream(stream), folder)
        assert sorted(r["etl_ztg_id"] for r in got.collect()) == ["h1", "h2"]
        assert spark.conf.get(name) == "40"
    finally:
        spark.conf.set(name, before)
    state = os.listdir(os.path.join(scratch_dir, "ck", "state", "0"))
    assert len([p for p in state if p.isdigit()]) == jobs.STATE_PARTITIONS <= 12


def test_lookups_are_computed_once_for_all_batches(spark, scratch_dir):
    folder, seen = os.path.join(scratch_dir, "in"), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    names = spark.createDataFrame([("h1", "one"), ("h2", "two")], "etl_ztg_id string, name string").mapInArrow(counted, "etl_ztg_id string, name string")
    slices(spark, folder, [[hit(1, T0)], [hit(2, T0)], [hit(3, T0)]])
    hits = jobs.hit_dedupe_stream(jobs.file_stream(spark, folder, spark.createDataFrame([], SCHEMA).schema))
    out = os.path.join(scratch_dir, "out")
    jobs.run_to_end(hits.join(F.broadcast(names), "etl_ztg_id", "left"), out, os.path.join(scratch_dir, "ck"), lookups=[names])
    assert {r["etl_ztg_id"]: r["name"] for r in spark.read.parquet(out).collect()} == {"h1": "one", "h2": "two", "h3": None}
    assert seen.value == 2 and not names.is_cached


def test_state_on_disk_is_written_without_shell_commands(spark, scratch_dir):
    folder, ck = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "ck")
    default = jobs.DISK_FILE_MANAGER.replace("FileSystemBased", "FileContextBased")
    assert jobs.query_settings(spark, ck)[jobs.FILE_MANAGER] == jobs.DISK_FILE_MANAGER
    slices(spark, folder, [[hit(1, T0), hit(2, T0)]], with_end=False)
    stream = jobs.file_stream(spark, folder, spark.createDataFrame([], SCHEMA).schema)
    spark.conf.set(jobs.FILE_MANAGER, default)
    try:
        assert jobs.FILE_MANAGER not in jobs.query_settings(spark, ck)
        run(spark, scratch_dir, jobs.hit_dedupe_stream(stream), folder)
        assert spark.conf.get(jobs.FILE_MANAGER) == default
    finally:
        spark.conf.unset(jobs.FILE_MANAGER)
    # a checkpoint that the default wrote goes on where it stopped
    slices(spark, folder, [[hit(2, T0), hit(3, T0)]])
    got = run(spark, scratch_dir, jobs.hit_dedupe_stream(stream), folder)
    assert sorted(r["etl_ztg_id"] for r in got.collect()) == ["h1", "h2", "h3"]
    assert spark.conf.get(jobs.FILE_MANAGER, None) is None
