"""The written visit summary after late, repeated and interrupted loads equals one full build."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from compare import spark_rows
from ridgeline.plans import visits, web
from ridgeline.plans.lookups import calendar
from ridgeline.sources.tables import read_table


def partition_times(folder):
    """Newest change of the files of each partition."""
    found = {os.path.basename(d): [os.stat(os.path.join(d, f)).st_mtime_ns for f in files] for d, _, files in os.walk(folder)}
    return {name: max(times) for name, times in found.items() if name.startswith("visit_date=")}


def test_late_repeated_and_stopped_loads_equal_a_full_build(spark, scratch_dir, sf0001, monkeypatch):
    target = os.path.join(scratch_dir, "summary")
    raw, devices, days = read_table(spark, sf0001, "web_hits"), web.devices(spark, sf0001), calendar(spark, sf0001)

    def load(day):
        return visits.load_source_day(spark, raw, devices, days, target, day)

    assert load("19990101") == []  # no such hits
    load("20260307")
    load("20260305")  # arrives late
    write = visits.overwrite_partitions

    def stopped(df, path, columns):
        if path == target:
            raise KeyboardInterrupt
        write(df, path, columns)

    monkeypatch.setattr(visits, "overwrite_partitions", stopped)
    with pytest.raises(KeyboardInterrupt):
        load("20260306")
    monkeypatch.undo()
    before = partition_times(target)
    changed = {f"visit_date={day}" for day in load("20260306")}
    after = partition_times(target)
    assert {name for name in after if after[name] != before.get(name)} == changed < after.keys()
    load("20260306")
    part = raw.where("concat(year, month, day) between '20260305' and '20260307'")
    hits = web.with_page_classes(web.with_property_status(web.with_platform(web.with_keys(web.valid_hits(part)), devices)))
    assert spark_rows(visits.written(spark, target)) == spark_rows(web.web_visit_summary_from(hits, days))


def test_restatements(spark):
    rows = [("a", "5", "1", 3), ("a", "5", "2", 1), ("b", "5", "2", 4), ("b", "6", "2", 1), (None, "5", "3", 2), ("a", "5", "3", 5)]
    shares = spark.createDataFrame([(v, v, None, "d", day, load, n) for v, day, load, n in rows], "visitor_id string, visit_id string, experience_type string, device_type string, visit_date string, source_date string, event_count long")
    seen, want = defaultdict(set), {}
    for load in "123":
        for day in "56":
            now = {v: n for v, d, at, n in rows if (d, at) == (day, load)}
            if now:
                want[load, day] = (sum(now.values()), len(now.keys() - seen[day]), len(now.keys() & seen[day]), "y" if seen[day] else "n")
        for v, d, at, _ in rows:
            if at == load:
                seen[d].add(v)
    got = {(r.source_date, r.visit_date): (r.hit_count, r.new_rows, r.changed_rows, r.is_restated) for r in visits.restatements(shares).collect()}
    assert got == want
