"""Tables published together: readers and stopped writers see one release, whole."""

from __future__ import annotations

import os

import pytest

from ridgeline.sources.releases import Part, ReleaseStore


def rows(release, name, parts=None):
    return sorted(tuple(r) for r in release.read(name, parts).collect())


def table(spark, *values):
    return spark.createDataFrame([(v, str(v // 10)) for v in values], "v int, tens string")


def test_parts_are_replaced_dropped_and_kept(spark, scratch_dir):
    store = ReleaseStore(spark, scratch_dir)
    assert store.live().tables == {}
    first = store.publish({"a": Part(table(spark, 1, 11, 21), "tens", []), "b": table(spark, 1)})
    kept = first.tables["a"]["parts"]["2"]
    second = store.publish({"a": Part(table(spark, 12), "tens", ["0", "1"]), "b": table(spark)})
    assert rows(second, "a") == [(12, "1"), (21, "2")] and rows(second, "a", ["2"]) == [(21, "2")] and rows(second, "b") == []
    assert second.tables["a"]["parts"]["2"] == kept
    assert rows(first, "a") == [(1, "0"), (11, "1"), (21, "2")] and rows(first, "b") == [(1, "0")]
    store.retire()
    live = ReleaseStore(spark, scratch_dir).live()
    assert live.tables == second.tables and rows(live, "a") == [(12, "1"), (21, "2")]
    left = {os.path.dirname(os.path.join(folder, f)) for folder, _, files in os.walk(scratch_dir) for f in files if f.endswith(".parquet")}
    assert left == {p.removeprefix("file:") for t in live.tables.values() for p in t["parts"].values()}
    emptied = store.publish({"a": Part(table(spark), "tens", ["1", "2"])})
    assert rows(emptied, "a") == [] and emptied.read("a").columns == ["v", "tens"]


@pytest.mark.parametrize("stop", ["_write", "_switch"])
def test_a_stop_leaves_the_old_release(spark, scratch_dir, monkeypatch, stop):
    store = ReleaseStore(spark, scratch_dir)
    store.publish({"a": table(spark, 1), "b": table(spark, 1)})
    work, calls = getattr(ReleaseStore, stop), []

    def stopped(self, *args):
        calls.append(args)
        if stop == "_switch" or len(calls) == 2:
            raise KeyboardInterrupt
        return work(self, *args)

    monkeypatch.setattr(ReleaseStore, stop, stopped)
    with pytest.raises(KeyboardInterrupt):
        store.publish({"a": table(spark, 2), "b": table(spark, 2)})
    live = ReleaseStore(spark, scratch_dir).live()
    assert rows(live, "a") == rows(live, "b") == [(1, "0")]
