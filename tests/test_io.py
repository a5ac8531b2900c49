"""Readers and writers: exact round trips on small frames the tests build, odd rows included."""

from __future__ import annotations

import io
import os
import tarfile

from pyspark.sql import functions as F

from ridgeline.sources import readers, writers


def write_text(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_header_file_literal_separator_and_widths(spark, scratch_dir):
    write_text(os.path.join(scratch_dir, "h", "header.txt"), ["a.b.c"])
    write_text(os.path.join(scratch_dir, "d", "part.txt"), ["1.2.3", "4..", "short.1", "too.many.fields.here", "x.y.z"])
    df = readers.read_with_header_file(spark, os.path.join(scratch_dir, "d"), os.path.join(scratch_dir, "h"), ".")
    assert df.columns == ["a", "b", "c"]
    assert sorted(map(tuple, df.collect())) == [("1", "2", "3"), ("4", "", ""), ("x", "y", "z")]


def test_daily_headers_pair_by_day_and_width(spark, scratch_dir):
    write_text(os.path.join(scratch_dir, "h", "day=20260301", "h.txt"), ["id\tv"])
    write_text(os.path.join(scratch_dir, "h", "day=20260302", "h.txt"), ["v\tid"])
    write_text(os.path.join(scratch_dir, "l", "day=20260301", "l.txt"), ["1\ta", "2\tb\textra"])
    write_text(os.path.join(scratch_dir, "l", "day=20260302", "l.txt"), ["c\t3"])
    df = readers.read_with_daily_headers(spark, os.path.join(scratch_dir, "l"), os.path.join(scratch_dir, "h"))
    got = sorted((r["fields"]["id"], r["fields"]["v"]) for r in df.collect())
    assert got == [("1", "a"), ("3", "c")]


def test_archives_missing_member_and_corrupt_file(spark, scratch_dir):
    def tarball(name, members):
        with tarfile.open(os.path.join(scratch_dir, name), "w:gz") as tar:
            for m, text in members.items():
                data = text.encode()
                info = tarfile.TarInfo(m)
                info.size = len(data)
                tar.addfile(info, io.BytesIO(data))

    tarball("a.tar.gz", {"browser.tsv": "1\tOne\n2\tTwo\textra\n3\n", "readme.txt": "x"})
    tarball("b.tar.gz", {"readme.txt": "no member here"})
    with open(os.path.join(scratch_dir, "c.tar.gz"), "wb") as fh:
        fh.write(b"\x1f\x8bbroken")
    out = readers.read_archive_members(spark, os.path.join(scratch_dir, "*.tar.gz"), "browser.tsv", n_fields=3)
    rows = sorted((r["col_00"], r["col_01"], r["col_02"]) for r in readers.archive_rows(out).collect())
    assert rows == [("1", "One", None), ("2", "Two", "extra"), ("3", None, None)]
    errs = readers.archive_errors(out).collect()
    assert len(errs) == 1 and errs[0]["archive_path"].endswith("c.tar.gz")


def test_relationalize_round_trip(spark, scratch_dir):
    docs = [
        '{"id": 1, "name": {"first": "Ann"}, "phones": [{"type": "m", "n": "1"}, {"type": "w", "n": "2"}], "tags": ["a"]}',
        '{"id": 2, "name": {"first": null}, "phones": [], "tags": null}',
    ]
    write_text(os.path.join(scratch_dir, "j", "docs.json"), docs)
    doc = spark.read.json(os.path.join(scratch_dir, "j"))
    tables = readers.relationalize(doc, "doc", "id")
    assert set(tables) == {"doc", "doc__phones", "doc__tags"}
    assert sorted(map(tuple, tables["doc"].select("id", "name__first").collect()), key=str) == [(1, "Ann"), (2, None)]
    phones = sorted((r["parent_id"], r["position"], r["type"], r["n"]) for r in tables["doc__phones"].collect())
    assert phones == [("1", 0, "m", "1"), ("1", 1, "w", "2")]
    assert [(r["parent_id"], r["value"]) for r in tables["doc__tags"].collect()] == [("1", "a")]


def test_overwrite_partitions_leaves_others(spark, scratch_dir):
    target = os.path.join(scratch_dir, "t")
    base = spark.createDataFrame([("01", 1), ("02", 2), ("03", 3)], "day string, v int")
    base.write.partitionBy("day").parquet(target)
    writers.overwrite_partitions(spark.createDataFrame([("02", 20), ("02", 21)], "day string, v int"), target, ["day"])
    writers.overwrite_partitions(spark.createDataFrame([("02", 20), ("02", 21)], "day string, v int"), target, ["day"])
    got = sorted((r["day"], r["v"]) for r in spark.read.parquet(target).withColumn("day", F.format_string("%02d", "day")).collect())
    assert got == [("01", 1), ("02", 20), ("02", 21), ("03", 3)]


def test_publish_staged_replaces_target(spark, scratch_dir):
    target = os.path.join(scratch_dir, "pub")
    spark.createDataFrame([(1,)], "old int").write.parquet(target)
    write_text(os.path.join(target, "stray", "leftover.txt"), ["from an older layout"])
    previous = writers.publish_staged(spark.createDataFrame([(7, "a"), (8, "b")], "k int, v string"), target)
    assert sorted(map(tuple, spark.read.parquet(target).collect())) == [(7, "a"), (8, "b")]
    assert not os.path.exists(os.path.join(target, "stray"))
    assert not [p for p in os.listdir(scratch_dir) if "staging" in p]
    assert previous is not None and os.path.exists(previous.replace("file:", ""))


def test_typed_csv_by_suffix(spark, scratch_dir):
    src = os.path.join(scratch_dir, "csv")
    write_text(os.path.join(src, "a.csv"), [
        "z_count,a_date,b_datetime,c_price,d_flag,e_name",
        "3,2026-03-01,2026-03-01 10:00:00,1.5,1,x",
        "bad,notadate,,abc,2.5,y",
    ])
    out = writers.csv_to_typed_parquet(spark, src, os.path.join(scratch_dir, "pq"), 2)
    assert out.columns == ["a_date", "b_datetime", "c_price", "d_flag", "e_name", "z_count"]
    types = dict(out.dtypes)
    assert (types["a_date"], types["b_datetime"], types["c_price"], types["d_flag"], types["z_count"]) == (
        "date", "timestamp", "double", "int", "bigint")
    rows = sorted(out.collect(), key=lambda r: r["e_name"])
    assert rows[1]["z_count"] is None and rows[1]["a_date"] is None and rows[1]["d_flag"] is None
    data_files = [f for f in os.listdir(os.path.join(scratch_dir, "pq")) if f.endswith(".parquet") and not f.startswith(".")]
    assert len(data_files) <= 2


def test_refile_by_event_time_and_path(spark):
    import datetime as dt

    rows = [
        ("h1", dt.datetime(2026, 3, 9, 23, 50), "raw/x/year=2026/month=03/day=10/hour=00/f", "2026", "03", "10", "00"),
        ("h2", dt.datetime(2026, 3, 11, 5, 0), "raw/x/day=11/f", "2026", "03", "11", "06"),
        ("h3", dt.datetime(2026, 3, 12, 0, 0), "raw/x/f", "2026", "03", "12", "00"),
    ]
    df = spark.createDataFrame(rows, "id string, ts timestamp, path string, year string, month string, day string, hour string")
    got = {r["id"]: (r["year"], r["month"], r["day"], r["hour"]) for r in writers.refile_by_event_time(
        df, "ts", dt.datetime(2026, 3, 10), dt.datetime(2026, 3, 12)).collect()}
    assert got == {"h1": ("2026", "03", "09", "23"), "h2": ("2026", "03", "11", "05")}
    by_path = {r["id"]: (r["year"], r["month"], r["day"], r["hour"]) for r in writers.refile_by_source_path(df, "path").collect()}
    assert by_path == {"h1": ("2026", "03", "10", "00"), "h2": (None, None, "11", None), "h3": (None, None, None, None)}


def test_lookup_files_and_distinct_archive_rows(spark, scratch_dir):
    write_text(os.path.join(scratch_dir, "lookups", "browser", "browser_20260101-020000.tsv"), ["1\tOne", "2\tTwo\tx"])
    df = readers.read_lookup_files(spark, os.path.join(scratch_dir, "lookups", "*", "*.tsv"), 3)
    rows = sorted((r["file_path"].endswith("browser_20260101-020000.tsv"), r["col_00"], r["col_01"], r["col_02"]) for r in df.collect())
    assert rows == [(True, "1", "One", None), (True, "2", "Two", "x")]

    def tarball(name, text):
        with tarfile.open(os.path.join(scratch_dir, name), "w:gz") as tar:
            data = text.encode()
            info = tarfile.TarInfo("browser.tsv")
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))

    tarball("x1.tar.gz", "1\tOne\n2\tTwo\n")
    tarball("x2.tar.gz", "1\tOne\n")
    out = readers.read_archive_members(spark, os.path.join(scratch_dir, "x*.tar.gz"), "browser.tsv", n_fields=2)
    assert sorted(map(tuple, readers.archive_distinct_rows(out).collect())) == [("1", "One"), ("2", "Two")]


def test_external_table_registers_partitions(spark, scratch_dir):
    df = spark.createDataFrame([("20260301", 1), ("20260302", 2)], "event_date string, v int")
    name = f"t_{os.path.basename(scratch_dir).replace('-', '_')}"
    writers.publish_external_table(df, name, os.path.join(scratch_dir, "ext"), ["event_date"])
    parts = sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect())
    assert parts == ["event_date=20260301", "event_date=20260302"]
    assert spark.table(name).count() == 2


def test_stamp_load(spark):
    import datetime as dt

    from ridgeline.functions.columns import stamp_load

    out = stamp_load(spark.createDataFrame([(1,)], "v int"), dt.datetime(2026, 3, 1, 2, 3), "daily_load").first()
    assert out["etl_job_name"] == "daily_load" and out["etl_load_time"] == dt.datetime(2026, 3, 1, 2, 3)


def test_archive_lines_end_only_at_line_feeds():
    assert readers.member_lines("a\u2028b\tc\r\nd\x0ce\n") == ["a\u2028b\tc", "d\x0ce"]


def test_lookup_files_keep_every_field(spark, scratch_dir):
    write_text(os.path.join(scratch_dir, "wide", "a.tsv"), ["1\t2\t3\t4\t5\t6", "7"])
    back = readers.read_lookup_files(spark, os.path.join(scratch_dir, "wide"))
    assert sorted(map(tuple, back.drop("file_path").collect())) == [("1", "2", "3", "4", "5", "6"), ("7", None, None, None, None, None)]
