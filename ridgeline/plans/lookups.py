"""Dated lookup files: versions, newest row per id, refresh and gating.

Every lookup arrives as headerless tab-separated files named
``lookups/<name>/<name>_<yyyyMMdd>-<HHmmss>.tsv``; ``lookup_rows`` holds
each file row with its path and positional ``col_00``..``col_04``. A newer
file may rename some ids and lack others, so a lookup is rebuilt by keeping,
for each id, the row from the newest file that holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.columns import typed_select
from ridgeline.operators.versions import desc, latest_per_key
from ridgeline.sources.tables import read_table

# Lookups that are not id/name clickstream lookups and are rebuilt by their own jobs.
NON_CLICKSTREAM_PREFIXES = ("geo_", "calendar", "product")

# Lookups the daily clickstream loads depend on.
DAILY_LOAD_DEPENDENCIES = [
    "browser",
    "browser_type",
    "mobile_attributes",
    "event_type",
    "click_pattern",
    "calendar",
    "referrer_type",
]


def with_file_version(rows: DataFrame) -> DataFrame:
    """Add ``lookup_name`` (folder after ``lookups/``) and ``file_version``.

    The version is the two tokens after the name in the file name,
    ``<yyyyMMdd>-<HHmmss>``, as one sortable text ``yyyyMMddHHmmss``.
    """
    name = F.regexp_extract("file_path", r"lookups/([^/]+)/", 1)
    stamp = F.regexp_extract("file_path", r"_([0-9]{8})-([0-9]{6})\.[^/]*$", 0)
    version = F.concat(
        F.regexp_extract("file_path", r"_([0-9]{8})-([0-9]{6})\.[^/]*$", 1),
        F.regexp_extract("file_path", r"_([0-9]{8})-([0-9]{6})\.[^/]*$", 2),
    )
    return rows.withColumn("lookup_name", name).withColumn(
        "file_version", F.when(stamp != "", version)
    )


def lookup_rows(spark: SparkSession, root: str) -> DataFrame:
    return with_file_version(read_table(spark, root, "lookup_rows"))


def newest_by_id(rows: DataFrame, names: list[str] | None = None) -> DataFrame:
    """One row per (lookup_name, col_00) from the newest file holding that id."""
    if names is not None:
        rows = rows.filter(F.col("lookup_name").isin(names))
    return latest_per_key(rows, ["lookup_name", "col_00"], [desc("file_version"), desc("file_path")])


def lookup(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current rows of one lookup, newest file per id."""
    return newest_by_id(lookup_rows(spark, root), [name])


def clickstream_lookups(rows: DataFrame) -> DataFrame:
    """Newest row per (lookup, id) for every clickstream lookup."""
    keep = ~F.lit(False)
    for p in NON_CLICKSTREAM_PREFIXES:
        keep = keep & ~F.col("lookup_name").startswith(p)
    picked = newest_by_id(rows.filter(keep))
    return picked.select(
        "lookup_name",
        F.col("col_00").alias("id"),
        F.col("col_01").alias("value_1"),
        F.col("col_02").alias("value_2"),
        F.col("col_03").alias("value_3"),
        F.col("col_04").alias("value_4"),
        F.col("file_path").alias("source_file"),
    )


LOOKUP_REFRESH_COLUMNS = (
    "lookup_name string, id string, value_1 string, value_2 string, value_3 string, "
    "value_4 string, source_file string"
)


def lookup_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Every clickstream lookup rebuilt from its dated files (newest file per id)."""
    return typed_select(clickstream_lookups(lookup_rows(spark, root)), LOOKUP_REFRESH_COLUMNS)


def publish_lookups(refreshed: DataFrame, target: str, expected: list[str]) -> list[str]:
    """Write one table per lookup name below ``target``; refuse empty ones.

    Returns the names written. Raises if an expected lookup has no rows, in
    which case nothing is written.
    """
    counts = {r["lookup_name"]: r["n"] for r in refreshed.groupBy("lookup_name").agg(F.count("*").alias("n")).collect()}
    empty = [n for n in expected if counts.get(n, 0) == 0]
    if empty:
        raise ValueError(f"refusing to publish empty lookups: {sorted(empty)}")
    (
        refreshed.repartition("lookup_name")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("lookup_name")
        .parquet(target)
    )
    return sorted(counts)


REQUIRE_NONEMPTY_COLUMNS = "lookup_name string, row_count bigint, ok boolean"


def dependency_counts(rows: DataFrame, names: list[str]) -> DataFrame:
    """Row count of each named lookup over all its files, 0 when it has none."""
    spark = rows.sparkSession
    wanted = spark.createDataFrame([(n,) for n in names], "lookup_name string")
    counts = rows.filter(F.col("lookup_name").isin(names)).groupBy("lookup_name").agg(F.count("*").alias("row_count"))
    out = wanted.join(counts, "lookup_name", "left").select(
        "lookup_name",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
    )
    return out.withColumn("ok", F.col("row_count") > 0)


def require_nonempty_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the lookups the daily loads depend on, with an ok flag."""
    return typed_select(dependency_counts(lookup_rows(spark, root), DAILY_LOAD_DEPENDENCIES), REQUIRE_NONEMPTY_COLUMNS)


def assert_dependencies(report: DataFrame) -> None:
    """Stop a dependent load when any dependency is empty."""
    bad = [r["lookup_name"] for r in report.filter(~F.col("ok")).select("lookup_name").collect()]
    if bad:
        raise RuntimeError(f"empty lookup dependencies, load refused: {sorted(bad)}")


def calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar lookup: date, Sunday week start and month start as dates."""
    cal = lookup(spark, root, "calendar")
    dates = cal.select(
        F.to_date("col_00").alias("cal_date"),
        F.to_date("col_01").alias("week_start"),
        F.to_date("col_02").alias("month_start"),
    )
    return dates
