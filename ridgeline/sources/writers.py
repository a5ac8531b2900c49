"""Writers: partition overwrite, staged publish, typed conversion, compaction, re-filing.

Writes that replace part of a table use Spark's dynamic partition
overwrite as a *writer option*, so the session's settings stay untouched
and only the partitions present in the frame are replaced.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_GROUP_BYTES_DEFAULT = 128 * 1024 * 1024


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write Parquet, optionally partitioned; ``mode`` is overwrite or append."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], rebalance: bool = True) -> None:
    """Replace only the partitions present in ``df``; all other partitions stay untouched.

    With ``rebalance`` the rows are grouped by the partition columns through
    a rebalance hint: each output partition is written by few tasks (no
    small file per task and partition), and adaptive execution splits an
    oversized partition, such as a whole day of a large feed, over several
    tasks instead of sending it to one.
    """
    out = df.hint("rebalance", *partition_by) if rebalance else df
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_snapshot(df: DataFrame, root: str, column: str, value: dt.date | str) -> None:
    """Write one dated snapshot partition; a rerun for the same date replaces it."""
    overwrite_partitions(df.withColumn(column, F.lit(value)), root, [column])


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that system names it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def remove_staging(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that the calling job made in this run."""
    fs, p = hadoop_path(spark, path)
    fs.delete(p, True)


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Data files directly or recursively below ``path`` (names only used for reporting)."""
    fs, p = hadoop_path(spark, path)
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        name = str(it.next().getPath().toString())
        base = name.rsplit("/", 1)[-1]
        if base.startswith(("_", ".")):
            continue
        if name.endswith(suffix):
            out.append(name)
    return out


def publish_staged(df: DataFrame, target: str, partition_by: list[str] | None = None) -> str | None:
    """Write ``df`` to a staging folder next to ``target``, then promote it.

    Promotion is two renames: the current target moves aside to a sibling
    folder named ``_previous-<id>`` and the staging folder takes the
    target's name. Names that begin with ``_`` are not read as data, so both
    may lie inside a partitioned table. The staging folder no longer exists
    afterwards. Returns the
    path of the previous table (kept for the caller to retire), or None if
    there was none. Renames are atomic on HDFS-like stores; on object stores
    they are copies, so a single writer is assumed.
    """
    spark = df.sparkSession
    token = uuid.uuid4().hex[:12]
    parent = target.rstrip("/").rsplit("/", 1)[0]
    staging = f"{parent}/_staging-{token}"
    write_table(df, staging, "overwrite", partition_by)
    fs, tpath = hadoop_path(spark, target)
    _, spath = hadoop_path(spark, staging)
    previous = None
    if fs.exists(tpath):
        previous = f"{parent}/_previous-{token}"
        _, ppath = hadoop_path(spark, previous)
        if not fs.rename(tpath, ppath):
            raise OSError(f"could not move {target} aside")
    if not fs.rename(spath, tpath):
        raise OSError(f"could not promote {staging} to {target}")
    if fs.exists(spath):
        fs.delete(spath, True)
    return previous


def publish_external_table(df: DataFrame, name: str, path: str, partition_by: list[str]) -> None:
    """Create or replace a catalog table over ``path`` from the frame's schema and register its partitions."""
    spark = df.sparkSession
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("path", path)
        .partitionBy(*partition_by)
        .format("parquet")
        .saveAsTable(name)
    )
    spark.catalog.recoverPartitions(name)


# ---------------------------------------------------------------- typed conversion

# Column types by the last '_' token of the column name.
SUFFIX_TYPES = {
    "date": "date",
    "mst": "date",
    "gmt": "date",
    "datetime": "timestamp",
    "price": "double",
    "amt": "double",
    "count": "bigint",
    "flag": "int",
}


def suffix_type(name: str) -> str:
    return SUFFIX_TYPES.get(name.rsplit("_", 1)[-1].lower(), "string")


def type_by_suffix(df: DataFrame) -> DataFrame:
    """Cast all-text columns by their name suffix; unreadable values become NULL. Columns sorted by name."""
    cols: list[Column] = []
    for name in sorted(df.columns):
        typ = suffix_type(name)
        c = F.col(f"`{name}`")
        cols.append((c if typ == "string" else c.try_cast(typ)).alias(name))
    return df.select(*cols)


def csv_to_typed_parquet(spark: SparkSession, src: str, dst: str, files: int, multiline: bool = False) -> DataFrame:
    """Convert header CSV (all text) to typed Parquet written as ``files`` files; returns the written table."""
    raw = spark.read.option("header", "true").option("multiLine", str(multiline).lower()).csv(src)
    typed = type_by_suffix(raw)
    typed.repartition(files).write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)


# ---------------------------------------------------------------- compaction and re-filing

def compact(spark: SparkSession, src: str, dst: str, files: int, row_group_mb: int) -> DataFrame:
    """Rewrite a table's rows into at most ``files`` files with ``row_group_mb`` MB row groups.

    ``coalesce`` merges input splits without a shuffle; every row is kept.
    """
    df = spark.read.parquet(src)
    block = int(row_group_mb) * 1024 * 1024
    df.coalesce(files).write.mode("overwrite").option("parquet.block.size", block).parquet(dst)
    return spark.read.parquet(dst)


def event_time_parts(ts: str) -> list[Column]:
    """Zero-padded year, month, day and hour of a timestamp column."""
    c = F.col(ts)
    return [
        F.date_format(c, "yyyy").alias("year"),
        F.date_format(c, "MM").alias("month"),
        F.date_format(c, "dd").alias("day"),
        F.date_format(c, "HH").alias("hour"),
    ]


def arrival_hour() -> Column:
    """Arrival hour of a row from its zero-padded partition values."""
    text = F.concat_ws("-", "year", "month", "day")
    return F.try_to_timestamp(F.concat(text, F.lit(" "), F.col("hour")), F.lit("yyyy-MM-dd HH")).cast("timestamp_ntz")


def refile_by_event_time(df: DataFrame, ts: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows of arrival hours in ``[start, end)`` with partitions replaced by their event-time parts."""
    hour = arrival_hour()
    picked = df.filter((hour >= F.lit(start)) & (hour < F.lit(end)))
    keep = [c for c in df.columns if c not in ("year", "month", "day", "hour")]
    return picked.select(*keep, *event_time_parts(ts))


def write_by_event_time(df: DataFrame, ts: str, start: dt.datetime, end: dt.datetime, target: str) -> None:
    """Re-file the rows of ``[start, end)`` arrival hours; only the event-time partitions written are replaced."""
    overwrite_partitions(refile_by_event_time(df, ts, start, end), target, ["year", "month", "day", "hour"])


def path_segment(path_col: str, key: str) -> Column:
    """Value of a ``key=value`` segment of a path column (text up to the next '/'), NULL if missing."""
    c = F.col(path_col)
    pattern = f"(^|/){key}=([^/]*)"
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 2))


def refile_by_source_path(df: DataFrame, path_col: str) -> DataFrame:
    """Rows with year, month, day and hour recovered from the lineage path."""
    keep = [c for c in df.columns if c not in ("year", "month", "day", "hour")]
    return df.select(*keep, *[path_segment(path_col, k).alias(k) for k in ("year", "month", "day", "hour")])


def write_by_source_path(df: DataFrame, path_col: str, target: str) -> None:
    overwrite_partitions(refile_by_source_path(df, path_col), target, ["year", "month", "day", "hour"])
