"""Re-filing jobs: move rows to the partitions of their event time or lineage path."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.sources import readers, writers
from ridgeline.sources.tables import fresh_dir, read_table

PARTS = ["year", "month", "day", "hour"]
REFILE_START = dt.datetime(2026, 3, 10)
REFILE_END = dt.datetime(2026, 3, 12)


def _read_back(spark: SparkSession, target: str) -> DataFrame:
    schema = readers.partition_schema_as_text(spark, target, PARTS)
    return spark.read.schema(schema).parquet(target)


def repartition_by_event_time(
    spark: SparkSession, root: str, start: dt.datetime = REFILE_START, end: dt.datetime = REFILE_END
) -> DataFrame:
    """Re-file web hits of arrival hours in [start, end) by event year, month, day and hour; read back."""
    target = fresh_dir(spark, "event-time")
    writers.write_by_event_time(read_table(spark, root, "web_hits"), "post_cust_hit_datetime_mst", start, end, target)
    back = _read_back(spark, target)
    return back.select(
        "etl_ztg_id", F.col("post_cust_hit_datetime_mst").cast("timestamp").alias("post_cust_hit_datetime_mst"), *PARTS
    )


def repartition_by_source_path(spark: SparkSession, root: str) -> DataFrame:
    """Re-file web hits by the year/month/day/hour segments of their lineage path; read back."""
    target = fresh_dir(spark, "source-path")
    hits = read_table(spark, root, "web_hits").select("etl_ztg_id", "etl_source_filename", *PARTS)
    writers.write_by_source_path(hits, "etl_source_filename", target)
    return _read_back(spark, target).select("etl_ztg_id", "etl_source_filename", *PARTS)
