"""Data-quality checks and the configuration-driven refresh job."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ridgeline.functions.columns import typed_select
from ridgeline.plans import web
from ridgeline.plans.incremental import FEEDS, on_days, source_day
from ridgeline.plans.lookups import calendar
from ridgeline.sources import writers
from ridgeline.sources.tables import fresh_dir, read_table

REPORT_TODAY = dt.date(2026, 4, 1)
REPORT_FIRST = dt.date(2026, 3, 1)

COMPLETENESS_COLUMNS = "feed string, day date, hour_count bigint, row_count bigint, complete boolean"


def report_days(spark: SparkSession, root: str, first: dt.date, today: dt.date) -> DataFrame:
    """Calendar days from ``first`` to the day before yesterday, with gaps in the calendar filled."""
    last = today - dt.timedelta(days=2)
    cal = calendar(spark, root).select(F.col("cal_date").alias("day"))
    cal = cal.filter(F.col("day").between(F.lit(first), F.lit(last)))
    span = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    return cal.unionByName(span).distinct()


def completeness(spark: SparkSession, root: str, first: dt.date, today: dt.date) -> DataFrame:
    days = report_days(spark, root, first, today)
    frames = []
    for feed in FEEDS:
        raw = read_table(spark, root, feed)
        per = raw.groupBy(F.to_date(source_day(), "yyyyMMdd").alias("__d")).agg(
            F.count_distinct("hour").alias("hour_count"), F.count(F.lit(1)).alias("row_count")
        )
        rows = days.join(per, F.col("day") == F.col("__d"), "left").select(
            F.lit(feed).alias("feed"),
            "day",
            F.coalesce("hour_count", F.lit(0)).alias("hour_count"),
            F.coalesce("row_count", F.lit(0)).alias("row_count"),
        )
        frames.append(rows)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    out = out.withColumn("complete", F.col("hour_count") == 24)
    return typed_select(out, COMPLETENESS_COLUMNS)


def hourly_completeness_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and day (2026-03-01 to the day before yesterday of 2026-04-01): hours and rows arrived."""
    return completeness(spark, root, REPORT_FIRST, REPORT_TODAY)


PROFILE_COLUMNS = (
    "event_date string, column_name string, row_count bigint, null_count bigint, blank_count bigint, "
    "distinct_count bigint, max_length int"
)
FILING = ["year", "month", "day", "hour"]
SKETCH_BITS = 14  # a standard error of 0.8 % beyond about 1,500 values, and exact up to there


def profile_columns(df: DataFrame, group: Column, skipped: list[str]) -> DataFrame:
    """One row per group and column: rows, NULLs, blanks, distinct values and the longest text.

    All columns are profiled in one scan. Distinct values are counted with
    sketches that tasks merge, over 64-bit hashes, so a value's type and
    length don't matter.
    """
    measures = []
    for field in df.schema.fields:
        if field.name in skipped:
            continue
        column, text = F.col(f"`{field.name}`"), isinstance(field.dataType, StringType)
        measures.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count_if(column.isNull()).alias("null_count"),
                (F.count_if(F.trim(column) == "") if text else F.lit(0).cast("long")).alias("blank_count"),
                F.hll_sketch_estimate(F.hll_sketch_agg(F.when(column.isNotNull(), F.xxhash64(column)), SKETCH_BITS)).alias("distinct_count"),
                (F.max(F.char_length(column)) if text else F.lit(None).cast("int")).alias("max_length"),
            )
        )
    per_group = df.groupBy(group.alias("event_date")).agg(F.count("*").alias("row_count"), F.array(*measures).alias("columns"))
    return per_group.select("event_date", "row_count", F.inline("columns"))


def hit_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every column of the web hit feed per source day, as delivered."""
    return typed_select(profile_columns(read_table(spark, root, "web_hits"), source_day(), FILING), PROFILE_COLUMNS)


AUDIT_DATE = dt.date(2026, 3, 15)
AUDIT_WINDOW_DAYS = 2
RECONCILE_COLUMNS = (
    "etl_source_filename string, file_hour string, raw_count bigint, processed_count bigint, raw_gap double, "
    "processed_gap double"
)


def reconcile(raw: DataFrame, audit_date: dt.date, window_days: int) -> DataFrame:
    """Per raw source file: well-formed raw rows against processed (valid, once-each) rows."""
    days = [(audit_date + dt.timedelta(days=i)).strftime("%Y%m%d") for i in range(-window_days, window_days + 1)]
    window = raw.filter(on_days(days))
    well = F.col("etl_ztg_id").isNotNull() & F.col("post_cust_hit_datetime_mst").isNotNull()
    raw_counts = window.groupBy("etl_source_filename").agg(
        F.first("hour", ignorenulls=True).alias("file_hour"),
        F.count_if(well).alias("raw_count"),
    )
    processed = web.valid_hits(window).groupBy(F.col("etl_source_filename").alias("__f")).agg(
        F.count(F.lit(1)).alias("processed_count")
    )
    out = raw_counts.join(processed, F.col("etl_source_filename") == F.col("__f"), "left").withColumn(
        "processed_count", F.coalesce("processed_count", F.lit(0))
    )
    gap = (F.col("raw_count") - F.col("processed_count")).cast("double")
    out = out.withColumn("raw_gap", F.try_divide(gap, F.col("raw_count").cast("double"))).withColumn(
        "processed_gap", F.when(F.col("processed_count") > 0, gap / F.col("processed_count"))
    )
    return typed_select(out, RECONCILE_COLUMNS)


def reconcile_raw_to_processed(spark: SparkSession, root: str) -> DataFrame:
    """Raw against processed web-hit rows per source file, two days either side of 2026-03-15."""
    return reconcile(read_table(spark, root, "web_hits"), AUDIT_DATE, AUDIT_WINDOW_DAYS)


# ---------------------------------------------------------------- configured refresh

@dataclass
class RefreshJob:
    """A configured job: sources bound as views, parameterised statements run in order, one target."""

    sources: dict[str, str]
    statements: list[str]
    params: dict[str, object] = field(default_factory=dict)
    partition_by: list[str] = field(default_factory=list)


def run_refresh(spark: SparkSession, root: str, job: RefreshJob, target: str) -> DataFrame:
    """Register each source table as a view, run the statements, write the last result to ``target``.

    Statements before the last may create further temporary views; values
    are bound as named SQL parameters, never pasted into the text.
    """
    for view, table in job.sources.items():
        read_table(spark, root, table).createOrReplaceTempView(view)
    result = None
    for text in job.statements:
        result = spark.sql(text, args=job.params or None)
    if result is None:
        raise ValueError("a refresh job needs at least one statement")
    writers.write_table(result, target, "overwrite", job.partition_by or None)
    return spark.read.parquet(target)


# Daily page views per site section from valid web hits.
PAGE_VIEWS_BY_SECTION = RefreshJob(
    sources={"raw_hits": "web_hits"},
    statements=[
        """
        CREATE OR REPLACE TEMPORARY VIEW valid_page_views AS
        SELECT DISTINCT etl_ztg_id, post_cust_hit_datetime_mst, post_visid_high, post_visid_low, post_channel
        FROM raw_hits
        WHERE exclude_hit = :valid_flag AND hit_source IN ('1', '2') AND trim(lower(post_page_event)) = '0'
        """,
        """
        SELECT to_date(post_cust_hit_datetime_mst) AS visit_date,
               coalesce(lower(trim(post_channel)), '') AS channel,
               count(*) AS page_views,
               count(DISTINCT concat(post_visid_high, '-', post_visid_low)) AS visitors
        FROM valid_page_views
        WHERE to_date(post_cust_hit_datetime_mst) >= :first_day
        GROUP BY 1, 2
        """,
    ],
    params={"valid_flag": "0", "first_day": dt.date(2026, 3, 1)},
)


def config_driven_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the configured page-views-by-section job into a fresh target and read it back."""
    return run_refresh(spark, root, PAGE_VIEWS_BY_SECTION, fresh_dir(spark, "refresh"))
