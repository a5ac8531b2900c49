"""Structured Streaming versions of the clickstream and lead jobs.

Feeds arrive as Parquet files in arrival order. Every job reads its folder
as a file stream (by default one file per trigger, so each micro-batch is one
arrival slice), sets a watermark on event time that covers the feed's lateness
bound (rows arrive up to 48 hours late), drops re-delivered ids within the
watermark, and aggregates in append mode: a window is emitted once the
watermark has passed it, and its state is dropped then. State lives in the
query's checkpoint folder, so a restart neither loses nor double-counts
rows. Exact distinct counts are chained aggregations (first per window and
visitor, then per window), never unbounded sets in state.

``run_to_end`` drives a query over everything available and stops; a feed
that must close all its windows at the end appends one end-of-input row
far in the future (``END_OF_INPUT``), whose own group never closes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.plans import app, leads, web
from ridgeline.plans.incremental import load_lead_batch
from ridgeline.sources import writers

LATENESS = "48 hours"
# Sessions merge when their windows touch, so hits exactly 30 minutes apart share a session
# and any longer gap opens a new one.
SESSION_GAP = "30 minutes"
STATE_PARTITIONS = 12
FILE_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"
# Where files lie on a local or mounted disk, Spark's default starts several shell commands for every state file.
# This one does not, and replaces files by a rename just the same.
DISK_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
END_OF_INPUT = dt.datetime(9999, 1, 1)
END_OF_INPUT_ID = "__end_of_input__"


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, files: int = 1) -> DataFrame:
    """A Parquet folder read as a stream, up to ``files`` files per micro-batch in arrival order.

    More files per batch catch up on a backlog sooner, since each batch has a
    fixed cost; state then holds the ids of a whole batch besides the lateness bound.
    """
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files).parquet(folder)


def event_time(col: str | Column) -> Column:
    """Wall-clock event time as a timestamp whose windows align to wall-clock hours and days."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_utc_timestamp(c.cast("timestamp"), F.current_timezone())


def query_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    """Settings under which a query with this checkpoint folder writes its state fast; a file manager set already stays."""
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), STATE_PARTITIONS)
    settings = {"spark.sql.shuffle.partitions": str(partitions)}
    store, _ = writers.hadoop_path(spark, checkpoint)
    if store.getScheme() == "file" and spark.conf.get(FILE_MANAGER, None) is None:
        settings[FILE_MANAGER] = DISK_FILE_MANAGER
    return settings


def run_to_end(df: DataFrame, sink: str, checkpoint: str, mode: str = "append", lookups: Sequence[DataFrame] = ()) -> None:
    """Run a streaming query over all available input into a Parquet sink, then stop.

    A new checkpoint has ``STATE_PARTITIONS`` state partitions at most: each
    writes its own files in every batch, however few rows changed. A query
    takes its settings when it starts, so the session's are put back at once.
    The ``lookups`` that ``df`` joins are computed once for the whole run and
    released at its end; others are computed again in every micro-batch.
    """
    writer = (
        df.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode(mode)
        .trigger(availableNow=True)
    )
    kept = [lookup.persist() for lookup in lookups if not lookup.is_cached]
    conf = df.sparkSession.conf
    settings = query_settings(df.sparkSession, checkpoint)
    before = {name: conf.get(name, None) for name in settings}
    for name, value in settings.items():
        conf.set(name, value)
    try:
        try:
            q = writer.start()
        finally:
            for name, value in before.items():
                conf.unset(name) if value is None else conf.set(name, value)
        q.awaitTermination()
    finally:
        for lookup in kept:
            lookup.unpersist()


# ---------------------------------------------------------------- web hits

def deduped_hits(stream: DataFrame) -> DataFrame:
    """Hits with an event-time watermark, each ``etl_ztg_id`` once within the lateness bound."""
    return (
        stream.withColumn("__ev", event_time("post_cust_hit_datetime_mst"))
        .withWatermark("__ev", LATENESS)
        .dropDuplicatesWithinWatermark(["etl_ztg_id"])
    )


def hit_dedupe_stream(stream: DataFrame) -> DataFrame:
    """Each hit once: the stream form of removing re-delivered copies."""
    return deduped_hits(stream).filter(F.col("etl_ztg_id") != END_OF_INPUT_ID).select(
        "etl_ztg_id", F.col("post_cust_hit_datetime_mst").cast("timestamp").alias("post_cust_hit_datetime_mst"),
        "year", "month", "day", "hour",
    )


def valid_page_views(stream: DataFrame) -> DataFrame:
    hits = deduped_hits(stream.filter(web.is_valid_hit() | (F.col("etl_ztg_id") == END_OF_INPUT_ID)))
    hits = web.with_keys(hits)
    return hits.filter(web.is_page_view())


def hourly_page_views_stream(stream: DataFrame) -> DataFrame:
    """Valid page views per event hour and site section, with exact distinct visitors."""
    pv = web.with_page_classes(valid_page_views(stream))
    per_visitor = pv.groupBy(F.window("__ev", "1 hour").alias("w"), "site_section", "visitor_id").agg(
        F.count(F.lit(1)).alias("pv")
    )
    per_hour = per_visitor.groupBy("w", "site_section").agg(
        F.sum("pv").alias("page_view_count"),
        F.count("visitor_id").alias("distinct_visitors"),
    )
    return per_hour.select(
        F.from_utc_timestamp(F.col("w.start"), F.current_timezone()).alias("window_start"),
        "site_section",
        "page_view_count",
        "distinct_visitors",
    )


def session_stream(stream: DataFrame) -> DataFrame:
    """Each visitor's valid hits cut into sessions at gaps of more than 30 minutes."""
    hits = deduped_hits(stream.filter(web.is_valid_hit() | (F.col("etl_ztg_id") == END_OF_INPUT_ID)))
    hits = web.with_keys(hits).filter(F.col("visitor_id").isNotNull())
    sessions = hits.groupBy("visitor_id", F.session_window("__ev", SESSION_GAP).alias("s")).agg(
        F.min("post_cust_hit_datetime_mst").alias("session_start"),
        F.max("post_cust_hit_datetime_mst").alias("session_end"),
        F.count(F.lit(1)).alias("hit_count"),
        F.count_if(F.coalesce(web.is_page_view(), F.lit(False))).alias("page_view_count"),
    )
    return sessions.select(
        "visitor_id",
        F.col("session_start").cast("timestamp").alias("session_start"),
        F.col("session_end").cast("timestamp").alias("session_end"),
        "hit_count",
        "page_view_count",
    )


def visit_summary_stream(stream: DataFrame, device_lookup: DataFrame, cal: DataFrame) -> DataFrame:
    """Per visit, experience, device and day: first and last hit and hit count, late hits included."""
    hits = deduped_hits(stream.filter(web.is_valid_hit() | (F.col("etl_ztg_id") == END_OF_INPUT_ID)))
    hits = web.with_platform(web.with_keys(hits), device_lookup)
    agg = hits.groupBy(
        "visit_id", "experience_type", "device_type", F.window("__ev", "1 day").alias("d")
    ).agg(
        F.min("mst_datetime").alias("visit_start_time"),
        F.max("mst_datetime").alias("visit_end_time"),
        F.count(F.lit(1)).alias("event_count"),
    )
    agg = agg.withColumn("visit_date", F.to_date("visit_start_time"))
    joined = agg.join(F.broadcast(cal.select("cal_date")), F.col("visit_date") == F.col("cal_date"), "inner")
    return joined.select(
        "visit_id",
        "experience_type",
        "device_type",
        "visit_date",
        F.col("visit_start_time").cast("timestamp").alias("visit_start_time"),
        F.col("visit_end_time").cast("timestamp").alias("visit_end_time"),
        "event_count",
    )


# ---------------------------------------------------------------- app beacons

def impressions_hourly_stream(stream: DataFrame) -> DataFrame:
    """Listing impressions per listing and event hour, with exact distinct visitors."""
    b = stream.withColumn("__ev", event_time(app.local_time(app.q("tm"))))
    b = b.filter(F.col("__ev").isNotNull()).withWatermark("__ev", LATENESS).dropDuplicatesWithinWatermark(["etl_ztg_id"])
    b = app.classify_beacons(b).withColumnRenamed("listing_id", "__beacon_listing")
    imps = app.unpack_impressions(b, carry=["__ev", "visitor_id"]).filter(F.col("listing_id").isNotNull())
    per_visitor = imps.groupBy("listing_id", F.window("__ev", "1 hour").alias("w"), "visitor_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_hour = per_visitor.groupBy("listing_id", "w").agg(
        F.sum("n").alias("impression_count"), F.count("visitor_id").alias("distinct_visitors")
    )
    return per_hour.select(
        "listing_id",
        F.from_utc_timestamp(F.col("w.start"), F.current_timezone()).alias("window_start"),
        "impression_count",
        "distinct_visitors",
    )


# ---------------------------------------------------------------- leads

def lead_upsert_batch(target: str):
    """``foreachBatch`` handler: merge a micro-batch of raw leads into the target, per identity."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.limit(1).count() == 0:
            return
        parts = [tuple(r) for r in batch.select("year", "month", "day").distinct().collect()]
        load_lead_batch(spark, batch, target, parts)

    return handle


def run_lead_upserts(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Upsert the current row per lead identity as raw leads stream in; restartable from the checkpoint."""
    q = (
        stream.writeStream.foreachBatch(lead_upsert_batch(target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def published_leads(spark: SparkSession, target: str) -> DataFrame:
    return leads.publish_leads(spark.read.parquet(target).withColumn("mstleadsubmitdate", F.col("mstleadsubmitdate").cast("string")))


__all__ = [
    "END_OF_INPUT",
    "END_OF_INPUT_ID",
    "file_stream",
    "hit_dedupe_stream",
    "hourly_page_views_stream",
    "impressions_hourly_stream",
    "published_leads",
    "run_lead_upserts",
    "run_to_end",
    "session_stream",
    "visit_summary_stream",
]
