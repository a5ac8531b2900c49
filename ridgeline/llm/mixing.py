"""Mixing sources to target weights by hash thresholds.

Every document has a fixed pseudo-random place in its source. A source that
needs part of its documents takes those up to a threshold, found from word
counts per source and hash bucket: whole buckets are taken while they fit,
and only the bucket at the boundary is divided further. A document at the
boundary that is too long is passed over, and the search goes on behind it
among those that still fit, until none does. Nothing is sorted, and only
bucket sums are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.llm.store import written

BITS, LEVELS = 12, 5  # places of 60 bits, so that no two documents share one


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    Sources in code-point order, null last, weigh ``weights`` in turn and
    share the words of all documents. A target stops at ``most`` times its
    source's size and the excess is shared among the others by weight.
    That settles at one level per unit of weight, reached where the sources
    with the least room per weight are full. One row per source meets in a
    single task here, never the documents.
    """
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), turn % len(weights)).cast("double")
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everyone) - F.coalesce(F.sum(F.col("source_size") * most).over(before), F.lit(0))) / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    return (
        sums.withColumn("weight", weight)
        .withColumn("room", F.col("source_size") * most / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(everyone))
        .select("source", "source_size", F.least(F.col("source_size") * F.lit(float(most)), F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has ``doc_id`` (unique, not null), ``text`` and ``source``;
    other columns are ignored. Returns ``doc_id``, ``size`` (its words),
    ``source_size``, ``target`` (of its source), ``taken`` (words, repeats
    counted) and ``copies``. Documents are taken whole, up to ``most``
    times. A document too long for what its source still needs is passed
    over for shorter ones behind it, so in the end no source has a document
    left that would fit. Null and blank texts have size 0;
    a null source is a source of its own. Reruns give the same result.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("string")), 64 - BITS * LEVELS)
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), place.alias("place")), "sized")
    key = F.struct("source")  # equal for two null sources
    sources = source_targets(sized, weights, most).withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    need = F.col("target") - F.col("whole") * F.col("source_size")
    sources = sources.select(key.alias("key"), "source_size", "target", "whole", need.alias("need"), F.lit(0).cast("long").alias("edge"), F.expr("array()").cast("array<struct<low:long,high:long,longest:double>>").alias("ranges"))
    sources = written(sources, "sources")
    sized = sized.withColumn("key", key).drop("source")
    rest, longest = sized, F.lit(float("inf"))
    while not rest.isEmpty():
        sources = sources.withColumn("low", F.col("edge")).withColumn("longest", longest).withColumn("end", F.lit(1 << BITS * LEVELS))
        for level in reversed(range(LEVELS)):
            inside = rest.join(sources.select("key", "edge", "end"), "key").where("place >= edge and place < end")
            sums = inside.groupBy("key", F.shiftright("place", BITS * level).alias("bucket")).agg(F.sum("size").alias("words"), F.min("place").alias("first"), F.max("place").alias("last"))
            sums = sums.withColumn("words", F.sum("words").over(Window.partitionBy("key").orderBy("bucket"))).join(sources.select("key", "need"), "key")
            fit = F.col("words") <= F.col("need")
            found = sums.groupBy("key").agg(F.max(F.when(fit, F.col("words"))).alias("got"), F.min(F.when(~fit, F.struct("bucket", "first", "last"))).alias("boundary"))
            sources = sources.join(found, "key", "left").select(
                "key", "source_size", "target", "whole", "ranges", "low", "longest",
                (F.col("need") - F.coalesce("got", F.lit(0))).alias("need"),
                F.coalesce("boundary.first", "end").alias("edge"),
                F.coalesce(F.col("boundary.last") + 1, "end").alias("end"),
            )
            sources = written(sources, "sources")
            if sources.where("end > edge + 1").isEmpty():  # one document at every boundary
                break
        sources = sources.withColumn("ranges", F.concat("ranges", F.array(F.struct("low", F.col("edge").alias("high"), "longest"))))
        sources = sources.withColumn("edge", F.col("edge") + 1)  # behind the document that is too long
        rest = rest.join(sources.select("key", "edge", "need"), "key").where("place >= edge and size <= need")
        rest, longest = written(rest.select("key", "size", "place"), "rest"), F.col("need")
    chosen = F.exists("ranges", lambda r: (F.col("place") >= r.low) & (F.col("place") < r.high) & (F.col("size") <= r.longest))
    out = sized.join(sources, "key").withColumn("copies", F.col("whole") + F.when(chosen & (F.col("whole") < most), 1).otherwise(0))
    return out.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), F.col("copies").cast("int").alias("copies"))
