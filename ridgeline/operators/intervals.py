"""Points matched with the intervals that hold them, without pairing every point with every interval.

Most keys have few points and intervals, which are joined on the key alone.
For the others, time is cut into a tree of ranges: each range of one level is
four ranges of the level below. An interval is the union of a few dozen such
ranges, and a point lies in one range per level, so both meet in an ordinary
equality join. Before it, all intervals of one range shrink to the one that
wins there. A key with very many intervals or points is thus spread over many
ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = 20  # 4^20 positions: over 30,000 years of seconds
FEW = 1000  # points and intervals of a key that are compared pair by pair


def highest_cover(points: DataFrame, intervals: DataFrame, key: str) -> DataFrame:
    """The greatest ``value`` among the intervals that hold each point.

    ``points`` has ``key`` and ``at``; ``intervals`` has ``key``, ``start``,
    ``end`` (exclusive) and ``value``. Positions are whole numbers from 0 to
    4^20 - 1. Returns ``key``, ``at`` and ``value``, once per distinct point
    that any interval holds. Null keys, positions and values match nothing,
    and intervals that end before they start hold nothing.
    """
    points = points.select(key, "at").distinct()
    rows = points.select(key, F.lit(1).alias("point")).unionAll(intervals.select(key, F.lit(0)))
    crowded = rows.groupBy(key).agg(F.count("*").alias("rows"), F.max("point").alias("point")).where(f"rows > {FEW} and point = 1").select(key)
    pairs = points.join(crowded, key, "left_anti").join(intervals, key).where("start <= at and at < end")
    few = pairs.groupBy(key, "at").agg(F.max("value").alias("value"))
    return few.unionAll(_cover_by_ranges(points.join(crowded, key, "left_semi"), intervals.join(crowded, key, "left_semi"), key))


def _cover_by_ranges(points: DataFrame, intervals: DataFrame, key: str) -> DataFrame:
    """``highest_cover`` of distinct points, by the ranges of time that intervals and points share."""
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))
    ranges = (
        intervals.select(key, "start", "end", "value", levels.alias("level"))
        .withColumn("low", F.expr("shiftright(start + shiftleft(1L, 2 * level) - 1, 2 * level)"))
        .withColumn("high", F.expr("shiftright(end, 2 * level)"))
        .where("low < high")
        # whole ranges of the next level up are left to that level
        .withColumn("left", F.expr("least(high, shiftleft(shiftright(low + 3, 2), 2))"))
        .withColumn("right", F.expr("greatest(left, shiftleft(shiftright(high, 2), 2))"))
        .withColumn("range", F.expr("explode(concat(if(low < left, sequence(low, left - 1), array()), if(right < high, sequence(right, high - 1), array())))"))
    )
    best = ranges.groupBy(key, "level", "range").agg(F.max("value").alias("value"))
    places = points.select(key, "at", levels.alias("level")).withColumn("range", F.expr("shiftright(at, 2 * level)"))
    return places.join(best, [key, "level", "range"]).groupBy(key, "at").agg(F.max("value").alias("value"))
