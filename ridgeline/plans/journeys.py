"""What visitors do across hits and visits: listings viewed together, and channels on the way to a lead."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions import rules
from ridgeline.functions.columns import typed_select
from ridgeline.operators.sequences import with_earlier
from ridgeline.plans import listings, web
from ridgeline.sources.tables import ensure_checkpoint_dir

# ---------------------------------------------------------------- listings viewed together

RELATED_COLUMNS = "listing_id string, related_listing_id string, rank int, shared_visits bigint, similarity double"
RELATED = 10
CRAWLER_SHARE = 0.05
LONG_VISIT = 1000


def pairs_in_visits(views: DataFrame, current: DataFrame) -> DataFrame:
    """``listing_id``, ``other`` (a current listing) and the number of visits that show both."""
    partners = views.join(current, "listing_id", "left_semi").groupBy("visit_id").agg(F.collect_list("listing_id").alias("others"))
    pairs = views.join(partners, "visit_id").select("listing_id", F.explode("others").alias("other"))
    return pairs.where("listing_id <> other").groupBy("listing_id", "other").agg(F.count("*").alias("shared_visits"))


def partners_in_long_visits(views: DataFrame, current: DataFrame, visits: DataFrame, top: int) -> tuple[DataFrame, DataFrame]:
    """The long visits of each listing, and the best partners that these visits alone can give it.

    Listings shown by the same long visits form a class. To each of them,
    another class's members are equally good partners but for their own number
    of visits, so only the ``top`` + 1 with the fewest can count.
    """
    ensure_checkpoint_dir(views.sparkSession)
    classes = views.groupBy("listing_id").agg(F.array_sort(F.collect_list("visit_id")).alias("long_visits")).checkpoint()
    best = Window.partitionBy("long_visits").orderBy("visits", "listing_id")
    members = classes.join(current, "listing_id", "left_semi").join(visits, "listing_id").withColumn("place", F.row_number().over(best)).where(F.col("place") <= top + 1)
    shown = classes.select("long_visits").distinct().withColumn("visit_id", F.explode("long_visits"))
    offered = members.select(F.col("long_visits").alias("theirs")).distinct().withColumn("visit_id", F.explode("theirs"))
    meeting = shown.join(offered, "visit_id").groupBy("long_visits", "theirs").agg(F.count("*").alias("shared_visits"))
    order = Window.partitionBy("long_visits").orderBy(F.desc("shared_visits"), "visits", "other")
    found = (
        meeting.join(members.select(F.col("long_visits").alias("theirs"), F.col("listing_id").alias("other"), "visits"), "theirs")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= top + 1)
    )
    return classes, classes.join(found, "long_visits").select("listing_id", "other", "shared_visits").where("listing_id <> other")


def related(views: DataFrame, current: DataFrame, top: int = RELATED, long_visit: int = LONG_VISIT) -> DataFrame:
    """For each listing, the ``top`` current listings that share most visits with it.

    ``views`` has distinct ``visit_id`` and ``listing_id``; ``current`` has
    ``listing_id``. Ties go to the greater similarity (shared visits over
    visits that show either), then to the smaller id.

    Visits with up to ``long_visit`` listings are counted pair by pair.
    A longer one would give more pairs than there are rows in the table. It
    adds to pairs that other visits found, and offers each listing only its
    best other partners, which leaves the result exact.
    """
    visits = views.groupBy("listing_id").agg(F.count("*").alias("visits"))
    long = views.groupBy("visit_id").agg(F.count("*").alias("listings")).where(F.col("listings") > long_visit).select("visit_id")
    pairs = pairs_in_visits(views.join(long, "visit_id", "left_anti"), current)
    classes, offered = partners_in_long_visits(views.join(long, "visit_id", "left_semi"), current, visits, top)
    theirs = classes.select(F.col("listing_id").alias("other"), F.col("long_visits").alias("other_visits"))
    both = F.coalesce(F.size(F.array_intersect("long_visits", "other_visits")), F.lit(0))
    pairs = pairs.join(classes, "listing_id", "left").join(theirs, "other", "left")
    pairs = pairs.select("listing_id", "other", (F.col("shared_visits") + F.when(F.col("long_visits").isNotNull() & F.col("other_visits").isNotNull(), both).otherwise(0)).alias("shared_visits"))
    pairs = pairs.union(offered).groupBy("listing_id", "other").agg(F.max("shared_visits").alias("shared_visits"))
    sized = pairs.join(visits, "listing_id").join(visits.select(F.col("listing_id").alias("other"), F.col("visits").alias("other_count")), "other")
    sized = sized.withColumn("either", F.expr("visits + other_count - shared_visits"))
    order = Window.partitionBy("listing_id").orderBy(F.desc("shared_visits"), "either", "other")
    ranked = sized.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("listing_id", F.col("other").alias("related_listing_id"), "rank", "shared_visits", (F.col("shared_visits") / F.col("either")).alias("similarity"))


def views_of_people(hits: DataFrame) -> DataFrame:
    """Distinct ``visit_id`` and ``listing_id`` of page views, without visitors that make 5 % of all hits."""
    ensure_checkpoint_dir(hits.sparkSession)
    listing = F.when(web.is_page_view() & (F.col("persist_listing_id") != ""), F.col("persist_listing_id")).alias("listing_id")
    seen = hits.select("visitor_id", "visit_id", listing).groupBy("visitor_id", "visit_id", "listing_id").agg(F.count("*").alias("hits")).checkpoint()
    total = seen.agg(F.sum("hits")).first()[0] or 0
    crawlers = seen.groupBy("visitor_id").agg(F.sum("hits").alias("hits")).where(F.col("hits") >= CRAWLER_SHARE * total)
    return seen.where("listing_id is not null").join(crawlers, "visitor_id", "left_anti").select("visit_id", "listing_id")


def related_listings(spark: SparkSession, root: str) -> DataFrame:
    """For each viewed listing, the ten current listings most often seen in the same visits."""
    hits = web.with_event_flags(web.with_keys(web.load_valid_hits(spark, root, web.KEYS, web.EVENTS)))
    current = listings.listings_latest_build(spark, root).select("listing_id").distinct()
    return typed_select(related(views_of_people(hits), current), RELATED_COLUMNS)


# ---------------------------------------------------------------- channels on the way to a lead

CHANNEL_PATH_COLUMNS = "marketing_channel string, visits bigint, removal_effect double, attributed_leads double"
START, LEAD, NONE = "start", "lead", "none"


def visits_with_channel(hits: DataFrame) -> DataFrame:
    """One row per visit: visitor, start, the channel of its first hit, and whether it led to a lead."""
    lead = reduce(lambda a, b: a | b, [F.col(flag) == "y" for flag in rules.LEAD_FLAGS])
    return hits.groupBy("visitor_id", "visit_id").agg(
        F.min("mst_datetime").alias("start"),
        F.min_by("marketing_channel", F.struct("mst_datetime", "etl_ztg_id")).alias("channel"),
        F.max(lead).alias("converts"),
    )


def channel_moves(visits: DataFrame) -> DataFrame:
    """How often visitors' paths move from one state to the next.

    A path starts with a visitor's first visit or the one after a lead, moves
    through the channels of its visits, and ends in a lead or, with the
    visitor's last visit, without one. States are structs of a kind and a
    channel, so that no channel's name can be taken for an end.
    """
    day = visits.withColumn("day", F.coalesce(F.to_date("start"), F.lit("0001-01-01").cast("date")))
    known = day.withColumn("visit", F.struct("channel", "converts"))
    steps = with_earlier(known, "visitor_id", "day", ["start", "visit_id"], latest=["visit"])
    last = visits.groupBy("visitor_id").agg(F.max(F.struct("start", "visit_id")).alias("last"))

    def state(kind, channel=None):
        return F.struct(F.lit(kind).alias("kind"), (F.lit(None).cast("string") if channel is None else F.col(channel)).alias("channel"))

    fresh = F.col("earlier_visit").isNull() | F.col("earlier_visit.converts")
    into = steps.select(F.when(fresh, state(START)).otherwise(state("channel", "earlier_visit.channel")).alias("origin"), state("channel", "channel").alias("target"))
    won = visits.where("converts").select(state("channel", "channel"), state(LEAD))
    ends = last.select("visitor_id", F.col("last.visit_id").alias("visit_id"))
    lost = visits.where("not converts").join(ends, ["visitor_id", "visit_id"], "left_semi").select(state("channel", "channel"), state(NONE))
    return into.union(won).union(lost).groupBy("origin", "target").agg(F.count("*").alias("moves"))


def lead_chance(moves: dict[tuple, dict[tuple, int]], removed: tuple | None = None) -> float:
    """Probability that a path reaches a lead, if moves into the state ``removed`` lead nowhere."""
    states = list(moves)
    place = {state: i for i, state in enumerate(states)}
    matrix, leads = np.eye(len(states)), np.zeros(len(states))
    for state, targets in moves.items():
        total = sum(targets.values())
        for target, count in targets.items():
            if target[0] == LEAD:
                leads[place[state]] += count / total
            elif target[0] != NONE and target != removed:
                matrix[place[state], place[target]] -= count / total
    return float(np.linalg.solve(matrix, leads)[place[START, None]])


def credit_channels(moves: dict[tuple, dict[tuple, int]]) -> dict[str | None, tuple[int, float, float]]:
    """For each channel its visits, the share of leads lost without it, and the leads credited to it."""
    channels = {state: sum(targets.values()) for state, targets in moves.items() if state[0] == "channel"}
    leads = sum(count for targets in moves.values() for target, count in targets.items() if target[0] == LEAD)
    if not leads:
        return {channel: (visits, 0.0, 0.0) for (_, channel), visits in channels.items()}
    chance = lead_chance(moves)
    effects = {state: 1 - lead_chance(moves, state) / chance for state in channels}
    total = sum(effects.values())
    return {state[1]: (visits, effects[state], leads * effects[state] / total) for state, visits in channels.items()}


def channel_path_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Leads credited to the channels on visitors' paths, by what would be lost without each.

    Spark counts the moves. The driver gets one row per pair of channels,
    of which there are as many as the fixed list of channels allows.
    """
    hits = web.with_event_flags(web.with_channels(web.with_keys(web.load_valid_hits(spark, root, web.KEYS, web.CHANNELS, web.EVENTS))))
    moves: dict[tuple, dict[tuple, int]] = {}
    for origin, target, count in channel_moves(visits_with_channel(hits)).collect():
        moves.setdefault(tuple(origin), {})[tuple(target)] = count
    rows = [(channel, *credit) for channel, credit in credit_channels(moves).items()]
    return spark.createDataFrame(rows, CHANNEL_PATH_COLUMNS)
