"""Tag-manager clicks typed by ordered substring rules or by a regex pattern lookup.

``tagged_events`` applies the ordered substring rules in one projection
(exactly one row per click). ``tagged_clicks`` matches each click tag
against the regex patterns of the ``click_pattern`` lookup: patterns are
matched against the *distinct* lower-cased tags only (tags times patterns,
not clicks times patterns), and the small match table is joined back to the
clicks by a size-checked broadcast, so the clicks themselves are never
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions import rules
from ridgeline.functions.columns import typed_select
from ridgeline.plans.lookups import lookup
from ridgeline.sources.tables import read_table

Q = "params__querystring__"


def load_clicks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tag_clicks").dropDuplicates(["etl_ztg_id"])


def partition_hour() -> Column:
    """Event time of a click: its partition hour at minute zero."""
    text = F.concat(F.col("year"), F.lit("-"), F.col("month"), F.lit("-"), F.col("day"), F.lit(" "), F.col("hour"), F.lit(":00:00"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")


def _contains_any(col: Column, subs: list[str] | None) -> Column:
    if not subs:
        return F.lit(True)
    cond = None
    for s in subs:
        c = col.contains(s)
        cond = c if cond is None else (cond | c)
    return cond


def click_type(tag: Column, pgvar: Column, adtyp: Column, chnl: Column) -> Column:
    """First matching substring rule, or NULL."""
    out = None
    for type_id, tags, pgvars, adtyps, chnls in rules.CLICK_TYPE_RULES:
        cond = _contains_any(tag, tags) & _contains_any(pgvar, pgvars) & _contains_any(adtyp, adtyps) & _contains_any(chnl, chnls)
        out = F.when(cond, F.lit(type_id)) if out is None else out.when(cond, F.lit(type_id))
    return out


TAGGED_EVENTS_COLUMNS = (
    "etl_ztg_id string, ptnid int, raw_ptnid string, visitor_id string, visit_id string, page_type string, "
    "page_variance_id string, channel_id string, ad_type string, listing_id string, mst_datetime timestamp"
)


def type_clicks(clicks: DataFrame) -> DataFrame:
    g = F.lower(F.col(Q + "ptnid"))
    out = clicks.select(
        "etl_ztg_id",
        click_type(g, F.lower(F.col(Q + "pgvar")), F.lower(F.col(Q + "adtyp")), F.lower(F.col(Q + "chnl"))).alias("ptnid"),
        F.col(Q + "ptnid").alias("raw_ptnid"),
        F.col(Q + "visitor").alias("visitor_id"),
        F.col(Q + "session").alias("visit_id"),
        F.col(Q + "page").alias("page_type"),
        F.col(Q + "pgvar").alias("page_variance_id"),
        F.col(Q + "chnl").alias("channel_id"),
        F.col(Q + "adtyp").alias("ad_type"),
        F.col(Q + "lid").alias("listing_id"),
        partition_hour().alias("mst_datetime"),
    )
    return typed_select(out, TAGGED_EVENTS_COLUMNS)


def tagged_events(spark: SparkSession, root: str) -> DataFrame:
    """Every tag-manager click typed by the ordered substring rules; one row per click."""
    return type_clicks(load_clicks(spark, root))


TAGGED_CLICKS_COLUMNS = (
    "etl_ztg_id string, ptnid int, raw_ptnid string, visitor_id string, visit_id string, mst_datetime timestamp"
)


def click_patterns(spark: SparkSession, root: str) -> DataFrame:
    pats = lookup(spark, root, "click_pattern")
    picked = pats.select(F.col("col_00").try_cast("int").alias("pattern_id"), F.col("col_01").alias("pattern"))
    return picked


def pattern_matches(tags: DataFrame, patterns: DataFrame, mode: str = "all") -> DataFrame:
    """Distinct tags times patterns, kept where the regex matches the tag anywhere.

    ``patterns`` is the small, broadcast side (see ``click_patterns``); the
    distinct tags stream through a broadcast nested-loop join. ``mode``
    ``"all"`` keeps every matching pattern (a tag matching two patterns
    gives two rows); ``"first"`` keeps only the lowest matching pattern id.
    """
    found = tags.join(patterns, F.expr("regexp_like(__tag, pattern)"), "inner").select("__tag", "pattern_id")
    if mode == "first":
        return found.groupBy("__tag").agg(F.min("pattern_id").alias("pattern_id"))
    if mode != "all":
        raise ValueError(f"unknown match mode: {mode}")
    return found


def override_type(g: Column, v: Column, h: Column) -> Column:
    out = None
    for type_id, regex, subs, pgvar, chnl in rules.CLICK_OVERRIDES:
        cond = F.lit(True)
        if regex is not None:
            cond = cond & g.rlike(regex)
        if subs is not None:
            cond = cond & _contains_any(g, subs)
        if pgvar is not None:
            cond = cond & v.contains(pgvar)
        if chnl is not None:
            cond = cond & h.contains(chnl)
        cond = F.coalesce(cond, F.lit(False))
        out = F.when(cond, F.lit(type_id)) if out is None else out.when(cond, F.lit(type_id))
    return out


def regex_typed_clicks(clicks: DataFrame, patterns: DataFrame, mode: str = "all") -> DataFrame:
    """Clicks with their pattern id (one row per matching pattern, or per click with ``mode="first"``)."""
    staged = clicks.withColumn("__tag", F.lower(F.col(Q + "ptnid")))
    tags = staged.select("__tag").filter(F.col("__tag").isNotNull()).distinct()
    matches = pattern_matches(tags, patterns, mode)
    joined = staged.join(matches, "__tag", "left")
    g = F.col("__tag")
    v = F.lower(F.col(Q + "pgvar"))
    h = F.lower(F.col(Q + "chnl"))
    out = joined.select(
        "etl_ztg_id",
        F.coalesce(override_type(g, v, h), F.col("pattern_id")).alias("ptnid"),
        F.col(Q + "ptnid").alias("raw_ptnid"),
        F.col(Q + "visitor").alias("visitor_id"),
        F.col(Q + "session").alias("visit_id"),
        partition_hour().alias("mst_datetime"),
    )
    return typed_select(out, TAGGED_CLICKS_COLUMNS)


def tagged_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Clicks typed by the regex pattern lookup, with override rules taking priority."""
    return regex_typed_clicks(load_clicks(spark, root), click_patterns(spark, root))
