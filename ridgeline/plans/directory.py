"""Agents to show to home seekers, by postal code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions.columns import strict_concat, typed_select
from ridgeline.operators.versions import latest_per_key
from ridgeline.plans import listings
from ridgeline.plans.profiles import PROFILE_ORDER
from ridgeline.sources.tables import read_table

DIRECTORY_COLUMNS = "postal_code string, fulfillment_id string, rank int, full_name string, average_rating double, live_listings bigint"


def live_homes(current: DataFrame) -> DataFrame:
    """Displayed homes for sale or rent: ``listing_id``, ``postal_code`` and the agent's ``mls_set_id``."""
    live = (F.col("is_displayed") == "y") & F.trim("listing_status").isin("for sale", "for rent")
    return current.where(live).select("listing_id", F.col("listing_postal_code").alias("postal_code"), F.col("listing_agent_mls_set_id").alias("mls_set_id"))


def directory(agents: DataFrame, homes: DataFrame) -> DataFrame:
    """Agents of each postal code that they name or have a live home in, best first.

    ``agents`` has one profile document per ``fulfillment_id``, ``homes`` the
    columns of ``live_homes``. Most live homes come first, then the best
    rating (none and NaN last), then the smallest id. An agent with several
    memberships counts each home once; agents can share a home.
    """
    ids = F.transform("mls", lambda m: F.upper(strict_concat(m["type"], m["abbreviation"], m["member_id"], sep="-")))
    members = agents.select("fulfillment_id", F.explode(F.array_distinct(ids)).alias("mls_set_id"))
    owned = members.join(homes, "mls_set_id").select("fulfillment_id", "postal_code", "listing_id").distinct()
    named = agents.select("fulfillment_id", F.explode("zips").alias("postal_code"), F.lit(None).cast("string").alias("listing_id"))
    served = owned.union(named).where("postal_code <> ''").groupBy("postal_code", "fulfillment_id").agg(F.count("listing_id").alias("live_listings"))
    best = Window.partitionBy("postal_code").orderBy(F.desc("live_listings"), F.desc_nulls_last(F.nanvl("average_rating", F.lit(None).cast("double"))), "fulfillment_id")
    return served.join(agents.select("fulfillment_id", "full_name", "average_rating"), "fulfillment_id").withColumn("rank", F.row_number().over(best))


def agent_directory(spark: SparkSession, root: str) -> DataFrame:
    """For each postal code, the agents ranked by their homes on the market there and their rating."""
    documents = read_table(spark, root, "profile_documents").select("fulfillment_id", "full_name", "average_rating", "zips", "mls", "meta__last_update_date_mst", "etl_create_date", "etl_ztg_id")
    agents = latest_per_key(documents, ["fulfillment_id"], PROFILE_ORDER)
    return typed_select(directory(agents, live_homes(listings.listings_latest_build(spark, root))), DIRECTORY_COLUMNS)
