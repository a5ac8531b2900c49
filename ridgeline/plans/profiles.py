"""Agent profiles as of a date, with their lists of contacts and memberships folded into columns.

A document holds its e-mails, phones, pages and memberships as nested lists,
so each is folded inside its own row, without a join. Several primary
memberships give several output rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.columns import strict_concat, typed_select, yn
from ridgeline.operators.versions import desc, latest_as_of
from ridgeline.plans.customers import cutoff_of
from ridgeline.sources.tables import read_table

SNAPSHOT = dt.date(2026, 3, 1)

# E-mail and phone types that become columns.
EMAIL_TYPES = {"Showcase Lead Routing": "showcase_lead_routing", "My/Your Contact": "my_your_contact", "FAR Profile": "far_profile"}
PHONE_TYPES = {
    "Mobile": "mobile",
    "Office": "office",
    "Fax": "fax",
    "Toll Free": "toll_free",
    "Home Office": "home_office",
    "Other": "other",
    "Home": "home",
}

AGENT_PROFILE_COLUMNS = (
    "snapshot_date date, fulfillment_id string, full_name string, role string, has_bio string, has_slogan string, "
    + ", ".join(f"email_{name} string" for name in EMAIL_TYPES.values())
    + ", "
    + ", ".join(f"phone_{name} string" for name in PHONE_TYPES.values())
    + ", zips string, specialties string, social_page string, primary_mls_set_id string, primary_office_mls_set_id string, "
    "broker_name string, average_rating double, last_update_date_mst timestamp"
)

PROFILE_ORDER = [desc("meta__last_update_date_mst"), desc("etl_create_date"), desc("etl_ztg_id")]


def of_type(items: str, kind: str, value: str) -> Column:
    """The greatest value among a list's items of one type, NULL without any."""
    return F.array_max(F.transform(F.filter(items, lambda item: item["type"] == kind), lambda item: item[value]))


def joined(items: str) -> Column:
    """A list of text joined with '|', without NULL elements; '' for an empty list and NULL for none."""
    return F.array_join(items, "|")


def primary_sets(memberships: str) -> Column:
    """Distinct ids of primary memberships; an id with a missing piece is left out."""
    ids = F.transform(F.filter(memberships, lambda m: m["primary"] == "true"), lambda m: strict_concat(m["type"], m["abbreviation"], m["member_id"], sep="-"))
    return F.array_distinct(F.array_compact(ids))


def agent_profiles(documents: DataFrame, snapshot_date: dt.date) -> DataFrame:
    """The newest profile per fulfilment id before the end of ``snapshot_date``, one row per pair of primary memberships."""
    current = latest_as_of(documents, ["fulfillment_id"], PROFILE_ORDER, "meta__last_update_date_mst", cutoff_of(snapshot_date))
    out = current.select(
        F.lit(snapshot_date).alias("snapshot_date"),
        "fulfillment_id",
        "full_name",
        "role",
        yn(F.trim("bio") != "").alias("has_bio"),
        yn(F.trim("slogan") != "").alias("has_slogan"),
        *[of_type("emails", kind, "value").alias(f"email_{name}") for kind, name in EMAIL_TYPES.items()],
        *[of_type("phones", kind, "number").alias(f"phone_{name}") for kind, name in PHONE_TYPES.items()],
        joined("zips").alias("zips"),
        joined("specialties").alias("specialties"),
        F.array_max(F.transform("social_pages", lambda page: page["link"])).alias("social_page"),
        F.explode_outer(primary_sets("mls")).alias("primary_mls_set_id"),
        primary_sets("office_mls").alias("offices"),
        "broker_name",
        "average_rating",
        F.col("meta__last_update_date_mst").alias("last_update_date_mst"),
    )
    return typed_select(out.withColumn("primary_office_mls_set_id", F.explode_outer("offices")), AGENT_PROFILE_COLUMNS)


def agent_profiles_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Agent profiles as of 2026-03-01."""
    return agent_profiles(read_table(spark, root, "profile_documents"), SNAPSHOT)
