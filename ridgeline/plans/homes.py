"""New-home and community dimensions: builders, plans, subdivisions, communities and managers.

Each source is a change log; the current row per natural id is the one
with the greatest numeric surrogate key (or the newest created/modified
stamps), chosen by the map-side-combined latest-version aggregate. Text
timestamps arrive in several layouts and are parsed leniently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.columns import blank_to_null, norm, numeric_key, typed_select, yn
from ridgeline.operators.versions import desc, latest_per_key
from ridgeline.sources.tables import read_table

# Text timestamp layouts seen in the logs, tried in order.
TEXT_TIME_FORMATS = ["yyyy-MM-dd HH:mm:ss.SSS", "yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy HH:mm:ss", "MM/dd/yyyy", "yyyy-MM-dd"]

# Contact type ids of community contacts.
CONTACT_TYPES = {"1": "phone", "2": "fax", "3": "email"}

# Columns of a community's phone routing.
ROUTING = {"ivrdisplocal": "display_phone", "ivrwhisper": "phone_greeting", "tfnassignmentid": "phone_assignment_id"}


def parse_text_time(x: str | Column) -> Column:
    """A text timestamp in any known layout, to the microsecond; an offset is applied."""
    c = F.trim(F.col(x) if isinstance(x, str) else x)
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in TEXT_TIME_FORMATS], c.try_cast("timestamp"))


BUILDER_COLUMNS = (
    "builder_id string, builder_dim_key string, bdx_builder_id string, builder_number string, brand_name string, "
    "reporting_name string, corp_name string, corp_state string, builder_website string, default_leads_email string, "
    "send_to_corp_only string, is_deleted string, date_is_live timestamp, effective_from timestamp, "
    "effective_to timestamp, created_date timestamp, modified_date timestamp"
)


def builders(log: DataFrame) -> DataFrame:
    """Current version of each builder, by the greatest numeric surrogate key; deleted builders stay, flagged."""
    cur = latest_per_key(log.withColumn("__key", numeric_key("builderdimkey")), ["builderid"], [desc("__key"), desc("etl_create_date")])
    out = cur.select(
        F.col("builderid").alias("builder_id"),
        F.col("builderdimkey").alias("builder_dim_key"),
        F.col("bdxbuilderid").alias("bdx_builder_id"),
        F.col("buildernumber").alias("builder_number"),
        F.trim("brandname").alias("brand_name"),
        norm("reportingname").alias("reporting_name"),
        norm("corpname").alias("corp_name"),
        norm("corpstate").alias("corp_state"),
        F.lower("builderwebsite").alias("builder_website"),
        F.col("defaultleadsemail").alias("default_leads_email"),
        yn(F.col("sendtocorponly") == "1").alias("send_to_corp_only"),
        yn(F.col("isdeleted") == "1").alias("is_deleted"),
        parse_text_time("dateislive").alias("date_is_live"),
        parse_text_time("effectivefrom").alias("effective_from"),
        parse_text_time("effectiveto").alias("effective_to"),
        parse_text_time("createddate").alias("created_date"),
        parse_text_time("modifieddate").alias("modified_date"),
    )
    return typed_select(out, BUILDER_COLUMNS)


def builders_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Current home builders."""
    return builders(read_table(spark, root, "builder_changes"))


def current_by_master(log: DataFrame, master: str, key: str) -> DataFrame:
    """Current row per master id by the greatest numeric surrogate key."""
    staged = log.withColumn("__key", numeric_key(key))
    return latest_per_key(staged, [master], [desc("__key"), desc(lambda: parse_text_time("modified_text"))]).drop("__key")


def new_home_dimensions(plans: DataFrame, subdivisions: DataFrame) -> DataFrame:
    """Current plans and subdivisions, tagged by dimension, in one frame."""
    p = current_by_master(plans, "master_plan_id", "plan_dim_key").select(
        F.lit("plan").alias("dimension"),
        F.col("master_plan_id").alias("master_id"),
        F.col("plan_dim_key").alias("dim_key"),
        F.col("subdivision_id"),
        F.col("plan_name").alias("name"),
        parse_text_time("modified_text").alias("modified_datetime"),
    )
    s = current_by_master(subdivisions, "master_subdivision_id", "subdivision_dim_key").select(
        F.lit("subdivision").alias("dimension"),
        F.col("master_subdivision_id").alias("master_id"),
        F.col("subdivision_dim_key").alias("dim_key"),
        F.col("master_subdivision_id").alias("subdivision_id"),
        F.col("subdivision_name").alias("name"),
        parse_text_time("modified_text").alias("modified_datetime"),
    )
    return typed_select(
        p.unionByName(s),
        "dimension string, master_id string, dim_key string, subdivision_id string, name string, modified_datetime timestamp",
    )


COMMUNITY_COLUMNS = (
    "source string, community_id string, manager_id string, community_name string, address_1 string, address_2 string, "
    "postal_code string, city string, state string, latitude double, longitude double, phone string, fax string, "
    "email string, unit_count int, display_phone string, phone_greeting string, phone_assignment_id string, "
    "created_datetime timestamp, modified_datetime timestamp"
)


def current_communities(log: DataFrame) -> DataFrame:
    """Newest version of each community; ids are counted apart in each source."""
    order = [desc("createdate_datetime"), desc("lastupdated_datetime"), desc("etl_ztg_id")]
    return latest_per_key(log, ["source", "propid"], order)


def community_contacts(details: DataFrame) -> DataFrame:
    """Phone, fax and e-mail of each senior-housing community: the newest contact of each type, in one row."""
    contacts = details.where((F.col("kind") == "contact") & F.col("contacttypeid").isin(*CONTACT_TYPES))
    newest = latest_per_key(contacts, ["refid", "contacttypeid"], [desc("createdate_datetime"), desc("lastupdated_datetime"), desc("etl_ztg_id")])
    return newest.groupBy(F.col("refid").alias("propid")).agg(
        *[F.max(F.when(F.col("contacttypeid") == number, blank_to_null("value"))).alias(f"contact_{name}") for number, name in CONTACT_TYPES.items()]
    )


def communities(log: DataFrame, details: DataFrame) -> DataFrame:
    """Current communities of both sources, each with its contacts, city and phone routing.

    Rentals carry contacts and city themselves and get their routing from
    ``details``; for senior housing it is the other way round. Details are
    reduced to one row per id before each join, so they multiply nothing, and
    a community without any stays.
    """
    newest = [desc("lastupdated_datetime"), desc("etl_ztg_id")]
    routing = latest_per_key(details.where("kind = 'routing'"), ["refid"], newest)
    routing = routing.select(F.lit("rentals").alias("source"), F.col("refid").alias("propid"), *[F.col(c).alias(f"routed_{c}") for c in ROUTING])
    cities = latest_per_key(details.where("kind = 'city'"), ["refid"], newest)
    cities = cities.select(F.lit("seniorhousing").alias("source"), F.col("refid").alias("cityid"), F.col("city").alias("known_city"), F.col("state").alias("known_state"))
    contacts = community_contacts(details).withColumn("source", F.lit("seniorhousing"))
    cur = current_communities(log).join(routing, ["source", "propid"], "left").join(contacts, ["source", "propid"], "left").join(cities, ["source", "cityid"], "left")
    rental = F.col("source") == "rentals"

    def own(name: str, other: str) -> Column:
        return F.when(rental, F.col(name)).otherwise(F.col(other))

    out = cur.select(
        "source",
        F.col("propid").alias("community_id"),
        F.col("mgmtid").alias("manager_id"),
        F.col("propname").alias("community_name"),
        F.col("address1").alias("address_1"),
        F.col("address2").alias("address_2"),
        F.col("postalcode").alias("postal_code"),
        F.lower(own("city", "known_city")).alias("city"),
        F.lower(own("state", "known_state")).alias("state"),
        F.col("latitude").try_cast("double").alias("latitude"),
        F.col("longitude").try_cast("double").alias("longitude"),
        *[own(name, f"contact_{name}").alias(name) for name in CONTACT_TYPES.values()],
        F.col("numunits").try_cast("int").alias("unit_count"),
        *[own(f"routed_{column}", column).alias(name) for column, name in ROUTING.items()],
        F.col("createdate_datetime").alias("created_datetime"),
        F.col("lastupdated_datetime").alias("modified_datetime"),
    )
    return typed_select(out, COMMUNITY_COLUMNS)


def communities_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Current rental and senior-housing communities."""
    return communities(read_table(spark, root, "community_changes"), read_table(spark, root, "community_details"))


def community_managers(log: DataFrame) -> DataFrame:
    """Managers of current communities, per source: how many they manage, and when that last changed."""
    managed = current_communities(log).where("mgmtid is not null").groupBy("source", F.col("mgmtid").alias("manager_id"))
    out = managed.agg(
        F.count("*").alias("community_count"),
        F.min("createdate_datetime").alias("first_created_datetime"),
        F.max("lastupdated_datetime").alias("last_modified_datetime"),
    )
    return typed_select(out, "source string, manager_id string, community_count bigint, first_created_datetime timestamp, last_modified_datetime timestamp")


def community_managers_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Current community managers of both sources."""
    return community_managers(read_table(spark, root, "community_changes"))
