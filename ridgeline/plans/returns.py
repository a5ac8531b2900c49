"""What comes back: visitors in later weeks, and leads for what customers pay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions.columns import typed_select
from ridgeline.plans import customers, leads, web
from ridgeline.sources.tables import read_table

RETENTION_COLUMNS = "cohort_week date, first_channel string, weeks_later int, cohort_visitors bigint, active_visitors bigint, retention double"


def week_of(date: Column) -> Column:
    """The Sunday on or before a date."""
    return F.date_sub(date, F.dayofweek(date) - 1)


def weekly_retention(hits: DataFrame) -> DataFrame:
    """Visitors seen again in later weeks, by the week and channel of their first hit.

    ``hits`` has ``etl_ztg_id``, ``visitor_id``, ``visit_date``,
    ``mst_datetime`` and ``marketing_channel``. Hits shrink to one row per
    visitor and week before a visitor's weeks meet, so a crawler weighs no
    more than anyone else.
    """
    first = F.min(F.struct("mst_datetime", "etl_ztg_id", "marketing_channel", "week")).alias("first")
    weeks = hits.where("visitor_id is not null").withColumn("week", week_of(F.col("visit_date").cast("date"))).groupBy("visitor_id", "week").agg(first)
    visitors = weeks.groupBy("visitor_id").agg(F.min("first").alias("first"), F.collect_list("week").alias("weeks"))
    seen = visitors.select(F.col("first.week").alias("cohort_week"), F.col("first.marketing_channel").alias("first_channel"), F.explode("weeks").alias("week"))
    later = F.floor(F.datediff("week", "cohort_week") / 7).alias("weeks_later")
    active = seen.groupBy("cohort_week", "first_channel", later).agg(F.count("*").alias("active_visitors"))
    # every visitor of a cohort is active in its first week
    cohort = F.max(F.when(F.col("weeks_later") == 0, F.col("active_visitors"))).over(Window.partitionBy("cohort_week", "first_channel"))
    return active.withColumn("cohort_visitors", cohort).withColumn("retention", F.col("active_visitors") / F.col("cohort_visitors"))


def visitor_retention_weekly(spark: SparkSession, root: str) -> DataFrame:
    """How many web visitors come back in later weeks, by the channel that first brought them."""
    hits = web.with_channels(web.with_keys(web.load_valid_hits(spark, root, web.KEYS, web.CHANNELS)))
    return typed_select(weekly_retention(hits), RETENTION_COLUMNS)


ACCOUNT_RETURN_COLUMNS = (
    "account_id string, account_name string, account_type string, active_assets bigint, contract_value double, "
    "leads bigint, showcase_leads bigint, value_per_lead double"
)
SHOWCASE_TIERS = ["agent showcase", "office showcase"]


def account_return(assets: DataFrame, received: DataFrame, accounts: DataFrame) -> DataFrame:
    """Value of active contracts and leads received, one row per account with either.

    ``assets`` are current contract assets, ``received`` deduplicated leads
    and ``accounts`` current accounts. Assets and leads are summed apart, so
    that neither multiplies the other.
    """
    value = F.coalesce(F.col("quantity").cast("double"), F.lit(0.0)) * F.coalesce(F.col("price").cast("double"), F.lit(0.0))
    active = F.lower(F.trim("status")) == "active"
    paid = assets.where(active & F.col("accountid").isNotNull()).groupBy(F.col("accountid").alias("account_id"))
    paid = paid.agg(F.count("*").alias("active_assets"), F.sum(value).alias("contract_value"))
    got = received.where("recipient_salesforce_account_id is not null").groupBy(F.col("recipient_salesforce_account_id").alias("account_id"))
    got = got.agg(F.count("*").alias("leads"), F.count_if(F.col("product_tier").isin(SHOWCASE_TIERS)).alias("showcase_leads"))
    both = paid.join(got, "account_id", "full").fillna(0, ["active_assets", "contract_value", "leads", "showcase_leads"])
    both = both.withColumn("value_per_lead", F.when(F.col("leads") > 0, F.col("contract_value") / F.col("leads")))
    return both.join(accounts.select("account_id", "account_name", "account_type"), "account_id", "left")


def account_return_report(spark: SparkSession, root: str) -> DataFrame:
    """What each customer account pays in active contracts against the leads it received."""
    out = account_return(
        customers.current_assets(read_table(spark, root, "contract_assets")),
        leads.leads_dedupe_load(spark, root),
        customers.current_accounts(read_table(spark, root, "party_changes")),
    )
    return typed_select(out, ACCOUNT_RETURN_COLUMNS)
