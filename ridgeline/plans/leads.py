"""Lead fact: fallback identities, repaired recipient ids and product tiers.

Leads are re-delivered two or three times in later hours. The identity is
the first usable of the lead GUID, the external lead id, a session
composite or a listing composite; the latest arrival wins. Deduplication
is an aggregate per identity (map-side combined), so a sentinel identity
that collects many leads cannot crowd a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.columns import typed_select
from ridgeline.operators.versions import desc, latest_per_key
from ridgeline.sources.tables import read_table

ZERO_GUID = "00000000-0000-0000-0000-000000000000"

# Product bit-mask tiers, by priority.
AGENT_SHOWCASE_BITS = [128]
OFFICE_SHOWCASE_BITS = [8388608, 256, 2048]
OFFICE_STANDARD_BITS = [64]

LEADS_COLUMNS = (
    "identity_tier int, lead_id string, lead_id_xleads string, session_id string, listing_id string, "
    "advertiser_id string, contact_value string, agent_id string, office_id string, product_tier string, "
    "recipient_salesforce_account_id string, recipient_legacy_account_id string, "
    "mst_submit_datetime timestamp, mst_submit_date string"
)
IDENTITY_COLUMNS = [
    "identity_tier",
    "lead_id",
    "lead_id_xleads",
    "session_id",
    "listing_id",
    "advertiser_id",
    "contact_value",
    "agent_id",
    "office_id",
]


def identity_tier() -> Column:
    lid = F.col("leadid")
    x = F.col("leadidxleads")
    s = F.col("sessionid")
    return (
        F.when(lid.isNotNull() & (lid != ZERO_GUID), 1)
        .when(x.isNotNull() & (x != ""), 2)
        .when(s.isNotNull() & (s != ""), 3)
        .otherwise(4)
    )


def _any_bit(m: Column, bits: list[int]) -> Column:
    cond = None
    for b in bits:
        c = (m.bitwiseAND(F.lit(b))) != 0
        cond = c if cond is None else (cond | c)
    return cond


def product_tier(mask: str, cobroke: str) -> Column:
    m = F.col(mask)
    return (
        F.when(_any_bit(m, AGENT_SHOWCASE_BITS), "agent showcase")
        .when(_any_bit(m, OFFICE_SHOWCASE_BITS), "office showcase")
        .when(_any_bit(m, OFFICE_STANDARD_BITS), "office standard")
        .when(F.col(cobroke) == 1, "co-broke")
        .otherwise("agent basic")
    )


def with_identity(leads: DataFrame) -> DataFrame:
    """Identity tier and the identity parts (``__id_*``); parts a tier does not use are NULL."""
    tier = F.col("identity_tier")
    composite = tier.isin(3, 4)
    staged = leads.withColumn("identity_tier", identity_tier())
    return staged.select(
        "*",
        F.when(tier == 1, F.col("leadid")).alias("__id_lead"),
        F.when(tier == 2, F.col("leadidxleads")).alias("__id_xleads"),
        F.when(tier == 3, F.col("sessionid")).alias("__id_session"),
        F.when(composite, F.col("listingid")).alias("__id_listing"),
        F.when(composite, F.col("advertiserid")).alias("__id_advertiser"),
        F.when(composite, F.col("contactvalue")).alias("__id_contact"),
        F.when(composite, F.col("listingagentagentid")).alias("__id_agent"),
        F.when(composite, F.col("listingofficeofficeid")).alias("__id_office"),
    )


IDENTITY_PARTS = [
    "identity_tier",
    "__id_lead",
    "__id_xleads",
    "__id_session",
    "__id_listing",
    "__id_advertiser",
    "__id_contact",
    "__id_agent",
    "__id_office",
]


LEAD_ORDER = [
    desc(lambda: F.col("etl_rd_arrival_year").try_cast("int")),
    desc(lambda: F.col("etl_rd_arrival_month").try_cast("int")),
    desc(lambda: F.col("etl_rd_arrival_day").try_cast("int")),
    desc(lambda: F.col("etl_rd_arrival_hour").try_cast("int")),
    desc("fulfillmentproductbitmaskid"),
    desc("hascobroke"),
    desc("recipientcustomerid"),
    desc("recipientcustomersalesforceaccountid"),
    desc("mstleadsubmitdatetime"),
]


# Raw lead columns the dedupe and the published lead need (long text such as the message is left out).
LEAD_FIELDS = [
    "leadid",
    "leadidxleads",
    "sessionid",
    "listingid",
    "advertiserid",
    "contactvalue",
    "listingagentagentid",
    "listingofficeofficeid",
    "etl_rd_arrival_year",
    "etl_rd_arrival_month",
    "etl_rd_arrival_day",
    "etl_rd_arrival_hour",
    "fulfillmentproductbitmaskid",
    "hascobroke",
    "recipientcustomerid",
    "recipientcustomersalesforceaccountid",
    "mstleadsubmitdate",
    "mstleadsubmitdatetime",
]


def lead_fields(raw: DataFrame) -> DataFrame:
    return raw.select(*LEAD_FIELDS)


def latest_raw_leads(batch: DataFrame) -> DataFrame:
    """The winning raw row of each identity (latest arrival), with the lead fields only."""
    fields = lead_fields(batch)
    ided = with_identity(fields)
    return latest_per_key(ided, IDENTITY_PARTS, LEAD_ORDER).select(*LEAD_FIELDS)


def publish_leads(cur: DataFrame) -> DataFrame:
    """Published lead columns of winning raw rows: repaired ids, product tier, parsed time."""
    cur = cur.withColumn("identity_tier", identity_tier())
    sf = F.col("recipientcustomersalesforceaccountid")
    rc = F.col("recipientcustomerid")
    out = cur.select(
        "identity_tier",
        F.col("leadid").alias("lead_id"),
        F.col("leadidxleads").alias("lead_id_xleads"),
        F.col("sessionid").alias("session_id"),
        F.col("listingid").alias("listing_id"),
        F.col("advertiserid").alias("advertiser_id"),
        F.col("contactvalue").alias("contact_value"),
        F.col("listingagentagentid").alias("agent_id"),
        F.col("listingofficeofficeid").alias("office_id"),
        product_tier("fulfillmentproductbitmaskid", "hascobroke").alias("product_tier"),
        F.when(sf.isin("NA", ""), F.when(rc.startswith("0"), rc)).otherwise(sf).alias("recipient_salesforce_account_id"),
        F.when(rc.startswith("1-"), rc).alias("recipient_legacy_account_id"),
        F.date_trunc(
            "second", F.try_to_timestamp("mstleadsubmitdatetime", F.lit("MM/dd/yyyy HH:mm:ss.SSS"))
        ).alias("mst_submit_datetime"),
        F.col("mstleadsubmitdate").alias("mst_submit_date"),
    )
    return typed_select(out, LEADS_COLUMNS)


def dedupe_leads(batch: DataFrame) -> DataFrame:
    """One lead per identity (latest arrival) with repaired ids and product tier.

    The identity decides which rows are copies; the published columns are
    the winning row's own values.
    """
    return publish_leads(latest_raw_leads(batch))


def leads_dedupe_load(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated leads of the whole input taken as one batch."""
    return dedupe_leads(read_table(spark, root, "lead_events"))
