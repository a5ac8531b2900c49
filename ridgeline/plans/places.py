"""Geography hierarchy and recorded deeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.columns import typed_select
from ridgeline.operators.versions import desc, latest_per_key
from ridgeline.plans.lookups import lookup_rows
from ridgeline.sources.tables import read_table

# Geography levels from the postal code up to the country.
GEO_LEVELS = ["postal", "county", "metro", "state", "subregion", "region", "country"]

GEOGRAPHY_COLUMNS = (
    "postal_code string, time_zone string, county_id string, county_name string, metro_id string, "
    "metro_name string, state_id string, state_name string, subregion_name string, region_name string, "
    "country_name string"
)


def geo_levels(rows: DataFrame) -> DataFrame:
    """Current row per level and id: latest creation time, then newest file (by id, never by name).

    All levels are deduplicated by one aggregate keyed on (level, id).
    """
    lv = rows.filter(F.col("lookup_name").startswith("geo_")).withColumn(
        "__created", F.try_to_timestamp("col_03", F.lit("yyyy-MM-dd HH:mm:ss"))
    )
    return latest_per_key(lv, ["lookup_name", "col_00"], [desc("__created"), desc("file_version")])


def geo_level(levels: DataFrame, level: str) -> DataFrame:
    """One level of the current geography rows, with columns prefixed by the level."""
    cur = levels.filter(F.col("lookup_name") == f"geo_{level}")
    return cur.select(
        F.col("col_00").alias(f"{level}_id"),
        F.col("col_01").alias(f"{level}_name"),
        F.col("col_02").alias(f"{level}_parent"),
        F.col("col_04").alias(f"{level}_tz"),
    )


def flatten_geography(rows: DataFrame) -> DataFrame:
    """Postal codes joined up the chain; a broken link leaves that level and higher NULL."""
    levels = geo_levels(rows)
    out = geo_level(levels, "postal")
    for child, parent in zip(GEO_LEVELS, GEO_LEVELS[1:]):
        out = out.join(
            geo_level(levels, parent),
            F.col(f"{child}_parent") == F.col(f"{parent}_id"),
            "left",
        )
    out = out.withColumnRenamed("postal_id", "postal_code").withColumnRenamed("postal_tz", "time_zone")
    return typed_select(out, GEOGRAPHY_COLUMNS)


def geography_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per postal code with county, metro, state, subregion, region and country."""
    return flatten_geography(lookup_rows(spark, root))


# ---------------------------------------------------------------- deeds

DEEDS_COLUMNS = (
    "transaction_id string, latitude double, longitude double, house_number string, unit_number string, "
    "street_name string, zip5 string, transfer_date string"
)
# Signed last character of an eight-digit longitude: '}' is 0, 'J'..'R' are 1..9, all negative.
LONGITUDE_SIGN_DIGITS = "}JKLMNOPQR"


def decode_latitude(x: str | Column) -> Column:
    c = F.col(x) if isinstance(x, str) else x
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("bigint") / F.lit(1_000_000.0))


def decode_longitude(x: str | Column) -> Column:
    c = F.col(x) if isinstance(x, str) else x
    ok = c.rlike("^[0-9]{8}[}J-R]$")
    digits = F.substring(c, 1, 8).try_cast("bigint")
    last = F.instr(F.lit(LONGITUDE_SIGN_DIGITS), F.substring(c, 9, 1)) - 1
    return F.when(ok, -(digits * 10 + last) / F.lit(1_000_000.0))


def strip_leading_zeros(x: str) -> Column:
    return F.regexp_replace(F.col(x), "^0+", "")


def transfer_date(sale: str, recording: str) -> Column:
    s = F.col(sale).try_cast("bigint")
    r = F.col(recording).try_cast("bigint")
    return F.when(s > 0, F.col(sale)).when((s == 0) & (r > 0), F.col(recording)).otherwise(F.lit("99991231"))


def clean_deeds(deeds: DataFrame) -> DataFrame:
    """Decoded coordinates, stripped address parts, 5-digit ZIP and transfer date; no row removed."""
    out = deeds.select(
        "transaction_id",
        decode_latitude("latitude").alias("latitude"),
        decode_longitude("longitude").alias("longitude"),
        strip_leading_zeros("property_house_number").alias("house_number"),
        strip_leading_zeros("property_apartment_unit_number").alias("unit_number"),
        strip_leading_zeros("property_street_name").alias("street_name"),
        F.substring("property_zipcode", 1, 5).alias("zip5"),
        transfer_date("sale_date", "recording_date").alias("transfer_date"),
    )
    return typed_select(out, DEEDS_COLUMNS)


def deeds_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned recorded deeds, one row per input row."""
    return clean_deeds(read_table(spark, root, "deed_records"))
