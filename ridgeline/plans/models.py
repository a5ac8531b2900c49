"""Predictive models trained and scored with Spark ML.

Both models are linear (regularised least squares on log price, and
logistic regression on visit behaviour) over one-hot encoded categories;
Spark ML fits them with distributed L-BFGS/OWL-QN passes over the training
rows, so training scales with the cluster like any other aggregate.
Held-out rows are chosen by a rule on their ids, never by sampling.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.columns import typed_select
from ridgeline.operators.versions import desc, latest_per_key
from ridgeline.plans import listings, web
from ridgeline.plans.lookups import lookup_rows
from ridgeline.sources.tables import read_table

HOLDOUT_MODULUS = 5


def _categorical_stages(cols: list[str]) -> tuple[list, list[str]]:
    stages = []
    outs = []
    for c in cols:
        idx = f"{c}__idx"
        vec = f"{c}__vec"
        stages.append(StringIndexer(inputCol=c, outputCol=idx, handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=idx, outputCol=vec, handleInvalid="keep"))
        outs.append(vec)
    return stages, outs


def _category(c: str) -> F.Column:
    """Category text for one-hot encoding; NULL and blank become one explicit level."""
    v = F.trim(F.col(c).cast("string"))
    return F.when(v.isNull() | (v == ""), F.lit("(none)")).otherwise(v)


# ---------------------------------------------------------------- listing price

PRICE_FEATURES = ["listing_type", "listing_postal_code", "is_rental", "listing_city"]
PRICE_REGULARISATION = 0.02


def price_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current listings with a positive price and the rental flag of their version."""
    log = read_table(spark, root, "listing_changes")
    cur = listings.listings_latest_from(
        log, read_table(spark, root, "property_changes"), lookup_rows(spark, root)
    )
    flags = latest_per_key(
        log.select("listingid", "listingdimkey", "isrental", "etl_create_date"),
        ["listingid", "listingdimkey"],
        [desc("etl_create_date"), desc("isrental")],
    ).select(F.col("listingid").alias("__lid"), F.col("listingdimkey").alias("__key"), F.col("isrental").alias("is_rental"))
    rows = cur.join(flags, (F.col("listing_id") == F.col("__lid")) & (F.col("listing_dim_key") == F.col("__key")), "left")
    price = F.col("listing_current_price")
    rows = rows.filter(price.isNotNull() & ~F.isnan(price) & (price > 0))
    rows = rows.select(
        "listing_id",
        price.alias("actual_price"),
        *[_category(c).alias(c) for c in PRICE_FEATURES],
    )
    holdout = (F.col("listing_id").try_cast("decimal(38,0)") % HOLDOUT_MODULUS) == 0
    return rows.withColumn("__holdout", F.coalesce(holdout, F.lit(False))).withColumn("label", F.log("actual_price"))


def listing_price_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted asking price of held-out current listings from type, postal code, rental flag and city."""
    rows = price_rows(spark, root)
    train = rows.filter(~F.col("__holdout"))
    test = rows.filter(F.col("__holdout"))
    stages, vecs = _categorical_stages(PRICE_FEATURES)
    assembler = VectorAssembler(inputCols=vecs, outputCol="features")
    reg = LinearRegression(featuresCol="features", labelCol="label", regParam=PRICE_REGULARISATION, elasticNetParam=0.0)
    model = Pipeline(stages=[*stages, assembler, reg]).fit(train)
    scored = model.transform(test).withColumn("predicted_price", F.exp("prediction"))
    return typed_select(scored, "listing_id string, actual_price double, predicted_price double")


# ---------------------------------------------------------------- lead propensity

PROPENSITY_COUNTS = [
    "hit_count",
    "page_view_count",
    "click_count",
    "ldp_view_count",
    "srp_view_count",
    "sign_in_count",
    "distinct_listing_count",
]
PROPENSITY_REGULARISATION = 0.01


def propensity_rows(spark: SparkSession, root: str) -> DataFrame:
    va = web.visitor_aggregate(spark, root)
    visit_number = F.regexp_extract("visit_id", r"-([0-9]+)$", 1).try_cast("decimal(38,0)")
    rows = va.select(
        "visit_date",
        "visitor_id",
        "visit_id",
        "marketing_channel",
        (F.col("lead_hit_count") > 0).alias("label_flag"),
        F.dayofweek("visit_date").cast("string").alias("weekday"),
        *[F.log1p(F.col(c).cast("double")).alias(f"{c}__log") for c in PROPENSITY_COUNTS],
        F.coalesce((visit_number % HOLDOUT_MODULUS) == 0, F.lit(False)).alias("__holdout"),
    )
    return rows.withColumn("label", F.col("label_flag").cast("double")).withColumn(
        "__channel", _category("marketing_channel")
    )


def lead_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a held-out web visit submits a lead, from its behaviour, channel and weekday."""
    rows = propensity_rows(spark, root)
    train = rows.filter(~F.col("__holdout"))
    test = rows.filter(F.col("__holdout"))
    stages, vecs = _categorical_stages(["__channel", "weekday"])
    nums = VectorAssembler(inputCols=[f"{c}__log" for c in PROPENSITY_COUNTS], outputCol="__nums")
    scaler = StandardScaler(inputCol="__nums", outputCol="__scaled", withMean=True, withStd=True)
    assembler = VectorAssembler(inputCols=["__scaled", *vecs], outputCol="features")
    clf = LogisticRegression(featuresCol="features", labelCol="label", regParam=PROPENSITY_REGULARISATION)
    model = Pipeline(stages=[*stages, nums, scaler, assembler, clf]).fit(train)
    scored = model.transform(test).withColumn("score", vector_to_array("probability")[1])
    scored = scored.withColumn("label", F.col("label_flag"))
    return typed_select(
        scored,
        "visit_date date, visitor_id string, visit_id string, marketing_channel string, score double, label boolean",
    )
