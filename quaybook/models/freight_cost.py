"""Regression model that estimates a shipment's freight cost before it is invoiced."""

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions import cargo
from quaybook.functions.columns import is_true, alias_columns
from quaybook.functions.dates import TimestampLike, days_between, timestamp_lit
from quaybook.functions.shipping import trade_lane_columns
from quaybook.models.features import TRAINING_CUTOFF
from quaybook.operators.joins import all_not_null
from quaybook.plans.finance.costs import freight_costs
from quaybook.plans.ledger.extracts import DEFAULT_COMPANY
from quaybook.plans.selection import CodeOrKey, filter_by_company
from quaybook.plans.shipments.cargo import LONGEST_TRANSIT_DAYS
from quaybook.sources.scratch import materialize
from quaybook.sources.tables import Source, open_tables

# Loose cargo is billed on chargeable weight: the greater of actual weight and volumetric weight at these factors.
AIR_MODES = ("AIR", "COU", "FAS")
AIR_KG_PER_M3 = 167
SURFACE_KG_PER_M3 = 1000

# Predictions are clamped to the range of an amount column.
_LOG_BOUNDS = (math.log(1e-4), math.log(1e15))


def _log_with_flag(name: str, value: Column) -> dict[str, Column]:
    """Return a log-transformed feature and an indicator that gives null or non-positive values their own intercept."""
    is_positive = is_true(value > 0)
    return {
        f"has_{name}": is_positive.cast("double"),
        f"log_{name}": F.when(is_positive, F.log(value)).otherwise(0.0),
    }


def _features() -> dict[str, Column]:
    """Return the feature columns. Freight cost is a route rate times a quantity, so it is additive in log space."""
    is_air = is_true(
        F.col("js_transportmode").isin(*AIR_MODES) | (F.col("js_packingmode") == "LSE")
    )
    is_containerized = is_true(
        (F.col("js_packingmode") == "FCL") | (cargo.container_count() > 0)
    )
    kg_per_m3 = F.when(is_air, AIR_KG_PER_M3).otherwise(SURFACE_KG_PER_M3)
    chargeable_tonnes = (
        F.greatest(cargo.weight_kg(), cargo.volume_m3() * kg_per_m3).cast("double")
        / 1000
    )
    transit_days = days_between("js_e_dep", "js_e_arv")
    return {
        "service": F.concat_ws("/", "js_transportmode", "js_packingmode"),
        "service_level": F.col("js_rs_nkservicelevel"),
        "countries": F.concat_ws(
            "-", F.sort_array(F.array(*trade_lane_columns().values()))
        ),
        **_log_with_flag("boxes", cargo.container_count()),
        **_log_with_flag("teu", cargo.container_teu()),
        **_log_with_flag(
            "air_tonnes", F.when(is_air & ~is_containerized, chargeable_tonnes)
        ),
        **_log_with_flag(
            "surface_tonnes", F.when(~is_air & ~is_containerized, chargeable_tonnes)
        ),
        **_log_with_flag(
            "surface_days",
            F.when(~is_air & (transit_days <= LONGEST_TRANSIT_DAYS), transit_days),
        ),
    }


def shipment_cost_estimate(
    spark: SparkSession,
    source: Source,
    company: CodeOrKey = DEFAULT_COMPANY,
    cutoff: TimestampLike = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict a company's freight cost from route, mode and cargo for shipments departing on or after ``cutoff``.

    The model is a ridge regression on log cost, fitted in a single pass over the shipments before the cutoff.
    """
    tables = open_tables(spark, source)
    costs = (
        freight_costs(
            tables.replace(
                job_charge=filter_by_company(tables, tables.charges, "jr_gc", company)
            )
        )
        .groupBy("js_pk")
        .agg(F.sum("booked_cost").alias("actual_cost"))
        .filter(F.col("actual_cost") > 0)
    )
    features = _features()
    shipments = tables.shipments.filter(all_not_null("js_e_dep")).join(costs, "js_pk")
    shipments = materialize(
        shipments.select("js_pk", "js_e_dep", "actual_cost", *alias_columns(**features))
    )
    is_training = F.col("js_e_dep") < timestamp_lit(cutoff)
    train_df = shipments.filter(is_training).withColumn("label", F.log("actual_cost"))
    test_df = shipments.filter(~is_training)
    if train_df.isEmpty():
        return test_df.select(
            "js_pk", "actual_cost", F.lit(None).cast("double").alias("predicted_cost")
        )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=2**10
    )
    model = Pipeline(
        stages=[hasher, LinearRegression(solver="normal", regParam=0.02)]
    ).fit(train_df)
    predicted_cost = F.exp(
        F.least(F.greatest("prediction", F.lit(_LOG_BOUNDS[0])), F.lit(_LOG_BOUNDS[1]))
    )
    return model.transform(test_df).select(
        "js_pk", "actual_cost", predicted_cost.alias("predicted_cost")
    )
