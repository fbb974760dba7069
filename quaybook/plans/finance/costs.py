"""Cost reports: spend by creditor and allocation of consol freight to shipments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quaybook.functions.cargo import weight_kg
from quaybook.functions.columns import alias_columns
from quaybook.functions.money import TOTAL_TYPE, safe_divide, total, divide_truncated
from quaybook.functions.shipping import FREIGHT_GROUP
from quaybook.operators.joins import all_not_null, skew_join, top_per_key
from quaybook.plans.sheets.charges import coded_charges, keyed_jobs
from quaybook.plans.shipments.consols import first_links
from quaybook.sources.scratch import materialize
from quaybook.sources.tables import Source, Tables, open_tables

TOP_CREDITORS = 5


def freight_costs(tables: Tables) -> DataFrame:
    """Sum freight costs as ``booked_cost`` by the job's shipment key (``js_pk``) and company (``jr_gc``)."""
    freight_charges = coded_charges(tables).filter(
        (F.col("charge_group") == FREIGHT_GROUP) & all_not_null("jr_gc")
    )
    return (
        skew_join(freight_charges, keyed_jobs(tables), "jr_jh")
        .groupBy("js_pk", "jr_gc")
        .agg(total("jr_localcostamt").alias("booked_cost"))
    )


def top_creditors_by_charge_group(
    spark: SparkSession, source: Source, top: int = TOP_CREDITORS
) -> DataFrame:
    """Return the top creditors by spend per company and charge group, with their share of that group's spend."""
    tables = open_tables(spark, source)
    group_keys = ["jr_gc", "charge_group"]
    spend = (
        coded_charges(tables)
        .filter(all_not_null("jr_gc"))
        .groupBy(*group_keys, F.col("jr_oh_costaccount").alias("oh_pk"))
        .agg(*alias_columns(spend=total("jr_localcostamt"), charge_count=F.count("*")))
        .filter(F.col("spend") > 0)
    )
    creditors = materialize(
        skew_join(spend, tables.organisations.select("oh_pk", "oh_code"), "oh_pk")
    )
    top_creditors = top_per_key(
        creditors, group_keys, [F.desc("spend"), "oh_pk"], top, "position"
    )
    group_totals = creditors.groupBy(*group_keys).agg(
        F.sum("spend").alias("group_spend")
    )
    return skew_join(top_creditors, group_totals, group_keys, match_nulls=True).select(
        *group_keys,
        "position",
        "oh_pk",
        "oh_code",
        "spend",
        "charge_count",
        safe_divide("spend", "group_spend").alias("share")
    )


def consol_freight_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Pool each consol's freight cost per company and allocate it to the consol's shipments by weight.

    A shipment belongs to the consol of its first link. Shares are truncated to whole cents and the heaviest shipment
    gets the remainder, so allocations sum exactly to the pool's cost. A pool with zero total weight is split equally.
    """
    tables = open_tables(spark, source)
    pool_keys = ["jk_pk", "jr_gc"]
    consol_links = skew_join(
        first_links(tables), tables.consols.select("jk_pk"), "jk_pk", "left_semi"
    )
    weights = tables.shipments.select(
        "js_pk", F.greatest(weight_kg(), F.lit(0)).alias("weight_kg")
    )
    columns = ["js_pk", "jr_gc", "jk_pk", "weight_kg", "booked_cost"]
    shipment_costs = materialize(
        freight_costs(tables)
        .join(consol_links, "js_pk")
        .join(weights, "js_pk")
        .select(*columns)
    )

    # Use whole grams so that weight * amount stays within Spark's exact decimal precision.
    grams = (F.col("weight_kg") * 1000).cast(DecimalType(38, 0))
    pool_totals = shipment_costs.groupBy(*pool_keys).agg(
        F.sum("booked_cost").alias("pool_cost"),
        F.sum(grams).alias("pool_grams"),
        F.count("*").alias("pool_size"),
    )
    has_weight = F.col("pool_grams") > 0
    numerator = F.when(has_weight, grams).otherwise(1)
    denominator = F.when(has_weight, F.col("pool_grams")).otherwise(F.col("pool_size"))
    shares = skew_join(shipment_costs, pool_totals, pool_keys).withColumn(
        "share",
        divide_truncated(F.col("pool_cost") * numerator, denominator, 2).cast(
            TOTAL_TYPE
        ),
    )
    remainders = shares.groupBy(*pool_keys).agg(
        F.min_by("js_pk", F.struct(-F.col("weight_kg"), "js_pk")).alias("js_pk"),
        F.sum(F.col("booked_cost") - F.col("share")).alias("leftover"),
    )
    allocated_cost = F.col("share") + F.coalesce("leftover", F.lit(0))
    return shares.join(remainders, ["js_pk", *pool_keys], "left").select(
        *columns, allocated_cost.alias("allocated_cost")
    )
