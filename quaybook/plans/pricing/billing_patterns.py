"""Billing pattern analysis: frequent charge bundles and potentially missed charges."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.functions.shipping import not_cancelled
from quaybook.operators.joins import all_not_null, skew_join
from quaybook.plans.sheets.charges import coded_charges, keyed_jobs
from quaybook.plans.shipments.parties import with_consignor
from quaybook.sources.scratch import materialize
from quaybook.sources.tables import Source, Tables, open_tables

# A charge group is common if there are at least this many peer shipments and at least this percentage bill it.
MIN_PEERS = 5
COMMON_CHARGE_PERCENT = 80

# Minimum support: a bundle must be sold on at least this many jobs and this percentage of all jobs.
MIN_BUNDLE_JOBS = 10
MIN_BUNDLE_PERCENT = 2


def _sell_charges(tables: Tables) -> DataFrame:
    return coded_charges(tables).filter(F.col("jr_localsellamt") > 0)


def missed_charge_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Find likely unbilled revenue: charge groups missing from a shipment that its consignor nearly always pays."""
    tables = open_tables(spark, source)
    peer_keys = ["consignor_pk", "js_transportmode"]
    # Each shipment's array holds distinct charge groups, so its size is bounded by the code table.
    billed_groups = (
        _sell_charges(tables)
        .select("jr_jh", "charge_group")
        .distinct()
        .join(keyed_jobs(tables), "jr_jh")
        .groupBy("js_pk")
        .agg(F.collect_set("charge_group").alias("billed"))
    )
    shipments = with_consignor(tables, tables.shipments.filter(not_cancelled())).filter(
        all_not_null(*peer_keys)
    )
    shipments = materialize(
        shipments.select("js_pk", *peer_keys).join(billed_groups, "js_pk", "left")
    )
    peer_counts = (
        shipments.groupBy(*peer_keys)
        .agg(F.count("*").alias("peer_count"))
        .filter(F.col("peer_count") >= MIN_PEERS)
    )
    common_groups = (
        shipments.select(*peer_keys, F.explode("billed").alias("charge_group"))
        .groupBy(*peer_keys, "charge_group")
        .agg(F.count("*").alias("billed_count"))
        .join(peer_counts, peer_keys)
        .filter(
            F.col("billed_count") * 100 >= F.col("peer_count") * COMMON_CHARGE_PERCENT
        )
    )
    return (
        skew_join(shipments, common_groups, peer_keys)
        .filter(
            F.col("billed").isNull()
            | ~F.array_contains("billed", F.col("charge_group"))
        )
        .select("js_pk", "charge_group", "consignor_pk", "peer_count", "billed_count")
    )


def frequent_charge_bundles(spark: SparkSession, source: Source) -> DataFrame:
    """Find frequent itemsets of two or more charge codes sold on the same job, as a basis for quote templates."""
    tables = open_tables(spark, source)
    # Each basket holds distinct codes, so its size is bounded by the code table regardless of job size.
    baskets = materialize(
        _sell_charges(tables)
        .filter(all_not_null("charge_code"))
        .groupBy("jr_jh")
        .agg(F.collect_set("charge_code").alias("items"))
        .join(keyed_jobs(tables), "jr_jh")
        .select("items")
    )
    total_jobs = baskets.count()
    min_count = max(MIN_BUNDLE_JOBS, -(-total_jobs * MIN_BUNDLE_PERCENT // 100))
    # FP-growth uses ceil(minSupport * total_jobs). Subtract 0.5 so floating-point error cannot raise the threshold.
    fp_growth = FPGrowth(minSupport=(min_count - 0.5) / max(total_jobs, min_count))
    itemsets = materialize(
        fp_growth.fit(baskets).freqItemsets.filter(F.col("freq") >= min_count)
    )

    support = F.col("freq") / max(total_jobs, 1)
    code_supports = itemsets.filter(F.size("items") == 1).select(
        *alias_columns(code=F.get("items", 0), code_support=support)
    )
    bundles = itemsets.filter(F.size("items") > 1).select(
        F.array_join(F.sort_array("items"), " | ").alias("codes"),
        *alias_columns(
            size=F.size("items"),
            job_count="freq",
            support=support,
            code=F.explode("items"),
        ),
    )
    return (
        skew_join(bundles, code_supports, "code")
        .groupBy("codes", "size", "job_count", "support")
        .agg((F.col("support") / F.product("code_support")).alias("lift"))
    )
