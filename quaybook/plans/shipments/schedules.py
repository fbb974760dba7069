"""Connection checks and schedule reliability for consol legs."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.columns import is_true, alias_columns
from quaybook.functions.dates import minutes_between, month_start
from quaybook.functions.money import zero_if_null
from quaybook.functions.shipping import is_own_leg, itinerary
from quaybook.operators.joins import all_not_null, lookup_join, skew_join
from quaybook.operators.ordered import quantile, value_distribution
from quaybook.plans.shipments.consols import all_links
from quaybook.plans.shipments.parties import with_carrier
from quaybook.sources.tables import Source, open_tables

ON_TIME_TOLERANCE_MINUTES = 24 * 60


def explode_consol_legs(consols: DataFrame) -> DataFrame:
    """Return one row per consol-level leg, with its fields and its 1-based ``leg_position`` in the unfiltered array."""
    legs = consols.select("*", F.posexplode("legs").alias("index", "leg")).filter(
        is_own_leg(F.col("leg"))
    )
    return legs.select("*", "leg.*", (F.col("index") + 1).alias("leg_position")).drop(
        "legs", "leg", "index"
    )


def consol_leg_breaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find transfers with a port mismatch or timing conflict between consecutive legs, and count the affected shipments."""
    tables = open_tables(spark, source)
    legs = F.col("legs")
    leg_pairs = F.arrays_zip(
        legs.alias("inbound"), F.slice(legs, 2, F.size(legs)).alias("onward")
    )
    inbound = F.col("handover.inbound")
    onward = F.col("handover.onward")
    transfers = (
        tables.consols.filter(F.size(legs) > 1)
        .select("jk_pk", itinerary().alias("legs"))
        .select("jk_pk", F.posexplode(leg_pairs).alias("index", "handover"))
        .select(
            "jk_pk",
            *alias_columns(
                transfer_no=F.col("index") + 1,
                arrive_port=inbound["jw_rl_nkdiscport"],
                depart_port=onward["jw_rl_nkloadport"],
                port_break=is_true(
                    inbound["jw_rl_nkdiscport"] != onward["jw_rl_nkloadport"]
                ),
                plan_overlap=is_true(inbound["jw_eta"] > onward["jw_etd"]),
                missed_connection=is_true(inbound["jw_ata"] > onward["jw_etd"]),
            ),
        )
    )
    broken_transfers = transfers.filter(
        F.col("port_break") | F.col("plan_overlap") | F.col("missed_connection")
    )
    shipment_counts = (
        skew_join(
            all_links(tables), tables.shipments.select("js_pk"), "js_pk", "left_semi"
        )
        .groupBy("jk_pk")
        .agg(F.count_distinct("js_pk").alias("shipment_count"))
    )
    return lookup_join(broken_transfers, shipment_counts, "jk_pk").withColumn(
        "shipment_count", zero_if_null("shipment_count")
    )


def carrier_schedule_reliability(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of legs at most 24 hours late, and median and p90 delay in minutes, per carrier and month."""
    tables = open_tables(spark, source)
    arrivals = (
        explode_consol_legs(tables.consols)
        .filter(all_not_null("jw_eta", "jw_ata"))
        .withColumns(
            {
                "eta_month": month_start("jw_eta"),
                "delay": minutes_between("jw_eta", "jw_ata"),
            }
        )
    )
    group_keys = ["carrier_pk", "eta_month", "carrier"]
    on_time_count = F.when(
        F.col("delay") <= ON_TIME_TOLERANCE_MINUTES, F.col("count")
    ).otherwise(0)
    return (
        value_distribution(with_carrier(tables, arrivals), group_keys, "delay")
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("leg_count"),
            (F.sum(on_time_count) / F.sum("count")).alias("on_time_share"),
            quantile("delay", Fraction(1, 2)).alias("median_delay"),
            quantile("delay", Fraction(9, 10)).alias("p90_delay"),
        )
    )
