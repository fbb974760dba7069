"""Approximate distinct counts, percentiles and frequent items with known error bounds."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.functions.shipping import CONSIGNOR, trade_lane_columns
from quaybook.operators.joins import all_not_null, lookup_join
from quaybook.plans.ledger.documents import keyed_lines
from quaybook.sources.schemas import MONEY
from quaybook.sources.scratch import materialize
from quaybook.sources.tables import Source, open_tables

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB per group.
HLL_PRECISION_BITS = 14

# A KLL sketch of this size keeps the rank error within about 0.1% of the group's size.
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
PERCENTILE_SKETCH_SIZE = 4000

# The unscaled value of an absolute amount is below 10^19, so it fits a signed 64-bit integer once it is shifted.
_UNIT = Decimal(1).scaleb(-MONEY.scale)
_SHIFT = Decimal(5 * 10**18)

# A description is a heavy hitter if it appears on at least 1/N of the lines.
HEAVY_HITTER_DENOMINATOR = 200


def approx_lane_shipper_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct shippers per country lane by quarter, and merge the quarterly sketches for all-time counts."""
    shippers = F.filter(
        "parties",
        lambda party: (party["role"] == CONSIGNOR) & party["oh_code"].isNotNull(),
    )
    quarter = F.format_string("%04d-Q%d", F.year("js_e_dep"), F.quarter("js_e_dep"))
    quarterly_df = (
        open_tables(spark, source)
        .shipments.filter(all_not_null("js_e_dep"))
        .select(
            *alias_columns(**trade_lane_columns(), quarter=quarter),
            F.posexplode(shippers["oh_code"]).alias("index", "shipper")
        )
        .groupBy(*trade_lane_columns(), "quarter")
        .agg(
            F.count_if(F.col("index") == 0).alias("shipments"),
            F.hll_sketch_agg(F.xxhash64("shipper"), HLL_PRECISION_BITS).alias("sketch"),
        )
    )
    return (
        quarterly_df.withColumn("period", F.explode(F.array("quarter", F.lit("all"))))
        .groupBy(*trade_lane_columns(), "period")
        .agg(
            F.sum("shipments").alias("shipment_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("shipper_estimate"),
        )
    )


def approx_line_amount_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate percentiles of absolute line amounts per charge code and currency, for use as price benchmarks.

    The sketch stores amounts as integers, so every estimate is exactly one of its group's amounts.
    """
    amount = F.abs("al_osamount")
    sketch = F.kll_sketch_agg_bigint(
        (amount * 10**MONEY.scale - _SHIFT).cast("bigint"), PERCENTILE_SKETCH_SIZE
    )

    def estimate_quantile(fraction: float) -> Column:
        return (
            (F.kll_sketch_get_quantile_bigint("sketched", F.lit(fraction)) + _SHIFT)
            * _UNIT
        ).cast(MONEY)

    estimates = {
        name: estimate_quantile(fraction) for name, fraction in PERCENTILES.items()
    }
    return (
        keyed_lines(open_tables(spark, source))
        .filter(all_not_null("al_osamount"))
        .groupBy("al_ac", "currency")
        .agg(
            *alias_columns(
                line_count=F.count("*"), sketched=sketch, max_amount=F.max(amount)
            )
        )
        .select(
            "al_ac", "currency", "line_count", *alias_columns(**estimates), "max_amount"
        )
    )


def approx_frequent_line_texts(
    spark: SparkSession, source: Source, one_in: int = HEAVY_HITTER_DENOMINATOR
) -> DataFrame:
    """Find descriptions that appear on at least ``1 / one_in`` of the lines, as candidates for standard wording.

    The first pass uses ``2 * one_in`` counters per task to find every possible heavy hitter. The second pass counts
    only those candidates, so the long tail of descriptions is never shuffled.
    """
    descriptions_df = (
        open_tables(spark, source)
        .lines.select("al_desc")
        .filter(all_not_null("al_desc"))
    )
    freq_items_df = descriptions_df.freqItems(["al_desc"], 1 / (2 * one_in)).toDF(
        "texts"
    )
    candidates_df = materialize(
        freq_items_df.select(F.explode("texts").alias("al_desc"))
    ).withColumn("text", F.col("al_desc"))
    counts_df = materialize(
        lookup_join(descriptions_df, candidates_df, "al_desc").groupBy("text").count()
    )
    is_frequent = F.col("count") * one_in >= counts_df.select(F.sum("count")).scalar()
    return counts_df.filter(all_not_null("text") & is_frequent).toDF(
        "al_desc", "line_estimate"
    )
