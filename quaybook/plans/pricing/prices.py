"""Cost analysis: audits against charge descriptions, price history and outlier detection."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaybook.functions.columns import optimizer_barrier, alias_columns
from quaybook.functions.dates import month_start
from quaybook.functions.money import TOTAL_TYPE, differs_materially
from quaybook.functions.text import (
    extract_unit_price,
    extract_quantity,
    extract_first_number,
)
from quaybook.operators.joins import all_not_null, skew_join
from quaybook.operators.ordered import quantile, value_distribution
from quaybook.plans.sheets.charges import join_shipment
from quaybook.sources.schemas import MONEY
from quaybook.sources.scratch import materialize
from quaybook.sources.tables import Source, open_tables

MIN_PEERS = 20
OUTLIER_THRESHOLD = 3


def described_price_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find charges whose cost differs from the quantity times the unit price parsed from their description."""
    charges = open_tables(spark, source).charges.filter(
        (F.col("jr_oscostamt") != 0) & F.col("jr_desc").contains("@")
    )
    parsed_values = optimizer_barrier(
        quantity=extract_first_number(extract_quantity("jr_desc")),
        price=extract_first_number(extract_unit_price("jr_desc")),
    )
    expected_cost = F.round(F.col("quantity") * F.col("price"), TOTAL_TYPE.scale)
    actual_cost = F.abs("jr_oscostamt")
    return (
        charges.select("jr_jh", "jr_desc", "jr_oscostamt", parsed_values)
        .filter(differs_materially(actual_cost, expected_cost))
        .select(
            "jr_jh",
            "jr_desc",
            "jr_oscostamt",
            F.col("quantity").cast(MONEY).alias("quantity_value"),
            F.col("price").cast(MONEY).alias("price_value"),
            expected_cost.cast(TOTAL_TYPE).alias("described_amount"),
            (actual_cost - expected_cost).cast(TOTAL_TYPE).alias("difference"),
        )
    )


def creditor_price_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build each creditor's price history as validity periods, using each month's most frequent parsed unit price."""
    tables = open_tables(spark, source)
    tariff_keys = ["jr_oh_costaccount", "jr_ac", "currency"]
    priced_charges = (
        tables.charges.filter(F.col("jr_desc").contains("@"))
        .withColumnRenamed("jr_rx_nkcostcurrency", "currency")
        .withColumn("price", extract_first_number(extract_unit_price("jr_desc")))
        .filter(all_not_null(*tariff_keys, "price"))
    )
    departure_months = tables.shipments.filter(all_not_null("js_e_dep")).select(
        "js_pk", month_start("js_e_dep").alias("month")
    )
    monthly_prices = (
        join_shipment(tables, priced_charges, departure_months)
        .groupBy(*tariff_keys, "month", "price")
        .count()
        .groupBy(*tariff_keys, "month")
        .agg(
            *alias_columns(
                price=F.min_by("price", F.struct(-F.col("count"), "price")),
                observed=F.sum("count"),
            )
        )
    )
    # Each window partition has one row per month. A period is identified by its first month, when the price changes.
    month_window = Window.partitionBy(*tariff_keys).orderBy("month")
    reverse_cumulative_count = F.sum("observed").over(
        Window.partitionBy(*tariff_keys).orderBy(F.desc("month"))
    )
    price_changed = ~F.col("price").eqNullSafe(F.lag("price").over(month_window))
    period_starts = monthly_prices.withColumns(
        {"changes": price_changed, "from_here_on": reverse_cumulative_count}
    ).filter(F.col("changes"))
    return period_starts.select(
        *tariff_keys,
        F.col("month").alias("valid_from"),
        F.lead("month").over(month_window).alias("valid_to"),
        F.col("price").cast(MONEY),
        (F.col("from_here_on") - F.lead("from_here_on", 1, 0).over(month_window)).alias(
            "charge_count"
        ),
    )


def cost_amount_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Find costs more than three interquartile ranges above the upper quartile for their charge code and currency."""
    peer_keys = ["jr_ac", "jr_rx_nkcostcurrency"]
    costs = open_tables(spark, source).charges.filter(
        all_not_null(*peer_keys) & (F.col("jr_oscostamt") > 0)
    )
    # Materialize the quartiles so Spark knows their size and can broadcast them if they are small.
    quartiles = materialize(
        value_distribution(costs, peer_keys, "jr_oscostamt")
        .groupBy(*peer_keys)
        .agg(
            quantile("jr_oscostamt", Fraction(1, 4)).alias("q1"),
            quantile("jr_oscostamt", Fraction(3, 4)).alias("q3"),
            F.sum("count").alias("peer_count"),
        )
        .filter(F.col("peer_count") >= MIN_PEERS)
    )
    upper_bounds = quartiles.withColumn(
        "fence", F.col("q3") + (F.col("q3") - F.col("q1")) * OUTLIER_THRESHOLD
    )
    return (
        skew_join(costs, upper_bounds, peer_keys)
        .filter(F.col("jr_oscostamt") > F.col("fence"))
        .select(
            "jr_jh",
            "jr_ac",
            "jr_oh_costaccount",
            "jr_rx_nkcostcurrency",
            "jr_oscostamt",
            "q1",
            "q3",
            "peer_count",
        )
    )
