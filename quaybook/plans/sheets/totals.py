"""Charge group subtotals and grand totals for the shipment sheet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.functions.money import TOTAL_TYPE, zero_if_null, total
from quaybook.operators.joins import all_not_null, lookup_join
from quaybook.plans.sheets.charges import (
    coded_charges,
    repartition_charges_by_job,
    is_salted,
    job_join_keys,
    keyed_jobs,
    with_charge_code,
)
from quaybook.sources.tables import Source, Tables, open_tables

# The home currency of the printed sheet, regardless of company.
SHEET_CURRENCY = "JPY"

COST_TOTALS = (
    "total_os_cost_amount_jpy",
    "total_local_cost_amount_jpy",
    "cost_sub_total",
)
SELL_TOTALS = (
    "total_os_sell_amount_jpy",
    "total_sell_local_amount_jpy",
    "sell_sub_total",
)
GRAND_TOTALS = ("grand_total_sell", "grand_total_cost")
SUBTOTALS = COST_TOTALS + SELL_TOTALS
TOTAL_COLUMNS = SUBTOTALS + GRAND_TOTALS


def _subtotal_amounts(home_currency: str | Column) -> dict[str, Column]:
    """Return expressions for a charge's contribution to each of the ``SUBTOTALS``."""
    is_home_currency_cost = F.col("jr_rx_nkcostcurrency") == home_currency
    is_home_currency_sell = F.col("jr_rx_nksellcurrency") == home_currency
    return {
        "total_os_cost_amount_jpy": F.when(
            is_home_currency_cost, F.col("jr_oscostamt")
        ),
        "total_local_cost_amount_jpy": F.when(
            ~is_home_currency_cost, F.col("jr_localcostamt")
        ),
        "cost_sub_total": F.when(is_home_currency_cost, F.col("jr_oscostamt")),
        "total_os_sell_amount_jpy": F.when(
            is_home_currency_sell, F.col("jr_ossellamt")
        ),
        "total_sell_local_amount_jpy": F.when(
            ~is_home_currency_sell, F.col("jr_localsellamt")
        ),
        "sell_sub_total": F.col("jr_localsellamt"),
    }


def group_subtotals(
    tables: Tables,
    home_currency: str | Column = SHEET_CURRENCY,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``SUBTOTALS`` and total ``sell`` and ``cost`` per ``charge_group`` and ``js_pk`` referenced by a job.

    Cost and sell amounts are each split into home and foreign currency; a charge with a null currency counts as
    neither. The subtotals are asymmetric to match the printed sheet: ``sell_sub_total`` includes all sales, but
    ``cost_sub_total`` only includes home currency costs. ``extra_keys`` lists additional charge columns to group by.
    """
    subtotals = {
        name: total(amount) for name, amount in _subtotal_amounts(home_currency).items()
    }
    sums = alias_columns(
        **subtotals, sell=F.sum("jr_localsellamt"), cost=F.sum("jr_localcostamt")
    )
    join_keys = job_join_keys(tables)
    group_keys = ["js_pk", *extra_keys, "charge_group"]
    charges = lookup_join(
        coded_charges(tables),
        keyed_jobs(tables).filter(all_not_null("js_pk")),
        join_keys,
        "inner",
    )
    if not is_salted(tables):
        return charges.groupBy(*group_keys).agg(*sums)
    # Pre-aggregate per salted key on the join's partitioning, then shuffle once by shipment for all later steps.
    partial_sums = (
        charges.groupBy(*join_keys, *group_keys)
        .agg(*sums)
        .drop(*join_keys)
        .repartition("js_pk")
    )
    final_sums = (
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in partial_sums.drop(*group_keys).schema
    )
    return partial_sums.groupBy(*group_keys).agg(*final_sums)


def with_partial_totals(
    tables: Tables, home_currency: str | Column, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return :func:`repartition_charges_by_job` with charge codes and partial totals per salted job key.

    The totals are the ``SUBTOTALS`` of the charge's group and the ``sell`` and ``cost`` across all groups, each further
    partitioned by ``extra_keys``.
    """
    base_window = Window.partitionBy(*job_join_keys(tables), *extra_keys).orderBy(
        "charge_group"
    )
    group_window = base_window.rangeBetween(Window.currentRow, Window.currentRow)
    full_window = base_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    amounts = _subtotal_amounts(home_currency)
    subtotals = {
        name: zero_if_null(F.sum(amount).over(group_window)).cast(TOTAL_TYPE)
        for name, amount in amounts.items()
    }
    sums = alias_columns(
        **subtotals,
        sell=F.sum("jr_localsellamt").over(full_window),
        cost=F.sum("jr_localcostamt").over(full_window)
    )
    return with_charge_code(tables, repartition_charges_by_job(tables)).select(
        "*", *sums
    )


def grand_totals() -> dict[str, Column]:
    """Return aggregates over a shipment's :func:`group_subtotals`. Unlike a subtotal, each is null if all its inputs are."""
    return dict(zip(GRAND_TOTALS, (F.sum("sell"), F.sum("cost"))))


def charge_group_subtotals(
    spark: SparkSession, source: Source, home_currency: str = SHEET_CURRENCY
) -> DataFrame:
    """Return the sheet's subtotals and grand totals as numeric columns, per shipment and charge group."""
    tables = open_tables(spark, source)
    # Each window partition has one row per charge group, regardless of how many charges the shipment has.
    shipment_window = Window.partitionBy("js_pk")
    return (
        group_subtotals(tables, home_currency)
        .join(tables.shipments.select("js_pk"), "js_pk")
        .withColumns(
            {
                name: amount.over(shipment_window)
                for name, amount in grand_totals().items()
            }
        )
        .select("js_pk", "charge_group", *TOTAL_COLUMNS)
    )
