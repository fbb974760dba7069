"""Profit by job, trade lane and sales representative."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.functions.dates import month_start, calendar_months_between
from quaybook.functions.ledger import PAYABLE, RECEIVABLE, in_ledger
from quaybook.functions.money import safe_divide, total
from quaybook.functions.shipping import (
    trade_direction,
    trade_lane_columns,
    not_cancelled,
)
from quaybook.operators.joins import all_not_null
from quaybook.plans.ledger.documents import join_document_lines, join_job
from quaybook.plans.sheets.charges import with_company, join_shipment
from quaybook.sources.tables import Source, open_tables

# The grouping columns added at each level of the trade lane rollup.
LANE_LEVELS = (
    ("jr_gc",),
    ("direction",),
    ("transport_mode",),
    ("origin_country", "dest_country"),
)


def _profit() -> Column:
    return F.col("revenue") - F.col("cost")


def job_profit(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue, cost, margin and unposted amounts per job, split by company to avoid mixing currencies."""
    tables = open_tables(spark, source)
    job_totals = tables.charges.groupBy(F.col("jr_jh").alias("jh_pk"), "jr_gc").agg(
        F.count("*").alias("charge_count"),
        total("jr_localsellamt").alias("revenue"),
        total("jr_localcostamt").alias("cost"),
        total("jr_localsellamt", F.col("jr_al_arline").isNull()).alias(
            "unbilled_revenue"
        ),
        total("jr_localcostamt", F.col("jr_al_apline").isNull()).alias("accrued_cost"),
    )
    return job_totals.join(tables.jobs, "jh_pk").select(
        "jh_pk",
        "jr_gc",
        F.col("jh_jobnum").alias("job_num"),
        "charge_count",
        "revenue",
        "cost",
        _profit().alias("profit"),
        "unbilled_revenue",
        "accrued_cost",
        F.when(F.col("revenue") > 0, safe_divide(_profit(), "revenue")).alias("margin"),
    )


def trade_lane_profit_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up profit by company, direction, transport mode and country lane, with subtotals at each level."""
    tables = open_tables(spark, source)
    aggregates = alias_columns(revenue=total("revenue"), cost=total("cost"))
    job_totals = tables.charges.groupBy("jr_jh", "jr_gc").agg(
        *alias_columns(revenue=F.sum("jr_localsellamt"), cost=F.sum("jr_localcostamt"))
    )
    direction = trade_direction(
        "gc_rn_nkcountrycode", "js_rl_nkorigin", "js_rl_nkdestination"
    )
    lane_totals = (
        with_company(
            tables,
            join_shipment(tables, job_totals, tables.shipments.filter(not_cancelled())),
            "inner",
        )
        .groupBy(
            "jr_gc",
            *alias_columns(
                direction=direction,
                transport_mode="js_transportmode",
                **trade_lane_columns(),
            ),
        )
        .agg(F.count_distinct("js_pk").alias("shipments"), *aggregates)
    )
    # Within a company, each shipment belongs to one group at the finest grain, so the distinct counts are additive.
    grouping_sets = [sum(LANE_LEVELS[: i + 1], ()) for i in range(len(LANE_LEVELS))]
    depth = sum(1 - F.grouping(level[0]) for level in LANE_LEVELS)
    return (
        lane_totals.groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(
            depth.alias("depth"),
            F.sum("shipments").alias("shipment_count"),
            *aggregates,
        )
        .select(
            "depth",
            *grouping_sets[-1],
            "shipment_count",
            "revenue",
            "cost",
            _profit().alias("profit"),
        )
    )


def sales_rep_monthly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Report each sales rep's monthly billed revenue, cost and year-to-date profit, including inactive months."""
    tables = open_tables(spark, source)
    documents = tables.documents.filter(
        in_ledger(PAYABLE, RECEIVABLE) & all_not_null("ah_invoicedate")
    )
    active_months = (
        join_document_lines(tables, join_job(tables, documents))
        .groupBy(
            "ah_gc",
            *alias_columns(
                sales_rep="jh_gs_nkrepsales", month=month_start("ah_invoicedate")
            ),
        )
        .agg(
            total("al_lineamount", in_ledger(RECEIVABLE)).alias("revenue"),
            (-total("al_lineamount", in_ledger(PAYABLE))).alias("cost"),
        )
    )
    # Each window partition holds one row per month. Explode each active month to zero-fill the gap until the next one.
    rep_keys = ("ah_gc", "sales_rep")
    months_until_next = calendar_months_between(
        "month", F.lead("month").over(Window.partitionBy(*rep_keys).orderBy("month"))
    )
    all_months = (
        active_months.withColumn("span", F.coalesce(months_until_next, F.lit(1)))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .select(
            *rep_keys,
            F.add_months("month", "offset").alias("invoice_month"),
            *(
                F.when(F.col("offset") == 0, F.col(name)).otherwise(0).alias(name)
                for name in ("revenue", "cost")
            ),
        )
    )
    rep_window = Window.partitionBy(*rep_keys).orderBy("invoice_month")
    ytd_window = Window.partitionBy(*rep_keys, F.year("invoice_month")).orderBy(
        "invoice_month"
    )
    return all_months.withColumns(
        {
            "prior_revenue": F.lag("revenue").over(rep_window),
            "ytd_profit": F.sum(_profit()).over(ytd_window),
        }
    )
