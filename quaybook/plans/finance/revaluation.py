"""Month-end revaluation of unposted cost and revenue in foreign currencies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quaybook.functions.columns import alias_columns
from quaybook.functions.dates import TimestampLike, timestamp_lit, month_start
from quaybook.functions.money import (
    TOTAL_TYPE,
    divide_rounded,
    apply_exchange_rate,
    total,
)
from quaybook.operators.joins import all_not_null, lookup_join
from quaybook.plans.finance.closing import monthly_rates
from quaybook.plans.ledger.documents import join_document_lines
from quaybook.plans.sheets.charges import with_company, join_shipment
from quaybook.sources.schemas import RATE
from quaybook.sources.scratch import materialize
from quaybook.sources.tables import Source, Tables, open_tables

CLOSING_MONTH = "2024-12-01"

# Source columns for each charge side: (currency, foreign amount, local amount, posted line key).
_SIDES = {
    "cost": ("jr_rx_nkcostcurrency", "jr_oscostamt", "jr_localcostamt", "jr_al_apline"),
    "sell": ("jr_rx_nksellcurrency", "jr_ossellamt", "jr_localsellamt", "jr_al_arline"),
}
_POSITION_KEYS = ("jr_gc", "books", "side", "currency")
_POSITION_MEASURES = ("open_count", "foreign_amount", "booked_amount")
_CROSS_RATE_TYPE = DecimalType(RATE.precision + RATE.scale + 1, RATE.scale)


def _foreign_currency_sides(tables: Tables) -> DataFrame:
    """Return the non-zero charge sides whose currency differs from the company's local currency (``books``)."""
    side_structs = (
        F.struct(
            *alias_columns(
                side=F.lit(side),
                currency=currency,
                foreign_amount=foreign,
                booked_amount=local,
                al_pk=line_key,
            )
        )
        for side, (currency, foreign, local, line_key) in _SIDES.items()
    )
    charges = with_company(tables, tables.charges, "inner")
    sides = charges.select(
        "jr_jh",
        "jr_gc",
        *alias_columns(books="gc_rx_nklocalcurrency"),
        F.inline(F.array(*side_structs)),
    )
    return sides.filter(
        "booked_amount != 0 AND foreign_amount IS NOT NULL AND currency != books"
    )


def open_positions(
    tables: Tables, closing_month: TimestampLike = CLOSING_MONTH
) -> DataFrame:
    """Compute month-end balances of accrued, unposted foreign charges per company, side, currency and ``month``.

    A charge side changes its position only twice, on departure and on posting. Months between movements are
    forward-filled after aggregation, so the work does not grow with how long the sides stay open.
    """
    last_month = month_start(timestamp_lit(closing_month))
    month = F.col("month")
    posted_lines = join_document_lines(tables, tables.documents).select(
        "al_pk", month_start("ah_postdate").alias("posted")
    )
    aggregates = alias_columns(
        open_count=F.count("*"),
        foreign_amount=total("foreign_amount"),
        booked_amount=total("booked_amount"),
    )
    side_totals = (
        lookup_join(_foreign_currency_sides(tables), posted_lines, "al_pk")
        .groupBy("jr_jh", *_POSITION_KEYS, "posted")
        .agg(*aggregates)
    )
    departures = tables.shipments.filter(all_not_null("js_e_dep")).select(
        "js_pk", month_start("js_e_dep").alias("left")
    )
    accrued = join_shipment(tables, side_totals, departures).filter(
        "posted IS NULL OR posted > left"
    )
    accrual = F.struct(*alias_columns(month="left"), *_POSITION_MEASURES)
    release = F.struct(
        *alias_columns(
            month="posted", **{name: -F.col(name) for name in _POSITION_MEASURES}
        )
    )
    deltas = accrued.select(
        *_POSITION_KEYS, F.inline(F.array(accrual, release))
    ).filter(month <= last_month)
    movements = deltas.groupBy(*_POSITION_KEYS, month).agg(
        *(F.sum(name).alias(name) for name in _POSITION_MEASURES)
    )
    # Each window partition holds one row per month.
    position_window = Window.partitionBy(*_POSITION_KEYS).orderBy(month)
    balances = {name: F.sum(name).over(position_window) for name in _POSITION_MEASURES}
    intervals = movements.withColumns(
        balances
        | {
            "until": F.coalesce(
                F.add_months(F.lead(month).over(position_window), -1), last_month
            )
        }
    )
    months = F.explode(F.sequence(month, "until", F.expr("INTERVAL 1 MONTH"))).alias(
        "month"
    )
    return intervals.filter("open_count > 0").select(
        *_POSITION_KEYS, months, *_POSITION_MEASURES
    )


def foreign_accrual_revaluation(
    spark: SparkSession, source: Source, closing_month: TimestampLike = CLOSING_MONTH
) -> DataFrame:
    """Revalue each company's open foreign cost and revenue at every month end and compute the unrealised gain.

    Each currency uses its last valid market rate of the month. Rates are quoted in ringgit, so ``closing_rate`` is the
    cross rate into the company's currency. If either quote is missing, the position is listed but not revalued.
    """
    tables = open_tables(spark, source)
    positions = materialize(open_positions(tables, closing_month))
    currency_months = positions.select(
        *alias_columns(
            currency=F.explode(F.array("currency", "books")), post_month="month"
        )
    ).distinct()
    rates = materialize(
        monthly_rates(tables, currency_months).select(
            "currency", "post_month", "closing_rate"
        )
    )
    for currency_col in ("currency", "books"):
        positions = lookup_join(
            positions,
            rates.toDF(currency_col, "month", f"{currency_col}_rate"),
            [currency_col, "month"],
        )
    cross_rate = divide_rounded(
        F.col("currency_rate"), F.col("books_rate"), RATE.scale
    ).cast(_CROSS_RATE_TYPE)
    revalued_amount = apply_exchange_rate(
        F.col("foreign_amount"), cross_rate, 2, _CROSS_RATE_TYPE
    ).cast("decimal(36,2)")
    value_change = revalued_amount - F.col("booked_amount")
    revaluation_columns = alias_columns(
        closing_rate=cross_rate.cast("decimal(38,9)"),
        revalued_amount=revalued_amount.cast("decimal(38,2)"),
        unrealised_gain=F.when(F.col("side") == "sell", value_change)
        .otherwise(-value_change)
        .cast(TOTAL_TYPE),
    )
    return positions.select(
        "jr_gc", "side", "currency", "month", *_POSITION_MEASURES, *revaluation_columns
    )
