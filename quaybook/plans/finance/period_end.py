"""Period-end reports: tax, exchange differences, accruals and cut-off."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.functions.dates import days_between, timestamp_lit, month_start
from quaybook.functions.ledger import (
    LEDGER_CURRENCY,
    PAYABLE,
    RECEIVABLE,
    in_ledger,
    ledger_tax_code,
)
from quaybook.functions.money import apply_exchange_rate, total
from quaybook.operators.joins import all_not_null, lookup_join, skew_join
from quaybook.plans.audit.reconciliation import explode_charge_sides
from quaybook.plans.ledger.documents import join_document_lines, with_line_totals
from quaybook.plans.ledger.rates import (
    CONVERTED,
    add_market_rate,
    converted_lines,
    market_rate_timeline,
)
from quaybook.plans.sheets.charges import keyed_jobs
from quaybook.sources.tables import Source, Tables, open_tables

CLOSING_DATE = "2024-12-31"

# Inclusive upper bound of each age band, in days.
AGE_BANDS = {"future": -1, "0-30": 30, "31-60": 60, "61-90": 90}
OLDEST_BAND = "over 90"


def _documents_in_book_currency(tables: Tables) -> DataFrame:
    companies = tables.companies.filter(
        F.col("gc_rx_nklocalcurrency") == LEDGER_CURRENCY
    )
    return lookup_join(
        tables.documents,
        companies.select(F.col("gc_pk").alias("ah_gc")),
        "ah_gc",
        "left_semi",
    )


def monthly_tax_return(spark: SparkSession, source: Source) -> DataFrame:
    """Sum net amounts and tax by month and exported tax code, for companies whose local currency is ringgit."""
    tables = open_tables(spark, source)
    documents = _documents_in_book_currency(tables).filter(
        in_ledger(PAYABLE, RECEIVABLE)
    )
    lines = lookup_join(
        join_document_lines(tables, documents),
        tables.tax_codes.withColumnRenamed("at_pk", "al_at"),
        "al_at",
    )
    return lines.groupBy(
        "ah_gc",
        "ah_ledger",
        *alias_columns(
            invoice_month=month_start("ah_invoicedate"),
            mapped_tax_code=ledger_tax_code(),
        )
    ).agg(
        *alias_columns(
            line_count=F.count("*"),
            net_amount=total("al_lineamount"),
            tax_amount=total("al_gstvat"),
        )
    )


def fx_rate_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the gain or loss from booking foreign-currency lines at job rates instead of the post-date market rate."""
    tables = open_tables(spark, source)
    lines = converted_lines(
        tables.replace(acc_transaction_header=_documents_in_book_currency(tables))
    )
    return (
        add_market_rate(
            lines.filter(F.col("rate_status") == CONVERTED),
            market_rate_timeline(tables),
        )
        .filter(F.col("todays_rate") > 0)
        .groupBy(
            "ah_gc",
            "ah_ledger",
            "currency",
            month_start("ah_postdate").alias("post_month"),
        )
        .agg(
            F.count("*").alias("line_count"),
            total("al_lineamount").alias("booked_amount"),
            total(
                apply_exchange_rate(F.col("local_amount"), F.col("todays_rate"), 2)
            ).alias("market_amount"),
        )
        .withColumn("variance", F.col("booked_amount") - F.col("market_amount"))
    )


def unposted_charge_ageing(
    spark: SparkSession, source: Source, closing_date: date | str = CLOSING_DATE
) -> DataFrame:
    """Report accrued costs and unbilled revenue as of the closing date, bucketed by days since shipment departure."""
    tables = open_tables(spark, source)
    as_of_date = date.fromisoformat(str(closing_date))
    posted_lines = join_document_lines(
        tables,
        tables.documents.filter(
            F.col("ah_postdate") < timestamp_lit(as_of_date + timedelta(days=1))
        ),
    )
    sides = tables.charges.select("jr_jh", "jr_gc", explode_charge_sides()).filter(
        F.col("amount") != 0
    )
    unposted_by_job = (
        skew_join(sides, posted_lines.select("al_pk"), "al_pk", "left_anti")
        .groupBy(
            "jr_jh",
            "jr_gc",
            F.when(F.col("side") == PAYABLE, "cost").otherwise("sell").alias("side"),
        )
        .agg(*alias_columns(charges=F.count("*"), amount=F.sum("amount")))
    )
    age_days = days_between("js_e_dep", timestamp_lit(as_of_date))
    band = F.coalesce(
        *(F.when(age_days <= max_days, name) for name, max_days in AGE_BANDS.items()),
        F.lit(OLDEST_BAND)
    )
    shipment_bands = tables.shipments.filter(all_not_null("js_e_dep")).select(
        "js_pk", band.alias("band")
    )
    return (
        lookup_join(
            unposted_by_job,
            skew_join(keyed_jobs(tables), shipment_bands, "js_pk"),
            "jr_jh",
        )
        .groupBy(
            "jr_gc", "side", F.coalesce("band", F.lit("undated")).alias("age_band")
        )
        .agg(
            *alias_columns(
                charge_count=F.sum("charges"),
                job_count=F.count("jr_jh"),
                open_amount=total("amount"),
            )
        )
    )


def late_posting_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Build the cut-off report: document totals by invoice month and post month, with the maximum posting lag."""
    tables = open_tables(spark, source)
    documents = tables.documents.filter(
        in_ledger(PAYABLE, RECEIVABLE) & all_not_null("ah_invoicedate", "ah_postdate")
    )
    month_columns = alias_columns(
        invoice_month=month_start("ah_invoicedate"),
        post_month=month_start("ah_postdate"),
    )
    monthly_totals = (
        with_line_totals(tables, documents, net=F.sum("al_lineamount"))
        .groupBy("ah_gc", "ah_ledger", *month_columns)
        .agg(
            F.count("*").alias("document_count"),
            total("net").alias("net_amount"),
            F.max(days_between("ah_invoicedate", "ah_postdate")).alias("max_lag_days"),
        )
    )
    # Each window partition holds one row per post month.
    invoice_month_window = Window.partitionBy("ah_gc", "ah_ledger", "invoice_month")
    document_count = F.sum("document_count")
    cumulative_share = document_count.over(
        invoice_month_window.orderBy("post_month")
    ) / document_count.over(invoice_month_window)
    return monthly_totals.withColumn("share_posted", cumulative_share)
