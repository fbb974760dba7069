"""Debtor reports: running statements, revenue concentration and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.functions.dates import calendar_day, month_start, calendar_months_between
from quaybook.functions.ledger import RECEIVABLE, in_ledger, is_invoice
from quaybook.functions.money import safe_divide, total
from quaybook.operators.joins import all_not_null, lookup_join
from quaybook.operators.ordered import running_sums
from quaybook.plans.ledger.documents import with_line_totals
from quaybook.sources.tables import Source, open_tables

ACCOUNT_KEYS = ("ah_gc", "ah_oh")
RECENT_DAYS = 30

# A debtor gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked debtors.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}
LAST_CLASS = "C"


def debtor_running_statement(spark: SparkSession, source: Source) -> DataFrame:
    """List each account's posted documents with their position, a running total and a rolling 30-day total."""
    tables = open_tables(spark, source)
    documents = tables.documents.filter(
        in_ledger(RECEIVABLE) & all_not_null(*ACCOUNT_KEYS, "ah_postdate")
    )
    entries = with_line_totals(
        tables,
        documents.select("ah_pk", *ACCOUNT_KEYS, "ah_postdate"),
        amount=total("al_lineamount") + total("al_gstvat"),
    )
    statement = running_sums(
        entries.withColumn("count", F.lit(1)),
        ACCOUNT_KEYS,
        ["ah_postdate", "ah_pk"],
        ["count", "amount"],
    ).withColumn("day", F.unix_date(calendar_day("ah_postdate")))
    # Each window partition holds one row per day, regardless of how many documents the account has.
    rolling_window = (
        Window.partitionBy(*ACCOUNT_KEYS)
        .orderBy("day")
        .rangeBetween(1 - RECENT_DAYS, 0)
    )
    rolling_totals = statement.groupBy(*ACCOUNT_KEYS, "day").agg(
        F.sum(F.sum("amount")).over(rolling_window).alias("last_30_days")
    )
    return lookup_join(statement, rolling_totals, [*ACCOUNT_KEYS, "day"]).select(
        *entries.columns,
        *alias_columns(position="running_count", running_total="running_amount"),
        "last_30_days",
    )


def debtor_revenue_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each company's debtors by billed revenue and classify them as A, B or C by cumulative share."""
    tables = open_tables(spark, source)
    documents = tables.documents.filter(
        in_ledger(RECEIVABLE) & all_not_null(*ACCOUNT_KEYS)
    )
    debtors = (
        with_line_totals(tables, documents, net=F.sum("al_lineamount"))
        .groupBy(*ACCOUNT_KEYS)
        .agg(*alias_columns(revenue=total("net"), count=F.lit(1)))
        .filter(F.col("revenue") > 0)
    )
    ranked = running_sums(
        debtors, ["ah_gc"], [F.desc("revenue"), "ah_oh"], ["count", "revenue"]
    )
    preceding_revenue = F.col("running_revenue") - F.col("revenue")
    class_cases = [
        F.when(preceding_revenue * 100 < F.col("total_revenue") * threshold, name)
        for name, threshold in ABC_CLASS_THRESHOLDS.items()
    ]
    return lookup_join(
        ranked, tables.organisations.withColumnRenamed("oh_pk", "ah_oh"), "ah_oh"
    ).select(
        *ACCOUNT_KEYS,
        "oh_code",
        "revenue",
        F.col("running_count").alias("position"),
        safe_divide("running_revenue", "total_revenue").alias("cumulative_share"),
        F.coalesce(*class_cases, F.lit(LAST_CLASS)).alias("abc_class"),
    )


def debtor_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Group debtors into cohorts by first invoice month and count how many are invoiced in each subsequent month."""
    documents = open_tables(spark, source).documents
    monthly_activity = (
        documents.filter(
            is_invoice(RECEIVABLE) & all_not_null("ah_oh", "ah_invoicedate")
        )
        .groupBy("ah_oh", month_start("ah_invoicedate").alias("month"))
        .count()
    )
    # Both windows hold one row per month per partition. A cohort peaks in its first month, so the maximum is its size.
    return (
        monthly_activity.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("ah_oh"))
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(*alias_columns(active_debtors=F.count("*"), invoice_count=F.sum("count")))
        .withColumn(
            "cohort_size",
            F.max("active_debtors").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", safe_divide("active_debtors", "cohort_size"))
    )
