"""Checks for conflicting or missing exchange rates, with proposed fallback rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.functions.dates import calendar_day
from quaybook.functions.ledger import LEDGER_CURRENCY
from quaybook.functions.money import zero_if_null, total
from quaybook.operators.joins import all_not_null, skew_join
from quaybook.operators.ordered import asof_join
from quaybook.plans.ledger.documents import join_document_lines
from quaybook.plans.ledger.rates import (
    CONVERTED,
    HOME,
    add_market_rate,
    converted_lines,
    market_rate_timeline,
)
from quaybook.sources.scratch import materialize
from quaybook.sources.tables import Source, Tables, open_tables


def job_rate_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return jobs and currencies where the extract rate (first by key) differs from the sheet header rate (last)."""
    tables = open_tables(spark, source)
    conflicts = (
        tables.job_rates.filter(all_not_null("jf_jh", "jf_rx_nkratecurrency"))
        .groupBy(*alias_columns(jh_pk="jf_jh", currency="jf_rx_nkratecurrency"))
        .agg(
            F.min_by("jf_baserate", "jf_pk").alias("extract_rate"),
            F.max_by("jf_baserate", "jf_pk").alias("header_rate"),
            F.count("*").alias("rate_rows"),
        )
        .filter(~F.col("extract_rate").eqNullSafe(F.col("header_rate")))
    )
    documents = tables.documents.withColumnRenamed("ah_jh", "jh_pk")
    exposure = (
        join_document_lines(
            tables,
            skew_join(documents, conflicts.select("jh_pk"), "jh_pk", "left_semi"),
        )
        .groupBy("jh_pk", "currency")
        .agg(
            *alias_columns(
                line_count=F.count("*"), gross_amount=total(F.abs("al_lineamount"))
            )
        )
    )
    return (
        conflicts.join(exposure, ["jh_pk", "currency"], "left")
        .join(tables.jobs.select("jh_pk"), "jh_pk")
        .withColumns(
            {name: zero_if_null(name) for name in ("line_count", "gross_amount")}
        )
    )


def missing_rate_proposals(spark: SparkSession, source: Source) -> DataFrame:
    """For each unconverted foreign-currency line, propose the rate its company had last used for that currency."""
    foreign_lines = materialize(
        converted_lines(open_tables(spark, source))
        .filter(F.col("currency").isNotNull() & (F.col("rate_status") != HOME))
        .select("al_pk", "ah_gc", "currency", "ah_postdate", "rate_status", "base_rate")
    )
    is_converted = F.col("rate_status") == CONVERTED
    rate_history = (
        foreign_lines.filter(is_converted)
        .groupBy("ah_gc", "currency", "ah_postdate")
        .agg(
            *alias_columns(
                donor_al_pk=F.min("al_pk"), proposed_rate=F.min_by("base_rate", "al_pk")
            )
        )
        .withColumn("donor_post_date", F.col("ah_postdate"))
    )
    unconverted_lines = foreign_lines.filter(~is_converted).drop("base_rate")
    return asof_join(
        unconverted_lines, rate_history, ["ah_gc", "currency"], "ah_postdate", "al_pk"
    ).select(
        "al_pk",
        "currency",
        "rate_status",
        "donor_al_pk",
        "donor_post_date",
        "proposed_rate",
    )


def _posted_foreign_lines(tables: Tables) -> DataFrame:
    posted_documents = tables.documents.filter(all_not_null("ah_postdate"))
    return join_document_lines(tables, posted_documents).filter(
        F.col("currency") != LEDGER_CURRENCY
    )


def ambiguous_market_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the days on which lines were posted in a currency with conflicting quotes.

    On these days the market rate in the extracts depends on which quote takes precedence.
    """
    tables = open_tables(spark, source)
    lines = _posted_foreign_lines(tables).select(
        "currency", "ah_postdate", "al_osamount"
    )
    for rate_col, sort_order in (
        ("lowest", F.asc_nulls_last),
        ("highest", F.desc_nulls_last),
    ):
        lines_with_rate = add_market_rate(
            lines, market_rate_timeline(tables, sort_order("re_sellrate"))
        )
        lines = lines_with_rate.select(
            *lines.columns, F.col("todays_rate").alias(rate_col)
        )
    return (
        lines.filter(F.col("lowest") < F.col("highest"))
        .groupBy("currency", calendar_day("ah_postdate").alias("post_day"))
        .agg(
            F.min("lowest").alias("lowest_rate"),
            F.max("highest").alias("highest_rate"),
            F.count("*").alias("line_count"),
            total(F.abs("al_osamount")).alias("gross_amount"),
        )
    )


def market_rate_gap_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return the periods of consecutive days on which posted lines had no market rate, per currency."""
    tables = open_tables(spark, source)
    gap_days = (
        add_market_rate(_posted_foreign_lines(tables), market_rate_timeline(tables))
        .filter(F.col("todays_rate").isNull())
        .groupBy("currency", calendar_day("ah_postdate").alias("day"))
        .agg(*alias_columns(lines=F.count("*"), documents=F.count_distinct("ah_pk")))
    )
    # Gaps and islands: the window has one row per day, so date minus row number is constant across consecutive days.
    island_id = F.unix_date("day") - F.row_number().over(
        Window.partitionBy("currency").orderBy("day")
    )
    return (
        gap_days.withColumn("run", island_id)
        .groupBy("currency", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("lines").alias("line_count"),
            F.sum("documents").alias("document_count"),
        )
        .drop("run")
    )
