"""Exchange rates for ledger lines: the job rate and the market rate as of the post date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.functions.ledger import LEDGER_CURRENCY
from quaybook.functions.money import TOTAL_TYPE, divide_rounded
from quaybook.operators.intervals import build_timeline, lookup_timeline
from quaybook.operators.joins import all_not_null, lookup_join
from quaybook.plans.ledger.documents import keyed_lines, join_document_lines
from quaybook.sources.schemas import RATE
from quaybook.sources.tables import Source, Tables, open_tables

HOME = "home"
CONVERTED = "converted"

# Lines are valued at the sell rate of the market quotes of this type.
MARKET_RATE_TYPE = "BUY"


def jobs_with_rates(tables: Tables) -> DataFrame:
    """Return jobs keyed by ``ah_jh``, with a ``first_rates`` map from currency to the rate with the lowest primary key.

    The first rate is used even if it is null or zero and a later one is valid. The map has one entry per currency,
    however many rates the job has. It is joined at document level, which avoids an extra shuffle of the lines.
    """
    first_rates = (
        tables.job_rates.filter(all_not_null("jf_rx_nkratecurrency"))
        .groupBy(*alias_columns(jh_pk="jf_jh", currency="jf_rx_nkratecurrency"))
        .agg(F.min_by("jf_baserate", tables.key_order("jf_pk")).alias("rate"))
        .groupBy("jh_pk")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("currency", "rate"))).alias(
                "first_rates"
            )
        )
    )
    return tables.jobs.join(first_rates, "jh_pk", "left").withColumnRenamed(
        "jh_pk", "ah_jh"
    )


def job_rate() -> Column:
    """Look up the line's currency in its job's ``first_rates`` map."""
    return F.try_element_at("first_rates", "currency")


def convert_lines(lines: DataFrame, home_currency: Column) -> DataFrame:
    """Add ``rate_status``, ``local_amount`` and ``base_rate`` to lines that have their job's ``first_rates``.

    Foreign currency amounts are divided by the job rate. If the rate is missing, null or zero, the amount is left
    unconverted and the base rate is 1, or 0 if the job rate is zero.
    """
    rate = job_rate()
    amount = F.col("al_lineamount")
    status = F.col("rate_status")
    lines_with_status = lines.withColumn(
        "rate_status",
        F.when(F.col("currency") == home_currency, HOME)
        .when(rate != 0, CONVERTED)
        .when(rate == 0, "zero_rate")
        .when(
            F.array_contains(F.map_keys("first_rates"), F.col("currency")), "null_rate"
        )
        .otherwise("missing"),
    )
    local_amount = F.when(
        status == CONVERTED, divide_rounded(amount, rate, TOTAL_TYPE.scale)
    ).otherwise(amount)
    base_rate = F.coalesce(F.when(status != HOME, rate), F.lit(1).cast(RATE))
    return lines_with_status.withColumns(
        {"local_amount": local_amount.cast(TOTAL_TYPE), "base_rate": base_rate}
    )


def converted_lines(tables: Tables) -> DataFrame:
    """Return the lines of all documents that have a job, converted to their company's home currency."""
    currencies = tables.companies.select(
        *alias_columns(ah_gc="gc_pk", home_currency="gc_rx_nklocalcurrency")
    )
    documents = lookup_join(
        lookup_join(tables.documents, currencies, "ah_gc"),
        jobs_with_rates(tables),
        "ah_jh",
        "inner",
    )
    return convert_lines(join_document_lines(tables, documents), F.col("home_currency"))


def market_rate_timeline(
    tables: Tables, *priority: Column, rate_type: str = MARKET_RATE_TYPE
) -> DataFrame:
    """Build a timeline of effective quotes. The default priority is latest start, earliest expiry, then lowest rate."""
    quotes = tables.market_rates.filter(F.col("re_exratetype") == rate_type).select(
        F.col("re_rx_nkexcurrency").alias("currency"),
        "re_startdate",
        "re_expirydate",
        "re_sellrate",
    )
    priority = priority or (
        F.desc("re_startdate"),
        F.asc("re_expirydate"),
        F.asc_nulls_last("re_sellrate"),
    )
    return build_timeline(quotes, "currency", "re_startdate", "re_expirydate", priority)


def add_market_rate(
    lines: DataFrame, timeline: DataFrame, home_currency: str = LEDGER_CURRENCY
) -> DataFrame:
    """Add ``todays_rate`` and ``rate_start`` as of the post date. Gaps in the quotes produce nulls."""
    is_home_currency = F.col("currency").eqNullSafe(home_currency)
    return lookup_timeline(lines, timeline, "currency", "ah_postdate").withColumns(
        {
            "todays_rate": F.when(is_home_currency, F.lit(1).cast(RATE)).otherwise(
                F.col("re_sellrate")
            ),
            "rate_start": F.when(~is_home_currency, F.col("re_startdate")),
        }
    )


def ledger_line_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Convert all companies' lines at their job's first rate. ``rate_status`` explains any unconverted lines."""
    return converted_lines(open_tables(spark, source)).select(
        "al_pk",
        "ah_pk",
        F.col("ah_jh").alias("jh_pk"),
        "rate_status",
        "local_amount",
        "base_rate",
    )


def ledger_line_market_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return each line with the market rate in effect on its document's post date."""
    tables = open_tables(spark, source)
    lines = lookup_join(keyed_lines(tables), tables.documents, "ah_pk")
    return add_market_rate(lines, market_rate_timeline(tables)).select(
        "al_pk",
        "currency",
        F.col("ah_postdate").alias("post_date"),
        "todays_rate",
        "rate_start",
    )
