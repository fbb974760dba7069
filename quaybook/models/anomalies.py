"""Anomaly scoring of payable invoices against per-creditor baselines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.functions.dates import days_between
from quaybook.functions.ledger import PAYABLE, is_invoice
from quaybook.functions.money import zero_if_null, total
from quaybook.operators.joins import lookup_join, skew_join
from quaybook.operators.sizing import broadcast_if_small, materialize_if_large
from quaybook.plans.ledger.documents import join_document_lines
from quaybook.plans.ledger.rates import job_rate, jobs_with_rates
from quaybook.sources.scratch import materialize
from quaybook.sources.tables import Source, Tables, open_tables

CREDITOR_KEYS = ("ah_gc", "ah_oh")
LINE_GROUP_KEYS = (*CREDITOR_KEYS, "al_ac", "currency")
SIGNALS = ("amount", "code", "rate", "timing")

# Minimum number of observations in a baseline, excluding the row being scored.
MIN_PEERS = 4

# Standard deviation floor per metric, so a small change from a zero-variance creditor is not flagged.
MIN_STDDEVS = {"log_amount": 0.25, "log_rate": 0.02, "log_lag": 0.25}


def _with_baseline_stats(
    df: DataFrame,
    observations: DataFrame,
    keys: list[str],
    metric_col: str,
    output_col: str,
) -> DataFrame:
    """Add a struct with the count, sum and sum of squares of a metric over ``observations``, grouped by ``keys``."""
    value = F.col(metric_col)
    stats = F.struct(
        *alias_columns(
            count=F.count(value), sum=F.sum(value), squares=F.sum(value * value)
        )
    )
    return lookup_join(
        df, observations.groupBy(*keys).agg(stats.alias(output_col)), keys
    )


def _leave_one_out_zscore(metric_col: str, baseline_col: str) -> Column:
    """Return the absolute z-score of a metric against its baseline, or null if there are too few observations.

    The row is excluded from its own baseline; otherwise an outlier would inflate the variance used to score it.
    """
    value = F.col(metric_col)
    stats = F.col(baseline_col)
    peer_count = stats["count"] - 1
    mean = (stats["sum"] - value) / peer_count
    variance = F.greatest(
        (stats["squares"] - value * value) / peer_count - mean * mean,
        F.lit(MIN_STDDEVS[metric_col] ** 2),
    )
    # Small-sample correction: inflate the variance to account for uncertainty in the estimated mean and variance.
    return F.when(
        peer_count >= MIN_PEERS,
        F.abs(value - mean) / F.sqrt(variance * (peer_count + 1) / (peer_count - 3)),
    )


def _line_baselines(lines: DataFrame) -> DataFrame:
    """Return all line-level baselines in one row per ``LINE_GROUP_KEYS``, so the lines need only one join."""
    code_counts = lines.groupBy(*CREDITOR_KEYS, "al_ac").agg(
        F.count("log_amount").alias("uses")
    )
    line_groups = lines.select(*LINE_GROUP_KEYS).distinct()
    baselines = lookup_join(
        line_groups,
        code_counts.groupBy(*CREDITOR_KEYS).agg(F.max("uses").alias("most_uses")),
        CREDITOR_KEYS,
    )
    baselines = _with_baseline_stats(
        baselines, lines, [*CREDITOR_KEYS, "al_ac"], "log_amount", "own_amounts"
    )
    baselines = _with_baseline_stats(
        baselines, lines, ["ah_gc", "al_ac"], "log_amount", "all_amounts"
    )
    return _with_baseline_stats(
        baselines, lines, [*CREDITOR_KEYS, "currency"], "log_rate", "own_rates"
    )


def _line_signals(tables: Tables, invoices: DataFrame) -> DataFrame:
    """Return each invoice's net amount and its maximum line-level anomaly scores for amount, charge code and rate."""
    log_columns = alias_columns(
        log_amount=F.log(F.abs("al_lineamount")), log_rate=F.log(job_rate())
    )
    lines_with_rates = join_document_lines(
        tables, lookup_join(invoices, jobs_with_rates(tables), "ah_jh")
    )
    lines = materialize(
        lines_with_rates.select(
            "ah_pk", *CREDITOR_KEYS, "al_ac", "currency", "al_lineamount", *log_columns
        )
    )
    lines_with_baselines = skew_join(
        lines,
        broadcast_if_small(materialize_if_large(_line_baselines(lines))),
        LINE_GROUP_KEYS,
        match_nulls=True,
    )
    # Convert the frequency ratio to the z-score scale: the normal density at z is its peak divided by exp(z^2 / 2).
    rarity_score = F.sqrt(2 * F.log(F.try_divide("most_uses", "own_amounts.count")))
    amount_score = F.coalesce(
        _leave_one_out_zscore("log_amount", "own_amounts"),
        _leave_one_out_zscore("log_amount", "all_amounts"),
    )
    return lines_with_baselines.groupBy("ah_pk").agg(
        total("al_lineamount").alias("net_amount"),
        *alias_columns(
            amount=F.max(amount_score),
            code=F.max(rarity_score),
            rate=F.max(_leave_one_out_zscore("log_rate", "own_rates")),
        ),
    )


def unusual_payable_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute an anomaly score for each payable invoice relative to its creditor's other invoices.

    There are four signals, each measured in standard deviations and 0 if there is no baseline: line amount per charge
    code (falling back to all creditors if this one rarely bills the code), charge code rarity, job rate per currency,
    and the lag from invoice date to posting date. ``score`` is their root sum of squares, and ``main_reason`` names
    the largest signal.
    """
    tables = open_tables(spark, source)
    # Apply asinh to the lag in weeks: it behaves like a log transform but also handles zero and negative lags.
    log_lag = F.asinh(days_between("ah_invoicedate", "ah_postdate") / 7)
    invoices = tables.documents.filter(is_invoice(PAYABLE)).withColumn(
        "log_lag", log_lag
    )
    invoices_with_lag_stats = _with_baseline_stats(
        invoices, invoices, list(CREDITOR_KEYS), "log_lag", "own_lags"
    )
    scored = (
        lookup_join(
            invoices_with_lag_stats,
            tables.organisations.withColumnRenamed("oh_pk", "ah_oh"),
            "ah_oh",
        )
        .withColumn("timing", _leave_one_out_zscore("log_lag", "own_lags"))
        .join(_line_signals(tables, invoices), "ah_pk", "left")
    )
    signals = {name: F.round(zero_if_null(name), 3) for name in SIGNALS}
    max_signal = F.greatest(
        *(
            F.struct(*alias_columns(size=signal, name=F.lit(name)))
            for name, signal in signals.items()
        )
    )
    return scored.select(
        "ah_pk",
        *CREDITOR_KEYS,
        *alias_columns(
            creditor_code="oh_code",
            invoice_num="ah_transactionnum",
            net_amount=zero_if_null("net_amount"),
        ),
        *(signal.alias(f"{name}_score") for name, signal in signals.items()),
        F.round(F.sqrt(sum(signal * signal for signal in signals.values())), 3).alias(
            "score"
        ),
        F.when(max_signal["size"] > 0, max_signal["name"]).alias("main_reason"),
    )
