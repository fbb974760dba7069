"""Reconcile charges with their ledger lines, and credit notes with their invoices."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.functions.ledger import (
    CREDIT_NOTE,
    INVOICE,
    PAYABLE,
    RECEIVABLE,
    in_ledger,
    is_document_type,
)
from quaybook.functions.money import TOTAL_TYPE, zero_if_null, total
from quaybook.operators.joins import all_not_null, lookup_join, skew_join
from quaybook.operators.ordered import asof_join
from quaybook.plans.ledger.documents import keyed_lines, with_line_totals
from quaybook.sources.scratch import materialize
from quaybook.sources.tables import Source, open_tables

TOLERANCE = Decimal("0.01")

# Ledger -> (the charge's ledger line foreign key, its amount column, the sign of that amount in the ledger).
_SIDES = {
    PAYABLE: ("jr_al_apline", "jr_localcostamt", -1),
    RECEIVABLE: ("jr_al_arline", "jr_localsellamt", 1),
}


def explode_charge_sides() -> Column:
    """Return a generator expression that unpivots a charge into two rows of ``side`` (ledger), ``al_pk`` and ``amount``."""
    sides = [
        F.struct(*alias_columns(side=F.lit(ledger), al_pk=line_col, amount=amount_col))
        for ledger, (line_col, amount_col, _) in _SIDES.items()
    ]
    return F.inline(F.array(*sides))


def charge_ledger_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return the discrepancies between charges and the ledger lines they were posted to, per side and line."""
    tables = open_tables(spark, source)
    charge_aggs, comparisons = {}, []
    for ledger, (_, _, sign) in _SIDES.items():
        matches_side = F.col("side") == ledger
        charge_aggs |= {
            f"count_{ledger}": F.count_if(matches_side),
            f"amount_{ledger}": total("amount", matches_side),
        }
        comparison = alias_columns(
            side=F.lit(ledger),
            charge_count=zero_if_null(f"count_{ledger}"),
            charge_amount=zero_if_null(f"amount_{ledger}"),
            ledger_amount=(F.col("booked") * sign).cast(TOTAL_TYPE),
        )
        comparisons.append(F.struct(*comparison))
    charge_totals = (
        tables.charges.select(explode_charge_sides())
        .filter(all_not_null("al_pk"))
        .groupBy("al_pk")
        .agg(*alias_columns(**charge_aggs))
    )

    job_invoices = tables.documents.filter(
        is_document_type(INVOICE) & all_not_null("ah_jh")
    )
    ledger_lines = lookup_join(keyed_lines(tables), job_invoices, "ah_pk").withColumn(
        "booked", zero_if_null("al_lineamount")
    )

    charge_count = F.col("charge_count")
    problem = (
        F.when(
            charge_count == 0, F.when(F.col("side") == F.col("ah_ledger"), "no_charge")
        )
        .when(F.col("ledger_amount").isNull(), "no_line")
        .when(charge_count > 1, "several_charges")
        .when(
            F.abs(F.col("charge_amount") - F.col("ledger_amount")) > TOLERANCE,
            "amount_differs",
        )
    )
    return (
        charge_totals.join(ledger_lines, "al_pk", "full")
        .select("al_pk", "ah_ledger", F.inline(F.array(*comparisons)))
        .select(
            "side",
            *alias_columns(line_pk="al_pk", problem=problem),
            "charge_count",
            "charge_amount",
            "ledger_amount",
        )
        .filter(all_not_null("problem"))
    )


def credit_note_matching(spark: SparkSession, source: Source) -> DataFrame:
    """Match each credit note to the invoice it most likely reverses.

    The match is the latest invoice dated on or before the note with the same ledger, company, job and organisation,
    preferring one with the opposite amount. Each note is exploded into two rows so that a single as-of join covers both
    the exact-amount lookup and the any-amount fallback.
    """
    tables = open_tables(spark, source)
    account_keys = ["ah_jh", "ah_oh", "ah_gc", "ah_ledger"]
    documents = tables.documents.filter(in_ledger(PAYABLE, RECEIVABLE))
    credited_accounts = (
        documents.filter(is_document_type(CREDIT_NOTE)).select(*account_keys).distinct()
    )
    candidates = documents.filter(is_document_type(CREDIT_NOTE)).unionByName(
        skew_join(
            documents.filter(is_document_type(INVOICE)),
            credited_accounts,
            account_keys,
            "left_semi",
        )
    )
    candidates = materialize(
        with_line_totals(tables, candidates, amount=total("al_lineamount")).select(
            "ah_pk", *account_keys, "ah_transactiontype", "ah_invoicedate", "amount"
        )
    )

    def explode_match_modes(df: DataFrame, amount: Column) -> DataFrame:
        exploded_df = df.withColumn(
            "exact", F.explode(F.array(F.lit(True), F.lit(False)))
        )
        return exploded_df.withColumn(
            "wanted", F.when(F.col("exact"), amount).otherwise(0)
        )

    join_keys = [*account_keys, "exact", "wanted"]
    credit_notes = explode_match_modes(
        candidates.filter(is_document_type(CREDIT_NOTE)), -F.col("amount")
    )
    invoices = (
        explode_match_modes(
            candidates.filter(is_document_type(INVOICE)), F.col("amount")
        )
        .groupBy(*join_keys, "ah_invoicedate")
        .agg(
            *alias_columns(
                invoice_ah_pk=F.min("ah_pk"), invoice_amount=F.min_by("amount", "ah_pk")
            )
        )
    )
    is_exact_match = F.when(all_not_null("invoice_ah_pk"), F.col("exact"))
    has_exact_match = F.max(is_exact_match)
    return (
        asof_join(credit_notes, invoices, join_keys, "ah_invoicedate", "ah_pk")
        .groupBy("ah_pk", F.col("amount").alias("credit_amount"))
        .agg(
            F.max_by("invoice_ah_pk", is_exact_match).alias("invoice_ah_pk"),
            F.max_by("invoice_amount", is_exact_match).alias("invoice_amount"),
            F.when(has_exact_match, "reversal")
            .when(~has_exact_match, "latest")
            .otherwise("none")
            .alias("match_kind"),
        )
    )
