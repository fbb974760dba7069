"""Checks for unmapped charge codes and redundant rules in the charge code map."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.functions.ledger import (
    PAYABLE,
    UNMAPPED_MARKER,
    in_ledger,
    payable_export_code,
)
from quaybook.functions.money import zero_if_null, total
from quaybook.operators.joins import lookup_join, skew_join
from quaybook.plans.ledger.documents import keyed_lines, join_job
from quaybook.plans.ledger.export_codes import (
    export_codes,
    matching_payable_rules,
    rule_precedence,
)
from quaybook.plans.ledger.extracts import is_extract_document
from quaybook.sources.tables import Source, open_tables


def unmapped_charge_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """List unmapped charge codes that fail the export, with affected lines and amounts per company and ledger."""
    tables = open_tables(spark, source)
    is_unmapped_payable = payable_export_code() == UNMAPPED_MARKER
    is_unmapped_receivable = F.col("ar_code").isNull()
    candidate_lines = lookup_join(
        keyed_lines(tables), export_codes(tables), "al_ac"
    ).filter(is_unmapped_payable | is_unmapped_receivable)
    return (
        skew_join(
            candidate_lines,
            join_job(tables, tables.documents.filter(is_extract_document())),
            "ah_pk",
        )
        .filter(
            F.when(in_ledger(PAYABLE), is_unmapped_payable).otherwise(
                is_unmapped_receivable
            )
        )
        .groupBy("ah_gc", "ah_ledger", F.col("ac_code").alias("charge_code"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("ah_pk").alias("document_count"),
            total(F.abs("al_lineamount")).alias("gross_amount"),
            F.min("ah_invoicedate").alias("first_invoice_date"),
            F.max("ah_invoicedate").alias("last_invoice_date"),
        )
    )


def charge_map_rule_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each payable mapping rule as active, shadowed or unused.

    Also count the codes and lines that the rule matches, and those for which it takes precedence.
    """
    tables = open_tables(spark, source)
    lines_per_document = (
        keyed_lines(tables).groupBy("ah_pk", F.col("al_ac").alias("ac_pk")).count()
    )
    payable_counts = lines_per_document.join(
        tables.documents.filter(in_ledger(PAYABLE)), "ah_pk"
    )
    lines_per_code = payable_counts.groupBy("ac_pk").agg(F.sum("count").alias("count"))
    usage_aggs = {
        "matched_codes": F.count("*"),
        "won_codes": F.count_if("wins"),
        "matched_lines": F.sum("count"),
        "won_lines": F.sum(F.when(F.col("wins"), F.col("count"))),
    }
    usage = (
        matching_payable_rules(tables)
        .withColumn(
            "wins",
            F.row_number().over(Window.partitionBy("ac_pk").orderBy(*rule_precedence()))
            == 1,
        )
        .join(lines_per_code, "ac_pk", "left")
        .groupBy("ref_pk")
        .agg(*alias_columns(**usage_aggs))
    )
    status = (
        F.when(F.col("matched_codes") == 0, "unused")
        .when(F.col("won_codes") == 0, "shadowed")
        .otherwise("active")
    )
    return (
        tables.charge_map.join(usage, "ref_pk", "left")
        .select(
            "ref_pk", "prefix", *(zero_if_null(name).alias(name) for name in usage_aggs)
        )
        .withColumn("status", status)
    )
