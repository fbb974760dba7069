"""Map charge codes to the export codes used by the accounting system.

Mapping rules are evaluated once per charge code, and the result is joined to the lines by key.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.functions.ledger import payable_export_code, receivable_export_error
from quaybook.operators.joins import first_per_key, lookup_join
from quaybook.operators.patterns import pattern_join
from quaybook.sources.tables import Source, Tables, open_tables


def matching_payable_rules(tables: Tables) -> DataFrame:
    """Join each charge code to every rule whose ``prefix``, treated as a wildcard pattern, matches the whole code."""
    return pattern_join(tables.charge_codes, "ac_code", tables.charge_map, "prefix")


def rule_precedence() -> list[Column]:
    """Return the sort order for matching rules, with the longest (most specific) pattern first."""
    return [
        F.length("prefix").desc(),
        F.asc("prefix"),
        F.asc_nulls_last("ap_code"),
        F.asc("ref_pk"),
    ]


def payable_codes(tables: Tables) -> DataFrame:
    """Return each charge code, keyed by ``al_ac``, with the ``ap_code`` of its highest-precedence rule or null."""
    candidates = matching_payable_rules(tables).unionByName(
        tables.charge_codes, allowMissingColumns=True
    )
    best_matches = first_per_key(candidates, "ac_pk", rule_precedence())
    return best_matches.select(
        F.col("ac_pk").alias("al_ac"), "ac_code", "ac_chargegroup", "ap_code"
    )


def _with_receivable_code(tables: Tables, charge_codes: DataFrame) -> DataFrame:
    ar_code_lookup = tables.charge_map.groupBy(F.col("prefix").alias("ac_code")).agg(
        F.min("ar_code").alias("ar_code")
    )
    return lookup_join(charge_codes, ar_code_lookup, "ac_code")


def receivable_codes(tables: Tables) -> DataFrame:
    """Return each charge code, keyed by ``al_ac``, with the lowest ``ar_code`` among rules that match it exactly."""
    return _with_receivable_code(
        tables, tables.charge_codes.withColumnRenamed("ac_pk", "al_ac")
    )


def export_codes(tables: Tables) -> DataFrame:
    """Return each charge code, keyed by ``al_ac``, with both its ``ap_code`` and its ``ar_code``."""
    return _with_receivable_code(tables, payable_codes(tables))


def ledger_line_export_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each line with the export codes it would map to as a payable and as a receivable."""
    tables = open_tables(spark, source)
    return lookup_join(tables.lines, export_codes(tables), "al_ac").select(
        "al_pk",
        *alias_columns(
            charge_code="ac_code",
            ap_mapped_code=payable_export_code(),
            ar_mapped_code="ar_code",
            ar_error=receivable_export_error(),
        ),
    )
