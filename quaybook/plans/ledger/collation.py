"""Migration check: compare results under exact matching and a collation that ignores case and trailing spaces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.text import normalize_code
from quaybook.operators.joins import skew_join
from quaybook.plans.ledger.extracts import (
    DEFAULT_COMPANY,
    PAYABLES,
    ROW_KEYS,
    build_extract_rows,
    select_documents,
)
from quaybook.plans.selection import CodeOrKey
from quaybook.sources.tables import Source, Tables, open_tables

CODE_COLUMNS = {
    "ref_code": ("gc_code", "at_code", "ac_code", "prefix"),
    "acc_transaction_header": ("ah_ledger", "ah_invoiceterm"),
    "acc_transaction_lines": ("al_rx_nktransactioncurrency",),
    "job_ex_rate": ("jf_rx_nkratecurrency",),
    "ref_exchange_rate": ("re_rx_nkexcurrency", "re_exratetype"),
}

DERIVED_COLUMNS = (
    "base_rate",
    "charge_mapped_code",
    "clean_customs_reg_no",
    "invoice_terms",
    "local_amount",
    "mapped_tax_code",
    "todays_rate",
)


def normalize_codes(tables: Tables) -> Tables:
    """Upper-case and right-trim every code column that the payables extract compares."""
    normalized_tables = {
        table: tables[table].withColumns(
            {column: normalize_code(column) for column in columns}
        )
        for table, columns in CODE_COLUMNS.items()
    }
    registrations = F.transform(
        "cus_codes",
        lambda entry: entry.withField(
            "ok_codetype", normalize_code(entry["ok_codetype"])
        ),
    )
    return tables.replace(
        **normalized_tables,
        org_header=tables.organisations.withColumn("cus_codes", registrations),
    )


def _derived_values(tables: Tables, company: CodeOrKey, struct_name: str) -> DataFrame:
    extract_rows = build_extract_rows(
        tables, PAYABLES, select_documents(tables, PAYABLES, company)
    )
    return extract_rows.select(*ROW_KEYS, F.struct(*DERIVED_COLUMNS).alias(struct_name))


def ap_extract_collation_diff(
    spark: SparkSession, source: Source, company: CodeOrKey = DEFAULT_COMPANY
) -> DataFrame:
    """Return the payable rows that would be added or changed if code comparisons ignored case and trailing spaces.

    This library compares codes exactly. An empty result means the collation makes no difference for this data.
    """
    tables = open_tables(spark, source)
    normalized_rows = _derived_values(normalize_codes(tables), company, "folded")
    strict_rows = _derived_values(tables, company, "strict")
    is_added = F.col("strict").isNull()
    changed_columns = [
        F.when(~F.col("folded")[name].eqNullSafe(F.col("strict")[name]), name)
        for name in DERIVED_COLUMNS
    ]
    return (
        skew_join(normalized_rows, strict_rows, ROW_KEYS, "left", match_nulls=True)
        .filter(~F.col("folded").eqNullSafe(F.col("strict")))
        .select(
            *ROW_KEYS,
            F.when(is_added, "added").otherwise("changed").alias("change"),
            F.when(~is_added, F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
        )
    )
