"""Repair known data quality issues in the ledger and generate corrections for rows that were already exported."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.functions.money import total
from quaybook.operators.joins import lookup_join, skew_join
from quaybook.plans.audit.numbering import duplicate_payable_invoices
from quaybook.plans.ledger.extracts import (
    DEFAULT_COMPANY,
    PAYABLES,
    RECEIVABLES,
    ROW_KEYS,
    LedgerConfig,
    build_extract_rows,
    select_documents,
)
from quaybook.plans.network.clusters import organisation_duplicate_clusters
from quaybook.plans.selection import CodeOrKey
from quaybook.session import run_concurrently
from quaybook.sources.schemas import get_primary_key
from quaybook.sources.scratch import materialize, resolve_output_folder
from quaybook.sources.tables import Source, Tables, open_tables
from quaybook.sources.versioned import VERSION, VersionedTable

REVERSE, REPOST = "reverse", "repost"
LOG = "log"

_DOCUMENTS = "acc_transaction_header"
_LINES = "acc_transaction_lines"
_RATES = "job_ex_rate"
_REPORTED_COLUMNS = "invoice_date invoice_num job_num clean_customs_reg_no charge_mapped_code base_rate local_amount".split()


class UnbalancedRestatementError(RuntimeError):
    """Raised when the old extract plus the written corrections does not reconcile with the new extract."""


class RepairResult(NamedTuple):
    """The repaired ``tables`` by name, a change ``log``, and the ``ah_pk`` of the affected documents in ``touched``.

    The log has ``table_name``, ``row_key``, ``change``, ``reason``, the ``old_value`` of a changed column, and the key
    of the organisation or document that the row was ``merged_into``.
    """

    tables: Mapping[str, DataFrame]
    log: DataFrame
    touched: DataFrame


def _build_log_entries(
    rows: DataFrame,
    table: str,
    change: str,
    reason: str,
    old: str | None,
    kept: str | None,
) -> DataFrame:
    def cast_to_string(column: str | None) -> Column:
        return (F.col(column) if column else F.lit(None)).cast("string")

    audit_columns = alias_columns(
        table_name=F.lit(table),
        row_key=get_primary_key(table),
        change=F.lit(change),
        reason=F.lit(reason),
    )
    return rows.select(
        *audit_columns,
        *alias_columns(old_value=cast_to_string(old), merged_into=cast_to_string(kept)),
    )


def repair_books(tables: Tables) -> RepairResult:
    """Repair all companies' books in three steps. The repair is idempotent.

    1. Reassign the documents of duplicate organisations to the surviving record.
    2. Deduplicate the resulting payable invoices, dropping later entries with the same amount and their lines.
    3. Drop null or zero job rates, so that a later rate for the same currency applies.
    """
    survivors = organisation_duplicate_clusters(tables.spark, tables).filter(
        "oh_pk != survivor_pk"
    )
    reassigned_docs = lookup_join(
        tables.documents,
        materialize(survivors.select(*alias_columns(ah_oh="oh_pk"), "survivor_pk")),
        "ah_oh",
    )
    merged_docs = reassigned_docs.withColumn(
        "ah_oh", F.coalesce("survivor_pk", "ah_oh")
    ).drop("survivor_pk")
    reassigned_docs = reassigned_docs.filter(F.isnotnull("survivor_pk"))

    duplicate_docs = duplicate_payable_invoices(
        tables.spark, tables.replace(**{_DOCUMENTS: merged_docs})
    )
    duplicate_docs = materialize(
        duplicate_docs.filter("same_amount").select("ah_pk", "original_ah_pk")
    )
    lines = lookup_join(
        tables.lines, duplicate_docs.withColumnRenamed("ah_pk", "al_ah"), "al_ah"
    )
    duplicate_lines = lines.filter(F.isnotnull("original_ah_pk"))

    is_valid_rate = F.isnotnull("jf_baserate") & (F.col("jf_baserate") != 0)
    invalid_rates = tables.job_rates.filter(~is_valid_rate)
    invalid_rate_docs = lookup_join(
        tables.documents,
        invalid_rates.select(*alias_columns(ah_jh="jf_jh")).distinct(),
        "ah_jh",
        "left_semi",
    )

    log_entries = [
        _build_log_entries(
            reassigned_docs,
            _DOCUMENTS,
            "update",
            "duplicate_organisation",
            "ah_oh",
            "survivor_pk",
        ),
        _build_log_entries(
            duplicate_docs,
            _DOCUMENTS,
            "delete",
            "duplicate_invoice",
            None,
            "original_ah_pk",
        ),
        _build_log_entries(
            duplicate_lines,
            _LINES,
            "delete",
            "duplicate_invoice",
            None,
            "original_ah_pk",
        ),
        _build_log_entries(
            invalid_rates, _RATES, "delete", "unusable_rate", "jf_baserate", None
        ),
    ]
    repaired = {
        _DOCUMENTS: lookup_join(merged_docs, duplicate_docs, "ah_pk", "left_anti"),
        _LINES: lines.filter(F.isnull("original_ah_pk")).drop("original_ah_pk"),
        _RATES: tables.job_rates.filter(is_valid_rate),
    }
    affected_keys = reduce(
        DataFrame.union,
        (
            df.select("ah_pk")
            for df in (reassigned_docs, duplicate_docs, invalid_rate_docs)
        ),
    ).distinct()
    return RepairResult(repaired, reduce(DataFrame.union, log_entries), affected_keys)


def corrections(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two extracts on ``ROW_KEYS``, reversing each deleted or changed row and reposting each changed row."""
    value_columns = old.drop(*ROW_KEYS).columns
    old_structs = old.select(*ROW_KEYS, F.struct(*value_columns).alias("old"))
    joined_df = skew_join(
        old_structs,
        new.select(*ROW_KEYS, F.struct(*value_columns).alias("new")),
        ROW_KEYS,
        "left",
        True,
    )
    reversal = F.col("old").withField("local_amount", -F.col("old.local_amount"))
    actions = F.explode(
        F.create_map(F.lit(REVERSE), reversal, F.lit(REPOST), "new")
    ).alias("action", "row")
    changed_df = joined_df.filter(~F.equal_null("old", "new")).select(
        *ROW_KEYS, actions
    )
    return changed_df.filter(F.isnotnull("row")).select(*ROW_KEYS, "action", "row.*")


def export_restatement(
    spark: SparkSession,
    source: Source,
    folder: str | None = None,
    company: CodeOrKey = DEFAULT_COMPANY,
) -> DataFrame:
    """Repair the books and return the reversals and reposts for rows that a company has already exported.

    Writes the three repaired tables, the change log and each ledger's corrections (with all extract columns) to
    ``folder``. The source is not modified. Only documents affected by the repair are compared, but nothing is committed
    unless the total of the full old extract plus the written corrections equals the total of the full new extract.
    """
    tables, folder = open_tables(spark, source, company), resolve_output_folder(
        spark, folder, "restatement"
    )
    repair, drafts = repair_books(tables), []

    def stage_table(name: str, rows: DataFrame) -> DataFrame:
        table = VersionedTable(spark, f"{folder}/{name}")
        draft = table.write_draft(rows)
        drafts.append((table, draft))
        return table.read_draft(draft).drop(VERSION)

    def build_extract(
        input_tables: Tables,
        ledger: LedgerConfig,
        document_keys: DataFrame | None = None,
    ) -> DataFrame:
        documents = select_documents(input_tables, ledger, company)
        return build_extract_rows(
            input_tables,
            ledger,
            (
                documents
                if document_keys is None
                else lookup_join(documents, document_keys, "ah_pk", "left_semi")
            ),
        )

    def restate_ledger(ledger: LedgerConfig) -> DataFrame:
        corrections_df = stage_table(
            ledger.code,
            corrections(
                build_extract(tables, ledger, affected_keys),
                build_extract(repaired, ledger, affected_keys),
            ),
        )
        amounts = (
            build_extract(tables, ledger)
            .select("local_amount")
            .union(corrections_df.select("local_amount"))
        )
        amounts = amounts.union(
            build_extract(repaired, ledger).select(-F.col("local_amount"))
        )
        if imbalance := amounts.agg(total("local_amount")).first()[0]:
            raise UnbalancedRestatementError(
                f"the corrections of ledger {ledger.code} are off by {imbalance}"
            )
        return corrections_df.select(
            F.lit(ledger.code).alias("ledger"), *ROW_KEYS, "action", *_REPORTED_COLUMNS
        )

    outputs = {**repair.tables, LOG: repair.log}
    staged = dict(
        zip(
            outputs,
            run_concurrently(
                spark, lambda name: stage_table(name, outputs[name]), outputs
            ),
        )
    )
    repaired = tables.replace(**{name: staged[name] for name in repair.tables})
    affected_keys = materialize(repair.touched)
    payables, receivables = run_concurrently(
        spark, restate_ledger, (PAYABLES, RECEIVABLES)
    )
    for table, draft in drafts:
        table.commit(draft, replacing=table.manifest.folders)
    return payables.union(receivables)
