"""Accounts payable and receivable extracts: one company's ledger lines in its accounting import format."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions import ledger as rules
from quaybook.functions.columns import ColumnOrName, alias_columns, identity_mapping
from quaybook.functions.dates import TimestampLike
from quaybook.functions.keys import KeyOrder
from quaybook.operators.compact import shuffle_with_compact_decimals
from quaybook.operators.joins import (
    all_not_null,
    first_per_key,
    join_children,
    filter_by_keys,
    lookup_join,
    bloom_prefilter,
)
from quaybook.operators.sizing import is_broadcastable, materialize_if_large
from quaybook.plans.ledger.documents import keyed_lines
from quaybook.plans.ledger.export_codes import payable_codes, receivable_codes
from quaybook.plans.ledger.rates import (
    add_market_rate,
    convert_lines,
    market_rate_timeline,
    jobs_with_rates,
)
from quaybook.plans.selection import (
    CodeOrKey,
    filter_by_period,
    matches_code_or_key,
    filter_by_company,
    filter_by_organisation,
)
from quaybook.sources.ledger_store import DOCUMENTS, LedgerStore
from quaybook.sources.schemas import REGISTRATION
from quaybook.sources.tables import Source, Tables, open_tables

DEFAULT_COMPANY = "MY1"

# Composite key of an extract row. A document without lines produces a single row with a null al_pk.
ROW_KEYS = ("ah_pk", "al_pk")


@dataclass(frozen=True)
class LedgerConfig:
    """Ledger-specific extract settings. Use ``dataclasses.replace`` to adapt them to another accounting setup."""

    code: str
    document_type: str | None
    account: Callable[[KeyOrder], Column]
    charge_codes: Callable[[Tables], DataFrame]
    tax_codes: Mapping[str, str]
    layout: Callable[[], dict[str, ColumnOrName]]
    failure_column: str
    home_currency: str | Column = rules.LEDGER_CURRENCY

    def takes_document(self) -> Column:
        """Return a predicate matching documents in this ledger, restricted to ``document_type`` if it is set."""
        in_ledger = rules.in_ledger(self.code)
        return (
            in_ledger
            if self.document_type is None
            else in_ledger & rules.is_document_type(self.document_type)
        )


_LEADING_COLUMNS = {
    "invoice_date": "ah_invoicedate",
    "invoice_num": "ah_transactionnum",
    "cost_curr": "currency",
    "charge_desc": "al_desc",
    "local_tax_amount": "al_gstvat",
    "line_total": "al_osamount",
    "tax_code": "at_code",
    "charge_code": "ac_code",
    "job_num": "jh_jobnum",
    "sales": "jh_gs_nkrepsales",
}


def _payables_layout() -> dict[str, ColumnOrName]:
    """Return the payables output columns. Amounts are absolute values, even on credit notes; tax keeps its sign."""
    return _LEADING_COLUMNS | {
        "line_total": F.abs("al_osamount"),
        "clean_customs_reg_no": "account",
        "charge_mapped_code": rules.payable_export_code(),
        "local_amount": F.abs("local_amount"),
        **identity_mapping(
            "base_rate", "invoice_terms", "todays_rate", "mapped_tax_code"
        ),
    }


def _receivables_layout() -> dict[str, ColumnOrName]:
    return _LEADING_COLUMNS | {
        "charge_mapped_code_error": rules.receivable_export_error(),
        "charge_mapped_code": "ar_code",
        **identity_mapping("local_amount", "base_rate"),
        "clean_customs_reg_no": "account",
        **identity_mapping("invoice_terms", "todays_rate", "mapped_tax_code"),
    }


PAYABLES = LedgerConfig(
    code=rules.PAYABLE,
    document_type=None,
    account=rules.payable_account,
    charge_codes=payable_codes,
    tax_codes=rules.PAYABLE_TAX_CODES,
    layout=_payables_layout,
    failure_column="charge_mapped_code",
)
RECEIVABLES = LedgerConfig(
    code=rules.RECEIVABLE,
    document_type=rules.INVOICE,
    account=rules.receivable_account,
    charge_codes=receivable_codes,
    tax_codes=rules.RECEIVABLE_TAX_CODES,
    layout=_receivables_layout,
    failure_column="charge_mapped_code_error",
)


def is_extract_document() -> Column:
    """Return a predicate matching documents whose ledger and type qualify for either extract."""
    return PAYABLES.takes_document() | RECEIVABLES.takes_document()


def exportable_documents(tables: Tables) -> DataFrame:
    """Return the documents eligible for any company's extract. They are only exported if their job also exists."""
    return tables.documents.filter(is_extract_document() & all_not_null("ah_gc"))


class LineLookups(NamedTuple):
    """Lookup tables for enriching ledger lines, each deduplicated to at most one match per line."""

    market_rates: DataFrame
    charge_codes: DataFrame
    tax_codes: DataFrame


def build_line_lookups(tables: Tables, ledger: LedgerConfig) -> LineLookups:
    """Build the lookup tables for a ledger's extract."""
    mapped_tax_code = rules.export_tax_code("at_code", ledger.tax_codes)
    tax_codes = tables.tax_codes.select(
        "at_code", *alias_columns(al_at="at_pk", mapped_tax_code=mapped_tax_code)
    )
    return LineLookups(
        market_rate_timeline(tables), ledger.charge_codes(tables), tax_codes
    )


def select_documents(
    tables: Tables,
    ledger: LedgerConfig,
    company: CodeOrKey,
    organisation: CodeOrKey = None,
    from_date: TimestampLike | None = None,
    to_date: TimestampLike | None = None,
) -> DataFrame:
    """Filter documents by ledger, company, organisation and invoice date."""
    documents = filter_by_period(
        tables.documents.filter(ledger.takes_document()),
        "ah_invoicedate",
        from_date,
        to_date,
    )
    return filter_by_organisation(
        tables,
        filter_by_company(tables, documents, "ah_gc", company),
        "ah_oh",
        organisation,
    )


def _accounts(tables: Tables, ledger: LedgerConfig) -> DataFrame:
    """Return the ``account`` for each ``ah_oh``. Registrations stored in a separate table are evaluated row by row."""
    account_columns = alias_columns(
        ah_oh="oh_pk", account=ledger.account(tables.key_order)
    )
    if (registrations := tables.index("cus_codes")) is None:
        return tables.organisations.select(*account_columns)
    candidates = registrations.withColumn(
        "cus_codes", F.array(F.struct(*REGISTRATION.names))
    ).select("*", *account_columns)
    order_by = [tables.key_order("ok_pk").asc_nulls_last(), "ok_customsregno"]
    first_accounts = first_per_key(
        candidates.filter(all_not_null("account")), "oh_pk", order_by
    )
    return first_accounts.join(
        tables.organisations.select("oh_pk"), "oh_pk", "left_semi"
    ).select("ah_oh", "account")


def enrich_documents(
    tables: Tables, ledger: LedgerConfig, documents: DataFrame
) -> DataFrame:
    """Add the job, job rates, account and invoice terms to each document. Documents without a job are dropped."""
    documents = documents.withColumn("invoice_terms", rules.invoice_terms())
    # Join jobs last because they add the widest columns.
    return lookup_join(
        lookup_join(documents, _accounts(tables, ledger), "ah_oh"),
        jobs_with_rates(tables),
        "ah_jh",
        "inner",
    )


def format_lines(
    lines: DataFrame, ledger: LedgerConfig, lookups: LineLookups
) -> DataFrame:
    """Format the lines of enriched documents as extract rows, with ``ROW_KEYS`` as the first columns."""
    lines = convert_lines(lines, F.lit(ledger.home_currency))
    lines = add_market_rate(lines, lookups.market_rates, ledger.home_currency)
    lines = lookup_join(
        lookup_join(lines, lookups.charge_codes, "al_ac"), lookups.tax_codes, "al_at"
    )
    return lines.select(*ROW_KEYS, *alias_columns(**ledger.layout()))


def build_extract_rows(
    tables: Tables, ledger: LedgerConfig, documents: DataFrame, few: bool = False
) -> DataFrame:
    """Build unsorted extract rows for the given documents, with ``ROW_KEYS`` as the first columns.

    Set ``few`` when ``documents`` is expected to be small: its size is checked first to avoid shuffling the lines if
    possible. When a shuffle is needed, most lines of other documents are filtered out beforehand.
    """
    enriched_documents, lines = enrich_documents(
        tables, ledger, documents
    ), keyed_lines(tables)
    if few:
        enriched_documents, lines = materialize_if_large(
            enriched_documents
        ), filter_by_keys(lines, "ah_pk", documents.select("ah_pk"))
    elif not is_broadcastable(enriched_documents):
        lines = bloom_prefilter(lines, documents, "ah_pk")
    lines = shuffle_with_compact_decimals(
        lines,
        lambda df: join_children(enriched_documents, df, "ah_pk", keys=documents),
        "al_desc",
    )
    return format_lines(lines, ledger, build_line_lookups(tables, ledger))


def read_extract_rows(
    store: LedgerStore,
    ledger: LedgerConfig,
    company: CodeOrKey,
    organisation: CodeOrKey = None,
    from_date: TimestampLike | None = None,
    to_date: TimestampLike | None = None,
) -> DataFrame:
    """Read the same rows as :func:`build_extract_rows` from a store, with partition pruning and no shuffle."""
    # Safe to collect: companies are a reference table that does not grow with the ledger.
    company_keys = [
        row["gc_pk"]
        for row in store.companies.filter(
            matches_code_or_key("gc_code", "gc_pk", company)
        ).collect()
    ]
    partition_filter = store.partitions(company_keys, ledger.code, from_date, to_date)
    documents = store.bucketed(DOCUMENTS).filter(
        partition_filter & F.col("has_job") & ledger.takes_document()
    )
    if not company_keys:
        documents = filter_by_company(store, documents, "ah_gc", company)
    if organisation is not None:
        documents = documents.filter(
            matches_code_or_key("oh_code", "oh_pk", organisation)
        )
    enriched_documents = filter_by_period(
        documents, "ah_invoicedate", from_date, to_date
    ).withColumns(
        {
            "invoice_terms": rules.invoice_terms(),
            "account": ledger.account(store.key_order),
        }
    )
    return format_lines(
        store.with_lines(enriched_documents, partition_filter),
        ledger,
        build_line_lookups(store, ledger),
    )


def sort_by_job(rows: DataFrame, *leading_columns: str) -> DataFrame:
    """Sort extract rows by ``leading_columns`` and job number, then drop ``ROW_KEYS``."""
    # Including the row keys in the sort avoids skew by spreading a very large job across partitions.
    sorted_rows = shuffle_with_compact_decimals(
        rows,
        lambda df: df.orderBy(*leading_columns, "job_num", *ROW_KEYS),
        "charge_desc",
    )
    return sorted_rows.drop(*ROW_KEYS)


def build_ledger_extract(
    tables: Tables,
    ledger: LedgerConfig,
    company: CodeOrKey,
    organisation: CodeOrKey = None,
    from_date: TimestampLike | None = None,
    to_date: TimestampLike | None = None,
) -> DataFrame:
    """Build an extract with one row per line, or per document without lines, sorted by job number.

    Returns no rows if ``company`` is None. The organisation and invoice date filters are optional.
    The range includes the 24 hours starting at ``to_date``, so a date without a time covers that whole day.
    """
    if isinstance(tables, LedgerStore):
        rows = read_extract_rows(
            tables, ledger, company, organisation, from_date, to_date
        )
    else:
        documents = select_documents(
            tables, ledger, company, organisation, from_date, to_date
        )
        rows = build_extract_rows(
            tables, ledger, documents, few=organisation is not None
        )
    return sort_by_job(rows)


def ap_master_extract(
    spark: SparkSession,
    source: Source,
    company: CodeOrKey = DEFAULT_COMPANY,
    organisation: CodeOrKey = None,
    from_date: TimestampLike | None = None,
    to_date: TimestampLike | None = None,
    home_currency: str = rules.LEDGER_CURRENCY,
) -> DataFrame:
    """Return a company's payable lines of all document types, with absolute amounts, rates, terms and export codes."""
    tables = open_tables(spark, source, company, organisation)
    ledger = replace(PAYABLES, home_currency=home_currency)
    return build_ledger_extract(
        tables, ledger, company, organisation, from_date, to_date
    )


def ar_master_extract(
    spark: SparkSession,
    source: Source,
    company: CodeOrKey = DEFAULT_COMPANY,
    organisation: CodeOrKey = None,
    from_date: TimestampLike | None = None,
    to_date: TimestampLike | None = None,
    home_currency: str = rules.LEDGER_CURRENCY,
) -> DataFrame:
    """Return a company's receivable invoice lines, with signed amounts, rates, terms and export codes."""
    tables = open_tables(spark, source, company, organisation)
    ledger = replace(RECEIVABLES, home_currency=home_currency)
    return build_ledger_extract(
        tables, ledger, company, organisation, from_date, to_date
    )


def ar_extract_for_debtor_period(
    spark: SparkSession,
    source: Source,
    company: CodeOrKey = DEFAULT_COMPANY,
    debtor: CodeOrKey = "KEYACCT",
    from_date: TimestampLike | None = "2023-04-01",
    to_date: TimestampLike | None = "2024-09-30 10:00",
) -> DataFrame:
    """Return the receivables extract for one debtor and period. Defaults to the key account's review period."""
    return ar_master_extract(spark, source, company, debtor, from_date, to_date)


def ap_extract_for_creditor_period(
    spark: SparkSession,
    source: Source,
    company: CodeOrKey = DEFAULT_COMPANY,
    creditor: CodeOrKey = "CARRIER1",
    from_date: TimestampLike | None = "2023-01-01",
    to_date: TimestampLike | None = "2024-12-31",
) -> DataFrame:
    """Return the payables extract for one creditor and period, for reconciling a carrier's statement."""
    return ap_master_extract(spark, source, company, creditor, from_date, to_date)
