"""Accounting rules for ledger documents, line items and organisations."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from quaybook.functions.columns import ColumnOrName, as_column
from quaybook.functions.keys import KeyOrder, natural_order
from quaybook.functions.lists import first_entry

PAYABLE = "AP"
RECEIVABLE = "AR"
INVOICE = "INV"
CREDIT_NOTE = "CRD"

# Payment terms: cash on delivery, and a number of days from the invoice date.
CASH_TERM = "COD"
DAYS_TERM = "INV"

# Currency of the downstream accounting system. Market rates are quoted in this currency.
LEDGER_CURRENCY = "MYR"

# Placeholder written to extracts when a charge code has no export code.
UNMAPPED_MARKER = "ERROR"

# Per-ledger mappings from the forwarder's tax codes to those of the accounting system.
PAYABLE_TAX_CODES = {
    "SVC": "PS-8",
    "SVCLOW": "PS-6",
    "SVCEXT": "",
    "SVCNOTAPP": "",
    "SVCREV": "SV-8",
    "SVCREVLOW": "SV-6",
    "SVCREVEXT": "",
    "FREESVC": "SV-0",
}
RECEIVABLE_TAX_CODES = {
    "SVC": "SV-8",
    "SVCLOW": "SV-6",
    "SVCEXT": "ESV-6_1",
    "SVCNOTAPP": "SV-0",
    "SVCREV": "SV-8",
    "SVCREVLOW": "SV-6",
    "SVCREVEXT": "ESV-6_1",
    "FREESVC": "SV-0",
}

# Registrations of this type store ledger accounts as "receivable|payable". The markers identify each account type.
ACCOUNT_REGISTRATION_TYPE = "LSC"
PAYABLE_ACCOUNT_MARKER = "|400"
RECEIVABLE_ACCOUNT_MARKER = "300"


def in_ledger(*ledgers: str) -> Column:
    """Check whether a document belongs to any of the given ledgers."""
    return F.col("ah_ledger").isin(*ledgers)


def is_document_type(document_type: str) -> Column:
    """Check whether a document has the given transaction type."""
    return F.col("ah_transactiontype") == document_type


def is_invoice(ledger: str) -> Column:
    """Check whether a document is an invoice in the given ledger."""
    return in_ledger(ledger) & is_document_type(INVOICE)


def payable_export_code() -> Column:
    """Return a charge code's payable export code, or ``UNMAPPED_MARKER`` if it has none."""
    return F.coalesce("ap_code", F.lit(UNMAPPED_MARKER))


def receivable_export_error() -> Column:
    """Return ``UNMAPPED_MARKER`` if a charge code has no receivable export code, otherwise null."""
    return F.when(F.col("ar_code").isNull(), UNMAPPED_MARKER)


def export_tax_code(code: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Map a tax code to its export code. Unmapped codes pass through unchanged."""
    code = as_column(code)
    return F.coalesce(
        *(F.when(code == source, target) for source, target in mapping.items()), code
    )


def ledger_tax_code() -> Column:
    """Map a line's ``at_code`` to the export tax code for its document's ledger."""
    payable, receivable = (
        export_tax_code("at_code", codes)
        for codes in (PAYABLE_TAX_CODES, RECEIVABLE_TAX_CODES)
    )
    return F.when(in_ledger(PAYABLE), payable).otherwise(receivable)


def invoice_terms() -> Column:
    """Format a document's payment terms as ``CASH``, ``30 DAYS`` (`` DAYS`` if the day count is null), or null."""
    term = F.col("ah_invoiceterm")
    days_label = F.concat_ws(
        "", F.col("ah_invoicetermdays").cast("string"), F.lit(" DAYS")
    )
    return F.when(term == CASH_TERM, "CASH").when(term == DAYS_TERM, days_label)


def _account_registration_number(mark: str, key_order: KeyOrder) -> Column:
    def has_marker(entry: Column) -> Column:
        return (entry["ok_codetype"] == ACCOUNT_REGISTRATION_TYPE) & entry[
            "ok_customsregno"
        ].contains(mark)

    return first_entry(
        "cus_codes", has_marker, "ok_pk", "ok_customsregno", key_order=key_order
    )["ok_customsregno"]


def payable_account(
    key_order: KeyOrder = natural_order, mark: str = PAYABLE_ACCOUNT_MARKER
) -> Column:
    """Return an organisation's creditor account: the text after the first pipe in its first matching registration."""
    return F.element_at(
        F.split(_account_registration_number(mark, key_order), r"\|", 2), -1
    )


def receivable_account(
    key_order: KeyOrder = natural_order, mark: str = RECEIVABLE_ACCOUNT_MARKER
) -> Column:
    """Return an organisation's debtor account: the text before the first pipe in its first matching registration."""
    return F.substring_index(_account_registration_number(mark, key_order), "|", 1)
