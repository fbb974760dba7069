"""Persist the lookup indexes from line to document, and from key, code and address to organisation.

Without them, each sheet joins all lines to their documents and re-ranks all organisations for every role.
"""

from os import PathLike
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.plans.sheets.charge_sheet import shipment_charge_sheet
from quaybook.plans.sheets.charges import line_documents
from quaybook.plans.shipments.parties import (
    address_owners,
    code_owners,
    organisation_names,
)
from quaybook.session import run_concurrently
from quaybook.sources import files
from quaybook.sources.indexed import IndexedTables
from quaybook.sources.scratch import resolve_output_folder
from quaybook.sources.tables import (
    ORGANISATIONS_BY_ADDRESS,
    ORGANISATIONS_BY_CODE,
    LINE_DOCUMENTS,
    ORGANISATION_NAMES,
    Source,
    Tables,
    open_tables,
)

# Maps each index name to its builder function and lookup key column.
_INDEXES = {
    LINE_DOCUMENTS: (line_documents, "al_pk"),
    ORGANISATION_NAMES: (organisation_names, "oh_pk"),
    ORGANISATIONS_BY_CODE: (code_owners, "oh_code"),
    ORGANISATIONS_BY_ADDRESS: (address_owners, "address"),
}


def update_indexes(tables: Tables, folder: str | PathLike) -> IndexedTables:
    """Write any missing or stale indexes under ``folder`` and return the tables with all indexes attached.

    Each index is published atomically, so an interrupted run is safe to retry. Stale indexes are not deleted.
    """
    indexed = IndexedTables(tables, folder)

    def write_index(name: str) -> None:
        (build_index, key), path = _INDEXES[name], indexed.index_path(name)
        entries = build_index(indexed.plain).filter(F.isnotnull(key))
        staging_path = f"{path}.{uuid4().hex}.draft"
        entries.hint("rebalance").sortWithinPartitions(key).write.parquet(staging_path)
        files.move(tables.spark, staging_path, path)

    # File state is captured before the tables are opened, so an index's name never reflects newer files than it read.
    run_concurrently(tables.spark, write_index, indexed.outdated())
    return indexed


def lookup_index_entries(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Refresh the indexes in ``folder`` and list each stored entry with the document or organisation it resolves to."""
    tables = update_indexes(
        open_tables(spark, source), resolve_output_folder(spark, folder, "indexes")
    )

    def read_index(
        name: str, target_pk: str = "oh_pk", target_code: str = "oh_code"
    ) -> DataFrame:
        entry = F.col(_INDEXES[name][1]).cast("string")
        columns = alias_columns(
            index_name=F.lit(name),
            entry=entry,
            target_pk=target_pk,
            target_code=target_code,
        )
        return tables.index(name).select(*columns)

    org_entries = (
        read_index(ORGANISATION_NAMES)
        .union(read_index(ORGANISATIONS_BY_CODE))
        .union(read_index(ORGANISATIONS_BY_ADDRESS))
    )
    return read_index(LINE_DOCUMENTS, "ah_pk", "ah_transactionnum").union(org_entries)


def charge_sheet_from_indexes(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Refresh the indexes, then build all charge sheets without reading the ledger or organisation tables."""
    tables = update_indexes(
        open_tables(spark, source), resolve_output_folder(spark, folder, "indexes")
    )
    return shipment_charge_sheet(spark, tables)
