"""Freight-forwarding accounting on Spark: ledger extracts, shipment sheets, audits and analytics."""

from quaybook.session import build_session, prepare_session
from quaybook.sources.flat import from_flat_catalog, from_flat_folder
from quaybook.sources.indexed import IndexedTables
from quaybook.sources.ledger_store import LedgerStore
from quaybook.sources.shipment_store import ShipmentStore
from quaybook.sources.tables import Tables

__all__ = [
    "IndexedTables",
    "LedgerStore",
    "ShipmentStore",
    "Tables",
    "build_session",
    "from_flat_catalog",
    "from_flat_folder",
    "prepare_session",
]
