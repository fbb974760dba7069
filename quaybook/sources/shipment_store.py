"""Inputs of the charge sheet and sheet header, bucketed by shipment so that a lookup reads one bucket per table.

Every row is stored with the key of its related shipment in the ``SHIPMENT_KEY`` column. Consols, organisations and
posted document numbers are shared between shipments, so they are denormalized to one copy per shipment. As a result, no
read depends on keys returned by another read. The store is written by ``plans.publishing.shipment_lookup``.
"""

from functools import cache
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.keys import KeyOrder
from quaybook.operators.joins import lookup_join, only_listed
from quaybook.sources.hashed import HashedTable
from quaybook.sources.stores import Store
from quaybook.sources.tables import (
    ORGANISATIONS_BY_ADDRESS,
    ORGANISATIONS_BY_CODE,
    LINE_DOCUMENTS,
    ORGANISATION_NAMES,
    Tables,
)

SHIPMENT_KEY = "shipment"
REFERENCES = "references"
SHIPMENT_NO = "shipment_no"
HOUSE_BILL = "house_bill"
CONSOL_NO = "consol_no"
BOOKING_NO = "booking_no"
JOB_NO = "job_no"
MASTER_BILL = "master_bill"
DOCUMENT_NO = "document_no"

# Maps each kind of reference number that a shipment can be looked up by to its stored table and column.
REFERENCE_KINDS = {
    SHIPMENT_NO: ("job_shipment", "js_uniqueconsignref"),
    HOUSE_BILL: ("job_shipment", "js_housebill"),
    BOOKING_NO: ("job_shipment", "js_bookingreference"),
    JOB_NO: ("job_header", "jh_jobnum"),
    CONSOL_NO: ("job_consol", "jk_uniqueconsignref"),
    MASTER_BILL: ("job_consol", "jk_masterbillnum"),
    DOCUMENT_NO: (LINE_DOCUMENTS, "ah_transactionnum"),
}

_PER_SHIPMENT_TABLES = (
    "job_shipment",
    "job_header",
    "job_con_ship_link",
    "custom_addon_value",
    "job_charge",
    "job_ex_rate",
)

# Maps each table or index that is shared between shipments to its deduplication key.
_SHARED_TABLE_KEYS = {
    "job_consol": "jk_pk",
    LINE_DOCUMENTS: "al_pk",
    ORGANISATION_NAMES: "oh_pk",
    ORGANISATIONS_BY_CODE: "oh_code",
    ORGANISATIONS_BY_ADDRESS: "address",
}

# Key lists up to this size are pushed down to the scans as literals, which lets Parquet skip row groups.
_MAX_PUSHDOWN_KEYS = 200


def read_shipment_rows(
    parts: dict[str, HashedTable], shipment_keys_df: DataFrame
) -> dict[str, DataFrame]:
    """Read the rows for the given ``SHIPMENT_KEY`` values from each table in ``parts``, scanning only their buckets."""
    buckets = parts["job_shipment"].buckets_of(shipment_keys_df)
    return {
        name: only_listed(
            table.read(buckets), shipment_keys_df.select(SHIPMENT_KEY), SHIPMENT_KEY
        )
        for name, table in parts.items()
    }


class ShipmentStore(Store):
    """A source for the charge sheet and the sheet header that supports all their usual parameters."""

    WHOLE_TABLES = ("ref_code",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str | PathLike,
        key_order: KeyOrder | None = None,
    ):
        super().__init__(spark, folder, key_order)
        self._part = cache(lambda name: HashedTable(spark, f"{self.folder}/{name}"))

    def part(self, name: str) -> HashedTable:
        """Return the stored table or index with the given name."""
        return self._part(name)

    def folders(self) -> set[str]:
        """Return this store's folder and those of earlier stores whose buckets were reused by a refresh."""
        paths = (
            path
            for name in (*_PER_SHIPMENT_TABLES, *_SHARED_TABLE_KEYS, REFERENCES)
            for path in self._part(name).paths()
        )
        return {self.folder, *(path.rpartition("/")[0] for path in paths)}

    def owned_parts(self) -> dict[str, HashedTable]:
        """Return the tables and indexes that are bucketed by ``SHIPMENT_KEY``."""
        return {
            name: self._part(name)
            for name in (*_PER_SHIPMENT_TABLES, *_SHARED_TABLE_KEYS)
        }

    def owned(self, name: str) -> DataFrame:
        """Read all rows of a table or index, including the ``SHIPMENT_KEY`` column."""
        return self._part(name).read()

    def references(self) -> DataFrame:
        """Read the index behind :meth:`find`, with one row per ``kind``, ``reference`` and ``js_pk``."""
        return self._part(REFERENCES).read().select("kind", "reference", "js_pk")

    def find(self, reference: str | None, kind: str = SHIPMENT_NO) -> DataFrame:
        """Return the ``js_pk`` of each shipment that matches a reference number, reading a single bucket.

        ``kind`` must be one of ``REFERENCE_KINDS``. A ``DOCUMENT_NO`` matches the shipments whose charges were posted
        to a document with that number, in any ledger.
        """
        if kind not in REFERENCE_KINDS:
            raise ValueError(
                f"no shipment is found by {kind}; the kinds are {', '.join(REFERENCE_KINDS)}"
            )
        reference_index = self._part(REFERENCES)
        lookup_key = F.lit(reference).cast("string")
        bucket_df = reference_index.read(reference_index.buckets_of(lookup_key))
        return bucket_df.filter(
            (F.col("reference") == lookup_key) & (F.col("kind") == kind)
        ).select("js_pk")

    def tables_of(self, shipments: Column | DataFrame | None = None) -> Tables:
        """Return the tables filtered to a literal shipment key or a one-column DataFrame of keys (default: all)."""
        shipment_table = self._part("job_shipment")
        buckets = None if shipments is None else shipment_table.buckets_of(shipments)
        keys_df = None
        if isinstance(shipments, DataFrame):
            keys_df = (
                shipments.select(shipment_table.typed(shipments[0]).alias(SHIPMENT_KEY))
                .dropna()
                .distinct()
            )
            pushdown_keys = [key for (key,) in keys_df.head(_MAX_PUSHDOWN_KEYS + 1)]
            predicate, keys_df = (
                (F.col(SHIPMENT_KEY).isin(pushdown_keys), None)
                if len(pushdown_keys) <= _MAX_PUSHDOWN_KEYS
                else (F.lit(True), keys_df)
            )
        else:
            predicate = (
                F.lit(True)
                if shipments is None
                else F.col(SHIPMENT_KEY) == shipment_table.typed(shipments)
            )

        def open_table(name: str) -> DataFrame:
            if name not in (*_PER_SHIPMENT_TABLES, *_SHARED_TABLE_KEYS):
                return self[name]
            df = self._part(name).read(buckets).filter(predicate)
            df = (
                df
                if keys_df is None
                else lookup_join(df, keys_df, SHIPMENT_KEY, "left_semi")
            ).drop(SHIPMENT_KEY)
            needs_deduplication = name in _SHARED_TABLE_KEYS and not isinstance(
                shipments, Column
            )
            return (
                df.dropDuplicates([_SHARED_TABLE_KEYS[name]])
                if needs_deduplication
                else df
            )

        def open_index(name: str) -> DataFrame | None:
            return open_table(name) if name in _SHARED_TABLE_KEYS else None

        return Tables(
            self.spark, open_table, key_order=self.key_order, open_index=open_index
        )
