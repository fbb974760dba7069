"""Access to the source tables that every job reads."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from quaybook.functions.keys import KeyOrder, guid_order, is_guid, natural_order
from quaybook.sources.schemas import (
    CODE_TABLES,
    KEY,
    SCHEMAS,
    TEXT,
    conform_to_schema,
    get_declared_schema,
    find_table_by_column,
)

LINE_DOCUMENTS = "line_documents"
ORGANISATION_NAMES = "organisation_names"
ORGANISATIONS_BY_CODE = "code_owners"
ORGANISATIONS_BY_ADDRESS = "address_owners"

# Maps each index to the tables it is derived from. An array column's elements are indexed under the column name.
INDEXED_TABLES = {
    LINE_DOCUMENTS: {"acc_transaction_lines", "acc_transaction_header"},
    **dict.fromkeys(
        (ORGANISATION_NAMES, ORGANISATIONS_BY_CODE, ORGANISATIONS_BY_ADDRESS),
        {"org_header"},
    ),
}


def _table(name: str) -> property:
    return property(lambda tables: tables[name], doc=f"The table ``{name}``.")


def _code_table_property(kind: str) -> property:
    key, *columns = CODE_TABLES[kind]

    def read_code_table(tables: Tables) -> DataFrame:
        codes_df = tables["ref_code"].filter(F.col("ref_kind") == kind)
        return codes_df.select(F.col("ref_pk").alias(key), *columns)

    return property(
        read_code_table, doc=f"The ``{kind}`` rows of ``ref_code``, keyed by ``{key}``."
    )


def get_default_key_order(key_type: DataType) -> KeyOrder:
    """Return the source system's sort order for keys of the given type."""
    return guid_order if key_type == TEXT else natural_order


class Tables:
    """The twelve source tables, each loaded lazily with its declared schema.

    ``key_order`` determines which of several rates, links, roles or registrations sorts first or last. ``narrowed``
    indicates that the tables are filtered to the rows related to a subset of shipments. ``open_index`` is the loader
    used by :meth:`index`.
    """

    lines = _table("acc_transaction_lines")
    documents = _table("acc_transaction_header")
    charges = _table("job_charge")
    jobs = _table("job_header")
    job_rates = _table("job_ex_rate")
    shipments = _table("job_shipment")
    custom_values = _table("custom_addon_value")
    consols = _table("job_consol")
    links = _table("job_con_ship_link")
    organisations = _table("org_header")
    market_rates = _table("ref_exchange_rate")

    companies = _code_table_property("COMPANY")
    tax_codes = _code_table_property("TAX")
    charge_codes = _code_table_property("CHARGE")
    charge_map = _code_table_property("MAP")
    ports = _code_table_property("PORT")
    countries = _code_table_property("COUNTRY")

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        folder: str | None = None,
        key_order: KeyOrder = natural_order,
        narrowed: bool = False,
        open_index: Callable[[str], DataFrame | None] = lambda name: None,
    ):
        self.spark = spark
        self.key_order = key_order
        self.narrowed = narrowed
        self._open = cache(open_table)
        self._open_index = cache(open_index)
        self.plain_folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    def index(self, name: str) -> DataFrame | None:
        """Return the precomputed index with the given name, or None if the job must derive it from the tables.

        A store may provide lookup tables such as ``LINE_DOCUMENTS``. A flat source provides the elements of each array
        column, such as ``legs``, as a child table with the parent's key.
        """
        return self._open_index(name)

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str | PathLike,
        check: bool = False,
        key_type: DataType = KEY,
    ) -> Tables:
        """Read ``<folder>/<table>.parquet``, validating the file schemas if ``check`` is set."""

        def open_table(name: str) -> DataFrame:
            if check:
                return conform_to_schema(
                    spark.read.parquet(tables.path(name)), name, key_type
                )
            return spark.read.schema(get_declared_schema(name, key_type)).parquet(
                tables.path(name)
            )

        tables = cls(spark, open_table, str(folder), get_default_key_order(key_type))
        return tables

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, database: str, key_type: DataType = KEY
    ) -> Tables:
        """Read the catalog tables ``<database>.<table>``, validating their schemas."""

        def open_table(name: str) -> DataFrame:
            return conform_to_schema(spark.table(f"{database}.{name}"), name, key_type)

        return cls(spark, open_table, key_order=get_default_key_order(key_type))

    def reopened(self, key_order: KeyOrder | None = None) -> Tables:
        """Return a copy with refreshed file listings, optionally overriding ``key_order``."""
        open_table = self._open.__wrapped__
        open_index = self._open_index.__wrapped__
        return Tables(
            self.spark,
            open_table,
            self.plain_folder,
            key_order or self.key_order,
            self.narrowed,
            open_index,
        )

    def key_type(self, name: str) -> DataType:
        """Return the data type of the table's key columns."""
        return next(
            (
                self[name].schema[field.name].dataType
                for field in SCHEMAS[name]
                if field.dataType == KEY
            ),
            KEY,
        )

    def path(self, name: str) -> str | None:
        """Return the table's Parquet path, or None if the source is not a plain folder."""
        return self.plain_folder and f"{self.plain_folder}/{name}.parquet"

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables replaced by the given DataFrames."""
        unknown_tables = sorted(overrides.keys() - SCHEMAS.keys())
        if unknown_tables:
            raise KeyError(f"not source tables: {', '.join(unknown_tables)}")

        def open_table(name: str) -> DataFrame:
            return overrides[name] if name in overrides else self[name]

        def open_index(name: str) -> DataFrame | None:
            return (
                None
                if overrides.keys()
                & (INDEXED_TABLES.get(name) or {find_table_by_column(name)})
                else self.index(name)
            )

        return Tables(
            self.spark,
            open_table,
            key_order=self.key_order,
            narrowed=self.narrowed,
            open_index=open_index,
        )


Source = str | PathLike | Tables
"""A job's input: a folder of Parquet tables or an existing :class:`Tables` instance."""


def open_tables(
    spark: SparkSession, source: Source, *keys: object, check: bool = False
) -> Tables:
    """Resolve a job's ``source`` argument. A folder is read with GUID keys if any of ``keys`` is a GUID."""
    if isinstance(source, Tables):
        return source
    return Tables.from_folder(
        spark, source, check, TEXT if any(map(is_guid, keys)) else KEY
    )
