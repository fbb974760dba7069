"""Report filters by company, organisation, period and shipment."""

from enum import Enum
from uuid import UUID

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.functions.dates import TimestampLike, timestamp_lit
from quaybook.functions.keys import is_guid
from quaybook.operators.joins import filter_by_keys, lookup_join
from quaybook.operators.sizing import materialize_if_large
from quaybook.sources.shipment_store import ShipmentStore
from quaybook.sources.tables import LINE_DOCUMENTS, Tables

Key = int | UUID | str
"""A primary key. GUID strings are case-insensitive; the tables store them in lower case."""

CodeOrKey = Key | None
"""A company or organisation identifier: either a primary key, or a code that matches every row with that code."""


class ShipmentScope(Enum):
    """Sentinel for explicitly requesting a report on all shipments."""

    SHIPMENT = "shipment"


ALL_SHIPMENTS = ShipmentScope.SHIPMENT

ShipmentSelector = Key | DataFrame | ShipmentScope | None
"""A single shipment key, a single-column DataFrame of keys, or ``ALL_SHIPMENTS``. None selects nothing."""

# Tables that contain the shipment key, mapped to the key column.
_SHIPMENT_COLUMNS = {
    "job_shipment": "js_pk",
    "job_header": "jh_parentid",
    "job_con_ship_link": "jn_js",
    "custom_addon_value": "xv_parentid",
}

# Tables indirectly related to a shipment, mapped to (join column, parent table, *parent key columns).
_PARENT_RELATIONS = {
    "job_charge": ("jr_jh", "job_header", "jh_pk"),
    "job_ex_rate": ("jf_jh", "job_header", "jh_pk"),
    "job_consol": ("jk_pk", "job_con_ship_link", "jn_jk"),
    "acc_transaction_lines": ("al_pk", "job_charge", "jr_al_apline", "jr_al_arline"),
    "acc_transaction_header": ("ah_pk", "acc_transaction_lines", "al_ah"),
}

# A single shipment can account for a large share of these tables, so their filtered rows are never materialized.
_UNMATERIALIZED_TABLES = (
    "job_charge",
    "acc_transaction_lines",
    "acc_transaction_header",
)


def _key_literal(key: Key | None) -> Column:
    return F.lit(str(key).lower() if is_guid(key) else key)


def matches_key(column: str, key: Key | None) -> Column:
    """Return a predicate that checks whether ``column`` equals ``key``. A None key matches no rows."""
    return F.col(column) == _key_literal(key)


def _is_code(value: CodeOrKey) -> bool:
    return isinstance(value, str) and not is_guid(value)


def matches_code_or_key(code_column: str, key_column: str, value: CodeOrKey) -> Column:
    """Return a predicate that compares ``value`` to ``code_column`` if it is a code, otherwise to ``key_column``."""
    return (
        F.col(code_column) == value
        if _is_code(value)
        else matches_key(key_column, value)
    )


def filter_by_company(
    tables: Tables, df: DataFrame, column: str, company: CodeOrKey
) -> DataFrame:
    """Keep rows whose ``column`` references the company. Returns no rows if ``company`` is None."""
    if not _is_code(company):
        return df.filter(matches_key(column, company))
    company_keys = tables.companies.filter(F.col("gc_code") == company).select(
        F.col("gc_pk").alias(column)
    )
    return lookup_join(df, company_keys, column, "left_semi")


def filter_by_organisation(
    tables: Tables, df: DataFrame, column: str, organisation: CodeOrKey
) -> DataFrame:
    """Keep rows whose ``column`` references the organisation, which must exist. None disables the filter."""
    if organisation is None:
        return df
    return filter_by_keys(
        df,
        column,
        tables.organisations.filter(
            matches_code_or_key("oh_code", "oh_pk", organisation)
        ).select("oh_pk"),
    )


def filter_by_period(
    df: DataFrame,
    column: str,
    from_date: TimestampLike | None,
    to_date: TimestampLike | None,
) -> DataFrame:
    """Keep rows in the interval [``from_date``, ``to_date`` + 24 hours). A None bound is not applied."""
    if from_date is not None:
        df = df.filter(F.col(column) >= timestamp_lit(from_date))
    if to_date is not None:
        df = df.filter(
            F.col(column) < timestamp_lit(to_date) + F.expr("INTERVAL 24 HOURS")
        )
    return df


def find_shipment_key(tables: Tables, shipment_no: str) -> Key | None:
    """Return the lowest shipment key with the given shipment number, or None if there is no match."""
    if isinstance(tables, ShipmentStore):
        matches = tables.find(shipment_no)
    else:
        matches = tables.shipments.filter(F.col("js_uniqueconsignref") == shipment_no)
    return matches.agg(F.min_by("js_pk", tables.key_order("js_pk"))).first()[0]


def filter_by_shipments(
    df: DataFrame, column: str, shipments: ShipmentSelector
) -> DataFrame:
    """Keep rows whose ``column`` references a selected shipment. The key or key range is pushed down to the scan."""
    if shipments is ALL_SHIPMENTS:
        return df
    return (
        filter_by_keys(df, column, shipments)
        if isinstance(shipments, DataFrame)
        else df.filter(matches_key(column, shipments))
    )


def _filter_charges_by_company(tables: Tables, company: CodeOrKey) -> Tables:
    if company is None:
        return tables
    return tables.replace(
        job_charge=filter_by_company(tables, tables.charges, "jr_gc", company)
    )


def restrict_to_shipments(
    tables: Tables, shipments: ShipmentSelector, company: CodeOrKey = None
) -> Tables:
    """Filter the tables to exactly the selected shipments and their related rows. Duplicate keys are ignored.

    If ``company`` is given, only its charges are kept. A shipment store reads only the buckets containing the selected
    keys. For other sources, each large table is scanned within the selected key range, without a shuffle as long as the
    key set is small. Opening such a table therefore triggers a small Spark job. Organisation and code tables are not
    filtered.
    """
    if isinstance(shipments, DataFrame):
        shipments = materialize_if_large(shipments)
    if isinstance(tables, ShipmentStore):
        keys = (
            _key_literal(shipments) if isinstance(shipments, Key | None) else shipments
        )
        return _filter_charges_by_company(
            tables.tables_of(None if keys is ALL_SHIPMENTS else keys), company
        )
    tables = _filter_charges_by_company(tables, company)
    if shipments is ALL_SHIPMENTS:
        return tables

    def open_table(name: str) -> DataFrame:
        if name in _SHIPMENT_COLUMNS:
            return materialize_if_large(
                filter_by_shipments(tables[name], _SHIPMENT_COLUMNS[name], shipments)
            )
        if name in _PARENT_RELATIONS:
            column, parent_table, *key_columns = _PARENT_RELATIONS[name]
            df = filter_by_keys(
                tables[name], column, filtered_tables[parent_table].select(*key_columns)
            )
            return df if name in _UNMATERIALIZED_TABLES else materialize_if_large(df)
        return tables[name]

    def open_index(name: str) -> DataFrame | None:
        index = tables.index(name)
        if index is not None and "js_pk" in index.columns:
            return materialize_if_large(filter_by_shipments(index, "js_pk", shipments))
        if index is not None and "jk_pk" in index.columns:
            return materialize_if_large(
                filter_by_keys(index, "jk_pk", filtered_tables.links.select("jn_jk"))
            )
        if index is not None and name == LINE_DOCUMENTS:
            return filter_by_keys(
                index,
                "al_pk",
                filtered_tables.charges.select("jr_al_apline", "jr_al_arline"),
            )
        return index

    filtered_tables = Tables(
        tables.spark,
        open_table,
        key_order=tables.key_order,
        narrowed=True,
        open_index=open_index,
    )
    return filtered_tables


def prune_lookup_table(
    tables: Tables, lookup_df: DataFrame, column: str, referenced_keys: DataFrame | None
) -> DataFrame:
    """Keep the lookup rows whose ``column`` is in ``referenced_keys``. No-op without keys or for unfiltered tables."""
    if referenced_keys is None or not tables.narrowed:
        return lookup_df
    return lookup_join(
        lookup_df,
        materialize_if_large(referenced_keys.toDF(column).distinct()),
        column,
        "left_semi",
    )
