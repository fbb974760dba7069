"""Readers for the source database's native layout: 23 flat, normalised tables with their original names and columns.

Six code tables are unioned into ``ref_code``, and six child tables are nested as array columns of their parents, so
every job can run on this layout. No data is copied: an array is aggregated only by jobs that use it. The four reports
use no arrays. They aggregate the child tables directly, so a parent may have any number of children.
"""

from collections.abc import Callable
from functools import cache, reduce
from os import PathLike
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StructField,
    StructType,
    TimestampType,
)

from quaybook.functions.columns import alias_columns
from quaybook.sources import files
from quaybook.sources.schemas import (
    CODE_TABLES,
    INT,
    KEY,
    SCHEMAS,
    TEXT,
    TIME,
    SourceError,
    get_primary_key,
    find_table_by_column,
)
from quaybook.sources.tables import Tables, get_default_key_order

POSITION = "position"


class ChildTable(NamedTuple):
    """Source table of an array column. ``parent`` is its foreign key, and ``value`` holds the elements if scalar."""

    name: str
    parent: str
    value: str | None = None
    ordered: bool = False


# Source names of the tables whose rows map one to one.
DIRECT_MAPPED_TABLES = {
    "acc_transaction_lines": "AccTransactionLines",
    "acc_transaction_header": "AccTransactionHeader",
    "job_charge": "JobCharge",
    "job_header": "JobHeader",
    "job_ex_rate": "JobExRate",
    "job_shipment": "JobShipment",
    "custom_addon_value": "GenCustomAddOnValue",
    "job_consol": "JobConsol",
    "job_con_ship_link": "JobConShipLink",
    "org_header": "OrgHeader",
    "ref_exchange_rate": "ZZRefExchangeRate",
}

# Source names of the code tables, by kind.
TABLES_BY_REF_KIND = {
    "COMPANY": "GlbCompany",
    "TAX": "AccTaxRate",
    "CHARGE": "AccChargeCode",
    "MAP": "ChargeCodeMap",
    "PORT": "RefUNLOCO",
    "COUNTRY": "RefCountry",
}

# Child table of each array column. Ordered tables also have a POSITION column.
CHILD_TABLES = {
    "addresses": ChildTable("OrgAddress", "oa_oh", "oa_pk"),
    "cus_codes": ChildTable("OrgCusCode", "ok_oh"),
    "company_data": ChildTable("OrgCompanyData", "ob_oh", "ob_pk"),
    "containers": ChildTable("ShipmentContainer", "shipment_pk", ordered=True),
    "parties": ChildTable("ShipmentParty", "shipment_pk", ordered=True),
    "legs": ChildTable("ConsolLeg", "jw_jk", ordered=True),
}


def _build_flat_schemas() -> dict[str, StructType]:
    fields = {
        name: [field for field in SCHEMAS[table] if field.name not in CHILD_TABLES]
        for table, name in DIRECT_MAPPED_TABLES.items()
    }
    for kind, name in TABLES_BY_REF_KIND.items():
        key, *columns = CODE_TABLES[kind]
        fields[name] = [StructField(key, KEY)] * (kind != "MAP") + [
            SCHEMAS["ref_code"][column] for column in columns
        ]
    for column, child in CHILD_TABLES.items():
        element_type = SCHEMAS[find_table_by_column(column)][
            column
        ].dataType.elementType
        key_fields = [StructField(child.parent, KEY)] + [
            StructField(POSITION, INT)
        ] * child.ordered
        fields[child.name] = key_fields + (
            [StructField(child.value, element_type)] if child.value else [*element_type]
        )
    return {name: StructType(columns) for name, columns in fields.items()}


FLAT_SCHEMAS = _build_flat_schemas()
"""Schemas of the 23 flat tables. The charge code map has no primary key."""


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    """Return whether ``actual`` is the expected type, or one that exports use for it and that casts losslessly."""
    if isinstance(actual, IntegralType):
        return expected != TIME
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        return actual.scale <= expected.scale
    return actual == expected or (
        expected == TIME and isinstance(actual, DateType | TimestampType)
    )


def conform_flat_table(df: DataFrame, name: str, key_type: DataType = KEY) -> DataFrame:
    """Select and cast only a flat table's declared columns, matching names case-insensitively and lowercasing GUIDs."""
    source_fields = {field.name.lower(): field for field in df.schema}
    columns = {}
    for field in FLAT_SCHEMAS[name]:
        expected = key_type if field.dataType == KEY else field.dataType
        if field.name not in source_fields:
            raise SourceError(f"{name}.{field.name} is missing")
        if not _is_compatible_type(
            actual := source_fields[field.name].dataType, expected
        ):
            raise SourceError(
                f"{name}.{field.name} is {actual.simpleString()}, expected {expected.simpleString()}"
            )
        value = F.col(source_fields[field.name].name).cast(expected)
        columns[field.name] = (
            F.lower(value) if field.dataType == KEY and key_type == TEXT else value
        )
    return df.select(*alias_columns(**columns))


def _rule_surrogate_key(columns: list[str], key_type: DataType) -> Column:
    """Build a deterministic surrogate key for a charge code mapping rule. Duplicate rules get distinct keys."""
    hash_input = F.to_json(
        F.struct(
            *columns,
            F.row_number().over(Window.partitionBy(*columns).orderBy(F.lit(0))),
        )
    )
    if key_type == TEXT:
        return F.regexp_replace(
            F.md5(hash_input), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
        )
    return F.xxhash64(hash_input)


def _tables(
    spark: SparkSession,
    read_table: Callable[[str], DataFrame],
    key_type: DataType | None,
) -> Tables:
    if key_type is None:
        key_type = (
            TEXT
            if read_table(TABLES_BY_REF_KIND["COMPANY"])
            .select("gc_pk")
            .schema[0]
            .dataType
            == TEXT
            else KEY
        )

    def read_flat_table(name: str) -> DataFrame:
        return conform_flat_table(read_table(name), name, key_type)

    def read_code_table(kind: str) -> DataFrame:
        key, *columns = CODE_TABLES[kind]
        key_columns = alias_columns(
            ref_pk=_rule_surrogate_key(columns, key_type) if kind == "MAP" else key,
            ref_kind=F.lit(kind),
        )
        return read_flat_table(TABLES_BY_REF_KIND[kind]).select(*key_columns, *columns)

    def read_child_table(column: str) -> DataFrame | None:
        if child := CHILD_TABLES.get(column):
            return read_flat_table(child.name).withColumnRenamed(
                child.parent, get_primary_key(find_table_by_column(column))
            )
        return None

    def add_array_column(parent_df: DataFrame, column: str) -> DataFrame:
        child = CHILD_TABLES[column]
        key = get_primary_key(find_table_by_column(column))
        child_df = read_child_table(column)
        element = (
            F.col(child.value)
            if child.value
            else F.struct(*child_df.drop(key, POSITION).columns)
        )
        sort_struct = F.struct(
            *[F.isnull(POSITION), POSITION] * child.ordered, element.alias("entry")
        )
        arrays_df = (
            child_df.dropna(subset=key)
            .groupBy(key)
            .agg(F.sort_array(F.collect_list(sort_struct))["entry"].alias(column))
        )
        return parent_df.join(arrays_df, key, "left")

    def open_table(table: str) -> DataFrame:
        if table == "ref_code":
            df = reduce(
                lambda a, b: a.unionByName(b, allowMissingColumns=True),
                map(read_code_table, TABLES_BY_REF_KIND),
            )
        else:
            array_columns = (
                column for column in SCHEMAS[table].names if column in CHILD_TABLES
            )
            df = reduce(
                add_array_column,
                array_columns,
                read_flat_table(DIRECT_MAPPED_TABLES[table]),
            )
        return df.select(*SCHEMAS[table].names)

    return Tables(
        spark,
        open_table,
        key_order=get_default_key_order(key_type),
        open_index=read_child_table,
    )


def from_flat_folder(
    spark: SparkSession, folder: str | PathLike, key_type: DataType | None = None
) -> Tables:
    """Read one Parquet file or folder per table, named like ``JobHeader`` or ``dbo.JobHeader.parquet`` (ignoring case).

    Keys are integers or GUIDs, inferred from the company table by default. Tables are opened lazily, so only those that
    a job uses need to exist.
    """

    @cache
    def get_table_paths() -> dict[str, str]:
        entries = files.glob_relative_paths(spark, str(folder), "*")
        return {
            entry.lower()
            .removesuffix(".parquet")
            .removeprefix("dbo."): f"{folder}/{entry}"
            for entry in entries
        }

    def read_table(name: str) -> DataFrame:
        if name.lower() not in get_table_paths():
            raise SourceError(f"{folder} has no table {name}")
        return spark.read.parquet(files.literal(get_table_paths()[name.lower()]))

    return _tables(spark, read_table, key_type)


def from_flat_catalog(
    spark: SparkSession, database: str, key_type: DataType | None = None
) -> Tables:
    """Read the catalog tables ``<database>.<table>``. Otherwise the same as :func:`from_flat_folder`."""
    return _tables(spark, lambda name: spark.table(f"{database}.{name}"), key_type)
