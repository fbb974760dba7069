"""Test that the source database's flat tables give reports the same rows as the nested tables."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from quaybook import from_flat_catalog, from_flat_folder
from quaybook.functions.keys import guid_order
from quaybook.sources.flat import (
    CHILD_TABLES,
    FLAT_SCHEMAS,
    TABLES_BY_REF_KIND,
    DIRECT_MAPPED_TABLES,
    conform_flat_table,
)
from quaybook.sources.loading import validate_primary_key
from quaybook.sources.schemas import (
    CODE_TABLES,
    SCHEMAS,
    SourceError,
    conform_to_schema,
    get_primary_key,
    find_table_by_column,
)
from tests.support import connect_duckdb, make_dataframe, values


def read_nested_rows(folder, table):
    return pq.read_table(folder / f"{table}.parquet").to_pylist()


@pytest.fixture(scope="module")
def flat_folder(scrambled_folder, tmp_path_factory):
    """Write the scrambled tables as a flat export, with the source database's names and rows in reverse order."""
    flat_tables = {
        name: read_nested_rows(scrambled_folder, table)
        for table, name in DIRECT_MAPPED_TABLES.items()
    }
    for kind, name in TABLES_BY_REF_KIND.items():
        codes = (
            row
            for row in read_nested_rows(scrambled_folder, "ref_code")
            if row["ref_kind"] == kind
        )
        flat_tables[name] = [
            row | {CODE_TABLES[kind][0]: row["ref_pk"]} for row in codes
        ]
    for column, child in CHILD_TABLES.items():
        table = find_table_by_column(column)
        flat_tables[child.name] = [
            {child.parent: row[get_primary_key(table)], "position": index}
            | ({child.value: entry} if child.value else entry)
            for row in read_nested_rows(scrambled_folder, table)
            for index, entry in enumerate(row[column] or [])
            if entry is not None
        ]
    folder = tmp_path_factory.mktemp("flat")
    for name, rows in flat_tables.items():
        table = pa.Table.from_pylist(rows[::-1], to_arrow_schema(FLAT_SCHEMAS[name]))
        pq.write_table(
            table.rename_columns([*map(str.upper, table.column_names)]),
            folder / f"dbo.{name}.parquet",
        )
    assert len(flat_tables) == 23
    return folder


def test_flat_source_reconstructs_nested_tables(spark, flat_folder, scrambled_folder):
    tables = from_flat_folder(spark, flat_folder)
    for table in SCHEMAS:
        conform_to_schema(tables[table], table)
    validate_primary_key(tables["ref_code"], "ref_code")
    for column, child in CHILD_TABLES.items():
        table, normalize = find_table_by_column(column), (
            list if child.ordered else lambda entries: sorted(entries, key=repr)
        )
        nested_df = tables[table].select(get_primary_key(table), column)
        assert (
            f".entry AS {column}#"
            in nested_df._jdf.queryExecution().optimizedPlan().toString()
        )
        actual, expected = (
            {
                row[get_primary_key(table)]: normalize(
                    entry for entry in row[column] or [] if entry is not None
                )
                for row in rows
            }
            for rows in (
                nested_df.toArrow().to_pylist(),
                read_nested_rows(scrambled_folder, table),
            )
        )
        assert actual == expected


def test_catalog_source_lowercases_guids_and_ignores_extra_columns(spark):
    guid = "0A1B2C3D-0000-4000-8000-00000000000F"
    schema_ddl = "GC_PK string, GC_Code string, GC_RX_NKLocalCurrency string, GC_RN_NKCountryCode string, GC_Name string"
    spark.sql("CREATE DATABASE flat_source")
    make_dataframe(
        spark, schema_ddl, [(guid, "MY1", "MYR", "MY", "unused")]
    ).write.saveAsTable("flat_source.GlbCompany")
    for name in {*TABLES_BY_REF_KIND.values()} - {"GlbCompany"}:
        empty_df = make_dataframe(
            spark,
            ", ".join(f"{column} string" for column in FLAT_SCHEMAS[name].names),
            [],
        )
        empty_df.write.saveAsTable(f"flat_source.{name}")
    tables = from_flat_catalog(spark, "flat_source")
    assert tables.key_order is guid_order and values(tables.companies) == [
        (guid.lower(), "MY1", "MYR", "MY")
    ]


def test_accepts_only_lossless_casts(spark, tmp_path):
    schema_ddl = "RE_RX_NKExCurrency string, RE_ExRateType string, RE_StartDate date, RE_ExpiryDate timestamp_ntz"
    row = ("USD", "BUY", date(2024, 1, 1), datetime(2024, 1, 2, 3), Decimal("4.25"))
    rates_df = conform_flat_table(
        make_dataframe(spark, f"{schema_ddl}, RE_SellRate decimal(9,2)", [row]),
        "ZZRefExchangeRate",
    )
    assert values(conform_to_schema(rates_df, "ref_exchange_rate")) == [
        ("USD", "BUY", datetime(2024, 1, 1), *row[3:])
    ]
    with pytest.raises(SourceError, match="re_sellrate is double"):
        conform_flat_table(
            make_dataframe(spark, f"{schema_ddl}, RE_SellRate double", []),
            "ZZRefExchangeRate",
        )
    with pytest.raises(SourceError, match="re_sellrate is missing"):
        conform_flat_table(make_dataframe(spark, schema_ddl, []), "ZZRefExchangeRate")
    with pytest.raises(SourceError, match="has no table GlbCompany"):
        from_flat_folder(spark, tmp_path)
