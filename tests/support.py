"""Helpers for building small tables and comparing results."""

import math
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    StructType,
    TimestampNTZType,
)

from quaybook import Tables
from quaybook.sources.schemas import SCHEMAS


def _coerce_value(value: object, data_type: DataType) -> object:
    """Coerce a value to ``data_type``, so tests can write decimals as numbers or strings and timestamps as strings."""
    if value is None:
        return None
    if isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(data_type, TimestampNTZType):
        return datetime.fromisoformat(str(value))
    if isinstance(data_type, ArrayType):
        return [_coerce_value(element, data_type.elementType) for element in value]
    if isinstance(data_type, StructType):
        return {
            name: _coerce_value(field, data_type[name].dataType)
            for name, field in value.items()
        }
    return value


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named source table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        [_coerce_value(row, SCHEMAS[name]) for row in rows],
        to_arrow_schema(SCHEMAS[name]),
    )


def make_tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    """Build source tables from the given rows. Omitted tables are empty."""
    assert rows.keys() <= SCHEMAS.keys()
    return Tables(
        spark,
        lambda name: spark.createDataFrame(
            make_arrow_table(name, rows.get(name, [])), SCHEMAS[name]
        ),
    )


def make_dataframe(
    spark: SparkSession, schema_ddl: str, rows: list[tuple]
) -> DataFrame:
    """A DataFrame of tuples, with columns given like ``id long, name string``."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def values(rows: DataFrame, *columns: str) -> list:
    """Collect rows as tuples, or as scalars if a single column is named, sorted with nulls first."""
    tuples = sorted(
        (tuple(row) for row in rows.select(*(columns or ["*"])).collect()),
        key=_nulls_first_key,
    )
    return [row[0] for row in tuples] if len(columns) == 1 else tuples


def _nulls_first_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def connect_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the folder's source tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = folder / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats are compared with a relative tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual_counts = Counter(_to_tuples(actual.select(exact_cols)))
    expected_counts = Counter(_to_tuples(expected.select(exact_cols)))
    unexpected = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert not unexpected and not missing, f"surplus {unexpected}, missing {missing}"
    if float_cols:
        sorted_rows = [
            sorted(
                _to_tuples(table.select(exact_cols + float_cols)), key=_nulls_first_key
            )
            for table in (actual, expected)
        ]
        for left, right in zip(*sorted_rows):
            for a, b in zip(left[len(exact_cols) :], right[len(exact_cols) :]):
                assert a == b or math.isclose(
                    a, b, rel_tol=1e-9
                ), f"{left} is not {right}"


def assert_matches_sql(
    rows: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the DataFrame matches the result of the DuckDB query."""
    assert_same_table(rows.toArrow(), pa.table(connection.sql(sql)))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same columns and rows."""
    assert_same_table(actual.toArrow(), expected.toArrow())
