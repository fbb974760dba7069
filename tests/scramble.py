"""Generate deliberately corrupted copies of the sample tables for testing.

Only primary keys and ``ref_kind`` stay intact. Any other value, array element or struct field may be replaced with
null, another row's value, or a single hot value per column. This produces duplicate codes, tied timestamps and
skewed keys.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quaybook.sources.schemas import SCHEMAS, get_primary_key

# The jobs' default options look these up, and without them many results would be empty.
_PRESERVED_VALUES = {"MY1", "JP1", "KEYACCT", "CARRIER1", "S000000001"}


def _corrupt_value(value: object, rng: random.Random) -> object:
    if rng.random() < 0.04:
        return None
    if isinstance(value, dict):
        return {name: _corrupt_value(field, rng) for name, field in value.items()}
    if isinstance(value, list):
        elements = [
            _corrupt_value(element, rng)
            for element in value
            for _ in range(rng.choice((1, 1, 1, 2)))
        ]
        return rng.sample(elements, len(elements))
    return value


def _scramble_column(column: list, rng: random.Random) -> list:
    hot_value = rng.choice(column)

    def scramble_value(value: object) -> object:
        if isinstance(value, str) and value in _PRESERVED_VALUES:
            return value
        return _corrupt_value(
            rng.choices((value, rng.choice(column), hot_value), (85, 7, 8))[0], rng
        )

    return [scramble_value(value) for value in column]


def write_scrambled(source: Path, target: Path, seed: int) -> Path:
    """Write a scrambled copy of the tables in ``source`` to ``target``."""
    rng = random.Random(seed)
    for name in SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        preserved_columns = (get_primary_key(name), "ref_kind")
        columns = {
            column: (
                values if column in preserved_columns else _scramble_column(values, rng)
            )
            for column, values in table.to_pydict().items()
        }
        table = pa.table(columns, table.schema)
        if get_primary_key(name) is None:
            table = pa.concat_tables(
                [table, table.take(rng.sample(range(len(table)), len(table) // 10))]
            )
        pq.write_table(table, target / f"{name}.parquet")
    return target
