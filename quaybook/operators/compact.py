"""Compact encoding of wide rows to reduce shuffle size."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quaybook.functions.columns import alias_columns

# Decimals up to this precision take 8 bytes in a shuffled row. Higher precisions take 24 bytes, even when null.
_COMPACT_DECIMAL_DIGITS = 18


def shuffle_with_compact_decimals(
    df: DataFrame, shuffle_fn: Callable[[DataFrame], DataFrame], free_text_col: str
) -> DataFrame:
    """Apply ``shuffle_fn``: a sort, join or repartition that keeps all columns and reads no decimal column of ``df``.

    Decimals are downcast for the shuffle, and the rare values that overflow are carried as strings, so no precision is
    lost. ``free_text_col`` is placed after the other string columns so that its variable length does not shift their
    offsets, which improves compression.
    """
    compact_cols = {}
    overflow_cols = {}
    restored_cols = {}
    for field in df.schema:
        name, data_type, overflow_name = (
            field.name,
            field.dataType,
            f"_long_{field.name}",
        )
        if (
            isinstance(data_type, DecimalType)
            and data_type.scale <= _COMPACT_DECIMAL_DIGITS < data_type.precision
        ):
            compact_cols[name] = F.col(name).try_cast(
                DecimalType(_COMPACT_DECIMAL_DIGITS, data_type.scale)
            )
            overflow_cols[overflow_name] = F.when(
                compact_cols[name].isNull(), F.col(name).cast("string")
            )
            restored_cols[name] = F.coalesce(
                F.col(name).cast(data_type), F.col(overflow_name).cast(data_type)
            )
    sorted_dtypes = sorted(
        df.dtypes,
        key=lambda column: (column[1] != "string", column[0] == free_text_col),
    )
    passthrough_cols = [name for name, _ in sorted_dtypes if name not in compact_cols]
    shuffled = shuffle_fn(
        df.select(
            *alias_columns(**overflow_cols),
            *passthrough_cols,
            *alias_columns(**compact_cols),
        )
    ).withColumns(restored_cols)
    return shuffled.select(
        *df.columns, *shuffled.drop(*df.columns, *overflow_cols).columns
    )
