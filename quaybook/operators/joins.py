"""Equi-joins for tables with skewed keys.

Join keys must have the same name on both sides. When both sides have about one row per key, the plans call
``DataFrame.join`` directly, which lets Spark reuse an existing partitioning.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaybook.functions.columns import ColumnOrName
from quaybook.operators.sizing import (
    broadcast_if_small,
    broadcast_limit,
    is_broadcastable,
)

# Estimated broadcast size of one GUID-length key.
_KEY_BYTES = 64

# A key with up to this many rows does not need to be split across tasks.
TASK_ROWS = 500_000

# Number of 64-bit words in the :func:`bloom_prefilter` bitmap. Fixed regardless of data size.
_FILTER_WORDS = 1 << 20

Keys = str | Sequence[str]


def _normalize_keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike ``dropna``, it is pushed down to scans."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split skewed keys of ``left``, or of either side if inner.

    AQE often skips this optimization by default. It only splits inputs that come directly from a shuffle, which
    excludes a table just aggregated by the join key. The right key is therefore wrapped in ``greatest(key, key)``,
    which has the same value but matches no existing partitioning. AQE also skips skew handling for the whole query if
    any split would add a shuffle, unless the session comes from ``build_session`` or ``prepare_session``. Broadcast
    joins are unaffected.
    """
    keys = _normalize_keys(on)
    right_aliases = {key: f"_right_{key}" for key in keys}
    if not match_nulls:
        right = right.filter(all_not_null(*keys))
        if how in ("inner", "left_semi"):
            left = left.filter(all_not_null(*keys))
    compare = Column.eqNullSafe if match_nulls else Column.__eq__
    condition = [
        compare(F.col(key), F.greatest(right_key, right_key))
        for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Keys, how: str = "left"
) -> DataFrame:
    """Join a lookup table with about one row per key: broadcast if its source files are small, else use a skew join."""
    return skew_join(rows, broadcast_if_small(lookup_df), on, how)


def filter_by_keys(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Return exactly the rows whose ``column`` value appears in any column of ``keys``.

    Runs one job to compute the min, max and count of the keys. The range filter is pushed down to the scan of ``rows``
    to skip files and row groups. The count determines whether the keys can be broadcast, which avoids shuffling the
    remaining rows.
    """
    key_array = F.array(
        *(F.col(name).cast(rows.schema[column].dataType) for name in keys.columns)
    )
    key_values = keys.select(F.explode(key_array).alias(column))
    min_key, max_key, key_count = key_values.agg(
        F.min(column), F.max(column), F.count(column)
    ).first()
    key_values = (
        F.broadcast(key_values)
        if key_count * _KEY_BYTES <= broadcast_limit(rows)
        else key_values.distinct()
    )
    return skew_join(
        rows.filter(F.col(column).between(F.lit(min_key), F.lit(max_key))),
        key_values,
        column,
        "left_semi",
    )


def bloom_prefilter(
    rows: DataFrame, keys: DataFrame, on: str, how: str = "left_semi"
) -> DataFrame:
    """Return rows whose key may be in ``keys``, or the complement with ``left_anti``, without shuffling ``rows``.

    The keys are hashed into a broadcast Bloom filter of bounded size. There are no false negatives, but the false
    positive rate grows with the number of keys, so an exact join must follow. That join then has less data to shuffle.
    """
    key_hash = F.xxhash64(F.col(on).try_cast(rows.schema[on].dataType))
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0),
        how,
    )


def only_listed(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Semi-join ``rows`` to ``listed`` on all of its columns. Most rows with an unmatched ``key`` are not shuffled."""
    return lookup_join(
        rows if is_broadcastable(listed) else bloom_prefilter(rows, listed, key),
        listed,
        listed.columns,
        "left_semi",
    )


def not_listed(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Anti-join ``rows`` to ``listed``, the complement of :func:`only_listed`. Most returned rows are not shuffled."""
    if is_broadcastable(listed):
        return lookup_join(rows, listed, listed.columns, "left_anti")
    false_positives = lookup_join(
        bloom_prefilter(rows, listed, key), listed, listed.columns, "left_anti"
    )
    return bloom_prefilter(rows, listed, key, "left_anti").unionByName(false_positives)


def join_children(
    parents: DataFrame, children: DataFrame, on: str, keys: DataFrame | None = None
) -> DataFrame:
    """Left-join parents to children: one row per child, or one row with null child columns for a childless parent.

    Spark cannot split skewed partitions on the right side of a left join, so a parent with many children would end up
    in one task. Placeholder child rows are added so that an inner join can be used instead. ``keys`` is an optional,
    cheaper DataFrame that contains each parent key exactly once.
    """
    parent_keys = (parents if keys is None else keys).select(on)
    childless_keys = parent_keys.join(children.select(on).distinct(), on, "left_anti")
    return lookup_join(
        children.unionByName(childless_keys, allowMissingColumns=True),
        parents,
        on,
        "inner",
    )


def top_per_key(
    rows: DataFrame,
    keys: Keys,
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so skewed keys do not produce large partitions.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*_normalize_keys(keys)).orderBy(*order)
    )
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_key(
    rows: DataFrame, keys: Keys, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row by ``order``. A lookup against the result never fans out."""
    return top_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def max_group_size(rows: DataFrame, keys: Keys) -> int:
    """Return the maximum row count per key (at least 1), ignoring keys that contain nulls. Runs one Spark job."""
    counts = (
        rows.filter(all_not_null(*_normalize_keys(keys)))
        .groupBy(*_normalize_keys(keys))
        .count()
    )
    return counts.agg(F.max("count")).first()[0] or 1


def lookup_join_by_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    *lookups: tuple[DataFrame, Sequence[Sequence[str]]],
    keys: DataFrame | None = None,
) -> DataFrame:
    """Apply multiple left joins while shuffling the wide ``rows`` only once, by ``group_cols``.

    Groups must be small and their keys non-null. Each lookup pairs a table, whose first column is its key, with one
    list of column aliases per join; the first alias is the foreign key column in ``rows``. Only the keys referenced by
    each group are joined to the table, and the matches are collected into one array per group. ``keys`` is an optional,
    cheaper DataFrame whose groups reference the same keys.
    """
    joined = rows
    matches = {}
    keys = rows if keys is None else keys
    for index, (lookup_df, alias_lists) in enumerate(lookups):
        fields = ["_key", *lookup_df.columns[1:]]
        referenced_keys = keys.select(
            *group_cols,
            F.explode(F.array(*(aliases[0] for aliases in alias_lists))).alias("_key"),
        )
        lookup_results = lookup_join(
            referenced_keys.filter(all_not_null("_key")).distinct(),
            lookup_df.toDF(*fields),
            "_key",
        )
        # A group's matches are spread across all tasks, so map-side aggregation would only increase the shuffle size.
        grouped_results = (
            lookup_results.repartition(*group_cols)
            .groupBy(*group_cols)
            .agg(F.collect_list(F.struct(*fields)).alias(f"_{index}"))
        )
        joined = joined.join(grouped_results, list(group_cols), "left")
        for key, *output_cols in alias_lists:
            matches[f"_{key}"] = _filter_entries_by_key(f"_{index}", key), dict(
                zip(output_cols, fields[1:])
            )
    joined = joined.select(
        *rows.columns, *(entries.alias(name) for name, (entries, _) in matches.items())
    )
    for name, (_, field_mapping) in matches.items():
        values = {column: F.col(name)[field] for column, field in field_mapping.items()}
        joined = (
            joined.withColumn(name, F.explode_outer(name))
            .withColumns(values)
            .drop(name)
        )
    return joined


def _filter_entries_by_key(entries_col: str, key: str) -> Column:
    return F.filter(entries_col, lambda entry: entry["_key"] == F.col(key))
