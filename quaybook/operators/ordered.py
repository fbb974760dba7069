"""Running totals, exact quantiles and as-of joins over groups that are too large for one task.

A plain window sends a whole group to one task. Here the rows are range-partitioned by sort order into evenly sized
slices, so a large group spans many. Each slice is processed independently, then corrected with aggregates from the
group's other slices. A slice shares at most two groups with its neighbours, so the corrections are at most two rows per
shuffle partition and can always be broadcast.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quaybook.functions.columns import ColumnOrName, alias_columns
from quaybook.operators.joins import all_not_null, skew_join
from quaybook.sources.scratch import materialize

_SLICE = "_slice"


def _assign_range_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition the rows and add a slice ID. Spark samples the bounds, so materialize to keep the IDs stable."""
    return materialize(
        df.repartitionByRange(*keys, *order).withColumn(_SLICE, F.spark_partition_id())
    )


def _repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Repartition by slice ID (each slice is one file). Hash partitioning would send several slices to one task."""
    return sliced_df.repartitionById(len(sliced_df.inputFiles()), _SLICE)


def _before(keys: Sequence[str], order: Sequence[ColumnOrName]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_slice_corrections(
    df: DataFrame,
    slice_aggs: DataFrame,
    keys: Sequence[str],
    corrections: Mapping[str, Column],
) -> DataFrame:
    """Add ``corrections``, computed over the per-slice aggregates, to the groups that span multiple slices."""
    slice_count = F.count("*").over(Window.partitionBy(*keys))
    corrections_df = slice_aggs.select(
        _SLICE, *keys, *alias_columns(_slices=slice_count, **corrections)
    )
    corrections_df = corrections_df.filter(F.col("_slices") > 1).drop("_slices")
    return skew_join(
        df, F.broadcast(corrections_df), [_SLICE, *keys], "left", match_nulls=True
    )


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    amount_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive cumulative sum ``running_<name>`` and a group total ``total_<name>`` for each amount column.

    ``order`` must be unique within a group, and the amounts must not be null.
    """
    sliced_df = _assign_range_slices(df, keys, order)
    slice_window = Window.partitionBy(_SLICE, *keys)
    running_window = slice_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_sums, corrections, results = {}, {}, {}
    for name in amount_cols:
        running_col, total_col, offset_col, group_col = (
            f"{prefix}_{name}" for prefix in ("running", "total", "_pre", "_all")
        )
        local_sums[running_col] = F.sum(name).over(running_window)
        local_sums[total_col] = F.sum(name).over(slice_window)
        corrections[offset_col] = F.sum(name).over(_before(keys, [_SLICE]))
        corrections[group_col] = F.sum(name).over(Window.partitionBy(*keys))
        results[running_col] = F.col(running_col) + F.coalesce(offset_col, F.lit(0))
        results[total_col] = F.coalesce(group_col, total_col)
    slice_aggs = sliced_df.groupBy(_SLICE, *keys).agg(
        *(F.sum(name).alias(name) for name in amount_cols)
    )
    corrected_df = _with_slice_corrections(
        _repartition_by_slice(sliced_df).withColumns(local_sums),
        slice_aggs,
        keys,
        corrections,
    )
    return corrected_df.select(*df.columns, *alias_columns(**results))


def preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the maximum non-null ``value_col`` over the preceding rows of the group."""
    sliced_df = _assign_range_slices(df, keys, order)
    local_df = _repartition_by_slice(sliced_df).withColumn(
        output_col, F.max(value_col).over(_before([_SLICE, *keys], order))
    )
    slice_aggs = sliced_df.groupBy(_SLICE, *keys).agg(F.max(value_col).alias(value_col))
    corrections = {"_earlier": F.max(value_col).over(_before(keys, [_SLICE]))}
    corrected_df = _with_slice_corrections(local_df, slice_aggs, keys, corrections)
    return corrected_df.select(
        *df.columns, F.greatest(output_col, "_earlier").alias(output_col)
    )


def asof_join(
    df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    row_id_col: str,
) -> DataFrame:
    """Add the value columns of the latest ``history_df`` row with the same keys at or before each row's time.

    ``history_df`` must have one row per key and time. Null keys and times never match. The two sides are unioned and
    scanned in time order, so the cost scales with the sum of their sizes rather than the product. ``row_id_col`` is a
    tiebreaker that lets rows with the same key and time spread across slices.
    """
    value_cols = [name for name in history_df.columns if name not in (*keys, time_col)]
    events = history_df.filter(all_not_null(*keys, time_col)).select(
        *keys, time_col, F.struct(time_col, *value_cols).alias("_event")
    )
    combined_df = df.unionByName(events, allowMissingColumns=True).withColumn(
        "_asks", F.col("_event").isNull()
    )
    matched_df = preceding_max(
        combined_df, keys, [time_col, "_asks", row_id_col], "_event", "_latest"
    ).filter("_asks")
    return matched_df.select(
        *df.columns, *(F.col("_latest")[name].alias(name) for name in value_cols)
    )


def value_distribution(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's distinct values with their ``count``, ``running_count`` and ``total_count``."""
    return running_sums(
        df.groupBy(*keys, value_col).count(), keys, [value_col], ["count"]
    )


def quantile(value_col: str, fraction: Fraction) -> Column:
    """Aggregate :func:`value_distribution` output to the nearest-rank quantile, at rank ceil(n * fraction) of n."""
    reaches_rank = (
        F.col("running_count") * fraction.denominator
        >= F.col("total_count") * fraction.numerator
    )
    return F.min(F.when(reaches_rank, F.col(value_col)))
