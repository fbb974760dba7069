"""Point-in-time lookups against validity periods that may overlap or have gaps."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaybook.functions.columns import ColumnOrName
from quaybook.functions.dates import days_between
from quaybook.operators.joins import first_per_key
from quaybook.operators.sizing import broadcast_if_small

# Timestamps are binned by week. Weeks outside this 50-year range are clamped to the first or last bin, so an
# open-ended period explodes to a bounded number of rows and still matches correctly.
_FIRST_WEEK = date(2000, 1, 3)
_NUM_WEEKS = 50 * 52


def _time_bin(time_col: ColumnOrName) -> Column:
    week = F.floor(days_between(F.lit(_FIRST_WEEK.isoformat()), time_col) / 7)
    return F.least(F.greatest(week, F.lit(0)), F.lit(_NUM_WEEKS))


def _explode_time_bins(
    periods: DataFrame, key_col: str, start_col: str, end_col: str
) -> DataFrame:
    bins = F.explode(F.sequence(_time_bin(start_col), _time_bin(end_col)))
    return periods.withColumnRenamed(key_col, "_key").withColumn("_cell", bins)


def _range_join_condition(
    key_col: str, time_col: str, start_col: str, end_col: str
) -> Column:
    same_key_and_bin = (F.col(key_col) == F.col("_key")) & (
        _time_bin(time_col) == F.col("_cell")
    )
    return same_key_and_bin & F.col(time_col).between(F.col(start_col), F.col(end_col))


def build_timeline(
    periods: DataFrame,
    key_col: str,
    start_col: str,
    end_col: str,
    priority: Sequence[ColumnOrName],
) -> DataFrame:
    """Split each key's periods (start and end inclusive) into non-overlapping segments.

    Each segment takes the columns of the first covering period in ``priority`` order. There are at most two segments
    per period, and each is exploded to one row per weekly bin it spans.
    """
    one_microsecond = F.expr("INTERVAL 1 MICROSECOND")
    periods = periods.filter(
        F.col(key_col).isNotNull() & (F.col(start_col) <= F.col(end_col))
    )
    boundaries = periods.select(
        key_col,
        F.explode(F.array(start_col, F.col(end_col) + one_microsecond)).alias("_from"),
    )
    next_boundary = F.lead("_from").over(Window.partitionBy(key_col).orderBy("_from"))
    segments = boundaries.withColumn("_to", next_boundary - one_microsecond).filter(
        F.col("_from") <= F.col("_to")
    )
    candidates = _explode_time_bins(periods, key_col, start_col, end_col).join(
        broadcast_if_small(segments),
        _range_join_condition(key_col, "_from", start_col, end_col),
    )
    resolved_segments = first_per_key(
        candidates.drop("_key", "_cell"), [key_col, "_from"], priority
    )
    return _explode_time_bins(resolved_segments, key_col, "_from", "_to")


def lookup_timeline(
    df: DataFrame, timeline: DataFrame, key_col: str, time_col: str
) -> DataFrame:
    """Add the columns of the period in effect for each row's ``key_col`` at ``time_col``, or nulls if there is none.

    At most one segment matches, so the join does not fan out and needs no ranking. ``df`` is not shuffled as long as
    the timeline is small enough to broadcast.
    """
    joined = df.join(
        broadcast_if_small(timeline),
        _range_join_condition(key_col, time_col, "_from", "_to"),
        "left",
    )
    return joined.drop("_key", "_cell", "_from", "_to")
