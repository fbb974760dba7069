"""Estimate a DataFrame's input size and decide whether it can be broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.sources.scratch import materialize


def input_bytes(df: DataFrame) -> int:
    """Return the total input size of ``df``, using file listings only. An unknown size is treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def broadcast_limit(df: DataFrame) -> int:
    """The bytes that ``spark.sql.autoBroadcastJoinThreshold`` allows in the session of ``rows``."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Whether everything that ``rows`` reads fits ``spark.sql.autoBroadcastJoinThreshold``."""
    return input_bytes(df) <= broadcast_limit(df)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if its inputs are too large to broadcast, so the planner gets accurate size statistics.

    AQE would also learn the size, but only after shuffling the other side of the join, possibly on a single hot key.
    """
    return df if is_broadcastable(df) else materialize(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the inputs are small; otherwise leave ``df`` unchanged for a shuffle join.

    Intended for DataFrames that are no larger than their inputs. Spark estimates the size of a join as the product of
    its two sides, and would shuffle the fact table just to look up a few hundred codes.
    """
    return F.broadcast(df) if is_broadcastable(df) else df
