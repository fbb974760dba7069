"""Connected components of members that are transitively connected through shared links."""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.operators.joins import lookup_join, skew_join
from quaybook.sources.scratch import materialize, release_materialized

MAX_EDGES_IN_MEMORY = 2_000_000

# Pickle the helpers below by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into the union-find array ``roots`` and return the lowest node index in each node's component."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _local_components(edges: pd.DataFrame, level: int) -> pd.DataFrame:
    """Map each node in ``edges`` (``link``) to the representative of its local component (``member``).

    Representatives are chosen by a hash salted with ``level``, so no key ordering can slow the graph contraction.
    """
    endpoint_ids, nodes = pd.factorize(edges.to_numpy().ravel())
    hash_order = np.argsort(
        pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(level))
    )
    left, right = np.argsort(hash_order)[endpoint_ids].reshape(-1, 2).T
    roots = merge_roots(np.arange(len(nodes)), left, right)
    return pd.DataFrame({"member": nodes[hash_order][roots], "link": nodes[hash_order]})


def _merge_edge_batches(
    batches: Iterator[pd.DataFrame], level: int, limit: int
) -> Iterator[pd.DataFrame]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield _local_components(pd.concat(buffer), level)
            buffer = []
    if buffer:
        yield _local_components(pd.concat(buffer), level)


def _star_edges(memberships: DataFrame) -> DataFrame:
    """Connect each link's members to its minimum member, keeping the edge count linear rather than quadratic."""
    hubs = memberships.groupBy("link").agg(
        *alias_columns(hub=F.min("member"), last=F.max("member"))
    )
    shared_links = hubs.where(F.col("hub") != F.col("last")).drop("last")
    return (
        skew_join(memberships, shared_links, "link")
        .where(F.col("member") != F.col("hub"))
        .select("member", "hub")
    )


def _propagate_labels(
    nodes: DataFrame, memberships: DataFrame, level: int, limit: int
) -> DataFrame:
    """Replace each ``label`` with the representative label of its connected component."""
    edges = materialize(_star_edges(memberships).distinct())
    if edges.isEmpty():
        return nodes
    symmetric_edges = edges.union(edges.select("hub", "member")).hint(
        "rebalance", "member"
    )
    schema = edges.toDF("member", "link").schema
    local_components = materialize(
        symmetric_edges.mapInPandas(
            partial(_merge_edge_batches, level=level, limit=limit), schema
        )
    )
    release_materialized(edges)
    # Contract each local component to one node. Components that share an original node are linked through it.
    label_mapping = local_components.groupBy(F.col("link").alias("old")).agg(
        F.min("member").alias("label")
    )
    label_mapping = _propagate_labels(
        label_mapping, local_components, level + 1, limit
    ).select(*alias_columns(label="old", new="label"))
    return (
        lookup_join(nodes, label_mapping, "label")
        .withColumn("label", F.coalesce("new", "label"))
        .drop("new")
    )


def with_components(
    df: DataFrame,
    member_col: str,
    memberships: DataFrame,
    edges_in_memory: int = MAX_EDGES_IN_MEMORY,
) -> DataFrame:
    """Add ``component``, a representative member key that identifies the row's connected component.

    ``memberships`` has the columns ``member`` and ``link``. Each task merges its edges into local components, at most
    ``edges_in_memory`` at a time. These are contracted into a smaller graph, which is processed recursively. The graph
    shrinks by a constant factor per level, so the recursion depth is logarithmic in the size of the largest component.
    """
    labelled = _propagate_labels(
        df.withColumn("label", F.col(member_col)), memberships, 0, edges_in_memory
    )
    return labelled.withColumnRenamed("label", "component")
