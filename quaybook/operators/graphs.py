"""PageRank and shortest paths on a table of directed edges from ``source`` to ``target``.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation after an executor
failure to one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.functions.money import zero_if_null
from quaybook.operators.joins import lookup_join, skew_join
from quaybook.sources.scratch import materialize, release_materialized


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Run PageRank on edges with a ``weight``, returning ``node``, ``weight_out``, ``weight_in`` and ``score``.

    The rank of dangling nodes is redistributed uniformly. Scores always sum to 1, so the redistributed amount is
    derived from the total rank propagated along edges.
    """
    edges = materialize(edges)
    endpoints = F.array(
        F.struct(*alias_columns(node="source", sent="weight", taken=F.lit(0))),
        F.struct(*alias_columns(node="target", sent=F.lit(0), taken="weight")),
    )
    nodes = materialize(
        edges.select(F.inline(endpoints))
        .groupBy("node")
        .agg(*alias_columns(weight_out=F.sum("sent"), weight_in=F.sum("taken")))
    )
    transitions = materialize(
        skew_join(edges, nodes.withColumnRenamed("node", "source"), "source").select(
            F.col("source").alias("node"),
            "target",
            (F.col("weight") / F.col("weight_out") * damping).alias("share"),
        )
    )
    num_nodes = max(nodes.count(), 1)
    base_score = 1 / num_nodes
    contributions = nodes.select("node", F.lit(0.0).alias("received")).filter(
        F.lit(False)
    )
    for _ in range(iterations):
        previous_contributions = contributions
        contributions = materialize(
            lookup_join(transitions, contributions, "node")
            .groupBy(F.col("target").alias("node"))
            .agg(
                F.sum((zero_if_null("received") + base_score) * F.col("share")).alias(
                    "received"
                )
            )
        )
        release_materialized(previous_contributions)
        base_score = contributions.select(
            (1 - zero_if_null(F.sum("received"))) / num_nodes
        ).scalar()
    release_materialized(edges, transitions)
    return (
        nodes.join(contributions, "node", "left")
        .withColumn("score", zero_if_null("received") + base_score)
        .drop("received")
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest path ``length`` for every reachable pair of distinct nodes, breaking ties by fewest ``hops``.

    ``edges`` must have one row per pair, with a positive ``length``. Each iteration extends the frontier (the paths
    improved in the previous iteration) by one edge and materializes only those that improve on all known paths. The
    search ends when the frontier is empty.
    """
    next_edges = edges.select(
        *alias_columns(target="source", next="target", step="length")
    )
    known_paths = frontier = edges.select(
        "source", "target", F.struct("length", F.lit(1).alias("hops")).alias("path")
    )
    extended_path = F.struct(
        *alias_columns(
            length=F.col("path.length") + F.col("step"), hops=F.col("path.hops") + 1
        )
    )
    is_dominated = [
        F.col("source") == F.col("start"),
        F.col("target") == F.col("end"),
        F.col("rival") <= F.col("path"),
    ]
    while not frontier.isEmpty():
        candidates = (
            skew_join(frontier, next_edges, "target")
            .filter(F.col("source") != F.col("next"))
            .groupBy("source", F.col("next").alias("target"))
            .agg(F.min(extended_path).alias("path"))
        )
        frontier = materialize(
            candidates.join(
                known_paths.toDF("start", "end", "rival"), is_dominated, "left_anti"
            )
        )
        known_paths = known_paths.union(frontier)
    return (
        known_paths.groupBy("source", "target")
        .agg(F.min("path").alias("path"))
        .select("source", "target", "path.*")
    )
