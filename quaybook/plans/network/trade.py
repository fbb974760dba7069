"""Trade network analysis: trading partner rankings and fastest routes between ports."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.functions.dates import minutes_between
from quaybook.operators.graphs import page_rank, shortest_paths
from quaybook.operators.ordered import quantile, value_distribution
from quaybook.plans.shipments.parties import with_parties
from quaybook.plans.shipments.schedules import explode_consol_legs
from quaybook.sources.scratch import materialize
from quaybook.sources.tables import Source, open_tables

RANK_ITERATIONS = 20
RANK_DAMPING = 0.85


def port_fastest_routes(
    spark: SparkSession, source: Source, mode: str = "SEA"
) -> DataFrame:
    """Find the fastest route between each pair of ports, weighting each edge by its median leg duration."""
    legs = explode_consol_legs(
        open_tables(spark, source).consols.filter(F.col("jk_transportmode") == mode)
    ).select(
        *alias_columns(
            source="jw_rl_nkloadport",
            target="jw_rl_nkdiscport",
            duration=minutes_between("jw_atd", "jw_ata"),
        )
    )
    edge_keys = ["source", "target"]
    valid_legs = legs.filter(
        (F.col("source") != F.col("target")) & (F.col("duration") > 0)
    )
    edges = materialize(
        value_distribution(valid_legs, edge_keys, "duration")
        .groupBy(*edge_keys)
        .agg(quantile("duration", Fraction(1, 2)).alias("length"))
    )
    routes = shortest_paths(edges).join(
        edges.withColumnRenamed("length", "direct"), edge_keys, "left"
    )
    return routes.toDF("from_port", "to_port", "minutes", "hops", "direct_minutes")


def trading_partner_rank(
    spark: SparkSession, source: Source, iterations: int = RANK_ITERATIONS
) -> DataFrame:
    """Compute each organisation's PageRank in the consignor-to-consignee graph, weighted by shipment count."""
    tables = open_tables(spark, source)
    edges = (
        with_parties(tables, tables.shipments)
        .filter(F.col("consignor_pk") != F.col("consignee_pk"))
        .groupBy(*alias_columns(source="consignor_pk", target="consignee_pk"))
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges, iterations, RANK_DAMPING).toDF(
        "oh_pk", "shipments_out", "shipments_in", "score"
    )
