"""Audit sampling."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.functions.ledger import PAYABLE, in_ledger
from quaybook.functions.money import TOTAL_TYPE, total, integer_divide
from quaybook.operators.joins import all_not_null, skew_join
from quaybook.operators.ordered import running_sums
from quaybook.plans.ledger.documents import join_document_lines
from quaybook.sources.schemas import KEY
from quaybook.sources.scratch import materialize
from quaybook.sources.tables import Source, open_tables

SAMPLE_POINTS = 200

# Line keys are unique, so a block holds at most 2^16 lines.
BLOCK_BITS = 16


def monetary_unit_audit_sample(
    spark: SparkSession, source: Source, points: int = SAMPLE_POINTS
) -> DataFrame:
    """Draw a monetary unit sample of each company's payable lines, with selection probability proportional to amount.

    The cumulative amount in key order is split into ``points`` equal intervals, and the line at each midpoint is
    selected. The sample points are first located using subtotals over blocks of integer keys, so only the lines in a
    few blocks are sorted. GUID keys are too sparse for this, so each one forms its own block.
    """
    tables = open_tables(spark, source)
    lines = (
        join_document_lines(
            tables, tables.documents.filter(in_ledger(PAYABLE) & all_not_null("ah_gc"))
        )
        .filter(F.col("al_lineamount") != 0)
        .select(
            "al_pk",
            "ah_gc",
            *alias_columns(
                amount=F.abs("al_lineamount"), rank=tables.key_order("al_pk")
            )
        )
    )
    has_integer_keys = lines.schema["rank"].dataType == KEY
    population = materialize(
        lines.withColumn(
            "block",
            F.shiftright("rank", BLOCK_BITS) if has_integer_keys else F.col("rank"),
        )
    )

    def count_points_up_to(position: Column) -> Column:
        return integer_divide(
            position * (2 * points) + F.col("total_worth"), F.col("total_worth") * 2
        ).cast("int")

    def count_points_in_range(length: Column, end: Column) -> Column:
        return count_points_up_to(end) - count_points_up_to(end - length)

    block_keys = ["ah_gc", "block"]
    block_totals = population.groupBy(*block_keys).agg(total("amount").alias("worth"))
    block_totals = running_sums(block_totals, ["ah_gc"], ["block"], ["worth"])
    sampled_blocks = materialize(
        block_totals.filter(
            count_points_in_range(F.col("worth"), F.col("running_worth")) > 0
        )
    )
    block_running_sum = F.sum("amount").over(
        Window.partitionBy(*block_keys).orderBy("rank")
    )
    return (
        skew_join(population, sampled_blocks, block_keys)
        .withColumn(
            "running_amount",
            F.col("running_worth") - F.col("worth") + block_running_sum,
        )
        .withColumn(
            "hits", count_points_in_range(F.col("amount"), F.col("running_amount"))
        )
        .filter(F.col("hits") > 0)
        .select(
            "al_pk", "ah_gc", F.col("amount").cast(TOTAL_TYPE), "running_amount", "hits"
        )
    )
