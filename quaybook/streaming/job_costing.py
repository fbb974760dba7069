"""Streaming aggregations of job charges and job exchange rates."""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quaybook.functions.columns import alias_columns
from quaybook.functions.keys import KeyOrder, natural_order
from quaybook.functions.money import TOTAL_TYPE, zero_if_null
from quaybook.operators.joins import all_not_null, lookup_join
from quaybook.plans.sheets.charges import keyed_jobs
from quaybook.sources.keyed import KeyedTable
from quaybook.sources.scratch import materialize, release_materialized
from quaybook.sources.tables import Source, Tables, open_tables
from quaybook.streaming.runner import REPLAY_BATCHES, StreamConfig, replay_as_streams

SHIPMENT_COMPANY_KEYS = ("js_pk", "jr_gc")
JOB_CURRENCY_KEYS = ("jf_jh", "currency")
_JOB_COMPANY_KEYS = ("jr_jh", "jr_gc")


def _sum_subtotals(parts: DataFrame, *keys: str) -> DataFrame:
    totals_df = parts.groupBy(*keys).agg(
        F.sum("charge_count").alias("charge_count"),
        *(
            F.sum(name).cast(TOTAL_TYPE).alias(name)
            for name in ("total_sell", "total_cost")
        ),
    )
    return totals_df.withColumn(
        "profit", zero_if_null("total_sell") - zero_if_null("total_cost")
    )


def compute_job_subtotals(charges: DataFrame) -> DataFrame:
    """Pre-aggregate charges by job and company within each Arrow batch, to reduce join skew from high-volume jobs.

    A streaming query cannot chain two aggregations, and Spark does not split skewed join keys in a stream.
    """
    keys = list(_JOB_COMPANY_KEYS)
    amount_columns = {"total_sell": "jr_localsellamt", "total_cost": "jr_localcostamt"}
    measures = alias_columns(
        charge_count=F.lit(1).cast("long"),
        **{
            name: F.col(column).cast(TOTAL_TYPE)
            for name, column in amount_columns.items()
        },
    )
    measures_df = charges.filter(all_not_null("jr_jh")).select(*keys, *measures)

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measure_names = batch.schema.names[len(keys) :]
            sums = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate([(name, "sum") for name in measure_names])
            )
            sums = sums.rename_columns({f"{name}_sum": name for name in measure_names})
            yield from sums.select(batch.schema.names).to_batches()

    return measures_df.mapInArrow(aggregate_batches, measures_df.schema.toNullable())


def _get_jobs_with_shipment(tables: Tables) -> DataFrame:
    return lookup_join(
        keyed_jobs(tables).select("jr_jh", "js_pk"),
        tables.shipments.select("js_pk"),
        "js_pk",
        "left_semi",
    )


def start_shipment_totals(
    tables: Tables, charges: DataFrame, deployment: StreamConfig
) -> StreamingQuery:
    """Start a query that maintains revenue and cost totals by ``SHIPMENT_COMPANY_KEYS``.

    Running totals are held in streaming state, and each micro-batch upserts the changed rows into the output table.
    Charges whose job or shipment was unknown when the query started are aggregated by job in a pending table.
    :func:`get_current_shipment_totals` includes them as soon as both the job and the shipment exist.
    """
    totals_table = deployment.table(tables.spark, SHIPMENT_COMPANY_KEYS)
    pending_table = KeyedTable(tables.spark, deployment.waiting, _JOB_COMPANY_KEYS)
    subtotals_df = lookup_join(
        compute_job_subtotals(charges),
        materialize(_get_jobs_with_shipment(tables)),
        "jr_jh",
    )
    subtotals_df = subtotals_df.withColumn(
        "jr_jh", F.when(F.col("js_pk").isNull(), F.col("jr_jh"))
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        updates_df = materialize(batch_df)
        totals_table.upsert(updates_df.filter(all_not_null("js_pk")).drop("jr_jh"))
        pending_table.upsert(updates_df.filter(all_not_null("jr_jh")).drop("js_pk"))
        release_materialized(updates_df)

    return deployment.start_batches(
        _sum_subtotals(subtotals_df, *SHIPMENT_COMPANY_KEYS, "jr_jh"), upsert_batch
    )


def get_current_shipment_totals(tables: Tables, deployment: StreamConfig) -> DataFrame:
    """Return the stored totals, including pending charges whose job and shipment now exist in ``tables``."""
    totals_df = deployment.table(tables.spark, SHIPMENT_COMPANY_KEYS).current()
    if not (
        pending_table := KeyedTable(tables.spark, deployment.waiting, _JOB_COMPANY_KEYS)
    ).exists:
        return totals_df
    matched_df = (
        pending_table.current()
        .join(_get_jobs_with_shipment(tables), "jr_jh")
        .drop("jr_jh")
    )
    return _sum_subtotals(totals_df.unionByName(matched_df), *SHIPMENT_COMPANY_KEYS)


def stream_shipment_totals(
    spark: SparkSession, source: Source, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay charges as a stream and return each shipment's revenue and cost totals."""
    tables = open_tables(spark, source)
    deployment = replay_as_streams(
        tables, partial(start_shipment_totals, tables), "job_charge", batches=batches
    )
    return get_current_shipment_totals(tables, deployment)


def start_current_job_rates(
    rates: DataFrame, deployment: StreamConfig, key_order: KeyOrder = natural_order
) -> StreamingQuery:
    """Start a query that maintains the first and last rate by ``JOB_CURRENCY_KEYS``.

    Rates are ordered by ``key_order``, not by arrival time.
    """
    sort_key = key_order("jf_pk")
    current_rates_df = (
        rates.filter(all_not_null("jf_jh"))
        .withColumnRenamed("jf_rx_nkratecurrency", "currency")
        .groupBy(*JOB_CURRENCY_KEYS)
        .agg(
            F.min_by("jf_pk", sort_key).alias("first_jf_pk"),
            F.min_by("jf_baserate", sort_key).alias("first_rate"),
            F.max_by("jf_pk", sort_key).alias("last_jf_pk"),
            F.max_by("jf_baserate", sort_key).alias("last_rate"),
            F.count("*").alias("rate_rows"),
        )
    )
    return deployment.start_upserts(current_rates_df, JOB_CURRENCY_KEYS)


def stream_current_job_rates(
    spark: SparkSession, source: Source, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay job rates as a stream and return the rates used by the extracts and the header, per job and currency."""
    tables = open_tables(spark, source)
    start_query = partial(start_current_job_rates, key_order=tables.key_order)
    return (
        replay_as_streams(tables, start_query, "job_ex_rate", batches=batches)
        .table(spark, JOB_CURRENCY_KEYS)
        .current()
    )
