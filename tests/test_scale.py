"""Scalability tests: data skew handling, predicate pushdown, column pruning and join strategies."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook import Tables
from quaybook.operators.ordered import running_sums
from quaybook.plans.ledger.export_codes import ledger_line_export_codes
from quaybook.plans.ledger.extracts import (
    PAYABLES,
    ar_extract_for_debtor_period,
    build_extract_rows,
    build_ledger_extract,
)
from quaybook.plans.ledger.rates import converted_lines
from quaybook.plans.selection import restrict_to_shipments
from quaybook.plans.shipments.consols import shipment_consol_routing
from quaybook.plans.shipments.parties import with_parties
from quaybook.session import SKEW_SETTINGS
from quaybook.sources.schemas import SCHEMAS
from tests.rows import COMPANY
from tests.scans import generate_shipment_tables, get_shuffle_row_counts
from tests.support import make_tables

ROW_COUNT = 30_000


def generate_table(spark, name: str, count: int, **column_exprs) -> DataFrame:
    columns = [
        F.expr(column_exprs.get(field.name, "NULL"))
        .cast(field.dataType)
        .alias(field.name)
        for field in SCHEMAS[name]
    ]
    return spark.range(count, numPartitions=8).select(*columns)


def skewed_key_sql(keys: int) -> str:
    """Return a SQL expression for a skewed key that is 0 on half of the rows."""
    return f"if(id % 2 = 0, 0, pmod(hash(id), {keys}))"


@pytest.fixture(scope="module")
def hot_tables(spark) -> Tables:
    company_key = str(COMPANY["ref_pk"])
    table_specs = {
        "job_shipment": (500, dict(js_pk="id")),
        "job_header": (500, dict(jh_pk="id", jh_parentid="id", jh_jobnum="id")),
        "job_ex_rate": (
            ROW_COUNT,
            dict(
                jf_pk="id",
                jf_jh=skewed_key_sql(500),
                jf_rx_nkratecurrency="'USD'",
                jf_baserate="4",
            ),
        ),
        "job_charge": (
            ROW_COUNT,
            dict(
                jr_jh=skewed_key_sql(500),
                jr_desc="md5(string(id))",
                jr_localsellamt="id",
            ),
        ),
        "acc_transaction_header": (
            2000,
            dict(
                ah_pk="id",
                ah_jh=skewed_key_sql(500),
                ah_gc=company_key,
                ah_ledger="'AP'",
            ),
        ),
        "acc_transaction_lines": (
            ROW_COUNT,
            dict(al_pk="id", al_ah=skewed_key_sql(2000), al_desc="md5(string(id))"),
        ),
    }
    dfs = {
        name: generate_table(spark, name, count, **column_exprs)
        for name, (count, column_exprs) in table_specs.items()
    }
    return make_tables(spark, ref_code=[COMPANY]).replace(**dfs)


@pytest.fixture
def small_tasks(configure):
    """Scale Spark's size thresholds down to match the test tables."""
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )


def largest_task_share(df: DataFrame) -> float:
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pandas()
    )
    assert len(partition_ids) >= ROW_COUNT
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize(
    "build",
    [
        pytest.param(
            lambda tables: build_extract_rows(tables, PAYABLES, tables.documents),
            id="lines of a hot document",
        ),
        pytest.param(
            lambda tables: build_ledger_extract(tables, PAYABLES, "MY1"),
            id="sorting a hot job",
        ),
        pytest.param(converted_lines, id="rates of a hot job"),
    ],
)
def test_skewed_key_is_split_across_partitions(hot_tables, small_tasks, build):
    assert largest_task_share(build(hot_tables)) < 0.2


def test_skewed_consol_is_split_across_partitions(spark, small_tasks):
    tables = make_tables(spark).replace(
        job_shipment=generate_table(spark, "job_shipment", ROW_COUNT, js_pk="id"),
        job_consol=generate_table(spark, "job_consol", 500, jk_pk="id"),
        job_con_ship_link=generate_table(
            spark,
            "job_con_ship_link",
            ROW_COUNT,
            jn_pk="id",
            jn_js="id",
            jn_jk=skewed_key_sql(500),
        ),
    )
    assert largest_task_share(shipment_consol_routing(spark, tables)) < 0.2


def test_single_group_running_sum_is_split_across_partitions(spark, small_tasks):
    df = spark.range(ROW_COUNT).withColumn("key", F.lit("only"))
    assert largest_task_share(running_sums(df, ["key"], ["id"], ["id"])) < 0.2


def get_scan_descriptions(df: DataFrame) -> dict[str, str]:
    """Return the text of the physical plan's Parquet scan nodes, keyed by table name."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    scan_nodes = [
        node
        for node in plan.split("\n\n")
        if re.match(r"\s*\(\d+\) Scan parquet", node)
    ]
    return {
        name: "".join(node for node in scan_nodes if f"/{name}.parquet" in node)
        for name in SCHEMAS
    }


def test_extract_filters_are_pushed_down_to_scans(spark, data_folder):
    scans = get_scan_descriptions(
        ar_extract_for_debtor_period(spark, data_folder / "sf0.001")
    )
    for pushed_filter in (
        "EqualTo(ah_ledger,AR)",
        "GreaterThanOrEqual(ah_invoicedate",
        "LessThan(ah_invoicedate",
    ):
        assert pushed_filter in scans["acc_transaction_header"]
    assert (
        "EqualTo(oh_code,KEYACCT)" in scans["org_header"]
        and "addresses" not in scans["org_header"]
    )


def find_fully_linked_shipment(tables: Tables) -> int:
    """Return the key of a shipment with a consol and a posted charge, so that its sheet reads every table."""
    posted_charges_df = tables.charges.join(
        tables.lines, F.expr("jr_al_apline = al_pk AND al_ah IS NOT NULL")
    )
    linked_jobs_df = tables.jobs.join(
        tables.links, F.expr("jh_parentid = jn_js AND jn_jk IS NOT NULL")
    )
    return (
        linked_jobs_df.join(posted_charges_df, F.expr("jh_pk = jr_jh"))
        .agg(F.min("jn_js"))
        .first()[0]
    )


def test_organisations_are_semi_joined_before_ranking(spark, data_folder):
    tables = restrict_to_shipments(
        Tables.from_folder(spark, data_folder / "sf0.001"), 42
    )
    plan = (
        with_parties(tables, tables.shipments)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    window_subplans = plan.split("Window [")[1:]
    assert len(window_subplans) == 2 and all(
        "Join LeftSemi" in subplan for subplan in window_subplans
    )


def test_building_job_does_not_modify_session_config(spark, data_folder, configure):
    configure(SKEW_SETTINGS)
    for name in SKEW_SETTINGS:
        spark.conf.unset(name)
    original_conf = spark.conf.getAll
    ledger_line_export_codes(spark, data_folder / "sf0.001")
    assert spark.conf.getAll == original_conf


def test_code_tables_are_broadcast_only_below_threshold(spark, data_folder, configure):
    def get_physical_plan():
        return (
            ledger_line_export_codes(spark, data_folder / "sf0.001")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    assert "SortMergeJoin" not in get_physical_plan()
    configure({"spark.sql.autoBroadcastJoinThreshold": 1})
    assert "Broadcast" not in get_physical_plan()


def test_extract_does_not_shuffle_lines_from_other_ledger(spark, as_if_large):
    tables = generate_shipment_tables(spark, 200)
    df = build_extract_rows(
        tables, PAYABLES, tables.documents.where(PAYABLES.takes_document())
    )
    assert (
        min(get_shuffle_row_counts(df, "al_desc"))
        == max(get_shuffle_row_counts(df, "al_desc"))
        == len(df.collect())
        == 400
    )
