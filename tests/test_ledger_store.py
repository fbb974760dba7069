"""Ledger store extracts match source extracts, prune partitions, and avoid shuffling transaction lines."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from quaybook import LedgerStore
from quaybook.plans.ledger.extracts import (
    PAYABLES,
    RECEIVABLES,
    build_ledger_extract,
    read_extract_rows,
)
from quaybook.plans.publishing.ledger_periods import bucket_count, write_ledger_store
from tests.rows import COMPANY, JOB, document, job_rate, line
from tests.scans import (
    generate_shipment_tables,
    get_max_scan_metrics,
    get_executed_plan_nodes,
)
from tests.support import assert_same_rows, make_tables, values


@pytest.fixture(scope="module")
def small_store(spark, tmp_path_factory):
    documents = [
        document(1, "AP", ah_invoicedate="2024-01-31 23:59", ah_oh=7),
        document(2, "AP", ah_invoicedate="2024-02-01 09:00", ah_oh=8),
        document(3, "AP"),
        document(4, "AP", ah_jh=99),
        document(5, "AP", ah_gc=555),
        document(6, "AP", ah_gc=556),
        document(7, "ap"),
        document(8, "GL"),
        document(9, "AR"),
        document(10, "AR", "CRD"),
    ]
    tables = make_tables(
        spark,
        ref_code=[COMPANY],
        job_header=[JOB],
        job_ex_rate=[job_rate(1, "USD", 4)],
        org_header=[dict(oh_pk=7, oh_code="ACME")],
        acc_transaction_header=[
            row | {"ah_transactionnum": str(row["ah_pk"])} for row in documents
        ],
        acc_transaction_lines=[
            line(*keys, "USD", al_lineamount=8)
            for keys in enumerate([1] * 5 + [2, None])
        ],
    )
    return write_ledger_store(
        tables, tmp_path_factory.mktemp("ledger"), buckets=2, slice_lines=1
    )


@pytest.mark.parametrize(
    ("ledger", "arguments", "numbers"),
    [
        (PAYABLES, ("MY1",), "1111123"),
        (PAYABLES, (100, None, "2024-02-01"), "2"),
        (PAYABLES, ("MY1", None, None, "2024-01-31"), "11111"),
        (PAYABLES, ("MY1", None, None, "2024-01-31 10:00"), "111112"),
        (PAYABLES, ("MY1", "ACME"), "11111"),
        (PAYABLES, ("MY1", 8), ""),
        (PAYABLES, (555,), "5"),
        (PAYABLES, ("XX1",), ""),
        (PAYABLES, (None,), ""),
        (RECEIVABLES, ("MY1",), "9"),
        (replace(PAYABLES, code="GL"), ("MY1",), "8"),
    ],
)
def test_store_applies_same_filters_as_source(small_store, ledger, arguments, numbers):
    assert values(
        build_ledger_extract(small_store, ledger, *arguments), "invoice_num"
    ) == list(numbers)


def test_new_session_reregisters_bucketed_tables(spark, small_store):
    for table in spark.catalog.listTables(pattern="quaybook_ledger_*"):
        spark.sql(f"DROP TABLE {table.name}")
    reopened = LedgerStore(spark.newSession(), small_store.folder)
    reopened.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert (
        values(build_ledger_extract(reopened, PAYABLES, "MY1", "ACME"), "local_amount")
        == [2] * 5
    )
    partition_filter = reopened.partitions([100], "AP", None, None)
    plan_nodes = get_executed_plan_nodes(
        reopened.with_lines(
            reopened.bucketed("documents").filter(partition_filter), partition_filter
        )
    )
    assert not any("Exchange" in node.nodeName() for node in plan_nodes)


@pytest.mark.parametrize("guids", [False, True])
def test_quarterly_extract_prunes_partitions_and_joins_without_shuffle(
    spark, configure, tmp_path, guids
):
    tables = generate_shipment_tables(spark, 20_000, guids, hot=True)
    store = write_ledger_store(tables, tmp_path, buckets=4, slice_lines=500)
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    quarter_args = (PAYABLES, "MY1", None, "2024-01-01", "2024-03-31")
    plan_nodes = get_executed_plan_nodes(read_extract_rows(store, *quarter_args))
    file_counts = get_max_scan_metrics(plan_nodes, "numFiles")
    assert (
        file_counts["documents"]
        == file_counts["lines"]
        == 3 * 4
        == len(list(tmp_path.glob("lines/*/*/*/*.parquet"))) / 16
    )
    assert file_counts.keys() <= {"documents", "lines", "ref_code", "ref_exchange_rate"}
    exchange_schemas = "".join(
        node.schema().toDDL() for node in plan_nodes if "Exchange" in node.nodeName()
    )
    assert "al_pk" not in exchange_schemas and "ah_pk" not in exchange_schemas
    assert_same_rows(
        build_ledger_extract(store, *quarter_args),
        build_ledger_extract(tables, *quarter_args),
    )
    # One skewed document has 40,000 lines, which must be spread across all buckets.
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("lines/*/*/*/*.parquet")
        )
        < 16_000
    )


def test_bucket_count_scales_with_lines_table_size():
    assert [bucket_count(size) for size in (0, 400 << 20, 4 << 40, 2**63)] == [
        1,
        11,
        1025,
        8192,
    ]
