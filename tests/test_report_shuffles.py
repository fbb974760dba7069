"""Check that large reports and their summaries minimise shuffle size without losing data or precision."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quaybook.operators.compact import shuffle_with_compact_decimals
from quaybook.plans.ledger.extracts import PAYABLES, build_ledger_extract
from quaybook.plans.sheets import charges
from tests.rows import charge, charge_code, document, job, line, link, shipment
from tests.scans import generate_shipment_tables, get_executed_plan_nodes
from tests.support import make_dataframe, make_tables, values


def get_shuffle_exchanges(df):
    return [
        node
        for node in get_executed_plan_nodes(df)
        if node.getClass().getSimpleName() == "ShuffleExchangeExec"
    ]


def test_extract_shuffles_only_compact_decimals(spark, as_if_large):
    exchanges = get_shuffle_exchanges(
        build_ledger_extract(generate_shipment_tables(spark, 50), PAYABLES, "MY1")
    )
    dtypes = {
        field.dataType().simpleString()
        for exchange in exchanges
        for field in exchange.schema().fields()
    }
    assert {dtype for dtype in dtypes if dtype.startswith("decimal")} == {
        "decimal(18,4)",
        "decimal(18,9)",
    }


def test_amounts_exceeding_compact_decimal_range_keep_full_precision(spark):
    amounts = [
        "0",
        "-0.0001",
        "99999999999999.9999",
        "100000000000000",
        "-999999999999999.9999",
        "9" * 34 + ".9999",
    ]
    rows = [
        (f"text {key}", amount, key)
        for key, amount in enumerate([None, *map(Decimal, amounts)])
    ]
    df = make_dataframe(spark, "remark string, amount decimal(38,4), key long", rows)
    shuffled_df = shuffle_with_compact_decimals(
        df, lambda unsorted_df: unsorted_df.orderBy(F.desc("key")), "remark"
    )
    assert (
        shuffled_df.dtypes == df.dtypes
        and [tuple(row) for row in shuffled_df.collect()] == rows[::-1]
    )


@pytest.fixture(scope="module")
def tables(spark):
    """Shipments 2 and 3 span several slices; 4 and 5 share a job. One shipment, job, code and line is duplicated."""
    charge_templates = [
        charge("1.005", "JPY", jr_ac=1, jr_al_apline=1),
        charge(20, "USD", 3000, jr_ac=1),
        charge("999999999999999.9999", "JPY", jr_ac=2),
        charge(7, "MYR", jr_gc=200),
        charge(5),
    ]
    return make_tables(
        spark,
        ref_code=[
            charge_code(1, "FRT", "A"),
            charge_code(2, "DOC", "B"),
            charge_code(2, "DOC", "A"),
        ],
        job_shipment=[shipment(key) for key in (1, 2, 3, 4, 5, 5, 6, 7)],
        job_header=[
            job(1, 1),
            job(2, 2),
            job(3, 2),
            job(4, 3),
            job(4, 3),
            job(5, 4),
            job(5, 5),
            job(6, 6),
            job(7, 7),
        ],
        job_con_ship_link=[
            link(1, 1, 1),
            link(2, 1, None),
            link(3, 2, 1),
            link(4, 2, 2),
            link(5, 5, 1),
        ],
        job_charge=[
            template | {"jr_jh": key}
            for key in range(6)
            for template in charge_templates
        ]
        + [charge(jr_jh=6)],
        acc_transaction_header=[document(1, "AP", ah_transactionnum="I1")],
        acc_transaction_lines=[line(1, 1), line(1, 1)],
    )
