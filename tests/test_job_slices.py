"""Test job salting and grouped lookups, which shuffle a large sheet's charges once and must match per-lookup joins."""

import pytest

from quaybook.operators.joins import lookup_join_by_group
from quaybook.plans.sheets import charges
from tests.rows import charge, document, job, line, link, shipment
from tests.support import make_dataframe, make_tables, values


@pytest.fixture(scope="module")
def tables(spark):
    """Job 1 spans three salt buckets, and its shipment is linked to two consols."""
    posted_charges = [
        charge(key, "JPY", jr_al_apline=key % 7, jr_al_arline=key, jr_oh_sellaccount=5)
        for key in range(300)
    ]
    return make_tables(
        spark,
        job_shipment=[shipment(1), shipment(2)],
        job_header=[job(1, 1), job(2, 1), job(3, 2)],
        job_con_ship_link=[link(1, 1, 1), link(2, 1, 2)],
        job_charge=[
            *posted_charges,
            charge(1, jr_jh=2),
            charge(jr_jh=3),
            charge(jr_jh=3),
            charge(1, jr_jh=None),
        ],
        acc_transaction_header=[
            document(key, "AP", ah_transactionnum=f"I{key}") for key in range(4)
        ],
        acc_transaction_lines=[line(key, key % 5) for key in range(200)],
        org_header=[dict(oh_pk=5, oh_code="O5")],
    )


def test_salting_is_skipped_when_bucket_exceeds_task_row_limit(
    tables, as_if_large, monkeypatch
):
    assert charges.is_salted(charges.salt_by_job(tables))
    monkeypatch.setattr(charges, "TASK_ROWS", 50)
    assert charges.salt_by_job(tables) is tables


def test_grouped_lookup_matches_left_joins_with_null_and_duplicate_keys(spark):
    df = make_dataframe(
        spark,
        "g long, a long, b long",
        [(1, 1, 2), (1, 1, 2), (1, None, 9), (2, 2, 2), (3, None, None)],
    )
    lookup_df = make_dataframe(
        spark,
        "key long, name string",
        [(1, "one"), (2, "two"), (2, "two"), (2, None), (None, "none")],
    )
    actual_df = lookup_join_by_group(df, ["g"], (lookup_df, [("a", "x"), ("b", "y")]))
    expected_df = df.join(lookup_df.toDF("a", "x"), "a", "left").join(
        lookup_df.toDF("b", "y"), "b", "left"
    )
    assert values(actual_df) == values(expected_df, "g", "a", "b", "x", "y")
