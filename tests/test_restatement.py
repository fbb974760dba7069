"""Tests for restatements and revaluations against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest
from quaybook.plans.finance.revaluation import foreign_accrual_revaluation
from quaybook.plans.ledger.extracts import ap_master_extract
from quaybook.plans.publishing import restatement
from quaybook.plans.publishing.restatement import (
    UnbalancedRestatementError,
    export_restatement,
    repair_books,
)
from quaybook.sources.versioned import VERSION, VersionedTable
from tests.rows import COMPANY, JOB, charge, document, job_rate, line, shipment
from tests.support import make_tables, values


@pytest.fixture(scope="module")
def faulty_books(spark):
    """Tables where org 8 duplicates org 7, document 2 (org 8) duplicates document 1, and the job's first USD rate is zero."""

    def make_creditor(key, name):
        return dict(
            oh_pk=key,
            oh_fullname=name,
            cus_codes=[dict(ok_codetype="LSC", ok_customsregno=f"|400-{key}")],
        )

    invoices = {1: (7, "A-1"), 2: (8, "a1"), 3: (8, "B2"), 4: (7, "C3"), 5: (7, "D4")}
    return make_tables(
        spark,
        ref_code=[COMPANY],
        job_header=[JOB],
        org_header=[make_creditor(7, "Acme Ltd."), make_creditor(8, "ACME LTD")],
        job_ex_rate=[job_rate(1, "USD", 0), job_rate(2, "USD", 4)],
        acc_transaction_header=[
            document(key, "AP", ah_oh=org_key, ah_transactionnum=number)
            for key, (org_key, number) in invoices.items()
        ],
        acc_transaction_lines=[
            line(
                10 * key,
                key,
                "USD" if key == 4 else "MYR",
                al_lineamount=-100,
                al_osamount=-100,
            )
            for key in (1, 2, 4, 5)
        ],
    )


def test_changed_rows_are_reversed_and_reposted(spark, faulty_books, tmp_path):
    corrections_df = export_restatement(spark, faulty_books, tmp_path)
    assert values(
        corrections_df,
        "ah_pk",
        "al_pk",
        "action",
        "clean_customs_reg_no",
        "base_rate",
        "local_amount",
    ) == [
        (2, 20, "reverse", "400-8", 1, -100),
        (3, None, "repost", "400-7", 1, None),
        (3, None, "reverse", "400-8", 1, None),
        (4, 40, "repost", "400-7", 4, 25),
        (4, 40, "reverse", "400-7", 0, -100),
    ]
    assert values(
        VersionedTable(spark, tmp_path / "log").read(),
        "table_name",
        "row_key",
        "reason",
        "merged_into",
    ) == [
        ("acc_transaction_header", 2, "duplicate_invoice", "1"),
        ("acc_transaction_header", 2, "duplicate_organisation", "7"),
        ("acc_transaction_header", 3, "duplicate_organisation", "7"),
        ("acc_transaction_lines", 20, "duplicate_invoice", "1"),
        ("job_ex_rate", 1, "unusable_rate", None),
    ]
    table_names = ("acc_transaction_header", "acc_transaction_lines", "job_ex_rate")
    repaired_dfs = {
        name: VersionedTable(spark, tmp_path / name).read().drop(VERSION)
        for name in table_names
    }
    assert values(repaired_dfs["acc_transaction_lines"], "al_pk") == [10, 40, 50]
    assert repair_books(faulty_books.replace(**repaired_dfs)).log.isEmpty()


def test_unbalanced_restatement_raises_and_publishes_nothing(
    spark, faulty_books, tmp_path, monkeypatch
):
    original_corrections = restatement.corrections
    monkeypatch.setattr(
        restatement,
        "corrections",
        lambda old, new: original_corrections(old, new).filter("action = 'reverse'"),
    )
    with pytest.raises(UnbalancedRestatementError, match="ledger AP are off by -25"):
        export_restatement(spark, faulty_books, tmp_path)
    assert not any(
        VersionedTable(spark, folder).exists for folder in tmp_path.iterdir()
    )


def test_open_foreign_charges_are_revalued_at_each_month_end(spark):
    def make_exchange_rate(currency, start, expiry, rate):
        period = dict(re_startdate=f"2024-{start}", re_expirydate=f"2024-{expiry}")
        return dict(
            re_rx_nkexcurrency=currency, re_exratetype="BUY", re_sellrate=rate, **period
        )

    usd_rates = [
        make_exchange_rate("USD", "10-01", "10-20", 4),
        make_exchange_rate("USD", "10-21", "10-31", 0),
        make_exchange_rate("USD", "11-30", "11-30", 5),
    ]
    tables = make_tables(
        spark,
        ref_code=[COMPANY | {"gc_rx_nklocalcurrency": "SGD"}],
        ref_exchange_rate=[*usd_rates, make_exchange_rate("SGD", "01-01", "12-31", 3)],
        job_shipment=[shipment(1, js_e_dep="2024-10-15")],
        job_header=[JOB],
        job_charge=[
            charge(100, "USD", local=130, jr_al_apline=1),
            charge(7, "SGD"),
            charge(9, "USD", local=0),
        ],
        acc_transaction_header=[document(1, "AP", ah_postdate="2024-11-30 23:00")],
        acc_transaction_lines=[line(1, 1)],
    )
    october = (Decimal("1.333333333"), Decimal("133.33"))
    november = (Decimal("1.666666667"), Decimal("166.67"))
    assert values(
        foreign_accrual_revaluation(spark, tables).drop("jr_gc", "currency")
    ) == [
        ("cost", date(2024, 10, 1), 1, 100, 130, *october, Decimal("-3.33")),
        ("sell", date(2024, 10, 1), 1, 100, 130, *october, Decimal("3.33")),
        ("sell", date(2024, 11, 1), 1, 100, 130, *november, Decimal("36.67")),
        ("sell", date(2024, 12, 1), 1, 100, 130, None, None, None),
    ]
