"""Test the ledger extracts against hand-computed results."""

import dataclasses
from datetime import date
from decimal import Decimal

import pytest

from quaybook.plans.ledger.collation import ap_extract_collation_diff, normalize_codes
from quaybook.plans.ledger.documents import document_accounts_and_terms
from quaybook.plans.ledger.export_codes import ledger_line_export_codes
from quaybook.plans.ledger.extracts import (
    PAYABLES,
    ap_master_extract,
    ar_master_extract,
    build_ledger_extract,
)
from quaybook.plans.ledger.rates import ledger_line_conversion, ledger_line_market_rate
from tests.rows import COMPANY, JOB, charge_code, document, job_rate, line, map_rule
from tests.support import make_tables, values


def quote(start, expiry, rate, kind="BUY"):
    period = dict(re_startdate=start, re_expirydate=expiry)
    return dict(
        re_rx_nkexcurrency="USD", re_exratetype=kind, re_sellrate=rate, **period
    )


def registration(key, number, kind="LSC"):
    return dict(ok_pk=key, ok_codetype=kind, ok_customsregno=number)


@pytest.fixture
def books(spark):
    line_fields = dict(
        al_lineamount=-100, al_osamount=-27, al_gstvat=-8, al_at=20, al_ac=30
    )
    return make_tables(
        spark,
        ref_code=[
            COMPANY,
            dict(ref_pk=20, ref_kind="TAX", at_code="SVCEXT"),
            charge_code(30, "FRT1"),
            map_rule(40, "F%"),
        ],
        job_header=[JOB],
        job_ex_rate=[job_rate(1, "USD", 4)],
        org_header=[dict(oh_pk=5, oh_code="ACME")],
        acc_transaction_header=[
            document(
                1,
                "AP",
                "CRD",
                ah_transactionnum="credit",
                ah_invoicedate="2024-02-01 09:59",
                ah_oh=5,
            ),
            document(
                2,
                "AP",
                ah_transactionnum="lineless",
                ah_invoicedate="2024-02-01 10:00",
                ah_oh=6,
            ),
            document(3, "AP", ah_transactionnum="undated"),
            document(4, "AP", ah_jh=99),
            document(5, "AP", ah_gc=99),
            document(6, "ap "),
            document(7, "AR"),
            document(8, "AR", "CRD"),
        ],
        acc_transaction_lines=[
            line(key, key, "USD", **line_fields) for key in (1, 3, 4, 5, 6, 7, 8)
        ],
    )


def test_ap_extract_uses_absolute_amounts_and_signed_tax(spark, books):
    columns = (
        "line_total",
        "local_amount",
        "local_tax_amount",
        "base_rate",
        "charge_mapped_code",
        "mapped_tax_code",
    )
    assert values(ap_master_extract(spark, books), "invoice_num", *columns) == [
        ("credit", 27, 25, -8, 4, "AP-40", ""),
        ("lineless", None, None, None, 1, "ERROR", None),
        ("undated", 27, 25, -8, 4, "AP-40", ""),
    ]


def test_ar_extract_has_only_invoices_with_signed_amounts_and_exact_code_matches(
    spark, books
):
    columns = (
        "line_total",
        "local_amount",
        "charge_mapped_code_error",
        "charge_mapped_code",
        "mapped_tax_code",
    )
    assert values(ar_master_extract(spark, books), *columns) == [
        (-27, -25, "ERROR", None, "ESV-6_1")
    ]


@pytest.mark.parametrize(
    "options, numbers",
    [
        (dict(company=None), []),
        (dict(company=COMPANY["ref_pk"], organisation="ACME"), ["credit"]),
        (dict(organisation=6), []),
        (dict(to_date="2024-01-31 10:00"), ["credit"]),
        (dict(from_date="2024-02-01 10:00", to_date=date(2024, 2, 1)), ["lineless"]),
    ],
)
def test_ap_extract_filter_options(spark, books, options, numbers):
    assert values(ap_master_extract(spark, books, **options), "invoice_num") == numbers


def test_extract_supports_custom_home_currency_and_tax_codes(books):
    usd_config = dataclasses.replace(
        PAYABLES, home_currency="USD", tax_codes={"SVCEXT": "ZERO"}
    )
    extract_df = build_ledger_extract(books, usd_config, "MY1", organisation=5)
    assert values(
        extract_df, "local_amount", "base_rate", "todays_rate", "mapped_tax_code"
    ) == [(100, 1, 1, "ZERO")]


def test_collation_diff_reports_ledger_code_only_before_normalization(spark, books):
    assert values(ap_extract_collation_diff(spark, books)) == [(6, 6, "added", None)]
    assert values(ap_extract_collation_diff(spark, normalize_codes(books))) == []


@pytest.mark.parametrize(
    "extract, ledger", [(ap_master_extract, "AP"), (ar_master_extract, "AR")]
)
def test_extract_is_sorted_by_job_number_with_nulls_first(
    spark, as_if_large, extract, ledger
):
    tables = make_tables(
        spark,
        ref_code=[COMPANY],
        job_header=[
            dict(jh_pk=key, jh_jobnum=f"J{key * 37 % 50}" if key % 7 else None)
            for key in range(80)
        ],
        acc_transaction_header=[
            document(key, ledger, ah_jh=key % 80) for key in range(200)
        ],
    )
    job_numbers = [row.job_num for row in extract(spark, tables).collect()]
    assert len(set(job_numbers)) > 20
    assert job_numbers == sorted(
        job_numbers, key=lambda number: (number is not None, number)
    )


def test_conversion_uses_first_job_rate_even_if_zero_or_null(spark):
    currencies = ["USD", "MYR", "EUR", "SGD", "GBP", "usd", None]
    rates = [
        ("USD", 3),
        ("USD", 4),
        ("MYR", 4),
        ("EUR", 0),
        ("EUR", 5),
        ("SGD", None),
        ("SGD", 5),
        (None, 5),
    ]
    tables = make_tables(
        spark,
        ref_code=[COMPANY],
        job_header=[JOB],
        job_ex_rate=[job_rate(key, *rate) for key, rate in enumerate(rates)],
        acc_transaction_header=[document(1, "GL")],
        acc_transaction_lines=[
            line(key, 1, currency, al_lineamount=-200)
            for key, currency in enumerate(currencies)
        ],
    )
    assert values(
        ledger_line_conversion(spark, tables),
        "al_pk",
        "rate_status",
        "local_amount",
        "base_rate",
    ) == [
        (0, "converted", Decimal("-66.6667"), 3),
        (1, "home", -200, 1),
        (2, "zero_rate", -200, 0),
        (3, "null_rate", -200, 1),
        (4, "missing", -200, 1),
        (5, "missing", -200, 1),
        (6, "missing", -200, 1),
    ]


def test_market_rate_is_looked_up_as_of_post_date(spark):
    post_dates = [
        "2024-01-05",
        "2024-01-12",
        "2024-01-18",
        "2024-01-28 00:00",
        "2024-01-28 00:01",
        None,
    ]
    tables = make_tables(
        spark,
        ref_exchange_rate=[
            quote("2024-01-01", "2024-01-28", 4),
            quote("2024-01-10", "2024-01-20", None),
            *(quote("2024-01-10", "2024-01-15", rate) for rate in (None, 7, 6, 6)),
            quote("2024-01-04", "2024-12-31", 9, kind="SEL"),
        ],
        acc_transaction_header=[
            document(key, "AP", ah_postdate=day) for key, day in enumerate(post_dates)
        ],
        acc_transaction_lines=[line(key, key, "USD") for key in range(len(post_dates))]
        + [line(9, None, "MYR")],
    )
    rates = dict(values(ledger_line_market_rate(spark, tables), "al_pk", "todays_rate"))
    assert rates == {0: 4, 1: 6, 2: None, 3: 4, 4: None, 5: None, 9: 1}


def test_longest_matching_rule_takes_precedence_even_with_null_export_code(spark):
    codes = [
        charge_code(key, code)
        for key, code in enumerate(["FRT", "FRT1", "FRTX", "FR%", None])
    ]
    rules = [
        map_rule(10, "FR%"),
        map_rule(11, "FRT"),
        map_rule(12, "FRT[0-9]") | {"ap_code": None},
        map_rule(13, None),
    ]
    lines = [line(key, 1, al_ac=key) for key in (0, 1, 2, 3, 4, 10)]
    tables = make_tables(spark, ref_code=codes + rules, acc_transaction_lines=lines)
    assert values(ledger_line_export_codes(spark, tables)) == [
        (0, "FRT", "AP-10", "AR-11", None),
        (1, "FRT1", "ERROR", None, "ERROR"),
        (2, "FRTX", "AP-10", None, "ERROR"),
        (3, "FR%", "AP-10", "AR-10", None),
        (4, None, "ERROR", None, "ERROR"),
        (10, None, "ERROR", None, "ERROR"),
    ]


def test_accounts_and_terms(spark):
    registrations = [
        [
            registration(1, "300-X|400-X", "REG"),
            registration(None, "300|400"),
            registration(2, "300-A|400-B|C"),
            None,
        ],
        [registration(1, "A300"), registration(2, "|400 300")],
        [registration(1, "|400 300")],
        None,
    ]
    terms = [("COD", 30), ("INV", 30), ("INV", None), ("MTH", 30)]
    tables = make_tables(
        spark,
        org_header=[
            dict(oh_pk=key, cus_codes=entries)
            for key, entries in enumerate(registrations)
        ],
        acc_transaction_header=[
            document(key, "AP", ah_oh=key, ah_invoiceterm=term, ah_invoicetermdays=days)
            for key, (term, days) in enumerate(terms)
        ],
    )
    assert values(document_accounts_and_terms(spark, tables)) == [
        (0, "400-B|C", "300-A", "CASH"),
        (1, "400 300", "A300", "30 DAYS"),
        (2, "400 300", "", " DAYS"),
        (3, None, None, None),
    ]
