"""Test audit and management reports on edge cases that the sample data rarely covers."""

from datetime import date
from decimal import Decimal

from quaybook.plans.audit.numbering import invoice_number_gaps
from quaybook.plans.audit.rate_checks import missing_rate_proposals
from quaybook.plans.audit.reconciliation import (
    charge_ledger_reconciliation,
    credit_note_matching,
)
from quaybook.plans.audit.sampling import monetary_unit_audit_sample
from quaybook.plans.finance.costs import consol_freight_allocation
from quaybook.plans.finance.debtors import (
    debtor_revenue_concentration,
    debtor_running_statement,
)
from quaybook.plans.finance.period_end import unposted_charge_ageing
from quaybook.plans.pricing.billing_patterns import frequent_charge_bundles
from quaybook.plans.pricing.prices import creditor_price_history
from tests.rows import (
    COMPANY,
    JOB,
    charge,
    charge_code,
    document,
    job,
    job_rate,
    line,
    link,
    shipment,
)
from tests.support import make_tables, values


def make_single_line_documents(spark, *entries, **other_tables):
    """Build source tables with one transaction line for each (document, amount) pair."""
    lines = [
        line(row["ah_pk"], row["ah_pk"], "USD", al_lineamount=amount)
        for row, amount in entries
    ]
    documents = [row for row, _ in entries]
    return make_tables(
        spark,
        acc_transaction_header=documents,
        acc_transaction_lines=lines,
        **other_tables,
    )


def test_credit_note_matching_prefers_reversal_over_later_invoice(spark):
    def make_entry(key, transaction_type, day, amount, debtor=5):
        return (
            document(
                key,
                "AR",
                transaction_type,
                ah_oh=debtor,
                ah_invoicedate=day and f"2024-01-{day:02}",
            ),
            amount,
        )

    invoices = [
        make_entry(1, "INV", 1, 50),
        make_entry(2, "INV", 5, 70),
        make_entry(3, "INV", 5, 80),
        make_entry(4, "INV", 9, 30),
    ]
    credit_notes = [
        make_entry(11, "CRD", 5, -50),
        make_entry(12, "CRD", 5, -30),
        make_entry(13, "CRD", None, -50),
    ]
    tables = make_single_line_documents(
        spark,
        *invoices,
        *credit_notes,
        make_entry(5, "INV", 1, 9, None),
        make_entry(14, "CRD", 5, -9, None),
    )
    assert values(credit_note_matching(spark, tables)) == [
        (11, -50, 1, 50, "reversal"),
        (12, -30, 2, 70, "latest"),
        (13, -50, None, None, "none"),
        (14, -9, None, None, "none"),
    ]


def test_reconciliation_tolerates_exactly_one_cent(spark):
    charge_amounts = [(1, "10.01"), (2, "10.0101"), (3, 5), (3, 5), (9, 10)]
    charges = [charge(amount, jr_al_apline=key) for key, amount in charge_amounts]
    tables = make_single_line_documents(
        spark, *((document(key, "AP"), -10) for key in (1, 2, 3, 4)), job_charge=charges
    )
    assert values(
        charge_ledger_reconciliation(spark, tables),
        "line_pk",
        "problem",
        "ledger_amount",
    ) == [
        (2, "amount_differs", 10),
        (3, "several_charges", 10),
        (4, "no_charge", 10),
        (9, "no_line", None),
    ]


def test_rate_proposals_ignore_later_postings(spark):
    postings = [
        (1, 2, "2024-01-01"),
        (2, 1, "2024-01-02"),
        (3, 1, "2024-01-02"),
        (4, 2, "2024-01-02"),
        (5, 2, None),
    ]
    tables = make_single_line_documents(
        spark,
        *(
            (document(key, "AP", ah_jh=job_key, ah_postdate=day), 8)
            for key, job_key, day in postings
        ),
        ref_code=[COMPANY],
        job_header=[JOB, job(2, None)],
        job_ex_rate=[job_rate(1, "USD", 4)],
    )
    proposals = values(
        missing_rate_proposals(spark, tables), "al_pk", "donor_al_pk", "proposed_rate"
    )
    assert proposals == [(1, None, None), (4, 2, 4), (5, None, None)]


def test_number_gaps_ignore_leading_zeros_and_malformed_numbers(spark):
    numbers = [
        "I1",
        "I001",
        "I2",
        "I" + "9" * 18,
        "I" + "1" * 19,
        "I5\n",
        "I-7",
        "i4",
        "3",
        "5",
    ]
    documents = [
        document(key, "AR", ah_transactionnum=number)
        for key, number in enumerate(numbers)
    ]
    findings_df = invoice_number_gaps(
        spark, make_tables(spark, acc_transaction_header=documents)
    ).drop("ah_gc")
    assert values(findings_df) == [
        ("", "gap", 4, 4, 1),
        ("I", "gap", 3, 10**18 - 2, 10**18 - 4),
        ("I", "reused", 1, 1, 2),
    ]


def test_sample_point_on_boundary_selects_earlier_line(spark):
    amounts = {-(2**40): -10, 1: 0, 2: 1, 2**20: 59, 2**20 + 1: None, 2**50: -10}
    tables = make_single_line_documents(
        spark, *((document(key, "AP"), amount) for key, amount in amounts.items())
    )
    sample_df = monetary_unit_audit_sample(spark, tables, points=4)
    assert values(sample_df, "al_pk", "running_amount", "hits") == [
        (-(2**40), 10, 1),
        (2**20, 70, 3),
    ]


def test_statement_rolling_window_covers_thirty_calendar_days(spark):
    post_dates = [
        "2024-01-01 23:00",
        "2024-01-30 08:00",
        "2024-01-30 09:00",
        "2024-01-31 00:00",
    ]
    entries = [
        (document(key, "AR", ah_oh=5, ah_postdate=time), 10**key)
        for key, time in enumerate(post_dates)
    ]
    statement_df = debtor_running_statement(
        spark, make_single_line_documents(spark, *entries)
    )
    expected = [(1, 1, 1), (2, 11, 111), (3, 111, 111), (4, 1111, 1110)]
    assert values(statement_df, "position", "running_total", "last_30_days") == expected


def test_abc_class_boundaries_at_exact_share_thresholds(spark):
    entries = [
        (document(key, "AR", ah_oh=key), revenue)
        for key, revenue in enumerate([80, 15, 5, 0, -3])
    ]
    concentration_df = debtor_revenue_concentration(
        spark, make_single_line_documents(spark, *entries)
    )
    assert values(concentration_df, "position", "cumulative_share", "abc_class") == [
        (1, 0.8, "A"),
        (2, 0.95, "B"),
        (3, 1, "C"),
    ]


def test_age_bands(spark):
    departures = [
        "2025-01-01",
        "2024-12-31 23:00",
        "2024-12-01",
        "2024-11-30",
        "2024-10-02",
        "2024-10-01",
        None,
    ]
    tables = make_tables(
        spark,
        job_shipment=[
            shipment(key, js_e_dep=day) for key, day in enumerate(departures)
        ],
        job_header=[job(key, key) for key in range(7)],
        job_charge=[
            charge(1, jr_jh=key, jr_localsellamt=0) for key in (*range(7), None)
        ],
    )
    assert values(
        unposted_charge_ageing(spark, tables), "age_band", "charge_count", "job_count"
    ) == [
        ("0-30", 2, 2),
        ("31-60", 1, 1),
        ("61-90", 1, 1),
        ("future", 1, 1),
        ("over 90", 1, 1),
        ("undated", 2, 1),
    ]


def test_allocation_assigns_remainder_to_heaviest_shipment(spark):
    members = [
        (1, 1, "100.0001"),
        (1, 3, 0),
        (1, 3, None),
        (2, 0, -100),
        (2, None, 0),
        (2, -5, 0),
    ]
    tables = make_tables(
        spark,
        ref_code=[charge_code(30, "BAF", "FRT")],
        job_consol=[dict(jk_pk=1), dict(jk_pk=2)],
        job_shipment=[
            shipment(key, js_actualweight=kg, js_unitofweight="KG")
            for key, (_, kg, _) in enumerate(members)
        ],
        job_con_ship_link=[
            link(key, key, consol) for key, (consol, _, _) in enumerate(members)
        ],
        job_header=[job(key, key) for key in range(len(members))],
        job_charge=[
            charge(cost, jr_jh=key, jr_ac=30)
            for key, (_, _, cost) in enumerate(members)
        ],
    )
    expected = map(Decimal, ["14.28", "42.8701", "42.85", "-33.34", "-33.33", "-33.33"])
    assert values(
        consol_freight_allocation(spark, tables), "js_pk", "allocated_cost"
    ) == list(enumerate(expected))


def test_reverting_to_previous_price_starts_new_period(spark):
    observations = [(1, 10), (1, 12), (3, 10), (4, 12), (4, 12), (4, 10), (6, 10)]
    tariff = dict(jr_oh_costaccount=5, jr_ac=30, currency="USD")
    tables = make_tables(
        spark,
        job_shipment=[
            shipment(month, js_e_dep=date(2024, month, 15)) for month in range(1, 7)
        ],
        job_header=[job(month, month) for month in range(1, 7)],
        job_charge=[
            charge(jr_jh=month, jr_desc=f"FEE @ {price}/KG", **tariff)
            for month, price in observations
        ],
    )
    assert values(
        creditor_price_history(spark, tables),
        "valid_from",
        "valid_to",
        "price",
        "charge_count",
    ) == [
        (date(2024, 1, 1), date(2024, 4, 1), 10, 3),
        (date(2024, 4, 1), date(2024, 6, 1), 12, 3),
        (date(2024, 6, 1), None, 10, 1),
    ]


def test_bundles_require_min_support_of_ten_jobs_and_handle_large_basket(spark):
    baskets = [(0, 1, 1)] * 9 + [(0, 2)] * 8 + [range(300)]
    tables = make_tables(
        spark,
        ref_code=[charge_code(key, f"C{key}") for key in range(300)],
        job_header=[job(key, None) for key in range(len(baskets))],
        job_charge=[
            charge(1, jr_jh=key, jr_ac=code)
            for key, basket in enumerate(baskets)
            for code in basket
        ],
    )
    assert values(frequent_charge_bundles(spark, tables)) == [
        ("C0 | C1", 2, 10, 10 / 18, 1)
    ]
