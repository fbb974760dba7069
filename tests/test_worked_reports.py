"""Tests for audits and management reports on small synthetic datasets with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from quaybook.jobs import JOBS
from quaybook.plans.finance import closing
from tests.rows import (
    COMPANY,
    JOB,
    charge,
    charge_code,
    document,
    job,
    job_rate,
    leg,
    line,
    link,
    map_rule,
    shipment,
)
from tests.support import make_tables, values

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
JAPAN_COMPANY = COMPANY | dict(ref_pk=101, gc_code="JP1", gc_rx_nklocalcurrency="JPY")


def quote(currency, start_date, expiry_date, rate):
    period = dict(re_startdate=start_date, re_expirydate=expiry_date)
    return dict(
        re_rx_nkexcurrency=currency, re_exratetype="BUY", re_sellrate=rate, **period
    )


def dated_document(key, ledger, invoice_date, post_date, **columns):
    return document(
        key,
        ledger,
        ah_oh=5,
        ah_invoicedate=invoice_date,
        ah_postdate=post_date,
        **columns,
    )


@pytest.fixture(scope="module")
def books(spark):
    """Build tables with a January AP invoice, a January AR invoice posted in February and an unmapped March AR invoice."""
    accounts = [dict(ok_pk=1, ok_codetype="LSC", ok_customsregno="300-A|400-A")]
    tax_code = dict(ref_pk=31, ref_kind="TAX", at_code="SVC")
    rules = [map_rule(40, "FRT"), map_rule(41, "F%"), map_rule(42, "X")]
    return make_tables(
        spark,
        ref_code=[COMPANY, charge_code(30, "FRT", "FRT"), tax_code, *rules],
        ref_exchange_rate=[
            quote("USD", "2024-01-01", "2024-12-31", 5),
            quote("USD", "2024-02-01", "2024-02-28", 3),
        ],
        org_header=[dict(oh_pk=5, oh_code="ACME", cus_codes=accounts)],
        job_shipment=[
            shipment(
                1,
                js_e_dep="2024-01-20",
                js_rl_nkorigin="MYPKG",
                js_rl_nkdestination="JPTYO",
            )
        ],
        job_con_ship_link=[link(1, 1, 7), link(2, 1, 7)],
        job_header=[JOB | dict(jh_gs_nkrepsales="AB")],
        job_ex_rate=[job_rate(1, "USD", 4), job_rate(2, "USD", 6)],
        job_charge=[
            charge(
                jr_localcostamt=100, jr_al_apline=1, jr_localsellamt=160, jr_al_arline=2
            ),
            charge(jr_localcostamt=10, jr_localsellamt=40),
        ],
        acc_transaction_header=[
            dated_document(
                1,
                "AP",
                "2024-01-10",
                "2024-01-12",
                ah_invoiceterm="INV",
                ah_invoicetermdays=7,
            ),
            dated_document(2, "AR", "2024-01-21", "2024-02-02", ah_invoiceterm="COD"),
            dated_document(3, "AR", "2024-03-05", "2024-03-05"),
        ],
        acc_transaction_lines=[
            line(
                1,
                1,
                "USD",
                al_ac=30,
                al_at=31,
                al_lineamount=-100,
                al_gstvat=-8,
                al_osamount=-27,
            ),
            line(2, 2, "USD", al_ac=30, al_lineamount=160, al_osamount=40),
            line(3, 3, al_lineamount=30, al_osamount=30),
            line(4, 99, al_lineamount=1),
        ],
    )


# Job name -> (columns to compare, expected rows).
EXPECTED_LEDGER_REPORTS = {
    "monthly_trial_balance": (
        "account post_month opening debit credit closing",
        [
            ("300-A", FEBRUARY, 0, 160, 0, 160),
            ("300-A", MARCH, 160, 30, 0, 190),
            ("400-A", JANUARY, 0, 0, 108, -108),
            *(("400-A", month, -108, 0, 0, -108) for month in (FEBRUARY, MARCH)),
            ("AP-40", JANUARY, 0, 100, 0, 100),
            *(("AP-40", month, 100, 0, 0, 100) for month in (FEBRUARY, MARCH)),
            ("AR-40", FEBRUARY, 0, 0, 160, -160),
            ("AR-40", MARCH, -160, 0, 0, -160),
            ("PS-8", JANUARY, 0, 8, 0, 8),
            *(("PS-8", month, 8, 0, 0, 8) for month in (FEBRUARY, MARCH)),
            ("SUSPENSE", MARCH, 0, 0, 30, -30),
        ],
    ),
    "accrual_roll_forward": (
        "side month opening accrued released closing open_jobs",
        [
            ("cost", JANUARY, 0, 10, 0, 10, 1),
            ("sell", JANUARY, 0, 200, 0, 200, 1),
            ("sell", FEBRUARY, 200, 0, 160, 40, 1),
        ],
    ),
    "monthly_tax_return": (
        "ah_ledger invoice_month mapped_tax_code net_amount tax_amount",
        [
            ("AP", JANUARY, "PS-8", -100, -8),
            ("AR", JANUARY, None, 160, 0),
            ("AR", MARCH, None, 30, 0),
        ],
    ),
    "fx_rate_variance": (
        "post_month market_amount variance",
        [(JANUARY, -125, 25), (FEBRUARY, 120, 40)],
    ),
    "job_profit": (
        "revenue cost profit unbilled_revenue accrued_cost margin",
        [(200, 110, 90, 40, 10, 0.45)],
    ),
    "partner_netting": (
        "oh_code receivable payable offset_amount balance",
        [("ACME", 40, 27, 27, 13)],
    ),
    "weekly_due_schedule": (
        "due_week net_cash document_count",
        [(None, 30, 1), (date(2024, 1, 15), 13, 2)],
    ),
    "trade_lane_profit_rollup": (
        "depth direction dest_country profit",
        [
            (1, None, None, 90),
            (2, "EXP", None, 90),
            (3, "EXP", None, 90),
            (4, "EXP", "JP", 90),
        ],
    ),
    "late_posting_matrix": (
        "invoice_month post_month net_amount max_lag_days",
        [
            (JANUARY, JANUARY, -100, 2),
            (JANUARY, FEBRUARY, 160, 12),
            (MARCH, MARCH, 30, 0),
        ],
    ),
    "sales_rep_monthly_revenue": (
        "invoice_month revenue cost prior_revenue ytd_profit",
        [
            (JANUARY, 160, 100, None, 60),
            (FEBRUARY, 0, 0, 160, 60),
            (MARCH, 30, 0, 0, 90),
        ],
    ),
    "debtor_cohort_retention": (
        "cohort_month months_since retention",
        [(JANUARY, 0, 1), (JANUARY, 2, 1)],
    ),
    "ledger_extract_completeness": (
        "ah_ledger outcome line_count net_amount",
        [
            (None, "no_document", 1, 1),
            ("AP", "extractable", 1, -100),
            ("AR", "extractable", 2, 190),
        ],
    ),
    "unmapped_charge_worklist": (
        "ah_ledger charge_code gross_amount",
        [("AR", None, 30)],
    ),
    "charge_map_rule_usage": (
        "ref_pk won_lines status",
        [(40, 1, "active"), (41, 0, "shadowed"), (42, 0, "unused")],
    ),
    "job_rate_conflicts": (
        "currency extract_rate header_rate line_count gross_amount",
        [("USD", 4, 6, 2, 260)],
    ),
    "misleading_sheet_audit": (
        "link_count has_header excess_sell excess_cost",
        [(2, True, 200, 110)],
    ),
}


@pytest.mark.parametrize("name", EXPECTED_LEDGER_REPORTS)
def test_ledger_report_matches_expected_rows(spark, books, name):
    columns, expected = EXPECTED_LEDGER_REPORTS[name]
    assert values(JOBS[name](spark, books), *columns.split()) == expected


def test_audit_counts_orphan_references(spark, books):
    orphans_df = JOBS["orphan_reference_audit"](spark, books).filter("orphan_count > 0")
    assert values(orphans_df) == [("al_ah", 4, 0, 1, 1), ("jn_jk", 2, 0, 2, 1)]


def test_unbalanced_journal_raises_error(spark, books, monkeypatch):
    original_fn = closing.journal_entries
    monkeypatch.setattr(
        closing,
        "journal_entries",
        lambda tables: original_fn(tables).filter("account_kind != 'tax'"),
    )
    with pytest.raises(
        closing.UnbalancedJournalError, match="document 1 are off by -8"
    ):
        closing.monthly_trial_balance(spark, books)


def run(spark, job_name, **rows_by_table):
    return JOBS[job_name](spark, make_tables(spark, **rows_by_table))


def test_consolidated_result_uses_average_and_closing_rates(spark):
    post_dates = {1: "2024-01-05", 2: "2024-01-05", 3: "2024-02-05"}
    result_df = run(
        spark,
        "group_consolidated_result",
        ref_code=[COMPANY, JAPAN_COMPANY],
        ref_exchange_rate=[
            quote("JPY", "2024-01-01", "2024-01-02", 1),
            quote("JPY", "2024-01-09", "2024-01-09", 3),
        ],
        acc_transaction_header=[
            document(key, "AR", ah_gc=100 + (key > 1), ah_postdate=post_dates[key])
            for key in post_dates
        ],
        acc_transaction_lines=[line(key, key, al_lineamount=100) for key in post_dates],
    )
    assert values(result_df.drop("charge_group", "cost")) == [
        (None, JANUARY, None, None, Decimal("266.67"), Decimal("133.33"), 0),
        (None, FEBRUARY, None, None, 0, 0, 1),
        (100, JANUARY, 1, 1, 100, 0, 0),
        (
            101,
            JANUARY,
            Decimal("1.666666667"),
            3,
            Decimal("166.67"),
            Decimal("133.33"),
            0,
        ),
        (101, FEBRUARY, None, None, None, None, 1),
    ]


def test_export_checks_use_same_currency_and_company_rules_as_extracts(spark):
    """MYR is the home currency regardless of company. Documents with a null company are never exported."""
    amounts = dict(al_lineamount=100, al_osamount=100)
    lines = [
        line(1, 1, "MYR", **amounts),
        line(2, 1, "JPY", **amounts),
        line(3, 2, "JPY", **amounts),
    ]
    tables = make_tables(
        spark,
        ref_code=[JAPAN_COMPANY],
        job_header=[JOB],
        job_ex_rate=[job_rate(1, "MYR", 25), job_rate(2, "JPY", 2)],
        acc_transaction_header=[
            document(1, "AP", ah_gc=101),
            document(2, "AP", ah_gc=None),
        ],
        acc_transaction_lines=lines,
    )
    unbalanced_df = JOBS["unbalanced_export_lines"](spark, tables)
    assert values(unbalanced_df, "al_pk", "base_rate", "expected_total") == [(2, 2, 50)]
    assert (
        values(
            JOBS["unsigned_payables_overstatement"](spark, tables),
            "ah_gc",
            "overstatement",
        )
        == [(101, 200)] * 2
    )
    assert values(
        JOBS["missing_account_worklist"](spark, tables), "document_count"
    ) == [1]


def test_flags_headers_that_mix_values_from_multiple_legs(spark):
    def make_leg(load_port, vessel, departure=None, arrival=None):
        return leg(
            1, load_port, "JPTYO", jw_vessel=vessel, jw_atd=departure, jw_ata=arrival
        )

    itineraries = [
        [make_leg("CNSHA", "Zephyr"), make_leg("SGSIN", "Albatross")],
        [
            make_leg("CNSHA", "Heron", "2024-01-01", "2024-01-09"),
            make_leg("CNSHA", "Heron", "2024-01-02", "2024-01-05"),
        ],
        [make_leg("CNSHA", "Albatross"), make_leg("SGSIN", "Zephyr")],
    ]
    consols = [dict(jk_pk=key, legs=legs) for key, legs in enumerate(itineraries)]
    result_df = run(spark, "mixed_transport_audit", job_consol=consols)
    assert values(result_df, "jk_pk", "mixed_ports", "mixed_actual_dates") == [
        (0, False, False),
        (1, False, True),
    ]


def test_flags_invoice_number_reused_across_shipments(spark):
    invoices = [(1, " ab1"), (2, "AB1"), (2, "AB1"), (1, "TBA"), (2, "TBA")]
    fields = [
        dict(xv_parentid=key, xv_name="Shipper's Commercial Invoice 1", xv_data=number)
        for key, number in invoices
    ]
    result_df = run(
        spark,
        "commercial_invoice_reuse",
        job_shipment=[shipment(1), shipment(2)],
        custom_addon_value=fields,
    )
    assert values(result_df) == [("AB1", 2, 3, 1, None, None)]


def test_flags_amount_that_differs_from_described_price(spark):
    charges = [
        charge(amount, jr_desc="FRT - 2 CBM @ USD 1,050.00/CBM")
        for amount in (2121, 2122)
    ]
    assert values(
        run(spark, "described_price_audit", job_charge=charges),
        "described_amount",
        "difference",
    ) == [(2100, 22)]


def test_outlier_threshold_is_exclusive(spark):
    charges = [charge(amount, "USD", jr_ac=30) for amount in (*range(1, 19), 45, 46)]
    assert values(
        run(spark, "cost_amount_outliers", job_charge=charges),
        "jr_oscostamt",
        "q1",
        "q3",
    ) == [(46, 5, 15)]


def test_flags_missed_charge_billed_by_four_of_five_peers(spark):
    parties = [dict(role="CRD", oh_code="ACME")]
    result_df = run(
        spark,
        "missed_charge_candidates",
        ref_code=[charge_code(30, "FRT", "FRT")],
        org_header=[dict(oh_pk=5, oh_code="ACME")],
        job_shipment=[
            shipment(key, js_transportmode="SEA", parties=parties) for key in range(5)
        ],
        job_header=[job(key, key) for key in range(5)],
        job_charge=[charge(key, jr_jh=key, jr_ac=30) for key in range(5)],
    )
    assert values(result_df) == [(0, "FRT", 5, 5, 4)]


def make_lines_posted_on(spark, days, quotes):
    """Build tables with one document and two USD lines for each given day in January."""
    return make_tables(
        spark,
        ref_exchange_rate=quotes,
        acc_transaction_header=[
            document(day, "AP", ah_postdate=f"2024-01-0{day}") for day in days
        ],
        acc_transaction_lines=[
            line(10 * day + n, day, "USD", al_osamount=-5)
            for day in days
            for n in (0, 1)
        ],
    )


def test_rate_gap_ends_on_day_with_rate_or_without_lines(spark):
    tables = make_lines_posted_on(
        spark, (1, 2, 3, 4, 6), [quote("USD", "2024-01-03", "2024-01-03", 4)]
    )
    gaps = values(JOBS["market_rate_gap_periods"](spark, tables))
    assert [(start.day, end.day, *counts) for _, start, end, *counts in gaps] == [
        (1, 2, 4, 2),
        (4, 4, 2, 1),
        (6, 6, 2, 1),
    ]


def test_only_overlapping_quotes_with_different_rates_are_ambiguous(spark):
    periods = [(1, 9, 4), (2, 2, 5), (3, 3, 4)]
    quotes = [
        quote("USD", f"2024-01-0{start}", f"2024-01-0{end}", rate)
        for start, end, rate in periods
    ]
    result_df = JOBS["ambiguous_market_rates"](
        spark, make_lines_posted_on(spark, (1, 2, 3), quotes)
    )
    assert values(result_df) == [("USD", date(2024, 1, 2), 4, 5, 2, 10)]


def test_shipments_cluster_transitively_through_existing_consols(spark):
    edges = [(1, 7), (2, 7), (2, 8), (3, 8), (3, 9), (4, 9)]
    tables = make_tables(
        spark,
        job_shipment=[shipment(key) for key in (1, 2, 3, 4)],
        job_consol=[dict(jk_pk=7), dict(jk_pk=8)],
        job_con_ship_link=[link(key, *edge) for key, edge in enumerate(edges)],
    )
    result_df = JOBS["shipment_consol_clusters"](spark, tables)
    assert values(result_df) == [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (4, 4, 1, 0)]


def test_deduplicates_organisations_by_name_or_registration_keeping_one_with_most_documents(
    spark,
):
    identifiers = {
        1: ("Acme Ltd.", "N/A"),
        2: ("ACME LTD", "R1"),
        3: ("Other", "R1"),
        4: ("Third", "N/A"),
    }
    organisations = [
        dict(
            oh_pk=key,
            oh_fullname=name,
            cus_codes=[dict(ok_codetype="REG", ok_customsregno=registration_number)],
        )
        for key, (name, registration_number) in identifiers.items()
    ]
    tables = make_tables(
        spark,
        org_header=organisations,
        acc_transaction_header=[document(1, "AP", ah_oh=3)],
    )
    result_df = JOBS["organisation_duplicate_clusters"](spark, tables)
    assert values(result_df) == [
        (1, 1, 3, 0, 3),
        (2, 1, 3, 0, 3),
        (3, 1, 3, 1, 3),
        (4, 4, 1, 0, 4),
    ]


def test_fastest_route_uses_transfer_when_faster_than_median_direct_time(spark):
    sailings = [
        ("A", "B", 10),
        ("B", "C", 15),
        ("A", "C", 5),
        ("A", "C", 40),
        ("A", "C", 50),
    ]
    legs = [
        leg(1, *ports, jw_atd="2024-01-01", jw_ata=f"2024-01-01 00:{minutes:02}")
        for *ports, minutes in sailings
    ]
    tables = make_tables(
        spark, job_consol=[dict(jk_pk=1, jk_transportmode="SEA", legs=legs)]
    )
    result_df = JOBS["port_fastest_routes"](spark, tables)
    assert values(result_df) == [
        ("A", "B", 10, 1, 10),
        ("A", "C", 25, 2, 40),
        ("B", "C", 15, 1, 15),
    ]


def test_consignee_outranks_consignor_for_single_shipment(spark):
    parties = [dict(role="CRD", oh_code="A"), dict(role="CED", oh_code="B")]
    organisations = [dict(oh_pk=1, oh_code="A"), dict(oh_pk=2, oh_code="B")]
    tables = make_tables(
        spark, org_header=organisations, job_shipment=[shipment(1, parties=parties)]
    )
    # The consignor's PageRank converges to the fixed point of a = 0.075 + 0.425 * (1 - a).
    expected = [(1, 1, 0, pytest.approx(20 / 57)), (2, 0, 1, pytest.approx(37 / 57))]
    assert values(JOBS["trading_partner_rank"](spark, tables)) == expected
