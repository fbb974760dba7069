"""Test column expressions against hand-computed values and exact arithmetic."""

import math
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quaybook.functions import dates, money, text
from quaybook.functions.shipping import trade_direction

AMOUNTS = st.decimals("-999999999999999.9999", "999999999999999.9999", places=4)
RATES = st.decimals("-999999999.999999999", "999999999.999999999", places=9).filter(
    bool
)


def evaluate_expressions(spark, schema, rows, *expressions):
    return [
        tuple(row)
        for row in spark.createDataFrame(rows, schema).select(*expressions).collect()
    ]


def round_half_away_from_zero(value: Fraction, places: int) -> Fraction:
    units = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(units if value >= 0 else -units, 10**places)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(AMOUNTS, RATES), min_size=50, max_size=100))
@example(
    [
        (Decimal("0.0001"), Decimal(2)),
        (Decimal("-0.0001"), Decimal(2)),
        (Decimal("0.005"), Decimal(1)),
    ]
)
@example(
    [(Decimal(5), Decimal("100000.000000001")), (Decimal(1), Decimal("0.004999999"))]
)
def test_division_and_multiplication_avoid_double_rounding(spark, pairs):
    amount, rate = F.col("amount"), F.col("rate")
    results = evaluate_expressions(
        spark,
        "amount decimal(19,4), rate decimal(18,9)",
        pairs,
        money.divide_rounded(amount, rate, 4),
        money.divide_truncated(amount, rate, 2),
        money.apply_exchange_rate(amount.cast(money.TOTAL_TYPE), rate, 2),
    )
    exact = [(Fraction(a) / Fraction(r), Fraction(a) * Fraction(r)) for a, r in pairs]
    assert results == [
        (
            round_half_away_from_zero(q, 4),
            Fraction(math.trunc(q * 100), 100),
            round_half_away_from_zero(p, 2),
        )
        for q, p in exact
    ]


def test_format_amount(spark):
    cases = {
        "2.345": "2.35",
        "-1234.565": "-1,234.57",
        "-0.004": "0.00",
        "999999.995": "1,000,000.00",
        None: None,
    }
    rows = [(amount and Decimal(amount),) for amount in cases]
    assert evaluate_expressions(
        spark, "a decimal(19,4)", rows, money.format_amount("a")
    ) == [(s,) for s in cases.values()]


def test_descriptions_split_on_first_occurrence_of_each_delimiter(spark):
    cases = {
        "FREIGHT - 2 CBM @ USD 50/CBM": ("FREIGHT ", "2 CBM", "USD 50"),
        "HANDLING": ("HANDLING", None, None),
        "B/L FEE - 1 @ 50/BL": ("B/L FEE ", "1", None),
        "X-RAY - 3 @ 9/PC": ("X", "RAY - 3", "9"),
        "A-@/": ("A", None, None),
        "A- @ /": ("A", "", ""),
        "FEE @ 5/KG - MIN": ("FEE @ 5/KG ", None, "5"),
        "運賃🚢 -\t2\n@ 3 /": ("運賃🚢 ", "\t2\n", "3"),
        "x" * 30000 + "-1@2/": ("x" * 30000, "1", "2"),
        "": ("", None, None),
        None: (None, None, None),
    }
    expressions = (
        text.extract_item_name("d"),
        text.extract_quantity("d"),
        text.extract_unit_price("d"),
    )
    assert evaluate_expressions(
        spark, "d string", [(d,) for d in cases], *expressions
    ) == list(cases.values())


def test_extract_first_number(spark):
    cases = {
        "USD 1,050.00": 1050,
        "-3 x 4": 3,
        "7, or 8": 7,
        "5.": 5,
        "x\n1,,2,.5.7": Decimal("12.5"),
        "12345678901.5 or 3": None,
        ".25": 25,
        "9,999,999,999.9999": Decimal("9999999999.9999"),
        "00000000001": None,
        "1.00000": None,
        "１２": None,
        "": None,
    }
    actual = evaluate_expressions(
        spark, "t string", [(t,) for t in cases], text.extract_first_number("t")
    )
    assert actual == [(number,) for number in cases.values()]


def test_normalization_uppercases_only_ascii_letters(spark):
    expressions = (
        text.normalize_invoice_number("t"),
        text.normalize_company_name("t"),
        text.normalize_code("t"),
    )
    assert evaluate_expressions(
        spark, "t string", [(" straße-0é, a.b\t ",), (None,)], *expressions
    ) == [
        ("STRAE0AB", "STRAßE-0éAB\t", " STRAßE-0é, A.B\t"),
        (None, None, None),
    ]


def test_trade_direction(spark):
    routes = [
        ("JP", "JPTYO", "JPOSA"),
        ("JP", "JPTYO", None),
        ("JP", "MYPKG", "JPTYO"),
        ("JP", None, "jptyo"),
    ]
    actual = evaluate_expressions(
        spark,
        "c string, o string, d string",
        [*routes, (None, None, None)],
        trade_direction("c", "o", "d"),
    )
    assert actual == [("DOM",), ("EXP",), ("IMP",), ("CROSS",), ("CROSS",)]


def test_timestamps_ignore_session_time_zone_dst(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    before_gap = dates.timestamp_lit("2024-03-31 01:30")
    in_gap = dates.timestamp_lit(datetime(2024, 3, 31, 2, 30, 59))
    expressions = (
        dates.minutes_between(before_gap, in_gap),
        dates.minutes_between(in_gap, before_gap),
        dates.week_start(in_gap),
    )
    assert tuple(spark.range(1).select(*expressions).first()) == (
        60,
        -60,
        date(2024, 3, 25),
    )


def test_timestamp_lit_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError, match="without a zone"):
        dates.timestamp_lit(datetime(2024, 1, 1, tzinfo=UTC))
