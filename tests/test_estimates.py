"""Test the approximate jobs against exact results."""

import itertools
import math
from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from quaybook.plans.network.clusters import similar_organisation_names
from quaybook.plans.sketches import estimates
from tests.rows import line
from tests.support import connect_duckdb, make_tables, values


@pytest.fixture(params=["sample", "scrambled"])
def folder(request, data_folder, scrambled_folder):
    return data_folder / "sf0.1" if request.param == "sample" else scrambled_folder


def test_shipper_counts(spark, folder):
    expected = connect_duckdb(folder).sql("""
        SELECT js_rl_nkorigin[:2], js_rl_nkdestination[:2], period, count(DISTINCT js_pk), count(DISTINCT party.oh_code)
        FROM job_shipment, unnest(parties) AS p(party),
             unnest(['all', year(js_e_dep) || '-Q' || quarter(js_e_dep)]) AS q(period)
        WHERE js_e_dep IS NOT NULL AND party.role = 'CRD' AND party.oh_code IS NOT NULL
        GROUP BY ALL ORDER BY ALL NULLS FIRST""").fetchall()
    actual = values(estimates.approx_lane_shipper_counts(spark, folder))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert all(
        abs(row[4] - exact_row[4]) <= max(1, 0.03 * exact_row[4])
        for row, exact_row in zip(actual, expected)
    )


def test_percentiles(spark, folder):
    groups = (
        connect_duckdb(folder)
        .sql("""
        SELECT al_ac, al_rx_nktransactioncurrency, list_sort(list(abs(al_osamount))) FROM acc_transaction_lines
        WHERE al_osamount IS NOT NULL GROUP BY ALL ORDER BY ALL NULLS FIRST""")
        .fetchall()
    )
    actual = values(estimates.approx_line_amount_percentiles(spark, folder))
    for (*key, count, p50, p90, p99, max_amount), (*expected_key, amounts) in zip(
        actual, groups, strict=True
    ):
        assert (key, count, max_amount) == (
            expected_key,
            len(amounts),
            amounts[-1],
        ) and p50 <= p90 <= p99
        for quantile, estimate in ((0.5, p50), (0.9, p90), (0.99, p99)):
            ranks = range(
                bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_percentiles_preserve_precision_of_large_maximum(spark):
    amounts = [Decimal("999999999999999.9999"), Decimal("123456789012345.6789")]
    lines = [
        line(key, 1, al_ac=key, al_osamount=-amount)
        for key, amount in enumerate(amounts)
    ]
    result_df = estimates.approx_line_amount_percentiles(
        spark, make_tables(spark, acc_transaction_lines=lines)
    )
    assert values(result_df, "p50") == sorted(amounts)


def test_percentiles_of_large_amounts_are_exact_input_values(spark):
    amounts = [
        *map(
            Decimal, ("1234567890123.4567", "2234567890123.4569", "9234567890123.4561")
        )
    ]
    lines = [line(key, 1, al_osamount=amount) for key, amount in enumerate(amounts)]
    result_df = estimates.approx_line_amount_percentiles(
        spark, make_tables(spark, acc_transaction_lines=lines)
    )
    assert values(result_df, "p50", "p90") == [(amounts[1], amounts[2])]


def test_frequent_texts(spark, folder):
    expected = connect_duckdb(folder).sql("""
        SELECT al_desc, count(*) FROM acc_transaction_lines WHERE al_desc IS NOT NULL GROUP BY al_desc
        QUALIFY count(*) * 200 >= sum(count(*)) OVER () ORDER BY al_desc""").fetchall()
    assert values(estimates.approx_frequent_line_texts(spark, folder)) == expected


def test_finds_text_at_frequency_threshold_among_many_rare_values(spark):
    texts = (
        [""] * 20 + ["nearly"] * 19 + [f"rare {i}" for i in range(3961)] + [None] * 500
    )
    tables = make_tables(
        spark,
        acc_transaction_lines=[
            line(key, 1, al_desc=text) for key, text in enumerate(texts)
        ],
    )
    assert values(estimates.approx_frequent_line_texts(spark, tables)) == [("", 20)]


def test_similar_names(spark, folder):
    names = connect_duckdb(folder).sql("""
        SELECT oh_pk, translate(oh_fullname, 'abcdefghijklmnopqrstuvwxyz .,', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS name
        FROM org_header WHERE length(name) >= 3 ORDER BY oh_pk""").fetchall()
    trigrams = [
        (key, name, {name[i : i + 3] for i in range(len(name) - 2)})
        for key, name in names
    ]
    exact_matches, fuzzy_matches = set(), set()
    for (left_key, left_name, left_grams), (
        right_key,
        right_name,
        right_grams,
    ) in itertools.combinations(trigrams, 2):
        overlap = len(left_grams & right_grams)
        if (jaccard := overlap / (len(left_grams) + len(right_grams) - overlap)) >= 0.8:
            (exact_matches if left_name == right_name else fuzzy_matches).add(
                (left_key, right_key, jaccard)
            )
    actual = values(similar_organisation_names(spark, folder))
    assert (
        len(actual) == len(set(actual))
        and exact_matches <= set(actual) <= exact_matches | fuzzy_matches
    )
    assert len(fuzzy_matches - set(actual)) <= math.ceil(0.02 * len(fuzzy_matches))
