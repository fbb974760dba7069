"""Test model accuracy on held-out data and model behaviour with insufficient training data."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from quaybook import Tables
from quaybook.models.anomalies import unusual_payable_scores
from quaybook.models.coding import (
    charge_group_classifier,
    export_code_suggestions,
    load_charge_group_model,
    predict_charge_groups,
)
from quaybook.models.forecast import lane_volume_forecast, forecast_network_volume
from quaybook.models.freight_cost import shipment_cost_estimate
from quaybook.models.late_arrivals import late_arrival_risk
from quaybook.plans.ledger.export_codes import export_codes
from tests.rows import (
    COMPANY,
    charge,
    charge_code,
    document,
    job,
    job_rate,
    leg,
    line,
    map_rule,
    shipment,
)
from tests.support import connect_duckdb, make_dataframe, make_tables, values


@pytest.fixture(scope="module", autouse=True)
def session_that_cannot_be_sent_to_tasks(spark):
    """Make the session non-serializable by observing a metric, so that no model can rely on serializing it."""
    spark.range(1).observe(Observation(), F.count("*")).collect()


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_classifier_beats_majority_class_baseline_and_can_be_retrained(
    spark, data_folder, tmp_path
):
    charge_group_classifier(
        spark,
        data_folder / "sf0.001",
        cutoff="2023-02-01",
        model_folder=tmp_path / "model",
    )
    scored = charge_group_classifier(
        spark, data_folder / "sf0.01", model_folder=tmp_path / "model"
    ).toPandas()
    assert (
        scored.predicted_group.notna().all() and scored.confidence.between(0, 1).all()
    )
    labelled = scored[scored.actual_group.notna()]
    assert (labelled.predicted_group != labelled.actual_group).sum() <= (
        labelled.actual_group != "FRT"
    ).sum() / 3

    new_lines_df = make_dataframe(
        spark, "al_desc string", [("Customs clearance - 2 @ 40/ENTRY",)]
    )
    assert len(list(tmp_path.glob("model/model-*"))) == 2
    model = load_charge_group_model(spark, tmp_path / "model")
    assert values(predict_charge_groups(model, new_lines_df), "predicted_group") == [
        "BRK"
    ]


@pytest.mark.parametrize(
    "cutoff, scored, answer",
    [("2024-07-01", [2, 3, 4], "FRT"), ("2020-01-01", [1, 2, 3, 4], None)],
)
def test_classifier_predicts_only_groups_seen_in_training(
    spark, cutoff, scored, answer
):
    tables = make_tables(
        spark,
        ref_code=[charge_code(30, "FRT", "FRT"), charge_code(31, "CUS", "BRK")],
        acc_transaction_header=[
            document(1, "AP", ah_invoicedate="2024-06-30"),
            document(2, "AP", ah_invoicedate="2024-07-01"),
        ],
        acc_transaction_lines=[
            line(1, 1, al_ac=30),
            line(2, 2, al_ac=31, al_desc="x"),
            line(3, 1),
            line(4, None, al_ac=31),
        ],
    )
    predictions_df = charge_group_classifier(spark, tables, cutoff)
    assert values(predictions_df, "al_pk", "predicted_group") == [
        (key, answer) for key in scored
    ]


@pytest.mark.parametrize("size, allowed", [("sf0.01", 0.95), ("sf0.1", 0.75)])
def test_cost_estimate_beats_training_median_baseline(
    spark, data_folder, size, allowed
):
    ((median,),) = connect_duckdb(data_folder / size).sql("""
        SELECT median(cost)::DOUBLE FROM (
            SELECT sum(jr_localcostamt) AS cost
            FROM job_charge JOIN job_header ON jh_pk = jr_jh JOIN job_shipment ON js_pk = jh_parentid
            WHERE jr_ac IN (SELECT ref_pk FROM ref_code WHERE ac_chargegroup = 'FRT')
              AND jr_gc IN (SELECT ref_pk FROM ref_code WHERE gc_code = 'MY1') AND js_e_dep < '2024-07-01'
            GROUP BY js_pk HAVING cost > 0)""").fetchall()
    scored = shipment_cost_estimate(spark, data_folder / size).toPandas()
    actual = scored.actual_cost.astype(float)
    assert (
        np.log(scored.predicted_cost / actual).abs().mean()
        <= allowed * np.log(median / actual).abs().mean()
    )


@pytest.mark.parametrize(
    "cutoff, estimates",
    [("2024-07-01", [pytest.approx(50)]), ("2020-01-01", [None, None])],
)
def test_cost_estimate_with_one_or_no_training_shipments(spark, cutoff, estimates):
    tables = make_tables(
        spark,
        ref_code=[COMPANY, charge_code(30, "FRT", "FRT")],
        job_shipment=[
            shipment(1, js_e_dep="2024-01-01"),
            shipment(2, js_e_dep="2024-08-01", js_transportmode="NEW"),
        ],
        job_header=[job(1, 1), job(2, 2)],
        job_charge=[charge(50, jr_ac=30), charge(9000, jr_ac=30, jr_jh=2)],
    )
    assert (
        values(shipment_cost_estimate(spark, tables, cutoff=cutoff), "predicted_cost")
        == estimates
    )


@pytest.mark.parametrize("size, needed", [("sf0.01", 0.6), ("sf0.1", 0.7)])
def test_late_arrival_risk_meets_minimum_auc(spark, data_folder, size, needed):
    scored = late_arrival_risk(spark, data_folder / size).toPandas()
    assert scored.risk.between(0, 1).all()
    labelled = scored[scored.was_late.notna()]
    assert roc_auc(labelled.risk, labelled.was_late.astype(bool)) >= needed


def test_late_arrival_risk_without_positive_training_examples(spark):
    def make_leg(scheduled_date, actual_arrival):
        return leg(
            1, jw_etd=scheduled_date, jw_eta=scheduled_date, jw_ata=actual_arrival
        )

    legs = [
        make_leg("2024-01-01", "2024-01-02"),
        None,
        make_leg("2024-06-30", "2024-07-09"),
    ]
    legs += [
        make_leg("2024-07-01", "2024-07-02 00:00:01"),
        make_leg("2024-07-01", None),
    ]
    risks_df = late_arrival_risk(
        spark, make_tables(spark, job_consol=[dict(jk_pk=1, legs=legs)])
    )
    assert values(risks_df) == [(1, 4, True, 1 / 3), (1, 5, None, 1 / 3)]


def test_forecast_beats_seasonal_naive_baseline(spark, data_folder):
    weekly_counts = connect_duckdb(data_folder / "sf0.1").sql("""
        SELECT (js_rl_nkorigin[:2], js_rl_nkdestination[:2], date_trunc('week', js_e_dep)::DATE), count(*)
        FROM job_shipment WHERE NOT js_iscancelled GROUP BY ALL""")
    counts = dict(weekly_counts.fetchall())
    rows = values(lane_volume_forecast(spark, data_folder / "sf0.1"))
    lanes = {key[:2] for key in counts if None not in key and key[2] < rows[0][2]}
    assert len(rows) == 13 * len(lanes) and {row[:2] for row in rows} == lanes
    assert all(
        actual == counts.get(tuple(key), 0) and forecast >= 0
        for *key, actual, forecast in rows
    )
    year = pd.Timedelta(weeks=52)
    baseline_sse = sum(
        (counts.get((*lane, week - year), 0) - actual) ** 2
        for *lane, week, actual, _ in rows
    )
    assert (
        sum((forecast - actual) ** 2 for *_, actual, forecast in rows)
        <= 0.8 * baseline_sse
    )


def test_forecast_with_short_or_very_old_history(spark):
    departures = [("MYPKG", "2024-09-29 23:59")] * 26 + [
        ("JPTYO", "1900-01-01"),
        ("USLAX", "2024-09-30"),
    ]
    shipments = [
        shipment(key, js_rl_nkorigin=origin, js_rl_nkdestination="SGSIN", js_e_dep=day)
        for key, (origin, day) in enumerate(departures)
    ]
    forecast_df = lane_volume_forecast(
        spark, make_tables(spark, job_shipment=shipments)
    )
    expected = [("JP", pytest.approx(0))] * 13 + [("MY", pytest.approx(2))] * 13
    assert values(forecast_df, "origin_country", "forecast") == expected


def test_forecast_is_robust_to_one_extra_shipment_at_any_growth_rate():
    weeks = np.arange(-156.0, 0)
    for recent_volume in range(5, 100):
        counts = np.where(weeks < -26, 20.0, recent_volume)
        perturbed = counts + (weeks == -3)
        assert forecast_network_volume(weeks, perturbed) == pytest.approx(
            forecast_network_volume(weeks, counts), rel=0.02
        )


def test_forecast_uses_seasonality_from_earlier_years():
    weeks = np.arange(-208.0, 0)
    seasonal_counts = np.where((weeks % 52 < 13) & (weeks < -104), 900.0, 300.0)
    assert (
        forecast_network_volume(weeks, seasonal_counts).mean()
        > 1.1 * forecast_network_volume(weeks, np.full(208, 300.0)).mean()
    )


def test_injected_anomalies_score_highest_with_correct_reasons(spark):
    rng = random.Random(3)
    normal = [
        dict(amount=rng.uniform(90, 110), code=30, rate=rng.uniform(4.4, 4.5), lag=3)
        for _ in range(200)
    ]
    anomalies = {
        "amount": dict(amount=10000),
        "code": dict(code=31),
        "rate": dict(rate=45),
        "timing": dict(lag=200),
    }
    invoices = list(
        enumerate([normal[0] | overrides for overrides in anomalies.values()] + normal)
    )
    invoice_date = pd.Timestamp("2024-01-01")
    tables = make_tables(
        spark,
        job_header=[job(key, None) for key, _ in invoices],
        job_ex_rate=[
            job_rate(key, "USD", round(invoice["rate"], 4), jf_jh=key)
            for key, invoice in invoices
        ],
        acc_transaction_lines=[
            line(
                key,
                key,
                "USD",
                al_ac=invoice["code"],
                al_lineamount=-round(invoice["amount"]),
            )
            for key, invoice in invoices
        ],
        acc_transaction_header=[document(999, "AP", ah_gc=None, ah_jh=None)]
        + [
            document(
                key,
                "AP",
                ah_jh=key,
                ah_oh=5,
                ah_invoicedate=invoice_date,
                ah_postdate=invoice_date + pd.Timedelta(days=invoice["lag"]),
            )
            for key, invoice in invoices
        ],
    )
    scores = sorted(
        unusual_payable_scores(spark, tables).collect(), key=lambda row: -row.score
    )
    assert len(scores) == len(invoices) + 1
    assert {row.ah_pk: row.main_reason for row in scores[:4]} == dict(
        enumerate(anomalies)
    )
    assert scores[3].score > 3 * scores[4].score
    assert (scores[-1].ah_pk, scores[-1].score, scores[-1].main_reason) == (
        999,
        0,
        None,
    )


def test_suggestions_recover_held_out_export_codes(spark, data_folder):
    """Map each charge code family to one export code, then mask some members' codes and hold out their rules."""
    tables = Tables.from_folder(spark, data_folder / "sf0.01")
    code = F.col("ac_code")
    family = F.substring("ac_code", 1, 3)
    is_held_out = code.rlike(r"\A[A-Z]{3}[1A]\z")
    expected_codes = dict(
        values(tables.charge_codes.where(is_held_out).select("ac_pk", family))
    )
    codes_df = tables["ref_code"].where(F.col("ref_kind") == "CHARGE")
    rule_columns = dict(
        ref_pk=-F.col("ref_pk"),
        ref_kind=F.lit("MAP"),
        prefix=code,
        ap_code=family,
        ar_code=family,
    )
    masked_df = codes_df.withColumn(
        "ac_code", F.when(is_held_out, "???").otherwise(code)
    )
    rules_df = codes_df.where(~is_held_out).withColumns(rule_columns)
    suggestions_df = export_code_suggestions(
        spark, tables.replace(ref_code=masked_df.union(rules_df))
    )
    top_suggestions = [
        row
        for row in suggestions_df.collect()
        if row.position == 1 and row.ac_pk in expected_codes
    ]
    assert len(top_suggestions) == 2 * len(expected_codes)
    hits = [
        row.suggested_code == expected_codes[row.ac_pk]
        for row in top_suggestions
        if row.line_count >= 3
    ]
    assert len(hits) > 40 and np.mean(hits) >= 0.9


def test_suggestions_recover_rules_held_out_from_real_mapping(spark, data_folder):
    """Hold out a third of the charge codes in the sample's second mapping, where charge codes share export codes."""
    tables = Tables.from_folder(spark, data_folder / "sf0.01")
    codes_df = tables["ref_code"].where(F.col("ref_kind") == "CHARGE")

    def with_rules(rules_df):
        mapping_df = rules_df.toDF("ref_pk", "prefix", "ap_code", "ar_code").withColumn(
            "ref_kind", F.lit("MAP")
        )
        return tables.replace(
            ref_code=codes_df.unionByName(mapping_df, allowMissingColumns=True)
        )

    export_map_df = spark.read.parquet(
        str(data_folder / "sf0.01" / "ref_export_map.parquet")
    )
    mapped = values(
        export_codes(with_rules(export_map_df)),
        "al_ac",
        "ac_code",
        "ap_code",
        "ar_code",
    )
    held_out = {
        (ledger, row[0]): code
        for row in mapped[::3]
        for ledger, code in zip(("AP", "AR"), row[2:])
        if code
    }
    train_df = make_dataframe(
        spark,
        "key long, code string, ap string, ar string",
        mapped[1::3] + mapped[2::3],
    )
    top_suggestions = values(
        export_code_suggestions(spark, with_rules(train_df), 1),
        "ledger",
        "ac_pk",
        "suggested_code",
    )
    hits = [
        code == held_out[ledger, key]
        for ledger, key, code in top_suggestions
        if (ledger, key) in held_out
    ]
    assert len(hits) > 50 and np.mean(hits) >= 0.75


def test_suggestions_for_unused_code_and_ledger_without_rules(spark):
    codes = [
        charge_code(1, "FRT", "FRT"),
        charge_code(2, "CUS", "BRK"),
        charge_code(3, "EDI", "BRK"),
    ]
    rules = [map_rule(40, "F%"), map_rule(41, "C%")]
    suggestions_df = export_code_suggestions(
        spark, make_tables(spark, ref_code=codes + rules)
    )
    assert values(
        suggestions_df, "ledger", "charge_code", "suggested_code", "line_count"
    ) == [
        ("AP", "EDI", "AP-41", 0),
        ("AR", "CUS", None, 0),
        ("AR", "EDI", None, 0),
        ("AR", "FRT", None, 0),
    ]


@pytest.mark.parametrize(
    "model, output",
    [
        (charge_group_classifier, "confidence"),
        (shipment_cost_estimate, "predicted_cost"),
        (late_arrival_risk, "risk"),
        (lane_volume_forecast, "forecast"),
        (unusual_payable_scores, "score"),
        (export_code_suggestions, "vote_share"),
    ],
)
def test_predictions_are_finite_and_non_negative_on_scrambled_tables(
    spark, scrambled_folder, model, output
):
    predictions = np.array(values(model(spark, scrambled_folder), output), float)
    assert (
        len(predictions) and np.isfinite(predictions).all() and (predictions >= 0).all()
    )
