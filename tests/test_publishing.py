"""Test the publishing jobs under reruns, partial runs and mid-run failures."""

import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quaybook import Tables
from quaybook.plans.ledger.extracts import PAYABLES, ap_master_extract
from quaybook.plans.publishing import monthly_files
from quaybook.plans.publishing.backfill import SheetBackfill
from quaybook.plans.publishing.monthly_files import (
    REJECTS,
    ControlTotalError,
    MonthlyExport,
)
from quaybook.plans.publishing.payables_store import PayablesStore
from quaybook.sources import files
from quaybook.sources.versioned import VersionedTable
from tests.faults import InjectedFailure, fail_on_call
from tests.rows import (
    COMPANY,
    JOB,
    charge,
    charge_code,
    document,
    job,
    line,
    map_rule,
    shipment,
)
from tests.support import assert_same_rows, make_tables, values


def make_ledger_tables(spark, rules, lines, documents=(1, 2, 3)):
    invoice_dates = {1: "2024-01-05", 2: "2024-02-05", 3: None, 4: "2024-03-01"}
    return make_tables(
        spark,
        ref_code=[COMPANY, charge_code(30, "FRT"), charge_code(31, "DOC"), *rules],
        job_header=[JOB],
        acc_transaction_header=[
            document(key, "AP", ah_invoicedate=invoice_dates[key]) for key in documents
        ],
        acc_transaction_lines=[
            line(key, document_key, al_ac=code, al_lineamount=key)
            for key, document_key, code in lines
        ],
    )


def test_export_files_match_extract_and_are_sorted_by_job(
    spark, scrambled_folder, tmp_path
):
    export = MonthlyExport(spark, tmp_path / "out", PAYABLES, "MY1")
    written_df = export.export(Tables.from_folder(spark, scrambled_folder))
    extract_df = ap_master_extract(spark, scrambled_folder)
    assert_same_rows(written_df.select(*extract_df.columns), extract_df)
    assert len(export.folders()) > 12
    for folder in export.folders().values():
        (path,) = Path(folder).glob("*.csv")
        with path.open(newline="", encoding="utf-8") as file:
            records = list(csv.DictReader(file))
        assert list(records[0]) == extract_df.columns
        assert [record["job_num"] for record in records] == sorted(
            record["job_num"] for record in records
        )
        assert all(record["charge_mapped_code"] != "ERROR" for record in records)


def test_reexport_overwrites_files_and_rejects_for_selected_month_only(spark, tmp_path):
    lines = [(1, 1, 30), (2, 1, 31), (3, 2, 30), (4, 2, 31)]
    export = MonthlyExport(spark, tmp_path / "out", PAYABLES, "MY1")
    export.export(make_ledger_tables(spark, [map_rule(40, "FRT")], lines))
    february_files = set(Path(export.folders()["2024-02"]).iterdir())
    written_df = export.export(
        make_ledger_tables(spark, [map_rule(40, "%")], lines), months=["2024-01"]
    )
    assert values(written_df, "invoice_month", "outcome", "local_amount") == [
        ("2024-01", "sent", 1),
        ("2024-01", "sent", 2),
        ("2024-02", "rejects", 4),
        ("2024-02", "sent", 3),
        ("unknown", "rejects", None),
    ]
    assert set(Path(export.folders()["2024-02"]).iterdir()) == february_files
    assert "2024-01" not in export.folders(REJECTS)
    assert read_published_amounts(tmp_path / "out") == [
        "",
        "1.0000",
        "2.0000",
        "3.0000",
        "4.0000",
    ]


def read_published_amounts(root: Path) -> list[str]:
    """Return the sorted local amounts a downstream import would find by listing the CSV files under `root`."""
    return sorted(
        row["local_amount"]
        for path in root.rglob("*.csv")
        for row in csv.DictReader(path.open())
    )


def test_published_files_stay_consistent_after_rerun_other_company_and_control_total_failure(
    spark, tmp_path, monkeypatch
):
    tables = make_ledger_tables(
        spark, [map_rule(40, "FRT")], [(1, 1, 30), (2, 2, 31)], documents=(1, 2)
    )
    root = tmp_path / "out"
    for company in ("MY1", "MY1", "MY2"):
        MonthlyExport(spark, root, PAYABLES, company).export(tables)
        assert read_published_amounts(root) == ["1.0000", "2.0000"]
    published_paths = set(root.rglob("*"))
    original_write = monthly_files._write_months
    monkeypatch.setattr(
        monthly_files,
        "_write_months",
        lambda df, output_dir: original_write(df.limit(1), output_dir),
    )
    with pytest.raises(ControlTotalError):
        MonthlyExport(spark, root, PAYABLES, "MY1").export(tables)
    assert set(root.rglob("*")) == published_paths


def test_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    initial_tables = make_ledger_tables(
        spark, [map_rule(40, "FRT")], [(1, 1, 30), (2, 1, 31)]
    )
    lines = [(1, 1, 30), (2, 1, 31), (3, 2, 30)]
    updated_tables = make_ledger_tables(
        spark, [map_rule(40, "FRT"), map_rule(41, "D%")], lines, documents=(1, 2, 3, 4)
    )
    incoming_df = updated_tables.documents.filter(F.col("ah_pk") > 1)
    PayablesStore(spark, tmp_path).rebuild(initial_tables)
    rows_before = values(PayablesStore(spark, tmp_path).rows())

    fail_on_call(monkeypatch, files, "create_text", 1)
    with pytest.raises(InjectedFailure):
        PayablesStore(spark, tmp_path).merge(updated_tables, incoming_df)
    assert values(PayablesStore(spark, tmp_path).rows()) == rows_before

    for _ in range(2):
        store = PayablesStore(spark, tmp_path)
        store.merge(updated_tables, incoming_df)
        assert values(
            store.rows(), "ah_pk", "al_pk", "charge_mapped_code", "merge_action"
        ) == [
            (1, 1, "AP-40", "unchanged"),
            (1, 2, "AP-41", "updated"),
            (2, 3, "AP-40", "inserted"),
            (3, None, "ERROR", "unchanged"),
            (4, None, "ERROR", "inserted"),
        ]
    assert_same_rows(
        store.rows().drop("ah_pk", "al_pk", "merge_action"),
        ap_master_extract(spark, updated_tables),
    )


def test_resumed_backfill_uses_current_source_charges(spark, tmp_path):
    def make_snapshot(may_charge_count):
        shipments = [
            shipment(0, js_e_dep="2023-11-05"),
            shipment(1, js_e_dep="2024-05-05"),
        ]
        charges = [charge(5, jr_jh=key) for key in [0] + [1] * may_charge_count]
        return make_tables(
            spark,
            job_shipment=shipments,
            job_header=[job(0, 0), job(1, 1)],
            job_charge=charges,
        )

    SheetBackfill(spark, tmp_path).run(make_snapshot(1), before="2024-01")
    SheetBackfill(spark, tmp_path).run(make_snapshot(3))
    assert (
        values(SheetBackfill(spark, tmp_path).rows(), "departure_month")
        == ["2023-11"] + ["2024-05"] * 3
    )


def test_backfill_does_not_broadcast_monthly_data(spark, tmp_path, monkeypatch):
    plans, original_append = [], VersionedTable.append

    def spy_append(table, df, **metadata):
        assert len(df.collect()) == 1
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_append(table, df, **metadata)

    monkeypatch.setattr(VersionedTable, "append", spy_append)
    tables = make_tables(
        spark, job_shipment=[shipment(1)], job_header=[JOB], job_charge=[charge(5)]
    )
    SheetBackfill(spark, tmp_path).run(tables)
    assert len(plans) == 1 and "Broadcast" not in plans[0]
