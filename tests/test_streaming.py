"""Tests for the streaming jobs under restarts, replayed micro-batches and out-of-order data."""

import os
import random
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quaybook import Tables
from quaybook.plain_sql import load_statement
from quaybook.plans.audit.numbering import (
    INVOICE_IDENTITY_KEYS,
    duplicate_payable_invoices,
)
from quaybook.sources import files
from quaybook.sources.versioned import VersionedTable
from quaybook.streaming import job_costing, ledger, runner
from quaybook.streaming.runner import StreamConfig, read_file_stream
from tests.faults import fail_on_call
from tests.rows import COMPANY, JOB, charge, document, line, shipment
from tests.scans import generate_shipment_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    connect_duckdb,
    make_tables,
    values,
)

DOCUMENTS = "acc_transaction_header"
LINES = "acc_transaction_lines"


def write_half_to_inbox(
    source_dir: Path, inbox_dir: Path, table_name: str, half: int
) -> None:
    """Write one half (0 or 1) of a seeded random split of the table's rows to its streaming input directory."""
    table = pq.read_table(source_dir / f"{table_name}.parquet")
    shuffled_indices = random.Random(table_name).sample(range(len(table)), len(table))
    (inbox_dir / table_name).mkdir(exist_ok=True)
    pq.write_table(
        table.take(shuffled_indices[half::2]),
        inbox_dir / table_name / f"{half}.parquet",
    )


def process_available_files(
    spark, start_query, inbox_dir: Path, table_names, config: StreamConfig
) -> None:
    start_query(
        *(read_file_stream(spark, inbox_dir / name, name) for name in table_names),
        config,
    ).awaitTermination()


@pytest.mark.parametrize(
    "job, start, names, keys",
    [
        (
            "stream_daily_posting_counts",
            ledger.start_posting_counts,
            [DOCUMENTS],
            ledger.POSTING_DAY_KEYS,
        ),
        (
            "stream_document_totals",
            ledger.start_document_totals,
            [DOCUMENTS, LINES],
            ledger.DOCUMENT_KEYS,
        ),
        (
            "stream_current_job_rates",
            job_costing.start_current_job_rates,
            ["job_ex_rate"],
            job_costing.JOB_CURRENCY_KEYS,
        ),
        (
            "stream_shipment_totals",
            job_costing.start_shipment_totals,
            ["job_charge"],
            job_costing.SHIPMENT_COMPANY_KEYS,
        ),
    ],
)
def test_recovers_from_failure_before_or_after_commit(
    spark, scrambled_folder, tmp_path, monkeypatch, job, start, names, keys
):
    if start is job_costing.start_shipment_totals:
        start = partial(start, Tables.from_folder(spark, scrambled_folder))
    config = StreamConfig(f"{tmp_path}/job", state_partitions=2)
    for half, after_commit in enumerate((False, True)):
        for name in names:
            write_half_to_inbox(scrambled_folder, tmp_path, name, half)
        fail_on_call(monkeypatch, files, "create_text", 1, after=after_commit)
        with pytest.raises(StreamingQueryException):
            process_available_files(spark, start, tmp_path, names, config)
        process_available_files(spark, start, tmp_path, names, config)
    assert_matches_sql(
        config.table(spark, keys).current(),
        connect_duckdb(scrambled_folder),
        load_statement(job),
    )


def test_export_is_idempotent_when_batch_is_replayed(spark, scrambled_folder, tmp_path):
    start_query = partial(
        ledger.start_receivables_export,
        Tables.from_folder(spark, scrambled_folder),
        "MY1",
    )
    config = StreamConfig(f"{tmp_path}/job")
    write_half_to_inbox(scrambled_folder, tmp_path, LINES, 0)
    process_available_files(spark, start_query, tmp_path, [LINES], config)
    # Delete the checkpoint's commit log to simulate a crash just before the first micro-batch completed.
    for commit_file in (tmp_path / "job" / "progress" / "commits").iterdir():
        commit_file.unlink()
    write_half_to_inbox(scrambled_folder, tmp_path, LINES, 1)
    process_available_files(spark, start_query, tmp_path, [LINES], config)
    exported_df = ledger.read_exported_receivables(spark, config)
    assert_matches_sql(
        exported_df,
        connect_duckdb(scrambled_folder),
        load_statement("stream_ar_export"),
    )


def test_running_export_buffers_line_until_its_document_arrives(spark, tmp_path):
    documents = [document(1, "AR"), document(2, "AP")]

    def load_table(name):
        return make_tables(
            spark,
            ref_code=[COMPANY],
            job_header=[JOB],
            acc_transaction_header=documents,
        )[name]

    def process_lines(*lines):
        pq.write_table(make_arrow_table(LINES, list(lines)), tmp_path / "landing")
        (tmp_path / "landing").rename(
            tmp_path / "inbox" / f"{lines[0]['al_pk']}.parquet"
        )
        query.processAllAvailable()
        return values(ledger.read_exported_receivables(spark, config), "al_pk")

    (tmp_path / "inbox").mkdir()
    config = StreamConfig(f"{tmp_path}/job", interval="100 milliseconds")
    lines_stream = read_file_stream(spark, tmp_path / "inbox", LINES)
    query = ledger.start_receivables_export(
        Tables(spark, load_table), "MY1", lines_stream, config, refresh_seconds=0
    )
    try:
        assert process_lines(line(1, 1), line(2, 2), line(3, 3), line(4, 4)) == [1]
        documents.append(document(3, "AR"))
        assert process_lines(line(5, 1)) == [1, 3, 5]
    finally:
        query.stop()
    assert values(VersionedTable(spark, config.waiting).read(), "al_pk") == [4]


def test_early_arriving_charges_are_counted_once_job_exists(spark, tmp_path):
    (tmp_path / "job_charge").mkdir()
    config = StreamConfig(f"{tmp_path}/job", state_partitions=1)
    for step, jobs in enumerate([[], [JOB]]):
        tables = make_tables(spark, job_shipment=[shipment(1)], job_header=jobs)
        pq.write_table(
            make_arrow_table("job_charge", [charge(5 + step)]),
            tmp_path / "job_charge" / f"{step}.parquet",
        )
        process_available_files(
            spark,
            partial(job_costing.start_shipment_totals, tables),
            tmp_path,
            ["job_charge"],
            config,
        )
    assert values(job_costing.get_current_shipment_totals(tables, config)) == [
        (1, 100, 2, 11, 11, 0)
    ]


def test_skewed_job_is_preaggregated_to_one_row_per_partition(spark):
    subtotals_pdf = (
        job_costing.compute_job_subtotals(
            generate_shipment_tables(spark, 4000, hot=True).charges
        )
        .toArrow()
        .to_pandas()
    )
    counts_by_job = subtotals_pdf.groupby("jr_jh")["charge_count"]
    assert (counts_by_job.sum().max(), counts_by_job.sum().sum()) == (
        8002,
        16_000,
    ) and counts_by_job.size().max() <= 4


def test_alert_is_emitted_once_in_batch_with_first_duplicate(spark, tmp_path):
    batches = [["ab-1", "TBA", "TBA", "X9", "x 9"], ["AB 1"], ["Ab.1", "X9", "new 1"]]
    expected_alerts = [["X9"], ["AB1", "X9"], ["AB1", "X9"]]
    config = StreamConfig(f"{tmp_path}/job", state_partitions=2)
    (tmp_path / DOCUMENTS).mkdir()
    for step, (invoice_numbers, expected) in enumerate(zip(batches, expected_alerts)):
        rows = [
            document(10 * step + key, "AP", ah_oh=5, ah_transactionnum=number)
            for key, number in enumerate(invoice_numbers)
        ]
        pq.write_table(
            make_arrow_table(DOCUMENTS, rows), tmp_path / DOCUMENTS / f"{step}.parquet"
        )
        process_available_files(
            spark, ledger.start_duplicate_alerts, tmp_path, [DOCUMENTS], config
        )
        assert (
            values(VersionedTable(spark, config.result).read(), "number_key")
            == expected
        )


def test_streaming_alerts_match_batch_audit(spark, data_folder):
    duplicate_groups = {}
    for row in duplicate_payable_invoices(spark, data_folder / "sf0.01").collect():
        duplicate_groups.setdefault(
            tuple(row[name] for name in INVOICE_IDENTITY_KEYS), {row.original_ah_pk}
        ).add(row.ah_pk)
    alerts = values(
        ledger.stream_duplicate_invoice_alerts(spark, data_folder / "sf0.01", batches=5)
    )
    assert [alert[:3] for alert in alerts] == sorted(duplicate_groups)
    assert all(
        first_pk != duplicate_pk
        and {first_pk, duplicate_pk} <= duplicate_groups[tuple(key)]
        for *key, first_pk, duplicate_pk in alerts
    )


def test_multi_file_table_is_replayed_without_staging_copy(
    spark, scrambled_folder, tmp_path, monkeypatch
):
    source_tables = Tables.from_folder(spark, scrambled_folder)
    source_tables.job_rates.repartition(5).write.parquet(
        f"{tmp_path}/job_ex_rate.parquet"
    )
    monkeypatch.delattr(runner, "temporary_path")
    rates_df = job_costing.stream_current_job_rates(spark, tmp_path)
    assert_matches_sql(
        rates_df,
        connect_duckdb(scrambled_folder),
        load_statement("stream_current_job_rates"),
    )


def test_running_query_processes_files_of_any_age_and_preserves_session_config(
    spark, tmp_path
):
    original_conf = spark.conf.getAll
    config = StreamConfig(
        f"{tmp_path}/job", interval="100 milliseconds", state_partitions=1
    )
    (tmp_path / "inbox").mkdir()
    query = ledger.start_posting_counts(
        read_file_stream(spark, tmp_path / "inbox", DOCUMENTS), config
    )
    try:
        assert spark.conf.getAll == original_conf
        for key, day in enumerate(["2024-12-31", "2020-01-01"]):
            pq.write_table(
                make_arrow_table(DOCUMENTS, [document(key, "AP", ah_invoicedate=day)]),
                tmp_path / "landing",
            )
            os.utime(
                tmp_path / "landing", (datetime.fromisoformat(day).timestamp(),) * 2
            )
            (tmp_path / "landing").rename(tmp_path / "inbox" / f"{key}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(
        config.table(spark, ledger.POSTING_DAY_KEYS).current(), "document_count"
    ) == [1, 1]
