"""Tests for reports, streams, audit sampling and ingestion on tables with UUID keys."""

from uuid import UUID

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from quaybook import Tables
from quaybook.cli import main
from quaybook.functions.keys import guid_order
from quaybook.plans.audit.sampling import monetary_unit_audit_sample
from quaybook.plans.ledger.extracts import PAYABLES, RECEIVABLES, build_ledger_extract
from quaybook.plans.publishing.lookup_indexes import charge_sheet_from_indexes
from quaybook.plans.publishing.restatement import export_restatement
from quaybook.sources.line_dumps import LINES_SCHEMA, LineIngestor
from quaybook.sources.schemas import KEY, SCHEMAS, TEXT, get_declared_schema
from quaybook.streaming import ledger as ledger_streams
from quaybook.streaming.job_costing import (
    stream_current_job_rates,
    stream_shipment_totals,
)
from tests.rows import COMPANY, JOB, charge, document, job_rate, line, shipment
from tests.support import make_arrow_table, assert_same_rows, make_dataframe, values


def convert_keys_to_uuids(value, data_type):
    """Recursively convert integer keys to UUID strings, preserving their sort order."""
    if isinstance(value, dict):
        return {
            name: convert_keys_to_uuids(field, data_type[name].dataType)
            for name, field in value.items()
        }
    if isinstance(value, list):
        return [
            convert_keys_to_uuids(element, data_type.elementType) for element in value
        ]
    return str(UUID(int=value)) if data_type == KEY and value is not None else value


@pytest.fixture(scope="module")
def both(spark, data_folder, tmp_path_factory):
    source_dir = data_folder / "sf0.001"
    uuid_dir = tmp_path_factory.mktemp("uuids")
    for name, schema in SCHEMAS.items():
        rows = [
            convert_keys_to_uuids(row, schema)
            for row in pq.read_table(source_dir / f"{name}.parquet").to_pylist()
        ]
        table = pa.Table.from_pylist(
            rows, to_arrow_schema(get_declared_schema(name, TEXT))
        )
        pq.write_table(table, uuid_dir / f"{name}.parquet")
    return Tables.from_folder(spark, source_dir), Tables.from_folder(
        spark, uuid_dir, check=True, key_type=TEXT
    )


@pytest.mark.parametrize(
    "ledger", [PAYABLES, RECEIVABLES], ids=lambda ledger: ledger.code
)
def test_ledger_extracts_match_across_key_types(both, ledger):
    int_tables, uuid_tables = both
    company_pk = int_tables.companies.where("gc_code = 'MY1'").first().gc_pk
    assert_same_rows(
        build_ledger_extract(uuid_tables, ledger, UUID(int=company_pk)),
        build_ledger_extract(int_tables, ledger, company_pk),
    )


@pytest.mark.parametrize(
    "job, keys",
    [
        (monetary_unit_audit_sample, "al_pk ah_gc"),
        (export_restatement, "ah_pk al_pk"),
        (charge_sheet_from_indexes, ""),
        (stream_shipment_totals, "js_pk jr_gc"),
        (stream_current_job_rates, "jf_jh first_jf_pk last_jf_pk"),
        (ledger_streams.stream_document_totals, "ah_pk"),
        (ledger_streams.stream_daily_posting_counts, "ah_gc"),
        (ledger_streams.stream_ar_export, "al_pk"),
        (
            ledger_streams.stream_duplicate_invoice_alerts,
            "ah_gc ah_oh seen_ah_pk repeat_ah_pk",
        ),
    ],
)
def test_job_outputs_match_except_for_key_columns(spark, both, job, keys):
    expected_df, actual_df = (job(spark, tables).drop(*keys.split()) for tables in both)
    assert not actual_df.isEmpty()
    assert_same_rows(actual_df, expected_df)


def test_ingestor_loads_guids_and_quarantines_invalid_keys(spark, tmp_path):
    guid = str(UUID(int=0xABC))
    records = [
        dict(al_pk=guid, al_ah=guid.upper()),
        dict(al_pk="7", al_ah=guid),
        dict(al_pk=guid, al_ah=guid[:-1]),
    ]
    rows = [
        LINES_SCHEMA.names,
        *([record.get(name, "") for name in LINES_SCHEMA.names] for record in records),
    ]
    (dump_dir := tmp_path / "dump").mkdir()
    (dump_dir / "lines.csv").write_text("".join(",".join(row) + "\n" for row in rows))
    ingestor = LineIngestor(spark, str(tmp_path / "intake"), TEXT)
    ingestor.ingest(str(dump_dir))
    assert values(ingestor.lines(), "al_pk", "al_ah") == [(guid, guid.upper())]
    assert values(ingestor.quarantine(), "status") == ["bad_key", "bad_key"]


def test_guids_sort_by_last_group_first(spark):
    # Each GUID has one nonzero byte. Positions are listed from least to most significant in GUID sort order.
    guids = [
        str(UUID(int=1 << 8 * (15 - pos)))
        for pos in (0, 1, 2, 3, 4, 5, 6, 7, 9, 8, 15, 14, 13, 12, 11, 10)
    ]
    sorted_df = make_dataframe(
        spark, "key string", [(guid,) for guid in sorted(guids)]
    ).orderBy(guid_order("key"))
    assert [row.key for row in sorted_df.collect()] == guids


@pytest.fixture(scope="module")
def guid_folder(tmp_path_factory):
    """Write GUID-keyed tables with one JPY line and one USD line per document.

    The keys of the two USD rates sort in opposite order as GUIDs and as strings.
    """
    rows_by_table = dict(
        ref_code=[COMPANY | dict(ref_pk=0xABC)],
        job_shipment=[shipment(0xDEF)],
        job_header=[JOB | dict(jh_parentid=0xDEF)],
        job_charge=[charge(7, "SGD", jr_gc=0xABC)],
        job_ex_rate=[job_rate(2, "USD", 4), job_rate(2**62, "USD", 5)],
        acc_transaction_header=[
            document(1, "AP", ah_gc=0xABC),
            document(2, "AR", ah_gc=0xABC),
        ],
        acc_transaction_lines=[
            line(n, n // 2, "JPY" if n % 2 else "USD", al_lineamount=20)
            for n in range(2, 6)
        ],
    )
    guid_dir = tmp_path_factory.mktemp("guids")
    for name, schema in SCHEMAS.items():
        rows = [
            convert_keys_to_uuids(row, schema)
            for row in make_arrow_table(name, rows_by_table.get(name, [])).to_pylist()
        ]
        table = pa.Table.from_pylist(
            rows, to_arrow_schema(get_declared_schema(name, TEXT))
        )
        pq.write_table(table, guid_dir / f"{name}.parquet")
    return guid_dir


def test_streamed_rates_use_guid_sort_order(spark, guid_folder):
    rates_df = stream_current_job_rates(
        spark, Tables.from_folder(spark, guid_folder, key_type=TEXT)
    )
    assert values(rates_df, "first_rate", "last_rate") == [(5, 4)]


COMPANY_ARGS = f"--set company={str(UUID(int=0xABC)).upper()}"
SHIPMENT_ARGS = (
    f"--set shipments={str(UUID(int=0xDEF)).upper()} --set home_currency=SGD"
)
RATE_COLUMNS = "local_amount todays_rate"


@pytest.mark.parametrize(
    "command, columns, expected",
    [
        (
            f"ap_master_extract {COMPANY_ARGS} --set home_currency=JPY",
            RATE_COLUMNS,
            [(4, None), (20, 1)],
        ),
        (
            f"ar_master_extract {COMPANY_ARGS} --set home_currency=JPY --text-order",
            RATE_COLUMNS,
            [(5, None), (20, 1)],
        ),
        (
            f"shipment_charge_sheet {COMPANY_ARGS} {SHIPMENT_ARGS}",
            "cost_sub_total",
            ["7.00"],
        ),
        (
            f"shipment_header_sheet {SHIPMENT_ARGS}",
            "base_rate1_display",
            ["USD : SGD 4.00"],
        ),
    ],
)
def test_cli_accepts_guids_and_home_currency(
    spark, guid_folder, tmp_path, command, columns, expected
):
    main(
        [*command.split(), "--source", str(guid_folder), "--output", f"{tmp_path}/out"]
    )
    assert values(spark.read.parquet(f"{tmp_path}/out"), *columns.split()) == expected
