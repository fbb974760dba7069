"""Lookup indexes match the source tables' results, avoid scanning them, and are never used when stale."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quaybook import IndexedTables, Tables
from quaybook.cli import main
from quaybook.plain_sql import load_statement
from quaybook.plans.publishing.lookup_indexes import update_indexes
from quaybook.plans.sheets.charges import document_numbers
from quaybook.plans.shipments.parties import address_owners, code_owners
from quaybook.sources import files
from quaybook.sources.schemas import SourceError
from quaybook.sources.tables import LINE_DOCUMENTS
from tests.faults import InjectedFailure, fail_on_call
from tests.rows import document, line
from tests.support import make_arrow_table, assert_matches_sql, connect_duckdb, values


def write_source_table(folder, name, rows):
    pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")


@pytest.fixture
def books(spark, tmp_path):
    """Source tables in which two organisations share a code and an address, and line 2 has no matching document."""
    write_source_table(
        tmp_path,
        "org_header",
        [dict(oh_pk=key, oh_code="ACME", addresses=["quay", None]) for key in (7, 8)],
    )
    write_source_table(
        tmp_path, "acc_transaction_header", [document(1, "AP", ah_transactionnum="A-1")]
    )
    write_source_table(tmp_path, "acc_transaction_lines", [line(1, 1), line(2, 99)])
    return Tables.from_folder(spark, tmp_path)


@pytest.fixture(scope="module")
def index_folder(spark, scrambled_folder, tmp_path_factory):
    return update_indexes(
        Tables.from_folder(spark, scrambled_folder), tmp_path_factory.mktemp("indexes")
    ).index_folder


def test_cli_accepts_index_folder(spark, scrambled_folder, index_folder, tmp_path):
    job_name = "shipment_parties"
    output_path = str(tmp_path / "parties")
    main(
        [
            job_name,
            "--source",
            str(scrambled_folder),
            "--indexes",
            index_folder,
            "--output",
            output_path,
        ]
    )
    assert_matches_sql(
        spark.read.parquet(output_path),
        connect_duckdb(scrambled_folder),
        load_statement(job_name),
    )


def test_same_size_file_rewrite_invalidates_only_dependent_index(books, tmp_path):
    indexed = update_indexes(books, tmp_path / "indexes")
    source_file = tmp_path / "acc_transaction_header.parquet"
    assert indexed.outdated() == [] and values(document_numbers(indexed)) == [
        (1, "A-1")
    ]
    original_stat = source_file.stat()
    files_before = set(tmp_path.glob("indexes/*/*/*.parquet"))
    write_source_table(
        tmp_path, "acc_transaction_header", [document(1, "AP", ah_transactionnum="A-2")]
    )
    os.utime(source_file, (original_stat.st_atime, original_stat.st_mtime + 1))
    assert source_file.stat().st_size == original_stat.st_size

    reopened = indexed.reopened()
    assert reopened.outdated() == [LINE_DOCUMENTS] and values(
        document_numbers(reopened)
    ) == [(1, "A-2")]
    assert values(
        update_indexes(indexed, tmp_path / "indexes").index(LINE_DOCUMENTS)
    ) == [(1, 1, "A-2")]
    files_after = set(tmp_path.glob("indexes/*/*/*.parquet"))
    assert files_before < files_after and {
        path.parts[-3] for path in files_after - files_before
    } == {LINE_DOCUMENTS}


def test_owner_index_is_not_reused_for_different_key_order(books, tmp_path):
    indexed = update_indexes(books, tmp_path / "indexes")
    assert values(address_owners(indexed)) == [("quay", 7, "ACME")]
    assert values(code_owners(indexed.reopened(F.negative)), "oh_pk") == [8]


def test_interrupted_update_leaves_no_partial_index_and_can_be_retried(
    books, tmp_path, monkeypatch
):
    fail_on_call(monkeypatch, files, "move", 2)
    with pytest.raises(InjectedFailure):
        update_indexes(books, tmp_path / "indexes")
    assert len(IndexedTables(books, tmp_path / "indexes").outdated()) == 1
    assert update_indexes(books, tmp_path / "indexes").outdated() == []


def test_overridden_tables_do_not_use_indexes(books, tmp_path):
    overrides = dict(org_header=books.organisations.filter("oh_pk = 8"))
    with pytest.raises(SourceError, match="plain folder"):
        IndexedTables(books.replace(**overrides), tmp_path / "indexes")
    replaced = update_indexes(books, tmp_path / "indexes").replace(**overrides)
    assert values(code_owners(replaced), "oh_pk") == [8]
