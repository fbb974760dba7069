"""Test that the archive writes report rows without a shuffle and that its index locates exactly a shipment's files."""

import pytest

from quaybook.plans.publishing.archive import SheetArchive
from quaybook.plans.selection import ALL_SHIPMENTS
from quaybook.sources.versioned import VersionedTable
from tests.rows import charge, job, link, shipment
from tests.scans import get_shuffle_row_counts
from tests.support import make_tables, values


@pytest.fixture(scope="module")
def tables(spark):
    """Shipment 1 spans many salt buckets, 3 is duplicated and 4 has no job. Some jobs and charges are orphaned."""
    skewed_charges = [charge(1, jr_desc=str(number)) for number in range(1000)]
    return make_tables(
        spark,
        job_shipment=[shipment(key) for key in (1, 2, 3, 3, 4)],
        job_header=[job(1, 1), job(2, 2), job(3, 3), job(4, None), job(5, 1)],
        job_con_ship_link=[link(1, 2, 1), link(2, 2, None)],
        job_charge=[
            *skewed_charges,
            charge(jr_jh=3),
            *(charge(5, jr_jh=key) for key in (2, 2, 4, 5, 99, None)),
        ],
    )


def test_publish_does_not_shuffle_report_rows(
    spark, tables, tmp_path, as_if_large, monkeypatch
):
    written_dfs = {}
    original_write_draft = VersionedTable.write_draft

    def spy_write_draft(table, df):
        written_dfs[table.root] = df
        return original_write_draft(table, df)

    monkeypatch.setattr(VersionedTable, "write_draft", spy_write_draft)
    SheetArchive(spark, tmp_path).publish(tables, ALL_SHIPMENTS)
    for report in ("headers", "charges"):
        assert (
            get_shuffle_row_counts(written_dfs[f"{tmp_path}/{report}"], "house_bill")
            == []
        )


def test_fetch_returns_all_rows_and_prunes_files_for_skewed_and_duplicate_shipments(
    spark, tables, tmp_path, as_if_large
):
    archive = SheetArchive(spark, tmp_path)
    archive.publish(tables, ALL_SHIPMENTS)
    index = values(archive.index())
    assert index == [
        (1, 2, 1001, "1,005.00", "1,005.00", "complete"),
        (2, 1, 4, "20.00", "20.00", "complete"),
        (3, 4, 2, None, None, "complete"),
        (4, 1, 0, None, None, "header_only"),
    ]
    for key, *counts in index:
        for df, count in zip(archive.fetch(key), counts):
            assert df.count() == count
            assert all(
                key in values(spark.read.parquet(file), "js_pk")
                for file in df.inputFiles()
            )


def test_empty_tables_produce_empty_archive(spark, tmp_path):
    archive = SheetArchive(spark, tmp_path)
    archive.publish(make_tables(spark), ALL_SHIPMENTS)
    assert [df.count() for df in (archive.index(), *archive.fetch(1))] == [0, 0, 0]
