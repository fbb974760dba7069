"""Tests that shipment store lookups return exactly the requested shipments' rows and scan little other data."""

from uuid import UUID

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quaybook import ShipmentStore, Tables
from quaybook.functions.keys import guid_order
from quaybook.plain_sql import expand_statements
from quaybook.plans.ledger.extracts import ap_master_extract
from quaybook.plans.publishing.shipment_lookup import (
    reference_index_entries,
    read_shipment_sheets,
    write_shipment_store,
)
from quaybook.plans.selection import find_shipment_key
from quaybook.sources.hashed import HashedTable, Layout
from quaybook.sources.schemas import SourceError
from quaybook.sources.shipment_store import CONSOL_NO
from tests.scans import (
    get_scanned_files,
    generate_shipment_tables,
    get_max_scan_metrics,
    get_shuffle_row_counts,
    get_executed_plan_nodes,
    total_size,
)
from tests.support import assert_matches_sql, connect_duckdb, make_dataframe, values

SHIPMENT_COUNT = 20_000


def generate_store(spark, folder, shipment_count, guids=False):
    """Write a store with one bucket per 500 shipments by sizing each shipment as one byte. Return it with its folder."""
    layout = Layout(
        Layout.for_bytes(shipment_count, bucket_bytes=500, min_buckets=1).buckets,
        group_rows=50,
    )
    return (
        write_shipment_store(
            generate_shipment_tables(spark, shipment_count, guids), folder, layout
        ),
        folder,
    )


@pytest.fixture(scope="module")
def scrambled_store(spark, scrambled_folder, tmp_path_factory):
    folder = tmp_path_factory.mktemp("store")
    write_shipment_store(
        Tables.from_folder(spark, scrambled_folder), folder, Layout(3, group_rows=20)
    )
    return ShipmentStore(spark.newSession(), folder)


@pytest.fixture(scope="module")
def large_store(spark, tmp_path_factory):
    return generate_store(spark, tmp_path_factory.mktemp("large"), SHIPMENT_COUNT)


@pytest.fixture(scope="module")
def large_guid_store(spark, tmp_path_factory):
    return generate_store(
        spark, tmp_path_factory.mktemp("guids"), SHIPMENT_COUNT * 3 // 5, guids=True
    )


def assert_sheet_matches_sql(store, connection, shipments, keys):
    header_df, charges_df = read_shipment_sheets(store, shipments, "JP")
    assert_matches_sql(
        header_df,
        connection,
        expand_statements(
            f"FROM ${{shipment_header_sheet}} WHERE job_shipment_pk IN {keys}"
        ),
    )
    charges_sql = (
        f"SELECT * EXCLUDE (js_pk) FROM ${{keyed_charge_sheet}} WHERE js_pk IN {keys}"
    )
    assert_matches_sql(charges_df, connection, expand_statements(charges_sql))


def test_lookup_returns_exactly_the_requested_shipments(
    scrambled_store, scrambled_folder
):
    connection = connect_duckdb(scrambled_folder)
    keys_sql = "SELECT js_pk FROM ${keyed_charge_sheet} JOIN ${shipment_header_sheet} ON job_shipment_pk = js_pk"
    keys = [
        key
        for (key,) in connection.sql(
            expand_statements(f"{keys_sql} GROUP BY ALL ORDER BY count(*) DESC, 1")
        ).fetchall()
    ]
    assert_sheet_matches_sql(scrambled_store, connection, keys[0], keys[:1])
    assert_sheet_matches_sql(scrambled_store, connection, None, [])
    keys_df = make_dataframe(
        scrambled_store.spark,
        "key long",
        [(key,) for key in [*keys[::2], keys[0], None, -77]],
    )
    assert_sheet_matches_sql(scrambled_store, connection, keys_df, keys[::2])


@pytest.mark.parametrize("fixture", ["large_store", "large_guid_store"])
def test_point_lookup_scans_under_five_percent_of_files_and_bytes(request, fixture):
    store, folder = request.getfixturevalue(fixture)
    key = find_shipment_key(store, "S1234")
    header_df, charges_df = read_shipment_sheets(
        store, str(UUID(key)).upper() if isinstance(key, str) else key, "JP"
    )
    scanned_files = get_scanned_files(header_df, charges_df, store.find("S1234"))
    all_files = set(folder.rglob("*.parquet"))
    assert (
        scanned_files < all_files
        and len(scanned_files) < len(all_files) / 20
        and total_size(scanned_files) < total_size(all_files) / 20
    )
    assert values(header_df, "shipment_id", "consignor", "carrier", "curr_org1") == [
        ("S1234", "O1234", "O411", "1234")
    ]
    assert (
        values(charges_df, "ap_transaction_num", "creditor_code", "consol_no")
        == [("1234", "O1234", "C411")] * 4
    )


def test_lookup_scan_size_is_stable_when_tables_grow_tenfold(
    spark, large_store, tmp_path
):
    stores = generate_store(spark, tmp_path, SHIPMENT_COUNT // 10)[0], large_store[0]
    small_scan, large_scan = (
        get_scanned_files(
            *read_shipment_sheets(store, find_shipment_key(store, "S1234"), "JP")
        )
        for store in stores
    )
    assert len(large_scan) == len(small_scan) and total_size(
        large_scan
    ) < 1.25 * total_size(small_scan)


def test_lookup_skips_most_row_groups_and_scans_indexes_instead_of_ledger_tables(
    large_store,
):
    store, _ = large_store
    sheets = read_shipment_sheets(store, find_shipment_key(store, "S77"), "JP")
    header_metrics, charge_metrics = (
        get_max_scan_metrics(get_executed_plan_nodes(df), "numOutputRows")
        for df in sheets
    )
    assert {
        "job_consol",
        "job_ex_rate",
        "custom_addon_value",
        "code_owners",
        "address_owners",
    } < header_metrics.keys()
    assert {
        "job_charge",
        "line_documents",
        "organisation_names",
    } < charge_metrics.keys()
    assert not {"acc_transaction_lines", "acc_transaction_header", "org_header"} & (
        header_metrics.keys() | charge_metrics.keys()
    )
    # A bucket has 500 to 2000 rows of each table, in row groups of 50.
    assert max(*header_metrics.values(), *charge_metrics.values()) <= 100


def test_bloom_filter_skips_row_group_for_absent_key_within_min_max_range(
    spark, tmp_path
):
    table = HashedTable.write(
        spark.range(0, 20_000, 2),
        str(tmp_path / "even"),
        "id",
        Layout(2, group_rows=500),
    )

    def count_scanned_rows(key):
        df = table.read(table.buckets_of(F.lit(key))).where(F.col("id") == key)
        return get_max_scan_metrics(get_executed_plan_nodes(df), "numOutputRows")[
            "even"
        ]

    assert [count_scanned_rows(key) for key in (5000, 5001, 12_345)] == [500, 0, 0]


def test_lookup_by_consol_number_and_by_large_key_list(spark, large_store):
    store, _ = large_store
    consol_tables = store.tables_of(store.find("C5", CONSOL_NO))
    assert values(consol_tables.shipments, "js_uniqueconsignref") == [
        "S15",
        "S16",
        "S17",
    ]
    assert (
        values(consol_tables.consols, "jk_uniqueconsignref") == ["C5"]
        and len(get_scanned_files(consol_tables.charges)) <= 3
    )
    bulk_tables = store.tables_of(
        generate_shipment_tables(spark, 900).shipments.select("js_pk")
    )
    assert (bulk_tables.charges.count(), bulk_tables.consols.count()) == (3600, 300)


def test_skewed_shipment_is_split_across_tasks_on_write_and_read(
    spark, configure, as_if_large, tmp_path
):
    size_settings = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    configure(
        {f"spark.sql.adaptive.{name}": "16k" for name in size_settings}
        | {"spark.sql.files.maxPartitionBytes": "64k"}
    )
    tables = generate_shipment_tables(spark, 4000, hot=True)
    tables = tables.replace(job_charge=tables.charges.repartition(16))
    store = write_shipment_store(tables, tmp_path, Layout(4, group_rows=500))
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("job_charge/*/*.parquet")
        )
        < 3000
    )
    charges_df = read_shipment_sheets(
        store, find_shipment_key(store, "S0"), "JP"
    ).charges
    partition_ids = (
        charges_df.withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .to_pandas()
    )
    assert (
        len(partition_ids) == 8002
        and partition_ids.value_counts(normalize=True).max() < 0.3
    )


def test_store_rejects_missing_table_wrong_key_order_and_invalid_folder(
    spark, scrambled_store, scrambled_folder
):
    with pytest.raises(SourceError, match="has no table acc_transaction_header"):
        ap_master_extract(spark, scrambled_store)
    with pytest.raises(SourceError, match="key order natural_order"):
        scrambled_store.reopened(guid_order)
    with pytest.raises(SourceError, match="no complete ShipmentStore"):
        ShipmentStore(spark, scrambled_folder)
    with pytest.raises(FileExistsError):
        write_shipment_store(
            Tables.from_folder(spark, scrambled_folder), scrambled_store.folder
        )


def test_reference_index_uses_one_shuffle_and_buckets_use_zstd(
    large_store, as_if_large
):
    store, folder = large_store
    index_df = reference_index_entries(
        {name: table.read([0]) for name, table in store.owned_parts().items()}
    )
    assert len(get_shuffle_row_counts(index_df, "reference")) == 1
    assert (
        pq.read_metadata(next(folder.glob("job_charge/*/*.parquet")))
        .row_group(0)
        .column(0)
        .compression
        == "ZSTD"
    )
