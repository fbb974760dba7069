"""Tests that an incremental shipment store refresh matches a full rebuild and rewrites only the changed buckets."""

import copy

import pytest
from pyspark.sql import functions as F

from quaybook import ShipmentStore
from quaybook.functions.keys import guid_order
from quaybook.operators.joins import not_listed, only_listed
from quaybook.plans.publishing.outdated_sheets import (
    compare_inputs,
    hashed_sheet_inputs,
    sheet_inputs,
)
from quaybook.plans.publishing.shipment_lookup import (
    reference_index_entries,
    read_shipment_sheets,
    write_shipment_store,
)
from quaybook.plans.publishing.store_refresh import refresh_shipment_store
from quaybook.plans.selection import find_shipment_key
from quaybook.sources.hashed import HashedTable, Layout
from quaybook.sources.schemas import SourceError
from tests.rows import charge, charge_code, job, link
from tests.scans import (
    get_scanned_files,
    generate_shipment_tables,
    get_shuffle_row_counts,
    total_size,
)
from tests.support import assert_same_rows, make_dataframe, make_tables, values
from tests.test_outdated_sheets import ROWS, shipment_with_consignor


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return write_shipment_store(
        make_tables(spark, **ROWS), tmp_path_factory.mktemp("store"), Layout(6)
    )


def assert_store_matches_tables(store, tables):
    inputs = sheet_inputs(tables)
    for name, expected_df in inputs.items():
        assert sorted(store.owned(name).collect(), key=repr) == sorted(
            expected_df.collect(), key=repr
        ), name
    index_df = reference_index_entries(
        {name: store.owned(name) for name in inputs}
    ).dropna()
    assert_same_rows(store.references(), index_df.select("kind", "reference", "js_pk"))


def test_refresh_applies_all_change_types_and_preserves_previous_store(
    spark, store, tmp_path
):
    rows = copy.deepcopy(ROWS)
    rows["job_shipment"][1]["js_housebill"] = "H2"
    rows["job_charge"] += [rows["job_charge"][2]] * 2
    rows["job_ex_rate"][3]["jf_jh"] = 4
    rows["custom_addon_value"] = []
    rows["job_consol"][6]["jk_masterbillnum"] = None
    rows["org_header"][7] |= dict(oh_fullname="Renamed", addresses=[])
    rows["job_shipment"][9] = shipment_with_consignor(99)
    rows["job_header"].append(job(50, 77))
    rows["job_con_ship_link"].append(link(50, 11, 10))
    rows["acc_transaction_header"][12]["ah_transactionnum"] = "I12-A"
    rows["ref_code"].append(charge_code(1, "FRT"))
    tables = make_tables(spark, **rows)
    refresh_shipment_store(store, tables, tmp_path)
    refreshed_store = ShipmentStore(spark, tmp_path)
    assert_store_matches_tables(refreshed_store, tables)
    assert values(refreshed_store.charge_codes, "ac_code") == ["FRT"]
    references = [
        ("H2", "house_bill"),
        ("J9", "job_no"),
        ("J99", "job_no"),
        ("I12-A", "document_no"),
    ]
    assert [
        values(refreshed_store.find(*reference), "js_pk") for reference in references
    ] == [[1, 2], [], [99], [12, 13]]
    assert [values(store.find(*reference), "js_pk") for reference in references] == [
        [2],
        [9],
        [],
        [],
    ]


def test_refresh_without_changes_writes_no_buckets(spark, store, tmp_path):
    refreshed_store = refresh_shipment_store(
        store, make_tables(spark, **ROWS), tmp_path
    )
    assert not list(tmp_path.glob("*/bucket=*"))
    assert refreshed_store.folders() == {store.folder, refreshed_store.folder}
    assert get_scanned_files(refreshed_store.owned("job_charge")) == get_scanned_files(
        store.owned("job_charge")
    )


def test_refresh_updates_only_requested_shipments(spark, store, tmp_path):
    tables = make_tables(
        spark, **ROWS | {"job_charge": [charge(7, jr_jh=1), charge(8, jr_jh=2)]}
    )
    keys_df = make_dataframe(spark, "key int", [(1,), (1,), (3,), (None,), (-5,)])
    charges_df = refresh_shipment_store(store, tables, tmp_path, keys_df).owned(
        "job_charge"
    )
    assert values(charges_df.filter("jr_jh < 5"), "jr_jh", "jr_oscostamt") == [
        (0, 5),
        (1, 7),
        (2, 5),
        (4, 5),
    ]


def test_refresh_rejects_mismatched_key_order_and_existing_store_folder(
    spark, store, tmp_path
):
    tables = make_tables(spark, **ROWS)
    with pytest.raises(SourceError, match="another type or order of keys"):
        refresh_shipment_store(store, tables.reopened(guid_order), tmp_path)
    with pytest.raises(FileExistsError):
        refresh_shipment_store(store, tables, store.folder)


def test_updating_one_shipment_with_guid_keys_rewrites_one_bucket(spark, tmp_path):
    tables = generate_shipment_tables(spark, 2000, guids=True)
    base_dir = tmp_path / "first"
    refresh_dir = tmp_path / "second"
    base_store = write_shipment_store(tables, base_dir, Layout(8))
    key = find_shipment_key(base_store, "S77")
    updated_charges_df = tables.charges.withColumn(
        "jr_oh_sellaccount", F.when(F.col("jr_jh") == key, key)
    )
    refreshed_store = refresh_shipment_store(
        base_store,
        tables.replace(job_charge=updated_charges_df),
        refresh_dir,
        base_store.find("S77"),
    )
    assert [bucket.parent.name for bucket in refresh_dir.glob("*/bucket=*")] == [
        "job_charge"
    ]
    assert (
        total_size(refresh_dir.rglob("*.parquet"))
        < total_size(base_dir.rglob("*.parquet")) / 20
    )
    assert (
        values(read_shipment_sheets(refreshed_store, key, "JP").charges, "debtor_code")
        == ["O77"] * 4
    )


def test_consecutive_merges_read_latest_version_of_each_bucket(
    spark, as_if_large, tmp_path
):
    expected = dict.fromkeys(range(400), 0)
    df = make_dataframe(spark, "id long, step long", list(expected.items()))
    table = HashedTable.write(df, str(tmp_path / "0"), "id", Layout(40))
    bucket_keys = values(table.read([5]), "id")
    merges = [
        ([1, 2, 500], [1, 500]),
        (bucket_keys, []),
        ([1, *bucket_keys[:1]], [1, *bucket_keys[:1]]),
        (range(600), range(9)),
    ]
    for step, (stale_keys, upserted_keys) in enumerate(merges, 1):
        stale_keys_df = make_dataframe(spark, "id long", [(key,) for key in stale_keys])
        df = make_dataframe(
            spark, "id long, step long", [(key, step) for key in {*upserted_keys, -1}]
        )
        table = table.merged(stale_keys_df, df, str(tmp_path / str(step)))
        expected = {
            key: value for key, value in expected.items() if key not in stale_keys
        } | dict.fromkeys(upserted_keys, step)
        for actual_df in (
            table.read(),
            table.read(range(34)).union(table.read(range(34, 40))),
        ):
            assert values(actual_df) == sorted(expected.items())
    assert list(table.paths()) == [str(tmp_path / "4")]


def test_charge_comparison_does_not_shuffle_payload_columns(spark, store, as_if_large):
    current_df = hashed_sheet_inputs(make_tables(spark, **ROWS))["job_charge"]
    comparison_df = compare_inputs(
        {"job_charge": store.owned("job_charge")}, {"job_charge": current_df}
    )
    assert get_shuffle_row_counts(comparison_df, "jr_desc") == [] and set(
        values(comparison_df, "differs")
    ) == {False}


def test_semi_and_anti_joins_avoid_shuffling_unmatched_rows(spark, as_if_large):
    df = spark.range(1000).withColumn("content", F.col("id") * 2)
    stale_keys_df = spark.range(10)
    for join_fn, expected in ((only_listed, range(10)), (not_listed, range(10, 1000))):
        result_df = join_fn(df, stale_keys_df, "id")
        assert sum(get_shuffle_row_counts(result_df, "content")) < 20 and values(
            result_df, "id"
        ) == list(expected)


def test_saturated_bloom_filter_still_returns_exact_results(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("quaybook.operators.joins._FILTER_WORDS", 1)
    df = make_dataframe(spark, "id long", [(key,) for key in (None, *range(300))])
    stale_keys_df = make_dataframe(
        spark, "id int", [(key,) for key in (None, 0, *range(50))]
    )
    assert values(only_listed(df, stale_keys_df, "id"), "id") == list(range(50))
    assert values(not_listed(df, stale_keys_df, "id"), "id") == [None, *range(50, 300)]
