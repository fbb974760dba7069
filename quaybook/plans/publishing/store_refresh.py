"""Incrementally refresh a shipment store by rewriting only the buckets that changed."""

from os import PathLike

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.plans.publishing.outdated_sheets import (
    compare_inputs,
    hashed_sheet_inputs,
    sheet_inputs,
)
from quaybook.plans.publishing.shipment_lookup import reference_index_entries
from quaybook.plans.selection import restrict_to_shipments
from quaybook.session import run_concurrently
from quaybook.sources.hashed import HashedTable
from quaybook.sources.schemas import SourceError
from quaybook.sources.scratch import materialize, release_materialized
from quaybook.sources.shipment_store import (
    SHIPMENT_KEY,
    REFERENCES,
    ShipmentStore,
    read_shipment_rows,
)
from quaybook.sources.tables import Tables


def _changed_references(
    before: dict[str, DataFrame], after: dict[str, DataFrame]
) -> DataFrame:
    """Return the reference index entries added or removed between two snapshots, flagging additions with ``is_new``."""
    old = reference_index_entries(before)
    new = reference_index_entries(after)
    signed_df = (
        old.withColumn("sign", F.lit(-1))
        .union(new.withColumn("sign", F.lit(1)))
        .filter(F.isnotnull("reference"))
    )
    net_changes = (
        signed_df.groupBy(*old.columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )
    return net_changes.select(*old.columns, (F.col("sign") > 0).alias("is_new"))


def refresh_shipment_store(
    store: ShipmentStore,
    tables: Tables,
    folder: str | PathLike,
    shipments: DataFrame | None = None,
) -> ShipmentStore:
    """Write a refreshed store to a new folder, with the same contents as a full rebuild from ``tables``.

    For each table and index, only the buckets containing changed shipments are written. The new store reads the rest
    from the earlier folders, which :meth:`ShipmentStore.folders` lists. ``store`` stays readable and unchanged, and an
    interrupted refresh cannot be opened. The bucket count is preserved, so rebuild the store after significant growth.

    By default, all shipments are compared. If the changed ones are known, pass their keys as the single-column
    DataFrame ``shipments`` to read only their buckets. Unlisted shipments are not refreshed, so include every shipment
    that shares a changed consol, organisation or document. Null, duplicate and unknown keys are harmless.
    """
    spark = tables.spark
    if (tables.key_order, tables.key_type("ref_code")) != (
        store.key_order,
        store.key_type("ref_code"),
    ):
        raise SourceError(
            f"{store.folder} was written with another type or order of keys"
        )
    folder, old_tables = ShipmentStore.begin(spark, folder), store.owned_parts()
    if shipments is None:
        stored = {name: table.read() for name, table in old_tables.items()}
        source_tables = tables
    else:
        shipments = materialize(
            shipments.select(
                old_tables["job_shipment"].typed(shipments[0]).alias(SHIPMENT_KEY)
            ).distinct()
        )
        stored = read_shipment_rows(old_tables, shipments)
        source_tables = restrict_to_shipments(tables, shipments)
    changed_inputs = materialize(
        compare_inputs(stored, hashed_sheet_inputs(source_tables))
        .filter("differs")
        .select(SHIPMENT_KEY, "input")
    )
    current = sheet_inputs(source_tables)

    def merge_table(name: str) -> HashedTable:
        changed_keys = changed_inputs.filter(F.col("input") == name).select(
            SHIPMENT_KEY
        )
        return old_tables[name].merged(changed_keys, current[name], f"{folder}/{name}")

    new_tables = dict(zip(old_tables, run_concurrently(spark, merge_table, old_tables)))
    before, after = (
        read_shipment_rows(snapshot, changed_inputs.select(SHIPMENT_KEY))
        for snapshot in (old_tables, new_tables)
    )
    reference_changes = materialize(_changed_references(before, after))
    added_references = reference_changes.filter("is_new").drop("is_new")
    store.part(REFERENCES).merged(
        reference_changes.drop("is_new"), added_references, f"{folder}/{REFERENCES}"
    )
    release_materialized(changed_inputs, reference_changes)
    ShipmentStore.seal(tables, folder)
    return ShipmentStore(spark, folder, tables.key_order)
