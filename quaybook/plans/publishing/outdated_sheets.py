"""Detect shipments that changed since a shipment store was written, so that only their sheets are regenerated."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.plans.publishing.shipment_lookup import (
    index_entries_by_shipment,
    source_rows_by_shipment,
)
from quaybook.sources.shipment_store import SHIPMENT_KEY, ShipmentStore
from quaybook.sources.tables import Tables

ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"

_CODE_TABLE = "ref_code"
_DIGEST = "digest"
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def _row_digest(df: DataFrame) -> Column:
    """Return a row hash in a type wide enough to sum. Rows are hashed as JSON, since hashing columns skips nulls."""
    if _DIGEST in df.columns:
        return F.col(_DIGEST)
    return F.xxhash64(
        F.to_json(
            F.struct(*sorted({*df.columns} - {SHIPMENT_KEY})), _JSON_TIMESTAMP_OPTIONS
        )
    ).cast("decimal(28,0)")


def _code_tables_changed(store: ShipmentStore, tables: Tables) -> bool:
    """Return whether any code table used by the sheets has changed. The sheets do not use the charge code map."""
    old, new = (
        source[_CODE_TABLE].filter("ref_kind != 'MAP'") for source in (store, tables)
    )
    return not old.exceptAll(new).union(new.exceptAll(old)).isEmpty()


def sheet_inputs(tables: Tables) -> dict[str, DataFrame]:
    """Return the rows that a shipment store would hold for ``tables``, keyed by table or index name."""
    source_rows = source_rows_by_shipment(tables)
    return source_rows | index_entries_by_shipment(tables, source_rows)


def hashed_sheet_inputs(tables: Tables) -> dict[str, DataFrame]:
    """Return :func:`sheet_inputs` for comparison, pre-hashing rows that need a join to avoid shuffling full rows."""
    joined_tables = ("job_charge", "job_ex_rate", "job_consol")
    hashed_tables = {
        name: tables[name].withColumn(_DIGEST, _row_digest(tables[name]))
        for name in joined_tables
    }
    return sheet_inputs(tables.replace(**hashed_tables))


def compare_inputs(
    stored: dict[str, DataFrame], current: dict[str, DataFrame]
) -> DataFrame:
    """Flag whether each ``input`` ``differs`` between the stored and current rows, per ``SHIPMENT_KEY``.

    For the ``job_shipment`` input, ``exists`` is 1 if the shipment was added and -1 if it was removed. Only a sum of
    row hashes per shipment and input is shuffled, so a shipment with very many rows does not cause skew.
    """

    def sign_digests(name: str, df: DataFrame, sign: int) -> DataFrame:
        exists = F.lit(sign if name == "job_shipment" else None).cast("int")
        return df.select(
            SHIPMENT_KEY,
            *alias_columns(
                input=F.lit(name), digest=_row_digest(df) * sign, exists=exists
            )
        )

    digests = [
        sign_digests(name, df, 1).union(sign_digests(name, stored[name], -1))
        for name, df in current.items()
    ]
    aggregations = alias_columns(differs=F.sum("digest") != 0, exists=F.sum("exists"))
    return (
        reduce(DataFrame.union, digests)
        .groupBy(SHIPMENT_KEY, "input")
        .agg(*aggregations)
    )


def find_changed_shipments(store: ShipmentStore, tables: Tables) -> DataFrame:
    """Return the ``js_pk`` of each shipment whose sheets may differ between the store and the current tables.

    ``change`` is ``ADDED``, ``REMOVED`` or ``CHANGED``. For ``CHANGED``, ``changed_inputs`` lists the tables and
    indexes in which the shipment's rows differ, in any column or in their duplicate count. A code table change affects
    every shipment. The store still produces correct sheets for all shipments that are not listed.
    """
    current = hashed_sheet_inputs(tables)
    comparison_df = compare_inputs(
        {name: store.owned(name) for name in current}, current
    )
    global_changes = F.lit(
        [_CODE_TABLE] if _code_tables_changed(store, tables) else []
    ).cast("array<string>")
    changed_inputs = F.sort_array(
        F.concat(
            F.collect_list(F.when(F.col("differs"), F.col("input"))), global_changes
        )
    )
    shipments = comparison_df.groupBy(SHIPMENT_KEY).agg(
        *alias_columns(names=changed_inputs, exists=F.sum("exists"))
    )

    # The sum is 0 for a shipment present on both sides, and null for a key referenced only by orphan rows.
    exists = F.col("exists")
    is_changed = (exists == 0) & (F.size("names") > 0)
    change_type = (
        F.when(exists > 0, ADDED).when(exists < 0, REMOVED).when(is_changed, CHANGED)
    )
    columns = alias_columns(
        js_pk=SHIPMENT_KEY,
        change=change_type,
        changed_inputs=F.when(is_changed, F.array_join("names", ", ")),
    )
    return shipments.select(*columns).filter(F.isnotnull("change"))
