"""A persisted payables extract that is maintained by incremental merges instead of full recomputation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.ledger import payable_export_code
from quaybook.operators.joins import lookup_join, skew_join
from quaybook.plans.ledger.export_codes import payable_codes
from quaybook.plans.ledger.extracts import (
    DEFAULT_COMPANY,
    PAYABLES,
    ROW_KEYS,
    build_extract_rows,
    select_documents,
)
from quaybook.plans.selection import CodeOrKey
from quaybook.sources.keyed import KeyedTable
from quaybook.sources.tables import Tables

ACTION = "merge_action"
UNCHANGED = "unchanged"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"


class PayablesStore:
    """One company's payables extract under ``root``, keyed by document and line.

    ``merge_action`` records the last merge action applied to a row, or ``unchanged`` if no merge has modified it.
    """

    def __init__(
        self, spark: SparkSession, root: str, company: CodeOrKey = DEFAULT_COMPANY
    ):
        self._table = KeyedTable(spark, root, ROW_KEYS)
        self._company = company

    def rows(self) -> DataFrame:
        """Return the stored extract, excluding soft-deleted rows."""
        return self._table.current().filter(F.col(ACTION) != DELETED)

    def rebuild(self, tables: Tables) -> None:
        """Overwrite the store with the full extract of ``tables``."""
        self._table.replace(self._extract(tables).withColumn(ACTION, F.lit(UNCHANGED)))

    def merge(self, tables: Tables, incoming_documents: DataFrame) -> None:
        """Upsert new or corrected ``incoming_documents`` and apply the current charge code map from ``tables``.

        Only the incoming documents are extracted, and only changed rows are written, in a single commit.
        """
        incoming_df = self._extract(
            tables.replace(acc_transaction_header=incoming_documents)
        )
        stored_df = self.rows().drop(ACTION)
        incoming_keys = incoming_documents.select("ah_pk")
        changeset_df = _compute_changeset(
            skew_join(stored_df, incoming_keys, "ah_pk", "left_semi"), incoming_df
        )
        remapped_df = _remap_export_codes(
            skew_join(stored_df, incoming_keys, "ah_pk", "left_anti"), tables
        )
        self._table.upsert(changeset_df.unionByName(remapped_df))

    def _extract(self, tables: Tables) -> DataFrame:
        return build_extract_rows(
            tables, PAYABLES, select_documents(tables, PAYABLES, self._company)
        )


def _compute_changeset(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the changes that turn ``old`` into ``new``. A document's placeholder row is deleted once it has lines."""

    def to_keyed_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.struct(*ROW_KEYS).alias("key"), F.struct(*new.columns).alias(name)
        )

    action = (
        F.when(F.col("old").isNull(), INSERTED)
        .when(F.col("new").isNull(), DELETED)
        .otherwise(UPDATED)
    )
    return (
        to_keyed_struct(old, "old")
        .join(to_keyed_struct(new, "new"), "key", "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(F.coalesce("new", "old").alias("row"), action.alias(ACTION))
        .select("row.*", ACTION)
    )


def _remap_export_codes(stored_df: DataFrame, tables: Tables) -> DataFrame:
    """Return updates for stored rows whose charge code now maps to a different export code. Reads only code tables."""
    codes = (
        payable_codes(tables)
        .select(F.col("ac_code").alias("charge_code"), "ap_code")
        .distinct()
    )
    return (
        lookup_join(stored_df, codes, "charge_code")
        .filter(F.col("charge_mapped_code") != payable_export_code())
        .withColumns(
            {"charge_mapped_code": payable_export_code(), ACTION: F.lit(UPDATED)}
        )
        .drop("ap_code")
    )
