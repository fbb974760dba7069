"""Base class for stores. A store is a copy of the source with a layout optimized for one kind of report."""

import json
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from quaybook.functions.keys import KeyOrder, guid_order, natural_order
from quaybook.sources import files
from quaybook.sources.schemas import KEY, TEXT, SourceError, get_declared_schema
from quaybook.sources.tables import Tables

_COMMIT_MARKER_FILE = "_store.json"
_KEY_ORDERS_BY_NAME = {order.__name__: order for order in (natural_order, guid_order)}


class Store(Tables):
    """A store under ``folder`` that replaces the source tables for the reports it supports. Other jobs raise an error.

    A store is an immutable snapshot. It is written once to a new folder, with the commit marker last, so a partial
    write cannot be opened. It uses the same key order as its source; a custom order must be passed again as
    ``key_order``.
    """

    WHOLE_TABLES: tuple[str, ...] = ()
    """Fixed-size tables that are copied into the store in full."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | PathLike,
        key_order: KeyOrder | None = None,
    ):
        self.folder = files.qualify_path(spark, str(folder))
        marker_path = f"{self.folder}/{_COMMIT_MARKER_FILE}"
        self.notes = (
            json.loads(files.read_text(spark, marker_path))
            if files.exists(spark, marker_path)
            else {}
        )
        if self.notes.get("kind") != type(self).__name__:
            raise SourceError(f"{folder} holds no complete {type(self).__name__}")
        key_order = key_order or _KEY_ORDERS_BY_NAME.get(self.notes["key_order"])
        if _get_key_order_name(key_order) != self.notes["key_order"]:
            raise SourceError(
                f"{folder} was written with the key order {self.notes['key_order']}"
            )
        super().__init__(spark, self._whole_table, key_order=key_order)

    def _whole_table(self, name: str) -> DataFrame:
        if name not in self.WHOLE_TABLES:
            raise SourceError(
                f"a {type(self).__name__} serves its own reports only, and has no table {name}"
            )
        schema = get_declared_schema(name, TEXT if self.notes["text_keys"] else KEY)
        return self.spark.read.schema(schema).parquet(
            files.literal(f"{self.folder}/{name}")
        )

    def reopened(self, key_order: KeyOrder | None = None) -> "Store":
        return type(self)(self.spark, self.folder, key_order or self.key_order)

    @classmethod
    def begin(cls, spark: SparkSession, folder: str | PathLike) -> str:
        """Return the fully qualified path for a new store. Raise ``FileExistsError`` if the folder is not empty."""
        folder = files.qualify_path(spark, str(folder))
        if files.glob_relative_paths(spark, folder, "*"):
            raise FileExistsError(
                f"{folder} is not empty; write each store to a new folder"
            )
        return folder

    @classmethod
    def seal(cls, source: Tables, folder: str, **notes: object) -> None:
        """Copy ``WHOLE_TABLES`` into the store, then write the commit marker."""
        for name in cls.WHOLE_TABLES:
            source[name].coalesce(1).write.parquet(f"{folder}/{name}")
        key_metadata = {
            "key_order": _get_key_order_name(source.key_order),
            "text_keys": source.key_type("ref_code") == TEXT,
        }
        files.create_text(
            source.spark,
            f"{folder}/{_COMMIT_MARKER_FILE}",
            json.dumps({"kind": cls.__name__, **key_metadata, **notes}),
        )


def _get_key_order_name(key_order: KeyOrder | None) -> str:
    return getattr(key_order, "__name__", type(key_order).__name__)
