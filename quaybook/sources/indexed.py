"""Source tables with precomputed lookup indexes, which are used only while their tables are unchanged.

An index is plain Parquet in a folder named after a fingerprint of its source files. Adding, rewriting or removing a
source file changes the fingerprint and invalidates the index, so jobs fall back to computing the lookup themselves.
Indexes are written by ``plans.publishing.lookup_indexes``.
"""

from functools import cache
from hashlib import sha256
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.keys import KeyOrder
from quaybook.sources import files
from quaybook.sources.schemas import SourceError
from quaybook.sources.tables import INDEXED_TABLES, Tables


def _fingerprint_files(spark: SparkSession, path: str) -> tuple:
    """Return the file count and a hash of the paths, sizes and modification times, without opening any file."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return tuple(
        files_df.agg(
            F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()
    )


class IndexedTables(Tables):
    """Tables from a plain folder, with a refreshed file listing and any up-to-date indexes under ``index_folder``.

    Can be used as the source of any job, and gives the same results as the unindexed tables.
    """

    def __init__(self, tables: Tables, index_folder: str | PathLike):
        if (folder := tables.plain_folder) is None:
            raise SourceError(
                "only a plain folder of tables can be indexed, as its files tell when it has changed"
            )
        self.plain = (
            tables.plain if isinstance(tables, IndexedTables) else tables
        ).reopened()
        self.index_folder = files.qualify_path(tables.spark, str(index_folder))
        self._state = cache(
            lambda table: _fingerprint_files(self.spark, self.path(table))
        )
        super().__init__(
            tables.spark,
            self.plain.__getitem__,
            folder,
            tables.key_order,
            open_index=self._read,
        )

    def index_path(self, name: str) -> str:
        """Return the index path for the current source files and key order. The path may not exist yet."""
        fingerprint = [
            str(self.key_order("key")),
            *map(self._state, sorted(INDEXED_TABLES[name])),
        ]
        return f"{self.index_folder}/{name}/{sha256(repr(fingerprint).encode()).hexdigest()[:32]}"

    def outdated(self) -> list[str]:
        """Return the names of the indexes that are missing or stale."""
        return [
            name
            for name in INDEXED_TABLES
            if not files.exists(self.spark, self.index_path(name))
        ]

    def reopened(self, key_order: KeyOrder | None = None) -> "IndexedTables":
        return IndexedTables(self.plain.reopened(key_order), self.index_folder)

    def _read(self, name: str) -> DataFrame | None:
        if name not in INDEXED_TABLES or not files.exists(
            self.spark, path := self.index_path(name)
        ):
            return None
        return self.spark.read.parquet(files.literal(path))
