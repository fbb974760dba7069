"""A stored table that supports upserts by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quaybook.operators.joins import skew_join
from quaybook.sources.hashed import BUCKET, hash_bucket
from quaybook.sources.scratch import materialize, release_materialized
from quaybook.sources.versioned import VERSION, VersionedTable, parse_partition_value


class KeyedTable:
    """A hash-partitioned Parquet table with one row per key. Key matching is null-safe.

    Upserts are copy-on-write: only the affected buckets are joined and rewritten, so a read is a plain scan. The number
    of ``buckets`` is fixed by the first write and defaults to the cluster's default parallelism.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        buckets: int | None = None,
    ):
        self._table = VersionedTable(spark, root, [BUCKET])
        self.keys = list(keys)
        self._buckets = (
            self._table.manifest.notes.get("buckets")
            or buckets
            or spark.sparkContext.defaultParallelism
        )

    @property
    def exists(self) -> bool:
        """Whether the table has ever been written."""
        return self._table.exists

    def current(self) -> DataFrame:
        """Return the current row for each key."""
        return self._table.read().drop(VERSION, BUCKET)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must be unique by key."""
        self._rewrite(self._table.manifest.folders, self._placed(rows))

    def upsert(self, rows: DataFrame) -> None:
        """Insert ``rows``, replacing existing rows with the same key. ``rows`` must be unique by key."""
        if not self.exists:
            self.replace(rows)
            return
        updates_df = materialize(self._placed(rows))
        if affected_buckets := {
            str(bucket) for (bucket,) in updates_df.select(BUCKET).distinct().collect()
        }:
            folders = [
                folder
                for folder in self._table.manifest.folders
                if parse_partition_value(folder, BUCKET) in affected_buckets
            ]
            existing_df = self._table.read(folders).drop(VERSION)
            unchanged_df = skew_join(
                existing_df,
                updates_df.select(*self.keys),
                self.keys,
                "left_anti",
                match_nulls=True,
            )
            self._rewrite(folders, unchanged_df.unionByName(updates_df))
        release_materialized(updates_df)

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(BUCKET, hash_bucket(self.keys, self._buckets))

    def _rewrite(self, folders: Sequence[str], rows: DataFrame) -> None:
        staged_write = self._table.write_draft(
            rows.hint("rebalance", BUCKET).sortWithinPartitions(BUCKET, *self.keys)
        )
        self._table.commit(staged_write, replacing=folders, buckets=self._buckets)
