"""Parquet tables that are hash-partitioned on a single key for efficient point lookups.

Reads are pruned at three levels, regardless of the type and order of the keys:

1. The key's hash selects one partition folder. The other folders are never listed.
2. Files are sorted by key and have small row groups, so Parquet's min/max statistics skip all but one or two.
3. Each row group has a Bloom filter on the key. It skips row groups whose range covers the key but that do not contain
   it, as happens in every table where the key has no rows, and in the many files of a bucket that holds a hot key.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quaybook.functions.columns import ColumnOrName
from quaybook.operators.joins import not_listed, only_listed
from quaybook.sources import files, formats

BUCKET = "bucket"
BUCKET_BYTES = 256 << 20
MIN_BUCKETS = 32

_LAYOUT_FILE = "_layout.json"
_MAX_BUCKETS_READ_BY_PATH = 32


def hash_bucket(keys: Sequence[ColumnOrName], buckets: int) -> Column:
    """Return the zero-based bucket ID of a key. The key must have the same data type wherever it is hashed."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


@dataclass(frozen=True)
class Layout:
    """A table's bucket count and maximum number of rows per row group."""

    buckets: int
    group_rows: int = 4096

    @classmethod
    def for_bytes(
        cls, size: int, bucket_bytes: int = BUCKET_BYTES, min_buckets: int = MIN_BUCKETS
    ) -> "Layout":
        """Scale the bucket count with the data size, so that the cost of a point lookup stays constant."""
        return cls(max(min_buckets, -(-size // bucket_bytes)))


def _write_buckets(df: DataFrame, path: str, key: str, layout: Layout) -> None:
    options = {
        "compression": formats.PARQUET_CODEC,
        "parquet.block.row.count.limit": layout.group_rows,
        f"parquet.bloom.filter.enabled#{key}": True,
        f"parquet.bloom.filter.expected.ndv#{key}": layout.group_rows,
        # Parquet omits the Bloom filter for dictionary-encoded columns.
        f"parquet.enable.dictionary#{key}": False,
    }
    bucketed_df = df.filter(F.isnotnull(key)).withColumn(
        BUCKET, hash_bucket([key], layout.buckets)
    )
    sorted_df = bucketed_df.hint("rebalance", BUCKET).sortWithinPartitions(BUCKET, key)
    sorted_df.write.options(**options).partitionBy(BUCKET).parquet(path)


class HashedTable:
    """A hash-partitioned table created by :meth:`write` or :meth:`merged`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._described = json.loads(files.read_text(spark, f"{path}/{_LAYOUT_FILE}"))
        self.key, self.buckets = self._described["key"], self._described["buckets"]
        self.schema = StructType.fromJson(self._described["schema"])
        self._first_path = self._described.get("first_path", path)
        self._later_paths = self._described.get("later_paths", {})

    @classmethod
    def write(cls, df: DataFrame, path: str, key: str, layout: Layout) -> "HashedTable":
        """Write the rows with a non-null key to a new folder. A bucket with a hot key is split over many tasks."""
        _write_buckets(df, path, key, layout)
        metadata = {
            "key": key,
            **asdict(layout),
            "schema": df.schema.toNullable().jsonValue(),
        }
        files.create_text(
            df.sparkSession, f"{path}/{_LAYOUT_FILE}", json.dumps(metadata)
        )
        return cls(df.sparkSession, path)

    def merged(
        self, changed_keys_df: DataFrame, updates_df: DataFrame, path: str
    ) -> "HashedTable":
        """Write a table to a new path, replacing the rows that match ``changed_keys_df`` with the matching updates.

        ``changed_keys_df`` holds the key and any additional columns to match on. The merge is copy-on-write: only the
        affected buckets are read and rewritten, the new table references the rest in place, and this table is unchanged.
        """
        affected_buckets = self.buckets_of(changed_keys_df.select(self.key))
        layout = Layout(
            self.buckets, self._described.get("group_rows", Layout.group_rows)
        )
        unchanged_df = not_listed(
            self.read(affected_buckets), changed_keys_df, self.key
        )
        merged_df = unchanged_df.unionByName(
            only_listed(updates_df, changed_keys_df, self.key)
        )
        if len(affected_buckets) == self.buckets:
            return self.write(merged_df, path, self.key, layout)
        if affected_buckets:
            _write_buckets(merged_df, path, self.key, layout)
        path_overrides = self._later_paths | dict.fromkeys(
            map(str, affected_buckets), path
        )
        metadata = self._described | {
            "first_path": self._first_path,
            "later_paths": path_overrides,
        }
        files.create_text(self._spark, f"{path}/{_LAYOUT_FILE}", json.dumps(metadata))
        return HashedTable(self._spark, path)

    def _path_of(self, bucket: int) -> str:
        return self._later_paths.get(str(bucket), self._first_path)

    def paths(self, buckets: Sequence[int] | None = None) -> dict[str, list[int]]:
        """Group the given buckets (all by default) by the path they were last written to."""
        buckets_by_path = defaultdict(list)
        for bucket in range(self.buckets) if buckets is None else buckets:
            buckets_by_path[self._path_of(bucket)].append(bucket)
        return buckets_by_path

    def typed(self, key: Column) -> Column:
        """Cast a key to the table's key type, returning null if the cast fails."""
        return key.try_cast(self.schema[self.key].dataType)

    def buckets_of(self, keys: Column | DataFrame) -> list[int]:
        """Collect the distinct bucket IDs of a literal key or a one-column DataFrame, bounded by the bucket count."""
        if isinstance(keys, Column):
            buckets_df = self._spark.sql("VALUES 0").select(
                hash_bucket([self.typed(keys)], self.buckets)
            )
        else:
            buckets_df = keys.select(
                hash_bucket([self.typed(keys[0])], self.buckets)
            ).distinct()
        return sorted(bucket for (bucket,) in buckets_df.collect())

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Read the given buckets (all by default), by path if there are few and with a partition filter otherwise."""
        if buckets is not None and len(buckets) <= _MAX_BUCKETS_READ_BY_PATH:
            folders = (
                f"{self._path_of(bucket)}/{BUCKET}={bucket}" for bucket in buckets
            )
            existing_folders = [
                files.literal(folder)
                for folder in folders
                if files.exists(self._spark, folder)
            ]
            return self._spark.read.schema(self.schema).parquet(*existing_folders)
        return reduce(
            DataFrame.union,
            (
                self._scan(path, bucket_ids)
                for path, bucket_ids in self.paths(buckets).items()
            ),
        )

    def _scan(self, path: str, buckets: Sequence[int]) -> DataFrame:
        schema = StructType([*self.schema]).add(BUCKET, "integer")
        df = self._spark.read.schema(schema).parquet(files.literal(path))
        if len(buckets) < self.buckets:
            df = df.filter(f"{BUCKET} IN ({', '.join(map(str, buckets))})")
        return df.drop(BUCKET)
