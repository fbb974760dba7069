"""Versioned output tables with atomic commits on plain files.

Spark writes each change to a new ``version=...`` folder. A small manifest, written last, lists the folders that make up
the table. A job that fails midway therefore leaves the previous snapshot readable, and nothing is ever overwritten or
deleted.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quaybook.sources import files, formats

VERSION = "version"


@dataclass(frozen=True)
class Manifest:
    """A table snapshot. ``folders`` are relative to the table root; ``notes`` holds writer-defined metadata."""

    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but not yet committed to the table."""

    schema: dict
    folders: list[str]


class VersionedTable:
    """A table under ``root``, read as of the time it was opened. Supports only one writer at a time."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: Sequence[str] = (),
        file_format: str = formats.PARQUET,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._partition_by = list(partition_by)
        self._format = file_format
        self.manifest = self._newest_manifest()

    def _manifest_path(self, manifest_number: int) -> str:
        return f"{self.root}/_manifests/{manifest_number:010d}.json"

    def _newest_manifest(self) -> Manifest:
        """Load the latest manifest. Numbers are consecutive, so an exponential search avoids listing all manifests."""

        def is_missing(manifest_number: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(manifest_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if not (
            latest_number := bisect_left(range(1, upper_bound), True, key=is_missing)
        ):
            return Manifest()
        return Manifest(
            **json.loads(
                files.read_text(self.spark, self._manifest_path(latest_number))
            )
        )

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self.manifest.number > 0

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot, or a subset of its ``folders``, including the ``version`` column."""
        if not self.exists:
            raise FileNotFoundError(f"no table at {self.root}")
        return self._scan(
            self.manifest.schema, self.manifest.folders if folders is None else folders
        )

    def read_draft(self, staged_write: StagedWrite) -> DataFrame:
        """Read the rows of a staged write, so that they can be validated before the commit."""
        return self._scan(staged_write.schema, staged_write.folders)

    def _scan(self, schema: dict, folders: Sequence[str]) -> DataFrame:
        read_schema = StructType.fromJson(schema).add(VERSION, "string")
        reader = (
            formats.create_reader(self.spark, self._format)
            .schema(read_schema)
            .option("basePath", self.root)
        )
        return reader.load([f"{self.root}/{folder}" for folder in folders]).select(
            *read_schema.names
        )

    def write_draft(self, rows: DataFrame) -> StagedWrite:
        """Stage ``rows`` in a new version folder. Version names sort in commit order."""
        folder = f"{VERSION}=v{self.manifest.number + 1:010d}-{uuid4().hex[:8]}"
        formats.create_writer(rows, self._format).partitionBy(*self._partition_by).save(
            f"{self.root}/{folder}"
        )
        pattern = "/".join([folder, *(f"{column}=*" for column in self._partition_by)])
        return StagedWrite(
            rows.schema.jsonValue(),
            files.glob_relative_paths(self.spark, self.root, pattern),
        )

    def commit(
        self, staged_write: StagedWrite, replacing: Iterable[str] = (), **notes: object
    ) -> None:
        """Commit a staged write, remove the ``replacing`` folders from the manifest and merge in ``notes``."""
        replaced_folders = set(replacing)
        retained_folders = [
            folder for folder in self.manifest.folders if folder not in replaced_folders
        ]
        manifest = Manifest(
            self.manifest.number + 1,
            staged_write.schema,
            retained_folders + staged_write.folders,
            {**self.manifest.notes, **notes},
        )
        files.create_text(
            self.spark,
            self._manifest_path(manifest.number),
            json.dumps(asdict(manifest)),
        )
        self.manifest = manifest

    def append(self, rows: DataFrame, **notes: object) -> None:
        """Append ``rows`` to the table."""
        self.commit(self.write_draft(rows), **notes)

    def replace(self, rows: DataFrame, **notes: object) -> None:
        """Replace the entire contents of the table with ``rows``."""
        self.commit(self.write_draft(rows), self.manifest.folders, **notes)

    def unused_versions(self) -> list[str]:
        """List the version folders that the current manifest does not reference, for use by a retention policy."""
        referenced_versions = {folder.split("/")[0] for folder in self.manifest.folders}
        all_versions = files.glob_relative_paths(self.spark, self.root, f"{VERSION}=*")
        return [
            f"{self.root}/{folder}"
            for folder in all_versions
            if folder not in referenced_versions
        ]


def parse_partition_value(folder: str, column: str) -> str:
    """Extract a partition column's value from a folder path such as ``version=v1/month=2024-01``."""
    return dict(segment.split("=", 1) for segment in folder.split("/"))[column]
