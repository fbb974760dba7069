"""File stream sources, historical replay, and streaming queries that resume from a checkpoint."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import DataType

from quaybook.sources.keyed import KeyedTable
from quaybook.sources.schemas import KEY, get_declared_schema
from quaybook.sources.scratch import resolve_output_folder, temporary_path
from quaybook.sources.tables import Tables

REPLAY_BATCHES = 3

# State grows with the data, so keep it on disk in RocksDB and checkpoint only the changelog.
# The session config can override these defaults.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    files_per_batch: int | None = None,
    key_type: DataType = KEY,
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream with the declared schema of ``table``."""
    # By default Spark skips files whose modification time is over a week older than the newest file it has seen.
    reader = spark.readStream.schema(get_declared_schema(table, key_type)).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


@contextmanager
def _override_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so they can be restored right after."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@dataclass(frozen=True)
class StreamConfig:
    """Output location, checkpoint location and trigger settings for a streaming job.

    With an ``interval`` such as ``1 minute`` the job runs continuously. Without one it processes the available data
    and stops. Restarting with the same ``folder`` resumes from the checkpoint. ``state_partitions`` defaults to the
    session's shuffle partition count and cannot change after the first run.
    """

    folder: str
    interval: str | None = None
    state_partitions: int | None = None

    @property
    def result(self) -> str:
        """Path of the job's output."""
        return f"{self.folder}/result"

    @property
    def waiting(self) -> str:
        """Path of the pending rows that arrived before their parent row."""
        return f"{self.folder}/waiting"

    def start(
        self,
        stream_df: DataFrame,
        configure_sink: Callable[[DataStreamWriter], DataStreamWriter],
    ) -> StreamingQuery:
        """Start a query that writes ``stream_df`` using the writer returned by ``configure_sink``."""
        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": self.interval}
        )
        writer = (
            configure_sink(stream_df.writeStream)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
        )
        spark = stream_df.sparkSession
        settings = {
            name: spark.conf.get(name, default)
            for name, default in _STATE_STORE_SETTINGS.items()
        }
        if self.state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with _override_settings(spark, settings):
            return writer.start()

    def start_batches(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass each micro-batch's new or updated rows to ``process_batch``, which must be idempotent."""
        return self.start(
            stream_df,
            lambda writer: writer.outputMode("update").foreachBatch(process_batch),
        )

    def start_upserts(
        self, aggregates_df: DataFrame, keys: Sequence[str]
    ) -> StreamingQuery:
        """Upsert the groups updated by each micro-batch. Rows hold totals, not deltas, so retries are idempotent."""
        table = self.table(aggregates_df.sparkSession, keys)
        return self.start_batches(
            aggregates_df, lambda batch_df, _: table.upsert(batch_df)
        )

    def table(self, spark: SparkSession, keys: Sequence[str]) -> KeyedTable:
        """Return the output table of a job that stores one row per key."""
        return KeyedTable(spark, self.result, keys)


def _prepare_replay_files(tables: Tables, name: str, batches: int) -> tuple[str, int]:
    """Return a folder holding the table as multiple files, and the file count. Copy the table only if it has too few."""
    folder, df = tables.path(name), tables[name]
    if folder is None or len(df.inputFiles()) < max(batches, 2):
        folder = temporary_path(tables.spark)
        df.repartition(
            max(batches, tables.spark.sparkContext.defaultParallelism)
        ).write.parquet(folder)
        df = tables.spark.read.schema(df.schema).parquet(folder)
    return folder, len(df.inputFiles())


def replay_as_streams(
    tables: Tables, start: Callable[..., StreamingQuery], *names: str, batches: int
) -> StreamConfig:
    """Replay the named tables through ``start(*streams, config)``, each in about ``batches`` micro-batches."""
    spark = tables.spark
    sources = {name: _prepare_replay_files(tables, name, batches) for name in names}
    streams = [
        read_file_stream(
            spark, folder, name, math.ceil(num_files / batches), tables.key_type(name)
        )
        for name, (folder, num_files) in sources.items()
    ]
    config = StreamConfig(resolve_output_folder(spark, None, "stream"))
    start(*streams, config).awaitTermination()
    return config
