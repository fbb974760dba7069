"""Materialization of intermediate results to the cluster's shared folder, so that they survive executor loss."""

from os import PathLike
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from quaybook.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_local_folder: str | None = None
_session_folders: WeakKeyDictionary[SparkSession, str] = WeakKeyDictionary()
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def set_local_folder(folder: str | PathLike | None) -> None:
    """Name the folder for single-machine sessions that have no ``spark.checkpoint.dir``. Clusters never use it."""
    global _local_folder
    _local_folder = folder and str(folder)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder and sc.master.partition("[")[0] == "local":
        folder = _local_folder
    if not folder:
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, label: str
) -> str:
    """Return ``output_folder`` if given, otherwise a new unique path in the shared folder."""
    return (
        str(output_folder)
        if output_folder
        else f"{shared_folder(spark)}/quaybook-{label}-{uuid4().hex}"
    )


def temporary_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder whose contents are retained until the application ends."""
    if spark not in _session_folders:
        _session_folders[spark] = files.create_temporary_folder(
            spark, shared_folder(spark), "quaybook-tmp"
        )
    return f"{_session_folders[spark]}/{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to temporary Parquet files and read them back.

    This truncates the lineage. Downstream steps also get column pruning and accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    path = temporary_path(spark)
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files behind :func:`materialize` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            files.remove_temporary_path(df.sparkSession, path)
