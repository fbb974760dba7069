"""Ingest ledger lines from CSV dumps and quarantine invalid records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from quaybook.functions.keys import guid_or_null
from quaybook.sources import files, formats
from quaybook.sources.schemas import KEY, MONEY, SCHEMAS, TEXT, SourceError
from quaybook.sources.versioned import VersionedTable

LINES_SCHEMA = SCHEMAS["acc_transaction_lines"]
LOADED = "loaded"

_HEADER_STATUS = "headings"
_CORRUPT_RECORD_COLUMN = "malformed_record"


def _parse_field(field: StructField, key_type: DataType) -> Column:
    """Parse a string field to its declared type, or null if it is invalid. Amounts must fit without rounding."""
    raw_value = F.col(field.name)
    if field.dataType == KEY and key_type == TEXT:
        return guid_or_null(raw_value)
    value = raw_value.try_cast(field.dataType)
    if field.dataType != MONEY:
        return value
    return F.when(
        (value == raw_value.try_cast("decimal(38,23)"))
        & ~raw_value.rlike(r"\.\d{23,}[1-9]"),
        value,
    )


def _has_parse_error(data_type: DataType, key_type: DataType) -> Column:
    """Return whether any non-null field of the given type fails to parse."""
    fields = [field for field in LINES_SCHEMA if field.dataType == data_type]
    return F.greatest(
        *(
            F.col(field.name).isNotNull() & _parse_field(field, key_type).isNull()
            for field in fields
        )
    )


def _file_fingerprint() -> Column:
    """Return the input file's size and modification time as a single string."""
    return F.concat_ws(
        " ", "_metadata.file_size", F.unix_millis("_metadata.file_modification_time")
    )


def read_line_dump(
    spark: SparkSession, paths: list[str], key_type: DataType = KEY
) -> DataFrame:
    """Parse all CSV records into ``LINES_SCHEMA``, adding ``dump_file``, ``dump_state`` and ``status``.

    Fields are parsed independently, so an invalid field becomes null without affecting the others. Records whose status
    is not ``loaded`` also keep their unparsed fields in ``raw``. Header rows get the status ``headings``.
    """
    raw_schema = StructType(
        [
            StructField(name, TEXT)
            for name in (*LINES_SCHEMA.names, _CORRUPT_RECORD_COLUMN)
        ]
    )
    reader = formats.create_reader(spark, formats.CSV).options(
        header=False, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    # Records are split at line feeds, so a CRLF file leaves a carriage return, and any quotes, on the last amount.
    last_column = LINES_SCHEMA.names[-1]
    cleaned_last_value = F.nullif(
        F.regexp_replace(last_column, r'\A("?)(.*)\1\r\z', "$2"), F.lit("")
    )
    status = (
        F.when(
            F.concat_ws(",", *LINES_SCHEMA.names).rlike(
                f"(?i)^\ufeff?{','.join(LINES_SCHEMA.names)}$"
            ),
            _HEADER_STATUS,
        )
        .when(F.col(_CORRUPT_RECORD_COLUMN).isNotNull(), "wrong_field_count")
        .when(_has_parse_error(MONEY, key_type), "bad_amount")
        .when(_has_parse_error(KEY, key_type) | F.col("al_pk").isNull(), "bad_key")
        .when(F.col("al_ah").isNull(), "no_document_key")
        .otherwise(LOADED)
    )
    records_df = reader.schema(raw_schema).load([*map(files.literal, paths)])
    lineage_columns = {
        "dump_file": F.col("_metadata.file_path"),
        "dump_state": _file_fingerprint(),
    }
    records_df = records_df.withColumns(
        lineage_columns | {last_column: cleaned_last_value}
    )
    return records_df.withColumn("status", status).select(
        *(_parse_field(field, key_type).alias(field.name) for field in LINES_SCHEMA),
        "dump_file",
        "dump_state",
        "status",
        F.when(F.col("status") != LOADED, F.struct(*raw_schema.names)).alias("raw"),
    )


def _check_files_unchanged(files_df: DataFrame, ingested_df: DataFrame) -> None:
    """Raise if a file has changed since it was ingested. Files ingested without a fingerprint cannot be checked."""
    if "dump_state" in ingested_df.columns:
        if (
            changed_file := files_df.join(ingested_df, "dump_file")
            .filter("state != dump_state")
            .select("path")
            .first()
        ):
            raise SourceError(
                f"{changed_file['path']} has changed since it was taken in; deliver new records in a new file"
            )


class LineIngestor:
    """Maintains the lines table, its quarantine and the list of ingested files under ``root``, committed atomically.

    Keys are integers, or GUIDs if ``key_type`` is the string type.
    """

    def __init__(self, spark: SparkSession, root: str, key_type: DataType = KEY):
        self._key_type = key_type
        self._store = VersionedTable(spark, root, partition_by=["area"])

    def ingest(self, dump_folder: str) -> None:
        """Ingest the folder's new files in one pass, skipping known files regardless of how the path is written.

        Nothing is committed if a file lacks the expected header or has changed since it was ingested.
        """
        spark = self._store.spark
        area = F.col("area")
        status = F.col("status")
        files_df = spark.read.format("binaryFile").load(str(dump_folder))
        files_df = files_df.select(
            "path",
            F.col("_metadata.file_path").alias("dump_file"),
            _file_fingerprint().alias("state"),
        )
        if self._store.exists:
            ingested_df = self._store.read().filter(area == _HEADER_STATUS)
            _check_files_unchanged(files_df, ingested_df)
            files_df = files_df.join(ingested_df, "dump_file", "left_anti")
        if not (paths := [row["path"] for row in files_df.collect()]):
            return
        target_area = (
            F.when(status == LOADED, "lines")
            .when(status == _HEADER_STATUS, _HEADER_STATUS)
            .otherwise("quarantine")
        )
        staged_write = self._store.write_draft(
            read_line_dump(spark, paths, self._key_type).withColumn("area", target_area)
        )
        header_check_df = (
            self._store.read_draft(staged_write)
            .groupBy("dump_file")
            .agg(F.bool_or(area == _HEADER_STATUS).alias("headed"))
        )
        if headerless_file := header_check_df.filter("NOT headed").first():
            raise SourceError(
                f"{headerless_file['dump_file']} lacks the headings {','.join(LINES_SCHEMA.names)}"
            )
        self._store.commit(staged_write)

    def lines(self) -> DataFrame:
        """Return the successfully loaded lines."""
        return (
            self._store.read()
            .filter(F.col("area") == "lines")
            .select(*LINES_SCHEMA.names)
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined records, with the reason in ``status`` and the unparsed fields in ``raw``."""
        return (
            self._store.read()
            .filter(F.col("area") == "quarantine")
            .select(*LINES_SCHEMA.names, "status", "raw")
        )

    def records(self) -> DataFrame:
        """Return all loaded and quarantined records with their ``status``."""
        return (
            self._store.read()
            .filter(F.col("area") != _HEADER_STATUS)
            .select(*LINES_SCHEMA.names, "status")
        )
