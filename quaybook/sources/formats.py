"""Readers and writers for stored tables, dumps and exports. Every format round-trips rows losslessly."""

from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

PARQUET = "parquet"
CSV = "csv"

# Unlike Snappy, zstd also compresses high-cardinality strings such as GUIDs and document numbers.
PARQUET_CODEC = "zstd"

# RFC 4180 quoting with LF line endings. Null is written as an empty field and an empty string as "".
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def create_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    """Return a writer for ``df`` configured for the file format."""
    if file_format == PARQUET:
        return df.write.format(PARQUET).option("compression", PARQUET_CODEC)
    if file_format != CSV:
        return df.write.format(file_format)
    # Cast decimals to strings to avoid scientific notation: the CSV writer would output a zero rate as 0E-9.
    decimal_strings = {
        name: F.col(name).try_cast("string")
        for name, dtype in df.dtypes
        if dtype.startswith("decimal")
    }
    return df.withColumns(decimal_strings).write.format(CSV).options(**_CSV_OPTIONS)


def create_reader(spark: SparkSession, file_format: str) -> DataFrameReader:
    """Return a reader configured for the file format."""
    if file_format != CSV:
        return spark.read.format(file_format)
    # Spark reads an empty field as nullValue and then turns every field equal to nullValue into null. A random sentinel
    # that appears in no file keeps "" distinct from null.
    return spark.read.format(CSV).options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid4().hex
    )
