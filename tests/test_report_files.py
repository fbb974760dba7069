"""Check that published tables are compressed on disk."""

from pyspark.sql import functions as F

from quaybook.sources.versioned import VersionedTable
from tests.scans import total_size
from tests.support import assert_same_rows


def test_compresses_high_cardinality_strings(spark, tmp_path):
    df = spark.range(5000, numPartitions=1).select(
        F.md5(F.col("id").cast("string")).alias("number")
    )
    table = VersionedTable(spark, tmp_path)
    table.replace(df)
    assert total_size(tmp_path.rglob("*.parquet")) < 0.7 * 5000 * 32
    assert_same_rows(table.read().select("number"), df)
