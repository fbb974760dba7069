"""Tests for table loading, CSV dump ingestion, and the storage layer that jobs write to."""

import csv
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quaybook import Tables
from quaybook.sources.formats import CSV, create_reader, create_writer
from quaybook.sources.keyed import KeyedTable
from quaybook.sources.line_dumps import LINES_SCHEMA, LineIngestor
from quaybook.sources.loading import load_source_tables, open_stored_tables
from quaybook.sources.schemas import SCHEMAS, SourceError
from quaybook.sources.scratch import materialize, release_materialized, shared_folder
from quaybook.sources.versioned import VersionedTable
from tests.rows import JOB, line
from tests.support import assert_same_rows, make_dataframe, make_tables, values


def test_load_preserves_source_rows_and_overwrites_previous_load(
    spark, data_folder, scrambled_folder, tmp_path
):
    load_source_tables(spark, data_folder / "sf0.001", tmp_path)
    load_source_tables(spark, scrambled_folder, tmp_path)
    source_tables = Tables.from_folder(spark, scrambled_folder)
    stored_tables = open_stored_tables(spark, tmp_path)
    for name in SCHEMAS:
        assert sorted(map(repr, stored_tables[name].collect())) == sorted(
            map(repr, source_tables[name].collect())
        )


@pytest.mark.parametrize(
    "keys, message",
    [([1, 2, 2], "jh_pk is 2 on 2 row"), ([1, None], "jh_pk is null on 1 row")],
)
def test_duplicate_or_null_primary_key_fails_load_before_any_commit(
    spark, tmp_path, keys, message
):
    with pytest.raises(SourceError, match=f"job_header.{message}"):
        load_source_tables(
            spark,
            make_tables(spark, job_header=[dict(jh_pk=key) for key in keys]),
            tmp_path,
        )
    assert not any(VersionedTable(spark, tmp_path / name).exists for name in SCHEMAS)


def test_schema_validation_reports_missing_or_mistyped_column(spark, tmp_path):
    tables = make_tables(spark)
    tables.jobs.drop("jh_jobnum").write.parquet(f"{tmp_path}/job_header.parquet")
    tables.links.withColumn("jn_js", F.lit("x")).write.parquet(
        f"{tmp_path}/job_con_ship_link.parquet"
    )
    checked_tables = Tables.from_folder(spark, tmp_path, check=True)
    with pytest.raises(SourceError, match="job_header.jh_jobnum is missing"):
        checked_tables["job_header"]
    with pytest.raises(
        SourceError, match="job_con_ship_link.jn_js is string, expected bigint"
    ):
        checked_tables["job_con_ship_link"]


def test_catalog_tables_are_conformed_to_declared_schema(spark):
    jobs_df = make_tables(spark, job_header=[JOB]).jobs
    spark.sql("CREATE DATABASE freight")
    jobs_df.select(
        F.lit(0).alias("extra"), *reversed(jobs_df.columns)
    ).write.saveAsTable("freight.job_header")
    assert_same_rows(Tables.from_catalog(spark, "freight").jobs, jobs_df)


def test_free_text_round_trips_through_csv_dump(spark, tmp_path):
    # These edge-case descriptions are synthetic test data.
    texts = [
        None,
        "",
        " ",
        " outer ",
        'a "quote"',
        '"',
        '""',
        "a,b",
        "back\\",
        '\\"',
        "\\N",
        "null",
        "#N/A",
        "\t",
    ]
    texts += [
        "a\nb",
        "a\rb",
        "a\r\nb",
        "\r",
        "\n",
        "end\r",
        "運賃 é 🚢",
        "\ufeffmark",
        "nul\0",
        "long " * 5000,
    ]
    rows = [
        line(key, 1, text, al_desc=text, al_lineamount="-999999999999999.9999")
        for key, text in enumerate(texts)
    ]
    lines_df = make_tables(spark, acc_transaction_lines=rows).lines
    create_writer(lines_df.coalesce(1), CSV).save(f"{tmp_path}/dump")
    ingestor = LineIngestor(spark, tmp_path / "lines")
    ingestor.ingest(tmp_path / "dump")
    assert_same_rows(ingestor.lines(), lines_df)

    with next(tmp_path.glob("dump/*.csv")).open(
        newline="", encoding="utf-8"
    ) as csv_file:
        assert [record["al_desc"] for record in csv.DictReader(csv_file)] == [
            text or "" for text in texts
        ]


@pytest.mark.parametrize("ansi", [True, False])
def test_csv_writes_plain_decimals_and_microsecond_timestamps(
    spark, configure, tmp_path, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    df = make_dataframe(
        spark,
        "rate decimal(18,9), time timestamp_ntz",
        [(Decimal(0), datetime(2024, 1, 2, 3, 4, 5, 6))],
    )
    create_writer(df, CSV).save(f"{tmp_path}/out")
    assert (
        next(tmp_path.glob("out/*.csv")).read_text()
        == "rate,time\n0.000000000,2024-01-02 03:04:05.000006\n"
    )
    assert_same_rows(
        create_reader(spark, CSV).schema(df.schema).load(f"{tmp_path}/out"), df
    )


def test_each_record_is_loaded_or_quarantined_exactly_once(spark, tmp_path):
    # The malformed records are synthetic test data.
    records = [
        "1,9,,,USD,good,1.5,,",
        "2,,,,USD,both,#N/A,2,",
        "3,,,,USD,loose,1,,",
        "4,x,,,USD,key,1,,",
        "5,9,short",
    ]
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "lines.csv").write_text(
        "\n".join([",".join(LINES_SCHEMA.names), *records])
    )
    for _ in range(2):
        ingestor = LineIngestor(spark, tmp_path / "lines")
        ingestor.ingest(tmp_path / "dump")
    assert values(ingestor.lines(), "al_pk", "al_lineamount") == [(1, Decimal("1.5"))]
    assert values(
        ingestor.quarantine(), "al_pk", "status", "al_osamount", "raw.al_lineamount"
    ) == [
        (2, "bad_amount", 2, "#N/A"),
        (3, "no_document_key", None, "1"),
        (4, "bad_key", None, "1"),
        (5, "wrong_field_count", None, None),
    ]


def test_late_arriving_file_is_ingested_once_across_equivalent_paths(spark, tmp_path):
    dump_dir = tmp_path / "a dump"
    ingestor = LineIngestor(spark, tmp_path / "lines")
    dump_dir.mkdir()
    for key, equivalent_path in enumerate(
        [f"{dump_dir}/", f"file:{tmp_path}/./a dump"]
    ):
        (dump_dir / f"part [{key}].csv").write_text(
            f"{','.join(LINES_SCHEMA.names)}\n{key},9,,,USD,text,1,,\n"
        )
        ingestor.ingest(dump_dir)
        ingestor.ingest(equivalent_path)
    assert values(ingestor.records(), "al_pk", "status") == [
        (0, "loaded"),
        (1, "loaded"),
    ]

    (dump_dir / "other.csv").write_text(
        f"{','.join(reversed(LINES_SCHEMA.names))}\n,,1,text,USD,,,9,2\n"
    )
    with pytest.raises(SourceError, match="other.csv lacks the headings"):
        ingestor.ingest(dump_dir)
    assert ingestor.records().count() == 2


def test_file_modified_after_ingestion_raises(spark, tmp_path):
    dump_dir = tmp_path / "dump"
    ingestor = LineIngestor(spark, tmp_path / "lines")
    dump_dir.mkdir()
    (dump_dir / "day.csv").write_text(
        f"{','.join(LINES_SCHEMA.names)}\n1,9,,,USD,text,1,,\n"
    )
    ingestor.ingest(dump_dir)
    with (dump_dir / "day.csv").open("a") as file:
        file.write("2,9,,,USD,text,1,,\n")
    with pytest.raises(SourceError, match="day.csv has changed"):
        ingestor.ingest(dump_dir)


def test_ingest_handles_crlf_and_never_rounds_amounts(spark, tmp_path):
    # The records are synthetic test data.
    records = [
        '1,9,,,USD,"a\r\nb\r",1.50000,,2',
        "2,9,,,USD,x,1.23456,,",
        '3,9,,,USD,y,1E-4,,"7"',
    ]
    (tmp_path / "dump").mkdir()
    content = "\r\n".join(
        [",".join(LINES_SCHEMA.names), *records, "4,9,,,USD,z,1E-5,,", ""]
    )
    (tmp_path / "dump" / "lines.csv").write_bytes(content.encode("utf-8-sig"))
    ingestor = LineIngestor(spark, tmp_path / "lines")
    ingestor.ingest(tmp_path / "dump")
    assert values(
        ingestor.records(), "al_pk", "al_desc", "al_lineamount", "al_gstvat", "status"
    ) == [
        (1, "a\r\nb\r", Decimal("1.5"), 2, "loaded"),
        (2, "x", None, None, "bad_amount"),
        (3, "y", Decimal("0.0001"), 7, "loaded"),
        (4, "z", None, None, "bad_amount"),
    ]


def test_uncommitted_draft_is_not_visible_to_readers(spark, tmp_path):
    root = tmp_path / "a table"
    table = VersionedTable(spark, root)
    table.append(spark.range(2))
    uncommitted_draft = table.write_draft(spark.range(100))
    reopened_table = VersionedTable(spark, root)
    reopened_table.append(spark.range(5, 6))
    assert values(reopened_table.read(), "id") == [0, 1, 5]
    assert reopened_table.unused_versions() == [
        f"{root}/{uncommitted_draft.folders[0]}"
    ]


def test_writer_with_stale_snapshot_cannot_commit(spark, tmp_path):
    first_writer = VersionedTable(spark, tmp_path)
    stale_writer = VersionedTable(spark, tmp_path)
    first_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.append(spark.range(9))
    assert VersionedTable(spark, tmp_path).read().count() == 1


def test_upsert_keeps_latest_row_per_key(spark, tmp_path):
    expected = {}
    for step, keys in enumerate([(1, 2, None), (2, 3), (2, None), (0, 3), (), (1,)]):
        table = KeyedTable(spark, tmp_path, ["k"], buckets=3 + step)
        table.upsert(
            make_dataframe(spark, "k long, step int", [(key, step) for key in keys])
        )
        expected |= dict.fromkeys(keys, step)
        rows = values(table.current())
        assert len(rows) == len(expected) and dict(rows) == expected
        assert len(table.current().inputFiles()) <= 3


def test_upsert_rewrites_only_affected_buckets(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"], buckets=20)
    table.upsert(spark.range(50_000).withColumn("value", F.xxhash64("id")))
    original_files = set(table.current().inputFiles())
    for step in range(7):
        table.upsert(make_dataframe(spark, "id long, value long", [(step % 3, step)]))
    df = KeyedTable(spark, tmp_path, ["id"]).current()
    assert len(original_files & set(df.inputFiles())) >= 17 and df.count() == 50_000
    assert "Join" not in df._jdf.queryExecution().optimizedPlan().toString()
    assert values(df.filter("id < 3")) == [(0, 6), (1, 4), (2, 5)]


def test_release_deletes_only_materialized_files(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/own")
    external_df = spark.read.parquet(f"{tmp_path}/own")
    materialized_df = materialize(spark.range(3))
    release_materialized(external_df, materialized_df)
    assert external_df.count() == 3
    assert not any(
        Path(file.removeprefix("file:")).exists()
        for file in materialized_df.inputFiles()
    )


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert values(materialized_df, "id") == [0, 1, 2]
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    assert all(
        Path(file.removeprefix("file:")).is_relative_to(shared_dir)
        for file in materialized_df.inputFiles()
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
