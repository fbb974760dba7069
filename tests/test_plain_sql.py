"""Check that every job with a plain SQL equivalent returns the same rows as that statement."""

import pyarrow.parquet as pq
import pytest

from quaybook.jobs import JOBS
from quaybook.plain_sql import load_statement, statement_names
from quaybook.sources.schemas import SCHEMAS
from tests.support import make_arrow_table, assert_matches_sql, connect_duckdb

JOBS_WITH_SQL = [name for name in JOBS if name in statement_names()]


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        pq.write_table(make_arrow_table(name, []), folder / f"{name}.parquet")
    return folder


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, data_folder, name):
    folder = data_folder / "sf0.01"
    assert_matches_sql(
        JOBS[name](spark, folder), connect_duckdb(folder), load_statement(name)
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_scrambled_tables_with_shuffle_joins_in_non_default_time_zone(
    spark, scrambled_folder, configure, name
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.session.timeZone": "America/Santiago",
        }
    )
    result_df = JOBS[name](spark, scrambled_folder)
    assert_matches_sql(
        result_df, connect_duckdb(scrambled_folder), load_statement(name)
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node_name in plan
        for node_name in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
    )


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(spark, empty_folder, name):
    result_df = JOBS[name](spark, empty_folder)
    if name in JOBS_WITH_SQL:
        assert_matches_sql(
            result_df, connect_duckdb(empty_folder), load_statement(name)
        )
    else:
        assert result_df.collect() == []
