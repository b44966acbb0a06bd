"""End-to-end tests of every job on edge-case, empty and realistic datasets."""

from tests.support import assert_rows_equal, connect_duckdb, parametrize_jobs
from tillroll.catalog import jobs
from tillroll.sql_specs import find_spec_files, load_sql_spec


@parametrize_jobs(*find_spec_files())
def test_job_output_matches_sql_spec(job, data_dir, result):
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_sql_spec(job)).to_arrow_table()
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert_rows_equal(result, expected)


@parametrize_jobs(*jobs())
def test_job_plan_has_no_cross_joins_or_row_at_a_time_udfs(outcome):
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in outcome.plan
