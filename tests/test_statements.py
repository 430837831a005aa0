"""Check that each job with reference SQL returns the same columns and rows as that SQL does in DuckDB."""

import pytest

from ledgermill.jobs import JOBS
from ledgermill.sources.schemas import SCHEMAS
from ledgermill.statements import has_statement
from tests.support import (
    assert_matches_statement,
    write_landing_tables,
    run_checks_concurrently,
)

parametrize_sql_jobs = pytest.mark.parametrize(
    "name", [name for name in JOBS if has_statement(name)]
)


def _compare_all(request, spark, data_dir):
    return run_checks_concurrently(
        request,
        lambda name: assert_matches_statement(
            JOBS[name](spark, data_dir), name, data_dir
        ).num_rows,
    )


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, sample_dir):
    return _compare_all(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_odd_tables(request, cluster_like, odd_dir):
    return _compare_all(request, cluster_like, odd_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    return _compare_all(
        request,
        spark,
        write_landing_tables(
            str(tmp_path_factory.mktemp("empty")), **{name: [] for name in SCHEMAS}
        ),
    )


@parametrize_sql_jobs
def test_job_matches_reference_sql_on_sample_tables(on_sample_tables, name):
    assert on_sample_tables[name].result() > 0


@parametrize_sql_jobs
def test_job_matches_reference_sql_on_edge_case_tables_without_broadcasts(
    on_odd_tables, name
):
    assert on_odd_tables[name].result() > 0


@parametrize_sql_jobs
def test_job_matches_reference_sql_on_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()


def test_comparison_detects_wrong_value_and_duplicate_row(spark, sample_dir):
    correct_df = JOBS["plan_revenue"](spark, sample_dir)
    for incorrect_df in (
        correct_df.withColumn("active_count", correct_df.active_count + 1),
        correct_df.union(correct_df.limit(1)),
    ):
        with pytest.raises(AssertionError, match="surplus"):
            assert_matches_statement(incorrect_df, "plan_revenue", sample_dir)
