"""Idempotency tests: rerunning a job on the same input changes no table and returns the same rows."""

import pytest

from ledgermill import streaming
from ledgermill.jobs import JOBS
from ledgermill.sources.schemas import SCHEMAS
from ledgermill.sources.warehouse import Tables
from tests.support import (
    collect_warehouse_rows,
    collect_sorted_rows,
    run_checks_concurrently,
)

# These two jobs record what their latest run changed, so their output differs on a rerun. They are tested separately.
RUN_REPORTING_JOBS = ("retention_sweep", "usage_counter_update")
NO_TABLE_OUTPUT_JOBS = ("csv_operations_job",)
TABLE_REWRITE_JOBS = ("table_snapshot_load", "compact_tables")
EXCLUDED_JOBS = (*RUN_REPORTING_JOBS, *NO_TABLE_OUTPUT_JOBS, *streaming.__all__)
WRITING_JOBS = [
    name
    for name, job in JOBS.items()
    if "warehouse_dir" in job.__annotations__ and name not in EXCLUDED_JOBS
]


def get_part_paths(spark, data_dir):
    tables = Tables(spark, data_dir)
    return {part.path for name in SCHEMAS for part in tables.describe(name).parts}


@pytest.fixture(scope="module")
def after_each_of_two_runs(request, spark, odd_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("reruns")

    def run_job(name):
        warehouse_dir = str(root / name)
        return (
            collect_sorted_rows(JOBS[name](spark, odd_dir, warehouse_dir)),
            collect_warehouse_rows(spark, warehouse_dir),
            get_part_paths(spark, warehouse_dir),
        )

    return run_checks_concurrently(request, lambda name: (run_job(name), run_job(name)))


@pytest.mark.parametrize("name", WRITING_JOBS)
def test_job_is_idempotent(after_each_of_two_runs, name):
    first_run, second_run = after_each_of_two_runs[name].result()
    assert first_run[0] and any(first_run[1].values())
    assert second_run[:2] == first_run[:2]


@pytest.mark.parametrize(
    "name", sorted({*WRITING_JOBS, *RUN_REPORTING_JOBS} - set(TABLE_REWRITE_JOBS))
)
def test_rerun_does_not_rewrite_existing_parts(after_each_of_two_runs, name):
    (*_, first_paths), (*_, second_paths) = after_each_of_two_runs[name].result()
    assert first_paths <= second_paths


@pytest.mark.parametrize(
    "name",
    [
        "consent_withdrawal",
        "plan_upgrades",
        "tenant_updates",
        "trial_extensions",
        "webhook_updates",
    ],
)
def test_commands_do_not_rewrite_unchanged_rows(
    spark, odd_dir, after_each_of_two_runs, name
):
    (*_, first_paths), (*_, second_paths) = after_each_of_two_runs[name].result()
    assert get_part_paths(spark, odd_dir) < first_paths == second_paths
