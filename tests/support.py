"""Helpers for writing small landing tables and comparing results."""

import math
import uuid
from collections import Counter
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgermill.sources.schemas import SCHEMAS
from ledgermill.sources.warehouse import Tables
from ledgermill.statements import statement


@cache
def arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))


def write_landing_tables(landing_dir: str, **tables: list[dict] | pa.Table) -> str:
    """Append one Parquet file to each named table in the landing directory. Missing columns default to null."""
    for name, rows in tables.items():
        table_dir = Path(landing_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = (
            rows
            if isinstance(rows, pa.Table)
            else pa.Table.from_pylist(rows, arrow_schema(name))
        )
        pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return landing_dir


def read_landing_table(landing_dir: str, table: str) -> pa.Table:
    return pq.read_table(Path(landing_dir) / f"{table}.parquet")


def run_sql(landing_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(landing_dir) / f"{name}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value):
    if isinstance(value, float):
        return True, round(value, 4)
    return (
        (False, 0)
        if value is None
        else (True, repr(value) if isinstance(value, list | dict) else value)
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    if len(actual_rows) != len(expected_rows) or not all(
        all(map(_is_close, *pair)) for pair in zip(actual_rows, expected_rows)
    ):
        actual_counts = Counter(map(repr, actual_rows))
        expected_counts = Counter(map(repr, expected_rows))
        extra = list(actual_counts - expected_counts)
        missing = list(expected_counts - actual_counts)
        raise AssertionError(
            f"{len(extra)} surplus rows {extra[:3]}\n{len(missing)} missing rows {missing[:3]}"
        )


def assert_matches_statement(
    result_df: DataFrame, job_name: str, landing_dir: str
) -> pa.Table:
    """Assert that a job's column names, types and rows match its reference SQL, and return the job's rows."""
    actual = result_df.toArrow()
    expected = run_sql(landing_dir, statement(job_name))
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(actual, expected)
    return actual


def run_checks_concurrently(
    request, check: Callable[[str], object]
) -> dict[str, Future]:
    """Run ``check`` concurrently for the ``name`` parameter of each selected test that uses the calling fixture.

    Small Spark jobs spend most of their time waiting, so this is several times faster than running them sequentially.
    """
    names = {
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    }
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, name) for name in sorted(names)}


def collect_warehouse_rows(spark, warehouse_dir: str) -> dict[str, list[tuple]]:
    """Collect the rows of every committed warehouse table, keyed by table name."""
    tables = Tables(spark, warehouse_dir)
    return {
        name: collect_sorted_rows(tables.read(name), *sorted(tables.read(name).columns))
        for name in tables.manifest.tables
    }


def read_added_audit_rows(spark, warehouse_dir: str) -> DataFrame:
    """Return the audit rows added by jobs, excluding those already in the landing data."""
    tables = Tables(spark, warehouse_dir)
    return tables.read("audit_log").join(
        Tables(spark, tables.manifest.landing).read("audit_log"), "audit_id", "anti"
    )


def read_latest_part(spark, warehouse_dir: str, table: str) -> DataFrame:
    """Read the rows persisted by the most recent write to a table."""
    return spark.read.parquet(
        Tables(spark, warehouse_dir).describe(table).parts[-1].path
    )


def get_query_plan(df: DataFrame) -> str:
    """Return the ``explain("formatted")`` text without capturing stdout, which would interleave across threads."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
