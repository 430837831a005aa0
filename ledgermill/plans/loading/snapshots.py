"""Snapshot loading of operational tables and warehouse table maintenance."""

from collections.abc import Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgermill.operators.keyed import union_by_name
from ledgermill.operators.listing import validate_choice
from ledgermill.session import run_in_parallel
from ledgermill.sources.constants import create_literal_df
from ledgermill.sources.jdbc import Database
from ledgermill.sources.schemas import SCHEMAS, id_column
from ledgermill.sources.warehouse import Transaction, Warehouse

SNAPSHOT_TABLES = (
    "tenants",
    "party_cards",
    "stock_cards",
    "invoices",
    "erp_codes",
    "consents",
    "audit_log",
)


class SchemaMismatchError(ValueError):
    """Raised when a source table is missing or doesn't match its declared schema."""


def validate_schema(df: DataFrame, table: str) -> None:
    """Raise ``SchemaMismatchError`` listing any declared columns that are missing or have the wrong type."""

    def normalize_type(dtype: str) -> str:
        """Treat both timestamp types as equal: writers use either for UTC times, and both read the same."""
        return dtype.replace("timestamp_ntz", "timestamp")

    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[table])
    }
    mismatches = [
        (
            f"{name} is {actual_types[name]} instead of {dtype}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, dtype in expected_types.items()
        if normalize_type(actual_types.get(name, "")) != normalize_type(dtype)
    ]
    if mismatches:
        raise SchemaMismatchError(f"Table {table}: {'; '.join(mismatches)}.")


def _read_validated(
    warehouse: Warehouse, table: str, database: Database | None
) -> DataFrame:
    spark = warehouse.spark
    path = warehouse.landed_path(table)
    try:
        source_df = (
            database.read(spark, table) if database else spark.read.parquet(path)
        )
    except AnalysisException as error:
        raise SchemaMismatchError(
            f"Table {table} is missing or can't be read."
        ) from error
    validate_schema(source_df, table)
    return source_df if database else spark.read.schema(SCHEMAS[table]).parquet(path)


def _select_row_metadata(df: DataFrame, table: str) -> DataFrame:
    row_id = "bigint(NULL)" if id_column(table) == "tenant_id" else id_column(table)
    created_at = (
        "created_at" if "created_at" in df.columns else "cast(NULL AS timestamp_ntz)"
    )
    return df.selectExpr(
        f"'{table}' AS source_table",
        "tenant_id",
        f"{row_id} AS id",
        f"{created_at} AS created_at",
    )


def table_snapshot_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    tables: Sequence[str] = SNAPSHOT_TABLES,
    database: Database | None = None,
) -> DataFrame:
    """Snapshot the operational tables and return the row count, ID range and latest creation time per table and tenant.

    Tables are read from the landing directory, or from ``database`` if provided. All schemas are validated before
    any table is written, and all tables are committed in one transaction.

    Raises ``ValueError`` if jobs have already written to the warehouse, because their logs would still record
    changes, including erasures, that the new snapshot had reverted.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    if not set(warehouse.manifest.tables) <= set(SCHEMAS):
        raise ValueError(
            f"Jobs have already worked in {warehouse.root}; load the snapshot into a new warehouse."
        )
    read_tasks = [
        partial(
            _read_validated,
            warehouse,
            validate_choice("table", table, SCHEMAS),
            database,
        )
        for table in tables
    ]
    source_dfs = run_in_parallel(spark, read_tasks)
    # Sorting within partitions needs no shuffle and lets single-tenant reads skip most Parquet pages.
    snapshot = {
        table: df.sortWithinPartitions("tenant_id")
        for table, df in zip(tables, source_dfs)
    }
    with warehouse.transaction() as transaction:
        written_tables = transaction.write_all(replace=snapshot)
    return (
        union_by_name(
            _select_row_metadata(df, table) for table, df in written_tables.items()
        )
        .groupBy("source_table", "tenant_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.max("created_at").alias("newest_at"),
        )
    )


def _compact(transaction: Transaction, table: str) -> DataFrame:
    """Compact a table, range-partitioning declared tables by tenant and logs by time to enable file skipping."""
    df = transaction.read(table)
    time_column = transaction.warehouse.describe(table).time_column
    if table in SCHEMAS:
        df = df.orderBy("tenant_id", id_column(table))
    else:
        df = (
            df.orderBy(time_column, df.columns[0])
            if time_column
            else df.hint("rebalance")
        )
    compacted_df = transaction.compact(table, df)
    return compacted_df.agg(
        F.lit(table).alias("source_table"), F.count("*").alias("row_count")
    )


def compact_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    tables: Sequence[str] = SNAPSHOT_TABLES,
) -> DataFrame:
    """Compact tables into evenly sized files and return each table's row count.

    Run periodically on tables that jobs and workers append to, to merge the small files they accumulate.
    """
    with Warehouse(spark, data_dir, warehouse_dir).transaction() as transaction:
        return union_by_name(
            run_in_parallel(
                spark, (partial(_compact, transaction, table) for table in tables)
            )
        )


def unused_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unreferenced directories in the warehouse at ``data_dir``. Delete them only while no job is running."""
    paths = Warehouse(spark, data_dir, data_dir).unused_folders()
    return create_literal_df(spark, ({"path": path} for path in paths), "path: string")
