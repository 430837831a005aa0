"""Data portability exports of all records stored for a data subject."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.clock import DEFAULT_AS_OF, epoch_micros
from ledgermill.functions.json_values import build_json_object
from ledgermill.functions.logic import all_not_null, first_matching_rule, fill_null
from ledgermill.operators.intervals import (
    MIN_BOUND,
    MAX_BOUND,
    range_join,
    sum_by_interval,
)
from ledgermill.operators.keyed import lookup_join, union_by_name
from ledgermill.operators.listing import validate_choice
from ledgermill.plans.privacy.audit import AUDIT_LOG_TABLE, build_audit_entries
from ledgermill.plans.privacy.export_files import ExportFiles
from ledgermill.session import run_in_parallel
from ledgermill.sources.files import FORMATS
from ledgermill.sources.logs import get_command_requests
from ledgermill.sources.schemas import SCHEMAS, SUBJECT_KEY, id_column
from ledgermill.sources.warehouse import Tables, Warehouse

OUTCOMES_TABLE = "export_request_outcomes"
EXPORT_FILES = "subject_exports"
EXPORT_ALL_PERMISSION = "kvkk:export_all"

# For each exported table, its main descriptive column and its row count column in the manifest.
MAIN_TEXT_COLUMNS = {
    "party_cards": "title",
    "messages": "message_text",
    "consents": "consent_text",
    AUDIT_LOG_TABLE: "event_type",
}
COUNT_COLUMNS = dict(
    zip(MAIN_TEXT_COLUMNS, ("party_rows", "message_rows", "consent_rows", "audit_rows"))
)
# A request's date range applies only to these tables.
DATE_FILTERED_TABLES = ("party_cards", "messages")
FILES_BY_TABLE = {
    table: ExportFiles(table, SCHEMAS[table]) for table in MAIN_TEXT_COLUMNS
}


def decide_exports(log: DataFrame) -> DataFrame:
    """Return export requests with their ``outcome``. Exporting another subject's data requires ``EXPORT_ALL_PERMISSION``."""
    arg_columns = [
        f"privacy_args.{name}"
        for name in ("export_format", "include_audit", "date_from", "date_to")
    ]
    outcome = first_matching_rule(
        {
            "invalid": ~all_not_null(*SUBJECT_KEY)
            | ~F.col("privacy_args.export_format").isin(*FORMATS),
            "exported": F.expr("user_id = subject_id")
            | F.array_contains("permissions", EXPORT_ALL_PERMISSION),
        },
        "forbidden",
    )
    requests = get_command_requests(
        log,
        "export_data",
        "user_id",
        "subject_id",
        *arg_columns,
        outcome.alias("outcome"),
    )
    return requests.fillna({"export_format": "json", "include_audit": True})


def _with_date_range(requests: DataFrame) -> DataFrame:
    """Add the requested date range as ``lo`` and ``hi``. Only fully unbounded requests match null timestamps."""
    default_start = F.when(F.isnull("date_to"), MIN_BOUND).otherwise(MIN_BOUND + 1)
    return requests.withColumns(
        {
            "lo": F.coalesce(epoch_micros("date_from"), default_start),
            "hi": fill_null(epoch_micros("date_to"), MAX_BOUND),
        }
    )


def _with_created_micros(df: DataFrame) -> DataFrame:
    return df.withColumn("at", fill_null(epoch_micros("created_at"), MIN_BOUND))


def count_export_rows(
    outcomes: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the rows to export per request and table without joining requests to individual rows."""

    def build_row_indicators(table_names: Sequence[str]) -> DataFrame:
        return union_by_name(
            tables[name].select(*SUBJECT_KEY, "created_at", F.lit(1).alias(name))
            for name in table_names
        )

    approved_requests = _with_date_range(outcomes.filter("outcome = 'exported'"))
    unfiltered_tables = [name for name in tables if name not in DATE_FILTERED_TABLES]
    subject_counts = (
        build_row_indicators(unfiltered_tables)
        .groupBy(*SUBJECT_KEY)
        .agg(*(F.sum(name).alias(name) for name in unfiltered_tables))
    )
    interval_counts = sum_by_interval(
        _with_created_micros(build_row_indicators(DATE_FILTERED_TABLES)),
        approved_requests,
        SUBJECT_KEY,
        "request_id",
        DATE_FILTERED_TABLES,
    )
    request_counts = (
        lookup_join(outcomes, subject_counts, SUBJECT_KEY)
        .join(interval_counts, "request_id", "left")
        .withColumn(
            AUDIT_LOG_TABLE, F.when(F.col("include_audit"), F.col(AUDIT_LOG_TABLE))
        )
        .withColumns(
            {
                name: F.expr(f"if(outcome = 'exported', coalesce({name}, 0), 0)")
                for name in tables
            }
        )
    )
    return request_counts.select(
        "request_id",
        "outcome",
        *(F.col(name).alias(COUNT_COLUMNS[name]) for name in tables),
        F.expr(" + ".join(tables)).alias("record_count"),
        F.concat_ws(
            ",", *(F.when(F.col(name) > 0, name) for name in sorted(tables))
        ).alias("tables_exported"),
    )


def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and per-table record counts for each export request."""
    source = Tables(spark, data_dir)
    return count_export_rows(
        decide_exports(source.read("api_requests")),
        {name: source.read(name) for name in MAIN_TEXT_COLUMNS},
    )


def select_export_rows(
    approved_requests: DataFrame, df: DataFrame, table: str
) -> DataFrame:
    """Join each approved request to its subject's rows to export from ``table``."""
    if table == AUDIT_LOG_TABLE:
        approved_requests = approved_requests.filter("include_audit")
    requests = _with_date_range(approved_requests).select(
        "request_id", *SUBJECT_KEY, "export_format", "lo", "hi"
    )
    df = df.drop("request_id")
    if table in DATE_FILTERED_TABLES:
        return range_join(_with_created_micros(df), requests, SUBJECT_KEY)
    return df.join(requests, list(SUBJECT_KEY))


def build_export_audit_entries(
    approved_requests: DataFrame, table_name: str, as_of: datetime
) -> DataFrame:
    """Build one audit row per approved export request."""
    extra_columns = {
        "purpose": "data_portability",
        "new_values": build_json_object(export_format="export_format"),
    }
    return build_audit_entries(
        approved_requests, "DATA_EXPORT", table_name, as_of, **extra_columns
    )


def _read_exported_records(
    spark: SparkSession, folders: list[str], table: str
) -> DataFrame:
    lineage_columns = [f"'{table}' AS source_table", f"{id_column(table)} AS record_id"]
    report_columns = [
        "export_format",
        f"{MAIN_TEXT_COLUMNS[table]} AS main_text",
        "created_at",
    ]
    return (
        FILES_BY_TABLE[table]
        .read_all(spark, folders)
        .selectExpr("request_id", *lineage_columns, *SUBJECT_KEY, *report_columns)
    )


def subject_export(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write JSON, CSV or XML files for new export requests, then read back and return all records exported so far.

    Rejected requests are listed in ``export_request_outcomes``, and every approved request gets an audit row.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    pending = warehouse.unseen(
        decide_exports(warehouse.read("api_requests")), OUTCOMES_TABLE, "request_id"
    )
    if not warehouse.is_idle(pending, OUTCOMES_TABLE):
        with warehouse.transaction() as transaction:
            folder = transaction.add_files(EXPORT_FILES)
            outcomes = transaction.append(
                OUTCOMES_TABLE, pending.withColumn("export_folder", F.lit(folder))
            )
            approved_requests = outcomes.filter("outcome = 'exported'")
            write_tasks = [
                partial(
                    transaction.append,
                    AUDIT_LOG_TABLE,
                    build_export_audit_entries(approved_requests, "multiple", as_of),
                )
            ]
            for table, files in FILES_BY_TABLE.items():
                records = select_export_rows(
                    approved_requests, warehouse.read(table), table
                )
                write_tasks.append(partial(files.write, transaction, records, folder))
            run_in_parallel(spark, write_tasks)
    return union_by_name(
        _read_exported_records(spark, warehouse.manifest.file_sets[EXPORT_FILES], table)
        for table in FILES_BY_TABLE
    )


def read_export(
    spark: SparkSession, data_dir: str, request_id: int, table: str
) -> DataFrame:
    """Read only the rows of ``table`` exported for ``request_id`` from the warehouse at ``data_dir``."""
    request = (
        Tables(spark, data_dir)
        .read(OUTCOMES_TABLE)
        .filter(F.col("request_id") == request_id)
        .first()
    )
    return FILES_BY_TABLE[
        validate_choice("exported table", table, FILES_BY_TABLE)
    ].read_request(spark, request)
