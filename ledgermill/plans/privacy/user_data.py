"""Erasure and export of tenant user data, driven by API and admin panel requests."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.clock import DEFAULT_AS_OF, timestamp_literal
from ledgermill.functions.logic import is_not_true
from ledgermill.operators.keyed import semi_join, lookup_join, union_by_name
from ledgermill.operators.listing import validate_choice
from ledgermill.plans.privacy.audit import AUDIT_LOG_TABLE, build_audit_entries
from ledgermill.plans.privacy.erasure import decide_erasures, erasure_requests
from ledgermill.plans.privacy.export_files import ExportFiles
from ledgermill.plans.privacy.exports import decide_exports, build_export_audit_entries
from ledgermill.plans.tenants.users import (
    ERASURE_COLUMNS,
    ERASURES_TABLE,
    USERS_TABLE,
    get_current_users,
    mask_users,
    replay_user_commands,
)
from ledgermill.session import run_in_parallel
from ledgermill.sources.schemas import SUBJECT_KEY
from ledgermill.sources.warehouse import Tables, Warehouse

ERASURE_OUTCOMES_TABLE = "user_erasure_outcomes"
EXPORT_OUTCOMES_TABLE = "user_export_outcomes"
EXPORT_FILES = "user_exports"
# Request IDs are only unique within a log, so the request key includes the source log.
REQUEST_LOGS = ("api_requests", "admin_requests")
REQUEST_KEY = ("source_log", "request_id")

_REPORT_COLUMNS = ("email", "full_name", "user_role", "is_active")
_EXPORT_SCHEMA = """
    subject_id string, tenant_id string, email string, full_name string, user_role string, is_active boolean,
    created_at timestamp_ntz
"""
FILES_BY_LOG = {log: ExportFiles(log, _EXPORT_SCHEMA) for log in REQUEST_LOGS}


def _union_request_logs(
    tables: Tables, extract_requests: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_by_name(
        extract_requests(tables.read_optional(log)).withColumn("source_log", F.lit(log))
        for log in REQUEST_LOGS
    )


def _prepare_for_audit(requests: DataFrame) -> DataFrame:
    """Move admin request IDs to ``admin_request_id``; the audit log reserves ``request_id`` for API requests."""
    is_api_request = F.col("source_log") == "api_requests"
    request_id = F.col("request_id")
    return requests.withColumns(
        {
            "request_id": F.when(is_api_request, request_id),
            "admin_request_id": F.when(~is_api_request, request_id),
        }
    )


def user_erasure(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Anonymize users with a granted erasure request and return one row per user in the updated table.

    A request that lists no tables, or lists "users", applies as soon as its user exists. It is then audited and
    recorded in ``user_erasures``, so every later replay, listing and export also masks the user.
    Rejected requests are recorded in ``user_erasure_outcomes``.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    pending = warehouse.unseen(
        _union_request_logs(warehouse, erasure_requests),
        ERASURE_OUTCOMES_TABLE,
        *REQUEST_KEY,
    )
    with warehouse.transaction() as transaction:
        transaction.append(
            ERASURE_OUTCOMES_TABLE,
            decide_erasures(pending, warehouse.read("party_cards"), as_of),
        )
        users = transaction.cache(replay_user_commands(warehouse.read("api_requests")))
        targets_users_table = f"coalesce(array_size(table_names), 0) = 0 OR array_contains(table_names, '{USERS_TABLE}')"
        granted = (
            transaction.read(ERASURE_OUTCOMES_TABLE)
            .filter("outcome = 'granted'")
            .filter(targets_users_table)
        )
        new_erasures = semi_join(
            warehouse.unseen(granted, ERASURES_TABLE, *REQUEST_KEY), users, SUBJECT_KEY
        )
        new_erasures = new_erasures.select(
            *REQUEST_KEY,
            "received_at",
            *SUBJECT_KEY,
            "user_id",
            timestamp_literal(as_of).alias("anonymized_at"),
        )
        new_erasures = transaction.append(ERASURES_TABLE, new_erasures)
        audit_entries = build_audit_entries(
            _prepare_for_audit(new_erasures),
            "DATA_ANONYMIZED",
            USERS_TABLE,
            as_of,
            purpose="data_erasure",
        )
        masked_users = mask_users(users, transaction.read(ERASURES_TABLE))
        written_tables = transaction.write_all(
            replace={USERS_TABLE: masked_users}, append={AUDIT_LOG_TABLE: audit_entries}
        )
    return written_tables[USERS_TABLE].select(
        *SUBJECT_KEY, *_REPORT_COLUMNS, "deleted_at", *ERASURE_COLUMNS
    )


def user_export(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Export user records to JSON, CSV or XML files and read back one row per request that exported a record.

    A request's date range filters on the user's ``created_at``. Rejections are recorded in ``user_export_outcomes``.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    pending = warehouse.unseen(
        _union_request_logs(warehouse, decide_exports),
        EXPORT_OUTCOMES_TABLE,
        *REQUEST_KEY,
    )
    if not warehouse.is_idle(pending, EXPORT_OUTCOMES_TABLE):
        with warehouse.transaction() as transaction:
            export_dir = transaction.add_files(EXPORT_FILES)
            outcomes = transaction.append(
                EXPORT_OUTCOMES_TABLE,
                pending.withColumn("export_folder", F.lit(export_dir)),
            )
            export_records = lookup_join(
                outcomes.filter("outcome = 'exported'"),
                get_current_users(warehouse),
                SUBJECT_KEY,
                "inner",
            )
            export_records = transaction.cache(
                export_records.filter(
                    is_not_true(
                        F.expr("created_at < date_from OR created_at > date_to")
                    )
                )
            )
            write_tasks = [
                partial(
                    transaction.append,
                    AUDIT_LOG_TABLE,
                    build_export_audit_entries(
                        _prepare_for_audit(export_records), USERS_TABLE, as_of
                    ),
                )
            ]
            for log, files in FILES_BY_LOG.items():
                write_tasks.append(
                    partial(
                        files.write,
                        transaction,
                        export_records.filter(F.col("source_log") == log),
                        export_dir,
                    )
                )
            run_in_parallel(spark, write_tasks)
    export_dirs = warehouse.manifest.file_sets[EXPORT_FILES]
    records = union_by_name(
        files.read_all(spark, export_dirs).withColumn("source_log", F.lit(log))
        for log, files in FILES_BY_LOG.items()
    )
    return records.select(
        *REQUEST_KEY, *SUBJECT_KEY, "export_format", *_REPORT_COLUMNS, "created_at"
    )


def read_user_export(
    spark: SparkSession, data_dir: str, source_log: str, request_id: int
) -> DataFrame:
    """Read the user record exported for a request in ``source_log`` from the warehouse at ``data_dir``."""
    files = FILES_BY_LOG[validate_choice("request log", source_log, FILES_BY_LOG)]
    outcomes = (
        Tables(spark, data_dir)
        .read(EXPORT_OUTCOMES_TABLE)
        .filter(F.col("source_log") == source_log)
    )
    return files.read_request(
        spark, outcomes.filter(F.col("request_id") == request_id).first()
    )
