"""Sync cards, invoices and code tables from ingested ERP replies: parse, validate, deduplicate and upsert.

Each sync atomically commits its changed rows, quarantined records and log of processed replies. Syncs are idempotent:
a rerun over the same calls finds them in that log, writes nothing and returns the result of the first run.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.clock import DEFAULT_AS_OF, timestamp_literal
from ledgermill.functions.logic import all_not_null
from ledgermill.operators.keyed import lacking, last_per_key
from ledgermill.operators.merge import upsert_changes, with_defaults
from ledgermill.plans.sync.ledger import summarize_latest_runs
from ledgermill.plans.sync.merging import with_merge_actions, write_changes
from ledgermill.session import run_in_parallel
from ledgermill.sources.erp_records import CODE, INVOICE, PARTY, STOCK, Entity
from ledgermill.sources.erp_replies import (
    parse_records,
    rejected_records,
    summarize_replies,
    get_service_calls,
    get_valid_records,
)
from ledgermill.sources.schemas import id_column
from ledgermill.sources.warehouse import Transaction, Warehouse


def _version_order(entity: Entity) -> list[str]:
    """Return the columns that order record versions: change time, if the entity has one, then ingestion order."""
    timestamp_columns = ["changed_at"] if "changed_at" in entity.columns else []
    return [*timestamp_columns, "source_call_id", "source_record_no"]


def get_latest_versions(valid_records: DataFrame, entity: Entity) -> DataFrame:
    """Deduplicate to the latest valid record per key. Records with a null in any key column are all retained."""
    fallback_key = F.when(
        ~all_not_null(*entity.key), F.struct("source_call_id", "source_record_no")
    )
    versions = valid_records.withColumn("_alone", fallback_key)
    return last_per_key(versions, [*entity.key, "_alone"], _version_order(entity)).drop(
        "_alone"
    )


def build_upserts(
    stored: DataFrame, valid_records: DataFrame, entity: Entity, as_of: datetime
) -> DataFrame:
    """Build the rows to update or insert when upserting ``valid_records`` into the ``stored`` table.

    A record overwrites even a newer stored row, unless that row was written by an earlier sync. Records that are
    already stored are skipped. The result is therefore independent of how calls are split across runs, batches or
    jobs. ``period_no`` is set on insert only. Updates write unmasked values, so they reset ``is_anonymized`` to let
    the next retention sweep or erasure pick up the row.
    """
    sync_time = timestamp_literal(as_of)
    sync_metadata = {
        "sync_status": F.lit("synced"),
        "sync_error": F.expr("string(NULL)"),
        "is_anonymized": F.lit(False),
        "last_sync_at": sync_time,
        "created_at": sync_time,
    }
    stored_columns = stored.columns
    version_columns = _version_order(entity)
    incoming_version = F.struct(*(f"incoming.{name}" for name in version_columns))
    if "source_call_id" in stored_columns:
        valid_records = lacking(
            valid_records,
            stored.filter(~all_not_null(*entity.key)),
            ["source_call_id", "source_record_no"],
        )
    return upsert_changes(
        with_defaults(
            stored,
            source_call_id=F.expr("bigint(NULL)"),
            source_record_no=F.expr("int(NULL)"),
        ),
        get_latest_versions(valid_records, entity).withColumns(
            {
                name: value
                for name, value in sync_metadata.items()
                if name in stored_columns
            }
        ),
        entity.key,
        insert_only=["period_no", "created_at"],
        on_update={"updated_at": sync_time} if "updated_at" in stored_columns else {},
        only_if=F.isnull("source_call_id")
        | (incoming_version > F.struct(*version_columns)),
    )


def get_pending_calls(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Return the entity's ingested calls that are not yet in its reply log, including duplicates."""
    calls = get_service_calls(warehouse.read("connector_calls"), entity.services)
    return warehouse.unseen(calls, entity.reply_log, "call_id")


def write_sync_results(
    transaction: Transaction,
    entity: Entity,
    records: DataFrame,
    accepted_records: DataFrame,
    as_of: datetime,
    cumulative_log: str | None = None,
) -> DataFrame:
    """Merge ``accepted_records``, write the rejects and reply summaries of all ``records``, and return the summaries.

    Merge actions are appended to ``cumulative_log`` if given; otherwise they overwrite the entity's action log.
    """
    changes = build_upserts(
        transaction.read(entity.table), accepted_records, entity, as_of
    )
    action_log_options = {
        "action_log": cumulative_log or entity.action_log,
        "keep_earlier_actions": cumulative_log is not None,
    }
    write_tasks = [
        partial(
            transaction.append,
            entity.reply_log,
            summarize_replies(records),
            "called_at",
        ),
        partial(transaction.append, entity.quarantine, rejected_records(records)),
        partial(
            write_changes, transaction, entity.table, changes, **action_log_options
        ),
    ]
    return run_in_parallel(records.sparkSession, write_tasks)[0]


def sync_entity(
    warehouse: Warehouse,
    entity: Entity,
    as_of: datetime,
    status_table: str | None = None,
) -> DataFrame:
    """Sync the entity's pending calls and return its table with the merge actions of the latest non-empty run.

    If given, ``status_table`` is overwritten with the latest run outcome per tenant and service.
    """
    calls = get_pending_calls(warehouse, entity)
    if not warehouse.is_idle(calls, entity.reply_log):
        with warehouse.transaction() as transaction:
            records = transaction.cache(parse_records(calls, entity))
            write_sync_results(
                transaction, entity, records, get_valid_records(records, entity), as_of
            )
            if status_table:
                transaction.replace(
                    status_table,
                    summarize_latest_runs(transaction.read(entity.reply_log)),
                )
    return with_merge_actions(warehouse, entity.table, entity.action_log)


def _build_sync_report(merged: DataFrame, entity: Entity) -> DataFrame:
    data_columns = [name for name in entity.columns if name != "changed_at"]
    metadata_columns = [
        "changed_at",
        "sync_status",
        "last_sync_at",
        "updated_at",
        "merge_action",
    ]
    return merged.select(id_column(entity.table), *data_columns, *metadata_columns)


def party_card_sync(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Sync party cards and return one row per card with its merge action."""
    return _build_sync_report(
        sync_entity(Warehouse(spark, data_dir, warehouse_dir), PARTY, as_of), PARTY
    )


def stock_card_sync(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Sync stock cards, including prices and VAT rates, and return one row per card."""
    return _build_sync_report(
        sync_entity(Warehouse(spark, data_dir, warehouse_dir), STOCK, as_of), STOCK
    )


def invoice_sync(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Sync invoice headers and return one row per invoice."""
    return _build_sync_report(
        sync_entity(Warehouse(spark, data_dir, warehouse_dir), INVOICE, as_of), INVOICE
    )


def master_data_sync(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Sync the six code tables in a single pass and return one row per code.

    A failed reply or invalid record does not affect other rows. ``code_table_status`` records whether the latest
    run succeeded for each tenant and code table.
    """
    return sync_entity(
        Warehouse(spark, data_dir, warehouse_dir), CODE, as_of, "code_table_status"
    ).select(
        "code_id",
        "tenant_id",
        "firm_no",
        "code_table",
        "erp_key",
        "code",
        "title",
        "is_active",
        "merge_action",
    )
