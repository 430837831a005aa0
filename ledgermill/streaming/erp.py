"""Streaming workers for ERP calls: continuous party sync and sessionization."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermill.functions.clock import DEFAULT_AS_OF, to_date, add_seconds
from ledgermill.functions.logic import is_not_true
from ledgermill.operators.keyed import lacking, lookup_join, union_by_name
from ledgermill.plans.monitoring.connectors import SESSION_SECONDS
from ledgermill.plans.sync.entities import write_sync_results
from ledgermill.plans.sync.ledger import LEDGER_RESPONSES_TABLE, update_ledger
from ledgermill.plans.sync.merging import with_merge_actions
from ledgermill.sources.erp_records import PARTY
from ledgermill.sources.erp_replies import (
    parse_records,
    get_service_calls,
    get_valid_records,
)
from ledgermill.sources.logs import get_connector_calls
from ledgermill.sources.warehouse import Transaction, Warehouse
from ledgermill.streaming.worker import (
    StreamOptions,
    filter_unprocessed_rows,
    run_worker,
)

STREAM_ACTIONS = "party_stream_actions"
SESSIONS = "erp_sessions"
SESSION_KEY = ("tenant_id", "started_at")
SESSION_CALLS = "erp_session_calls"


def _merge_party_pages(
    as_of: datetime | None, transaction: Transaction, batch: DataFrame
) -> None:
    """Upsert only the party cards whose key is in the batch, avoiding a full table rewrite."""
    warehouse = transaction.warehouse
    calls = filter_unprocessed_rows(
        warehouse,
        get_service_calls(batch, PARTY.services),
        "connector_calls",
        PARTY.reply_log,
    )
    records = transaction.cache(parse_records(calls, PARTY))
    valid_records = get_valid_records(records, PARTY)
    now = as_of or datetime.now(UTC)
    responses = write_sync_results(
        transaction, PARTY, records, valid_records, now, STREAM_ACTIONS
    )
    update_ledger(
        transaction,
        filter_unprocessed_rows(
            warehouse, responses, "connector_calls", LEDGER_RESPONSES_TABLE
        ),
    )


def party_sync_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime | None = DEFAULT_AS_OF,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Merge incoming party pages into the stored cards and return one row per card with its source call id.

    If ``as_of`` is None, each batch is timestamped with its processing time.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    run_worker(
        warehouse,
        PARTY.reply_log,
        "connector_calls",
        partial(_merge_party_pages, as_of),
        options,
    )
    value_columns = [
        "card_code",
        "title",
        "card_kind",
        "tax_number",
        "is_active",
        "changed_at",
    ]
    cards = with_merge_actions(warehouse, PARTY.table, STREAM_ACTIONS)
    return cards.selectExpr(
        "card_id", *PARTY.key, *value_columns, "source_call_id AS call_id"
    )


def aggregate_hourly_spans(calls: DataFrame) -> DataFrame:
    """Pre-aggregate calls into one span per tenant and clock hour.

    Calls within a clock hour are less than an hour apart, so they always belong to the same session.
    """
    return calls.groupBy(
        "tenant_id",
        to_date("called_at").alias("_day"),
        F.hour("called_at").alias("_hour"),
    ).agg(
        F.min("called_at").alias("started_at"),
        F.max("called_at").alias("last_call_at"),
        F.count("*").alias("calls"),
        F.count_if("is_login").alias("logins"),
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each tenant's call spans into sessions wherever the gap between them is less than an hour.

    Each window partition holds at most one stored session and one new span per hour, regardless of call volume.
    """
    tenant_window = Window.partitionBy("tenant_id").orderBy("started_at")
    previous_end = F.max("last_call_at").over(
        tenant_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = is_not_true(
        F.col("started_at") < add_seconds(previous_end, SESSION_SECONDS)
    )
    return (
        spans.withColumn("_opens", is_session_start.cast("int"))
        .withColumn("_session", F.sum("_opens").over(tenant_window))
        .groupBy("tenant_id", "_session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_call_at").alias("last_call_at"),
            add_seconds(F.max("last_call_at"), SESSION_SECONDS).alias("expires_at"),
            F.sum("calls").alias("calls"),
            F.sum("logins").alias("logins"),
        )
        .drop("_session")
    )


def _find_nearby_sessions(sessions: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the sessions within an hour of the time range covered by their tenant's ``spans``."""
    time_ranges = spans.groupBy("tenant_id").agg(
        F.min("started_at").alias("_from"),
        add_seconds(F.max("last_call_at"), SESSION_SECONDS).alias("_until"),
    )
    joined = lookup_join(sessions, time_ranges, ["tenant_id"], "inner")
    return joined.filter("expires_at > _from AND started_at < _until").select(
        sessions.columns
    )


def _update_sessions(transaction: Transaction, batch: DataFrame) -> None:
    """Upsert only the sessions that the batch creates or changes, and delete those merged into an earlier one."""
    warehouse = transaction.warehouse
    calls = get_connector_calls(
        batch, "erp", "called_at", F.expr("service_name = 'login' AS is_login")
    )
    unprocessed = filter_unprocessed_rows(
        warehouse, calls, "connector_calls", SESSION_CALLS
    )
    spans = aggregate_hourly_spans(
        transaction.append(SESSION_CALLS, unprocessed, "called_at")
    )
    if not warehouse.has(SESSIONS):
        transaction.replace(SESSIONS, merge_spans(spans))
        return
    nearby = transaction.cache(_find_nearby_sessions(warehouse.read(SESSIONS), spans))
    merged = transaction.cache(merge_spans(union_by_name([spans, nearby])))
    transaction.upsert(
        SESSIONS,
        lacking(merged, nearby, [*SESSION_KEY, "calls"]),
        SESSION_KEY,
        lacking(nearby, merged, SESSION_KEY),
    )


def erp_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Sessionize ERP calls with a one-hour inactivity timeout. Late calls can extend or merge sessions."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    run_worker(warehouse, SESSIONS, "connector_calls", _update_sessions, options)
    return warehouse.read(SESSIONS)
