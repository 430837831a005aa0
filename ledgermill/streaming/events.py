"""Streaming workers that ingest the event topic and fan it out to webhooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.clock import to_date, add_seconds
from ledgermill.functions.json_values import is_json_object
from ledgermill.functions.logic import first_matching_rule
from ledgermill.operators.keyed import flag_matches, union_by_name
from ledgermill.plans.webhooks.deliveries import get_candidate_events, fan_out_events
from ledgermill.sources.warehouse import Transaction, Warehouse
from ledgermill.streaming.worker import (
    StreamOptions,
    filter_unprocessed_rows,
    run_worker,
)
from ledgermill.vocabulary import TOPIC_EVENTS

STORED_EVENTS = "stored_events"
REJECTED_EVENTS = "event_rejects"
WEBHOOK_OUTBOX = "webhook_outbox"
LATE_AFTER_SECONDS = 3600


def validate_events(events: DataFrame, tenants: DataFrame) -> DataFrame:
    """Add an ``outcome`` column: unknown_tenant, unknown_event, bad_payload (not a JSON object) or stored."""
    outcome = first_matching_rule(
        {
            "unknown_tenant": ~F.col("_known"),
            "unknown_event": ~F.col("event_name").isin(*TOPIC_EVENTS),
            "bad_payload": ~is_json_object("payload"),
        },
        "stored",
    )
    return flag_matches(events, tenants, ["tenant_id"], "_known").select(
        *events.columns, outcome.alias("outcome")
    )


def _store_events(transaction: Transaction, batch: DataFrame) -> None:
    warehouse = transaction.warehouse
    unprocessed = filter_unprocessed_rows(
        warehouse, batch.distinct(), "topic_events", STORED_EVENTS, REJECTED_EVENTS
    )
    validated = transaction.cache(
        validate_events(unprocessed, warehouse.read("tenants"))
    )
    accepted = validated.filter("outcome = 'stored'")
    rejected = validated.filter("outcome != 'stored'")
    transaction.write_all(
        append={STORED_EVENTS: accepted, REJECTED_EVENTS: rejected},
        time_column="occurred_at",
    )


def event_topic_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Store or quarantine each event exactly once, and return counts by date, event name and outcome."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    run_worker(warehouse, STORED_EVENTS, "topic_events", _store_events, options)
    is_late = F.col("received_at") > add_seconds("occurred_at", LATE_AFTER_SECONDS)
    return (
        union_by_name(map(warehouse.read, (STORED_EVENTS, REJECTED_EVENTS)))
        .groupBy(to_date("occurred_at").alias("event_date"), "event_name", "outcome")
        .agg(F.count("*").alias("event_count"), F.count_if(is_late).alias("late_count"))
    )


def _queue_deliveries(transaction: Transaction, batch: DataFrame) -> None:
    warehouse = transaction.warehouse
    tenants = warehouse.read("tenants")
    unprocessed = filter_unprocessed_rows(
        warehouse,
        get_candidate_events(batch, tenants, "payload"),
        "topic_events",
        WEBHOOK_OUTBOX,
    )
    transaction.append(
        WEBHOOK_OUTBOX, fan_out_events(unprocessed, tenants), "occurred_at"
    )


def webhook_fanout_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Queue one delivery per event and matching active subscription, and return the outbox."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    run_worker(warehouse, WEBHOOK_OUTBOX, "topic_events", _queue_deliveries, options)
    return warehouse.read(WEBHOOK_OUTBOX)
