"""Parsers for event topic payloads. Callers are responsible for deduplicating redelivered events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.json_values import with_json_scalars
from ledgermill.vocabulary import DELIVERY_EVENT, USAGE_EVENT

EVENT_ORDER = ("occurred_at", "event_id")
INCREMENT_COLUMNS = ("event_id", "tenant_id", "occurred_at", "resource", "amount")


def _parse_events(
    topic_events: DataFrame, event_name: str, **field_types: str
) -> DataFrame:
    events = topic_events.filter(F.col("event_name") == event_name)
    return with_json_scalars(
        events.select("event_id", "tenant_id", "occurred_at", "payload"),
        "payload",
        field_types,
    )


def parse_usage_events(topic_events: DataFrame) -> DataFrame:
    """Parse ``resource`` and ``amount`` from usage events. Each is null if missing or of the wrong type."""
    return _parse_events(topic_events, USAGE_EVENT, resource="STRING", amount="BIGINT")


def get_usage_increments(topic_events: DataFrame) -> DataFrame:
    """Return deduplicated usage events that have a tenant, a resource and an amount."""
    return (
        parse_usage_events(topic_events).select(*INCREMENT_COLUMNS).dropna().distinct()
    )


def parse_delivery_events(topic_events: DataFrame) -> DataFrame:
    """Parse ``provider_id`` and ``status`` from gateway delivery reports. Each is null if missing or not a string."""
    return _parse_events(
        topic_events, DELIVERY_EVENT, provider_id="STRING", status="STRING"
    )
