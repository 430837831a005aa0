"""Structured Streaming workers that incrementally update tables from the source logs."""

from ledgermill.streaming.deliveries import delivery_status_stream
from ledgermill.streaming.erp import erp_sessions_stream, party_sync_stream
from ledgermill.streaming.events import event_topic_ingest, webhook_fanout_stream
from ledgermill.streaming.metering import quota_burn_stream, usage_meter_stream

__all__ = [
    "delivery_status_stream",
    "erp_sessions_stream",
    "event_topic_ingest",
    "party_sync_stream",
    "quota_burn_stream",
    "usage_meter_stream",
    "webhook_fanout_stream",
]
