"""Webhook subscriptions and deliveries."""

from ledgermill.plans.webhooks.deliveries import (
    webhook_delivery_audit,
    webhook_log_pages,
    webhook_retry_queue,
)
from ledgermill.plans.webhooks.erp_events import erp_event_publishing
from ledgermill.plans.webhooks.lifecycle import webhook_lifecycle
from ledgermill.plans.webhooks.subscriptions import webhook_updates

__all__ = [
    "erp_event_publishing",
    "webhook_delivery_audit",
    "webhook_lifecycle",
    "webhook_log_pages",
    "webhook_retry_queue",
    "webhook_updates",
]
