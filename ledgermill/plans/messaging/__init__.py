"""SMS and WhatsApp message processing, from request to delivery."""

from ledgermill.plans.messaging.delivery import message_delivery_report
from ledgermill.plans.messaging.failure_model import (
    delivery_failure_model,
    score_messages,
)
from ledgermill.plans.messaging.replies import bulk_send_summary, gateway_reply_report
from ledgermill.plans.messaging.sending import (
    message_cost_report,
    message_outbox,
    message_quota_admission,
)

__all__ = [
    "bulk_send_summary",
    "delivery_failure_model",
    "gateway_reply_report",
    "message_cost_report",
    "message_delivery_report",
    "message_outbox",
    "message_quota_admission",
    "score_messages",
]
