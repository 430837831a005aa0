"""Metering, quotas and billing."""

from ledgermill.plans.usage.billing import (
    api_credit_balance,
    api_credit_usage,
    tenant_monthly_statement,
)
from ledgermill.plans.usage.counters import (
    quota_report,
    usage_by_period,
    usage_counter_update,
    usage_trend_forecast,
)

__all__ = [
    "api_credit_balance",
    "api_credit_usage",
    "quota_report",
    "tenant_monthly_statement",
    "usage_by_period",
    "usage_counter_update",
    "usage_trend_forecast",
]
