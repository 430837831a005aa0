"""Error rate, latency and health monitoring."""

from ledgermill.plans.monitoring.connectors import (
    connector_latency_approx,
    connector_stats,
    erp_error_rates,
    erp_latency_histogram,
    erp_login_sessions,
)
from ledgermill.plans.monitoring.service import health_rollup, request_latency

__all__ = [
    "connector_latency_approx",
    "connector_stats",
    "erp_error_rates",
    "erp_latency_histogram",
    "erp_login_sessions",
    "health_rollup",
    "request_latency",
]
