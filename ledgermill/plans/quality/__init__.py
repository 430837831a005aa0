"""Constraint checks on the stored tables."""

from ledgermill.plans.quality.constraints import (
    domain_violations,
    orphan_rows,
    sync_status_summary,
    unique_violations,
)

__all__ = [
    "domain_violations",
    "orphan_rows",
    "sync_status_summary",
    "unique_violations",
]
