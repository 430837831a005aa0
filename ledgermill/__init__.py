"""Spark jobs for a multi-tenant business service: ERP sync, accounting, metering and data protection."""

from ledgermill.session import build_session
from ledgermill.sources.warehouse import Warehouse, read_table

__all__ = ["Warehouse", "build_session", "read_table"]
