"""Inbound sync of ERP data and outbound sync of local changes."""

from ledgermill.plans.sync.card_changes import foreign_key_resolution, party_batch_apply
from ledgermill.plans.sync.differences import (
    party_conflict_resolution,
    party_snapshot_delta,
)
from ledgermill.plans.sync.entities import (
    invoice_sync,
    master_data_sync,
    party_card_sync,
    stock_card_sync,
)
from ledgermill.plans.sync.incremental import incremental_party_sync
from ledgermill.plans.sync.inspection import (
    erp_reply_status,
    erp_schema_check,
    firm_authorisations,
    sync_reject_report,
)
from ledgermill.plans.sync.ledger import (
    page_completeness,
    sync_ledger_update,
    sync_success_rates,
)
from ledgermill.plans.sync.outbound import (
    outbound_invoice_requests,
    outbound_party_requests,
)
from ledgermill.plans.sync.runs import erp_sync_runs

__all__ = [
    "erp_reply_status",
    "erp_schema_check",
    "erp_sync_runs",
    "firm_authorisations",
    "foreign_key_resolution",
    "incremental_party_sync",
    "invoice_sync",
    "master_data_sync",
    "outbound_invoice_requests",
    "outbound_party_requests",
    "page_completeness",
    "party_batch_apply",
    "party_card_sync",
    "party_conflict_resolution",
    "party_snapshot_delta",
    "stock_card_sync",
    "sync_ledger_update",
    "sync_reject_report",
    "sync_success_rates",
]
