"""Invoices, VAT, the general ledger and electronic invoices."""

from ledgermill.plans.accounting.einvoice import einvoice_export
from ledgermill.plans.accounting.invoices import (
    invoice_line_details,
    invoice_reconciliation,
    invoice_totals,
    recent_invoices,
    stock_movements,
    vat_by_month,
)
from ledgermill.plans.accounting.journal import (
    account_rollup,
    account_tree,
    journal_balance,
)
from ledgermill.plans.accounting.statements import (
    financial_statements,
    monthly_financial_statements,
)

__all__ = [
    "account_rollup",
    "account_tree",
    "einvoice_export",
    "financial_statements",
    "invoice_line_details",
    "invoice_reconciliation",
    "invoice_totals",
    "journal_balance",
    "monthly_financial_statements",
    "recent_invoices",
    "stock_movements",
    "vat_by_month",
]
