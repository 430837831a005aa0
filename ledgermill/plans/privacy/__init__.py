"""Data protection: consents, exports, erasure and the audit trail."""

from ledgermill.plans.privacy.audit import (
    audit_field_changes,
    audit_trail_append,
    breach_impact,
    subject_access_approx,
)
from ledgermill.plans.privacy.consents import (
    consent_categories,
    consent_expiry,
    consent_history,
    consent_recording,
    consent_withdrawal,
    marketing_consent_check,
)
from ledgermill.plans.privacy.erasure import (
    erasure_outcomes,
    retention_sweep,
    subject_erasure,
)
from ledgermill.plans.privacy.exports import (
    export_manifest,
    read_export,
    subject_export,
)
from ledgermill.plans.privacy.user_data import (
    read_user_export,
    user_erasure,
    user_export,
)

__all__ = [
    "audit_field_changes",
    "audit_trail_append",
    "breach_impact",
    "consent_categories",
    "consent_expiry",
    "consent_history",
    "consent_recording",
    "consent_withdrawal",
    "erasure_outcomes",
    "export_manifest",
    "marketing_consent_check",
    "read_export",
    "read_user_export",
    "retention_sweep",
    "subject_access_approx",
    "subject_erasure",
    "subject_export",
    "user_erasure",
    "user_export",
]
