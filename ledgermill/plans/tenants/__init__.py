"""Jobs for managing tenants, subscription plans and users."""

from ledgermill.plans.tenants.attribution import tenant_attribution
from ledgermill.plans.tenants.lifecycle import (
    tenant_offboarding,
    tenant_registration,
    tenant_updates,
)
from ledgermill.plans.tenants.plan_changes import plan_upgrades, trial_extensions
from ledgermill.plans.tenants.subscriptions import (
    plan_revenue,
    subscription_state,
    tenant_entitlements,
)
from ledgermill.plans.tenants.users import (
    list_tenant_users,
    search_tenant_users,
    user_directory_replay,
)

__all__ = [
    "list_tenant_users",
    "plan_revenue",
    "plan_upgrades",
    "search_tenant_users",
    "subscription_state",
    "tenant_attribution",
    "tenant_entitlements",
    "tenant_offboarding",
    "tenant_registration",
    "tenant_updates",
    "trial_extensions",
    "user_directory_replay",
]
