"""Limits and features of each subscription plan."""

from pyspark.sql import Column

from ledgermill.functions.logic import ColumnOrName, map_value
from ledgermill.vocabulary import PLANS

TRIAL_DAYS = 14
MAX_TRIAL_EXTENSIONS = 2
BILLING_DAYS = 30
UNLIMITED = -1

# Resource limits for each plan.
LIMITED_RESOURCES = (
    "api_calls_per_month",
    "workflows",
    "integrations",
    "users",
    "storage_gb",
    "webhook_endpoints",
)
PLAN_LIMITS = {
    "trial": dict(zip(LIMITED_RESOURCES, (1000, 3, 2, 2, 0.5, 2))),
    "starter": dict(zip(LIMITED_RESOURCES, (10000, 10, 5, 10, 5, 10))),
    "professional": dict(zip(LIMITED_RESOURCES, (100000, 50, 20, 50, 50, 50))),
    "enterprise": dict(
        zip(
            LIMITED_RESOURCES,
            (1000000, UNLIMITED, UNLIMITED, UNLIMITED, 500, UNLIMITED),
        )
    ),
}

# Maps each limit to its usage counter, where the names differ.
USAGE_COUNTERS = {
    "api_calls_per_month": "api_calls_this_month",
    "workflows": "active_workflows",
    "integrations": "active_integrations",
    "users": "active_users",
    "storage_gb": "storage_used_gb",
}

# Features each plan adds on top of the lower tiers.
ADDED_FEATURES = {
    "trial": ("basic_integrations", "webhook_notifications", "basic_workflows"),
    "starter": ("api_access", "email_support"),
    "professional": (
        "advanced_workflows",
        "custom_integrations",
        "priority_support",
        "analytics",
    ),
    "enterprise": ("white_label", "dedicated_support", "sla", "custom_development"),
}


def plan_rank(plan_name: ColumnOrName) -> Column:
    """Return the plan's rank, starting at 0 for the trial, or null for an unknown plan."""
    return map_value(plan_name, {plan: rank for rank, plan in enumerate(PLANS)})
