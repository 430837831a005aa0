"""Plan upgrades and trial extensions.

A tenant's requests take effect in order. The few that can change the tenant are found by aggregation and
joined back, so no task has to sort all the requests of one tenant.
"""

import json
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.clock import (
    DEFAULT_AS_OF,
    format_iso_timestamp,
    timestamp_literal,
    add_days,
)
from ledgermill.functions.json_values import build_json_object, members, set_json_fields
from ledgermill.functions.logic import (
    is_not_true,
    first_matching_rule,
    fill_null,
    map_value,
)
from ledgermill.operators.keyed import lookup_join
from ledgermill.operators.ordered import top_n_per_group
from ledgermill.plans.privacy.audit import AUDIT_LOG_TABLE
from ledgermill.plans.tenants.catalogue import (
    BILLING_DAYS,
    MAX_TRIAL_EXTENSIONS,
    PLAN_LIMITS,
    TRIAL_DAYS,
    plan_rank,
)
from ledgermill.plans.tenants.lifecycle import build_tenant_audit_entries
from ledgermill.sources.logs import REQUEST_ORDER, get_command_requests
from ledgermill.sources.warehouse import Warehouse
from ledgermill.vocabulary import PLANS

UPGRADE_OUTCOMES_TABLE = "plan_upgrade_outcomes"
EXTENSION_OUTCOMES_TABLE = "trial_extension_outcomes"


def decide_upgrades(
    requests: DataFrame, tenants: DataFrame, as_of: datetime
) -> DataFrame:
    """Add ``outcome`` and the tenant's plan before and after each request; ``wanted`` holds the requested plan.

    Plans are never downgraded, so the plan before a request is the highest of the stored plan and those requested
    earlier. Only each tenant's first request for each plan is needed to compute it.
    """
    position = F.struct(*REQUEST_ORDER)
    paid_plans = list(enumerate(PLANS))[1:]
    first_requests = requests.groupBy("tenant_id").agg(
        *(
            F.min(F.when(F.col("wanted") == plan, position)).alias(f"_first_{plan}")
            for _, plan in paid_plans
        )
    )
    history = tenants.selectExpr("tenant_id", "plan_name AS _stored").join(
        first_requests, "tenant_id"
    )
    stored_rank = fill_null(plan_rank("_stored"), 0)
    requested_rank = plan_rank("wanted")
    prior_plan_rules = {
        plan: (F.col(f"_first_{plan}") < position) & (stored_rank < rank)
        for rank, plan in reversed(paid_plans)
    }
    outcome = first_matching_rule(
        {
            "invalid_plan": is_not_true(requested_rank > 0),
            "unknown_tenant": F.isnull("plan_before"),
            "not_higher": requested_rank <= plan_rank("plan_before"),
        },
        "upgraded",
    )
    is_upgraded = F.col("outcome") == "upgraded"
    call_limits = {
        plan: limits["api_calls_per_month"] for plan, limits in PLAN_LIMITS.items()
    }
    return (
        lookup_join(requests, history, ["tenant_id"])
        .select(
            *requests.columns,
            F.coalesce(first_matching_rule(prior_plan_rules), "_stored").alias(
                "plan_before"
            ),
        )
        .withColumn("outcome", outcome)
        .withColumns(
            {
                "plan_after": F.expr("if(outcome = 'upgraded', wanted, plan_before)"),
                "subscription_end": F.when(
                    is_upgraded, timestamp_literal(as_of + timedelta(days=BILLING_DAYS))
                ),
                "api_call_limit": F.when(
                    is_upgraded, map_value("wanted", call_limits)
                ).cast("bigint"),
            }
        )
    )


def apply_upgrades(tenants: DataFrame, upgrades: DataFrame) -> DataFrame:
    """Return upgraded tenants on their final plan. Limits that no plan sets, such as message quotas, are preserved."""
    final_plans = upgrades.groupBy("tenant_id").agg(
        F.max_by("plan_after", plan_rank("plan_after")).alias("_plan"),
        F.max("subscription_end").alias("_end"),
    )
    new_limits = map_value(
        "_plan", {plan: json.dumps(limits) for plan, limits in PLAN_LIMITS.items()}
    )
    updates = {
        "plan_name": F.col("_plan"),
        "plan_limits": set_json_fields("plan_limits", members(new_limits)),
        "is_trial": F.lit(False),
        "subscription_end": F.col("_end"),
        "next_billing_date": F.col("_end"),
    }
    return (
        tenants.join(final_plans, "tenant_id")
        .withColumns(updates)
        .drop("_plan", "_end")
    )


def plan_upgrades(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Process plan changes in order, allowing only upgrades; return one row per request."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    tenants = warehouse.read("tenants")
    requested_plan = F.col("tenant_args.plan_name").alias("wanted")
    requests = get_command_requests(
        warehouse.read("api_requests"), "upgrade_plan", "user_id", requested_plan
    )
    pending = warehouse.unseen(requests, UPGRADE_OUTCOMES_TABLE, "request_id")
    if not warehouse.is_idle(pending, UPGRADE_OUTCOMES_TABLE):
        with warehouse.transaction() as transaction:
            outcomes = transaction.append(
                UPGRADE_OUTCOMES_TABLE, decide_upgrades(pending, tenants, as_of)
            )
            upgrades = outcomes.filter("outcome = 'upgraded'")
            old_values = build_json_object(plan_name="plan_before")
            new_values = build_json_object(plan_name="plan_after")
            audit_entries = build_tenant_audit_entries(
                upgrades,
                "PLAN_UPGRADED",
                as_of,
                old_values=old_values,
                new_values=new_values,
            )
            transaction.upsert(
                "tenants", apply_upgrades(tenants, upgrades), ["tenant_id"]
            )
            transaction.append(AUDIT_LOG_TABLE, audit_entries)
    return warehouse.read(UPGRADE_OUTCOMES_TABLE).select(
        "request_id",
        "tenant_id",
        "outcome",
        "plan_before",
        "plan_after",
        "subscription_end",
        "api_call_limit",
    )


def _get_max_remaining_extensions(tenants: DataFrame) -> int:
    """Return an upper bound on any tenant's remaining extensions. A negative count raises it above the usual limit."""
    min_count = (
        tenants.filter("trial_extended_count < 0")
        .agg(F.min("trial_extended_count"))
        .first()[0]
    )
    return MAX_TRIAL_EXTENSIONS - (min_count or 0)


def decide_extensions(
    requests: DataFrame, tenants: DataFrame, as_of: datetime
) -> DataFrame:
    """Add ``outcome`` and the tenant's extension count and trial end immediately after each request.

    Only a tenant's first few requests can be granted, so only those are collected per tenant.
    """
    extension = F.struct(
        F.struct(*REQUEST_ORDER).alias("position"),
        fill_null("extra_days", TRIAL_DAYS).alias("days"),
    )
    remaining_sql = (
        f"{MAX_TRIAL_EXTENSIONS} - coalesce(trial_extended_count, 0L) AS _left"
    )
    ranked_requests = top_n_per_group(
        requests, ["tenant_id"], REQUEST_ORDER, _get_max_remaining_extensions(tenants)
    )
    earliest_requests = (
        lookup_join(
            ranked_requests,
            tenants.selectExpr("tenant_id", remaining_sql),
            ["tenant_id"],
            "inner",
        )
        .filter("row_no <= greatest(_left, 1)")
        .groupBy("tenant_id")
        .agg(F.sort_array(F.collect_list(extension)).alias("_earliest"))
    )
    trials = tenants.join(earliest_requests, "tenant_id").selectExpr(
        "tenant_id",
        "is_trial",
        "trial_ends_at AS _end",
        "coalesce(trial_extended_count, 0) AS _used",
        f"slice(_earliest, 1, if(is_trial, greatest({MAX_TRIAL_EXTENSIONS} - _used, 0), 0)) AS _granted",
    )
    outcome = first_matching_rule(
        {
            "unknown_tenant": F.isnull("is_trial"),
            "not_trial": ~F.col("is_trial"),
            "extended": F.expr(
                "array_contains(_granted.position.request_id, request_id)"
            ),
        },
        "limit_reached",
    )
    cumulative_days = F.expr(
        "aggregate(_so_far.days, 0L, (total, days) -> total + days)"
    )
    new_trial_end = add_days(
        fill_null("_end", timestamp_literal(as_of)), cumulative_days
    )
    return (
        lookup_join(requests, trials, ["tenant_id"])
        .withColumn(
            "_so_far",
            F.filter(
                "_granted", lambda grant: grant["position"] <= F.struct(*REQUEST_ORDER)
            ),
        )
        .select(
            *requests.columns,
            outcome.alias("outcome"),
            F.expr("_used + array_size(_so_far) AS extension_count"),
            F.when(F.array_size("_so_far") > 0, new_trial_end)
            .otherwise(F.col("_end"))
            .alias("trial_ends_at"),
        )
    )


def apply_extensions(tenants: DataFrame, extensions: DataFrame) -> DataFrame:
    """Return the extended tenants with the extension count and trial end from their latest extension."""
    latest_extensions = extensions.groupBy("tenant_id").agg(
        F.max(F.struct("extension_count", "trial_ends_at")).alias("_final")
    )
    updates = {
        "trial_extended_count": F.col("_final.extension_count"),
        "trial_ends_at": F.col("_final.trial_ends_at"),
    }
    return (
        tenants.join(latest_extensions, "tenant_id").withColumns(updates).drop("_final")
    )


def trial_extensions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Extend trials on request, at most twice per tenant; return one row per request."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    tenants = warehouse.read("tenants")
    requests = get_command_requests(
        warehouse.read("api_requests"),
        "extend_trial",
        "user_id",
        "tenant_args.extra_days",
    )
    pending = warehouse.unseen(requests, EXTENSION_OUTCOMES_TABLE, "request_id")
    if not warehouse.is_idle(pending, EXTENSION_OUTCOMES_TABLE):
        with warehouse.transaction() as transaction:
            outcomes = transaction.append(
                EXTENSION_OUTCOMES_TABLE, decide_extensions(pending, tenants, as_of)
            )
            extensions = outcomes.filter("outcome = 'extended'")
            new_values = build_json_object(
                extension_count="extension_count",
                trial_ends_at=format_iso_timestamp("trial_ends_at"),
            )
            transaction.upsert(
                "tenants", apply_extensions(tenants, extensions), ["tenant_id"]
            )
            transaction.append(
                AUDIT_LOG_TABLE,
                build_tenant_audit_entries(
                    extensions, "TRIAL_EXTENDED", as_of, new_values=new_values
                ),
            )
    return warehouse.read(EXTENSION_OUTCOMES_TABLE).select(
        "request_id", "tenant_id", "outcome", "extension_count", "trial_ends_at"
    )
