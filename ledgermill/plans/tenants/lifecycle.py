"""Commands that create, update and delete tenants.

Each job validates its pending requests and logs them in an outcome table, then applies the accepted ones.
Both writes are committed atomically, so reruns are idempotent.
"""

import json
from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions import text
from ledgermill.functions.clock import DEFAULT_AS_OF, timestamp_literal
from ledgermill.functions.json_values import build_json_object
from ledgermill.functions.logic import all_null, all_not_null, first_matching_rule
from ledgermill.operators.keyed import (
    flag_matches,
    semi_join,
    lacking,
    last_non_null,
    lookup_join,
    union_by_name,
)
from ledgermill.operators.merge import update_where
from ledgermill.plans.privacy.audit import AUDIT_LOG_TABLE, build_audit_entries
from ledgermill.plans.tenants.catalogue import PLAN_LIMITS, TRIAL_DAYS
from ledgermill.sources.logs import (
    REQUEST_ORDER,
    get_command_requests,
    get_first_requests,
)
from ledgermill.sources.warehouse import Warehouse

REGISTRATION_OUTCOMES_TABLE = "tenant_registration_outcomes"
UPDATE_OUTCOMES_TABLE = "tenant_update_outcomes"
OFFBOARDING_REPORT_TABLE = "tenant_offboarding_report"

PROFILE_COLUMNS = ("company_name", "phone", "tax_number")
COMPANY_NAME_LENGTH_RANGE = (2, 100)
TENANT_OWNED_TABLES = ("party_cards", "stock_cards", "invoices")


def build_tenant_audit_entries(
    actions: DataFrame, event_type: str, as_of: datetime, **values: Column
) -> DataFrame:
    """Build audit log entries for tenant changes."""
    common_fields = {"record_ref": F.col("tenant_id"), "purpose": "tenant_management"}
    return build_audit_entries(
        actions, event_type, "tenants", as_of, **common_fields, **values
    )


def decide_registrations(
    requests: DataFrame, tenants: DataFrame, as_of: datetime
) -> DataFrame:
    """Add ``outcome`` and each new tenant's id and trial columns, accepting the first valid request per subdomain."""
    subdomain = text.normalize_subdomain("subdomain")
    normalized = requests.withColumn(
        "subdomain",
        F.when(text.is_full_match(subdomain, text.SUBDOMAIN_PATTERN), subdomain),
    )
    rejection_reason = first_matching_rule(
        {
            "bad_subdomain": F.isnull("subdomain"),
            "subdomain_taken": F.col("_taken"),
            "bad_tax_number": text.is_invalid_tax_number("tax_number"),
            "missing_field": ~all_not_null("company_name", "email"),
        }
    )
    validated = flag_matches(normalized, tenants, ["subdomain"], "_taken").withColumn(
        "_refusal", rejection_reason
    )
    is_created = F.expr("request_id = first_request_id")
    initial_values = {
        "tenant_id": text.deterministic_uuid("request_id", "subdomain"),
        "plan_name": "trial",
        "tenant_status": "active",
        "trial_ends_at": timestamp_literal(as_of + timedelta(days=TRIAL_DAYS)),
    }
    return (
        lookup_join(
            validated,
            get_first_requests(validated.filter("_refusal IS NULL"), ["subdomain"]),
            ["subdomain"],
        )
        .withColumn(
            "outcome",
            F.coalesce(
                "_refusal", F.when(is_created, "created").otherwise("duplicate")
            ),
        )
        .withColumns(
            {
                column: F.when(is_created, value)
                for column, value in initial_values.items()
            }
        )
        .drop("_taken", "_refusal", "first_request_id")
    )


def build_new_tenants(registrations: DataFrame, as_of: datetime) -> DataFrame:
    """Build tenant rows from accepted registrations."""
    input_columns = [
        "tenant_id",
        "subdomain",
        "email",
        *PROFILE_COLUMNS,
        "plan_name",
        "tenant_status",
        "trial_ends_at",
    ]
    initial_values = {
        "is_active": True,
        "is_trial": True,
        "trial_extended_count": 0,
        "plan_limits": json.dumps(PLAN_LIMITS["trial"]),
        "current_usage": "{}",
        "created_at": timestamp_literal(as_of),
    }
    return registrations.select(
        *input_columns,
        *(F.lit(value).alias(name) for name, value in initial_values.items()),
    )


def tenant_registration(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Create a trial tenant for each valid registration with an available subdomain; return one row per request."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    request_columns = [
        f"tenant_args.{name}" for name in ("subdomain", "email", *PROFILE_COLUMNS)
    ]
    requests = get_command_requests(
        warehouse.read("api_requests"), "register_tenant", "user_id", *request_columns
    )
    pending = warehouse.unseen(requests, REGISTRATION_OUTCOMES_TABLE, "request_id")
    with warehouse.transaction() as transaction:
        outcomes = transaction.append(
            REGISTRATION_OUTCOMES_TABLE,
            decide_registrations(pending, warehouse.read("tenants"), as_of),
        )
        created = outcomes.filter("outcome = 'created'")
        audit_entries = build_tenant_audit_entries(
            created,
            "TENANT_CREATED",
            as_of,
            new_values=build_json_object(subdomain="subdomain"),
        )
        transaction.write_all(
            append={
                "tenants": build_new_tenants(created, as_of),
                AUDIT_LOG_TABLE: audit_entries,
            }
        )
    return warehouse.read(REGISTRATION_OUTCOMES_TABLE).select(
        "request_id",
        "subdomain",
        "outcome",
        "plan_name",
        "tenant_status",
        "trial_ends_at",
    )


def decide_updates(requests: DataFrame, tenants: DataFrame) -> DataFrame:
    """Add ``outcome``: unknown_tenant, suspended, patched, or the reason the entire patch is rejected."""
    outcome = first_matching_rule(
        {
            "unknown_tenant": ~F.col("_known"),
            "suspended": F.col("command") == "suspend_tenant",
            "empty_patch": all_null(*PROFILE_COLUMNS),
            "bad_company_name": ~F.length("company_name").between(
                *COMPANY_NAME_LENGTH_RANGE
            ),
            "bad_phone": F.isnotnull("phone")
            & ~text.is_full_match("phone", text.STRICT_PHONE_PATTERN),
            "bad_tax_number": text.is_invalid_tax_number("tax_number"),
        },
        "patched",
    )
    return (
        flag_matches(requests, tenants, ["tenant_id"], "_known")
        .withColumn("outcome", outcome)
        .drop("_known")
    )


def apply_updates(tenants: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the affected tenants with suspensions and each column's latest accepted non-null value applied."""
    affected_tenants = semi_join(
        tenants, outcomes.filter("outcome IN ('patched', 'suspended')"), ["tenant_id"]
    )
    patches = (
        outcomes.filter("outcome = 'patched'")
        .groupBy("tenant_id")
        .agg(
            F.struct(
                *(
                    last_non_null(name, REQUEST_ORDER).alias(name)
                    for name in PROFILE_COLUMNS
                )
            ).alias("_patch")
        )
    )
    patched = affected_tenants.join(patches, "tenant_id", "left").withColumns(
        {name: F.coalesce(f"_patch.{name}", name) for name in PROFILE_COLUMNS}
    )
    flagged = flag_matches(
        patched, outcomes.filter("outcome = 'suspended'"), ["tenant_id"], "_suspended"
    )
    suspension_values = {"tenant_status": "suspended", "is_active": False}
    return update_where(flagged, F.col("_suspended"), suspension_values).select(
        tenants.columns
    )


def tenant_updates(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply profile patches and suspensions; return one row per tenant with applied and rejected patch counts."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    tenants = warehouse.read("tenants")
    request_columns = [
        "command",
        "user_id",
        *(f"tenant_args.{name}" for name in PROFILE_COLUMNS),
    ]
    requests = get_command_requests(
        warehouse.read("api_requests"),
        ("patch_tenant", "suspend_tenant"),
        *request_columns,
    )
    pending = warehouse.unseen(requests, UPDATE_OUTCOMES_TABLE, "request_id")
    if not warehouse.is_idle(pending, UPDATE_OUTCOMES_TABLE):
        with warehouse.transaction() as transaction:
            outcomes = transaction.append(
                UPDATE_OUTCOMES_TABLE, decide_updates(pending, tenants)
            )
            patch_json = build_json_object(**{name: name for name in PROFILE_COLUMNS})
            audit_entries = [
                build_tenant_audit_entries(
                    outcomes.filter("outcome = 'patched'"),
                    "TENANT_UPDATED",
                    as_of,
                    new_values=patch_json,
                ),
                build_tenant_audit_entries(
                    outcomes.filter("outcome = 'suspended'"), "TENANT_SUSPENDED", as_of
                ),
            ]
            transaction.upsert(
                "tenants", apply_updates(tenants, outcomes), ["tenant_id"]
            )
            transaction.append(AUDIT_LOG_TABLE, union_by_name(audit_entries))
    patch_counts = (
        warehouse.read(UPDATE_OUTCOMES_TABLE)
        .filter("command = 'patch_tenant'")
        .groupBy("tenant_id")
        .agg(
            F.expr("count_if(outcome = 'patched') AS patches_applied"),
            F.expr("count_if(outcome != 'patched') AS patches_refused"),
        )
    )
    profiles = warehouse.read("tenants").select(
        "tenant_id", *PROFILE_COLUMNS, "tenant_status", "is_active"
    )
    return profiles.join(patch_counts, "tenant_id", "left").fillna(0)


def _count_rows(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    tagged_rows = union_by_name(
        df.select(
            F.lit(table).alias("source_table"),
            "tenant_id",
            F.lit(snapshot is after).alias("is_after"),
        )
        for snapshot in (before, after)
        for table, df in snapshot.items()
    )
    return tagged_rows.groupBy("source_table", "tenant_id").agg(
        F.expr("count_if(NOT is_after) AS rows_before"),
        F.expr("count_if(is_after) AS rows_after"),
    )


def tenant_offboarding(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Atomically delete tenants and their cards and invoices; return before/after row counts per tenant and table.

    If there are no tenants to delete, nothing is written and the previous report is returned.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    before = {
        table: warehouse.read(table) for table in ("tenants", *TENANT_OWNED_TABLES)
    }
    requests = warehouse.read("api_requests").filter("command = 'delete_tenant'")
    tenants_to_delete = semi_join(
        before["tenants"].select("tenant_id"), requests, ["tenant_id"]
    )
    if not warehouse.is_idle(tenants_to_delete, OFFBOARDING_REPORT_TABLE):
        with warehouse.transaction() as transaction:
            tenants_to_delete = transaction.cache(tenants_to_delete)
            after = transaction.write_all(
                replace={
                    table: lacking(df, tenants_to_delete, ["tenant_id"])
                    for table, df in before.items()
                }
            )
            transaction.replace(OFFBOARDING_REPORT_TABLE, _count_rows(before, after))
    return warehouse.read(OFFBOARDING_REPORT_TABLE)
