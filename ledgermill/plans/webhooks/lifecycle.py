"""Create and delete webhook subscriptions based on admin panel commands."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.logic import (
    is_not_true,
    first_matching_rule,
    fill_null,
    make_struct,
)
from ledgermill.operators.keyed import flag_matches, last_per_key, lookup_join
from ledgermill.operators.merge import update_where
from ledgermill.operators.ordered import with_window_aggregates, preceding_max
from ledgermill.plans.webhooks.subscriptions import (
    DEFAULT_RETRIES,
    WEBHOOK_KEY,
    field_error_conditions,
    explode_subscriptions,
)
from ledgermill.sources.logs import REQUEST_ORDER, get_command_requests
from ledgermill.sources.warehouse import Warehouse

OUTCOMES_TABLE = "webhook_command_outcomes"
CREATE = "create_webhook"
DELETE = "delete_webhook"
URL_PATTERN = r"(?i)\Ahttps?://[a-z0-9]"


def decide_commands(requests: DataFrame, tenants: DataFrame) -> DataFrame:
    """Add ``outcome``: a rejection reason, duplicate (ID already exists), unmatched (ID not found) or applied.

    An ID exists after any valid create and is absent after any valid delete, so only the last valid command matters.
    """
    is_create = F.col("command") == CREATE
    error_conditions = {
        "bad_url": is_not_true(F.col("url").rlike(URL_PATTERN)),
        "no_event_names": F.isnull("event_names"),
    }
    rejection_reason = first_matching_rule(
        {
            "unknown_tenant": ~F.col("_has_tenant"),
            "no_webhook_id": F.isnull("webhook_id"),
        }
        | {
            name: is_create & condition
            for name, condition in (error_conditions | field_error_conditions()).items()
        }
    )
    validated = flag_matches(
        requests, tenants, ["tenant_id"], "_has_tenant"
    ).withColumn("_refusal", rejection_reason)
    validated = flag_matches(
        validated, explode_subscriptions(tenants), WEBHOOK_KEY, "_is_stored"
    )
    valid_command = F.when(F.isnull("_refusal"), F.struct(*REQUEST_ORDER, "command"))
    exists = F.coalesce(F.col("_previous.command") == CREATE, "_is_stored")
    lifecycle_outcome = first_matching_rule(
        {"duplicate": is_create & exists, "unmatched": ~is_create & ~exists}, "applied"
    )
    with_previous = with_window_aggregates(
        validated, WEBHOOK_KEY, REQUEST_ORDER, _previous=preceding_max(valid_command)
    )
    return with_previous.select(
        *requests.columns, F.coalesce("_refusal", lifecycle_outcome).alias("outcome")
    )


def _get_last_applied_commands(outcomes: DataFrame) -> DataFrame:
    return last_per_key(
        outcomes.filter("outcome = 'applied'"),
        WEBHOOK_KEY,
        ["batch_no", *REQUEST_ORDER],
    )


def apply_commands(tenants: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the affected tenants with deleted or replaced webhooks removed and newly created ones appended."""
    webhook = make_struct(
        webhook_id="webhook_id",
        url="url",
        event_names="event_names",
        is_active=fill_null("is_active", True),
        retry_count=fill_null("retry_count", DEFAULT_RETRIES),
    )
    created_entry = F.when(
        F.col("command") == CREATE, F.struct(*REQUEST_ORDER, webhook.alias("hook"))
    )
    last_commands = flag_matches(
        _get_last_applied_commands(outcomes),
        explode_subscriptions(tenants),
        WEBHOOK_KEY,
        "_is_stored",
    )
    tenant_changes = last_commands.groupBy("tenant_id").agg(
        F.collect_list(F.when(F.col("_is_stored"), F.col("webhook_id"))).alias("_gone"),
        F.sort_array(F.collect_list(created_entry))["hook"].alias("_created"),
    )
    unchanged_webhooks = F.filter(
        "webhooks",
        lambda entry: is_not_true(F.array_contains("_gone", entry["webhook_id"])),
    )
    affected_tenants = tenants.join(tenant_changes, "tenant_id")
    column_updates = {
        "webhooks": F.coalesce(F.concat(unchanged_webhooks, "_created"), "_created")
    }
    return update_where(
        affected_tenants, F.expr("size(_gone) + size(_created) > 0"), column_updates
    ).select(tenants.columns)


def webhook_lifecycle(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply create and delete commands and return each resulting subscription with the request that created it.

    Rejected, duplicate and unmatched commands are recorded in ``webhook_command_outcomes``.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    tenants = warehouse.read("tenants")
    requests = get_command_requests(
        warehouse.read("admin_requests"), (CREATE, DELETE), "command", "webhook_args.*"
    )
    pending = warehouse.unseen(requests, OUTCOMES_TABLE, "request_id")
    if not warehouse.is_idle(pending, OUTCOMES_TABLE):
        with warehouse.transaction() as transaction:
            # Late-arriving commands take effect after those from earlier batches, regardless of their timestamps.
            batch = decide_commands(pending, tenants).withColumn(
                "batch_no", F.lit(warehouse.manifest.version)
            )
            transaction.upsert(
                "tenants",
                apply_commands(tenants, transaction.append(OUTCOMES_TABLE, batch)),
                ["tenant_id"],
            )
    last_requests = _get_last_applied_commands(warehouse.read(OUTCOMES_TABLE)).select(
        *WEBHOOK_KEY, "request_id"
    )
    subscriptions = lookup_join(
        explode_subscriptions(warehouse.read("tenants")), last_requests, WEBHOOK_KEY
    )
    fields = [
        "url",
        "array_join(event_names, ',') AS event_names",
        "is_active",
        "retry_count",
    ]
    return subscriptions.selectExpr(
        "tenant_id", "hook_no", "webhook_id", *fields, "request_id"
    )
