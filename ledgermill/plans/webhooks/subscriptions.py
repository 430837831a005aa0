"""Tenant webhook subscriptions and partial updates to them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.logic import all_null, first_matching_rule
from ledgermill.operators.keyed import flag_matches, last_non_null, lookup_join
from ledgermill.sources.logs import REQUEST_ORDER, get_command_requests
from ledgermill.sources.warehouse import Warehouse
from ledgermill.vocabulary import BUSINESS_EVENTS

WEBHOOK_KEY = ("tenant_id", "webhook_id")
PATCHABLE_FIELDS = ("url", "event_names", "is_active", "retry_count")
DEFAULT_RETRIES = 3
MAX_RETRIES = 10
OUTCOMES_TABLE = "webhook_patch_outcomes"


def explode_subscriptions(tenants: DataFrame) -> DataFrame:
    """Explode each tenant's ``webhooks`` array into one row per entry, with its 1-based position in ``hook_no``."""
    entries = tenants.selectExpr("tenant_id", "posexplode(webhooks) AS (place, hook)")
    return entries.selectExpr("tenant_id", "place + 1 AS hook_no", "hook.*")


def explode_subscribed_events(tenants: DataFrame) -> DataFrame:
    """Return one row per active subscription and distinct ``event_name`` (null if the subscription lists none).

    This lets events match subscriptions with an equi-join instead of scanning every array.
    """
    active_subscriptions = explode_subscriptions(tenants).filter("is_active")
    return active_subscriptions.selectExpr(
        "* EXCEPT (event_names)",
        "explode_outer(array_distinct(event_names)) AS event_name",
    )


def field_error_conditions() -> dict[str, Column]:
    """Return validation error conditions for a command's retry count and event names. Null fields are not flagged."""
    unknown_names = F.array_except("event_names", F.lit(list(BUSINESS_EVENTS)))
    return {
        "bad_retry_count": ~F.col("retry_count").between(0, MAX_RETRIES),
        "bad_event_names": (F.array_size("event_names") == 0)
        | (F.array_size(unknown_names) > 0),
    }


def decide_patches(patches: DataFrame, tenants: DataFrame) -> DataFrame:
    """Add ``outcome``: a reason for rejecting the whole patch, unmatched (tenant has no such webhook) or applied."""
    outcome = first_matching_rule(
        {
            "empty_patch": all_null(*PATCHABLE_FIELDS),
            **field_error_conditions(),
            "unmatched": ~F.col("_exists"),
        },
        "applied",
    )
    flagged = flag_matches(
        patches, explode_subscriptions(tenants), WEBHOOK_KEY, "_exists"
    )
    return flagged.withColumn("outcome", outcome).drop("_exists")


def apply_patches(tenants: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the tenants that have an applied patch, with the matching ``webhooks`` entries updated in place.

    Patches are merged per webhook first, so the map collected per tenant is never larger than its webhook array.
    """
    merged_patch = F.struct(
        *(last_non_null(name, REQUEST_ORDER).alias(name) for name in PATCHABLE_FIELDS)
    )
    tenant_patches = (
        outcomes.filter("outcome = 'applied'")
        .groupBy(*WEBHOOK_KEY)
        .agg(merged_patch.alias("patch"))
        .groupBy("tenant_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("webhook_id", "patch"))).alias(
                "_patches"
            )
        )
    )

    def patch_webhook(webhook: Column) -> Column:
        patch = F.try_element_at("_patches", webhook["webhook_id"])
        result = webhook
        for name in PATCHABLE_FIELDS:
            result = result.withField(name, F.coalesce(patch[name], webhook[name]))
        return result

    with_patches = tenants.join(tenant_patches, "tenant_id")
    return with_patches.withColumn(
        "webhooks", F.transform("webhooks", patch_webhook)
    ).drop("_patches")


def webhook_updates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply partial updates to webhook subscriptions and return the resulting state, one row per subscription.

    Rejected and unmatched patches are recorded in ``webhook_patch_outcomes``.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    tenants = warehouse.read("tenants")
    patches = get_command_requests(
        warehouse.read("api_requests"), "patch_webhook", "webhook_args.*"
    )
    pending = warehouse.unseen(patches, OUTCOMES_TABLE, "request_id")
    if not warehouse.is_idle(pending, OUTCOMES_TABLE):
        with warehouse.transaction() as transaction:
            outcomes = transaction.append(
                OUTCOMES_TABLE, decide_patches(pending, tenants)
            )
            transaction.upsert(
                "tenants", apply_patches(tenants, outcomes), ["tenant_id"]
            )
    patch_counts = (
        warehouse.read(OUTCOMES_TABLE)
        .filter("outcome = 'applied'")
        .groupBy(*WEBHOOK_KEY)
        .count()
    )
    return lookup_join(
        explode_subscriptions(warehouse.read("tenants")), patch_counts, WEBHOOK_KEY
    ).selectExpr(
        "tenant_id",
        "hook_no",
        "webhook_id",
        "url",
        "array_join(event_names, ',') AS event_names",
        "is_active",
        "retry_count",
        "coalesce(count, 0) AS patches_applied",
    )
