"""Webhook delivery fan-out, retry scheduling and auditing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.clock import add_seconds, seconds_between
from ledgermill.operators.keyed import first_per_key, lookup_join
from ledgermill.operators.listing import page_per_group
from ledgermill.plans.webhooks.subscriptions import (
    DEFAULT_RETRIES,
    WEBHOOK_KEY,
    explode_subscribed_events,
    explode_subscriptions,
)
from ledgermill.sources.logs import CALL_ORDER, get_connector_calls
from ledgermill.sources.warehouse import Tables, Warehouse, read_table

DELIVERY_KEY = (*WEBHOOK_KEY, "event_id")
EVENT_JOIN_KEY = ("tenant_id", "event_name")
RETRY_QUEUE_TABLE = "webhook_retry_queue"
MAX_FILTERED_NAMES = 200


def get_candidate_events(
    topic_events: DataFrame, tenants: DataFrame, *columns: str
) -> DataFrame:
    """Return the ID, tenant, name, timestamp and ``columns`` of distinct events that may match a subscription.

    Most of the topic is usage events with no subscribers. With at most ``MAX_FILTERED_NAMES`` subscribed event names,
    the scan is filtered by name; otherwise filtering is left to the downstream join with subscriptions.
    """
    event_names = (
        explode_subscribed_events(tenants)
        .select("event_name")
        .dropna()
        .distinct()
        .take(MAX_FILTERED_NAMES + 1)
    )
    if len(event_names) <= MAX_FILTERED_NAMES:
        topic_events = topic_events.filter(
            F.col("event_name").isin([name for (name,) in event_names])
        )
    return topic_events.select(
        "event_id", *EVENT_JOIN_KEY, "occurred_at", *columns
    ).distinct()


def fan_out_events(events: DataFrame, tenants: DataFrame) -> DataFrame:
    """Return one delivery per event and active subscription, matched on tenant and event name."""
    return events.join(
        explode_subscribed_events(tenants), list(EVENT_JOIN_KEY)
    ).selectExpr(
        "event_id",
        "hook_no",
        *WEBHOOK_KEY,
        "url",
        "event_name",
        "occurred_at",
        "payload",
        f"coalesce(retry_count, {DEFAULT_RETRIES}) + 1 AS max_attempts",
    )


def summarize_delivery_attempts(connector_calls: DataFrame) -> DataFrame:
    """Return each delivery's attempt count, latest call and first success time. Duplicate calls have no effect."""
    return (
        connector_calls.filter("connector = 'webhook'")
        .dropna(subset=list(DELIVERY_KEY))
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.max("attempt_no").alias("attempts"),
            F.max(F.struct(*CALL_ORDER, "status_code")).alias("latest"),
            F.expr(
                "min(if(status_code BETWEEN 200 AND 299, called_at, NULL)) AS delivered_at"
            ),
        )
    )


def plan_retries(
    connector_calls: DataFrame, tenants: DataFrame, delay_seconds: int
) -> DataFrame:
    """Schedule retries with linear backoff for failed deliveries that have an active subscription and attempts left."""
    subscriptions = (
        explode_subscriptions(tenants)
        .drop("event_names")
        .fillna(DEFAULT_RETRIES, ["retry_count"])
    )
    active_subscriptions = first_per_key(
        subscriptions, WEBHOOK_KEY, ["hook_no"]
    ).filter("is_active")
    return (
        lookup_join(
            summarize_delivery_attempts(connector_calls).filter("delivered_at IS NULL"),
            active_subscriptions,
            WEBHOOK_KEY,
            "inner",
        )
        .filter("attempts <= retry_count")
        .selectExpr(
            *DELIVERY_KEY,
            "url",
            "attempts",
            "retry_count - attempts + 1 AS attempts_left",
            "latest.status_code AS last_status",
            "latest.called_at AS last_called_at",
        )
        .withColumn(
            "next_attempt_at",
            add_seconds("last_called_at", F.col("attempts") * delay_seconds),
        )
    )


def webhook_retry_queue(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    delay_seconds: int = 1,
) -> DataFrame:
    """Write the queue of failed webhook deliveries that have attempts left, with the next attempt time for each."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    retries = plan_retries(
        warehouse.read("connector_calls"), warehouse.read("tenants"), delay_seconds
    )
    with warehouse.transaction() as transaction:
        return transaction.replace(RETRY_QUEUE_TABLE, retries)


def webhook_log_pages(
    spark: SparkSession, data_dir: str, limit: int = 50, offset: int = 0
) -> DataFrame:
    """Return one page of each webhook's delivery log, newest first, with the total count across pages."""
    output_columns = ["event_id", "attempt_no", "status_code", "called_at"]
    call_log = read_table(spark, data_dir, "connector_calls").filter(
        "tenant_id IS NOT NULL AND webhook_id IS NOT NULL"
    )
    calls = get_connector_calls(call_log, "webhook", "webhook_id", *output_columns)
    page = page_per_group(calls, WEBHOOK_KEY, [*map(F.desc, CALL_ORDER)], limit, offset)
    totals = calls.groupBy(*WEBHOOK_KEY).agg(F.count("*").alias("total"))
    return page.join(totals, list(WEBHOOK_KEY)).select(
        "call_id", *WEBHOOK_KEY, "row_no", "total", *output_columns
    )


def audit_deliveries(
    tenants: DataFrame, topic_events: DataFrame, connector_calls: DataFrame
) -> DataFrame:
    """Return expected, delivered, failing and unattempted delivery counts and mean delay per active subscription.

    Events and attempts are pre-aggregated by event name before the join with subscriptions, which avoids
    materializing a row for every expected delivery.
    """
    events = get_candidate_events(topic_events, tenants)
    expected_counts = events.groupBy(*EVENT_JOIN_KEY).agg(F.count("*").alias("due"))
    attempt_stats = (
        lookup_join(
            summarize_delivery_attempts(connector_calls),
            events,
            ["tenant_id", "event_id"],
            "inner",
        )
        .groupBy(*WEBHOOK_KEY, "event_name")
        .agg(
            F.count("*").alias("tried"),
            F.count("delivered_at").alias("delivered"),
            F.sum(seconds_between("occurred_at", "delivered_at")).alias("delay"),
        )
    )
    return (
        lookup_join(
            lookup_join(
                explode_subscribed_events(tenants), expected_counts, EVENT_JOIN_KEY
            ),
            attempt_stats,
            [*WEBHOOK_KEY, "event_name"],
        )
        .fillna(0, ["due", "tried", "delivered"])
        .groupBy("tenant_id", "hook_no", "webhook_id")
        .agg(
            F.sum("due").alias("due"),
            F.sum("delivered").alias("delivered"),
            F.expr("sum(tried - delivered) AS failing"),
            F.expr("sum(due - tried) AS never_tried"),
            F.expr(
                "try_divide(double(sum(delay)), sum(delivered)) AS mean_delay_seconds"
            ),
        )
    )


def webhook_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each active webhook's expected deliveries with the actual delivery attempts."""
    tables = Tables(spark, data_dir)
    return audit_deliveries(
        tables.read("tenants"),
        tables.read("topic_events"),
        tables.read("connector_calls"),
    )
