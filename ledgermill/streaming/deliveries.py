"""Streaming worker that tracks the delivery status of sent messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.json_values import build_json_object
from ledgermill.functions.logic import all_not_null, first_matching_rule
from ledgermill.operators.keyed import (
    flag_matches,
    semi_join,
    lacking,
    lookup_join,
    union_by_name,
)
from ledgermill.operators.merge import update_where
from ledgermill.plans.messaging.delivery import (
    DELIVERED_STATUS,
    PROVIDER_MESSAGE_KEY,
    parse_delivery_reports,
    explode_accepted_recipients,
)
from ledgermill.sources.events import EVENT_ORDER, parse_delivery_events
from ledgermill.sources.warehouse import Transaction, Warehouse
from ledgermill.streaming.worker import (
    StreamOptions,
    filter_unprocessed_rows,
    run_worker,
)

STATUSES = "delivery_statuses"
REPORTS = "delivery_reports"
REJECTED_REPORTS = "delivery_report_rejects"
DELIVERED_EVENTS = "delivered_events"
RECIPIENT_KEY = ("message_id", "recipient_no")


def build_initial_statuses(messages: DataFrame) -> DataFrame:
    """Build the initial status row for each accepted recipient."""
    null_timestamp = "cast(NULL AS timestamp_ntz)"
    return explode_accepted_recipients(messages, "channel").selectExpr(
        *RECIPIENT_KEY,
        *PROVIDER_MESSAGE_KEY,
        "'sent' AS delivery_status",
        f"{null_timestamp} AS status_at",
        "0L AS reports",
        "channel",
        "bigint(NULL) AS status_event_id",
        f"{null_timestamp} AS delivered_at",
    )


def reports_to_aggregates(reports: DataFrame) -> DataFrame:
    """Convert each valid report to a partial aggregate for its provider id.

    ``latest`` is the report itself, ``added`` is a count of 1, and ``arrival`` is the delivery time, if any.
    """
    return parse_delivery_reports(reports).select(
        *PROVIDER_MESSAGE_KEY,
        F.struct(*EVENT_ORDER, "status").alias("latest"),
        F.lit(1).alias("added"),
        F.when(F.col("status") == DELIVERED_STATUS, F.col("occurred_at")).alias(
            "arrival"
        ),
    )


def statuses_to_aggregates(statuses: DataFrame) -> DataFrame:
    """Convert status rows to partial aggregates of the reports already applied to each provider id."""
    latest_expr = "struct(status_at AS occurred_at, status_event_id AS event_id, delivery_status AS status) AS latest"
    reported = statuses.filter("reports > 0")
    return reported.selectExpr(
        *PROVIDER_MESSAGE_KEY,
        latest_expr,
        "reports AS added",
        "delivered_at AS arrival",
    ).distinct()


def merge_report_aggregates(
    statuses: DataFrame, aggregates: DataFrame, how: str
) -> DataFrame:
    """Merge report aggregates into the status rows. With ``how="inner"``, return only the matched rows.

    ``is_news`` flags the recipients reported as delivered for the first time.
    """
    per_provider_id = aggregates.groupBy(*PROVIDER_MESSAGE_KEY).agg(
        F.max("latest").alias("latest"),
        F.sum("added").alias("added"),
        F.min("arrival").alias("arrival"),
    )
    # Nulls sort first in struct comparisons, so any report supersedes the initial status.
    is_newer = F.expr(
        "(latest.occurred_at, latest.event_id) > (status_at, status_event_id)"
    )
    field_by_column = {
        "delivery_status": "status",
        "status_at": "occurred_at",
        "status_event_id": "event_id",
    }
    totals = {
        "reports": F.expr("reports + coalesce(added, 0)"),
        "delivered_at": F.least("delivered_at", "arrival"),
        "is_news": F.expr("delivered_at IS NULL AND arrival IS NOT NULL"),
    }
    joined = lookup_join(
        statuses, per_provider_id, PROVIDER_MESSAGE_KEY, how
    ).withColumns(totals)
    updates = {name: F.col("latest")[field] for name, field in field_by_column.items()}
    return update_where(joined, is_newer, updates).drop("latest", "added", "arrival")


def get_rejected_reports(reports: DataFrame, sent_messages: DataFrame) -> DataFrame:
    """Return the reports that are malformed or do not yet match a sent message."""
    reason = first_matching_rule(
        {
            "unreadable": ~all_not_null("provider_id", "status"),
            "unmatched": ~F.col("_matched"),
        }
    )
    flagged = flag_matches(
        reports, sent_messages, PROVIDER_MESSAGE_KEY, "_matched"
    ).withColumn("reason", reason)
    return flagged.filter("reason IS NOT NULL").drop("_matched")


def delivered_events(statuses: DataFrame) -> DataFrame:
    """An sms.delivered or whatsapp.delivered event for each entry that has just been called delivered."""
    return statuses.filter("is_news").select(
        *RECIPIENT_KEY,
        "tenant_id",
        F.expr("concat(channel, '.delivered') AS event_name"),
        F.col("delivered_at").alias("occurred_at"),
        build_json_object(ref="provider_id", source=F.lit("gateway")).alias("payload"),
    )


def _apply_reports(
    transaction: Transaction, events: DataFrame, messages: DataFrame
) -> None:
    """Apply the batch's reports to the status rows, and backfill new recipients with earlier reports.

    Earlier reports were either rejected as unmatched or applied to an existing row with the same provider id.
    """
    warehouse = transaction.warehouse
    unprocessed = filter_unprocessed_rows(
        warehouse, parse_delivery_events(events).distinct(), "topic_events", REPORTS
    )
    new_reports = transaction.append(REPORTS, unprocessed, "occurred_at")
    new_statuses = build_initial_statuses(messages)
    aggregates = reports_to_aggregates(new_reports)
    updates = []
    if warehouse.has(STATUSES):
        existing = warehouse.read(STATUSES)
        min_id = messages.agg(F.min("message_id")).first()[0]
        new_statuses = transaction.cache(
            lacking(
                new_statuses,
                existing.filter(F.col("message_id") >= min_id),
                ["message_id"],
            )
        )
        affected = transaction.cache(
            semi_join(
                existing,
                union_by_name([new_statuses, aggregates]),
                PROVIDER_MESSAGE_KEY,
            )
        )
        pending_reports = lacking(
            semi_join(
                warehouse.read(REJECTED_REPORTS), new_statuses, PROVIDER_MESSAGE_KEY
            ),
            affected,
            PROVIDER_MESSAGE_KEY,
        )
        updates.append(merge_report_aggregates(affected, aggregates, "inner"))
        aggregates = union_by_name(
            [
                aggregates,
                reports_to_aggregates(pending_reports),
                statuses_to_aggregates(affected),
            ]
        )
    upserted = transaction.upsert(
        STATUSES,
        union_by_name(
            [*updates, merge_report_aggregates(new_statuses, aggregates, "left")]
        ),
        RECIPIENT_KEY,
    )
    outputs = {
        DELIVERED_EVENTS: delivered_events(upserted),
        REJECTED_REPORTS: get_rejected_reports(new_reports, upserted),
    }
    transaction.write_all(append=outputs)


def delivery_status_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Track the delivery status of every sent message, handling late and duplicate gateway reports."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    run_worker(
        warehouse, STATUSES, "topic_events", _apply_reports, options, beside="messages"
    )
    return warehouse.read(STATUSES).select(
        *RECIPIENT_KEY, *PROVIDER_MESSAGE_KEY, "delivery_status", "status_at", "reports"
    )
