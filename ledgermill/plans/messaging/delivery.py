"""Message delivery metrics based on gateway delivery reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.clock import to_date
from ledgermill.functions.gateway import is_accepted, extract_response_value
from ledgermill.functions.logic import ColumnOrName
from ledgermill.operators.keyed import lookup_join
from ledgermill.operators.listing import apply_optional_filters, filter_date_range
from ledgermill.sources.events import EVENT_ORDER, parse_delivery_events
from ledgermill.sources.warehouse import Tables

PROVIDER_MESSAGE_KEY = ("tenant_id", "provider_id")
DELIVERED_STATUS = "delivered"
FAILED_STATUSES = ("failed", "expired")


def explode_accepted_recipients(
    messages: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Return one row per recipient the gateway accepted, with its ``provider_id`` and the given message ``columns``."""
    return (
        messages.select("message_id", "tenant_id", "recipients", *columns)
        .selectExpr("* EXCEPT (recipients)", "posexplode(recipients) AS (place, entry)")
        .selectExpr("* EXCEPT (place, entry)", "place + 1 AS recipient_no", "entry.*")
        .filter(is_accepted("reply"))
        .withColumn("provider_id", extract_response_value("reply"))
    )


def parse_delivery_reports(events: DataFrame) -> DataFrame:
    """Select the message key, ordering columns and status from delivery events, dropping rows with nulls."""
    return events.select(*PROVIDER_MESSAGE_KEY, *EVENT_ORDER, "status").dropna()


def get_latest_statuses(reports: DataFrame) -> DataFrame:
    """Return the latest ``status`` per tenant and provider ID. Redelivered reports don't affect the result."""
    return reports.groupBy(*PROVIDER_MESSAGE_KEY).agg(
        F.max_by("status", F.struct(*EVENT_ORDER)).alias("status")
    )


def count_deliveries(messages: DataFrame, topic_events: DataFrame) -> DataFrame:
    """Count sent, delivered, failed and unresolved recipients per tenant and send date."""
    recipients = explode_accepted_recipients(
        messages, to_date("created_at").alias("sent_on")
    )
    return (
        lookup_join(
            recipients,
            get_latest_statuses(
                parse_delivery_reports(parse_delivery_events(topic_events))
            ),
            PROVIDER_MESSAGE_KEY,
        )
        .groupBy("tenant_id", "sent_on")
        .agg(
            F.count("*").alias("sent"),
            F.count_if(F.col("status") == DELIVERED_STATUS).alias("delivered"),
            F.count_if(F.col("status").isin(*FAILED_STATUSES)).alias("failed"),
        )
        .selectExpr(
            "*",
            "sent - delivered - failed AS unresolved",
            "delivered / sent AS delivery_rate",
        )
    )


def message_delivery_report(
    spark: SparkSession,
    data_dir: str,
    start: date | None = date(2023, 12, 15),
    end: date | None = date(2024, 1, 15),
    channel: str | None = "sms",
) -> DataFrame:
    """Report delivery metrics per tenant and day for messages sent from ``start`` to ``end``; None means unbounded."""
    tables = Tables(spark, data_dir)
    messages = filter_date_range(
        apply_optional_filters(tables.read("messages"), channel=channel),
        "created_at",
        start,
        end,
    )
    return count_deliveries(messages, tables.read("topic_events"))
