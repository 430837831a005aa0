"""Send request processing: per-recipient expansion, validation, quota enforcement and cost calculation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions import text
from ledgermill.functions.clock import to_date
from ledgermill.functions.gateway import is_accepted
from ledgermill.functions.json_values import extract_numeric_fields
from ledgermill.functions.logic import first_matching_rule
from ledgermill.functions.money import MONEY_TYPE, cast_to_total
from ledgermill.functions.tariffs import sms_cost, sms_segments
from ledgermill.operators.keyed import lookup_join, union_by_name
from ledgermill.operators.ordered import with_window_aggregates, running_sum
from ledgermill.plans.tenants.catalogue import UNLIMITED
from ledgermill.sources.warehouse import Tables, Warehouse, read_table

OUTBOX_TABLE = "message_outbox"
QUARANTINE_TABLE = "message_rejects"

DEFAULT_SENDER = "FIRMA"
MAX_RECIPIENTS = 1000
MAX_SMS_LENGTH = 1520
MAX_CHAT_LENGTH = 4096


def explode_message_requests(messages: DataFrame) -> DataFrame:
    """Explode send requests into one row per recipient, with its validation outcome and cost.

    A request with no recipients yields one row with a null ``recipient_no``. Request-level validation runs once,
    before the message text is dropped and the recipients are exploded.
    """
    is_sms = F.col("channel") == "sms"
    max_length = F.when(is_sms, MAX_SMS_LENGTH).otherwise(MAX_CHAT_LENGTH)
    rejection_reason = first_matching_rule(
        {
            "no_recipients": F.array_size("phones") == 0,
            "too_many": F.array_size("phones") > MAX_RECIPIENTS,
            "bad_text": text.is_full_match("message_text", r"\s*")
            | (F.length("message_text") > max_length),
            "bad_sender": is_sms
            & ~text.is_full_match("sender", text.SENDER_NAME_PATTERN),
        }
    )
    sender = F.when(text.is_non_empty("sender_name"), F.col("sender_name")).otherwise(
        DEFAULT_SENDER
    )
    return (
        messages.withColumns({"sender": sender, "phones": F.col("recipients.phone")})
        .withColumns(
            {
                "fault": rejection_reason,
                "segments": F.when(is_sms, sms_segments("message_text")),
            }
        )
        .selectExpr("*", "posexplode_outer(phones) AS (place, raw_phone)")
        .withColumn("phone", text.mobile_number("raw_phone"))
        .withColumn(
            "outcome",
            F.expr("coalesce(fault, if(phone IS NULL, 'bad_phone', 'ready'))"),
        )
        .selectExpr(
            "message_id",
            "place + 1 AS recipient_no",
            "tenant_id",
            "channel",
            "phone",
            "sender",
            "outcome",
            "if(outcome = 'ready', segments, NULL) AS segments",
        )
        .withColumn("cost", sms_cost("segments").cast(MONEY_TYPE))
    )


def message_outbox(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Idempotently queue valid messages, quarantine the rest with a reason, and return one row per recipient."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    pending_messages = warehouse.read("messages")
    for table in (OUTBOX_TABLE, QUARANTINE_TABLE):
        pending_messages = warehouse.unseen(pending_messages, table, "message_id")
    with warehouse.transaction() as transaction:
        exploded_df = transaction.cache(explode_message_requests(pending_messages))
        transaction.write_all(
            append={
                OUTBOX_TABLE: exploded_df.filter("outcome = 'ready'"),
                QUARANTINE_TABLE: exploded_df.filter("outcome != 'ready'"),
            }
        )
    return union_by_name(
        [
            warehouse.read(OUTBOX_TABLE),
            warehouse.read(QUARANTINE_TABLE).filter("recipient_no IS NOT NULL"),
        ]
    )


def apply_message_quotas(messages: DataFrame, tenants: DataFrame) -> DataFrame:
    """Flag requests as admitted while the running recipient count per tenant and channel is within the remaining quota."""
    key_columns = ["tenant_id", "channel"]
    limits, usage = (
        F.coalesce(extract_numeric_fields(name), F.create_map())
        for name in ("plan_limits", "current_usage")
    )
    quota_map = F.map_zip_with(
        limits,
        usage,
        lambda _, limit, used: F.struct(limit.alias("most"), used.alias("used")),
    )
    quotas = tenants.select("tenant_id", F.explode(quota_map).alias("channel", "quota"))

    requests = messages.selectExpr(
        "message_id",
        *key_columns,
        "created_at",
        "array_size(recipients.reply) AS requested",
    )
    running_totals = with_window_aggregates(
        requests,
        key_columns,
        ["created_at", "message_id"],
        running_total=running_sum("requested"),
    )
    remaining_quota = "greatest(coalesce(quota.most, 0) - coalesce(quota.used, 0), 0)"
    return lookup_join(running_totals, quotas, key_columns).selectExpr(
        "message_id",
        *key_columns,
        "requested",
        "running_total",
        f"if(quota.most = {UNLIMITED}, NULL, {remaining_quota}) AS quota_left",
        "coalesce(running_total <= quota_left, true) AS admitted",
    )


def message_quota_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit send requests chronologically until one exceeds the quota. Requests are never partially admitted."""
    tables = Tables(spark, data_dir)
    return apply_message_quotas(tables.read("messages"), tables.read("tenants"))


def with_sent_counts(messages: DataFrame) -> DataFrame:
    """Add the count of recipients the gateway accepted (``sent``) and their total billable SMS ``segments``."""
    sent_count = F.array_size(F.filter("recipients.reply", is_accepted)).cast("bigint")
    segments = F.when(
        F.col("channel") == "sms", F.col("sent") * sms_segments("message_text")
    ).otherwise(0)
    return messages.withColumn("sent", sent_count).withColumn("segments", segments)


def message_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate message counts and SMS segment costs per tenant, channel and day."""
    return (
        with_sent_counts(read_table(spark, data_dir, "messages"))
        .groupBy("tenant_id", "channel", to_date("created_at").alias("sent_on"))
        .agg(
            F.count("*").alias("requests"),
            F.sum(F.array_size("recipients.reply")).alias("recipients"),
            F.sum("sent").alias("sent"),
            F.sum("segments").alias("segments"),
        )
        .withColumn("cost", cast_to_total(sms_cost("segments")))
    )
