"""Audit log ingestion and reports on field changes, data access and breach impact."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.clock import (
    epoch_micros,
    timestamp_literal,
    month_start,
    add_seconds,
)
from ledgermill.functions.json_values import (
    keep_number_spelling,
    members,
    scalar_to_string,
    with_column_evaluated_once,
)
from ledgermill.functions.logic import (
    first_matching_rule,
    is_true,
    fill_null,
    make_struct,
    map_value,
)
from ledgermill.operators.intervals import MIN_BOUND, MAX_BOUND, summarize_intervals
from ledgermill.sources.logs import get_command_requests
from ledgermill.sources.warehouse import Tables, Warehouse, read_table

AUDIT_LOG_TABLE = "audit_log"
CARD_OPERATION_EVENTS = {"create": "CREATE", "update": "UPDATE", "delete": "DELETE"}
CHANGE_EVENTS = ("UPDATE", "CONSENT_WITHDRAWN")

# Breaches at these risk levels must be reported to the supervisory authority within 72 hours.
NOTIFIABLE_RISKS = ("high", "critical")
NOTIFICATION_DEADLINE_SECONDS = 72 * 3600

# 2^14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
ALL_SCOPE = "all"

_CONTEXT_COLUMNS = (
    "request_id",
    "admin_request_id",
    "tenant_id",
    "user_id",
    "subject_id",
)


def build_audit_entries(
    actions: DataFrame,
    event_type: str,
    table_name: str,
    as_of: datetime,
    **extra_columns,
) -> DataFrame:
    """Build one audit row per action, keeping any request, tenant, user and subject ID columns.

    ``extra_columns`` maps additional audit column names to Columns or literals.
    """
    values = {
        "event_type": event_type,
        "table_name": table_name,
        "created_at": timestamp_literal(as_of),
        **extra_columns,
    }
    context_columns = [name for name in _CONTEXT_COLUMNS if name in actions.columns]
    return actions.select(
        *context_columns, *(F.lit(value).alias(name) for name, value in values.items())
    )


def build_card_access_entries(api_requests: DataFrame) -> DataFrame:
    """Build one audit row per bulk card read or change, with the number of cards in the request."""
    event_type = F.when(F.col("command") == "get_cards", "READ").otherwise(
        map_value("card_args.operation", CARD_OPERATION_EVENTS)
    )
    record_count = F.expr(
        "coalesce(array_size(card_args.cards.erp_key), 0) AS record_count"
    )
    return (
        get_command_requests(
            api_requests,
            ("get_cards", "change_cards"),
            "user_id",
            event_type.alias("event_type"),
            record_count,
        )
        .filter("event_type IS NOT NULL")
        .withColumnRenamed("received_at", "created_at")
        .selectExpr(
            "*",
            "'party_cards' AS table_name",
            "'business_erp' AS data_category",
            "'legitimate_interests' AS legal_basis",
            "'business_integration' AS purpose",
        )
    )


def audit_trail_append(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Idempotently append bulk card reads and changes to the audit log and return the full log.

    Existing files are not modified. This job's entries are stored with IDs, but returned with a null ``audit_id``.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    new_entries = warehouse.unseen(
        build_card_access_entries(warehouse.read("api_requests")),
        AUDIT_LOG_TABLE,
        "request_id",
    )
    with warehouse.transaction() as transaction:
        transaction.append(AUDIT_LOG_TABLE, new_entries)
    id_columns = [
        "if(record_count IS NULL, audit_id, NULL) AS audit_id",
        "request_id",
        "tenant_id",
        "user_id",
    ]
    event_columns = [
        "event_type",
        "table_name",
        "data_category",
        "legal_basis",
        "purpose",
        "record_count",
        "created_at",
    ]
    return warehouse.read(AUDIT_LOG_TABLE).selectExpr(*id_columns, *event_columns)


def _parse_scalar_fields(json_column: str) -> Column:
    fields = members(keep_number_spelling(fill_null(json_column, "{}")))
    return F.transform_values(fields, lambda _, value: scalar_to_string(value))


def extract_changed_fields(audit_log: DataFrame) -> DataFrame:
    """Return one row per JSON field that differs between an entry's ``old_values`` and ``new_values``."""
    parsed_values = make_struct(
        old=_parse_scalar_fields("old_values"), new=_parse_scalar_fields("new_values")
    )
    change_kind = first_matching_rule(
        {"set": F.isnull("old_value"), "cleared": F.isnull("new_value")}, "changed"
    )
    return (
        with_column_evaluated_once(
            audit_log.filter(F.col("event_type").isin(*CHANGE_EVENTS)),
            "sides",
            parsed_values,
        )
        .selectExpr(
            "*",
            "explode(array_union(map_keys(sides.old), map_keys(sides.new))) AS field_name",
        )
        .selectExpr(
            "audit_id",
            "field_name",
            "tenant_id",
            "table_name",
            "sides.old[field_name] AS old_value",
            "sides.new[field_name] AS new_value",
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .withColumn("change_kind", change_kind)
    )


def audit_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode logged updates into one row per field that was set, cleared or changed, skipping malformed entries."""
    return extract_changed_fields(read_table(spark, data_dir, AUDIT_LOG_TABLE))


def estimate_distinct_subjects(audit_log: DataFrame) -> DataFrame:
    """Count entries and estimate distinct subjects per tenant and month, with subtotals and a grand total.

    One HyperLogLog sketch is built per tenant and month; the totals merge those sketches.
    """
    sketches = (
        audit_log.dropna(subset=["tenant_id", "subject_id"])
        .groupBy(
            F.col("tenant_id").alias("tenant_scope"),
            month_start("created_at").alias("month"),
        )
        .agg(
            F.count("*").alias("entries"),
            F.hll_sketch_agg(F.xxhash64("subject_id"), HLL_LG_CONFIG_K).alias("sketch"),
        )
        .withColumn("month_scope", F.date_format("month", "yyyy-MM"))
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.cube("tenant_scope", "month_scope")
        .agg(F.sum("entries").alias("entries"), estimate.alias("approx_subjects"))
        .fillna(ALL_SCOPE)
    )


def subject_access_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct subjects whose data each tenant processed, per month and overall."""
    return estimate_distinct_subjects(read_table(spark, data_dir, AUDIT_LOG_TABLE))


def assess_breaches(api_requests: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Summarize each compromised account's activity in the reported time range and flag notifiable breaches."""
    arg_columns = [
        f"privacy_args.{name}" for name in ("date_from", "date_to", "risk_level")
    ]
    reports = get_command_requests(
        api_requests,
        "report_breach",
        F.col("subject_id").alias("user_id"),
        *arg_columns,
    )
    account_key = ["tenant_id", "user_id"]
    entries = audit_log.select(
        *account_key,
        "subject_id",
        "data_category",
        epoch_micros("created_at").alias("at"),
    )
    start = fill_null(epoch_micros("date_from"), MIN_BOUND)
    end = fill_null(epoch_micros("date_to"), MAX_BOUND)
    intervals = reports.select(
        "request_id", *account_key, start.alias("lo"), end.alias("hi")
    )
    exposure = summarize_intervals(
        entries,
        intervals,
        account_key,
        "request_id",
        counted="subject_id",
        listed="data_category",
    )
    return reports.join(exposure, "request_id", "left").select(
        "request_id",
        "tenant_id",
        fill_null("points", 0).alias("exposed_entries"),
        fill_null("distinct_count", 0).alias("affected_subjects"),
        F.concat_ws(",", "distinct_values").alias("data_categories"),
        add_seconds("received_at", NOTIFICATION_DEADLINE_SECONDS).alias("notify_by"),
        is_true(F.col("risk_level").isin(*NOTIFIABLE_RISKS)).alias("must_notify"),
    )


def breach_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exposed entries, subjects and data categories, and the notification deadline, for each breach."""
    tables = Tables(spark, data_dir)
    return assess_breaches(tables.read("api_requests"), tables.read(AUDIT_LOG_TABLE))
