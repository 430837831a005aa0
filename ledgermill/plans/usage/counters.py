"""Usage counters, quotas and usage forecasts."""

import calendar
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.clock import DEFAULT_AS_OF, to_date, to_naive_utc
from ledgermill.functions.json_values import extract_numeric_fields, set_json_fields
from ledgermill.functions.logic import (
    all_not_null,
    first_matching_rule,
    fill_null,
    sum_where,
    map_value,
)
from ledgermill.operators.keyed import flag_matches
from ledgermill.operators.listing import filter_date_range
from ledgermill.operators.merge import update_where
from ledgermill.plans.tenants.catalogue import UNLIMITED, USAGE_COUNTERS
from ledgermill.sources.events import (
    INCREMENT_COLUMNS,
    parse_usage_events,
    get_usage_increments,
)
from ledgermill.sources.warehouse import Tables, Warehouse, read_table

COUNTER_KEY = ("tenant_id", "resource")
# Maps each resource with a monthly quota to its plan limit key.
MONTHLY_RESOURCES = {
    "sms": "sms",
    "whatsapp": "whatsapp",
    "api_calls_this_month": "api_calls_per_month",
}

APPLIED_INCREMENTS_TABLE = "applied_usage_increments"
QUARANTINE_TABLE = "usage_increment_rejects"
COUNTER_CHANGES_TABLE = "usage_counter_changes"


def quota_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the limit, usage and remaining quota per tenant and resource. Unlimited quotas are never exceeded."""
    counter_name = map_value("resource", USAGE_COUNTERS, F.col("resource"))
    has_limit = f"quota_limit != {UNLIMITED}"
    return (
        read_table(spark, data_dir, "tenants")
        .withColumn("usage", extract_numeric_fields("current_usage"))
        .select(
            "*",
            F.explode(extract_numeric_fields("plan_limits")).alias(
                "resource", "quota_limit"
            ),
        )
        .withColumn("used", fill_null(F.try_element_at("usage", counter_name), 0))
        .selectExpr(
            *COUNTER_KEY,
            "plan_name",
            "quota_limit",
            "used",
            f"if({has_limit}, greatest(quota_limit - used, 0), NULL) AS remaining",
            f"if({has_limit}, 100 * used / greatest(quota_limit, 1), NULL) AS percent_used",
            f"{has_limit} AND used >= quota_limit AS exceeded",
        )
    )


def validate_increments(topic_events: DataFrame, tenants: DataFrame) -> DataFrame:
    """Deduplicate usage events and add a ``reason`` to invalid ones. Only malformed events keep their payload."""
    is_well_formed = all_not_null("resource", "amount")
    events = (
        parse_usage_events(topic_events)
        .withColumn("payload", F.when(~is_well_formed, F.col("payload")))
        .distinct()
    )
    reason = first_matching_rule(
        {"unreadable": ~is_well_formed, "unknown_tenant": ~F.col("_known")}
    )
    return (
        flag_matches(events, tenants, ["tenant_id"], "_known")
        .withColumn("reason", reason)
        .drop("_known")
    )


def aggregate_increments(tenants: DataFrame, increments: DataFrame) -> DataFrame:
    """Return the stored counter value, the sum of increments and the new value per tenant and resource."""
    stored_counters = tenants.select(
        "tenant_id",
        F.explode(extract_numeric_fields("current_usage")).alias(
            "resource", "stored_value"
        ),
    )
    deltas = increments.groupBy(*COUNTER_KEY).agg(
        F.count("*").alias("increments"), F.sum("amount").alias("added")
    )
    return (
        stored_counters.join(deltas, list(COUNTER_KEY), "full")
        .fillna(0)
        .withColumn("new_value", F.expr("stored_value + added"))
    )


def apply_counter_changes(tenants: DataFrame, changes: DataFrame) -> DataFrame:
    """Update the changed counters in each tenant's ``current_usage``, serializing whole numbers as integers."""
    value_sql = "if(new_value = floor(new_value), cast(floor(new_value) AS variant), cast(new_value AS variant))"
    counters = (
        changes.filter("increments > 0")
        .groupBy("tenant_id")
        .agg(F.expr("sort_array(collect_list(struct(resource, new_value))) AS entries"))
        .selectExpr(
            "tenant_id",
            f"transform_values(map_from_entries(entries), (name, new_value) -> {value_sql}) AS _new",
        )
    )
    column_updates = {"current_usage": set_json_fields("current_usage", F.col("_new"))}
    return update_where(
        tenants.join(counters, "tenant_id", "left"), F.isnotnull("_new"), column_updates
    ).drop("_new")


def usage_counter_update(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply unprocessed usage events to tenant counters and return one row per counter with this run's change."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    tenants = warehouse.read("tenants")
    pending = warehouse.read("topic_events")
    for table_name in (APPLIED_INCREMENTS_TABLE, QUARANTINE_TABLE):
        pending = warehouse.unseen(pending, table_name, "event_id")
    with warehouse.transaction() as transaction:
        validated = transaction.cache(validate_increments(pending, tenants))
        increments = validated.filter("reason IS NULL").select(*INCREMENT_COLUMNS)
        changes = transaction.write_all(
            replace={COUNTER_CHANGES_TABLE: aggregate_increments(tenants, increments)},
            append={
                APPLIED_INCREMENTS_TABLE: increments,
                QUARANTINE_TABLE: validated.filter("reason IS NOT NULL"),
            },
        )[COUNTER_CHANGES_TABLE]
        if not increments.isEmpty():
            transaction.replace("tenants", apply_counter_changes(tenants, changes))
    return changes


def last_full_day(as_of: datetime) -> date:
    """Return the last complete UTC day at ``as_of``."""
    return to_naive_utc(as_of).date() - timedelta(days=1)


def usage_by_period(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report each tenant's daily and month-to-date messages and daily API requests for the last full day."""
    tables = Tables(spark, data_dir)
    report_date = last_full_day(as_of)
    month_events = filter_date_range(
        tables.read("topic_events"),
        "occurred_at",
        report_date.replace(day=1),
        report_date,
    )
    resource = F.col("resource")
    is_report_date = to_date("occurred_at") == report_date
    conditions = {
        "sms_today": (resource == "sms") & is_report_date,
        "sms_month": resource == "sms",
        "whatsapp_today": (resource == "whatsapp") & is_report_date,
        "whatsapp_month": resource == "whatsapp",
        "api_requests_today": (resource == "api_calls_this_month") & is_report_date,
    }
    totals = (
        get_usage_increments(month_events)
        .filter(resource.isin(*MONTHLY_RESOURCES))
        .groupBy("tenant_id")
        .agg(
            *(
                sum_where(condition, "amount").alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return (
        tables.read("tenants")
        .select("tenant_id")
        .join(totals, "tenant_id", "left")
        .fillna(0)
    )


def fit_trends(
    increments: DataFrame, first_day: date, days: int, forecast_days: range
) -> DataFrame:
    """Fit a least-squares line to daily usage per tenant and resource, and sum its predictions over ``forecast_days``.

    Days without usage count as 0 and contribute nothing to either regression sum, so the daily series is never
    materialized.
    """
    mean_day_index = (days - 1) / 2
    sum_squared_deviations = days * (days**2 - 1) / 12
    day_index = F.datediff(to_date("occurred_at"), F.lit(first_day))
    sums = increments.groupBy(*COUNTER_KEY).agg(
        F.sum("amount").alias("total_used"),
        F.sum(day_index * F.col("amount")).alias("weighted"),
    )
    slope = (
        F.col("weighted") - mean_day_index * F.col("total_used")
    ) / sum_squared_deviations
    intercept = F.col("total_used") / days - mean_day_index * slope
    forecast = F.greatest(
        len(forecast_days) * intercept + sum(forecast_days) * slope, F.lit(0.0)
    )
    estimates = {"intercept": intercept, "slope": slope, "forecast": forecast}
    return sums.select(
        *COUNTER_KEY,
        "total_used",
        *(F.round(value, 6).alias(name) for name, value in estimates.items()),
    )


def usage_trend_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 61
) -> DataFrame:
    """Fit each tenant's trend over the last ``days`` full days and forecast its usage for the next calendar month.

    The forecast column is named after that month, e.g. ``february_forecast``.
    """
    if days < 2:
        raise ValueError("A trend needs at least two days.")
    last_day = last_full_day(as_of)
    first_day = last_day - timedelta(days=days - 1)
    next_month = (last_day.replace(day=1) + timedelta(days=31)).replace(day=1)
    start_index = (next_month - first_day).days
    days_in_month = calendar.monthrange(next_month.year, next_month.month)[1]

    events = filter_date_range(
        read_table(spark, data_dir, "topic_events"), "occurred_at", first_day, last_day
    )
    increments = get_usage_increments(events).filter(
        F.col("resource").isin(*MONTHLY_RESOURCES)
    )
    trends = fit_trends(
        increments, first_day, days, range(start_index, start_index + days_in_month)
    )
    return trends.withColumnRenamed(
        "forecast", f"{calendar.Month(next_month.month).name.lower()}_forecast"
    )
