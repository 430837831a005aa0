"""Reports on tenants' subscriptions and features."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.clock import (
    DEFAULT_AS_OF,
    format_local_date,
    timestamp_literal,
)
from ledgermill.functions.logic import make_map, is_not_true, is_true
from ledgermill.functions.money import CURRENCY, format_money
from ledgermill.functions.tariffs import monthly_price
from ledgermill.plans.tenants.catalogue import ADDED_FEATURES, plan_rank
from ledgermill.sources.warehouse import Warehouse, read_table

DIRECTORY_TABLE = "tenant_directory"
SECRET_COLUMNS = ("webhook_secret",)


def trial_expired(as_of: datetime) -> Column:
    """Return whether a tenant is on a trial that ended before ``as_of``."""
    return is_true(
        F.col("is_trial") & (F.col("trial_ends_at") < timestamp_literal(as_of))
    )


def subscription_active(as_of: datetime) -> Column:
    """Return whether a tenant is active and its trial or paid period has not expired at ``as_of``."""
    is_current = F.when(F.col("is_trial"), ~trial_expired(as_of)).otherwise(
        is_not_true(F.col("subscription_end") <= timestamp_literal(as_of))
    )
    return (F.col("tenant_status") == "active") & is_current


def build_tenant_directory(tenants: DataFrame, as_of: datetime) -> DataFrame:
    """Drop secret columns and add each tenant's subscription flags, days remaining and next bill."""
    on_trial_sql = "is_trial AND trial_ends_at IS NOT NULL"
    days_left = F.extract(
        F.lit("DAY"),
        F.expr(f"if({on_trial_sql}, trial_ends_at, subscription_end)")
        - timestamp_literal(as_of),
    )
    is_billed = F.expr(
        f"NOT ({on_trial_sql}) AND subscription_end IS NOT NULL AND next_billing_date IS NOT NULL"
    )
    return tenants.drop(*SECRET_COLUMNS).withColumns(
        {
            "trial_expired": trial_expired(as_of),
            "subscription_active": subscription_active(as_of),
            "days_remaining": F.when(days_left < 0, 0).otherwise(days_left),
            "next_bill_on": F.when(is_billed, format_local_date("next_billing_date")),
            "estimated_cost": F.when(is_billed, monthly_price("plan_name")),
        }
    )


def subscription_state(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish ``tenant_directory`` with each tenant's trial and subscription state, days remaining and next bill."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    with warehouse.transaction() as transaction:
        directory = transaction.replace(
            DIRECTORY_TABLE, build_tenant_directory(warehouse.read("tenants"), as_of)
        )
    state_columns = [
        "trial_expired",
        "subscription_active",
        "days_remaining",
        "next_bill_on",
        "estimated_cost",
    ]
    return directory.select("tenant_id", "plan_name", *state_columns)


def plan_revenue(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate monthly revenue from active subscriptions by plan."""
    return (
        read_table(spark, data_dir, "tenants")
        .groupBy("plan_name", monthly_price("plan_name").alias("monthly_price"))
        .agg(
            F.count("*").alias("tenant_count"),
            F.count_if(subscription_active(as_of)).alias("active_count"),
        )
        .withColumns(
            {
                "monthly_revenue": F.expr("active_count * monthly_price"),
                "currency": F.lit(CURRENCY),
            }
        )
        .withColumn("revenue_text", format_money("monthly_revenue"))
    )


def tenant_entitlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per tenant and feature, whether the feature is included in the plan and whether it is enabled."""
    min_plan_by_feature = {
        feature: plan
        for plan, features in ADDED_FEATURES.items()
        for feature in features
    }
    return (
        read_table(spark, data_dir, "tenants")
        .select(
            "*", F.explode(make_map(min_plan_by_feature)).alias("feature", "min_plan")
        )
        .select(
            "tenant_id",
            "feature",
            "min_plan",
            is_true(plan_rank("plan_name") >= plan_rank("min_plan")).alias("in_plan"),
            is_true(F.expr("array_contains(features, feature)")).alias("switched_on"),
        )
        .withColumn("needs_upgrade", F.expr("switched_on AND NOT in_plan"))
    )
