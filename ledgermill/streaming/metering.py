"""Streaming workers for usage metering and monthly quota tracking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.clock import to_date, month_start
from ledgermill.functions.json_values import extract_numeric_fields
from ledgermill.functions.logic import make_map
from ledgermill.operators.keyed import semi_join, lookup_join, union_by_name
from ledgermill.operators.ordered import with_window_aggregates, group_sum, running_sum
from ledgermill.plans.tenants.catalogue import UNLIMITED
from ledgermill.plans.usage.counters import COUNTER_KEY, MONTHLY_RESOURCES
from ledgermill.sources.events import EVENT_ORDER, get_usage_increments
from ledgermill.sources.warehouse import Transaction, Warehouse
from ledgermill.streaming.worker import (
    StreamOptions,
    filter_unprocessed_rows,
    run_worker,
)

METERS = "usage_meters"
METERED_INCREMENTS = "metered_increments"
METER_KEY = (*COUNTER_KEY, "grain", "period_start")

BURN = "quota_burn"
BURN_INCREMENTS = "quota_increments"
BURN_KEY = (*COUNTER_KEY, "month_start")


def _sum_readings(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*METER_KEY).agg(
        *(F.sum(name).alias(name) for name in ("increments", "amount"))
    )


def aggregate_meter_readings(increments: DataFrame) -> DataFrame:
    """Count and sum the increments per tenant and resource, at daily and monthly grain."""
    periods = make_map(
        {"day": to_date("occurred_at"), "month": month_start("occurred_at")}
    )
    increment_count = F.lit(1).alias("increments")
    return _sum_readings(
        increments.select(
            *COUNTER_KEY,
            F.explode(periods).alias("grain", "period_start"),
            increment_count,
            "amount",
        )
    )


def _update_meters(transaction: Transaction, batch: DataFrame) -> None:
    warehouse = transaction.warehouse
    unprocessed = filter_unprocessed_rows(
        warehouse, get_usage_increments(batch), "topic_events", METERED_INCREMENTS
    )
    meters = aggregate_meter_readings(
        transaction.append(METERED_INCREMENTS, unprocessed, "occurred_at")
    )
    if warehouse.has(METERS):
        meters = _sum_readings(
            union_by_name(
                [meters, semi_join(warehouse.read(METERS), meters, METER_KEY)]
            )
        )
    transaction.upsert(METERS, meters, METER_KEY)


def usage_meter_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain daily and monthly usage counters. Each event is counted once, by event time."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    run_worker(warehouse, METERS, "topic_events", _update_meters, options)
    return warehouse.read(METERS)


def get_monthly_limits(tenants: DataFrame) -> DataFrame:
    """Return each tenant's ``quota_limit`` per monthly resource, defaulting to 0 if its plan defines none."""
    map_entries = ", ".join(
        f"'{resource}', coalesce(limits['{name}'], 0)"
        for resource, name in MONTHLY_RESOURCES.items()
    )
    return tenants.withColumn(
        "limits", extract_numeric_fields("plan_limits")
    ).selectExpr("tenant_id", f"explode(map({map_entries})) AS (resource, quota_limit)")


def recompute_affected_months(
    new_increments: DataFrame, limits: DataFrame, existing: DataFrame | None
) -> DataFrame:
    """Return the months affected by ``new_increments``, with updated totals and a ``replay_from`` timestamp.

    A month whose positive amounts (``gross``) sum to less than the limit has no quota crossing. A crossing that
    precedes all new increments remains valid. Any other occurs at or after the earliest new increment, unless
    the limit has changed, in which case the whole month is replayed.
    """
    totals_expr = "struct(sum(amount) AS used, sum(greatest(amount, 0)) AS gross, min(occurred_at) AS oldest) AS new"
    months = (
        new_increments.groupBy(*BURN_KEY)
        .agg(F.expr(totals_expr))
        .join(limits, list(COUNTER_KEY))
    )
    if existing is None:
        fields = "quota_limit: double, used: bigint, gross: bigint, reached_event_id: bigint, reached_at: timestamp_ntz"
        months = months.withColumn("old", F.lit(None).cast(f"struct<{fields}>"))
    else:
        months = months.join(
            existing.select(*BURN_KEY, F.struct("*").alias("old")),
            list(BURN_KEY),
            "left",
        )
    no_crossing = f"quota_limit = {UNLIMITED} OR gross < quota_limit"
    return months.selectExpr(
        *BURN_KEY,
        "quota_limit",
        *(
            f"coalesce(old.{name}, 0) + new.{name} AS {name}"
            for name in ("used", "gross")
        ),
        *(
            f"if({no_crossing}, NULL, old.{name}) AS {name}"
            for name in ("reached_event_id", "reached_at")
        ),
        f"""CASE WHEN {no_crossing} THEN NULL
                 WHEN quota_limit != old.quota_limit THEN cast(month_start AS timestamp_ntz)
                 WHEN old.reached_at < new.oldest THEN NULL
                 ELSE new.oldest END AS replay_from""",
    )


def find_quota_crossings(months: DataFrame, increments: DataFrame) -> DataFrame:
    """Set each month's ``reached_event_id`` and ``reached_at`` by replaying its increments from ``replay_from``.

    The running total before that time is the month's ``used`` minus the replayed amounts, so older increments
    aren't needed. A month with a null ``replay_from`` keeps its existing values.
    """
    replay_months = months.filter("replay_from IS NOT NULL").select(
        *BURN_KEY, "quota_limit", "used", "replay_from"
    )
    replayed = lookup_join(increments, replay_months, BURN_KEY, "inner").filter(
        "occurred_at >= replay_from"
    )
    crossings = (
        with_window_aggregates(
            replayed,
            BURN_KEY,
            EVENT_ORDER,
            so_far=running_sum("amount"),
            replayed=group_sum("amount"),
        )
        .filter("used - replayed + so_far >= quota_limit")
        .groupBy(*BURN_KEY)
        .agg(F.min(F.struct(*EVENT_ORDER)).alias("crossing"))
    )
    return months.join(crossings, list(BURN_KEY), "left").selectExpr(
        *BURN_KEY,
        "quota_limit",
        "used",
        "gross",
        "if(replay_from IS NULL, reached_event_id, crossing.event_id) AS reached_event_id",
        "if(replay_from IS NULL, reached_at, crossing.occurred_at) AS reached_at",
    )


def _update_quota_burn(transaction: Transaction, batch: DataFrame) -> None:
    warehouse = transaction.warehouse
    unprocessed = filter_unprocessed_rows(
        warehouse, get_usage_increments(batch), "topic_events", BURN_INCREMENTS
    )
    monthly = unprocessed.filter(F.col("resource").isin(*MONTHLY_RESOURCES)).withColumn(
        "month_start", month_start("occurred_at")
    )
    tenants = warehouse.read("tenants")
    increments = transaction.append(
        BURN_INCREMENTS, semi_join(monthly, tenants, ["tenant_id"]), "occurred_at"
    )

    existing = warehouse.read(BURN) if warehouse.has(BURN) else None
    months = transaction.cache(
        recompute_affected_months(increments, get_monthly_limits(tenants), existing)
    )
    replay_start = (
        None if existing is None else months.agg(F.min("replay_from")).first()[0]
    )
    if replay_start is not None:
        increments = union_by_name(
            [
                increments,
                warehouse.read_since(BURN_INCREMENTS, "occurred_at", replay_start),
            ]
        )
    transaction.upsert(BURN, find_quota_crossings(months, increments), BURN_KEY)


def quota_burn_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Find the event at which each tenant first reaches a monthly quota, and correct it as late events arrive."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    run_worker(warehouse, BURN, "topic_events", _update_quota_burn, options)
    return warehouse.read(BURN).drop("gross")
