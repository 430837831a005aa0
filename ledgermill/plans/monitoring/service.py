"""Service metrics: request latency and health probes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.json_values import with_json_struct
from ledgermill.operators.percentiles import exact_percentiles
from ledgermill.plans.monitoring.connectors import PERCENTILES
from ledgermill.sources.warehouse import read_table
from ledgermill.vocabulary import HEALTH_EVENT

# Third-party integration failures are reported but don't mark the service as unhealthy.
OPTIONAL_CHECK = "integrations"


def request_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request counts and exact latency percentiles per route and status."""
    group_columns = ["http_method", "url_path", "status_code"]
    requests = (
        read_table(spark, data_dir, "api_requests")
        .select("request_id", *group_columns, "duration_ms")
        .distinct()
    )
    latency_stats = exact_percentiles(
        requests, group_columns, "duration_ms", PERCENTILES
    )
    return latency_stats.withColumnsRenamed(
        {"count": "requests", "mean": "mean_ms", "max": "max_ms"}
    )


def summarize_daily_health(topic_events: DataFrame) -> DataFrame:
    """Count parseable probes, unhealthy probes and probes with an integration failure per day."""
    health_events = topic_events.filter(F.col("event_name") == HEALTH_EVENT)
    return (
        with_json_struct(
            health_events,
            "probe",
            "payload",
            "checks: array<struct<name: string, status: string>>",
        )
        .filter("probe.checks IS NOT NULL")
        .selectExpr(
            "*",
            "filter(probe.checks, item -> item.status = 'unhealthy').name AS failing",
        )
        .selectExpr(
            "event_id",
            "date(occurred_at) AS check_date",
            f"exists(failing, name -> name IS DISTINCT FROM '{OPTIONAL_CHECK}') AS is_unhealthy",
            f"exists(failing, name -> name <=> '{OPTIONAL_CHECK}') AS integration_failed",
        )
        .distinct()
        .groupBy("check_date")
        .agg(
            F.count("*").alias("probes"),
            F.count_if("is_unhealthy").alias("unhealthy_probes"),
            F.count_if("integration_failed").alias("integration_failures"),
        )
        .withColumn(
            "overall_status", F.expr("if(unhealthy_probes > 0, 'unhealthy', 'healthy')")
        )
    )


def health_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate component checks into a daily service health status that ignores integration failures."""
    return summarize_daily_health(read_table(spark, data_dir, "topic_events"))
