"""Outbound connector call metrics: error rates, latency and ERP sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermill.functions.clock import to_date, add_seconds
from ledgermill.functions.json_values import with_json_struct
from ledgermill.functions.logic import fill_null, map_value
from ledgermill.functions.tariffs import is_billable_call
from ledgermill.operators.keyed import lookup_join
from ledgermill.operators.ordered import with_window_aggregates, running_max
from ledgermill.operators.percentiles import cumulative_histogram
from ledgermill.sources.erp_replies import SUCCESS_CODE
from ledgermill.sources.logs import CALL_ORDER, get_connector_calls
from ledgermill.sources.warehouse import read_table
from ledgermill.vocabulary import UNKNOWN_MODULE

SESSION_SECONDS = 3600
LATENCY_BOUNDS_MS = (
    5,
    10,
    25,
    50,
    75,
    100,
    250,
    500,
    750,
    1000,
    2500,
    5000,
    7500,
    10000,
)
PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

# Labels for ERP response codes.
ERP_CODE_LABELS = {
    "200": "SUCCESS",
    "400": "INVALID",
    "401": "UNAUTHORIZED",
    "402": "LICENSE_ERROR",
    "406": "CREDIT_ERROR",
    "419": "LOGIN_TIMEOUT",
    "500": "FAILURE",
    "501": "ERROR",
}


def connector_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attempt, retry and error counts and the success rate per tenant and connector.

    Missing responses, authentication failures (401) and throttling (429) count as connector errors. Any other
    status of 400 or above counts as a rejected request.
    """
    is_error = "(status_code IS NULL OR status_code IN (401, 429))"
    return (
        read_table(spark, data_dir, "connector_calls")
        .select("call_id", "tenant_id", "connector", "attempt_no", "status_code")
        .distinct()
        .groupBy("tenant_id", "connector")
        .agg(
            F.count("*").alias("request_count"),
            F.expr("count_if(attempt_no > 1) AS retry_count"),
            F.expr(f"count_if({is_error}) AS error_count"),
            F.expr(
                f"count_if(status_code >= 400 AND NOT {is_error}) AS rejected_count"
            ),
        )
        .withColumn(
            "success_rate",
            F.expr("100 * (request_count - error_count) / request_count"),
        )
    )


def erp_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cumulative latency histograms of ERP calls by service, module and HTTP status."""
    calls = get_connector_calls(
        read_table(spark, data_dir, "connector_calls").filter(
            "duration_ms IS NOT NULL"
        ),
        "erp",
        "service_name",
        fill_null("erp_module", UNKNOWN_MODULE).alias("erp_module"),
        F.expr("coalesce(string(status_code), 'none') AS http_status"),
        "duration_ms",
    )
    group_columns = ["service_name", "erp_module", "http_status"]
    histogram = cumulative_histogram(
        calls, group_columns, "duration_ms", LATENCY_BOUNDS_MS
    )
    return histogram.withColumnsRenamed(
        {"bound": "upper_ms", "count": "calls", "sum": "total_ms"}
    )


def connector_latency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily latency percentiles per connector, using quantile sketches merged across tasks."""
    approx_percentiles = F.percentile_approx(
        "duration_ms", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        read_table(spark, data_dir, "connector_calls")
        .filter("duration_ms IS NOT NULL")
        .select(
            "call_id",
            "connector",
            to_date("called_at").alias("call_date"),
            "duration_ms",
        )
        .distinct()
        .groupBy("connector", "call_date")
        .agg(
            F.count("*").alias("calls"),
            F.max("duration_ms").alias("max_ms"),
            *(
                approx_percentiles[index].alias(name)
                for index, name in enumerate(PERCENTILES)
            ),
        )
    )


def erp_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ERP calls per tenant and response code, with each code's label and share of the tenant's calls."""
    erp_calls = read_table(spark, data_dir, "connector_calls").filter(
        "connector = 'erp'"
    )
    responses = with_json_struct(erp_calls, "reply", "reply_body", "code: string")
    counts_by_code = (
        get_connector_calls(
            responses, "erp", fill_null("reply.code", "none").alias("reply_code")
        )
        .groupBy("tenant_id", "reply_code")
        .agg(F.count("*").alias("calls"))
    )
    return counts_by_code.select(
        "tenant_id",
        "reply_code",
        map_value("reply_code", ERP_CODE_LABELS, "UNKNOWN").alias("code_label"),
        "calls",
        (F.col("calls") / F.sum("calls").over(Window.partitionBy("tenant_id"))).alias(
            "call_share"
        ),
    )


def build_login_sessions(connector_calls: DataFrame) -> DataFrame:
    """Return one session per successful ERP login, with its end time and billable call counts before and after it ended."""
    login_response = F.expr("if(service_name = 'login', reply_body, NULL)")
    calls = get_connector_calls(
        with_json_struct(connector_calls, "reply", login_response, "code: string"),
        "erp",
        "called_at",
        F.expr(f"reply.code <=> '{SUCCESS_CODE}' AS opens"),
        F.expr("service_name = 'logout' AS closes"),
        is_billable_call("service_name").alias("is_work"),
    )
    latest_login = running_max(F.when(F.col("opens"), F.struct(*CALL_ORDER)))
    sessionized_calls = (
        with_window_aggregates(calls, ["tenant_id"], CALL_ORDER, login=latest_login)
        .selectExpr(
            "*", "login.call_id AS login_call_id", "login.called_at AS started_at"
        )
        .filter("login_call_id IS NOT NULL")
    )
    expires_at = add_seconds("started_at", SESSION_SECONDS)
    logouts = (
        sessionized_calls.filter(F.col("closes") & (F.col("called_at") < expires_at))
        .groupBy("login_call_id")
        .agg(F.min("called_at").alias("logout_at"))
    )
    session_end_columns = {
        "ended_at": F.coalesce("logout_at", expires_at),
        "ended_by": F.expr("nvl2(logout_at, 'logout', 'timeout')"),
    }
    return (
        lookup_join(sessionized_calls, logouts, ["login_call_id"])
        .withColumns(session_end_columns)
        .groupBy("login_call_id", "tenant_id", "started_at", *session_end_columns)
        .agg(
            F.expr("count_if(is_work AND called_at < ended_at) AS calls_within"),
            F.expr("count_if(is_work AND called_at >= ended_at) AS calls_after"),
        )
    )


def erp_login_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize ERP calls by login with a fixed one-hour timeout, and count calls made after each session ended."""
    return build_login_sessions(read_table(spark, data_dir, "connector_calls"))
