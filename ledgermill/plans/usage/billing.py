"""ERP call credit and monthly billing statements."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.clock import to_date, month_start
from ledgermill.functions.logic import fill_null
from ledgermill.functions.money import MONEY_TYPE, cast_to_total
from ledgermill.functions.tariffs import (
    call_credit,
    is_billable_call,
    monthly_price,
    sms_cost,
)
from ledgermill.operators.keyed import lookup_join, union_by_name
from ledgermill.operators.ordered import (
    with_window_aggregates,
    running_count,
    running_sum,
)
from ledgermill.plans.messaging.sending import with_sent_counts
from ledgermill.sources.logs import CALL_ORDER, get_connector_calls
from ledgermill.sources.warehouse import Tables, read_table
from ledgermill.vocabulary import UNKNOWN_MODULE

LOW_CREDIT_RATIO = Decimal("0.1")


def get_erp_charges(connector_calls: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated ERP calls, with ``charged`` set to 1 for billable calls and 0 for free ones."""
    charged = is_billable_call("service_name").cast("bigint").alias("charged")
    return get_connector_calls(connector_calls, "erp", "called_at", charged, *columns)


def api_credit_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ERP credit usage by tenant, module and day. Retries and failed calls are also charged."""
    module = fill_null("erp_module", UNKNOWN_MODULE).alias("erp_module")
    call_date = to_date("called_at").alias("call_date")
    return (
        get_erp_charges(read_table(spark, data_dir, "connector_calls"), "erp_module")
        .groupBy("tenant_id", module, call_date)
        .agg(F.count("*").alias("calls"), F.sum("charged").alias("charged_calls"))
        .withColumn("credit_used", cast_to_total(call_credit("charged_calls")))
    )


def compute_credit_balances(
    connector_calls: DataFrame,
    tenants: DataFrame,
    alert_ratio: Decimal = LOW_CREDIT_RATIO,
) -> DataFrame:
    """Compute the balance after each ERP call, flagging the first below ``alert_ratio`` of the opening balance."""
    opening_balances = tenants.select("tenant_id", "api_credit").dropna()
    calls = lookup_join(
        get_erp_charges(connector_calls), opening_balances, ["tenant_id"], "inner"
    )
    running_totals = with_window_aggregates(
        calls,
        ["tenant_id"],
        CALL_ORDER,
        so_far=running_sum("charged"),
        place=running_count(),
    )
    charge = call_credit("charged")
    balance = F.col("api_credit") - call_credit("so_far")
    threshold = F.col("api_credit") * F.lit(alert_ratio)
    # The balance never increases, so checking the previous call is enough to find the first one below the threshold.
    raises_alert = (balance < threshold) & (
        (F.col("place") == 1) | (balance + charge >= threshold)
    )
    return running_totals.select(
        "call_id",
        "tenant_id",
        "called_at",
        charge.cast(MONEY_TYPE).alias("charge"),
        cast_to_total(balance).alias("balance"),
        raises_alert.alias("raises_alert"),
    )


def api_credit_balance(
    spark: SparkSession, data_dir: str, alert_ratio: Decimal = LOW_CREDIT_RATIO
) -> DataFrame:
    """Return each tenant's running ERP credit balance, flagging the call that takes it below the alert threshold."""
    tables = Tables(spark, data_dir)
    return compute_credit_balances(
        tables.read("connector_calls"), tables.read("tenants"), alert_ratio
    )


def build_monthly_statements(
    tenants: DataFrame,
    messages: DataFrame,
    connector_calls: DataFrame,
    api_requests: DataFrame,
) -> DataFrame:
    """Build one statement per tenant and month with activity. The three logs are unioned and aggregated once."""
    requests = api_requests.select("request_id", "tenant_id", "received_at").distinct()
    messages_with_counts = with_sent_counts(messages)
    activity = union_by_name(
        [
            requests.selectExpr("tenant_id", "received_at AS at", "1 AS request_count"),
            messages_with_counts.selectExpr(
                "tenant_id",
                "created_at AS at",
                "if(channel = 'sms', sent, 0) AS sms_sent",
                "segments",
            ),
            get_erp_charges(connector_calls).selectExpr(
                "tenant_id", "called_at AS at", "charged"
            ),
        ]
    )
    monthly_totals = activity.groupBy(
        "tenant_id", month_start("at").alias("month_start")
    ).agg(
        *(
            fill_null(F.sum(name), 0).alias(name)
            for name in ("request_count", "sms_sent", "segments", "charged")
        )
    )
    fees = tenants.select("tenant_id", monthly_price("plan_name").alias("plan_fee"))
    return monthly_totals.join(fees, "tenant_id").select(
        "tenant_id",
        "month_start",
        "plan_fee",
        "request_count",
        "sms_sent",
        cast_to_total(sms_cost("segments")).alias("sms_cost"),
        cast_to_total(call_credit("charged")).alias("erp_credit"),
        cast_to_total(F.col("plan_fee") + sms_cost("segments")).alias("total_due"),
    )


def tenant_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine plan fee, SMS cost, ERP credit and request counts into one statement per tenant and month."""
    read = Tables(spark, data_dir).read
    return build_monthly_statements(
        read("tenants"), read("messages"), read("connector_calls"), read("api_requests")
    )
