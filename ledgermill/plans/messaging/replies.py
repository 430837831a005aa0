"""Gateway response summaries per bulk send and per tenant."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions import text
from ledgermill.functions.gateway import (
    SUCCESS_CODE,
    is_accepted,
    extract_response_value,
)
from ledgermill.functions.logic import fill_null, map_value
from ledgermill.sources.logs import CALL_ORDER
from ledgermill.sources.warehouse import read_table

# Maps each gateway service to (labels by error code, label prefix for unknown codes).
GATEWAY_ERRORS = {
    "send_sms": (
        {
            "01": "Mesaj gövdesi hatalı",
            "02": "Mesaj başlığı hatalı",
            "03": "Kullanıcı adı veya şifre hatalı",
            "04": "Müşteri tanımlı başlık gönderilemez",
            "05": "Mesaj gönderim hatası",
            "06": "Yetersiz bakiye",
            "07": "Zaman aşımı hatası",
            "08": "Sistem hatası",
            "09": "Operatör hatası",
        },
        "Bilinmeyen hata: ",
    ),
    "check_balance": (
        {"30": "Kullanıcı adı veya şifre hatalı", "40": "Sistem hatası"},
        "Bakiye sorgulama hatası: ",
    ),
}
NO_RESPONSE = "none"
_BALANCE_PATTERN = r"-?([0-9]+\.?[0-9]*|\.[0-9]+)"


def bulk_send_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each multi-recipient send with success and failure counts and the most frequent gateway error."""
    response_code = (
        F.when(is_accepted("reply"), SUCCESS_CODE)
        .otherwise(fill_null("reply", ""))
        .alias("answer")
    )
    is_error = f"answer NOT IN ('{SUCCESS_CODE}', '')"
    return (
        read_table(spark, data_dir, "messages")
        .filter("array_size(recipients.reply) > 1")
        .selectExpr("message_id", "tenant_id", "explode(recipients.reply) AS reply")
        .groupBy("message_id", "tenant_id", response_code)
        .agg(F.count("*").alias("times"))
        .groupBy("message_id", "tenant_id")
        .agg(
            F.expr("int(sum(times)) AS total_count"),
            F.expr(
                f"int(sum(if(answer = '{SUCCESS_CODE}', times, 0))) AS successful_count"
            ),
            F.expr(
                f"int(sum(if(answer = '{SUCCESS_CODE}', 0, times))) AS failed_count"
            ),
            F.expr("int(sum(if(answer = '', times, 0))) AS unanswered_count"),
            F.expr(
                f"min_by(answer, if({is_error}, struct(-times, answer), NULL)) AS top_error"
            ),
        )
    )


def _error_label() -> Column:
    labels = (
        F.when(
            F.col("service_name") == service,
            map_value(
                "reply_code",
                code_labels,
                F.concat(F.lit(fallback_prefix), "reply_code"),
            ),
        )
        for service, (code_labels, fallback_prefix) in GATEWAY_ERRORS.items()
    )
    return F.when(
        ~F.col("reply_code").isin(SUCCESS_CODE, NO_RESPONSE), F.coalesce(*labels)
    )


def summarize_gateway_responses(connector_calls: DataFrame) -> DataFrame:
    """Count calls per tenant, gateway service and response code, and add the error label or latest balance."""
    response_code = (
        F.when(is_accepted("reply_body"), SUCCESS_CODE)
        .when(text.is_non_empty("reply_body"), F.col("reply_body"))
        .otherwise(NO_RESPONSE)
    )
    raw_balance = fill_null(extract_response_value("latest_body"), "0")
    has_balance = F.expr(
        f"service_name = 'check_balance' AND reply_code = '{SUCCESS_CODE}'"
    )
    return (
        connector_calls.filter(F.col("service_name").isin(*GATEWAY_ERRORS))
        .select("tenant_id", "service_name", *CALL_ORDER, "reply_body")
        .distinct()
        .groupBy("tenant_id", "service_name", response_code.alias("reply_code"))
        .agg(
            F.count("*").alias("calls"),
            F.max_by("reply_body", F.struct(*CALL_ORDER)).alias("latest_body"),
        )
        .select(
            "tenant_id",
            "service_name",
            "reply_code",
            _error_label().alias("error_label"),
            "calls",
            F.when(
                has_balance & text.is_full_match(raw_balance, _BALANCE_PATTERN),
                raw_balance.try_cast("double"),
            ).alias("last_balance"),
        )
    )


def gateway_reply_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse SMS gateway responses into successes, labelled errors and each tenant's latest balance."""
    return summarize_gateway_responses(read_table(spark, data_dir, "connector_calls"))
