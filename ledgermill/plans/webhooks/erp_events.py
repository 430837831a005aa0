"""Webhook events emitted by the ERP integration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.clock import format_iso_timestamp
from ledgermill.functions.json_values import build_json_object, with_json_struct
from ledgermill.functions.logic import make_struct, map_value
from ledgermill.operators.keyed import union_by_name
from ledgermill.sources.erp_records import LIST_SUFFIX, WHOLE, safe_cast_sql
from ledgermill.sources.erp_replies import SUCCESS_CODE
from ledgermill.sources.logs import CALL_ORDER
from ledgermill.sources.warehouse import Warehouse

OUTBOX_TABLE = "erp_event_outbox"
SESSION_EXPIRED_CODE = "419"

# Subscriber-facing names: one event per ERP write service, the session and sync run events, and the event source.
CARD_EVENTS = {
    "scf_carikart_ekle": "dia.cari.created",
    "scf_carikart_guncelle": "dia.cari.updated",
    "scf_stokkart_ekle": "dia.stok.created",
    "scf_faturafisi_ekle": "dia.fatura.created",
}
SESSION_EXPIRED_EVENT = "dia.session.expired"
SYNC_COMPLETED_EVENT = "dia.sync.completed"
SYNC_FAILED_EVENT = "dia.sync.failed"
EVENT_SOURCE = "dia_integration"


def parse_erp_responses(connector_calls: DataFrame) -> DataFrame:
    """Return deduplicated ERP calls with their ``reply_code`` and, for write services, the record's ``erp_key``."""
    columns = [
        "call_id",
        "tenant_id",
        "service_name",
        "called_at",
        "run_id",
        "page_offset",
    ]
    calls = connector_calls.filter("connector = 'erp'").select(*columns, "reply_body")
    is_write = F.col("service_name").isin(*CARD_EVENTS)
    write_calls = with_json_struct(
        calls.filter(is_write),
        "reply",
        "reply_body",
        "code: string, data: struct<_key: string>",
    )
    write_calls = write_calls.withColumn(
        "erp_key", F.expr(safe_cast_sql("reply.data._key", WHOLE))
    )
    other_calls = with_json_struct(
        calls.filter(~is_write), "reply", "reply_body", "code: string"
    )
    responses = (
        df.selectExpr("* EXCEPT (reply, reply_body)", "reply.code AS reply_code")
        for df in (write_calls, other_calls)
    )
    return union_by_name(responses).distinct()


def build_call_events(responses: DataFrame) -> DataFrame:
    """Build an event for each successful ERP card or invoice write and each session-expired response."""
    event_name = F.when(
        F.col("reply_code") == SUCCESS_CODE, map_value("service_name", CARD_EVENTS)
    )
    event_name = event_name.when(
        F.col("reply_code") == SESSION_EXPIRED_CODE, SESSION_EXPIRED_EVENT
    )
    erp_key = F.when(F.col("reply_code") == SUCCESS_CODE, F.col("erp_key"))
    events = responses.select(
        "tenant_id",
        *CALL_ORDER,
        event_name.alias("event_name"),
        erp_key.alias("erp_key"),
    )
    return events.filter("event_name IS NOT NULL")


def build_sync_run_events(responses: DataFrame) -> DataFrame:
    """Build an event for each sync run's last call: completed if every page succeeded at least once, else failed."""
    pages = (
        responses.filter(
            F.col("service_name").endswith(LIST_SUFFIX) & F.isnotnull("run_id")
        )
        .groupBy(
            "tenant_id", "run_id", "service_name", F.expr("coalesce(page_offset, 0)")
        )
        .agg(
            F.expr(f"bool_or(reply_code <=> '{SUCCESS_CODE}') AS is_good"),
            F.max(F.struct(*CALL_ORDER)).alias("last"),
        )
    )
    event_name = F.when(F.bool_and("is_good"), SYNC_COMPLETED_EVENT).otherwise(
        SYNC_FAILED_EVENT
    )
    runs = pages.groupBy("tenant_id", "run_id").agg(
        event_name.alias("event_name"), F.max("last").alias("last")
    )
    return runs.select("tenant_id", "last.*", "event_name", "run_id")


def erp_event_publishing(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Idempotently append ERP write, sync run and session expiry events to the outbox, and return the outbox."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    payload = build_json_object(
        event="event_name",
        timestamp=format_iso_timestamp("called_at"),
        tenant_id="tenant_id",
        source=F.lit(EVENT_SOURCE),
        data=make_struct(erp_key="erp_key", run_id="run_id"),
    )
    with warehouse.transaction() as transaction:
        responses = transaction.cache(
            parse_erp_responses(warehouse.read("connector_calls"))
        )
        events = union_by_name(
            [build_call_events(responses), build_sync_run_events(responses)]
        ).withColumn("payload", payload)
        events = events.selectExpr(
            "call_id",
            "event_name",
            "tenant_id",
            "called_at AS occurred_at",
            "erp_key",
            "run_id",
            "payload",
        )
        transaction.append(
            OUTBOX_TABLE,
            warehouse.unseen(events, OUTBOX_TABLE, "call_id", "event_name"),
            "occurred_at",
        )
    return warehouse.read(OUTBOX_TABLE)
