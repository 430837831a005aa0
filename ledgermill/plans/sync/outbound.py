"""Build outbound ERP request bodies for locally created cards and invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.json_values import build_json_object
from ledgermill.functions.logic import fill_null, make_struct
from ledgermill.operators.keyed import semi_join, lookup_join
from ledgermill.operators.ordered import concat_ordered_text
from ledgermill.plans.accounting.lines import get_invoice_lines, line_order
from ledgermill.plans.sync.card_changes import explode_card_changes, rejection_reason
from ledgermill.sources.schemas import FIRM_KEY, VOUCHER_KEY
from ledgermill.sources.warehouse import Warehouse
from ledgermill.vocabulary import DEFAULT_PERIOD

PARTY_OUTBOX_TABLE = "party_request_outbox"
PARTY_QUARANTINE_TABLE = "party_request_rejects"
INVOICE_OUTBOX_TABLE = "invoice_request_outbox"

# Maps ERP field names to invoice line columns.
LINE_FIELD_MAPPING = {
    "_key_scf_stokkart": "stock_key",
    "miktar": "quantity",
    "birimfiyat": "unit_price",
    "kdvorani": "vat_rate",
}


def build_party_requests(cards: DataFrame) -> DataFrame:
    """Build the ERP create request body for each new card, omitting null fields."""
    fields = {
        "firma_kodu": "firm_no",
        "donem_kodu": "period_no",
        "carikartkodu": "card_code",
        "unvan": "title",
        "carikarttipi": "card_kind",
        "verginumarasi": "tax_number",
        "aktif": F.lit(True),
    }
    return cards.select(
        "request_id",
        "entry_no",
        *FIRM_KEY,
        "period_no",
        "card_code",
        sum(F.isnotnull(value).cast("int") for value in fields.values()).alias(
            "field_count"
        ),
        build_json_object(scf_carikart_ekle=make_struct(**fields)).alias(
            "request_body"
        ),
    )


def outbound_party_requests(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Idempotently queue one ERP request per valid new party card and quarantine the invalid cards."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    new_cards = explode_card_changes(warehouse.read("api_requests")).filter(
        "operation = 'create'"
    )
    for output_table in (PARTY_OUTBOX_TABLE, PARTY_QUARANTINE_TABLE):
        new_cards = warehouse.unseen(new_cards, output_table, "request_id")
    with warehouse.transaction() as transaction:
        validated_cards = transaction.cache(
            new_cards.withColumn("reason", rejection_reason())
        )
        transaction.write_all(
            append={
                PARTY_OUTBOX_TABLE: build_party_requests(
                    validated_cards.filter("reason IS NULL")
                ),
                PARTY_QUARANTINE_TABLE: validated_cards.filter("reason IS NOT NULL"),
            }
        )
    return warehouse.read(PARTY_OUTBOX_TABLE)


def build_invoice_requests(invoices: DataFrame, voucher_lines: DataFrame) -> DataFrame:
    """Build each invoice's create request body, nesting its lines in order as the ERP expects a single payload."""
    headers = invoices.withColumnRenamed("erp_key", "voucher_key")
    lines = get_invoice_lines(voucher_lines, "line_no", *LINE_FIELD_MAPPING.values())
    serialized_lines = concat_ordered_text(
        semi_join(lines, headers, VOUCHER_KEY),
        VOUCHER_KEY,
        line_order(),
        build_json_object(**LINE_FIELD_MAPPING),
        ",",
    )
    header_json = build_json_object(
        firma_kodu="firm_no",
        donem_kodu=fill_null("period_no", DEFAULT_PERIOD),
        faturafisnumarasi="invoice_no",
        faturafistarihi="invoice_date",
        _key_scf_carikart="party_key",
        toplamtutar="total_amount",
        kdvtoplami="vat_amount",
        faturatipi="invoice_kind",
    )
    header_fields = F.regexp_replace(header_json, r"\A\{|\}\z", "")
    body = F.format_string(
        '{"scf_faturafisi_ekle":{%s,"detaylar":[%s]}}',
        header_fields,
        fill_null("text", ""),
    )
    return lookup_join(headers, serialized_lines, VOUCHER_KEY).select(
        "invoice_id",
        *FIRM_KEY,
        "invoice_no",
        fill_null("count", 0).alias("line_count"),
        F.col("first.line_id").alias("first_line_id"),
        F.col("last.line_id").alias("last_line_id"),
        body.alias("request_body"),
    )


def outbound_invoice_requests(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the outbox with one ERP request per pending sales invoice."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    pending = warehouse.read("invoices").filter(
        "invoice_kind = 'SATIS' AND sync_status = 'pending'"
    )
    with warehouse.transaction() as transaction:
        return transaction.replace(
            INVOICE_OUTBOX_TABLE,
            build_invoice_requests(pending, warehouse.read("voucher_lines")),
        )
