"""Invoice reports: latest invoices, line details, totals, VAT, stock movements and reconciliation."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermill.functions.clock import month_start
from ledgermill.functions.logic import (
    all_not_null,
    first_matching_rule,
    fill_null,
    sum_where,
    map_value,
)
from ledgermill.functions.money import (
    cast_to_total,
    from_hundredths,
    gross_total,
    percent_hundredths,
)
from ledgermill.operators.keyed import lookup_join
from ledgermill.operators.ordered import top_n_per_group
from ledgermill.plans.accounting.lines import join_on_erp_key, get_invoice_lines
from ledgermill.sources.schemas import FIRM_KEY, VOUCHER_KEY
from ledgermill.sources.warehouse import Tables, read_table

# VAT codes and their rates in percent.
VAT_RATES = {"KDV1": 1, "KDV8": 8, "KDV10": 10, "KDV18": 18, "KDV20": 20}
TOLERANCE = Decimal("0.01")


def line_net_amount() -> Column:
    """Return a line's unrounded net amount, or 0 if its quantity or unit price is null."""
    return F.expr("coalesce(quantity * unit_price, 0)")


def line_vat_hundredths() -> Column:
    """Return a line's unrounded VAT multiplied by 100, treating a null rate as 0."""
    return percent_hundredths(line_net_amount(), fill_null("vat_rate", 0))


def get_latest_invoices(
    invoices: DataFrame, party_cards: DataFrame, since: date, limit: int
) -> DataFrame:
    """Return each firm's latest ``limit`` invoices that have an active party and are dated on or after ``since``."""
    display_cols = ["invoice_no", "invoice_date", "total_amount"]
    recent_headers = invoices.filter(F.col("invoice_date") >= since).select(
        "invoice_id", *FIRM_KEY, "party_key", *display_cols
    )
    headers_with_party = join_on_erp_key(
        recent_headers,
        "party_key",
        party_cards.filter("is_active"),
        "card_code",
        "title",
        how="inner",
    )
    latest_invoices = top_n_per_group(
        headers_with_party, FIRM_KEY, [F.desc("invoice_date"), "invoice_id"], limit
    )
    return latest_invoices.select(
        "invoice_id", *FIRM_KEY, "row_no", "card_code", "title", *display_cols
    )


def recent_invoices(
    spark: SparkSession, data_dir: str, since: date = date(2023, 7, 1), limit: int = 50
) -> DataFrame:
    """List each firm's latest invoices with their active parties."""
    tables = Tables(spark, data_dir)
    return get_latest_invoices(
        tables.read("invoices"), tables.read("party_cards"), since, limit
    )


def enrich_invoice_lines(
    voucher_lines: DataFrame,
    invoices: DataFrame,
    party_cards: DataFrame,
    stock_cards: DataFrame,
) -> DataFrame:
    """Join each invoice line to its header, party and stock card.

    Parties are joined to the headers first because there are fewer headers than lines.
    """
    header_cols = [
        "invoice_id",
        "invoice_no",
        "invoice_date",
        "invoice_kind",
        "party_title",
    ]
    headers = join_on_erp_key(
        invoices, "party_key", party_cards, "title AS party_title"
    ).select(*header_cols, *FIRM_KEY, "erp_key")
    lines = get_invoice_lines(voucher_lines, "stock_key", "quantity", "unit_price")
    lines = join_on_erp_key(lines, "voucher_key", headers, *header_cols, how="inner")
    lines = join_on_erp_key(
        lines,
        "stock_key",
        stock_cards,
        "card_code AS stock_code",
        "title AS stock_title",
    )
    net_amount = cast_to_total(F.expr("quantity * unit_price")).alias("net_amount")
    return lines.select(
        "line_id",
        "tenant_id",
        *header_cols,
        "stock_code",
        "stock_title",
        "quantity",
        net_amount
    )


def invoice_line_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each invoice line to its header, party and stock card, dropping lines without a header."""
    read = Tables(spark, data_dir).read
    return enrich_invoice_lines(
        read("voucher_lines"),
        read("invoices"),
        read("party_cards"),
        read("stock_cards"),
    )


def compute_invoice_totals(voucher_lines: DataFrame) -> DataFrame:
    """Compute net, VAT and gross totals per invoice key, rounding once after aggregation rather than per line."""
    return (
        get_invoice_lines(voucher_lines, "quantity", "unit_price", "vat_rate")
        .groupBy(*VOUCHER_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(~all_not_null("quantity", "unit_price", "vat_rate")).alias(
                "incomplete_lines"
            ),
            F.sum(line_net_amount()).alias("net"),
            F.sum(line_vat_hundredths()).alias("vat"),
        )
        .withColumn("net_total", cast_to_total("net"))
        .withColumn("vat_total", from_hundredths("vat"))
        .withColumn("gross_total", gross_total("net", "vat"))
        .drop("net", "vat")
    )


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each invoice's net, VAT and gross amounts from its lines, using exact decimal arithmetic."""
    return compute_invoice_totals(read_table(spark, data_dir, "voucher_lines"))


def compute_vat_totals(voucher_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Compute the VAT base and VAT per firm, month, invoice kind and rate.

    Lines are pre-aggregated per invoice and rate before the join to headers.
    """
    rate = map_value("vat_code", VAT_RATES, 0).alias("rate")
    invoice_subtotals = (
        get_invoice_lines(voucher_lines, "quantity", "unit_price", "vat_code")
        .groupBy(*VOUCHER_KEY, rate)
        .agg(F.count("*").alias("line_count"), F.sum(line_net_amount()).alias("net"))
    )
    return (
        join_on_erp_key(
            invoice_subtotals,
            "voucher_key",
            invoices,
            "invoice_date",
            "invoice_kind",
            how="inner",
        )
        .groupBy(
            *FIRM_KEY,
            month_start("invoice_date").alias("month_start"),
            "invoice_kind",
            "rate"
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            cast_to_total(F.sum("net")).alias("net_total"),
            from_hundredths(percent_hundredths(F.sum("net"), "rate")).alias(
                "vat_total"
            ),
        )
    )


def vat_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the VAT base and VAT per firm, month, invoice kind and rate, deriving rates from the VAT codes."""
    tables = Tables(spark, data_dir)
    return compute_vat_totals(tables.read("voucher_lines"), tables.read("invoices"))


def compute_stock_movements(
    voucher_lines: DataFrame, invoices: DataFrame, stock_cards: DataFrame
) -> DataFrame:
    """Compute quantities bought and sold per stock card and month, with a running balance.

    Each window partition contains only one row per month.
    """
    item_key_cols = [*FIRM_KEY, "stock_key"]
    lines = get_invoice_lines(
        voucher_lines.filter("stock_key IS NOT NULL"), "stock_key", "quantity"
    )
    invoice_kind = F.col("invoice_kind")
    monthly_movements = (
        join_on_erp_key(
            lines, "voucher_key", invoices, "invoice_date", "invoice_kind", how="inner"
        )
        .groupBy(*item_key_cols, month_start("invoice_date").alias("month_start"))
        .agg(
            cast_to_total(sum_where(invoice_kind == "ALIS", "quantity")).alias(
                "bought"
            ),
            cast_to_total(sum_where(invoice_kind == "SATIS", "quantity")).alias("sold"),
        )
        .withColumn(
            "balance",
            F.expr("sum(bought - sold)").over(
                Window.partitionBy(*item_key_cols).orderBy("month_start")
            ),
        )
    )
    return join_on_erp_key(
        monthly_movements, "stock_key", stock_cards, "card_code", "title"
    )


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stock card's invoiced purchases and sales by month, with the cumulative net quantity."""
    read = Tables(spark, data_dir).read
    return compute_stock_movements(
        read("voucher_lines"), read("invoices"), read("stock_cards")
    )


def reconcile_invoices(
    invoices: DataFrame, voucher_lines: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Subtract line totals from each header's gross and VAT, and check both differences against ``tolerance``."""
    verdict = first_matching_rule(
        {
            "no_lines": F.isnull("total_diff"),
            "matched": F.expr("greatest(abs(total_diff), abs(vat_diff))") <= tolerance,
        },
        "mismatch",
    )
    return (
        lookup_join(
            invoices.withColumnRenamed("erp_key", "voucher_key"),
            compute_invoice_totals(voucher_lines),
            VOUCHER_KEY,
        )
        .select(
            "invoice_id",
            "tenant_id",
            fill_null("line_count", 0).alias("line_count"),
            cast_to_total(F.expr("total_amount - gross_total")).alias("total_diff"),
            cast_to_total(F.expr("vat_amount - vat_total")).alias("vat_diff"),
        )
        .withColumn("verdict", verdict)
    )


def invoice_reconciliation(
    spark: SparkSession, data_dir: str, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Reconcile each invoice's header totals against its lines."""
    tables = Tables(spark, data_dir)
    return reconcile_invoices(
        tables.read("invoices"), tables.read("voucher_lines"), tolerance
    )
