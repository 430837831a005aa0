"""Deduplicate invoice and journal lines, which may have been ingested twice, and join the rows they reference."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.operators.keyed import first_per_key, lookup_join
from ledgermill.sources.schemas import ERP_KEY, FIRM_KEY, VOUCHER_KEY


def line_order() -> list[Column]:
    """Return the sort order for invoice lines: line number (nulls last), then line ID."""
    return [F.isnull("line_no"), F.col("line_no"), F.col("line_id")]


def get_invoice_lines(voucher_lines: DataFrame, *columns: str) -> DataFrame:
    """Select the distinct line ID, invoice key and ``columns`` from lines that reference an invoice."""
    invoice_lines = voucher_lines.filter(
        "voucher_type = 'invoice' AND firm_no IS NOT NULL AND voucher_key IS NOT NULL"
    )
    return invoice_lines.select("line_id", *VOUCHER_KEY, *columns).distinct()


def get_journal_lines(voucher_lines: DataFrame, *columns: str) -> DataFrame:
    """Select the distinct line ID, firm key, ``columns``, debit and credit from journal lines with a non-null firm.

    Null debits and credits default to 0.
    """
    journal_lines = voucher_lines.filter(
        "voucher_type = 'journal' AND firm_no IS NOT NULL"
    )
    amount_exprs = ["coalesce(debit, 0) AS debit", "coalesce(credit, 0) AS credit"]
    return journal_lines.selectExpr(
        "line_id", *FIRM_KEY, *columns, *amount_exprs
    ).distinct()


def join_on_erp_key(
    df: DataFrame,
    foreign_key: str,
    lookup_df: DataFrame,
    *columns: str,
    how: str = "left",
) -> DataFrame:
    """Add ``columns`` (SQL expressions) from the ``lookup_df`` row whose ERP key matches ``foreign_key``.

    Keys are scoped to a firm. To prevent join fan-out, ``lookup_df`` is deduplicated by key, keeping the row with
    the lowest ID. The ID must be its first column.
    """
    candidates = lookup_df.selectExpr(
        *ERP_KEY, f"{lookup_df.columns[0]} AS _id", *columns
    ).dropna(subset=list(ERP_KEY))
    deduplicated_lookup = (
        first_per_key(candidates, ERP_KEY, ["_id"])
        .drop("_id")
        .withColumnRenamed("erp_key", foreign_key)
    )
    return lookup_join(df, deduplicated_lookup, [*FIRM_KEY, foreign_key], how)
