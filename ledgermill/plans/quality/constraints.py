"""Checks for unique, foreign key and domain constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.logic import make_map, make_struct
from ledgermill.operators.keyed import lacking, union_by_name
from ledgermill.sources.schemas import ERP_KEY, FIRM_KEY, id_column
from ledgermill.sources.warehouse import Tables
from ledgermill.vocabulary import (
    ACCOUNT_TABLE,
    BUSINESS_EVENTS,
    CHANNELS,
    INVOICE_KINDS,
    LEGAL_BASES,
    PARTY_KINDS,
    PLANS,
    PURPOSES,
    STOCK_KINDS,
    SYNC_STATES,
)

# Columns that must each be unique within a firm.
UNIQUE_COLUMNS = {
    "party_cards": ("erp_key", "card_code"),
    "stock_cards": ("erp_key", "card_code"),
    "invoices": ("erp_key", "invoice_no"),
}
SYNCED_TABLES = tuple(UNIQUE_COLUMNS)

# Per table: (ERP key column, referenced table, SQL predicate for the rows the constraint applies to).
FOREIGN_KEYS = {
    "invoices": [("party_key", "party_cards", "true")],
    "voucher_lines": [
        ("voucher_key", "invoices", "voucher_type = 'invoice'"),
        ("stock_key", "stock_cards", "voucher_type = 'invoice'"),
        ("account_key", "accounts", "voucher_type = 'journal'"),
    ],
}

ALLOWED_VALUES = {
    "party_cards": {
        "card_kind": PARTY_KINDS,
        "sync_status": SYNC_STATES,
        "legal_basis": LEGAL_BASES,
    },
    "stock_cards": {"card_kind": STOCK_KINDS, "sync_status": SYNC_STATES},
    "invoices": {"invoice_kind": INVOICE_KINDS, "sync_status": SYNC_STATES},
    "consents": {"purpose": PURPOSES, "legal_basis": LEGAL_BASES},
    "messages": {"channel": CHANNELS, "purpose": PURPOSES},
    "tenants": {"plan_name": PLANS},
}


def _source_columns(table: str) -> list[Column]:
    return [
        F.lit(table).alias("source_table"),
        F.col(id_column(table)).alias("record_id"),
    ]


def find_duplicate_values(
    df: DataFrame, table: str, columns: Sequence[str]
) -> DataFrame:
    """Return the non-null values in each of ``columns`` that are duplicated within a firm."""
    values_by_column = make_map({name: F.col(name).cast("string") for name in columns})
    return (
        df.select(
            *_source_columns(table),
            *FIRM_KEY,
            F.explode(values_by_column).alias("column_name", "repeated_value")
        )
        .filter("repeated_value IS NOT NULL")
        .groupBy("source_table", "column_name", *FIRM_KEY, "repeated_value")
        .agg(
            F.count("*").alias("row_count"),
            F.min("record_id").alias("first_id"),
            F.max("record_id").alias("last_id"),
        )
        .filter("row_count > 1")
    )


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ERP keys, card codes and invoice numbers within a tenant's firm."""
    tables = Tables(spark, data_dir)
    return union_by_name(
        find_duplicate_values(tables.read(table), table, columns)
        for table, columns in UNIQUE_COLUMNS.items()
    )


def _explode_foreign_keys(df: DataFrame, table: str) -> DataFrame:
    """Explode each row into one row per applicable non-null foreign key, in a single scan."""
    key_structs = (
        make_struct(
            column_name=F.lit(name),
            target=F.lit(parent_table),
            erp_key=F.when(F.expr(predicate), F.col(name)),
        )
        for name, parent_table, predicate in FOREIGN_KEYS[table]
    )
    return df.select(
        *_source_columns(table), *FIRM_KEY, F.inline(F.array(*key_structs))
    ).filter("erp_key IS NOT NULL")


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows referencing an unknown tenant, or a party, invoice, stock card or account missing from their firm."""
    tables = Tables(spark, data_dir)
    dfs_by_table = {table: tables.read(table) for table in SYNCED_TABLES}
    tenant_refs = union_by_name(
        df.select(*_source_columns(table), "tenant_id")
        for table, df in dfs_by_table.items()
    )
    unmatched_tenant_refs = lacking(
        tenant_refs, tables.read("tenants"), ["tenant_id"]
    ).selectExpr(
        "source_table",
        "record_id",
        "'tenant_id' AS column_name",
        "tenant_id",
        "tenant_id AS missing_value",
    )

    dfs_by_table["accounts"] = tables.read("erp_codes").filter(
        F.col("code_table") == ACCOUNT_TABLE
    )
    parent_keys = union_by_name(
        df.select(F.lit(table).alias("target"), *ERP_KEY)
        for table, df in dfs_by_table.items()
    )
    foreign_keys = union_by_name(
        _explode_foreign_keys(tables.read(table), table) for table in FOREIGN_KEYS
    )
    unmatched_foreign_keys = lacking(
        foreign_keys, parent_keys, ["target", *ERP_KEY]
    ).selectExpr(
        "source_table",
        "record_id",
        "column_name",
        "tenant_id",
        "string(erp_key) AS missing_value",
    )
    return union_by_name([unmatched_tenant_refs, unmatched_foreign_keys.distinct()])


def find_domain_violations(
    df: DataFrame, table: str, domains: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row for each occurrence of a non-null value outside its column's allowed values."""
    invalid_values = {
        name: F.when(~F.col(name).isin(*allowed), F.col(name))
        for name, allowed in domains.items()
    }
    exploded_values = F.explode(make_map(invalid_values)).alias(
        "column_name", "bad_value"
    )
    return df.select(
        F.lit(table).alias("source_table"), "tenant_id", exploded_values
    ).filter("bad_value IS NOT NULL")


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the affected rows and tenants for each disallowed value, including webhook event names."""
    tables = Tables(spark, data_dir)
    violations = [
        find_domain_violations(tables.read(table), table, domains)
        for table, domains in ALLOWED_VALUES.items()
    ]
    subscribed_events = tables.read("tenants").selectExpr(
        "tenant_id",
        "explode(array_distinct(flatten(array_compact(webhooks.event_names)))) AS event_names",
    )
    violations.append(
        find_domain_violations(
            subscribed_events, "tenants", {"event_names": BUSINESS_EVENTS}
        )
    )
    return (
        union_by_name(violations)
        .groupBy("source_table", "column_name", "bad_value")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("tenant_id").alias("tenant_count"),
        )
    )


def sync_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count synced, pending and failed rows per tenant and ERP table, with the latest sync time."""
    tables = Tables(spark, data_dir)
    statuses = union_by_name(
        tables.read(table).select(
            "tenant_id",
            F.lit(table).alias("source_table"),
            "sync_status",
            "last_sync_at",
        )
        for table in SYNCED_TABLES
    )
    counts = statuses.groupBy("tenant_id", "source_table").agg(
        F.count("*").alias("total"),
        F.expr("count_if(sync_status = 'synced') AS synced"),
        F.expr("count_if(sync_status = 'pending') AS pending"),
        F.expr("count_if(sync_status = 'error') AS errors"),
        F.max("last_sync_at").alias("last_sync_at"),
    )
    tenant_table_pairs = tables.read("tenants").select(
        "tenant_id", F.explode(F.lit(list(SYNCED_TABLES))).alias("source_table")
    )
    return tenant_table_pairs.join(
        counts, ["tenant_id", "source_table"], "left"
    ).fillna(0)
