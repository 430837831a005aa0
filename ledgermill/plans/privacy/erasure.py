"""Anonymization for erasure requests and expired retention periods. Rows are masked, never deleted."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.clock import DEFAULT_AS_OF, timestamp_literal
from ledgermill.functions.json_values import build_json_object
from ledgermill.functions.logic import (
    all_not_null,
    is_not_true,
    first_matching_rule,
    is_true,
)
from ledgermill.operators.keyed import (
    first_per_key,
    flag_matches,
    semi_join,
    lookup_join,
    union_by_name,
)
from ledgermill.operators.merge import update_where, with_defaults
from ledgermill.plans.privacy.audit import AUDIT_LOG_TABLE, build_audit_entries
from ledgermill.session import run_in_parallel
from ledgermill.sources.logs import REQUEST_ORDER, get_command_requests
from ledgermill.sources.schemas import SUBJECT_KEY, id_column
from ledgermill.sources.warehouse import Tables, Transaction, Warehouse

OUTCOMES_TABLE = "erasure_request_outcomes"

# SQL masking expression for each PII column, by table.
MASK_EXPRESSIONS = {
    "party_cards": {
        "title": "'anonymized'",
        "tax_number": "NULL",
        "email": "NULL",
        "phone": "NULL",
    },
    "messages": {
        "message_text": "'anonymized'",
        "recipients": "transform(recipients, entry -> struct(string(NULL) AS phone, entry.reply AS reply))",
    },
    "consents": {
        "subject_email": "'anonymized@example.com'",
        "ip_address": "'0.0.0.0'",
        "user_agent": "'anonymized'",
    },
}
# Tables with retention_until and is_anonymized columns. A request may target a subset of them.
TABLES_WITH_ANONYMIZED_FLAG = ("party_cards", "messages")

# Report columns and their source expressions for each table.
_REPORT_COLUMNS = ("main_text", "email", "contact", "tax_number")
_REPORT_EXPRESSIONS = {
    "party_cards": ("title", "email", "phone", "tax_number"),
    "messages": (
        "message_text",
        "string(NULL)",
        "get(recipients, 0).phone",
        "string(NULL)",
    ),
    "consents": ("user_agent", "subject_email", "ip_address", "string(NULL)"),
}


def _can_be_masked(table: str) -> Column:
    return (
        is_not_true("is_anonymized")
        if table in TABLES_WITH_ANONYMIZED_FLAG
        else F.lit(True)
    )


def _needs_masking(table: str) -> Column:
    """Return whether a row is unmasked, e.g. a card overwritten after erasure. Expects an ``erasure_request_id`` column."""
    return (
        _can_be_masked(table)
        if table in TABLES_WITH_ANONYMIZED_FLAG
        else F.isnull("erasure_request_id")
    )


def anonymize(
    df: DataFrame, table: str, condition: Column, actor: Column, as_of: datetime
) -> DataFrame:
    """Mask the PII columns of rows matching ``condition`` and set ``anonymized_at`` and ``anonymized_by``."""
    updates = {name: F.expr(sql) for name, sql in MASK_EXPRESSIONS[table].items()}
    updates |= {"anonymized_at": timestamp_literal(as_of), "anonymized_by": actor}
    if table in TABLES_WITH_ANONYMIZED_FLAG:
        updates["is_anonymized"] = F.lit(True)
    null_defaults = {
        "anonymized_at": F.expr("cast(NULL AS timestamp_ntz)"),
        "anonymized_by": F.expr("string(NULL)"),
    }
    return update_where(with_defaults(df, **null_defaults), condition, updates)


def _describe(df: DataFrame, table: str) -> DataFrame:
    report_fields = ", ".join(
        f"{sql} AS {name}"
        for sql, name in zip(_REPORT_EXPRESSIONS[table], _REPORT_COLUMNS)
    )
    lineage_columns = [f"'{table}' AS source_table", f"{id_column(table)} AS record_id"]
    return df.selectExpr("*", *lineage_columns, f"struct({report_fields}) AS shown")


def _tally(counts: DataFrame, key: str) -> DataFrame:
    """Aggregate per-table counts by ``key`` into total masked ``records`` and the list of affected ``tables``."""
    table_names = (
        F.when(F.bool_or(F.col("source_table") == table), table)
        for table in sorted(MASK_EXPRESSIONS)
    )
    return counts.groupBy(key).agg(
        F.sum("count").alias("records"),
        F.array_compact(F.array(*table_names)).alias("tables"),
    )


def erasure_requests(requests: DataFrame) -> DataFrame:
    """Return the deduplicated erasure requests from a request log."""
    arg_columns = ["privacy_args.confirmed", "privacy_args.table_names"]
    return get_command_requests(
        requests, "erase_data", "user_id", "subject_id", *arg_columns
    )


def decide_erasures(
    requests: DataFrame, party_cards: DataFrame, as_of: datetime
) -> DataFrame:
    """Add ``outcome``: invalid, unconfirmed, legal_hold (a card must still be retained by law) or granted."""
    cards_on_hold = party_cards.filter("legal_basis = 'legal_obligation'").filter(
        F.col("retention_until") > timestamp_literal(as_of)
    )
    outcome = first_matching_rule(
        {
            "invalid": ~all_not_null(*SUBJECT_KEY),
            "unconfirmed": is_not_true("confirmed"),
            "legal_hold": F.col("_held"),
        },
        "granted",
    )
    return (
        flag_matches(requests, cards_on_hold, SUBJECT_KEY, "_held")
        .withColumn("outcome", outcome)
        .drop("_held")
    )


def build_erasure_targets(outcomes: DataFrame) -> DataFrame:
    """Return the first granted request per subject and ``source_table``. Every request applies to ``consents``."""
    is_requested = F.expr(
        "coalesce(array_size(table_names), 0) = 0 OR array_contains(table_names, source_table)"
    )
    candidates = (
        outcomes.filter("outcome = 'granted'")
        .withColumn("source_table", F.explode(F.lit(list(MASK_EXPRESSIONS))))
        .filter(
            is_requested | ~F.col("source_table").isin(*TABLES_WITH_ANONYMIZED_FLAG)
        )
        .select(*SUBJECT_KEY, "source_table", *REQUEST_ORDER, "user_id")
    )
    return first_per_key(
        candidates, [*SUBJECT_KEY, "source_table"], REQUEST_ORDER
    ).drop("received_at")


def count_erased_records(
    outcomes: DataFrame, orders: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each request's ``records`` count and affected ``tables``, attributing a record to its first matching request."""
    maskable_records = union_by_name(
        df.filter(_can_be_masked(table)).select(
            *SUBJECT_KEY, F.lit(table).alias("source_table")
        )
        for table, df in tables.items()
    )
    join_key = [*SUBJECT_KEY, "source_table"]
    request_totals = _tally(
        maskable_records.groupBy(*join_key).count().join(orders, join_key), "request_id"
    )
    return outcomes.join(request_totals, "request_id", "left").fillna(0, ["records"])


def erasure_outcomes(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Dry-run the erasure requests, reporting each one's outcome and what it would anonymize."""
    source = Tables(spark, data_dir)
    tables = {table: source.read(table) for table in MASK_EXPRESSIONS}
    outcomes = decide_erasures(
        erasure_requests(source.read("api_requests")), tables["party_cards"], as_of
    )
    return count_erased_records(
        outcomes, build_erasure_targets(outcomes), tables
    ).selectExpr(
        "request_id",
        "outcome",
        "records AS anonymized_records",
        "concat_ws(',', tables) AS anonymized_tables",
    )


def apply_erasures(
    df: DataFrame, table: str, orders: DataFrame, as_of: datetime
) -> DataFrame:
    """Mask one table's rows matching the erasure targets in ``orders``, recording the request in ``erasure_request_id``."""
    joined = lookup_join(
        df, orders.filter(F.col("source_table") == table), SUBJECT_KEY
    ).select(
        *df.columns,
        F.when(_needs_masking(table), F.col("request_id")).alias("request_id"),
        "user_id",
    )
    return (
        anonymize(joined, table, F.isnotnull("request_id"), F.col("user_id"), as_of)
        .withColumn(
            "erasure_request_id", F.coalesce("erasure_request_id", "request_id")
        )
        .drop("request_id", "user_id")
    )


def _read_erasable(tables: Tables, table: str) -> DataFrame:
    return with_defaults(tables.read(table), erasure_request_id=F.expr("bigint(NULL)"))


def _rewrite_unmasked_tables(
    transaction: Transaction,
    tables: Mapping[str, DataFrame],
    orders: DataFrame,
    as_of: datetime,
) -> None:
    """Rewrite only the tables with unmasked rows matching the erasure targets in ``orders``."""
    unmasked_records = union_by_name(
        df.filter(_needs_masking(table)).select(
            *SUBJECT_KEY, F.lit(table).alias("source_table")
        )
        for table, df in tables.items()
    )
    tables_to_rewrite = (
        semi_join(unmasked_records, orders, [*SUBJECT_KEY, "source_table"])
        .select("source_table")
        .distinct()
        .collect()
    )
    transaction.write_all(
        replace={
            table: apply_erasures(tables[table], table, orders, as_of)
            for (table,) in tables_to_rewrite
        }
    )


def subject_erasure(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Anonymize the subjects of all granted requests; return one row per card, message and consent after masking.

    Each request is evaluated and audited once, but granted requests are reapplied on every run: rows repopulated with
    PII by a later sync or update are masked again, unless a legal hold now applies. Only tables with rows to mask are
    rewritten, in the same transaction as the audit rows and ``erasure_request_outcomes``.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    tables = {table: _read_erasable(warehouse, table) for table in MASK_EXPRESSIONS}
    pending = warehouse.unseen(
        erasure_requests(warehouse.read("api_requests")), OUTCOMES_TABLE, "request_id"
    )
    with warehouse.transaction() as transaction:
        new_outcomes = transaction.append(
            OUTCOMES_TABLE, decide_erasures(pending, tables["party_cards"], as_of)
        )
        outcome_dfs = [new_outcomes]
        if warehouse.has(OUTCOMES_TABLE):
            previously_granted = warehouse.read(OUTCOMES_TABLE).filter(
                "outcome = 'granted'"
            )
            outcome_dfs.append(
                decide_erasures(previously_granted, tables["party_cards"], as_of)
            )
        targets = transaction.cache(build_erasure_targets(union_by_name(outcome_dfs)))
        audit_entries = build_audit_entries(
            count_erased_records(
                new_outcomes.filter("outcome = 'granted'"), targets, tables
            ),
            "DATA_ANONYMIZED",
            "multiple",
            as_of,
            purpose="data_erasure",
            new_values=build_json_object(
                anonymized_tables=F.coalesce("tables", F.array()),
                anonymized_records="records",
            ),
        )
        rewrite_tables = partial(
            _rewrite_unmasked_tables, transaction, tables, targets, as_of
        )
        run_in_parallel(
            spark,
            [
                rewrite_tables,
                partial(transaction.append, AUDIT_LOG_TABLE, audit_entries),
            ],
        )
    return union_by_name(
        _describe(_read_erasable(warehouse, table), table)
        .withColumn(
            "masked", F.isnotnull("erasure_request_id") & ~_needs_masking(table)
        )
        .select("source_table", "record_id", "tenant_id", "masked", "shown.*")
        for table in MASK_EXPRESSIONS
    )


def anonymize_expired_records(df: DataFrame, table: str, as_of: datetime) -> DataFrame:
    """Anonymize rows whose retention period has expired; ``swept`` flags the rows changed by this run."""
    should_anonymize = is_true(
        F.col("retention_until") <= timestamp_literal(as_of)
    ) & _can_be_masked(table)
    return anonymize(
        df.withColumn("swept", should_anonymize),
        table,
        F.col("swept"),
        F.lit("retention_sweep"),
        as_of,
    )


def retention_sweep(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Anonymize cards and messages past retention, with one audit row per affected tenant; return one row per record.

    Tables with rows to anonymize are fully rewritten so that no current file retains their PII. Others are unchanged.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    masked_tables = {
        table: anonymize_expired_records(warehouse.read(table), table, as_of)
        for table in TABLES_WITH_ANONYMIZED_FLAG
    }
    report_columns = [
        "source_table",
        "record_id",
        "tenant_id",
        "swept",
        "is_anonymized",
        "shown.main_text",
    ]
    with warehouse.transaction() as transaction:
        tables_to_rewrite = {
            table: df
            for table, df in masked_tables.items()
            if not df.filter("swept").isEmpty()
        }
        masked_tables |= transaction.write_all(replace=tables_to_rewrite)
        report = union_by_name(
            _describe(df, table).selectExpr(*report_columns, "shown.contact AS phone")
            for table, df in masked_tables.items()
        )
        audit_entries = build_audit_entries(
            _tally(
                report.filter("swept").groupBy("tenant_id", "source_table").count(),
                "tenant_id",
            ),
            "DATA_CLEANUP",
            "multiple",
            as_of,
            purpose="retention_compliance",
            new_values=build_json_object(
                cleaned_tables="tables", cleaned_records="records"
            ),
        )
        if tables_to_rewrite:
            transaction.append(AUDIT_LOG_TABLE, audit_entries)
    return report
