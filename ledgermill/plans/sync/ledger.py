"""The sync ledger and pagination checks for sync runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.operators.keyed import semi_join, lookup_join, union_by_name
from ledgermill.session import checkpoint
from ledgermill.sources.erp_replies import (
    list_service_table,
    get_reply_outcomes,
    get_sync_run_calls,
)
from ledgermill.sources.warehouse import Transaction, Warehouse, read_table

RUN_KEY = ("tenant_id", "run_id", "service_name")
LEDGER_TABLE = "sync_ledger"
LEDGER_KEY = ("tenant_id", "table_name")
LEDGER_RESPONSES_TABLE = "sync_ledger_replies"
MAX_RECORDS_PER_RUN = 5000


def summarize_runs(
    responses: DataFrame, count_columns: tuple[str, ...] = ("record_count",)
) -> DataFrame:
    """Aggregate page counts, start and end times, the last error and ``count_columns`` totals per run and service.

    A page counts as failed only if none of its attempts got a successful response.
    """
    pages = responses.groupBy(*RUN_KEY, F.expr("coalesce(page_offset, 0)")).agg(
        F.bool_or("is_good").alias("is_good"),
        F.min("called_at").alias("started_at"),
        F.max("called_at").alias("finished_at"),
        F.max(F.struct("call_id", "reply_message")).alias("last_attempt"),
        *(F.sum(name).alias(name) for name in count_columns),
    )
    return pages.groupBy(*RUN_KEY).agg(
        F.count("*").alias("pages"),
        F.expr("count_if(NOT is_good) AS failed_pages"),
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("finished_at"),
        F.expr("max(if(is_good, NULL, last_attempt)).reply_message AS last_error"),
        *(F.sum(name).alias(name) for name in count_columns),
    )


def summarize_latest_runs(responses: DataFrame) -> DataFrame:
    """Build one ledger row per tenant and ERP table, with the run count and the latest run's time, size and status."""
    latest_run = F.max(
        F.struct("finished_at", "run_id", "record_count", "failed_pages", "last_error")
    )
    return (
        summarize_runs(responses)
        .groupBy("tenant_id", list_service_table().alias("table_name"))
        .agg(F.count("*").alias("runs"), latest_run.alias("run"))
        .selectExpr(
            "tenant_id",
            "table_name",
            "runs",
            "run.run_id",
            "run.finished_at AS last_sync_at",
            "run.record_count",
            "if(run.failed_pages > 0, 'error', 'success') AS sync_status",
            "if(run.failed_pages > 0, coalesce(run.last_error, 'no message'), NULL) AS error_message",
        )
    )


def _build_ledger_upserts(
    ledger: DataFrame, logged_responses: DataFrame, new_responses: DataFrame
) -> DataFrame:
    """Recompute the ledger rows affected by ``new_responses``. Only logged responses from the same runs are needed."""
    min_run_id = new_responses.agg(F.min("run_id")).first()[0]
    prior_responses = semi_join(
        logged_responses.filter(F.col("run_id") >= min_run_id), new_responses, RUN_KEY
    )
    recomputed_rows = summarize_latest_runs(
        union_by_name([prior_responses, new_responses])
    )
    existing_rows = semi_join(
        ledger, new_responses.withColumn("table_name", list_service_table()), LEDGER_KEY
    )
    run_count_corrections = prior_responses.groupBy(
        "tenant_id", list_service_table().alias("table_name")
    ).agg(F.expr("-count(DISTINCT run_id) AS runs"))
    latest = F.max_by(
        F.struct(*ledger.drop(*LEDGER_KEY, "runs").columns),
        F.struct("last_sync_at", "run_id", "is_new"),
    )
    return (
        union_by_name(
            [
                recomputed_rows.withColumn("is_new", F.lit(True)),
                existing_rows,
                run_count_corrections,
            ]
        )
        .groupBy(*LEDGER_KEY)
        .agg(F.sum("runs").alias("runs"), latest.alias("latest"))
        .select(*LEDGER_KEY, "runs", "latest.*")
    )


def update_ledger(transaction: Transaction, responses: DataFrame) -> None:
    """Log the unprocessed ``responses`` and upsert the ledger rows for the affected tenants and tables.

    A late-arriving page is merged into its run, and an older run never overwrites a newer one.
    """
    warehouse = transaction.warehouse
    log_entries = responses.filter("run_id IS NOT NULL").select(
        "call_id",
        *RUN_KEY,
        "page_offset",
        "called_at",
        "is_good",
        "reply_message",
        "record_count",
    )
    appended = transaction.append(LEDGER_RESPONSES_TABLE, log_entries, "called_at")
    if warehouse.has(LEDGER_TABLE):
        upserts = _build_ledger_upserts(
            warehouse.read(LEDGER_TABLE),
            warehouse.read(LEDGER_RESPONSES_TABLE),
            appended,
        )
    else:
        upserts = summarize_latest_runs(appended)
    transaction.upsert(LEDGER_TABLE, upserts, LEDGER_KEY)


def sync_ledger_update(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update the sync ledger from the landed list calls and return it."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    calls = get_sync_run_calls(warehouse.read("connector_calls"))
    if warehouse.has(LEDGER_RESPONSES_TABLE):
        min_pending_id = (
            warehouse.unseen(calls, LEDGER_RESPONSES_TABLE, "call_id")
            .agg(F.min("call_id"))
            .first()[0]
        )
        if min_pending_id is None:
            return warehouse.read(LEDGER_TABLE)
        calls = calls.filter(F.col("call_id") >= min_pending_id)
    with warehouse.transaction() as transaction:
        update_ledger(
            transaction,
            warehouse.unseen(
                get_reply_outcomes(calls), LEDGER_RESPONSES_TABLE, "call_id"
            ),
        )
    return warehouse.read(LEDGER_TABLE)


def sync_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report run count, success rate (no failed pages), record count and mean duration per ERP table and day."""
    runs = summarize_runs(
        get_reply_outcomes(
            get_sync_run_calls(read_table(spark, data_dir, "connector_calls"))
        )
    )
    return runs.groupBy(
        list_service_table().alias("table_name"), F.expr("date(started_at) AS run_date")
    ).agg(
        F.count("*").alias("runs"),
        F.expr("count_if(failed_pages = 0) AS successful_runs"),
        F.expr("count_if(failed_pages = 0) / count(*) AS success_rate"),
        F.sum("record_count").alias("records"),
        F.expr(
            "double(sum(cast(finished_at - started_at AS decimal(20,6)))) / count(*) AS mean_seconds"
        ),
    )


def check_pagination(
    responses: DataFrame, record_cap: int = MAX_RECORDS_PER_RUN
) -> DataFrame:
    """Count successful pages, missing pages, pages past the cap and duplicate records per run and service.

    ``responses`` must include ``record_keys``. Expected offsets are never enumerated, since one outlier offset
    could generate billions of rows. The first gap is always at 0 or directly after a successful page.
    """
    run_stats = responses.groupBy(*RUN_KEY).agg(
        F.max("page_limit").cast("bigint").alias("step"),
        F.max("page_offset").alias("last_offset"),
        F.sum("record_count").alias("records"),
    )
    # A successful page marks its own offset as filled and the next offset as a candidate gap start.
    offset_markers_sql = """inline(array(
        struct(bigint(page_offset) AS start, is_good AS filled),
        struct(if(is_good, page_offset + step, 0) AS start, false AS filled),
        struct(0L AS start, false AS filled)))"""
    offsets = (
        lookup_join(
            responses.select(*RUN_KEY, "page_offset", "is_good"),
            run_stats,
            RUN_KEY,
            "inner",
        )
        .selectExpr(*RUN_KEY, "step", "last_offset", "records", offset_markers_sql)
        .groupBy(*RUN_KEY, "step", "last_offset", "records", "start")
        .agg(F.bool_or("filled").alias("filled"))
        .withColumn("expected", F.expr("start % step = 0 AND start <= last_offset"))
    )
    page_stats = offsets.groupBy(*RUN_KEY).agg(
        F.expr("count_if(filled) AS good_pages"),
        F.expr(
            "max(last_offset div step) + 1 - count_if(filled AND expected) AS missing_pages"
        ),
        F.expr("min(if(expected AND NOT filled, start, NULL)) AS first_missing_offset"),
        F.count_if(F.col("filled") & (F.col("start") >= record_cap)).alias(
            "pages_past_cap"
        ),
        F.max("records").alias("records"),
    )
    duplicate_counts = (
        responses.select(*RUN_KEY, F.explode("record_keys").alias("record_key"))
        .groupBy(*RUN_KEY)
        .agg(
            F.expr("count(record_key) - count(DISTINCT record_key) AS repeated_records")
        )
    )
    return page_stats.join(duplicate_counts, list(RUN_KEY), "left").fillna(
        0, ["repeated_records"]
    )


def page_completeness(
    spark: SparkSession, data_dir: str, record_cap: int = MAX_RECORDS_PER_RUN
) -> DataFrame:
    """Check paginated list calls for missing pages, overlaps and pages past the record cap."""
    calls = read_table(spark, data_dir, "connector_calls").filter(
        "page_offset >= 0 AND page_limit > 0"
    )
    responses = get_reply_outcomes(
        get_sync_run_calls(calls), "data._key AS record_keys"
    ).select(
        *RUN_KEY, "page_offset", "page_limit", "is_good", "record_count", "record_keys"
    )
    parsed_responses, _ = checkpoint(responses)
    return check_pagination(parsed_responses, record_cap)
