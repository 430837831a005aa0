"""The sync entry point: run several modules and report on every run."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermill.functions.clock import DEFAULT_AS_OF
from ledgermill.operators.keyed import union_by_name
from ledgermill.plans.sync.entities import get_pending_calls, sync_entity
from ledgermill.plans.sync.ledger import RUN_KEY, summarize_runs
from ledgermill.session import run_in_parallel
from ledgermill.sources.erp_records import MODULES, PARTY, Entity
from ledgermill.sources.manifest import CommitConflict
from ledgermill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

RUNS_TABLE = "sync_runs"
ERRORS_TABLE = "sync_run_errors"


def compute_run_statistics(responses: DataFrame) -> DataFrame:
    """Compute page and record counts per run and module. A run is complete if no page failed in any module."""
    run_window = Window.partitionBy("tenant_id", "run_id")
    return (
        summarize_runs(responses, ("record_count", "rejected_count"))
        .selectExpr(
            *RUN_KEY,
            "pages",
            "failed_pages",
            "record_count AS total_records",
            "record_count - rejected_count AS synced_records",
            "rejected_count AS failed_records",
            "started_at",
            "finished_at",
            "failed_pages = 0 AS module_ok",
        )
        .withColumn(
            "run_result",
            F.when(F.bool_and("module_ok").over(run_window), "complete").otherwise(
                "partial"
            ),
        )
    )


def summarize_run_errors(
    responses: DataFrame, rejected_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Count each distinct error message per run and service, across failed responses and rejected records."""
    call_errors = responses.filter("NOT is_good").selectExpr(
        *RUN_KEY, "coalesce(reply_message, 'no message') AS error_text"
    )
    record_errors = [
        df.selectExpr(*RUN_KEY, "explode(split(faults, ',')) AS error_text")
        for df in rejected_dfs
    ]
    errors = union_by_name([call_errors, *record_errors]).filter("run_id IS NOT NULL")
    return errors.groupBy(*RUN_KEY, "error_text").agg(F.count("*").alias("occurrences"))


def _to_failed_responses(calls: DataFrame, message: str) -> DataFrame:
    """Convert calls to the response log schema, marking each as failed with ``message``."""
    return (
        calls.drop("reply_body")
        .distinct()
        .withColumns(
            {"is_good": F.lit(False), "reply_message": F.lit(message)}
            | dict.fromkeys(["record_count", "rejected_count"], F.lit(0))
        )
    )


def _sync_module(warehouse: Warehouse, entity: Entity, as_of: datetime) -> DataFrame:
    """Sync one module and return all its responses. On error, pending calls are reported as failed until retried."""
    try:
        sync_entity(warehouse, entity, as_of)
    except (PySparkException, Py4JJavaError, CommitConflict) as error:
        logger.exception("The sync of %s failed; its calls stay pending.", entity.table)
        failed = _to_failed_responses(
            get_pending_calls(warehouse, entity), str(error).partition("\n")[0]
        )
        return (
            union_by_name([warehouse.read(entity.reply_log), failed])
            if warehouse.has(entity.reply_log)
            else failed
        )
    return warehouse.read(entity.reply_log)


def erp_sync_runs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    modules: Sequence[str] = tuple(MODULES),
) -> DataFrame:
    """Sync the named modules (party, stock, invoice) and report each run as complete or partial.

    Unknown names are ignored. Each module commits independently, so one failure doesn't stop the others. The
    report is stored in ``sync_runs`` and the error messages in ``sync_run_errors``.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    requested = [entity for name, entity in MODULES.items() if name in modules]
    if not requested:
        empty_responses = _to_failed_responses(
            get_pending_calls(warehouse, PARTY).limit(0), ""
        )
        return compute_run_statistics(empty_responses)

    response_dfs = run_in_parallel(
        spark, (partial(_sync_module, warehouse, entity, as_of) for entity in requested)
    )
    synced_entities = [
        entity for entity in MODULES.values() if warehouse.has(entity.reply_log)
    ]
    response_dfs += [
        warehouse.read(entity.reply_log)
        for entity in synced_entities
        if entity not in requested
    ]
    run_responses = union_by_name(response_dfs).filter("run_id IS NOT NULL")
    statistics = compute_run_statistics(run_responses)
    if (
        not warehouse.has(RUNS_TABLE)
        or not statistics.subtract(warehouse.read(RUNS_TABLE)).isEmpty()
    ):
        errors = summarize_run_errors(
            run_responses,
            [warehouse.read(entity.quarantine) for entity in synced_entities],
        )
        with warehouse.transaction() as transaction:
            transaction.write_all(
                replace={RUNS_TABLE: statistics, ERRORS_TABLE: errors}
            )
    services = [service for entity in requested for service in entity.services]
    return warehouse.read(RUNS_TABLE).filter(F.col("service_name").isin(services))
