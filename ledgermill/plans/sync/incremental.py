"""Incremental sync of party cards using a high watermark per firm."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.clock import DEFAULT_AS_OF
from ledgermill.operators.keyed import lacking, lookup_join, union_by_name
from ledgermill.plans.sync.entities import get_pending_calls, write_sync_results
from ledgermill.sources.erp_records import PARTY
from ledgermill.sources.erp_replies import parse_records, get_valid_records
from ledgermill.sources.schemas import FIRM_KEY
from ledgermill.sources.warehouse import Warehouse

WATERMARKS_TABLE = "party_sync_marks"
# Watermarks are tracked per firm, so records without a firm are rejected. This job uses separate logs because the
# full sync must still process the records skipped here.
FIRM_PARTY = replace(
    PARTY,
    fields=tuple(
        replace(field, required=True) if field.column == "firm_no" else field
        for field in PARTY.fields
    ),
    log_prefix="incremental_",
)


def get_current_watermarks(warehouse: Warehouse) -> DataFrame:
    """Return each firm's watermark as ``old_mark``, defaulting to its latest card sync time before its first run."""
    initial_watermarks = (
        warehouse.read(PARTY.table)
        .groupBy(*FIRM_KEY)
        .agg(F.max("last_sync_at").alias("old_mark"))
    )
    if not warehouse.has(WATERMARKS_TABLE):
        return initial_watermarks
    stored_watermarks = warehouse.read(WATERMARKS_TABLE).selectExpr(
        *FIRM_KEY, "new_mark AS old_mark"
    )
    return union_by_name(
        [stored_watermarks, lacking(initial_watermarks, stored_watermarks, FIRM_KEY)]
    )


def flag_changed_records(records: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Add ``old_mark`` and ``is_taken``. A record is skipped only if it is known to be older than the watermark."""
    return lookup_join(records, watermarks, FIRM_KEY).selectExpr(
        "*", "coalesce(changed_at >= old_mark, true) AS is_taken"
    )


def advance_watermarks(flagged_records: DataFrame) -> DataFrame:
    """Return each firm's accepted and skipped record counts and its new watermark, which never decreases."""
    return flagged_records.groupBy(*FIRM_KEY, "old_mark").agg(
        F.expr("count_if(is_taken) AS taken"),
        F.expr("count_if(NOT is_taken) AS skipped"),
        F.expr("count(DISTINCT if(is_taken, erp_key, NULL)) AS taken_keys"),
        F.expr("greatest(old_mark, max(changed_at)) AS new_mark"),
    )


def incremental_party_sync(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert party records changed since each firm's watermark and return the latest watermark update per firm.

    Cards and watermarks are committed atomically, so a watermark never advances past an unwritten card.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    calls = get_pending_calls(warehouse, FIRM_PARTY)
    if warehouse.is_idle(calls, FIRM_PARTY.reply_log):
        return warehouse.read(WATERMARKS_TABLE)
    with warehouse.transaction() as transaction:
        records = transaction.cache(parse_records(calls, FIRM_PARTY))
        flagged_records = flag_changed_records(
            get_valid_records(records, PARTY), get_current_watermarks(warehouse)
        )
        write_sync_results(
            transaction,
            FIRM_PARTY,
            records,
            flagged_records.filter("is_taken").drop("old_mark", "is_taken"),
            as_of,
        )
        transaction.upsert(
            WATERMARKS_TABLE, advance_watermarks(flagged_records), FIRM_KEY
        )
    return warehouse.read(WATERMARKS_TABLE)
