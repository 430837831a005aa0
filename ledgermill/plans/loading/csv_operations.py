"""Declarative filter and group-by operations over large CSV files."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgermill.functions.money import cast_to_total
from ledgermill.operators.listing import apply_operations
from ledgermill.sources.files import (
    FORMATS,
    decode,
    get_storage_schema,
    write_text_files,
)
from ledgermill.sources.schemas import SCHEMAS
from ledgermill.sources.warehouse import Warehouse

# RFC 4180 with a header row that must match the schema. A malformed row fails the job.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "enforceSchema": "false",
    "mode": "FAILFAST",
}
SYNCED_SALES_BY_PERIOD = (
    {"type": "filter", "condition": {"column": "invoice_kind", "value": "SATIS"}},
    {"type": "filter", "condition": {"column": "sync_status", "value": "synced"}},
    {
        "type": "group_by",
        "columns": ["tenant_id", "period_no"],
        "aggregations": {
            "total_amount": "sum",
            "invoice_id": "count",
            "invoice_date": "max",
        },
    },
)


def process_csv(
    spark: SparkSession,
    data_dir: str,
    schema: str,
    operations: Sequence[Mapping[str, Any]] | str,
    csv_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the CSV files at ``data_dir`` and apply ``operations``, given as a list or a JSON string.

    ``schema`` is a table name in ``SCHEMAS`` or a DDL string. Files must have a header row and may use LF or CRLF
    line endings. Values are read as is, and even a single file can be split across tasks. ``csv_options`` are passed
    to Spark's CSV reader. Set ``multiLine`` to true if fields contain line breaks; each file is then read by one task.
    """
    reader = (
        spark.read.schema(SCHEMAS.get(schema, schema))
        .options(**CSV_OPTIONS)
        .options(**csv_options or {})
    )
    df = reader.csv(data_dir)
    return apply_operations(
        df, json.loads(operations) if isinstance(operations, str) else operations
    )


def csv_operations_job(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export invoices to CSV, then aggregate synced sales by tenant and period from the exported files."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    invoices = warehouse.read("invoices")
    with warehouse.transaction() as transaction:
        path = transaction.add_files("invoices_csv")
        write_text_files(invoices, path, "csv")
    schema_ddl = get_storage_schema(invoices.schema, "csv").toDDL()
    totals = process_csv(
        spark, path, schema_ddl, SYNCED_SALES_BY_PERIOD, FORMATS["csv"].options
    )
    # Distinct strings remain distinct when encoded, so only the grouping keys need decoding after aggregation.
    return decode(totals, "csv", totals.schema).withColumn(
        "total_amount_sum", cast_to_total("total_amount_sum")
    )
