"""Parsers for raw ERP replies: the ``{code, msg, data}`` envelope and the records it contains."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.json_values import with_json_struct
from ledgermill.sources.erp_records import LIST_SUFFIX, Entity

CALL_COLUMNS = (
    "call_id",
    "tenant_id",
    "service_name",
    "called_at",
    "run_id",
    "page_offset",
    "page_limit",
)
SUCCESS_CODE = "200"


def get_service_calls(connector_calls: DataFrame, services: Sequence[str]) -> DataFrame:
    """Return the calls to ``services`` with their replies, without deduplicating."""
    return connector_calls.filter(F.col("service_name").isin(*services)).select(
        *CALL_COLUMNS, "reply_body"
    )


def get_sync_run_calls(connector_calls: DataFrame) -> DataFrame:
    """Return the list service calls that belong to a sync run, with their replies, without deduplicating."""
    sync_calls = connector_calls.filter(
        F.col("service_name").endswith(LIST_SUFFIX)
    ).filter("run_id IS NOT NULL")
    return sync_calls.select(*CALL_COLUMNS, "reply_body")


def list_service_table() -> Column:
    """Derive the ERP table name by stripping the list suffix from ``service_name``."""
    return F.expr(f"left(service_name, length(service_name) - {len(LIST_SUFFIX)})")


def parse_reply_envelopes(
    calls: DataFrame, element_type: str = "struct<_key: string>"
) -> DataFrame:
    """Replace ``reply_body`` with ``reply_code``, ``reply_message``, ``is_good``, ``data`` and ``record_count``.

    A reply is successful (``is_good``) if it is valid JSON with code 200, regardless of the HTTP status.
    ``data`` is an array of ``element_type`` for successful replies and null otherwise.
    """
    fields = f"code: string, msg: string, data: array<{element_type}>"
    is_success = f"_reply.code <=> '{SUCCESS_CODE}'"
    return with_json_struct(calls, "_reply", "reply_body", fields).selectExpr(
        "* EXCEPT (reply_body, _reply)",
        "_reply.code AS reply_code",
        "_reply.msg AS reply_message",
        f"{is_success} AS is_good",
        f"if({is_success}, _reply.data, NULL) AS data",
        f"if({is_success}, coalesce(array_size(_reply.data), 0), 0) AS record_count",
    )


def get_reply_outcomes(calls: DataFrame, *data_exprs: str) -> DataFrame:
    """Return the parsed envelope of each distinct call, replacing ``data`` with the SQL expressions ``data_exprs``.

    Rows are deduplicated after parsing to avoid shuffling reply bodies.
    """
    return (
        parse_reply_envelopes(calls)
        .selectExpr("* EXCEPT (data)", *data_exprs)
        .distinct()
    )


def parse_records(calls: DataFrame, entity: Entity) -> DataFrame:
    """Deduplicate calls, explode their replies into one row per record, and validate each record.

    Each row has its reply's columns, the raw ``record``, the typed columns, and ``faults``: comma-separated
    "<field>:<reason>" validation errors, empty for a valid record. A reply with no records produces one row
    with a null ``record_no``.
    """
    element_type = (
        f"struct<{', '.join(f'{field.name}: string' for field in entity.fields)}>"
    )
    errors_sql = ", ".join(field.fault_sql("record") for field in entity.fields)
    return (
        parse_reply_envelopes(calls.distinct(), element_type)
        .withColumn("code_table", list_service_table())
        .selectExpr("* EXCEPT (data)", "posexplode_outer(data) AS (_place, record)")
        .selectExpr(
            "* EXCEPT (_place)",
            "_place + 1 AS record_no",
            *(
                f"{field.value_sql('record')} AS {field.column}"
                for field in entity.fields
                if field.column
            ),
        )
        .selectExpr(
            "*", f"if(record_no IS NULL, NULL, concat_ws(',', {errors_sql})) AS faults"
        )
    )


def get_valid_records(records: DataFrame, entity: Entity) -> DataFrame:
    """Return the target columns of valid records, with their source call id and record number."""
    return records.filter("faults = ''").selectExpr(
        *entity.columns, "call_id AS source_call_id", "record_no AS source_record_no"
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return invalid records with their validation errors and the raw values of their declared fields as JSON."""
    return records.filter("faults != ''").selectExpr(
        "call_id",
        "record_no",
        "tenant_id",
        "service_name",
        "run_id",
        "faults",
        "to_json(record) AS record",
    )


def summarize_replies(records: DataFrame) -> DataFrame:
    """Return one row per reply with its code, message, and total and rejected record counts."""
    return records.groupBy(
        *CALL_COLUMNS, "reply_code", "reply_message", "is_good", "record_count"
    ).agg(F.expr("count_if(faults != '') AS rejected_count"))
