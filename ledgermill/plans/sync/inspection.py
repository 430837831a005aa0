"""Reports on ingested ERP replies: invalid records, schema drift, reply status and tenant permissions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.logic import first_matching_rule, sum_where
from ledgermill.operators.keyed import last_per_key, union_by_name
from ledgermill.session import checkpoint, run_in_parallel
from ledgermill.sources.constants import create_literal_df
from ledgermill.sources.erp_records import (
    CODE,
    MODULES,
    SMALL_WHOLE,
    Entity,
    safe_cast_sql,
)
from ledgermill.sources.erp_replies import (
    parse_reply_envelopes,
    parse_records,
    rejected_records,
    get_reply_outcomes,
    get_service_calls,
    get_valid_records,
)
from ledgermill.sources.logs import CALL_ORDER
from ledgermill.sources.warehouse import Warehouse, read_table

PERMISSIONS_SERVICE = "sis_yetkili_firma_donem_sube_depo"
_FIRM_PERMISSIONS_SCHEMA = """struct<
    firmakodu: string, firmaadi: string,
    donemler: array<struct<donemkodu: string, ontanimli: string>>,
    subeler: array<struct<subekodu: string, ontanimli: string, depolar: array<struct<depokodu: string>>>>>"""


def _get_service_names(*entities: Entity) -> list[str]:
    return [service for entity in entities for service in entity.services]


def erp_reply_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code, message, success flag and record count of each ingested list reply."""
    calls = get_service_calls(
        read_table(spark, data_dir, "connector_calls"),
        _get_service_names(*MODULES.values(), CODE),
    )
    return get_reply_outcomes(calls).select(
        "call_id",
        "tenant_id",
        "service_name",
        "reply_code",
        "reply_message",
        "is_good",
        "record_count",
    )


def sync_reject_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate all ingested party, stock and invoice records without merging, and return one row per invalid field.

    Each record is written to exactly one table: ``checked_<table>`` or ``checked_rejects``.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    calls = warehouse.read("connector_calls")
    entities = MODULES.values()
    with warehouse.transaction() as transaction:
        parsed_dfs = [
            parse_records(get_service_calls(calls, entity.services), entity)
            for entity in entities
        ]
        cached_dfs = run_in_parallel(
            spark, (partial(transaction.cache, df) for df in parsed_dfs)
        )
        tables = {
            f"checked_{entity.table}": get_valid_records(df, entity)
            for entity, df in zip(entities, cached_dfs)
        }
        tables["checked_rejects"] = union_by_name(map(rejected_records, cached_dfs))
        rejects = transaction.write_all(replace=tables)["checked_rejects"]
    return rejects.selectExpr("*", "explode(split(faults, ',')) AS fault").selectExpr(
        "call_id",
        "record_no",
        "substring_index(fault, ':', 1) AS field_name",
        "tenant_id",
        "service_name",
        "substring_index(fault, ':', -1) AS reason",
    )


def count_populated_fields(calls: DataFrame) -> DataFrame:
    """Count the records and tenants with a non-null value for each service and field.

    There are few distinct field sets, so records are pre-aggregated by field set before exploding. The row with a
    null ``field_name`` holds the service's total record count.
    """
    field_set_counts = (
        parse_reply_envelopes(calls.distinct(), "map<string,string>")
        .selectExpr("service_name", "tenant_id", "explode(data) AS entry")
        .groupBy(
            "service_name",
            "tenant_id",
            F.expr("coalesce(map_keys(entry), array()) AS names"),
            F.expr(
                "map_keys(map_filter(entry, (name, value) -> value IS NOT NULL)) AS filled_names"
            ),
        )
        .count()
    )
    is_populated = F.expr(
        "field_name IS NULL OR array_contains(filled_names, field_name)"
    )
    return (
        field_set_counts.selectExpr(
            "*", "explode(array_union(names, array(NULL))) AS field_name"
        )
        .groupBy("service_name", "field_name", "tenant_id")
        .agg(sum_where(is_populated, "count").alias("filled"))
        .groupBy("service_name", "field_name")
        .agg(
            F.sum("filled").alias("filled"),
            F.expr("count_if(filled > 0) AS tenants_using"),
        )
    )


def erp_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields of ingested records with the declared schemas to detect ERP schema drift."""
    declarations = (
        {
            "service_name": service,
            "field_name": field.name,
            "is_declared": True,
            "is_required": field.required,
        }
        for entity in MODULES.values()
        for service in entity.services
        for field in entity.fields
    )
    declared_fields = create_literal_df(
        spark,
        declarations,
        "service_name: string, field_name: string, is_declared: boolean, is_required: boolean",
    )
    calls = get_service_calls(
        read_table(spark, data_dir, "connector_calls"),
        _get_service_names(*MODULES.values()),
    )
    field_counts, _ = checkpoint(count_populated_fields(calls))
    # Small enough to broadcast: one row for each of the three services.
    service_totals = field_counts.filter("field_name IS NULL").selectExpr(
        "service_name", "filled AS records"
    )
    finding = first_matching_rule(
        {
            "undeclared": F.expr("NOT is_declared"),
            "never_filled": F.expr("filled = 0"),
            "required_missing": F.expr("is_required AND filled < records"),
        },
        "ok",
    )
    return (
        field_counts.filter("field_name IS NOT NULL")
        .join(declared_fields, ["service_name", "field_name"], "full")
        .join(F.broadcast(service_totals), "service_name", "left")
        .fillna(
            {
                "is_declared": False,
                "is_required": False,
                "filled": 0,
                "tenants_using": 0,
                "records": 0,
            }
        )
        .select(
            "service_name",
            "field_name",
            "is_declared",
            "is_required",
            "filled",
            F.expr("records - filled AS unfilled"),
            "tenants_using",
            finding.alias("finding"),
        )
    )


def flatten_permissions(connector_calls: DataFrame) -> DataFrame:
    """Flatten each tenant's latest permissions into one row per firm, period, branch and depot."""
    replies = parse_reply_envelopes(
        get_service_calls(connector_calls, [PERMISSIONS_SERVICE]),
        _FIRM_PERMISSIONS_SCHEMA,
    ).filter("is_good")
    return (
        last_per_key(
            replies.select("tenant_id", *CALL_ORDER, "data"), ["tenant_id"], CALL_ORDER
        )
        .selectExpr("tenant_id", "explode(data) AS firm")
        .selectExpr("*", "explode_outer(firm.donemler) AS period")
        .selectExpr("*", "explode_outer(firm.subeler) AS branch")
        .selectExpr("*", "explode_outer(branch.depolar) AS depot")
        .selectExpr(
            "tenant_id",
            f"{safe_cast_sql('firm.firmakodu', SMALL_WHOLE)} AS firm_no",
            "firm.firmaadi AS firm_name",
            f"{safe_cast_sql('period.donemkodu', SMALL_WHOLE)} AS period_no",
            "branch.subekodu AS branch_code",
            "depot.depokodu AS depot_code",
            "period.ontanimli <=> 'true' AS default_period",
            "branch.ontanimli <=> 'true' AS default_branch",
        )
    )


def firm_authorisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ERP firms, periods, branches and depots each tenant can access, with the defaults flagged."""
    return flatten_permissions(read_table(spark, data_dir, "connector_calls"))
